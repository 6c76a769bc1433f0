"""Shuffles a corpus into training shards with a two-pass external shuffle.

Pass one scatters the records: a document's id and the number of shards decide its
shard (the shard whose seeded hash with the id is the largest, so one more shard
takes documents from the others and moves none between them), and a second seeded
hash deals each shard's records evenly to buckets small enough for memory.  Pass two
brings each bucket together, permutes it with a Fisher-Yates shuffle (``shuffle``)
and writes it to its shard's folder.  Everything is DataFrame functions.

A shard that receives far more than its share, for example because one id repeats,
gets as many more buckets; records of one id are spread over buckets too.
Documents with NULL or equal ids share a shard, NULL and empty texts are ordinary
records, an empty table gives no shard files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerflow.sources.tables import read_table
from layerflow.workspace import new_run_folder, released_shuffles

RECORD_OVERHEAD = 8


def shard_of(key: Column, shards: int, seed: int = 17) -> Column:
    """The shard, from 0 to ``shards`` - 1, that has the largest hash with ``key``."""
    votes = [F.struct(F.xxhash64(F.lit(seed + s), key), F.lit(s).alias("shard")) for s in range(shards)]
    return F.array_max(F.array(*votes))["shard"]


def record_size(text: Column) -> Column:
    """UTF-8 bytes of a text plus the fixed cost of a record."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + RECORD_OVERHEAD


def write_shards(
    docs: DataFrame, path: str, shards: int = 24, id_col: str = "doc_id", text_col: str = "text",
    bucket_bytes: int = 32 << 20, seed: int = 17,
) -> DataFrame:
    """Writes ``docs`` to ``path``, one folder for each shard, and returns what was written:
    ``shard``, ``slot`` (its place in the shard, from 0 without gaps) and ``document``,
    a struct with all columns of ``docs``."""
    spark = docs.sparkSession
    placed = docs.select(
        shard_of(docs[id_col], shards, seed).alias("shard"),
        docs[id_col].alias("key"), record_size(docs[text_col]).alias("size"), F.struct(*docs.columns).alias("document"),
    )
    sizes = {r.shard: r.bytes for r in placed.groupBy("shard").agg(F.sum("size").alias("bytes")).collect()}
    buckets = F.array(*[F.lit(1 + sizes.get(s, 0) // bucket_bytes) for s in range(shards)])
    deal = F.xxhash64(F.lit(seed), "key", F.monotonically_increasing_id())
    scattered = placed.select(
        "shard", F.pmod(deal, F.element_at(buckets, F.col("shard") + 1)).alias("bucket"), "document"
    ).repartition("shard", "bucket")
    shuffled = scattered.groupBy("shard", "bucket").agg(F.shuffle(F.collect_list("document"), seed).alias("documents"))
    with released_shuffles(spark):
        shuffled.select("shard", "bucket", F.posexplode("documents").alias("place", "document")).write.partitionBy(
            "shard"
        ).parquet(path)
    layout = "bucket bigint, place int, document " + docs.schema.simpleString() + ", shard int"
    return with_slots(spark.read.schema(layout).parquet(path))


def with_slots(written: DataFrame) -> DataFrame:
    """Turns (bucket, place in the bucket) into the place in the shard.  There is one start for each bucket, so these few
    rows go to the documents, which stay where they are."""
    counts = written.groupBy("shard", "bucket").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    return written.join(F.broadcast(starts), ["shard", "bucket"]).select(
        "shard", (F.col("start") + F.col("place")).alias("slot"), "document"
    )


def shard_report(spark: SparkSession, tables_dir: str, shards: int = 24) -> DataFrame:
    """Shards the whole of ``documents`` and reports where each document went, with the size
    and checksum of the text as read back, and the shard it would have with one shard more."""
    docs = read_table(spark, tables_dir, "documents")
    written = write_shards(docs, new_run_folder(spark, "shards"), shards)
    text, doc_id = F.col("document.text"), F.col("document.doc_id")
    return written.select(
        doc_id.alias("doc_id"), record_size(text).alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
        "shard", "slot", shard_of(doc_id, shards + 1).alias("grown_shard"),
    )
