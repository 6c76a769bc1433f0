"""Streaming sinks: insert-only merge, quarantine and ingestion metrics.

Each sink writes inside ``foreachBatch`` with batch writes, so the target stays a
plain catalog table that batch readers and table streams can read.
"""

from __future__ import annotations

import contextlib
import hashlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from layerflow.operators.merge import KnownKeys, merge_insert_batch
from layerflow.operators.tables import create_table_if_absent
from layerflow.sources.schemas import column_ddl
from layerflow.workspace import SavedTable

BATCH = "stream_batch"


PARTITIONS = "spark.sql.shuffle.partitions"


@contextlib.contextmanager
def partitions_by_cores(spark: SparkSession, per_core: float = 2) -> Iterator[None]:
    """Jobs run within shuffle, and streams started within keep their state, in at most ``per_core`` partitions for each core.  Every
    micro-batch opens and commits all partitions of the state, also those that it has no rows for.  A stream keeps the
    number that it first started with."""
    before = spark.conf.get(PARTITIONS)
    spark.conf.set(PARTITIONS, str(min(int(before), max(1, int(per_core * spark.sparkContext.defaultParallelism)))))
    try:
        yield
    finally:
        spark.conf.set(PARTITIONS, before)


def run_available(writer, checkpoint_location: str, query_name: str | None = None, per_core: float = 2) -> StreamingQuery:
    """Runs a stream over everything that has arrived, waits for it to stop and
    raises its failure.  The checkpoint makes the next run resume where this one
    stopped."""
    w = writer.option("checkpointLocation", checkpoint_location).trigger(availableNow=True)
    if query_name:
        w = w.queryName(query_name)
    with partitions_by_cores(writer._spark, per_core):
        q = w.start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(f"stream {query_name or q.id} failed: {q.exception()}")
    return q


def create_batch_table(spark: SparkSession, table: str, columns: str) -> None:
    """Creates a table for ``write_batch`` unless it exists."""
    create_table_if_absent(spark, table, f"{columns}, {BATCH} string", partition_by=[BATCH])


def write_batch(rows: DataFrame, table: str, checkpoint_location: str, batch_id: int) -> None:
    """Writes a micro-batch into its own partition of ``table``, so a replay after a failure replaces
    its rows instead of adding them again.  The partition column ``stream_batch`` names the stream, by
    its checkpoint, and the batch; a column of that name in ``rows`` is dropped."""
    rows = rows.drop(BATCH)
    create_batch_table(rows.sparkSession, table, column_ddl(rows.schema, not_null=False))
    columns = [c for c in rows.sparkSession.table(table).columns if c != BATCH]
    name = f"{hashlib.sha256(checkpoint_location.encode()).hexdigest()[:16]}-{batch_id}"
    rows.sparkSession.sql(
        f"INSERT OVERWRITE TABLE {table} PARTITION ({BATCH} = '{name}') SELECT * FROM {{rows}}", rows=rows.select(*columns)
    )


def merge_insert_stream(
    df: DataFrame, target_table: str, join_cols: str | list[str], checkpoint_location: str,
    query_name: str | None = None, output_mode: str = "update", save_batches: bool = False,
) -> StreamingQuery:
    """Applies the insert-only merge to each micro-batch, so later batches see what
    earlier ones inserted.  Replaying a batch after a failure inserts nothing new
    for non-NULL keys.  A merge may read its source twice; ``save_batches`` computes
    each micro-batch only once, so that what is observed in it is counted once.

    The target's rows are read for the first two micro-batches only.  From the second on, its distinct keys are kept
    beside it until the run ends, so that a target with many rows for a key isn't shuffled again for every micro-batch."""
    spark = df.sparkSession
    known: list[KnownKeys] = []
    begun: list[int] = []

    def insert(batch: DataFrame) -> None:
        if not begun:
            merge_insert_batch(spark, batch, target_table, join_cols)
        else:
            if not known:
                known.append(KnownKeys(spark, target_table, join_cols))
            known[0].merge(batch)
        begun.append(1)

    def merge(batch: DataFrame, batch_id: int) -> None:
        if not save_batches:
            insert(batch)
            return
        computed = SavedTable(batch, "merge-batch")
        insert(spark.read.schema(batch.schema).parquet(computed.path))
        computed.discard()

    writer = df.writeStream.outputMode(output_mode).foreachBatch(merge)
    query = run_available(writer, checkpoint_location, query_name)
    for keys in known:
        keys.discard()
    spark.catalog.refreshTable(target_table)
    return query


def quarantine_stream(
    bad_lines: DataFrame, quarantine_table: str, checkpoint_location: str, reason: str = "json_parse_error",
    query_name: str | None = None,
) -> StreamingQuery:
    """Appends every incoming row with ``error_reason`` and ``ingestion_time`` (the
    micro-batch's time) to the quarantine table.  Neither a rerun over the same files
    nor a replayed batch adds them again."""

    def append(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumns({"error_reason": F.lit(reason), "ingestion_time": F.current_timestamp()})
        write_batch(rows, quarantine_table, checkpoint_location, batch_id)

    return run_available(bad_lines.writeStream.foreachBatch(append), checkpoint_location, query_name)


def metrics_stream(
    records: DataFrame, partition_col: str, table_name: str, metrics_table: str, checkpoint_location: str,
    query_name: str | None = None,
) -> StreamingQuery:
    """Per micro-batch, counts incoming records per value of ``partition_col`` and
    writes them, with the table name, batch id and batch time, to the metrics
    table.  A replayed batch replaces its own rows, and only those of the same checkpoint."""

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(partition_col).agg(F.count(F.lit(1)).alias("record_count")).select(
            partition_col, "record_count", F.current_timestamp().alias("ingestion_time"),
            F.lit(table_name).alias("table_name"), F.lit(batch_id).cast("bigint").alias("batch_id"),
        )
        write_batch(counts, metrics_table, checkpoint_location, batch_id)

    return run_available(records.writeStream.foreachBatch(write), checkpoint_location, query_name)


def append_stream(df: DataFrame, target_table: str, checkpoint_location: str, query_name: str | None = None,
                  output_mode: str = "append", with_batch_id: bool = False) -> StreamingQuery:
    """Appends every micro-batch once to a catalog table (created from the stream's
    columns on first use), also when a batch is replayed.  With ``with_batch_id`` a ``batch_id`` column is added.
    State takes one partition for two cores: for the rows of a micro-batch, opening and committing more takes longer
    than it saves."""
    spark = df.sparkSession

    def append(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")) if with_batch_id else batch
        write_batch(rows, target_table, checkpoint_location, batch_id)

    writer = df.writeStream.outputMode(output_mode).foreachBatch(append)
    q = run_available(writer, checkpoint_location, query_name, per_core=0.5)
    spark.catalog.refreshTable(target_table)
    return q
