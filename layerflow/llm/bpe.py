"""Byte-level BPE encoding and decoding of whole texts.

A text of up to ``chunk_chars`` characters is one chunk: split into pre-tokens and
encoded where it lies.  A longer text is cut into overlapping chunks that different
tasks split and encode in parallel, once for all copies of the text.  A chunk starts in the middle of a pre-token at
worst, and its boundaries fall in step with those of the chunk before it somewhere in
their overlap; there the two are stitched, so the ids equal those of the text in one
piece.  If an overlap has no common boundary (one pre-token that is longer than the
overlap), the text is encoded whole.  Decoding joins the raw bytes of the ids.

Ids are stored as little-endian unsigned 32-bit integers in a binary column.  NULL and
empty texts have no ids.  A column that already has the name of the new one is replaced.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.sources.tables import read_table
from layerflow.workspace import ship_library

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=4)
def _ranks(blob: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, blob.splitlines())}


@lru_cache(maxsize=4)
def _encoding(blob: bytes, pattern: str):
    import tiktoken

    return tiktoken.Encoding("byte-bpe", pat_str=pattern, mergeable_ranks=_ranks(blob), special_tokens={})


def _ids(encoding, text: str) -> bytes:
    return np.asarray(encoding.encode_to_numpy(text, disallowed_special=()), dtype="<u4").tobytes()


def encode_chunk(encoding, pattern: str, text: str, start: int, step: int, overlap: int, last: bool):
    """Ids of one chunk, and its pre-token boundaries in the overlaps with the chunks before
    and after it, each as (position in the whole text, ids before it)."""
    import regex

    pieces = regex.findall(pattern, text)
    known: dict[str, bytes] = {}
    for piece in pieces:
        if piece not in known:
            known[piece] = _ids(encoding, piece)
    at = start + np.cumsum([0] + [len(p) for p in pieces])
    ids = np.cumsum([0] + [len(known[p]) // 4 for p in pieces])
    # The end of a chunk can cut a pre-token, or a pair of them, so its last two boundaries count for nothing.
    sure = len(at) if last else len(at) - 2
    head = np.flatnonzero(at[:sure] < start + overlap)
    tail = np.flatnonzero(at[:sure] >= start + step)
    pack = lambda rows: np.stack([at[rows], ids[rows]], axis=1).astype("<i8").tobytes()
    return b"".join(map(known.__getitem__, pieces)), pack(head), pack(tail)


def stitch(chunks: list[tuple[bytes, bytes, bytes]]) -> bytes | None:
    """Joins the ids of a text's chunks at the first boundary that neighbours share; None if
    two neighbours share none."""
    marks = [[np.frombuffer(x, "<i8").reshape(-1, 2) for x in c[1:]] for c in chunks]
    begin, out = 0, []
    for k, (ids, _, _) in enumerate(chunks):
        if k + 1 == len(chunks):
            out.append(ids[4 * begin :])
            break
        tail, head = marks[k][1], marks[k + 1][0]
        _, i, j = np.intersect1d(tail[:, 0], head[:, 0], return_indices=True)
        if not len(i):
            return None
        out.append(ids[4 * begin : 4 * int(tail[i[0], 1])])
        begin = int(head[j[0], 1])
    return b"".join(out)


def chunks_of(texts: DataFrame, chunk_chars: int, overlap: int) -> DataFrame:
    """(digest, start, part, last): the chunks of each distinct ``text``, however many rows have it."""
    start = F.col("start")
    return (
        texts.groupBy(F.sha2("text", 256).alias("digest")).agg(F.first("text").alias("text"))
        .select("text", "digest", F.explode(F.sequence(F.lit(0), F.length("text") - 1, F.lit(chunk_chars))).alias("start"))
        .select(
            "digest", start.cast("bigint").alias("start"),
            F.substring("text", start + 1, F.lit(chunk_chars + overlap)).alias("part"),
            (start + chunk_chars >= F.length("text")).alias("last"),
        )
    )


def encode(
    docs: DataFrame, vocabulary: str, text_col: str = "text", ids_col: str = "token_ids",
    pattern: str = SPLIT_PATTERN, chunk_chars: int = 1 << 16, overlap: int = 1 << 10,
) -> DataFrame:
    """``docs`` with the ids of each text in ``ids_col``.  ``vocabulary`` is a file of ranks, a
    base64 token and its rank on each line."""
    spark = docs.sparkSession
    ship_library(spark)
    with open(vocabulary, "rb") as f:
        ranks = spark.sparkContext.broadcast(f.read())

    @F.pandas_udf("binary")
    def whole(texts: pd.Series) -> pd.Series:
        encoding = _encoding(ranks.value, pattern)
        return texts.map(lambda t: None if t is None else _ids(encoding, t))

    def each_chunk(batches):
        encoding = _encoding(ranks.value, pattern)
        for rows in batches:
            made = [
                encode_chunk(encoding, pattern, r.part, r.start, chunk_chars, overlap, r.last)
                for r in rows.itertuples()
            ]
            yield pd.DataFrame(made, columns=["ids", "head", "tail"]).assign(digest=rows["digest"], start=rows["start"])

    def each_text(rows: pd.DataFrame) -> pd.DataFrame:
        parts = rows.sort_values("start")
        found = stitch(list(parts[["ids", "head", "tail"]].itertuples(index=False, name=None)))
        return pd.DataFrame({"digest": rows["digest"][:1], "stitched": [found]})

    text = docs[text_col]
    length = F.coalesce(F.length(text), F.lit(0))
    short = docs.where(length <= chunk_chars).withColumn(ids_col, whole(F.coalesce(text, F.lit(""))))
    chunks = chunks_of(docs.where(length > chunk_chars).select(text.alias("text")), chunk_chars, overlap).repartition("digest", "start")
    stitched = (
        chunks.mapInPandas(each_chunk, "ids binary, head binary, tail binary, digest string, start bigint")
        .groupBy("digest").applyInPandas(each_text, "digest string, stitched binary")
    )
    long = docs.where(length > chunk_chars)
    found = long.join(stitched, F.sha2(long[text_col], 256) == stitched["digest"], "left")
    rest = whole(F.when(stitched["stitched"].isNull(), long[text_col]))
    kept = [long[c] for c in docs.columns if c != ids_col]
    return short.select(*[c for c in docs.columns if c != ids_col], ids_col).union(
        found.select(*kept, F.coalesce(stitched["stitched"], rest).alias(ids_col))
    )


def decode(spark: SparkSession, ids: Column | str, vocabulary: str) -> Column:
    """The bytes that a column of ids stands for."""
    ship_library(spark)
    with open(vocabulary, "rb") as f:
        ranks = spark.sparkContext.broadcast(f.read())

    @F.pandas_udf("binary")
    def joined(column: pd.Series) -> pd.Series:
        token = {rank: token for token, rank in _ranks(ranks.value).items()}.__getitem__
        return column.map(lambda x: None if x is None else b"".join(map(token, np.frombuffer(x, "<u4").tolist())))

    return joined(ids)


def encoding_report(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Encodes and decodes every text of ``documents``: the number of ids, and digests of the ids
    and of the decoded bytes.  The vocabulary is the one for many languages in the folder that
    TOKENIZER_DIR names, unless another file is given."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = encode(docs, vocabulary).select("doc_id", "token_ids")
    return encoded.withColumn("decoded", decode(spark, "token_ids", vocabulary)).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )
