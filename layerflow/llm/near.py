"""Finds near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits: bit i is 1 if it is set in over half the hashes of a text's word
shingles.  Two fingerprints that differ in at most four bits differ in at most four of their
eight bytes, so they share at least four bytes at equal positions.  Among any seven
positions they share three.  The inverted index therefore lists each distinct fingerprint
under the 35 triples of its first seven bytes; fingerprints that meet in a list have their
shared bytes tallied, those with fewer than the guaranteed number are dropped, and the rest
are verified bit by bit.  A long list is cut into blocks, and pairs of blocks are compared by
different tasks.  What leaves a task are links that keep its fingerprints connected, never
all pairs.

Texts without words (NULL, empty, white space) have fingerprint 0 and link like any other.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.llm.links import spanning
from layerflow.operators.clusters import components
from layerflow.sources.tables import read_table
from layerflow.workspace import SavedTable, ship_library

BYTES, SEED = 8, 42
BLOCK = 4096


def simhash(text: str | None, shingle: int) -> int:
    """The fingerprint of a text: ASCII letters in lower case, words between ASCII white space,
    ``shingle`` words a time (or all words if there are fewer)."""
    import xxhash

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    total, n = np.zeros(64, np.int64), max(1, len(words) - shingle + 1)
    for start in range(0, n, 1 << 16):
        some = words[start : min(start + (1 << 16), n) + shingle - 1]
        runs = map(b" ".join, zip(*(some[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
        hashes = np.array([xxhash.xxh64_intdigest(run, SEED) for run in runs], "<u8")
        total += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * total > n, bitorder="little").view("<i8")[0])


def fingerprint(spark: SparkSession, text: Column | str, shingle: int) -> Column:
    ship_library(spark)

    @F.pandas_udf("bigint")
    def each(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return each(text)


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Differing bits; counted on unsigned numbers, as signed ones lose their sign first."""
    return np.bitwise_count((a ^ b).view(np.uint64))


def close_pairs(a: np.ndarray, b: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``a`` and ``b`` of fingerprints that share enough bytes and differ in at most ``bits``."""
    differ = a[:, None] ^ b[None, :]
    shared = (differ.view(np.uint8).reshape(*differ.shape, 8) == 0).sum(axis=2, dtype=np.uint8)
    i, j = np.nonzero(shared >= BYTES - bits)
    near = distance(a[i], b[j]) <= bits
    return i[near], j[near]


def compare_lists(keys: np.ndarray, prints: np.ndarray, bits: int) -> tuple[list, list]:
    """Links within the lists of the index, and pairs of blocks of lists that are too long for one task.
    Rows come sorted by key."""
    links, blocks = [], []
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[starts, len(keys)])
    first = starts[sizes == 2]
    near = distance(prints[first], prints[first + 1]) <= bits
    links.append((prints[first][near], prints[first + 1][near]))
    for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
        members = prints[start : start + size]
        if size > BLOCK:
            parts = [members[k : k + BLOCK].tobytes() for k in range(0, size, BLOCK)]
            blocks += [(parts[i], parts[j]) for i in range(len(parts)) for j in range(i, len(parts))]
            continue
        for k in range(0, size, 256):
            i, j = close_pairs(members[k : k + 256], members, bits)
            links.append(spanning(members[k + i], members[j]))
    return links, blocks


def near_links(prints: DataFrame, bits: int = 4) -> DataFrame:
    """(a, b) links between the distinct fingerprints in the column ``print``; every two that differ in
    at most ``bits`` are connected by links, and each link joins two such."""
    if not 0 <= bits <= 4:
        raise ValueError("the index guarantees shared bytes for up to 4 differing bits")
    ship_library(prints.sparkSession)
    schema = "a bigint, b bigint, left_block binary, right_block binary"
    octet = [F.shiftrightunsigned("print", 8 * i).bitwiseAND(255) for i in range(BYTES - 1)]
    keys = [
        F.lit(n << 24) + octet[i] * 65536 + octet[j] * 256 + octet[k]
        for n, (i, j, k) in enumerate(combinations(range(BYTES - 1), 3))
    ]

    def frame(links, blocks):
        a, b = (np.concatenate([x[i] for x in links] or [np.zeros(0, np.int64)]) for i in (0, 1))
        yield pd.DataFrame({"a": a, "b": b, "left_block": None, "right_block": None})
        for pair in blocks:
            yield pd.DataFrame([(None, None, *pair)], columns=["a", "b", "left_block", "right_block"])

    def lists(batches):
        held = (np.zeros(0, np.int64), np.zeros(0, np.int64))
        for rows in batches:
            keys, prints = (np.concatenate([h, rows[c].to_numpy()]) for h, c in zip(held, ("key", "print")))
            end = np.searchsorted(keys, keys[-1]) if len(keys) else 0  # the last list may go on in the next batch
            held = keys[end:], prints[end:]
            if end:
                yield from frame(*compare_lists(keys[:end], prints[:end], bits))
        if len(held[0]):
            yield from frame(*compare_lists(*held, bits))

    def block_pairs(batches):
        for rows in batches:
            for left, right in zip(rows["left_block"], rows["right_block"]):
                a, b = np.frombuffer(left, np.int64), np.frombuffer(right, np.int64)
                links = []
                for k in range(0, len(a), 256):
                    i, j = close_pairs(a[k : k + 256], b, bits)
                    links.append(spanning(a[k + i], b[j]))
                yield pd.DataFrame(dict(zip("ab", spanning(*(np.concatenate(x) for x in zip(*links))))))

    index = prints.select("print", F.explode(F.array(*keys)).alias("key")).repartition("key").sortWithinPartitions("key")
    found = SavedTable(index.mapInPandas(lists, schema), "near-links").df
    long = found.where("left_block IS NOT NULL").select("left_block", "right_block")
    return found.where("a <> b").select("a", "b").union(
        long.repartition(F.xxhash64("left_block", "right_block")).mapInPandas(block_pairs, "a bigint, b bigint").where("a <> b")
    )


def near_groups(docs: DataFrame, shingle: int = 4, bits: int = 4) -> DataFrame:
    """``doc_id``, ``print`` and ``component_id`` for each document: the smallest id that is reachable
    over links between fingerprints that differ in at most ``bits``."""
    spark = docs.sparkSession
    marked = SavedTable(docs.select("doc_id", fingerprint(spark, "text", shingle).alias("print")), "prints").df
    prints = SavedTable(marked.groupBy("print").agg(F.min("doc_id").alias("first")), "distinct-prints").df
    found = components(near_links(prints.select("print"), bits))
    grouped = prints.join(found, prints["print"] == found["node"], "left").select(
        "print", "first", F.coalesce("component", "print").alias("component")
    )
    grouped = SavedTable(grouped, "print-groups").df
    lowest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    ids = SavedTable(grouped.join(lowest, "component").select("print", "component_id"), "print-ids").df
    return marked.join(ids, "print").select("doc_id", "print", "component_id")


def near_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint and group of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return near_groups(docs).select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents without near duplicates: of each group, the one with the smallest id stays.  Documents
    without an id can't be told apart and stay."""
    others = near_groups(docs.select("doc_id", "text")).where("doc_id <> component_id").select("doc_id").distinct()
    left = docs.join(others, "doc_id", "left_anti").select(*docs.columns)
    return left.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]).union(left.where("doc_id IS NULL"))
