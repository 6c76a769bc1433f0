"""Removes long byte strings that occur more than once in a corpus.

Every string of ``length`` bytes has an anchor: its leftmost 128-byte gram with the smallest hash.
Equal strings have equal anchors, so a string whose anchor occurs once in the corpus can't
repeat.  The stretches of text around the other anchors are brought together by anchor and
indexed in memory-sized blocks: a suffix order gives the Burrows-Wheeler transform, whose
runs are few where text repeats.  The match of a suffix with its neighbour is measured at the
ends of runs only; from there, matching statistics stream along the text, one byte shorter
at each step.  Strings that match over ``length`` bytes are marked, and bytes that marked strings
cover are removed.

An anchor shared by more stretches than fit a block is dealt to several blocks and tasks, and its strings are
compared by digest across them.  Equal texts are indexed once and counted.  Matches never cross documents.  NULL is an
empty text; texts shorter than ``length`` stay whole.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.sources.tables import read_table
from layerflow.workspace import SavedTable, ship_library

GRAM, PART, BLOCK_BYTES = 128, 1 << 22, 1 << 21
SHARE = 4096  # stretches of one anchor that go to one task
END = b"\xff"  # never part of UTF-8


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:n] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: n - width + 1], ahead[width - 1 : n])


def anchors(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each anchor the hash of its gram, and the first and last start of the strings it belongs to."""
    found, gram = [], min(GRAM, 1 << (length.bit_length() - 1))
    for start in range(0, len(text) - length + 1, PART):
        grams = np.frombuffer(text[start : start + PART + length - 1], np.uint8).astype(np.uint64)
        size, base = 1, 0x9E3779B97F4A7C15
        while size < gram:
            grams = grams[:-size] * np.uint64(base) + grams[size:]
            size, base = 2 * size, base * base % (1 << 64)
        grams ^= grams >> np.uint64(32)
        grams *= np.uint64(0xD6E8FEB86659FD93)
        place = np.arange(len(grams), dtype=np.uint64)
        low = sliding_min(grams >> np.uint64(24) << np.uint64(24) | place, length - gram + 1) & np.uint64(0xFFFFFF)
        first = np.flatnonzero(np.r_[True, low[1:] != low[:-1]])
        last = np.r_[first[1:] - 1, len(low) - 1]
        found.append((grams[low[first].astype(np.int64)].view(np.int64), first + start, last + start))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3


def eight_bytes(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as a number."""
    wide = np.r_[text, np.zeros(8, np.uint8)].astype(np.uint64)
    for size in (1, 2, 4):
        wide = wide[:-size] << np.uint64(8 * size) | wide[size:]
    return wide[: len(text)]


def suffix_order(first: np.ndarray) -> np.ndarray:
    """The order of all suffixes; ``first`` has the first eight bytes of each."""
    n = len(first)
    order, rank = np.argsort(first), np.empty(n + 1, np.int64)
    rank[n] = -1
    slots, keys, depth = np.arange(n), first[order], 8
    while True:
        new = np.r_[True, keys[1:] != keys[:-1]]
        rank[order[slots]] = slots[np.maximum.accumulate(np.where(new, np.arange(len(slots)), 0))]
        slots = slots[~new | np.r_[~new[1:], False]]
        if not len(slots):
            return order
        tied = order[slots]
        keys = rank[tied] * (n + 1) + rank[np.minimum(tied + depth, n)] + 1
        by = np.argsort(keys)
        order[slots], keys, depth = tied[by], keys[by], 2 * depth


def common_prefix(eight: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many bytes the suffixes at ``a`` and ``b`` share."""
    size, going = np.zeros(len(a), np.int64), np.arange(len(a))
    padded = np.r_[eight, np.zeros(1, np.uint64)]
    n = len(eight)
    while len(going):
        i, j = a[going] + size[going], b[going] + size[going]
        differ = padded[np.minimum(i, n)] ^ padded[np.minimum(j, n)]
        same = (differ == 0) & (np.maximum(i, j) < n)
        for byte in range(1, 8):
            size[going[~same]] += differ[~same] < np.uint64(1 << (64 - 8 * byte))
        size[going[same]] += 8
        going = going[same]
    return np.minimum(size, n - np.maximum(a, b))


def repeated_starts(text: bytes, length: int) -> np.ndarray:
    """For each position 0 if the ``length`` bytes from there on start nowhere else in ``text``, 2 for one position of
    each string that repeats and 1 for its others."""
    letters = np.frombuffer(text, np.uint8)
    eight = eight_bytes(letters)
    order = suffix_order(eight)
    transform = letters[order - 1]
    runs = np.flatnonzero(transform[1:] != transform[:-1]) + 1
    start = int(np.flatnonzero(order == 0)[0])  # nothing comes before the whole text, so it ends a run on both sides
    runs = np.r_[runs, [k for k in (start, start + 1) if 0 < k < len(order)]].astype(np.int64)
    reach = np.zeros(len(text), np.int64)
    reach[order[runs]] = order[runs] + common_prefix(eight, order[runs], order[runs - 1])
    match = np.maximum.accumulate(reach) - np.arange(len(text))
    long = match[order] >= length
    long[0] = False
    out = np.zeros(len(text), np.int8)
    out[order] = np.where(long, 1, 2 * np.r_[long[1:], False])
    return out


def spans(starts: np.ndarray, length: int) -> list[tuple[int, int]]:
    """The stretches that strings of ``length`` bytes from ``starts`` on cover."""
    if not len(starts):
        return []
    gaps = np.flatnonzero(np.diff(starts) > length)
    return list(zip(starts[np.r_[0, gaps + 1]].tolist(), (starts[np.r_[gaps, len(starts) - 1]] + length).tolist()))


def mark_block(rows: pd.DataFrame, length: int, partial: bool) -> tuple[list, list]:
    """Covered stretches (text key, begin, end) of a block of text stretches; if it has only part of an anchor's
    stretches, also digests: one of each string that the block holds once, and one of each that it holds again."""
    found, digests = [], []
    places: dict[bytes, list] = {}
    for key, low, stretch, copies in zip(*(rows[c].tolist() for c in ("key", "low", "stretch", "copies"))):
        places.setdefault(stretch, []).append((key, low, copies))
    once = {s for s, p in places.items() if len(p) == 1 and p[0][2] == 1}
    for stretch in places.keys() - once:
        found += [(key, low, low + len(stretch)) for key, low, _ in places[stretch]]
    if not partial and (not once or len(places) == 1):
        return found, digests
    marked, at = repeated_starts(END.join(places) + END, length), 0
    for stretch, ((key, low, _), *_) in places.items():
        again = marked[at : at + len(stretch) - length + 1]
        at += len(stretch) + 1
        if stretch in once:
            found += [(key, low + b, low + e) for b, e in spans(np.flatnonzero(again), length)]
        if partial:
            for i in np.flatnonzero(again != 1).tolist():
                digest = hashlib.blake2b(stretch[i : i + length], digest_size=16).digest()
                digests.append((digest, key, low + i, 2 if again[i] or stretch not in once else 1))
    return found, digests


def repeated_spans(docs: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """The distinct texts (key, text) that may hold repeats, and the stretches to remove from them (key, begin, end).
    ``docs`` has ``key`` and ``text``; equal texts have equal keys."""
    ship_library(docs.sparkSession)

    def find(batches):
        for rows in batches:
            found = [anchors(text.encode(), length) for text in rows["text"]]
            columns = dict(zip(("gram", "low", "high"), map(np.concatenate, zip(*found)))) if found else {}
            yield pd.DataFrame({"key": np.repeat(rows["key"].to_numpy(), [len(f[0]) for f in found]), **columns})

    def mark(batches):
        def out(rows, partial):
            found, digests = mark_block(rows, length, partial or bool(rows["dealt"].any()))
            yield pd.DataFrame(
                [(*f, None, None) for f in found] + [(k, b, b + length, d, n) for d, k, b, n in digests],
                columns=["key", "begin", "end", "digest", "n"],
            )

        held, partial = None, False
        for rows in batches:
            held = rows if held is None else pd.concat([held, rows], ignore_index=True)
            while held["stretch"].map(len).sum() > BLOCK_BYTES:
                size = int((held["stretch"].map(len).cumsum() <= BLOCK_BYTES).sum()) + 1
                cut_at = int(held["gram"].searchsorted(held["gram"].iloc[min(size, len(held) - 1)]))
                if not cut_at:  # one anchor fills the block: its strings are compared across blocks
                    if len(held) == 1:
                        break
                    cut_at, partial = min(size, len(held) - 1), True
                yield from out(held[:cut_at], partial)
                partial = partial and held["gram"].iloc[cut_at - 1] == held["gram"].iloc[cut_at]
                held = held[cut_at:].reset_index(drop=True)
        if held is not None and len(held):
            yield from out(held, partial)

    long = docs.where(F.octet_length("text") >= length)
    found = SavedTable(long.mapInPandas(find, "key string, gram bigint, low bigint, high bigint"), "anchors").df
    again = found.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(
        "gram", F.ceil(F.col("n") / SHARE).alias("shares")
    )
    places = found.join(again, "gram").distinct().groupBy("key").agg(
        F.collect_list(F.struct("gram", "low", "high", "shares")).alias("places")
    )
    texts = long.groupBy("key").agg(F.first("text").alias("text"), F.count(F.lit(1)).alias("copies"))
    texts = SavedTable(texts.join(places, "key"), "repeating-texts").df
    dealt = F.col("shares") > 1
    # The share that a stretch of a common anchor goes to depends on its text alone.
    share = F.pmod(F.xxhash64("key", "low"), "shares")
    stretches = texts.select("key", "copies", F.col("text").cast("binary").alias("bytes"), F.inline("places")).select(
        F.when(dealt, F.xxhash64("gram", share)).otherwise(F.col("gram")).alias("gram"), dealt.alias("dealt"), "key", "low", "copies",
        F.substring("bytes", (F.col("low") + 1).cast("int"), (F.col("high") - F.col("low") + length).cast("int")).alias("stretch"),
    )
    marked = SavedTable(
        stretches.repartition("gram").sortWithinPartitions("gram").mapInPandas(
            mark, "key string, begin bigint, end bigint, digest binary, n bigint"
        ), "marks",
    ).df
    digests = marked.where("digest IS NOT NULL")
    across = digests.groupBy("digest").agg(F.sum("n").alias("all")).where("all > 1").select("digest")
    columns = ["key", "begin", "end"]
    return texts.select("key", "text"), marked.where("digest IS NULL").select(*columns).union(
        digests.join(across, "digest").select(*columns)
    )


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400) -> DataFrame:
    """For each document its id, ``n_bytes``, the removed stretches ``removed`` (begin, end), ``kept``, the remaining
    bytes (NULL if nothing was removed), and ``kept_sha256``, their digest."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.select(F.md5(text.cast("binary")).alias("key"), text.alias("text"))
    texts, found = repeated_spans(keyed, length)
    covered = found.distinct().groupBy("key").agg(F.array_sort(F.collect_list(F.struct("begin", "end"))).alias("found"))

    def apply(batches):
        for rows in batches:
            made = []
            for key, text, found in rows[["key", "text", "found"]].itertuples(index=False, name=None):
                text, removed, kept, end = text.encode(), [], [], 0
                for s in found:
                    if removed and s["begin"] <= removed[-1][1]:
                        removed[-1][1] = max(removed[-1][1], s["end"])
                    else:
                        removed.append([s["begin"], s["end"]])
                for begin, stop in removed:
                    kept.append(text[end:begin])
                    end = stop
                made.append((key, [{"begin": b, "end": e} for b, e in removed], b"".join(kept) + text[end:]))
            yield pd.DataFrame(made, columns=["key", "removed", "kept"])

    changed = SavedTable(
        texts.join(covered, "key").mapInPandas(apply, "key string, removed array<struct<begin:bigint,end:bigint>>, kept binary"),
        "kept-bytes",
    ).df
    rows = docs.select(F.col(id_col), F.octet_length(text).cast("bigint").alias("n_bytes"), F.md5(text.cast("binary")).alias("key"),
                       F.sha2(text.cast("binary"), 256).alias("whole"))
    return rows.join(changed, "key", "left").select(
        id_col, "n_bytes", "removed", "kept", F.coalesce(F.sha2("kept", 256), "whole").alias("kept_sha256")
    )


def repeat_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is removed from every document, and a digest of what remains."""
    removed = F.coalesce("removed", F.array().cast("array<struct<begin:bigint,end:bigint>>"))
    return remove_repeats(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes",
        F.aggregate(removed, F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["begin"]).alias("n_removed"),
        F.size(removed).cast("bigint").alias("n_spans"), "kept_sha256",
    )
