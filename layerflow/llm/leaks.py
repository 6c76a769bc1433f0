"""Finds passages of a benchmark in documents, also when they were paraphrased.

The benchmark's passages become TF-IDF vectors, with document frequencies counted over the
whole corpus.  A randomised SVD, whose products with the matrix are summed over partitions, gives a
latent space in which every document is searched: overlapping windows of its words, little longer
than the passages that they are compared with, are projected, and windows whose cosine with a passage
is high enough become candidates.  A candidate is verified by the longest common subsequence of
words: it is a copy if that has at least 0.8 of the passage's words, and a paraphrase if it has at
least half of them and the window also holds the answer, which is the passage's last sentence.

The cosine that makes a candidate is low enough for a passage with half of its words replaced, also
between words of other passages.  Most candidates are then dismissed by the words they have in common.

Passages with fewer than eight words can't be told from chance and are left out, as are NULL ones.
NULL and empty documents match nothing.  A benchmark of any size is searched in blocks.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.sources.tables import read_table
from layerflow.workspace import SavedTable, ship_library

WORD = re.compile(r"\w+")
FEWEST = 8
TOGETHER = 1 << 14  # words searched at once
COPY, PARAPHRASE, CANDIDATE = 0.8, 0.5, 0.4
PAIRS = "doc_id bigint, item_id bigint, cosine double, overlap double, kind string"


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def answer_of(text: str) -> set[str]:
    """The words of the last sentence that has any."""
    return next((set(w) for s in reversed(re.split(r"[.!?]+\s", text)) if (w := words_of(s))), set())


def common_subsequence(places: dict[str, int], words: list[str]) -> int:
    """The length of the longest common subsequence of a passage and some words.  ``places`` has the bits of
    each word's positions in the passage."""
    row = 0
    for word in words:
        if found := places.get(word):
            both = row | found
            row = both & ~(both - ((row << 1) | 1))
    return row.bit_count()


def document_frequencies(docs: DataFrame, words: list[str]) -> np.ndarray:
    """In how many documents each word occurs, and, last, the number of documents."""
    wanted = {w: i for i, w in enumerate(words)}

    def count(batches):
        found = np.zeros(len(words) + 1, np.int64)
        for rows in batches:
            for text in rows["text"]:
                found[[wanted[w] for w in wanted.keys() & set(words_of(text))]] += 1
                found[-1] += 1
        yield pd.DataFrame({"word": np.arange(len(found)), "n": found})

    counted = docs.select("text").mapInPandas(count, "word int, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    out = np.zeros(len(words) + 1)
    for r in counted.toLocalIterator():
        out[r.word] = r.n
    return out


def latent_space(passages: DataFrame, idf: dict[str, float], rank: int, rounds: int = 2) -> np.ndarray:
    """The leading right singular vectors of the passages' TF-IDF matrix, by a randomised SVD: each round
    multiplies a thin matrix by the matrix and its transpose, partition by partition."""
    place = {w: i for i, w in enumerate(idf)}
    weight = np.array(list(idf.values()))

    def times(thin: np.ndarray) -> np.ndarray:
        def multiply(batches):
            total = np.zeros_like(thin)
            for rows in batches:
                for text in rows["text"]:
                    counts = Counter(w for w in words_of(text) if w in place)
                    if counts:
                        at = [place[w] for w in counts]
                        row = np.array(list(counts.values())) * weight[at]
                        row /= np.linalg.norm(row)
                        total[at] += np.outer(row, row @ thin[at])
            at = np.flatnonzero(total.any(axis=1))
            yield pd.DataFrame({"word": at, "row": list(total[at])})

        sums = F.array(*[F.sum(F.col("row")[i]) for i in range(thin.shape[1])]).alias("row")
        out = np.zeros_like(thin)
        for r in passages.select("text").mapInPandas(multiply, "word int, row array<double>").groupBy("word").agg(sums).toLocalIterator():
            out[r.word] = r.row
        return out

    basis = np.random.default_rng(3).standard_normal((len(place), min(rank, len(place))))
    for _ in range(rounds):
        basis = np.linalg.qr(times(basis))[0]
    _, turn = np.linalg.eigh(basis.T @ times(basis))
    return basis @ turn[:, ::-1]


class Search:
    """Passages of a benchmark in their latent space."""

    def __init__(self, items: list[tuple[int, str]], idf: dict[str, float], space: np.ndarray):
        self.place = {w: i for i, w in enumerate(idf)}
        self.terms = (space * np.array(list(idf.values()))[:, None]).astype(np.float32)
        self.items = []
        self.holds = np.zeros((len(items), len(idf) + 1), bool)  # the last column is for unknown words
        for k, (item_id, text) in enumerate(items):
            words, places = words_of(text), {}
            for i, w in enumerate(words):
                places[w] = places.get(w, 0) | 1 << i
            self.items.append((item_id, len(words), places, answer_of(text)))
            self.holds[k, [self.place[w] for w in places]] = True
        latent = np.stack([self.terms[[self.place[w] for w in words_of(t)]].sum(axis=0) for _, t in items])
        self.latent = latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)
        # Windows of each length serve passages of about that length, also when these grew by a few words.
        self.sizes, self.windows = np.array([n for _, n, _, _ in self.items]), []
        low = self.sizes.min()
        while low <= self.sizes.max():
            high, step = low + low // 2, low // 4
            if len(own := np.flatnonzero((self.sizes >= low) & (self.sizes < high))):
                self.windows.append((high + 2 * step, step, own))
            low = high
        self.longest = max((size for size, _, _ in self.windows), default=0)

    def of_texts(self, ids: Iterable, texts: Iterable[str | None]) -> Iterator[tuple]:
        """The best window of every passage that a text holds.  Texts are searched together, about ``TOGETHER`` words at
        once, and very long ones in parts that overlap by the longest window."""
        parts, waiting, best = [], 0, {}
        for row, (doc_id, text) in enumerate(zip(ids, texts)):
            words = words_of(text)
            for start in range(0, len(words), TOGETHER):
                parts.append(((row, doc_id), words[start : start + TOGETHER + self.longest]))
                waiting += len(parts[-1][1])
                if waiting >= TOGETHER:
                    self.of_parts(parts, best)
                    parts, waiting = [], 0
        if parts:
            self.of_parts(parts, best)
        return ((doc_id, *hit) for ((_, doc_id), _), hit in best.items())

    def of_parts(self, parts: list[tuple], best: dict[tuple, tuple]) -> None:
        words = [w for _, some in parts for w in some]
        ends = np.cumsum([len(some) for _, some in parts])
        at = np.fromiter(map(self.place.get, words, repeat(len(self.place))), np.int64, len(words))
        known = at < len(self.place)
        before = np.r_[0, np.cumsum(known)]
        sums = np.zeros((before[-1] + 1, self.terms.shape[1]), np.float32)
        np.cumsum(self.terms[at[known]], axis=0, out=sums[1:])
        for size, step, own in self.windows:
            lengths = np.diff(ends, prepend=0)
            count = np.maximum(1, -(-(lengths - size) // step) + 1)
            part = np.repeat(np.arange(len(parts)), count)
            starts = (np.arange(len(part)) - np.repeat(np.cumsum(count) - count, count)) * step + (ends - lengths)[part]
            stops = np.minimum(starts + size, ends[part])
            held = sums[before[stops]] - sums[before[starts]]
            norms = np.maximum(np.sqrt(np.einsum("ij,ij->i", held, held)), 1e-6)
            cosine = held @ self.latent[own].T / norms[:, None]
            window, item = np.nonzero(cosine >= CANDIDATE)
            for w, i in self.with_common_words(at, starts, size, window, own[item]):
                item_id, n, places, answer = self.items[i]
                some = words[starts[w] : stops[w]]
                if sum(places[x].bit_count() for x in places.keys() & set(some)) < PARAPHRASE * n:
                    continue  # too few words in common, in whatever order
                overlap = common_subsequence(places, some) / n
                kind = "copy" if overlap >= COPY else "paraphrase" if overlap >= PARAPHRASE and answer <= set(some) else None
                key = parts[part[w]][0], item_id
                if kind and overlap > best.get(key, (0, 0, 0))[2]:
                    best[key] = (item_id, float(cosine[w, np.searchsorted(own, i)]), overlap, kind)

    def with_common_words(self, at, starts, size: int, window, item) -> Iterator[tuple[int, int]]:
        """The candidates whose window has enough words of the passage, in whatever order.  Words that follow a short text
        may count too: this is only to dismiss most candidates cheaply."""
        held = np.lib.stride_tricks.sliding_window_view(np.r_[at, np.full(size, len(self.place))], size)
        holds, columns = self.holds.ravel(), self.holds.shape[1]
        for first in range(0, len(window), 1 << 11):  # few at a time stay in the processor's cache
            w, i = window[first : first + (1 << 11)], item[first : first + (1 << 11)]
            enough = holds.take(held[starts[w]] + (i * columns)[:, None]).sum(axis=1) >= PARAPHRASE * self.sizes[i]
            yield from zip(w[enough], i[enough])


def find_leaks(docs: DataFrame, benchmark: DataFrame, rank: int = 64, block: int = 2000) -> DataFrame:
    """(doc_id, item_id, cosine, overlap, kind) for every passage of ``benchmark`` (item_id, text) that a document
    holds, with its best window."""
    spark = docs.sparkSession
    ship_library(spark)
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").groupBy("item_id", "text").count().select(
        "item_id", "text", F.pmod(F.xxhash64("item_id", "text"), F.lit(1 + benchmark.count() // block)).alias("block")
    )
    items, found = SavedTable(items, "benchmark").df, spark.createDataFrame([], PAIRS)
    for part in [r.block for r in items.select("block").distinct().collect()]:
        passages = items.where(F.col("block") == part)
        own = [(r.item_id, r.text) for r in passages.orderBy("item_id", "text").collect() if len(words_of(r.text)) >= FEWEST]
        if not own:
            continue
        words = sorted({w for _, t in own for w in words_of(t)})
        *counts, n = document_frequencies(docs, words)
        idf = dict(zip(words, np.log((n + 1) / (np.array(counts) + 1)) + 0.01))
        search = spark.sparkContext.broadcast(Search(own, idf, latent_space(passages, idf, rank)))

        def each(batches, search=search):
            for rows in batches:
                made = list(search.value.of_texts(rows["doc_id"], rows["text"]))
                yield pd.DataFrame(made, columns=["doc_id", "item_id", "cosine", "overlap", "kind"])

        found = found.union(docs.select("doc_id", "text").mapInPandas(each, PAIRS))
    return found


def leak_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark passages in all ``documents``."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that hold no passage of the benchmark."""
    found = SavedTable(find_leaks(docs, read_table(spark, tables_dir, "benchmark")).select("doc_id").distinct(), "leaks").df
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)
