"""Selects the texts that look most like a target collection, by importance resampling.

Two generative models count hashed unigrams and bigrams: one of the target (texts labelled
as good), one of all raw texts.  A text's log weight is the sum of the log ratios of its
n-grams, scaled to a text of standard length so that long texts don't win or lose by their
length; short texts count as if neutral n-grams were added.  Adding a Gumbel-distributed number to each log weight and taking the k largest
sums draws k texts without replacement, in proportion to their weights.  The random numbers
come from a hash of the id, so a run can be repeated.

Unless k is given, it is the number of texts above the log weight that best separates good
from other labelled texts; the labels used for this are not those the target model is
counted from.  NULL and empty texts have weight 0.  Texts with equal ids and weights at the
cut stay together.  Without labels of both kinds, k is the number of all texts.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.sources.tables import read_table
from layerflow.workspace import SavedTable, ship_library

TOKEN = re.compile(r"\w+|[^\w\s]+")
BUCKETS = 10_000
STANDARD_LENGTH, NEUTRAL = 1000, 50


def buckets(text: str | None) -> np.ndarray:
    """The hashed unigrams and bigrams of a text."""
    words = np.fromiter((zlib.crc32(t.encode()) for t in TOKEN.findall((text or "").lower())), np.uint64)
    return np.concatenate([words, words[:-1] * np.uint64(0x9E3779B1) + words[1:]]) % np.uint64(BUCKETS)


def draw_labels(labels: DataFrame, max_labels: int = 40_000) -> tuple[DataFrame, DataFrame]:
    """Two sets of labels (labelled_id, quality), one to count the target from and one to find the cut with.
    If there are more than ``max_labels``, about that many are drawn by a hash of the id."""
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy(F.col("doc_id").alias("labelled_id")).agg(
        F.min("quality").alias("quality")
    )
    share = min(1.0, max_labels / max(1, known.count()))
    place = F.pmod(F.xxhash64("labelled_id"), F.lit(1_000_000))
    drawn = known.where(place < int(share * 1_000_000)).limit(2 * max_labels)
    return drawn.where(place % 2 == 0), drawn.where(place % 2 == 1)


def log_ratios(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """For each bucket, the log of its share in the target over its share in all texts.  The target is the
    documents with ``quality`` 1 in the (bounded) ``labels``; the raw counts cover all texts."""
    drawn = labels.where("quality = 1").select(F.col("labelled_id").alias("good_id"))
    texts = docs.select("doc_id", "text")
    marked = texts.join(F.broadcast(drawn), texts["doc_id"] == drawn["good_id"], "left").select(
        "text", F.col("good_id").isNotNull().alias("target")
    )

    def count(batches):
        raw, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for rows in batches:
            for text, good in zip(rows["text"], rows["target"]):
                counted = np.bincount(buckets(text).astype(np.int64), minlength=BUCKETS)
                raw += counted
                if good:
                    target += counted
        yield pd.DataFrame({"bucket": np.arange(BUCKETS), "raw": raw, "target": target})

    counted = marked.mapInPandas(count, "bucket int, raw bigint, target bigint").groupBy("bucket").agg(
        F.sum("raw").alias("raw"), F.sum("target").alias("target")
    ).toPandas().set_index("bucket").reindex(range(BUCKETS), fill_value=0)
    if not counted["target"].sum():
        return np.zeros(BUCKETS)
    # Each count starts as if the target held another ten n-grams a bucket that are spread as in all texts.
    raw = (counted["raw"] + 1) / (counted["raw"].sum() + BUCKETS)
    prior = 10 * BUCKETS
    target = (counted["target"] + prior * raw) / (counted["target"].sum() + prior)
    return np.log(target / raw).to_numpy()


def log_weight(spark: SparkSession, text: Column | str, ratios: np.ndarray) -> Column:
    """The log weight of each text at standard length."""
    ship_library(spark)
    shared = spark.sparkContext.broadcast(ratios)

    @F.pandas_udf("double")
    def weigh(texts: pd.Series) -> pd.Series:
        found = (shared.value[buckets(t).astype(np.int64)] for t in texts)
        return pd.Series([STANDARD_LENGTH * float(r.sum()) / (len(r) + NEUTRAL) for r in found], dtype="float64")

    return weigh(text)


def kth_largest(values: DataFrame, k: int) -> float:
    """The k-th largest number of a column ``value``, found by counting ever narrower ranges."""
    low, high = values.agg(F.min("value"), F.max("value")).first()
    above = 0
    while low < high:
        width = (high - low) / 1000
        if low + width <= low:
            break
        cell = F.least(F.floor((F.col("value") - low) / width), F.lit(999))
        counts = values.where(F.col("value").between(low, high)).groupBy(cell.alias("cell")).agg(
            F.count(F.lit(1)).alias("n"), F.min("value").alias("low"), F.max("value").alias("high")
        )
        for r in sorted(counts.collect(), key=lambda r: -r.cell):
            if above + r.n >= k:
                low, high = r.low, r.high
                break
            above += r.n
    return low


def best_cut(weights: np.ndarray, good: np.ndarray) -> float:
    """The number between weights that splits good from other ones with the smallest sum of error rates."""
    if good.all() or not good.any():
        return -np.inf
    order = np.argsort(weights)
    weights, good = weights[order], good[order]
    wrong = np.r_[0, np.cumsum(good) / good.sum()] + np.r_[np.cumsum(~good[::-1])[::-1] / (~good).sum(), 0]
    best = np.flatnonzero(np.isclose(wrong, wrong.min()))
    bounds = np.r_[weights[0] - 1, (weights[1:] + weights[:-1]) / 2, weights[-1] + 1]
    return float(bounds[best].mean())


def resample(weighed: DataFrame, labels: DataFrame, k: int | None = None, seed: int = 29) -> DataFrame:
    """Adds ``sample_key`` (the log weight plus Gumbel noise) and ``kept`` to rows with ``doc_id`` and
    ``log_weight``.  ``labels`` is a bounded set of labels to find the cut with."""
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    keyed = SavedTable(weighed.withColumn("sample_key", F.col("log_weight") - F.log(-F.log(uniform))), "weighed").df
    if k is None:
        known = keyed.join(F.broadcast(labels), keyed["doc_id"] == labels["labelled_id"]).select("log_weight", "quality").toPandas()
        k = keyed.where(F.col("log_weight") >= best_cut(known["log_weight"].to_numpy(), known["quality"].to_numpy() == 1)).count()
    if k <= 0 or keyed.isEmpty():
        return keyed.withColumn("kept", F.lit(False))
    return keyed.withColumn("kept", F.col("sample_key") >= kth_largest(keyed.select(F.col("sample_key").alias("value")), k))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log weight of every document, and whether it is in the sample."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    target, others = draw_labels(read_table(spark, tables_dir, "labels"))
    ratios = log_ratios(docs, target)
    return resample(docs.select("doc_id", log_weight(spark, "text", ratios).alias("log_weight")), others)


def keep_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents of a quality sample."""
    target, others = draw_labels(read_table(spark, tables_dir, "labels"))
    ratios = log_ratios(docs, target)
    weighed = docs.select(F.struct(*docs.columns).alias("document"), "doc_id", log_weight(spark, "text", ratios).alias("log_weight"))
    return resample(weighed, others).where("kept").select("document.*")
