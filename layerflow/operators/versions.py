"""Versions of records over time: current snapshot, change history, daily diffs.

A version of a record is its key plus the business fields besides the key,
compared exactly (NULL equal to NULL, NaN equal to NaN).  Spark's grouping
already compares that way, so versions are plain group keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from layerflow.functions.dates import folder_date


def latest_version(df: DataFrame, key: str, fields: list[str], ts_col: str, last_seen: str = "last_seen") -> DataFrame:
    """One row per non-NULL key: the fields of its row with the latest time, plus
    that time.  ``max_by`` is a partial aggregate, so a hot key is reduced map-side."""
    picked = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max_by(F.struct(*fields), F.col(ts_col)).alias("_v"), F.max(ts_col).alias(last_seen))
    )
    return picked.select(key, *[F.col("_v")[f].alias(f) for f in fields], last_seen)


def change_history(df: DataFrame, key: str, fields: list[str], ts_col: str) -> DataFrame:
    """One row per version: first and last time seen, its row count and its number
    (1 + versions of the same key first seen strictly earlier; ties share it)."""
    versions = (
        df.where(F.col(key).isNotNull())
        .groupBy(key, *fields)
        .agg(F.min(ts_col).alias("first_seen"), F.max(ts_col).alias("last_seen"), F.count(F.lit(1)).alias("row_count"))
    )
    # After the aggregate a key has one row per version, so the window per key is small.
    w = Window.partitionBy(key).orderBy("first_seen")
    return versions.withColumn("version_no", F.rank().over(w).cast("int"))


def version_signature(fields: list[str]) -> F.Column:
    """A text that equals for equal versions: the fields as JSON, NULLs included."""
    return F.md5(F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}))


def daily_drop_diff(df: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """Compares each landing folder's snapshot with the previous folder holding rows.

    new_ids: keys found in no earlier folder; missing_ids: keys of the previous
    folder absent here; changed_ids: keys in both whose sets of versions differ.
    NULL keys count only in ``rows``.
    """
    parts = ["year", "month", "day"]
    per_folder = df.groupBy(*parts).agg(F.count(F.lit(1)).alias("rows"))
    # Folders are days of the landing calendar: a few hundred rows however large the
    # history, so numbering them in one ordered window is cheap.
    folders = per_folder.withColumn(
        "idx", F.row_number().over(Window.orderBy(folder_date(*parts))).cast("int")
    )
    keyed = (
        df.where(F.col(key).isNotNull())
        .groupBy(*parts, key)
        .agg(F.array_sort(F.collect_set(version_signature(fields))).alias("sig"))
        .join(folders.select(*parts, "idx"), parts)
    )
    # A key has one row per folder here, so the window per key is small.
    w = Window.partitionBy(key).orderBy("idx")
    neighbours = keyed.select(
        "idx", "sig", F.lag("idx").over(w).alias("before"), F.lag("sig").over(w).alias("old"), F.lead("idx").over(w).alias("after")
    )
    next_idx = F.col("idx") + 1
    here = F.struct(
        "idx", F.lit(1).alias("distinct_ids"), F.col("before").isNull().cast("int").alias("new_ids"), F.lit(0).alias("missing_ids"),
        F.coalesce((F.col("before") + 1 == F.col("idx")) & (F.col("old") != F.col("sig")), F.lit(False)).cast("int").alias("changed_ids"),
    )
    following = F.struct(
        next_idx.alias("idx"), F.lit(0).alias("distinct_ids"), F.lit(0).alias("new_ids"),
        F.coalesce(F.col("after") != next_idx, F.lit(True)).cast("int").alias("missing_ids"), F.lit(0).alias("changed_ids"),
    )
    counts = ["distinct_ids", "new_ids", "missing_ids", "changed_ids"]
    per_idx = neighbours.select(F.inline(F.array(here, following))).groupBy("idx").agg(*[F.sum(c).alias(c) for c in counts])
    return folders.join(per_idx, "idx", "left").select(
        *parts, "rows", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts]
    )


def presence_spans(df: DataFrame, key: str, day: str, max_gap: int) -> DataFrame:
    """When each non-NULL key was present: one row per series of days in which it is never absent
    for more than ``max_gap`` days in a row.  Only days on which ``df`` has any row count."""
    # One row per day of the calendar, so numbering them in one window is cheap.
    days = df.groupBy(day).agg(F.count(F.lit(1)).alias("rows")).select(
        day, F.row_number().over(Window.orderBy(day)).alias("day_no"), F.count(F.lit(1)).over(Window.partitionBy()).alias("last_no")
    )
    present = df.where(F.col(key).isNotNull()).select(key, day).distinct().join(days, day)
    w = Window.partitionBy(key).orderBy("day_no")
    begins = F.coalesce(F.col("day_no") - F.lag("day_no").over(w) - 1 > max_gap, F.lit(True))
    numbered = present.withColumn("begins", begins.cast("int")).withColumn("span_no", F.sum("begins").over(w).cast("int"))
    length = F.max("day_no") - F.min("day_no") + 1
    return numbered.groupBy(key, "span_no").agg(
        F.min(day).alias("first_day"), F.max(day).alias("last_day"), F.count(F.lit(1)).alias("days_present"),
        (length - F.count(F.lit(1))).alias("days_absent"), (F.max("last_no") - F.max("day_no") <= max_gap).alias("still_listed"),
    )


def field_changes(df: DataFrame, key: str, fields: list[str], order: list[str], keep: list[str]) -> DataFrame:
    """One row for every field in which a row differs from the row before it with the same key:
    the ``keep`` columns of the later row, ``field``, the key, ``old_value`` and ``new_value``.
    NULL equals only NULL; rows with a NULL key are left out.  A key's rows are sorted in one
    task, on disk if need be, as each one depends on the one before."""
    values = F.struct(*fields)
    before = df.where(F.col(key).isNotNull()).select(
        key, *keep, values.alias("new"), F.lag(values).over(Window.partitionBy(key).orderBy(*order)).alias("old")
    )
    pairs = F.array(*[
        F.struct(F.lit(f).alias("field"), F.col("old")[f].alias("old_value"), F.col("new")[f].alias("new_value")) for f in fields
    ])
    changed = F.filter(pairs, lambda p: ~p["old_value"].eqNullSafe(p["new_value"]))
    return before.where(F.col("old").isNotNull()).select(key, *keep, F.inline(changed))
