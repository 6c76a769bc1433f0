"""Quality checks, exact repeats and quarantine of rejected rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.functions.cleaning import phone_digit_count
from layerflow.operators.tables import create_table_if_absent
from layerflow.sources.schemas import column_ddl


def exact_repeats(df: DataFrame, copies: str = "copies") -> DataFrame:
    """Distinct rows that occur more than once, over all columns (NULL equal to
    NULL, NaN to NaN), with their number of occurrences."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(copies)).where(F.col(copies) > 1)


def quality_counts(df: DataFrame, by: list[str]) -> DataFrame:
    """Per group: rows, NULL ids, exact repeats (rows minus distinct rows), NULL
    states, unusable phones, missing and implausible coordinates.

    One shuffle: rows are first grouped on all columns (repeats collapse map-side),
    and every check is a function of those columns."""
    grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    n = F.col("_n")

    def rows_where(cond: Column) -> Column:
        return F.sum(F.when(cond, n).otherwise(0))

    lat, lon = F.col("latitude"), F.col("longitude")
    missing = lat.isNull() | lon.isNull() | F.isnan(lat) | F.isnan(lon)
    digits = phone_digit_count(F.col("phone"))
    bad = ~missing & ((lat < -90) | (lat > 90) | (lon < -180) | (lon > 180) | ((lat == 0) & (lon == 0)))
    return grouped.groupBy(*by).agg(
        F.sum(n).alias("rows"),
        rows_where(F.col("id").isNull()).alias("null_ids"),
        F.sum(n - 1).alias("repeated_rows"),
        rows_where(F.col("state").isNull()).alias("null_states"),
        rows_where(F.col("phone").isNotNull() & ((digits == 0) | (digits > 19))).alias("unusable_phones"),
        rows_where(missing).alias("missing_coords"),
        rows_where(bad).alias("bad_coords"),
    )


def split_valid(df: DataFrame, required: list[str]) -> tuple[DataFrame, DataFrame]:
    """(valid, rejected): rejected rows have NULL in a required column and carry an
    ``error_reason`` naming the first failed check."""
    reason = None
    for c in required:
        cond = F.col(c).isNull()
        msg = F.lit(f"null_{c}")
        reason = F.when(cond, msg) if reason is None else reason.when(cond, msg)
    tagged = df.withColumn("error_reason", reason)
    valid = tagged.where(F.col("error_reason").isNull()).drop("error_reason")
    rejected = tagged.where(F.col("error_reason").isNotNull())
    return valid, rejected


def append_rows(spark: SparkSession, rows: DataFrame, table: str) -> None:
    """Appends rows to a table, which is created on first use and laid out like them."""
    create_table_if_absent(spark, table, column_ddl(rows.schema, not_null=False))
    rows.select(*spark.table(table).columns).write.mode("append").insertInto(table)
    spark.catalog.refreshTable(table)


def quarantine(spark: SparkSession, rejected: DataFrame, quarantine_table: str, now: Column | None = None) -> None:
    """Appends rejected rows, with ``error_reason`` and ``ingestion_time``, to the quarantine table."""
    append_rows(spark, rejected.withColumn("ingestion_time", F.current_timestamp() if now is None else now), quarantine_table)
