"""Row-level transforms.  All are narrow (no shuffle) and use built-in expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerflow.functions import cleaning
from layerflow.functions.dates import utc_date
from layerflow.functions.hashing import hashed_columns, row_hash_of


def audit_columns(df: DataFrame, now: Column | None = None) -> DataFrame:
    """Adds ``ingestion_time`` (the time of the read, one value per query or
    micro-batch) and ``source_file`` (full path of the input file).  Apply right
    after a file scan: the hidden file metadata is gone after an aggregate."""
    now = F.current_timestamp() if now is None else now
    return df.withColumns({"ingestion_time": now, "source_file": F.col("_metadata.file_path")})


def add_row_hash(df: DataFrame, column_name: str = "row_hash", columns: list[str] | None = None) -> DataFrame:
    """Adds the change hash: MD5 of the columns joined by ``||``, NULLs skipped.
    By default the columns are every non-audit, non-date-part column in order."""
    cols = hashed_columns(df, column_name) if columns is None else list(columns)
    return df.withColumn(column_name, row_hash_of(cols))


def _as_list(columns: str | list[str] | None) -> list[str]:
    if columns is None:
        return []
    return [columns] if isinstance(columns, str) else list(columns)


def require_not_null(df: DataFrame, columns: str | list[str]) -> DataFrame:
    """Drops rows with NULL in any listed column.  NaN and empty text are not NULL."""
    cols = _as_list(columns)
    if not cols:
        return df
    cond = F.col(cols[0]).isNotNull()
    for c in cols[1:]:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def clean_phone(df: DataFrame, column_name: str, new_column_name: str) -> DataFrame:
    """Adds the phone's ASCII digits as a long; the original column stays."""
    return df.withColumn(new_column_name, cleaning.phone_digits(F.col(column_name)))


def clean_url(df: DataFrame, column_name: str, new_column_name: str) -> DataFrame:
    """Adds the trimmed, lower-cased website with characters outside a-z 0-9 . - / :
    deleted; the original column stays because the cleaning is lossy."""
    return df.withColumn(new_column_name, cleaning.clean_url(F.col(column_name)))


def standardize_dates(
    df: DataFrame, partition_col: str | list[str] | None = None, event_ts_col: str | None = None,
    date_col: str = "event_date",
) -> DataFrame:
    """Derives the UTC calendar date of an event time column.  Values that are not
    valid times give NULL.  Without an event time column the input is returned."""
    if not event_ts_col:
        return df
    ts = F.col(event_ts_col)
    if dict(df.dtypes)[event_ts_col] not in ("timestamp", "timestamp_ntz"):
        ts = ts.try_cast("timestamp")
    name = partition_col if isinstance(partition_col, str) and partition_col else date_col
    return df.withColumn(name, utc_date(ts))


def late_data_filter(
    df: DataFrame, event_ts_col: str, watermark_days: int, as_of: dt.date | str | None = None
) -> DataFrame:
    """Keeps rows whose event time falls on a UTC date on or after
    ``as_of - watermark_days`` (``as_of`` defaults to today).  NULL times are dropped.
    Stateless, so it serves batch and streaming input alike."""
    as_of_col = utc_date(F.current_timestamp()) if as_of is None else F.lit(str(as_of)).cast("date")
    first = F.date_sub(as_of_col, int(watermark_days))
    if dict(df.dtypes)[event_ts_col] == "timestamp":  # a plain comparison, which reaches the Parquet scan
        return df.where(F.col(event_ts_col) >= F.timestamp_micros(F.unix_date(first).cast("bigint") * 86_400_000_000))
    return df.where(utc_date(F.col(event_ts_col)) >= first)
