"""Grouped metrics and deduplication.

All of these aggregate with partial (map-side) aggregation, so a key that holds a
large share of the rows is collapsed before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The metric functions a configuration may name.
METRIC_FUNCTIONS = {"count": F.count, "sum": F.sum, "avg": F.avg, "min": F.min, "max": F.max}


def metric_function(name: str):
    fn = METRIC_FUNCTIONS.get(str(name).strip().lower())
    if fn is None:
        raise ValueError(f"unsupported aggregate function {name!r}; use one of {sorted(METRIC_FUNCTIONS)}")
    return fn


def grouped_metrics(df: DataFrame, agg_by: str | list[str] | None = None, metrics=None) -> DataFrame:
    """Groups by ``agg_by`` and computes ``(alias, column, function)`` metrics.

    NULL inputs are ignored and NULL keys form their own group.  With no keys or no
    metrics the input is returned unchanged (there is no global aggregate).
    """
    keys = [agg_by] if isinstance(agg_by, str) else list(agg_by or [])
    metrics = list(metrics or [])
    exprs = []
    for m in metrics:
        alias, column, function = m
        exprs.append(metric_function(function)(F.col(column)).alias(alias))
    if not keys or not exprs:
        return df
    return df.groupBy(*keys).agg(*exprs)


def dedup_by_key(df: DataFrame, merge_key: str | list[str], order_col: str | None = None) -> DataFrame:
    """Keeps one arbitrary row per key value (NULL is one value).  A second column
    only widens the key; it does not choose the latest row."""
    keys = [merge_key] if isinstance(merge_key, str) else list(merge_key)
    if order_col:
        keys.append(order_col)
    return df.dropDuplicates(keys)


def dedup_by_key_pair(df: DataFrame, merge_key: str, order_col: str) -> DataFrame:
    return dedup_by_key(df, merge_key, order_col)


def earliest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the row with the smallest ``order`` tuple.  Uses ``min_by``,
    a partial aggregate, so hot keys are reduced map-side rather than sorted in one
    task as a window would."""
    rest = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(
        F.min_by(F.struct(*rest), F.struct(*order)).alias("_row")
    )
    return picked.select(*keys, "_row.*").select(*df.columns)


def approx_distinct(df: DataFrame, keys: list[str], column: str, alias: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL values per group, as a double.
    With ``rsd=0.01`` the standard error is 1%, so estimates stay well within 5%."""
    return df.groupBy(*keys).agg(F.approx_count_distinct(column, rsd).cast("double").alias(alias))
