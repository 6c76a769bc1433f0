"""Stateful streaming operators: deduplication and running aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame

from layerflow.operators.aggregates import grouped_metrics


def stream_dedup(df: DataFrame, merge_key: str | list[str], order_col: str | None = None) -> DataFrame:
    """Deduplicates a stream on its key across micro-batches and restarts: the
    earliest batch wins and an emitted key is never emitted again.  The state holds
    every key seen; for very large key sets prefer deduplicating within each batch
    and letting an insert-only merge on the same key handle history."""
    keys = [merge_key] if isinstance(merge_key, str) else list(merge_key)
    if order_col:
        keys.append(order_col)
    return df.dropDuplicates(keys)


def stream_running_aggregate(df: DataFrame, agg_by, metrics) -> DataFrame:
    """Grouped metrics over a stream; written in update mode, each micro-batch emits
    the cumulative value of every group it touched."""
    return grouped_metrics(df, agg_by, metrics)
