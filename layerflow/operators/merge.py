"""Insert-only merges: the anti join that finds new rows, and its append.

Parquet tables have no MERGE, so a merge is an anti join of the source against
the target's key columns followed by an append.  It never updates or deletes.
Re-running it with the same non-NULL keys adds nothing; it assumes one writer
per target at a time, as readers may see a partial append.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.workspace import SavedTable


def _keys(join_cols: str | list[str]) -> list[str]:
    keys = [join_cols] if isinstance(join_cols, str) else list(join_cols)
    if not keys:
        raise ValueError("a merge needs at least one key column")
    return keys


def new_rows_anti_join(source: DataFrame, target: DataFrame, join_cols: str | list[str]) -> DataFrame:
    """Source rows with no target row equal on every key column (plain ``=``, so a
    NULL key never matches and such rows are always returned).  Source repeats are
    kept.  Only the key columns of the target are read.

    Rows with a NULL key bypass the join, so they neither meet in one join task nor
    cost a lookup.  If the schema rules NULL keys out, the source is read only once.  The target's keys are joined as they are: without an aggregate between
    shuffle and join, adaptive skew-join handling can split a hot key.  They are never broadcast, as they would pass through
    the driver again for every merge into a growing target.
    """
    keys = _keys(join_cols)
    nullable = [k for k in keys if source.schema[k].nullable]
    if not nullable:
        return source.join(target.select(*keys).hint("merge"), keys, "left_anti")
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    target_keys = target.select(*keys).where(~any_null)
    matched_side = source.where(~any_null).join(target_keys.hint("merge"), keys, "left_anti")
    return source.where(any_null).unionByName(matched_side)


def merge_insert_batch(spark: SparkSession, df: DataFrame, target_table: str, join_cols: str | list[str]) -> DataFrame:
    """Appends the rows of ``df`` whose key is absent from ``target_table``.

    The source is not deduplicated: a new key is inserted as often as it occurs.
    Columns are matched to the target by name.  Returns the rows appended (lazy).
    """
    spark.catalog.refreshTable(target_table)
    target = spark.table(target_table)
    new = new_rows_anti_join(df, target, join_cols)
    new = new.select(*[F.col(c) for c in target.columns])
    new.write.mode("append").insertInto(target_table)
    spark.catalog.refreshTable(target_table)
    return new


class KnownKeys:
    """The distinct keys of a target that one writer merges into again and again, kept in a table of their own."""

    def __init__(self, spark: SparkSession, target_table: str, join_cols: str | list[str]):
        self._spark, self._target, self._keys = spark, target_table, _keys(join_cols)
        spark.catalog.refreshTable(target_table)
        self._table = SavedTable(self._of(spark.table(target_table)), "known-keys")

    def _of(self, rows: DataFrame) -> DataFrame:
        """Keys with a NULL never match and aren't kept."""
        return rows.select(*self._keys).dropna().distinct()

    def merge(self, df: DataFrame) -> None:
        """Appends the rows of ``df`` whose key is absent from the target, as ``merge_insert_batch`` does."""
        schema = self._table.df.schema
        known = self._spark.read.schema(schema).parquet(self._table.path)
        new = SavedTable(new_rows_anti_join(df, known, self._keys), "merge-new")
        new.df.select(*self._spark.table(self._target).columns).write.mode("append").insertInto(self._target)
        added = self._of(new.df).select(*[F.col(f.name).cast(f.dataType) for f in schema])
        added.write.mode("append").parquet(self._table.path)
        new.discard()

    def discard(self) -> None:
        self._table.discard()
