"""Catalog tables stored as Parquet: create, replace, constrained and partitioned writes."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _namespace(table_name: str) -> str | None:
    parts = table_name.split(".")
    return ".".join(parts[:-1]) if len(parts) > 1 else None


def create_table_if_absent(
    spark: SparkSession, table_name: str, schema: str, location: str | None = None,
    partition_by: list[str] | None = None,
) -> None:
    """Creates the table (and its namespace) from a column definition such as
    ``"id string, total bigint"`` unless it exists; an existing table is left alone.
    Without a location the table gets a new folder under the shared work folder."""
    ddl = schema.strip()
    if ddl.startswith("(") and ddl.endswith(")"):
        ddl = ddl[1:-1]
    if not ddl.strip():
        raise ValueError("a table needs at least one column")
    ns = _namespace(table_name)
    if ns and not spark.catalog.databaseExists(ns):
        from layerflow.workspace import shared_root

        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {ns} LOCATION '{shared_root(spark)}/namespaces/{ns}.db'")
    if spark.catalog.tableExists(table_name):
        return
    if location is None:
        from layerflow.workspace import new_run_folder

        location = new_run_folder(spark, "table-" + table_name.replace(".", "-"))
    parts = [f"CREATE TABLE IF NOT EXISTS {table_name} ({ddl}) USING parquet"]
    if partition_by:
        parts.append("PARTITIONED BY (" + ", ".join(partition_by) + ")")
    if location:
        parts.append(f"LOCATION '{location}'")
    spark.sql(" ".join(parts))


def replace_table(
    spark: SparkSession, table_name: str, schema: str, location_root: str | None = None,
    partition_by: list[str] | None = None,
) -> str | None:
    """Resets a table to empty with the given columns, discarding its rows.

    The old table is dropped and the new one gets a fresh folder under
    ``location_root`` (a managed table when it is None), so no old file can
    reappear in it.  Streams that wrote the old table must restart from a new
    checkpoint.  Returns the new table's location."""
    spark.sql(f"DROP TABLE IF EXISTS {table_name}")
    location = f"{location_root.rstrip('/')}/v-{uuid.uuid4().hex[:12]}" if location_root else None
    create_table_if_absent(spark, table_name, schema, location, partition_by)
    return location


def enforce_not_null(df: DataFrame, required: list[str], table_name: str = "table") -> DataFrame:
    """Fails the write, at run time, when a required column holds NULL."""
    checked = {}
    for c in required:
        msg = f"NOT NULL constraint violated: column {c} of {table_name} is NULL"
        checked[c] = F.when(F.col(c).isNull(), F.raise_error(F.lit(msg)).cast(df.schema[c].dataType)).otherwise(F.col(c))
    return df.withColumns(checked)


def append_checked(spark: SparkSession, df: DataFrame, table_name: str, required: list[str]) -> None:
    """Appends ``df`` to a table, failing without adding rows if a required column
    holds NULL.  The check runs in the same job as the write; a failed job commits
    no files, so the table is unchanged."""
    target_cols = spark.table(table_name).columns
    enforce_not_null(df, required, table_name).select(*target_cols).write.mode("append").insertInto(table_name)
    spark.catalog.refreshTable(table_name)


def write_partitioned(df: DataFrame, path: str, partition_by: list[str], mode: str = "overwrite") -> None:
    """Writes ``df`` as Parquet laid out in one folder per partition value, with
    dynamic partition overwrite so that only the partitions present are replaced.
    A rebalance on the partition columns groups each folder's rows into few files,
    and adaptive execution splits a folder that holds a large share of the rows."""
    (
        df.hint("rebalance", *partition_by)
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )
