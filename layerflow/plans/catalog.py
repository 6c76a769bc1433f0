"""Jobs that manage catalog tables from declared layer schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.operators import tables
from layerflow.sources.schemas import column_ddl, declaration_from_rows, load_declared_schema
from layerflow.sources.tables import read_table
from layerflow.workspace import new_run_folder, unique_name

# Spark type names and the declared names they are reported as.
_DECLARED_NAME = {"string": "string", "double": "double", "bigint": "long", "timestamp": "timestamp"}


def declared(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "declared_schemas")


def layer_schema_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the feed, bronze and silver declarations of the brewery table disagree."""
    d = declared(spark, tables_dir).where(F.col("table_name") == "breweries")
    layers = ["feed", "bronze", "silver"]
    wide = (
        d.where(F.col("layer").isin(layers))
        .groupBy("column_name")
        .pivot("layer", layers)
        .agg(F.first("data_type"))
    )
    return wide.select(
        "column_name",
        *[F.col(x).isNotNull().alias(f"in_{x}") for x in layers],
        *[F.col(x).alias(f"{x}_type") for x in layers],
    )


def _table_columns(spark: SparkSession, table_name: str) -> DataFrame:
    fields = spark.table(table_name).schema.fields
    rows = [(i + 1, f.name, _DECLARED_NAME.get(f.dataType.simpleString(), f.dataType.simpleString())) for i, f in enumerate(fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


def create_table_if_absent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creates the silver brewery table from its declaration, then asks again with
    the gold declaration, which must change nothing.  Returns the table's columns."""
    decl = declared(spark, tables_dir)
    silver, _ = load_declared_schema(declaration_from_rows(decl, "silver", "breweries"))
    gold, gold_parts = load_declared_schema(declaration_from_rows(decl, "gold", "breweries_by_state"))
    name = f"{unique_name('silver')}.breweries"
    root = new_run_folder(spark, "tables")
    tables.create_table_if_absent(spark, name, column_ddl(silver), f"{root}/silver")
    tables.create_table_if_absent(spark, name, column_ddl(gold), f"{root}/gold", gold_parts)
    return _table_columns(spark, name)


def replace_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replaces a table holding every landed record by an empty gold-shaped table."""
    decl = declared(spark, tables_dir)
    gold, _ = load_declared_schema(declaration_from_rows(decl, "gold", "breweries_by_state"))
    name = f"{unique_name('gold')}.breweries_by_state"
    root = new_run_folder(spark, "tables")
    recs = read_table(spark, tables_dir, "feed_records")
    tables.create_table_if_absent(spark, name, column_ddl(recs.schema), f"{root}/before")
    recs.write.mode("append").insertInto(name)
    tables.replace_table(spark, name, column_ddl(gold, not_null=False), root)
    return spark.table(name)


def not_null_constraint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A write with NULL ids is rejected whole; a write of the rows with ids passes."""
    recs = read_table(spark, tables_dir, "feed_records")
    name = f"{unique_name('bronze')}.breweries"
    tables.create_table_if_absent(spark, name, column_ddl(recs.schema), new_run_folder(spark, "tables"))
    try:
        tables.append_checked(spark, recs, name, ["id"])
    except Exception as e:  # the whole write fails, adding no rows
        if "NOT NULL constraint violated: column id" not in str(e):
            raise
    else:
        raise AssertionError("a write with NULL ids was accepted")
    tables.append_checked(spark, recs.where(F.col("id").isNotNull()), name, ["id"])
    return spark.table(name)


def partitioned_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lays the landed records out by year, month and day and reads them back."""
    recs = read_table(spark, tables_dir, "feed_records")
    path = new_run_folder(spark, "partitioned")
    tables.write_partitioned(recs, path, ["year", "month", "day"])
    back = spark.read.schema(recs.schema).parquet(path)
    return back.select(*recs.columns)


# DuckDB statement comparing the layer declarations.
LAYER_SCHEMA_DIFF_SQL = """
SELECT column_name,
  bool_or(layer = 'feed') AS in_feed, bool_or(layer = 'bronze') AS in_bronze, bool_or(layer = 'silver') AS in_silver,
  max(data_type) FILTER (WHERE layer = 'feed') AS feed_type,
  max(data_type) FILTER (WHERE layer = 'bronze') AS bronze_type,
  max(data_type) FILTER (WHERE layer = 'silver') AS silver_type
FROM declared_schemas WHERE table_name = 'breweries' AND layer IN ('feed', 'bronze', 'silver')
GROUP BY column_name
"""

CREATE_TABLE_IF_ABSENT_SQL = """
SELECT CAST(position AS INTEGER) AS position, column_name, data_type FROM declared_schemas
WHERE layer = 'silver' AND table_name = 'breweries'
"""

NOT_NULL_CONSTRAINT_SQL = "SELECT * FROM feed_records WHERE id IS NOT NULL"

PARTITIONED_TABLE_SQL = "SELECT * FROM feed_records"
