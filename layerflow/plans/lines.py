"""Jobs over landed feed lines (the ``feed_lines`` table: one row per line of a
landed JSON-lines file, with its file, folder and line number)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.functions.dates import folder_date
from layerflow.functions.feed import (
    FEED_FIELDS, SILVER_FIELDS, VERSION_FIELDS, json_kinds, line_kind, parse_records, record_of, rescued_by_schema, strip_bom,
)
from layerflow.functions.hashing import row_hash_of
from layerflow.operators.versions import field_changes
from layerflow.sources.schemas import declaration_from_rows, load_declared_schema
from layerflow.sources.tables import read_table

LINES = "feed_lines"


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LINES)


def row_hash(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Change hash of every record line: MD5 of the silver business fields and the
    rescued fields joined by ``||`` (NULLs skipped).  ``columns`` may replace the
    default column list."""
    parsed = parse_records(lines(spark, tables_dir), keep=["line_id"])
    cols = columns if columns is not None else SILVER_FIELDS + ["_rescued_data"]
    return parsed.select("line_id", row_hash_of(cols).alias("row_hash"))


def rescued_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per record line, the fields that do not fit the declared bronze columns."""
    decl = declaration_from_rows(read_table(spark, tables_dir, "declared_schemas"), "bronze", "breweries")
    schema, partition_by = load_declared_schema(decl)
    declared = {f.name: f.dataType.simpleString() for f in schema.fields if f.name not in partition_by}
    clean = strip_bom("value")
    recs = lines(spark, tables_dir).select("line_id", json_kinds(clean).alias("kinds"), F.explode(record_of(clean)).alias("record"))
    return recs.select("line_id", rescued_by_schema(F.col("record"), F.col("kinds"), declared).alias("_rescued_data"))


def field_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of a brewery's fields between two landed records in a row, also back to an earlier value."""
    recs = parse_records(lines(spark, tables_dir)).withColumn("changed_on", folder_date())
    changes = field_changes(
        recs, "id", VERSION_FIELDS, ["changed_on", "source_file", "line_no", "line_id"], ["line_id", "changed_on"]
    )
    return changes.select("line_id", "field", "id", "old_value", "new_value", "changed_on")


def landing_file_accounting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: lines, blank, records, bad, repeated lines and records
    without an id.  lines = blank + records + bad."""
    clean = strip_bom("value")
    df = lines(spark, tables_dir).select(
        "source_file", "value", line_kind(clean).alias("kind"),
        F.get_json_object(clean, "$.id").alias("id"),
    )
    return df.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("kind") == "blank", 1)).alias("blank"),
        F.count(F.when(F.col("kind") == "record", 1)).alias("records"),
        F.count(F.when(F.col("kind") == "bad", 1)).alias("bad"),
        (F.count(F.lit(1)) - F.countDistinct("value")).alias("repeated"),
        F.count(F.when((F.col("kind") == "record") & F.col("id").isNull(), 1)).alias("null_ids"),
    )


def schema_drift_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every top-level key found in landed records, and every feed field even if
    never found: how many records have it, and the first folder that had it."""
    clean = strip_bom("value")
    recs = lines(spark, tables_dir).select(
        F.date_format(folder_date(), "yyyy-MM-dd").alias("folder"), F.explode(record_of(clean)).alias("record")
    ).select("folder", F.map_keys("record").alias("keys"))
    # The number of records is one scalar; it is computed first and used as a literal.
    total = recs.count()
    found = (
        recs.select("folder", F.explode(F.array_distinct("keys")).alias("field"))
        .groupBy("field")
        .agg(F.count(F.lit(1)).alias("records_with"), F.min("folder").alias("first_folder"))
    )
    declared = spark.createDataFrame([(f,) for f in FEED_FIELDS], "field string")
    fields = found.join(declared.withColumn("declared", F.lit(True)), "field", "full_outer")
    return fields.select(
        "field",
        F.coalesce("declared", F.lit(False)).alias("declared"),
        F.coalesce("records_with", F.lit(0)).cast("bigint").alias("records_with"),
        (F.lit(total) - F.coalesce("records_with", F.lit(0))).cast("bigint").alias("records_without"),
        "first_folder",
    )


_CLEAN_SQL = "CASE WHEN starts_with(value, chr(65279)) THEN substr(value, 2) ELSE value END"
_KIND_SQL = f"""CASE WHEN regexp_matches({_CLEAN_SQL}, '^\\s*$') THEN 'blank'
     WHEN json_valid({_CLEAN_SQL}) AND starts_with(ltrim({_CLEAN_SQL}), '{{') THEN 'record' ELSE 'bad' END"""

# DuckDB statement for the per-file accounting of landed lines.
LANDING_FILE_ACCOUNTING_SQL = f"""
WITH l AS (SELECT source_file, value, {_KIND_SQL} AS kind, {_CLEAN_SQL} AS c FROM feed_lines)
SELECT source_file, count(*) AS lines,
  count(*) FILTER (WHERE kind = 'blank') AS blank,
  count(*) FILTER (WHERE kind = 'record') AS records,
  count(*) FILTER (WHERE kind = 'bad') AS bad,
  count(*) - count(DISTINCT value) AS repeated,
  count(*) FILTER (WHERE kind = 'record'
                   AND json_extract_string(CASE WHEN kind = 'record' THEN c END, '$.id') IS NULL) AS null_ids
FROM l GROUP BY source_file
"""
