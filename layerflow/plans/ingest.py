"""Ingestion of landed JSON-lines files: incremental text ingest, audited scans,
and the comparison of layer row counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.functions.feed import DATE_PARTS, line_kind, parse_records, strip_bom
from layerflow.sources.landing import json_lines_scan, read_landed_lines
from layerflow.streaming.readers import json_schema_as_text, load_or_save_schema
from layerflow.streaming.sinks import BATCH, append_stream


def incremental_json_ingest(
    spark: SparkSession, landing_path: str, target_table: str, checkpoint_location: str, schema_location: str,
    fields: list[str] | None = None,
) -> DataFrame:
    """Ingests only landed files not yet seen, every field as text.

    The schema (the business fields as text, then ``_rescued_data``) is saved at
    ``schema_location`` on the first run and reused afterwards, so keys that appear
    later go to ``_rescued_data`` instead of becoming columns."""
    schema = load_or_save_schema(spark, schema_location, lambda: json_schema_as_text(spark, landing_path, fields))
    names = [f.name for f in schema.fields if f.name != "_rescued_data"]
    lines = read_landed_lines(spark, landing_path, stream=True)
    recs = parse_records(lines, keep=DATE_PARTS, fields=names).select(*names, "_rescued_data", *DATE_PARTS)
    append_stream(recs, target_table, checkpoint_location)
    return spark.table(target_table).drop(BATCH)


def audited_json_lines_scan(spark: SparkSession, landing_path: str) -> DataFrame:
    """The inferred-schema scan of a landing folder with ``ingestion_time`` (the time
    of the read) and ``source_file`` (the full path of each row's file)."""
    scan = json_lines_scan(spark, landing_path, with_source_file=True)
    data = [c for c in scan.columns if c != "source_file"]
    return scan.withColumn("ingestion_time", F.current_timestamp()).select(*data, "ingestion_time", "source_file")


def layer_row_counts(spark: SparkSession, landing_path: str, silver_table: str) -> DataFrame:
    """Rows in the raw landing files (non-blank lines) and in silver, from batch reads."""
    bronze = read_landed_lines(spark, landing_path).where(line_kind(strip_bom("value")) != "blank").select(
        F.lit("bronze").alias("layer")
    )
    spark.catalog.refreshTable(silver_table)
    silver = spark.table(silver_table).select(F.lit("silver").alias("layer"))
    return bronze.unionByName(silver).groupBy("layer").agg(F.count(F.lit(1)).alias("rows"))
