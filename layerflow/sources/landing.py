"""Readers of the landing zone: JSON-lines files under year=/month=/day= folders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from layerflow.functions.feed import (
    DATE_PARTS, FEED_FIELDS, JSON_NUMBER, is_one_value, json_kinds, line_kind, quote_numbers, record_of, strip_bom,
)

_PARTITIONS_AS_TEXT = ", ".join(f"{p} string" for p in DATE_PARTS)


def read_landed_lines(
    spark: SparkSession, path: str, stream: bool = False, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Every line of every landed file.

    Columns: source_file (full path), year, month, day (folder text, never retyped),
    split_start (byte offset of the part of the file that holds the line) and value (the
    line as landed, but for a byte-order mark that begins a file).  Spark reads large files in parts, so
    a file's size is not limited by one task; ``with_line_order`` keeps track of the order of lines.
    """
    reader = spark.readStream if stream else spark.read
    reader = reader.format("text").option("lineSep", "\n").schema(f"value string, {_PARTITIONS_AS_TEXT}")
    if stream and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path).select(
        F.col("_metadata.file_path").alias("source_file"), *DATE_PARTS,
        F.col("_metadata.file_block_start").alias("split_start"), "value",
    )


def with_line_order(lines: DataFrame) -> DataFrame:
    """Adds ``line_order``.  Lines just read, before any shuffle, are in file order when sorted
    by source_file, split_start and line_order.  In a stream, call this on each micro-batch."""
    return lines.withColumn("line_order", F.monotonically_increasing_id())


def classify_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Adds ``line_kind``: 'blank', 'record' or 'bad'."""
    return lines.withColumn("line_kind", line_kind(strip_bom(value_col)))


def json_lines_scan(spark: SparkSession, path: str, with_source_file: bool = False) -> DataFrame:
    """Batch read of a JSON-lines landing folder with an inferred schema.

    The schema is inferred by Spark's JSON reader with primitive values as text, so
    fields written sometimes as numbers and sometimes as strings load alike, while
    arrays and objects keep their structure.  Lines are then parsed with that
    schema; lines that are not one JSON object (after a leading byte-order mark)
    give no row.  The feed fields come first in feed order, then other inferred
    fields (scalars before arrays and objects), then the date folders as zero-padded text.
    """
    bad = "_corrupt_record"
    inferred = (
        spark.read.option("primitivesAsString", "true").option("columnNameOfCorruptRecord", bad).json(path).schema
    )
    data_fields = [f for f in inferred.fields if f.name not in DATE_PARTS and f.name != bad]
    others = [f for f in data_fields if f.name not in FEED_FIELDS]
    extra = [f.name for f in sorted(others, key=lambda f: isinstance(f.dataType, (ArrayType, StructType)))]
    schema = StructType([f for f in data_fields])
    for f in FEED_FIELDS:
        if f not in schema.fieldNames():
            schema = schema.add(f, "string")
    clean = strip_bom("value")
    lines = read_landed_lines(spark, path)
    records = lines.select(F.explode(record_of(clean)).alias("r"), *DATE_PARTS, "source_file")
    audit = ["source_file"] if with_source_file else []

    def value(name: str) -> Column:
        text, data_type = F.col("r")[name], schema[name].dataType
        nested = isinstance(data_type, (ArrayType, StructType))
        return (F.from_json(quote_numbers(text), data_type) if nested else text).alias(name)

    return records.select(*[value(f) for f in FEED_FIELDS + extra], *DATE_PARTS, *audit)


def declared_schema_scan(spark: SparkSession, path: str, schema: StructType, partition_by: list[str]) -> DataFrame:
    """Batch read of a JSON-lines landing folder with a declared schema.

    Declared doubles take a JSON number, or the number a numeric JSON string spells;
    declared strings take a string's text or a number as written; anything else is
    NULL.  Undeclared keys are ignored and lines that are not JSON objects give no
    row.  Partition columns come from the folder names as text.
    """
    lines = read_landed_lines(spark, path)
    clean = strip_bom("value")
    data_fields = [f for f in schema.fields if f.name not in partition_by]
    records = lines.select(F.explode(record_of(clean)).alias("r"), json_kinds(clean).alias("kinds"), *DATE_PARTS)
    cols = []
    for f in data_fields:
        text, kind, dtype = F.col("r")[f.name], F.col("kinds")[f.name], f.dataType.simpleString()
        if dtype == "double":
            value = F.when(text.rlike(JSON_NUMBER), text.try_cast("double"))
        elif dtype == "string":
            value = F.when(~(kind.startswith("ARRAY") | kind.startswith("OBJECT") | (kind == "BOOLEAN")), text)
        else:
            value = text.try_cast(dtype)
        cols.append(value.cast(dtype).alias(f.name))
    return records.select(*cols, *[F.col(p).cast(schema[p].dataType).alias(p) for p in partition_by])


def json_array_scan(spark: SparkSession, path: str, fields_ddl: str) -> DataFrame:
    """Batch read of files that each hold one JSON array of records.

    Files that are not one complete array (cut-short bodies) and empty arrays give
    no rows; every element of a complete array gives one row.
    """
    files = spark.read.format("text").option("wholetext", "true").load(path)
    body = strip_bom("value")
    elements = F.when(body.rlike(r"^\s*\[") & is_one_value(body), F.from_json(body, f"array<struct<{fields_ddl}>>"))
    return files.select(F.explode(elements).alias("r")).select("r.*")
