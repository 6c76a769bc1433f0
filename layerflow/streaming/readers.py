"""Streaming sources: a folder of files, or the appends to a catalog table."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from layerflow.functions.feed import DATE_PARTS


def read_stream(
    spark: SparkSession, format: str = "parquet", path: str | None = None, table: str | None = None,
    options: dict | None = None, schema: StructType | str | None = None,
) -> DataFrame:
    """A stream over the files under ``path`` (in any format, with options) or over
    the rows appended to ``table``.  The path wins when both are given; giving
    neither raises ``ValueError`` before anything runs.  File streams need a schema;
    when none is given it is taken from the files present now."""
    if path is None and table is None:
        raise ValueError("read_stream needs a path or a table")
    reader = spark.readStream.options(**(options or {}))
    if path is not None:
        if schema is None:
            schema = spark.read.format(format).options(**(options or {})).load(path).schema
        return reader.format(format).schema(schema).load(path)
    return reader.table(table)


def json_schema_as_text(spark: SparkSession, path: str, fields: list[str] | None = None) -> StructType:
    """The schema of a JSON-lines folder with every field typed as text.

    With ``fields`` (the declared business fields) the column list is fixed: those
    fields in the given order, then ``_rescued_data`` for everything else.  Without
    it, the field names are discovered from the files."""
    if fields is None:
        inferred = spark.read.option("primitivesAsString", "true").json(path).schema
        fields = sorted(f.name for f in inferred.fields if f.name not in DATE_PARTS and f.name != "_corrupt_record")
    schema = StructType()
    for f in fields:
        schema = schema.add(f, "string")
    return schema.add("_rescued_data", "string")


def load_or_save_schema(spark: SparkSession, schema_location: str, infer) -> StructType:
    """The schema kept at ``schema_location``; inferred and saved on the first run so
    that later runs keep it even when the files drift."""
    jvm = spark.sparkContext._jvm
    hconf = spark.sparkContext._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(schema_location.rstrip("/") + "/schema.json")
    fs = target.getFileSystem(hconf)
    if fs.exists(target):
        stream = fs.open(target)
        try:
            text = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return StructType.fromJson(json.loads(text))
    schema = infer()
    out = fs.create(target, False)
    try:
        out.write(bytearray(schema.json().encode("utf-8")))
    finally:
        out.close()
    return schema
