"""Declared layer schemas.

A declaration is either a bare ``StructType`` JSON object or a wrapper
``{"partition_by": [...], "schema": {...}}``.  Declarations may also be stored
as rows of a ``declared_schemas`` table (layer, table_name, position,
column_name, data_type, nullable, partition_key); such a table is small
configuration, so building a schema from it reads a few dozen rows.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Declared type names and the Spark types they stand for.
DECLARED_TYPES = {"string": "string", "double": "double", "long": "bigint", "timestamp": "timestamp"}


def load_declared_schema(declaration: str | dict) -> tuple[StructType, list[str]]:
    """(schema, partition columns) from a declaration in either shape."""
    obj = json.loads(declaration) if isinstance(declaration, str) else declaration
    if "schema" in obj and obj.get("type") != "struct":
        return StructType.fromJson(obj["schema"]), list(obj.get("partition_by", []))
    return StructType.fromJson(obj), []


def declaration_from_rows(declared: DataFrame, layer: str, table_name: str) -> dict:
    """The wrapper-shape declaration of one layer's table from declared_schemas rows."""
    rows = (
        declared.where((F.col("layer") == layer) & (F.col("table_name") == table_name))
        .orderBy("position")
        .select("column_name", "data_type", "nullable", "partition_key")
        .collect()
    )
    if not rows:
        raise ValueError(f"no declared columns for {layer}.{table_name}")
    fields = [
        {"name": r.column_name, "type": _spark_type_name(r.data_type), "nullable": bool(r.nullable), "metadata": {}}
        for r in rows
    ]
    return {
        "partition_by": [r.column_name for r in rows if r.partition_key],
        "schema": {"type": "struct", "fields": fields},
    }


def _spark_type_name(declared_type: str) -> str:
    t = declared_type.strip().lower()
    if t not in DECLARED_TYPES:
        raise ValueError(f"unsupported declared type {declared_type!r}")
    return {"bigint": "long"}.get(DECLARED_TYPES[t], DECLARED_TYPES[t])


def column_ddl(schema: StructType, not_null: bool = True) -> str:
    """Parenthesis-free column definition list for CREATE TABLE."""
    return ", ".join(
        f"`{f.name}` {f.dataType.simpleString()}" + (" NOT NULL" if not_null and not f.nullable else "")
        for f in schema.fields
    )
