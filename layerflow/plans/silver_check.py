"""Checks silver against a second, independent parse of the landed lines.

Silver is filled by Spark's JSON functions.  Here Python's JSON reader derives the same rows from the line texts, so
an error in either shows as a difference."""

from __future__ import annotations

import hashlib
import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerflow.functions.feed import BOM, DATE_PARTS, SILVER_FIELDS
from layerflow.operators.aggregates import earliest_per_key
from layerflow.workspace import ship_library

COMPARED = [*SILVER_FIELDS, "_rescued_data", "source_file", "row_hash"]


class Number(str):
    """A JSON number as it was written."""


def _refuse(name: str):
    raise ValueError(f"{name} is no JSON number")


def _compact(value) -> str:
    """Compact JSON with numbers as written."""
    if isinstance(value, Number):
        return value
    if isinstance(value, dict):
        return "{" + ",".join(f"{_compact(k)}:{_compact(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_compact, value)) + "]"
    return json.dumps(value, ensure_ascii=False)


def _text(value) -> str | None:
    return value if value is None else str(value) if isinstance(value, str) else _compact(value)


def derive_row(line: str) -> list[str | None] | None:
    """The fields, rescued fields and hash of a line with an id; None for any other line."""
    try:
        record = json.loads(line.removeprefix(BOM), parse_float=Number, parse_int=Number, parse_constant=_refuse)
    except (ValueError, RecursionError):
        return None
    if not isinstance(record, dict) or record.get("id") is None:
        return None
    texts = {k: _text(v) for k, v in record.items()}
    rescued = {k: v for k, v in texts.items() if k not in SILVER_FIELDS}
    values = [texts.get(f) for f in SILVER_FIELDS] + [_compact(rescued) if rescued else None]
    return values + [hashlib.md5("||".join(v for v in values if v is not None).encode()).hexdigest()]


def derived_rows(lines: DataFrame) -> DataFrame:
    """The silver rows that landed lines (source_file, year, month, day, line_no, value) should give."""
    ship_library(lines.sparkSession)
    place = [*DATE_PARTS, "source_file", "line_no"]
    found = [*SILVER_FIELDS, "_rescued_data", "row_hash"]

    def derive(batches):
        for rows in batches:
            made = rows["value"].map(derive_row, na_action="ignore")
            good = made.notna()
            fields = pd.DataFrame(made[good].tolist(), columns=found, index=rows.index[good], dtype=object)
            yield pd.concat([rows.loc[good, place], fields], axis=1)

    types = ", ".join(f"{c} {lines.schema[c].dataType.simpleString()}" for c in place)
    rows = lines.select(*place, "value").mapInPandas(derive, f"{types}, " + ", ".join(f"{c} string" for c in found))
    return earliest_per_key(rows, ["id"], place)


def compare_silver(silver: DataFrame, lines: DataFrame) -> DataFrame:
    """One row for each id in silver or in the lines: both hashes, both rescued texts, and the names of the columns that
    differ.  Paths of files are compared by their ending, which is the lines' ``source_file``."""
    a = silver.select(F.lit(True).alias("stored"), *COMPARED).alias("a")
    b = derived_rows(lines).select(F.lit(True).alias("parsed"), *COMPARED).alias("b")

    def differs(column: str) -> F.Column:
        x, y = F.col(f"a.{column}"), F.col(f"b.{column}")
        same = F.coalesce(x.endswith(y), F.lit(False)) if column == "source_file" else x.eqNullSafe(y)
        one_side = F.col("stored").isNull() | F.col("parsed").isNull()
        return F.when(one_side | ~same, F.lit(column))

    return a.join(b, F.col("a.id") == F.col("b.id"), "full_outer").select(
        F.coalesce("a.id", "b.id").alias("id"), F.col("a.row_hash").alias("silver_hash"), F.col("b.row_hash").alias("parsed_hash"),
        F.col("a._rescued_data").alias("silver_rescued"), F.col("b._rescued_data").alias("parsed_rescued"),
        F.array_compact(F.array(*[differs(c) for c in sorted(COMPARED)])).alias("differences"),
    )
