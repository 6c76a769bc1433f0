"""Parsing of landed feed lines into feed records.

A landed line is one of three kinds once a leading byte-order mark is removed:
``blank`` (empty or white space), ``record`` (one complete JSON object) or
``bad`` (truncated or broken JSON, or a JSON value that is not an object).
Every expression here is a Spark built-in, so parsing stays inside
whole-stage code generation and runs wherever the lines are partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The 16 business fields of a feed record, in the order the feed lists them.
FEED_FIELDS = [
    "id", "name", "brewery_type", "address_1", "address_2", "address_3", "city",
    "state_province", "postal_code", "country", "longitude", "latitude", "phone",
    "website_url", "state", "street",
]

# Silver orders the business fields alphabetically.
SILVER_FIELDS = sorted(FEED_FIELDS)

# Feed fields besides the key, used to tell versions of a record apart.
VERSION_FIELDS = [f for f in FEED_FIELDS if f != "id"]

# The landing folder layout.
DATE_PARTS = ["year", "month", "day"]

BOM = "﻿"


def strip_bom(value: Column | str) -> Column:
    """The line without one leading U+FEFF."""
    return F.regexp_replace(F.col(value) if isinstance(value, str) else value, "^" + BOM, "")


def is_blank(clean: Column) -> Column:
    """Empty or only (Unicode) white space."""
    return clean.rlike(r"(?U)^\s*$")


def is_one_value(clean: Column) -> Column:
    """Whether the text is exactly one JSON value: as the first element of an array, it leaves
    one other element, and nothing before or after it."""
    listed = F.from_json(F.concat(F.lit("["), clean, F.lit(",0]")), "array<string>", {"allowSingleQuotes": "false"})
    return F.coalesce(F.size(listed) == 2, F.lit(False))


# Stands before a number that is parsed as text.  Where a line holds the character itself, it is doubled.
MARK = "\uf8ff"
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
JSON_NUMBER = f"^{_NUMBER}$"


def mark_numbers(clean: Column) -> Column:
    """JSON text with each number as a marked string, so that parsing keeps it as written at any depth."""
    holds_mark = clean.contains(MARK) | clean.rlike(r"(?i)\\uf8ff")
    doubled = F.regexp_replace(F.replace(clean, F.lit(MARK), F.lit(MARK * 2)), r"(?i)(?<!\\)((?:\\\\)*)\\uf8ff", "$1" + MARK * 2)
    between = rf'\G([^"\-0-9]*+(?:{_STRING}[^"\-0-9]*+)*+)'
    return F.regexp_replace(F.when(holds_mark, doubled).otherwise(clean), rf"(?s){between}({_NUMBER})(?![-+.\w])", f'$1"{MARK}$2"')


def quote_numbers(clean: Column) -> Column:
    """JSON text with its numbers as strings, so that parsing keeps them as written."""
    return F.replace(mark_numbers(clean), F.lit(MARK), F.lit(""))


def unmark_numbers(value: Column) -> Column:
    """The text of a parsed value with its numbers as they were written."""
    bare = F.regexp_replace(F.regexp_replace(value, f'"{MARK}([-0-9][^"]*)"', "$1"), f"^{MARK}(?!{MARK})", "")
    return F.when(value.contains(MARK), F.replace(bare, F.lit(MARK * 2), F.lit(MARK))).otherwise(value)


def record_of(clean: Column) -> Column:
    """The record of a line, parsed once: an array with one map from top-level keys, in line order, to the text of their
    values, or an empty array if the line isn't one JSON object.  Strings are decoded, numbers and booleans are as
    written, nested values are compact JSON and null is NULL."""
    last = f'{MARK}end'  # proves that the list ends where it should
    listed = F.from_json(
        F.concat(F.lit("["), mark_numbers(clean), F.lit(f',{{"{last}":""}}]')), "array<map<string,string>>",
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )
    kept = F.transform(F.array(listed), lambda r: F.when(
        clean.rlike(r"^\s*\{") & (F.size(r) == 2) & F.map_contains_key(F.get(r, F.lit(1)), last), F.transform_values(F.get(r, F.lit(0)), lambda _k, v: unmark_numbers(v))
    ))
    return F.filter(kept, lambda r: r.isNotNull())


def line_kind(clean: Column) -> Column:
    """'blank', 'record' or 'bad' for a line whose BOM is already removed."""
    return (
        F.when(clean.isNull() | is_blank(clean), F.lit("blank"))
        .when(F.size(record_of(clean)) == 1, F.lit("record"))
        .otherwise(F.lit("bad"))
    )


def rescued_outside(record: Column, known: list[str] = FEED_FIELDS) -> Column:
    """Keys of a record (see ``record_of``) outside ``known`` as a compact JSON object of their text values, in line
    order; NULL when every key is known."""
    extra = F.map_filter(record, lambda k, _v: ~k.isin(known))
    return F.when(F.size(extra) > 0, F.to_json(extra))


def json_kinds(clean: Column) -> Column:
    """Map from each top-level key to the JSON type of its value:
    STRING, a numeric type, BOOLEAN, ARRAY<...>, OBJECT<...> or VOID for null."""
    as_variants = F.from_json(clean, "map<string,variant>")
    return F.transform_values(as_variants, lambda _k, v: F.schema_of_variant(v))


def rescued_by_schema(record: Column, kinds: Column, declared: dict[str, str]) -> Column:
    """Keys of a record (see ``record_of``; ``kinds`` as from ``json_kinds``) whose non-null value does not fit the declared columns, as a compact JSON
    object of their text in line order; NULL when nothing is rescued.

    A key is rescued when it is undeclared, or its value does not fit the declared
    type: for double a string, boolean, array or object; for string an array or
    object.  Null values are never rescued."""
    names = list(declared)
    name_arr = F.array(*[F.lit(n) for n in names]) if names else F.array().cast("array<string>")
    types = F.create_map(*[x for n in names for x in (F.lit(n), F.lit(declared[n].lower()))])

    def rescued(k: Column) -> Column:
        kind = F.element_at(kinds, k)
        dtype = F.element_at(types, k)
        numeric = kind.rlike("^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)")
        nested = kind.startswith("ARRAY") | kind.startswith("OBJECT")
        misfit = (
            ~F.array_contains(name_arr, k)
            | ((dtype == "double") & ~numeric)
            | ((dtype != "double") & nested)
        )
        return (kind != "VOID") & misfit

    misfits = F.map_filter(record, lambda k, _v: rescued(k))
    return F.when(F.size(misfits) > 0, F.to_json(misfits))


def parse_records(lines: DataFrame, value_col: str = "value", keep: list[str] | None = None, fields: list[str] = SILVER_FIELDS) -> DataFrame:
    """Records of a DataFrame of landed lines, in the silver record form.

    Output columns: ``keep`` columns (default: all input columns but the value), ``fields`` as text (default: the 16
    feed fields in alphabetical order), then ``_rescued_data``.  Lines that are
    not records are dropped.
    """
    keep = [c for c in lines.columns if c != value_col] if keep is None else keep
    parsed = lines.select(*keep, F.explode(record_of(strip_bom(value_col))).alias("_record"))
    return parsed.select(*keep, *[F.col("_record")[f].alias(f) for f in fields], rescued_outside(F.col("_record"), fields).alias("_rescued_data"))


def with_records(lines: DataFrame, value_col: str = "value", fields: list[str] = SILVER_FIELDS) -> DataFrame:
    """All lines with their ``line_kind``, and the fields of those that are records, parsed once.  Other lines have NULL
    in every field."""
    clean = strip_bom(value_col)
    parsed = lines.select("*", F.explode_outer(record_of(clean)).alias("_record"))
    kind = F.when(F.col("_record").isNotNull(), "record").when(F.col(value_col).isNull() | is_blank(clean), "blank").otherwise("bad")
    return parsed.select(
        *lines.columns, kind.alias("line_kind"), *[F.col("_record")[f].alias(f) for f in fields],
        rescued_outside(F.col("_record"), fields).alias("_rescued_data"),
    )
