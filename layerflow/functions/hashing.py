"""Change hash of a record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Columns that describe how or when a row was landed, never what it says.
AUDIT_COLUMNS = ["_metadata", "ingestion_time", "source_file", "year", "month", "day"]

SEPARATOR = "||"


def row_hash_of(columns: list[str]) -> Column:
    """Lower-case hex MD5 of the non-NULL values joined by ``||`` (NULLs skipped, so an
    all-NULL row hashes the empty text and the hash is never NULL)."""
    return F.md5(F.concat_ws(SEPARATOR, *[F.col(c).cast("string") for c in columns]))


def hashed_columns(df: DataFrame, column_name: str = "row_hash") -> list[str]:
    """The default hash input: every column in DataFrame order except audit and
    date-part columns and the hash column itself."""
    return [c for c in df.columns if c not in AUDIT_COLUMNS and c != column_name]
