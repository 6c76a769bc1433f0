"""Records of stored responses of the paged feed API.

Each stored response has a run, a page number, an HTTP status and a body.  A body
of a successful response is a JSON array of up to one page of records.  Failed
responses, bodies that are cut short and empty arrays give no records.  A
response stored twice (same ``page_id``) counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerflow.functions.feed import FEED_FIELDS, is_one_value

# The typed form of a record in an API body: coordinates are numbers.
FEED_RECORD_DDL = ", ".join(
    f"`{f}` {'double' if f in ('longitude', 'latitude') else 'string'}" for f in FEED_FIELDS
)


def distinct_responses(pages: DataFrame) -> DataFrame:
    """One row per page_id (rows sharing a page_id are copies)."""
    return pages.dropDuplicates(["page_id"])


def answered_pages(pages: DataFrame) -> DataFrame:
    """What asking for each page of each run until it succeeds gives, from the stored responses.

    The responses to a page, by time, answer successive attempts.  Columns: run_id, run_started_at, page_no, attempts (how
    many were needed, or all if none succeeded), status and body of the last one used."""
    order = F.struct("requested_at", "page_id")
    asked = distinct_responses(pages)
    page = ["run_id", "page_no"]
    succeeded = asked.where(F.col("status") == 200).groupBy(*page).agg(F.min(order).alias("until"))
    used = asked.join(succeeded, page, "left").where(F.col("until").isNull() | (order <= F.col("until")))
    return used.groupBy(*page).agg(
        F.min("run_started_at").alias("run_started_at"), F.count(F.lit(1)).cast("int").alias("attempts"),
        F.max_by(F.struct("status", "body"), order).alias("last"),
    ).select("run_id", "run_started_at", "page_no", "attempts", "last.*")


def body_records(body) -> F.Column:
    """The records of a body as an array of structs; NULL unless the body is one
    complete JSON array."""
    body = F.col(body) if isinstance(body, str) else body
    return F.when(body.rlike(r"^\s*\[") & is_one_value(body), F.from_json(body, f"array<struct<{FEED_RECORD_DDL}>>"))


def page_records(pages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per record of every successful, complete response body.

    Columns: ``keep`` (default run_id, page_no), item_no (0-based position in the
    array), then the 16 feed fields with coordinates as doubles.
    """
    keep = ["run_id", "page_no"] if keep is None else keep
    ok = distinct_responses(pages.where(F.col("status") == 200))
    exploded = ok.select(*keep, F.posexplode(body_records(F.col("body"))).alias("item_no", "r"))
    return exploded.select(*keep, F.col("item_no").cast("int"), *[F.col("r")[f].alias(f) for f in FEED_FIELDS])
