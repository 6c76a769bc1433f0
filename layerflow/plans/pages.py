"""Jobs over stored responses of the paged feed API (the ``api_pages`` table).

A daily run requests pages 1, 2, ... until an empty page.  Requests may fail and
be retried, bodies may be cut short, a response may be stored twice, and a day
may have a second run that replaces the first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerflow.functions.dates import brasilia_date, date_parts
from layerflow.functions.feed import DATE_PARTS, FEED_FIELDS, mark_numbers, unmark_numbers
from layerflow.sources.pages import FEED_RECORD_DDL, answered_pages, body_records, distinct_responses, page_records
from layerflow.sources.tables import read_table
from layerflow.workspace import SavedTable, new_run_folder

PAGES = "api_pages"


def pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PAGES)


def paged_rest_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of every successful, complete page of every run."""
    return page_records(pages(spark, tables_dir))


def page_fetch_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per fetch run: requests, failures, retries, empty and cut-short
    pages, records, last page, and whether a later run of the same Brasília day
    replaced it."""
    resp = distinct_responses(pages(spark, tables_dir)).select(
        "run_id", "run_started_at", "page_no", "status", "requested_at",
        F.when(body_records(F.col("body")).isNull(), F.lit(-1)).otherwise(F.size(body_records(F.col("body")))).alias("n"),
    )
    ok = F.col("status") == 200
    per_page = resp.groupBy("run_id", "page_no").agg(
        F.min(F.when(~ok, F.col("requested_at"))).alias("first_fail"),
        F.max(F.when(ok, F.col("requested_at"))).alias("last_ok"),
    )
    retried = per_page.groupBy("run_id").agg(
        F.count(F.when(F.col("first_fail") < F.col("last_ok"), 1)).alias("retried_pages")
    )
    # n = -1: the body is not one complete JSON array.
    runs = resp.groupBy("run_id").agg(
        F.min("run_started_at").alias("run_started_at"),
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(~ok, 1)).alias("failed"),
        F.count(F.when(ok & (F.col("n") == 0), 1)).alias("empty_pages"),
        F.count(F.when(ok & (F.col("n") < 0), 1)).alias("cut_bodies"),
        F.coalesce(F.sum(F.when(ok & (F.col("n") > 0), F.col("n"))), F.lit(0)).cast("bigint").alias("records"),
        F.max("page_no").alias("last_page"),
    )
    local = F.date_format(brasilia_date(F.col("run_started_at")), "yyyy-MM-dd")
    # One row per run here; a day has one or two runs, so the window per day is tiny.
    day = Window.partitionBy("local_date")
    out = runs.join(retried, "run_id", "left").withColumn("local_date", local)
    return out.select(
        "run_id", "run_started_at", "local_date", "requests", "failed",
        F.coalesce("retried_pages", F.lit(0)).cast("bigint").alias("retried_pages"),
        "empty_pages", "cut_bodies", "records", F.col("last_page").cast("int"),
        (F.max("run_started_at").over(day) > F.col("run_started_at")).alias("superseded"),
    )


def kept_runs(resp: DataFrame) -> DataFrame:
    """The run that lands for each Brasília day: the latest-starting one.
    Columns: year, month, day, run_id."""
    runs = resp.select("run_id", "run_started_at").distinct().withColumn("d", brasilia_date(F.col("run_started_at")))
    latest = runs.groupBy("d").agg(F.max(F.struct("run_started_at", "run_id"))["run_id"].alias("run_id"))
    return latest.select(*date_parts(F.col("d")), "run_id")


def landed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the runs that land, with their day folder, page and position, and
    the record's own JSON text."""
    resp = distinct_responses(pages(spark, tables_dir))
    kept = kept_runs(resp)
    return records_to_land(resp.where(F.col("status") == 200).join(kept, "run_id"))


def records_to_land(answers: DataFrame) -> DataFrame:
    """The records of bodies (year, month, day, run_id, page_no, body) that are complete JSON arrays, typed and as text
    with their numbers as written."""
    raw = F.transform(F.from_json(mark_numbers(F.col("body")), "array<string>"), unmark_numbers)
    exploded = answers.where(body_records(F.col("body")).isNotNull()).select(
        *DATE_PARTS, "run_id", "page_no", F.posexplode(raw).alias("item_no", "json")
    )
    rec = F.from_json(F.col("json"), FEED_RECORD_DDL)
    return exploded.select(*DATE_PARTS, "run_id", "page_no", F.col("item_no").cast("int"), "json", rec.alias("r"))


def landed_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The day folders that the stored runs write."""
    return kept_runs(distinct_responses(pages(spark, tables_dir))).select(*DATE_PARTS)


def land_records(records: DataFrame, days: DataFrame, landing_path: str) -> None:
    """Writes each day's records as JSON lines under year=/month=/day= folders, one
    file per day in page and position order, replacing only ``days``.  A day without
    records gets one blank line, so that nothing of an earlier run stays there.
    A day's records are one API snapshot, so each day is written by one task."""
    lines = records.select(*DATE_PARTS, "page_no", "item_no", "json")
    empty = days.join(lines, DATE_PARTS, "left_anti").selectExpr(*DATE_PARTS, "0 AS page_no", "0 AS item_no", "'' AS json")
    (
        lines.unionByName(empty).repartition(*DATE_PARTS)
        .sortWithinPartitions(*DATE_PARTS, "page_no", "item_no")
        .select("json", *DATE_PARTS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*DATE_PARTS)
        .text(landing_path)
    )


def feed_page_landing(spark: SparkSession, tables_dir: str, landing_path: str | None = None) -> DataFrame:
    """Lands the kept runs' records by Brasília day and returns the landed records."""
    path = landing_path or new_run_folder(spark, "landing")
    recs = landed_records(spark, tables_dir)
    land_records(recs, landed_days(spark, tables_dir), path)
    return recs.select(
        *DATE_PARTS, "run_id", "page_no", "item_no",
        *[F.col("r")[f].alias(f) for f in ("id", "name", "state", "longitude", "latitude")],
    )


def land_by_day(spark: SparkSession, tables_dir: str, landing_path: str | None = None) -> DataFrame:
    """Lands the kept runs by Brasília day and reports, per day folder, the run kept
    and its number of records (0 when it had none)."""
    path = landing_path or new_run_folder(spark, "landing")
    recs = landed_records(spark, tables_dir)
    land_records(recs, landed_days(spark, tables_dir), path)
    kept = kept_runs(distinct_responses(pages(spark, tables_dir)))
    counts = recs.groupBy("run_id").agg(F.count(F.lit(1)).alias("records"))
    return kept.join(counts, "run_id", "left").select(
        *DATE_PARTS, "run_id", F.coalesce("records", F.lit(0)).cast("bigint").alias("records")
    )


def land_fetched(fetched: DataFrame, landing_path: str) -> DataFrame:
    """Lands fetched pages by the Brasília day of their run and reports every page.

    ``fetched`` has a row for each page of each run: run_id, run_started_at, page_no, attempts, status and body (as from
    ``answered_pages``, or from the paged feed reader with the run's columns added).  Of several runs of a day the
    latest-starting one lands.  A page that failed or was cut short lands nothing and stops nothing.

    Columns of the report: run_id, page_no, attempts, outcome ('landed', 'empty', 'cut' or 'failed'), records,
    landing_date, and replaced, which tells whether a later run took the day's folder."""
    fetched = SavedTable(fetched, "fetched-pages").df
    kept = kept_runs(fetched)
    answers = fetched.where(F.col("status") == 200).join(kept, "run_id")
    land_records(records_to_land(answers), kept.select(*DATE_PARTS), landing_path)
    size = F.size(body_records(F.col("body")))
    report = fetched.select(
        "run_id", "page_no", "attempts", "status", brasilia_date(F.col("run_started_at")).alias("landing_date"), size.alias("n")
    ).join(kept.select("run_id", F.lit(True).alias("kept")), "run_id", "left")
    outcome = (
        F.when(F.coalesce(F.col("status") != 200, F.lit(True)), "failed").when(F.coalesce("n", F.lit(-1)) < 0, "cut")
        .when(F.col("n") == 0, "empty").otherwise("landed")
    )
    return report.withColumn("outcome", outcome).select(
        "run_id", "page_no", "attempts", "outcome", F.when(F.col("outcome") == "landed", F.col("n")).otherwise(0).cast("bigint").alias("records"),
        "landing_date", F.col("kept").isNull().alias("replaced"),
    )


def fetch_and_land(spark: SparkSession, tables_dir: str, landing_path: str | None = None) -> DataFrame:
    """Goes through every run's pages, asking again after failures, lands their records by day and reports each page."""
    return land_fetched(answered_pages(pages(spark, tables_dir)), landing_path or new_run_folder(spark, "landing"))


_OK_ARRAY_SQL = "json_valid(body) AND starts_with(ltrim(body), '[')"

# DuckDB statement for the fetch-run audit.
PAGE_FETCH_AUDIT_SQL = f"""
WITH r AS (SELECT DISTINCT ON (page_id) * FROM api_pages),
p AS (SELECT run_id, page_no,
        min(requested_at) FILTER (WHERE status <> 200) AS first_fail,
        max(requested_at) FILTER (WHERE status = 200) AS last_ok
      FROM r GROUP BY run_id, page_no),
rt AS (SELECT run_id, count(*) FILTER (WHERE first_fail < last_ok) AS retried_pages FROM p GROUP BY run_id),
a AS (SELECT run_id, min(run_started_at) AS run_started_at, count(*) AS requests,
        count(*) FILTER (WHERE status <> 200) AS failed,
        count(*) FILTER (WHERE status = 200 AND {_OK_ARRAY_SQL} AND json_array_length(CASE WHEN json_valid(body) THEN body END) = 0) AS empty_pages,
        count(*) FILTER (WHERE status = 200 AND NOT ({_OK_ARRAY_SQL})) AS cut_bodies,
        CAST(coalesce(sum(json_array_length(CASE WHEN json_valid(body) THEN body END)) FILTER (WHERE status = 200 AND {_OK_ARRAY_SQL}), 0) AS BIGINT) AS records,
        max(page_no) AS last_page
      FROM r GROUP BY run_id)
SELECT a.run_id, a.run_started_at,
  strftime(CAST(timezone('UTC', a.run_started_at) - INTERVAL 3 HOUR AS DATE), '%Y-%m-%d') AS local_date,
  a.requests, a.failed, rt.retried_pages, a.empty_pages, a.cut_bodies, a.records, a.last_page,
  max(a.run_started_at) OVER (PARTITION BY strftime(CAST(timezone('UTC', a.run_started_at) - INTERVAL 3 HOUR AS DATE), '%Y-%m-%d')) > a.run_started_at AS superseded
FROM a JOIN rt USING (run_id)
"""

_STRING_FIELDS = [f for f in FEED_FIELDS if f not in ("longitude", "latitude")]


def _record_sql(fields: list[str]) -> str:
    out = []
    for f in fields:
        path = f"'$[' || item_no || '].{f}'"
        if f in ("longitude", "latitude"):
            out.append(f"CAST(json_extract(body, {path}) AS DOUBLE) AS {f}")
        else:
            out.append(f"json_extract_string(body, {path}) AS {f}")
    return ", ".join(out)


_ITEMS_SQL = """
r AS (SELECT DISTINCT ON (page_id) * FROM api_pages),
ok AS (SELECT run_id, run_started_at, page_no, body FROM r
       WHERE status = 200 AND json_valid(body) AND starts_with(ltrim(body), '[')),
items AS (SELECT run_id, run_started_at, page_no, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS item_no, body FROM ok)
"""

_KEPT_SQL = """
days AS (SELECT DISTINCT run_id, run_started_at, CAST(timezone('UTC', run_started_at) - INTERVAL 3 HOUR AS DATE) AS d FROM r),
kept AS (SELECT d, arg_max(run_id, run_started_at) AS run_id FROM days GROUP BY d)
"""

# DuckDB statements for the records of the stored responses.
PAGED_REST_INGEST_SQL = f"""
WITH {_ITEMS_SQL}
SELECT run_id, page_no, CAST(item_no AS INTEGER) AS item_no, {_record_sql(FEED_FIELDS)} FROM items
"""

FEED_PAGE_LANDING_SQL = f"""
WITH {_ITEMS_SQL}, {_KEPT_SQL}
SELECT strftime(k.d, '%Y') AS year, strftime(k.d, '%m') AS month, strftime(k.d, '%d') AS day,
       i.run_id, i.page_no, CAST(i.item_no AS INTEGER) AS item_no,
       {_record_sql(["id", "name", "state", "longitude", "latitude"])}
FROM items i JOIN kept k USING (run_id)
"""

LAND_BY_DAY_SQL = f"""
WITH {_ITEMS_SQL}, {_KEPT_SQL},
counts AS (SELECT run_id, count(*) AS records FROM items GROUP BY run_id)
SELECT strftime(k.d, '%Y') AS year, strftime(k.d, '%m') AS month, strftime(k.d, '%d') AS day,
       k.run_id, CAST(coalesce(c.records, 0) AS BIGINT) AS records
FROM kept k LEFT JOIN counts c USING (run_id)
"""

# DuckDB statement for the outcome of every page.
FETCH_AND_LAND_SQL = f"""
WITH {_ITEMS_SQL.split("ok AS")[0].rstrip().rstrip(",")},
o AS (SELECT *, row_number() OVER (PARTITION BY run_id, page_no ORDER BY requested_at, page_id) AS k FROM r),
f AS (SELECT run_id, page_no, min(k) FILTER (WHERE status = 200) AS first_ok, max(k) AS asked FROM o GROUP BY run_id, page_no),
p AS (SELECT o.*, f.first_ok, {_OK_ARRAY_SQL} AS whole FROM o JOIN f USING (run_id, page_no) WHERE k = coalesce(first_ok, asked)),
n AS (SELECT *, CASE WHEN first_ok IS NOT NULL AND whole THEN json_array_length(CASE WHEN whole THEN body END) END AS n,
        CAST(timezone('UTC', run_started_at) - INTERVAL 3 HOUR AS DATE) AS landing_date FROM p),
last AS (SELECT landing_date, max((run_started_at, run_id)) AS top FROM n GROUP BY landing_date)
SELECT run_id, page_no, CAST(k AS INTEGER) AS attempts,
  CASE WHEN first_ok IS NULL THEN 'failed' WHEN n IS NULL THEN 'cut' WHEN n = 0 THEN 'empty' ELSE 'landed' END AS outcome,
  CAST(coalesce(n, 0) AS BIGINT) AS records, landing_date, (run_started_at, run_id) <> top AS replaced
FROM n JOIN last USING (landing_date)
"""
