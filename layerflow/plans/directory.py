"""Reports on the landed brewery directory (the typed ``feed_records`` table).

Each job takes the Spark session and the folder holding the tables, and returns a
lazy DataFrame.  None collects data to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.functions import cleaning
from layerflow.functions.cleaning import phone_digits, site_key
from layerflow.functions.dates import brasilia_date, folder_date
from layerflow.functions.feed import DATE_PARTS, VERSION_FIELDS
from layerflow.operators import aggregates, clusters, quality, transforms, versions
from layerflow.sources.tables import read_table
from layerflow.workspace import unique_name

RECORDS = "feed_records"


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, RECORDS)


def require_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with both an id and a latitude (NaN and empty text pass)."""
    return transforms.require_not_null(records(spark, tables_dir), ["id", "latitude"])


def clean_phone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every phone beside its digits read as a number."""
    df = transforms.clean_phone(records(spark, tables_dir), "phone", "phone_digits")
    return df.select("phone", "phone_digits")


def clean_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every website beside its standardised form."""
    df = transforms.clean_url(records(spark, tables_dir), "website_url", "website_clean")
    return df.select("website_url", "website_clean")


def standardize_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch time beside its UTC calendar date."""
    df = transforms.standardize_dates(records(spark, tables_dir), event_ts_col="fetched_at")
    return df.select("fetched_at", "event_date")


def late_data_filter(spark: SparkSession, tables_dir: str, as_of: str = "2025-05-29", watermark_days: int = 7) -> DataFrame:
    """Rows fetched within the last week before the end of the landed span."""
    return transforms.late_data_filter(records(spark, tables_dir), "fetched_at", watermark_days, as_of)


def grouped_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Breweries and latitude statistics per state."""
    metrics = [
        ("breweries", "id", "count"), ("lat_sum", "latitude", "sum"), ("lat_avg", "latitude", "avg"),
        ("lat_min", "latitude", "min"), ("lat_max", "latitude", "max"),
    ]
    return aggregates.grouped_metrics(records(spark, tables_dir), ["state"], metrics)


def dedup_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One landed row per brewery id."""
    return aggregates.dedup_by_key(records(spark, tables_dir), "id")


def dedup_by_key_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One landed row per brewery id and landed file."""
    return aggregates.dedup_by_key_pair(records(spark, tables_dir), "id", "source_file")


def state_counts_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct breweries and rows per landing folder and state."""
    return records(spark, tables_dir).groupBy(*DATE_PARTS, "state").agg(
        F.countDistinct("id").alias("breweries"), F.count(F.lit(1)).alias("rows")
    )


def shared_phone_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned phone numbers used by two or more breweries."""
    df = records(spark, tables_dir).where(F.col("id").isNotNull()).select(
        phone_digits(F.col("phone")).alias("phone_digits"), "id", "name"
    ).where(F.col("phone_digits").isNotNull())
    return (
        df.groupBy("phone_digits")
        .agg(F.countDistinct("id").alias("ids"), F.countDistinct("name").alias("names"))
        .where(F.col("ids") >= 2)
    )


def latest_version_per_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each brewery as most recently fetched (landing folders play no part)."""
    return versions.latest_version(records(spark, tables_dir), "id", VERSION_FIELDS, "fetched_at")


def state_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Breweries in their current version per state and type."""
    current = latest_version_per_id(spark, tables_dir)
    return current.groupBy("state", "brewery_type").agg(F.count(F.lit(1)).alias("breweries"))


def cleaned_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current phone and website of every brewery beside their cleaned forms."""
    current = latest_version_per_id(spark, tables_dir)
    return current.select(
        "id", "phone", phone_digits(F.col("phone")).alias("phone_digits"),
        "website_url", cleaning.clean_url(F.col("website_url")).alias("website_clean"),
    )


def approx_distinct_ids_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct breweries per state (HyperLogLog++, 1% standard error)."""
    return aggregates.approx_distinct(records(spark, tables_dir), ["state"], "id", "ids_estimate")


def approx_distinct_ids_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct breweries per landing folder and over the whole span.
    One scan: a rollup computes the per-folder and the overall sketches together."""
    df = records(spark, tables_dir).select(
        F.date_format(folder_date(), "yyyy-MM-dd").alias("day"), "id"
    )
    est = df.rollup("day").agg(
        F.approx_count_distinct("id", 0.01).cast("double").alias("ids_estimate"),
        F.grouping("day").alias("_all"),
    )
    return est.select(F.when(F.col("_all") == 1, F.lit("all")).otherwise(F.col("day")).alias("day"), "ids_estimate")


def change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct version of every brewery, when first and last seen."""
    hist = versions.change_history(records(spark, tables_dir), "id", VERSION_FIELDS, "fetched_at")
    return hist.select("id", *VERSION_FIELDS, "first_seen", "last_seen", "row_count", "version_no")


def daily_drop_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New, missing and changed breweries of each landed day against the day before."""
    return versions.daily_drop_diff(records(spark, tables_dir), "id", VERSION_FIELDS)


def quality_report_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows failing basic quality checks per landing folder."""
    return quality.quality_counts(records(spark, tables_dir), DATE_PARTS)


def exact_repeat_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows landed more than once, identical in every column."""
    return quality.exact_repeats(records(spark, tables_dir))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows landed in a later folder than the Brasília day they were fetched."""
    df = records(spark, tables_dir).select(
        folder_date().alias("landing_date"), brasilia_date(F.col("fetched_at")).alias("fetch_date")
    )
    late = df.where(F.col("landing_date") > F.col("fetch_date"))
    return late.groupBy("landing_date", "fetch_date").agg(
        F.datediff("landing_date", "fetch_date").alias("days_late"), F.count(F.lit(1)).alias("rows")
    ).select("landing_date", "fetch_date", F.col("days_late").cast("int"), "rows")


def brewery_duplicate_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Breweries that look like one business: ids linked, directly or through other
    ids, by a shared cleaned phone (seven digits or more) or website."""
    df = records(spark, tables_dir).where(F.col("id").isNotNull())
    digits = phone_digits(F.col("phone"))
    by_phone = df.select("id", F.when(digits >= 1_000_000, F.concat(F.lit("p:"), digits.cast("string"))).alias("value"))
    by_site = df.select("id", F.concat(F.lit("s:"), site_key(F.col("website_url"))).alias("value"))
    edges = by_phone.unionByName(by_site).where(F.col("value").isNotNull())
    out = clusters.connected_clusters(edges, "id", "value")
    return out.where(F.col("cluster_size") >= 2)


def listing_spans(spark: SparkSession, tables_dir: str, max_gap: int = 3) -> DataFrame:
    """When each brewery was in the directory, with absences of up to ``max_gap`` landed days bridged."""
    return versions.presence_spans(records(spark, tables_dir).select("id", folder_date().alias("day")), "id", "day", max_gap)


def validation_quarantine(
    spark: SparkSession, tables_dir: str, quarantine_table: str | None = None, valid_table: str | None = None
) -> DataFrame:
    """Rows without an id go to a quarantine table with a reason; the rest go on to ``valid_table``,
    which later steps read.  Returns the quarantine table after the run."""
    names = unique_name("control")
    quarantine_table, valid_table = quarantine_table or f"{names}.quarantine", valid_table or f"{names}.valid"
    valid, rejected = quality.split_valid(records(spark, tables_dir), ["id"])
    quality.append_rows(spark, valid, valid_table)
    quality.quarantine(spark, rejected, quarantine_table)
    return spark.table(quarantine_table)


# DuckDB statements that state the same results over the same tables; tests compare
# the jobs above with them.
_PHONE_DIGITS_SQL = "TRY_CAST(NULLIF(regexp_replace(phone, '[^0-9]', '', 'g'), '') AS BIGINT)"
_URL_CLEAN_SQL = "regexp_replace(lower(trim(website_url, ' ')), '[^a-z0-9./:-]', '', 'g')"
_UTC_DATE_SQL = "CAST(timezone('UTC', fetched_at) AS DATE)"
_FOLDER_DATE_SQL = "make_date(CAST(year AS INT), CAST(month AS INT), CAST(day AS INT))"
_VERSION_COLS_SQL = ", ".join(VERSION_FIELDS)

REQUIRE_NOT_NULL_SQL = "SELECT * FROM feed_records WHERE id IS NOT NULL AND latitude IS NOT NULL"

CLEAN_PHONE_SQL = f"SELECT phone, {_PHONE_DIGITS_SQL} AS phone_digits FROM feed_records"

CLEAN_URL_SQL = f"SELECT website_url, {_URL_CLEAN_SQL} AS website_clean FROM feed_records"

STANDARDIZE_DATES_SQL = f"SELECT fetched_at, {_UTC_DATE_SQL} AS event_date FROM feed_records"

LATE_DATA_FILTER_SQL = f"SELECT * FROM feed_records WHERE {_UTC_DATE_SQL} >= DATE '2025-05-22'"

GROUPED_METRICS_SQL = """
SELECT state, count(id) AS breweries, sum(latitude) AS lat_sum, avg(latitude) AS lat_avg,
       min(latitude) AS lat_min, max(latitude) AS lat_max
FROM feed_records GROUP BY state
"""

STATE_COUNTS_BY_DAY_SQL = """
SELECT year, month, day, state, count(DISTINCT id) AS breweries, count(*) AS rows
FROM feed_records GROUP BY year, month, day, state
"""

SHARED_PHONE_REPORT_SQL = f"""
WITH p AS (SELECT {_PHONE_DIGITS_SQL} AS phone_digits, id, name FROM feed_records WHERE id IS NOT NULL)
SELECT phone_digits, count(DISTINCT id) AS ids, count(DISTINCT name) AS names
FROM p WHERE phone_digits IS NOT NULL GROUP BY phone_digits HAVING count(DISTINCT id) >= 2
"""

CHANGE_HISTORY_SQL = f"""
WITH v AS (
  SELECT id, {_VERSION_COLS_SQL}, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
         count(*) AS row_count
  FROM feed_records WHERE id IS NOT NULL GROUP BY ALL)
SELECT *, CAST(rank() OVER (PARTITION BY id ORDER BY first_seen) AS INTEGER) AS version_no FROM v
"""

DAILY_DROP_DIFF_SQL = f"""
WITH folders AS (
  SELECT year, month, day, count(*) AS rows,
         row_number() OVER (ORDER BY {_FOLDER_DATE_SQL}) AS idx
  FROM feed_records GROUP BY year, month, day),
vers AS (
  SELECT DISTINCT f.idx, r.id, {", ".join("r." + c for c in VERSION_FIELDS)}
  FROM feed_records r JOIN folders f USING (year, month, day) WHERE r.id IS NOT NULL),
ids AS (SELECT DISTINCT idx, id FROM vers),
firsts AS (SELECT id, min(idx) AS idx FROM ids GROUP BY id),
changed AS (
  SELECT c.idx, c.id FROM ids c JOIN ids p ON p.idx = c.idx - 1 AND p.id = c.id
  WHERE EXISTS (SELECT {_VERSION_COLS_SQL} FROM vers v WHERE v.idx = c.idx AND v.id = c.id
                EXCEPT SELECT {_VERSION_COLS_SQL} FROM vers w WHERE w.idx = p.idx AND w.id = p.id)
     OR EXISTS (SELECT {_VERSION_COLS_SQL} FROM vers w WHERE w.idx = p.idx AND w.id = p.id
                EXCEPT SELECT {_VERSION_COLS_SQL} FROM vers v WHERE v.idx = c.idx AND v.id = c.id))
SELECT f.year, f.month, f.day, f.rows,
  (SELECT count(*) FROM ids i WHERE i.idx = f.idx) AS distinct_ids,
  (SELECT count(*) FROM firsts x WHERE x.idx = f.idx) AS new_ids,
  (SELECT count(*) FROM ids p WHERE p.idx = f.idx - 1
     AND NOT EXISTS (SELECT 1 FROM ids c WHERE c.idx = f.idx AND c.id = p.id)) AS missing_ids,
  (SELECT count(*) FROM changed c WHERE c.idx = f.idx) AS changed_ids
FROM folders f
"""

QUALITY_REPORT_BY_DAY_SQL = """
WITH g AS (SELECT *, count(*) AS n FROM feed_records GROUP BY ALL),
c AS (SELECT *, length(regexp_replace(phone, '[^0-9]', '', 'g')) AS digits,
             (latitude IS NULL OR longitude IS NULL OR isnan(latitude) OR isnan(longitude)) AS missing
      FROM g)
SELECT year, month, day,
  CAST(sum(n) AS BIGINT) AS rows,
  CAST(coalesce(sum(n) FILTER (WHERE id IS NULL), 0) AS BIGINT) AS null_ids,
  CAST(sum(n - 1) AS BIGINT) AS repeated_rows,
  CAST(coalesce(sum(n) FILTER (WHERE state IS NULL), 0) AS BIGINT) AS null_states,
  CAST(coalesce(sum(n) FILTER (WHERE phone IS NOT NULL AND (digits = 0 OR digits > 19)), 0) AS BIGINT) AS unusable_phones,
  CAST(coalesce(sum(n) FILTER (WHERE missing), 0) AS BIGINT) AS missing_coords,
  CAST(coalesce(sum(n) FILTER (WHERE NOT missing AND (latitude < -90 OR latitude > 90 OR longitude < -180
       OR longitude > 180 OR (latitude = 0 AND longitude = 0))), 0) AS BIGINT) AS bad_coords
FROM c GROUP BY year, month, day
"""

EXACT_REPEAT_ROWS_SQL = "SELECT *, count(*) AS copies FROM feed_records GROUP BY ALL HAVING count(*) > 1"

LATE_ARRIVAL_REPORT_SQL = f"""
WITH d AS (SELECT {_FOLDER_DATE_SQL} AS landing_date,
                  CAST(timezone('UTC', fetched_at) - INTERVAL 3 HOUR AS DATE) AS fetch_date FROM feed_records)
SELECT landing_date, fetch_date, CAST(landing_date - fetch_date AS INTEGER) AS days_late, count(*) AS rows
FROM d WHERE landing_date > fetch_date GROUP BY landing_date, fetch_date
"""

LISTING_SPANS_SQL = f"""
WITH seen AS (SELECT DISTINCT id, {_FOLDER_DATE_SQL} AS day FROM feed_records),
days AS (SELECT day, row_number() OVER (ORDER BY day) AS n FROM (SELECT DISTINCT day FROM seen)),
p AS (SELECT id, day, n FROM seen JOIN days USING (day) WHERE id IS NOT NULL),
starts AS (SELECT id, n FROM p WHERE NOT EXISTS (SELECT 1 FROM p q WHERE q.id = p.id AND q.n BETWEEN p.n - 4 AND p.n - 1)),
spans AS (SELECT p.*, (SELECT count(*) FROM starts s WHERE s.id = p.id AND s.n <= p.n) AS span_no FROM p)
SELECT id, CAST(span_no AS INTEGER) AS span_no, min(day) AS first_day, max(day) AS last_day, count(*) AS days_present,
       max(n) - min(n) + 1 - count(*) AS days_absent, (SELECT max(n) FROM days) - max(n) <= 3 AS still_listed
FROM spans GROUP BY id, span_no
"""
