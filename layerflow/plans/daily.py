"""The daily flow: land the feed's responses by Brasília day, update silver by
insert-only merge, then refresh gold counts per state.

Stages run in order and stop at the first failure.  Every stage resumes from its
checkpoint, so rerunning a day, or the whole job, on the same input changes
nothing: re-landed files hold ids silver already has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.functions.feed import DATE_PARTS
from layerflow.plans.gold import silver_to_gold
from layerflow.plans.pages import land_records, landed_days, landed_records
from layerflow.plans.silver import bronze_to_silver
from layerflow.sources.landing import read_landed_lines
from layerflow.workspace import SavedTable, new_run_folder, unique_name


class DailyFlow:
    """The landing folder, tables and checkpoints of one daily flow, and its stages."""

    def __init__(self, spark: SparkSession, root: str | None = None, namespace: str | None = None):
        self.spark, self.root = spark, root or new_run_folder(spark, "daily")
        ns = namespace or unique_name("brewery")
        self.landing = f"{self.root}/landing"
        self.silver, self.gold, self.quarantine = f"{ns}_silver.breweries", f"{ns}_gold.breweries_by_state", f"{ns}_control.quarantine"

    def run(self, records: DataFrame, days: DataFrame) -> None:
        """Lands the records of ``days``, then brings silver and gold up to date."""
        land_records(records, days, self.landing)
        bronze_to_silver(
            self.spark, self.landing, self.silver, f"{self.root}/checkpoints/silver", quarantine_table=self.quarantine,
            silver_location=f"{self.root}/tables/silver",
        )
        silver_to_gold(self.spark, self.silver, self.gold, f"{self.root}/checkpoints/gold", gold_location=f"{self.root}/tables/gold")


def daily_refresh(
    spark: SparkSession, tables_dir: str, root: str | None = None, namespace: str | None = None,
    runs: int = 1,
) -> DataFrame:
    """Runs the daily flow ``runs`` times over the stored responses and returns gold."""
    flow = DailyFlow(spark, root, namespace)
    for _ in range(runs):
        flow.run(landed_records(spark, tables_dir), landed_days(spark, tables_dir))
    return spark.table(flow.gold).select("state", F.col("total").cast("bigint"))


def stored_state(flow: DailyFlow) -> DataFrame:
    """(item, rows, digest, files) of each landed day, silver and gold, as stored.  The digest adds up a hash of
    each row, so it counts repeats and ignores order."""
    spark = flow.spark

    def summed(*columns: str) -> F.Column:
        return F.sum(F.xxhash64(*columns).cast("decimal(38,0)")).alias("digest")

    landed = read_landed_lines(spark, flow.landing)
    state = landed.groupBy(F.concat_ws("-", *DATE_PARTS).alias("item")).agg(
        F.count(F.when(F.col("value") != "", 1)).alias("rows"), summed("value"), F.array_sort(F.collect_set("source_file")).alias("files")
    )
    for item, table in (("silver", flow.silver), ("gold", flow.gold)):
        rows = spark.table(table)
        state = state.union(rows.agg(F.count(F.lit(1)).alias("rows"), summed(*rows.columns)).select(
            F.lit(item).alias("item"), "rows", "digest", F.lit(None).cast("array<string>").alias("files")
        ))
    return SavedTable(state, "stored-state").df


def landing_replay_check(spark: SparkSession, tables_dir: str, replay_until: str = "2025-04-14") -> DataFrame:
    """Runs the daily flow, then one landed day again on the same responses, and compares what is stored before and after.

    The day is the latest up to ``replay_until``, or the first.  ``rewritten`` tells which folders have new files."""
    flow = DailyFlow(spark)
    records, days = landed_records(spark, tables_dir), landed_days(spark, tables_dir)
    flow.run(records, days)
    before = stored_state(flow)
    named = F.concat_ws("-", *DATE_PARTS)
    latest, first = days.agg(F.max(F.when(named <= replay_until, named)), F.min(named)).first()
    flow.run(records.where(named == (latest or first)), days.where(named == (latest or first)))
    a, b = before.alias("a"), stored_state(flow).alias("b")
    return a.join(b, "item", "full_outer").select(
        "item", F.col("a.rows").alias("rows_before"), F.col("b.rows").alias("rows_after"), (F.col("a.files") != F.col("b.files")).alias("rewritten"),
        (~F.col("a.digest").eqNullSafe(F.col("b.digest")) | ~F.col("a.rows").eqNullSafe(F.col("b.rows"))).alias("changed"),
    )


# DuckDB statement for gold after the daily flow: each kept run's records, earliest
# day then page then position per id, counted per state.
DAILY_REFRESH_SQL = """
WITH r AS (SELECT DISTINCT ON (page_id) * FROM api_pages),
d AS (SELECT *, CAST(timezone('UTC', run_started_at) - INTERVAL 3 HOUR AS DATE) AS local_day FROM r),
kept AS (SELECT local_day, arg_max(run_id, run_started_at) AS run_id FROM (SELECT DISTINCT local_day, run_id, run_started_at FROM d) GROUP BY local_day),
ok AS (SELECT d.local_day, d.page_no, d.body FROM d JOIN kept USING (run_id)
       WHERE d.status = 200 AND json_valid(d.body) AND starts_with(ltrim(d.body), '[')),
items AS (SELECT local_day, page_no, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS item_no, body FROM ok),
recs AS (SELECT local_day, page_no, item_no, json_extract_string(body, '$[' || item_no || '].id') AS id,
                json_extract_string(body, '$[' || item_no || '].state') AS state FROM items),
firsts AS (SELECT id, arg_min(state, (local_day, page_no, item_no)) AS state FROM recs WHERE id IS NOT NULL GROUP BY id)
SELECT state, count(*) AS total FROM firsts GROUP BY state
"""
