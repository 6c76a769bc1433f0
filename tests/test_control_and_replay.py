"""Chains, landing and silver checks over small landed data built here.  All lines and responses are made up."""
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from layerflow.functions.feed import SILVER_FIELDS
from layerflow.operators.tables import create_table_if_absent
from layerflow.plans import chain, daily, pages, silver, silver_check
from layerflow.sources.landing import declared_schema_scan, json_lines_scan
from layerflow.sources.schemas import load_declared_schema
from layerflow.streaming import sinks
from layerflow.workspace import new_run_folder, unique_name
from tests.oracle import duck_rows

DAYS = {
    "01": ['{"id":"a","state":"Ohio","latitude":1.50,"tags":["x",1e5],"size":2.0}', '{"id":"a","state":"Ohio"}', '{"id":null,"state":"Ohio"}', "{cut", ""],
    "02": ['{"id":"b","state":null,"updated_at":"now"}', '{"id":"a","state":"Iowa"}', '{"id":"x"} {"id":"y"}', "﻿{\"id\":\"c\"}"],
    "03": ['{"id":"d","latitude":"2.5"}', "null"],
}
LINES = "line_id bigint, source_file string, year string, month string, day string, line_no int, value string"


def line_rows(spark):
    rows = [
        (int(day) * 100 + n, f"year=2025/month=03/day={day}/part-000.jsonl", "2025", "03", day, n, value)
        for day, lines in DAYS.items() for n, value in enumerate(lines)
    ]
    return spark.createDataFrame(rows, LINES)


def land(root, *days):
    for day in days:
        path = os.path.join(root.removeprefix("file:"), f"year=2025/month=03/day={day}")
        os.makedirs(path, exist_ok=True)
        with open(os.path.join(path, "part-000.jsonl"), "w", encoding="utf-8") as fh:
            fh.write("\n".join(DAYS[day]) + "\n")


@pytest.fixture(scope="module")
def tables_dir(spark, data_dir):
    """A folder of tables with the lines above, and responses of three runs on two days."""
    path = new_run_folder(spark, "test-tables")
    line_rows(spark).write.parquet(f"{path}/feed_lines.parquet")
    at = lambda day, hour, minute=0: dt.datetime(2025, 3, day, hour, minute, tzinfo=dt.timezone.utc)
    rows = [
        (1, "r1", at(1, 4), at(1, 4, 1), 1, 500, ""), (2, "r1", at(1, 4), at(1, 4, 2), 1, 200, '[{"id":"a","latitude":1.50},{"id":"b"}]'),
        (2, "r1", at(1, 4), at(1, 4, 2), 1, 200, '[{"id":"a","latitude":1.50},{"id":"b"}]'), (3, "r1", at(1, 4), at(1, 4, 3), 2, 200, '[{"id":"c"'),
        (4, "r1", at(1, 4), at(1, 4, 4), 3, 503, "busy"), (5, "r1", at(1, 4), at(1, 4, 5), 3, 429, ""), (6, "r1", at(1, 4), at(1, 4, 6), 4, 200, "[]"),
        (7, "r2", at(2, 4), at(2, 4), 1, 200, '[{"id":"old"}]'), (8, "r3", at(3, 2, 59), at(3, 3), 1, 200, '[{"id":"new","longitude":-1e5}]'),
    ]
    types = "page_id bigint, run_id string, run_started_at timestamp, requested_at timestamp, page_no int, status int, body string"
    spark.createDataFrame(rows, types).write.parquet(f"{path}/api_pages.parquet")
    return path


def test_fetched_pages_land_as_written_and_are_reported(spark, tables_dir):
    path = new_run_folder(spark, "test-landing")
    got = {(r.run_id, r.page_no): (r.attempts, r.outcome, r.records, str(r.landing_date), r.replaced) for r in pages.fetch_and_land(spark, tables_dir, path).collect()}
    assert got == {
        ("r1", 1): (2, "landed", 2, "2025-03-01", False), ("r1", 2): (1, "cut", 0, "2025-03-01", False),
        ("r1", 3): (2, "failed", 0, "2025-03-01", False), ("r1", 4): (1, "empty", 0, "2025-03-01", False),
        ("r2", 1): (1, "landed", 1, "2025-03-02", True), ("r3", 1): (1, "landed", 1, "2025-03-02", False),
    }
    landed = {(r.day, r.value) for r in spark.read.schema("value string, day string").text(path).collect()}
    assert landed == {("01", '{"id":"a","latitude":1.50}'), ("01", '{"id":"b"}'), ("02", '{"id":"new","longitude":-1e5}')}


def test_fetched_pages_match_sql(spark, data_dir):
    sf = f"{data_dir}/sf0.001"
    _, expected = duck_rows(sf, pages.FETCH_AND_LAND_SQL)
    got = sorted((r.run_id, r.page_no, r.attempts, r.outcome, r.records, r.landing_date.isoformat(), r.replaced) for r in pages.fetch_and_land(spark, sf).collect())
    assert got == sorted(expected)


def test_replayed_day_changes_nothing(spark, tables_dir):
    rows = {r.item: (r.rows_before, r.rows_after, r.rewritten, r.changed) for r in daily.landing_replay_check(spark, tables_dir, "2025-03-01").collect()}
    assert rows == {
        "2025-03-01": (2, 2, True, False), "2025-03-02": (1, 1, False, False), "silver": (3, 3, None, False), "gold": (1, 1, None, False),
    }


def test_control_chain_run_twice(spark, tables_dir):
    name = unique_name("t")
    got = [tuple(r)[2:] for r in chain.control_chain(spark, tables_dir, name, runs=2).orderBy("day").collect()]
    # day, quarantined, records, metric_rows, rejected, inserted, target_rows
    assert got == [("01", 1, 3, 1, 1, 1, 1), ("02", 1, 3, 2, 0, 2, 3), ("03", 1, 1, 1, 0, 1, 4)]
    assert {r.value for r in spark.table(f"{name}.quarantine").collect()} == {"{cut", '{"id":"x"} {"id":"y"}', "null"}


def test_failing_step_is_named(spark):
    steps = chain.control_steps("nowhere")
    with pytest.raises(chain.StepError, match="step 1 .*missing_input"):
        chain.run_steps(spark, steps)
    df = spark.createDataFrame([("a",)], "id string")
    with pytest.raises(RuntimeError, match="step 1 "):
        chain.run_steps(spark, steps, given={"lines": df, "run": "x"})


def test_silver_equals_an_independent_parse(spark):
    root, table = new_run_folder(spark, "test-silver"), f"{unique_name('t')}.silver"
    land(f"{root}/landing", *DAYS)
    silver.bronze_to_silver(spark, f"{root}/landing", table, f"{root}/chk")
    rows = silver_check.compare_silver(spark.table(table), line_rows(spark)).collect()
    assert sorted(r.id for r in rows) == ["a", "b", "c", "d"]
    assert all(r.differences == [] and r.silver_hash == r.parsed_hash for r in rows)
    assert {r.silver_rescued for r in rows} == {'{"tags":"[\\"x\\",1e5]","size":"2.0"}', '{"updated_at":"now"}', None}
    broken = spark.table(table).where("id <> 'd'").withColumn("state", F.lit("Utah"))
    found = {r.id: r.differences for r in silver_check.compare_silver(broken, line_rows(spark)).collect()}
    assert found["a"] == ["state"] and len(found["d"]) == 19


def test_new_silver_columns_equal_a_fresh_build(spark):
    root, name = new_run_folder(spark, "test-silver"), unique_name("t")
    grown, fresh = f"{name}.grown", f"{name}.fresh"
    land(f"{root}/landing", "01")
    silver.bronze_to_silver(spark, f"{root}/landing", grown, f"{root}/chk")
    before = spark.table(grown).first().ingestion_time
    for _ in range(2):  # the second time there is nothing to add
        silver.add_silver_columns(spark, grown, ["updated_at", "tags"])
    land(f"{root}/landing", *DAYS)
    silver.bronze_to_silver(spark, f"{root}/landing", grown, f"{root}/chk")
    create_table_if_absent(spark, fresh, silver.silver_ddl(sorted([*SILVER_FIELDS, "updated_at", "tags"])))
    silver.bronze_to_silver(spark, f"{root}/landing", fresh, f"{root}/chk-fresh")
    a, b = (sorted(tuple(r) for r in spark.table(t).drop("ingestion_time").fillna("NULL").collect()) for t in (grown, fresh))
    assert a == b and len(a) == 4
    row = spark.table(grown).where("id = 'a'").first()
    assert (row.tags, row._rescued_data, row.ingestion_time) == ('["x",1e5]', '{"size":"2.0"}', before)


def test_scans_of_landed_lines(spark):
    root = new_run_folder(spark, "test-scan")
    land(root, *DAYS)
    rows = json_lines_scan(spark, root).collect()
    assert sorted((r.day, str(r.id), str(r.latitude)) for r in rows) == [
        ("01", "None", "None"), ("01", "a", "1.50"), ("01", "a", "None"), ("02", "a", "None"), ("02", "b", "None"), ("02", "c", "None"), ("03", "d", "2.5"),
    ]
    DAYS["04"] = ['{"id":7,"latitude":"1.5d"}', '{"id":["x"],"latitude":"NaN"}', '{"id":true,"latitude":"-1e2"}', '{"id":"e","latitude":1.50}']
    try:
        land(f"{root}-odd", "04")
    finally:
        del DAYS["04"]
    fields = [{"name": n, "type": t, "nullable": True, "metadata": {}} for n, t in (("id", "string"), ("latitude", "double"), ("day", "string"))]
    schema, parts = load_declared_schema({"partition_by": ["day"], "schema": {"type": "struct", "fields": fields}})
    got = {tuple(r) for r in declared_schema_scan(spark, f"{root}-odd", schema, parts).collect()}
    assert got == {("7", None, "04"), (None, None, "04"), (None, -100.0, "04"), ("e", 1.5, "04")}


def test_metrics_of_two_checkpoints_stay_apart(spark):
    root, table = new_run_folder(spark, "test-metrics"), f"{unique_name('t')}.metrics"
    spark.createDataFrame([("Ohio",), ("Ohio",), (None,)], "state string").write.parquet(f"{root}/in")
    for chk in ("one", "two", "two"):
        sinks.metrics_stream(spark.readStream.schema("state string").parquet(f"{root}/in"), "state", "breweries", table, f"{root}/{chk}")
    spark.catalog.refreshTable(table)
    got = sorted((str(r.state), r.record_count, r.batch_id, r.table_name) for r in spark.table(table).collect())
    assert got == [("None", 1, 0, "breweries")] * 2 + [("Ohio", 2, 0, "breweries")] * 2


def test_chain_of_a_day_shuffles_by_the_cores(spark):
    """More shuffle partitions, as larger tables need, don't add tasks to the run over one day."""
    path, ns = new_run_folder(spark, "test-tables"), unique_name("control")
    rows = [(n, "part-000.jsonl", "2025", "03", "01", n, f'{{"id":"{n}"}}') for n in range(500)]
    spark.createDataFrame(rows, LINES).write.parquet(f"{path}/feed_lines.parquet")
    settings = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        assert chain.control_chain(spark, path, ns).first()["inserted"] == 500
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    files = spark.table(f"{ns}.breweries").select(F.input_file_name()).distinct().count()
    assert files <= 2 * spark.sparkContext.defaultParallelism
