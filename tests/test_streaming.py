import os

import pytest
from pyspark.sql import functions as F

from layerflow.operators.tables import create_table_if_absent
from layerflow.plans import gold, silver
from layerflow.plans.pages import land_records
from layerflow.sources.landing import read_landed_lines
from layerflow.streaming import readers, sinks, state
from layerflow.workspace import new_run_folder, unique_name


def _land(root, day, lines):
    path = os.path.join(root.replace("file:", ""), "landing", "year=2025", "month=03", f"day={day}")
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, "part-000.jsonl"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


# Made-up landed lines for the test: a repeat, a changed version, a bad line, a
# record without an id and a blank line.
DROP_1 = ['{"id": "a", "state": "Oregon", "name": "A"}', '{"id": "a", "state": "Oregon", "name": "A"}',
          '{"id": "b", "state": null, "name": "B"}', '{"id": null, "state": "Ohio"}', "{cut", ""]
DROP_2 = ['{"id": "a", "state": "Oregon", "name": "A2"}', '{"id": "c", "state": "Oregon", "name": "C"}']


def test_silver_and_gold_over_three_runs(spark):
    root = new_run_folder(spark, "test")
    ns = unique_name("t")
    s_tab, g_tab, q_tab = f"{ns}_s.silver", f"{ns}_g.gold", f"{ns}_q.quarantine"

    def run(**kw):
        silver.bronze_to_silver(spark, f"{root}/landing", s_tab, f"{root}/chk/s", quarantine_table=q_tab, **kw)
        gold.silver_to_gold(spark, s_tab, g_tab, f"{root}/chk/g")

    _land(root, "01", DROP_1)
    run()
    _land(root, "02", DROP_2)
    run()
    run()
    rows = {r.id: r for r in spark.table(s_tab).collect()}
    assert sorted(rows) == ["a", "b", "c"]
    assert rows["a"].name == "A" and rows["a"].source_file.endswith("day=01/part-000.jsonl")
    assert all(r.row_hash and r.ingestion_time for r in rows.values())
    counts = {r.state: r.total for r in spark.table(g_tab).collect()}
    assert counts == {"Oregon": 2, None: 1}
    assert spark.table(q_tab).count() == 1


def test_history_keeps_each_version_once(spark):
    root = new_run_folder(spark, "test")
    table = f"{unique_name('t')}.history"
    _land(root, "01", DROP_1)
    _land(root, "02", DROP_2 + DROP_1[:1])
    silver.bronze_to_silver(spark, f"{root}/landing", table, f"{root}/chk", keep_history=True)
    silver.bronze_to_silver(spark, f"{root}/landing", table, f"{root}/chk", keep_history=True)
    got = sorted((r.id, r.name) for r in spark.table(table).collect())
    assert got == [("a", "A"), ("a", "A2"), ("b", "B"), ("c", "C")]


def failing_after(function):
    def run(*args):
        function(*args)
        raise RuntimeError("stopped after the write")

    return run


def test_replay_after_failure_adds_nothing(spark, monkeypatch):
    root = new_run_folder(spark, "test")
    table = f"{unique_name('t')}.replay"
    bad = f"{unique_name('t')}.bad"
    _land(root, "01", DROP_1)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped after the write"):
        patch.setattr(silver, "merge_insert_batch", failing_after(silver.merge_insert_batch))
        silver.bronze_to_silver(spark, f"{root}/landing", table, f"{root}/chk", quarantine_table=bad)
    assert spark.table(bad).count() == 1
    silver.bronze_to_silver(spark, f"{root}/landing", table, f"{root}/chk", quarantine_table=bad)
    assert spark.table(bad).count() == 1
    assert spark.table(table).count() == 2
    assert spark.table(table).select(F.countDistinct("id")).first()[0] == 2


@pytest.mark.parametrize("sink", [sinks.append_stream, sinks.quarantine_stream])
def test_replayed_appends_add_nothing(spark, monkeypatch, sink):
    root, table = new_run_folder(spark, "test"), f"{unique_name('t')}.appended"

    def add_and_run(ids):
        if ids:
            spark.createDataFrame([(i,) for i in ids], "id string").write.mode("append").parquet(f"{root}/in")
        sink(spark.readStream.schema("id string").parquet(f"{root}/in"), table, f"{root}/chk")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped after the write"):
        patch.setattr(sinks, "write_batch", failing_after(sinks.write_batch))
        add_and_run(["a", "a", None])
    add_and_run([])
    add_and_run(["a", "b"])
    spark.catalog.refreshTable(table)
    assert sorted(str(r.id) for r in spark.table(table).collect()) == ["None", "a", "a", "a", "b"]


def test_rerun_without_records_empties_its_day_only(spark):
    root = new_run_folder(spark, "test")
    parts = "year string, month string, day string"
    days = spark.createDataFrame([("2025", "03", "01"), ("2025", "03", "02")], parts)
    schema = f"{parts}, page_no int, item_no int, json string"
    rows = [("2025", "03", d, 1, i, f'{{"id": "{d}{i}"}}') for d in ("01", "02") for i in (1, 0)]
    land_records(spark.createDataFrame(rows, schema), days, root)
    land_records(spark.createDataFrame([], schema), days.where("day = '02'"), root)
    left = [r.value for r in spark.read.text(root).collect()]
    assert left == ['{"id": "010"}', '{"id": "011"}', ""] or left == ["", '{"id": "010"}', '{"id": "011"}']


def test_gold_tells_empty_states_from_null(spark):
    from layerflow.plans import gold

    root, name = new_run_folder(spark, "test"), unique_name("gold_states")
    silver = f"{name}_silver"
    spark.createDataFrame([("a", ""), ("b", None), ("c", "Ohio"), ("d", "")], "id string, state string").write.option(
        "path", f"{root}/silver"
    ).saveAsTable(silver)
    for insert_only in (False, True):
        target = f"{name}_{str(insert_only).lower()}"
        gold.silver_to_gold(spark, silver, target, f"{root}/{target}", insert_only=insert_only, gold_location=f"{root}/t{target}")
        assert {(r.state, r.total) for r in spark.table(target).collect()} == {("", 2), (None, 1), ("Ohio", 1)}


def test_earliest_record_of_a_file_read_in_parts(spark):
    root, table = new_run_folder(spark, "test"), f"{unique_name('t')}.parts"
    _land(root, "01", [f'{{"id": "{i % 7}", "name": "{i}"}}' for i in range(5000)])
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "4096")
    try:
        assert read_landed_lines(spark, f"{root}/landing").select("split_start").distinct().count() > 10
        silver.bronze_to_silver(spark, f"{root}/landing", table, f"{root}/chk")
    finally:
        spark.conf.set(setting, before)
    assert {(r.id, r.name) for r in spark.table(table).collect()} == {(str(i), str(i)) for i in range(7)}


def test_merging_stream_reads_a_targets_rows_twice_at_most(spark, monkeypatch):
    root, table = new_run_folder(spark, "test"), f"{unique_name('t')}.target"
    create_table_if_absent(spark, table, "id string, v int", f"{root}/target")
    spark.createDataFrame([("a", 0)] * 3 + [(None, 0)], "id string, v int").write.insertInto(table)
    for v, ids in enumerate([["a", "b", "b"], ["b", "c", None], ["c", "c"], ["c", "a", "d", "d"]], 1):
        spark.createDataFrame([(i, v) for i in ids], "id string, v int").coalesce(1).write.mode("append").parquet(f"{root}/in")
        for f in os.scandir(f"{root}/in".replace("file:", "")):
            if f.stat().st_mtime > 1_700_001_000:
                os.utime(f.path, (1_700_000_000 + v, 1_700_000_000 + v))
    merges, merge = [], sinks.merge_insert_batch
    monkeypatch.setattr(sinks, "merge_insert_batch", lambda *args: merges.append(1) or merge(*args))
    rows = readers.read_stream(spark, path=f"{root}/in", options={"maxFilesPerTrigger": "1"}, schema="id string, v int")
    for _ in range(2):
        sinks.merge_insert_stream(rows, table, "id", f"{root}/chk")
    got = sorted((r.id or "", r.v) for r in spark.table(table).collect())
    assert got == [("", 0), ("", 2), ("a", 0), ("a", 0), ("a", 0), ("b", 1), ("b", 1), ("c", 2), ("d", 4), ("d", 4)]
    assert len(merges) == 1


@pytest.mark.parametrize("job", ["dedup", "counts"])
def test_state_is_kept_in_few_partitions(spark, job):
    root, before = new_run_folder(spark, "test"), spark.conf.get(sinks.PARTITIONS)
    spark.range(5).selectExpr("cast(id % 2 as string) AS id").write.parquet(f"{root}/rows")
    rows = readers.read_stream(spark, path=f"{root}/rows")
    found = state.stream_dedup(rows, "id") if job == "dedup" else state.stream_running_aggregate(rows, ["id"], [("total", "id", "count")])
    table = f"{unique_name('t')}.rows"
    spark.conf.set(sinks.PARTITIONS, "40")
    try:
        sinks.append_stream(found, table, f"{root}/chk", output_mode="update")
        assert spark.conf.get(sinks.PARTITIONS) == "40"
    finally:
        spark.conf.set(sinks.PARTITIONS, before)
    assert spark.table(table).count() == 2
    kept = [p for p in os.listdir(f"{root}/chk/state/0".replace("file:", "")) if p.isdigit()]
    assert 0 < len(kept) <= spark.sparkContext.defaultParallelism / 2
