"""The stored daily chains over landed lines made up here."""
import json
import os

import pytest

from layerflow.plans import silver
from layerflow.plans.chain import StepError
from layerflow.plans.stored import stored_daily_chains
from layerflow.workspace import new_run_folder, unique_name

DAYS = {
    "01": ['{"id":"a","state":"Ohio","latitude":1.50,"size":2}', '{"id":"a","state":"Iowa"}', '{"id":null,"state":"Ohio"}', "{cut", ""],
    "02": ['{"id":"b"}', '{"id":"a","state":"Utah"}', '{"id":"c","state":"Ohio"}'],
    "03": ['{"id":"a","state":"Utah"}', '{"id":"d","state":"Ohio"}'],
}


def steps(name, *rows):
    return [
        {"config_name": name, "step_no": n, "function": f, "params": json.dumps(params), "inputs": json.dumps(inputs), "output": out}
        for n, (f, params, inputs, out) in enumerate(rows, 1)
    ]


SILVER = steps(
    "to_silver",
    ("stream_read_path", {"format": "json", "path": "landing"}, {"spark": "spark"}, "raw"),
    ("audit_columns", {}, {"df": "raw"}, "audited"),
    ("row_hash", {}, {"df": "audited"}, "hashed"),
    ("require_not_null", {"columns": ["id"]}, {"df": "hashed"}, "valid"),
    ("dedup_by_key", {"merge_key": "id"}, {"df": "valid"}, "final"),
    ("merge_insert_stream", {"target_table": "silver.t", "join_cols": ["id", "row_hash"], "checkpoint_location": "chk/s"}, {"df": "final"}, None),
)
GOLD = steps(
    "to_gold",
    ("stream_read_table", {"table": "silver.t"}, {"spark": "spark"}, "silver"),
    ("grouped_metrics", {"agg_by": ["state"], "metrics": [["total", "id", "count"]]}, {"df": "silver"}, "gold"),
    ("merge_insert_stream", {"target_table": "gold.t", "join_cols": ["state"], "checkpoint_location": "chk/g"}, {"df": "gold"}, None),
)


def land(root, *days):
    for day in days:
        path = f"{root.removeprefix('file:')}/landing/year=2025/month=03/day={day}"
        os.makedirs(path)
        with open(f"{path}/part-000.jsonl", "w", encoding="utf-8") as fh:
            fh.write("\n".join(DAYS[day]) + "\n")


def stored_rows(spark, table):
    return sorted(tuple(map(str, r)) for r in spark.table(table).drop("ingestion_time").collect())


def test_chains_run_from_landed_lines_to_gold(spark):
    root, prefix = new_run_folder(spark, "test-stored"), f"{unique_name('t')}_"
    land(root, "01", "02")
    report = stored_daily_chains(spark, SILVER, GOLD, root, prefix)
    assert [tuple(r) for r in report.collect()] == [
        ("to_silver", 1, "stream_read_path", 6, None), ("to_silver", 2, "audit_columns", 6, None), ("to_silver", 3, "row_hash", 6, None),
        ("to_silver", 4, "require_not_null", 5, None), ("to_silver", 5, "dedup_by_key", 3, None), ("to_silver", 6, "merge_insert_stream", 3, None),
        ("to_gold", 1, "stream_read_table", 3, None), ("to_gold", 2, "grouped_metrics", 2, 3), ("to_gold", 3, "merge_insert_stream", 2, 3),
    ]
    land(root, "03")  # a later run adds only the new id, though another comes with a new hash
    stored_daily_chains(spark, SILVER, GOLD, root, prefix)
    silver.bronze_to_silver(spark, f"{root}/landing", f"{prefix}fresh.t", f"{root}/chk/fresh")
    got = stored_rows(spark, f"{prefix}silver.t")
    assert got == stored_rows(spark, f"{prefix}fresh.t") and len(got) == 4


def test_a_broken_chain_starts_no_stream(spark):
    root, prefix = new_run_folder(spark, "test-stored"), f"{unique_name('t')}_"
    land(root, "01")
    with pytest.raises(StepError, match="step 2 .*unknown_function"):
        stored_daily_chains(spark, SILVER, [GOLD[0], {**GOLD[1], "function": "grouped"}, GOLD[2]], root, prefix)
    assert not spark.catalog.tableExists(f"{prefix}silver.t")


def test_a_failing_step_is_named(spark):
    root, prefix = new_run_folder(spark, "test-stored"), f"{unique_name('t')}_"
    land(root, "01")
    broken = [*SILVER[:3], {**SILVER[3], "params": json.dumps({"columns": ["nowhere"]})}, *SILVER[4:]]
    with pytest.raises(RuntimeError, match=r"step 4 \(require_not_null\) failed"):
        stored_daily_chains(spark, broken, GOLD, root, prefix)
