import math

import pytest
from pyspark.sql import functions as F

from layerflow.operators import aggregates, clusters, merge, tables, transforms, versions
from layerflow.plans import chain
from layerflow.streaming.readers import read_stream
from layerflow.workspace import new_run_folder, unique_name


def test_grouped_metrics_rules(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", float("nan")), (None, 2.0), ("b", None)], "k string, v double")
    out = {r.k: r for r in aggregates.grouped_metrics(df, ["k"], [("n", "v", "COUNT"), ("mx", "v", "Max")]).collect()}
    assert out["a"].n == 2 and math.isnan(out["a"].mx)
    assert out[None].n == 1 and out["b"].n == 0 and out["b"].mx is None
    with pytest.raises(ValueError):
        aggregates.grouped_metrics(df, ["k"], [("m", "v", "median")])
    assert aggregates.grouped_metrics(df, [], [("n", "v", "count")]) is df
    assert aggregates.grouped_metrics(df, ["k"], []) is df


def test_dedup_null_keys_collapse(spark):
    df = spark.createDataFrame([(None, 1), (None, 2), ("a", 3), ("a", 3)], "k string, v int")
    assert aggregates.dedup_by_key(df, "k").count() == 2
    assert aggregates.dedup_by_key(df, "k", "v").count() == 3


def test_earliest_per_key(spark):
    df = spark.createDataFrame([("a", 2, "late"), ("a", 1, "early"), ("b", 5, "only")], "k string, o int, v string")
    got = {r.k: r.v for r in aggregates.earliest_per_key(df, ["k"], ["o"]).collect()}
    assert got == {"a": "early", "b": "only"}


def test_require_not_null_keeps_nan_and_empty(spark):
    df = spark.createDataFrame([("", float("nan")), (None, 1.0), ("x", None)], "s string, d double")
    assert transforms.require_not_null(df, ["s", "d"]).count() == 1
    assert transforms.require_not_null(df, "s").count() == 2
    assert transforms.require_not_null(df, []).count() == 3


def test_anti_join_null_keys_always_new(spark):
    src = spark.createDataFrame([("a", "1"), ("b", "2"), (None, "3"), ("c", None), ("c", None)], "id string, p string")
    tgt = spark.createDataFrame([("a", "1"), ("b", "9"), (None, "3")], "id string, p string")
    got = sorted((r.id or "", r.p or "") for r in merge.new_rows_anti_join(src, tgt, ["id", "p"]).collect())
    assert got == [("", "3"), ("b", "2"), ("c", ""), ("c", "")]


def test_anti_join_sends_no_keys_through_the_driver(spark):
    rows = spark.createDataFrame([("a",), (None,)], "id string")
    found = merge.new_rows_anti_join(rows, rows, "id")
    assert [r.id for r in found.collect()] == [None]
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_merge_insert_batch_twice(spark):
    name = f"{unique_name('t')}.target"
    tables.create_table_if_absent(spark, name, "id string, v int", new_run_folder(spark, "t"))
    src = spark.createDataFrame([("n", 1), ("n", 1), (None, 2)], "id string, v int")
    merge.merge_insert_batch(spark, src, name, "id")
    merge.merge_insert_batch(spark, src, name, "id")
    rows = sorted((r.id or "", r.v) for r in spark.table(name).collect())
    assert rows == [("", 2), ("", 2), ("n", 1), ("n", 1)]


def test_create_if_absent_leaves_existing(spark):
    name = f"{unique_name('t')}.keep"
    tables.create_table_if_absent(spark, name, "(a string, b bigint)", new_run_folder(spark, "t"))
    tables.create_table_if_absent(spark, name, "c double", new_run_folder(spark, "t"))
    assert spark.table(name).columns == ["a", "b"]


def test_append_checked_rejects_whole_write(spark):
    name = f"{unique_name('t')}.req"
    tables.create_table_if_absent(spark, name, "id string, v int", new_run_folder(spark, "t"))
    df = spark.createDataFrame([("a", 1), (None, 2)], "id string, v int")
    with pytest.raises(Exception, match="NOT NULL constraint violated: column id"):
        tables.append_checked(spark, df, name, ["id"])
    assert spark.table(name).count() == 0


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_value = {}
    for k, v in pairs:
        find(k)
        by_value.setdefault(v, []).append(k)
    for ks in by_value.values():
        for k in ks[1:]:
            a, b = find(ks[0]), find(k)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for k in parent:
        groups.setdefault(find(k), []).append(k)
    return {k: (min(g), len(g)) for g in groups.values() for k in g}


def test_connected_clusters_match_union_find(spark):
    # A chain a-b-c-d through alternating values, a hot value shared by many keys,
    # and a singleton.
    pairs = [("d", "v1"), ("c", "v1"), ("c", "v2"), ("b", "v2"), ("b", "v3"), ("a", "v3"), ("z", "solo")]
    pairs += [(f"h{i:02d}", "hot") for i in range(30)] + [("h29", "v9"), ("y", "v9")]
    df = spark.createDataFrame(pairs, "id string, value string")
    got = {r.id: (r.cluster_id, r.cluster_size) for r in clusters.connected_clusters(df).collect()}
    assert got == _union_find(pairs)


def test_daily_drop_diff_brute_force(spark):
    rows = [
        ("2025", "03", "01", "a", "x"), ("2025", "03", "01", "b", "y"), ("2025", "03", "01", None, "n"),
        ("2025", "03", "02", "a", "x"), ("2025", "03", "02", "b", "y2"), ("2025", "03", "02", "c", "z"),
        ("2025", "03", "04", "c", "z"), ("2025", "03", "04", "c", "z"), ("2025", "03", "04", "a", "x"),
    ]
    df = spark.createDataFrame(rows, "year string, month string, day string, id string, name string")
    got = {r.day: (r.rows, r.distinct_ids, r.new_ids, r.missing_ids, r.changed_ids)
           for r in versions.daily_drop_diff(df, "id", ["name"]).collect()}
    assert got == {"01": (3, 2, 2, 0, 0), "02": (3, 3, 1, 0, 1), "04": (3, 2, 0, 1, 0)}


def test_read_stream_needs_a_source(spark):
    with pytest.raises(ValueError):
        read_stream(spark)


def test_chain_check_reports_step():
    steps = [
        {"step_no": 1, "function": "audit_columns", "params": "{}", "inputs": '{"df": "raw"}', "output": "a"},
    ]
    with pytest.raises(chain.StepError) as e:
        chain.check_steps(steps)
    assert e.value.step_no == 1 and e.value.reason == "missing_input"
    bad_fn = [{"step_no": 1, "function": "nope", "params": "{}", "inputs": "{}", "output": None}]
    with pytest.raises(chain.StepError, match="unknown_function"):
        chain.check_steps(bad_fn)
