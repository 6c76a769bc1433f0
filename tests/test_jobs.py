"""Jobs over the smallest tables, compared with the DuckDB statements beside them."""
import pytest
from pyspark.sql import functions as F

from layerflow.plans import catalog, chain, daily, directory, lines, pages
from layerflow.workspace import unique_name
from tests.oracle import assert_same, duck_rows

CHECKED = [
    (directory, "require_not_null"), (directory, "clean_phone"), (directory, "clean_url"),
    (directory, "standardize_dates"), (directory, "late_data_filter"), (directory, "grouped_metrics"),
    (directory, "state_counts_by_day"), (directory, "shared_phone_report"), (directory, "change_history"),
    (directory, "daily_drop_diff"), (directory, "quality_report_by_day"), (directory, "exact_repeat_rows"),
    (directory, "late_arrival_report"), (directory, "listing_spans"), (lines, "landing_file_accounting"), (pages, "page_fetch_audit"),
    (catalog, "layer_schema_diff"), (catalog, "create_table_if_absent"), (catalog, "not_null_constraint"),
    (catalog, "partitioned_table"),
]


@pytest.fixture(scope="module")
def tables_dir(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.mark.parametrize("module,name", CHECKED, ids=[n for _, n in CHECKED])
def test_job_matches_sql(spark, tables_dir, module, name):
    assert_same(getattr(module, name)(spark, tables_dir), tables_dir, getattr(module, name.upper() + "_SQL"))


def test_odd_tables_quality_report(spark, data_dir):
    odd = f"{data_dir}/odd"
    assert_same(directory.quality_report_by_day(spark, odd), odd, directory.QUALITY_REPORT_BY_DAY_SQL)
    assert_same(directory.exact_repeat_rows(spark, odd), odd, directory.EXACT_REPEAT_ROWS_SQL)


def test_daily_refresh_and_rerun(spark, tables_dir):
    assert_same(daily.daily_refresh(spark, tables_dir, runs=2), tables_dir, daily.DAILY_REFRESH_SQL)


def test_approx_distinct_within_five_percent(spark, data_dir):
    odd = f"{data_dir}/odd"
    est = {r.state: r.ids_estimate for r in directory.approx_distinct_ids_by_state(spark, odd).collect()}
    _, exact = duck_rows(odd, "SELECT state, count(DISTINCT id) FROM feed_records GROUP BY state")
    for state, n in exact:
        assert abs(est[state] - n) <= 0.05 * n
    days = {r.day: r.ids_estimate for r in directory.approx_distinct_ids_by_day(spark, odd).collect()}
    _, total = duck_rows(odd, "SELECT count(DISTINCT id) FROM feed_records")
    assert abs(days["all"] - total[0][0]) <= 0.05 * total[0][0]


def test_clusters_on_odd_tables(spark, data_dir):
    odd = f"{data_dir}/odd"
    out = directory.brewery_duplicate_clusters(spark, odd)
    rows = out.collect()
    assert rows and all(r.cluster_size >= 2 and r.cluster_id <= r.id for r in rows)
    sizes = out.groupBy("cluster_id").agg(F.count("*").alias("n"), F.max("cluster_size").alias("s")).collect()
    assert all(r.n == r.s for r in sizes)


def test_step_config_check(spark, tables_dir):
    got = {r.config_name: (r.ok, r.failed_step, r.reason) for r in chain.step_config_check(spark, tables_dir).collect()}
    assert got["contacts"] == (True, None, None)
    assert got["gold_unknown_fn"] == (False, 2, "unsupported_aggregate")
    assert got["silver_wrong_arg"] == (False, 2, "unknown_argument")
    assert got["missing_input"] == (False, 1, "missing_input")


def test_row_hash_and_rescued_cover_every_record(spark, tables_dir):
    n = lines.row_hash(spark, tables_dir).count()
    assert n == lines.rescued_data(spark, tables_dir).count()
    _, acc = duck_rows(tables_dir, "SELECT sum(records) FROM (" + lines.LANDING_FILE_ACCOUNTING_SQL + ")")
    assert n == acc[0][0]


def test_field_changes_lead_from_first_to_last_record(spark, data_dir):
    from layerflow.functions.feed import VERSION_FIELDS, parse_records

    odd = f"{data_dir}/odd"
    order = lambda r: (r.year, r.month, r.day, r.source_file, r.line_no, r.line_id)
    by_id = {}
    for r in sorted(parse_records(lines.lines(spark, odd)).collect(), key=order):
        if r.id is not None:
            by_id.setdefault(r.id, []).append(r)
    expected = {
        (new.line_id, f, new.id, old[f], new[f])
        for rows in by_id.values() for old, new in zip(rows, rows[1:]) for f in VERSION_FIELDS if old[f] != new[f]
    }
    got = [tuple(r)[:5] for r in lines.field_change_log(spark, odd).collect()]
    assert expected and len(got) == len(expected) and set(got) == expected


def test_validation_splits_all_rows(spark, data_dir):
    odd, name = f"{data_dir}/odd", unique_name("checked")
    rejected = directory.validation_quarantine(spark, odd, f"{name}.bad", f"{name}.good")
    rows = directory.records(spark, odd)
    assert rejected.count() == rows.where("id IS NULL").count() > 0
    assert rejected.where("error_reason IS NULL OR ingestion_time IS NULL").isEmpty()
    good = spark.table(f"{name}.good")
    assert good.exceptAll(rows.where("id IS NOT NULL")).isEmpty() and good.count() == rows.where("id IS NOT NULL").count()


def test_latest_version_has_the_latest_time(spark, data_dir):
    odd = f"{data_dir}/odd"
    got = directory.latest_version_per_id(spark, odd)
    _, expected = duck_rows(odd, "SELECT id, max(fetched_at) AS last_seen FROM feed_records WHERE id IS NOT NULL GROUP BY id")
    assert got.count() == len(expected)
    landed = directory.records(spark, odd).select("id", F.col("fetched_at").alias("last_seen"), "name", "state", "phone")
    assert got.select("id", "last_seen", "name", "state", "phone").join(
        landed.distinct().withColumn("found", F.lit(1)), ["id", "last_seen"], "left_anti").isEmpty()
    assert directory.state_type_counts(spark, odd).agg(F.sum("breweries")).first()[0] == len(expected)
    assert directory.cleaned_contacts(spark, odd).select("id").distinct().count() == len(expected)
