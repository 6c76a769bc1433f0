"""Configured chains: run operators in the order a step configuration lists them.

A configuration is a list of steps ``{step_no, function, params, inputs, output}``.
``params`` are literal arguments; ``inputs`` map argument names to the output of
an earlier step (or to ``spark``, the session).  Named inputs override literal
parameters of the same name, and one output may feed several later steps.  Every
configuration is checked as a whole before any step runs, so a broken step is
reported, with its number, before anything is read or written.

Steps name operators from a fixed registry; planning is left to Catalyst, since
each step only adds to a lazy DataFrame (or starts a stream and waits for it).
"""

from __future__ import annotations

import inspect
import json
from collections.abc import Callable, Collection

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerflow.functions.feed import DATE_PARTS, SILVER_FIELDS, with_records
from layerflow.operators import aggregates, merge, transforms
from layerflow.operators.tables import create_table_if_absent
from layerflow.sources import landing
from layerflow.sources.tables import read_table
from layerflow.streaming import readers, sinks, state
from layerflow.workspace import new_run_folder, ship_library, unique_name


class StepError(ValueError):
    """A step that cannot run, with its number and the reason."""

    def __init__(self, step_no: int, function: str, reason: str, detail: str):
        super().__init__(f"step {step_no} ({function}): {reason}: {detail}")
        self.step_no, self.function, self.reason, self.detail = step_no, function, reason, detail


def _merge_insert_stream(df: DataFrame, target_table: str, join_cols, checkpoint_location: str):
    return sinks.merge_insert_stream(df, target_table, join_cols, checkpoint_location, save_batches=True)


def _stream_or_batch_dedup(df: DataFrame, merge_key, order_col=None):
    """Landed records keep the earliest of each key, others any."""
    if "_metadata" in df.columns and not order_col:
        return aggregates.earliest_per_key(df, [merge_key] if isinstance(merge_key, str) else merge_key, [*DATE_PARTS, "_metadata"])
    return state.stream_dedup(df, merge_key, order_col) if df.isStreaming else aggregates.dedup_by_key(df, merge_key, order_col)


def _json_lines_scan(spark: SparkSession, path: str):
    return landing.json_lines_scan(spark, path)


def _stream_read_path(spark: SparkSession, format: str = "parquet", path: str | None = None, options=None):
    return readers.read_stream(spark, format=format, path=path, options=options)


def _stream_read_table(spark: SparkSession, table: str):
    return readers.read_stream(spark, table=table)


def _quarantine_bad_lines(df: DataFrame, quarantine_table: str, run: str) -> DataFrame:
    """Writes the run's bad lines (``line_kind``) with a reason; a repeated run replaces its own."""
    bad = df.where("line_kind = 'bad'").select(*DATE_PARTS, "value", F.lit("json_parse_error").alias("error_reason"))
    sinks.write_batch(bad, quarantine_table, run, 0)
    return bad


def _ingest_metrics(df: DataFrame, partition_col: str, metrics_table: str, run: str) -> DataFrame:
    """Writes the run's number of records for each value of a column; a repeated run replaces its own."""
    counts = df.where("line_kind = 'record'").groupBy(*DATE_PARTS, partition_col).agg(F.count(F.lit(1)).alias("record_count"))
    sinks.write_batch(counts, metrics_table, run, 0)
    return counts


def _merge_insert_batch(df: DataFrame, target_table: str, join_cols):
    return merge.merge_insert_batch(df.sparkSession, df, target_table, join_cols)


# The operators a step may name, by function name.
OPERATORS: dict[str, Callable] = {
    "stream_read_path": _stream_read_path,
    "stream_read_table": _stream_read_table,
    "json_lines_scan": _json_lines_scan,
    "audit_columns": transforms.audit_columns,
    "row_hash": transforms.add_row_hash,
    "standardize_dates": transforms.standardize_dates,
    "require_not_null": transforms.require_not_null,
    "clean_phone": transforms.clean_phone,
    "clean_url": transforms.clean_url,
    "late_data_filter": transforms.late_data_filter,
    "grouped_metrics": aggregates.grouped_metrics,
    "dedup_by_key": _stream_or_batch_dedup,
    "new_rows_anti_join": merge.new_rows_anti_join,
    "merge_insert_stream": _merge_insert_stream,
    "merge_insert_batch": _merge_insert_batch,
    "quarantine_bad_lines": _quarantine_bad_lines,
    "ingest_metrics": _ingest_metrics,
}

# Arguments holding paths, resolved against the chain's base folder when relative.
PATH_ARGUMENTS = {"path", "checkpoint_location"}


def _params(raw) -> dict:
    if raw is None or raw == "":
        return {}
    return json.loads(raw) if isinstance(raw, str) else dict(raw)


def check_steps(steps: list[dict], given: Collection[str] = ()) -> None:
    """Raises ``StepError`` for the first step that cannot run: an unknown function,
    an unknown or missing argument, an input no earlier step produces, or an
    unsupported aggregate function.  ``given`` names results that are there from the start."""
    produced = {"spark", *given}
    for step in sorted(steps, key=lambda s: s["step_no"]):
        no, fn_name = step["step_no"], str(step["function"]).strip()
        fn = OPERATORS.get(fn_name)
        if fn is None:
            raise StepError(no, fn_name, "unknown_function", fn_name)
        params, inputs = _params(step.get("params")), _params(step.get("inputs"))
        sig = inspect.signature(fn)
        names = set(sig.parameters)
        for arg in list(params) + list(inputs):
            if arg not in names:
                raise StepError(no, fn_name, "unknown_argument", arg)
        given = set(params) | set(inputs)
        for p in sig.parameters.values():
            if p.default is inspect.Parameter.empty and p.name not in given:
                raise StepError(no, fn_name, "missing_argument", p.name)
        for arg, source in inputs.items():
            if source not in produced:
                raise StepError(no, fn_name, "missing_input", f"{arg} <- {source}")
        if fn_name == "grouped_metrics":
            for m in params.get("metrics") or []:
                try:
                    aggregates.metric_function(m[2])
                except ValueError:
                    raise StepError(no, fn_name, "unsupported_aggregate", str(m[2])) from None
        if step.get("output"):
            produced.add(step["output"])


def run_steps(
    spark: SparkSession, steps: list[dict], base_path: str | None = None, given: dict | None = None,
    watch: Callable[[dict, DataFrame], DataFrame] | None = None,
) -> dict:
    """Checks, then runs the steps in order; returns every output by its name, or by its step number if it has none.
    Steps may also take ``given`` results.  ``watch`` may add to each step's DataFrame, such as counts."""
    check_steps(steps, given or {})
    results: dict = {"spark": spark, **(given or {})}
    for step in sorted(steps, key=lambda s: s["step_no"]):
        no, fn_name = step["step_no"], str(step["function"]).strip()
        kwargs = _params(step.get("params"))
        for k, v in list(kwargs.items()):
            if k in PATH_ARGUMENTS and base_path and isinstance(v, str) and "://" not in v and not v.startswith("/"):
                kwargs[k] = f"{base_path.rstrip('/')}/{v}"
        kwargs.update({arg: results[src] for arg, src in _params(step.get("inputs")).items()})
        try:
            out = OPERATORS[fn_name](**kwargs)
        except Exception as e:
            raise RuntimeError(f"step {no} ({fn_name}) failed: {e}") from e
        results[step.get("output") or no] = watch(step, out) if watch and isinstance(out, DataFrame) else out
    return results


def steps_of(configs: DataFrame, config_name: str) -> list[dict]:
    """The steps of one stored configuration (a handful of rows)."""
    rows = configs.where(F.col("config_name") == config_name).orderBy("step_no").collect()
    return [r.asDict() for r in rows]


CHECK_SCHEMA = (
    "config_name string, steps int, ok boolean, failed_step int, function string, reason string, detail string"
)


def _check_group(pdf: pd.DataFrame) -> pd.DataFrame:
    steps = pdf.to_dict("records")
    out = {"config_name": pdf["config_name"].iloc[0], "steps": len(steps), "ok": True,
           "failed_step": None, "function": None, "reason": None, "detail": None}
    try:
        check_steps(steps)
    except StepError as e:
        out.update(ok=False, failed_step=int(e.step_no), function=e.function, reason=e.reason, detail=e.detail)
    return pd.DataFrame([out])


def step_config_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checks every stored configuration (each one in its own task) and reports
    whether it can run, or its first failing step with the reason."""
    ship_library(spark)
    configs = read_table(spark, tables_dir, "step_configs").select(
        "config_name", "step_no", "function", "params", "inputs", "output"
    )
    return configs.groupBy("config_name").applyInPandas(_check_group, CHECK_SCHEMA)


def control_steps(namespace: str) -> list[dict]:
    """The chain that ingests one landed day: bad lines to quarantine, metrics, and new breweries into the target."""
    steps = [
        ("quarantine_bad_lines", {"quarantine_table": f"{namespace}.quarantine"}, {"df": "lines", "run": "run"}, None),
        ("ingest_metrics", {"partition_col": "state", "metrics_table": f"{namespace}.metrics"}, {"df": "lines", "run": "run"}, None),
        ("require_not_null", {"columns": ["id"]}, {"df": "lines"}, "valid"),
        ("dedup_by_key", {"merge_key": "id"}, {"df": "valid"}, "unique"),
        ("merge_insert_batch", {"target_table": f"{namespace}.breweries", "join_cols": ["id"]}, {"df": "unique"}, None),
    ]
    return [
        {"step_no": n, "function": f, "params": json.dumps(params), "inputs": json.dumps(inputs), "output": output}
        for n, (f, params, inputs, output) in enumerate(steps, 1)
    ]


def control_chain(spark: SparkSession, tables_dir: str, namespace: str | None = None, runs: int = 1) -> DataFrame:
    """Runs the control chain once for each landed day, in date order, and reports what each day brought.

    All lines are parsed once, into one folder for each day.  Running again, also with ``runs``, changes no table."""
    ns = namespace or unique_name("control")
    create_table_if_absent(
        spark, f"{ns}.breweries", ", ".join(f"{c} string" for c in [*SILVER_FIELDS, "_rescued_data", *DATE_PARTS])
    )
    path = new_run_folder(spark, "parsed-lines")
    parsed = with_records(read_table(spark, tables_dir, "feed_lines").select(*DATE_PARTS, "value"))
    parsed.repartition(*DATE_PARTS).write.partitionBy(*DATE_PARTS).parquet(path)
    lines = spark.read.schema(parsed.schema).parquet(path)
    days = [tuple(r) for r in lines.select(*DATE_PARTS).distinct().orderBy(*DATE_PARTS).collect()]
    # Every task reports to Spark's driver, so the many runs over one day each shuffle by the cores, not by the size of all days.
    with sinks.partitions_by_cores(spark):
        for _ in range(runs):
            for year, month, day in days:
                landed = lines.where((F.col("year") == year) & (F.col("month") == month) & (F.col("day") == day))
                run_steps(spark, control_steps(ns), given={"lines": landed, "run": f"{year}-{month}-{day}"})
    for table in ("quarantine", "metrics", "breweries"):
        spark.catalog.refreshTable(f"{ns}.{table}")
    count = F.count(F.lit(1))
    report = lines.groupBy(*DATE_PARTS).agg(F.count(F.when((F.col("line_kind") == "record") & F.col("id").isNull(), 1)).alias("rejected"))
    parts = [
        spark.table(f"{ns}.quarantine").groupBy(*DATE_PARTS).agg(count.alias("quarantined")),
        spark.table(f"{ns}.metrics").groupBy(*DATE_PARTS).agg(F.sum("record_count").alias("records"), count.alias("metric_rows")),
        spark.table(f"{ns}.breweries").groupBy(*DATE_PARTS).agg(count.alias("inserted")),
    ]
    for part in parts:
        report = report.join(part, DATE_PARTS, "left")
    numbers = ["quarantined", "records", "metric_rows", "rejected", "inserted"]
    so_far = Window.orderBy(*DATE_PARTS).rowsBetween(Window.unboundedPreceding, 0)  # one row for each day
    return report.fillna(0, numbers).select(*DATE_PARTS, *numbers, F.sum("inserted").over(so_far).alias("target_rows"))


# DuckDB statement for the report of the control chain.
CONTROL_CHAIN_SQL = """
WITH l AS (SELECT year, month, day, CASE WHEN starts_with(value, chr(65279)) THEN substr(value, 2) ELSE value END AS c FROM feed_lines),
k AS (SELECT *, regexp_matches(c, '^\\s*$') AS blank, json_valid(c) AND starts_with(ltrim(c), '{') AS good FROM l),
r AS (SELECT year, month, day, blank, good, json_extract_string(CASE WHEN good THEN c END, '$.id') AS id,
             json_extract_string(CASE WHEN good THEN c END, '$.state') AS state FROM k),
f AS (SELECT id, min((year, month, day)) AS first FROM r WHERE id IS NOT NULL GROUP BY id),
n AS (SELECT first, count(*) AS inserted FROM f GROUP BY first),
d AS (SELECT year, month, day, count(*) FILTER (WHERE NOT blank AND NOT good) AS quarantined, count(*) FILTER (WHERE good) AS records,
        count(DISTINCT coalesce('s' || state, 'none')) FILTER (WHERE good) AS metric_rows,
        count(*) FILTER (WHERE good AND id IS NULL) AS rejected FROM r GROUP BY year, month, day)
SELECT year, month, day, quarantined, records, metric_rows, rejected, coalesce(inserted, 0) AS inserted,
  CAST(sum(coalesce(inserted, 0)) OVER (ORDER BY year, month, day) AS BIGINT) AS target_rows
FROM d LEFT JOIN n ON first = (year, month, day)
"""
