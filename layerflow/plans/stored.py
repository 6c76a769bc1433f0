"""The stored daily chains: landed lines to silver, then silver to gold, as their configurations say.

A stored chain begins with a stream and ends with an insert-only merge.  All steps of both chains are checked
before a stream starts.  Every step counts the rows it delivers while it runs, with Spark's observed metrics, so
the report costs no second pass over the data.

The steps between landed files and silver run on each micro-batch.  There the order of lines is known, so the
deduplication can keep each key's earliest record.  Keys that the target holds from an earlier run stay out.
"""

from __future__ import annotations

import json
from collections import Counter

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from layerflow.functions.feed import DATE_PARTS, SILVER_FIELDS, parse_records
from layerflow.operators.merge import merge_insert_batch, new_rows_anti_join
from layerflow.operators.tables import create_table_if_absent
from layerflow.plans.chain import check_steps, run_steps
from layerflow.plans.silver import silver_ddl
from layerflow.sources.landing import read_landed_lines, with_line_order
from layerflow.streaming.sinks import run_available
from layerflow.workspace import SavedTable

TABLE_ARGUMENTS = {"table", "target_table"}
REPORT = "config_name string, step_no int, function string, rows bigint, ids bigint"


def in_namespace(steps: list[dict], prefix: str) -> list[dict]:
    """The steps in order, with ``prefix`` before every table they name, so that a run can have tables of its own."""
    out = []
    for step in sorted(steps, key=lambda s: s["step_no"]):
        params = json.loads(step["params"] or "{}")
        out.append({**step, "params": json.dumps({k: prefix + v if k in TABLE_ARGUMENTS else v for k, v in params.items()})})
    return out


def landed_records(batch: DataFrame) -> DataFrame:
    """A micro-batch of landed lines as records, with their place in ``_metadata``, where the audit columns look for
    the file and which no hash covers."""
    records = parse_records(with_line_order(batch), keep=[*DATE_PARTS, "source_file", "split_start", "line_order"])
    place = F.struct(F.col("source_file").alias("file_path"), F.col("split_start").alias("file_block_start"), "line_order")
    return records.select(*SILVER_FIELDS, "_rescued_data", *DATE_PARTS, place.alias("_metadata"))


def run_landed_chain(spark: SparkSession, steps: list[dict], base_path: str) -> dict[int, int]:
    """Runs a chain that merges landed lines into a table; returns the rows that each step delivered.

    The merge counts all rows of its target.  A step that fails stops the stream and is named by its number."""
    source, *middle, sink = steps
    given, target = json.loads(source["params"]), json.loads(sink["params"])
    result = json.loads(sink["inputs"])["df"]
    once = [json.loads(s["params"])["merge_key"] for s in middle if s["function"] == "dedup_by_key"]
    create_table_if_absent(spark, target["target_table"], silver_ddl())
    rows: Counter = Counter()

    def process(batch: DataFrame, batch_id: int) -> None:
        counts = {}

        def watch(step: dict, df: DataFrame) -> DataFrame:
            counts[step["step_no"]] = Observation()
            return df.observe(counts[step["step_no"]], F.count(F.lit(1)).alias("rows"))

        records = watch(source, landed_records(batch))
        final = SavedTable(run_steps(spark, middle, base_path, {source["output"]: records}, watch)[result], "chain-result")
        new = final.df
        for key in once:
            new = new_rows_anti_join(new, new.sparkSession.table(target["target_table"]), key)
        merge_insert_batch(new.sparkSession, new, target["target_table"], target["join_cols"])
        final.discard()
        rows.update({no: count.get["rows"] for no, count in counts.items()})

    lines = read_landed_lines(spark, f"{base_path}/{given['path']}", stream=True)
    try:
        run_available(lines.writeStream.foreachBatch(process), f"{base_path}/{target['checkpoint_location']}")
    except Exception as e:
        named = f"step {sink['step_no']} ({sink['function']}) or one before it"
        raise RuntimeError(f"{named} failed: {e}") from e
    spark.catalog.refreshTable(target["target_table"])
    return {s["step_no"]: rows[s["step_no"]] for s in steps[:-1]} | {sink["step_no"]: spark.table(target["target_table"]).count()}


def run_table_chain(spark: SparkSession, steps: list[dict], base_path: str) -> dict[int, tuple[int, int | None]]:
    """Runs a chain that merges running totals of a table's stream into another table; returns (rows, ids) of each
    step, where ids adds up the first metric.  The merge counts all rows of its target."""
    *_, sink = steps
    target = json.loads(sink["params"])["target_table"]
    keys, total = next(
        (p["agg_by"], p["metrics"][0][0]) for s in steps if s["function"] == "grouped_metrics" for p in [json.loads(s["params"])]
    )
    create_table_if_absent(spark, target, ", ".join([*(f"`{k}` string" for k in keys), f"`{total}` bigint"]))

    def watch(step: dict, df: DataFrame) -> DataFrame:
        ids = F.sum(total) if total in df.columns else F.max(F.lit(None).cast("bigint"))
        return df.observe(f"step {step['step_no']}", F.count(F.lit(1)).alias("rows"), ids.alias("ids"))

    query = run_steps(spark, steps, base_path, watch=watch)[sink["step_no"]]
    out: dict = {}
    for progress in query.recentProgress:
        for name, seen in progress.observedMetrics.items():
            no, (rows, ids) = int(name.split()[1]), out.get(int(name.split()[1]), (0, None))
            out[no] = rows + seen["rows"], ids if seen["ids"] is None else (ids or 0) + seen["ids"]
    spark.catalog.refreshTable(target)
    stored = spark.table(target).agg(F.count(F.lit(1)), F.sum(total)).first()
    return out | {sink["step_no"]: tuple(stored)}


def stored_daily_chains(spark: SparkSession, silver_steps: list[dict], gold_steps: list[dict], base_path: str, prefix: str = "") -> DataFrame:
    """Runs the chain to silver and then the one to gold, and reports what each of their steps delivered.

    ``prefix`` goes before the names of the configured tables.  Landed files and checkpoints are under ``base_path``."""
    silver_steps, gold_steps = in_namespace(silver_steps, prefix), in_namespace(gold_steps, prefix)
    for steps in (silver_steps, gold_steps):
        check_steps(steps)
    silver = {no: (rows, None) for no, rows in run_landed_chain(spark, silver_steps, base_path).items()}
    gold = run_table_chain(spark, gold_steps, base_path)
    report = [
        (s["config_name"], s["step_no"], s["function"], *delivered[s["step_no"]])
        for steps, delivered in ((silver_steps, silver), (gold_steps, gold)) for s in steps
    ]
    return spark.createDataFrame(report, REPORT)
