"""Silver to gold: counts of silver breweries per state.

Gold reads silver as a stream of appends.  By default it keeps current counts:
the running count per state lives in the stream's state (one row per state), and
each micro-batch rewrites gold from the complete result.  Gold is laid out by
``state_key``, a text made from the state, because an empty state in a folder name turns into NULL.
The insert-only form instead merges running counts on state, so each state's
count stays at its first value (a NULL state never matches and is inserted again
whenever its count changes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.operators.tables import create_table_if_absent
from layerflow.streaming.readers import read_stream
from layerflow.streaming.sinks import merge_insert_stream, run_available


def silver_to_gold(
    spark: SparkSession, silver_table: str, gold_table: str, checkpoint_location: str,
    total_col: str = "total", insert_only: bool = False, gold_location: str | None = None,
) -> None:
    create_table_if_absent(
        spark, gold_table, f"state string, `{total_col}` bigint, state_key string", gold_location, partition_by=["state_key"]
    )
    silver = read_stream(spark, table=silver_table)
    counts = silver.groupBy("state").agg(F.count("id").alias(total_col)).withColumn(
        "state_key", F.coalesce(F.concat(F.lit("state "), "state"), F.lit("none"))
    )
    if insert_only:
        merge_insert_stream(counts, gold_table, ["state"], checkpoint_location)
    else:
        def rewrite(batch: DataFrame, batch_id: int) -> None:
            batch.select(*spark.table(gold_table).columns).write.mode("overwrite").option(
                "partitionOverwriteMode", "static").insertInto(gold_table)

        run_available(counts.writeStream.outputMode("complete").foreachBatch(rewrite), checkpoint_location)
    spark.catalog.refreshTable(gold_table)
