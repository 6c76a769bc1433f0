"""Bronze to silver: stream landed JSON-lines files into the curated brewery table.

Each micro-batch parses the new lines, sends lines that are not JSON objects to
quarantine, adds the audit columns and the change hash, drops records without an
id, keeps each id's earliest record by (folder date, file, line), and merges the
result into silver insert-only.  By default silver holds one version per id (the
first one seen); with ``keep_history`` it holds one row per distinct (id, row_hash).

Choosing the earliest record uses ``min_by`` (a partial aggregate), and ids already
in silver are removed with an anti join against silver's key columns, so the
silver table itself is the deduplication state: nothing grows in the stream's
state store, and a replayed batch inserts nothing twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.functions.feed import DATE_PARTS, SILVER_FIELDS, line_kind, parse_records, strip_bom
from layerflow.functions.hashing import row_hash_of
from layerflow.operators.aggregates import earliest_per_key
from layerflow.operators.merge import merge_insert_batch
from layerflow.operators.tables import create_table_if_absent, enforce_not_null
from layerflow.sources.landing import read_landed_lines, with_line_order
from layerflow.streaming.sinks import create_batch_table, run_available, write_batch

REQUIRED = ["ingestion_time", "source_file", "row_hash"]


def silver_ddl(fields: list[str] = SILVER_FIELDS) -> str:
    """The columns of a silver table: the fields as text, then what doesn't fit them and the audit columns."""
    return (
        ", ".join(f"`{f}` string" for f in fields)
        + ", _rescued_data string, ingestion_time timestamp NOT NULL, source_file string NOT NULL, row_hash string NOT NULL"
    )


def stored_fields(spark: SparkSession, silver_table: str) -> list[str]:
    """The fields of a silver table, which later runs keep to."""
    columns = spark.table(silver_table).columns
    return columns[: columns.index("_rescued_data")]


def silver_rows(lines: DataFrame, keep_history: bool = False, fields: list[str] = SILVER_FIELDS) -> DataFrame:
    """Silver candidates of a batch of landed lines (source_file, year, month, day,
    split_start, line_order, value): one row per id (or per id and hash), the earliest one."""
    place = [*DATE_PARTS, "source_file", "split_start", "line_order"]
    recs = parse_records(lines, keep=place, fields=fields)
    recs = recs.where(F.col("id").isNotNull()).withColumns({
        "row_hash": row_hash_of([*fields, "_rescued_data"]),
        "ingestion_time": F.current_timestamp(),
    })
    keys = ["id", "row_hash"] if keep_history else ["id"]
    # The id is never NULL here; coalesce states it in the schema, which spares the merge a second pass.
    earliest = earliest_per_key(recs, keys, place).withColumn("id", F.coalesce("id", F.lit("")))
    return earliest.select(*fields, "_rescued_data", "ingestion_time", "source_file", "row_hash")


def add_silver_columns(spark: SparkSession, silver_table: str, new_fields: list[str], location: str | None = None) -> None:
    """Gives a filled silver table columns for fields that so far sat in ``_rescued_data``.

    Stored rows fill them from there and get a new hash; nothing is ingested again.  The new form is written beside
    the old one and then takes its name.  Later runs of ``bronze_to_silver`` keep to the table's columns.  Streams
    that read the table must start from a new checkpoint."""
    fields = stored_fields(spark, silver_table)
    added = [f for f in new_fields if f not in fields]
    if not added:
        return
    rescued = F.from_json("_rescued_data", "map<string,string>")
    rest = F.map_filter("rescued", lambda k, _v: ~k.isin(added))
    columns = sorted([*fields, *added])
    rows = spark.table(silver_table).withColumn("rescued", rescued).withColumns({f: F.col("rescued")[f] for f in added}).withColumn(
        "_rescued_data", F.when(F.size(rest) > 0, F.to_json(rest))
    )
    changed = F.lit(False)
    for f in added:
        changed = changed | F.col(f).isNotNull()
    rows = rows.withColumn("row_hash", F.when(changed, row_hash_of([*columns, "_rescued_data"])).otherwise(F.col("row_hash")))
    migrated = f"{silver_table}_{uuid.uuid4().hex[:8]}"
    create_table_if_absent(spark, migrated, silver_ddl(columns), location)
    rows.select(*spark.table(migrated).columns).write.insertInto(migrated)
    spark.sql(f"ALTER TABLE {silver_table} RENAME TO {migrated}_before")
    spark.sql(f"ALTER TABLE {migrated} RENAME TO {silver_table}")


def check_silver_arguments(landing_path: str, silver_table: str, checkpoint_location: str) -> None:
    """Fails before any stream starts when an argument is missing or malformed."""
    for name, value in (("landing_path", landing_path), ("silver_table", silver_table),
                        ("checkpoint_location", checkpoint_location)):
        if not isinstance(value, str) or not value.strip():
            raise ValueError(f"bronze_to_silver needs a non-empty {name}")
    if len(silver_table.split(".")) > 2:
        raise ValueError("silver_table is namespace.table")


def bronze_to_silver(
    spark: SparkSession, landing_path: str, silver_table: str, checkpoint_location: str,
    quarantine_table: str | None = None, keep_history: bool = False, silver_location: str | None = None,
    max_files_per_trigger: int | None = None,
) -> None:
    """Runs the silver stream over every landed file not yet processed, then stops."""
    check_silver_arguments(landing_path, silver_table, checkpoint_location)
    create_table_if_absent(spark, silver_table, silver_ddl(), silver_location)
    fields = stored_fields(spark, silver_table)
    if quarantine_table:
        create_batch_table(
            spark, quarantine_table,
            "source_file string, year string, month string, day string, split_start bigint, value string, "
            "error_reason string, ingestion_time timestamp",
        )
    lines = read_landed_lines(spark, landing_path, stream=True, max_files_per_trigger=max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        if quarantine_table:
            bad = batch.where(line_kind(strip_bom("value")) == "bad").withColumns(
                {"error_reason": F.lit("json_parse_error"), "ingestion_time": F.current_timestamp()}
            )
            write_batch(bad, quarantine_table, checkpoint_location, batch_id)
        rows = enforce_not_null(silver_rows(with_line_order(batch), keep_history, fields), REQUIRED, silver_table)
        # A new id is new with any hash, so one join decides in both forms.
        merge_insert_batch(spark, rows, silver_table, ["id", "row_hash"] if keep_history else ["id"])

    run_available(lines.writeStream.foreachBatch(process), checkpoint_location)
    spark.catalog.refreshTable(silver_table)
    if quarantine_table:
        spark.catalog.refreshTable(quarantine_table)
