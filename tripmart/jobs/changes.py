"""Change-tracking jobs: fingerprints, snapshots and differences."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from tripmart.functions.checksum import table_checksum as fingerprint
from tripmart.functions.columns import load_order
from tripmart.jobs.loads import merge_into_table
from tripmart.jobs.warehouse import build_models, landing
from tripmart.operators import changes, edits, merge
from tripmart.plans import history, preview
from tripmart.plans import snapshots as live
from tripmart.sources.lasting import LastingWarehouse, lasting_dir
from tripmart.sources.tables import LANDING_COLUMNS, LANDING_KEY, TRIP_TABLES, read_codes, read_table, table_path
from tripmart.sources.warehouse import Warehouse


def snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "table_snapshots")


def table_checksum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and order-independent fingerprint of each landing month."""
    return fingerprint(landing(spark, data_dir), by=["_data_month"])


def compare_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """What changed between consecutive snapshots of each warehouse."""
    return changes.compare_snapshots(snapshots(spark, data_dir))


def diff_table_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables added or removed between consecutive snapshots."""
    return changes.diff_table_set(snapshots(spark, data_dir))


def diff_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns added, removed or retyped between consecutive snapshots."""
    return changes.diff_schema(snapshots(spark, data_dir))


def diff_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and content changes between consecutive snapshots."""
    return changes.diff_row_counts(snapshots(spark, data_dir))


def merged_landing(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    """The landing table after merging the trip_updates batch into a copy."""
    wh = Warehouse.for_run(spark, job)
    return merge_into_table(wh, "trips", read_table(spark, data_dir, "trip_updates"),
                            target=landing(spark, data_dir))


def diff_against_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline landing table against the table after a merge."""
    return changes.diff_against_current(spark, landing(spark, data_dir),
                                        merged_landing(spark, data_dir, "diff_against_current"))


def diff_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips added, removed or modified by merging the update batch into
    the latest versions of the landing table."""
    wh, newest = Warehouse.for_run(spark, "diff_rows"), load_order("_dlt_load_id")
    before = wh.write(merge.latest_per_key(landing(spark, data_dir), LANDING_KEY, newest), "before")
    after = wh.write(merge.upsert(before, read_table(spark, data_dir, "trip_updates"), LANDING_KEY, newest), "after")
    return changes.diff_rows(before, after, LANDING_KEY, LANDING_COLUMNS)


def snapshot_warehouse(spark: SparkSession, data_dir: str, snapshot_id: str = "20240301_000000_manual",
                       taken_at: dt.datetime = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc),
                       label: str = "manual") -> DataFrame:
    """Profile every table of the data set under one snapshot; the profiles
    and column lists are appended to the snapshot tables."""
    tables = {name: read_table(spark, data_dir, name) for name in TRIP_TABLES}
    profiles, columns = changes.snapshot_tables(tables, snapshot_id, taken_at, label)
    wh = Warehouse.for_run(spark, "snapshot_warehouse")
    wh.write(columns, "column_profiles", schema="snapshots", mode="append")
    return wh.write(profiles, "table_profiles", schema="snapshots", mode="append")


def compare_live_snapshots(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """What a merge of the update batch changes in every table, from a snapshot before
    it and one after it.

    Both join the history at `root` (by default in Spark's warehouse folder), where
    those of earlier runs stay; its table `comparisons` gets the summary of each run.
    """
    wh = LastingWarehouse(spark, root or lasting_dir(spark, "snapshot_history"), prefix="history_")
    run, now = uuid.uuid4().hex[:12], dt.datetime.now(dt.timezone.utc)
    tables = {name: table_path(data_dir, name) for name in TRIP_TABLES}
    live.take_snapshot(wh, tables, data_dir, f"{run}_before", now, "before the merge")
    copy = Warehouse.for_run(spark, "compare_live_snapshots")
    merge_into_table(copy, "trips", read_table(spark, data_dir, "trip_updates"), target=landing(spark, data_dir))
    merged = tables | {"landed_trips": copy.path("trips")}
    history = live.take_snapshot(wh, merged, data_dir, f"{run}_after", now + dt.timedelta(microseconds=1), "after the merge")
    own = history.where(history.snapshot_id.startswith(run))
    wh.append(changes.compare_snapshots(own), "snapshots", "comparisons", run)
    return live.table_changes(own, f"{run}_before", f"{run}_after")


def trip_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every trip in the landing table and the update batch."""
    versions = history.trip_history([landing(spark, data_dir), read_table(spark, data_dir, "trip_updates")])
    return Warehouse.for_run(spark, "trip_history").write(versions, "trip_history", schema="marts")


def preview_model_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the update batch and the delete requests would change in each model. The
    changed keys are written; landing table and models stay as they are."""
    newest = load_order("_dlt_load_id")
    before = merge.latest_per_key(landing(spark, data_dir), LANDING_KEY, newest)
    batch = read_table(spark, data_dir, "trip_updates").select(LANDING_COLUMNS)
    deletes = read_table(spark, data_dir, "source_edits").where("action = 'delete_row'")
    codes = [read_codes(spark, data_dir, name) for name in ("payment_codes", "rate_codes", "vendor_codes")]
    after = edits.apply_deletes(merge.upsert(before, batch, LANDING_KEY, newest), deletes, LANDING_KEY).rows
    touched = batch.select(LANDING_KEY).union(deletes.select("pk_value")).distinct()
    wh = Warehouse.for_run(spark, "preview_model_changes")
    return preview.model_changes(lambda rows: build_models(spark, rows, *codes), before, after, touched, wh)
