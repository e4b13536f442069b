"""Edit jobs: the edit-request log applied to the landing table.

Each job rewrites its own copy of the landing table in the run's folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.jobs.loads import sync_table
from tripmart.jobs.warehouse import landing
from tripmart.operators import edits
from tripmart.operators.replay import replay_edits
from tripmart.sources.tables import LANDING_KEY, read_table
from tripmart.sources.warehouse import Warehouse


def edit_log(spark: SparkSession, data_dir: str, action: str) -> DataFrame:
    return read_table(spark, data_dir, "source_edits").filter(F.col("action") == action)


def _rewrite(spark: SparkSession, job: str, rows: DataFrame, unmatched: DataFrame | None = None) -> DataFrame:
    wh = Warehouse.for_run(spark, job)
    if unmatched is not None:
        wh.write(unmatched, "unmatched_requests", schema="edits")
    return wh.write(rows, "trips")


def update_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """All update requests applied to the landing rows with their keys."""
    result = edits.apply_updates(landing(spark, data_dir), edit_log(spark, data_dir, "update_row"), LANDING_KEY)
    return _rewrite(spark, "update_by_key", result.rows, result.unmatched)


def delete_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing rows left after every delete request."""
    result = edits.apply_deletes(landing(spark, data_dir), edit_log(spark, data_dir, "delete_row"), LANDING_KEY)
    return _rewrite(spark, "delete_by_key", result.rows, result.unmatched)


def insert_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing rows plus the rows of keyed add requests."""
    rows = edits.insert_rows(landing(spark, data_dir), edit_log(spark, data_dir, "add_row"), LANDING_KEY)
    return _rewrite(spark, "insert_rows", rows)


def insert_generate_keys(spark: SparkSession, data_dir: str, table_name: str = "trips") -> DataFrame:
    """New keys for add requests that carry none."""
    return edits.generate_keys(landing(spark, data_dir), edit_log(spark, data_dir, "add_row"), LANDING_KEY,
                               table_name)


def add_column(spark: SparkSession, data_dir: str, name: str = "surge_multiplier", type_name: str = "double",
               nullable: bool = True, default=1.0) -> DataFrame:
    """The landing table with a new typed column filled with a default."""
    return _rewrite(spark, "add_column", edits.add_column(landing(spark, data_dir), name, type_name, nullable,
                                                          default))


def drop_column(spark: SparkSession, data_dir: str, name: str = "store_and_fwd_flag") -> DataFrame:
    """The landing table without one column; the key cannot be dropped."""
    return _rewrite(spark, "drop_column", edits.drop_column(landing(spark, data_dir), name, LANDING_KEY))


def apply_source_edits(spark: SparkSession, data_dir: str, table_name: str = "trips") -> DataFrame:
    """Apply the whole edit log to the editable source in arrival order,
    then publish the source to the landing table."""
    wh = Warehouse.for_run(spark, "apply_source_edits")
    # The edited source is written once, from the landing rows and the log.
    result = edits.apply_edit_log(landing(spark, data_dir), read_table(spark, data_dir, "source_edits"),
                                  LANDING_KEY, table_name)
    wh.write(result.unmatched, "refused_requests", schema="edits")
    wh.write(result.rows, table_name, schema="source")
    sync_table(spark, wh.path(table_name, schema="source"), wh, table_name)
    return wh.read(table_name)


def replay_edit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each request of the chained edits found and changed.

    The edited table is written, and so are the updates and deletes that found no row.
    """
    wh = Warehouse.for_run(spark, "replay_edit_sessions")
    result = replay_edits(landing(spark, data_dir), read_table(spark, data_dir, "chained_edits"), LANDING_KEY)
    wh.write(result.rows, "trips")
    report = wh.write(result.report, "requests", schema="edits")
    wh.write(report.where("rows_matched = 0 AND action IN ('update_row', 'delete_row')"), "failed_requests", schema="edits")
    return report
