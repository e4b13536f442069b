"""Load jobs: landing feeds, merges, appends, extracts and syncs.

A job that rewrites the landing table works on its own copy inside the
run's folder of the shared warehouse, never on the input folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.columns import load_order, load_time
from tripmart.jobs.warehouse import landing
from tripmart.operators import merge
from tripmart.operators.scan import rows_in_order
from tripmart.sources import feeds
from tripmart.sources.json_records import infer_json_records
from tripmart.sources.tables import LANDING_KEY, YELLOW_FEED_SCHEMA, read_table, table_path
from tripmart.sources.warehouse import Warehouse

# Load id stamped by the feed-landing job when the caller gives none:
# unix seconds with six decimals, like every load id.
DEFAULT_LOAD_ID = "1704067200.000000"


def latest_trip_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per trip: the version from its latest load."""
    return merge.latest_per_key(landing(spark, data_dir), LANDING_KEY, load_order("_dlt_load_id"))


def merge_into_table(wh: Warehouse, table: str, batch: DataFrame, key: str = LANDING_KEY,
                     target: DataFrame | None = None) -> DataFrame:
    """Upsert a batch into a table, latest load per key winning, and write
    the merged rows with the evolved schema as the table.

    `target` is the table's current content; by default the warehouse
    table itself, which is then rewritten in place.
    """
    current = wh.read(table) if target is None else target
    merged = merge.upsert(current, batch, key, load_order("_dlt_load_id"))
    return wh.write(merged, table)


def append_to_table(wh: Warehouse, table: str, batch: DataFrame) -> DataFrame:
    """Append a batch without a duplicate check, evolving the schema: only
    the batch's files are written; older files read NULL in new columns."""
    target = wh.read(table, merge_schema=True)
    aligned = merge.evolve_to(batch, target.schema)
    schema = merge.evolved_schema(target.schema, aligned.schema)
    merge.widen(aligned, schema).write.mode("append").parquet(wh.path(table))
    return merge.widen(wh.read(table, merge_schema=True), schema)


def _landing_copy(spark: SparkSession, data_dir: str, job: str) -> Warehouse:
    """A writable landing table for the run, since the input folder is
    read-only; appends then add only the batch's files to it."""
    wh = Warehouse.for_run(spark, job)
    wh.write(landing(spark, data_dir), "trips")
    return wh


def load_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the trip_updates batch into the landing table on unique_id.

    The input folder is read-only, so the merged landing table is written
    to the run's folder in one pass, without first copying the target.
    """
    wh = Warehouse.for_run(spark, "load_merge")
    return merge_into_table(wh, "trips", read_table(spark, data_dir, "trip_updates"),
                            target=landing(spark, data_dir))


def load_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the trip_updates batch to the landing table, new columns
    added to its schema."""
    wh = _landing_copy(spark, data_dir, "load_append")
    return append_to_table(wh, "trips", read_table(spark, data_dir, "trip_updates"))


def read_yellow_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yellow monthly files with their declared schema."""
    return spark.read.schema(YELLOW_FEED_SCHEMA).parquet(table_path(data_dir, "feed_yellow"))


def ingest_trip_month(spark: SparkSession, data_dir: str, load_id: str = DEFAULT_LOAD_ID) -> DataFrame:
    """Land every yellow feed row by replace: row ids, file metadata and
    load audit columns under snake_case names."""
    landed = feeds.land_feed(read_yellow_feed(spark, data_dir), "yellow", load_id)
    wh = Warehouse.for_run(spark, "ingest_trip_month")
    return wh.write(landed, "trips")


def land_taxi_types(spark: SparkSession, data_dir: str, load_id: str = DEFAULT_LOAD_ID) -> DataFrame:
    """Land the monthly files of every taxi type in one table that keeps all
    columns of each."""
    landed = feeds.land_feeds({t: read_table(spark, data_dir, f"feed_{t}") for t in ("yellow", "green", "fhvhv")}, load_id)
    return Warehouse.for_run(spark, "land_taxi_types").write(landed, "trips")


def load_months(target: DataFrame, folder: str, taxi_types: list[str], months: list[tuple[int, int]], load_id: str) -> DataFrame:
    """`target` with the monthly files of the given types and (year, month) pairs
    merged in by key. Other files in the folder are not read; if a requested one is
    missing, it fails before anything is read."""
    spark = target.sparkSession
    paths = feeds.month_files(spark, folder, taxi_types, months)
    batch = feeds.land_feeds({t: feeds.read_monthly_files(spark, own) for t, own in paths.items()}, load_id)
    # Keys name a file and a row in it, so none comes twice and there is no version to
    # pick: only keys move to be checked, not whole rows to be compared.
    return merge.upsert(target, batch, LANDING_KEY)


def ingest_row_cap(spark: SparkSession, data_dir: str, n: int = 10000) -> DataFrame:
    """The first n rows of each monthly yellow file."""
    return feeds.cap_rows_per_file(read_yellow_feed(spark, data_dir), n)


def extract_rows(df: DataFrame, path: str, n: int | None, order: list[str]) -> DataFrame:
    """Copy the first n rows in `order` (all rows if n is None) to a Parquet
    folder, replacing it. An empty input is an error. Many rows are written by many tasks."""
    if df.isEmpty():
        raise ValueError("cannot extract from an empty table")
    keys = [F.col(c).asc_nulls_first() for c in order]
    rows = df if n is None else rows_in_order(df, keys, 0, n)
    rows.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def extract_to_parquet(spark: SparkSession, data_dir: str, n: int = 100000) -> DataFrame:
    """The first n landing rows in key order, as the editable source folder."""
    wh = Warehouse.for_run(spark, "extract_to_parquet")
    return extract_rows(landing(spark, data_dir), wh.path("trips", schema="source"), n,
                        [LANDING_KEY, "_dlt_load_id", "_dlt_id"])


def sync_table(spark: SparkSession, source_path: str, wh: Warehouse, table: str) -> DataFrame:
    """Replace a table from a Parquet folder; the row count is observed
    while writing, so the data is read once."""
    observed = Observation("sync")
    source = spark.read.parquet(source_path).observe(observed, F.count(F.lit(1)).alias("rows"))
    wh.write(source, table)
    rows = observed.get["rows"]
    return spark.createDataFrame([(table, rows)], "table_name string, row_count bigint")


def sync_parquet_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the 'trips' table from the landing Parquet folder."""
    wh = Warehouse.for_run(spark, "sync_parquet_to_table")
    return sync_table(spark, table_path(data_dir, "landed_trips"), wh, "trips")


def load_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The add-row JSON records of the edit log as a Parquet table, with
    column names and types inferred from the records."""
    edits = read_table(spark, data_dir, "source_edits").filter(F.col("action") == "add_row")
    wh = Warehouse.for_run(spark, "load_json_records")
    records = infer_json_records(edits, "payload", ["edit_id"], wh.path("payloads", schema="scratch"))
    return wh.write(records, "add_row_records")


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per load batch of the landing table: its load time, rows,
    distinct trips and the data months it brought, in one aggregate."""
    land = landing(spark, data_dir)
    month = F.col("_data_year") * 100 + F.col("_data_month")
    return land.groupBy("_dlt_load_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("unique_id").alias("trips"),
        F.min(month).alias("first_month"),
        F.max(month).alias("last_month"),
    ).select(
        "_dlt_load_id",
        load_time("_dlt_load_id").alias("loaded_at"),
        "rows", "trips", "first_month", "last_month",
    )
