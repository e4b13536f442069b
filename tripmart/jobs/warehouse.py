"""Jobs that build the trip star schema from a data folder.

Each job takes a SparkSession and the folder holding the input tables
(`landed_trips.parquet`, the code lists, ...) and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.keys import resolve_dimension_key as resolve_key
from tripmart.functions.keys import surrogate_key as hashed_key
from tripmart.plans import models
from tripmart.sources import feeds
from tripmart.sources.tables import read_codes, read_table
from tripmart.sources.warehouse import Warehouse, shared_dir


def landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landed_trips")


def stg_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged trips: renamed columns, payment label, positive amounts only."""
    return models.stg_trips(landing(spark, data_dir))


def int_trips_enriched(spark: SparkSession, data_dir: str, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Staged trips with keys, duration and speed; valid trips only."""
    return models.int_trips_enriched(models.stg_trips(landing(spark, data_dir)), loaded_at)


def fct_trips(spark: SparkSession, data_dir: str, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Full refresh of the trip fact: build it, replace the table, read it back."""
    fact = models.build_fact(landing(spark, data_dir), loaded_at)
    wh = Warehouse.for_run(spark, "fct_trips")
    return wh.write(fact, "fct_trips", schema="marts")


def fct_all_taxi_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """One trip fact over yellow, green and high-volume hire trips."""
    trips = feeds.union_feeds({t: feeds.without_nan(read_table(spark, data_dir, f"feed_{t}")) for t in ("yellow", "green", "fhvhv")})
    named = trips.withColumns({
        "unique_id": feeds.trip_row_id(F.col("taxi_type")),
        "data_year": feeds.file_year("source_file"), "data_month": feeds.file_month("source_file"),
    })
    return Warehouse.for_run(spark, "fct_all_taxi_types").write(models.all_types_fact(named), "fct_all_taxi_types", schema="marts")


def fact_view(spark: SparkSession, data_dir: str, loaded_at: dt.datetime | None = None) -> DataFrame:
    """The fact as a lazy plan over the landing table, for reports that
    read it in the same job rather than from a written table."""
    return models.build_fact(landing(spark, data_dir), loaded_at)


def _require_empty(gaps: DataFrame, what: str) -> None:
    missing = gaps.limit(5).collect()
    if missing:
        raise ValueError(f"{what} has no row for {[tuple(r) for r in missing]}")


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar dimension 2020-01-01 to 2030-12-31, checked to hold a row
    for every trip date of the landing table inside that span."""
    calendar = models.dim_date(spark)
    _require_empty(models.calendar_gaps(landing(spark, data_dir), calendar), "the calendar")
    return calendar


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time-of-day dimension, one row per minute, checked to hold a row for
    every trip's pickup and drop-off minute."""
    clock = models.dim_time(spark)
    minutes = clock.select((F.col("hour_24") * 60 + F.col("minute")).alias("minute_of_day"))
    _require_empty(models.clock_gaps(landing(spark, data_dir), minutes), "the time dimension")
    return clock


def time_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per minute of the day, checked to hold every trip's pickup
    and drop-off minute."""
    spine = models.time_spine(spark)
    _require_empty(models.clock_gaps(landing(spark, data_dir), spine), "the time spine")
    return spine


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per day across the months of the landed files.

    The span comes from the landing table with one global aggregate (a
    single small row); the days are then generated from it on executors.
    """
    month_start = F.make_date(F.col("_data_year").cast("int"), F.col("_data_month").cast("int"), F.lit(1))
    bounds = landing(spark, data_dir).agg(
        F.min(month_start).alias("start_date"), F.last_day(F.max(month_start)).alias("end_date")
    )
    return bounds.select(
        F.explode(models.date_spine_between(F.col("start_date"), F.col("end_date"))).alias("date_day")
    )


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones seen in staged trips plus the unknown row."""
    return models.dim_location(models.stg_trips(landing(spark, data_dir)))


def dim_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.dim_payment_type(read_codes(spark, data_dir, "payment_codes"))


def dim_rate_code(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.dim_rate_code(read_codes(spark, data_dir, "rate_codes"))


def dim_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.dim_vendor(read_codes(spark, data_dir, "vendor_codes"))


def resolve_dimension_key(spark: SparkSession, data_dir: str, default=None) -> DataFrame:
    """Each trip's vendor as a dimension key: the code, else the default,
    else the unknown key; no hashing and no lookup."""
    return landing(spark, data_dir).select(
        "unique_id", resolve_key("vendor_id", default).alias("vendor_key")
    )


def surrogate_key(
    spark: SparkSession, data_dir: str,
    fields: tuple[str, ...] = ("vendor_id", "pu_location_id", "do_location_id", "store_and_fwd_flag"),
) -> DataFrame:
    """A hashed key over text and integer fields for every landing row; a NULL
    field keeps its place."""
    return landing(spark, data_dir).select("unique_id", "_dlt_id", hashed_key(*fields).alias("surrogate_key"))


# Models of the warehouse, their layer schema and how they are materialized.
MODEL_LAYOUT = [
    ("raw_trips", "raw", "view"),
    ("stg_trips", "staging", "view"),
    ("int_trips_enriched", "intermediate", "view"),
    ("dim_date", "marts", "table"),
    ("dim_time", "marts", "table"),
    ("dim_location", "marts", "table"),
    ("dim_payment_type", "marts", "table"),
    ("dim_rate_code", "marts", "table"),
    ("dim_vendor", "marts", "table"),
    ("fct_trips", "marts", "incremental"),
]


def build_models(spark: SparkSession, land: DataFrame, payment_codes: DataFrame, rate_codes: DataFrame,
                 vendor_codes: DataFrame, loaded_at=None) -> dict[str, DataFrame]:
    """The ten models as lazy DataFrames over the given inputs."""
    stg = models.stg_trips(land)
    enriched = models.int_trips_enriched(stg, loaded_at)
    return {
        "raw_trips": land,
        "stg_trips": stg,
        "int_trips_enriched": enriched,
        "dim_date": models.dim_date(spark),
        "dim_time": models.dim_time(spark),
        "dim_location": models.dim_location(stg),
        "dim_payment_type": models.dim_payment_type(payment_codes),
        "dim_rate_code": models.dim_rate_code(rate_codes),
        "dim_vendor": models.dim_vendor(vendor_codes),
        "fct_trips": models.fct_trips(enriched),
    }


def write_warehouse(spark: SparkSession, wh: Warehouse, land: DataFrame, payment_codes: DataFrame,
                    rate_codes: DataFrame, vendor_codes: DataFrame, loaded_at=None) -> tuple[DataFrame, dict]:
    """Write every model into its layer's schema; report row counts.

    Raw, staging and enriched models are registered as temporary views over
    the landing table and stay lazy (no copy of the landing data is made);
    the code lists are written as typed tables before the dimensions read
    them; dimensions are written, and the fact is replaced as a full
    refresh. Row counts come from one job, a union of per-model counts.
    """
    codes = {
        "payment_codes": wh.write(payment_codes, "seed_payment_types", schema="seeds"),
        "rate_codes": wh.write(rate_codes, "seed_rate_codes", schema="seeds"),
        "vendor_codes": wh.write(vendor_codes, "seed_vendors", schema="seeds"),
    }
    built = build_models(spark, land, codes["payment_codes"], codes["rate_codes"], codes["vendor_codes"], loaded_at)
    written: dict[str, DataFrame] = {}
    for name, schema_name, materialization in MODEL_LAYOUT:
        if materialization == "view":
            built[name].createOrReplaceTempView(name)
            written[name] = built[name]
        else:
            written[name] = wh.write(built[name], name, schema=schema_name)
    counts = None
    for name, schema_name, materialization in MODEL_LAYOUT:
        one = written[name].agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("model"),
            F.lit(schema_name).alias("schema_name"),
            F.lit(materialization).alias("materialization"),
            F.col("row_count"),
        )
        counts = one if counts is None else counts.unionByName(one)
    return counts, written


def build_warehouse(spark: SparkSession, data_dir: str, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Build and write all ten models; one row per model with its row count."""
    wh = Warehouse.for_run(spark, "build_warehouse")
    counts, _ = write_warehouse(
        spark,
        wh,
        landing(spark, data_dir),
        read_codes(spark, data_dir, "payment_codes"),
        read_codes(spark, data_dir, "rate_codes"),
        read_codes(spark, data_dir, "vendor_codes"),
        loaded_at,
    )
    return counts


def register_in_catalog(spark: SparkSession, wh: Warehouse, written: dict[str, DataFrame]) -> None:
    """Make every model visible in Spark's catalog under its layer's
    database: written models as external Parquet tables over their
    folders, views as temporary views (their plans stay lazy).

    A table of the same name is replaced only if its files lie where these jobs
    write; any other is left alone and the call fails."""
    for name, schema_name, materialization in MODEL_LAYOUT:
        if materialization == "view":
            written[name].createOrReplaceTempView(name)
            continue
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{schema_name}`")
        if spark.catalog.tableExists(f"{schema_name}.{name}"):
            about = spark.sql(f"DESCRIBE FORMATTED `{schema_name}`.`{name}`")
            location = about.where("col_name = 'Location'").first()
            if not location or f"{shared_dir(spark).removeprefix('file:').lstrip('/')}/runs/" not in location["data_type"]:
                raise ValueError(f"{schema_name}.{name} exists and was not written by this job")
            spark.sql(f"DROP TABLE `{schema_name}`.`{name}`")
        spark.catalog.createTable(f"{schema_name}.{name}", path=wh.path(name, schema_name), source="parquet")


def catalog_inventory(spark: SparkSession, databases: list[str], view_schemas: dict[str, str]) -> DataFrame:
    """Every table of the given databases and every named temporary view,
    from the catalog, with kind, column count and row count; views are
    listed under the schema given for them. The counts are one job (a
    union of count aggregates)."""
    out = None
    entries = [(db, db, t.name, "table") for db in databases
               for t in spark.catalog.listTables(db) if not t.isTemporary]
    entries += [(None, view_schemas[t.name], t.name, "view") for t in spark.catalog.listTables()
                if t.isTemporary and t.name in view_schemas]
    for db, schema_name, name, kind in entries:
        df = spark.table(f"`{db}`.`{name}`" if db else f"`{name}`")
        one = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(schema_name).alias("schema_name"), F.lit(name).alias("table_name"), F.lit(kind).alias("kind"),
            F.lit(len(df.columns)).alias("column_count"), "row_count",
        )
        out = one if out is None else out.unionByName(one)
    return out


def warehouse_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse, register its models in Spark's catalog by layer,
    and list what the catalog holds with kinds and sizes."""
    wh = Warehouse.for_run(spark, "warehouse_catalog")
    _, written = write_warehouse(
        spark, wh, landing(spark, data_dir),
        read_codes(spark, data_dir, "payment_codes"),
        read_codes(spark, data_dir, "rate_codes"),
        read_codes(spark, data_dir, "vendor_codes"),
    )
    register_in_catalog(spark, wh, written)
    layers = sorted({schema_name for _, schema_name, m in MODEL_LAYOUT if m != "view"})
    views = {name: schema_name for name, schema_name, m in MODEL_LAYOUT if m == "view"}
    return catalog_inventory(spark, layers, views)
