"""The scheduled monthly load into a lasting warehouse.

A run brings one month: it merges the month's rows into the landing table, rebuilds
the dimensions, merges the month's valid trips into the fact, tests what it built and
logs what it did. Landing table and fact are partitioned by month, and a trip's id
names its month, so a run reads and writes no other month's trips; only the zones of
the location dimension come from the whole landing table.
"""

from __future__ import annotations

import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.columns import load_order
from tripmart.jobs.loads import read_yellow_feed
from tripmart.operators import merge
from tripmart.plans import checks, incremental, models
from tripmart.sources.feeds import file_month, file_year, land_feed
from tripmart.sources.lasting import LastingWarehouse, lasting_dir, merge_partitions
from tripmart.sources.tables import LANDING_KEY, LANDING_SCHEMA, read_codes

MONTH = ["_data_year", "_data_month"]
CODE_LISTS = {"payment_codes": "seed_payment_types", "rate_codes": "seed_rate_codes", "vendor_codes": "seed_vendors"}


def load_code_lists(wh: LastingWarehouse, codes: dict[str, DataFrame]) -> None:
    """The code lists, by name, as typed tables."""
    for name, table in CODE_LISTS.items():
        wh.publish(codes[name], "seeds", table)


def landing_table(wh: LastingWarehouse) -> DataFrame:
    return wh.read("raw", "trips", MONTH, LANDING_SCHEMA)


def build_dimensions(wh: LastingWarehouse) -> dict[str, DataFrame]:
    """Rebuild the six dimensions from the landing table and the code lists."""
    payment, rate, vendor = (wh.read("seeds", table) for table in CODE_LISTS.values())
    built = {
        "dim_date": models.dim_date(wh.spark), "dim_time": models.dim_time(wh.spark),
        "dim_location": models.dim_location(models.stg_trips(landing_table(wh))),
        "dim_payment_type": models.dim_payment_type(payment), "dim_rate_code": models.dim_rate_code(rate), "dim_vendor": models.dim_vendor(vendor),
    }
    with ThreadPoolExecutor() as pool:  # small tables: most of the time is waiting
        written = [pool.submit(wh.publish, rows, "marts", name) for name, rows in built.items()]
        return {name: table.result() for name, table in zip(built, written)}


def run_month(wh: LastingWarehouse, feed: DataFrame, year: int, month: int, load_id: str | None = None) -> DataFrame:
    """Load one month of yellow trips (`feed` has the rows of its file) and return the
    run log. Loading a month again replaces its rows and adds none."""
    run = f"{year}-{month:02d}-{time.time_ns()}"
    landed = land_feed(feed, "yellow", load_id or f"{time.time():.6f}")
    newest = partial(merge.upsert, key=LANDING_KEY, order=load_order("_dlt_load_id"))
    landing = merge_partitions(wh, "raw", "trips", landed, MONTH, LANDING_SCHEMA, newest, [(year, month)])
    dimensions = build_dimensions(wh)

    loaded = landing.where((F.col("_data_year") == year) & (F.col("_data_month") == month))
    batch = incremental.latest_fact_rows(loaded)
    columns = incremental.fact_schema(batch)
    before = wh.read("marts", "fct_trips", incremental.FACT_PARTITIONS, columns).count()
    replace = partial(merge.replace_by_key, key=incremental.FACT_KEY)
    fact = merge_partitions(wh, "marts", "fct_trips", batch, incremental.FACT_PARTITIONS, columns, replace, [(year, month)])

    staged = models.stg_trips(loaded)
    built = dimensions | {
        "raw_trips": loaded, "stg_trips": staged, "int_trips_enriched": models.int_trips_enriched(staged),
        "fct_trips": fact.where((F.col("data_year") == year) & (F.col("data_month") == month)),
    }
    # Keys name their month: what holds in every month holds in the whole table.
    wh.append(checks.run_test_suite(built), "monitoring", "test_results", run)
    counts = {
        "data_year": year, "data_month": month, "month_rows": feed.count(), "landing_rows": landing.count(),
        "location_rows": dimensions["dim_location"].count(), "fact_rows_added": fact.count() - before, "fact_rows": fact.count(),
    }
    row = wh.spark.range(1).select(*[F.lit(n).cast("long").alias(name) for name, n in counts.items()], F.current_timestamp().alias("finished_at"))
    return wh.append(row, "monitoring", "run_log", run)


def monthly_warehouse_run(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load every yellow file month, oldest first, into the warehouse at `root`; one row
    for each run. Without a root, a new warehouse begins in Spark's warehouse folder,
    and its databases are named by the time."""
    name = f"trips_{time.strftime('%Y%m%d_%H%M%S')}_{uuid.uuid4().hex[:6]}"
    wh = LastingWarehouse(spark, root or lasting_dir(spark, name), prefix=f"{name}_")
    load_code_lists(wh, {name: read_codes(spark, data_dir, name) for name in CODE_LISTS})
    feed = read_yellow_feed(spark, data_dir)
    months = feed.select("source_file", file_year("source_file").alias("year"), file_month("source_file").alias("month")).distinct()
    log = None
    for file in sorted(months.collect(), key=lambda x: (x.year, x.month)):
        log = run_month(wh, feed.where(F.col("source_file") == file.source_file), file.year, file.month)
    return log.select("data_year", "data_month", "month_rows", "landing_rows", "location_rows", "fact_rows_added", "fact_rows")
