"""Fact maintenance jobs: partitioned writes and month reloads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tripmart.jobs.warehouse import landing
from tripmart.plans import incremental, models
from tripmart.sources.warehouse import Warehouse


def fct_partitioned(spark: SparkSession, data_dir: str, reload_month: tuple[int, int] = (2023, 6),
                    loaded_at: dt.datetime | None = None) -> DataFrame:
    """Write the fact partitioned by data year and month, then reload one
    month from the landing rows, rewriting only that month's partition."""
    land = landing(spark, data_dir)
    wh = Warehouse.for_run(spark, "fct_partitioned")
    incremental.write_partitioned(wh, "fct_trips", models.build_fact(land, loaded_at))
    return incremental.reload_months(wh, "fct_trips", land, [reload_month], loaded_at)
