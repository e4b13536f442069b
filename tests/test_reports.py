"""Estimates within their promised error, checked against exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tripmart.jobs.reports import metrics_by_attributes
from tripmart.plans import reports


def test_distinct_zone_estimates_within_five_percent(spark, sf001):
    land = spark.read.parquet(f"{sf001}/landed_trips.parquet")
    approx = reports.approx_distinct_zones_per_day(land)
    exact = land.groupBy(F.to_date("tpep_pickup_datetime").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("pu_location_id").alias("zones"))
    joined = approx.join(exact, "pickup_date")
    assert joined.count() == exact.count()
    assert joined.filter("trips != n").count() == 0
    assert joined.filter("abs(approx_zones - zones) > 0.05 * zones").count() == 0


def test_fare_quantiles_are_close_ranks(spark, sf001):
    land = spark.read.parquet(f"{sf001}/landed_trips.parquet")
    out = {r._data_month: r for r in reports.approx_fare_quantiles_by_month(land).collect()}
    fares = {}
    for r in land.select("_data_month", "fare_amount").filter("fare_amount is not null").collect():
        fares.setdefault(r._data_month, []).append(r.fare_amount)
    for month, values in fares.items():
        values.sort()
        n = len(values)
        assert out[month].n == n
        for q, got in ((0.5, out[month].p50), (0.9, out[month].p90), (0.99, out[month].p99)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_attributes_are_those_of_dimensions(spark, smallest):
    with pytest.raises(ValueError):
        metrics_by_attributes(spark, smallest, ("vendor_name", "trip_distance_miles"))
    zones = metrics_by_attributes(spark, smallest, ("location_id", "rate_category")).collect()
    assert len({r.grouped_by for r in zones}) == 4
    total = next(r.trips for r in zones if r.grouped_by == "")
    assert all(sum(r.trips for r in zones if r.grouped_by == g) == total for g in {r.grouped_by for r in zones})
