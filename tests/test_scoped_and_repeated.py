"""Scoped tests, repeated rows, several taxi types in one table, and full refreshes."""

from __future__ import annotations

import hashlib
import math

import pytest
from pyspark.sql import functions as F

from rows import landing, trip
from tripmart.functions import surrogate_key
from tripmart.operators import quality
from tripmart.plans import incremental, models, reports
from tripmart.sources.feeds import land_feeds
from tripmart.sources.warehouse import Warehouse


def test_only_rows_in_scope_are_tested(spark):
    rows = spark.createDataFrame([("a", 1, True), ("a", 2, True), ("b", None, True), (None, 9, True), ("a", 9, False), ("c", 9, None)], "k string, v int, scope boolean")
    parents = spark.createDataFrame([("a",), ("a",), (None,)], "k string")
    tests = {
        "unique": quality.is_unique("k"), "not_null": quality.is_not_null("v"), "accepted": quality.is_accepted("v", [1, 2]),
        "refers": quality.refers_to("k", parents, "k"), "holds": quality.holds(F.col("v") < 2),
    }
    found = quality.scoped_counts({n: (rows, F.col("scope"), t) for n, t in tests.items()})
    assert {r.check_name: (r.rows_in_scope, r.failures) for r in found.collect()} == {
        "unique": (4, 2), "not_null": (4, 1), "accepted": (4, 1), "refers": (4, 1), "holds": (4, 2),
    }
    none = quality.scoped_counts({n: (rows, F.lit(False), t) for n, t in tests.items()})
    assert {(r.rows_in_scope, r.failures) for r in none.collect()} == {(0, 0)}


def test_repeated_rows(spark):
    nan = math.nan
    rows = [("f2", 0, "x", None), ("f1", 7, "x", None), ("f1", 9, "x", None), ("f1", 1, "y", nan), ("f1", 2, "y", nan), ("f1", 3, "z", 0.0), ("f1", 4, "z", -0.0), ("f1", 5, "Z", 0.0)]
    found = quality.repeated_rows(spark.createDataFrame(rows, "file string, row int, a string, b double"), ["file", "row"])
    assert sorted(tuple(r) for r in found.collect()) == [("f1", 2, "f1", 1), ("f1", 4, "f1", 3), ("f1", 9, "f1", 7), ("f2", 0, "f1", 7)]


def test_taxi_types_keep_their_columns(spark):
    yellow = spark.sql("SELECT 1L AS VendorID, double('NaN') AS tip_amount, 'yellow_tripdata_2023-01.parquet' AS source_file, 0L AS file_row")
    fhv = spark.sql("SELECT timestamp_ntz'2023-02-01 08:00:00' AS lpep_pickup_datetime, 2.0D AS payment_type, 'x' AS NewColumn, 'fhv_tripdata_2023-02.parquet' AS source_file, 5L AS file_row")
    landed = land_feeds({"yellow": yellow, "fhv": fhv}, "100.0")
    got = {r.unique_id: r for r in landed.collect()}
    assert set(got) == {"yellow_2023_1_0", "fhv_2023_2_5"}
    assert got["yellow_2023_1_0"].tip_amount is None and got["yellow_2023_1_0"].new_column is None
    assert str(got["fhv_2023_2_5"].lpep_pickup_datetime) == "2023-02-01 08:00:00"
    assert (got["fhv_2023_2_5"].payment_type, got["fhv_2023_2_5"].new_column) == (2, "x")
    with pytest.raises(ValueError):
        land_feeds({"yellow": yellow.withColumn("vendor_id", F.lit(1))}, "100.0")


def test_surrogate_key_keeps_the_place_of_null(spark):
    keys = spark.sql("SELECT 2L AS a, CAST(NULL AS BIGINT) AS b, 132L AS c, 'N' AS d").select(surrogate_key("a", "b", "c", "d")).first()
    assert keys[0] == hashlib.md5(b"2||132|N").hexdigest()


def test_full_refresh_drops_deleted_trips(spark, scratch_dir):
    times = ("2023-06-01 08:00:00", "2023-06-01 08:30:00")
    land = landing(spark, [trip(x, *times, _dlt_load_id="100.0") for x in "abb"])
    wh = Warehouse(spark, scratch_dir)
    incremental.incremental_load(wh, "fact", land.where("unique_id != 'c'"))
    left = land.where("unique_id != 'a'")
    assert {r.trip_id: r.refresh_rows for r in incremental.full_refresh(wh, "fact", left).collect()} == {"a": 0, "b": 2}
    assert [r.trip_id for r in wh.read("fact").collect()] == ["b", "b"]


def test_restated_days(spark):
    old = landing(spark, [trip("a", "2023-06-01 08:00:00", "2023-06-01 08:30:00"), trip("b", "2023-06-02 08:00:00", "2023-06-02 08:30:00")])
    new = landing(spark, [trip("a", "2023-06-03 08:00:00", "2023-06-03 08:30:00"), trip("b", "2023-06-02 08:00:00", "2023-06-02 08:30:00")])
    days = {r.pickup_date_key: r for r in reports.restated_days(models.build_fact(old), models.build_fact(new)).collect()}
    assert {k: (r.trips_before, r.trips_after) for k, r in days.items()} == {20230601: (1, 0), 20230602: (1, 1), 20230603: (0, 1)}
    assert days[20230603].revenue_before == 0.0 and days[20230602].revenue_before == days[20230602].revenue_after > 0
