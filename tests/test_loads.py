"""Keyed merges, appends with new columns, latest versions and landing."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from rows import landing, trip
from tripmart.functions import load_order
from tripmart.operators import merge
from tripmart.sources.feeds import land_feed
from tripmart.sources.tables import LANDING_COLUMNS


def _demo_batch(spark, load_id, specs):
    rows = []
    for uid, pickup, dropoff, tip, total in specs:
        rows.append(trip(uid, pickup, dropoff, tip_amount=tip, total_amount=total, _dlt_load_id=load_id,
                         ratecode_id=None, store_and_fwd_flag=None))
    return landing(spark, rows)


def test_replace_then_merge_twice(spark):
    step1 = _demo_batch(spark, "1.000000", [
        ("inc_001", "2023-06-01 08:00:00", "2023-06-01 08:30:00", 2.0, 13.3),
        ("inc_002", "2023-06-01 09:00:00", "2023-06-01 09:45:00", 0.0, 26.8),
        ("inc_003", "2023-06-01 10:00:00", "2023-06-01 10:20:00", 3.0, 19.3),
    ])
    step2 = _demo_batch(spark, "2.000000", [
        ("inc_004", "2023-06-02 11:00:00", "2023-06-02 11:45:00", 5.0, 31.8),
        ("inc_005", "2023-06-02 14:00:00", "2023-06-02 14:30:00", 0.0, 9.3),
    ])
    step3 = _demo_batch(spark, "3.000000", [
        ("inc_001", "2023-06-01 08:00:00", "2023-06-01 08:30:00", 3.5, 14.8),
        ("inc_002", "2023-06-01 09:00:00", "2023-06-01 09:45:00", 4.0, 30.8),
    ])
    order = load_order("_dlt_load_id")
    t1 = step1
    t2 = merge.upsert(t1, step2, "unique_id", order)
    t3 = merge.upsert(t2, step3, "unique_id", order)

    def total(df):
        return round(df.agg(F.sum("total_amount")).first()[0], 2)

    assert (t1.count(), t2.count(), t3.count()) == (3, 5, 5)
    assert (total(t1), total(t2), total(t3)) == (59.4, 100.5, 106.0)
    again = merge.upsert(t3, step3, "unique_id", order)
    assert sorted(again.collect()) == sorted(t3.collect())


def test_upsert_keeps_latest_of_batch_duplicates_and_evolves_schema(spark):
    target = landing(spark, [trip("a", "2023-06-01 08:00:00", "2023-06-01 08:30:00"),
                             trip("a", "2023-06-01 08:00:00", "2023-06-01 08:30:00"),
                             trip("b", "2023-06-01 08:00:00", "2023-06-01 08:30:00")])
    batch = landing(spark, [
        trip("a", "2023-06-01 08:00:00", "2023-06-01 08:30:00", tip_amount=7.0, _dlt_load_id="1700000002.5"),
        trip("a", "2023-06-01 08:00:00", "2023-06-01 08:30:00", tip_amount=5.0, _dlt_load_id="1700000002.25"),
        trip("c", "2023-06-01 08:00:00", "2023-06-01 08:30:00"),
    ]).withColumn("weather_condition", F.lit("rainy"))
    out = merge.upsert(target, batch, "unique_id", load_order("_dlt_load_id"))
    assert out.columns == LANDING_COLUMNS + ["weather_condition"]
    rows = {(r.unique_id, r.tip_amount, r.weather_condition) for r in out.collect()}
    assert rows == {("a", 7.0, "rainy"), ("b", 1.0, None), ("c", 1.0, "rainy")}
    assert out.count() == 3


def test_append_with_new_columns(spark):
    first = landing(spark, [trip(f"demo_{i}", "2023-06-01 08:00:00", "2023-06-01 08:30:00") for i in (1, 2, 3)])
    second = landing(spark, [trip(f"demo_{i}", "2023-06-01 08:00:00", "2023-06-01 08:30:00") for i in (4, 5, 6)])
    second = second.withColumn("weather_condition", F.lit("sunny")).withColumn(
        "traffic_level", F.lit("low")).withColumn("driver_rating", F.lit(4.8))
    out = merge.append_evolving(first, second)
    assert out.count() == 6
    assert out.columns[-3:] == ["weather_condition", "traffic_level", "driver_rating"]
    assert out.filter("weather_condition is null").count() == 3


def test_append_casts_batch_to_target_types(spark):
    target = spark.createDataFrame([(1, 2.0)], "k bigint, v double")
    batch = spark.createDataFrame([(2, 3)], "k bigint, v int")
    out = merge.append_evolving(target, batch)
    assert dict(out.dtypes)["v"] == "double"


def test_latest_per_key_is_idempotent(spark, sf001):
    land = spark.read.parquet(f"{sf001}/landed_trips.parquet")
    once = merge.latest_per_key(land, "unique_id", load_order("_dlt_load_id"))
    twice = merge.latest_per_key(once, "unique_id", load_order("_dlt_load_id"))
    assert once.count() == land.select("unique_id").distinct().count()
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_land_feed_ids_and_names(spark):
    feed = spark.createDataFrame(
        [(2, 1.5, float("nan"), "yellow_tripdata_2023-04.parquet", 7)],
        "VendorID bigint, trip_distance double, RatecodeID double, source_file string, file_row bigint",
    )
    row = land_feed(feed, "yellow", "1700000000.000000").first()
    assert row.unique_id == "yellow_2023_4_7"
    assert (row.vendor_id, row.ratecode_id, row._data_year, row._data_month) == (2, None, 2023, 4)
    assert row._dlt_load_id == "1700000000.000000" and row._dlt_id


def test_read_monthly_files_adds_file_name_and_position(spark, scratch_dir):
    import pyarrow as pa
    import pyarrow.parquet as pq

    from tripmart.sources.feeds import read_monthly_files
    from tripmart.sources.tables import YELLOW_FEED_SCHEMA

    table = pa.table({"VendorID": pa.array([1, 2, 2], pa.int64()), "trip_distance": [2.5, 3.5, 1.0]})
    paths = []
    for month in ("2023-01", "2023-02"):
        path = f"{scratch_dir}/yellow_tripdata_{month}.parquet"
        pq.write_table(table, path)
        paths.append(path)
    feed = read_monthly_files(spark, paths, YELLOW_FEED_SCHEMA)
    rows = sorted((r.file_row, r.VendorID) for r in feed.filter(F.col("source_file") == "yellow_tripdata_2023-02.parquet").collect())
    assert rows == [(0, 1), (1, 2), (2, 2)]
    landed = land_feed(feed, "yellow", "1.0")
    assert sorted(r.unique_id for r in landed.collect()) == [
        "yellow_2023_1_0", "yellow_2023_1_1", "yellow_2023_1_2", "yellow_2023_2_0", "yellow_2023_2_1", "yellow_2023_2_2"]
    assert landed.filter("tpep_pickup_datetime is not null").count() == 0


def test_monthly_files_are_merged_without_comparing_whole_rows(spark, scratch_dir):
    from rows import landing, trip
    from tripmart.jobs.loads import load_months

    for month, vendors in ((1, [7, 8]), (2, [9])):
        made = spark.createDataFrame([(v,) for v in vendors], "VendorID bigint").coalesce(1)
        made.write.parquet(f"{scratch_dir}/made{month}")
        part = next(x for x in os.listdir(f"{scratch_dir}/made{month}") if x.endswith(".parquet"))
        os.link(f"{scratch_dir}/made{month}/{part}", f"{scratch_dir}/yellow_tripdata_2023-{month:02d}.parquet")
    times = ("2023-01-01 08:00:00", "2023-01-01 08:30:00")
    # Both copies of the first are replaced, both of the second stay.
    target = landing(spark, [trip(x, *times) for x in ("yellow_2023_1_0", "yellow_2023_1_0", "yellow_2023_1_2", "yellow_2023_1_2")])
    out = load_months(target, scratch_dir, ["yellow"], [(2023, 1), (2023, 2), (2023, 1)], "5.0")
    got = sorted((r.unique_id, r.vendor_id) for r in out.collect())
    assert got == [("yellow_2023_1_0", 7), ("yellow_2023_1_1", 8), ("yellow_2023_1_2", 1), ("yellow_2023_1_2", 1), ("yellow_2023_2_0", 9)]
    assert "Aggregate" not in out._jdf.queryExecution().optimizedPlan().toString()
