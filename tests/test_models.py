"""Staging, enrichment, the fact and the dimensions on hand-made rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from rows import landing, trip
from tripmart.plans import models


def test_staging_drops_non_positive_and_null_amounts(spark):
    rows = [
        trip("ok", "2023-06-01 08:00:00", "2023-06-01 08:30:00"),
        trip("zero_distance", "2023-06-01 08:00:00", "2023-06-01 08:30:00", trip_distance=0.0),
        trip("null_fare", "2023-06-01 08:00:00", "2023-06-01 08:30:00", fare_amount=None),
        trip("negative_total", "2023-06-01 08:00:00", "2023-06-01 08:30:00", total_amount=-3.0),
    ]
    stg = models.stg_trips(landing(spark, rows))
    assert [r.unique_id for r in stg.collect()] == ["ok"]
    assert stg.columns == models.STG_COLUMNS


def test_payment_labels(spark):
    rows = [trip(str(code), "2023-06-01 08:00:00", "2023-06-01 08:30:00", payment_type=code)
            for code in [1, 2, 3, 4, 5, 6, 0, None]]
    got = {r.unique_id: r.payment_type_name for r in models.stg_trips(landing(spark, rows)).collect()}
    assert got == {"1": "Credit card", "2": "Cash", "3": "No charge", "4": "Dispute", "5": "Unknown",
                   "6": "Voided trip", "0": "Other", "None": "Other"}


def test_enrichment_validity_and_duration(spark):
    rows = [
        trip("sub_minute", "2023-06-01 10:00:10", "2023-06-01 10:00:50"),
        trip("cross_minute", "2023-06-01 10:00:50", "2023-06-01 10:01:10"),
        trip("day", "2023-06-01 10:00:00", "2023-06-02 10:00:59"),
        trip("over_day", "2023-06-01 10:00:00", "2023-06-02 10:01:00"),
        trip("backwards", "2023-06-01 10:00:00", "2023-06-01 09:00:00"),
        trip("equal", "2023-06-01 10:00:00", "2023-06-01 10:00:00"),
        trip("no_dropoff", "2023-06-01 10:00:00", None),
    ]
    enriched = models.int_trips_enriched(models.stg_trips(landing(spark, rows)))
    got = {r.unique_id: (r.trip_duration_minutes, r.trip_speed_mph) for r in enriched.collect()}
    assert got == {"sub_minute": (0, None), "cross_minute": (1, 120.0), "day": (1440, 0.08)}
    assert len(enriched.columns) == 31


def test_fact_columns_and_repeats(spark):
    row = trip("a", "2023-06-01 08:00:00", "2023-06-01 08:30:00")
    fact = models.build_fact(landing(spark, [row, row]))
    assert fact.columns == models.FACT_COLUMNS
    assert fact.count() == 2


def test_dim_date(spark):
    d = models.dim_date(spark)
    assert d.count() == 4018
    assert d.filter("is_weekend").count() == 1148
    first = d.filter(F.col("date_key") == 20230101).first()
    assert (first.day_of_week, first.day_of_week_name, first.week_of_year, first.year_number) == (0, "Sunday", 52, 2023)
    assert first.quarter_name == "Q1" and first.month_name == "January"


def test_dim_time_counts(spark):
    t = models.dim_time(spark)
    counts = {r.time_period: r["count"] for r in t.groupBy("time_period").count().collect()}
    assert counts == {"Morning": 420, "Afternoon": 300, "Evening": 240, "Night": 480}
    assert t.filter("rush_hour_flag").count() == 420
    assert t.filter("is_peak_hour").count() == 540
    midnight = t.filter("time_key = 0").first()
    assert (midnight.hour_12, midnight.am_pm, midnight.time_of_day) == (12, "AM", "00:00:00")


def test_dim_location_keeps_zones_of_trips_dropped_later(spark):
    rows = [
        trip("a", "2023-06-01 10:00:00", "2023-06-01 09:00:00", pu_location_id=7, do_location_id=None),
        trip("b", "2023-06-01 10:00:00", "2023-06-01 10:30:00", pu_location_id=7, do_location_id=8),
    ]
    dim = models.dim_location(models.stg_trips(landing(spark, rows)))
    assert sorted(r.location_id for r in dim.collect()) == [-1, 7, 8]


def test_dimension_laws_hold_on_landing(spark, sf001):
    land = spark.read.parquet(f"{sf001}/landed_trips.parquet")
    dates = models.dim_date(spark).select(F.col("date_key").alias("k"))
    keys = land.select(F.explode(F.array(
        (F.year("tpep_pickup_datetime") * 10000 + F.month("tpep_pickup_datetime") * 100
         + F.dayofmonth("tpep_pickup_datetime")).cast("int"),
        (F.year("tpep_dropoff_datetime") * 10000 + F.month("tpep_dropoff_datetime") * 100
         + F.dayofmonth("tpep_dropoff_datetime")).cast("int"),
    )).alias("k")).filter("k between 20200101 and 20301231")
    assert keys.join(dates, "k", "left_anti").count() == 0
    minutes = land.select(F.explode(F.array(
        F.hour("tpep_pickup_datetime") * 60 + F.minute("tpep_pickup_datetime"),
        F.hour("tpep_dropoff_datetime") * 60 + F.minute("tpep_dropoff_datetime"),
    )).alias("minute_of_day")).filter("minute_of_day is not null")
    assert minutes.join(models.time_spine(spark), "minute_of_day", "left_anti").count() == 0


def test_warehouse_catalog_lists_every_model(spark, smallest):
    from tripmart.jobs import warehouse

    rows = {r.table_name: r for r in warehouse.warehouse_catalog(spark, smallest).collect()}
    assert set(rows) == {name for name, _, _ in warehouse.MODEL_LAYOUT}
    assert rows["stg_trips"].schema_name == "staging" and rows["stg_trips"].kind == "view"
    assert rows["fct_trips"].schema_name == "marts" and rows["fct_trips"].kind == "table"
    assert rows["dim_date"].row_count == 4018 and rows["fct_trips"].column_count == 29


def test_gap_checks_find_missing_keys(spark):
    land = landing(spark, [trip("a", "2023-06-01 08:15:00", "2023-06-01 08:30:00")])
    calendar = models.dim_date(spark)
    assert models.calendar_gaps(land, calendar).count() == 0
    assert [r.date_key for r in models.calendar_gaps(land, calendar.filter("date_key != 20230601")).collect()] == [20230601]
    spine = models.time_spine(spark)
    assert models.clock_gaps(land, spine).count() == 0
    assert models.clock_gaps(land, spine.filter("minute_of_day != 495")).count() == 1
