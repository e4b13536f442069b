"""Each kind of check catches a planted fault; the suite reports 81 tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from rows import landing, trip
from tripmart.jobs import quality as quality_jobs
from tripmart.operators import quality
from tripmart.plans import checks, models


def test_unique_not_null_and_accepted(spark):
    df = landing(spark, [
        trip("a", None, None), trip("a", None, None), trip(None, None, None),
        trip("b", None, None, store_and_fwd_flag="y", payment_type=0, ratecode_id=float("nan")),
        trip("c", None, None, ratecode_id=7.0),
    ])
    assert [(r.unique_id, r.n) for r in quality.check_unique(df, "unique_id").collect()] == [("a", 2)]
    nulls = {r.column_name: r.null_rows for r in quality.null_counts(df).collect()}
    assert nulls["unique_id"] == 1 and nulls["tpep_pickup_datetime"] == 5 and len(nulls) == 25
    bad = {(r.column_name, r.value): r.n for r in quality.check_accepted_values(df, checks.LANDING_ACCEPTED_VALUES).collect()}
    assert bad == {("store_and_fwd_flag", "y"): 1, ("payment_type", "0"): 1, ("ratecode_id", "NaN"): 1,
                   ("ratecode_id", "7"): 1}


def test_relationships_and_expressions(spark):
    rows = [
        trip("a", "2023-06-01 08:00:00", "2023-06-01 08:30:00", vendor_id=6, passenger_count=12.0),
        trip("b", "2019-06-01 08:00:00", "2019-06-01 08:30:00", payment_type=None),
    ]
    land = landing(spark, rows)
    fact = models.build_fact(land)
    codes = spark.createDataFrame([(1, "V", "V1")], "vendor_id int, vendor_name string, vendor_abbreviation string")
    dims = {
        "dim_date": models.dim_date(spark), "dim_time": models.dim_time(spark),
        "dim_location": models.dim_location(models.stg_trips(land)),
        "dim_payment_type": models.dim_payment_type(spark.createDataFrame(
            [(1, "Card", "Electronic", True)], "payment_type_code int, payment_type_name string, "
            "payment_category string, is_revenue_generating boolean")),
        "dim_rate_code": models.dim_rate_code(spark.createDataFrame(
            [(1, "Std", "Standard", False)], "rate_code_id int, rate_code_name string, rate_category string, "
            "is_flat_rate boolean")),
        "dim_vendor": models.dim_vendor(codes),
    }
    orphans = {(r.column_name, r.n) for r in checks.fact_relationship_orphans(fact, dims).collect()}
    assert orphans == {("vendor_key", 1), ("pickup_date_key", 1), ("dropoff_date_key", 1)}
    failures = {r.check_name: r.failures for r in quality.expression_failures(fact, checks.fact_expression_rules()).collect()}
    assert failures == {"total_amount_nonneg": 0, "distance_nonneg": 0, "duration_nonneg": 0, "passengers_0_to_9": 1}
    out_of_range = checks.fact_date_range(fact, dims["dim_date"]).collect()
    assert [(r.pickup_date_key, r.min_date_key, r.max_date_key) for r in out_of_range] == [(20190601, 20200101, 20301231)]


def test_custom_checks_catch_planted_faults(spark):
    land = landing(spark, [trip("a", "2023-06-01 08:00:00", "2023-06-01 08:30:00")])
    fact = models.build_fact(land)
    broken = fact.withColumn("total_amount", F.lit(-1.0)).withColumn("pickup_location_key", F.lit("nope"))
    dim_loc = models.dim_location(models.stg_trips(land))
    assert checks.orphan_locations(fact, dim_loc).count() == 0
    assert {(r.location_type, r.orphan_key) for r in checks.orphan_locations(broken, dim_loc).collect()} == {("pickup", "nope")}
    pay = models.dim_payment_type(spark.createDataFrame(
        [(1, "Card", "Electronic", True)],
        "payment_type_code int, payment_type_name string, payment_category string, is_revenue_generating boolean"))
    assert checks.positive_revenue_violations(fact, pay).count() == 0
    assert checks.positive_revenue_violations(broken, pay).count() == 1


def test_quarantine_reasons(spark):
    rows = [
        trip("ok", "2023-06-01 08:00:00", "2023-06-01 08:30:00"),
        trip("d", "2023-06-01 08:00:00", "2023-06-01 08:30:00", trip_distance=None),
        trip("f", "2023-06-01 08:00:00", "2023-06-01 08:30:00", fare_amount=0.0),
        trip("t", "2023-06-01 08:00:00", "2023-06-01 08:30:00", total_amount=-1.0),
        trip("p", "2023-06-01 08:00:00", None),
        trip("o", "2023-06-01 08:00:00", "2023-06-02 08:01:00"),
    ]
    got = {r.unique_id: r.reason for r in landing(spark, rows).select(
        "unique_id", checks.rejection_reason().alias("reason")).collect()}
    assert got == {"ok": None, "d": "distance_not_positive", "f": "fare_not_positive", "t": "total_not_positive",
                   "p": "dropoff_not_after_pickup", "o": "duration_over_day"}


def test_quarantine_agrees_with_enrichment(spark, sf001):
    land = spark.read.parquet(f"{sf001}/landed_trips.parquet")
    passed = land.filter(checks.rejection_reason().isNull()).count()
    assert passed == models.int_trips_enriched(models.stg_trips(land)).count()


def test_suite_reports_every_declared_test(spark, smallest):
    report = quality_jobs.test_warehouse(spark, smallest)
    assert report.count() == 81 == checks.declared_test_count()
    assert report.filter("status not in ('pass', 'fail')").count() == 0


def test_freshness_status(spark):
    import datetime as dt

    df = landing(spark, [trip("a", None, None, _dlt_load_id="1709164800.000000")])  # 2024-02-29 00:00 UTC
    now = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    row = quality_jobs.freshness(df, now, 24, 168).first()
    assert (row.age_hours, row.status) == (24.0, "pass")
    empty = quality_jobs.freshness(df.limit(0), now, 24, 168).first()
    assert (empty.newest_load_at, empty.age_hours, empty.status) == (None, None, "error")
