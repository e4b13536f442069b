"""Key functions, trip measures, name rules and fingerprints."""

from __future__ import annotations

from pyspark.sql import functions as F

from rows import landing, trip
from tripmart.functions import (
    minute_boundaries,
    nullable_foreign_key,
    resolve_dimension_key,
    snake_case,
    surrogate_key,
    table_checksum,
    time_key,
    trip_speed_mph,
    unknown_key_hash,
)
from tripmart.functions.names import normalized_names

import pytest


def one(spark, expr, schema="x double", value=None):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("v")).first()["v"]


def test_surrogate_key_of_null_is_hash_of_empty_text(spark):
    assert one(spark, surrogate_key("x"), "x string", None) == "d41d8cd98f00b204e9800998ecf8427e"


def test_multi_field_key_keeps_null_slots(spark):
    df = spark.createDataFrame([("a", None), (None, "a")], "x string, y string")
    keys = [r[0] for r in df.select(surrogate_key("x", "y")).collect()]
    assert keys[0] != keys[1]


def test_foreign_key_of_whole_double_equals_integer_code(spark):
    md5_1 = "c4ca4238a0b923820dcc509a6f75849b"
    assert one(spark, nullable_foreign_key("x"), "x double", 1.0) == md5_1
    assert one(spark, nullable_foreign_key("x"), "x bigint", 1) == md5_1
    assert one(spark, nullable_foreign_key("x"), "x double", None) == "-1"
    assert one(spark, nullable_foreign_key("x"), "x double", float("nan")) == "-1"
    # Half to even: 2.5 rounds to 2.
    assert one(spark, nullable_foreign_key("x"), "x double", 2.5) == one(spark, F.md5(F.lit("2")), "x double", 0.0)


def test_unknown_key_hash(spark):
    assert one(spark, unknown_key_hash()) == "6bb61e3b7bce0931da574d19d1d82c88"


def test_resolve_dimension_key(spark):
    assert one(spark, resolve_dimension_key("x"), "x bigint", 6) == "6"
    assert one(spark, resolve_dimension_key("x"), "x bigint", None) == "-1"
    assert one(spark, resolve_dimension_key("x", default=9), "x bigint", None) == "9"


@pytest.mark.parametrize(
    "start,end,minutes",
    [
        ("2023-06-01 10:00:50", "2023-06-01 10:01:10", 1),
        ("2023-06-01 10:00:10", "2023-06-01 10:00:50", 0),
        ("2023-06-01 10:00:00", "2023-06-02 10:00:59", 1440),
        ("2023-06-01 10:00:00", "2023-06-02 10:01:00", 1441),
        ("2023-06-01 23:59:59", "2023-06-02 00:00:00", 1),
    ],
)
def test_minute_boundaries(spark, start, end, minutes):
    df = spark.createDataFrame([(start, end)], "a string, b string").select(
        F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b")
    )
    assert df.select(minute_boundaries("a", "b")).first()[0] == minutes


def test_speed_rounds_half_away_from_zero_and_needs_minutes(spark):
    df = spark.createDataFrame([(5.0, 45), (1.0, 0), (2.5, 30)], "d double, m bigint")
    assert [r[0] for r in df.select(trip_speed_mph("d", "m")).collect()] == [6.67, None, 5.0]


def test_time_key_ignores_session_time_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = landing(spark, [trip("a", "2024-03-10 02:30:00", "2024-03-10 03:10:00")])
        assert df.select(time_key("tpep_pickup_datetime")).first()[0] == 230
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_snake_case_names():
    assert [snake_case(n) for n in ["VendorID", "PULocationID", "RatecodeID", "Airport_fee", "tpep_pickup_datetime"]] == [
        "vendor_id", "pu_location_id", "ratecode_id", "airport_fee", "tpep_pickup_datetime"]
    with pytest.raises(ValueError):
        normalized_names(["VendorID", "vendor_id"])


def test_checksum_ignores_order_and_partitioning(spark):
    df = spark.range(200).select(F.col("id"), (F.col("id") % 7).cast("string").alias("s"))
    a = table_checksum(df).first()
    b = table_checksum(df.repartition(13).orderBy(F.rand(1))).first()
    assert a == b


def test_checksum_sees_nulls_moves_and_multiplicity(spark):
    base = [("a", "b"), ("c", None)]
    variants = [
        [("a", "b"), ("c", "")],          # NULL became empty text
        [("a", "b"), (None, "c")],        # value moved to the other column
        [("a", "b"), ("c", None), ("c", None)],  # a row repeated
        [("ab", ""), ("c", None)],        # text slid between columns
    ]
    schema = "x string, y string"
    ref = table_checksum(spark.createDataFrame(base, schema)).first()["checksum"]
    for rows in variants:
        assert table_checksum(spark.createDataFrame(rows, schema)).first()["checksum"] != ref
