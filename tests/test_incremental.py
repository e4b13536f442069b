"""Incremental fact loads and partition-local month reloads."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from rows import landing, trip
from tripmart.functions import load_time
from tripmart.plans import incremental, models
from tripmart.functions.columns import timestamp_literal
from tripmart.sources.warehouse import Warehouse


def test_incremental_equals_latest_full_build_and_is_idempotent(spark, sf001, scratch_dir):
    land = spark.read.parquet(f"{sf001}/landed_trips.parquet")
    wh = Warehouse(spark, scratch_dir)
    cutoff = timestamp_literal(dt.datetime(2023, 7, 1, tzinfo=dt.timezone.utc))
    incremental.write_partitioned(wh, "fact", incremental.latest_fact_rows(land.filter(load_time("_dlt_load_id") <= cutoff)))
    once = incremental.incremental_load(wh, "fact", land)
    rows_once = sorted(once.collect())
    twice = incremental.incremental_load(wh, "fact", land)
    assert sorted(twice.collect()) == rows_once
    full = incremental.latest_fact_rows(land)
    assert once.count() == full.count() == once.select("trip_key").distinct().count()
    assert once.exceptAll(full.select(*models.FACT_COLUMNS)).count() == 0


def test_incremental_keeps_rows_without_newer_version(spark, scratch_dir):
    old = [trip("a", "2023-06-01 08:00:00", "2023-06-01 08:30:00", _dlt_load_id="100.0"),
           trip("b", "2023-06-01 08:00:00", "2023-06-01 08:30:00", _dlt_load_id="100.0")]
    new = [trip("a", "2023-06-01 08:00:00", "2023-06-01 08:30:00", _dlt_load_id="200.0", tip_amount=9.0),
           trip("c", "2023-07-01 08:00:00", "2023-07-01 08:30:00", _dlt_load_id="200.0", _data_month=7)]
    wh = Warehouse(spark, scratch_dir)
    incremental.incremental_load(wh, "fact", landing(spark, old))
    out = incremental.incremental_load(wh, "fact", landing(spark, new))
    got = {r.trip_id: r.tip_amount for r in out.collect()}
    assert got == {"a": 9.0, "b": 1.0, "c": 1.0}


def _files(root: str) -> dict[str, float]:
    out = {}
    for dirpath, _, names in os.walk(root):
        for n in names:
            if n.endswith(".parquet"):
                p = os.path.join(dirpath, n)
                out[p] = os.path.getmtime(p)
    return out


def test_upsert_of_new_trips_leaves_the_files_of_their_month(spark, scratch_dir):
    def batch(*ids):
        return incremental.latest_fact_rows(landing(spark, [trip(x, "2023-06-01 08:00:00", "2023-06-01 08:30:00") for x in ids]))

    wh = Warehouse(spark, scratch_dir)
    schema = incremental.fact_schema(batch("a"))
    incremental.upsert_partitions(wh, "fact", batch("a", "b"), schema)
    before = _files(wh.path("fact"))
    out = incremental.upsert_partitions(wh, "fact", batch("c"), schema)
    assert sorted(r.trip_id for r in out.collect()) == ["a", "b", "c"]
    assert before.items() < _files(wh.path("fact")).items()
    # A batch that comes again replaces its rows.
    out = incremental.upsert_partitions(wh, "fact", batch("c", "d"), schema)
    assert sorted(r.trip_id for r in out.collect()) == ["a", "b", "c", "d"]


def test_month_reload_touches_only_its_partition(spark, scratch_dir):
    rows = [trip(f"m{m}", f"2023-{m:02d}-02 08:00:00", f"2023-{m:02d}-02 08:30:00", _data_month=m) for m in (5, 6, 7)]
    land = landing(spark, rows)
    wh = Warehouse(spark, scratch_dir)
    incremental.write_partitioned(wh, "fact", models.build_fact(land))
    root = wh.path("fact")
    before = _files(root)
    out = incremental.reload_months(wh, "fact", land, [(2023, 6)])
    after = _files(root)
    untouched = {p: t for p, t in before.items() if "data_month=6" not in p}
    assert all(after.get(p) == t for p, t in untouched.items())
    assert sorted(r.trip_id for r in out.collect()) == ["m5", "m6", "m7"]
    assert dict(out.dtypes)["data_month"] == "bigint"
    # A reloaded month with no rows left loses its partition.
    out = incremental.reload_months(wh, "fact", land.filter(F.col("_data_month") != 7), [(2023, 7)])
    assert sorted(r.trip_id for r in out.collect()) == ["m5", "m6"]
    assert not os.path.exists(os.path.join(root.replace("file:", ""), "data_year=2023", "data_month=7"))


def test_versions_are_compared_before_keys_are_hashed(spark):
    rows = [trip("a", "2023-06-01 08:00:00", "2023-06-01 08:30:00", _dlt_load_id="100.0"),
            trip("a", "2023-06-01 08:00:00", "2023-06-01 08:30:00", _dlt_load_id="200.0", tip_amount=9.0),
            trip("a", "2023-06-01 08:00:00", "2023-06-01 07:30:00", _dlt_load_id="300.0")]
    latest = incremental.latest_fact_rows(landing(spark, rows))
    assert [(r.trip_id, r.tip_amount) for r in latest.collect()] == [("a", 9.0)]
    above, below = latest._jdf.queryExecution().optimizedPlan().toString().split("Aggregate", 1)
    assert "md5(" in above and "md5(" not in below
