"""Plan shape: no Python, no exchange in the fact build, pushed filters,
broadcast dimensions."""

from __future__ import annotations

import re

from tripmart.jobs import reports, tables, warehouse


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_build_is_narrow(spark, sf001):
    p = plan(warehouse.fact_view(spark, sf001))
    assert "Exchange" not in p
    assert "PythonUDF" not in p and "BatchEvalPython" not in p and "ArrowEvalPython" not in p
    assert "WholeStageCodegen" in p or "*(" in p


def test_filters_reach_the_scan(spark, sf001):
    p = plan(tables.table_filter(spark, sf001))
    assert "PushedFilters: [IsNotNull(pu_location_id), IsNotNull(payment_type), EqualTo(pu_location_id,132)" in p


def test_dimensions_are_broadcast(spark, sf001):
    p = plan(reports.star_metrics(spark, sf001))
    assert "BroadcastHashJoin" in p or "BroadcastExchange" in p
    assert "SortMergeJoin" not in p


def test_scan_reads_only_needed_columns(spark, sf001):
    p = plan(reports.fct_daily_trips(spark, sf001))
    read_schema = p.split("ReadSchema: ")[1].split("\n")[0]
    assert "store_and_fwd_flag" not in read_schema and "_dlt_id" not in read_schema


def test_latest_versions_reduce_before_the_shuffle(spark, sf001):
    from tripmart.jobs import loads

    p = plan(loads.latest_trip_versions(spark, sf001))
    assert "Window" not in p
    assert p.count("Exchange hashpartitioning") == 1
    assert "partial_max" in p


def test_small_batch_merge_does_not_shuffle_the_target(spark, sf001):
    from tripmart.functions import load_order
    from tripmart.operators import merge

    target = spark.read.parquet(f"{sf001}/landed_trips.parquet")
    batch = spark.read.parquet(f"{sf001}/trip_updates.parquet")
    p = plan(merge.upsert(target, batch, "unique_id", load_order("_dlt_load_id")))
    assert re.search(r"BroadcastHashJoin \[[^\]]*\], \[[^\]]*\], LeftAnti, BuildRight", p)
    assert "SortMergeJoin" not in p


def test_reports_combine_map_side(spark, sf001):
    p = plan(reports.zone_flow_matrix(spark, sf001))
    assert "partial_count" in p and "partial_sum" in p
