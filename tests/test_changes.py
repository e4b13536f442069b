"""Snapshot comparisons, live diffs and row diffs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from rows import landing, trip
from tripmart.operators import changes

SNAP_SCHEMA = (
    "snapshot_id string, warehouse string, taken_at timestamp_ntz, label string, schema_name string, "
    "table_name string, row_count bigint, checksum string, columns array<struct<name:string,type:string>>, "
    "sample array<string>"
)


def snap(sid, wh, hour, table, count, checksum, cols):
    return (sid, wh, dt.datetime(2023, 1, 1, hour), None, "marts", table, count, checksum,
            [{"name": n, "type": t} for n, t in cols], [])


def snapshots(spark):
    a = [("id", "INTEGER"), ("v", "DOUBLE")]
    rows = [
        snap("s1", "w", 1, "t1", 10, "c1", a),
        snap("s1", "w", 1, "t2", 5, "x", a),
        snap("s1", "w", 1, "t2", 5, "x", a),  # a repeated row is a copy
        snap("s2", "w", 2, "t1", 10, "c2", [("v", "DOUBLE"), ("id", "INTEGER")]),
        snap("s2", "w", 2, "t3", 1, "y", a),
        snap("s3", "w", 3, "t1", 12, None, [("id", "BIGINT"), ("w", "VARCHAR")]),
        snap("s3", "w", 3, "t3", None, None, a),
        snap("z1", "other", 5, "t1", 1, "q", a),
    ]
    return spark.createDataFrame(rows, SNAP_SCHEMA)


def test_pairs_and_table_set(spark):
    s = snapshots(spark)
    assert sorted(tuple(r) for r in changes.snapshot_pairs(s).collect()) == [("w", "s1", "s2"), ("w", "s2", "s3")]
    got = sorted((r.after_id, r.table_name, r.change) for r in changes.diff_table_set(s).collect())
    assert got == [("s2", "t2", "removed"), ("s2", "t3", "added")]


def test_schema_changes_ignore_order(spark):
    got = sorted((r.after_id, r.column_name, r.change, r.old_type, r.new_type)
                 for r in changes.diff_schema(snapshots(spark)).collect())
    assert got == [("s3", "id", "type_changed", "INTEGER", "BIGINT"), ("s3", "v", "removed", "DOUBLE", None),
                   ("s3", "w", "added", None, "VARCHAR")]


def test_row_counts_and_summary(spark):
    s = snapshots(spark)
    got = {(r.after_id, r.table_name): (r.rows_added, r.rows_removed, r.rows_modified)
           for r in changes.diff_row_counts(s).collect()}
    assert got == {("s2", "t1"): (0, 0, 1), ("s3", "t1"): (2, 0, 0), ("s3", "t3"): (None, None, None)}
    summary = {r.after_id: r for r in changes.compare_snapshots(s).collect()}
    assert (summary["s2"].tables_added, summary["s2"].tables_removed, summary["s2"].tables_content_changed,
            summary["s2"].tables_schema_changed, summary["s2"].has_changes) == (1, 1, 1, 0, True)
    assert (summary["s3"].tables_schema_changed, summary["s3"].tables_count_changed) == (1, 1)


def test_diff_rows(spark):
    before = landing(spark, [trip("a", None, None, ratecode_id=float("nan")), trip("b", None, None),
                             trip("c", None, None)])
    after = landing(spark, [trip("a", None, None, ratecode_id=float("nan")),
                            trip("b", None, None, tip_amount=None, fare_amount=3.0), trip("d", None, None)])
    cols = before.columns
    got = {r.unique_id: (r.change, r.changed_columns) for r in changes.diff_rows(before, after, "unique_id", cols).collect()}
    assert got == {"b": ("modified", ["fare_amount", "tip_amount"]), "c": ("removed", []), "d": ("added", [])}


def test_equal_key_ranges_are_left_out(spark):
    before = spark.range(100_000).select("id", (F.col("id") % 7).alias("a"), F.when(F.col("id") % 2 == 0, 5).alias("b"), F.when(F.col("id") % 2 == 1, 5).alias("c"))
    swapped = F.col("id").isin(10, 11, 12)  # the value moves between two columns, one of them NULL
    after = before.where("id <> 99").withColumns({"b": F.when(swapped, F.col("c")).otherwise(F.col("b")), "c": F.when(swapped, F.col("b")).otherwise(F.col("c"))})
    after = after.union(spark.createDataFrame([(-1, 0, 0, 0)], after.schema))
    kept = changes.rows_of_differing_ranges(before, after, "id", ["a", "b", "c"])
    assert all(side.count() < 200 for side in kept)
    got = {r.id: (r.change, r.changed_columns) for r in changes.diff_rows(before, after, "id", before.columns, direct_bytes=0).collect()}
    assert got == {-1: ("added", []), 99: ("removed", []), **{i: ("modified", ["b", "c"]) for i in (10, 11, 12)}}


def test_diff_rows_of_equal_and_empty_tables(spark):
    table = spark.createDataFrame([(1, 0.0), (2, float("nan")), (3, None)], "id long, a double")
    assert changes.diff_rows(table, table, "id", ["a"], direct_bytes=0).isEmpty()
    assert changes.diff_rows(table.limit(0), table.limit(0), "id", ["a"], direct_bytes=0).isEmpty()
    assert {r.change for r in changes.diff_rows(table.limit(0), table, "id", ["a"], direct_bytes=0).collect()} == {"added"}


def test_diff_against_current(spark):
    before = landing(spark, [trip("a", None, None)])
    after = before.unionByName(before).withColumn("extra", F.col("extra").cast("string")).drop("airport_fee") \
        .withColumn("new_col", F.lit(1))
    row = changes.diff_against_current(spark, before, after).first()
    assert (row.rows_before, row.rows_after, row.row_count_change) == (1, 2, 1)
    assert (row.columns_added, row.columns_removed, row.columns_type_changed) == (["new_col"], ["airport_fee"], ["extra"])
    assert row.has_changes
    same = changes.diff_against_current(spark, before, before).first()
    assert not same.has_changes


def test_snapshot_profiles(spark):
    df = spark.range(25).withColumn("s", F.lit("x"))
    profiles, columns = changes.snapshot_tables({"t": df, "u": df.limit(3)}, "snap", dt.datetime(2024, 1, 1), None)
    rows = {r.table_name: r for r in profiles.collect()}
    assert (rows["t"].row_count, rows["t"].column_count, len(rows["t"].sample)) == (25, 2, 10)
    assert len(rows["u"].sample) == 3
    assert [(r.position, r.name, r.type) for r in columns.filter("table_name = 't'").orderBy("position").collect()] == [
        (1, "id", "bigint"), (2, "s", "string")]


def test_snapshot_of_empty_table_has_empty_sample(spark):
    df = spark.range(5)
    profiles, _ = changes.snapshot_tables({"t": df, "empty": df.limit(0)}, "s", dt.datetime(2024, 1, 1), "x")
    rows = {r.table_name: r for r in profiles.collect()}
    assert rows["empty"].row_count == 0 and rows["empty"].sample == []
    assert rows["t"].checksum != rows["empty"].checksum
