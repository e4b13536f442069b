"""Versions of trips, previews of changes, and live snapshots."""

from __future__ import annotations

from pyspark.sql import functions as F

from rows import landing, trip
from tripmart.jobs import changes
from tripmart.jobs.warehouse import build_models
from tripmart.operators import edits, merge
from tripmart.plans import history, snapshots
from tripmart.sources.lasting import LastingWarehouse
from tripmart.sources.tables import LANDING_COLUMNS, read_codes, read_table

START, STOP = "2023-06-01 10:00:00", "2023-06-01 10:10:00"


def version(key, load, **values):
    return trip(key, START, STOP, _dlt_load_id=f"{load}.000000", **values)


def test_history_extended_by_a_later_load(spark):
    nan = float("nan")
    early = [version("a", 1), version("a", 2), version("a", 3, tip_amount=9.0), version("b", 1, ratecode_id=nan), version("b", 2, ratecode_id=nan)]
    late = [version("a", 4, tip_amount=9.0), version("a", 5), version("a", 6), version("b", 4, extra=-0.0), version("c", 4)]
    both = history.trip_history([landing(spark, early), landing(spark, late)]).select(history.HISTORY_COLUMNS)
    extended = history.extended_history(history.trip_history([landing(spark, early)]), landing(spark, late)).select(history.HISTORY_COLUMNS)
    assert extended.exceptAll(both).count() == both.exceptAll(extended).count() == 0
    assert [(r.unique_id, r.version, r.valid_from.timestamp() % 100, r.is_current) for r in both.orderBy("unique_id", "version").collect()] == [
        ("a", 1, 1, False), ("a", 2, 3, False), ("a", 3, 5, True), ("b", 1, 1, False), ("b", 2, 4, True), ("c", 1, 4, True)]


def test_preview_equals_a_comparison_of_whole_models(spark, smallest):
    found = {r.model: tuple(r)[1:] for r in changes.preview_model_changes(spark, smallest).collect()}
    newest = F.col("_dlt_load_id").cast("decimal(24,6)")
    before = merge.latest_per_key(read_table(spark, smallest, "landed_trips"), "unique_id", newest)
    after = merge.upsert(before, read_table(spark, smallest, "trip_updates").select(LANDING_COLUMNS), "unique_id", newest)
    after = edits.apply_deletes(after, read_table(spark, smallest, "source_edits").where("action = 'delete_row'"), "unique_id").rows
    codes = [read_codes(spark, smallest, name) for name in ("payment_codes", "rate_codes", "vendor_codes")]
    keys = {"raw_trips": "unique_id", "stg_trips": "unique_id", "int_trips_enriched": "unique_id", "fct_trips": "trip_key", "dim_location": "location_key"}
    sides = [build_models(spark, side, *codes) for side in (before, after)]
    assert set(found) == set(sides[0])
    for model, old in sides[0].items():
        if model not in keys:
            assert found[model] == (old.count(), old.count(), 0, 0, 0)
            continue
        old, new = ({str(r[keys[model]]): str(r) for r in side[model].collect()} for side in sides)
        modified = sum(old[k] != new[k] for k in set(old) & set(new))
        assert found[model] == (len(old), len(new), len(set(new) - set(old)), len(set(old) - set(new)), modified)


def test_snapshots_read_only_new_files(spark, smallest, scratch_dir):
    wh = LastingWarehouse(spark, f"{scratch_dir}/history", prefix="live_")
    path = f"{scratch_dir}/t"
    when = changes.dt.datetime(2024, 1, 1)
    spark.range(8).repartition(3).write.parquet(path)
    snapshots.take_snapshot(wh, {"t": path}, "w", "s1", when)
    spark.range(8, 9).repartition(1).write.mode("append").parquet(path)
    snapshots.take_snapshot(wh, {"t": path}, "w", "s2", when)
    taken = snapshots.take_snapshot(wh, {"t": path}, "w", "s3", when)
    files = {r.run: r["count"] for r in wh.read("snapshots", "file_profiles", ["run"]).groupBy("run").count().collect()}
    assert files["s2"] == 1 and "s3" not in files
    # The same rows in other files have the same fingerprint.
    spark.range(9).repartition(2).write.parquet(f"{scratch_dir}/u")
    taken = {r.snapshot_id: r for r in snapshots.take_snapshot(wh, {"t": f"{scratch_dir}/u"}, "w", "s4", when).collect()}
    assert taken["s1"].row_count == 8 and taken["s1"].checksum != taken["s2"].checksum == taken["s3"].checksum == taken["s4"].checksum
    assert [tuple(r) for r in snapshots.table_changes(wh.read("snapshots", "table_profiles", ["run"]), "s1", "s2").collect()] == [("t", 8, 9, False, True, False)]
