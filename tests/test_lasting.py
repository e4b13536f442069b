"""A warehouse that outlives the run, and the monthly load into it."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tripmart.jobs import monthly
from tripmart.sources.lasting import LastingWarehouse
from tripmart.sources.tables import YELLOW_FEED_SCHEMA, read_codes


def counts(df, column):
    return {r[0]: r[1] for r in df.groupBy(column).count().collect()}


def test_tables_are_replaced_in_one_step(spark, scratch_dir):
    wh = LastingWarehouse(spark, scratch_dir, prefix="steps_")
    wh.publish(spark.range(5), "main", "t")
    assert wh.publish(spark.range(3), "main", "t").count() == spark.table("steps_main.t").count() == 3
    # A run that broke off has written some files, but no mark that they are all.
    spark.range(9).write.parquet(f"{scratch_dir}/main/t/version=0000000009")
    os.remove(f"{scratch_dir}/main/t/version=0000000009/_SUCCESS")
    assert wh.read("main", "t").count() == 3
    assert wh.publish(spark.range(4), "main", "t").count() == 4


def test_partitions_are_replaced_alone(spark, scratch_dir):
    wh = LastingWarehouse(spark, scratch_dir, prefix="parts_")
    rows = spark.range(10).withColumn("month", F.col("id") % 3)
    wh.publish(rows, "main", "t", ["month"])
    found = wh.publish(rows.where("month = 1 AND id > 3").withColumn("extra", F.lit(1)), "main", "t", ["month"])
    assert counts(found, "month") == {0: 4, 1: 2, 2: 3} == counts(spark.table("parts_main.t"), "month")
    assert found.where("extra = 1").count() == 2
    other = LastingWarehouse(spark, scratch_dir, prefix="again_")
    assert other.attach() == ["again_main.t"] and counts(spark.table("again_main.t"), "month") == {0: 4, 1: 2, 2: 3}


def test_monthly_runs_continue_in_a_later_session(spark, smallest, scratch_dir):
    feed = spark.read.schema(YELLOW_FEED_SCHEMA).parquet(f"{smallest}/feed_yellow.parquet")
    of = lambda month: feed.where(f"source_file = 'yellow_tripdata_2023-{month:02d}.parquet'")
    wh = LastingWarehouse(spark, scratch_dir, prefix="run_")
    monthly.load_code_lists(wh, {name: read_codes(spark, smallest, name) for name in monthly.CODE_LISTS})
    monthly.run_month(wh, of(1), 2023, 1)
    later = LastingWarehouse(spark.newSession(), scratch_dir, prefix="run_")
    monthly.run_month(later, of(2), 2023, 2)
    log = monthly.run_month(later, of(2), 2023, 2).orderBy("run").collect()
    rows = [of(1).count(), of(2).count(), of(2).count()]
    assert [r.month_rows for r in log] == rows
    assert [r.landing_rows for r in log] == [rows[0], rows[0] + rows[1], rows[0] + rows[1]]
    assert log[2].fact_rows_added == 0 and log[1].fact_rows == log[2].fact_rows == log[0].fact_rows_added + log[1].fact_rows_added
    assert spark.table("run_monitoring.run_log").count() == 3
    assert counts(spark.table("run_monitoring.test_results"), "run") == {r.run: 81 for r in log}
    assert spark.table("run_marts.fct_trips").count() == log[2].fact_rows
