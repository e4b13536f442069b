"""Streamed landing and fact loads equal their batch versions, once each,
across stops, restarts and replays."""

from __future__ import annotations

import shutil

from pyspark.sql import functions as F

from tripmart.plans import incremental
from tripmart.sources.feeds import land_feed
from tripmart.sources.warehouse import Warehouse
from tripmart.streaming import feeds


def _deliver(feed, arrivals, names):
    for name in names:
        feed.filter(F.col("source_file") == name).write.mode("overwrite").parquet(f"{arrivals}/{name[:-8]}")


def test_stream_to_landing_once_across_restarts_and_replays(spark, smallest, scratch_dir):
    feed = spark.read.parquet(f"{smallest}/feed_yellow.parquet")
    names = sorted(r[0] for r in feed.select("source_file").distinct().collect())
    arrivals, landing_path, checkpoint = f"{scratch_dir}/in", f"{scratch_dir}/landing", f"{scratch_dir}/ckpt"
    _deliver(feed, arrivals, names[:5])
    feeds.stream_to_landing(spark, f"{arrivals}/*", landing_path, checkpoint, max_files_per_trigger=2)
    _deliver(feed, arrivals, names[5:])
    # A file seen before arrives again under a new name: nothing is added.
    shutil.copytree(f"{arrivals}/{names[0][:-8]}", f"{arrivals}/replayed")
    out = feeds.stream_to_landing(spark, f"{arrivals}/*", landing_path, checkpoint, max_files_per_trigger=2)
    batch = land_feed(feed, "yellow", "x")
    cols = [c for c in out.columns if c not in ("_dlt_load_id", "_dlt_id")]
    assert out.count() == batch.count() == out.select("unique_id").distinct().count()
    assert out.select(*cols).exceptAll(batch.select(*cols)).count() == 0
    again = feeds.stream_to_landing(spark, f"{arrivals}/*", landing_path, checkpoint)
    assert again.count() == out.count()


def test_stream_to_fact_equals_batch(spark, smallest, scratch_dir):
    feed = spark.read.parquet(f"{smallest}/feed_yellow.parquet")
    names = sorted(r[0] for r in feed.select("source_file").distinct().collect())
    arrivals, checkpoint = f"{scratch_dir}/in", f"{scratch_dir}/ckpt"
    wh = Warehouse(spark, f"{scratch_dir}/wh")
    _deliver(feed, arrivals, names[:6])
    feeds.stream_to_fact(spark, f"{arrivals}/*", wh, "fact", checkpoint, max_files_per_trigger=3)
    _deliver(feed, arrivals, names[6:])
    out = feeds.stream_to_fact(spark, f"{arrivals}/*", wh, "fact", checkpoint, max_files_per_trigger=3)
    expected = incremental.latest_fact_rows(land_feed(feed, "yellow", "1.0"))
    cols = [c for c in out.columns if c != "_loaded_at"]
    assert out.count() == expected.count() == out.select("trip_key").distinct().count()
    assert out.select(*cols).exceptAll(expected.select(*cols)).count() == 0
