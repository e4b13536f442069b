"""Streaming ingestion of monthly feed files.

A file stream with an explicit schema picks up new monthly files as they
arrive; `trigger(availableNow=True)` processes what is there and stops, and
the checkpoint folder records which files were taken, so a restart resumes
where it stopped. Each micro-batch is written by `foreachBatch` to a folder
named after the batch id, with overwrite: a batch re-run after a failure
replaces its own output instead of adding to it. Rows whose key already
landed in an earlier batch are skipped, so a file seen again under another
name adds nothing either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.operators.joins import broadcast_if_small
from tripmart.plans import incremental
from tripmart.sources.feeds import land_feed
from tripmart.sources.tables import LANDING_COLUMNS, LANDING_KEY, YELLOW_FEED_SCHEMA
from tripmart.sources.warehouse import Warehouse, path_exists

BATCH_COLUMN = "_batch"

# Files taken per micro-batch: a backlog of arrivals is processed as a
# series of bounded batches rather than one batch of everything.
FILES_PER_BATCH = 64


def read_feed_stream(spark: SparkSession, source_glob: str, schema: T.StructType = YELLOW_FEED_SCHEMA,
                     max_files_per_trigger: int | None = FILES_PER_BATCH) -> DataFrame:
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(source_glob)


def read_landing(spark: SparkSession, landing_path: str) -> DataFrame:
    """The streamed landing table: every batch folder, landing columns."""
    return spark.read.parquet(landing_path).select(*LANDING_COLUMNS)


def _load_id() -> Column:
    """Load id of a batch: its processing time in unix seconds, as other loads
    have, so that incremental loads see streamed rows as new."""
    return (F.unix_micros(F.current_timestamp()) / F.lit(1e6)).cast("decimal(24,6)").cast("string")


def _land_batch(landing_path: str, taxi_type: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # A file delivered twice in one batch lands once.
        landed = land_feed(batch, taxi_type, str(batch_id)).withColumn("_dlt_load_id", _load_id()).dropDuplicates([LANDING_KEY])
        if path_exists(spark, landing_path):
            # Keys of this batch that an earlier batch already landed: the
            # earlier landing is probed with the batch's keys (broadcast when
            # a bounded count shows they are small), never shuffled whole.
            earlier = spark.read.parquet(landing_path).filter(F.col(BATCH_COLUMN) != batch_id)
            batch_keys = broadcast_if_small(landed.select(F.col(LANDING_KEY).alias("_k")))
            seen = earlier.join(batch_keys, earlier[LANDING_KEY] == F.col("_k"), "left_semi").select(LANDING_KEY)
            landed = landed.join(seen, LANDING_KEY, "left_anti")
        landed.write.mode("overwrite").parquet(f"{landing_path}/{BATCH_COLUMN}={batch_id}")

    return write


def stream_to_landing(spark: SparkSession, source_glob: str, landing_path: str, checkpoint_path: str,
                      taxi_type: str = "yellow", schema: T.StructType = YELLOW_FEED_SCHEMA,
                      max_files_per_trigger: int | None = FILES_PER_BATCH) -> DataFrame:
    """Land every monthly file not yet processed, once each, and stop.

    Returns the landing table as it stands afterwards.
    """
    query = (
        read_feed_stream(spark, source_glob, schema, max_files_per_trigger)
        .writeStream.foreachBatch(_land_batch(landing_path, taxi_type))
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_landing(spark, landing_path)


def _merge_batch(wh: Warehouse, table: str, taxi_type: str):
    def merge(batch: DataFrame, batch_id: int) -> None:
        landed = land_feed(batch, taxi_type, str(batch_id)).withColumn("_dlt_load_id", _load_id())
        rows = incremental.latest_fact_rows(landed)
        incremental.upsert_partitions(wh, table, rows, incremental.fact_schema(rows))

    return merge


def stream_to_fact(spark: SparkSession, source_glob: str, wh: Warehouse, table: str, checkpoint_path: str,
                   taxi_type: str = "yellow", schema: T.StructType = YELLOW_FEED_SCHEMA,
                   max_files_per_trigger: int | None = FILES_PER_BATCH) -> DataFrame:
    """Conform, stage and enrich every new monthly file and upsert it into
    the partitioned fact on trip_key; stop when no file is left.

    Upserts are idempotent, so a batch re-run after a failure, or a file
    replayed, leaves the same rows (only `_loaded_at`, the processing time,
    may move).
    """
    query = (
        read_feed_stream(spark, source_glob, schema, max_files_per_trigger)
        .writeStream.foreachBatch(_merge_batch(wh, table, taxi_type))
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    # Partition columns are read back in the types that they were written with.
    no_rows = incremental.latest_fact_rows(land_feed(spark.createDataFrame([], schema), taxi_type, "0"))
    return incremental.read_fact(wh, table, incremental.fact_schema(no_rows))
