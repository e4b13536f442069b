"""The landing table as a stream into the trip fact.

Loads of the landing table arrive as folders `load=1`, `load=2` and so on: monthly
files, merges, edited rows. Every row is a version of its trip, and the fact keeps the
newest valid one, by load id and then by load. That rule doesn't depend on the order or
the batches in which rows arrive, so late loads, replays and batches that are run again
after a failure leave the same fact.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.operators.merge import upsert_newest
from tripmart.plans import incremental, models
from tripmart.sources.lasting import LastingWarehouse, merge_partitions
from tripmart.sources.tables import LANDING_SCHEMA

LOAD = "load"
# Files taken by a batch at most.
FILES_PER_BATCH = 256


def stream_landing_to_fact(
    spark: SparkSession, loads: str, wh: LastingWarehouse, table: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Merge all rows that have arrived under the folder `loads` since the last call
    into the partitioned fact, and return it.

    `checkpoint` holds the progress. A trip whose newest row is invalid keeps its last
    valid version; trips that are deleted from the landing table stay.
    """
    schema = T.StructType([*LANDING_SCHEMA.fields, T.StructField(LOAD, T.LongType())])
    columns = incremental.loaded_fact_rows(spark.createDataFrame([], schema), [LOAD]).schema
    newest = F.struct("_loaded_at", LOAD)

    def merge(batch: DataFrame, _: int) -> None:
        rows = incremental.latest_fact_rows(batch, [LOAD])
        # The first batch meets no other versions.
        keep = partial(upsert_newest, key=incremental.FACT_KEY, order=newest) if wh.exists("marts", table) else lambda _, new: new
        merge_partitions(
            wh, "marts", table, rows, incremental.FACT_PARTITIONS, columns, keep,
        )

    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(loads)
    query = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return wh.read("marts", table, incremental.FACT_PARTITIONS, columns).select(models.FACT_COLUMNS)
