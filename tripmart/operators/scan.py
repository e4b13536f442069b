"""Running totals and slices in a global order, without passing all rows through a task.

Rows are range-partitioned on the order into buckets and written once, so that every
later use sees the same rows in the same bucket. Within a bucket a
window gives running values; the buckets' own totals (one row per bucket)
give each bucket's offset. Only the bucket totals are combined in one place,
and there are as many of them as buckets, whatever the data size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.sources.warehouse import cut_lineage

# Rows that a single task may sort and hold for a slice.
TASK_ROWS = 1_000_000


def running_totals(
    df: DataFrame,
    order: list[Column],
    sums: dict[str, Column] | None = None,
    maxes: dict[str, Column] | None = None,
    before: bool = False,
) -> DataFrame:
    """Add running sums and maxima, in the global `order`.

    For every name in `sums` a column `name` holds the sum of its expression
    over all rows up to and including this one; likewise for `maxes`
    (NULLs are skipped; NULL until the first value). With `before`, the row itself does
    not count. `order` must be a total order (break ties with a unique column).
    """
    sums = sums or {}
    maxes = maxes or {}
    inputs = {f"_v_{n}": e for n, e in {**sums, **maxes}.items()}
    # Range bounds come from a sample, which another use of this plan could draw
    # differently; hence the written copy.
    ranged = cut_lineage(df.withColumns(inputs).repartitionByRange(*order).withColumn("_bucket", F.spark_partition_id()))
    w = Window.partitionBy("_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1 if before else Window.currentRow)
    within = ranged.withColumns(
        {**{f"_in_{n}": F.sum(f"_v_{n}").over(w) for n in sums},
         **{f"_in_{n}": F.max(f"_v_{n}").over(w) for n in maxes}}
    )
    totals = ranged.groupBy("_bucket").agg(
        *[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in sums],
        *[F.max(f"_v_{n}").alias(f"_t_{n}") for n in maxes],
    )
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = F.broadcast(
        totals.select(
            "_bucket",
            *[F.coalesce(F.sum(f"_t_{n}").over(earlier), F.lit(0)).alias(f"_o_{n}") for n in sums],
            *[F.max(f"_t_{n}").over(earlier).alias(f"_o_{n}") for n in maxes],
        )
    )
    out = within.join(offsets, "_bucket")
    out = out.withColumns(
        {**{n: F.col(f"_o_{n}") + F.coalesce(F.col(f"_in_{n}"), F.lit(0)) for n in sums},
         **{n: F.greatest(F.col(f"_o_{n}"), F.col(f"_in_{n}")) for n in maxes}}
    )
    helper = [c for c in out.columns if c.startswith(("_v_", "_in_", "_o_")) or c == "_bucket"]
    return out.drop(*helper)


def rows_in_order(df: DataFrame, order: list[Column], offset: int, n: int, task_rows: int = TASK_ROWS) -> DataFrame:
    """The `n` rows that follow the first `offset` in `order`, themselves in any order.

    Near the start, each task keeps only its first rows. Beyond `task_rows`, the rows are
    split into ranges and counted: ranges that lie in the slice whole are taken as they
    are, and only the ranges at its two ends are sorted.
    """
    end = offset + n
    if end <= task_rows:
        return df.orderBy(*order).offset(offset).limit(n)
    ranged = cut_lineage(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    whole, parts, begin = [], [], 0
    for number, rows in sorted((r["_range"], r["count"]) for r in ranged.groupBy("_range").count().collect()):
        first, last = max(offset, begin), min(end, begin + rows)
        if last - first == rows:
            whole.append(number)
        elif first < last:
            parts.append(ranged.where(F.col("_range") == number).orderBy(*order).offset(first - begin).limit(last - first))
        begin += rows
    out = ranged.where(F.col("_range").isin(whole))
    for part in parts:
        out = out.union(part)
    return out.drop("_range")
