"""Slices of a table in order, near its start and deep in it."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tripmart.operators.scan import rows_in_order


@pytest.mark.parametrize("offset, n", [(0, 1), (0, 700), (123, 1), (250, 500), (990, 50), (1000, 5), (0, 5000), (300, 0)])
def test_slices_match_sorted_rows(spark, offset, n):
    rng = random.Random(5)
    rows = [(rng.choice([None, 1, 1, 1, 2, 3]), i) for i in range(1000)]  # half of all rows tie
    table = spark.createDataFrame(rows, "a long, id long").repartition(4)
    order = [F.col("a").desc_nulls_last(), F.col("id").asc()]
    expected = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0), r[1]))[offset : offset + n]
    for task_rows in (0, 10_000):
        got = rows_in_order(table, order, offset, n, task_rows)
        assert got.columns == table.columns
        assert sorted(r.id for r in got.collect()) == sorted(r[1] for r in expected)
