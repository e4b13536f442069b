"""Pages, filters and the read-only guard of ad hoc SQL."""

from __future__ import annotations

import pytest

from rows import landing, trip
from tripmart.operators import tables


def test_page_limits_and_numbers(spark):
    df = landing(spark, [trip(str(i), None, None, total_amount=float(i % 4) if i % 5 else None) for i in range(12)])
    with pytest.raises(ValueError):
        tables.page(df, "total_amount", True, 0, 0, ["unique_id"])
    with pytest.raises(ValueError):
        tables.page(df, "total_amount", True, 1001, 0, ["unique_id"])
    first = tables.page(df, "total_amount", True, 5, 0, ["unique_id"]).collect()
    second = tables.page(df, "total_amount", True, 5, 5, ["unique_id"]).collect()
    last = tables.page(df, "total_amount", True, 5, 10, ["unique_id"]).collect()
    past = tables.page(df, "total_amount", True, 5, 15, ["unique_id"]).collect()
    assert [len(first), len(second), len(last), len(past)] == [5, 5, 2, 0]
    assert [r.page for r in first + second + last] == [1] * 5 + [2] * 5 + [3] * 2
    assert all(r.total_count == 12 for r in first)
    ordered = [r.total_amount for r in first + second + last]
    assert ordered[-3:] == [None, None, None]  # NULLs last
    assert len({r.unique_id for r in first + second + last}) == 12


def test_filters_with_null_match_nothing(spark):
    df = landing(spark, [trip("a", None, None, payment_type=None), trip("b", None, None, payment_type=1)])
    assert tables.equals_filters(df, {"payment_type": None}).count() == 0
    assert [r.unique_id for r in tables.equals_filters(df, {"payment_type": 1}).collect()] == ["b"]


@pytest.mark.parametrize("query", [
    "DROP TABLE t",
    "INSERT INTO t SELECT 1",
    "WITH x AS (SELECT 1) INSERT INTO t SELECT * FROM x",
    "SELECT 1; DROP TABLE t",
    "CREATE TABLE t AS SELECT 1",
    "WITH x AS (SELECT 1 AS a) -- it's\nINSERT INTO t SELECT * FROM x -- that's",
    "FROM (SELECT 1 AS a) INSERT INTO t SELECT a INSERT INTO u SELECT a",
    "SET spark.sql.ansi.enabled = false",
    "CACHE TABLE t AS SELECT 1",
    "no query at all",
])
def test_adhoc_sql_refuses_writes(spark, query):
    with pytest.raises(ValueError):
        tables.run_read_only_sql(spark, query, {})


def test_adhoc_sql_runs_queries_with_parameters(spark):
    df = landing(spark, [trip("a", None, None, total_amount=5.0), trip("b", None, None, total_amount=-1.0)])
    out = tables.run_read_only_sql(
        spark, "SELECT unique_id FROM trips WHERE total_amount > :m AND unique_id <> 'drop table'",
        {"trips": df}, {"m": 0})
    assert [r.unique_id for r in out.collect()] == ["a"]


def test_adhoc_sql_takes_words_of_commands_as_names(spark):
    views = {"loads": landing(spark, [trip("a", None, None, total_amount=5.0)])}
    assert tables.run_read_only_sql(spark, "SELECT total_amount AS load FROM loads -- drop; it's", views).columns == ["load"]
