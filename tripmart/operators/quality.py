"""Data quality checks as DataFrame operators.

A check returns its violating rows (or violation counts); no rows means it
passes. Checks over many columns of one table are computed in a single
scan: the violations of every column are emitted side by side and grouped
once, with partial aggregation before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values seen in more than one row, with their counts."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
    )


def duplicate_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """For several columns at once, the number of non-NULL values seen more
    than once: (column_name, failures). One scan and one shuffle of
    partially aggregated (column, value) counts."""
    values = df.select(
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value"))
            for c in columns
        ])).alias("v")
    ).select("v.*").filter(F.col("value").isNotNull())
    dupes = values.groupBy("column_name", "value").count().filter(F.col("count") > 1)
    return dupes.groupBy("column_name").agg(F.count(F.lit(1)).alias("failures"))


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where the column is NULL."""
    return df.filter(F.col(column).isNull())


def null_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """NULL count of every column in one pass: (column_name, null_rows).

    NaN and '' are values, not NULL.
    """
    cols = columns or df.columns
    agg = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(f"c{i}") for i, c in enumerate(cols)])
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("null_rows")) for i, c in enumerate(cols)]
    return agg.select(F.inline(F.array(*pairs)))


def value_text(c: Column, dtype: T.DataType) -> Column:
    """A value as text for reports: integers in digits, whole doubles as
    integers ('7'), NaN as 'NaN', other doubles as Spark prints them."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        whole = (c == F.floor(c)) & ~F.isnan(c) & (F.abs(c) < F.lit(9.2e18))
        return (
            F.when(F.isnan(c), F.lit("NaN"))
            .when(whole, c.cast("bigint").cast("string"))
            .otherwise(c.cast("string"))
        )
    return c.cast("string")


def check_accepted_values(df: DataFrame, accepted: dict[str, list]) -> DataFrame:
    """Values outside each column's accepted list, with row counts; NULL
    passes. One scan for all columns: (column_name, value, n)."""
    dtypes = dict((f.name, f.dataType) for f in df.schema.fields)
    entries = []
    for column, values in accepted.items():
        c = F.col(f"`{column}`")
        bad = c.isNotNull() & ~F.coalesce(c.isin(*values), F.lit(False))
        entries.append(
            F.when(bad, F.struct(F.lit(column).alias("column_name"),
                                 value_text(c, dtypes[column]).alias("value")))
        )
    return (
        df.select(F.explode(F.array_compact(F.array(*entries))).alias("v"))
        .groupBy(F.col("v.column_name").alias("column_name"), F.col("v.value").alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def check_relationships(child: DataFrame, relations: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Non-NULL child keys with no parent row: (column_name, orphan_key, n).

    `relations` holds (child column, parent table, parent column). The child
    is scanned once: its keys are emitted per relation and counted with a
    partial aggregate, leaving one row per distinct key, and only those are
    anti-joined with the parents' keys.
    """
    child_keys = child.select(
        F.explode(
            F.array(*[
                F.struct(F.lit(col).alias("column_name"), F.col(col).cast("string").alias("key"))
                for col, _, _ in relations
            ])
        ).alias("r")
    ).select("r.*").filter(F.col("key").isNotNull())
    counted = child_keys.groupBy("column_name", "key").agg(F.count(F.lit(1)).alias("n"))
    parents = None
    for col, parent, parent_col in relations:
        keys = parent.select(F.lit(col).alias("column_name"), F.col(parent_col).cast("string").alias("key"))
        parents = keys if parents is None else parents.unionByName(keys)
    return counted.join(parents.distinct(), ["column_name", "key"], "left_anti").select(
        "column_name", F.col("key").alias("orphan_key"), "n"
    )


def expression_failures(df: DataFrame, rules: list[tuple[str, Column, Column | None]]) -> DataFrame:
    """Rows breaking each rule, counted in one pass: (check_name, failures).

    A rule is (name, predicate, scope). Rows outside the scope are not
    tested; a predicate that is NULL passes.
    """
    aggs = []
    for i, (name, predicate, scope) in enumerate(rules):
        failing = ~predicate if scope is None else (scope & ~predicate)
        aggs.append(F.count_if(F.coalesce(failing, F.lit(False))).alias(f"r{i}"))
    counts = df.agg(*aggs)
    pairs = [F.struct(F.lit(name).alias("check_name"), F.col(f"r{i}").alias("failures"))
             for i, (name, _, _) in enumerate(rules)]
    return counts.select(F.inline(F.array(*pairs)))


# Tests for `scoped_counts`: each takes rows and gives one row (rows_in_scope, failures).


def _tally(rows: DataFrame, fails: Column) -> DataFrame:
    return rows.agg(F.count("*").alias("rows_in_scope"), F.count_if(F.coalesce(fails, F.lit(False))).alias("failures"))


def _tally_values(values: DataFrame, fails: Column) -> DataFrame:
    """The same for rows counted by value (value, n)."""
    failures = F.sum(F.when(F.col("value").isNotNull() & fails, F.col("n")))
    return values.agg(*[F.coalesce(x, F.lit(0)).alias(name) for x, name in ((F.sum("n"), "rows_in_scope"), (failures, "failures"))])


def _by_value(rows: DataFrame, column: str) -> DataFrame:
    return rows.groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n"))


def is_unique(column: str) -> Callable[[DataFrame], DataFrame]:
    """Fails every row whose value occurs more than once."""
    return lambda rows: _tally_values(_by_value(rows, column), F.col("n") > 1)


def is_not_null(column: str) -> Callable[[DataFrame], DataFrame]:
    return lambda rows: _tally(rows, F.col(column).isNull())


def is_accepted(column: str, values: list) -> Callable[[DataFrame], DataFrame]:
    return lambda rows: _tally(rows, ~F.col(column).isin(*values))


def refers_to(column: str, parents: DataFrame, parent_column: str) -> Callable[[DataFrame], DataFrame]:
    keys = parents.select(F.col(parent_column).alias("value"), F.lit(True).alias("known")).distinct()
    return lambda rows: _tally_values(_by_value(rows, column).join(keys, "value", "left"), F.col("known").isNull())


def holds(predicate: Column) -> Callable[[DataFrame], DataFrame]:
    return lambda rows: _tally(rows, ~predicate)


def scoped_counts(tests: dict[str, tuple[DataFrame, Column, Callable[[DataFrame], DataFrame]]]) -> DataFrame:
    """(check_name, rows_in_scope, failures) for each named (table, condition,
    test). A test sees the rows whose condition is true and no others."""
    counts = [test(rows.filter(scope)).select(F.lit(name).alias("check_name"), "rows_in_scope", "failures") for name, (rows, scope, test) in tests.items()]
    return reduce(DataFrame.unionByName, counts)


def repeated_rows(df: DataFrame, position: list[str]) -> DataFrame:
    """Rows equal to an earlier one in all columns but `position`, which orders
    them: their position, and as first_* that of the first such row. Only
    content that repeats is joined back to the rows."""
    content = F.struct(*[F.col(f"`{c}`") for c in df.columns if c not in position]).alias("content")
    rows = df.select(content, F.struct(*position).alias("at"))
    first = rows.groupBy("content").agg(F.min("at").alias("first"), F.count("*").alias("n")).where("n > 1")
    return rows.join(first, "content").where("at > first").select("at.*", *[F.col(f"first.{c}").alias(f"first_{c}") for c in position])
