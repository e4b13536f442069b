"""Browsing tables: pages, filters, inventories, previews and ad hoc SQL.

Only a requested page, preview or summary ever reaches the caller; counts
are aggregates that read no column data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.scan import rows_in_order

MAX_PAGE_ROWS = 1000


def equals_filters(df: DataFrame, filters: dict[str, object]) -> DataFrame:
    """Rows matching every column = value filter (AND); a NULL value matches
    nothing. Plain comparisons, so Parquet pushes them down to the scan."""
    cond: Column = F.lit(True)
    for column, value in filters.items():
        cond = cond & (F.lit(False) if value is None else (F.col(f"`{column}`") == F.lit(value)))
    return df.filter(cond)


def page(df: DataFrame, order_by: str | None, descending: bool, limit: int, offset: int,
         tie_breakers: list[str]) -> DataFrame:
    """One sorted page, with the total row count and the page number.

    NULLs sort last either way, and `tie_breakers` (ascending) make pages
    stable. A page deep in the table sorts only the range of rows that holds
    it. The total is a scalar subquery of the same input.
    """
    if not 1 <= limit <= MAX_PAGE_ROWS:
        raise ValueError(f"limit must be between 1 and {MAX_PAGE_ROWS}")
    if offset < 0:
        raise ValueError("offset must not be negative")
    keys = []
    if order_by is not None:
        c = F.col(f"`{order_by}`")
        keys.append(c.desc_nulls_last() if descending else c.asc_nulls_last())
    keys += [F.col(f"`{t}`").asc_nulls_last() for t in tie_breakers if t != order_by]
    total = df.agg(F.count(F.lit(1))).scalar()
    return rows_in_order(df, keys, offset, limit).orderBy(*keys).select(
        *[F.col(f"`{c}`") for c in df.columns],
        total.alias("total_count"),
        F.lit(offset // limit + 1).cast("int").alias("page"),
    )


def inventory(tables: dict[str, DataFrame], kind: str = "table") -> DataFrame:
    """One row per table: name, kind, column count and row count, all
    counts in one job (a union of count aggregates)."""
    out = None
    for name, df in tables.items():
        one = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.lit(kind).alias("kind"),
            F.lit(len(df.columns)).cast("int").alias("column_count"), "row_count",
        )
        out = one if out is None else out.unionByName(one)
    return out


@dataclass
class Preview:
    """A table's columns with types and its row count, and its first rows."""

    columns: DataFrame
    rows: DataFrame


def preview(df: DataFrame, key_order: list[str], n: int = 10) -> Preview:
    """Columns in table order (position from 1, Spark's simple type name,
    nullability) with the row count, and the first n rows in key order."""
    spark = df.sparkSession
    cols = spark.createDataFrame(
        [(i + 1, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(df.schema.fields)],
        "position int, column_name string, data_type string, nullable boolean",
    )
    total = df.agg(F.count(F.lit(1))).scalar()
    rows = df.orderBy(*[F.col(f"`{k}`").asc_nulls_last() for k in key_order]).limit(n)
    return Preview(cols.withColumn("row_count", total), rows)


# What a statement that does more than read becomes in Spark's parser.
_ACTING = ["Command", "ParsedStatement"]


def _acts(spark: SparkSession, plan) -> bool:
    """Whether any part of a parsed plan, common table expressions included, writes or
    changes the session."""
    kinds = [spark._jvm.java.lang.Class.forName(f"org.apache.spark.sql.catalyst.plans.logical.{x}") for x in _ACTING]
    open_plans = [plan]
    while open_plans:
        node = open_plans.pop()
        if any(kind.isInstance(node) for kind in kinds):
            return True
        children = node.children()
        open_plans += [children.apply(i) for i in range(children.size())]
    return False


def run_read_only_sql(spark: SparkSession, query: str, views: dict[str, DataFrame],
                      args: dict | None = None) -> DataFrame:
    """Run a query over the given tables, registered as temporary views.

    Only queries are accepted, as Spark's own parser reads them: whatever it takes for a
    statement that writes, defines or sets something is refused before it runs. Values
    are passed as bound parameters, never pasted into the text.
    """
    try:
        plan = spark._jsparkSession.sessionState().sqlParser().parsePlan(query)
    except Exception as error:
        raise ValueError("only a single read-only query is accepted") from error
    if _acts(spark, plan):
        raise ValueError("only a single read-only query is accepted")
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query, args=args or {})
