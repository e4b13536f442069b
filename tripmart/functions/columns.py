"""Small helpers shared by the column functions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(c) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def money_sum(c) -> Column:
    """Sum of a money column exact to the cent, returned as a double.

    Each value is rounded to cents as a decimal before adding, so the total
    does not depend on the order in which partitions are combined.
    """
    return F.sum(as_column(c).cast("decimal(18,2)")).cast("double")


def load_time(load_id) -> Column:
    """A load id of unix seconds with decimals, as a UTC instant."""
    return F.timestamp_micros(
        (as_column(load_id).try_cast("decimal(24,6)") * F.lit(1000000)).cast("bigint")
    )


def load_order(load_id) -> Column:
    """A load id read as a number, for ordering loads in time."""
    return as_column(load_id).try_cast("decimal(24,6)")


def nan_to_null(c) -> Column:
    """NaN becomes NULL; other values pass."""
    col = as_column(c)
    return F.when(F.isnan(col), F.lit(None)).otherwise(col)


def timestamp_literal(value: dt.datetime) -> Column:
    """An instant as a TIMESTAMP literal, independent of the session zone;
    a naive datetime is read as UTC."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))
