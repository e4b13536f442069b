"""Key functions of the star schema, as Column expressions.

Every key is computed from the row itself, so building the fact needs no
join and no shuffle: the fact and its dimensions hash the same natural codes
the same way and meet only when a query joins them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.functions.columns import as_column

# The text that stands for "no dimension row" in every string foreign key.
UNKNOWN_KEY = "-1"

# Separator between the fields of a multi-field surrogate key.
KEY_SEPARATOR = "|"


def surrogate_key(*fields) -> Column:
    """MD5 hex of the fields cast to text, NULL as '' and joined by '|'.

    A NULL keeps its slot (it becomes ''), which `concat_ws` alone would skip.
    Hash strings and integers only: doubles print differently across engines.
    """
    parts = [F.coalesce(as_column(f).cast("string"), F.lit("")) for f in fields]
    if len(parts) == 1:
        return F.md5(parts[0])
    return F.md5(F.concat_ws(KEY_SEPARATOR, *parts))


def date_key(ts) -> Column:
    """Integer yyyymmdd of the wall-clock date of a timestamp or date."""
    c = as_column(ts)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def time_key(ts) -> Column:
    """Integer hhmm of the wall-clock time; 09:30 is 930."""
    c = as_column(ts)
    return (F.hour(c) * 100 + F.minute(c)).cast("int")


def unknown_key() -> Column:
    """The unknown-member key '-1'."""
    return F.lit(UNKNOWN_KEY)


def unknown_key_hash() -> Column:
    """The hashed variant of the unknown-member key, md5('-1')."""
    return F.md5(F.lit(UNKNOWN_KEY))


def resolve_dimension_key(natural_key, default=None) -> Column:
    """The natural key as text, else the default as text, else '-1'.

    No hashing and no lookup: a code missing from its dimension resolves to
    itself.
    """
    fallback = F.lit(None).cast("string") if default is None else F.lit(default).cast("string")
    return F.coalesce(as_column(natural_key).cast("string"), fallback, unknown_key())


def nullable_foreign_key(code) -> Column:
    """Foreign key of a natural code: '-1' for NULL or NaN, else md5 of the
    code rounded half to even to an integer and written in decimal digits.

    1 and 1.0 give the same key, md5('1'). A code that cannot be an integer
    (out of range) also maps to '-1' rather than failing the whole job.
    """
    c = as_column(code)
    as_int = F.bround(c, 0).try_cast("bigint")
    return (
        F.when(c.isNull() | F.isnan(c.cast("double")) | as_int.isNull(), unknown_key())
        .otherwise(F.md5(as_int.cast("string")))
    )
