"""Trip measures as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.functions.columns import as_column

# Payment type codes and their labels in the staging layer. Anything else,
# NULL included, is 'Other'. (The code list spells some of them differently,
# e.g. 'Credit Card'; both spellings are kept where they come from.)
PAYMENT_LABELS = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}
OTHER_PAYMENT_LABEL = "Other"

# Longest trip kept in the enriched layer, in minute boundaries crossed.
MAX_TRIP_MINUTES = 1440


def payment_type_label(code) -> Column:
    c = as_column(code)
    expr = None
    for k, label in PAYMENT_LABELS.items():
        expr = F.when(c == k, label) if expr is None else expr.when(c == k, label)
    return expr.otherwise(OTHER_PAYMENT_LABEL)


def minute_boundaries(start, end) -> Column:
    """Minute boundaries crossed from start to end, as a bigint.

    10:00:50 to 10:01:10 is 1, 10:00:10 to 10:00:50 is 0. Only wall-clock
    fields are used, so the session time zone never matters.
    """
    s, e = as_column(start), as_column(end)
    return (
        F.datediff(F.to_date(e), F.to_date(s)).cast("bigint") * 1440
        + (F.hour(e) - F.hour(s)) * 60
        + (F.minute(e) - F.minute(s))
    ).cast("bigint")


def trip_speed_mph(distance, minutes) -> Column:
    """distance / (minutes / 60) in doubles, rounded to 2 places half away
    from zero on the value times 100; NULL unless minutes > 0."""
    d, m = as_column(distance), as_column(minutes)
    speed = d.cast("double") / (m.cast("double") / F.lit(60.0))
    return F.when(m > 0, F.round(speed * F.lit(100.0), 0) / F.lit(100.0))


def positive(c) -> Column:
    """True when the value is > 0; NULL counts as not positive."""
    return F.coalesce(as_column(c) > 0, F.lit(False))
