"""The warehouse's declared data tests, and its custom checks.

`run_test_suite` runs every declared test and reports one row per test.
Tests of one table share scans: all NULL and expression tests of a table are
one aggregate, all uniqueness tests of a table one grouped count, and the
nine fact relationships one scan of the fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.trips import MAX_TRIP_MINUTES, minute_boundaries, positive
from tripmart.operators import quality
from tripmart.operators.joins import broadcast_if_small

# Accepted values of the landing table's coded columns.
LANDING_ACCEPTED_VALUES = {
    "payment_type": [1, 2, 3, 4, 5, 6],
    "store_and_fwd_flag": ["N", "Y"],
    "ratecode_id": [1, 2, 3, 4, 5, 6, 99],
}

# Fact foreign keys: (fact column, dimension, dimension key column).
FACT_RELATIONS = [
    ("pickup_date_key", "dim_date", "date_key"),
    ("dropoff_date_key", "dim_date", "date_key"),
    ("pickup_time_key", "dim_time", "time_key"),
    ("dropoff_time_key", "dim_time", "time_key"),
    ("pickup_location_key", "dim_location", "location_key"),
    ("dropoff_location_key", "dim_location", "location_key"),
    ("payment_type_key", "dim_payment_type", "payment_type_key"),
    ("rate_code_key", "dim_rate_code", "rate_code_key"),
    ("vendor_key", "dim_vendor", "vendor_key"),
]


def fact_expression_rules():
    """Range rules on the fact: (name, predicate, scope)."""
    return [
        ("total_amount_nonneg", F.col("total_amount") >= 0, None),
        ("distance_nonneg", F.col("trip_distance_miles") >= 0, None),
        ("duration_nonneg", F.col("trip_duration_minutes") >= 0, F.col("trip_duration_minutes").isNotNull()),
        ("passengers_0_to_9", F.col("passenger_count").between(0, 9), F.col("passenger_count").isNotNull()),
    ]


def fact_relationship_orphans(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Fact keys with no row in their dimension: (column_name, orphan_key, n)."""
    return quality.check_relationships(
        fact, [(col, dims[dim], key) for col, dim, key in FACT_RELATIONS]
    )


def fact_date_range(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Facts with a pickup or drop-off date key outside the calendar.

    The calendar bounds are scalar subqueries, evaluated once and inlined
    into the filter, so the fact is streamed without a join.
    """
    lo = dim_date.agg(F.min("date_key")).scalar()
    hi = dim_date.agg(F.max("date_key")).scalar()
    outside = (
        (F.col("pickup_date_key") < lo) | (F.col("pickup_date_key") > hi)
        | (F.col("dropoff_date_key") < lo) | (F.col("dropoff_date_key") > hi)
    )
    return fact.filter(outside).select(
        "trip_key", "pickup_date_key", "dropoff_date_key",
        lo.alias("min_date_key"), hi.alias("max_date_key"),
    )


def orphan_locations(fact: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Distinct pickup or drop-off location keys with no dimension row; a
    NULL key counts as an orphan."""
    keys = fact.select(
        F.explode(F.array(
            F.struct(F.lit("pickup").alias("location_type"), F.col("pickup_location_key").alias("orphan_key")),
            F.struct(F.lit("dropoff").alias("location_type"), F.col("dropoff_location_key").alias("orphan_key")),
        )).alias("k")
    ).select("k.*").distinct()
    dim_keys = dim_location.select(F.col("location_key").alias("orphan_key")).distinct()
    # A NULL key never equals a dimension key, so the anti join keeps it.
    return keys.join(dim_keys, "orphan_key", "left_anti").select("location_type", "orphan_key")


def positive_revenue_violations(fact: DataFrame, dim_payment_type: DataFrame) -> DataFrame:
    """Facts with a revenue-generating payment type and total <= 0."""
    dim = broadcast_if_small(
        dim_payment_type.filter(F.col("is_revenue_generating") == F.lit(True)).select(
            "payment_type_key", "payment_type_name", "is_revenue_generating"
        )
    )
    return (
        fact.filter(F.col("total_amount") <= 0)
        .join(dim, "payment_type_key", "inner")
        .select("trip_key", "total_amount", "payment_type_name", "is_revenue_generating")
    )


# Declared tests: model -> column -> kinds. Accepted values carry their list
# (and an optional row scope); relationships name their parent.
DECLARED_TESTS = {
    "raw_trips": {"unique_id": ["unique", "not_null"]},
    "stg_trips": {
        "unique_id": ["unique", "not_null"],
        "trip_distance": ["not_null"],
        "total_amount": ["not_null"],
    },
    "int_trips_enriched": {
        "trip_key": ["unique", "not_null"],
        "unique_id": ["not_null"],
        "pickup_date_key": ["not_null"],
        "dropoff_date_key": ["not_null"],
        "pickup_time_key": ["not_null"],
        "dropoff_time_key": ["not_null"],
        "pickup_location_key": ["not_null"],
        "dropoff_location_key": ["not_null"],
        "payment_type_key": ["not_null"],
        "rate_code_key": ["not_null"],
        "vendor_key": ["not_null"],
        "trip_duration_minutes": ["not_null"],
        "total_amount": ["not_null"],
    },
    "dim_date": {
        "date_key": ["unique", "not_null"],
        "date_day": ["unique", "not_null"],
        "day_of_week": ["not_null", ("accepted_values", [0, 1, 2, 3, 4, 5, 6], None)],
        "is_weekend": ["not_null"],
    },
    "dim_time": {
        "time_key": ["unique", "not_null"],
        "hour_24": ["not_null"],
        "time_period": ["not_null", ("accepted_values", ["Morning", "Afternoon", "Evening", "Night"], None)],
        "rush_hour_flag": ["not_null"],
    },
    "dim_location": {
        "location_key": ["unique", "not_null"],
        "location_id": ["not_null"],
    },
    "dim_payment_type": {
        "payment_type_key": ["unique", "not_null"],
        "payment_type_code": ["not_null"],
        "payment_type_name": [
            "not_null",
            ("accepted_values", ["Credit Card", "Cash", "No Charge", "Dispute", "Unknown", "Voided Trip"],
             "payment_type_key != '-1'"),
        ],
        "is_revenue_generating": ["not_null"],
    },
    "dim_rate_code": {
        "rate_code_key": ["unique", "not_null"],
        "rate_code_id": ["not_null"],
        "rate_code_name": ["not_null"],
        "is_flat_rate": ["not_null"],
    },
    "dim_vendor": {
        "vendor_key": ["unique", "not_null"],
        "vendor_id": ["not_null"],
        "vendor_name": ["not_null"],
    },
    "fct_trips": {
        "trip_key": ["unique", "not_null"],
        "trip_id": ["not_null"],
        **{col: ["not_null", ("relationships", dim, key)] for col, dim, key in FACT_RELATIONS},
        "total_amount": ["not_null", ("expression", "total_amount_nonneg")],
        "trip_distance_miles": ["not_null", ("expression", "distance_nonneg")],
        "trip_duration_minutes": [("expression", "duration_nonneg")],
        "passenger_count": [("expression", "passengers_0_to_9")],
    },
}


def declared_test_count() -> int:
    return sum(len(kinds) for cols in DECLARED_TESTS.values() for kinds in cols.values()) + 3


def run_test_suite(models: dict[str, DataFrame]) -> DataFrame:
    """Every declared test plus the three custom checks, one row each:
    (test_name, model, column_name, test_type, failures, status).

    Failures count what each test returns: rows for NULL, expression,
    relationship and custom tests; distinct offending values for
    uniqueness and accepted-value tests.
    """
    parts: list[DataFrame] = []
    rules = {name: (pred, scope) for name, pred, scope in fact_expression_rules()}

    def row(test_name, model, column, kind, failures_col) -> list:
        return [F.lit(test_name).alias("test_name"), F.lit(model).alias("model"),
                F.lit(column).alias("column_name"), F.lit(kind).alias("test_type"),
                failures_col.cast("bigint").alias("failures")]

    for model, columns in DECLARED_TESTS.items():
        df = models[model]
        # NULL, accepted-value and expression tests of the model: one aggregate.
        aggs, names = [], []
        unique_cols = []
        for column, kinds in columns.items():
            for kind in kinds:
                if kind == "not_null":
                    aggs.append(F.count_if(F.col(column).isNull()))
                    names.append((f"not_null_{model}_{column}", column, "not_null"))
                elif kind == "unique":
                    unique_cols.append(column)
                elif kind[0] == "expression":
                    pred, scope = rules[kind[1]]
                    failing = ~pred if scope is None else (scope & ~pred)
                    aggs.append(F.count_if(F.coalesce(failing, F.lit(False))))
                    names.append((f"expression_is_true_{model}_{column}", column, "expression_is_true"))
                elif kind[0] == "accepted_values":
                    values, where = kind[1], kind[2]
                    c = F.col(column)
                    bad = c.isNotNull() & ~c.isin(*values)
                    if where:
                        bad = bad & F.expr(where)
                    aggs.append(F.count_distinct(F.when(bad, c)))
                    names.append((f"accepted_values_{model}_{column}", column, "accepted_values"))
        if aggs:
            counted = df.agg(*[a.alias(f"t{i}") for i, a in enumerate(aggs)])
            structs = [F.struct(*row(n, model, col, kind, F.col(f"t{i}")))
                       for i, (n, col, kind) in enumerate(names)]
            parts.append(counted.select(F.inline(F.array(*structs))))
        if unique_cols:
            dupes = quality.duplicate_counts(df, unique_cols)
            expected = df.sparkSession.createDataFrame(
                [(c,) for c in unique_cols], "column_name string"
            )
            parts.append(
                expected.join(dupes, "column_name", "left").select(
                    F.concat(F.lit(f"unique_{model}_"), F.col("column_name")).alias("test_name"),
                    F.lit(model).alias("model"),
                    "column_name",
                    F.lit("unique").alias("test_type"),
                    F.coalesce(F.col("failures"), F.lit(0)).cast("bigint").alias("failures"),
                )
            )
    dims = {k: models[k] for k in
            ["dim_date", "dim_time", "dim_location", "dim_payment_type", "dim_rate_code", "dim_vendor"]}
    orphans = fact_relationship_orphans(models["fct_trips"], dims)
    expected = models["fct_trips"].sparkSession.createDataFrame(
        [(c,) for c, _, _ in FACT_RELATIONS], "column_name string"
    )
    per_column = orphans.groupBy("column_name").agg(F.sum("n").alias("failures"))
    parts.append(
        expected.join(per_column, "column_name", "left").select(
            F.concat(F.lit("relationships_fct_trips_"), F.col("column_name")).alias("test_name"),
            F.lit("fct_trips").alias("model"),
            "column_name",
            F.lit("relationships").alias("test_type"),
            F.coalesce(F.col("failures"), F.lit(0)).cast("bigint").alias("failures"),
        )
    )
    custom = {
        "assert_fact_date_range": fact_date_range(models["fct_trips"], models["dim_date"]),
        "assert_no_orphan_locations": orphan_locations(models["fct_trips"], models["dim_location"]),
        "assert_positive_revenue": positive_revenue_violations(models["fct_trips"], models["dim_payment_type"]),
    }
    for name, violations in custom.items():
        parts.append(violations.agg(F.count(F.lit(1)).alias("n")).select(
            *row(name, "fct_trips", None, "custom", F.col("n"))
        ))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


def rejection_reason():
    """The first staging or validity rule a landing row breaks, else NULL:
    distance, fare and total must be positive; the drop-off must come after
    the pickup; and the trip may cross at most a day of minute boundaries."""
    p, d = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    return (
        F.when(~positive("trip_distance"), "distance_not_positive")
        .when(~positive("fare_amount"), "fare_not_positive")
        .when(~positive("total_amount"), "total_not_positive")
        .when(p.isNull() | d.isNull() | ~(d > p), "dropoff_not_after_pickup")
        .when(minute_boundaries(p, d) > MAX_TRIP_MINUTES, "duration_over_day")
    )
