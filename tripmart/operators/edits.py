"""Set-based table edits: many edit requests applied in one job.

Requests carry a key (`pk_value`) and a JSON payload. Updates are reduced
per key and column to the latest value with partial aggregation, so a hot
trip edited many times is combined map-side; the reduced edits are then
joined to the table once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.operators.joins import broadcast_if_small
from tripmart.operators.merge import latest_per_key
from tripmart.operators.scan import running_totals

PAYLOAD_MAP = "map<string,string>"


def payload_map(payload) -> Column:
    """A JSON object as a map of field name to its text; JSON null stays
    a NULL value, so 'set to NULL' differs from 'not mentioned'."""
    c = F.col(payload) if isinstance(payload, str) else payload
    return F.from_json(c, PAYLOAD_MAP)


def typed_value(text: Column, dtype: T.DataType) -> Column:
    """Text from a payload in the column's type: '3' or 3 gives 3.0 in a
    double column; ISO date-time text gives a timestamp; text stays as
    sent. Text that does not fit the type gives NULL."""
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return F.coalesce(text.try_cast(dtype), text.try_cast("double").try_cast(dtype))
    if isinstance(dtype, T.StringType):
        return text
    return text.try_cast(dtype)


@dataclass
class EditResult:
    """Rows after the edits, and the requests whose key matched no row."""

    rows: DataFrame
    unmatched: DataFrame


def apply_updates(target: DataFrame, updates: DataFrame, key: str) -> EditResult:
    """Set columns by key; later requests win per column.

    `updates` has pk_value, requested_at, edit_id and payload. Every row
    whose key equals pk_value exactly gets the values; fields naming no
    column are ignored; NULL keys match nothing.
    """
    dtypes = {f.name: f.dataType for f in target.schema.fields}
    entries = (
        updates.filter(F.col("pk_value").isNotNull())
        .select("pk_value", "requested_at", "edit_id", F.explode(payload_map("payload")).alias("column", "value"))
        .filter(F.col("column").isin(*dtypes.keys()))
    )
    latest = entries.groupBy("pk_value", "column").agg(
        F.max(F.struct("requested_at", "edit_id", "value")).alias("_last")
    )
    per_key = latest.groupBy(F.col("pk_value").alias("_edit_key")).agg(
        F.map_from_entries(F.collect_list(F.struct("column", F.col("_last.value")))).alias("_set")
    )
    joined = target.join(broadcast_if_small(per_key), target[f"`{key}`"] == F.col("_edit_key"), "left")
    cols = []
    for name, dtype in dtypes.items():
        has = F.coalesce(F.map_contains_key(F.col("_set"), F.lit(name)), F.lit(False))
        cols.append(
            F.when(has, typed_value(F.col("_set").getItem(name), dtype)).otherwise(F.col(f"`{name}`")).alias(name)
        )
    rows = joined.select(*cols)
    return EditResult(rows, unmatched_requests(target, updates, key))


def unmatched_requests(target: DataFrame, requests: DataFrame, key: str) -> DataFrame:
    """Requests whose key names no row of the table.

    The requested keys (few) are matched against the table with a semi
    join, broadcast when a bounded count shows they are small, so the
    table is scanned but its keys are never shuffled or de-duplicated.
    """
    asked = requests.select(F.col("pk_value").alias("_asked")).filter(F.col("_asked").isNotNull()).distinct()
    asked = broadcast_if_small(asked)
    found = target.join(asked, target[f"`{key}`"] == F.col("_asked"), "left_semi").select(
        F.col(f"`{key}`").alias("pk_value")
    ).distinct()
    return requests.join(found, "pk_value", "left_anti")


def apply_deletes(target: DataFrame, deletes: DataFrame, key: str) -> EditResult:
    """Remove every row whose key a request names exactly; NULL keys on
    either side match nothing, so rows with a NULL key stay."""
    keys = deletes.select(F.col("pk_value").alias("_del_key")).filter(F.col("_del_key").isNotNull()).distinct()
    rows = target.join(broadcast_if_small(keys), target[f"`{key}`"] == F.col("_del_key"), "left_anti")
    return EditResult(rows, unmatched_requests(target, deletes, key))


def edited_versions(rows: DataFrame, updates: DataFrame, key: str, order: Column, load_id: str) -> DataFrame:
    """New versions of the rows that update requests name, as a load of their own: the
    latest row of each key by `order`, with the requested values and `load_id`."""
    asked = updates.select(F.col("pk_value").alias("_asked")).where("_asked IS NOT NULL").distinct()
    named = rows.join(broadcast_if_small(asked), rows[key] == F.col("_asked"), "left_semi")
    edited = apply_updates(latest_per_key(named, key, order), updates, key).rows
    return edited.withColumns({"_dlt_load_id": F.lit(load_id), "_dlt_id": F.md5(F.concat_ws("|", F.lit(load_id), key))})


def rows_from_payloads(requests: DataFrame, schema: T.StructType) -> DataFrame:
    """Each request's payload as a row of `schema`: fields fill same-named
    columns in the column's type, others are NULL, unknown fields ignored."""
    m = payload_map("payload")
    with_map = requests.withColumn("_payload", m)
    return with_map.select(*[typed_value(F.col("_payload").getItem(f.name), f.dataType).alias(f.name)
                             for f in schema.fields])


def insert_rows(target: DataFrame, requests: DataFrame, key: str) -> DataFrame:
    """Append one row per add request whose payload carries the key; no
    duplicate check, so a request logged twice adds two rows."""
    new_rows = rows_from_payloads(requests, target.schema).filter(F.col(f"`{key}`").isNotNull())
    return target.unionByName(new_rows)


def generate_keys(target: DataFrame, requests: DataFrame, key: str, table_name: str) -> DataFrame:
    """Keys for add requests whose payload has none: (edit_id, generated_key).

    Requests are taken in order of requested_at, then edit_id. At each
    request the table is the target plus the rows of all earlier add
    requests. If any key then is all digits, the new key is the largest as
    an integer plus one; otherwise it is `{table_name}_{rows + 1}`.

    With A the largest all-digit key before a keyless request and j its rank
    among keyless requests, its key is j + 1 + max over keyless i <= j of
    (A_i - i): each generated key is one above the running maximum, which
    two distributed running scans give without a sequential loop.
    """
    digits = F.col(f"`{key}`").rlike("^[0-9]+$")
    base = target.agg(
        F.max(F.when(digits, F.col(f"`{key}`").try_cast("decimal(38,0)"))).alias("d0"),
        F.count(F.lit(1)).alias("n0"),
    )
    d0 = base.select("d0").scalar()
    n0 = base.select("n0").scalar()
    req = requests.select(
        "edit_id", "requested_at",
        payload_map("payload").getItem(key).alias("_given"),
    )
    given_digit = F.when(F.col("_given").rlike("^[0-9]+$"), F.col("_given").try_cast("decimal(38,0)"))
    order = [F.col("requested_at"), F.col("edit_id")]
    first = running_totals(
        req,
        order,
        sums={"_pos": F.lit(1), "_j": F.col("_given").isNull().cast("int")},
        maxes={"_kmax": given_digit},
    )
    keyless = first.filter(F.col("_given").isNull()).withColumn(
        "_a", F.greatest(d0, F.col("_kmax"))
    )
    second = running_totals(
        keyless, order, maxes={"_m": F.col("_a") - F.col("_j")}
    )
    digit_key = (F.col("_m") + F.col("_j") + F.lit(1)).cast("decimal(38,0)").cast("string")
    named_key = F.concat(F.lit(f"{table_name}_"), (n0 + F.col("_pos")).cast("string"))
    return second.select(
        "edit_id",
        F.when(F.col("_m").isNotNull(), digit_key).otherwise(named_key).alias("generated_key"),
    )


SQL_TYPES = {
    "VARCHAR": "string", "TEXT": "string", "STRING": "string",
    "DOUBLE": "double", "FLOAT": "double", "REAL": "double",
    "INTEGER": "int", "INT": "int", "BIGINT": "bigint", "SMALLINT": "int",
    "BOOLEAN": "boolean", "BOOL": "boolean",
    "DATE": "date", "TIMESTAMP": "timestamp_ntz",
}


def spark_type(type_name: str) -> str:
    """A SQL type name ('VARCHAR', 'DOUBLE', ...) as a Spark type."""
    return SQL_TYPES.get(type_name.strip().upper(), type_name)


def add_column(df: DataFrame, name: str, type_name: str, nullable: bool = True, default=None) -> DataFrame:
    """Add a typed column filled with `default` in every row.

    A name equal to an existing column (ignoring case) is an error, and so
    is a NULL default for a column that may not be NULL.
    """
    if name.lower() in {c.lower() for c in df.columns}:
        raise ValueError(f"column {name!r} already exists")
    if default is None and not nullable:
        raise ValueError(f"column {name!r} may not be NULL but has no default")
    return df.withColumn(name, F.lit(default).cast(spark_type(type_name)))


def drop_column(df: DataFrame, name: str, key: str) -> DataFrame:
    """Drop a column; the key column or an unknown name is an error."""
    if name == key:
        raise ValueError(f"cannot drop the key column {key!r}")
    if name not in df.columns:
        raise ValueError(f"no column {name!r}")
    return df.drop(name)


def _order() -> Column:
    """Arrival order of requests: time, then edit id. Wall-clock text of a
    fixed-width timestamp sorts like the time itself."""
    return F.struct(F.col("requested_at").cast("string").alias("t"), F.col("edit_id").alias("e"))


def _order_literal(t: str, e: int) -> Column:
    return F.struct(F.lit(t).alias("t"), F.lit(e).cast("bigint").alias("e"))


@dataclass
class ColumnPlan:
    """A column of the table after all column edits."""

    name: str
    dtype: T.DataType
    since: tuple[str, int] | None  # order of the add that created it; None if original
    default: object = None


def plan_columns(schema: T.StructType, column_edits: list, key: str) -> tuple[list[ColumnPlan], list[int]]:
    """Replay add_column and remove_column requests, in order, on a schema.

    Column edits change the table's schema, so they are few and replayed on
    the driver. Returns the final columns and the edit ids of refused
    requests (an existing name, the key, an unknown column).
    """
    import json

    cols = [ColumnPlan(f.name, f.dataType, None) for f in schema.fields]
    refused = []
    for row in column_edits:
        body = json.loads(row["payload"] or "{}")
        name = body.get("name")
        names = [c.name.lower() for c in cols]
        if row["action"] == "add_column":
            nullable = body.get("nullable", True)
            default = body.get("default_value")
            if not name or name.lower() in names or (default is None and not nullable):
                refused.append(row["edit_id"])
                continue
            dtype = T._parse_datatype_string(spark_type(body.get("type", "VARCHAR")))
            cols.append(ColumnPlan(name, dtype, (row["t"], row["edit_id"]), default))
        else:
            if not name or name == key or name not in [c.name for c in cols]:
                refused.append(row["edit_id"])
                continue
            cols = [c for c in cols if c.name != name]
    return cols, refused


def apply_edit_log(target: DataFrame, log: DataFrame, key: str, table_name: str) -> EditResult:
    """Apply a whole edit log in arrival order (requested_at, then edit_id).

    A delete removes the key's rows that exist at that moment; an add
    creates a row (a keyless add gets a generated key); an update sets
    columns on the key's rows that exist at that moment; a column add fills
    existing rows with its default, a column removal drops it. The result
    is computed set-wise: per key, the rows that survive are those created
    after its last delete, and each row takes, per column, the latest
    update made after both the row and the column came to exist.
    """
    log = log.withColumn("_ord", _order())
    column_edits = (
        log.filter(F.col("action").isin("add_column", "remove_column"))
        .select(F.col("_ord.t").alias("t"), "edit_id", "action", "payload")
        .orderBy("t", "edit_id")
        .collect()
    )
    plan, refused = plan_columns(target.schema, column_edits, key)
    original = {f.name for f in target.schema.fields}
    null_ord = F.lit(None).cast("struct<t:string,e:bigint>")

    deletes = (
        log.filter((F.col("action") == "delete_row") & F.col("pk_value").isNotNull())
        .groupBy(F.col("pk_value").alias("_dkey"))
        .agg(F.max("_ord").alias("_del"))
    )
    deletes = broadcast_if_small(deletes)

    # Rows of the table before the log, unless a delete names their key.
    kept = target.join(deletes, target[f"`{key}`"] == F.col("_dkey"), "left_anti")
    base_original = kept.select(
        *[(F.col(f"`{c.name}`") if c.name in original and c.since is None
           else F.lit(c.default).cast(c.dtype)).alias(c.name) for c in plan],
        null_ord.alias("_born"),
    )

    # Rows of add requests, keyless ones with generated keys, unless a later
    # delete names their key.
    adds = log.filter(F.col("action") == "add_row")
    generated = generate_keys(target, adds.drop("_ord"), key, table_name)
    adds = adds.join(generated, "edit_id", "left").withColumn("_payload", payload_map("payload"))
    add_key = F.coalesce(F.col("_payload").getItem(key), F.col("generated_key"))
    fields = []
    for c in plan:
        from_payload = typed_value(F.col("_payload").getItem(c.name), c.dtype)
        if c.since is None:
            value = from_payload if c.name != key else add_key
        else:
            since = _order_literal(*c.since)
            value = F.when(F.col("_ord") > since, from_payload).otherwise(F.lit(c.default).cast(c.dtype))
        fields.append(value.alias(c.name))
    added = adds.select(*fields, F.col("_ord").alias("_born"))
    added = added.join(deletes, added[f"`{key}`"] == F.col("_dkey"), "left").filter(
        F.col("_del").isNull() | (F.col("_born") > F.col("_del"))
    ).drop("_dkey", "_del")
    rows = base_original.unionByName(added)

    # Updates: per surviving (key, creation) group and column, the latest
    # value set after the row and the column existed.
    since_by_col = {c.name: c.since for c in plan}
    col_since = F.lit(None).cast("struct<t:string,e:bigint>")
    for name, since in since_by_col.items():
        if since is not None:
            col_since = F.when(F.col("column") == name, _order_literal(*since)).otherwise(col_since)
    entries = (
        log.filter((F.col("action") == "update_row") & F.col("pk_value").isNotNull())
        .select("pk_value", "_ord", F.explode(payload_map("payload")).alias("column", "value"))
        .filter(F.col("column").isin(*since_by_col.keys()))
        .filter(col_since.isNull() | (F.col("_ord") > col_since))
    )
    # Only rows whose key has updates need an update map: restrict the
    # table to those keys (few, broadcast when small) before grouping.
    updated_keys = broadcast_if_small(entries.select(F.col("pk_value").alias("_k")).distinct())
    groups = (
        rows.join(updated_keys, rows[f"`{key}`"] == F.col("_k"), "left_semi")
        .select(F.col(f"`{key}`").alias("pk_value"), "_born")
        .distinct()
    )
    applicable = entries.join(groups, "pk_value").filter(F.col("_born").isNull() | (F.col("_ord") > F.col("_born")))
    latest = applicable.groupBy("pk_value", "_born", "column").agg(
        F.max(F.struct("_ord", "value")).alias("_last")
    )
    per_row = latest.groupBy(F.col("pk_value").alias("_ukey"), F.col("_born").alias("_uborn")).agg(
        F.map_from_entries(F.collect_list(F.struct("column", F.col("_last.value")))).alias("_set")
    )
    per_row = broadcast_if_small(per_row)
    joined = rows.join(
        per_row,
        (rows[f"`{key}`"] == F.col("_ukey")) & rows["_born"].eqNullSafe(F.col("_uborn")),
        "left",
    )
    final = joined.select(*[
        F.when(F.coalesce(F.map_contains_key("_set", F.lit(c.name)), F.lit(False)),
               typed_value(F.col("_set").getItem(c.name), c.dtype))
        .otherwise(F.col(f"`{c.name}`")).alias(c.name)
        for c in plan
    ])
    spark = target.sparkSession
    unmatched = spark.createDataFrame([(e,) for e in refused], "edit_id bigint")
    return EditResult(final, unmatched)
