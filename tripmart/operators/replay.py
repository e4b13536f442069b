"""Replay of edit requests that build on each other, with what each one did.

Requests act in order of requested_at, then edit_id, each on the table that those
before it left. No table is built in between. An update gives all rows of its key the
same value, so rows differ only in columns that no update has named since they came.
What a request finds therefore follows from the latest delete and the latest update of
each column before it, which running scans over the log give. Only the first update of
a column after a row came has to look at the row itself: at most one for each column.

The scans split the log by key and time, so that one trip with most of the edits is
spread over tasks like any other.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.operators.edits import payload_map, typed_value
from tripmart.operators.joins import broadcast_if_small
from tripmart.operators.scan import running_totals
from tripmart.sources.warehouse import cut_lineage


@dataclass
class Replay:
    """The edited table, and (edit_id, action, rows_matched, rows_changed) of every
    request."""

    rows: DataFrame
    report: DataFrame


def _updated_fields(target: DataFrame, log: DataFrame, key: str) -> list[T.StructField]:
    """The columns that some update names, which are all that the scans have to follow;
    one of the others if there are none."""
    fields = [f for f in target.schema.fields if f.name != key]
    named = log.where("action = 'update_row'").select(F.explode(F.map_keys(payload_map("payload"))).alias("name"))
    found = {r.name for r in named.where(F.col("name").isin([f.name for f in fields])).distinct().collect()}
    return [f for f in fields if f.name in found] or fields[:1]


def _numbered(target: DataFrame, log: DataFrame, key: str) -> DataFrame:
    """The requests in order, key by key, after one row for each key (`begins`) with the
    number of rows that `target` holds for it. `n` is the position, `added` the number of
    rows added up to there, `sets` the payload's values."""
    requests = log.where("pk_value IS NOT NULL").select(
        "pk_value", "requested_at", "edit_id", "action", "payload", payload_map("payload").alias("sets"),
        F.lit(False).alias("begins"), F.lit(0).cast("long").alias("held"),
    )
    keys = requests.select("pk_value").distinct()
    named = target.select(F.col(f"`{key}`").alias("pk_value")).join(broadcast_if_small(keys), "pk_value", "left_semi")
    held = named.groupBy("pk_value").agg(F.count("*").alias("held"))
    begins = keys.join(held, "pk_value", "left").select("pk_value", F.coalesce("held", F.lit(0)).alias("held"), F.lit(True).alias("begins"))
    order = [F.col("pk_value"), F.col("begins").desc(), *(F.col(c) for c in ("requested_at", "edit_id", "action", "payload"))]
    sums = {"n": F.lit(1), "added": F.coalesce(F.col("action") == "add_row", F.lit(False)).cast("int")}
    return cut_lineage(running_totals(requests.unionByName(begins, allowMissingColumns=True), order, sums=sums).drop("payload"))


def replay_edits(target: DataFrame, log: DataFrame, key: str) -> Replay:
    """Apply 'add_row', 'update_row' and 'delete_row' requests one after the other.

    `log` has edit_id, requested_at, action, pk_value and payload, a JSON object of
    column to value. An update or delete acts on all rows whose `key` equals pk_value
    exactly; an add appends a row even if the key exists. The payload's own key, unknown
    fields and a NULL payload set nothing. `rows_matched` counts the rows with the key
    just before the request; `rows_changed` those that it added, removed or gave another
    value, where NULL equals NULL. Requests without a pk_value, and other actions,
    change nothing and stay in the report.
    """
    fields = _updated_fields(target, log, key)
    types = {f"c{i}": f.dataType for i, f in enumerate(fields)}
    names = {f"c{i}": f.name for i, f in enumerate(fields)}
    numbered = _numbered(target, log, key)

    added = F.col("action") == "add_row"
    deleted = F.col("action") == "delete_row"
    updated = F.col("action") == "update_row"
    sets = {c: F.coalesce(updated & F.map_contains_key("sets", F.lit(name)), F.lit(False)) for c, name in names.items()}
    new = {c: F.col("sets").getItem(name) for c, name in names.items()}
    value = {c: typed_value(new[c], types[c]) for c in names}

    latest = {c: F.when(sets[c], F.struct("n", "added", new[c].alias("value"))) for c in names}
    life = F.when(F.col("begins") | deleted, F.struct("n", "added", "held"))
    before = cut_lineage(running_totals(numbered, [F.col("n")], maxes={"life": life, **latest}, before=True).where("NOT begins"))

    born = numbered.where(added).select(F.col("n").alias("born"), F.col("pk_value").alias(key), *(
        typed_value(F.col("sets").getItem(f.name), f.dataType).alias(f.name) for f in target.schema.fields if f.name != key
    ))
    differing = _first_updates(target, numbered, before, born, key, names, types, sets, value)

    # Rows that came before the latest updates of all columns that a request sets are alike.
    earliest = {c: F.struct(F.coalesce(f"{c}.n", F.lit(0)).alias("n"), F.coalesce(f"{c}.added", F.lit(0)).alias("added")) for c in names}
    alike = F.least(*(F.when(sets[c], earliest[c]) for c in names), F.lit(None))
    changes = reduce(or_, (sets[c] & ~value[c].eqNullSafe(typed_value(F.col(f"{c}.value"), types[c])) for c in names))
    matched = F.col("life.held") + F.col("added") - F.when(added, 1).otherwise(0) - F.col("life.added")
    of_alike = F.when((F.col("alike.n") > F.col("life.n")) & changes, F.col("life.held") + F.col("alike.added") - F.col("life.added")).otherwise(0)
    report = (
        before.withColumns({"alike": alike, "rows_matched": matched}).join(differing, "n", "left")
        .select("edit_id", "action", "rows_matched", F.when(added, 1).when(deleted, F.col("rows_matched"))
                .when(updated, of_alike + F.coalesce("differing", F.lit(0))).otherwise(0).cast("long").alias("rows_changed"))
    )
    nothing = F.lit(0).cast("long")
    keyless = log.where("pk_value IS NULL").select("edit_id", "action", nothing.alias("rows_matched"), nothing.alias("rows_changed"))
    return Replay(_edited(target, numbered, born, key, names, types, latest, deleted), report.unionByName(keyless))


def _first_updates(target: DataFrame, numbered: DataFrame, before: DataFrame, born: DataFrame, key: str,
                   names: dict[str, str], types: dict[str, T.DataType], sets: dict[str, Column], value: dict[str, Column]) -> DataFrame:
    """(n, differing): of the rows for which request `n` is the first to set some column,
    the number that it gives another value."""
    following = running_totals(numbered, [F.col("n").desc()], maxes={c: F.when(sets[c], -F.col("n")) for c in names}, before=True)
    met = (
        following.where("action = 'add_row' OR held > 0")
        .select(F.col("n").alias("born"), "begins", F.explode(F.array_distinct(F.array_compact(F.array(*(-F.col(c) for c in names))))).alias("n"))
        .join(before.select("n", "pk_value", "action", "sets", "life", *names), "n")
        .where("life.n <= born")  # neither deleted in between nor another key's
    )
    met = cut_lineage(met)
    own = [F.col(f"`{name}`").alias(f"own_{c}") for c, name in names.items()]
    held = target.select(F.col(f"`{key}`").alias("pk_value"), *own).join(broadcast_if_small(met.where("begins")), "pk_value")
    new = born.select("born", *own).join(met.where("NOT begins"), "born")
    differs = reduce(or_, (
        sets[c] & ~value[c].eqNullSafe(F.when(F.col(f"{c}.n") > F.col("born"), typed_value(F.col(f"{c}.value"), types[c])).otherwise(F.col(f"own_{c}")))
        for c in names
    ))
    return held.unionByName(new).groupBy("n").agg(F.count_if(differs).alias("differing"))


def _edited(target: DataFrame, numbered: DataFrame, born: DataFrame, key: str, names: dict[str, str],
            types: dict[str, T.DataType], latest: dict[str, Column], deleted: Column) -> DataFrame:
    """The rows that no later delete removed, with the latest value of each column that
    was set after they came."""
    ends = cut_lineage(numbered.groupBy("pk_value").agg(F.max(F.when(deleted, F.col("n"))).alias("gone"), *(F.max(latest[c]).alias(c) for c in names)))
    rows = target.withColumn("born", F.lit(0).cast("long")).unionByName(born)
    code = {name: c for c, name in names.items()}
    return (
        rows.join(broadcast_if_small(ends), rows[f"`{key}`"] == ends["pk_value"], "left")
        .where("gone IS NULL OR born > gone")
        .select(*(
            F.col(f"`{name}`") if name not in code
            else F.when(F.col(f"{code[name]}.n") > F.col("born"), typed_value(F.col(f"{code[name]}.value"), types[code[name]])).otherwise(F.col(f"`{name}`")).alias(name)
            for name in target.columns
        ))
    )
