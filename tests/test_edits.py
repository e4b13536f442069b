"""Edit requests applied set-wise, checked against one-by-one replays."""

from __future__ import annotations

import datetime as dt
import json
import random
import re

import pytest

from oracle import normalize
from rows import landing, trip
from tripmart.operators import edits
from tripmart.sources.tables import LANDING_SCHEMA

EDIT_SCHEMA = "edit_id bigint, requested_at timestamp_ntz, table_name string, action string, pk_value string, payload string"


def requests(spark, rows):
    base = dt.datetime(2024, 1, 1)
    return spark.createDataFrame(
        [(i, base + dt.timedelta(seconds=s), "trips", a, k, p) for i, s, a, k, p in rows], EDIT_SCHEMA
    )


def replay_keys(existing: list[str], reqs: list[tuple[int, str | None]]) -> dict[int, str]:
    """One request at a time: the largest all-digit key + 1, else trips_{n + 1}."""
    keys = list(existing)
    out = {}
    for edit_id, given in reqs:
        if given is None:
            digits = [int(k) for k in keys if k is not None and re.fullmatch(r"[0-9]+", k)]
            given = str(max(digits) + 1) if digits else f"trips_{len(keys) + 1}"
            out[edit_id] = given
        keys.append(given)
    return out


def test_generated_keys_examples(spark):
    add = lambda i, key: (i, i, "add_row", None, json.dumps({"unique_id": key} if key else {"vendor_id": 1}))  # made-up requests
    target = landing(spark, [trip("7", None, None), trip("abc", None, None)])
    got = {r.edit_id: r.generated_key for r in edits.generate_keys(target, requests(spark, [add(1, None)]), "unique_id", "trips").collect()}
    assert got == {1: "8"}
    target = landing(spark, [trip("abc", None, None), trip("def", None, None)])
    got = {r.edit_id: r.generated_key for r in edits.generate_keys(target, requests(spark, [add(1, None)]), "unique_id", "trips").collect()}
    assert got == {1: "trips_3"}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_generated_keys_match_replay(spark, seed):
    rng = random.Random(seed)
    existing = [rng.choice(["x_1", "y", "12", "zz"]) for _ in range(rng.randint(1, 6))]
    reqs = []
    for i in range(1, 120):
        kind = rng.random()
        given = None if kind < 0.5 else (str(rng.randint(1, 400)) if kind < 0.7 else f"k{i}")
        reqs.append((i, given))
    rng.shuffle(reqs)
    rows = [(i, i * 3 % 97, "add_row", None, json.dumps({"unique_id": g} if g else {"fare_amount": 1.0}))
            for i, g in reqs]
    target = landing(spark, [trip(k, None, None) for k in existing])
    got = {r.edit_id: r.generated_key for r in edits.generate_keys(
        target, requests(spark, rows), "unique_id", "trips").collect()}
    ordered = sorted(reqs, key=lambda r: (r[0] * 3 % 97, r[0]))
    assert got == replay_keys(existing, ordered)


def test_generated_keys_on_edit_log(spark, sf001):
    land = spark.read.parquet(f"{sf001}/landed_trips.parquet")
    log = spark.read.parquet(f"{sf001}/source_edits.parquet").filter("action = 'add_row'")
    got = {r.edit_id: r.generated_key for r in edits.generate_keys(land, log, "unique_id", "trips").collect()}
    existing = [r.unique_id for r in land.select("unique_id").collect()]
    reqs = [(r.edit_id, json.loads(r.payload).get("unique_id"))
            for r in log.orderBy("requested_at", "edit_id").collect()]
    assert got == replay_keys(existing, reqs)


def _typed(value, dtype: str):
    if value is None:
        return None
    text = value if isinstance(value, str) else json.dumps(value)
    try:
        if dtype == "double":
            return float(text)
        if dtype == "bigint":
            return int(float(text))
        if dtype == "timestamp_ntz":
            return dt.datetime.fromisoformat(text)
    except ValueError:
        return None
    return value if isinstance(value, str) else json.dumps(value)


def test_updates_match_one_by_one_replay(spark, sf001):
    land = spark.read.parquet(f"{sf001}/landed_trips.parquet")
    log = spark.read.parquet(f"{sf001}/source_edits.parquet").filter("action = 'update_row'")
    result = edits.apply_updates(land, log, "unique_id")
    types = {f.name: f.dataType.simpleString() for f in LANDING_SCHEMA.fields}
    rows = [r.asDict() for r in land.collect()]
    by_key: dict[str, list[dict]] = {}
    for r in rows:
        by_key.setdefault(r["unique_id"], []).append(r)
    for req in log.orderBy("requested_at", "edit_id").collect():
        for col, value in json.loads(req.payload).items():
            if col in types:
                for r in by_key.get(req.pk_value, []):
                    r[col] = _typed(value, types[col])
    names = list(types)
    expected = sorted(tuple(normalize(r[n]) for n in names) for r in rows)
    got = sorted(tuple(normalize(x) for x in r) for r in result.rows.collect())
    assert got == expected


def test_update_to_null_and_text_numbers(spark):
    target = landing(spark, [trip("a", None, None, passenger_count=1.0, store_and_fwd_flag="N")])
    reqs = requests(spark, [
        (1, 1, "update_row", "a", json.dumps({"passenger_count": "3", "nope": 1})),  # made-up requests
        (2, 2, "update_row", "a", json.dumps({"store_and_fwd_flag": "y", "tip_amount": None})),
        (3, 3, "update_row", " a", json.dumps({"fare_amount": 99.0})),
    ])
    result = edits.apply_updates(target, reqs, "unique_id")
    row = result.rows.first()
    assert (row.passenger_count, row.store_and_fwd_flag, row.tip_amount, row.fare_amount) == (3.0, "y", None, 10.0)
    assert [r.edit_id for r in result.unmatched.collect()] == [3]


def test_deletes_keep_null_keys(spark):
    target = landing(spark, [trip("a", None, None), trip("a", None, None), trip(None, None, None), trip("b", None, None)])
    reqs = requests(spark, [(1, 1, "delete_row", "a", None), (2, 2, "delete_row", "zz", None),
                            (3, 3, "delete_row", None, None)])
    result = edits.apply_deletes(target, reqs, "unique_id")
    assert sorted(str(r.unique_id) for r in result.rows.collect()) == ["None", "b"]
    assert sorted(r.edit_id for r in result.unmatched.collect() if r.pk_value is not None) == [2]


def test_column_edits(spark):
    df = landing(spark, [trip("a", None, None)])
    with pytest.raises(ValueError):
        edits.add_column(df, "Tip_Amount", "double")
    with pytest.raises(ValueError):
        edits.add_column(df, "x", "double", nullable=False, default=None)
    assert edits.add_column(df, "x", "double", default=None).first().x is None
    assert edits.add_column(df, "x", "DOUBLE", default=1).first().x == 1.0
    with pytest.raises(ValueError):
        edits.drop_column(df, "unique_id", "unique_id")
    with pytest.raises(ValueError):
        edits.drop_column(df, "nope", "unique_id")
    assert "extra" not in edits.drop_column(df, "extra", "unique_id").columns


def test_edit_log_order(spark):
    target = landing(spark, [trip("a", None, None, tip_amount=1.0), trip("b", None, None)])
    reqs = requests(spark, [  # made-up requests
        (1, 1, "update_row", "a", json.dumps({"tip_amount": 2.0})),
        (2, 2, "delete_row", "a", None),
        (3, 3, "add_row", None, json.dumps({"unique_id": "a", "fare_amount": 5.0})),
        (4, 4, "update_row", "a", json.dumps({"fare_amount": 6.0})),
        (5, 5, "add_column", None, json.dumps({"name": "zone_note", "type": "VARCHAR", "default_value": "n/a"})),
        (6, 6, "remove_column", None, json.dumps({"name": "unique_id"})),
        (7, 7, "remove_column", None, json.dumps({"name": "airport_fee"})),
        (8, 8, "update_row", "b", json.dumps({"zone_note": "busy"})),
        (9, 9, "add_row", None, json.dumps({"fare_amount": 1.0})),
    ])
    result = edits.apply_edit_log(target, reqs, "unique_id", "trips")
    rows = {r.unique_id: r for r in result.rows.collect()}
    assert "airport_fee" not in result.rows.columns and "zone_note" in result.rows.columns
    # The re-added row existed when the column was added, so it has the default.
    assert rows["a"].fare_amount == 6.0 and rows["a"].tip_amount is None and rows["a"].zone_note == "n/a"
    assert rows["b"].zone_note == "busy"
    # A row added after the column came to exist gets what its payload says.
    assert rows["trips_4"].fare_amount == 1.0 and rows["trips_4"].zone_note is None
    assert sorted(r.edit_id for r in result.unmatched.collect()) == [6]
