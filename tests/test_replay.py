"""Chained edits, against a replay that changes the table request by request."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter

import pytest

from conftest import data_root
from oracle import normalize
from tripmart.operators.replay import replay_edits
from tripmart.sources.tables import LANDING_KEY

LOG = "edit_id long, requested_at timestamp_ntz, action string, pk_value string, payload string"


def one_by_one(rows: list[dict], requests: list, key: str, kinds: dict[str, type]) -> tuple[list[dict], dict]:
    """The edited rows, and (rows matched, rows changed) of every request."""
    by_key: dict = {}
    for row in rows:
        by_key.setdefault(row[key], []).append(dict(row))
    report = {}
    for r in sorted(requests, key=lambda r: (r.requested_at, r.edit_id)):
        found = by_key.setdefault(r.pk_value, [])
        matched, changed = len(found), 0
        values = {c: v if v is None else kinds[c](v) for c, v in json.loads(r.payload or "{}").items() if c in kinds and c != key}
        if r.action == "add_row":
            found.append(dict.fromkeys(kinds) | values | {key: r.pk_value})
            changed = 1
        elif r.action == "delete_row":
            changed = matched
            found.clear()
        else:
            for row in found:
                changed += any(row[c] != v for c, v in values.items())
                row.update(values)
        report[r.edit_id] = (r.action, matched, changed)
    return [row for found in by_key.values() for row in found], report


def check(table, log, key: str, kinds: dict[str, type]) -> None:
    result = replay_edits(table, log, key)
    rows, report = one_by_one([r.asDict() for r in table.collect()], log.collect(), key, kinds)
    got = result.report.collect()
    assert {r.edit_id: (r.action, r.rows_matched, r.rows_changed) for r in got} == report
    assert len(got) == len(report)
    assert result.rows.columns == table.columns
    expected = Counter(tuple(normalize(r[c]) for c in table.columns) for r in rows)
    assert Counter(tuple(normalize(x) for x in r) for r in result.rows.collect()) == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_chained_edits_match_a_replay(spark, folder):
    table = spark.read.parquet(f"{data_root()}/{folder}/landed_trips.parquet")
    log = spark.read.parquet(f"{data_root()}/{folder}/chained_edits.parquet")
    python = {"bigint": lambda v: int(float(v)), "double": float}
    check(table, log, LANDING_KEY, {f.name: python.get(f.dataType.simpleString(), str) for f in table.schema.fields})


@pytest.mark.parametrize("seed", [1, 2])
def test_few_keys_with_many_edits(spark, seed):
    rng = random.Random(seed)
    table = spark.createDataFrame([(rng.choice("abc"), rng.randrange(3), rng.choice(["x", "y", None])) for _ in range(12)], "id string, a long, b string")
    start = dt.datetime(2024, 1, 1)
    log = []
    for i in range(400):
        action = rng.choices(["add_row", "update_row", "delete_row"], [5, 12, 1])[0]
        body = {c: v for c, v in {"a": rng.choice([0, 1, "2", None]), "b": rng.choice(["x", "y", None]), "id": "q", "unknown": 1}.items() if rng.random() < 0.5}
        payload = None if action == "delete_row" or rng.random() < 0.05 else json.dumps(body)
        log.append((i, start + dt.timedelta(seconds=rng.randrange(60)), action, rng.choice(["a", "a", "b", " a", "new"]), payload))
    check(table, spark.createDataFrame(log, LOG), "id", {"id": str, "a": int, "b": str})


def test_no_requests_and_requests_without_a_key(spark):
    table = spark.createDataFrame([("a", 1.0), (None, 2.0)], "id string, a double")
    assert replay_edits(table, spark.createDataFrame([], LOG), "id").rows.count() == 2
    log = spark.createDataFrame([(1, dt.datetime(2024, 1, 1), "delete_row", None, None), (2, dt.datetime(2024, 1, 1), "update_row", "a", '{"a": "1"}')], LOG)
    result = replay_edits(table, log, "id")
    assert sorted(tuple(r) for r in result.report.collect()) == [(1, "delete_row", 0, 0), (2, "update_row", 1, 0)]
    assert result.rows.count() == 2
