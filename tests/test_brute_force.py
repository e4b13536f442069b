"""Set-based jobs against one-row-at-a-time Python replays on real tables."""

from __future__ import annotations

import json
import math
import re
from collections import Counter

import pytest

from conftest import data_root
from oracle import normalize
from test_edits import _typed
from tripmart.jobs import changes as change_jobs
from tripmart.jobs import loads as load_jobs
from tripmart.operators import edits
from tripmart.sources.tables import LANDING_SCHEMA

SPARK_TYPES = {"VARCHAR": "string", "DOUBLE": "double", "BIGINT": "bigint", "INTEGER": "bigint"}


def replay_edit_log(rows: list[dict], log: list, key: str, table: str) -> tuple[list[dict], list[str]]:
    """Apply requests one by one, in order, to a list of row dicts."""
    types = {f.name: f.dataType.simpleString() for f in LANDING_SCHEMA.fields}
    cols = list(types)
    rows = [dict(r) for r in rows]
    # Keys as the key generator sees them: the table plus every earlier add.
    seen_keys = [r[key] for r in rows]
    for req in log:
        body = json.loads(req.payload) if req.payload else {}
        if req.action == "update_row":
            for c, v in body.items():
                if c in cols:
                    for r in rows:
                        if r[key] == req.pk_value:
                            r[c] = _typed(v, types[c])
        elif req.action == "delete_row":
            rows = [r for r in rows if r[key] is None or r[key] != req.pk_value]
        elif req.action == "add_row":
            given = body.get(key)
            if given is None:
                digits = [int(k) for k in seen_keys if k is not None and re.fullmatch(r"[0-9]+", k)]
                given = str(max(digits) + 1) if digits else f"{table}_{len(seen_keys) + 1}"
            seen_keys.append(given)
            new = {c: _typed(body.get(c), types[c]) for c in cols}
            new[key] = given
            rows.append(new)
        elif req.action == "add_column":
            name = body.get("name")
            default = body.get("default_value")
            if not name or name.lower() in [c.lower() for c in cols] or (default is None and not body.get("nullable", True)):
                continue
            types[name] = SPARK_TYPES.get(body.get("type", "VARCHAR").upper(), "string")
            cols.append(name)
            for r in rows:
                r[name] = _typed(default, types[name])
        elif req.action == "remove_column":
            name = body.get("name")
            if not name or name == key or name not in cols:
                continue
            cols.remove(name)
            for r in rows:
                r.pop(name, None)
    return rows, cols


FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_edit_log_matches_replay(spark, folder):
    sf001 = f"{data_root()}/{folder}"
    land = spark.read.parquet(f"{sf001}/landed_trips.parquet")
    log = spark.read.parquet(f"{sf001}/source_edits.parquet")
    result = edits.apply_edit_log(land, log, "unique_id", "trips")
    ordered = log.orderBy("requested_at", "edit_id").collect()
    rows, cols = replay_edit_log([r.asDict() for r in land.collect()], ordered, "unique_id", "trips")
    assert result.rows.columns == cols
    expected = Counter(tuple(normalize(r.get(c)) for c in cols) for r in rows)
    got = Counter(tuple(normalize(x) for x in r) for r in result.rows.collect())
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_diff_rows_matches_python(spark, folder):
    sf001 = f"{data_root()}/{folder}"
    out = {r.unique_id: (r.change, r.changed_columns) for r in change_jobs.diff_rows(spark, sf001).collect()}
    land = spark.read.parquet(f"{sf001}/landed_trips.parquet").collect()
    updates = spark.read.parquet(f"{sf001}/trip_updates.parquet").collect()
    cols = [f.name for f in LANDING_SCHEMA.fields]

    def latest(rows):
        best = {}
        for r in rows:
            k = r.unique_id
            if k not in best or float(r._dlt_load_id) > float(best[k]._dlt_load_id):
                best[k] = r
        return best

    before = latest(land)
    after = dict(before)
    after.update(latest(updates))

    def same(a, b):
        if a is None or b is None:
            return a is None and b is None
        if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
            return True
        return a == b

    expected = {}
    for k in set(before) | set(after):
        if k not in before:
            expected[k] = ("added", [])
        elif k not in after:
            expected[k] = ("removed", [])
        else:
            changed = sorted(c for c in cols if c != "unique_id" and not same(before[k][c], after[k][c]))
            if changed:
                expected[k] = ("modified", changed)
    assert out == expected


def test_json_records_round_trip(spark, sf001):
    out = {r.edit_id: r.asDict() for r in load_jobs.load_json_records(spark, sf001).collect()}
    log = spark.read.parquet(f"{sf001}/source_edits.parquet").filter("action = 'add_row'").collect()
    assert len(out) == len(log)
    for req in log:
        body = json.loads(req.payload)
        row = out[req.edit_id]
        for field, value in body.items():
            assert row[field] == value or (isinstance(value, int) and row[field] == float(value))
        assert all(row[c] is None for c in row if c != "edit_id" and c not in body)
