"""Keys generated for a large log agree with a one-by-one replay."""

from __future__ import annotations

import datetime as dt
import json
import random

from tripmart.operators.edits import generate_keys


def test_keys_of_a_large_log(spark):
    r, start = random.Random(3), dt.datetime(2024, 1, 1)
    # Made-up add requests, half of them without a key, many at equal times.
    requests = [
        (i, start + dt.timedelta(seconds=r.randrange(50_000)), json.dumps({"unique_id": str(r.randrange(10**6))} if r.random() < 0.5 else {"fare": 1}))
        for i in range(100_000)
    ]
    table = spark.createDataFrame([("5",), ("17",), ("x",)], "unique_id string")
    log = spark.createDataFrame(requests, "edit_id bigint, requested_at timestamp, payload string")
    largest, expected = 17, {}
    for edit, _, payload in sorted(requests, key=lambda x: (x[1], x[0])):
        key = json.loads(payload).get("unique_id")
        largest = largest + 1 if key is None else max(largest, int(key))
        if key is None:
            expected[edit] = str(largest)
    assert {x[0]: x[1] for x in generate_keys(table, log, "unique_id", "trips").collect()} == expected
