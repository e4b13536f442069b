"""The landing stream keeps each trip's newest valid version, however rows arrive."""

from __future__ import annotations

from itertools import permutations

from rows import landing, trip
from tripmart.sources.lasting import LastingWarehouse
from tripmart.streaming.landing import stream_landing_to_fact

START, STOP = "2023-06-01 10:00:00", "2023-06-01 10:10:00"


def version(key, load, **values):
    return trip(key, START, STOP, _dlt_load_id=f"{load}.000000", **values)


def test_order_of_arrival_does_not_matter(spark, scratch_dir):
    loads = {
        1: [version("a", 10, tip_amount=1.0), version("b", 10), version("c", 12, tip_amount=1.0), version("c", 12, tip_amount=1.0)],
        2: [version("a", 20, tip_amount=2.0), version("b", 20, fare_amount=0.0), version("c", 12, tip_amount=2.0)],
        3: [version("a", 15, tip_amount=3.0), version("d", 9, total_amount=-1.0), version("e", 9, _data_month=7)],
    }
    results = []
    for n, order in enumerate(list(permutations(loads))[::2]):
        root = f"{scratch_dir}/{n}"
        wh = LastingWarehouse(spark, f"{root}/warehouse", prefix=f"arrivals{n}_")
        for number in order:
            landing(spark, loads[number]).write.parquet(f"{root}/landing/load={number}")
            found = stream_landing_to_fact(spark, f"{root}/landing", wh, "fct_trips", f"{root}/progress")
        # All of it again, without the saved progress.
        again = stream_landing_to_fact(spark, f"{root}/landing", wh, "fct_trips", f"{root}/other")
        for fact in (found, again):
            results.append(sorted((r.trip_id, r.tip_amount, r._loaded_at.timestamp() % 100) for r in fact.collect()))
    assert all(r == [("a", 2.0, 20), ("b", 1.0, 10), ("c", 2.0, 12), ("e", 1.0, 9)] for r in results), results
