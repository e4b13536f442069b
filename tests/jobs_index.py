"""Look up a job function by its name across the job modules."""

from __future__ import annotations

from tripmart.jobs import changes, edits, increments, lineage, loads, quality, reports, tables, warehouse

MODULES = [warehouse, reports, quality, loads, edits, changes, lineage, tables, increments]


def job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)
