"""Repairs are the cheapest of all possible ones. The conversations are made up."""

import hashlib
import re
from itertools import product

import numpy as np
import pytest

from tripmart.llm.conversations import repair_report, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, conv long, cost string"
GRAMMAR = re.compile(r"(s?(ua)+)?")
ROLES = {"u": "user", "a": "assistant"}


def faults(turns):
    seen, found = set(), []
    for _, role, text in turns:
        bare = text.strip(" \t\n\v\f\r")
        found.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    return found


def cheapest(turns):
    """(cost, audit, repaired turns) by trying everything."""
    options = []
    for (_, role, text), fault in zip(turns, faults(turns)):
        extra, own = 5 * (fault == "truncated"), [(2, "D", "", [])]
        if fault not in ("blank", "duplicate"):
            own += [(extra, "K", role[:1] or "?", [f"{role}:{text}"])] + [(1 + extra, "R", r, [f"{ROLES[r]}:{text}"]) for r in "ua"]
        options += [None, own]
    insertions = [(5 * len(x), "I" * len(x), x, [f"{ROLES[r]}:" for r in x]) for x in ("", "u", "a", "ua", "au")]
    best = None
    for chosen in product(*[o or insertions for o in [*options, None]]):
        if GRAMMAR.fullmatch("".join(x[2] for x in chosen)):
            found = sum(x[0] for x in chosen), "".join(x[1] for x in chosen), [t for x in chosen for t in x[3]]
            best = min(best or found, found)
    return best


@pytest.fixture(scope="module")
def conversations():
    random = np.random.default_rng(12)
    roles, texts = ["system", "user", "assistant", "user", "assistant", "", "tool"], ["One.", "Two", "Three!", " \n", "Four? ", "One."]
    made = {}
    for conv in range(120):
        turns = [(None if random.random() < 0.1 else int(random.integers(0, 6)), str(random.choice(roles)), str(random.choice(texts))) for _ in range(random.integers(1, 4))]
        made[conv] = sorted(turns, key=lambda x: (x[0] is not None, x[0] or 0, x[1], x[2]))
    return made


def test_repairs_are_the_cheapest(spark, conversations):
    rows = [(conv, *turn, 1, "x") for conv, turns in conversations.items() for turn in turns]
    np.random.default_rng(1).shuffle(rows)
    frame = spark.createDataFrame([(int(r[0]), None if r[1] is None else int(r[1]), str(r[2]), str(r[3]), 1, "x") for r in rows], SCHEMA)
    found = {r.conv_id: r for r in repair_report(frame).collect()}
    steps: dict[int, list] = {}
    for r in repaired_turns(frame).collect():
        steps.setdefault(r.conv_id, []).append(r)
    assert set(found) == set(steps) == set(conversations)
    for conv, turns in conversations.items():
        cost, audit, repaired = cheapest(turns)
        own, kinds, numbers = found[conv], faults(turns), {t for t, _, _ in turns if t is not None}
        assert (own.cost, own.audit) == (cost, audit), turns
        assert own.repaired_sha256 == hashlib.sha256("\n".join(repaired).encode()).hexdigest()
        assert (own.blank, own.duplicate, own.truncated) == tuple(kinds.count(x) for x in ("blank", "duplicate", "truncated"))
        assert own.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert own.illegal == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        in_order = sorted(steps[conv], key=lambda r: r.step)
        assert [f"{r.role}:{r.text or ''}" for r in in_order if r.edit != "D"] == repaired
        assert sum(r.cost for r in in_order) == cost


def test_long_conversations_and_nulls(spark):
    rows = [(7, i, "user" if i % 2 else "assistant", f"Turn {i}.", 0, "") for i in range(30_001)]
    rows += [(None, 1, "user", "Who?", 0, ""), (None, 2, None, "I.", 0, ""), (8, None, "user", None, 0, "")]
    found = {r.conv_id: r for r in repair_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (found[7].cost, found[7].audit) == (2, "D" + "K" * 30_000)
    assert (found[None].cost, found[None].audit, found[None].illegal) == (1, "KR", 1)
    assert (found[8].cost, found[8].audit, found[8].blank, found[8].gaps) == (2, "D", 1, 0)
    assert repair_report(spark.createDataFrame([], SCHEMA)).collect() == []
