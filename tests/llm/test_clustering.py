"""Exact k-means against a plain one over all vectors."""

import hashlib

import numpy as np

from tripmart.llm.clustering import cluster_vectors, fingerprint

SCHEMA = "vec_id long, embedding array<float>, cluster int, old string"


def plain(rows, clusters, rounds):
    kept = {i: [int(np.floor(64 * x)) for x in v] for i, v in rows if v and len(v) == 64 and None not in v and np.isfinite(v).all()}
    first = sorted(kept, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:clusters]
    centroids = [list(kept[i]) for i in first]
    distance = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    for step in range(rounds + 1):
        placed = {i: min((distance(v, c), n) for n, c in enumerate(centroids)) for i, v in kept.items()}
        for n in range(len(centroids)) if step < rounds else ():
            own = [kept[i] for i, (_, to) in placed.items() if to == n]
            centroids[n] = [sum(x) // len(own) for x in zip(*own)] if own else centroids[n]
    return {i: (n, d, sum(x for x, to in placed.values() if to == n), sum(x for x, _ in placed.values()), ",".join(map(str, centroids[n]))) for i, (d, n) in placed.items()}


def clustered(spark, rows, **how):
    found = cluster_vectors(spark.createDataFrame([(i, v, 5, "x") for i, v in rows], SCHEMA), **how)
    return {r[0]: (*r[1:5], ",".join(map(str, r.centroid))) for r in found.collect()}


def test_equals_plain_k_means(spark):
    random = np.random.default_rng(3)
    centres = random.normal(size=(9, 64))
    rows = [(i, (centres[i % 9] + random.normal(size=64) * (0.2 if i % 2 else 1.5)).astype(np.float32).tolist()) for i in range(400)]
    rows += [(400 + i, rows[0][1]) for i in range(150)]  # a large group of copies
    odd = [(900, None), (901, [1.0] * 63), (902, [float("nan")] * 64), (903, [None] + [1.0] * 63), (904, [0.0] * 64), (905, [float("inf")] * 64), (906, [])]
    for rounds in (0, 3, 8):
        assert clustered(spark, rows + odd, rounds=rounds) == plain(rows + odd, 16, rounds)


def test_ties_and_few_vectors(spark):
    unit = lambda at: [float(i == at) for i in range(64)]
    rows = [(i, unit(i % 3)) for i in range(12)]
    for few in (rows, rows[:2], rows[:1]):
        assert clustered(spark, few) == plain(few, 16, 3)
    assert clustered(spark, []) == {}


def test_fingerprint(spark):
    frame = spark.createDataFrame([([-1, 20],)], "centroid array<long>")
    assert frame.select(fingerprint()).first()[0] == hashlib.sha256(b"-1,20").hexdigest()
