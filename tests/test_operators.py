"""Operators against brute-force versions on small rows built here."""

import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from emporium.operators.graph import pagerank
from emporium.operators.kmeans import kmeans_fixed_point
from emporium.operators.ranking import quantile_score, running_total, smaller_counts


def test_running_total_matches_prefix_sums(spark):
    rows = [(i, None if i % 7 == 0 else float(i % 5)) for i in range(1, 400)]
    df = spark.createDataFrame(rows, "d int, v double")
    got = {r["d"]: r["running_total"] for r in running_total(df, "d", "v", (F.col("d") / 37).cast("int")).collect()}
    acc = 0.0
    for d, v in rows:
        acc += v or 0.0
        assert abs(got[d] - acc) < 1e-9


def test_smaller_counts_with_ties(spark):
    rnd = random.Random(3)
    vals = [rnd.choice([1, 1, 1, 2, 3, 5, 8]) if i % 3 else rnd.randint(0, 1000) for i in range(3000)]
    df = spark.createDataFrame([(v,) for v in vals], "v int")
    got = {r["v"]: (r["s"], r["_rows"]) for r in smaller_counts(df, "v", "s", buckets=16).collect()}
    srt = sorted(vals)
    for v, (s, n) in got.items():
        assert s == sum(1 for x in srt if x < v) and n == len(vals)
    scores = df.join(smaller_counts(df, "v", "s"), "v").select(quantile_score(F.col("s"), F.col("_rows")).alias("q"))
    assert {r["q"] for r in scores.collect()} <= {1, 2, 3, 4, 5}


def _brute_pagerank(nodes, edges, d=0.85):
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b, x in edges:
        w[idx[a], idx[b]] += x
    p = np.zeros((n, n))
    for i in range(n):
        s = w[i].sum()
        p[i] = w[i] / s if s > 0 else 1.0 / n
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        r = (1 - d) / n + d * (r @ p)
    return {nodes[i]: r[i] for i in range(n)}


def test_pagerank_matches_power_iteration(spark):
    nodes = ["a", "b", "c", "d", "e"]
    edges = [("a", "b", 2.0), ("b", "a", 2.0), ("a", "c", 1.0), ("c", "a", 1.0), ("b", "c", 3.0), ("c", "b", 3.0), ("d", "a", 1.0)]
    got = {r["node"]: r["rank"] for r in pagerank(
        spark.createDataFrame([(n,) for n in nodes], "node string"),
        spark.createDataFrame(edges, "src string, dst string, weight double")).collect()}
    want = _brute_pagerank(nodes, edges)
    assert abs(sum(got.values()) - 1) < 1e-9
    for n in nodes:
        assert abs(got[n] - want[n]) < 1e-9


def test_kmeans_is_a_fixed_point(spark):
    rnd = random.Random(5)
    pts = [(f"p{i}", rnd.gauss(cx, 0.5), rnd.gauss(cy, 0.5)) for i, (cx, cy) in
           enumerate(itertools.islice(itertools.cycle([(0, 0), (5, 5), (-4, 6), (8, -3)]), 400))]
    df = spark.createDataFrame(pts, "id string, lat double, lng double")
    out = kmeans_fixed_point(df, "lat", "lng", 4, seed=1).collect()
    centers = {}
    members = {}
    for r in out:
        centers.setdefault(r["cluster"], set()).add((r["center_lat"], r["center_lng"]))
        members.setdefault(r["cluster"], []).append((r["lat"], r["lng"]))
    assert len(members) == 4
    for c, cs in centers.items():
        assert len(cs) == 1
        (cx, cy), = cs
        mx = sum(p[0] for p in members[c]) / len(members[c])
        my = sum(p[1] for p in members[c]) / len(members[c])
        assert abs(cx - mx) < 1e-6 * max(1, abs(mx)) and abs(cy - my) < 1e-6 * max(1, abs(my))
    all_centers = {c: next(iter(v)) for c, v in centers.items()}
    for r in out:
        own = (r["lat"] - r["center_lat"]) ** 2 + (r["lng"] - r["center_lng"]) ** 2
        best = min((r["lat"] - x) ** 2 + (r["lng"] - y) ** 2 for x, y in all_centers.values())
        assert own <= best + 1e-9
