"""Models against a direct solution, and profiles against exact counts."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F
from matchboard.operators.games import decided
from matchboard.plans import queries, tables


def newton_weights(rows, maps, heroes, penalty=1.0):
    """Minimiser of summed log-loss + penalty/2 |w|^2 (intercept free) by Newton's method."""
    mi = {m: i + 1 for i, m in enumerate(maps)}
    hi = {h: i + 1 + len(maps) for i, h in enumerate(heroes)}
    x = np.zeros((len(rows), 1 + len(maps) + len(heroes)))
    y = np.zeros(len(rows))
    for r, (m, hs, label) in enumerate(rows):
        x[r, 0] = 1.0
        x[r, mi[m]] = 1.0
        for h in hs:
            x[r, hi[h]] += 1.0
        y[r] = label
    reg = np.full(x.shape[1], penalty)
    reg[0] = 0.0
    w = np.zeros(x.shape[1])
    for _ in range(100):
        p = 1.0 / (1.0 + np.exp(-(x @ w)))
        grad = x.T @ (p - y) + reg * w
        hess = (x * (p * (1 - p))[:, None]).T @ x + np.diag(reg)
        step = np.linalg.solve(hess, grad)
        w -= step
        if np.max(np.abs(step)) < 1e-12:
            break
    return w


def test_top_maps_within_bounds(spark, odd_dir):
    raw = tables.raw_log(spark, odd_dir)
    total = raw.count()
    exact = {r.map_name: r["count"] for r in raw.where(F.col("map_name").isNotNull()).groupBy("map_name").count().collect()}
    got = queries.approx_top_maps(spark, odd_dir).collect()
    assert len(got) == 10
    tenth = sorted(exact.values(), reverse=True)[9]
    for r in got:
        assert abs(r.rows_est - exact[r.map_name]) <= 0.005 * total
    listed = {r.map_name for r in got}
    assert all(m in listed for m, n in exact.items() if n > tenth + 0.01 * total)


def test_distinct_estimates_within_three_percent(spark, odd_dir):
    matches = tables.matches(spark, odd_dir)
    exact_ids = matches.select("match_id").where("match_id IS NOT NULL").distinct().count()
    exact_heroes = matches.select(F.explode("lineup.hero").alias("h")).where("h IS NOT NULL").distinct().count()
    got = {r.measure: r.estimate for r in queries.approx_distinct_ids(spark, odd_dir).collect()}
    assert abs(got["match_id"] - exact_ids) <= 0.03 * exact_ids
    assert abs(got["hero"] - exact_heroes) <= 0.03 * exact_heroes
