"""Approximate reports stay within their stated error of the exact answers."""

from __future__ import annotations

import math
import os

import pytest

from pitchlens.plans import archive_queries as aq


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_rating_quantiles_within_rank_error(spark, base):
    profiles = {r.player_id: r.rating for r in aq.player_profiles(spark, base).collect()}
    rated = {r.player_id for r in aq.player_rating(spark, base).select("player_id").distinct().collect()}
    roles = {r.player_id: r.role for r in spark.read.parquet(f"{base}/players.parquet").collect()}
    groups = {}
    for pid in rated:
        groups.setdefault(roles[pid], []).append(profiles[pid])
    out = {r.role: r for r in aq.rating_quantiles_by_role(spark, base).collect()}
    assert set(out) == set(groups)
    for role, values in groups.items():
        values.sort()
        n = len(values)
        row = out[role]
        assert row.n_players == n
        for q, got in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, (role, q, got)
            assert min(abs(r - exact_rank) for r in ranks) <= 0.01 * n + 1e-9, (role, q, got, exact_rank)


def test_distinct_teammates_within_bound(spark, base):
    exact = {}
    for r in aq.teammate_pairs(spark, base).collect():
        exact.setdefault(r.p1, set()).add(r.p2)
    got = {r.player_id: r.teammates for r in aq.distinct_teammates_approx(spark, base).collect()}
    assert set(got) == set(exact)
    for pid, mates in exact.items():
        assert abs(got[pid] - len(mates)) <= 0.05 * len(mates) + 1
