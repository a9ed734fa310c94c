"""Exact results on the hand-made golden archive (values worked out by hand)."""

from __future__ import annotations

import pytest

from fixtures import golden_archive
from pitchlens.plans import archive_queries as aq

TOL = 1e-8

# match, player -> pass_acc, duel_eff, fkick_eff, shots_eff, shots_on_target, fouls, own_goals, weight, perf, rating
EXPECTED = {
    (100, 1): (0.5, 0.625, 0, 0.5, 1, 0, 0, 1.05, 0.5578125, 0.52890625),
    (100, 2): (0, 0, 1, 0, 0, 1, 0, 60 / 90, 0.161666667, 0.330833333),
    (100, 3): (1, 0, 0, 0, 0, 0, 0, 60 / 90, 1 / 6, 1 / 3),
    (100, 4): (0, 0, 0, 0, 0, 1, 1, 1.05, -0.055, 0.2225),
    (100, 5): (1, 1, 0, 0.5, 1, 0, 1, 1.05, 0.7375, 0.61875),
    (101, 1): (1, 0, 0, 0, 0, 0, 0, 1.05, 0.2625, 0.395703125),
    (101, 2): (1, 1, 0, 0.5, 1, 0, 0, 1.05, 0.7875, 0.559166667),
    (101, 4): (0, 0, 0, 0, 0, 0, 0, 1, 0, 0.11125),
    (101, 5): (0, 0, 0, 0, 0, 0, 0, 1.05, 0, 0.309375),
    (101, 6): (1, 1, 0, 0, 0, 0, 0, 1, 0.5, 0.5),
}

CHEMISTRY = {
    (1, 2): 0.477434896,
    (1, 3): 0.431119792,
    (1, 4): 0.746523438,
    (1, 5): 0.204882813,
    (2, 3): 0.667916667,
    (2, 4): 0.335208333,
    (2, 5): 0.484687500,
    (3, 4): 0.277916667,
    (3, 5): 0.523958333,
    (4, 5): 0.210312500,
}

# player -> fouls, goals, owngoals, pass_acc, duel_eff, shots_on_target, rating
PROFILES = {
    1: (0, 1, 0, 4 / 7, 0.625, 1, 0.395703125),
    2: (1, 1, 0, 1, 1, 1, 0.559166667),
    4: (1, 0, 1, 0, 0, 0, 0.11125),
    7: (0, 0, 0, 0, 0, 0, 0.5),
}


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return golden_archive(spark, str(tmp_path_factory.mktemp("golden")))


def test_match_ratings(spark, golden):
    rows = {(r.match_id, r.player_id): r for r in aq.batch_match_ratings(spark, golden).collect()}
    assert set(rows) == set(EXPECTED)
    for key, exp in EXPECTED.items():
        r = rows[key]
        got = (r.pass_acc, r.duel_eff, r.fkick_eff, r.shots_eff, r.shots_on_target, r.fouls, r.own_goals, r.weight, r.perf, r.rating)
        for g, e in zip(got, exp):
            assert g == pytest.approx(e, abs=TOL), (key, got, exp)


def test_chemistry_symmetric_and_exact(spark, golden):
    chem = {(r.p1, r.p2): r.chemistry for r in aq.pair_chemistry(spark, golden).collect()}
    for (a, b), value in CHEMISTRY.items():
        assert chem[(a, b)] == pytest.approx(value, abs=TOL)
        assert chem[(a, b)] == chem[(b, a)]
    for (a, b), value in chem.items():
        if 6 in (a, b):
            assert value == pytest.approx(0.5, abs=TOL)
    assert all(7 not in pair for pair in chem)


def test_profiles(spark, golden):
    rows = {r.player_id: r for r in aq.player_profiles(spark, golden).collect()}
    assert len(rows) == 7
    for pid, exp in PROFILES.items():
        r = rows[pid]
        got = (r.fouls, r.goals, r.owngoals, r.pass_acc, r.duel_eff, r.shots_on_target, r.rating)
        for g, e in zip(got, exp):
            assert g == pytest.approx(e, abs=TOL), (pid, got, exp)


def test_shot_efficiency_contribution(spark, golden):
    rows = {(r.match_id, r.player_id): r for r in aq.contribution_with_shot_efficiency(spark, golden).collect()}
    # (0.5 + 0.625 + 0 + 0.5) / 4 * 1.05
    assert rows[(100, 1)].contrib == pytest.approx(0.4265625, abs=TOL)


def test_unknown_player_and_absentee(spark, golden):
    clean = aq.known_player_events(spark, golden)
    assert clean.where("player_id = 0").count() == 0
    ratings = aq.player_rating(spark, golden)
    assert ratings.where("player_id = 7").count() == 0
    seed = {r.player_id: r for r in aq.metrics_seed(spark, golden).collect()}
    assert seed[7].rating == 0.5 and seed[7].passes == 0
