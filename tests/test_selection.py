"""Elevens, pass sequences and forecasts on small made-up matches."""

from __future__ import annotations

import os
import random
from itertools import combinations

import pytest

import fixtures
from pitchlens import schemas
from pitchlens.operators.passing import pass_network
from pitchlens.operators.selection import FORMATION, best_elevens
from pitchlens.plans.archive import MatchArchive
from pitchlens.streaming.forecast import archived_previews, forecast, learn_results, lineup_gaps

SQUAD = "week int, player_id long, role string, points double"


def best_of_all(squad):
    """The best legal eleven by trying every one; among equals, the one with the better players."""
    legal = []
    for eleven in combinations(sorted(squad, key=lambda p: (-p[3], p[1])), 11):
        roles = [p[2] for p in eleven]
        if all(low <= roles.count(r) <= high for r, (low, high) in FORMATION.items()) and set(roles) <= set(FORMATION):
            legal.append(eleven)
    return max(legal, key=lambda e: sum(p[3] for p in e), default=())


def test_elevens_equal_trying_every_one(spark):
    rng = random.Random(8)
    rows = []
    for week in range(25):
        roles = rng.choices([*FORMATION, "Coach", None], weights=[2, 5, 5, 3, 1, 1], k=15) + ["Goalkeeper"] * (week % 3 > 0)
        rows += [(week, week * 100 + n, role, float(rng.randint(-2, 30))) for n, role in enumerate(roles)]
    got = {}
    for r in best_elevens(spark.createDataFrame(rows, SQUAD), "week").collect():
        got.setdefault(r.week, []).append(r)
    for week in range(25):
        want = best_of_all([r for r in rows if r[0] == week])
        assert len(got.get(week, [])) == len(want)
        assert sum(r.points for r in got.get(week, [])) == sum(p[3] for p in want)
    assert 5 < len(got) < 25


def test_equal_players_are_chosen_by_id(spark):
    roles = ["Goalkeeper"] * 2 + ["Defender"] * 6 + ["Midfielder"] * 6 + ["Forward"] * 4
    rows = [(1, n, role, 1.0) for n, role in enumerate(roles)]
    assert sorted(r.player_id for r in best_elevens(spark.createDataFrame(rows, SQUAD), "week").collect()) == [0, 2, 3, 4, 5, 6, 8, 9, 10, 11, 14]


def test_passes_reach_the_next_player_of_the_team(spark):
    # (second, player, team, event type, tags); the order of arrival is reversed.
    played = [
        (1, 1, 10, 8, [1801]), (2, 2, 10, 8, [1801, 302]), (3, 1, 10, 8, [1802]), (4, 2, 10, 8, [1801]), (5, 5, 20, 8, [1801]),
        (6, 6, None, 5, []), (7, 1, 10, 8, [1801]), (8, 1, 10, 8, [1801]), (9, 0, 10, 8, [1801]), (10, 2, 10, 8, [1801]), (11, 1, 10, 7, []),
    ]
    rows = [
        dict(event_uid=100 - n, seq=100 - n, match_id=1, team_id=team, player_id=player, event_id=kind, sub_event_id=None, event_name="e",
             sub_event_name="s", match_period="1H", event_sec=float(sec), positions=None, tags=[{"id": t} for t in tags])
        for n, (sec, player, team, kind, tags) in enumerate(played)
    ]
    other_half = [dict(r, event_uid=r["event_uid"] + 1000, match_period="2H") for r in rows[:1]]
    other_match = [dict(r, event_uid=r["event_uid"] + 2000, match_id=2) for r in rows[:2]]
    events = spark.createDataFrame([*rows, *rows, *other_half, *other_match], schemas.MATCH_EVENTS).repartition(3)
    got = {(r.team_id, r.passer_id, r.receiver_id): (r.passes, r.key_passes, r.matches) for r in pass_network(events).collect()}
    assert got == {(10, 1, 2): (2, 0, 2), (10, 2, 1): (2, 1, 1)}


@pytest.fixture(scope="module")
def season(spark, data_dir):
    return MatchArchive(spark, os.path.join(data_dir, "sf0.01"))


def test_forecasts_use_lineups_and_only_the_past(spark, season, scratch_dir):
    gaps = lineup_gaps(season.rated_headers, archived_previews(season))
    model = learn_results(season, os.path.join(scratch_dir, "model"))
    rows = forecast(model, gaps).collect()
    assert all(min(r.p_home, r.p_draw, r.p_away) > 0 and abs(r.p_home + r.p_draw + r.p_away - 1) < 1e-9 for r in rows)
    assert len({r.p_home for r in rows}) > len(rows) / 2

    # Other events in the last match change nothing that was known before it.
    last = season.match_starts.orderBy("match_seq", ascending=False).first().match_id
    changed = MatchArchive(spark, season.base_dir)
    changed.events = season.events.selectExpr(*[f"if(match_id = {last}, 2, event_id) event_id" if c == "event_id" else c for c in season.events.columns])
    again = {r.match_id: r for r in lineup_gaps(changed.rated_headers, archived_previews(changed)).collect()}
    before = {r.match_id: r for r in gaps.collect()}
    assert again.keys() == before.keys()
    for match, row in before.items():
        assert tuple(again[match]) == pytest.approx(tuple(row), abs=1e-12)


def test_an_archive_without_matches_forecasts_equal_chances(spark, scratch_dir):
    folder = fixtures.write_archive(spark, os.path.join(scratch_dir, "a"), [fixtures.player_row(1)], [], [])
    model = learn_results(MatchArchive(spark, folder), os.path.join(scratch_dir, "model"))
    gaps = spark.createDataFrame([(1, 2, 3, 0.1, 0.0, 0.0)], "match_id long, home_team_id long, away_team_id long, rating_gap double, mate_gap double, rival_gap double")
    assert [round(p, 6) for p in forecast(model, gaps).first()[3:]] == [0.333333] * 3
