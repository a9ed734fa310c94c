"""Edge cases of the rating rules on small archives built here."""

from __future__ import annotations

import pytest

from fixtures import event_rows, match_row, player_row, write_archive
from pitchlens.plans import archive_queries as aq
from pitchlens.plans.archive import MatchArchive


def _archive(spark, folder, events, matches=None, players=None):
    players = players or [player_row(p) for p in range(1, 6)]
    matches = matches if matches is not None else [match_row(100, 1, {10: ([1, 2], []), 20: ([3, 4], [])})]
    return write_archive(spark, folder, players, matches, event_rows(events))


def _one(df, **key):
    rows = [r for r in df.collect() if all(getattr(r, k) == v for k, v in key.items())]
    assert len(rows) == 1, rows
    return rows[0]


def test_duel_with_lost_and_won_is_lost(spark, scratch_dir):
    base = _archive(spark, scratch_dir, [(100, 1, 1, 10, [[701, 703], [702]])])
    r = _one(aq.duel_counts(spark, base), player_id=1)
    assert (r.duels_lost, r.duels_neutral, r.duels_won, r.total_duels) == (1, 1, 0, 2)


def test_goal_without_on_target_counts_only_as_shot(spark, scratch_dir):
    base = _archive(spark, scratch_dir, [(100, 1, 10, 100, [[101], [1801]])])
    r = _one(aq.shot_counts(spark, base), player_id=1)
    assert (r.total_shots, r.shot_goals, r.shots_on_target) == (2, 0, 1)


def test_fouls_and_own_goals(spark, scratch_dir):
    base = _archive(spark, scratch_dir, [(100, 1, 2, 20, [[], [1702]]), (100, 1, 102, 1020, [[102]])])
    assert _one(aq.foul_counts(spark, base), player_id=1).fouls == 2
    assert _one(aq.own_goal_counts(spark, base), player_id=1).own_goals == 1


def test_lone_unscored_penalty(spark, scratch_dir):
    base = _archive(spark, scratch_dir, [(100, 1, 3, 35, [[1801]])])
    assert _one(aq.free_kick_effectiveness(spark, base), player_id=1).fkick_eff == 2.0
    assert _one(aq.free_kick_effectiveness_scored(spark, base), player_id=1).fkick_eff == 1.0


def test_untagged_duels_and_missing_tags(spark, scratch_dir):
    base = _archive(spark, scratch_dir, [(100, 1, 1, 10, [[], []]), (100, 1, 8, 80, [[]])])
    assert _one(aq.duel_effectiveness(spark, base), player_id=1).duel_eff == 0.0
    r = _one(aq.pass_counts(spark, base), player_id=1)
    assert (r.normal_passes, r.key_passes) == (0, 0)


def test_on_and_off_minutes(spark, scratch_dir):
    matches = [match_row(100, 1, {10: ([1, 2], [(3, 2, 30), (4, 3, 80)]), 20: ([5], [])})]
    base = _archive(spark, scratch_dir, [(100, 1, 8, 80, [[1801]])], matches)
    r = _one(aq.playing_time_weight(spark, base), player_id=3)
    assert r.weight == pytest.approx(80 / 90)
    m = _one(aq.on_pitch_minutes(spark, base), player_id=3)
    assert (m.on_minute, m.off_minute, m.minutes) == (30, 80, 50)
    assert m.weight == pytest.approx(50 / 90)
    assert _one(aq.playing_time_weight(spark, base), player_id=1).weight == 1.05


def test_null_substitutions_keep_lineup(spark, scratch_dir):
    matches = [match_row(100, 1, {10: ([1, 2], None), 20: ([3], [])})]
    base = _archive(spark, scratch_dir, [(100, 1, 8, 80, [[1801]])], matches)
    parts = {r.player_id for r in aq.match_participants(spark, base).collect()}
    assert parts == {1, 2, 3}
    assert aq.substitutions(spark, base).where("team_id = 10").count() == 0


def test_unrostered_participant_gets_nothing(spark, scratch_dir):
    matches = [match_row(100, 1, {10: ([1, 99], []), 20: ([3], [])})]
    base = _archive(spark, scratch_dir, [(100, 99, 8, 80, [[1801]]), (100, 1, 8, 80, [[1801]])], matches)
    assert aq.player_rating(spark, base).where("player_id = 99").count() == 0
    assert aq.pair_chemistry(spark, base).where("p1 = 99 or p2 = 99").count() == 0
    gap = _one(aq.roster_gaps(spark, base), player_id=99)
    assert gap.n_events == 1


def test_first_header_wins_and_orphans_are_counted_not_rated(spark, scratch_dir):
    matches = [
        match_row(100, 1, {10: ([1], []), 20: ([3], [])}),
        match_row(100, 2, {10: ([2], []), 20: ([4], [])}),
        match_row(200, 3, {10: ([1], []), 20: ([3], [])}, status="Postponed"),
    ]
    events = [(100, 1, 8, 80, [[1801]]), (100, 2, 8, 80, [[1801]]), (300, 1, 8, 80, [[1801]])]
    base = _archive(spark, scratch_dir, events, matches)
    rated = {(r.match_id, r.player_id) for r in aq.player_rating(spark, base).collect()}
    assert rated == {(100, 1), (100, 3)}
    assert _one(aq.duplicate_headers(spark, base), match_id=100).kept_seq == 1
    assert _one(aq.orphan_events(spark, base), match_id=300).n_events == 1
    assert _one(aq.headers_without_events(spark, base), match_id=200).status == "Postponed"
    assert _one(aq.pass_counts(spark, base), match_id=300, player_id=1).acc_normal_passes == 1
    assert _one(aq.non_participant_events(spark, base), match_id=100, player_id=2).n_events == 1


def test_repeated_rows_count_once(spark, scratch_dir):
    rows = event_rows([(100, 1, 8, 80, [[1801], [1802]])])
    base = write_archive(
        spark,
        scratch_dir,
        [player_row(p) for p in range(1, 4)],
        [match_row(100, 1, {10: ([1], []), 20: ([3], [])})],
        rows + rows[:1] + rows[:1],
    )
    r = _one(aq.pass_counts(spark, base), player_id=1)
    assert (r.normal_passes, r.acc_normal_passes) == (2, 1)
    assert _one(aq.repeated_event_deliveries(spark, base), event_uid=rows[0]["event_uid"]).copies == 3


def test_options_are_checked(spark, scratch_dir):
    base = _archive(spark, scratch_dir, [(100, 1, 8, 80, [[1801]])])
    with pytest.raises(ValueError):
        MatchArchive(spark, base, shot_term="goals").scores.collect()
