"""Physical plans stay inside Spark's own operators: no Python UDFs, no
cartesian or nested-loop joins, and event scans read only the needed columns."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from pitchlens.operators.feed_assembly import assemble_feed
from pitchlens.plans import archive_queries as aq
from pitchlens.plans.archive import MatchArchive

CHECKED = [
    "pass_counts",
    "known_player_events",
    "match_boundaries",
    "running_metrics",
    "career_running_pass_accuracy",
    "playing_time_weight",
    "player_rating",
    "pair_chemistry",
    "squad_chemistry",
    "best_partners",
    "player_profiles",
    "rating_leaderboard",
    "duplicate_headers",
]
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_text(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


def simple_plan(df) -> str:
    return plan_text(df, "simple")


@pytest.mark.parametrize("name", CHECKED)
def test_no_python_or_cartesian_operators(spark, data_dir, name):
    plan = plan_text(getattr(aq, name)(spark, os.path.join(data_dir, "sf0.001")))
    for node in FORBIDDEN:
        assert node not in plan, (name, node)


def test_counter_scan_prunes_columns_and_aggregates_partially(spark, data_dir):
    plan = plan_text(aq.pass_counts(spark, os.path.join(data_dir, "sf0.001")))
    scans = [line for line in plan.splitlines() if "ReadSchema" in line and "event_uid" in line]
    assert scans and all("positions" not in s and "event_name" not in s for s in scans)
    assert "partial_count" in plan
    assert "SortAggregate" not in plan


def test_other_event_types_are_filtered_in_the_scan(spark, data_dir):
    plan = plan_text(aq.foul_counts(spark, os.path.join(data_dir, "sf0.001")))
    assert "EqualTo(event_id,2)" in plan


def test_pairs_need_no_stored_ratings(spark, data_dir):
    plan = plan_text(aq.teammate_pairs(spark, os.path.join(data_dir, "sf0.001")))
    assert "Scan ExistingRDD" not in plan


def test_counters_need_one_shuffle(spark, data_dir):
    a = MatchArchive(spark, os.path.join(data_dir, "sf0.001"))
    assert simple_plan(a.all_counters).count("Exchange hashpartitioning") == 1


def test_whole_events_are_sorted_once(spark, data_dir):
    plan = simple_plan(aq.known_player_events(spark, os.path.join(data_dir, "sf0.001")))
    assert plan.count("Sort [") == 1


def test_feed_lines_are_not_shuffled_by_event(spark, data_dir):
    a = MatchArchive(spark, os.path.join(data_dir, "sf0.001"))
    assert "hashpartitioning(event_uid" not in simple_plan(assemble_feed(a.events, a.matches))
