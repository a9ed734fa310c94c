"""Match scores and the league table, derived from goal events.

A team's goals in a match are its players' goals by the profile rule (shots
on target tagged as goals) or straight from a free kick, penalties included, and the own goals of the
other side's players. Events are attributed to a side by their `team_id`;
events without one score nothing. Only rated matches (a valid header and at
least one event) are scored, each with its two team entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlens.functions.tags import GOAL, carries
from pitchlens.operators.events import distinct_events, with_counter_flags

WIN_POINTS = 3
DRAW_POINTS = 1


def team_goal_events(events: DataFrame) -> DataFrame:
    """Per (match, team): goals scored by its players and own goals they conceded."""
    flagged = with_counter_flags(
        distinct_events(events.select("event_uid", "match_id", "team_id", "event_id", "sub_event_id", "tags"))
    ).where(F.col("team_id").isNotNull())
    return flagged.groupBy("match_id", "team_id").agg(
        F.count_if(F.col("f_shot_goal") | (F.col("f_kick") & carries(F.col("tags"), GOAL))).alias("goals"),
        F.count_if(F.col("f_own_goal")).alias("own_goals"),
    )


def match_scores(entries: DataFrame, events: DataFrame) -> DataFrame:
    """Per rated match: both team entries and their goals.

    `entries` holds (`match_id`, `team_id`, `side`) of the rated matches'
    valid headers, two per match. The home entry is the one whose side is
    "home" (the smaller team id when sides are missing or equal).
    """
    goals = team_goal_events(events)
    per_team = entries.select("match_id", "team_id", "side").join(goals, ["match_id", "team_id"], "left").fillna(
        0, subset=["goals", "own_goals"]
    )
    rank = F.when(F.col("side") == "home", F.lit(0)).otherwise(F.lit(1))
    ordered = per_team.withColumn("_rank", F.struct(rank, F.col("team_id")))
    home = ordered.select("match_id", "_rank", *[F.col(c).alias(f"h_{c}") for c in ("team_id", "goals", "own_goals")])
    away = ordered.select(
        "match_id", F.col("_rank").alias("_rank_a"), *[F.col(c).alias(f"a_{c}") for c in ("team_id", "goals", "own_goals")]
    )
    pairs = home.join(away, (home["match_id"] == away["match_id"]) & (home["_rank"] < away["_rank_a"])).drop(
        away["match_id"]
    )
    return pairs.select(
        "match_id",
        F.col("h_team_id").alias("home_team_id"),
        F.col("a_team_id").alias("away_team_id"),
        (F.col("h_goals") + F.col("a_own_goals")).alias("home_goals"),
        (F.col("a_goals") + F.col("h_own_goals")).alias("away_goals"),
    )


def season_table(scores: DataFrame, teams: DataFrame) -> DataFrame:
    """Per team: played, won, drawn, lost, goals for and against, goal difference and points."""
    home = scores.select(
        F.col("home_team_id").alias("team_id"), F.col("home_goals").alias("gf"), F.col("away_goals").alias("ga")
    )
    away = scores.select(
        F.col("away_team_id").alias("team_id"), F.col("away_goals").alias("gf"), F.col("home_goals").alias("ga")
    )
    rows = home.unionByName(away)
    table = rows.groupBy("team_id").agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(F.col("gf") > F.col("ga")).alias("won"),
        F.count_if(F.col("gf") == F.col("ga")).alias("drawn"),
        F.count_if(F.col("gf") < F.col("ga")).alias("lost"),
        F.sum("gf").alias("goals_for"),
        F.sum("ga").alias("goals_against"),
    )
    return table.join(teams.select("team_id", "name"), "team_id", "left").select(
        "team_id",
        "name",
        "played",
        "won",
        "drawn",
        "lost",
        "goals_for",
        "goals_against",
        (F.col("goals_for") - F.col("goals_against")).alias("goal_diff"),
        (F.col("won") * WIN_POINTS + F.col("drawn") * DRAW_POINTS).alias("points"),
    )
