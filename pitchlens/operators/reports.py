"""Reports over ratings and chemistry, and audits of participants and events.

Per-role and per-team outputs group on keys with few values (four roles), so
every report here either aggregates partially (counts, sums, sketches) or
keeps a partial top-k per task before the shuffle; no group is gathered whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlens.operators.events import distinct_events

QUANTILE_ACCURACY = 10000


def rated_players(players: DataFrame, profiles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Players with at least one rated match: role, name, profile rating and match count."""
    counts = ratings.groupBy("player_id").agg(F.count(F.lit(1)).alias("matches"))
    return (
        counts.join(profiles.select("player_id", "rating"), "player_id")
        .join(players.select("player_id", "role", "name"), "player_id")
    )


def rating_leaderboard(candidates: DataFrame, k: int = 10) -> DataFrame:
    """Top `k` rated players per role (null role is its own group); ties to the smaller id."""
    w = Window.partitionBy("role").orderBy(F.col("rating").desc(), F.col("player_id").asc())
    return (
        candidates.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("role", F.col("rank").cast("int"), "player_id", "name", "rating", "matches")
    )


def rating_quantiles_by_role(candidates: DataFrame) -> DataFrame:
    """Exact player count and approximate 10th, 50th and 90th rating percentiles per role.

    `percentile_approx` keeps a mergeable sketch per task, so a role holding
    most players is still aggregated in parallel.
    """
    q = F.percentile_approx("rating", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return (
        candidates.groupBy("role")
        .agg(F.count(F.lit(1)).alias("n_players"), q.alias("_q"))
        .select("role", "n_players", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"))
    )


def distinct_teammates_approx(teammates: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct teammates per player (HyperLogLog++ sketch)."""
    return teammates.groupBy(F.col("p1").alias("player_id")).agg(
        F.approx_count_distinct("p2", rsd).alias("teammates")
    )


def player_card(match_rows: DataFrame, profiles: DataFrame, players: DataFrame) -> DataFrame:
    """Per rated player: profile rating and the figures of their latest rated match."""
    last = F.max_by(
        F.struct("match_id", "pass_acc", "duel_eff", "perf", "weight"), F.col("match_seq")
    )
    per_player = match_rows.groupBy("player_id").agg(F.count(F.lit(1)).alias("matches"), last.alias("_l"))
    return (
        per_player.join(profiles.select("player_id", "rating"), "player_id")
        .join(players.select("player_id", "name"), "player_id")
        .select(
            "player_id",
            "name",
            "rating",
            "matches",
            F.col("_l.match_id").alias("last_match_id"),
            F.col("_l.pass_acc").alias("last_pass_acc"),
            F.col("_l.duel_eff").alias("last_duel_eff"),
            F.col("_l.perf").alias("last_perf"),
            F.col("_l.weight").alias("last_weight"),
        )
    )


def team_match_summary(entries: DataFrame, match_rows: DataFrame) -> DataFrame:
    """Per rated match and team entry: rated players, mean performance, goals, fouls, own goals.

    `entries` holds (`match_id`, `team_id`) of rated matches; an entry with no
    rostered participant gets 0 players, a null mean and zero totals.
    """
    per_team = match_rows.groupBy("match_id", "team_id").agg(
        F.count(F.lit(1)).alias("players"),
        F.avg("perf").alias("mean_perf"),
        F.sum(F.col("shot_goals") + F.col("penalty_goals")).alias("goals"),
        F.sum("fouls").alias("fouls"),
        F.sum("own_goals").alias("own_goals"),
    )
    zero = F.lit(0).cast("long")
    return entries.select("match_id", "team_id").join(per_team, ["match_id", "team_id"], "left").select(
        "match_id",
        "team_id",
        F.coalesce("players", zero).alias("players"),
        "mean_perf",
        F.coalesce("goals", zero).alias("goals"),
        F.coalesce("fouls", zero).alias("fouls"),
        F.coalesce("own_goals", zero).alias("own_goals"),
    )


def roster_gaps(participants: DataFrame, events: DataFrame) -> DataFrame:
    """Participants missing from the roster, with their distinct events in that match."""
    gaps = participants.where(~F.col("rostered")).select("match_id", "team_id", "player_id")
    counts = (
        distinct_events(events.select("event_uid", "match_id", "player_id"))
        .join(gaps.select("match_id", "player_id").distinct(), ["match_id", "player_id"], "left_semi")
        .groupBy("match_id", "player_id")
        .agg(F.count(F.lit(1)).alias("n_events"))
    )
    return gaps.join(counts, ["match_id", "player_id"], "left").select(
        "match_id", "team_id", "player_id", F.coalesce("n_events", F.lit(0).cast("long")).alias("n_events")
    )


def non_participant_events(clean_events: DataFrame, headers: DataFrame, participants: DataFrame) -> DataFrame:
    """Clean events of headed matches by rostered players outside both team lists."""
    return (
        clean_events.select("event_uid", "match_id", "player_id")
        .join(headers.select("match_id"), "match_id", "left_semi")
        .join(participants.select("match_id", "player_id"), ["match_id", "player_id"], "left_anti")
        .groupBy("match_id", "player_id")
        .agg(F.count(F.lit(1)).alias("n_events"))
    )
