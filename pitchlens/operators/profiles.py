"""Career profiles: the roster with defaults, starting metrics, and the roll-up
of match counters and ratings into each player's profile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlens import schemas
from pitchlens.functions import metrics as M

NUMERIC_PROFILE_COLUMNS = [
    f.name
    for f in schemas.PLAYERS.fields
    if f.name not in ("player_id", "rating") and f.dataType.typeName() in ("integer", "long", "double")
]


def profile_defaults(players: DataFrame) -> DataFrame:
    """The roster with null numerics set to 0 and a null rating set to 0.5.

    Texts (including empty and padded names) and `birth_date` are unchanged.
    """
    return players.fillna({"rating": M.NEUTRAL}).fillna(0, subset=NUMERIC_PROFILE_COLUMNS).select(
        *schemas.PROFILE_COLUMNS
    )


def metrics_seed(players: DataFrame) -> DataFrame:
    """A starting metrics row per rostered player: zero counters, 0.0 ratios, roster rating or 0.5."""
    zero = F.lit(0).cast("long")
    return players.select(
        "player_id",
        zero.alias("passes"),
        zero.alias("duels"),
        zero.alias("kicks"),
        zero.alias("shots"),
        zero.alias("fouls"),
        zero.alias("own_goals"),
        F.lit(0.0).alias("pass_acc"),
        F.lit(0.0).alias("duel_eff"),
        F.lit(0.0).alias("fkick_eff"),
        F.lit(0.0).alias("shots_eff"),
        F.coalesce("rating", F.lit(M.NEUTRAL)).alias("rating"),
    )


CAREER_TOTALS = [
    "fouls",
    "goals",
    "owngoals",
    "shots_on_target",
    "num_acc_normal_pass",
    "num_acc_key_pass",
    "num_normal_pass",
    "num_key_pass",
    "duels_won",
    "duels_neutral",
    "total_duels",
]


def career_totals(counters: DataFrame) -> DataFrame:
    """Per player, the sum of match counters under profile names."""
    return counters.groupBy("player_id").agg(
        F.sum("fouls").alias("fouls"),
        F.sum(F.col("shot_goals") + F.col("penalty_goals")).alias("goals"),
        F.sum("own_goals").alias("owngoals"),
        F.sum("shots_on_target").alias("shots_on_target"),
        F.sum("acc_normal_passes").alias("num_acc_normal_pass"),
        F.sum("acc_key_passes").alias("num_acc_key_pass"),
        F.sum("normal_passes").alias("num_normal_pass"),
        F.sum("key_passes").alias("num_key_pass"),
        F.sum("duels_won").alias("duels_won"),
        F.sum("duels_neutral").alias("duels_neutral"),
        F.sum("total_duels").alias("total_duels"),
    )


def apply_to_profile(profile: DataFrame, totals: DataFrame, current: DataFrame) -> DataFrame:
    """Add career totals to a defaulted profile and take the latest rating.

    `totals` comes from `career_totals` (players without events may be
    absent); `current` holds (`player_id`, `rating`) after the player's last
    rated match. pass_acc is recomputed on the new pass totals, or kept when
    their denominator is 0; duel_eff is the duel formula over the added duels,
    or kept when there are none.
    """
    t = totals.select("player_id", *[F.col(c).alias(f"_d_{c}") for c in CAREER_TOTALS])
    r = current.select("player_id", F.col("rating").alias("_new_rating"))
    out = profile.join(t, "player_id", "left").join(r, "player_id", "left")
    summed = ("fouls", "goals", "owngoals", "shots_on_target", "num_acc_normal_pass", "num_acc_key_pass", "num_normal_pass", "num_key_pass")
    out = out.withColumns({c: F.col(c) + F.coalesce(F.col(f"_d_{c}"), F.lit(0)) for c in summed})
    denom = F.col("num_normal_pass") + F.lit(2) * F.col("num_key_pass")
    duels = F.coalesce(F.col("_d_total_duels"), F.lit(0))
    out = out.withColumns(
        {
            "pass_acc": F.when(
                denom != 0,
                M.pass_accuracy(
                    F.col("num_acc_normal_pass"), F.col("num_acc_key_pass"), F.col("num_normal_pass"), F.col("num_key_pass")
                ),
            ).otherwise(F.col("pass_acc")),
            "duel_eff": F.when(
                duels != 0,
                M.duel_effectiveness(F.col("_d_duels_won"), F.col("_d_duels_neutral"), F.col("_d_total_duels")),
            ).otherwise(F.col("duel_eff")),
            "rating": F.coalesce(F.col("_new_rating"), F.col("rating")),
        }
    )
    return out.select(*schemas.PROFILE_COLUMNS)


def career_profiles(players: DataFrame, counters: DataFrame, ratings: DataFrame, order_col: str) -> DataFrame:
    """Each roster row rolled forward over the player's counted events and ratings.

    `counters` are per (match, player) over every counted event, rated match
    or not; `ratings` are the per-match rating rows, ordered by `order_col`.
    """
    current = ratings.groupBy("player_id").agg(F.max_by("rating", order_col).alias("rating"))
    return apply_to_profile(profile_defaults(players), career_totals(counters), current)
