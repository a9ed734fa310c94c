"""Metrics as they stand after every counted event.

Running counts are prefix sums in `seq` order. They use the range-split
running total (see `ordering.running_totals`), so a player holding a third of
all events is still summed by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlens.functions import metrics as M
from pitchlens.operators.events import with_counter_flags
from pitchlens.operators.ordering import running_totals

_RATIO_FLAGS = {
    "normal_passes": "f_normal",
    "key_passes": "f_key",
    "acc_normal_passes": "f_acc_normal",
    "acc_key_passes": "f_acc_key",
    "duels_won": "f_won",
    "duels_neutral": "f_neutral",
    "duels_lost": "f_lost",
    "total_kicks": "f_kick",
    "effective_kicks": "f_eff_kick",
    "penalties": "f_penalty",
    "penalty_goals": "f_penalty_goal",
    "total_shots": "f_shot",
    "shot_goals": "f_shot_goal",
    "shots_on_target": "f_on_target",
}
RATED_TYPES = [M.PASS, M.DUEL, M.FREE_KICK, M.SHOT]


def _as_counts(flagged: DataFrame, names: list[str]) -> DataFrame:
    out = flagged
    for n in names:
        out = out.withColumn(n, F.col(_RATIO_FLAGS[n]).cast("long"))
    return out


def running_metrics(clean_events: DataFrame, penalty_credit: str = "taken") -> DataFrame:
    """The four match ratios of (match, player) after each clean pass, duel, free kick or shot.

    Only those four types move a ratio, so only they are summed and reported.
    """
    base = clean_events.select("event_uid", "seq", "match_id", "player_id", "event_id", "sub_event_id", "tags").where(
        F.col("event_id").isin(RATED_TYPES)
    )
    names = list(_RATIO_FLAGS)
    counted = _as_counts(with_counter_flags(base), names).select("event_uid", "seq", "match_id", "player_id", *names)
    # A player's events in one match are few, so one ordered window does.
    so_far = Window.partitionBy("match_id", "player_id").orderBy("seq").rangeBetween(Window.unboundedPreceding, 0)
    run = counted.select("event_uid", "seq", "match_id", "player_id", *[F.sum(n).over(so_far).alias(f"run_{n}") for n in names])

    def r(n: str):
        return F.col(f"run_{n}")

    return run.select(
        "event_uid",
        "seq",
        "match_id",
        "player_id",
        M.pass_accuracy(r("acc_normal_passes"), r("acc_key_passes"), r("normal_passes"), r("key_passes")).alias(
            "pass_acc"
        ),
        M.duel_effectiveness(r("duels_won"), r("duels_neutral"), r("duels_won") + r("duels_neutral") + r("duels_lost")).alias(
            "duel_eff"
        ),
        M.free_kick_effectiveness(
            r("effective_kicks"), r("penalties"), r("penalty_goals"), r("total_kicks"), penalty_credit
        ).alias("fkick_eff"),
        M.shot_effectiveness(r("shot_goals"), r("shots_on_target"), r("total_shots")).alias("shots_eff"),
    )


PASS_TOTALS = ["acc_normal_passes", "acc_key_passes", "normal_passes", "key_passes"]
ROSTER_PASS_COLUMNS = {
    "acc_normal_passes": "num_acc_normal_pass",
    "acc_key_passes": "num_acc_key_pass",
    "normal_passes": "num_normal_pass",
    "key_passes": "num_key_pass",
}


def career_running_pass_accuracy(clean_events: DataFrame, players: DataFrame, events: DataFrame) -> DataFrame:
    """A player's career pass accuracy after each of their clean passes, in `seq`
    order across matches, starting from the roster's pass totals. `events` is the raw
    table of `clean_events`, from which the ranges of `seq` are read."""
    base = clean_events.select("event_uid", "seq", "player_id", "event_id", "sub_event_id", "tags", "match_id").where(
        F.col("event_id") == M.PASS
    )
    counted = _as_counts(with_counter_flags(base), PASS_TOTALS).select("event_uid", "seq", "player_id", *PASS_TOTALS)
    run = running_totals(counted, ["player_id"], "seq", PASS_TOTALS, source=events)
    start = players.select(
        "player_id", *[F.coalesce(F.col(c), F.lit(0)).alias(f"_s_{k}") for k, c in ROSTER_PASS_COLUMNS.items()]
    )
    run = run.join(start, "player_id", "left")

    def total(k: str):
        return F.coalesce(F.col(f"_s_{k}"), F.lit(0)) + F.col(f"run_{k}")

    return run.select(
        "event_uid",
        "seq",
        "player_id",
        M.pass_accuracy(
            total("acc_normal_passes"), total("acc_key_passes"), total("normal_passes"), total("key_passes")
        ).alias("pass_acc"),
    )
