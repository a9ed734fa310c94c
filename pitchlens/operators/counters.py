"""Per-match, per-player counters and the four match ratios.

All counters come out of a single `groupBy("match_id", "player_id")`: Spark
computes partial counts map-side, so the shuffle carries one small row per
key and task instead of one per event. The per-counter queries only select
and filter that one aggregate.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlens.functions import metrics as M
from pitchlens.operators.events import with_counter_flags
from pitchlens.operators.ordering import without_copies

PASS_COUNTERS = ["normal_passes", "key_passes", "acc_normal_passes", "acc_key_passes"]
DUEL_COUNTERS = ["duels_won", "duels_neutral", "duels_lost", "total_duels"]
KICK_COUNTERS = ["total_kicks", "effective_kicks", "penalties", "penalty_goals"]
SHOT_COUNTERS = ["total_shots", "shot_goals", "shots_on_target"]
OTHER_COUNTERS = ["fouls", "own_goals"]
ALL_COUNTERS = PASS_COUNTERS + DUEL_COUNTERS + KICK_COUNTERS + SHOT_COUNTERS + OTHER_COUNTERS
RATIOS = ["pass_acc", "duel_eff", "fkick_eff", "shots_eff"]

# Counter name -> flag it counts, as set by `with_counter_flags`.
_COUNTED_FLAGS = {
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
    "fouls": "f_foul",
    "own_goals": "f_own_goal",
}


def counter_aggregates() -> list:
    """Aggregate expressions over flagged events, one per counter plus event counts."""
    aggs = [F.count_if(F.col(flag)).alias(name) for name, flag in _COUNTED_FLAGS.items()]
    aggs += [
        F.count_if(F.col("f_pass")).alias("pass_events"),
        F.count_if(F.col("f_duel")).alias("duel_events"),
        F.count(F.lit(1)).alias("n_events"),
        F.count("event_uid").alias("n_ids"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    ]
    return aggs


def finish_counters(df: DataFrame) -> DataFrame:
    """Derive `total_duels` (won + neutral + lost) after aggregation."""
    return df.withColumn("total_duels", F.col("duels_won") + F.col("duels_neutral") + F.col("duels_lost"))


def match_player_counters(events: DataFrame, deduplicate: bool = True, also_by: tuple[str, ...] = ()) -> DataFrame:
    """All counters per (match_id, player_id) over the given events, in one aggregate.

    Besides the counters it keeps `pass_events`, `duel_events`, `n_events`
    (events of any type) and `n_ids` (those with an id), which decide which keys each per-type view reports,
    and the key's `first_seq` and `last_seq`.

    Flags are computed from the tags first and packed into one number, so repeated
    deliveries are dropped on rows of five integers instead of on whole events. Copies
    of an event share match and player, so de-duplicating on (match_id, player_id,
    event_uid) is the same as on event_uid, and one shuffle on match and player serves
    it and the counts. Copies are found by sorting, which needs less memory than a hash
    table of all ids. Pass `deduplicate=False` for
    events that are already one row per id. Columns in `also_by` split the keys further.
    """
    flagged = with_counter_flags(
        events.select(*also_by, "event_uid", "seq", "match_id", "player_id", "event_id", "sub_event_id", "tags")
    ).drop("tags", "sub_event_id", "event_id")
    if deduplicate:
        flags = [c for c in flagged.columns if c.startswith("f_")]
        packed = reduce(Column.bitwiseOR, [F.when(F.col(f), 1 << i).otherwise(0) for i, f in enumerate(flags)])
        keys = ["match_id", "player_id"]
        once = flagged.select(*keys, *also_by, "event_uid", "seq", packed.alias("_flags")).repartition(*keys)
        flagged = without_copies(once, keys, ["event_uid"]).withColumns({f: F.col("_flags").bitwiseAND(1 << i) != 0 for i, f in enumerate(flags)})
    return finish_counters(flagged.groupBy("match_id", "player_id", *also_by).agg(*counter_aggregates()))


def with_ratios(counters: DataFrame, penalty_credit: str = "taken") -> DataFrame:
    """Add pass_acc, duel_eff, fkick_eff and shots_eff from the counters."""
    c = F.col
    return counters.withColumns(
        {
            "pass_acc": M.pass_accuracy(
                c("acc_normal_passes"), c("acc_key_passes"), c("normal_passes"), c("key_passes")
            ),
            "duel_eff": M.duel_effectiveness(c("duels_won"), c("duels_neutral"), c("total_duels")),
            "fkick_eff": M.free_kick_effectiveness(
                c("effective_kicks"), c("penalties"), c("penalty_goals"), c("total_kicks"), penalty_credit
            ),
            "shots_eff": M.shot_effectiveness(c("shot_goals"), c("shots_on_target"), c("total_shots")),
        }
    )


def pass_counts(counters: DataFrame) -> DataFrame:
    """Keys with at least one pass event and their four pass counters."""
    return counters.where(F.col("pass_events") > 0).select("match_id", "player_id", *PASS_COUNTERS)


def duel_counts(counters: DataFrame) -> DataFrame:
    """Keys with at least one duel event; untagged duels count nowhere."""
    return counters.where(F.col("duel_events") > 0).select("match_id", "player_id", *DUEL_COUNTERS)


def free_kick_counts(counters: DataFrame) -> DataFrame:
    return counters.where(F.col("total_kicks") > 0).select("match_id", "player_id", *KICK_COUNTERS)


def shot_counts(counters: DataFrame) -> DataFrame:
    return counters.where(F.col("total_shots") > 0).select("match_id", "player_id", *SHOT_COUNTERS)


def foul_counts(counters: DataFrame) -> DataFrame:
    return counters.where(F.col("fouls") > 0).select("match_id", "player_id", "fouls")


def own_goal_counts(counters: DataFrame) -> DataFrame:
    return counters.where(F.col("own_goals") > 0).select("match_id", "player_id", "own_goals")


def ratio_view(counters: DataFrame, name: str, penalty_credit: str = "taken") -> DataFrame:
    """One ratio for every key with at least one clean event of any type."""
    return with_ratios(counters, penalty_credit).select("match_id", "player_id", name)
