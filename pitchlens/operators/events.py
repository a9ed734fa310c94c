"""Event-level operators: repeated deliveries, roster filter, tags and kinds.

The archive may deliver an event more than once; copies are exact and share
`event_uid`, so every counter works on one row per `event_uid`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlens.functions import metrics as M
from pitchlens.functions import tags as TG

EVENT_KINDS = [
    (M.PASS, "pass"),
    (M.DUEL, "duel"),
    (M.FREE_KICK, "free_kick"),
    (M.SHOT, "shot"),
    (M.FOUL, "foul"),
    (M.OWN_GOAL_EVENT, "own_goal"),
]


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per `event_uid`: repeated deliveries are exact copies and collapse.

    The aggregate behind `dropDuplicates` de-duplicates map-side before the
    shuffle on `event_uid`, so only one copy per task crosses the network.
    """
    return events.dropDuplicates(["event_uid"])


def rostered_events(events: DataFrame, players: DataFrame) -> DataFrame:
    """Events (copies included) whose player is on the roster.

    A semi-join: the roster is broadcast only when its estimated size is below
    `spark.sql.autoBroadcastJoinThreshold`, otherwise Spark sort-merges.
    """
    roster = players.select("player_id").where(F.col("player_id").isNotNull())
    return events.join(roster, "player_id", "left_semi").select(*events.columns)


def known_player_events(events: DataFrame, players: DataFrame) -> DataFrame:
    """Clean events: one row per event by a rostered player.

    The roster semi-join runs first, so events of player 0 (about a tenth of
    the archive) and unknown ids are dropped before the de-duplication
    shuffle. Copies share their player, so the order does not change the
    result. Whole events are shuffled first and sorted once, in partitions of
    bounded size, instead of before the shuffle as well. The roster is broadcast only when its estimated size is below
    `spark.sql.autoBroadcastJoinThreshold`; above it Spark falls back to a
    sort-merge semi-join.
    """
    return distinct_events(rostered_events(events, players).repartition("event_uid"))


def event_tags(events: DataFrame) -> DataFrame:
    """The tag codes each event carries, in stored order, and their number."""
    return (
        distinct_events(events.select("event_uid", "tags"))
        .select("event_uid", TG.tag_ids(F.col("tags")).alias("tag_ids"))
        .withColumn("n_tags", F.size("tag_ids"))
    )


def kind_of(event_id) -> F.Column:
    """Rating category of an event type: pass, duel, free_kick, shot, foul, own_goal or other."""
    expr = None
    for code, label in EVENT_KINDS:
        expr = (F.when(event_id == code, label)) if expr is None else expr.when(event_id == code, label)
    return expr.otherwise("other")


def event_classify(events: DataFrame) -> DataFrame:
    """Label each distinct event with its type's rating category; tags play no part."""
    return distinct_events(events.select("event_uid", "match_id", "player_id", "event_id")).select(
        "event_uid", "match_id", "player_id", kind_of(F.col("event_id")).alias("kind")
    )


def with_counter_flags(events: DataFrame) -> DataFrame:
    """Add one boolean column per counter an event can increment.

    A pass is key when tagged 302 and normal when not key but tagged 1801 or
    1802; a duel takes the first of 701 (lost), 702 (neutral), 703 (won); a free
    kick with sub-event 35 is a penalty; a shot with 1801 is a goal with 101
    and otherwise on target; an own goal is type 102 or tag 102, once.
    """
    t = F.col("event_id")

    def has(code: int):
        return TG.carries(F.col("tags"), code)

    is_pass, is_duel, is_kick, is_shot = (t == M.PASS), (t == M.DUEL), (t == M.FREE_KICK), (t == M.SHOT)
    key = is_pass & has(TG.KEY_PASS)
    normal = is_pass & ~has(TG.KEY_PASS) & (has(TG.ACCURATE) | has(TG.NOT_ACCURATE))
    lost = is_duel & has(TG.DUEL_LOST)
    neutral = is_duel & ~has(TG.DUEL_LOST) & has(TG.DUEL_NEUTRAL)
    won = is_duel & ~has(TG.DUEL_LOST) & ~has(TG.DUEL_NEUTRAL) & has(TG.DUEL_WON)
    penalty = is_kick & F.coalesce(F.col("sub_event_id") == M.PENALTY_SUB_EVENT, F.lit(False))
    return events.withColumns(
        {
            "f_pass": is_pass,
            "f_key": key,
            "f_acc_key": key & has(TG.ACCURATE),
            "f_normal": normal,
            "f_acc_normal": normal & has(TG.ACCURATE),
            "f_duel": is_duel,
            "f_lost": lost,
            "f_neutral": neutral,
            "f_won": won,
            "f_kick": is_kick,
            "f_eff_kick": is_kick & has(TG.ACCURATE),
            "f_penalty": penalty,
            "f_penalty_goal": penalty & has(TG.GOAL),
            "f_shot": is_shot,
            "f_shot_goal": is_shot & has(TG.ACCURATE) & has(TG.GOAL),
            "f_on_target": is_shot & has(TG.ACCURATE) & ~has(TG.GOAL),
            "f_foul": t == M.FOUL,
            "f_own_goal": (t == M.OWN_GOAL_EVENT) | has(TG.OWN_GOAL),
        }
    )
