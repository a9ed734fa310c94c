"""Who passes to whom: sequences of events within a period of a match."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlens.functions import metrics as M
from pitchlens.functions import tags as TG


def pass_network(events: DataFrame) -> DataFrame:
    """Per team and ordered pair of players: passes that arrived, key ones among them, and matches.

    An accurate pass arrives when the next event of the same match and period is by another
    player of the same team. Events follow each other in match time, so late deliveries stand
    where they happened. Player 0 stands for nobody and neither gives nor receives passes.

    One shuffle brings a period's events together in order. Copies of an event stand next to
    each other there and are dropped before the next event is looked up; a period holds some
    thousand events, however long the season.
    """
    in_time = Window.partitionBy("match_id", "match_period").orderBy("event_sec", "event_uid")
    rows = events.select(
        "match_id",
        "match_period",
        "event_sec",
        "event_uid",
        "team_id",
        "player_id",
        ((F.col("event_id") == M.PASS) & TG.carries(F.col("tags"), TG.ACCURATE)).alias("accurate"),
        TG.carries(F.col("tags"), TG.KEY_PASS).alias("key"),
    )
    rows = rows.withColumn("_copy", F.lag("event_uid").over(in_time) == F.col("event_uid"))
    rows = rows.where(F.col("_copy").isNull() | ~F.col("_copy")).withColumns(
        {"next_team": F.lead("team_id").over(in_time), "receiver_id": F.lead("player_id").over(in_time)}
    )
    arrived = rows.where(
        F.col("accurate")
        & (F.col("next_team") == F.col("team_id"))
        & (F.col("receiver_id") != F.col("player_id"))
        & (F.col("player_id") != 0)
        & (F.col("receiver_id") != 0)
    )
    # Counted per match first, which leaves distinct matches to a plain count.
    keys = ["team_id", F.col("player_id").alias("passer_id"), "receiver_id"]
    per_match = arrived.groupBy("match_id", *keys).agg(F.count(F.lit(1)).alias("passes"), F.count_if("key").alias("key_passes"))
    return per_match.groupBy("team_id", "passer_id", "receiver_id").agg(
        F.sum("passes").alias("passes"), F.sum("key_passes").alias("key_passes"), F.count(F.lit(1)).alias("matches")
    )
