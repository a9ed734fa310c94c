"""What was known about the players that a match header names, when the header arrived.

A micro-batch may hold several headers, and matches that close between them. Each header's
players are therefore looked up as of its own line: what earlier batches left, and what this
batch brought before that line. No later line changes a preview.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchlens.functions import metrics as M

PREVIEW = T.StructType(
    [
        *[T.StructField(c, T.LongType()) for c in ("match_id", "team_id", "player_id")],
        T.StructField("started", T.BooleanType()),
        *[T.StructField(c, T.DoubleType()) for c in ("rating", "pass_acc", "duel_eff", "mate_chemistry", "rival_chemistry")],
    ]
)


def named_players(headers: DataFrame, roster: DataFrame) -> DataFrame:
    """One row per header, team entry and distinct rostered player in its lineup or on its bench."""

    def ids(refs: Column) -> Column:
        return F.coalesce(F.transform(refs, lambda p: p["player_id"]), F.array().cast("array<bigint>"))

    entries = headers.select("match_id", "seq", F.explode(F.map_values("teams_data")).alias("entry"))
    lineup, bench = ids(F.col("entry.formation.lineup")), ids(F.col("entry.formation.bench"))
    named = entries.select(
        "match_id", "seq", F.col("entry.team_id").alias("team_id"), lineup.alias("lineup"),
        F.explode(F.array_distinct(F.concat(lineup, bench))).alias("player_id"),
    ).where(F.col("player_id").isNotNull())
    started = F.coalesce(F.array_contains("lineup", F.col("player_id")), F.lit(False))
    named = named.withColumn("started", started).drop("lineup")
    return named.join(roster.select("player_id"), "player_id", "left_semi")


def _up_to(*keys: str) -> Window:
    return Window.partitionBy(*keys).orderBy("seq").rangeBetween(Window.unboundedPreceding, 0)


def ratings_then(named: DataFrame, ratings: DataFrame, before: DataFrame) -> DataFrame:
    """Each named player's `rating` after the matches closed up to the header's line.

    `ratings` holds those of this batch with the `closed_by_seq` of their match, `before` each
    player's rating before the batch.
    """
    moved = ratings.select("player_id", F.col("closed_by_seq").alias("seq"), "rating")
    rows = named.select("player_id", "seq", "match_id", "team_id").unionByName(moved, allowMissingColumns=True)
    then = rows.withColumn("moved", F.last("rating", ignorenulls=True).over(_up_to("player_id"))).where("match_id is not null")
    return then.join(before.select("player_id", F.col("rating").alias("was")), "player_id", "left").select(
        "match_id", "team_id", "player_id", F.coalesce("moved", "was").alias("rating")
    )


def chemistry_then(named: DataFrame, steps: DataFrame, before: DataFrame) -> DataFrame:
    """Each named player's mean chemistry with the other starters of their side and of the other side.

    `steps` holds those of this batch per pair with the `closed_by_seq` of their match, and
    `before` each pair's chemistry before the batch. Pairs that never met count as neutral.
    """
    others = named.where("started").select("match_id", F.col("team_id").alias("other_team"), F.col("player_id").alias("other"))
    pairs = named.join(others, "match_id").where(F.col("player_id") != F.col("other")).select(
        F.least("player_id", "other").alias("p1"),
        F.greatest("player_id", "other").alias("p2"),
        "seq",
        "match_id",
        "team_id",
        "player_id",
        (F.col("team_id") == F.col("other_team")).alias("mates"),
    )
    moved = steps.select("p1", "p2", F.col("closed_by_seq").alias("seq"), "step")
    rows = pairs.unionByName(moved, allowMissingColumns=True)
    then = rows.withColumn("moved", F.sum("step").over(_up_to("p1", "p2"))).where("match_id is not null")
    then = then.join(before.select("p1", "p2", F.col("chemistry").alias("was")), ["p1", "p2"], "left")
    chemistry = F.coalesce("was", F.lit(M.NEUTRAL)) + F.coalesce("moved", F.lit(0.0))
    return then.groupBy("match_id", "team_id", "player_id").agg(
        F.avg(F.when(F.col("mates"), chemistry)).alias("mate_chemistry"),
        F.avg(F.when(~F.col("mates"), chemistry)).alias("rival_chemistry"),
    )
