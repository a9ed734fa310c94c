"""Choosing elevens under the rules of formations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Fewest and most players of each role in a legal eleven.
FORMATION = {"Goalkeeper": (1, 1), "Defender": (3, 5), "Midfielder": (2, 5), "Forward": (1, 3)}
ELEVEN = 11


def gameweek_points(scores: DataFrame, headers: DataFrame) -> DataFrame:
    """Each player's points per gameweek: the sum of their match performances, missing ones skipped."""
    weeks = headers.where(F.col("gameweek").isNotNull()).select("match_id", "gameweek")
    points = scores.select("match_id", "player_id", "perf").join(weeks, "match_id")
    return points.groupBy("gameweek", "player_id").agg(F.sum("perf").alias("points")).where(F.col("points").isNotNull())


def best_elevens(players: DataFrame, group: str) -> DataFrame:
    """The legal eleven with the most points of each `group`; groups that can't fill one are left out.

    `players` holds `group`, `player_id`, `role` and `points`. Of equal players the smaller id
    is the better one. The best players of each role fill its fewest places, and the best of
    the next ones, up to the most places of each role, fill the rest: no exchange of players
    can then gain anything. Only the first few of each role are sorted together.
    """
    fewest = F.create_map(*[F.lit(x) for role, (low, _) in FORMATION.items() for x in (role, low)])
    most = F.create_map(*[F.lit(x) for role, (_, high) in FORMATION.items() for x in (role, high)])
    better = F.col("points").desc(), F.col("player_id").asc()
    legal = players.where(F.col("role").isin(*FORMATION))
    ranked = legal.withColumn("place", F.row_number().over(Window.partitionBy(group, "role").orderBy(*better)))
    ranked = ranked.where(F.col("place") <= max(high for _, high in FORMATION.values())).where(F.col("place") <= most[F.col("role")])
    ranked = ranked.withColumn("free", F.col("place") > fewest[F.col("role")])
    order = Window.partitionBy(group).orderBy("free", *better)
    whole = Window.partitionBy(group)
    fixed = sum(low for low, _ in FORMATION.values())
    chosen = ranked.withColumns({"n": F.row_number().over(order), "fixed": F.count_if(~F.col("free")).over(whole)})
    chosen = chosen.where((F.col("n") <= ELEVEN) & (F.col("fixed") == fixed)).withColumn("chosen", F.count(F.lit(1)).over(whole))
    return chosen.where(F.col("chosen") == ELEVEN).select(group, "player_id", "role", "points")
