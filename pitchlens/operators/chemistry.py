"""Pairs of players who shared a pitch, and the chemistry between them.

Pairs come from equi-joins of a match's rated participants on `match_id`
(and `team_id` for teammates), so a match yields pairs only among its own
participants: about 30 players a match, whatever the size of the archive.
Only pairs that met are stored; a pair with no row reads as 0.5.

Chemistry is summed over unordered pairs (p1 < p2) and then mirrored, which
halves the shuffle and makes (a, b) and (b, a) bit-for-bit equal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlens.functions import metrics as M

TEAMMATE = "teammate"
OPPONENT = "opponent"


def _sides(rated: DataFrame, extra: list[str]):
    a = rated.select("match_id", F.col("team_id").alias("t1"), F.col("player_id").alias("p1"), *[F.col(c).alias(f"{c}_1") for c in extra])
    b = rated.select("match_id", F.col("team_id").alias("t2"), F.col("player_id").alias("p2"), *[F.col(c).alias(f"{c}_2") for c in extra])
    return a, b


def teammate_pairs(rated: DataFrame, extra: list[str] = (), unordered: bool = False) -> DataFrame:
    """Ordered pairs of distinct rated participants of the same team entry of a match.

    `rated` holds (`match_id`, `team_id`, `player_id`, ...). Columns in
    `extra` are carried for both players with suffixes `_1` and `_2`. With
    `unordered`, only p1 < p2 is returned.
    """
    a, b = _sides(rated, list(extra))
    cond = (a["match_id"] == b["match_id"]) & (a["t1"] == b["t2"])
    cond = cond & ((a["p1"] < b["p2"]) if unordered else (a["p1"] != b["p2"]))
    return a.join(b, cond).select(
        a["match_id"], a["t1"].alias("team_id"), "p1", "p2", *[f"{c}_{i}" for c in extra for i in (1, 2)]
    )


def opponent_pairs(rated: DataFrame, extra: list[str] = (), unordered: bool = False) -> DataFrame:
    """Ordered pairs with p1 a rated participant of one team entry and p2 of the other."""
    a, b = _sides(rated, list(extra))
    cond = (a["match_id"] == b["match_id"]) & (a["t1"] != b["t2"])
    if unordered:
        cond = cond & (a["p1"] < b["p2"])
    return a.join(b, cond).select(
        a["match_id"], "p1", "p2", F.col("t1").alias("p1_team_id"), F.col("t2").alias("p2_team_id"),
        *[f"{c}_{i}" for c in extra for i in (1, 2)],
    )


def pair_rating_changes(changes: DataFrame, unordered: bool = False) -> DataFrame:
    """Every teammate and opponent pair of a match with both rating changes.

    `changes` holds rated participants with `team_id` and `change`. Adds
    `relation`, `d1`, `d2` and `magnitude = abs((d1 + d2) / 2)`.
    """
    tm = teammate_pairs(changes, ["change"], unordered).select(
        "match_id", "p1", "p2", F.lit(TEAMMATE).alias("relation"), "change_1", "change_2"
    )
    op = opponent_pairs(changes, ["change"], unordered).select(
        "match_id", "p1", "p2", F.lit(OPPONENT).alias("relation"), "change_1", "change_2"
    )
    return (
        tm.unionByName(op)
        .withColumnRenamed("change_1", "d1")
        .withColumnRenamed("change_2", "d2")
        .withColumn("magnitude", F.abs((F.col("d1") + F.col("d2")) / F.lit(2.0)))
    )


def chemistry_steps(pair_changes: DataFrame) -> DataFrame:
    """Add `step`: the signed chemistry change of each pair row."""
    return pair_changes.withColumn(
        "step", M.chemistry_step(F.col("d1"), F.col("d2"), F.col("relation") == TEAMMATE)
    )


def summed_steps(steps: DataFrame) -> DataFrame:
    """Per pair: how far its chemistry `moved`, its shared and its teammate matches.

    Partial sums are combined map-side, so the shuffle carries one row per pair and task.
    """
    return steps.groupBy("p1", "p2").agg(
        F.sum("step").alias("moved"),
        F.count(F.lit(1)).alias("shared_matches"),
        F.count_if(F.col("relation") == TEAMMATE).alias("teammate_matches"),
    )


def mirror_pairs(df: DataFrame) -> DataFrame:
    """Turn rows keyed by unordered (p1 < p2) into both ordered directions."""
    flipped = df.withColumnRenamed("p1", "_p").withColumnRenamed("p2", "p1").withColumnRenamed("_p", "p2")
    return df.unionByName(flipped)


def pair_chemistry(changes: DataFrame) -> DataFrame:
    """Accumulated chemistry of every pair that met, with shared and teammate matches.

    chemistry = 0.5 + the sum of steps over the pair's rated matches. Partial
    sums are combined map-side, so the shuffle carries one row per pair and task.
    """
    steps = chemistry_steps(pair_rating_changes(changes, unordered=True))
    summed = steps.groupBy("p1", "p2").agg(
        (F.lit(M.NEUTRAL) + F.sum("step")).alias("chemistry"),
        F.count(F.lit(1)).alias("shared_matches"),
        F.count_if(F.col("relation") == TEAMMATE).alias("teammate_matches"),
    )
    return mirror_pairs(summed).select("p1", "p2", "chemistry", "shared_matches", "teammate_matches")


def squad_members(rated: DataFrame) -> DataFrame:
    """Each team's squad: players rated for that team entry in at least one match."""
    return rated.select("team_id", "player_id").distinct()


def squad_pair_seed(rated: DataFrame) -> DataFrame:
    """Every ordered pair of distinct members of each squad, at neutral chemistry.

    An equi-join on `team_id`: a squad is the players a team fielded, so its
    pairs grow with the squad, not with the archive.
    """
    a = squad_members(rated).select("team_id", F.col("player_id").alias("p1"))
    b = squad_members(rated).select(F.col("team_id").alias("_t"), F.col("player_id").alias("p2"))
    return a.join(b, (a["team_id"] == b["_t"]) & (a["p1"] != b["p2"])).select(
        "team_id", "p1", "p2", F.lit(M.NEUTRAL).alias("chemistry")
    )


def squad_chemistry(seed: DataFrame, chemistry: DataFrame) -> DataFrame:
    """Current chemistry of every squad pair; pairs that never met read 0.5 and 0 matches."""
    return seed.select("team_id", "p1", "p2").join(
        chemistry.select("p1", "p2", "chemistry", "shared_matches"), ["p1", "p2"], "left"
    ).select(
        "team_id",
        "p1",
        "p2",
        F.coalesce("chemistry", F.lit(M.NEUTRAL)).alias("chemistry"),
        F.coalesce("shared_matches", F.lit(0).cast("long")).alias("shared_matches"),
    )


def best_partners(chemistry: DataFrame, k: int = 3) -> DataFrame:
    """Each player's `k` partners with the highest chemistry; ties to the smaller id.

    A top-k per player: `row_number() <= k` lets Spark keep a partial top-k per
    task before the shuffle on the player.
    """
    w = Window.partitionBy("p1").orderBy(F.col("chemistry").desc(), F.col("p2").asc())
    return (
        chemistry.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(
            F.col("p1").alias("player_id"),
            F.col("rank").cast("int"),
            F.col("p2").alias("partner_id"),
            "chemistry",
            "shared_matches",
        )
    )


def teammate_and_opponent_pairs(chemistry: DataFrame) -> DataFrame:
    """Unordered pairs that were teammates in some matches and opponents in others."""
    return chemistry.where(
        (F.col("p1") < F.col("p2"))
        & (F.col("teammate_matches") > 0)
        & (F.col("shared_matches") > F.col("teammate_matches"))
    ).select(
        "p1",
        "p2",
        "teammate_matches",
        (F.col("shared_matches") - F.col("teammate_matches")).alias("opponent_matches"),
        "chemistry",
    )
