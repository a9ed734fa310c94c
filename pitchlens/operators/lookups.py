"""Keyed lookups and updates, written as joins rather than per-key scans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlens.functions import metrics as M


def player_lookup(df: DataFrame, player_ids: DataFrame) -> DataFrame:
    """Rows of `df` (profiles or match metrics) for the requested `player_id`s."""
    return df.join(player_ids.select("player_id").distinct(), "player_id", "left_semi")


def pair_lookup(chemistry: DataFrame, pairs: DataFrame) -> DataFrame:
    """Chemistry of the requested (`p1`, `p2`) pairs; a pair that never met reads 0.5."""
    return pairs.select("p1", "p2").join(chemistry.select("p1", "p2", "chemistry"), ["p1", "p2"], "left").select(
        "p1", "p2", F.coalesce("chemistry", F.lit(M.NEUTRAL)).alias("chemistry")
    )


def keyed_update(base: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """`base` with the columns present in `updates` replaced for matching keys.

    One left join on `keys`: a non-null updated value wins, rows without an
    update keep their values, and no row is added or lost (`updates` must
    hold at most one row per key).
    """
    changed = [c for c in updates.columns if c not in keys and c in base.columns]
    upd = updates.select(*keys, *[F.col(c).alias(f"_u_{c}") for c in changed])
    out = base.join(upd, keys, "left")
    for c in changed:
        out = out.withColumn(c, F.coalesce(F.col(f"_u_{c}"), F.col(c)))
    return out.select(*base.columns)
