"""Match scores and ratings.

A rated participant is a rostered participant of a rated match. Each gets
counters (zero when they have no event), ratios, a playing-time weight,
contribution and performance. The rating is a recurrence over the player's
own matches in order, so it is computed per player in parallel: one shuffle
on `player_id`, then an ordered fold inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlens.functions import metrics as M
from pitchlens.operators.counters import ALL_COUNTERS, with_ratios
from pitchlens.operators.headers import participant_entries, with_playing_time

SCORE_COLUMNS = [
    "normal_passes",
    "key_passes",
    "acc_normal_passes",
    "acc_key_passes",
    "pass_acc",
    "duels_won",
    "duels_neutral",
    "duels_lost",
    "total_duels",
    "duel_eff",
    "total_kicks",
    "effective_kicks",
    "penalties",
    "penalty_goals",
    "fkick_eff",
    "total_shots",
    "shot_goals",
    "shots_on_target",
    "shots_eff",
    "fouls",
    "own_goals",
    "weight",
    "contrib",
    "perf",
]


def rated_participants(headers: DataFrame, players: DataFrame, sub_weight: str = "minute") -> DataFrame:
    """Rostered participants of the given (rated) headers with playing time.

    `headers` must already be restricted to rated matches and carry an order
    column (`match_seq` for the archive, `header_seq` live). The roster is only
    used as a semi-join filter.
    """
    roster = players.select("player_id").where(F.col("player_id").isNotNull())
    keep = tuple(c for c in ("match_seq",) if c in headers.columns)
    parts = participant_entries(headers, keep).join(roster, "player_id", "left_semi")
    return with_playing_time(parts, sub_weight)


def score_participants(
    participants: DataFrame,
    counters: DataFrame,
    penalty_credit: str = "taken",
    shot_term: str = "shots_on_target",
) -> DataFrame:
    """Attach counters (0 when none), ratios, contribution and performance."""
    counts = counters.select("match_id", "player_id", *ALL_COUNTERS)
    scored = participants.join(counts, ["match_id", "player_id"], "left").fillna(0, subset=ALL_COUNTERS)
    scored = with_ratios(scored, penalty_credit)
    c = F.col
    contrib = M.contribution(
        c("pass_acc"), c("duel_eff"), c("fkick_eff"), c("shots_on_target"), c("shots_eff"), c("weight"), shot_term
    )
    perf = M.performance(contrib, c("fouls"), c("own_goals"))
    return scored.withColumns({"contrib": contrib, "perf": perf})


def start_ratings(players: DataFrame) -> DataFrame:
    """Each rostered player's rating before any match: the roster value or 0.5."""
    return players.select("player_id", F.coalesce("rating", F.lit(M.NEUTRAL)).alias("start_rating"))


def fold_ratings(scored: DataFrame, starts: DataFrame, order_col: str) -> DataFrame:
    """Fold each player's performances, in `order_col` order, into ratings.

    Adds `match_no`, `rating_before` and `rating` to every row of `scored`.
    `starts` holds (`player_id`, `start_rating`). The rows of one player are
    gathered once, sorted by `order_col`, folded with `aggregate` (the same
    sequence of double operations as a loop) and unnested again, so no join
    back is needed. A player's rows are bounded by the matches they played.
    """
    payload = [c for c in scored.columns if c not in ("player_id", order_col)]
    rows = F.struct(F.col(order_col).alias("_o"), *[F.col(c) for c in payload])
    grouped = scored.groupBy("player_id").agg(F.sort_array(F.collect_list(rows)).alias("_h"))
    grouped = grouped.join(starts, "player_id", "left").withColumn(
        "_s", F.coalesce(F.col("start_rating"), F.lit(M.NEUTRAL))
    )

    def merge(acc, x):
        nxt = M.rating_step(acc["r"], x["perf"])
        return F.struct(nxt.alias("r"), F.concat(acc["out"], F.array(nxt)).alias("out"))

    zero = F.struct(F.col("_s").alias("r"), F.array().cast("array<double>").alias("out"))
    grouped = grouped.withColumn("_r", F.aggregate("_h", zero, merge, lambda acc: acc["out"]))

    def emit(x, i):
        before = F.when(i == 0, F.col("_s")).otherwise(F.get(F.col("_r"), i - 1))
        return F.struct(
            x["_o"].alias(order_col),
            *[x[c].alias(c) for c in payload],
            (i + 1).cast("int").alias("match_no"),
            before.alias("rating_before"),
            F.get(F.col("_r"), i).alias("rating"),
        )

    return grouped.select("player_id", F.inline(F.transform("_h", emit)))


def rating_change(ratings: DataFrame) -> DataFrame:
    """How much each rating moved in a match: `rating - rating_before`, unrounded."""
    return ratings.select(
        "match_id", "player_id", "rating_before", "rating", (F.col("rating") - F.col("rating_before")).alias("change")
    )


def latest_ratings(ratings: DataFrame, order_col: str) -> DataFrame:
    """Each rated player's current rating (after their last match) and match count."""
    return ratings.groupBy("player_id").agg(
        F.max_by("rating", order_col).alias("rating"), F.count(F.lit(1)).alias("matches")
    )
