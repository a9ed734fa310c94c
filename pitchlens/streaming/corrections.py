"""Rating live matches again with the events that arrived after they were closed.

A late event changes its match's performances and, through them, the players' ratings in all
later matches. Matches before the first one with a late event keep their live ratings; the
others are rated anew in header order. The corrected ratings and pair chemistry are stored
beside the live ones and take their place in `current_ratings` and `current_pairs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlens.functions import metrics as M
from pitchlens.operators import chemistry as CH
from pitchlens.streaming.live import PAIR_STATE, RATING_COLUMNS, LiveFeedJob

CORRECTED = "corrected"


def _is_current(job: LiveFeedJob) -> bool:
    marker = job.read_one("corrected_marker")
    return marker is not None and marker.first()["last_batch"] == job.last_batch()


def correct_ratings(job: LiveFeedJob) -> bool:
    """Store corrected ratings and pairs for all lines that `job` has read; whether that was still to do."""
    if _is_current(job):
        return False
    spark, headers = job.spark, job.headers()
    counts = job.event_counts()
    late = counts.where("late > 0").select("match_id")
    changed = headers.join(late, "match_id", "left_semi").agg(F.min("seq")).first()[0]
    live, steps = job.match_ratings(), job.chemistry_steps()
    if changed is not None:
        again = headers.where(F.col("seq") >= changed)
        rated = counts.groupBy("match_id").agg(F.sum("n_ids").alias("n")).where("n > 0")
        live = live.where(F.col("header_seq") < changed)
        steps = steps.join(again.select("match_id"), "match_id", "left_anti")
        before = live.groupBy("player_id").agg(F.max_by("rating", "header_seq").alias("then"))
        prev = job.profiles.start.select("player_id", "rating").join(before, "player_id", "left")
        prev = prev.select("player_id", F.coalesce("then", "rating").alias("rating"))
        new = again.join(rated.select("match_id"), "match_id", "left_semi")
        ratings, new_steps = job.fold(new, job.match_metrics(), prev, CORRECTED)
        live, steps = live.unionByName(ratings), steps.unionByName(new_steps)
    live.write.mode("overwrite").parquet(job.path("corrected_ratings"))
    start = job.pairs.start.select("p1", "p2", (F.col("chemistry") - M.NEUTRAL).alias("moved"), *PAIR_STATE[3:])
    pairs = start.unionByName(CH.summed_steps(steps)).groupBy("p1", "p2").agg(
        (F.lit(M.NEUTRAL) + F.sum("moved")).alias("chemistry"), *[F.sum(c).alias(c) for c in PAIR_STATE[3:]]
    )
    pairs.write.mode("overwrite").parquet(job.path("corrected_pairs"))
    marker = spark.createDataFrame([(job.last_batch(),)], "last_batch long")
    marker.write.mode("overwrite").parquet(job.path("corrected_marker"))
    return True


def current_ratings(job: LiveFeedJob) -> DataFrame:
    """The corrected ratings if they cover all lines read, otherwise the live ones."""
    return (job.read_one("corrected_ratings") if _is_current(job) else job.match_ratings()).select(*RATING_COLUMNS)


def current_pairs(job: LiveFeedJob) -> DataFrame:
    """Pair chemistry after the corrected ratings if they cover all lines read, otherwise the live one."""
    return CH.mirror_pairs(job.read_one("corrected_pairs")) if _is_current(job) else job.pair_chemistry()


def compared_ratings(job: LiveFeedJob) -> DataFrame:
    """Each current rating with the live one and the player's late events in the match."""
    late = job.event_counts().select("match_id", "player_id", F.col("late").alias("late_events"))
    live = job.match_ratings().select("match_id", "player_id", F.col("rating").alias("live_rating"))
    rows = current_ratings(job).join(late, ["match_id", "player_id"], "left").join(live, ["match_id", "player_id"], "left")
    return rows.fillna(0, "late_events").select(
        "match_id", "player_id", "team_id", "late_events", "perf", "rating_before", "rating", "live_rating"
    )
