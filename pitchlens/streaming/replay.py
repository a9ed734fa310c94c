"""Replaying an archived season as a live feed, match after match."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlens.operators.feed_assembly import assemble_feed
from pitchlens.plans.archive import MatchArchive
from pitchlens.plans.storage import fresh_dir
from pitchlens.sources.feed_sink import LINES_PER_BATCH, store_feed, write_feed
from pitchlens.streaming.live import LiveFeedJob, feed_source


def replay_season(archive: MatchArchive, lines_per_batch: int = LINES_PER_BATCH, files_per_batch: int | None = None) -> LiveFeedJob:
    """Write the archive as a feed, and let a live job rate it from the stream.

    Each match is rated when the next one is announced. How many lines a batch has changes
    how soon results appear, not what they are.
    """
    spark = archive.spark
    path = fresh_dir(spark, "replayed_feed")
    files = write_feed(store_feed(assemble_feed(archive.events, archive.matches)), path, lines_per_batch, files_per_batch)
    job = LiveFeedJob(
        spark, archive.players, fresh_dir(spark, "replay"), archive.penalty_credit, archive.shot_term, archive.sub_weight
    )
    job.run_available(feed_source(spark, path, max_files_per_trigger=files))
    return job


def replayed_ratings(job: LiveFeedJob) -> DataFrame:
    """Each participant's rating per match, with the feed positions of its header and of the one that closed it."""
    closes = job.match_close().select("match_id", F.col("closed_by_seq").alias("closed_by_pos"))
    return job.match_ratings().join(closes, "match_id").select(
        "match_id", "player_id", "team_id", F.col("header_seq").alias("header_pos"), "closed_by_pos", "perf", "rating_before", "rating"
    )


def archive_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    return replayed_ratings(replay_season(MatchArchive(spark, base_dir)))
