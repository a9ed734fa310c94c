"""Queries over the live feed. Each takes (spark, base_dir) and returns a DataFrame.

`base_dir` holds the `players` roster and the `feed_lines` table. The feed is
read as a stream (Structured Streaming, available-now trigger) by the live
job, which writes its tables under a fresh folder below `spark.checkpoint.dir`
and is flushed when the input ends; each query reads the job's tables. All queries on
one folder share a job, which takes in what is new in the feed before each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchlens.plans.storage import fresh_dir, stored
from pitchlens.sources import tables
from pitchlens.streaming.corrections import compared_ratings, correct_ratings
from pitchlens.streaming.live import LiveFeedJob, exact_glob, feed_source

_JOBS: dict[tuple[str, str], tuple[LiveFeedJob, set]] = {}


def live_run(spark: SparkSession, base_dir: str) -> LiveFeedJob:
    """The live job over `base_dir`'s whole feed, up to date with the files there now.

    New files continue the job. If one that it has read was replaced, or the roster
    was, what it knows no longer holds and a new job starts.
    """
    def files(name: str) -> set:
        stamp = spark.read.parquet(tables.table_path(base_dir, name)).select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
        return {tuple(r) for r in stamp.distinct().collect()}

    key = (spark.sparkContext.applicationId, base_dir)
    roster, feed = files("players"), files("feed_lines")
    job, seen = _JOBS.get(key, (None, set()))
    if job is None or not seen <= roster | feed:
        job = LiveFeedJob(spark, tables.read_players(spark, base_dir), fresh_dir(spark, "live_feed"))
        seen = set()
    if seen != roster | feed:
        job.run_available(feed_source(spark, exact_glob(tables.table_path(base_dir, "feed_lines"))))
        _JOBS[key] = (job, roster | feed)
    return job


def feed_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    return live_run(spark, base_dir).feed_parse()


def feed_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    return live_run(spark, base_dir).feed_rejects()


def stream_match_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return live_run(spark, base_dir).match_metrics()


def stream_metric_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    return live_run(spark, base_dir).metric_updates()


def stream_match_close(spark: SparkSession, base_dir: str) -> DataFrame:
    return live_run(spark, base_dir).match_close()


def stream_match_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    return live_run(spark, base_dir).match_ratings()


def stream_pair_chemistry(spark: SparkSession, base_dir: str) -> DataFrame:
    return stored(live_run(spark, base_dir).pair_chemistry(), "live_pair_chemistry")


def stream_player_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return live_run(spark, base_dir).player_profiles()


def late_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return live_run(spark, base_dir).late_events()


def stream_batch_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    return live_run(spark, base_dir).batch_progress()


def live_match_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    return live_run(spark, base_dir).match_previews()


def live_rating_rebuild(spark: SparkSession, base_dir: str) -> DataFrame:
    """Corrects the live ratings by the events that came too late, and shows both."""
    job = live_run(spark, base_dir)
    correct_ratings(job)
    return compared_ratings(job)
