"""Readers for the archived tables, always with fixed schemas.

Each reader takes the folder that holds the tables and returns a lazy
DataFrame; Catalyst prunes columns and pushes filters into the Parquet scan,
so callers should select only what they use.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlens import schemas

TABLE_SCHEMAS = {
    "players": schemas.PLAYERS,
    "teams": schemas.TEAMS,
    "matches": schemas.MATCHES,
    "match_events": schemas.MATCH_EVENTS,
    "feed_lines": schemas.FEED_LINES,
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table `name` under `base_dir` (a `<name>.parquet` file or folder)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of the known tables with its fixed schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_players(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "players")


def read_teams(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "teams")


def read_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "matches")


def read_match_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "match_events")


def read_feed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "feed_lines")


def teams_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The teams table with id and name unchanged (null and padded names kept)."""
    return read_teams(spark, base_dir).select("team_id", "name")


def archive_events_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The event archive, every row kept (repeated deliveries included), seq intact."""
    return read_match_events(spark, base_dir)


def write_event_archive(events: DataFrame, path: str, files_per_write: int | None = None) -> None:
    """Write the event archive as a Parquet table that keeps `seq`.

    Rows are range-partitioned and sorted by `seq`, so each file covers a
    narrow `seq` range and a filter on `seq` skips whole files and row groups
    by their min/max statistics. Copies of an event are kept, as delivered.
    """
    parts = files_per_write or events.sparkSession.conf.get("spark.sql.shuffle.partitions")
    (
        events.repartitionByRange(int(parts), F.col("seq"))
        .sortWithinPartitions("seq")
        .write.mode("overwrite")
        .parquet(path)
    )
