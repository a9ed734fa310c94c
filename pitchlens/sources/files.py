"""Readers for the exported file formats: roster and teams as CSV, and event or
match archives as JSON arrays in the live feed's record format.

All use fixed schemas. CSV columns are bound by position after the header
line; the roster file may stop after the nine attribute columns, in which
case the career statistics read as null (and default as usual).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchlens import schemas
from pitchlens.streaming import feed as FD

# Roster CSV columns in file order: nine attributes, the id, then statistics.
ROSTER_CSV_COLUMNS = [
    ("name", T.StringType()),
    ("birthArea", T.StringType()),
    ("birthDate", T.TimestampType()),
    ("foot", T.StringType()),
    ("role", T.StringType()),
    ("height", T.IntegerType()),
    ("passportArea", T.StringType()),
    ("weight", T.IntegerType()),
    ("Id", T.LongType()),
    ("fouls", T.LongType()),
    ("goals", T.LongType()),
    ("owngoals", T.LongType()),
    ("pass_acc", T.DoubleType()),
    ("num_acc_normal_pass", T.LongType()),
    ("num_acc_key_pass", T.LongType()),
    ("num_normal_pass", T.LongType()),
    ("num_key_pass", T.LongType()),
    ("duel_eff", T.DoubleType()),
    ("shots_on_target", T.LongType()),
    ("rating", T.DoubleType()),
]
ROSTER_CSV = T.StructType([T.StructField(n, t) for n, t in ROSTER_CSV_COLUMNS])
TEAMS_CSV = T.StructType([T.StructField("name", T.StringType()), T.StructField("Id", T.LongType())])


def read_players_csv(spark: SparkSession, path: str) -> DataFrame:
    """The roster from a CSV file with a header, in the `players` table layout."""
    raw = spark.read.schema(ROSTER_CSV).option("header", True).option("mode", "PERMISSIVE").csv(path)
    renamed = {
        "Id": "player_id",
        "birthArea": "birth_area",
        "birthDate": "birth_date",
        "passportArea": "passport_area",
    }
    return raw.select(*[F.col(n).alias(renamed.get(n, n)) for n, _ in ROSTER_CSV_COLUMNS]).select(
        *schemas.PROFILE_COLUMNS
    )


def read_teams_csv(spark: SparkSession, path: str) -> DataFrame:
    """Teams from a CSV file with a header (`name`, `Id`), as (`team_id`, `name`)."""
    raw = spark.read.schema(TEAMS_CSV).option("header", True).csv(path)
    return raw.select(F.col("Id").alias("team_id"), "name")


def _json_records(spark: SparkSession, path: str) -> DataFrame:
    """(`seq`, `value`, `r`, `kind`) rows: each line of the files, parsed as a feed record.

    `seq` rises in line order within a file. Lines are split over tasks, so an
    archive of any size can be read.
    """
    return FD.parse_feed(spark.read.text(path).select((F.monotonically_increasing_id() + 1).alias("seq"), "value"))


def read_event_archive_json(spark: SparkSession, path: str) -> DataFrame:
    """An event archive (JSON lines of feed event records) in the `match_events` layout."""
    events = FD.feed_events(_json_records(spark, path))
    return events.select(
        *[
            F.col(f.name) if f.name in events.columns else F.lit(None).cast(f.dataType).alias(f.name)
            for f in schemas.MATCH_EVENTS.fields
        ]
    )


def read_match_archive_json(spark: SparkSession, path: str) -> DataFrame:
    """A match archive (JSON lines of feed header records) in the `matches` layout."""
    return FD.feed_headers(_json_records(spark, path))
