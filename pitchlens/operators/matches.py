"""Match-level views of the archive: boundaries, rating order, and audits of
headers and events that do not line up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlens.operators.events import distinct_events
from pitchlens.operators.headers import first_headers
from pitchlens.operators.ordering import with_neighbors


def match_starts(events: DataFrame) -> DataFrame:
    """Per match present in the events: `match_seq` (smallest seq) and `last_seq`.

    A two-column aggregate with partial aggregation; the matches rank by
    `match_seq`, which is the rating order.
    """
    return events.groupBy("match_id").agg(
        F.min("seq").alias("match_seq"), F.max("seq").alias("last_seq")
    )


def match_boundaries(events: DataFrame, matches: DataFrame) -> DataFrame:
    """Where each match starts and ends in the archive, its distinct events,
    whether it has a header, and how many of its events arrived late: after the
    start of the match that starts next.
    """
    starts = with_neighbors(match_starts(events), "match_seq", ["match_seq"]).withColumnRenamed(
        "next_match_seq", "next_start"
    )
    uniq = distinct_events(events.select("event_uid", "match_id", "seq"))
    per_match = (
        uniq.join(starts.select("match_id", "next_start"), "match_id")
        .groupBy("match_id")
        .agg(
            F.count(F.lit(1)).alias("n_events"),
            F.count_if(F.col("next_start").isNotNull() & (F.col("seq") > F.col("next_start"))).alias("late_events"),
        )
    )
    headed = matches.select("match_id").distinct().withColumn("has_header", F.lit(True))
    return (
        starts.join(per_match, "match_id")
        .join(headed, "match_id", "left")
        .select(
            "match_id",
            "match_seq",
            "last_seq",
            "n_events",
            F.coalesce("has_header", F.lit(False)).alias("has_header"),
            "late_events",
        )
    )


def rated_matches(events: DataFrame, matches: DataFrame) -> DataFrame:
    """Matches that get rated: a valid header and at least one event row.

    Returns the header row with `match_seq` added.
    """
    return first_headers(matches).join(match_starts(events).select("match_id", "match_seq"), "match_id")


def event_match_header(events: DataFrame, matches: DataFrame) -> DataFrame:
    """Each distinct event with its match's valid header fields (null without one)."""
    headers = first_headers(matches).select(
        "match_id",
        F.col("seq").alias("header_seq"),
        "date_utc",
        "gameweek",
        "status",
        F.array_sort(F.transform(F.map_values("teams_data"), lambda e: e["team_id"])).alias("team_ids"),
    )
    return distinct_events(events.select("event_uid", "match_id")).join(headers, "match_id", "left").select(
        "event_uid", "match_id", "header_seq", "date_utc", "gameweek", "status", "team_ids"
    )


def event_type_mix(events: DataFrame) -> DataFrame:
    """Per match and event type: distinct events, unattributed ones, distinct players."""
    uniq = distinct_events(events.select("event_uid", "match_id", "event_id", "player_id"))
    return uniq.groupBy("match_id", "event_id").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(F.col("player_id") == 0).alias("unattributed"),
        F.count_distinct(F.when(F.col("player_id") != 0, F.col("player_id"))).alias("n_players"),
    )


def orphan_events(events: DataFrame, matches: DataFrame) -> DataFrame:
    """Matches whose events arrived without any header."""
    uniq = distinct_events(events.select("event_uid", "match_id", "player_id", "seq"))
    return (
        uniq.join(matches.select("match_id"), "match_id", "left_anti")
        .groupBy("match_id")
        .agg(
            F.count(F.lit(1)).alias("n_events"),
            F.count_distinct(F.when(F.col("player_id") != 0, F.col("player_id"))).alias("n_players"),
            F.min("seq").alias("first_seq"),
        )
    )


def headers_without_events(events: DataFrame, matches: DataFrame) -> DataFrame:
    """Valid headers that no event refers to, such as postponed matches."""
    return (
        first_headers(matches)
        .join(events.select("match_id"), "match_id", "left_anti")
        .select("match_id", F.col("seq").alias("header_seq"), "status", "date_utc")
    )


def repeated_event_deliveries(events: DataFrame) -> DataFrame:
    """Events delivered more than once, with their number of copies."""
    return (
        events.groupBy("event_uid")
        .agg(F.count(F.lit(1)).alias("copies"), F.first("match_id").alias("match_id"))
        .where(F.col("copies") >= 2)
        .select("event_uid", "match_id", "copies")
    )
