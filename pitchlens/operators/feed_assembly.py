"""Turning the archives back into a live feed: JSON lines in the feed's format,
in feed order, each valid header just before its match's first event.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlens.operators.events import distinct_events
from pitchlens.operators.headers import first_headers
from pitchlens.operators.ordering import range_of, without_copies

# Keep explicit nulls, so a parsed line gives null rather than a missing key.
JSON_OPTIONS = {"ignoreNullFields": "false"}


def event_json(events: DataFrame) -> Column:
    """An event row as one feed JSON object."""
    return F.to_json(
        F.struct(
            F.col("event_uid").alias("id"),
            F.col("event_id").alias("eventId"),
            F.col("sub_event_id").alias("subEventId"),
            F.col("player_id").alias("playerId"),
            F.col("match_id").alias("matchId"),
            F.col("team_id").alias("teamId"),
            F.col("event_name").alias("eventName"),
            F.col("sub_event_name").alias("subEventName"),
            F.col("match_period").alias("matchPeriod"),
            F.col("event_sec").alias("eventSec"),
            F.col("tags").alias("tags"),
        ),
        JSON_OPTIONS,
    )


def _utc_text(ts: Column) -> Column:
    """A timestamp as UTC wall-clock text, whatever the session time zone."""
    seconds = F.make_dt_interval(secs=(F.unix_micros(ts) / 1_000_000).cast("decimal(18,6)"))
    return F.substring((F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + seconds).cast("string"), 1, 19)


def _feed_entry(v: Column) -> Column:
    f = v["formation"]
    refs = F.transform(f["lineup"], lambda p: F.struct(p["player_id"].alias("playerId")))
    bench = F.transform(f["bench"], lambda p: F.struct(p["player_id"].alias("playerId")))
    subs = F.transform(
        f["substitutions"],
        lambda s: F.struct(
            s["player_in"].alias("playerIn"), s["player_out"].alias("playerOut"), s["minute"].alias("minute")
        ),
    )
    return F.struct(
        v["side"].alias("side"),
        v["team_id"].alias("teamId"),
        F.struct(bench.alias("bench"), refs.alias("lineup"), subs.alias("substitutions")).alias("formation"),
    )


def header_json() -> Column:
    """A header row as one feed JSON object."""
    return F.to_json(
        F.struct(
            F.col("match_id").alias("wyId"),
            F.col("status").alias("status"),
            _utc_text(F.col("date_utc")).alias("dateutc"),
            F.transform_values("teams_data", lambda k, v: _feed_entry(v)).alias("teamsData"),
        ),
        JSON_OPTIONS,
    )


def feed_serialize(events: DataFrame, matches: DataFrame) -> DataFrame:
    """Distinct events and valid headers as feed JSON lines, keyed by kind and record id."""
    ev = distinct_events(events).select(
        F.lit("event").alias("kind"), F.col("event_uid").alias("record_id"), "match_id", event_json(events).alias("value")
    )
    hd = first_headers(matches).select(
        F.lit("header").alias("kind"), F.col("seq").alias("record_id"), "match_id", header_json().alias("value")
    )
    return ev.unionByName(hd)


def assemble_feed(events: DataFrame, matches: DataFrame) -> DataFrame:
    """The archives as one ordered feed with 1-based `feed_pos`.

    Events (one row per event id) keep their `seq` order, late ones included;
    each match with events and a header gets its valid header once, just
    before its smallest-seq event. Positions come from a running count over
    the order key 2 * seq (+1 for events), computed range by range so no
    single task holds the whole feed. Copies of an event share their `seq` and so
    their range: the shuffle by range serves to drop them as well.
    """
    ev = events.select(
        (F.col("seq") * 2 + 1).alias("_k"),
        F.lit("event").alias("kind"),
        "match_id",
        "event_uid",
        F.lit(None).cast("bigint").alias("header_seq"),
        event_json(events).alias("value"),
    )
    starts = events.groupBy("match_id").agg(F.min("seq").alias("_first_seq"))
    hd = first_headers(matches).join(starts, "match_id").select(
        (F.col("_first_seq") * 2).alias("_k"),
        F.lit("header").alias("kind"),
        "match_id",
        F.lit(None).cast("bigint").alias("event_uid"),
        F.col("seq").alias("header_seq"),
        header_json().alias("value"),
    )
    lines = ev.unionByName(hd)
    place = range_of(lines, "_k", events.select((F.col("seq") * 2 + 1).alias("_k")))
    lines = without_copies(lines.withColumn("_r", F.lit(0) if place is None else place), ["_r"], ["_k", "event_uid"])
    # A few ranges per shuffle partition: numbering them in one task is bounded.
    sizes = lines.groupBy("_r").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_r", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = F.count(F.lit(1)).over(Window.partitionBy("_r").orderBy("_k"))
    return lines.withColumn("_within", within).join(F.broadcast(offsets), "_r").select(
        (F.col("_offset") + F.col("_within")).alias("feed_pos"), "kind", "match_id", "event_uid", "header_seq", "value"
    )
