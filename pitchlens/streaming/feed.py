"""Parsing and routing of live feed lines.

One fixed JSON schema covers both record kinds. A line is an event when it is
a JSON object with non-null integer eventId, matchId and playerId; a header
when it is an object without a non-null eventId and with a non-null integer
wyId; anything else is rejected. A mistyped nested value (such as
`"substitutions": "null"`) only nulls that value, so the header stays usable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchlens import schemas
from pitchlens.functions import tags as TG

EVENT = "event"
HEADER = "header"
JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_WHOLE = "line is whole"


def parse_feed(lines: DataFrame) -> DataFrame:
    """Add the parsed record `r` and `kind` (event, header or null for a reject)."""
    # The parser stops after the first value, so each line is read as one member of
    # an object: the member after it shows that the line held nothing more, and the
    # number of members that it held no others.
    schema = T.StructType([T.StructField("line", schemas.FEED_RECORD), T.StructField(_WHOLE, T.BooleanType())])
    wrapped = F.concat(F.lit('{"line":'), F.col("value"), F.lit(f',"{_WHOLE}":true}}'))
    parsed = lines.select("seq", "value", F.from_json(wrapped, schema, JSON_OPTIONS).alias("w"))
    alone = F.size(F.json_object_keys(wrapped)) == 2
    is_object = F.col("w")[_WHOLE] & F.col("value").rlike(r"^[ \t\r\n]*\{") & alone
    return classify(parsed.select("seq", "value", F.when(is_object, F.col("w.line")).alias("r")))


def classify(parsed: DataFrame) -> DataFrame:
    """Add `kind` to rows of a line `value` and its parsed record `r`: event, header or null."""
    is_event = (
        F.col("r.eventId").isNotNull() & F.col("r.matchId").isNotNull() & F.col("r.playerId").isNotNull()
    )
    # A mistyped eventId reads as null, but its line is no header.
    untyped = F.col("r.eventId").isNull() & F.col("r.wyId").isNotNull()
    is_header = F.when(untyped, F.get_json_object("value", "$.eventId").isNull())
    kind = F.when(is_event, F.lit(EVENT)).when(is_header, F.lit(HEADER))
    return parsed.withColumn("kind", kind)


def feed_events(parsed: DataFrame) -> DataFrame:
    """Valid event lines in the archive's column names, tags kept as objects."""
    r = F.col("r")
    return parsed.where(F.col("kind") == EVENT).select(
        "seq",
        r["id"].alias("event_uid"),
        r["matchId"].alias("match_id"),
        r["teamId"].alias("team_id"),
        r["playerId"].alias("player_id"),
        r["eventId"].alias("event_id"),
        r["subEventId"].alias("sub_event_id"),
        r["eventName"].alias("event_name"),
        r["subEventName"].alias("sub_event_name"),
        r["matchPeriod"].alias("match_period"),
        r["eventSec"].alias("event_sec"),
        r["tags"].alias("tags"),
    )


def _refs(arr):
    return F.transform(arr, lambda p: F.struct(p["playerId"].alias("player_id")))


def _team_entry(entry):
    formation = entry["formation"]
    subs = F.transform(
        formation["substitutions"],
        lambda s: F.struct(
            s["playerIn"].alias("player_in"), s["playerOut"].alias("player_out"), s["minute"].alias("minute")
        ),
    )
    return F.struct(
        entry["side"].alias("side"),
        entry["teamId"].alias("team_id"),
        F.struct(
            _refs(formation["bench"]).alias("bench"),
            _refs(formation["lineup"]).alias("lineup"),
            subs.alias("substitutions"),
        ).alias("formation"),
    )


def feed_headers(parsed: DataFrame) -> DataFrame:
    """Valid header lines in the archive's `matches` layout (`seq` is the line's).

    `dateutc` is UTC wall-clock text, read as such whatever the session time zone.
    """
    r = F.col("r")
    return parsed.where(F.col("kind") == HEADER).select(
        r["wyId"].alias("match_id"),
        "seq",
        F.to_timestamp(F.concat(r["dateutc"], F.lit(" +0000")), "yyyy-MM-dd HH:mm:ss Z").alias("date_utc"),
        F.lit(None).cast("int").alias("gameweek"),
        r["status"].alias("status"),
        F.transform_values(r["teamsData"], lambda k, v: _team_entry(v)).alias("teams_data"),
    )


def feed_rejects(parsed: DataFrame) -> DataFrame:
    """Lines that are neither a usable event nor a usable header, exactly as received."""
    return parsed.where(F.col("kind").isNull()).select("seq", "value")


def parsed_view(events: DataFrame, headers: DataFrame) -> DataFrame:
    """Routed lines, one row per valid line: kind, match id and the event's ids and tags."""
    ev = events.select(
        "seq",
        F.lit(EVENT).alias("kind"),
        "match_id",
        "event_uid",
        "event_id",
        "sub_event_id",
        "player_id",
        "team_id",
        TG.tag_ids(F.col("tags")).alias("tag_ids"),
    )
    hd = headers.select(
        "seq",
        F.lit(HEADER).alias("kind"),
        "match_id",
        F.lit(None).cast("bigint").alias("event_uid"),
        F.lit(None).cast("int").alias("event_id"),
        F.lit(None).cast("int").alias("sub_event_id"),
        F.lit(None).cast("bigint").alias("player_id"),
        F.lit(None).cast("bigint").alias("team_id"),
        F.lit(None).cast("array<int>").alias("tag_ids"),
    )
    return ev.unionByName(hd)
