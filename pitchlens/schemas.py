"""Fixed schemas of the input tables and of the live feed's JSON records.

Tables are always read with these schemas, never inferred, so a file with an
unexpected layout fails at the scan instead of producing silently wrong types.
"""

from pyspark.sql import types as T

PLAYERS = T.StructType(
    [
        T.StructField("player_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("birth_area", T.StringType()),
        T.StructField("birth_date", T.TimestampType()),
        T.StructField("foot", T.StringType()),
        T.StructField("role", T.StringType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("passport_area", T.StringType()),
        T.StructField("weight", T.IntegerType()),
        T.StructField("fouls", T.LongType()),
        T.StructField("goals", T.LongType()),
        T.StructField("owngoals", T.LongType()),
        T.StructField("pass_acc", T.DoubleType()),
        T.StructField("num_acc_normal_pass", T.LongType()),
        T.StructField("num_acc_key_pass", T.LongType()),
        T.StructField("num_normal_pass", T.LongType()),
        T.StructField("num_key_pass", T.LongType()),
        T.StructField("duel_eff", T.DoubleType()),
        T.StructField("shots_on_target", T.LongType()),
        T.StructField("rating", T.DoubleType()),
    ]
)

# Career statistics carried by the roster, in profile order.
PROFILE_COUNTERS = [
    "fouls",
    "goals",
    "owngoals",
    "num_acc_normal_pass",
    "num_acc_key_pass",
    "num_normal_pass",
    "num_key_pass",
    "shots_on_target",
]
PROFILE_COLUMNS = [f.name for f in PLAYERS.fields]

TEAMS = T.StructType(
    [
        T.StructField("team_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("area", T.StringType()),
        T.StructField("city", T.StringType()),
    ]
)

PLAYER_REF = T.StructType([T.StructField("player_id", T.LongType())])
SUBSTITUTION = T.StructType(
    [
        T.StructField("player_in", T.LongType()),
        T.StructField("player_out", T.LongType()),
        T.StructField("minute", T.IntegerType()),
    ]
)
FORMATION = T.StructType(
    [
        T.StructField("bench", T.ArrayType(PLAYER_REF)),
        T.StructField("lineup", T.ArrayType(PLAYER_REF)),
        T.StructField("substitutions", T.ArrayType(SUBSTITUTION)),
    ]
)
TEAM_ENTRY = T.StructType(
    [
        T.StructField("side", T.StringType()),
        T.StructField("team_id", T.LongType()),
        T.StructField("formation", FORMATION),
    ]
)
MATCHES = T.StructType(
    [
        T.StructField("match_id", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("date_utc", T.TimestampType()),
        T.StructField("gameweek", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("teams_data", T.MapType(T.StringType(), TEAM_ENTRY)),
    ]
)

POSITION = T.StructType([T.StructField("y", T.IntegerType()), T.StructField("x", T.IntegerType())])
TAG = T.StructType([T.StructField("id", T.IntegerType())])
MATCH_EVENTS = T.StructType(
    [
        T.StructField("event_uid", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("match_id", T.LongType()),
        T.StructField("team_id", T.LongType()),
        T.StructField("player_id", T.LongType()),
        T.StructField("event_id", T.IntegerType()),
        T.StructField("sub_event_id", T.IntegerType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("sub_event_name", T.StringType()),
        T.StructField("match_period", T.StringType()),
        T.StructField("event_sec", T.DoubleType()),
        T.StructField("positions", T.ArrayType(POSITION)),
        T.StructField("tags", T.ArrayType(TAG)),
    ]
)

FEED_LINES = T.StructType([T.StructField("seq", T.LongType()), T.StructField("value", T.StringType())])

# One JSON schema covering both feed record kinds: an event or a match header.
# Keys follow the feed's camelCase names.
FEED_PLAYER_REF = T.StructType([T.StructField("playerId", T.LongType())])
FEED_SUBSTITUTION = T.StructType(
    [
        T.StructField("playerIn", T.LongType()),
        T.StructField("playerOut", T.LongType()),
        T.StructField("minute", T.IntegerType()),
    ]
)
FEED_TEAM_ENTRY = T.StructType(
    [
        T.StructField("side", T.StringType()),
        T.StructField("teamId", T.LongType()),
        T.StructField(
            "formation",
            T.StructType(
                [
                    T.StructField("bench", T.ArrayType(FEED_PLAYER_REF)),
                    T.StructField("lineup", T.ArrayType(FEED_PLAYER_REF)),
                    T.StructField("substitutions", T.ArrayType(FEED_SUBSTITUTION)),
                ]
            ),
        ),
    ]
)
FEED_RECORD = T.StructType(
    [
        # event fields
        T.StructField("id", T.LongType()),
        T.StructField("eventId", T.IntegerType()),
        T.StructField("subEventId", T.IntegerType()),
        T.StructField("playerId", T.LongType()),
        T.StructField("matchId", T.LongType()),
        T.StructField("teamId", T.LongType()),
        T.StructField("eventName", T.StringType()),
        T.StructField("subEventName", T.StringType()),
        T.StructField("matchPeriod", T.StringType()),
        T.StructField("eventSec", T.DoubleType()),
        T.StructField("tags", T.ArrayType(TAG)),
        # header fields
        T.StructField("wyId", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("dateutc", T.StringType()),
        T.StructField("teamsData", T.MapType(T.StringType(), FEED_TEAM_ENTRY)),
    ]
)
