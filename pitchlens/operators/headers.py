"""Match headers: the valid header per match, team entries, substitutions,
participants and playing time.

A match may be announced more than once; the header with the smallest `seq`
is the valid one. Headers are one row per match, far smaller than events, and
each header's lineup and substitutions are arrays inside that row, so the
operators here unnest with generators instead of joining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlens.functions import metrics as M


def first_headers(matches: DataFrame) -> DataFrame:
    """The valid header of each match: its row with the smallest `seq`.

    `row_number() == 1` lets Spark insert a partial per-task top-1 before the
    shuffle on `match_id` (window group limit), so later duplicates are
    dropped map-side.
    """
    w = Window.partitionBy("match_id").orderBy(F.col("seq").asc())
    return matches.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def team_entries(headers: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per team entry of each header: team id, side, lineup ids and substitutions.

    Columns named in `keep` are carried through from the header row.
    """
    return headers.select(
        "match_id",
        F.col("seq").alias("header_seq"),
        *keep,
        F.explode("teams_data").alias("team_key", "entry"),
    ).select(
        "match_id",
        "header_seq",
        *keep,
        F.col("entry.team_id").alias("team_id"),
        F.col("entry.side").alias("side"),
        F.transform(F.col("entry.formation.lineup"), lambda p: p["player_id"]).alias("lineup_ids"),
        F.col("entry.formation.substitutions").alias("subs"),
    )


def substitutions(headers: DataFrame) -> DataFrame:
    """One row per substitution of each team entry, with its 0-based list position."""
    return team_entries(headers).select(
        "match_id", "team_id", F.posexplode("subs").alias("pos", "sub")
    ).select(
        "match_id",
        "team_id",
        F.col("pos").cast("int").alias("pos"),
        F.col("sub.player_in").alias("player_in"),
        F.col("sub.player_out").alias("player_out"),
        F.col("sub.minute").alias("minute"),
    )


def _ids_or_empty(arr):
    return F.coalesce(arr, F.array().cast("array<bigint>"))


def _participant_ids(lineup_ids, subs):
    """Distinct non-null ids among starters and everyone substituted in or out."""
    ins = F.transform(subs, lambda s: s["player_in"])
    outs = F.transform(subs, lambda s: s["player_out"])
    ids = F.concat(_ids_or_empty(lineup_ids), _ids_or_empty(ins), _ids_or_empty(outs))
    return F.array_distinct(F.filter(ids, lambda x: x.isNotNull()))


def participant_entries(headers: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per (match, team entry, participant) with the entry's arrays kept.

    Keeps `lineup_ids` and `subs` so that playing time is computed from the
    participant's own team list without a join.
    """
    return (
        team_entries(headers, keep)
        .withColumn("player_id", F.explode(_participant_ids(F.col("lineup_ids"), F.col("subs"))))
        .withColumn("started", F.coalesce(F.array_contains("lineup_ids", F.col("player_id")), F.lit(False)))
    )


def with_rostered(df: DataFrame, players: DataFrame) -> DataFrame:
    """Add `rostered`: whether the roster holds the row's `player_id`."""
    roster = players.select(F.col("player_id").alias("_rid")).where(F.col("_rid").isNotNull())
    return (
        df.join(roster, df["player_id"] == roster["_rid"], "left")
        .withColumn("rostered", F.col("_rid").isNotNull())
        .drop("_rid")
    )


def match_participants(headers: DataFrame, players: DataFrame) -> DataFrame:
    """Who took part in each match per team entry, whether they started and are rostered."""
    return with_rostered(
        participant_entries(headers).select("match_id", "team_id", "player_id", "started"), players
    ).select("match_id", "team_id", "player_id", "started", "rostered")


def unsubstituted_players(headers: DataFrame, players: DataFrame) -> DataFrame:
    """Participants that no substitution of the match's header names, in or out.

    The test spans both team entries of the header, so the match's
    substitutions are gathered per match (a few per header) before the join.
    """
    named = (
        substitutions(headers)
        .select("match_id", F.explode(F.array("player_in", "player_out")).alias("player_id"))
        .where(F.col("player_id").isNotNull())
        .distinct()
    )
    parts = match_participants(headers, players)
    return parts.join(named, ["match_id", "player_id"], "left_anti").select(
        "match_id", "team_id", "player_id", "rostered"
    )


def _last_minute(subs, player_id, which: str):
    """Minute of the last element of `subs` naming `player_id` in field(s) `which`."""

    def names(s):
        if which == "any":
            return (s["player_in"] == player_id) | (s["player_out"] == player_id)
        return s[which] == player_id

    hits = F.filter(F.coalesce(subs, F.array().cast(subs_type())), names)
    return F.try_element_at(F.transform(hits, lambda s: s["minute"]), F.lit(-1))


def subs_type() -> str:
    return "array<struct<player_in:bigint,player_out:bigint,minute:int>>"


def with_playing_time(participants: DataFrame, sub_weight: str = "minute") -> DataFrame:
    """Add playing time columns from each participant's own team list.

    `weight`: with `sub_weight="minute"`, minute / 90 of the last substitution
    naming the player in or out, else 1.05; with `"on_pitch"`, minutes on the
    pitch / 90. Also adds `on_minute`, `off_minute` and `minutes`.
    """
    pid, subs = F.col("player_id"), F.col("subs")
    named_minute = _last_minute(subs, pid, "any")
    on = F.coalesce(_last_minute(subs, pid, "player_in"), F.lit(0))
    off = F.coalesce(_last_minute(subs, pid, "player_out"), F.lit(int(M.MATCH_MINUTES)))
    minutes = F.greatest(F.lit(0), off - on)
    named = F.exists(
        F.coalesce(subs, F.array().cast(subs_type())),
        lambda s: (s["player_in"] == pid) | (s["player_out"] == pid),
    )
    by_minute = F.when(named, named_minute / F.lit(M.MATCH_MINUTES)).otherwise(F.lit(M.FULL_TIME_WEIGHT))
    if sub_weight == "minute":
        weight = by_minute
    elif sub_weight == "on_pitch":
        weight = minutes / F.lit(M.MATCH_MINUTES)
    else:
        raise ValueError("sub_weight must be 'minute' or 'on_pitch'")
    return participants.withColumns(
        {
            "on_minute": on.cast("int"),
            "off_minute": off.cast("int"),
            "minutes": minutes.cast("int"),
            "weight": weight.cast("double"),
        }
    )


def duplicate_headers(matches: DataFrame) -> DataFrame:
    """Matches announced more than once: which header is kept, which are dropped,
    and whether any dropped header's team data differs from the kept one.

    Team data is a map, which Spark cannot compare directly, so each header's
    entries are sorted by team key and compared as JSON text. Every header is
    compared with the kept one through a join on `match_id`, never by
    gathering a match's headers into one list.
    """
    canon = F.to_json(F.array_sort(F.map_entries("teams_data")))
    rows = matches.select("match_id", "seq", canon.alias("_td"))
    kept = first_headers(matches).select(
        "match_id", F.col("seq").alias("kept_seq"), canon.alias("_kept_td")
    )
    dropped = F.col("seq") != F.col("kept_seq")
    return (
        rows.join(kept, "match_id")
        .groupBy("match_id", "kept_seq")
        .agg(
            F.count(F.lit(1)).alias("n_headers"),
            F.sort_array(F.collect_list(F.when(dropped, F.col("seq")))).alias("dropped_seqs"),
            F.coalesce(F.bool_or(dropped & ~F.col("_td").eqNullSafe(F.col("_kept_td"))), F.lit(False)).alias(
                "lineup_differs"
            ),
        )
        .where(F.col("n_headers") >= 2)
        .select("match_id", "n_headers", "kept_seq", "dropped_seqs", "lineup_differs")
    )
