"""The archive model: every derived table of the batch pipeline, built lazily
from the four archived tables and shared between queries.

    events -> clean events -> counters per (match, player)
    matches -> valid headers -> participants -> rated participants
    rated participants + counters -> scores -> ratings (materialized)
    ratings -> rating changes -> pairs -> chemistry;  ratings + counters -> profiles
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlens.operators import chemistry as CH
from pitchlens.operators import counters as CT
from pitchlens.operators import events as EV
from pitchlens.operators import headers as HD
from pitchlens.operators import profiles as PR
from pitchlens.operators import ratings as RT
from pitchlens.plans.storage import materialize
from pitchlens.sources import tables

MATCH_RATING_COLUMNS = [
    "match_id",
    "player_id",
    "team_id",
    "match_seq",
    *RT.SCORE_COLUMNS[:-3],
    "weight",
    "contrib",
    "perf",
    "rating_before",
    "rating",
]


class MatchArchive:
    """Derived tables of one archive folder, computed on first use.

    Options keep the rating rules configurable: `penalty_credit` ("taken" or
    "scored"), `shot_term` ("shots_on_target" or "shots_eff") and `sub_weight`
    ("minute" or "on_pitch").
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        penalty_credit: str = "taken",
        shot_term: str = "shots_on_target",
        sub_weight: str = "minute",
    ):
        self.spark = spark
        self.base_dir = base_dir
        self.penalty_credit = penalty_credit
        self.shot_term = shot_term
        self.sub_weight = sub_weight

    # -- inputs -------------------------------------------------------------
    @cached_property
    def players(self) -> DataFrame:
        return tables.read_players(self.spark, self.base_dir)

    @cached_property
    def teams(self) -> DataFrame:
        return tables.read_teams(self.spark, self.base_dir)

    @cached_property
    def matches(self) -> DataFrame:
        return tables.read_matches(self.spark, self.base_dir)

    @cached_property
    def events(self) -> DataFrame:
        return tables.read_match_events(self.spark, self.base_dir)

    # -- events ---------------------------------------------------------------
    @cached_property
    def clean_events(self) -> DataFrame:
        return EV.known_player_events(self.events, self.players)

    @cached_property
    def all_counters(self) -> DataFrame:
        """Counters of every (match, player) in the events, unrostered ones included.

        One pass over the events serves both the rostered counters and the
        match starts (the smallest seq of any row of the match).
        """
        return CT.match_player_counters(self.events)

    @cached_property
    def counters(self) -> DataFrame:
        return self._rostered(self.all_counters)

    def counters_of(self, kind: Column) -> DataFrame:
        """Rostered counters over the events for which `kind` holds; no others are shuffled."""
        return self._rostered(CT.match_player_counters(self.events.where(kind)))

    def _rostered(self, counters: DataFrame) -> DataFrame:
        roster = self.players.select("player_id").where(F.col("player_id").isNotNull())
        return counters.join(roster, "player_id", "left_semi")

    @cached_property
    def match_starts(self) -> DataFrame:
        return self.all_counters.groupBy("match_id").agg(
            F.min("first_seq").alias("match_seq"), F.max("last_seq").alias("last_seq")
        )

    def share_counters(self) -> None:
        """Materialize the per-(match, player) counters once for several consumers."""
        if not getattr(self, "_counters_shared", False):
            self.all_counters = materialize(self.all_counters)
            self._counters_shared = True

    # -- headers --------------------------------------------------------------
    @cached_property
    def headers(self) -> DataFrame:
        return HD.first_headers(self.matches)

    @cached_property
    def participants(self) -> DataFrame:
        return HD.match_participants(self.headers, self.players)

    @cached_property
    def rated_headers(self) -> DataFrame:
        """Valid headers of matches with at least one event row, with `match_seq`."""
        return self.headers.join(self.match_starts.select("match_id", "match_seq"), "match_id")

    @cached_property
    def rated_participants(self) -> DataFrame:
        return RT.rated_participants(self.rated_headers, self.players, self.sub_weight)

    @cached_property
    def scores(self) -> DataFrame:
        parts = self.rated_participants.select(
            "match_id", "player_id", "team_id", "match_seq", "weight", "on_minute", "off_minute", "minutes"
        )
        return RT.score_participants(parts, self.counters, self.penalty_credit, self.shot_term)

    # -- ratings --------------------------------------------------------------
    @cached_property
    def match_ratings(self) -> DataFrame:
        """One row per rated participant with every counter, ratio, score and rating.

        Materialized: chemistry, profiles and the reports all read it; the
        counters it is built from are materialized first, as profiles read
        them too.
        """
        self.share_counters()
        scored = self.scores.select(*[c for c in MATCH_RATING_COLUMNS if c not in ("rating_before", "rating")])
        folded = RT.fold_ratings(scored, RT.start_ratings(self.players), "match_seq")
        return materialize(folded.select(*MATCH_RATING_COLUMNS, "match_no"))

    @cached_property
    def changes(self) -> DataFrame:
        return self.match_ratings.select(
            "match_id", "team_id", "player_id", (F.col("rating") - F.col("rating_before")).alias("change")
        )

    @cached_property
    def chemistry(self) -> DataFrame:
        return CH.pair_chemistry(self.changes)

    @cached_property
    def profiles(self) -> DataFrame:
        return PR.career_profiles(self.players, self.counters, self.match_ratings, "match_seq")

    @cached_property
    def rated_entries(self) -> DataFrame:
        """(match_id, team_id) of every team entry of a rated match."""
        return HD.team_entries(self.rated_headers).select("match_id", "team_id")
