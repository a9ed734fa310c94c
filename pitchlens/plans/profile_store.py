"""A stored roster table that new matches are merged into.

The table lives in a folder of numbered versions. Applying matches writes the
merged roster as the next version, together with the ids of the matches it
applied and the players' cumulative duel counts (the roster keeps only the
duel ratio, and the ratio of a career needs the counts). A one-row entry in
the commit log is written last; readers take the newest committed version,
so a failed write leaves the previous one in place, and applying matches
that were already applied changes nothing.

With `with_pairs` the store keeps the chemistry of all pairs of players as well.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from pitchlens.functions import metrics as M
from pitchlens.operators import chemistry as CH
from pitchlens.operators import profiles as PR
from pitchlens.operators import ratings as RT
from pitchlens.operators.counters import match_player_counters
from pitchlens.operators.events import rostered_events
from pitchlens.plans.archive import MatchArchive
from pitchlens.plans.storage import is_missing, materialize

_DUELS = ["duels_won", "duels_neutral", "total_duels"]
_PAIRS_SCHEMA = T.StructType(
    [
        T.StructField("p1", T.LongType()),
        T.StructField("p2", T.LongType()),
        T.StructField("chemistry", T.DoubleType()),
        T.StructField("shared_matches", T.LongType()),
        T.StructField("teammate_matches", T.LongType()),
    ]
)
_COMMIT_SCHEMA = T.StructType([T.StructField("version", T.IntegerType())])


class ProfileStore:
    """Versioned roster table under `root`."""

    def __init__(self, spark: SparkSession, root: str, with_pairs: bool = False):
        self.spark = spark
        self.root = root
        self.with_pairs = with_pairs

    # -- layout ---------------------------------------------------------------
    def _path(self, part: str, version: int) -> str:
        return os.path.join(self.root, part, f"v={version:08d}")

    def versions(self) -> list[int]:
        """Complete versions: those recorded in the commit log, written last."""
        try:
            log = self.spark.read.schema(_COMMIT_SCHEMA).parquet(os.path.join(self.root, "commits"))
            return sorted(r["version"] for r in log.select("version").distinct().collect())
        except AnalysisException as error:
            if not is_missing(error):
                raise
            return []

    def latest(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    # -- reads -------------------------------------------------------------------
    def current(self) -> DataFrame:
        """The roster table as of the newest complete version."""
        v = self.latest()
        if v is None:
            raise RuntimeError(f"no profile table under {self.root}")
        return self.spark.read.parquet(self._path("profiles", v))

    def applied_matches(self) -> DataFrame:
        """Ids of every match merged so far."""
        vs = self.versions()
        schema = T.StructType([T.StructField("match_id", T.LongType())])
        if not vs:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[self._path("applied", v) for v in vs])

    def duels(self) -> DataFrame:
        """The duels that each player's duel ratio is made of."""
        return self.spark.read.parquet(self._path("duels", self.latest()))

    def pairs(self) -> DataFrame:
        """Chemistry and meetings of every unordered pair (p1 < p2) that met."""
        return self.spark.read.schema(_PAIRS_SCHEMA).parquet(self._path("pairs", self.latest()))

    # -- writes -------------------------------------------------------------------
    def commit(self, version: int, profiles: DataFrame, duels: DataFrame, applied: DataFrame, pairs: DataFrame | None) -> None:
        """Store the next version: the whole tables, and the ids of the matches that it adds."""
        profiles.write.mode("overwrite").parquet(self._path("profiles", version))
        duels.write.mode("overwrite").parquet(self._path("duels", version))
        applied.write.mode("overwrite").parquet(self._path("applied", version))
        if pairs is not None:
            pairs.write.mode("overwrite").parquet(self._path("pairs", version))
        entry = self.spark.createDataFrame([(version,)], _COMMIT_SCHEMA)
        entry.write.mode("overwrite").parquet(self._path("commits", version))

    def initialize(self, players: DataFrame) -> None:
        """Store the roster, statistics defaulted, as version 0 if the table is empty."""
        if self.latest() is not None:
            return
        empty = self.spark.createDataFrame([], T.StructType([T.StructField("match_id", T.LongType())]))
        duels = players.select("player_id", *[F.lit(0).cast("long").alias(c) for c in _DUELS])
        pairs = self.spark.createDataFrame([], _PAIRS_SCHEMA) if self.with_pairs else None
        self.commit(0, PR.profile_defaults(players), duels, empty, pairs)

    def apply(self, archive: MatchArchive) -> bool:
        """Merge the archive's matches that were not applied before; returns whether any were.

        Counters of every new match count, rated or not; ratings fold forward
        from each player's stored rating over the new rated matches in match
        order. Players without new events keep their row.
        """
        base = self.latest()
        if base is None:
            raise RuntimeError("initialize the store before applying matches")
        new = archive.events.select("match_id").distinct().join(self.applied_matches(), "match_id", "left_anti")
        if new.isEmpty():
            return False
        stored = self.current()

        events = archive.events.join(new, "match_id", "left_semi")
        counters = match_player_counters(rostered_events(events, stored))
        totals = PR.career_totals(counters)
        duels = (
            self.duels()
            .join(totals.select("player_id", *[F.col(c).alias(f"_n_{c}") for c in _DUELS]), "player_id", "left")
            .select("player_id", *[(F.col(c) + F.coalesce(F.col(f"_n_{c}"), F.lit(0))).alias(c) for c in _DUELS])
        )
        cumulative = totals.drop(*_DUELS).join(duels, "player_id", "inner")

        rated = archive.rated_headers.join(new, "match_id", "left_semi")
        parts = RT.rated_participants(rated, stored, archive.sub_weight).select(
            "match_id", "player_id", "team_id", "match_seq", "weight"
        )
        scored = RT.score_participants(parts, counters, archive.penalty_credit, archive.shot_term)
        starts = stored.select("player_id", F.col("rating").alias("start_rating"))
        folded = RT.fold_ratings(scored.select("match_id", "player_id", "team_id", "match_seq", "perf"), starts, "match_seq")
        if self.with_pairs:
            folded = materialize(folded)
        current = folded.groupBy("player_id").agg(F.max_by("rating", "match_seq").alias("rating"))

        merged = PR.apply_to_profile(stored, cumulative, current)
        self.commit(base + 1, merged, duels, new, self._moved_pairs(folded) if self.with_pairs else None)
        return True

    def _moved_pairs(self, ratings: DataFrame) -> DataFrame:
        """The stored pairs after the newly rated matches."""
        changes = ratings.select("match_id", "team_id", "player_id", (F.col("rating") - F.col("rating_before")).alias("change"))
        moved = CH.summed_steps(CH.chemistry_steps(CH.pair_rating_changes(changes, unordered=True)))
        was = self.pairs().withColumn("moved", F.col("chemistry") - M.NEUTRAL).drop("chemistry")
        counts = ["shared_matches", "teammate_matches"]
        return was.unionByName(moved).groupBy("p1", "p2").agg(
            (F.lit(M.NEUTRAL) + F.sum("moved")).alias("chemistry"), *[F.sum(c).alias(c) for c in counts]
        )
