"""The live feed job: Structured Streaming with a `foreachBatch` sink.

Each micro-batch of feed lines is parsed once and routed. Everything the job
learns is written as the batch's own partition (`batch_id=N`) of a table
under the job's folder, with mode overwrite, so a retried batch replaces its
own output and never double counts; together with the streaming checkpoint a
restart after a stop neither loses nor repeats lines. A batch reads only
partitions of earlier batches, so its result does not depend on whether it
ran before.

Per batch:
1. quarantine rejected lines; log valid headers and events;
2. keep each event id only at its first delivery (smallest seq);
3. find the matches that are announced, and those that a header closes;
4. count the new events once per match and player, on time or late;
5. rate the closed matches in header order, and move the pairs' chemistry;
6. emit each pass's, duel's or free kick's career ratio, and look up the
   players that a header names as they stood when it arrived;
7. store the profiles and pairs that changed.

What a batch needs of the past stays small however long the feed runs: the
counters of matches that aren't closed, the one header that is still open, and
changed rows since the last whole table of profiles and pairs. Ids seen before
are looked up only in those earlier batches whose range of ids meets this one's.

When the input ends, `flush()` closes the match still open.
"""

from __future__ import annotations

import os
import time
from collections.abc import Callable

from pyspark.errors import AnalysisException, IllegalArgumentException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchlens import schemas
from pitchlens.functions import metrics as M
from pitchlens.operators import chemistry as CH
from pitchlens.operators import counters as CT
from pitchlens.operators import profiles as PR
from pitchlens.operators import ratings as RT
from pitchlens.operators.events import with_counter_flags
from pitchlens.operators.headers import first_headers
from pitchlens.operators.ordering import running_totals, with_neighbors
from pitchlens.plans.storage import is_missing
from pitchlens.streaming import feed as FD
from pitchlens.streaming import previews as PV
from pitchlens.streaming.state import StateTable

SIDE_COUNTERS = ["duels_won", "duels_neutral", "total_duels", "total_kicks", "effective_kicks", "penalties", "penalty_goals"]
MATCH_METRIC_COLUMNS = [
    "match_id",
    "player_id",
    *CT.PASS_COUNTERS,
    "pass_acc",
    *CT.DUEL_COUNTERS,
    "duel_eff",
    *CT.KICK_COUNTERS,
    "fkick_eff",
    *CT.SHOT_COUNTERS,
    "shots_eff",
    "fouls",
    "own_goals",
]
MATCH_COUNTERS = [c for c in MATCH_METRIC_COLUMNS[2:] if c not in ("pass_acc", "duel_eff", "fkick_eff", "shots_eff")]
RATING_COLUMNS = [c for c in MATCH_METRIC_COLUMNS[:2]] + ["team_id"] + MATCH_METRIC_COLUMNS[2:] + [
    "weight",
    "contrib",
    "perf",
    "rating_before",
    "rating",
    "header_seq",
]
PROFILE_STATE = [*schemas.PROFILE_COLUMNS, *SIDE_COUNTERS]
PAIR_STATE = ["p1", "p2", "chemistry", "shared_matches", "teammate_matches"]
FLUSH = "flush"
LINES_PER_TASK = 200_000
# Running sum -> flag that it counts, for the career ratios.
_CAREER_FLAGS = {
    "acc_normal": "f_acc_normal",
    "acc_key": "f_acc_key",
    "normal": "f_normal",
    "key": "f_key",
    "won": "f_won",
    "neutral": "f_neutral",
    "lost": "f_lost",
    "kicks": "f_kick",
    "eff": "f_eff_kick",
    "pen": "f_penalty",
    "pen_goal": "f_penalty_goal",
}
# What the career ratios need of a profile.
_CAREER_STATE = [
    *[f"num_{n}_pass" for n in ("acc_normal", "acc_key", "normal", "key")],
    "pass_acc",
    "duel_eff",
    *SIDE_COUNTERS,
]


def feed_source(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of feed lines (`seq`, `value`) from Parquet files landing under `path`.

    `path` is a folder or a glob; with `max_files_per_trigger`, each
    micro-batch takes at most that many new files, oldest first.
    """
    reader = spark.readStream.schema(schemas.FEED_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def exact_glob(path: str) -> str:
    """A glob matching exactly `path`: the file stream source needs a folder or a
    glob, and a table may be stored as a single Parquet file."""
    return f"{path[:-1]}[{path[-1]}]"


class LiveFeedJob:
    """Rates live matches from a feed stream; all state lives under `root`.

    `profiles` and `pairs` let it go on from an earlier season's state: one row per player
    (`PROFILE_STATE`) and per unordered pair (`PAIR_STATE`). Without them every player starts
    from the roster and every pair is new.

    `on_announced(headers, previews)` may turn each batch's new headers, and the players that
    they name as they stood then, into rows that are written as the headers arrive.
    """

    def __init__(
        self,
        spark: SparkSession,
        players: DataFrame,
        root: str,
        penalty_credit: str = "taken",
        shot_term: str = "shots_on_target",
        sub_weight: str = "minute",
        profiles: DataFrame | None = None,
        pairs: DataFrame | None = None,
        on_announced: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
    ):
        self.spark = spark
        self.players = players
        self.root = root
        self.penalty_credit = penalty_credit
        self.shot_term = shot_term
        self.sub_weight = sub_weight
        profiles = started_profiles(players) if profiles is None else profiles.select(*PROFILE_STATE)
        pairs = spark.createDataFrame([], _PAIRS_SCHEMA) if pairs is None else pairs.select(*PAIR_STATE)
        self.profiles = StateTable(spark, self.path("profiles"), profiles, ["player_id"])
        self.pairs = StateTable(spark, self.path("pairs"), pairs, ["p1", "p2"])
        self.on_announced = on_announced
        self._schemas: dict[str, T.StructType] = {}
        self._batches: dict[int, dict] | None = None

    # -- storage -------------------------------------------------------------------
    def path(self, name: str, batch_id: int | str | None = None) -> str:
        base = os.path.join(self.root, name)
        return base if batch_id is None else os.path.join(base, f"batch_id={batch_id}")

    def _write(self, name: str, df: DataFrame, batch_id) -> DataFrame:
        """Write `df` as the batch's partition of log `name` and read it back (lineage cut)."""
        target = self.path(name, batch_id)
        df.write.mode("overwrite").parquet(target)
        self._schemas[name] = df.schema
        return self.spark.read.schema(df.schema).parquet(target)

    def _read(self, name: str, keep_id: bool = False) -> DataFrame | None:
        """All numbered batch partitions of log `name` (not the flush), or None before any."""
        reader = self.spark.read.option("basePath", self.path(name))
        try:
            df = reader.parquet(self.path(name, "*[0-9]"))
        except (AnalysisException, IllegalArgumentException) as error:
            if not is_missing(error):
                raise
            return None
        return df if keep_id else df.drop("batch_id")

    def _read_flush(self, name: str) -> DataFrame | None:
        if not self._flush_current():
            return None
        try:
            return self.spark.read.parquet(self.path(name, FLUSH))
        except (AnalysisException, IllegalArgumentException) as error:
            if not is_missing(error):
                raise
            return None

    def finished(self, below: int | None = None) -> dict[int, dict]:
        """Number and summary of each finished batch, a few figures for each."""
        if self._batches is None:
            log = self._read("progress", keep_id=True)
            rows = [] if log is None else log.collect()
            self._batches = {r["batch_id"]: r.asDict(recursive=True) for r in rows}
        return {b: s for b, s in self._batches.items() if below is None or b < below}

    def last_batch(self) -> int | None:
        return max(self.finished(), default=None)

    def _flush_current(self) -> bool:
        marker = self.read_one("flush_marker")
        return marker is not None and marker.first()["last_batch"] == self.last_batch()

    def _earlier(self, name: str, column: str, span: dict | None, before: dict[int, dict]) -> DataFrame | None:
        """Rows of log `name` in batches `before` whose `column` may lie within `span`.

        Ids grow with time, so a batch meets few earlier ones, however many there are.
        """
        if span is None or span["low"] is None:
            return None
        spans = {b: s["spans"].get(name) for b, s in before.items()}
        near = [b for b, s in spans.items() if s and s["low"] is not None and s["low"] <= span["high"] and s["high"] >= span["low"]]
        if not near:
            return None
        reader = self.spark.read
        if name in self._schemas:
            reader = reader.schema(self._schemas[name])
        rows = reader.option("basePath", self.path(name)).parquet(*[self.path(name, b) for b in near])
        self._schemas.setdefault(name, rows.drop("batch_id").schema)
        return rows.where(F.col(column).between(span["low"], span["high"]))

    # -- helpers -----------------------------------------------------------------------
    def _roster(self) -> DataFrame:
        return self.players.select("player_id").where(F.col("player_id").isNotNull())

    # -- per batch ---------------------------------------------------------------------
    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Handle one micro-batch of feed lines (the `foreachBatch` function)."""
        started = time.time()
        before = self.finished(below=batch_id)
        # A micro-batch may come from a single file; parsing is spread over all cores, and over
        # more tasks the more lines there are.
        parts = max(self.spark.sparkContext.defaultParallelism, batch.count() // LINES_PER_TASK + 1)
        parsed = FD.parse_feed(batch.select("seq", "value").repartition(parts))
        # Stored, not cached: each reader below takes only the columns it needs.
        parsed = self._write("parsed", parsed.withColumn("value", F.when(F.col("kind").isNull(), F.col("value"))), batch_id)
        self._write("rejects", FD.feed_rejects(parsed), batch_id)
        headers = self._write("headers", FD.feed_headers(parsed), batch_id)
        events = self._write("events", FD.feed_events(parsed), batch_id)
        is_event = F.col("kind") == FD.EVENT
        stats = parsed.agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(is_event).alias("events"),
            F.count_if(F.col("kind") == FD.HEADER).alias("headers"),
            F.count_if(F.col("kind").isNull()).alias("rejects"),
            F.max(F.when(is_event, F.col("seq"))).alias("max_seq"),
            span_of(F.when(is_event, F.col("r.id"))).alias("first"),
            span_of(F.when(F.col("kind") == FD.HEADER, F.col("r.wyId"))).alias("announced"),
            span_of(F.when(is_event, F.col("r.matchId"))).alias("counters"),
        ).first().asDict(recursive=True)
        spans = {name: stats.pop(name) for name in ("first", "announced", "counters")}

        first = self._write("first", self._first_deliveries(events, spans["first"], before), batch_id)
        announced, closed, open_in, closures = None, None, before[max(before)]["open_in"] if before else None, 0
        if stats["headers"]:
            announced, closed, open_in = self._headers(headers, spans["announced"], batch_id, before, open_in)
            closing = closed.agg(F.count(F.lit(1)).alias("n"), span_of(F.col("match_id")).alias("span")).first()
            spans["closures"], closures = closing["span"].asDict(), closing["n"]

        counters = self._write("counters", self._counted(first, closed if closures else None, spans["counters"], before), batch_id)
        rostered = counters.join(self._roster(), "player_id", "left_semi")
        pending = self._pending(counters, before)
        prev = self.profiles.after(list(before))
        ratings, rated_after = self.spark.createDataFrame([], _RATINGS_SCHEMA), None
        steps = self.spark.createDataFrame([], _STEPS_SCHEMA)
        if closures:
            ratings, steps = self._rate(closed, pending, prev, batch_id)
            pending = pending.join(closed.select("match_id"), "match_id", "left_anti")
            rated_after = time.time() - started
        self._move_pairs(steps, batch_id, before)
        self._write("pending", pending, batch_id)
        self._write("match_metrics", self._changed_metrics(rostered, spans["counters"], before), batch_id)
        self._emit(first, announced, closed, ratings, steps, prev, batch_id, before)
        self.profiles.write(self._rolled(prev, rostered, ratings), batch_id, list(before))

        counts = counters.select("player_id", "n_events", F.lit(0).alias("rated")).unionByName(
            ratings.select("player_id", F.lit(0).cast("long").alias("n_events"), F.lit(1).alias("rated"))
        )
        rostered = self._roster().withColumn("rostered", F.lit(True))
        delivered, counted, n_rated = counts.join(rostered, "player_id", "left").agg(
            F.coalesce(F.sum("n_events"), F.lit(0)), F.coalesce(F.sum(F.when(F.col("rostered"), F.col("n_events"))), F.lit(0)), F.coalesce(F.sum("rated"), F.lit(0))
        ).first()
        summary = {
            "batch_id": batch_id,
            **stats,
            "first_deliveries": delivered,
            "counted_events": counted,
            "matches_closed": closures,
            "rating_rows": n_rated,
            "rating_latency_seconds": rated_after,
            "batch_seconds": time.time() - started,
            "open_in": open_in,
            "spans": spans | {"match_metrics": spans["counters"]},
        }
        self._write("progress", self.spark.createDataFrame([summary], _PROGRESS_SCHEMA).drop("batch_id"), batch_id)
        self._batches = self.finished() | {batch_id: summary}

    def _first_deliveries(self, events: DataFrame, span: dict, before: dict[int, dict]) -> DataFrame:
        """Events of this batch delivered for the first time, each at its smallest seq.

        Lines without an id cannot repeat an earlier one and are kept as they are.
        """
        w = Window.partitionBy("event_uid").orderBy("seq")
        with_id = events.where(F.col("event_uid").isNotNull())
        within = with_id.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
        earlier = self._earlier("first", "event_uid", span, before)
        if earlier is not None:
            within = within.join(earlier.select("event_uid"), "event_uid", "left_anti")
        return within.unionByName(events.where(F.col("event_uid").isNull())).select(*events.columns)

    def _headers(
        self, headers: DataFrame, span: dict, batch_id: int, before: dict[int, dict], open_in: int | None
    ) -> tuple[DataFrame, DataFrame, int]:
        """Headers that announce their match, matches closed in this batch, and where the open header is stored.

        A match closes at the first later valid header of another match; a repeated header
        of the same match closes nothing. So at most one match is open between batches.
        """
        announced = first_headers(headers)
        known = self._earlier("announced", "match_id", span, before)
        if known is not None:
            announced = announced.join(known.select("match_id"), "match_id", "left_anti")
        announced = self._write("announced", announced.select(*headers.columns), batch_id)
        waiting = announced
        if open_in is not None:
            waiting = waiting.unionByName(self.spark.read.schema(headers.schema).parquet(self.path("open", open_in)))
        # A header whose predecessor is of another match closes that match, if it is open.
        order = headers.select("seq", "match_id").unionByName(waiting.select("seq", "match_id")).distinct()
        after = with_neighbors(order, "seq", ["match_id"]).where(F.col("prev_match_id") != F.col("match_id"))
        closers = after.select(F.col("prev_match_id").alias("match_id"), F.col("seq").alias("closer"))
        closes = waiting.select("match_id", "seq").join(closers, "match_id").where(F.col("closer") > F.col("seq"))
        closes = closes.groupBy("match_id").agg(F.min("closer").alias("closed_by_seq"))
        waiting = self._write("waiting", waiting.join(closes, "match_id", "left"), batch_id)
        self._write("open", waiting.where("closed_by_seq is null").select(*headers.columns), batch_id)
        closed = waiting.where("closed_by_seq is not null")
        self._write("closures", closed.select("match_id", F.col("seq").alias("header_seq"), "closed_by_seq"), batch_id)
        return announced, closed, batch_id

    def _counted(self, first: DataFrame, closed: DataFrame | None, span: dict, before: dict[int, dict]) -> DataFrame:
        """Counters of this batch's events per match, player and whether they came before the match's close."""
        closes = self._earlier("closures", "match_id", span, before)
        parts = [c.select("match_id", "closed_by_seq") for c in (closes, closed) if c is not None]
        if parts:
            closes = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
            first = first.join(closes, "match_id", "left")
            on_time = F.col("closed_by_seq").isNull() | (F.col("seq") < F.col("closed_by_seq"))
        else:
            on_time = F.lit(True)
        counters = CT.match_player_counters(first.withColumn("on_time", on_time), deduplicate=False, also_by=("on_time",))
        return counters.select("match_id", "player_id", "on_time", *MATCH_COUNTERS, "n_events", "n_ids")

    def _pending(self, counters: DataFrame, before: dict[int, dict]) -> DataFrame:
        """Counters so far of all matches that were open before this batch or are new in it."""
        now = counters.where("on_time").drop("on_time")
        if not before:
            return now
        earlier = self.spark.read.schema(now.schema).parquet(self.path("pending", max(before)))
        return summed(now.unionByName(earlier), ["match_id", "player_id"], [*MATCH_COUNTERS, "n_events", "n_ids"])

    def _changed_metrics(self, rostered: DataFrame, span: dict, before: dict[int, dict]) -> DataFrame:
        """Counters and ratios so far of every (match, player) with a counted event in this batch."""
        keys = ["match_id", "player_id"]
        added = summed(rostered, keys, MATCH_COUNTERS)
        log = self._earlier("match_metrics", "match_id", span, before)
        if log is not None:
            last = F.max_by(F.struct(*MATCH_COUNTERS), "batch_id").alias("last")
            earlier = log.join(added.select(*keys), keys, "left_semi").groupBy(*keys).agg(last).select(*keys, "last.*")
            added = summed(added.unionByName(earlier), keys, MATCH_COUNTERS)
        return CT.with_ratios(added, self.penalty_credit).select(*MATCH_METRIC_COLUMNS)

    def _emit(
        self,
        first: DataFrame,
        announced: DataFrame | None,
        closed: DataFrame | None,
        ratings: DataFrame,
        steps: DataFrame,
        prev: DataFrame,
        batch_id: int,
        before: dict[int, dict],
    ) -> None:
        """Write each counted event's career ratio, and the players that new headers name as they stood then."""
        counted = first.join(self._roster(), "player_id", "left_semi")
        ev = with_counter_flags(counted.where(F.col("event_id").isin(M.PASS, M.DUEL, M.FREE_KICK)))
        rows = ev.select("player_id", "seq", "match_id", "event_id", *[F.col(f).cast("long").alias(n) for n, f in _CAREER_FLAGS.items()])
        if announced is not None:
            named = PV.named_players(announced, self._roster())
            rows = rows.unionByName(named, allowMissingColumns=True).fillna(0, list(_CAREER_FLAGS))
        # Sums within the micro-batch; earlier batches come from the profiles.
        run = running_totals(rows, ["player_id"], "seq", list(_CAREER_FLAGS))
        run = run.join(prev.select("player_id", *_CAREER_STATE), "player_id", "left").persist()
        self._write("metric_updates", self._metric_updates(run.where("event_id is not null")), batch_id)
        if announced is not None:
            closes = closed.select("match_id", "closed_by_seq")
            then = PV.ratings_then(named, ratings.join(closes, "match_id"), prev)
            chemistry = PV.chemistry_then(named, steps.join(closes, "match_id"), self.pairs.after(list(before)))
            keys = ["match_id", "team_id", "player_id"]
            ratios = self._ratios_then(run.where("event_id is null"))
            preview = ratios.join(then, keys, "left").join(chemistry, keys, "left")
            preview = self._write("previews", preview.select(*PV.PREVIEW.names), batch_id)
            if self.on_announced is not None:
                self._write("announcements", self.on_announced(announced, preview), batch_id)
        run.unpersist()

    def _metric_updates(self, run: DataFrame) -> DataFrame:
        """Career pass accuracy, duel or free-kick effectiveness after each counted event."""
        c = F.col
        fkick_eff = M.free_kick_effectiveness(
            c("effective_kicks") + c("run_eff"),
            c("penalties") + c("run_pen"),
            c("penalty_goals") + c("run_pen_goal"),
            c("total_kicks") + c("run_kicks"),
            self.penalty_credit,
        )
        t = c("event_id")
        return run.select(
            "seq",
            "player_id",
            "match_id",
            F.when(t == M.PASS, "pass_acc").when(t == M.DUEL, "duel_eff").otherwise("fkick_eff").alias("metric"),
            F.when(t == M.PASS, M.pass_accuracy(*passes_so_far())).when(t == M.DUEL, M.duel_effectiveness(*duels_so_far())).otherwise(fkick_eff).alias("value"),
        )

    def _ratios_then(self, run: DataFrame) -> DataFrame:
        """Each named player's career ratios at the header; without passes or duels, those they started with."""
        passes, duels = passes_so_far(), duels_so_far()
        return run.select(
            "match_id",
            "team_id",
            "player_id",
            "started",
            F.when(passes[2] + 2 * passes[3] != 0, M.pass_accuracy(*passes)).otherwise(F.col("pass_acc")).alias("pass_acc"),
            F.when(duels[2] != 0, M.duel_effectiveness(*duels)).otherwise(F.col("duel_eff")).alias("duel_eff"),
        )

    # -- rating ----------------------------------------------------------------------------
    def _rate(self, closed: DataFrame, pending: DataFrame, prev: DataFrame, name_id) -> tuple[DataFrame, DataFrame]:
        """Rate the rostered participants of `closed` matches, in header order, and move their pairs.

        A match with no event line with an id below its close is not rated.
        """
        counters = pending.join(closed.select("match_id"), "match_id", "left_semi")
        seen = counters.groupBy("match_id").agg(F.sum("n_ids").alias("n")).where("n > 0")
        return self.fold(closed.join(seen.select("match_id"), "match_id", "left_semi"), counters, prev, name_id)

    def fold(self, headers: DataFrame, counters: DataFrame, prev: DataFrame, name_id) -> tuple[DataFrame, DataFrame]:
        """Ratings of the matches of `headers`, from the `prev` ones, and the chemistry steps of their pairs."""
        parts = RT.rated_participants(headers, self.players, self.sub_weight).select(
            "match_id", "player_id", "team_id", "header_seq", "weight"
        )
        scored = RT.score_participants(parts, counters, self.penalty_credit, self.shot_term)
        starts = prev.select("player_id", F.col("rating").alias("start_rating"))
        payload = [c for c in RATING_COLUMNS if c not in ("rating_before", "rating")]
        folded = RT.fold_ratings(scored.select(*payload), starts, "header_seq").select(*RATING_COLUMNS)
        ratings = self._write("ratings", folded, name_id)
        changes = ratings.select(
            "match_id", "team_id", "player_id", (F.col("rating") - F.col("rating_before")).alias("change")
        )
        steps = CH.chemistry_steps(CH.pair_rating_changes(changes, unordered=True))
        return ratings, self._write("chemistry_steps", steps.select(*_STEPS_SCHEMA.names), name_id)

    def _move_pairs(self, steps: DataFrame, name_id, before: dict[int, dict]) -> None:
        """Store the new chemistry of the pairs that met in the matches just rated."""
        moved = CH.summed_steps(steps)
        was = self.pairs.after(list(before)).select("p1", "p2", *[F.col(c).alias(f"was_{c}") for c in PAIR_STATE[2:]])
        now = moved.join(was, ["p1", "p2"], "left").select(
            "p1",
            "p2",
            (F.coalesce("was_chemistry", F.lit(M.NEUTRAL)) + F.col("moved")).alias("chemistry"),
            *[(F.coalesce(f"was_{c}", F.lit(0)) + F.col(c)).alias(c) for c in PAIR_STATE[3:]],
        )
        self.pairs.write(now, name_id, list(before))

    def _rolled(self, prev: DataFrame, counted: DataFrame, ratings: DataFrame) -> DataFrame:
        """New profiles of the players with counted events or a new rating in this batch."""
        totals = PR.career_totals(counted).join(
            counted.groupBy("player_id").agg(
                *[F.sum(c).alias(c) for c in ("total_kicks", "effective_kicks", "penalties", "penalty_goals")]
            ),
            "player_id",
        )
        touched = counted.select("player_id").unionByName(ratings.select("player_id"))
        changed = prev.join(touched, "player_id", "left_semi")
        return roll_profiles(changed, totals, RT.latest_ratings(ratings, "header_seq"))

    # -- end of input ----------------------------------------------------------------------
    def flush(self) -> None:
        """Close and rate the match still open when the input ends.

        Written apart from the numbered batches and tied to the last batch: if
        the stream resumes, later batches ignore it and a new flush replaces it.
        """
        done, last = self.finished(), self.last_batch()
        open_in = done[last]["open_in"] if done else None
        prev = self.profiles.after(list(done))
        ratings, steps = self.spark.createDataFrame([], _RATINGS_SCHEMA), self.spark.createDataFrame([], _STEPS_SCHEMA)
        if open_in is not None:
            header = self.spark.read.schema(schemas.MATCHES).parquet(self.path("open", open_in))
            pending = self.spark.read.parquet(self.path("pending", last))
            ratings, steps = self._rate(header, pending, prev, FLUSH)
            closes = header.select("match_id", F.col("seq").alias("header_seq"), F.lit(None).cast("long").alias("closed_by_seq"))
            self._write("closures", closes, FLUSH)
        self._move_pairs(steps, FLUSH, done)
        nothing = self.spark.createDataFrame([], _COUNTERS_SCHEMA)
        self.profiles.write(self._rolled(prev, nothing, ratings), FLUSH, list(done))
        marker = self.spark.createDataFrame([(last,)], "last_batch long")
        marker.write.mode("overwrite").parquet(self.path("flush_marker"))

    # -- streaming -------------------------------------------------------------------------
    def start(self, lines: DataFrame, available_now: bool = False, interval: str = "5 seconds"):
        """Start the main streaming query (`foreachBatch`) over (`seq`, `value`) lines."""
        writer = (
            lines.writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", self.path("_checkpoint"))
            .queryName(f"live_feed_{os.path.basename(self.root)}")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
        return writer.start()

    def run_available(self, lines: DataFrame) -> None:
        """Process every line that is new since the last call, then flush the open matches."""
        query = self.start(lines, available_now=True)
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
        if not self._flush_current():
            self.flush()

    # -- results ---------------------------------------------------------------------------
    def _with_flush(self, name: str, schema: T.StructType) -> DataFrame:
        logged = self._read(name)
        flushed = self._read_flush(name)
        parts = [df for df in (logged, flushed) if df is not None]
        if not parts:
            return self.spark.createDataFrame([], schema)
        return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])

    def feed_parse(self) -> DataFrame:
        return FD.parsed_view(self._read("events"), self._read("headers"))

    def feed_rejects(self) -> DataFrame:
        return self._read("rejects")

    def match_metrics(self) -> DataFrame:
        """Latest emitted totals per (match, player)."""
        log = self._read("match_metrics", keep_id=True)
        latest = log.groupBy("match_id", "player_id").agg(F.max("batch_id").alias("batch_id"))
        return log.join(latest, ["match_id", "player_id", "batch_id"]).select(*MATCH_METRIC_COLUMNS)

    def metric_updates(self) -> DataFrame:
        return self._read("metric_updates")

    def read_one(self, name: str) -> DataFrame | None:
        """A table of the job that isn't split by batch, or None if it was never written."""
        try:
            return self.spark.read.parquet(self.path(name))
        except (AnalysisException, IllegalArgumentException) as error:
            if not is_missing(error):
                raise
            return None

    def headers(self) -> DataFrame:
        """The header of each match, the first that announced it."""
        announced = self._read("announced")
        return self.spark.createDataFrame([], schemas.MATCHES) if announced is None else announced

    def header_lines(self) -> DataFrame:
        """All valid headers, repeated announcements included."""
        return self._read("headers")

    def first_deliveries(self) -> DataFrame:
        """Valid events, each id only from its first line."""
        return self._read("first")

    def event_counts(self) -> DataFrame:
        """Per match and player: first deliveries with an id, all and on time, and late ones with or without."""
        on_time = F.col("on_time")
        return self._read("counters").groupBy("match_id", "player_id").agg(
            F.sum("n_ids").alias("n_ids"),
            F.sum(F.when(on_time, F.col("n_ids")).otherwise(0)).alias("n_ids_on_time"),
            F.sum(F.when(on_time, 0).otherwise(F.col("n_events"))).alias("late"),
        )

    def chemistry_steps(self) -> DataFrame:
        return self._with_flush("chemistry_steps", _STEPS_SCHEMA)

    def match_close(self) -> DataFrame:
        """Per match with a valid header: its close, on-time and late event ids, and whether it is rated."""
        counts = self.event_counts().groupBy("match_id").agg(
            F.sum("n_ids_on_time").alias("on_time"), F.sum(F.col("n_ids") - F.col("n_ids_on_time")).alias("late")
        )
        zero = F.lit(0).cast("long")
        return self._closures().join(counts, "match_id", "left").select(
            "match_id",
            "header_seq",
            "closed_by_seq",
            F.coalesce("on_time", zero).alias("on_time"),
            F.coalesce("late", zero).alias("late"),
            (F.coalesce("on_time", zero) > 0).alias("rated"),
        )

    def _closures(self) -> DataFrame:
        return self._with_flush("closures", _CLOSURE_SCHEMA)

    def match_ratings(self) -> DataFrame:
        return self._with_flush("ratings", _RATINGS_SCHEMA).select(*RATING_COLUMNS)

    def match_previews(self) -> DataFrame:
        """The players that each match's header named, as they stood when it arrived."""
        return self._with_flush("previews", PV.PREVIEW)

    def announcements(self) -> DataFrame | None:
        """What `on_announced` made of each match's header, or None if no header came."""
        return self._read("announcements")

    def pair_state(self) -> DataFrame:
        """Current chemistry and meetings of every unordered pair."""
        return self.pairs.after(list(self.finished()), FLUSH if self._flush_current() else None)

    def pair_chemistry(self) -> DataFrame:
        return CH.mirror_pairs(self.pair_state()).select(*PAIR_STATE)

    def profile_state(self) -> DataFrame:
        """Current profiles with the counters behind their ratios."""
        return self.profiles.after(list(self.finished()), FLUSH if self._flush_current() else None)

    def player_profiles(self) -> DataFrame:
        return self.profile_state().select(*schemas.PROFILE_COLUMNS)

    def late_events(self) -> DataFrame:
        """First deliveries that arrived after their match was closed by a later header."""
        closes = self._closures().where(F.col("closed_by_seq").isNotNull())
        return (
            self._read("first")
            .join(closes.select("match_id", "closed_by_seq"), "match_id")
            .where(F.col("seq") > F.col("closed_by_seq"))
            .select("seq", "event_uid", "match_id", "player_id", "closed_by_seq")
        )

    def batch_progress(self) -> DataFrame:
        return self._read("progress", keep_id=True).drop("spans", "open_in")


def span_of(ids: Column) -> Column:
    """Smallest and largest of the ids."""
    return F.struct(F.min(ids).alias("low"), F.max(ids).alias("high"))


def summed(counters: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    return counters.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in columns])


def started_profiles(players: DataFrame) -> DataFrame:
    """The roster's profiles before any event of the feed, pass accuracy taken from its totals."""
    passes = [F.col(f"num_{n}_pass") for n in ("acc_normal", "acc_key", "normal", "key")]
    accuracy = F.when(passes[2] + 2 * passes[3] != 0, M.pass_accuracy(*passes)).otherwise(F.col("pass_acc"))
    base = PR.profile_defaults(players).withColumn("pass_acc", accuracy)
    return base.select(*base.columns, *[F.lit(0).cast("long").alias(c) for c in SIDE_COUNTERS])


def passes_so_far() -> tuple[Column, ...]:
    return tuple(F.col(f"num_{n}_pass") + F.col(f"run_{n}") for n in ("acc_normal", "acc_key", "normal", "key"))


def duels_so_far() -> tuple[Column, ...]:
    won, neutral = F.col("duels_won") + F.col("run_won"), F.col("duels_neutral") + F.col("run_neutral")
    return won, neutral, F.col("total_duels") + F.col("run_won") + F.col("run_neutral") + F.col("run_lost")


def roll_profiles(prev: DataFrame, totals: DataFrame, latest: DataFrame) -> DataFrame:
    """Add a batch's totals and latest ratings to profiles carrying side counters.

    `totals` holds `career_totals` columns plus kick counters for this batch
    only; the side counters are cumulative, so duel and free-kick ratios are
    over the whole feed so far.
    """
    side = (
        prev.select("player_id", *SIDE_COUNTERS)
        .join(totals.select("player_id", *[F.col(c).alias(f"_b_{c}") for c in SIDE_COUNTERS]), "player_id", "left")
        .select("player_id", *[(F.col(c) + F.coalesce(F.col(f"_b_{c}"), F.lit(0))).alias(c) for c in SIDE_COUNTERS])
    )
    cumulative = totals.drop(*SIDE_COUNTERS).join(side.select("player_id", "duels_won", "duels_neutral", "total_duels"), "player_id")
    profile = PR.apply_to_profile(prev.select(*schemas.PROFILE_COLUMNS), cumulative, latest)
    return profile.join(side, "player_id", "left").select(*schemas.PROFILE_COLUMNS, *SIDE_COUNTERS)


_RATINGS_SCHEMA = T.StructType(
    [
        T.StructField(c, T.DoubleType() if c in ("pass_acc", "duel_eff", "fkick_eff", "shots_eff", "weight", "contrib", "perf", "rating_before", "rating") else T.LongType())
        for c in RATING_COLUMNS
    ]
)
_STEPS_SCHEMA = T.StructType(
    [
        T.StructField("match_id", T.LongType()),
        T.StructField("p1", T.LongType()),
        T.StructField("p2", T.LongType()),
        T.StructField("relation", T.StringType()),
        T.StructField("step", T.DoubleType()),
    ]
)
_PAIRS_SCHEMA = T.StructType(
    [T.StructField(c, T.DoubleType() if c == "chemistry" else T.LongType()) for c in PAIR_STATE]
)
_COUNTERS_SCHEMA = T.StructType([T.StructField(c, T.LongType()) for c in ("match_id", "player_id", *MATCH_COUNTERS)])
_CLOSURE_SCHEMA = T.StructType(
    [
        T.StructField("match_id", T.LongType()),
        T.StructField("header_seq", T.LongType()),
        T.StructField("closed_by_seq", T.LongType()),
    ]
)
_PROGRESS_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("lines", T.LongType()),
        T.StructField("events", T.LongType()),
        T.StructField("headers", T.LongType()),
        T.StructField("rejects", T.LongType()),
        T.StructField("first_deliveries", T.LongType()),
        T.StructField("counted_events", T.LongType()),
        T.StructField("matches_closed", T.LongType()),
        T.StructField("rating_rows", T.LongType()),
        T.StructField("max_seq", T.LongType()),
        T.StructField("rating_latency_seconds", T.DoubleType()),
        T.StructField("batch_seconds", T.DoubleType()),
        T.StructField("open_in", T.LongType()),
        T.StructField("spans", T.MapType(T.StringType(), T.StructType([T.StructField("low", T.LongType()), T.StructField("high", T.LongType())]))),
    ]
)
