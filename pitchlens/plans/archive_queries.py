"""Queries over an archive folder. Each takes (spark, base_dir) and returns a DataFrame.

`base_dir` holds the players, teams, matches and match_events tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlens.functions import metrics as M
from pitchlens.functions import tags as TG
from pitchlens.operators import chemistry as CH
from pitchlens.operators import counters as CT
from pitchlens.operators import events as EV
from pitchlens.operators import feed_assembly as FA
from pitchlens.operators import headers as HD
from pitchlens.operators import matches as MT
from pitchlens.operators import passing as PS
from pitchlens.operators import profiles as PR
from pitchlens.operators import ratings as RT
from pitchlens.operators import reports as RP
from pitchlens.operators import running as RN
from pitchlens.operators import selection as SL
from pitchlens.operators import standings as ST
from pitchlens.plans.archive import MatchArchive
from pitchlens.plans.storage import fresh_dir, stored
from pitchlens.sources import tables
from pitchlens.sources.feed_sink import store_feed, write_feed


# -- loads ----------------------------------------------------------------------
def roster_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The roster with its fixed schema, null statistics defaulted."""
    return PR.profile_defaults(tables.read_players(spark, base_dir))


def teams_load(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.teams_load(spark, base_dir)


def archive_events_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the event archive, every row kept, as a table sorted by `seq`; the stored table."""
    path = fresh_dir(spark, "event_archive")
    tables.write_event_archive(tables.archive_events_load(spark, base_dir), path)
    return spark.read.parquet(path)


def metrics_seed(spark: SparkSession, base_dir: str) -> DataFrame:
    return PR.metrics_seed(tables.read_players(spark, base_dir))


# -- events -----------------------------------------------------------------------
def known_player_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return MatchArchive(spark, base_dir).clean_events


def event_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    return EV.event_tags(tables.read_match_events(spark, base_dir))


def event_classify(spark: SparkSession, base_dir: str) -> DataFrame:
    return EV.event_classify(tables.read_match_events(spark, base_dir))


def event_match_header(spark: SparkSession, base_dir: str) -> DataFrame:
    a = MatchArchive(spark, base_dir)
    return MT.event_match_header(a.events, a.matches)


def match_boundaries(spark: SparkSession, base_dir: str) -> DataFrame:
    a = MatchArchive(spark, base_dir)
    return MT.match_boundaries(a.events, a.matches)


def event_type_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return MT.event_type_mix(tables.read_match_events(spark, base_dir))


def orphan_events(spark: SparkSession, base_dir: str) -> DataFrame:
    a = MatchArchive(spark, base_dir)
    return MT.orphan_events(a.events, a.matches)


def headers_without_events(spark: SparkSession, base_dir: str) -> DataFrame:
    a = MatchArchive(spark, base_dir)
    return MT.headers_without_events(a.events, a.matches)


def duplicate_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    return HD.duplicate_headers(tables.read_matches(spark, base_dir))


def repeated_event_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    return MT.repeated_event_deliveries(tables.read_match_events(spark, base_dir))


# -- counters and ratios ------------------------------------------------------------
def pass_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return CT.pass_counts(MatchArchive(spark, base_dir).counters_of(F.col("event_id") == M.PASS))


def duel_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return CT.duel_counts(MatchArchive(spark, base_dir).counters_of(F.col("event_id") == M.DUEL))


def free_kick_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return CT.free_kick_counts(MatchArchive(spark, base_dir).counters_of(F.col("event_id") == M.FREE_KICK))


def shot_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return CT.shot_counts(MatchArchive(spark, base_dir).counters_of(F.col("event_id") == M.SHOT))


def foul_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return CT.foul_counts(MatchArchive(spark, base_dir).counters_of(F.col("event_id") == M.FOUL))


def own_goal_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    own_goal = (F.col("event_id") == M.OWN_GOAL_EVENT) | TG.carries(F.col("tags"), TG.OWN_GOAL)
    return CT.own_goal_counts(MatchArchive(spark, base_dir).counters_of(own_goal))


def pass_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    return CT.ratio_view(MatchArchive(spark, base_dir).counters, "pass_acc")


def duel_effectiveness(spark: SparkSession, base_dir: str) -> DataFrame:
    return CT.ratio_view(MatchArchive(spark, base_dir).counters, "duel_eff")


def free_kick_effectiveness(spark: SparkSession, base_dir: str) -> DataFrame:
    return CT.ratio_view(MatchArchive(spark, base_dir).counters, "fkick_eff", "taken")


def free_kick_effectiveness_scored(spark: SparkSession, base_dir: str) -> DataFrame:
    return CT.ratio_view(MatchArchive(spark, base_dir).counters, "fkick_eff", "scored")


def shot_effectiveness(spark: SparkSession, base_dir: str) -> DataFrame:
    return CT.ratio_view(MatchArchive(spark, base_dir).counters, "shots_eff")


def running_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return RN.running_metrics(MatchArchive(spark, base_dir).clean_events)


def career_running_pass_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    a = MatchArchive(spark, base_dir)
    return RN.career_running_pass_accuracy(a.clean_events, a.players, a.events)


# -- headers and participants ----------------------------------------------------------
def substitutions(spark: SparkSession, base_dir: str) -> DataFrame:
    return HD.substitutions(MatchArchive(spark, base_dir).headers)


def match_participants(spark: SparkSession, base_dir: str) -> DataFrame:
    return MatchArchive(spark, base_dir).participants


def unsubstituted_players(spark: SparkSession, base_dir: str) -> DataFrame:
    a = MatchArchive(spark, base_dir)
    return HD.unsubstituted_players(a.headers, a.players)


def playing_time_weight(spark: SparkSession, base_dir: str) -> DataFrame:
    return MatchArchive(spark, base_dir).rated_participants.select("match_id", "player_id", "team_id", "weight")


def on_pitch_minutes(spark: SparkSession, base_dir: str) -> DataFrame:
    a = MatchArchive(spark, base_dir, sub_weight="on_pitch")
    return a.rated_participants.select("match_id", "player_id", "on_minute", "off_minute", "minutes", "weight")


def roster_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    a = MatchArchive(spark, base_dir)
    return RP.roster_gaps(a.participants, a.events)


def non_participant_events(spark: SparkSession, base_dir: str) -> DataFrame:
    a = MatchArchive(spark, base_dir)
    return RP.non_participant_events(a.clean_events, a.headers, a.participants)


# -- scores and ratings ------------------------------------------------------------------
def player_contribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return MatchArchive(spark, base_dir).scores.select(
        "match_id", "player_id", "pass_acc", "duel_eff", "fkick_eff", "shots_on_target", "weight", "contrib"
    )


def contribution_with_shot_efficiency(spark: SparkSession, base_dir: str) -> DataFrame:
    return MatchArchive(spark, base_dir, shot_term="shots_eff").scores.select(
        "match_id", "player_id", "shots_eff", "weight", "contrib"
    )


def player_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    return MatchArchive(spark, base_dir).scores.select("match_id", "player_id", "contrib", "fouls", "own_goals", "perf")


def player_rating(spark: SparkSession, base_dir: str) -> DataFrame:
    return MatchArchive(spark, base_dir).match_ratings.select(
        "match_id", "player_id", "match_seq", "match_no", "perf", "rating_before", "rating"
    )


def rating_change(spark: SparkSession, base_dir: str) -> DataFrame:
    return RT.rating_change(MatchArchive(spark, base_dir).match_ratings)


def batch_match_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs the end-to-end rating job into a fresh folder and returns its match table."""
    from pitchlens.plans.rating_job import run_rating_job
    from pitchlens.plans.storage import fresh_dir

    out = run_rating_job(spark, base_dir, fresh_dir(spark, "rating_job"))
    return spark.read.parquet(out["match_ratings"])


# -- pairs and chemistry ------------------------------------------------------------------
def _played(a: MatchArchive) -> DataFrame:
    """Who took part in each rated match; needs no rating."""
    return a.rated_participants.select("match_id", "team_id", "player_id")


def _rated(a: MatchArchive) -> DataFrame:
    return a.match_ratings.select("match_id", "team_id", "player_id")


def teammate_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return CH.teammate_pairs(_played(MatchArchive(spark, base_dir)))


def opponent_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return CH.opponent_pairs(_played(MatchArchive(spark, base_dir)))


def pair_rating_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return CH.pair_rating_changes(MatchArchive(spark, base_dir).changes)


def teammate_chemistry_steps(spark: SparkSession, base_dir: str) -> DataFrame:
    steps = CH.chemistry_steps(CH.pair_rating_changes(MatchArchive(spark, base_dir).changes))
    return steps.where(F.col("relation") == CH.TEAMMATE).select("match_id", "p1", "p2", "step")


def opponent_chemistry_steps(spark: SparkSession, base_dir: str) -> DataFrame:
    steps = CH.chemistry_steps(CH.pair_rating_changes(MatchArchive(spark, base_dir).changes))
    return steps.where(F.col("relation") == CH.OPPONENT).select("match_id", "p1", "p2", "step")


def pair_chemistry(spark: SparkSession, base_dir: str) -> DataFrame:
    return stored(MatchArchive(spark, base_dir).chemistry, "pair_chemistry")


def squad_pair_seed(spark: SparkSession, base_dir: str) -> DataFrame:
    return CH.squad_pair_seed(_played(MatchArchive(spark, base_dir)))


def squad_chemistry(spark: SparkSession, base_dir: str) -> DataFrame:
    a = MatchArchive(spark, base_dir)
    return CH.squad_chemistry(CH.squad_pair_seed(_rated(a)), a.chemistry)


def best_partners(spark: SparkSession, base_dir: str) -> DataFrame:
    return CH.best_partners(MatchArchive(spark, base_dir).chemistry)


def teammate_and_opponent_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return CH.teammate_and_opponent_pairs(MatchArchive(spark, base_dir).chemistry)


def distinct_teammates_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return RP.distinct_teammates_approx(CH.teammate_pairs(_played(MatchArchive(spark, base_dir))))


# -- profiles and reports --------------------------------------------------------------------
def player_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return MatchArchive(spark, base_dir).profiles


def profile_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stores the roster as a table, merges the archive into it and returns the merged table."""
    from pitchlens.plans.profile_store import ProfileStore
    from pitchlens.plans.storage import fresh_dir

    store = ProfileStore(spark, fresh_dir(spark, "profile_store"))
    store.initialize(tables.read_players(spark, base_dir))
    store.apply(MatchArchive(spark, base_dir))
    return store.current()


def _candidates(a: MatchArchive) -> DataFrame:
    return RP.rated_players(a.players, a.profiles, a.match_ratings)


def rating_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    return RP.rating_leaderboard(_candidates(MatchArchive(spark, base_dir)))


def rating_quantiles_by_role(spark: SparkSession, base_dir: str) -> DataFrame:
    return RP.rating_quantiles_by_role(_candidates(MatchArchive(spark, base_dir)))


def player_card(spark: SparkSession, base_dir: str) -> DataFrame:
    a = MatchArchive(spark, base_dir)
    return RP.player_card(a.match_ratings, a.profiles, a.players)


def team_match_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    a = MatchArchive(spark, base_dir)
    return RP.team_match_summary(a.rated_entries, a.match_ratings)


# -- feed ---------------------------------------------------------------------------------------
def feed_serialize(spark: SparkSession, base_dir: str) -> DataFrame:
    a = MatchArchive(spark, base_dir)
    return FA.feed_serialize(a.events, a.matches)


def feed_from_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Assembles the ordered feed, writes it in the feed's table format and returns its line index."""
    a = MatchArchive(spark, base_dir)
    feed = store_feed(FA.assemble_feed(a.events, a.matches))
    write_feed(feed, fresh_dir(spark, "feed_lines"))
    return feed.select("feed_pos", "kind", "match_id", "event_uid", "header_seq")


# -- play and selection ---------------------------------------------------------------------------
def pass_network(spark: SparkSession, base_dir: str) -> DataFrame:
    return PS.pass_network(tables.read_match_events(spark, base_dir))


def gameweek_eleven(spark: SparkSession, base_dir: str) -> DataFrame:
    a = MatchArchive(spark, base_dir)
    points = SL.gameweek_points(a.scores, a.headers)
    return SL.best_elevens(points.join(a.players.select("player_id", "role"), "player_id"), "gameweek")


# -- standings ------------------------------------------------------------------------------------
def _rated_entries_with_side(a: MatchArchive) -> DataFrame:
    return HD.team_entries(a.rated_headers).select("match_id", "team_id", "side")


def match_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    a = MatchArchive(spark, base_dir)
    return ST.match_scores(_rated_entries_with_side(a), a.events)


def season_table(spark: SparkSession, base_dir: str) -> DataFrame:
    a = MatchArchive(spark, base_dir)
    return ST.season_table(ST.match_scores(_rated_entries_with_side(a), a.events), a.teams)
