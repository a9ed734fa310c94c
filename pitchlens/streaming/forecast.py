"""Forecasting a match's result when it is announced.

A header names both lineups. What is known of them at that moment, their ratings and their
chemistry, is looked up by the same functions for archived and for live matches: an archived
match is seen as it stood before its first event. A multinomial logistic regression learns
from the archive how the gaps between home and away relate to results, and is stored.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlens.operators import chemistry as CH
from pitchlens.operators.headers import team_entries
from pitchlens.operators.standings import match_scores
from pitchlens.plans.archive import MatchArchive
from pitchlens.plans.storage import fresh_dir, stored
from pitchlens.sources import tables
from pitchlens.streaming import previews as PV
from pitchlens.streaming.live import SIDE_COUNTERS, LiveFeedJob, exact_glob, feed_source

HOME, DRAW, AWAY = 0.0, 1.0, 2.0
PRIOR_MATCHES = 100
GAPS = ["rating_gap", "mate_gap", "rival_gap"]


def archived_previews(archive: MatchArchive) -> DataFrame:
    """The players that each rated match's header named, as they stood before the match."""
    # A match is previewed just before its first event and counts for the ones that start later.
    starts = archive.rated_headers.select("match_id", (F.col("match_seq") * 2 + 1).alias("closed_by_seq"))
    headers = archive.rated_headers.withColumn("seq", F.col("match_seq") * 2)
    named = PV.named_players(headers, archive.players)
    started = archive.players.select("player_id", F.coalesce("rating", F.lit(0.5)).alias("rating"))
    ratings = PV.ratings_then(named, archive.match_ratings.join(starts, "match_id"), started)
    steps = CH.chemistry_steps(CH.pair_rating_changes(archive.changes, unordered=True)).join(starts, "match_id")
    never_met = archive.chemistry.where("false")
    chemistry = PV.chemistry_then(named, steps, never_met)
    keys = ["match_id", "team_id", "player_id"]
    return named.select(*keys, "started").join(ratings, keys).join(chemistry, keys, "left")


def lineup_gaps(headers: DataFrame, previews: DataFrame) -> DataFrame:
    """Per header: its home and away team, and how far the home starters are ahead on average.

    A side without known starters leaves its gaps at 0.
    """
    place = F.struct(F.when(F.col("side") == "home", 0).otherwise(1), "team_id")
    sides = team_entries(headers).groupBy("match_id").agg(
        F.min(place)["team_id"].alias("home_team_id"), F.max(place)["team_id"].alias("away_team_id")
    )
    means = previews.where("started").groupBy("match_id", "team_id").agg(
        F.avg("rating").alias("rating"), F.avg("mate_chemistry").alias("mate"), F.avg("rival_chemistry").alias("rival")
    )
    for side in ("home", "away"):
        own = means.select("match_id", F.col("team_id").alias(f"{side}_team_id"), *[F.col(c).alias(f"{side}_{c}") for c in ("rating", "mate", "rival")])
        sides = sides.join(own, ["match_id", f"{side}_team_id"], "left")
    gaps = [F.coalesce(F.col(f"home_{g[:-4]}") - F.col(f"away_{g[:-4]}"), F.lit(0.0)).alias(g) for g in GAPS]
    return sides.select("match_id", "home_team_id", "away_team_id", *gaps)


def learn_results(archive: MatchArchive, path: str) -> LogisticRegressionModel:
    """Learn from the archive's rated matches and store the model under `path`.

    One made match of each result, with equal sides, keeps every probability above 0 and
    gives a model even where the archive has no match.
    """
    gaps = lineup_gaps(archive.rated_headers, archived_previews(archive))
    scores = match_scores(team_entries(archive.rated_headers).select("match_id", "team_id", "side"), archive.events)
    ahead = F.signum(F.col("home_goals") - F.col("away_goals"))
    rows = gaps.join(scores.select("match_id", (DRAW - ahead).alias("result")), "match_id").select("result", *GAPS)
    equal = archive.spark.createDataFrame([(r, 0.0, 0.0, 0.0) for r in (HOME, DRAW, AWAY)], rows.schema)
    data = stored(rows.unionByName(equal), "results")
    # Few matches say little about the gaps, so the penalty on their weights falls with the number of matches.
    penalty = PRIOR_MATCHES / data.count()
    learner = LogisticRegression(featuresCol="gaps", labelCol="result", family="multinomial", regParam=penalty)
    model = learner.fit(VectorAssembler(inputCols=GAPS, outputCol="gaps").transform(data))
    model.write().save(path)
    return LogisticRegressionModel.load(path)


def forecast(model: LogisticRegressionModel, gaps: DataFrame) -> DataFrame:
    """The probabilities of a home win, a draw and an away win for each match of `lineup_gaps`."""
    rows = model.transform(VectorAssembler(inputCols=GAPS, outputCol="gaps").transform(gaps))
    p = vector_to_array("probability")
    return rows.select("match_id", "home_team_id", "away_team_id", p[0].alias("p_home"), p[1].alias("p_draw"), p[2].alias("p_away"))


def match_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Learns from the archive and forecasts each live match as its header arrives."""
    archive = MatchArchive(spark, base_dir)
    model = learn_results(archive, fresh_dir(spark, "result_model"))
    state = stored(archive.profiles, "profiles").select("*", *[F.lit(0).cast("long").alias(c) for c in SIDE_COUNTERS])
    job = LiveFeedJob(
        spark,
        archive.players,
        fresh_dir(spark, "forecasts"),
        profiles=state,
        pairs=stored(archive.chemistry.where("p1 < p2"), "pairs"),
        on_announced=lambda headers, previews: forecast(model, lineup_gaps(headers, previews)),
    )
    job.run_available(feed_source(spark, exact_glob(tables.table_path(base_dir, "feed_lines"))))
    return job.announcements()
