"""The end-to-end batch rating job.

Reads the roster, teams, headers and events with fixed schemas, drops repeated
event deliveries, keeps the first header per match, and writes three tables:

    match_ratings    one row per rated participant and match
    player_profiles  the roster rolled forward over the archive
    pair_chemistry   one row per ordered pair of players that met

The match table is written first and read back, so the profile and chemistry
steps start from a stored table rather than recomputing the ratings.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from pitchlens.operators import ratings as RT
from pitchlens.plans.archive import MATCH_RATING_COLUMNS, MatchArchive


def run_rating_job(spark: SparkSession, base_dir: str, out_dir: str, **options) -> dict[str, str]:
    """Rate every archived match in `base_dir` and write the tables under `out_dir`.

    Options are those of `MatchArchive`. Returns the path of each table. Each
    table is written with mode overwrite, so rerunning the job is harmless.
    """
    archive = MatchArchive(spark, base_dir, **options)
    archive.share_counters()
    paths = {name: os.path.join(out_dir, name) for name in ("match_ratings", "player_profiles", "pair_chemistry")}

    scored = archive.scores.select(*[c for c in MATCH_RATING_COLUMNS if c not in ("rating_before", "rating")])
    folded = RT.fold_ratings(scored, RT.start_ratings(archive.players), "match_seq")
    folded.select(*MATCH_RATING_COLUMNS).write.mode("overwrite").parquet(paths["match_ratings"])
    archive.match_ratings = spark.read.parquet(paths["match_ratings"])

    archive.profiles.write.mode("overwrite").parquet(paths["player_profiles"])
    archive.chemistry.write.mode("overwrite").parquet(paths["pair_chemistry"])
    return paths
