"""Carrying a season over from its archive into the live feed and back into the store.

The store's newest version is where the live job starts; when the feed has been read, the
job's profiles and pairs become the next version, with the matches that it covered. One
record of applied matches thus serves archives and feeds, and none of them counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlens.plans.archive import MatchArchive
from pitchlens.plans.profile_store import ProfileStore
from pitchlens.plans.storage import fresh_dir
from pitchlens.sources import tables
from pitchlens.streaming.live import SIDE_COUNTERS, LiveFeedJob, exact_glob, feed_source


def continue_live(store: ProfileStore, root: str) -> LiveFeedJob:
    """A live job under `root` that goes on from the store's newest version."""
    players = store.current()
    state = players.join(store.duels(), "player_id")
    counted = store.duels().columns
    kicks = [F.lit(0).cast("long").alias(c) for c in SIDE_COUNTERS if c not in counted]
    return LiveFeedJob(store.spark, players, root, profiles=state.select("*", *kicks), pairs=store.pairs())


def take_over(store: ProfileStore, job: LiveFeedJob) -> bool:
    """Make the state of a job from `continue_live` the store's next version; whether it held new matches."""
    new = job.event_counts().select("match_id").distinct().join(store.applied_matches(), "match_id", "left_anti")
    if new.isEmpty():
        return False
    state = job.profile_state()
    store.commit(store.latest() + 1, job.player_profiles(), state.select(*store.duels().columns), new, job.pair_state())
    return True


def season_to_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every player's profile after the archived season and the live round."""
    store = ProfileStore(spark, fresh_dir(spark, "season"), with_pairs=True)
    store.initialize(tables.read_players(spark, base_dir))
    store.apply(MatchArchive(spark, base_dir))
    job = continue_live(store, fresh_dir(spark, "season_live"))
    job.run_available(feed_source(spark, exact_glob(tables.table_path(base_dir, "feed_lines"))))
    take_over(store, job)
    return store.current()
