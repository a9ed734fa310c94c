"""Adding a finished live round to the stored archives, for the season's batch jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlens import schemas
from pitchlens.operators.feed_assembly import event_json
from pitchlens.plans.storage import fresh_dir
from pitchlens.sources import tables
from pitchlens.streaming.live import LiveFeedJob
from pitchlens.streaming.live_queries import live_run

NO_RECORD, NO_ID = "not a record", "event without an id"


def _after(stored: DataFrame) -> int:
    """The largest `seq` of a stored archive, behind which new rows go."""
    return stored.agg(F.max("seq")).first()[0] or 0


def append_round(job: LiveFeedJob, folder: str) -> DataFrame:
    """Append what `job` has read to the `match_events` and `matches` archives in `folder`; the events added.

    Each event id that the archive lacks is added once, from its first line, late events and
    all players included; headers are added for matches that the archive lacks. New rows keep
    their order behind the stored ones. Lines that are no record, and events without an id,
    go to the `quarantine` table instead, which always holds those of the whole feed. The
    archives themselves show what was added, so running this again adds nothing, and a run
    that was cut off is completed by the next one.
    """
    spark = job.spark
    quarantine = job.feed_rejects().select("seq", F.lit(NO_RECORD).alias("reason"), "value")
    received = job.first_deliveries()
    nameless = received.where("event_uid is null")
    quarantine = quarantine.unionByName(nameless.select("seq", F.lit(NO_ID).alias("reason"), event_json(nameless).alias("value")))
    quarantine.write.mode("overwrite").parquet(os.path.join(folder, "quarantine"))

    stored = tables.read_matches(spark, folder)
    headers = job.header_lines().join(stored.select("match_id"), "match_id", "left_anti")
    headers = headers.withColumn("seq", F.col("seq") + _after(stored)).select(*schemas.MATCHES.names)
    headers.write.mode("append").parquet(tables.table_path(folder, "matches"))

    stored = tables.read_match_events(spark, folder)
    last = _after(stored)
    new = received.where("event_uid is not null").join(stored.select("event_uid"), "event_uid", "left_anti")
    positions = F.lit(None).cast(schemas.MATCH_EVENTS["positions"].dataType)
    new = new.withColumns({"seq": F.col("seq") + last, "positions": positions}).select(*schemas.MATCH_EVENTS.names)
    new.write.mode("append").parquet(tables.table_path(folder, "match_events"))
    return tables.read_match_events(spark, folder).where(F.col("seq") > last)


def archive_live_round(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stores a copy of the archives, appends the live round to it and returns the events added."""
    folder = fresh_dir(spark, "archives")
    for name in ("matches", "match_events"):
        tables.read_table(spark, base_dir, name).write.parquet(tables.table_path(folder, name))
    return append_round(live_run(spark, base_dir), folder)
