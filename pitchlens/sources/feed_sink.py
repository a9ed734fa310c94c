"""Writing an assembled feed in the live feed's table format (`seq`, `value`)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlens.plans.storage import stored

LINES_PER_BATCH = 50_000_000


def store_feed(feed: DataFrame) -> DataFrame:
    """Store an assembled feed, each file sorted by position, so that any range of lines is read without most of the rest.

    Assembling leaves whole ranges of lines together, which are not shuffled again.
    """
    return stored(feed.sortWithinPartitions("feed_pos"), "feed")


def write_feed(feed: DataFrame, path: str, lines_per_batch: int = LINES_PER_BATCH, files_per_batch: int | None = None) -> int:
    """Write the lines of a feed from `store_feed` as files that a stream reads in order.

    A file stream takes files by age. The feed is therefore written in batches of consecutive
    lines, one batch after another, each by many tasks at once. All batches have the same
    number of files (the last one may have fewer), which is returned: a stream that takes so
    many files at a time (`maxFilesPerTrigger`) reads exactly one batch after another. `path`
    must be new or empty. An empty feed writes nothing.
    """
    files = min(files_per_batch or feed.sparkSession.sparkContext.defaultParallelism, lines_per_batch)
    lines = feed.select(F.col("feed_pos").alias("seq"), "value")
    last = lines.agg(F.max("seq")).first()[0] or 0
    for start in range(1, last + 1, lines_per_batch):
        batch = lines.where(F.col("seq").between(start, start + lines_per_batch - 1))
        # Dealt out by position: each file gets a line, so none is missing.
        dealt = batch.repartitionById(files, (F.col("seq") % files).cast("int"))
        dealt.sortWithinPartitions("seq").write.mode("append").parquet(path)
    return files
