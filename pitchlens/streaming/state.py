"""Tables that a stream keeps up to date: the changed rows of each batch, and now and then the whole.

A batch writes the new values of the keys that it changed under its own number, with mode
overwrite, so a retried batch replaces its own output. Every `every` batches the whole table
is written too. What the table held before a batch is then the last whole one and the few
changes after it, so a read costs the same however long the stream has run.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WHOLE_EVERY = 20


class StateTable:
    """One row per key, starting as `start`; `batches` lists the numbers of the finished batches."""

    def __init__(self, spark: SparkSession, root: str, start: DataFrame, keys: list[str], every: int = WHOLE_EVERY):
        self.spark = spark
        self.root = root
        self.start = start
        self.keys = keys
        self.every = every

    def _path(self, part: str, batch_id: int | str) -> str:
        return os.path.join(self.root, part, f"batch_id={batch_id}")

    def _read(self, part: str, batch_id: int | str) -> DataFrame:
        return self.spark.read.schema(self.start.schema).parquet(self._path(part, batch_id))

    def after(self, batches: list[int], last: int | str | None = None) -> DataFrame:
        """The table after `batches`, and after `last`, a write outside the numbered ones."""
        whole = max((b for b in batches if (b + 1) % self.every == 0), default=None)
        base = self.start if whole is None else self._read("whole", whole)
        later = [b for b in sorted(batches) if whole is None or b > whole] + ([] if last is None else [last])
        if not later:
            return base
        rows = base.withColumn("_order", F.lit(-1))
        for order, batch_id in enumerate(later):
            rows = rows.unionByName(self._read("changes", batch_id).withColumn("_order", F.lit(order)))
        values = F.struct(*[c for c in self.start.columns if c not in self.keys])
        latest = rows.groupBy(*self.keys).agg(F.max_by(values, "_order").alias("_latest"))
        return latest.select(*self.keys, "_latest.*").select(*self.start.columns)

    def write(self, changes: DataFrame, batch_id: int | str, before: list[int]) -> DataFrame:
        """Store the rows that batch `batch_id` changed; `before` lists the batches before it."""
        changes.select(*self.start.columns).write.mode("overwrite").parquet(self._path("changes", batch_id))
        if isinstance(batch_id, int) and (batch_id + 1) % self.every == 0:
            self.after(before, batch_id).write.mode("overwrite").parquet(self._path("whole", batch_id))
        return self._read("changes", batch_id)
