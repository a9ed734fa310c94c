"""Where jobs keep intermediate and output tables.

Everything goes under the shared folder the cluster names in
`spark.checkpoint.dir`, never a machine-local temporary folder, so that a
lost executor does not lose a written table.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder from `spark.checkpoint.dir` (or the context's checkpoint dir)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: set it to a folder every executor can reach"
        )
    return root


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name under the work root for one run of a job."""
    return os.path.join(work_root(spark), "pitchlens", purpose, uuid.uuid4().hex)


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once and cut its lineage with a reliable checkpoint.

    Used for results that several later steps read (ratings feed chemistry,
    profiles and reports), so they are neither recomputed nor lost with an
    executor.
    """
    spark = df.sparkSession
    root = work_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` as a Parquet table of its own under the work root; the stored table."""
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def is_missing(error: PySparkException) -> bool:
    """Whether a read failed because nothing was written there yet, not for another reason."""
    return error.getCondition() == "PATH_NOT_FOUND" or "Option 'basePath' must be a directory" in str(error)
