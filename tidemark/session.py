"""Session helpers: lineage cuts and the shared checkpoint folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Iterative jobs cut their lineage there. On a cluster the folder must be
    on storage all executors share and is never invented here.
    """
    jsc = spark.sparkContext._jsc
    current = jsc.getCheckpointDir()
    if current.isPresent():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured
    if spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared storage to name; a fresh
        # scratch folder of this run stands in for it.
        folder = tempfile.mkdtemp(prefix="tidemark-ck-")
        spark.sparkContext.setCheckpointDir(folder)
        return folder
    raise RuntimeError(
        "spark.checkpoint.dir is not set; iterative replay needs a shared "
        "checkpoint folder"
    )


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the checkpoint folder and return the copy.

    Reliable checkpoints survive the loss of executors, unlike cached or
    locally checkpointed data.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
