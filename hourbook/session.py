"""Spark session settings used by the jobs.

The settings favour large inputs: adaptive query execution re-plans joins and
coalesces shuffle partitions from runtime statistics, splits skewed join
partitions, and the session time zone is pinned so that dates do not move
between machines.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import warnings

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "hourbook",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the job defaults applied.

    On a cluster leave ``master`` unset and size ``shuffle_partitions`` so that
    one partition of the largest shuffle holds roughly 128-256 MB.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming state write below it, so that a
    lost executor never takes the only copy of intermediate data with it. On a
    cluster the setting names shared storage. Only when it is unset (a local
    session) is a fresh local folder chosen and set as the context's checkpoint folder; a
    cluster without the setting is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="hourbook-checkpoints-")
        warnings.warn(f"spark.checkpoint.dir is unset; using local folder {root}", stacklevel=2)
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the shared checkpoint folder for one run of one job."""
    return os.path.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex}")


def materialize(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and continue from the written copy.

    Used between the stages of long multi-stage jobs: it cuts the lineage (the
    plan no longer repeats every earlier stage), the stage is computed exactly
    once, and a lost executor cannot force a recomputation from the start.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
