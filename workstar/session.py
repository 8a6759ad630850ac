"""Session helpers: recommended settings and shared working folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed for: adaptive execution re-plans joins and
# splits skewed partitions at runtime; UTC keeps date arithmetic stable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app: str = "workstar", master: str | None = None,
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for k, v in settings.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job-owned intermediate tables.

    Uses the cluster's ``spark.checkpoint.dir``.  Only a local-mode session
    without one gets a fresh private folder; on a cluster the setting is
    required, because a machine-local folder would not survive executor loss.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not _is_local(spark):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="workstar-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def job_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one job run."""
    root = checkpoint_root(spark)
    path = os.path.join(root, f"{purpose}-{uuid.uuid4().hex[:12]}")
    return path


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once into a new job folder and read it back.

    Later steps start from the files: nothing is computed twice, and a lost
    executor costs a re-read only.
    """
    path = job_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def warehouse_root(spark: SparkSession) -> str:
    """Folder where the HR warehouse versions are stored (the session's warehouse).

    On a cluster ``spark.sql.warehouse.dir`` must be set; its default is a folder of one machine.
    """
    if not _is_local(spark) and not spark.sparkContext.getConf().contains("spark.sql.warehouse.dir"):
        raise RuntimeError("spark.sql.warehouse.dir must name a shared folder on a cluster")
    base = spark.conf.get("spark.sql.warehouse.dir")
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, "workstar_hr")
