"""The shared folder for intermediate tables: the session's ``spark.checkpoint.dir``."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from clickmill import errors


def checkpoint_base(spark: SparkSession) -> str:
    """The session's checkpoint folder; raises if the session names none."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise errors.LoadError("set spark.checkpoint.dir to a shared folder for intermediate tables")
    return base.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint()`` at the session's checkpoint folder if the context has none."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_base(spark))


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run under the session's checkpoint folder.

    The checkpoint folder is the cluster's shared storage for intermediate
    tables; machine-local temporary folders are not used.
    """
    return f"{checkpoint_base(spark)}/clickmill/{name}-{uuid.uuid4().hex}"


def stage_parquet(df, name: str):
    """Write rows once as Parquet in a fresh work folder and read them back, cutting the lineage."""
    path = work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
