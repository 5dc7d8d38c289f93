"""Session helpers shared by jobs that cut lineage or keep state on disk."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, taken from ``spark.checkpoint.dir``.

    On a cluster this setting names a folder every executor can reach.  When
    the session has no such setting and no checkpoint folder was set on the
    context, a fresh folder under the warehouse directory is used, which keeps
    local runs and tests working.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_checkpoints"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path below the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def persist_sized(df: DataFrame) -> DataFrame:
    """Keep ``df`` for several uses, in as many partitions as its size needs.

    By default a kept result has all shuffle partitions, so every table written from it would get a file
    from each of them, however few lines a batch has.
    """
    conf, setting = df.sparkSession.conf, "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
    before = conf.get(setting)
    conf.set(setting, "true")
    try:
        return df.persist()
    finally:
        conf.set(setting, before)
