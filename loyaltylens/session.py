"""Session settings and lineage cuts used across the package."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the analyses rely on; a cluster may override any of them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "loyaltylens", conf: dict | None = None) -> SparkSession:
    """Creates or returns a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    A session that names none in ``spark.checkpoint.dir`` gets one inside its warehouse
    folder, which executors share as well.
    """
    found = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        found = f"{spark.conf.get('spark.sql.warehouse.dir')}/_checkpoints"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(found)
    return found


def materialize(df: DataFrame) -> DataFrame:
    """Cuts the lineage of a reused intermediate by a reliable checkpoint in the shared folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# Folder names of this process's stored intermediates, by session folder.
_RUN = f"intermediates-{uuid.uuid4().hex}"


def new_folder(spark: SparkSession) -> str:
    """The name of an unused folder among the stored intermediates, for files in other formats."""
    return f"{checkpoint_dir(spark)}/{_RUN}/{uuid.uuid4().hex}"


def store(df: DataFrame) -> DataFrame:
    """Writes a reused intermediate as Parquet in the shared folder and reads it back.

    Unlike a checkpoint, later scans read only the columns and rows they need.
    """
    path = new_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_intermediates(spark: SparkSession) -> None:
    """Removes the stored intermediates of this process, once all results that read them are consumed."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{checkpoint_dir(spark)}/{_RUN}")
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
