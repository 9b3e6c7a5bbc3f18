"""Tables that are replaced as a whole, by versions.

A new version is written next to those before it. It becomes the current one with the marker
file that Spark writes at the very end, so readers see either the old table or the whole new
one, and a run that stops in between changes nothing. Old versions stay until whoever owns the
folder removes them: a reader may still be using them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _versions(spark: SparkSession, folder: str) -> list[str]:
    """Names of all complete versions in a folder, oldest first."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    found = hadoop.Path(f"{folder}/version-*/_SUCCESS")
    complete = found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(found)
    return sorted(f.getPath().getParent().getName() for f in complete or [])


def write_version(df: DataFrame, folder: str) -> DataFrame:
    """Stores ``df`` as the current version of the table in ``folder`` and reads it back."""
    spark = df.sparkSession
    last = max((int(v.split("-")[1]) for v in _versions(spark, folder)), default=0)
    path = f"{folder}/version-{last + 1:012}-{uuid.uuid4().hex}"
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_current(spark: SparkSession, folder: str) -> DataFrame:
    """The newest complete version of the table in ``folder``."""
    versions = _versions(spark, folder)
    if not versions:
        raise FileNotFoundError(f"no complete version in {folder}")
    return spark.read.parquet(f"{folder}/{versions[-1]}")
