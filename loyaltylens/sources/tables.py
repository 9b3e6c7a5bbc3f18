"""Readers for the source tables, with declared schemas checked at the edge."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from loyaltylens.sources.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table does not carry the declared columns and types."""


def table_path(location: str, name: str) -> str:
    """Path of a table stored as ``<location>/<name>.parquet`` (file or folder)."""
    return os.path.join(location, f"{name}.parquet")


def _same_type(declared: T.DataType, stored: T.DataType) -> bool:
    if declared == stored:
        return True
    # Integer widths may differ in storage; both read as the declared long.
    ints = (T.IntegerType, T.LongType, T.ShortType, T.ByteType)
    return isinstance(declared, T.LongType) and isinstance(stored, ints)


def read_table(spark: SparkSession, location: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Reads one Parquet table with its declared schema; fails fast on a mismatch.

    The stored schema comes from the file footers (no data scan). Every declared
    column must exist with a compatible type; extra stored columns are ignored.
    """
    schema = schema or SCHEMAS[name]
    path = table_path(location, name)
    stored = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    problems = []
    for f in schema.fields:
        if f.name not in stored:
            problems.append(f"missing column {f.name}")
        elif not _same_type(f.dataType, stored[f.name]):
            problems.append(f"{f.name}: stored {stored[f.name].simpleString()}, declared {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    df = spark.read.parquet(path)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass(frozen=True)
class Sources:
    """The four source tables of one data location."""

    sessions: DataFrame
    users: DataFrame
    flights: DataFrame
    hotels: DataFrame


def scan_tables(spark: SparkSession, location: str) -> Sources:
    """Reads sessions, users, flights and hotels with their declared schemas."""
    return Sources(*(read_table(spark, location, n) for n in ("sessions", "users", "flights", "hotels")))
