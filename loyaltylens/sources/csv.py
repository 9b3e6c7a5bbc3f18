"""CSV reports: write with a header and quoting, read back with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "nullValue": "",
    "emptyValue": '""',
}

# Stands for quoted empty text while reading; unquoted emptiness is a missing value.
EMPTY_MARK = "\0"


def csv_sink(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Overwrites ``path`` with the rows as CSV; fields with commas, quotes or breaks are quoted.

    ``single_file`` coalesces to one part file, meant for small reports only.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def csv_source(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Reads CSV with a header, using the declared schema when given, else inferring types."""
    reader = spark.read.options(**CSV_OPTIONS | {"emptyValue": EMPTY_MARK})
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "false").option("mode", "FAILFAST")
    else:
        reader = reader.option("inferSchema", "true")
    df = reader.csv(path)
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: F.when(df[c] == EMPTY_MARK, "").otherwise(df[c]) for c in texts})
