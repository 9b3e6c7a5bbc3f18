"""Helpers shared by the corpus operators: word rules on UTF-8 bytes and table access."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Bytes that separate alphanumeric words, and the lower-casing of A-Z alone. Every
# byte of a multi-byte character is above 0x7F and therefore belongs to a word.
_ALNUM = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20
    for b in range(256)
)
_ALNUM_WORD = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def alnum_words(data: bytes) -> list[bytes]:
    """Words of digits, letters (A-Z lower-cased) and all characters outside ASCII."""
    return data.translate(_ALNUM).split()


def alnum_word_spans(text: str) -> list[tuple[int, int]]:
    """Start and end of each of those words, in code points of the original text."""
    return [m.span() for m in _ALNUM_WORD.finditer(text)]


def utf8_texts(column: pa.Array, rows: int = 256) -> Iterator[bytes]:
    """The texts of one Arrow batch as UTF-8 bytes, a few at a time; a missing text counts as empty."""
    for start in range(0, len(column), rows):
        for text in column.slice(start, rows).cast(pa.binary()).to_pylist():
            yield text or b""
    pa.default_memory_pool().release_unused()


BATCH_ROWS_CONF, BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch", 1_000


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table of the corpus.

    Rows of a corpus are long. A session that keeps Spark's default of 10,000 rows per Arrow
    batch is set to 1,000, which bounds the memory of Python workers.
    """
    if spark.conf.get(BATCH_ROWS_CONF) == "10000":
        spark.conf.set(BATCH_ROWS_CONF, BATCH_ROWS)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def pack(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text``, and all other columns in the struct ``row``, where their names can't clash."""
    return docs.select("doc_id", "text", F.struct(*[docs[c] for c in docs.columns if c != "text"]).alias("row"))


def unpack(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` from ``row`` and a new ``text``.

    ``n_chars``, where ``docs`` has it, is counted anew in rows that are marked as ``changed``.
    """
    columns = {c: F.col("row")[c] for c in docs.columns if c != "text"} | {"text": F.col("text")}
    if "n_chars" in columns:
        count = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(F.col("changed"), count).otherwise(columns["n_chars"])
    return changed.select(*[columns[c].alias(c) for c in docs.columns])
