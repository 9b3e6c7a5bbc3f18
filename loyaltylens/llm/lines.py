"""Drops lines that many documents share, and puts the other lines together again.

Only hashes of lines are shuffled to be counted. Texts move once, to meet the positions of
their dropped lines, and only if those are too many to be sent to every executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loyaltylens.llm.text import pack, read, unpack
from loyaltylens.session import store

MIN_CHARS = 40
MIN_DOCUMENTS = 5
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """Lower-cases A-Z alone. ``lower`` does the same, faster, where all characters are ASCII."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))


def shared_lines(lines: DataFrame, min_documents: int) -> DataFrame:
    """Line keys held by at least ``min_documents`` documents, and the largest id among these."""
    per_document = lines.where("doc_id is not null").select("key_a", "key_b", "doc_id").distinct()
    counted = per_document.groupBy("key_a", "key_b").agg(F.count("*").alias("held_by"), F.max("doc_id").alias("keeper"))
    return counted.where(F.col("held_by") >= min_documents).select("key_a", "key_b", "keeper")


def drop_shared_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Adds ``new_text``, ``n_lines`` and ``n_dropped`` to the columns ``doc_id``, ``text`` and ``row``.

    A line's key is the line without white space around it, A-Z lower-cased. Keys of at least
    ``min_chars`` characters that ``min_documents`` documents hold lose all their lines, except
    in the document with the largest id. A missing or empty text is one empty line. Rows that
    share an id are one document when keys are counted. Rows without an id don't count as
    documents, but lose lines that others share.
    """
    text = F.coalesce("text", F.lit(""))
    marked = docs.withColumn("text", text).withColumn("text_hash", F.xxhash64("text"))
    line = F.trim(F.col("line"), F.lit(" \t\n\x0b\x0c\r"))
    lines = (
        marked.select("doc_id", "text_hash", F.posexplode(F.split("text", "\n", -1)).alias("position", "line"))
        .select("doc_id", "text_hash", "position", line.alias("line"))
        .where(F.char_length("line") >= min_chars)
        .withColumn("key", lower_ascii(F.col("line")))
        # Two hashes: among many billions of lines a single one would meet by chance.
        .select("doc_id", "text_hash", "position", F.xxhash64("key").alias("key_a"), F.xxhash64(F.lit(1), "key").alias("key_b"))
    )
    # Stored, since a join can split a very common line's rows only if neither side is aggregated in it.
    shared = store(shared_lines(lines, min_documents))
    dropped = (
        lines.join(shared, ["key_a", "key_b"])
        .where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy(F.col("doc_id").alias("dropped_id"), F.col("text_hash").alias("dropped_hash"))
        .agg(F.collect_set("position").alias("dropped"))
    )
    split = marked.withColumn("lines", F.split("text", "\n", -1)).drop("text")
    same = F.col("doc_id").eqNullSafe(F.col("dropped_id")) & (F.col("text_hash") == F.col("dropped_hash"))
    joined = split.join(dropped, same, "left")
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("dropped"))
    rest = F.transform(kept, lambda i: F.col("lines")[i])
    return joined.select(
        *[c for c in docs.columns if c != "text"],
        F.array_join(F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(rest), "\n").alias("new_text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).cast("long").alias("n_dropped"),
    )


def remove_shared_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``docs`` with the same rows and columns, without lines that other documents keep."""
    packed = pack(docs).withColumn("missing", F.col("text").isNull())
    found = drop_shared_lines(packed, min_chars, min_documents)
    text = F.when(~F.col("missing"), F.col("new_text"))
    return unpack(found.select("row", text.alias("text"), (F.col("n_dropped") > 0).alias("changed")), docs)


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document before and after, and a digest of the text that stays.

    One row per row of ``documents``.
    """
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return drop_shared_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("new_text", 256).alias("kept_sha256"))
