"""Language identification: multinomial naive Bayes over hashed character n-grams.

One pass over the labelled documents counts n-grams per language, and one pass over all
documents scores them. The table of log-probabilities has a fixed number of rows and one column
for each language, so its size doesn't depend on the amount of text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from loyaltylens.llm.text import read

UNDETERMINED = "und"
GRAM_SIZES = (1, 2, 3, 4)
BUCKET_BITS = 16
SMOOTHING = 0.1
MAX_LANGUAGES = 1_000
# Characters handled at once, and slices in which tasks hand over their counts.
PART_CHARS = 1 << 16
SLICES = 16


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or 0 where it is no letter."""
    points = map(chr, range(0x110000))
    return np.fromiter((ord(c.lower()[0]) if c.isalpha() else 0 for c in points), np.uint32, 0x110000)


def gram_buckets(text: str) -> Iterator[np.ndarray]:
    """Buckets of all n-grams of a text's words, with one blank between words, a part at a time.

    Only letters count. Where a long text is split into parts, a word ends.
    """
    for start in range(0, len(text), PART_CHARS):
        part = text[start : start + PART_CHARS].encode("utf-32-le", "replace")
        codes = np.concatenate([[0], _letters()[np.frombuffer(part, np.uint32)], [0]]).astype(np.uint32)
        codes = codes[np.concatenate([[True], (codes[1:] > 0) | (codes[:-1] > 0)])]
        if len(codes) < 2:
            continue
        hashes, found = np.zeros(len(codes) + 1, np.uint32), []
        for size in range(1, min(max(GRAM_SIZES), len(codes)) + 1):
            hashes = (hashes[:-1] + codes[size - 1 :] + np.uint32(1)) * np.uint32(0x9E3779B1)
            hashes ^= hashes >> np.uint32(15)
            if size in GRAM_SIZES:
                found.append(hashes * np.uint32(0x85EBCA77) >> np.uint32(32 - BUCKET_BITS))
        yield np.concatenate(found)


def _gram_counts(labelled: DataFrame) -> dict[str, np.ndarray]:
    """Number of n-grams by language and bucket, over all rows of the columns ``text`` and ``lang``.

    Tasks add up their own rows first. What reaches the driver is one number for each bucket
    and language.
    """
    width = (1 << BUCKET_BITS) // SLICES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        waiting: dict[str, list[np.ndarray]] = {}

        def add_up(lang: str) -> None:
            counts.setdefault(lang, np.zeros(1 << BUCKET_BITS, np.int64))
            counts[lang] += np.bincount(np.concatenate(waiting.pop(lang)), minlength=1 << BUCKET_BITS)

        for batch in batches:
            for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist(), strict=True):
                for buckets in gram_buckets(text):
                    own = waiting.setdefault(lang, [])
                    own.append(buckets)
                    if len(own) * len(buckets) >= PART_CHARS:
                        add_up(lang)
        for lang in list(waiting):
            add_up(lang)
        yield from parts({(lang, i): own[i * width : (i + 1) * width] for lang, own in counts.items() for i in range(SLICES)})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[str, int], np.ndarray] = {}
        for batch in batches:
            for lang, i, packed in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                sums.setdefault((lang, i), np.zeros(width, np.int64))
                sums[lang, i] += np.frombuffer(zlib.decompress(packed), np.int64)
        yield from parts(sums)

    def parts(counts: dict[tuple[str, int], np.ndarray]) -> Iterator[pa.RecordBatch]:
        for (lang, i), own in counts.items():
            yield pa.RecordBatch.from_pydict({"lang": [lang], "slice": [i], "counts": [zlib.compress(own.tobytes(), 1)]})

    schema = "lang string, slice bigint, counts binary"
    own = labelled.select("text", "lang").where("text is not null and lang is not null")
    total = own.mapInArrow(count, schema).repartition("lang", "slice").mapInArrow(add, schema)
    found: dict[str, np.ndarray] = {}
    for lang, i, packed in total.toLocalIterator():
        if lang not in found and len(found) == MAX_LANGUAGES:
            raise ValueError(f"more than {MAX_LANGUAGES} languages among the labels")
        found.setdefault(lang, np.zeros(1 << BUCKET_BITS, np.int64))[i * width : (i + 1) * width] = np.frombuffer(
            zlib.decompress(packed), np.int64
        )
    return found


@dataclass
class LanguageModel:
    """Languages, and the log-probability of each n-gram bucket in each of them."""

    languages: list[str]
    weights: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The likeliest language of each text and its probability."""
        owners, parts, scores = [], [], np.zeros((len(texts), len(self.languages)))
        lettered = np.zeros(len(texts), bool)

        def add_up() -> None:
            # Rows of the sparse matrix of n-grams by text, times the table of weights.
            starts = np.cumsum([0, *map(len, parts[:-1])])
            np.add.at(scores, owners, np.add.reduceat(self.weights[np.concatenate(parts)], starts, axis=0, dtype=float))
            owners.clear()
            parts.clear()

        held = 0
        for i, text in enumerate(texts):
            for buckets in gram_buckets(text or ""):
                lettered[i] = True
                owners.append(i)
                parts.append(buckets)
                held += len(buckets)
                if held >= PART_CHARS:
                    add_up()
                    held = 0
        if parts:
            add_up()
        if not self.languages:
            return [UNDETERMINED] * len(texts), [0.0] * len(texts)
        # A letter lies in an n-gram of each size and place; all of them together are one observation.
        scores /= sum(GRAM_SIZES)
        best = scores.argmax(axis=1)
        likely = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
        names = [self.languages[b] if known else UNDETERMINED for b, known in zip(best, lettered, strict=True)]
        return names, np.where(lettered, likely, 0.0).tolist()


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """Learns from all rows of the columns ``text`` and ``lang``; rows that lack one of them don't count.

    Languages are equally likely before a text is read, however many documents each has.
    """
    counts = _gram_counts(labelled)
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], np.zeros((1 << BUCKET_BITS, 0), np.float32))
    table = np.stack([counts[x] for x in languages], axis=1) + SMOOTHING
    return LanguageModel(languages, np.log(table / table.sum(axis=0)).astype(np.float32))


def language(text: Column | str, model: LanguageModel, spark: SparkSession) -> Column:
    """``lang_pred`` and ``score``: the likeliest language of a text and its probability.

    A text that is missing or has no letter gets ``und`` and 0.
    """
    shared = spark.sparkContext.broadcast(model)

    @arrow_udf("struct<lang_pred:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        names, likely = shared.value.predict(texts.to_pylist())
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(likely, pa.float64())], names=["lang_pred", "score"])

    return predict(text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, predicted from its text alone.

    The model learns from the known languages of four fifths of the documents. ``held_out``
    marks the rest, on which its accuracy can be measured. Documents without an id are held out.
    One row per row of ``documents``, repeated rows included.
    """
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0
    model = fit_languages(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language("text", model, spark).alias("found")).select(
        "doc_id", "held_out", "found.*"
    )
