"""Ranked search of all documents for many queries at once, with exact scores and ranks.

Documents are searched in blocks. A block has a list for each query term, its documents ordered
by how much the term adds to their scores. For each query the lists are read in step, from the
top. What was read gives each document a lower bound of its score, and what the unread rest of
each list can still add gives an upper bound. Reading ends as soon as no other document can
reach the best ones, and their own bounds meet.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loyaltylens.llm.text import alnum_words, read, utf8_texts

BEST = 10
# Bytes of query texts that one search holds, and bytes of documents in a block; neither changes a result.
QUERY_BYTES = 32 << 20
BLOCK_BYTES = 16 << 20
ROW_BYTES = 256  # what a query takes besides its text
FIRST_READ = 256
NO_ID = 2**63 - 1


@dataclass
class Corpus:
    """Documents with a term, terms of all of them, and how many documents hold each query term."""

    documents: int
    terms: int
    held_by: np.ndarray

    def weights(self) -> np.ndarray:
        return np.array([math.floor(1000 * math.log((2 * self.documents + 2) / (2 * n + 1))) for n in self.held_by.tolist()], np.int64)

    def length(self, terms: int) -> int:
        """A document's length in relation to the average, in percent, moved a quarter towards 100."""
        return 25 + 75 * terms * self.documents // self.terms


def corpus_statistics(docs: DataFrame, numbers: dict[bytes, int]) -> Corpus:
    """Counts over all texts. ``numbers`` gives each query term its place in ``held_by``."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        held_by, documents, terms = np.zeros(len(known), np.int64), 0, 0
        for batch in batches:
            for data in utf8_texts(batch.column(0)):
                words = alnum_words(data)
                documents += bool(words)
                terms += len(words)
                held_by[np.array([known[w] for w in set(words) if w in known], np.int64)] += 1
        held = np.flatnonzero(held_by)
        # Two more places hold the sums over all documents.
        places = np.concatenate([held, [len(known), len(known) + 1]])
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(np.concatenate([held_by[held], [documents, terms]]))], ["place", "n"])

    counted = docs.select("text").mapInArrow(count, "place bigint, n bigint").groupBy("place").agg(F.sum("n").alias("n"))
    total = np.zeros(len(numbers) + 2, np.int64)
    for place, n in counted.toLocalIterator():
        total[place] = n
    return Corpus(int(total[-2]), int(total[-1]), total[:-2])


def best_of_lists(lists: list[tuple[np.ndarray, np.ndarray]], size: int, best: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
    """Members with the highest sums over all lists, ties with the last of them included.

    A list has members (numbers below ``size``, each once) and what it adds to them, the most
    first. Members below ``floor`` are left out, even if there are fewer than ``best`` others.
    """
    lower, seen = np.zeros(size, np.int64), np.zeros((len(lists), size), np.int8)
    open_, read_to, step = np.arange(size), 0, FIRST_READ
    while True:
        rest = np.zeros(len(lists), np.int64)  # the most that the unread part of each list adds
        for i, (members, gains) in enumerate(lists):
            if read_to < len(members):
                now = members[read_to : read_to + step]
                lower[now] += gains[read_to : read_to + step]
                seen[i, now] = 1
                if read_to + step < len(members):
                    rest[i] = gains[read_to + step]
        read_to, step = read_to + step, 4 * step
        left = np.flatnonzero(rest)
        missing = rest.sum() - rest[left] @ seen[np.ix_(left, open_)] if len(left) else 0
        sure = lower[open_]
        if len(open_) > best:
            floor = max(floor, int(np.partition(sure, -best)[-best]))
        stays = sure + missing >= max(floor, 1)
        settled = not len(left) or not (stays & (missing > 0)).any()
        open_ = open_[stays]
        if settled:
            return open_, lower[open_]


class _Search:
    """One task's search: the best documents of each query in all blocks so far."""

    def __init__(self, queries: list[tuple[np.ndarray, np.ndarray]], numbers: dict[bytes, int], corpus: Corpus, best: int, block_bytes: int):
        self.queries, self.numbers, self.corpus, self.best, self.block_bytes = queries, numbers, corpus, best, block_bytes
        self.weights = corpus.weights()
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]
        self._clear()

    def _clear(self) -> None:
        self.ids, self.lengths, self.terms, self.times, self.held = [], [], [], [], 0

    def add(self, doc_id: int | None, data: bytes) -> None:
        words = alnum_words(data)
        if not words:
            return
        own = {self.numbers[w]: n for w, n in Counter(words).items() if w in self.numbers}
        self.ids.append(NO_ID if doc_id is None else doc_id)
        self.lengths.append(self.corpus.length(len(words)))
        self.terms.append(np.fromiter(own.keys(), np.int64, len(own)))
        self.times.append(np.fromiter(own.values(), np.int64, len(own)))
        self.held += len(data)
        if self.held >= self.block_bytes:
            self.search()

    def search(self) -> None:
        """Ranks the documents held for every query, together with the best ones of earlier blocks."""
        if not self.ids:
            return
        ids, terms, times = np.array(self.ids), np.concatenate(self.terms), np.concatenate(self.times)
        members = np.repeat(np.arange(len(ids)), [len(t) for t in self.terms])
        impacts = 1_000_000_000 * times // (1000 * times + 8 * np.array(self.lengths)[members])
        order = np.lexsort((-impacts, terms))
        members, impacts = members[order], impacts[order]
        ends = np.searchsorted(terms[order], np.arange(len(self.numbers) + 1))
        for i, (wanted, repeats) in enumerate(self.queries):
            lists = [
                (members[ends[t] : ends[t + 1]], impacts[ends[t] : ends[t + 1]] * (self.weights[t] * n))
                for t, n in zip(wanted.tolist(), repeats.tolist(), strict=True)
                if ends[t] < ends[t + 1] and self.weights[t]
            ]
            if lists:
                known, scores = self.found[i]
                now, gained = best_of_lists(lists, len(ids), self.best, int(scores[-1]) if len(scores) == self.best else 0)
                known, scores = np.concatenate([known, ids[now]]), np.concatenate([scores, gained])
                top = np.lexsort((known, -scores))[: self.best]
                self.found[i] = known[top], scores[top]
        self._clear()


def search_documents(docs: DataFrame, queries: DataFrame, best: int = BEST, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score``: the ``best`` documents for each query.

    ``queries`` has the columns ``item_id`` and ``text``. Only documents that share a term with
    the query are found. Equal scores rank by ``doc_id``, documents without one last. Each row
    of either table counts by itself, also if it repeats another. Queries that are too many to
    be held by every task are searched in several passes over the documents.
    """
    queries = queries.where("text is not null").select("item_id", "text")
    size = queries.agg(F.sum(F.octet_length("text") + ROW_BYTES)).first()[0] or 0
    passes = 1 + size // QUERY_BYTES
    place = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    found = reduce(DataFrame.union, [_search(docs, queries.where(place == i), best, i, block_bytes) for i in range(passes)])
    order = Window.partitionBy("part", "item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select("item_id", "rank", "doc_id", "score")


def _search(docs: DataFrame, queries: DataFrame, best: int, part: int, block_bytes: int) -> DataFrame:
    """The best documents of each task for each of the queries, which are few enough to be held."""
    rows = queries.collect()
    counts = [Counter(alnum_words(r.text.encode())) for r in rows]
    numbers = {w: i for i, w in enumerate(sorted(set().union(*counts)))}
    corpus = corpus_statistics(docs, numbers)
    wanted = [(np.array([numbers[w] for w in c], np.int64), np.array(list(c.values()), np.int64)) for c in counts]
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((wanted, numbers, corpus))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = _Search(*shared.value, best, block_bytes)
        for batch in batches:
            for doc_id, data in zip(batch["doc_id"].to_pylist(), utf8_texts(batch["text"]), strict=True):
                held.add(doc_id, data)
        held.search()
        for i, (ids, scores) in enumerate(held.found):
            if len(ids):
                columns = [pa.array([i] * len(ids), pa.int64()), pa.array(ids, mask=ids == NO_ID), pa.array(scores)]
                yield pa.RecordBatch.from_arrays(columns, ["item", "doc_id", "score"])

    found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, "item bigint, doc_id bigint, score bigint")
    id_type = queries.schema["item_id"].dataType.simpleString()
    names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(rows)], f"item bigint, item_id {id_type}")
    return found.join(F.broadcast(names), "item").withColumn("part", F.lit(part))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to see what an item is made of."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return search_documents(docs, read(spark, data_dir, "benchmark"))
