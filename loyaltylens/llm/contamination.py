"""Finds and removes passages of benchmark items in training documents.

All items go into one suffix automaton over words. A document streams through it once; the
automaton's state tells at each word how many words before it stand the same way in some
item. Work per word is constant on average, however many items there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from loyaltylens.llm.text import alnum_word_spans, alnum_words, pack, read, unpack, utf8_texts
from loyaltylens.session import materialize

WINDOW = 10
BLOCK_WORDS = 200_000

Item = tuple[str | None, list[bytes]]
_FOUND = "struct<n_words:bigint,spans:array<struct<start:bigint,end:bigint>>,items:array<string>>"


class ItemAutomaton:
    """Suffix automaton of items' words, which finds their windows in a document.

    A window is ``window`` consecutive words of an item, or a shorter item as a whole.
    """

    def __init__(self, items: list[Item], window: int = WINDOW):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, words in items:
            state = 0
            for w in words:
                state = self._extend(state, w)
        order = sorted(range(1, len(self.link)), key=self.length.__getitem__)
        # The state that holds the last ``window`` words of a longer match.
        self.at_window = [0] * len(self.link)
        for v in order:
            if self.length[v] >= window:
                up = self.link[v]
                self.at_window[v] = v if self.length[up] < window else self.at_window[up]
        self.owners: dict[int, set[str]] = {}
        short: dict[int, set[tuple[int, str | None]]] = {}
        for name, words in items:
            state = 0
            for w in words:
                state = self.next[state][w]
                if self.at_window[state]:
                    owners = self.owners.setdefault(self.at_window[state], set())
                    if name is not None:
                        owners.add(name)
            if 0 < len(words) < window:
                while self.length[self.link[state]] >= len(words):
                    state = self.link[state]
                short.setdefault(state, set()).add((len(words), name))
        self.short: list[tuple[tuple[int, str | None], ...]] = [()] * len(self.link)
        for v in order:
            self.short[v] = (*short.get(v, ()), *self.short[self.link[v]])

    def _state(self, like: dict[bytes, int], link: int, length: int) -> int:
        self.next.append(dict(like))
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

    def _split(self, parent: int, word: bytes) -> int:
        """The state of exactly the parent's words and ``word``, cloned off a longer one if need be."""
        found = self.next[parent][word]
        if self.length[found] == self.length[parent] + 1:
            return found
        clone = self._state(self.next[found], self.link[found], self.length[parent] + 1)
        self.link[found] = clone
        while parent >= 0 and self.next[parent].get(word) == found:
            self.next[parent][word] = clone
            parent = self.link[parent]
        return clone

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state({}, 0, self.length[last] + 1)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Disjoint spans of words inside any window, in order, and the items with such windows."""
        step, link, length, short, window = self.next, self.link, self.length, self.short, self.window
        spans: list[tuple[int, int]] = []
        states, names = set(), set()
        state = matched = 0
        for i, w in enumerate(words, 1):
            there = step[state].get(w)
            while there is None and state:
                state = link[state]
                matched = length[state]
                there = step[state].get(w)
            if there is None:
                continue
            state, matched = there, matched + 1
            hit = 0
            if matched >= window:
                hit = matched
                states.add(self.at_window[state])
            if short[state]:
                for n, name in short[state]:
                    if n <= matched:
                        hit = max(hit, n)
                        names.add(name)
            if hit:
                start = i - hit
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, i))
        names.discard(None)
        return spans, names.union(*(self.owners[s] for s in states))


def _merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and merged[-1][1] >= start:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


@lru_cache(maxsize=1)
def _automaton(shared: Broadcast, window: int) -> ItemAutomaton:
    return ItemAutomaton(shared.value, window)


def _blocks(items: DataFrame, block_words: int) -> Iterator[list[Item]]:
    """Distinct items in blocks of about ``block_words`` words; one partition at a time passes the driver."""
    block, held = [], 0
    rows = items.select(F.col("item_id").cast("string"), "text").where("text is not null").distinct()
    for name, text in rows.toLocalIterator():
        words = alnum_words(text.encode())
        block.append((name, words))
        held += len(words)
        if held >= block_words:
            yield block
            block, held = [], 0
    if block:
        yield block


def find_passages(
    docs: DataFrame, items: DataFrame, found: str = "found", window: int = WINDOW, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Adds a struct ``found`` to ``docs``: words, spans inside item windows, and those items' ids.

    Spans count words from 0, end exclusive. Case and punctuation don't matter. A missing
    text has no words; an item without words, or without an id, is never listed. Items are
    searched in blocks of about ``block_words`` words, each broadcast by itself, so memory is
    bounded for any number of items; documents pass once per block.
    """
    spark = docs.sparkSession

    def search(block: list[Item]):
        shared = spark.sparkContext.broadcast(block)

        @arrow_udf(_FOUND)
        def locate(texts: pa.Array, earlier: pa.Array) -> pa.Array:
            automaton = _automaton(shared, window)
            counts, spans, names = [], [], []
            for data, before in zip(utf8_texts(texts), earlier.to_pylist(), strict=True):
                words = alnum_words(data)
                here, owners = automaton.scan(words)
                if before:
                    here = _merge(here + [(s["start"], s["end"]) for s in before["spans"]])
                    owners.update(before["items"])
                counts.append(len(words))
                spans.append([{"start": a, "end": b} for a, b in here])
                names.append(sorted(owners))
            span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
            columns = [pa.array(counts, pa.int64()), pa.array(spans, pa.list_(span)), pa.array(names, pa.list_(pa.string()))]
            return pa.StructArray.from_arrays(columns, names=["n_words", "spans", "items"])

        return locate

    blocks = _blocks(items, block_words)
    docs = docs.withColumn(found, search(next(blocks, []))(F.col("text"), F.lit(None).cast(_FOUND)))
    for block in blocks:
        docs = materialize(docs).withColumn(found, search(block)(F.col("text"), F.col(found)))
    return docs


def span_words(spans: Column) -> Column:
    """Total number of words in disjoint spans."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s.end - s.start)


def _cut(text: Column, spans: Column) -> Column:
    """The text without the given spans of words."""

    @arrow_udf("string")
    def cut(texts: pa.Array, removed: pa.Array) -> pa.Array:
        kept = []
        for text, gone in zip(texts.to_pylist(), removed.to_pylist(), strict=True):
            if gone:
                places, parts, start = alnum_word_spans(text), [], 0
                for s in gone:
                    parts.append(text[start : places[s["start"]][0]])
                    start = places[s["end"] - 1][1]
                text = "".join([*parts, text[start:]])
            kept.append(text)
        return pa.array(kept, pa.string())

    return cut(text, spans)


def remove_passages(
    docs: DataFrame, items: DataFrame, max_span_words: int = WINDOW - 1, max_coverage: float = 0.5, window: int = WINDOW
) -> DataFrame:
    """``docs`` without spans of more than ``max_span_words`` words that also stand in an item.

    Documents of which such spans cover more than ``max_coverage`` go as a whole. All columns
    stay; ``n_chars``, where there is one, follows the new text. Other texts don't change.
    """
    found = find_passages(pack(docs), items, window=window)
    long = F.filter("found.spans", lambda s: s.end - s.start > max_span_words)
    found = found.select("row", "text", "found.n_words", long.alias("spans"))
    found = found.where(span_words(F.col("spans")) <= max_coverage * F.col("n_words"))
    cut = F.when(F.size("spans") > 0, _cut(F.col("text"), F.col("spans"))).otherwise(F.col("text"))
    return unpack(found.select("row", cut.alias("text"), (F.size("spans") > 0).alias("changed")), docs)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in windows of ``benchmark`` items, and of how many items.

    One row per row of ``documents``. ``items_sha256`` is the digest of the sorted item ids.
    """
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    found = find_passages(docs, read(spark, data_dir, "benchmark")).select("doc_id", "found.*")
    return found.select(
        "doc_id",
        "n_words",
        span_words(F.col("spans")).alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )
