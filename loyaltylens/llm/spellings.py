"""Groups spelling variants: words that differ by one inserted, deleted or replaced letter.

The vocabulary is an automaton, and so is the change of one letter. Composed with each other
they accept exactly the pairs of words that are one letter apart. The vocabulary is dealt out by
the automaton's first states: words that begin alike go to one partition, where pairs that
differ later are found. Pairs that differ at the beginning end alike, so a second deal, by the
words' ends, finds these.

Where very many words begin (or end) alike, they are dealt again by what they share on both
sides of a difference within a few letters, so no partition has to hold an unbounded group.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loyaltylens.llm.text import read
from loyaltylens.session import store

MIN_LETTERS = 7
MIN_COUNT = 2
RATIO = 10
DROP_ONE_IN = 31
# Letters that partitions share. Words have at least seven letters and pairs at most one
# difference, so a pair that doesn't share the first three letters shares the last four.
FIRST, LAST = 3, 4
MAX_GROUP = 50_000
WINDOW = 3
MAX_WINDOWS = 8
HELD_WORDS = 300_000

# Latin-1 bytes of letters, A-Z lower-cased; all other characters separate words.
_LETTERS = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x61 <= b <= 0x7A or b >= 0xC0 else 0x20 for b in range(256))


def words_of(doc_id: int | None, text: str) -> Counter[str]:
    """A document's words of at least seven letters and how often each occurs.

    One in 31 words, chosen by a hash of document and word, loses a letter. That plants
    misspellings whose right form is known, so the grouping can be judged by them.
    """
    found: Counter[str] = Counter()
    start = zlib.crc32(b"%s:" % (b"" if doc_id is None else str(doc_id).encode()))
    runs = text.encode("latin-1", "replace").translate(_LETTERS).split()
    for run, n in Counter(r for r in runs if len(r) >= MIN_LETTERS).items():
        word = run.decode("latin-1")
        chosen = zlib.crc32(run if run.isascii() else word.encode(), start)
        if chosen % DROP_ONE_IN == 0:
            place = chosen % len(word)
            word = word[:place] + word[place + 1 :]
            if len(word) < MIN_LETTERS:
                continue
        found[word] += n
    return found


def vocabulary(docs: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n``: all words of all texts that occur at least ``min_count`` times.

    Each task adds up its own counts first, so a frequent word is no hot key.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                held.update(words_of(doc_id, text))
                if len(held) > HELD_WORDS:
                    yield from rows(held)
                    held.clear()
        yield from rows(held)

    def rows(counts: Counter[str]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    counted = docs.select("doc_id", "text").where("text is not null").mapInArrow(count, "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


class Acceptor:
    """The minimal automaton that accepts sorted words of a list, and numbers them in order.

    States are numbered so that each comes after all it leads to. ``arcs[s]`` lists a letter,
    the next state, and how many words from ``s`` come before those of this arc.
    """

    def __init__(self, words: list[str]):
        self.arcs: list[list[tuple[str, int, int]]] = []
        self.final: list[bool] = []
        self.size: list[int] = []  # words accepted from a state
        self.letters: list[set[str]] = []
        known: dict[tuple, int] = {}
        path: list[list] = [[False]]
        last = ""
        for word in [*words, ""]:
            shared = 0
            for a, b in zip(word, last, strict=False):
                if a != b:
                    break
                shared += 1
            while len(path) > shared + 1:
                state = self._state(known, path.pop())
                path[-1].append((last[len(path) - 1], state))
            path += [[False] for _ in range(len(word) - shared)]
            if word:
                path[-1][0] = True
            last = word
        self.start = self._state(known, path[0])

    def _state(self, known: dict[tuple, int], found: list) -> int:
        key = tuple(found)
        if key not in known:
            known[key] = len(self.arcs)
            before, arcs = int(found[0]), []
            for letter, state in found[1:]:
                arcs.append((letter, state, before))
                before += self.size[state]
            self.arcs.append(arcs)
            self.final.append(found[0])
            self.size.append(before)
            self.letters.append({a[0] for a in arcs})
        return known[key]

    def common(self, one: int, other: int) -> list[tuple[int, int]]:
        """Numbers, from both states, of all word ends that both accept."""
        found, waiting = [], [(one, other, 0, 0)]
        while waiting:
            a, b, i, j = waiting.pop()
            if a == b:
                found += [(i + k, j + k) for k in range(self.size[a])]
                continue
            if self.final[a] and self.final[b]:
                found.append((i, j))
            if self.letters[a].isdisjoint(self.letters[b]):
                continue
            there = {letter: (state, before) for letter, state, before in self.arcs[b]}
            for letter, state, before in self.arcs[a]:
                if letter in there:
                    waiting.append((state, there[letter][0], i + before, j + there[letter][1]))
        return found

    def one_change(self, state: int) -> list[tuple[int, int]]:
        """Pairs of words from a state that differ in their first letter, and by one change only."""
        arcs, found = self.arcs[state], []
        for k, (_, to, before) in enumerate(arcs):
            # One word has this letter where the other has a different one,
            for _, other, there in arcs[k + 1 :]:
                found += [(before + i, there + j) for i, j in self.common(to, other)]
            # or has it in addition. What follows must not begin with it: then they differ later.
            if len(arcs) > 1 or self.final[state]:
                found += [(before + i, j) for i, j in self.common(to, state) if not before <= j < before + self.size[to]]
        return found

    def near_pairs(self) -> Iterator[tuple[int, int]]:
        """Numbers of all pairs of words that differ by one inserted, deleted or replaced letter."""
        changes = [self.one_change(state) for state in range(len(self.arcs))]
        leads = []  # whether a change is possible at a state or after it
        for state, arcs in enumerate(self.arcs):
            leads.append(bool(changes[state]) or any(leads[to] for _, to, _ in arcs))
        waiting = [(self.start, 0)]
        while waiting:
            state, before = waiting.pop()
            for i, j in changes[state]:
                yield before + i, before + j
            waiting += [(to, before + there) for _, to, there in self.arcs[state] if leads[to]]


def _group(words: list[tuple[str, int]], low: int, high: int, longest: int) -> Iterator[tuple]:
    """Each word with its near words in one partition: how many, and the most frequent.

    Pairs count here if they first differ at a letter from ``low`` to before ``high``, and if
    the longer has ``longest`` letters, where that isn't 0. So each counts in one partition.
    """
    best = {word: [n, 0, 0, ""] for word, n in words}
    if len(best) > 1:
        turned = low == 0
        spelled = sorted(word[::-1] if turned else word for word in best)
        for i, j in Acceptor(spelled).near_pairs():
            one, other = (spelled[i][::-1], spelled[j][::-1]) if turned else (spelled[i], spelled[j])
            if one[:low] == other[:low] and one[:high] != other[:high] and longest in (0, max(len(one), len(other))):
                for a, b in ((one, other), (other, one)):
                    own, n = best[a], best[b][0]
                    own[1] += 1
                    if (-n, b) < (-own[2], own[3]):
                        own[2:] = n, b
    for word, (n, near, form_n, form) in best.items():
        yield word, n, near, form_n or None, form or None


def _deal(words: DataFrame, max_group: int) -> DataFrame:
    """Each word once for every partition it belongs to: ``key``, ``low``, ``high``, ``longest``."""
    word, size = F.col("word"), F.char_length("word")
    whole = 2**31 - 1

    def place(key: Column, low, high, longest) -> Column:
        return F.struct(key.alias("key"), *[x.cast("int").alias(n) for x, n in ((low, "low"), (high, "high"), (longest, "longest"))])

    both = F.array(
        place(F.concat(F.lit("<"), F.left(word, F.lit(FIRST))), F.lit(FIRST), F.lit(whole), F.lit(0)),
        place(F.concat(F.lit(">"), F.right(word, F.lit(LAST))), F.lit(0), F.lit(FIRST), F.lit(0)),
    )
    dealt = store(words.select("word", "n", F.explode(both).alias("at")).select("word", "n", "at.*"))
    crowded = dealt.groupBy("key").agg(F.count("*").alias("members")).where(F.col("members") > max_group).select("key")

    # The few letters within which a pair differs; what lies before and after them is the key.
    def windows(longest: Column) -> Column:
        width = F.greatest(F.lit(WINDOW), F.ceil(longest / MAX_WINDOWS))
        starts = F.when(F.col("low") == 0, F.array(F.lit(0).cast("long"))).otherwise(F.sequence(F.lit(FIRST).cast("long"), longest - 1, width))

        def at(low: Column) -> Column:
            high = F.when(F.col("low") == 0, F.lit(FIRST)).otherwise(low + width)
            after = F.right(word, F.greatest(longest - high, F.lit(0)).cast("int"))
            return place(F.concat_ws("|", longest, low, F.left(word, low.cast("int")), after), low, high, longest)

        return F.transform(starts, at)

    again = F.concat(windows(size.cast("long")), windows(size.cast("long") + 1))
    split = dealt.join(crowded, "key").select("word", "n", F.explode(again).alias("at")).select("word", "n", "at.*")
    return dealt.join(crowded, "key", "left_anti").select(split.columns).union(split)


def near_words(words: DataFrame, max_group: int = MAX_GROUP) -> DataFrame:
    """``words`` (``word``, ``n``) with ``n_near``, ``form`` and ``form_n``.

    ``n_near`` counts the words that are one inserted, deleted or replaced letter away, and
    ``form`` is the most frequent of them, ``form_n`` its count; of equals the first in
    alphabetic order of code points.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, at, held = None, (), []
        for batch in batches:
            found = []
            for word, n, *place in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if place[0] != key:
                    found += _group(held, *at) if held else []
                    key, at, held = place[0], place[1:], []
                held.append((word, n))
            yield rows(found)
        yield rows(list(_group(held, *at)) if held else [])

    schema = "word string, n bigint, near bigint, form_n bigint, form string"

    def rows(found: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string()]
        names = [x.split(" ")[0] for x in schema.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], kind) for i, kind in enumerate(kinds)], names)

    dealt = _deal(words, max_group).select("word", "n", "key", "low", "high", "longest")
    found = dealt.repartition("key").sortWithinPartitions("key").mapInArrow(find, schema)
    best = F.min(F.when(F.col("form_n").isNotNull(), F.struct((-F.col("form_n")).alias("less"), "form")))
    near = found.groupBy("word").agg(F.first("n").alias("n"), F.sum("near").alias("n_near"), best.alias("best"))
    return near.select("word", "n", "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n"))


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where following ``form`` from word to word ends.

    Each step doubles the distance covered, and a form is always more frequent than its word,
    so a handful of steps are enough for any vocabulary.
    """
    found = store(forms.select("word", F.col("form").alias("root")))
    while True:
        further = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        found = store(found.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        if found.where("next is not null").isEmpty():
            return found.select("word", "root")
        found = found.drop("next")


def spelling_variants(docs: DataFrame, ratio: int = RATIO, max_group: int = MAX_GROUP) -> DataFrame:
    """Every word of the texts with its near words, its ``form`` and the ``root`` of its group.

    A word's form is its most frequent near word, if that is ``ratio`` times as frequent;
    otherwise the word stands for itself, and ``form`` and ``form_n`` are missing.
    """
    near = near_words(vocabulary(docs), max_group)
    usual = F.col("form_n") >= ratio * F.col("n")
    near = store(near.withColumns({c: F.when(usual, F.col(c)) for c in ("form", "form_n")}))
    found = near.join(roots(near.where("form is not null")), "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants among the words of all ``documents``; missing texts have none."""
    return spelling_variants(read(spark, data_dir, "documents"))
