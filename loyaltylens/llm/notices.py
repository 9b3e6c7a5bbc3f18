"""Fuzzy search for short license notices in whole texts.

A notice that may differ in k characters is cut into k + 1 seeds. Whatever k edits do, one
seed survives unchanged, so exact search for the seeds finds every candidate place. Only
there does a bounded-error match decide, and report its span.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from loyaltylens.llm.text import alnum_word_spans, alnum_words, read, utf8_texts


@dataclass(frozen=True)
class Notice:
    """A phrase in lower-case words, the label it proves, and how many edits it may have."""

    label: str
    phrase: str
    max_errors: int = 0


# Phrases whose exact places are counted.
BASE_NOTICES = (
    Notice("cc-by", "cc by"),
    Notice("gpl", "general public license", 2),
    Notice("reserved", "all rights reserved", 2),
)
MORE_NOTICES = (
    Notice("apache", "licensed under the apache license", 3),
    Notice("mit", "permission is hereby granted free of charge", 4),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("mpl", "mozilla public license", 2),
    Notice("cc0", "creative commons zero", 2),
)

MATCH = "struct<label:string,start_word:bigint,end_word:bigint,start:bigint,end:bigint,errors:int,similarity:double>"
_MATCH_ARROW = pa.struct(
    [("label", pa.string()), ("start_word", pa.int64()), ("end_word", pa.int64()), ("start", pa.int64()),
     ("end", pa.int64()), ("errors", pa.int32()), ("similarity", pa.float64())]
)


class _Searcher:
    """One notice, ready to be searched in texts of single-spaced words."""

    def __init__(self, notice: Notice):
        self.notice = notice
        self.pattern = b" " + b" ".join(alnum_words(notice.phrase.encode())) + b" "
        parts = notice.max_errors + 1
        cuts = [len(self.pattern) * i // parts for i in range(parts + 1)]
        self.seeds = [(self.pattern[a:b], a) for a, b in zip(cuts, cuts[1:], strict=False)]
        self.fuzzy = regex.compile(rb"(?b)(?:%s){e<=%d}" % (regex.escape(self.pattern), notice.max_errors))

    def places(self, text: bytes) -> dict[int, tuple[int, int]]:
        """Start of each match in ``text``, with its end and its number of edits."""
        exact, found = {}, {}
        k, size = self.notice.max_errors, len(self.pattern)
        for seed, offset in self.seeds:
            at = text.find(seed)
            while at >= 0:
                start = at - offset
                if start >= 0 and text.startswith(self.pattern, start):
                    exact[start] = (start + size, 0)
                elif k and not any(s in found for s in range(start - k, start + k + 1)):
                    low = max(0, start - k)
                    hit = self.fuzzy.search(text, low, start + size + k)
                    if hit and sum(hit.fuzzy_counts):
                        found[hit.start()] = (hit.end(), sum(hit.fuzzy_counts))
                at = text.find(seed, at + 1)
        # Exact matches all have the pattern's size, so only a few starts can overlap another match.
        clear = {s: x for s, x in found.items() if not any(a in exact for a in range(s - size + 2, x[0] - 1))}
        return exact | clear


def find_notices(data: bytes, searchers: list[_Searcher]) -> tuple[int, list[tuple]]:
    """Number of words of a UTF-8 text, and its matches in order of their place."""
    words = alnum_words(data)
    text = b" " + b" ".join(words) + b" "
    matches = []
    spans = blanks = None
    for s in searchers:
        for start, (end, errors) in s.places(text).items():
            if spans is None:
                spans = alnum_word_spans(data.decode())
                blanks = np.flatnonzero(np.frombuffer(text, np.uint8) == ord(" "))
            # An edit may have taken a blank at either end of the phrase.
            inner = start + (text[start : start + 1] == b" ")
            first = int(np.searchsorted(blanks, inner)) - 1
            last = max(first + 1, int(np.searchsorted(blanks, end - (text[end - 1 : end] == b" "))))
            matches.append(
                (s.notice.label, first, last, spans[first][0], spans[last - 1][1], errors, 1 - errors / len(s.pattern))
            )
    return len(words), sorted(matches, key=lambda m: (m[1], m[0], m[5]))


def scan_notices(text: Column | str, notices: tuple[Notice, ...] = BASE_NOTICES + MORE_NOTICES) -> Column:
    """Words and notice matches of a text, as a struct of ``n_words`` and ``matches``.

    A match has its label, its words (end exclusive), its code points in the original text
    (end exclusive) and its number of edits. Case, punctuation and line breaks between words
    don't matter. A missing or empty text has no words and no matches.
    """

    @arrow_udf(f"struct<n_words:bigint,matches:array<{MATCH}>>")
    def scan(texts: pa.Array) -> pa.Array:
        searchers = [_Searcher(n) for n in notices]
        found = [find_notices(data, searchers) for data in utf8_texts(texts)]
        names = _MATCH_ARROW.names
        matches = [[dict(zip(names, m, strict=True)) for m in ms] for _, ms in found]
        columns = [pa.array([n for n, _ in found], pa.int64()), pa.array(matches, pa.list_(_MATCH_ARROW))]
        return pa.StructArray.from_arrays(columns, names=["n_words", "matches"])

    return scan(text)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices of every document: exact places of three phrases, and all labels.

    One row per row of ``documents``. ``score`` is the similarity of the closest match, 0
    where nothing matches.
    """
    docs = read(spark, data_dir, "documents")
    found = docs.select("doc_id", scan_notices("text").alias("found")).select("doc_id", "found.*")
    base = [n.label for n in BASE_NOTICES]
    exact = F.filter("matches", lambda m: (m.errors == 0) & m.label.isin(base))
    starts = F.transform(exact, lambda m: m.start_word)
    labels = lambda ms: F.array_join(F.array_sort(F.array_distinct(F.transform(ms, lambda m: m.label))), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size(exact).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(exact).alias("base_labels"),
        labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m.similarity)), F.lit(0.0)).alias("score"),
    )
