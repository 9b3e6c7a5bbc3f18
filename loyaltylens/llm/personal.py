"""Finds e-mail addresses, IP addresses, card and phone numbers, and hides them.

Strict patterns with their checks give certain spans. Loose generators propose further,
overlapping candidates; boosted trees score these by format and context, and thresholds
calibrated on held-out candidates decide which are added.

The trees learn what the patterns miss: each proven span is also written in forms that no pattern
knows, in its own place in the text, and so are dates, versions and numbers of orders, which are
not personal.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from loyaltylens.llm.boosting import BoostedTrees
from loyaltylens.llm.text import read
from loyaltylens.session import store

KINDS = ("email", "ip", "card", "phone")
MIN_PRECISION = 0.98
# Numbers that describe a candidate, the largest value they take, and steps of likelihood for thresholds.
FEATURES, MOST, STEPS = 17, 500, 10_000

_HINT = re.compile("[0-9@]")
_DIGITS = re.compile("[^0-9]+")
_FOURS = re.compile("[0-9]{1,4}")
_LOCAL = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Possessive repeats and a look behind keep long runs of digits at linear cost; they change no match.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOOSE_NUMBER = re.compile(r"[+(]?[0-9](?:[ ().-]{0,2}[0-9])++")
_LOOSE_EMAIL = re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+ ?(?:@|\(at\)|\[at\]) ?[A-Za-z0-9.-]{2,255}+")
_CUES = {
    "email": re.compile(r"(?i)mail|contact|write"),
    "ip": re.compile(r"(?i)\bip\b|host|server|address"),
    "card": re.compile(r"(?i)card|visa|credit|pay"),
    "phone": re.compile(r"(?i)phone|tel|call|mobile|fax"),
}
Span = tuple[int, int, int]  # start, number of the kind, end


def luhn(digits: str) -> bool:
    """Whether a number's check digit is right."""
    double = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (double + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> list[tuple[int, int]]:
    """Matches are looked for from each @, as a local part may be a very long run of letters."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            free = domain.end()
            found.append((start, free))
        at = text.find("@", max(at + 1, free))
    return found


def strict_spans(text: str) -> list[Span]:
    """Spans that pattern and check prove, leftmost first and without overlap within a kind."""
    found = []
    if "@" in text:
        found += [(a, 0, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = _DIGITS.sub("", m[0])
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(_DIGITS.sub("", m[0])) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def candidates(text: str) -> list[Span]:
    """Anything that may be personal, with high recall; spans of different kinds may overlap."""
    found = [(m.start(), 0, m.end()) for m in _LOOSE_EMAIL.finditer(text)]
    for m in _LOOSE_NUMBER.finditer(text):
        n = len(_DIGITS.sub("", m[0]))
        if m[0].count(".") == 3:
            found.append((m.start(), 1, m.end()))
        if 12 <= n <= 19:
            found.append((m.start(), 2, m.end()))
        if 7 <= n <= 15:
            found.append((m.start(), 3, m.end()))
    return found


def describe(text: str, span: Span) -> list[float]:
    """Format and context of a candidate, as numbers."""
    start, kind, end = span
    own, before = text[start:end], text[max(0, start - 30) : start]
    digits = _DIGITS.sub("", own)
    groups = [g for g in _DIGITS.split(own) if g]
    return [
        kind,
        min(len(own), 500),
        min(len(digits), 100),
        len(groups),
        max(map(len, groups), default=0),
        own.count("-"),
        own.count(" "),
        own.count("."),
        own.count("("),
        own[0] == "+",
        "@" in own,
        len(own.rpartition(".")[2]) if kind == 0 else 0,
        0 < len(digits) < 20 and luhn(digits),
        all(len(g) < 4 and int(g) < 256 for g in groups),
        before[-1:].isalnum(),
        text[end : end + 1].isalnum(),
        bool(_CUES[KINDS[kind]].search(before)),
    ]


@dataclass
class PersonalModel:
    """Boosted trees, and the lowest probability that counts for each kind."""

    trees: BoostedTrees
    thresholds: np.ndarray

    def added(self, text: str, certain: list[Span]) -> list[Span]:
        """Candidates above their threshold that no certain or likelier span overlaps."""
        proposed = candidates(text)
        if not proposed:
            return []
        rows = np.array([describe(text, s) for s in proposed], float)
        likely = self.trees.probability(rows)
        taken, new = list(certain), []
        for i in np.argsort(-likely, kind="stable"):
            start, kind, end = span = proposed[i]
            if likely[i] >= self.thresholds[kind] and not any(a < end and start < b for a, _, b in taken):
                taken.append(span)
                new.append(span)
        return new


def _rewritten(own: str, kind: int) -> Iterator[tuple[str, bool]]:
    """A proven span in forms that the patterns miss, and things alike that aren't personal."""
    rng = random.Random(own)
    number = lambda low, high: rng.randint(low, high)
    digits = _DIGITS.sub("", own)
    if kind == 0:
        name, _, domain = own.partition("@")
        yield from ((name + at + domain, True) for at in (" (at) ", "(at)", " [at] ", "[at]", " @ "))
        yield from ((f"{name} {at} {other}", False) for at in ("@", "(at)") for other in ("noon", "home", str(number(10, 99))))
    elif kind == 1:
        yield from ((between.join(own.split(".")), True) for between in (". ", " ."))
    elif kind == 2:
        wrong = digits[:-1] + str((int(digits[-1]) + number(1, 9)) % 10)
        for between in (".", "  ", ". "):
            yield between.join(_FOURS.findall(digits)), True
            yield between.join(_FOURS.findall(wrong)), False
    else:
        area, office, line = digits[-10:-7], digits[-7:-4], digits[-4:]
        yield from ((form, True) for form in (f"({area}) {office}-{line}", f"{area}-{office}-{line}", f"{area}.{office}.{line}", f"{area} {office} {line}"))
    parts = [number(0, 10 ** number(1, 4)) for _ in range(3)]
    yield ".".join(map(str, rng.sample([*parts, number(256, 9999)], 4))), False
    year, month, day = number(1900, 2099), number(1, 12), number(1, 28)
    yield rng.choice([f"{year}-{month:02}-{day:02}", f"{day:02}.{month:02}.{year}", f"{month:02}-{day:02}-{year}"]), False
    yield rng.choice([f"{year}{month:02}{day:02}-{number(0, 9999):04}", f"{number(10**6, 10**10)}", f"{year}-{year + 1}"]), False


def _examples(texts: Column) -> Column:
    """Candidates of a text with their features, and whether they are personal.

    Those in the text are if a strict pattern proves them. Rewritten spans are known.
    """

    @arrow_udf("array<array<double>>")
    def build(column: pa.Array) -> pa.Array:
        found = []
        for text in column.to_pylist():
            rows = []
            if text and _HINT.search(text):
                proven = strict_spans(text)
                rows += [[*map(float, describe(text, s)), float(s in proven)] for s in candidates(text)]
                for start, kind, end in proven:
                    before, after = text[max(0, start - 40) : start], text[end : end + 10]
                    for form, personal in _rewritten(text[start:end], kind):
                        whole, stop = before + form + after, len(before) + len(form)
                        for span in candidates(whole):
                            if span[0] < stop and span[2] > len(before):
                                right = personal and span == (len(before), kind, stop)
                                rows.append([*map(float, describe(whole, span)), float(right)])
            found.append(rows)
        return pa.array(found, pa.list_(pa.list_(pa.float64())))

    return build(texts)


def fit_model(docs: DataFrame, min_precision: float = MIN_PRECISION) -> PersonalModel:
    """Learns from the candidates in all documents.

    Two thirds of the candidates fit the trees. The rest set each kind's threshold: the lowest
    at which ``min_precision`` of them are personal. A kind without such a threshold adds nothing.
    Equal candidates are counted, so the passes that fit the trees read each of them once.
    """
    found = docs.select("doc_id", F.posexplode(_examples(F.col("text"))).alias("at", "row"))
    whole = F.transform(F.slice("row", 1, FEATURES), lambda v: F.least(v, F.lit(MOST)).cast("int"))
    held_out = F.pmod(F.xxhash64("doc_id", "at"), F.lit(3)) == 2
    rows = found.select(whole.alias("row"), F.element_at("row", -1).alias("hit"), held_out.alias("held_out"))
    data = store(rows.groupBy("row", "held_out").agg(F.count(F.lit(1)).alias("n"), F.sum("hit").alias("hits")))
    thresholds = np.full(len(KINDS), np.inf)
    if (data.agg(F.sum("n")).first()[0] or 0) < 30:
        return PersonalModel(BoostedTrees(), thresholds)
    trees = BoostedTrees().fit_table(data.where("not held_out"), FEATURES, MOST + 1)

    @arrow_udf("int")
    def likely(rows: pa.Array) -> pa.Array:
        return pa.array((trees.probability(np.array(rows.to_pylist(), float)) * STEPS).astype("int32"))

    scored = data.where("held_out").select(F.col("row")[0].alias("kind"), likely("row").alias("step"), "n", "hits")
    counts = np.zeros((2, len(KINDS), STEPS + 1))
    for kind, step, *both in scored.groupBy("kind", "step").agg(F.sum("n"), F.sum("hits")).collect():
        counts[:, kind, step] = both
    n, hits = counts[:, :, ::-1].cumsum(2)[:, :, ::-1]  # at this likelihood or above
    for kind in range(len(KINDS)):
        good = np.flatnonzero((counts[0, kind] > 0) & (hits[kind] >= min_precision * n[kind]))
        if len(good):
            thresholds[kind] = max(good[0] / STEPS, 0.5)
    return PersonalModel(trees, thresholds)


def personal_spans(text: Column | str, model: PersonalModel) -> Column:
    """Personal data in a text: ``kind``, ``start``, ``end`` in code points, and whether it is ``certain``.

    Ordered by start, then kind. A missing or empty text has none.
    """

    @arrow_udf("array<struct<kind:string,start:bigint,end:bigint,certain:boolean>>")
    def find(texts: pa.Array) -> pa.Array:
        found = []
        for x in texts.to_pylist():
            spans = []
            if x and _HINT.search(x):
                certain = strict_spans(x)
                marked = [(s, True) for s in certain] + [(s, False) for s in model.added(x, certain)]
                spans = [{"kind": KINDS[k], "start": a, "end": b, "certain": c} for (a, k, b), c in sorted(marked)]
            found.append(spans)
        span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("certain", pa.bool_())])
        return pa.array(found, pa.list_(span))

    return find(text)


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets."""

    @arrow_udf("string")
    def hide(texts: pa.Array, found: pa.Array) -> pa.Array:
        hidden = []
        for x, here in zip(texts.to_pylist(), found.to_pylist(), strict=True):
            parts, free = [], 0
            for s in here or []:
                if s["end"] > free:  # of overlapping spans the first names them all
                    parts += [x[free : s["start"]], f"<{s['kind']}>"] if s["start"] >= free else []
                    free = s["end"]
            hidden.append("".join([*parts, x[free:]]) if parts else x)
        return pa.array(hidden, pa.string())

    return hide(text, spans)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document.

    One row per row of ``documents``. The counts and ``base_sha256`` cover proven spans;
    ``spans`` also has those that the model added.
    """
    docs = read(spark, data_dir, "documents")
    found = docs.select("doc_id", personal_spans("text", fit_model(docs)).alias("found"))
    proven = F.filter("found", lambda s: s.certain)
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter(proven, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(places(proven), 256).alias("base_sha256"), places(F.col("found")).alias("spans"))
