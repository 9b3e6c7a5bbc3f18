"""A quality classifier that needs no labelled documents.

Simple heuristics vote on each document, and may abstain. Expectation maximisation finds how
far each can be trusted from how they agree. The resulting probabilities train a linear
scorer over hashed features, which then judges every document by its whole text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from loyaltylens.llm.rules import ratios, text_statistics
from loyaltylens.llm.shingles import mix, word_hashes
from loyaltylens.llm.text import read, utf8_texts

SAMPLE_DOCUMENTS = 8_000
FEATURE_BITS = 16
MIN_SCORE = 0.5

# A ratio, up to where it raises no doubt, and from where it speaks against a document.
HEURISTICS = (
    ("symbols_per_word", 0.03, 0.15),
    ("marks_per_word", 0.1, 0.4),
    ("upper_share", 0.1, 0.4),
    ("repeated_word_share", 0.15, 0.4),
    ("duplicate_line_share", 0.1, 0.4),
)

# Letters and digits are reduced to their kind, so that a word's features are its form.
_FORM = bytes(
    0x41 if 0x41 <= b <= 0x5A else 0x61 if 0x61 <= b <= 0x7A or b >= 0x80 else 0x30 if 0x30 <= b <= 0x39 else b
    for b in range(256)
)


def votes(counts: str = "counts") -> Column:
    """Each labeller's vote: 1 for good, 0 for bad, 2 for no opinion.

    A heuristic knows only its own kind of fault, so it votes against a document or abstains.
    The last labeller votes for texts that raise no doubt at all. It depends on the others, and
    has to: a text mostly has one kind of fault, so without it the heuristics that agree most
    would pass for the only ones that find bad texts. Texts without words get no vote.
    """
    found, worded = ratios(counts), F.col(f"{counts}.n_words") > 0
    clean = worded
    for name, good, _ in HEURISTICS:
        clean &= found[name] <= good
    return F.array(
        *[F.when(worded & (found[n] >= bad), 0).otherwise(2) for n, _, bad in HEURISTICS], F.when(clean, 1).otherwise(2)
    )


def fit_trust(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Probability of being good for each pattern of votes, by expectation maximisation.

    ``counts`` says how many documents have a pattern. For good and for bad documents alike,
    each labeller has its own chances of every vote. A document starts as probably bad if any
    labeller says so.
    """
    good = np.where((patterns == 0).any(axis=1), 0.1, 0.9)
    for _ in range(rounds):
        odds = []
        for mass in (counts * good, counts * (1 - good)):
            total = np.log((mass.sum() + 1) / (counts.sum() + 2))
            for votes_of_one in patterns.T:
                chance = np.bincount(votes_of_one, weights=mass, minlength=3) + 0.1
                total = total + np.log(chance / chance.sum())[votes_of_one]
            odds.append(total)
        now = 1 / (1 + np.exp(np.clip(odds[1] - odds[0], -500, 500)))
        done, good = np.abs(now - good).max(initial=0) < 1e-9, now
        if done:
            break
    return good


def accuracies(patterns: np.ndarray, counts: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Each labeller's estimated share of right votes among those it gave; not a number if it gave none."""
    right = np.where(patterns == 1, good[:, None], np.where(patterns == 0, 1 - good[:, None], 0))
    given = counts @ (patterns != 2)
    return np.divide(counts @ right, given, out=np.full(len(given), np.nan), where=given > 0)


def features(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of a whole text and their shares: forms of words, and whether a word repeats."""
    words = word_hashes(data)
    if not len(words):
        return np.zeros(0, np.int64), np.zeros(0)
    forms = word_hashes(data.translate(_FORM))
    repeats = mix(np.concatenate([[True], words[1:] != words[:-1]]).astype(np.uint64) + np.uint64(1))
    places = (np.concatenate([forms, repeats]) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
    found, counts = np.unique(places, return_counts=True)
    return found, counts / len(words)


def fit_scorer(rows: list[tuple[np.ndarray, np.ndarray]], good: np.ndarray, epochs: int = 20, rate: float = 0.5) -> np.ndarray:
    """Weights of a logistic model, the last one its constant, by adaptive gradient steps."""
    weights, squares = np.zeros((1 << FEATURE_BITS) + 1), np.full((1 << FEATURE_BITS) + 1, 1e-8)
    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            places, shares = rows[i]
            places, shares = np.append(places, 1 << FEATURE_BITS), np.append(shares, 1.0)
            slope = (1 / (1 + np.exp(-weights[places] @ shares)) - good[i]) * shares
            squares[places] += slope**2
            weights[places] -= rate * slope / np.sqrt(squares[places])
    return weights


def _vote_table(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Every pattern of votes with its number of documents; at most 2 to the number of labellers."""
    voted = docs.select(text_statistics(F.col("text")).alias("counts")).select(votes().alias("votes"))
    found = sorted(voted.groupBy("votes").count().collect())
    return np.array([r[0] for r in found], int).reshape(-1, len(HEURISTICS) + 1), np.array([r[1] for r in found], float)


def fit_quality(docs: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> np.ndarray:
    """Weights of the scorer. Trust in the labellers comes from all documents, and the scorer
    from at most ``sample`` of them, chosen by a hash of their id."""
    patterns, counts = _vote_table(docs)
    trusted = dict(zip(map(tuple, patterns), fit_trust(patterns, counts), strict=True))

    @arrow_udf("struct<places:array<bigint>,shares:array<double>>")
    def hashed(texts: pa.Array) -> pa.Array:
        places, shares = zip(*map(features, utf8_texts(texts)), strict=True)
        columns = [pa.array(places, pa.list_(pa.int64())), pa.array(shares, pa.list_(pa.float64()))]
        return pa.StructArray.from_arrays(columns, names=["places", "shares"])

    chosen = docs.select("doc_id").where("doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).distinct()
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # bounded by the sample
    described = texts.select("doc_id", hashed("text").alias("x"), text_statistics(F.col("text")).alias("counts"))
    found = sorted(described.select("doc_id", "x.places", "x.shares", votes().alias("votes")).collect())
    rows = [(np.array(r[1], int), np.array(r[2], float)) for r in found]
    return fit_scorer(rows, np.array([trusted[tuple(r[3])] for r in found]))


def quality_score(text: Column | str, weights: np.ndarray) -> Column:
    """Probability that a text is good; 0 for one without words."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        found = []
        for data in utf8_texts(texts):
            places, shares = features(data)
            odds = weights[places] @ shares + weights[-1]
            found.append(float(1 / (1 + np.exp(-odds))) if len(places) else 0.0)
        return pa.array(found, pa.float64())

    return score(text)


def weak_label_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, and whether it is kept. One row per row of ``documents``."""
    docs = read(spark, data_dir, "documents")
    scored = docs.select("doc_id", quality_score("text", fit_quality(docs)).alias("score"))
    return scored.withColumn("kept", F.col("score") >= MIN_SCORE)
