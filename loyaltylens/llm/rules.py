"""Quality rules: a decision list learned from labelled documents, applied as a Spark expression.

Each rule is a conjunction of thresholds on a document's statistics. Sequential covering
grows one rule at a time on part of the labelled documents, prunes it on the rest, and
removes what it covers before it looks for the next.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from loyaltylens.llm.text import read, utf8_texts

MAX_LABELLED = 20_000
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_SPACE = b" \t\n\x0b\x0c\r"
_INSIDE_CHARACTER = bytes(range(0x80, 0xC0))  # UTF-8 bytes after a character's first
_NOT_UPPER = bytes(b for b in range(256) if not 0x41 <= b <= 0x5A)

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks", "n_lines")


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur at least twice, the first place included."""
    windows = list(zip(words, words[1:], words[2:], strict=False))
    seen = Counter(windows)
    if len(seen) == len(windows):
        return 0
    covered = bytearray(len(words))
    for i, w in enumerate(windows):
        if seen[w] > 1:
            covered[i : i + 3] = b"\1\1\1"
    return covered.count(1)


def text_counts(data: bytes) -> tuple[int, ...]:
    """The counts named in ``COUNTS`` for one whole text."""
    words = data.split()
    lines = [x for x in data.split(b"\n") if x.strip()]
    return (
        len(words),
        len(data.translate(None, _SPACE + _INSIDE_CHARACTER)),
        len(data) - len(data.translate(None, b"#*$%&|<>")),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(data.translate(None, _NOT_UPPER)),
        data.count(b"!") + data.count(b"?"),
        len(lines),
    )


def text_statistics(text: Column | str) -> Column:
    """A struct of the counts named in ``COUNTS``; all are 0 for a missing or empty text."""

    @arrow_udf("struct<" + ",".join(f"{c}:bigint" for c in COUNTS) + ">")
    def count(texts: pa.Array) -> pa.Array:
        columns = list(zip(*map(text_counts, utf8_texts(texts)), strict=True)) or [()] * len(COUNTS)
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names=list(COUNTS))

    return count(text)


def ratios(counts: str = "counts") -> dict[str, Column]:
    """What rules may compare: statistics that don't depend on a text's length."""
    c = lambda name: F.col(f"{counts}.{name}").cast("double")
    words, lines = F.greatest(c("n_words"), F.lit(1.0)), F.greatest(c("n_lines"), F.lit(1.0))
    chars = F.greatest(c("word_chars"), F.lit(1.0))
    return {
        "symbols_per_word": c("n_symbols") / words,
        "marks_per_word": c("n_marks") / words,
        "upper_share": c("n_upper") / chars,
        "repeated_word_share": c("n_repeat_words") / words,
        "duplicate_line_share": c("n_dup_lines") / lines,
        "chars_per_word": c("word_chars") / words,
    }


@dataclass(frozen=True)
class Rule:
    """Thresholds that must all hold for a document to be rejected."""

    conditions: tuple[tuple[str, str, float], ...]

    def covers(self, rows: dict[str, np.ndarray]) -> np.ndarray:
        held = np.ones(len(next(iter(rows.values()))), bool)
        for name, side, limit in self.conditions:
            held &= rows[name] >= limit if side == ">=" else rows[name] <= limit
        return held

    def expression(self, columns: dict[str, Column]) -> Column:
        held = F.lit(True)
        for name, side, limit in self.conditions:
            held &= columns[name] >= limit if side == ">=" else columns[name] <= limit
        return held

    def __str__(self) -> str:
        return " and ".join(f"{n} {s} {v:g}" for n, s, v in self.conditions)


def _grow(rows: dict[str, np.ndarray], bad: np.ndarray, max_conditions: int, n_thresholds: int) -> Rule:
    """Adds the threshold of the largest information gain until only bad rows are covered."""
    rule, held = Rule(()), np.ones(len(bad), bool)
    while len(rule.conditions) < max_conditions and (held & ~bad).any():
        before = np.log2((held & bad).sum() / held.sum())
        best = (1e-9, None, None)
        for name, values in rows.items():
            for limit in np.unique(np.quantile(values[held], np.linspace(0, 1, n_thresholds))):
                for side, inside in ((">=", values >= limit), ("<=", values <= limit)):
                    now = held & inside
                    if p := (now & bad).sum():
                        gain = p * (np.log2(p / now.sum()) - before)
                        if gain > best[0]:
                            best = (gain, (name, side, float(limit)), now)
        if best[1] is None:
            break
        rule, held = Rule((*rule.conditions, best[1])), best[2]
    return rule


def _worth(rule: Rule, rows: dict[str, np.ndarray], bad: np.ndarray) -> float:
    held = rule.covers(rows)
    return ((held & bad).sum() - (held & ~bad).sum()) / max(held.sum(), 1)


def learn_rules(
    rows: dict[str, np.ndarray],
    bad: np.ndarray,
    max_rules: int = 12,
    max_conditions: int = 3,
    min_precision: float = 0.95,
    min_covered: int = 5,
    n_thresholds: int = 64,
) -> list[Rule]:
    """Ordered rules that cover bad rows; rows that no rule covers count as good.

    A rule must reach ``min_precision`` on all rows that remain, so that good documents
    stay. Two thirds of the rows grow rules, every third prunes them.
    """
    rules: list[Rule] = []
    while len(rules) < max_rules and bad.sum() >= min_covered:
        prune = np.arange(len(bad)) % 3 == 2
        part = lambda which: {k: v[which] for k, v in rows.items()}
        if not bad[~prune].any():
            break
        rule = _grow(part(~prune), bad[~prune], max_conditions, n_thresholds)
        held_out, truth = part(prune), bad[prune]
        shorter = [Rule(rule.conditions[:i]) for i in range(1, len(rule.conditions) + 1)]
        if not shorter:
            break
        rule = max(shorter, key=lambda r: (_worth(r, held_out, truth), -len(r.conditions)))
        held = rule.covers(rows)
        if (held & bad).sum() < min_covered or (held & bad).sum() < min_precision * held.sum():
            break
        rules.append(rule)
        rows, bad = {k: v[~held] for k, v in rows.items()}, bad[~held]
    return rules


def decision_list(rules: list[Rule], counts: str = "counts") -> Column:
    """The number of the first rule that holds, from 1, or 0 where none does."""
    columns, found = ratios(counts), F.lit(0)
    for i, rule in reversed(list(enumerate(rules, 1))):
        found = F.when(rule.expression(columns), i).otherwise(found)
    return found


def fit_rules(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> list[Rule]:
    """Learns rules from documents with a 0/1 ``quality`` label.

    At most ``max_labelled`` labels, chosen by a hash of the document's id, are used. Labels
    without an id or a value, and documents with contradicting labels, are left out. Without
    any labelled document there are no rules, and every document counts as good.
    """
    chosen = (
        labels.where("doc_id is not null and quality is not null")
        .select("doc_id", "quality")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labelled)
        .groupBy("doc_id")
        .agg(F.min("quality").alias("low"), F.max("quality").alias("high"))
        .where("low = high")
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # bounded by max_labelled
    counted = texts.select("doc_id", "low", text_statistics("text").alias("counts"))
    found = counted.select("doc_id", "low", *[c.alias(n) for n, c in ratios().items()]).toPandas()
    found = found.sort_values(list(found.columns))  # the same rules whatever order the rows arrive in
    found = found.sample(frac=1, random_state=0)
    return learn_rules({n: found[n].to_numpy() for n in ratios()}, found["low"].to_numpy() == 0)


def base_failed(counts: str = "counts") -> Column:
    """Too few words, or more than half of them in repeated three-word windows."""
    n, repeated = F.col(f"{counts}.n_words"), F.col(f"{counts}.n_repeat_words")
    return (n < MIN_WORDS) | (100 * repeated > MAX_REPEAT_PERCENT * n)


def judge(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """``doc_id`` with its counts, ``base_failed``, the deciding ``rule`` and ``kept``."""
    counted = docs.select("doc_id", text_statistics("text").alias("counts"))
    judged = counted.select("doc_id", "counts.*", base_failed().alias("base_failed"), decision_list(rules).alias("rule"))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("rule") == 0))


def keep_good(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """The rows of ``docs``, with all their columns, that neither the base rules nor a learned one rejects."""
    row = docs.select(F.struct("*").alias("row"), text_statistics(docs["text"]).alias("counts"))
    return row.where(~base_failed() & (decision_list(rules) == 0)).select("row.*")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict of every document, under rules learned from ``labels``.

    One row per row of ``documents``. A missing text has no words and is rejected.
    """
    docs = read(spark, data_dir, "documents")
    return judge(docs, fit_rules(docs, read(spark, data_dir, "labels")))
