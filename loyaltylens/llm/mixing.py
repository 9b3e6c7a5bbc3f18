"""Samples documents so that sources, languages and topics reach target shares of the tokens.

Everything is expressed in DataFrame functions. Documents are summed up once into cells of
equal source, language and topic; fitting works on these cells alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loyaltylens.llm.text import read
from loyaltylens.session import store

# Patterns that decide a text's topic where the table has none; the first that occurs counts.
TOPICS = {
    "legal": "(?i)license|all rights reserved|copyright",
    "contact": "@[A-Za-z0-9-]+[.]|[+][0-9]",
    "figures": "[0-9]{2}",
}
# A target share is the present share to this power, scaled to a sum of 1. 1 keeps the
# present mix, 0 gives all values of a dimension the same share.
EXPONENTS = {"source": 0.5, "lang": 0.7, "topic": 1.0}
MAX_ROUNDS = 50
TOLERANCE = 1e-6


def topic(text: Column) -> Column:
    """The first topic whose pattern occurs in a text, else ``general``."""
    found = F.lit("general")
    for name, pattern in reversed(TOPICS.items()):
        found = F.when(text.rlike(pattern), name).otherwise(found)
    return found


def n_words(text: Column) -> Column:
    """Words between white space, as a measure of tokens that needs no vocabulary."""
    return F.coalesce(F.regexp_count(text, F.lit("\\S+")), F.lit(0)).cast("long")


def power_targets(cells: DataFrame, exponents: dict[str, float]) -> dict[str, DataFrame]:
    """Target shares of each dimension's values (``value``, ``share``), flattened by a power."""
    found = {}
    for name, power in exponents.items():
        sums = cells.groupBy(F.col(name).alias("value")).agg(F.pow(F.sum("tokens").cast("double"), F.lit(power)).alias("raw"))
        total = sums.agg(F.sum("raw").alias("total"))
        found[name] = sums.crossJoin(total).select("value", (F.col("raw") / F.col("total")).alias("share"))  # one row
    return found


def fit_weights(
    cells: DataFrame, targets: dict[str, DataFrame], max_rounds: int = MAX_ROUNDS, tolerance: float = TOLERANCE
) -> DataFrame:
    """Adds ``weight`` to ``cells``, such that weight times tokens has the target marginals.

    Iterative proportional fitting: each dimension in turn scales its cells to their target,
    until no share is off by more than ``tolerance``. Cells without tokens keep weight 1.
    Targets whose values have no cell can't be met; the others then share what is left.
    """
    names = list(targets)
    for name, target in targets.items():
        renamed = target.select(F.col("value").alias(f"{name}_value"), F.col("share").alias(f"{name}_share"))
        cells = cells.join(renamed, F.col(name).eqNullSafe(F.col(f"{name}_value")), "left").drop(f"{name}_value")
    total = F.sum("tokens").over(Window.partitionBy(F.lit(0)))
    cells = store(cells.where("tokens > 0").withColumn("mass", F.col("tokens") / total))
    columns = cells.columns
    for _ in range(0, max_rounds, 5):
        # Five rounds make one plan, whose result is stored.
        for step in range(5 * len(names)):
            name = names[step % len(names)]
            share = F.sum("mass").over(Window.partitionBy(name))
            cells = cells.withColumn("mass", F.col("mass") * F.coalesce(f"{name}_share", F.lit(0.0)) / share)
        cells = store(cells.select(columns))
        off = [
            cells.groupBy(n).agg(F.abs(F.sum("mass") - F.first(f"{n}_share")).alias("off")).agg(F.max("off").alias("off"))
            for n in names
        ]
        worst = off[0]
        for more in off[1:]:
            worst = worst.union(more)
        if (worst.agg(F.max("off")).first()[0] or 0) <= tolerance:
            break
    share = F.col("tokens") / F.sum("tokens").over(Window.partitionBy(F.lit(0)))
    return cells.select(*names, "tokens", (F.col("mass") / share).alias("weight"))


def mix(
    docs: DataFrame, exponents: dict[str, float] = EXPONENTS, keep: float = 1.0, seed: int = 17
) -> DataFrame:
    """Adds ``topic``, ``weight`` and ``copies`` to ``docs``, in place of columns that have these names.

    ``weight`` is how often a document is expected in a mix of ``keep`` times the present
    tokens. ``copies`` is the next whole number above or below it, drawn by a hash of id and
    text, so a second run draws the same. Missing sources, languages and texts are values of
    their own; documents without words keep the weight 1.
    """
    names = list(exponents)
    label = F.col("topic") if "topic" in docs.columns else topic(F.coalesce("text", F.lit("")))
    rows = docs.select(
        F.struct(*[c for c in docs.columns if c not in ("topic", "weight", "copies")]).alias("row"),
        "source",
        "lang",
        label.alias("topic"),
        n_words(F.col("text")).alias("tokens"),
    )
    cells = store(rows.groupBy(*names).agg(F.sum("tokens").alias("tokens")))
    weights = fit_weights(cells, power_targets(cells, exponents), tolerance=TOLERANCE)
    weights = weights.select(*[F.col(n).alias(f"{n}_value") for n in names], "weight")
    same = F.lit(True)
    for n in names:
        same &= F.col(n).eqNullSafe(F.col(f"{n}_value"))
    expected = F.coalesce("weight", F.lit(1.0)) * keep
    draw = F.pmod(F.xxhash64(F.lit(seed), "row.doc_id", F.xxhash64("row.text")), F.lit(1 << 40)) / (1 << 40)
    copies = F.floor(expected + draw).cast("long")
    return rows.join(weights, same, "left").select("row.*", "topic", expected.alias("weight"), copies.alias("copies"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic, weight and drawn copies of every document, for a mix with flatter sources and languages."""
    docs = read(spark, data_dir, "documents")
    return mix(docs).select("doc_id", "source", "lang", "topic", "weight", "copies")
