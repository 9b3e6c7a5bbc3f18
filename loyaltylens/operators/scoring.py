"""Reward perk scoring, eligibility gating and assignment.

Scores are fixed weighted sums of min-max normalized user features. The
normalization is fitted once over the whole cohort (one row, broadcast); the
scores, gates and the row-wise argmax are then a single projection with no
shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loyaltylens.functions.columns import bool_to_int
from loyaltylens.operators.features import apply_minmax, fit_minmax

# Perks in tie-break priority: on equal scores the earlier perk wins.
PERK_ORDER = [
    "no_cancellation_fees",
    "exclusive_discounts",
    "free_hotel_meal",
    "one_night_free_hotel_with_flight",
    "free_checked_bag",
]

# Score terms per perk: (weight, feature, inverted). Terms are added left to right.
PERK_WEIGHTS = {
    "no_cancellation_fees": [
        (0.60, "pct_cancellation_sessions", False),
        (0.20, "median_session_duration_sec", False),
        (0.20, "median_page_clicks", False),
    ],
    "exclusive_discounts": [
        (0.35, "discount_flight_proportion", False),
        (0.25, "average_flight_discount", False),
        (0.20, "scaled_ADS_per_km", False),
        (0.20, "bargain_index", False),
    ],
    "free_hotel_meal": [
        (0.45, "hotel_trips_count", False),
        (0.35, "median_hotel_nights", False),
        (0.20, "median_hotel_rate", False),
    ],
    "one_night_free_hotel_with_flight": [
        (0.35, "hotel_trips_count", False),
        (0.25, "median_hotel_nights", False),
        (0.25, "median_hotel_rate", True),
        (0.15, "bargain_index", False),
    ],
    "free_checked_bag": [
        (0.45, "bags_per_seat", False),
        (0.30, "seats_sum", False),
        (0.25, "has_children_int", False),
    ],
}

# Features feeding the scores, in a fixed order.
SCORE_FEATURES = [
    "pct_cancellation_sessions", "median_session_duration_sec", "median_page_clicks",
    "discount_flight_proportion", "average_flight_discount", "scaled_ADS_per_km", "bargain_index",
    "hotel_trips_count", "median_hotel_nights", "median_hotel_rate", "bags_per_seat", "seats_sum",
    "has_children_int",
]


def _has_hotel() -> Column:
    return F.coalesce(F.col("hotel_trips_count"), F.lit(0)) > 0


def _has_flight() -> Column:
    return F.coalesce(F.col("flight_trips_count"), F.lit(0)) > 0


# Eligibility per perk; null inputs count as 0.
PERK_GATES = {
    "no_cancellation_fees": lambda: F.coalesce(F.col("pct_cancellation_sessions"), F.lit(0.0)) > 0,
    "exclusive_discounts": _has_flight,
    "free_hotel_meal": _has_hotel,
    "one_night_free_hotel_with_flight": _has_hotel,
    "free_checked_bag": lambda: _has_flight() & (F.coalesce(F.col("seats_sum"), F.lit(0)) > 0),
}


@dataclass(frozen=True)
class PerkSpec:
    """Perk priority, weights and gates; defaults are the standard reward program."""

    order: list[str] = field(default_factory=lambda: list(PERK_ORDER))
    weights: dict = field(default_factory=lambda: dict(PERK_WEIGHTS))
    gates: dict = field(default_factory=lambda: dict(PERK_GATES))


def perk_inputs(cohort: DataFrame, features: DataFrame) -> DataFrame:
    """One row per cohort user with the score inputs; a missing row or null value counts 0.

    The exception is ``median_hotel_rate``: a user with hotel trips that all lack
    a rate keeps a null, which leaves that user's two hotel scores null.
    """
    f = features
    if "bags_per_seat" not in f.columns:
        f = f.withColumn(
            "bags_per_seat",
            F.when(F.col("seats_sum") > 0, F.col("checked_bags_sum") / F.col("seats_sum")).otherwise(F.lit(0.0)),
        )
    if "has_children_int" not in f.columns:
        f = f.withColumn(
            "has_children_int", bool_to_int("has_children", unknown=0) if "has_children" in f.columns else F.lit(0)
        )
    keep = [c for c in SCORE_FEATURES + ["flight_trips_count"] if c in f.columns]
    joined = cohort.select("user_id").join(f.select("user_id", *keep), "user_id", "left")
    fills = {}
    for c in SCORE_FEATURES + ["flight_trips_count"]:
        if c == "median_hotel_rate":
            has_hotel = F.coalesce(F.col("hotel_trips_count"), F.lit(0)) > 0
            fills[c] = F.when(has_hotel, F.col(c)).otherwise(F.coalesce(F.col(c), F.lit(0.0)))
        elif c in joined.columns:
            fills[c] = F.coalesce(F.col(c).cast("double"), F.lit(0.0))
        else:
            fills[c] = F.lit(0.0)
    return joined.withColumns(fills)


def perk_scores(inputs: DataFrame, spec: PerkSpec = PerkSpec(), by: str | None = None) -> DataFrame:
    """Adds the five ungated scores; normalization is fitted over all rows of ``inputs``.

    With ``by``, the rows of each of its values are a population of their own. A missing
    feature leaves the scores that use it missing, also where all other users share one value.
    """
    feats = sorted({feat for terms in spec.weights.values() for _, feat, _ in terms})
    normed = apply_minmax(inputs, fit_minmax(inputs, feats, by), feats, [f"__n_{c}" for c in feats], by)
    scores = {}
    for perk in spec.order:
        total = None
        for w, feat, inverted in spec.weights[perk]:
            x = F.when(F.col(feat).isNotNull(), F.col(f"__n_{feat}"))
            term = F.lit(w) * ((F.lit(1.0) - x) if inverted else x)
            total = term if total is None else total + term
        scores[perk] = total
    return normed.withColumns(scores).drop(*[f"__n_{c}" for c in feats])


def gate_scores(scored: DataFrame, spec: PerkSpec = PerkSpec(), prefix: str = "") -> DataFrame:
    """Writes ``<prefix><perk>``: the score when the user is eligible, else 0.0 (nulls pass when eligible)."""
    return scored.withColumns(
        {f"{prefix}{p}": F.when(spec.gates[p](), F.col(p)).otherwise(F.lit(0.0)) for p in spec.order}
    )


def assign_perk(
    df: DataFrame, order: list[str] = PERK_ORDER, out: str = "assigned_perk", prefix: str = ""
) -> DataFrame:
    """Adds the perk whose ``<prefix><perk>`` score is highest and not null; the earliest wins ties.

    A row whose scores are all null gets null.
    """
    cols = [F.col(f"{prefix}{p}") for p in order]
    best = F.greatest(*cols)
    choice = None
    for p, c in zip(order, cols):
        cond = c == best
        choice = F.when(cond, F.lit(p)) if choice is None else choice.when(cond, F.lit(p))
    return df.withColumn(out, choice)


def final_assignment(inputs: DataFrame, spec: PerkSpec = PerkSpec(), by: str | None = None) -> DataFrame:
    """Adds ungated scores, gated scores (``gated_<perk>``) and both choices, in one projection."""
    scored = perk_scores(inputs, spec, by)
    ungated = assign_perk(scored, spec.order, "assigned_perk")
    gated = gate_scores(ungated, spec, prefix="gated_")
    return assign_perk(gated, spec.order, "assigned_perk_final", prefix="gated_")
