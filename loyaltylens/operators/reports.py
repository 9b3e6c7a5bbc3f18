"""Segment reports: sizes, profiles, category tops, perk mixes and persona tables.

``seg`` names any label column (k-means segments, a country, a rule-based
label). Shares of a total use a one-row total broadcast to the aggregated rows,
so no report needs an unpartitioned window, whatever the number of labels.
Medians go through the skew-safe exact quantiles with (label, feature) keys,
one job for all features.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loyaltylens.functions.columns import bool_to_int, pct_half_even, round_half_even
from loyaltylens.functions.quantiles import grouped_medians, grouped_quantiles
from loyaltylens.operators.features import select_features

# Numeric features summarized by the segment overview, in report order.
OVERVIEW_FEATURES = [
    "sessions_count", "tenure_days", "age_years", "flight_trips_count", "hotel_trips_count",
    "total_flight_base_fare_usd", "total_hotel_cost_est_usd", "total_travel_spend_est_usd", "total_distance_km",
    "total_savings_usd", "seats_sum", "checked_bags_sum", "median_session_duration_sec", "median_page_clicks",
    "pct_cancellation_sessions", "pct_low_click_sessions", "pct_sessions_flight_discount_offered",
    "pct_sessions_hotel_discount_offered", "discount_flight_proportion", "average_flight_discount", "ADS_per_km",
    "scaled_ADS_per_km", "bargain_index", "median_hotel_nights", "median_hotel_rate",
]

# Features medians of the persona table, in report order.
PERSONA_FEATURES = [
    "sessions_count", "median_session_duration_sec", "median_page_clicks", "pct_cancellation_sessions",
    "flight_trips_count", "discount_flight_proportion", "average_flight_discount", "bargain_index", "seats_sum",
    "checked_bags_sum", "hotel_trips_count", "median_hotel_nights", "median_hotel_rate", "total_hotel_cost_est_usd",
]

# Features of the compact persona table and their short names.
COMPACT_FEATURES = {
    "median_session_duration_sec": "session_dur_med_s",
    "median_page_clicks": "clicks_med",
    "pct_cancellation_sessions": "cancel_pct",
    "discount_flight_proportion": "disc_flight_pct",
    "average_flight_discount": "disc_avg",
    "bargain_index": "bargain_idx",
    "hotel_trips_count": "hotel_trips",
    "median_hotel_rate": "hotel_rate_med",
    "seats_sum": "seats_sum",
    "checked_bags_sum": "bags_sum",
}

# Features of the segment fingerprint.
FINGERPRINT_FEATURES = [
    "discount_flight_proportion", "average_flight_discount", "bargain_index", "pct_cancellation_sessions",
    "median_session_duration_sec", "median_page_clicks", "hotel_trips_count", "median_hotel_nights",
    "median_hotel_rate", "total_hotel_cost_est_usd", "seats_sum", "checked_bags_sum",
]

# Short rationale per dominant perk in the persona table.
PERK_RATIONALE = {
    "exclusive_discounts": "Books flights often and responds to discounts: exclusive deals reward bargain hunting.",
    "free_hotel_meal": "Frequent, longer and pricier hotel stays: a free meal adds value to the stay.",
    "one_night_free_hotel_with_flight": "Hotel stays with a budget rate: a free night with a flight encourages bundles.",
    "free_checked_bag": "Travels with several seats and bags, often with children: a free bag removes friction.",
    "no_cancellation_fees": "Cancels more often and browses long: flexible bookings lower the risk of committing.",
}
DEFAULT_RATIONALE = "Mixed behaviour: no single perk stands out for this segment."


def _with_total(agg: DataFrame, count_col: str, total_name: str = "__total") -> DataFrame:
    total = agg.agg(F.sum(count_col).alias(total_name))
    return agg.crossJoin(F.broadcast(total))


def segment_sizes(df: DataFrame, seg: str) -> DataFrame:
    """Users and pct per label, ordered by label."""
    agg = df.groupBy(seg).agg(F.count(F.lit(1)).alias("users"))
    return (
        _with_total(agg, "users")
        .select(F.col(seg).alias("segment"), "users", pct_half_even("users", "__total").alias("pct"))
        .orderBy("segment")
    )


def feature_medians(df: DataFrame, seg: str, cols: Sequence[str]) -> DataFrame:
    """Median of each feature per label (nulls skipped), wide: one column per feature."""
    return grouped_medians(df, [seg], {c: c for c in cols})


def segment_profile(df: DataFrame, seg: str, col: str, name: str) -> DataFrame:
    """Size and the median, mean and sample standard deviation of one feature per label."""
    stats = df.groupBy(seg).agg(
        F.count(F.lit(1)).alias("size"),
        F.avg(col).alias(f"mean_{name}"),
        F.stddev_samp(col).alias(f"std_{name}"),
    )
    med = grouped_quantiles(df, [seg], col, [0.5], [f"median_{name}"])
    return stats.join(med, seg, "left").select(
        F.col(seg).alias("segment"), "size", f"median_{name}", f"mean_{name}", f"std_{name}"
    ).orderBy("segment")


def top_categories(df: DataFrame, seg: str, col: str, n: int = 3, out: str = "top") -> DataFrame:
    """Per label, the ``n`` most frequent non-null values as 'value (count), ...'; ties by value.

    Every label present in ``df`` gets a row; a label without values gets ''.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(seg, col).agg(F.count(F.lit(1)).alias("__c"))
    w = Window.partitionBy(seg).orderBy(F.desc("__c"), F.asc(col))
    top = counts.withColumn("__r", F.row_number().over(w)).where(F.col("__r") <= n)
    text = top.groupBy(seg).agg(
        F.array_join(
            F.transform(
                F.sort_array(F.collect_list(F.struct("__r", F.format_string("%s (%d)", F.col(col), F.col("__c")).alias("t")))),
                lambda s: s["t"],
            ),
            ", ",
        ).alias(out)
    )
    labels = df.select(seg).distinct()
    return labels.join(text, seg, "left").select(F.col(seg), F.coalesce(F.col(out), F.lit("")).alias(out))


def ari_from_cells(cells: DataFrame, groups: Sequence[str], a: str, b: str, n: str = "n") -> DataFrame:
    """Adjusted Rand index per ``groups`` from contingency counts (``a``, ``b``, ``n``).

    Pair counts are formed in double, as their products overflow 64-bit integers
    on large inputs. An undefined index (one cluster on both sides) is 1.0.
    """
    groups = list(groups)

    def c2(c: Column) -> Column:
        return c * (c - 1) / 2

    rows = cells.groupBy(*groups, a).agg(F.sum(n).alias("s")).groupBy(*groups).agg(
        F.sum(c2(F.col("s"))).alias("A"), F.sum("s").alias("N")
    )
    cols = cells.groupBy(*groups, b).agg(F.sum(n).alias("s")).groupBy(*groups).agg(F.sum(c2(F.col("s"))).alias("B"))
    idx = cells.groupBy(*groups).agg(F.sum(c2(F.col(n))).alias("I"))
    j = rows.join(cols, groups, "inner").join(idx, groups, "inner") if groups else rows.crossJoin(cols).crossJoin(idx)
    e = F.try_divide(F.col("A") * F.col("B"), c2(F.col("N")))
    den = (F.col("A") + F.col("B")) / 2 - e
    ari = F.coalesce(F.when(den != 0, (F.col("I") - e) / den), F.lit(1.0))
    return j.select(*groups, F.col("N").cast("long").alias("users"), ari.alias("ari"))


def adjusted_rand(df: DataFrame, a: str, b: str) -> DataFrame:
    """Adjusted Rand index of two labelings; rows with a null label are dropped.

    Only contingency counts are shuffled, so the cost is one aggregation however
    large the labelled table is.
    """
    x = df.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    cells = x.groupBy(a, b).agg(F.count(F.lit(1)).cast("double").alias("n"))
    out = ari_from_cells(cells, [], a, b)
    total = df.sparkSession.range(1).select(F.lit(0).cast("long").alias("__zero"))
    return total.join(out, how="left").select(
        F.coalesce(F.col("users"), F.lit(0)).cast("long").alias("users"), F.coalesce(F.col("ari"), F.lit(1.0)).alias("ari")
    )


def perk_distribution(df: DataFrame, perk: str) -> DataFrame:
    """Users and pct per perk, largest first."""
    agg = df.where(F.col(perk).isNotNull()).groupBy(perk).agg(F.count(F.lit(1)).alias("users"))
    total = df.agg(F.count(F.lit(1)).alias("__total"))
    return (
        agg.crossJoin(F.broadcast(total))
        .select(F.col(perk).alias("perk"), "users", pct_half_even("users", "__total").alias("pct"))
        .orderBy(F.desc("users"), F.asc("perk"))
    )


def gating_shift(df: DataFrame, before: str = "assigned_perk", after: str = "assigned_perk_final") -> DataFrame:
    """Perk pct before and after gating (missing as 0) and the change, by new pct."""
    b = perk_distribution(df, before).select("perk", F.col("pct").alias("pct_before"))
    a = perk_distribution(df, after).select("perk", F.col("pct").alias("pct_after"))
    j = b.join(a, "perk", "full").select(
        "perk",
        F.coalesce("pct_before", F.lit(0.0)).alias("pct_before"),
        F.coalesce("pct_after", F.lit(0.0)).alias("pct_after"),
    )
    return j.withColumn("delta", F.col("pct_after") - F.col("pct_before")).orderBy(F.desc("pct_after"), F.asc("perk"))


def perk_shares(df: DataFrame, seg: str, perk: str, perks: Sequence[str]) -> DataFrame:
    """Long form: every (label, perk) pair with its unrounded row share (empty cells 0)."""
    counts = df.groupBy(seg, perk).agg(F.count(F.lit(1)).alias("__c"))
    sizes = df.groupBy(seg).agg(F.count(F.lit(1)).alias("__n"))
    grid = sizes.crossJoin(F.broadcast(df.sparkSession.createDataFrame([(p,) for p in perks], f"{perk} string")))
    j = grid.join(counts, [seg, perk], "left")
    return j.select(seg, perk, "__n", (F.coalesce(F.col("__c"), F.lit(0)) / F.col("__n")).alias("share"))


def perk_mix(df: DataFrame, seg: str, perk: str, perks: Sequence[str], places: int | None = 3) -> DataFrame:
    """Label x perk crosstab of row shares, one column per configured perk, rounded to ``places``."""
    long = perk_shares(df, seg, perk, perks)
    val = F.col("share") if places is None else round_half_even(F.col("share"), places)
    return long.groupBy(seg).agg(*[F.max(F.when(F.col(perk) == p, val)).alias(p) for p in perks]).orderBy(seg)


def score_profile(df: DataFrame, seg: str, scores: Sequence[str]) -> DataFrame:
    """Median of each score per label."""
    return feature_medians(df, seg, scores).orderBy(seg)


def top_perks(df: DataFrame, seg: str, perk: str, perks: Sequence[str]) -> DataFrame:
    """First and second perk per label with pct to one place; ties by perk name."""
    long = perk_shares(df, seg, perk, perks)
    w = Window.partitionBy(seg).orderBy(F.desc("share"), F.asc(perk))
    r = long.withColumn("__r", F.row_number().over(w)).where(F.col("__r") <= 2)
    return r.groupBy(seg).agg(
        F.max(F.when(F.col("__r") == 1, F.col(perk))).alias("top_perk"),
        F.max(F.when(F.col("__r") == 1, round_half_even(F.col("share") * 100, 1))).alias("top_perk_pct"),
        F.max(F.when(F.col("__r") == 2, F.col(perk))).alias("second_perk"),
        F.max(F.when(F.col("__r") == 2, round_half_even(F.col("share") * 100, 1))).alias("second_perk_pct"),
    )


def segment_perk_summary(df: DataFrame, seg: str, perk: str, perks: Sequence[str]) -> DataFrame:
    """Size, pct, top perk with its pct, and every perk's pct to one place, from 3-place shares."""
    sizes = segment_sizes(df, seg).withColumnsRenamed({"segment": seg, "users": "segment_size", "pct": "segment_pct"})
    mix = perk_mix(df, seg, perk, perks, places=3)
    best = F.greatest(*[F.col(p) for p in perks])
    top = None
    for p in sorted(perks):
        top = F.when(F.col(p) == best, F.lit(p)) if top is None else top.when(F.col(p) == best, F.lit(p))
    out = sizes.join(mix, seg).select(
        F.col(seg).alias("segment"),
        "segment_size",
        "segment_pct",
        top.alias("top_perk"),
        round_half_even(best * 100, 1).alias("top_perk_pct"),
        *[round_half_even(F.col(p) * 100, 1).alias(p) for p in perks],
    )
    return out.orderBy("segment")


def segment_fingerprint(df: DataFrame, seg: str, cols: Sequence[str] = FINGERPRINT_FEATURES) -> DataFrame:
    """Per label, feature medians z-scored across labels (unweighted, population std); undefined is 0."""
    med = feature_medians(df, seg, cols)
    long = med.select(
        F.col(seg).alias("segment"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("median")) for c in cols])).alias("e"),
    ).select("segment", "e.feature", "e.median")
    w = Window.partitionBy("feature")
    z = F.try_divide(F.col("median") - F.avg("median").over(w), F.stddev_pop("median").over(w))
    long = long.withColumn("z", F.coalesce(F.when(~F.isnan(z), z), F.lit(0.0)) + F.lit(0.0))
    return long.orderBy("segment", "feature")


def perk_mix_cumulative(df: DataFrame, seg: str, perk: str, perks: Sequence[str]) -> DataFrame:
    """Per label and perk in name order: pct to one place from 4-place shares, and the pct before it."""
    long = perk_shares(df, seg, perk, perks).withColumn("pct", round_half_even(round_half_even(F.col("share"), 4) * 100, 1))
    w = Window.partitionBy(seg).orderBy(perk).rowsBetween(Window.unboundedPreceding, -1)
    return long.select(
        F.col(seg).alias("segment"), F.col(perk).alias("perk"), "pct", F.coalesce(F.sum("pct").over(w), F.lit(0.0)).alias("pct_before")
    ).orderBy("segment", "perk")


def sample_per_perk(df: DataFrame, perk: str, key: str, cols: Sequence[str], n: int = 5, seed: int = 42) -> DataFrame:
    """Up to ``n`` users per perk, chosen reproducibly by a seeded hash of the key."""
    w = Window.partitionBy(perk).orderBy(F.xxhash64(F.lit(seed), F.col(key)), F.col(key))
    return df.withColumn("__r", F.row_number().over(w)).where(F.col("__r") <= n).drop("__r").select(*cols)


def segment_overview(users: DataFrame, seg: str) -> DataFrame:
    """Size, pct, 25 feature medians, pct with children and married (of known values), top home countries."""
    cols = select_features(users, OVERVIEW_FEATURES).columns
    sizes = segment_sizes(users, seg).withColumnsRenamed({"segment": seg, "users": "segment_size", "pct": "segment_pct"})
    med = feature_medians(users, seg, cols)
    fam = users.groupBy(seg).agg(
        round_half_even(F.avg(bool_to_int("has_children")) * 100, 2).alias("pct_has_children"),
        round_half_even(F.avg(bool_to_int("married")) * 100, 2).alias("pct_married"),
    )
    top = top_categories(users, seg, "home_country", 3, "top_home_country")
    out = sizes.join(med, seg, "left").join(fam, seg, "left").join(top, seg, "left")
    return out.select(
        F.col(seg).alias("segment"), "segment_size", "segment_pct", *cols, "pct_has_children", "pct_married", "top_home_country"
    ).orderBy("segment")


def _rationale(perk_col: Column) -> Column:
    expr = None
    for p, text in PERK_RATIONALE.items():
        expr = F.when(perk_col == p, F.lit(text)) if expr is None else expr.when(perk_col == p, F.lit(text))
    return expr.otherwise(F.lit(DEFAULT_RATIONALE))


def persona_table(users: DataFrame, seg: str, perk: str, perks: Sequence[str]) -> DataFrame:
    """Size, pct, top final perk with pct, 14 medians to two places and a rationale per label."""
    sizes = segment_sizes(users, seg).withColumnsRenamed({"segment": seg, "users": "segment_size", "pct": "segment_pct"})
    tops = top_perks(users, seg, perk, perks).select(seg, "top_perk", "top_perk_pct")
    med = feature_medians(users, seg, PERSONA_FEATURES)
    out = sizes.join(tops, seg, "left").join(med, seg, "left")
    return out.select(
        F.col(seg).alias("segment"),
        "segment_size",
        "segment_pct",
        "top_perk",
        "top_perk_pct",
        *[round_half_even(F.col(c), 2).alias(c) for c in PERSONA_FEATURES],
        _rationale(F.col("top_perk")).alias("perk_rationale"),
    ).orderBy("segment")


def persona_compact(users: DataFrame, seg: str, perk: str, perks: Sequence[str]) -> DataFrame:
    """Size, pct, first and second perk with pct, and ten medians under short names to two places."""
    sizes = segment_sizes(users, seg).withColumnsRenamed({"segment": seg, "users": "size", "pct": "share_pct"})
    tops = top_perks(users, seg, perk, perks)
    med = feature_medians(users, seg, list(COMPACT_FEATURES))
    out = sizes.join(tops, seg, "left").join(med, seg, "left")
    return out.select(
        F.col(seg).alias("segment"),
        "size",
        "share_pct",
        "top_perk",
        "top_perk_pct",
        "second_perk",
        "second_perk_pct",
        *[round_half_even(F.col(c), 2).alias(short) for c, short in COMPACT_FEATURES.items()],
    ).orderBy("segment")
