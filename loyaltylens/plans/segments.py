"""Segmentation analyses: k-means segments, their evaluation and the segment reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loyaltylens.operators import reports, segmentation as seg
from loyaltylens.operators.scoring import PERK_ORDER
from loyaltylens.plans.stages import Stages, output_dir
from loyaltylens.session import store
from loyaltylens.sources.csv import csv_sink, csv_source

SIZES_SCHEMA = "segment string, users bigint, pct double"
# Ranks of k and feature sets swept when choosing the number of segments.
SWEEP_KS = tuple(range(2, 11))


def _country_users(st: Stages) -> DataFrame:
    """Cohort users present in users, labelled by home country."""
    return st.cohort().join(st.src.users, "user_id").withColumn("segment", F.col("home_country"))


def segment_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort users and share per home country."""
    return reports.segment_sizes(_country_users(Stages(spark, data_dir)), "segment")


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per home country: size and the median, mean and sample std of sessions per user."""
    return reports.segment_profile(_country_users(Stages(spark, data_dir)), "segment", "session_count", "sessions")


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per home country, the three most frequent home cities with their counts."""
    t = reports.top_categories(_country_users(Stages(spark, data_dir)), "segment", "home_city", 3, "top")
    return t.orderBy("segment")


def adjusted_rand_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance-adjusted agreement of home country and gender among cohort users."""
    return reports.adjusted_rand(_country_users(Stages(spark, data_dir)), "home_country", "gender")


def report_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the segment sizes as CSV (header, quoting, overwrite) and reads them back by schema."""
    path = output_dir(spark, "segment_sizes_csv")
    csv_sink(segment_sizes(spark, data_dir), path)
    return csv_source(spark, path, spark.createDataFrame([], SIZES_SCHEMA).schema)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature set B (containing set A) standardized with population std."""
    return Stages(spark, data_dir).scaled()


def feature_matrix_qc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing cells before scaling, mean and sample std after, for feature set B."""
    st = Stages(spark, data_dir)
    return seg.feature_matrix_qc(st.user_features(), st.scaled(), seg.FEATURE_SET_B)


def kmeans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment label per user: best of ten k-means runs, k = 4, on standardized set A."""
    return Stages(spark, data_dir).segments()


def segment_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the k-means segment labels (replacing an earlier run) and returns them."""
    labels = Stages(spark, data_dir).segments()
    path = output_dir(spark, "segment_assignment")
    labels.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def segment_inertia(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within-segment sum of squared distances of the k-means segmentation."""
    st = Stages(spark, data_dir)
    return seg.inertia(st.scaled().join(st.segments(), "user_id"), seg.FEATURE_SET_A, "segment")


def silhouette_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean Euclidean silhouette of the k-means segmentation."""
    st = Stages(spark, data_dir)
    return seg.silhouette(st.scaled().join(st.segments(), "user_id"), seg.FEATURE_SET_A, "segment")


def k_sweep(spark: SparkSession, data_dir: str, ks=SWEEP_KS, n_init: int = 10, seed: int = 42) -> DataFrame:
    """Silhouette (4 places) and inertia (2 places) for each k and feature set; all fits run as one batch.

    ``squared_silhouette`` uses squared Euclidean distance and covers all users at any size.
    """
    st = Stages(spark, data_dir)
    x = st.scaled()
    settings = [(list(seg.FEATURE_SETS[name]), k, seed) for name in ("A", "B") for k in ks]
    runs = seg.fit_kmeans_runs(x, seg.seed_runs(x, settings, n_init))
    best = seg.best_runs(runs)
    chosen = [(name, k, best[(tuple(seg.FEATURE_SETS[name]), k, seed)]) for name in ("A", "B") for k in ks]
    scores = seg.squared_silhouettes(x, [run for _, _, run in chosen])
    rows = [
        (name, k, None if s is None else round(s, 4), round(run.inertia, 2))
        for (name, k, run), s in zip(chosen, scores)
        if len(run.centers)  # none without users
    ]
    return spark.createDataFrame(rows, "feature_set string, k int, squared_silhouette double, inertia double")


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's coordinates on the first two principal components of set A, with the segment."""
    st = Stages(spark, data_dir)
    proj = seg.pca_projection(st.scaled(), seg.FEATURE_SET_A)
    return proj.join(st.segments(), "user_id", "left")


def pca_explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explained variance ratio of the first two components of set A and their sum."""
    return seg.pca_explained_variance(Stages(spark, data_dir).scaled(), seg.FEATURE_SET_A)


def pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten feature weights per principal component of set A."""
    return seg.pca_loadings(Stages(spark, data_dir).scaled(), seg.FEATURE_SET_A)


def seed_stability(spark: SparkSession, data_dir: str, seeds=(0, 1, 2, 3, 4), k: int = 4, n_init: int = 10) -> DataFrame:
    """Adjusted Rand index between k-means fits under five seeds, and the mean off the diagonal."""
    st = Stages(spark, data_dir)
    x = st.scaled()
    cols = seg.FEATURE_SET_A
    runs = seg.fit_kmeans_runs(x, seg.seed_runs(x, [(list(cols), k, s) for s in seeds], n_init))
    best = seg.best_runs(runs)
    labelled = None
    for s in seeds:
        lab = seg.assign_segments(x, best[(tuple(cols), k, s)], label=f"seed_{s}")
        labelled = lab if labelled is None else labelled.join(lab, "user_id")
    pairs = labelled.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(a).alias("seed_a"), F.lit(b).alias("seed_b"), F.col(f"seed_{a}").alias("la"), F.col(f"seed_{b}").alias("lb"))
                    for a in seeds for b in seeds
                ]
            )
        ).alias("e")
    ).select("e.*")
    cells = pairs.groupBy("seed_a", "seed_b", "la", "lb").agg(F.count(F.lit(1)).cast("double").alias("n"))
    ari = reports.ari_from_cells(cells, ["seed_a", "seed_b"], "la", "lb")
    matrix = ari.select("seed_a", "seed_b", (F.rint(F.col("ari") * 10000) / 10000 + F.lit(0.0)).alias("ari"))
    mean_off = matrix.where(F.col("seed_a") != F.col("seed_b")).agg(F.avg("ari").alias("mean_offdiag_ari"))
    return matrix.crossJoin(mean_off).orderBy("seed_a", "seed_b")


def segment_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment: size, share, 25 feature medians, family shares and top home countries."""
    return reports.segment_overview(Stages(spark, data_dir).segmented_users(), "segment")


def score_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median of each ungated perk score per segment."""
    return reports.score_profile(Stages(spark, data_dir).segmented_users(), "segment", PERK_ORDER)


def perk_mix(
    spark: SparkSession, data_dir: str, places: int | None = 3, perk: str = "assigned_perk_final"
) -> DataFrame:
    """Segment x perk crosstab of user shares, rounded to three places.

    ``perk`` is the final perk, or ``assigned_perk`` for the choice before gating.
    """
    return reports.perk_mix(Stages(spark, data_dir).segmented_users(), "segment", perk, PERK_ORDER, places)


def segment_rule_labels(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """A segment label by a fixed rule: the user's number of hotel trips, ``top`` for all above it.

    The labels fit wherever a report takes a segment, and make its result exactly checkable.
    """
    return _rule_labels(Stages(spark, data_dir), top)


def _rule_labels(st: Stages, top: int = 3) -> DataFrame:
    trips = F.least(F.coalesce("hotel_trips_count", F.lit(0)), F.lit(top)).cast("long")
    return st.cohort().join(st.hotel_users(), "user_id", "left").select("user_id", trips.alias("segment"))


def perk_mix_ungated(spark: SparkSession, data_dir: str, seg: DataFrame | None = None) -> DataFrame:
    """Per segment, the share of users with each perk before gating; segments are those of ``seg``.

    By default they follow from the number of hotel trips.
    """
    st = Stages(spark, data_dir)
    labelled = st.perks().select("user_id", "assigned_perk").join(_rule_labels(st) if seg is None else seg, "user_id")
    return reports.perk_mix(labelled, "segment", "assigned_perk", PERK_ORDER, 3)


def top_perks(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and second final perk per segment with shares to one place."""
    t = reports.top_perks(Stages(spark, data_dir).segmented_users(), "segment", "assigned_perk_final", PERK_ORDER)
    return t.orderBy("segment")


def segment_perk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment: size, top final perk and every perk's share to one place."""
    return reports.segment_perk_summary(Stages(spark, data_dir).segmented_users(), "segment", "assigned_perk_final", PERK_ORDER)


def segment_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve feature medians per segment, z-scored across segments."""
    return reports.segment_fingerprint(Stages(spark, data_dir).segmented_users(), "segment")


def perk_mix_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment and perk: share to one place and the running total before it."""
    return reports.perk_mix_cumulative(Stages(spark, data_dir).segmented_users(), "segment", "assigned_perk_final", PERK_ORDER)


def persona_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment: size, share, two top perks and ten medians under short names."""
    return reports.persona_compact(Stages(spark, data_dir).segmented_users(), "segment", "assigned_perk_final", PERK_ORDER)


def persona_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment persona: size, share, top final perk, fourteen medians and a rationale; also written."""
    t = reports.persona_table(Stages(spark, data_dir).segmented_users(), "segment", "assigned_perk_final", PERK_ORDER)
    t = store(t)  # a few rows, computed once for both uses
    csv_sink(t, output_dir(spark, "persona_table"))
    return t.orderBy("segment")
