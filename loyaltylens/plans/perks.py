"""Reward perk analyses: scores, gates, assignment and their distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loyaltylens.operators import features as fops
from loyaltylens.operators import reports
from loyaltylens.operators.scoring import PERK_ORDER, assign_perk as choose_perk
from loyaltylens.plans.stages import Stages, output_dir

SAMPLE_COLUMNS = [
    "user_id", "segment", "assigned_perk", "hotel_trips_count", "median_hotel_nights", "median_hotel_rate",
    "total_hotel_cost_est_usd", "discount_flight_proportion", "average_flight_discount", "scaled_ADS_per_km",
    "bargain_index", "pct_cancellation_sessions", "median_session_duration_sec", "median_page_clicks", "seats_sum",
    "checked_bags_sum",
]


def perk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five ungated perk scores of every cohort user."""
    return Stages(spark, data_dir).perks().select("user_id", *PERK_ORDER)


def perk_gating(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five perk scores after eligibility gating."""
    p = Stages(spark, data_dir).perks()
    return p.select("user_id", *[F.col(f"gated_{c}").alias(c) for c in PERK_ORDER])


def assign_perk(spark: SparkSession, data_dir: str) -> DataFrame:
    """The highest-scoring ungated perk per cohort user, earliest perk winning ties."""
    scores = perk_scores(spark, data_dir)
    return choose_perk(scores, PERK_ORDER, "assigned_perk").select("user_id", "assigned_perk")


def perk_assignment(spark: SparkSession, data_dir: str, segments: DataFrame | None = None) -> DataFrame:
    """Ungated and final perk per cohort user; writes user, final perk (and segment when given)."""
    p = Stages(spark, data_dir).perks().select("user_id", "assigned_perk", "assigned_perk_final")
    written = p.select("user_id", "assigned_perk_final")
    if segments is not None:
        written = written.join(segments, "user_id", "left").select("user_id", "segment", "assigned_perk_final")
    written.write.mode("overwrite").parquet(output_dir(spark, "perk_assignment"))
    return p


def perk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users and share per final perk, largest first."""
    return reports.perk_distribution(Stages(spark, data_dir).perks(), "assigned_perk_final")


def gating_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perk shares before and after gating."""
    return reports.gating_shift(Stages(spark, data_dir).perks())


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """The score inputs min-max scaled to [0, 1] over all cohort users."""
    inputs = Stages(spark, data_dir).perk_inputs()
    feats = [c for c in inputs.columns if c != "user_id"]
    return fops.minmax_scale(inputs, feats)


def perk_score_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """User, segment, ungated perk and the five ungated scores side by side; also written."""
    st = Stages(spark, data_dir)
    t = st.perks().join(st.segments(), "user_id", "left").select("user_id", "segment", "assigned_perk", *PERK_ORDER)
    path = output_dir(spark, "perk_score_table")
    t.write.mode("overwrite").parquet(path)
    return spark.read.schema(t.schema).parquet(path)


def sample_per_perk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to five reproducibly sampled users per ungated perk, with sixteen descriptive columns."""
    users = Stages(spark, data_dir).segmented_users()
    return reports.sample_per_perk(users, "assigned_perk", "user_id", SAMPLE_COLUMNS)
