"""Cohort analyses: who is active, how big the cohort is and how it books.

Each function takes a session and the folder holding the source tables and
returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loyaltylens.functions.columns import round_half_even, whole_days_between
from loyaltylens.functions.quantiles import grouped_quantiles
from loyaltylens.operators import cohort as ops
from loyaltylens.operators.extract import EXTRACT_COLUMNS
from loyaltylens.plans.stages import Stages, output_dir
from loyaltylens.session import store


def active_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with more than seven sessions since the cutoff, with their session counts."""
    return Stages(spark, data_dir).cohort().select("user_id", F.col("session_count").cast("long"))


def cohort_size_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort size and the min, median, 75th percentile and max of sessions per user."""
    return ops.cohort_size_stats(Stages(spark, data_dir).cohort())


def cohort_booking_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort users who booked anything, a flight or a hotel."""
    return ops.cohort_booking_rates(Stages(spark, data_dir).scoped())


def cohort_cancellation_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelling sessions and users within the cohort."""
    return ops.cohort_cancellation_share(Stages(spark, data_dir).scoped())


def cohort_definition_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort size with and without requiring a booking."""
    return ops.cohort_definition_compare(Stages(spark, data_dir).scoped())


def cohort_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort size and booking share for minimum-session thresholds 3, 5, 7 and 10."""
    return ops.threshold_sweep(Stages(spark, data_dir).scoped())


def cohort_activity_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort sessions, active users, bookings and cancellations per calendar month, oldest first.

    Shows how the cohort window fills: a month with few sessions or no bookings
    points at a gap in the loaded sessions.
    """
    st = Stages(spark, data_dir)
    return ops.activity_by_month(st.scoped(), st.more_than).orderBy("month")


def cohort_session_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the enriched cohort session extract (replacing an earlier run) and reads it back."""
    path = output_dir(spark, "session_extract")
    Stages(spark, data_dir, single_pass=True).extract().select(*EXTRACT_COLUMNS).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _cohort_profiles(st: Stages) -> DataFrame:
    """Cohort users present in users, with their count and latest scoped session start."""
    last = st.scoped().groupBy("user_id").agg(
        F.count(F.lit(1)).alias("session_count"), F.max("session_start").alias("last_session_start")
    ).where(F.col("session_count") > st.more_than)
    return last.join(st.src.users, "user_id", "inner")


def tenure_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tenure in days and age in years of each cohort user, as of their last in-window session."""
    return _tenure_age(Stages(spark, data_dir)).drop("session_count")


def _tenure_age(st: Stages) -> DataFrame:
    return _cohort_profiles(st).select(
        "user_id",
        "session_count",
        whole_days_between(F.col("sign_up_date"), F.col("last_session_start")).alias("tenure_days"),
        round_half_even(whole_days_between(F.col("birthdate"), F.col("last_session_start")) / F.lit(365.25), 1).alias(
            "age_years"
        ),
    )


def user_plausibility_qc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Implausible ages, negative tenure and the spread of session counts among cohort users."""
    both = store(_tenure_age(Stages(spark, data_dir)))  # one row per user, read for the counts and the median
    stats = both.agg(
        F.min("age_years").alias("age_min"),
        F.max("age_years").alias("age_max"),
        F.count_if((F.col("age_years") < 13) | (F.col("age_years") > 100)).cast("long").alias("ages_outside"),
        F.min("tenure_days").alias("tenure_min"),
        F.max("tenure_days").alias("tenure_max"),
        F.count_if(F.col("tenure_days") < 0).cast("long").alias("tenure_negative"),
        F.min("session_count").alias("sessions_min"),
        F.max("session_count").alias("sessions_max"),
    )
    med = grouped_quantiles(both, [], "session_count", [0.5], ["sessions_median"])
    return stats.join(med, how="left").select(
        "age_min", "age_max", "ages_outside", "tenure_min", "tenure_max", "tenure_negative",
        "sessions_min", "sessions_median", "sessions_max",
    )
