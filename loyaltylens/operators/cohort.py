"""Active-user cohort selection and the cohort sizing analyses.

A session is in scope when it starts at or after the cutoff; every loaded row
counts, repeated copies included. The cohort is the users with strictly more
than ``more_than`` scoped rows. All per-user work is one ``groupBy('user_id')``
whose partial aggregation collapses a hot account before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loyaltylens.functions.columns import flag, pct_half_up
from loyaltylens.functions.quantiles import grouped_quantiles

DEFAULT_CUTOFF = "2023-01-04 00:00:00"
DEFAULT_MORE_THAN = 7
DEFAULT_THRESHOLDS = (3, 5, 7, 10)


def cutoff_literal(since: str) -> Column:
    """A TIMESTAMP_NTZ literal, so the filter compares like types and reaches the Parquet scan."""
    return F.lit(since).cast("timestamp_ntz")


def scope_sessions(sessions: DataFrame, since: str = DEFAULT_CUTOFF) -> DataFrame:
    """Sessions starting at or after ``since``; no upper bound."""
    return sessions.where(F.col("session_start") >= cutoff_literal(since))


def at_snapshots(rows: DataFrame, dates: Sequence[str]) -> DataFrame:
    """Each row once for every date it starts before, with ``user_id`` as a struct of ``snapshot`` and ``user_id``."""
    days = F.array(*[F.lit(d).cast("date") for d in dates])
    later = F.filter(days, lambda d: F.col("session_start") < d.cast("timestamp_ntz"))
    seen = rows.select(*rows.columns, F.explode(later).alias("__snapshot"))
    return seen.withColumn("user_id", F.struct(F.col("__snapshot").alias("snapshot"), "user_id")).drop("__snapshot")


def user_activity(scoped: DataFrame) -> DataFrame:
    """Per user: scoped rows and whether any row booked, flew, stayed or cancelled."""
    fb, hb, cx = flag("flight_booked"), flag("hotel_booked"), flag("cancellation")
    return scoped.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("session_count"),
        F.max(fb).alias("any_flight"),
        F.max(hb).alias("any_hotel"),
        F.max(fb | hb).alias("any_booking"),
        F.sum(cx.cast("long")).alias("cancellation_sessions"),
    )


def active_cohort(scoped: DataFrame, more_than: int = DEFAULT_MORE_THAN) -> DataFrame:
    """Users with strictly more than ``more_than`` scoped rows, with their count."""
    return (
        scoped.groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("session_count"))
        .where(F.col("session_count") > more_than)
    )


def cohort_sessions(rows: DataFrame, cohort: DataFrame) -> DataFrame:
    """Rows of cohort users (a semi join; adaptive execution broadcasts a small cohort)."""
    return rows.join(cohort.select("user_id"), "user_id", "left_semi")


def cohort_size_stats(cohort: DataFrame) -> DataFrame:
    """Cohort size with the min, median, 75th percentile and max of sessions per user."""
    stats = cohort.agg(
        F.count(F.lit(1)).alias("cohort_users"),
        F.min("session_count").alias("min_sessions"),
        F.max("session_count").alias("max_sessions"),
    )
    q = grouped_quantiles(cohort, [], "session_count", [0.5, 0.75], ["median_sessions", "p75_sessions"])
    return stats.join(q, how="left").select(
        F.col("cohort_users").cast("long"),
        F.col("min_sessions").cast("long"),
        "median_sessions",
        "p75_sessions",
        F.col("max_sessions").cast("long"),
    )


def cohort_booking_rates(scoped: DataFrame, more_than: int = DEFAULT_MORE_THAN) -> DataFrame:
    """Cohort users; those with any booking (and pct); those with a flight; those with a hotel."""
    act = user_activity(scoped).where(F.col("session_count") > more_than)
    agg = act.agg(
        F.count(F.lit(1)).alias("cohort_users"),
        F.sum(F.col("any_booking").cast("long")).alias("users_with_any_booking"),
        F.sum(F.col("any_flight").cast("long")).alias("users_with_flight_booking"),
        F.sum(F.col("any_hotel").cast("long")).alias("users_with_hotel_booking"),
    )
    return agg.select(
        "cohort_users",
        "users_with_any_booking",
        pct_half_up("users_with_any_booking", "cohort_users").alias("pct_users_with_any_booking"),
        "users_with_flight_booking",
        "users_with_hotel_booking",
    )


def cohort_cancellation_share(scoped: DataFrame, more_than: int = DEFAULT_MORE_THAN) -> DataFrame:
    """Cancelling sessions and users of the cohort, as counts and pct."""
    act = user_activity(scoped).where(F.col("session_count") > more_than)
    agg = act.agg(
        F.coalesce(F.sum("session_count"), F.lit(0)).alias("cohort_sessions"),
        F.coalesce(F.sum("cancellation_sessions"), F.lit(0)).alias("cancellation_sessions"),
        F.count(F.lit(1)).alias("cohort_users"),
        F.count_if(F.col("cancellation_sessions") > 0).alias("users_with_any_cancellation"),
    )
    return agg.select(
        F.col("cohort_sessions").cast("long"),
        F.col("cancellation_sessions").cast("long"),
        pct_half_up("cancellation_sessions", "cohort_sessions").alias("pct_cancellation_sessions"),
        "cohort_users",
        F.col("users_with_any_cancellation").cast("long"),
        pct_half_up("users_with_any_cancellation", "cohort_users").alias("pct_users_with_any_cancellation"),
    )


def cohort_definition_compare(scoped: DataFrame, more_than: int = DEFAULT_MORE_THAN) -> DataFrame:
    """Cohort size, and its size when at least one booking is also required."""
    act = user_activity(scoped).where(F.col("session_count") > more_than)
    return act.agg(
        F.count(F.lit(1)).alias("baseline_users"),
        F.count_if(F.col("any_booking")).cast("long").alias("booking_users"),
    )


def threshold_sweep(scoped: DataFrame, thresholds: Sequence[int] = DEFAULT_THRESHOLDS) -> DataFrame:
    """Per threshold: users above it, those with a booking, and their pct; no row when nobody passes.

    Each user row is expanded to the thresholds it passes, so no join is needed.
    """
    act = user_activity(scoped)
    per = act.select(
        F.explode(F.array(*[F.lit(int(t)).cast("long") for t in thresholds])).alias("min_sessions"),
        "session_count",
        "any_booking",
    ).where(F.col("session_count") > F.col("min_sessions"))
    agg = per.groupBy("min_sessions").agg(
        F.count(F.lit(1)).alias("users"), F.count_if(F.col("any_booking")).cast("long").alias("booked_users")
    )
    return agg.select(
        "min_sessions", "users", "booked_users", pct_half_up("booked_users", "users").alias("pct_booked")
    ).orderBy("min_sessions")


def activity_by_month(scoped: DataFrame, more_than: int = DEFAULT_MORE_THAN) -> DataFrame:
    """Per calendar month of session start: cohort sessions, active users, bookings and cancellations.

    One scan of the scoped sessions: rows are first counted per (user, month), where
    partial aggregation collapses a hot account before the shuffle. Cohort membership
    follows from those counts (a user's months sum to their session count) through a
    window per user over at most one row per month, so the sessions are not read a
    second time to select the cohort.
    """
    fb, hb, cx = flag("flight_booked"), flag("hotel_booked"), flag("cancellation")
    per_user = scoped.groupBy("user_id", F.trunc(F.to_date("session_start"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(fb.cast("long")).alias("f"),
        F.sum(hb.cast("long")).alias("h"),
        F.sum(cx.cast("long")).alias("c"),
    )
    members = per_user.withColumn("__total", F.sum("n").over(Window.partitionBy("user_id"))).where(
        F.col("__total") > more_than
    )
    return members.groupBy("month").agg(
        F.sum("n").cast("long").alias("sessions"),
        F.count(F.lit(1)).cast("long").alias("active_users"),
        F.sum("f").cast("long").alias("flight_booked_sessions"),
        F.sum("h").cast("long").alias("hotel_booked_sessions"),
        F.sum("c").cast("long").alias("cancellation_sessions"),
    )
