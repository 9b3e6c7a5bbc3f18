"""Data-quality analyses over the sources and the cohort session extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loyaltylens.functions.quantiles import value_counts
from loyaltylens.operators import cleaning
from loyaltylens.operators import quality as q
from loyaltylens.plans.stages import Stages
from loyaltylens.sources.tables import read_table

# Session measures of the winsor reports; the repaired nights appear as nights_clean.
REPORT_COLUMNS = [
    "session_duration_sec", "flight_base_fare_usd", "hotel_per_room_usd", "page_clicks",
    "flight_seats", "flight_checked_bags", "nights_clean", "hotel_rooms",
]


def _measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight measures of each extract row, read once by whoever counts their values."""
    return Stages(spark, data_dir, single_pass=True).repaired().withColumnRenamed("hotel_nights_clean", "nights_clean").select(*REPORT_COLUMNS)


def scan_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, null keys and orphan references of the four sources, read with declared schemas."""
    src = Stages(spark, data_dir).src
    trip_ids = src.sessions.where(F.col("trip_id").isNotNull()).select("trip_id").distinct()

    def report(name, df, key, orphans):
        return df.agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(F.col(key).isNull()).cast("long").alias("null_keys")
        ).select(F.lit(name).alias("table_name"), "rows", "null_keys").crossJoin(orphans)

    def orphan_count(df, other, key):
        return df.join(other, key, "left_anti").agg(F.count(F.lit(1)).alias("orphan_refs"))

    users_keys = src.users.select("user_id").distinct()
    # Counted per user first, so that a user with very many sessions is one row in the join.
    per_user = src.sessions.groupBy("user_id").agg(F.count(F.lit(1)).alias("sessions"))
    orphan_sessions = per_user.join(users_keys, "user_id", "left_anti").agg(
        F.coalesce(F.sum("sessions"), F.lit(0)).alias("orphan_refs")
    )
    parts = [
        report("sessions", src.sessions, "session_id", orphan_sessions),
        report("users", src.users, "user_id", spark.range(1).select(F.lit(0).cast("long").alias("orphan_refs"))),
        report("flights", src.flights, "trip_id", orphan_count(src.flights.select("trip_id"), trip_ids, "trip_id")),
        report("hotels", src.hotels, "trip_id", orphan_count(src.hotels.select("trip_id"), trip_ids, "trip_id")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def session_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key uniqueness of the four sources."""
    src = Stages(spark, data_dir).src
    out = q.key_counts(src.sessions, "session_id", "sessions")
    for name, df, key in (("flights", src.flights, "trip_id"), ("hotels", src.hotels, "trip_id"), ("users", src.users, "user_id")):
        out = out.unionByName(q.key_counts(df, key, name))
    return out


def approx_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact rows and estimated distinct keys of the large tables, cheap enough for monitoring."""
    src = Stages(spark, data_dir).src
    feed = read_table(spark, data_dir, "session_feed")
    out = q.approx_key_counts(src.sessions, "session_id", "sessions")
    for name, df, key in (("flights", src.flights, "trip_id"), ("hotels", src.hotels, "trip_id"), ("session_feed", feed, "session_id")):
        out = out.unionByName(q.approx_key_counts(df, key, name))
    return out


def table_missingness(spark: SparkSession, data_dir: str, top: int | None = None) -> DataFrame:
    """Null count and share per column of the four sources, worst first."""
    src = Stages(spark, data_dir).src
    out = None
    for name in ("users", "sessions", "flights", "hotels"):
        part = q.missingness(getattr(src, name), name, top)
        out = part if out is None else out.unionByName(part)
    return out.orderBy("table_name", F.desc("nulls"), "column_name")


def nights_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded and repaired hotel nights per hotels row."""
    hotels = Stages(spark, data_dir).src.hotels
    fixed = cleaning.repair_nights(
        hotels, nights="nights", present=None, check_in="check_in_time", check_out="check_out_time",
        out="nights_clean", inferred=None,
    )
    return fixed.select("trip_id", "nights", "nights_clean")


def nights_repair_qc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomalous nights among cohort sessions before repair, fixed and remaining."""
    return q.nights_repair_qc(Stages(spark, data_dir, single_pass=True).repaired())


def session_quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract row: booked flight without fare, booked hotel without rate, low clicks."""
    return Stages(spark, data_dir, single_pass=True).repaired().select(
        "session_id", "flight_price_missing_when_booked", "hotel_price_missing_when_booked", "low_click_session"
    )


def winsor_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 1st and 99th percentile bounds of the eight session measures."""
    return cleaning.fit_winsor_bounds(_measures(spark, data_dir), REPORT_COLUMNS)


def approx_winsor_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same bounds from bounded-memory sketches, for inputs too large for exact percentiles."""
    return cleaning.fit_winsor_bounds_approx(_measures(spark, data_dir), REPORT_COLUMNS)


def winsor_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounds and capped counts per winsorized column."""
    return q.winsor_report(value_counts(_measures(spark, data_dir), REPORT_COLUMNS), REPORT_COLUMNS)


def outlier_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentile clipping against the 1.5 x IQR rule, per session measure."""
    return q.outlier_comparison(value_counts(_measures(spark, data_dir), REPORT_COLUMNS), REPORT_COLUMNS)


def hotel_nights_qc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null, zero and negative recorded hotel nights among cohort sessions."""
    return q.hotel_nights_qc(Stages(spark, data_dir, single_pass=True).extract())


def booking_price_qc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booked flights without fare and booked hotels without rate among cohort sessions."""
    return q.booking_price_qc(Stages(spark, data_dir, single_pass=True).extract())


def page_clicks_qc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum clicks and the share of cohort sessions with fewer than two."""
    return q.page_clicks_qc(Stages(spark, data_dir, single_pass=True).extract())
