"""Per-user feature analyses: sessions, trips, flights, hotels and the full feature table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loyaltylens.operators import features as ops
from loyaltylens.operators import quality as q
from loyaltylens.operators.segmentation import FEATURE_SET_B
from loyaltylens.plans.stages import Stages

SPEND_COLUMNS = ["total_flight_base_fare_usd", "total_hotel_cost_est_usd", "total_travel_spend_est_usd"]


def cleaned_session_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned, flagged and winsorized 54-column session table."""
    return Stages(spark, data_dir).cleaned()


def user_session_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: sessions, first and last start, clipped medians and session shares."""
    return Stages(spark, data_dir).session_users()


def trip_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per user and trip with booking flags, clipped values, distance, savings and hotel cost."""
    st = Stages(spark, data_dir)
    return ops.hotel_names(st.trips(), st.src.hotels)


def select_features(
    spark: SparkSession, data_dir: str, cols: Sequence[str] = FEATURE_SET_B, rename: dict[str, str] | None = None
) -> DataFrame:
    """The modelling features of each cohort user, in the given order and under optional new names."""
    return ops.select_features(Stages(spark, data_dir).user_features(), ["user_id", *cols], rename)


def user_flight_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user with booked flights: trip count, clipped sums and discount statistics."""
    return Stages(spark, data_dir).flight_users().select(
        "user_id", "flight_trips_count", "total_flight_base_fare_usd", "seats_sum", "checked_bags_sum",
        "discounted_flight_trips", "average_flight_discount",
    )


def user_hotel_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user with hotel trips: count, estimated cost, median nights and rate."""
    return Stages(spark, data_dir).hotel_users()


def user_static_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cohort user's profile attributes on one row."""
    return ops.user_static(Stages(spark, data_dir, single_pass=True).extract())


def trip_distance_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Great-circle distance and discount savings of every booked flight trip."""
    return ops.trip_distance_savings(Stages(spark, data_dir).trips())


def bags_per_seat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checked bags per booked seat for users with flights."""
    return ops.bags_per_seat(Stages(spark, data_dir).flight_users()).select("user_id", "bags_per_seat")


def discount_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discount proportion, distance, savings, savings per km (raw and scaled) and bargain index."""
    return Stages(spark, data_dir).discount_users().select(
        "user_id", "discount_flight_proportion", "total_distance_km", "total_savings_usd", "ADS_per_km",
        "scaled_ADS_per_km", "bargain_index",
    )


def user_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 37-column per-user feature table with imputation."""
    return Stages(spark, data_dir).user_features()


def user_feature_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip features of every user, zero-filled where the user has no flights or no hotel stays."""
    columns = [*ops.FLIGHT_ZERO_FILL, *ops.HOTEL_ZERO_FILL, "flight_trips_count", "hotel_trips_count"]
    return Stages(spark, data_dir).user_features().select("user_id", *dict.fromkeys(columns))


def feature_missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing cells per feature column before and after the imputation rules."""
    st = Stages(spark, data_dir)
    before_cols = ops.FLIGHT_ZERO_FILL + ops.HOTEL_ZERO_FILL + ["flight_trips_count", "hotel_trips_count"]
    sess = st.session_users()
    raw = sess.select("user_id").join(st.discount_users(), "user_id", "left").join(st.hotel_users(), "user_id", "left")
    after = st.user_features()
    b = q.missingness(raw.select(*before_cols), "before").select("column_name", F.col("nulls").alias("nulls_before"))
    a = q.missingness(after.select(*before_cols), "after").select("column_name", F.col("nulls").alias("nulls_after"))
    return b.join(a, "column_name").orderBy(F.desc("nulls_before"), "column_name")


def unit_range_qc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature values outside [0, 1] for the discount ratios."""
    st = Stages(spark, data_dir)
    return q.unit_range_qc(st.discount_users(), ["discount_flight_proportion", "average_flight_discount", "scaled_ADS_per_km"])


def spend_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend per cohort user (missing as 0): min, median, p95, p99, max and pct zero."""
    st = Stages(spark, data_dir)
    users = (
        st.cohort().select("user_id")
        .join(st.flight_users().select("user_id", "total_flight_base_fare_usd"), "user_id", "left")
        .join(st.hotel_users().select("user_id", "total_hotel_cost_est_usd"), "user_id", "left")
        .select(
            F.coalesce("total_flight_base_fare_usd", F.lit(0.0)).alias("total_flight_base_fare_usd"),
            F.coalesce("total_hotel_cost_est_usd", F.lit(0.0)).alias("total_hotel_cost_est_usd"),
        )
        .withColumn("total_travel_spend_est_usd", F.col("total_flight_base_fare_usd") + F.col("total_hotel_cost_est_usd"))
    )
    return q.spend_distribution(users, SPEND_COLUMNS)
