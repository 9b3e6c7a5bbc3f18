"""Per-user behavioural features from the cleaned session table.

Sessions roll up to trips (one row per user and trip, so a trip seen in a
booking and a cancellation session counts once), and trips roll up to users.
Every step is a ``groupBy`` with partial aggregation; the per-user medians use
the skew-safe exact quantiles, so the agency account with a tenth of all
sessions never lands in one buffer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyaltylens.functions.columns import (
    flag,
    haversine_km,
    round_half_even,
    safe_divide,
    whole_days_between,
    with_fit,
)
from loyaltylens.functions.quantiles import grouped_medians

STATIC_COLUMNS = [
    "birthdate", "gender", "married", "has_children", "home_country", "home_city", "home_airport", "sign_up_date",
]

# Trip value -> source column of the cleaned session table; each is the maximum over the trip's rows.
TRIP_MAXIMA = {
    "flight_booked_any": "flight_booked",
    "hotel_booked_any": "hotel_booked",
    "flight_discount_any": "flight_discount",
    "hotel_discount_any": "hotel_discount",
    "flight_discount_amount_trip": "flight_discount_amount",
    "hotel_discount_amount_trip": "hotel_discount_amount",
    "flight_base_fare_usd_trip": "flight_base_fare_usd_winsor",
    "flight_seats_trip": "flight_seats_winsor",
    "flight_checked_bags_trip": "flight_checked_bags_winsor",
    "flight_return_trip": "flight_return_flight_booked",
    "dest_lat": "flight_destination_airport_lat",
    "dest_lon": "flight_destination_airport_lon",
    "home_lat": "home_airport_lat",
    "home_lon": "home_airport_lon",
    "hotel_nights_trip": "hotel_nights_clean_winsor",
    "hotel_rooms_trip": "hotel_rooms_winsor",
    "hotel_rate_trip": "hotel_per_room_usd_winsor",
}

# Columns of the repaired and flagged sessions that the features of users and trips are built from.
SESSION_INPUTS = [
    "user_id", "trip_id", "session_start", "session_duration_sec", "page_clicks", "low_click_session", "cancellation",
    "flight_booked", "hotel_booked", "flight_discount", "hotel_discount", "flight_discount_amount",
    "hotel_discount_amount", "flight_base_fare_usd", "flight_seats", "flight_checked_bags",
    "flight_return_flight_booked", "flight_destination_airport_lat", "flight_destination_airport_lon",
    "home_airport_lat", "home_airport_lon", "hotel_name", "hotel_nights_clean", "hotel_rooms", "hotel_per_room_usd",
]

# Flight metrics that are zero for a user without flight trips.
FLIGHT_ZERO_FILL = [
    "discount_flight_proportion", "average_flight_discount", "ADS_per_km", "scaled_ADS_per_km", "bargain_index",
    "total_distance_km", "total_savings_usd", "seats_sum", "checked_bags_sum", "discounted_flight_trips",
]
HOTEL_ZERO_FILL = ["median_hotel_nights", "median_hotel_rate"]

USER_FEATURE_COLUMNS = [
    "user_id", "birthdate", "gender", "married", "has_children", "home_country", "home_city", "home_airport",
    "sign_up_date", "sessions_count", "first_session_start", "last_session_start", "median_session_duration_sec",
    "median_page_clicks", "pct_cancellation_sessions", "pct_low_click_sessions",
    "pct_sessions_flight_discount_offered", "pct_sessions_hotel_discount_offered", "flight_trips_count",
    "total_flight_base_fare_usd", "seats_sum", "checked_bags_sum", "discounted_flight_trips",
    "average_flight_discount", "total_distance_km", "total_savings_usd", "discount_flight_proportion", "ADS_per_km",
    "scaled_ADS_per_km", "bargain_index", "hotel_trips_count", "total_hotel_cost_est_usd", "median_hotel_nights",
    "median_hotel_rate", "tenure_days", "age_years", "total_travel_spend_est_usd",
]


def select_features(df: DataFrame, cols: Sequence[str], rename: dict[str, str] | None = None) -> DataFrame:
    """Those of the listed columns that ``df`` has, in the listed order, with optional new names."""
    return df.select(*[c for c in cols if c in df.columns]).withColumnsRenamed(rename or {})


def _share_pct(c) -> F.Column:
    return round_half_even(F.avg(flag(c).cast("double")) * F.lit(100.0), 2)


def user_session_features(cleaned: DataFrame) -> DataFrame:
    """Per user: session count, first and last start, clipped medians and session shares in pct."""
    aggs = [
        F.count(F.lit(1)).alias("sessions_count"),
        F.min("session_start").alias("first_session_start"),
        F.max("session_start").alias("last_session_start"),
        _share_pct("cancellation").alias("pct_cancellation_sessions"),
        _share_pct("low_click_session").alias("pct_low_click_sessions"),
        _share_pct("flight_discount").alias("pct_sessions_flight_discount_offered"),
        _share_pct("hotel_discount").alias("pct_sessions_hotel_discount_offered"),
    ]
    base = cleaned.groupBy("user_id").agg(*aggs)
    med = grouped_medians(
        cleaned,
        ["user_id"],
        {"session_duration_sec_winsor": "median_session_duration_sec", "page_clicks_winsor": "median_page_clicks"},
    )
    out = base.join(med, "user_id", "left")
    cols = [
        "user_id", "sessions_count", "first_session_start", "last_session_start", "median_session_duration_sec",
        "median_page_clicks", "pct_cancellation_sessions", "pct_low_click_sessions",
        "pct_sessions_flight_discount_offered", "pct_sessions_hotel_discount_offered",
    ]
    return out.select(*cols)


def user_static(cleaned: DataFrame) -> DataFrame:
    """The profile attributes of each user, as the maximum over their rows (nulls skipped)."""
    return cleaned.groupBy("user_id").agg(*[F.max(c).alias(c) for c in STATIC_COLUMNS])


def trip_rollup(cleaned: DataFrame) -> DataFrame:
    """One row per (user, trip) with trip maxima, distance, discount savings and hotel cost.

    Grouping on the pair never concentrates a hot user, since the trip id is part
    of the shuffle key. All aggregated values have a fixed width, so Spark aggregates by
    hashing; ``hotel_trip`` says that the trip has a hotel, and ``hotel_names`` gives its name.
    """
    trips = (
        cleaned.where(F.col("trip_id").isNotNull())
        .groupBy("user_id", "trip_id")
        .agg(F.min("session_start").alias("trip_first_session"), *[F.max(v).alias(k) for k, v in TRIP_MAXIMA.items()],
             F.max(F.col("hotel_name").isNotNull()).alias("hotel_trip"))
    )
    trips = trips.withColumns(
        {
            "flight_booked_any": F.coalesce("flight_booked_any", F.lit(False)),
            "hotel_booked_any": F.coalesce("hotel_booked_any", F.lit(False)),
            "flight_discount_any": F.coalesce("flight_discount_any", F.lit(False)),
        }
    )
    return trips.withColumns(
        {
            "flight_distance_km": haversine_km("home_lat", "home_lon", "dest_lat", "dest_lon"),
            "flight_savings_usd": F.when(
                F.col("flight_booked_any") & F.col("flight_discount_any"),
                F.col("flight_base_fare_usd_trip") * F.col("flight_discount_amount_trip"),
            ),
            "hotel_cost_est_usd": F.col("hotel_rate_trip")
            * F.col("hotel_rooms_trip").cast("double")
            * F.col("hotel_nights_trip").cast("double"),
        }
    )


def hotel_names(trips: DataFrame, hotels: DataFrame) -> DataFrame:
    """Replaces ``hotel_trip`` by ``hotel_name_trip``, the last name in alphabetic order if a trip has several."""
    names = hotels.groupBy("trip_id").agg(F.max("hotel_name").alias("hotel_name_trip"))
    cols = [F.col("hotel_name_trip" if c == "hotel_trip" else c) for c in trips.columns]
    return trips.join(names, "trip_id", "left").select(*cols)


def trip_distance_savings(trips: DataFrame) -> DataFrame:
    """Distance and discount savings of every booked flight trip."""
    return trips.where(F.col("flight_booked_any")).select(
        "user_id", "trip_id", F.col("flight_distance_km").alias("distance_km"), F.col("flight_savings_usd").alias("savings_usd")
    )


def user_flight_features(trips: DataFrame) -> DataFrame:
    """Per user with a booked flight trip: counts, sums of clipped values, discount statistics.

    Also carries total distance and savings, the inputs of the discount ratios.
    """
    ft = trips.where(F.col("flight_booked_any"))
    return ft.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("flight_trips_count"),
        F.coalesce(F.sum("flight_base_fare_usd_trip"), F.lit(0.0)).alias("total_flight_base_fare_usd"),
        F.coalesce(F.sum("flight_seats_trip"), F.lit(0)).cast("long").alias("seats_sum"),
        F.coalesce(F.sum("flight_checked_bags_trip"), F.lit(0)).cast("long").alias("checked_bags_sum"),
        F.count_if(F.col("flight_discount_any")).cast("long").alias("discounted_flight_trips"),
        F.avg("flight_discount_amount_trip").alias("average_flight_discount"),
        F.coalesce(F.sum("flight_distance_km"), F.lit(0.0)).alias("total_distance_km"),
        F.coalesce(F.sum("flight_savings_usd"), F.lit(0.0)).alias("total_savings_usd"),
    )


def fit_minmax(df: DataFrame, cols: list[str], by: str | None = None) -> DataFrame:
    """The min and max of each column: one row over all rows, or one for each value of ``by``."""
    return df.groupBy(*([F.col(by).alias("__by")] if by else [])).agg(*[F.min(c).alias(f"__min_{c}") for c in cols], *[F.max(c).alias(f"__max_{c}") for c in cols])


def apply_minmax(
    df: DataFrame, fit: DataFrame, cols: list[str], out_names: list[str] | None = None, by: str | None = None
) -> DataFrame:
    """``(x - min) / (max - min)``; a constant (or empty) column maps to 0.0; nulls stay null otherwise.

    The fit is one row, or one for each value of ``by``, broadcast to every task.
    """
    out_names = out_names or cols
    out = with_fit(df, fit, by)
    new = {}
    for c, name in zip(cols, out_names):
        lo, hi = F.col(f"__min_{c}"), F.col(f"__max_{c}")
        new[name] = F.when(hi > lo, (F.col(c) - lo) / (hi - lo)).otherwise(F.lit(0.0))
    out = out.withColumns(new)
    return out.drop(*[f"__min_{c}" for c in cols], *[f"__max_{c}" for c in cols])


def minmax_scale(
    df: DataFrame, cols: list[str], population: DataFrame | None = None, out_names: list[str] | None = None
) -> DataFrame:
    """Min-max scales ``cols`` to [0, 1], fitted over ``population`` (default: the rows themselves)."""
    return apply_minmax(df, fit_minmax(population if population is not None else df, cols), cols, out_names)


def discount_ratios(flight_users: DataFrame, ads_range: DataFrame | None = None, by: str | None = None) -> DataFrame:
    """Discounted-trip proportion, savings per km, its min-max form, bargain index.

    The range of savings per km is that of the given users (with ``by``, of those that share its
    value), or ``ads_range``, which ``fit_minmax`` found earlier.
    """
    base = flight_users.withColumns(
        {
            "discount_flight_proportion": safe_divide("discounted_flight_trips", "flight_trips_count"),
            "ADS_per_km": safe_divide("total_savings_usd", "total_distance_km"),
        }
    )
    if ads_range is None:
        ads_range = fit_minmax(base, ["ADS_per_km"], by)
    scaled = apply_minmax(base, ads_range, ["ADS_per_km"], ["scaled_ADS_per_km"], by)
    return scaled.withColumn(
        "bargain_index",
        F.col("discount_flight_proportion")
        * F.coalesce(F.col("average_flight_discount"), F.lit(0.0))
        * F.col("scaled_ADS_per_km"),
    )


def user_hotel_features(trips: DataFrame) -> DataFrame:
    """Per user with a hotel trip (a hotel row, booked or not): count, cost, median nights and rate."""
    ht = trips.where("hotel_trip")
    base = ht.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("hotel_trips_count"),
        F.coalesce(F.sum("hotel_cost_est_usd"), F.lit(0.0)).alias("total_hotel_cost_est_usd"),
    )
    med = grouped_medians(ht, ["user_id"], {"hotel_nights_trip": "median_hotel_nights", "hotel_rate_trip": "median_hotel_rate"})
    return base.join(med, "user_id", "left")


def tenure_age(df: DataFrame, last: str = "last_session_start") -> DataFrame:
    """Adds whole days since sign-up and age in years (days / 365.25, one place) as of ``last``."""
    return df.withColumns(
        {
            "tenure_days": whole_days_between(F.col("sign_up_date"), F.col(last)),
            "age_years": round_half_even(whole_days_between(F.col("birthdate"), F.col(last)) / F.lit(365.25), 1),
        }
    )


def bags_per_seat(df: DataFrame) -> DataFrame:
    """Checked bags per booked seat; 0.0 without seats."""
    return df.withColumn(
        "bags_per_seat",
        F.when(F.col("seats_sum") > 0, F.col("checked_bags_sum") / F.col("seats_sum")).otherwise(F.lit(0.0)),
    )


def impute_features(users: DataFrame) -> DataFrame:
    """Zero-fills flight metrics of users without flights and hotel medians of users without hotels.

    Then average discount and median nights become 0 wherever still missing; a
    user with hotel trips that all lack a rate keeps a null median rate.
    """
    no_flight = F.col("flight_trips_count") == 0
    no_hotel = F.col("hotel_trips_count") == 0
    out = users.withColumns(
        {
            "flight_trips_count": F.coalesce(F.col("flight_trips_count"), F.lit(0)).cast("long"),
            "hotel_trips_count": F.coalesce(F.col("hotel_trips_count"), F.lit(0)).cast("long"),
            "discounted_flight_trips": F.coalesce(F.col("discounted_flight_trips"), F.lit(0)).cast("long"),
            "total_flight_base_fare_usd": F.coalesce(F.col("total_flight_base_fare_usd"), F.lit(0.0)),
            "total_hotel_cost_est_usd": F.coalesce(F.col("total_hotel_cost_est_usd"), F.lit(0.0)),
        }
    )
    fills = {}
    for c in FLIGHT_ZERO_FILL:
        if c in out.columns:
            zero = F.lit(0).cast(out.schema[c].dataType)
            fills[c] = F.when(no_flight & F.col(c).isNull(), zero).otherwise(F.col(c))
    for c in HOTEL_ZERO_FILL:
        if c in out.columns:
            fills[c] = F.when(no_hotel & F.col(c).isNull(), F.lit(0.0)).otherwise(F.col(c))
    out = out.withColumns(fills)
    final = {}
    if "average_flight_discount" in out.columns:
        final["average_flight_discount"] = F.coalesce(F.col("average_flight_discount"), F.lit(0.0))
    if "median_hotel_nights" in out.columns:
        final["median_hotel_nights"] = F.coalesce(F.col("median_hotel_nights"), F.lit(0.0))
    return out.withColumns(final)


def user_feature_table(
    cleaned: DataFrame, trips: DataFrame, profiles: DataFrame, ads_range: DataFrame | None = None, by: str | None = None
) -> DataFrame:
    """The 37-column per-user feature table with imputation; one row per user in the cleaned table.

    ``profiles`` has one row per user with the profile attributes. See ``discount_ratios`` for
    ``ads_range`` and ``by``.
    """
    sess = user_session_features(cleaned).join(profiles.select("user_id", *STATIC_COLUMNS), "user_id", "left")
    flights = discount_ratios(user_flight_features(trips), ads_range, by)
    hotels = user_hotel_features(trips)
    users = sess.join(flights, "user_id", "left").join(hotels, "user_id", "left")
    users = tenure_age(users)
    users = impute_features(users)
    users = users.withColumn(
        "total_travel_spend_est_usd", F.col("total_flight_base_fare_usd") + F.col("total_hotel_cost_est_usd")
    )
    return users.select(*USER_FEATURE_COLUMNS)
