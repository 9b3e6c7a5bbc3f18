"""The cohort session extract: cohort sessions enriched with user, flight and hotel attributes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loyaltylens.functions.columns import seconds_between

SESSION_COLUMNS = [
    "session_id", "user_id", "trip_id", "session_start", "session_end", "session_duration_sec", "page_clicks",
    "flight_discount", "hotel_discount", "flight_discount_amount", "hotel_discount_amount",
    "flight_booked", "hotel_booked", "cancellation",
]
USER_COLUMNS = [
    "birthdate", "gender", "married", "has_children", "home_country", "home_city", "home_airport",
    "home_airport_lat", "home_airport_lon", "sign_up_date",
]
# Flight columns renamed with a flight_ prefix; the airline loses its trip_ prefix.
FLIGHT_RENAMES = {
    "destination": "flight_destination",
    "destination_airport": "flight_destination_airport",
    "seats": "flight_seats",
    "return_flight_booked": "flight_return_flight_booked",
    "departure_time": "flight_departure_time",
    "return_time": "flight_return_time",
    "checked_bags": "flight_checked_bags",
    "trip_airline": "flight_airline",
    "destination_airport_lat": "flight_destination_airport_lat",
    "destination_airport_lon": "flight_destination_airport_lon",
    "base_fare_usd": "flight_base_fare_usd",
}
HOTEL_RENAMES = {
    "hotel_name": "hotel_name",
    "nights": "hotel_nights",
    "rooms": "hotel_rooms",
    "check_in_time": "hotel_check_in_time",
    "check_out_time": "hotel_check_out_time",
    "hotel_per_room_usd": "hotel_per_room_usd",
}
# Key values that sessions are spread over in the trip joins.
SPREAD = 1 << 20
EXTRACT_COLUMNS = SESSION_COLUMNS + USER_COLUMNS + list(FLIGHT_RENAMES.values()) + list(HOTEL_RENAMES.values())


def _spread(key: str | Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(SPREAD)).cast("int")


def session_extract(
    cohort_rows: DataFrame, users: DataFrame, flights: DataFrame, hotels: DataFrame, spread_tripless: bool = False
) -> DataFrame:
    """One row per cohort session with a users row, times every matching flights and hotels row.

    Users join inner on ``user_id``; flights and hotels join left on ``trip_id``.
    Most sessions have no trip, and null keys all hash to one shuffle partition. With
    ``spread_tripless``, the trip joins use a two-part key: the trip id, and a number that follows
    from the trip id, or from the session id for sessions without a trip. Those rows match nothing
    but spread evenly. Without it that number is constant for flights and hotels, so Spark
    drops it from the keys and one task gets all sessions without a trip.
    A reader that doesn't need the session ids doesn't shuffle them either.
    """
    s = cohort_rows.withColumn("session_duration_sec", seconds_between("session_start", "session_end"))
    s = s.join(users.select("user_id", *USER_COLUMNS), "user_id", "inner")
    if spread_tripless:
        spread, trip_spread = _spread(F.coalesce("trip_id", "session_id")), _spread("trip_id")
    else:
        spread, trip_spread = F.when(F.col("trip_id").isNull(), _spread("session_id") + 1).otherwise(0), F.lit(0)
    s = s.withColumn("__spread", spread)
    keys = ["trip_id", "__spread"]
    f = flights.select("trip_id", trip_spread.alias("__spread"), *[F.col(k).alias(v) for k, v in FLIGHT_RENAMES.items()])
    h = hotels.select("trip_id", trip_spread.alias("__spread"), *[F.col(k).alias(v) for k, v in HOTEL_RENAMES.items()])
    return s.join(f, keys, "left").join(h, keys, "left").select(*EXTRACT_COLUMNS)
