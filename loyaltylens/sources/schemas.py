"""Declared schemas of the source tables and the raw session feed."""

from __future__ import annotations

from pyspark.sql import types as T

SESSIONS = T.StructType(
    [
        T.StructField("session_id", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("trip_id", T.StringType()),
        T.StructField("session_start", T.TimestampNTZType()),
        T.StructField("session_end", T.TimestampNTZType()),
        T.StructField("page_clicks", T.LongType()),
        T.StructField("flight_discount", T.BooleanType()),
        T.StructField("hotel_discount", T.BooleanType()),
        T.StructField("flight_discount_amount", T.DoubleType()),
        T.StructField("hotel_discount_amount", T.DoubleType()),
        T.StructField("flight_booked", T.BooleanType()),
        T.StructField("hotel_booked", T.BooleanType()),
        T.StructField("cancellation", T.BooleanType()),
    ]
)

USERS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("birthdate", T.DateType()),
        T.StructField("gender", T.StringType()),
        T.StructField("married", T.BooleanType()),
        T.StructField("has_children", T.BooleanType()),
        T.StructField("home_country", T.StringType()),
        T.StructField("home_city", T.StringType()),
        T.StructField("home_airport", T.StringType()),
        T.StructField("home_airport_lat", T.DoubleType()),
        T.StructField("home_airport_lon", T.DoubleType()),
        T.StructField("sign_up_date", T.DateType()),
    ]
)

FLIGHTS = T.StructType(
    [
        T.StructField("trip_id", T.StringType()),
        T.StructField("destination", T.StringType()),
        T.StructField("destination_airport", T.StringType()),
        T.StructField("seats", T.LongType()),
        T.StructField("return_flight_booked", T.BooleanType()),
        T.StructField("departure_time", T.TimestampNTZType()),
        T.StructField("return_time", T.TimestampNTZType()),
        T.StructField("checked_bags", T.LongType()),
        T.StructField("trip_airline", T.StringType()),
        T.StructField("destination_airport_lat", T.DoubleType()),
        T.StructField("destination_airport_lon", T.DoubleType()),
        T.StructField("base_fare_usd", T.DoubleType()),
    ]
)

HOTELS = T.StructType(
    [
        T.StructField("trip_id", T.StringType()),
        T.StructField("hotel_name", T.StringType()),
        T.StructField("nights", T.LongType()),
        T.StructField("rooms", T.LongType()),
        T.StructField("check_in_time", T.TimestampNTZType()),
        T.StructField("check_out_time", T.TimestampNTZType()),
        T.StructField("hotel_per_room_usd", T.DoubleType()),
    ]
)

# The feed arrives as text in every field except its load metadata.
SESSION_FEED = T.StructType(
    [T.StructField("batch_id", T.LongType()), T.StructField("exported_at", T.TimestampNTZType())]
    + [T.StructField(f.name, T.StringType()) for f in SESSIONS.fields]
)

SCHEMAS = {
    "sessions": SESSIONS,
    "users": USERS,
    "flights": FLIGHTS,
    "hotels": HOTELS,
    "session_feed": SESSION_FEED,
}

# Key column of each source table.
KEYS = {"sessions": "session_id", "users": "user_id", "flights": "trip_id", "hotels": "trip_id", "session_feed": "session_id"}
