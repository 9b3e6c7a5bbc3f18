"""What became of each trip: booked when, cancelled how early, and worth how much."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyaltylens.functions.columns import flag
from loyaltylens.operators.cleaning import repair_nights


def trip_outcomes(sessions: DataFrame, flights: DataFrame, hotels: DataFrame) -> DataFrame:
    """One row per user and trip of ``sessions``: booking, cancellation, departure and value.

    A trip without a session that booked it has no ``booked_at``. It departs with its flight, or
    else when its hotel stay begins. ``notice_days`` counts calendar days from cancellation to
    departure, and is negative for a trip that was cancelled later. A part of the value that is
    unknown counts 0. Repeated flight rows count once.
    """
    booked = (flag("flight_booked") | flag("hotel_booked")) & ~flag("cancellation")
    # Both parts of the key are needed: a trip id that several users share gives one row for each.
    trips = sessions.where("trip_id is not null").groupBy("user_id", "trip_id").agg(
        F.min(F.when(booked, F.col("session_start"))).alias("booked_at"),
        F.min(F.when(flag("cancellation"), F.col("session_start"))).alias("cancelled_at"),
    )
    flown = flights.select("trip_id", "departure_time", "base_fare_usd").dropDuplicates(["trip_id"])
    stays = repair_nights(hotels, "nights", None, "check_in_time", "check_out_time", "nights_clean", None)
    cost = F.col("hotel_per_room_usd") * F.col("rooms") * F.col("nights_clean")
    stays = stays.select("trip_id", "check_in_time", cost.alias("hotel_usd"))
    found = trips.join(flown, "trip_id", "left").join(stays, "trip_id", "left")
    found = found.withColumn("departs_at", F.coalesce("departure_time", "check_in_time"))
    return found.select(
        "user_id", "trip_id", "booked_at", "cancelled_at", "departs_at",
        F.datediff(F.to_date("departs_at"), F.to_date("cancelled_at")).cast("long").alias("notice_days"),
        (F.coalesce("base_fare_usd", F.lit(0.0)) + F.coalesce("hotel_usd", F.lit(0.0))).alias("value_usd"),
    )
