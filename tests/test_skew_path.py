"""Hot keys: exact quantiles without one large group in one task, and a split session join.

A tiny hot-group threshold sends the agency account, every large user and the
global bounds through the narrowing path that a cluster would use; results must
equal the reference SQL on the odd tables.
"""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from loyaltylens.functions.quantiles import HOT_ROWS_CONF
from loyaltylens.operators.extract import session_extract
from loyaltylens.plans import cohort, features, quality
from loyaltylens.plans.reference_sql import all_reference_sql
from loyaltylens.plans.stages import Stages
from loyaltylens.session import store
from loyaltylens.sources.schemas import SCHEMAS
from loyaltylens.sources.tables import scan_tables

from compare import duck, rows_equal

CASES = {
    "winsor_bounds": quality.winsor_bounds,
    "user_session_features": features.user_session_features,
    "user_hotel_features": features.user_hotel_features,
    "cohort_size_stats": cohort.cohort_size_stats,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_hot_path_matches_reference(spark, data_root, name):
    data_dir = os.path.join(data_root, "odd")
    spark.conf.set(HOT_ROWS_CONF, "40")
    try:
        got = [tuple(r) for r in CASES[name](spark, data_dir).collect()]
    finally:
        spark.conf.unset(HOT_ROWS_CONF)
    cols, expected = duck(all_reference_sql()[name], data_dir)
    ok, why = rows_equal(got, expected)
    assert ok, why


SMALL_CLUSTER = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
}


def test_sessions_of_one_large_account_are_split_in_the_extract(spark, data_root):
    src = scan_tables(spark, os.path.join(data_root, "odd"))
    user = src.users.where("user_id is not null").agg(F.min("user_id")).first()[0]
    ids = spark.range(0, 40_000, numPartitions=8)
    own = {"session_id": F.col("id").cast("string"), "user_id": F.when(F.col("id") % 3 == 0, user).otherwise(F.col("id"))}
    rows = ids.select(
        *[own.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in src.sessions.schema.fields]
    )
    users = store(src.users.dropDuplicates(["user_id"]))  # stored, as in the analyses
    before = {k: spark.conf.get(k) for k in SMALL_CLUSTER}
    try:
        for k, v in SMALL_CLUSTER.items():
            spark.conf.set(k, v)
        found = session_extract(rows, users, src.flights, src.hotels)
        held = [r["user_id"] for r in found.collect()]
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert held.count(user) >= 40_000 // 3
    assert "SortMergeJoin(skew=true)" in plan


def test_sessions_without_a_trip_are_spread_over_the_tasks(spark, tmp_path):
    start = dt.datetime(2023, 2, 1)
    # Most sessions have no trip; "twice" has two equal flights, "unknown" has none, and "stay" has a hotel.
    trips = {0: "twice", 1: "unknown", 2: "stay"}
    made = {
        "sessions": [{"session_id": f"s{i}", "user_id": 1, "trip_id": trips.get(i), "session_start": start} for i in range(400)],
        "users": [{"user_id": 1}],
        "flights": [{"trip_id": "twice", "seats": 2}] * 2 + [{"seats": 9}],
        "hotels": [{"trip_id": "stay", "rooms": 3}, {"rooms": 9}],
    }
    for name, rows in made.items():
        values = [tuple(r.get(c) for c in SCHEMAS[name].fieldNames()) for r in rows]
        spark.createDataFrame(values, SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        found = Stages(spark, str(tmp_path), single_pass=True).extract().withColumn("task", F.spark_partition_id()).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    held = Counter(r.task for r in found if r.trip_id is None)
    assert len(held) == 8 and max(held.values()) < 100
    assert len(found) == 401 and sum(r.trip_id is None and r.flight_seats is None and r.hotel_rooms is None for r in found) == 397
    matched = sorted((r.trip_id, r.flight_seats, r.hotel_rooms) for r in found if r.trip_id)
    assert matched == [("stay", None, 3), ("twice", 2, None), ("twice", 2, None), ("unknown", None, None)]
