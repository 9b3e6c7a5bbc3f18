"""Rewards and segments over time, trip outcomes and table versions, on small tables made up for the tests."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from loyaltylens.operators import segmentation as seg
from loyaltylens.operators.features import trip_rollup
from loyaltylens.operators.trips import trip_outcomes
from loyaltylens.plans import changes, segments
from loyaltylens.plans.features import spend_distribution
from loyaltylens.plans.stages import Stages
from loyaltylens.sources.schemas import SCHEMAS, SESSION_FEED
from loyaltylens.sources.versions import read_current, write_version

DAY = dt.datetime(2023, 6, 10, 12)


def day(n, hour=12):
    return DAY.replace(hour=hour) + dt.timedelta(days=n)


def rows(spark, name, *values):
    """Rows of a source table; columns that are not given are null."""
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(v.get(c) for c in schema.fieldNames()) for v in values], schema)


def test_trip_outcomes_by_hand(spark):
    def session(trip, at, cancelled=None, flight=None, hotel=None, user=1):
        return {"session_id": f"{trip}-{at}", "user_id": user, "trip_id": trip, "session_start": at,
                "flight_booked": flight, "hotel_booked": hotel, "cancellation": cancelled}

    sessions = rows(
        spark, "sessions",
        session("both", day(0), flight=True), session("both", day(1), flight=True), session("both", day(4), cancelled=True, flight=True),
        session("stay", day(0), hotel=True, cancelled=False), session("stay", day(12, 0), cancelled=True),
        session("unbooked", day(2), cancelled=True), session("unbooked", day(3), user=2), session(None, day(3), flight=True),
    )
    flight = {"trip_id": "both", "departure_time": day(9, 1), "base_fare_usd": 100.0}
    flights = rows(spark, "flights", flight, flight)
    hotels = rows(
        spark, "hotels",
        {"trip_id": "both", "nights": 2, "rooms": 3, "hotel_per_room_usd": 10.0, "check_in_time": day(8), "check_out_time": day(10)},
        {"trip_id": "stay", "nights": -1, "rooms": 1, "hotel_per_room_usd": 50.0, "check_in_time": day(10), "check_out_time": day(13, 1)},
    )
    assert {tuple(r) for r in trip_outcomes(sessions, flights, hotels).collect()} == {
        (1, "both", day(0), day(4), day(9, 1), 5, 160.0),
        (1, "stay", day(0), day(12, 0), day(10), -2, 150.0),
        (1, "unbooked", None, day(2), None, None, 0.0),
        (2, "unbooked", None, None, None, None, 0.0),
    }


def test_a_stopped_write_leaves_the_current_version(spark, tmp_path):
    folder = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        read_current(spark, folder)
    write_version(spark.range(3), folder)
    failing = spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        write_version(failing, folder)
    assert read_current(spark, folder).count() == 3
    assert write_version(read_current(spark, folder).where("id > 0"), folder).count() == 2
    assert read_current(spark, folder).count() == 2


@pytest.fixture(scope="module")
def without_feed(spark, data_root, tmp_path_factory):
    """The small tables with an empty session feed."""
    folder = str(tmp_path_factory.mktemp("tables"))
    for name in ("sessions", "users", "flights", "hotels"):
        os.symlink(f"{data_root}/sf0.001/{name}.parquet", f"{folder}/{name}.parquet")
    spark.createDataFrame([], SESSION_FEED).write.parquet(f"{folder}/session_feed.parquet")
    return folder


def test_without_a_feed_all_perks_are_kept(spark, without_feed):
    assert {r.change for r in changes.reward_refresh(spark, without_feed).collect()} == {"kept"}
    assert changes.segment_new_members(spark, without_feed).count() == 0


def test_later_sessions_leave_a_snapshot_unchanged(spark, data_root):
    folder = f"{data_root}/sf0.001"
    find = lambda sessions: {
        tuple(r) for r in Stages(spark, folder, sessions=sessions, snapshots=["2023-06-01", "2023-08-01"]).perks()
        .select("user_id.snapshot", "user_id.user_id", "assigned_perk", "assigned_perk_final").collect()
    }
    sessions = Stages(spark, folder).src.sessions
    found = find(sessions)
    past = {r for r in found if r[0] == dt.date(2023, 6, 1)}
    assert past and {r[1:] for r in found - past} == {
        tuple(r) for r in Stages(spark, folder).perks().select("user_id", "assigned_perk", "assigned_perk_final").collect()
    }
    later = sessions.where("session_start >= '2023-06-01'").withColumns({"page_clicks": F.col("page_clicks") * 50, "cancellation": F.lit(True)})
    changed = find(sessions.where("session_start < '2023-06-01'").union(later))
    assert past == {r for r in changed if r[0] == dt.date(2023, 6, 1)} and changed != found


def test_new_members_get_the_label_of_the_nearest_stored_centre(spark, data_root):
    found = changes.segment_new_members(spark, f"{data_root}/sf0.01").collect()
    moved = {r.user_id for r in changes.reward_refresh(spark, f"{data_root}/sf0.01").where("change = 'joined'").collect()}
    assert found and {r.user_id for r in found} == moved
    assert all(len(r.distances) == 4 and r.segment == int(np.argmin(r.distances)) for r in found)


def test_a_stored_model_repeats_the_labels_it_was_fitted_with(spark, data_root, tmp_path):
    from loyaltylens.operators.segment_model import label_users, load_segment_model

    st = Stages(spark, f"{data_root}/sf0.001")
    st.segment_model().save(str(tmp_path))
    model = load_segment_model(spark, str(tmp_path))
    fitted = {r.user_id: r.segment for r in st.segments().collect()}
    again = Stages(spark, f"{data_root}/sf0.001", fitted=model).user_features()
    some = [r.user_id for r in again.select("user_id").limit(3).collect()]
    everyone = {r.user_id: tuple(r) for r in label_users(again, model).collect()}
    assert {u: r[1] for u, r in everyone.items()} == fitted
    few = label_users(again.where(F.col("user_id").isin(some)), model).collect()
    assert {tuple(map(str, r)) for r in few} == {tuple(map(str, everyone[u])) for u in some}


def test_an_empty_cohort_has_no_segments(spark, tmp_path):
    for name in ("sessions", "users", "flights", "hotels"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    spark.createDataFrame([], SESSION_FEED).write.parquet(f"{tmp_path}/session_feed.parquet")
    for query in (segments.kmeans_segments, segments.k_sweep, segments.seed_stability, changes.segment_new_members):
        assert query(spark, str(tmp_path)).count() == 0


def test_trips_are_aggregated_by_hashing(spark, data_root):
    st = Stages(spark, f"{data_root}/sf0.001")
    plan = trip_rollup(st.cleaned())._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_features_carry_only_the_session_columns_they_need(spark, data_root):
    st = Stages(spark, f"{data_root}/sf0.001")
    st.perks()
    assert "extract" not in st._cache and "cleaned" not in st._cache
    lean, whole = st.clipped(), Stages(spark, f"{data_root}/sf0.001").cleaned()
    assert len(lean.columns) < 35 < len(whole.columns)
    assert lean.exceptAll(whole.select(*lean.columns)).count() == 0 and lean.count() == whole.count()


def test_copies_are_dropped_among_possible_members_only(spark, tmp_path):
    start = dt.datetime(2023, 2, 1)
    # User 1 has eight sessions, one of them twice; user 2 has eight rows of four sessions; user 3 has three sessions.
    ids = [(1, i) for i in range(8)] + [(1, 0)] + [(2, i % 4) for i in range(8)] + [(3, i) for i in range(3)]
    rows = [(f"{u}-{i}", u, None, start, start, 3, False, False, None, None, False, False, False) for u, i in ids]
    spark.createDataFrame(rows, SCHEMAS["sessions"]).write.parquet(f"{tmp_path}/sessions.parquet")
    for name in ("users", "flights", "hotels"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    spark.createDataFrame([], SESSION_FEED).write.parquet(f"{tmp_path}/session_feed.parquet")
    before, merged = changes._before_and_after(spark, str(tmp_path))
    assert {(r[0], r[1]) for r in before.src.sessions.groupBy("user_id").count().collect()} == {(1, 8), (2, 4)}
    assert [tuple(r) for r in before.cohort().collect()] == [(1, 8)] and merged.count() == 15


def test_sessions_before_the_feed_are_deduplicated_once(spark, tmp_path):
    start = dt.datetime(2023, 2, 1)
    # User 1 has eight sessions, one of them twice, and two rows without an id; eight rows have no user.
    ids = [(1, f"s{i % 8}") for i in range(9)] + [(1, None)] * 2 + [(None, f"n{i}") for i in range(8)]
    session = lambda user, key: {"session_id": key, "user_id": user, "session_start": start}
    rows(spark, "sessions", *[session(*i) for i in ids]).write.parquet(f"{tmp_path}/sessions.parquet")
    for name in ("users", "flights", "hotels"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    spark.createDataFrame([], SESSION_FEED).write.parquet(f"{tmp_path}/session_feed.parquet")
    found = changes._before_and_after(spark, str(tmp_path))[0].src.sessions
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Aggregate" not in plan
    assert sorted((r.user_id, r.session_id or "") for r in found.collect()) == [(1, ""), *((1, f"s{i}") for i in range(8))]


def test_members_without_trips_spend_nothing(spark, tmp_path):
    start = dt.datetime(2023, 2, 1)
    rows = [(f"s{i}", 1, None, start, start, 3, False, False, None, None, False, False, False) for i in range(8)]
    spark.createDataFrame(rows, SCHEMAS["sessions"]).write.parquet(f"{tmp_path}/sessions.parquet")
    for name in ("users", "flights", "hotels"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    found = [tuple(r) for r in spend_distribution(spark, str(tmp_path)).collect()]
    assert len(found) == 3 and {r[1:] for r in found} == {(0.0, 0.0, 0.0, 0.0, 0.0, 100.0)}


def test_small_segments_have_anchors_and_the_error_is_stated(spark):
    rng = np.random.default_rng(5)
    points = np.concatenate([rng.normal(0, 1, (1500, 2)), rng.normal(3, 1, (1500, 2)), rng.normal(-9, 0.3, (4, 2))])
    labels = [0] * 1500 + [1] * 1500 + [2] * 4
    data = spark.createDataFrame([(i, g, *map(float, p)) for i, (g, p) in enumerate(zip(labels, points))], "user_id long, segment int, x double, y double")
    exact = seg.silhouette(data, ["x", "y"], "segment").first()
    estimate = seg.silhouette(data, ["x", "y"], "segment", max_anchors=600).first()
    assert exact.standard_error == 0 and exact.anchors == 3004 and estimate.anchors == 404
    assert 0 < estimate.standard_error < 0.05 and abs(exact.silhouette - estimate.silhouette) < 3 * estimate.standard_error
