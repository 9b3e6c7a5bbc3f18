"""Hand-worked edge cases of the operators on small frames built here."""

import datetime as dt
import math
import time

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from loyaltylens.functions.columns import haversine_km, normalize_bool, parse_double, parse_long, parse_timestamp
from loyaltylens.operators import cleaning, cohort, features, quality, reports, scoring, segmentation
from loyaltylens.sources import csv
from loyaltylens.sources.schemas import SESSIONS

T0 = dt.datetime(2023, 1, 4)


def _sessions(spark, rows):
    full = []
    for i, (user, start) in enumerate(rows):
        full.append((f"s{i}", user, None, start, start + dt.timedelta(minutes=5), 3, False, False, None, None, False, False, False))
    return spark.createDataFrame(full, SESSIONS)


def test_cohort_is_strictly_more_than_seven_and_cutoff_inclusive(spark):
    rows = [(1, T0 + dt.timedelta(days=i)) for i in range(7)]
    rows += [(2, T0)] + [(2, T0 + dt.timedelta(days=i)) for i in range(1, 8)]
    rows += [(2, T0 - dt.timedelta(seconds=1))]
    scoped = cohort.scope_sessions(_sessions(spark, rows))
    got = {r.user_id: r.session_count for r in cohort.active_cohort(scoped).collect()}
    assert got == {2: 8}


def test_activity_by_month_counts_cohort_rows_per_month(spark):
    # User 1 has 7 scoped rows (not in the cohort); user 2 has 8 plus one row before the cutoff
    # and one repeated copy; user 3 books and cancels with null flags on one row.
    rows = [(1, T0 + dt.timedelta(days=i)) for i in range(7)]
    rows += [(2, T0 + dt.timedelta(days=10 * i)) for i in range(8)] + [(2, T0 - dt.timedelta(seconds=1))]
    base = _sessions(spark, rows)
    extra = [
        ("c", 2, None, T0, T0, 1, False, False, None, None, False, False, False),
    ] + [
        (f"u{i}", 3, None, T0 + dt.timedelta(days=31 + i), T0 + dt.timedelta(days=31 + i), 3, False, False, None, None,
         i == 0, i < 2, None if i == 2 else i == 3)
        for i in range(8)
    ]
    sessions = base.unionByName(spark.createDataFrame(extra, SESSIONS))
    scoped = cohort.scope_sessions(sessions)
    got = {
        (r.month.isoformat(), r.sessions, r.active_users, r.flight_booked_sessions, r.hotel_booked_sessions, r.cancellation_sessions)
        for r in cohort.activity_by_month(scoped).collect()
    }
    # User 2: Jan 4, 14, 24 and the copy in January; Feb 3, 13, 23; Mar 5, 15. User 3: Feb 4 to Feb 11.
    assert got == {
        ("2023-01-01", 4, 1, 0, 0, 0),
        ("2023-02-01", 11, 2, 1, 2, 1),
        ("2023-03-01", 2, 1, 0, 0, 0),
    }


def test_threshold_nobody_passes_has_no_row(spark):
    rows = [(1, T0 + dt.timedelta(hours=i)) for i in range(6)]
    out = cohort.threshold_sweep(cohort.scope_sessions(_sessions(spark, rows))).collect()
    assert [r.min_sessions for r in out] == [3, 5]


def test_empty_cohort_booking_rates(spark):
    rows = [(1, T0)]
    r = cohort.cohort_booking_rates(cohort.scope_sessions(_sessions(spark, rows))).first()
    assert r.cohort_users == 0 and r.users_with_any_booking is None and r.pct_users_with_any_booking is None


def test_text_parsing(spark):
    # Made-up dirty tokens of the kind the raw feed carries.
    df = spark.createDataFrame(
        [(" Y ", "12.0", " 2023-08-01T10:15 "), ("f\t", "12.5", "2023-08-01 10:15:30.123"), ("1.0", "NaN", "31/07/2023 10:00"),
         ("", ".5", "2023-13-01 00:00:00"), (None, "12%", None)],
        "b string, n string, t string",
    )
    out = df.select(normalize_bool("b").alias("b"), parse_long("n").alias("l"), parse_double("n").alias("d"),
                    parse_timestamp("t").alias("t")).collect()
    assert [r.b for r in out] == [True, False, None, None, None]
    assert [r.l for r in out] == [12, None, None, None, None]
    assert [r.d for r in out] == [12.0, 12.5, None, 0.5, None]
    assert out[0].t == dt.datetime(2023, 8, 1, 10, 15)
    assert out[1].t == dt.datetime(2023, 8, 1, 10, 15, 30, 123000)
    assert out[2].t is None and out[3].t is None and out[4].t is None


def test_nights_repair_cases(spark):
    rows = [
        ("h", 0, dt.datetime(2023, 1, 1, 23), dt.datetime(2023, 1, 2, 1)),
        ("h", -1, dt.datetime(2023, 1, 1, 8), dt.datetime(2023, 1, 1, 20)),
        ("h", None, dt.datetime(2023, 1, 1), dt.datetime(2023, 1, 4)),
        ("h", 2, dt.datetime(2023, 1, 1), dt.datetime(2023, 1, 9)),
        (None, 0, dt.datetime(2023, 1, 1), dt.datetime(2023, 1, 4)),
    ]
    df = spark.createDataFrame(rows, "hotel_name string, hotel_nights long, hotel_check_in_time timestamp_ntz, hotel_check_out_time timestamp_ntz")
    got = [r.hotel_nights_clean for r in cleaning.repair_nights(df).collect()]
    assert got == [1, None, None, 2, 0]


def test_low_click_flag_null_is_false(spark):
    df = spark.createDataFrame([(None, None, None, None, None), (1, True, None, True, 5.0)],
                               "page_clicks long, flight_booked boolean, flight_base_fare_usd double, hotel_booked boolean, hotel_per_room_usd double")
    out = cleaning.quality_flags(df).collect()
    assert [r.low_click_session for r in out] == [False, True]
    assert [r.flight_price_missing_when_booked for r in out] == [False, True]
    assert [r.hotel_price_missing_when_booked for r in out] == [False, False]


def test_winsor_bounds_and_clip_keep_nulls(spark):
    df = spark.createDataFrame([(float(i), i) for i in range(1, 101)] + [(None, None)], "x double, n long")
    bounds = cleaning.fit_winsor_bounds(df, ["x", "n"])
    b = {r.column_name: (r.lower, r.upper) for r in bounds.collect()}
    assert b["x"] == pytest.approx((1.99, 99.01))
    out = cleaning.apply_winsor(df, bounds, ["x", "n"], ["n"]).orderBy(F.col("x").asc_nulls_first()).collect()
    assert out[0].x_winsor is None and out[0].n_winsor is None
    assert out[1].x_winsor == pytest.approx(1.99) and out[1].n_winsor == 2


def test_round_half_even_counts(spark):
    df = spark.createDataFrame([(2.5,), (3.5,), (None,)], "x double")
    assert [r.y for r in df.select(F.rint("x").cast("long").alias("y")).collect()] == [2, 4, None]


def test_haversine_quarter_meridian(spark):
    r = spark.range(1).select(haversine_km(F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(90.0)).alias("d")).first()
    assert round(r.d, 3) == 10007.543


def test_minmax_constant_column_is_zero(spark):
    df = spark.createDataFrame([(1, 5.0), (2, 5.0)], "user_id long, x double")
    assert [r.x for r in features.minmax_scale(df, ["x"]).collect()] == [0.0, 0.0]


def test_tenure_two_hours_early_is_minus_one(spark):
    df = spark.createDataFrame([(dt.date(2023, 5, 2), dt.date(1990, 5, 2), dt.datetime(2023, 5, 1, 22))],
                               "sign_up_date date, birthdate date, last_session_start timestamp_ntz")
    r = features.tenure_age(df).first()
    assert r.tenure_days == -1


def test_standard_scale_population_std(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 3.0)], "user_id long, x double")
    assert sorted(r.x for r in segmentation.standard_scale(df, ["x"]).collect()) == [-1.0, 1.0]


def test_silhouette_two_pairs(spark):
    df = spark.createDataFrame([(1, 0.0, 0), (2, 1.0, 0), (3, 4.0, 1), (4, 5.0, 1)], "user_id long, x double, segment int")
    s = segmentation.silhouette(df, ["x"], "segment").first().silhouette
    assert s == pytest.approx(47 / 63, abs=1e-12)


def test_silhouette_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    pts = rng.normal(size=(60, 3))
    lab = rng.integers(0, 3, 60)
    lab[0] = 7  # a singleton label scores 0
    rows = [(i, *map(float, p), int(g)) for i, (p, g) in enumerate(zip(pts, lab))]
    df = spark.createDataFrame(rows, "user_id long, a double, b double, c double, segment int")
    got = segmentation.silhouette(df, ["a", "b", "c"], "segment").first().silhouette
    d = np.sqrt(((pts[:, None, :] - pts[None, :, :]) ** 2).sum(2))
    s = []
    for i in range(len(pts)):
        same = lab == lab[i]
        if same.sum() == 1:
            s.append(0.0)
            continue
        a = d[i, same].sum() / (same.sum() - 1)
        b = min(d[i, lab == g].mean() for g in set(lab) if g != lab[i])
        s.append((b - a) / max(a, b))
    assert got == pytest.approx(float(np.mean(s)), abs=1e-9)


def test_adjusted_rand_cases(spark):
    df = spark.createDataFrame([(0, 1, 0), (0, 1, 1), (1, 0, 0), (1, 0, 1)], "a int, b int, c int")
    assert reports.adjusted_rand(df, "a", "b").first().ari == pytest.approx(1.0)
    assert reports.adjusted_rand(df, "a", "c").first().ari == pytest.approx(-0.5)


def test_all_zero_scores_pick_first_perk(spark):
    df = spark.createDataFrame([(1, 0.0, 0.0, 0.0, 0.0, 0.0), (2, None, None, None, None, None)],
                               "user_id long, " + ", ".join(f"{p} double" for p in scoring.PERK_ORDER))
    out = scoring.assign_perk(df).orderBy("user_id").collect()
    assert out[0].assigned_perk == "no_cancellation_fees" and out[1].assigned_perk is None


def test_hotel_without_flight_keeps_one_night_score(spark):
    df = spark.createDataFrame(
        [(1, 0.0, 0, 0.0, 2, 0.1, 0.2, 0.3, 0.4, 0.5)],
        "user_id long, pct_cancellation_sessions double, flight_trips_count long, seats_sum double, hotel_trips_count long, "
        + ", ".join(f"{p} double" for p in scoring.PERK_ORDER),
    )
    r = scoring.gate_scores(df).first()
    assert r.one_night_free_hotel_with_flight == 0.4 and r.free_hotel_meal == 0.3
    assert r.no_cancellation_fees == 0.0 and r.exclusive_discounts == 0.0 and r.free_checked_bag == 0.0


def test_fingerprint_equal_medians_are_zero(spark):
    df = spark.createDataFrame([(0, 3.0), (1, 3.0)], "segment int, x double")
    out = reports.segment_fingerprint(df, "segment", ["x"]).collect()
    assert [r.z for r in out] == [0.0, 0.0]


def test_kmeans_recovers_planted_clusters(spark):
    rng = np.random.default_rng(0)
    centers = np.array([[0, 0], [10, 10], [-10, 10]], dtype=float)
    pts = np.vstack([c + rng.normal(scale=0.5, size=(40, 2)) for c in centers])
    truth = np.repeat(np.arange(3), 40)
    df = spark.createDataFrame([(i, float(x), float(y), int(t)) for i, ((x, y), t) in enumerate(zip(pts, truth))],
                               "user_id long, x double, y double, truth int")
    labels, run = segmentation.kmeans_segments(df, ["x", "y"], k=3, seed=1, n_init=3)
    joined = df.join(labels, "user_id")
    assert reports.adjusted_rand(joined, "truth", "segment").first().ari == pytest.approx(1.0)
    assert segmentation.inertia(joined, ["x", "y"], "segment").first().inertia == pytest.approx(run.inertia)


def test_pca_matches_numpy(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(200, 3)) @ np.array([[3, 0, 0], [1, 1, 0], [0, 0, 0.2]])
    x = (x - x.mean(0)) / x.std(0)
    df = spark.createDataFrame([(i, *map(float, r)) for i, r in enumerate(x)], "user_id long, a double, b double, c double")
    ev = {r.component: r.explained_variance_ratio for r in segmentation.pca_explained_variance(df, ["a", "b", "c"]).collect()}
    w = np.linalg.eigh(np.cov(x.T))[0][::-1]
    assert ev["pc1"] == pytest.approx(w[0] / w.sum())
    assert ev["pc2"] == pytest.approx(w[1] / w.sum())
    assert not math.isnan(ev["total"])


def test_squared_silhouettes_equal_mllib(spark):
    rng = np.random.default_rng(11)
    pts = np.vstack([rng.normal(loc=c, size=(30, 2)) for c in (0.0, 4.0, 9.0)] + [[[50.0, 50.0]]])
    df = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(pts)], "user_id long, x double, y double")
    settings = [(["x", "y"], 2, 0), (["x", "y"], 4, 0), (["x"], 3, 0)]
    best = list(segmentation.best_runs(segmentation.fit_kmeans_runs(df, segmentation.seed_runs(df, settings, 2))).values())
    for run, got in zip(best, segmentation.squared_silhouettes(df, best), strict=True):
        labelled = df.join(segmentation.assign_segments(df, run), "user_id")
        vectors = VectorAssembler(inputCols=run.cols, outputCol="features").transform(labelled)
        assert got == pytest.approx(ClusteringEvaluator(predictionCol="segment").evaluate(vectors), abs=1e-9)


def test_squared_silhouette_of_one_cluster_or_equal_points(spark):
    df = spark.createDataFrame([(i, 1.0) for i in range(5)], "user_id long, x double")
    one = segmentation.KMeansRun(["x"], 1, 0, np.array([[1.0]]))
    empty_second = segmentation.KMeansRun(["x"], 2, 0, np.array([[1.0], [9.0]]))
    assert segmentation.squared_silhouettes(df, [one, empty_second]) == [None, None]


def test_seeding_finds_a_small_cluster_among_many_rows(spark):
    """A cluster of 12 in 30,000 rows gets a centre of its own."""
    far = F.col("id") % 2500 == 17
    df = spark.range(30_000).select(
        F.col("id").alias("user_id"),
        F.when(far, 60.0).otherwise((F.col("id") % 2) * 8.0).alias("x") + F.rand(1),
        F.when(far, -40.0).otherwise(0.0).alias("y") + F.rand(2),
    ).toDF("user_id", "x", "y")
    labels, _ = segmentation.kmeans_segments(df, ["x", "y"], 3, 0, 2)
    sizes = sorted(r["count"] for r in labels.groupBy("segment").count().collect())
    assert sizes[0] == 12


def test_runs_share_their_distance_computation():
    rng = np.random.default_rng(4)
    cols = [f"c{i}" for i in range(19)]
    rows = pd.DataFrame(rng.normal(size=(20_000, 19)), columns=cols)
    own = lambda i: cols[: 13 + 6 * (i % 2)]
    runs = [segmentation.KMeansRun(own(i), k, 0, rng.normal(size=(k, len(own(i))))) for k in range(2, 11) for i in range(20)]
    runs[-1].centers[3] = runs[-1].centers[1]  # of equal centres the first one gets the rows
    begun = time.process_time()
    got = pd.concat(segmentation._lloyd_partials(runs, cols, 19)(iter([rows[:9_000], rows[9_000:]])))
    together, begun = time.process_time() - begun, time.process_time()
    for i, run in enumerate(runs):
        x = rows[run.cols].to_numpy()
        label, gap = segmentation._nearest(x, run.centers)
        sums = np.array([np.bincount(label, x[:, j], run.k) for j in range(x.shape[1])]).T
        part = got[got.run == i].sort_values("cluster")
        assert part.n.tolist() == np.bincount(label, minlength=run.k).tolist()
        np.testing.assert_allclose(part[[f"s{j}" for j in range(x.shape[1])]], sums, atol=1e-7)
        np.testing.assert_allclose(part.sse, np.bincount(label, gap, run.k), atol=1e-6)
    assert together < 0.7 * (time.process_time() - begun)


def test_select_features_keeps_present_columns_in_order(spark):
    df = spark.createDataFrame([(1, 2.0, 3.0)], "user_id long, b double, a double")
    got = features.select_features(df, ["a", "gone", "user_id"], {"a": "short", "other": "unused"})
    assert got.columns == ["short", "user_id"] and tuple(got.first()) == (3.0, 1)


def test_spend_distribution_by_hand(spark):
    spend = spark.createDataFrame([(float(v), 5.0) for v in range(1, 5)] + [(None, 5.0)], "fare double, hotel double")
    got = {r[0]: tuple(r)[1:] for r in quality.spend_distribution(spend, ["fare", "hotel"]).collect()}
    assert got["fare"] == pytest.approx((0.0, 2.0, 3.8, 3.96, 4.0, 20.0))
    assert got["hotel"] == (5.0, 5.0, 5.0, 5.0, 5.0, 0.0)


def test_persona_and_fingerprint_columns():
    assert list(reports.COMPACT_FEATURES.values()) == [
        "session_dur_med_s", "clicks_med", "cancel_pct", "disc_flight_pct", "disc_avg", "bargain_idx", "hotel_trips",
        "hotel_rate_med", "seats_sum", "bags_sum",
    ]
    assert {"median_page_clicks", "total_hotel_cost_est_usd"} <= set(reports.FINGERPRINT_FEATURES)
    assert not {"sessions_count", "flight_trips_count"} & set(reports.FINGERPRINT_FEATURES)


def test_large_whole_numbers_and_empty_text_survive(spark, tmp_path):
    df = spark.createDataFrame([("9007199254740993",), (" 12.0",), ("12.5",), ("-7.",)], "t string")
    assert [r[0] for r in df.select(parse_long("t")).collect()] == [9007199254740993, 12, None, -7]
    rows = [("a", ""), ("b", None), ("c", 'x,"y"\n')]
    csv.csv_sink(spark.createDataFrame(rows, "k string, v string"), f"{tmp_path}/report")
    assert sorted(map(tuple, csv.csv_source(spark, f"{tmp_path}/report", spark.createDataFrame(rows, "k string, v string").schema).collect())) == rows
