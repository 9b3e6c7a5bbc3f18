"""Properties over the real tables: one row per user, bounded scores, shares summing to 100."""

import os

import pytest
from pyspark.sql import functions as F

from loyaltylens.operators.scoring import PERK_ORDER
from loyaltylens.plans import features, perks, segments
from loyaltylens.plans.stages import Stages


@pytest.fixture(scope="module")
def stages(spark, data_root):
    return Stages(spark, os.path.join(data_root, "odd"))


def test_feature_table_one_row_per_user(stages):
    f = stages.user_features()
    assert f.count() == f.select("user_id").distinct().count()
    assert len(f.columns) == 37


def test_scores_in_unit_interval(stages):
    p = stages.perks()
    for c in PERK_ORDER:
        bad = p.where(F.col(c).isNotNull() & ((F.col(c) < -1e-12) | (F.col(c) > 1 + 1e-12))).count()
        assert bad == 0, c


def test_every_cohort_user_gets_a_final_perk(stages):
    p = stages.perks()
    assert p.count() == stages.cohort().count()
    assert p.where(F.col("assigned_perk_final").isNull()).count() == 0


def test_perk_shares_sum_to_100(spark, data_root):
    d = perks.perk_distribution(spark, os.path.join(data_root, "odd"))
    assert d.agg(F.sum("pct")).first()[0] == pytest.approx(100.0, abs=0.05)


def test_repartitioning_does_not_change_features(spark, data_root):
    data = os.path.join(data_root, "odd")
    a = features.user_session_features(spark, data)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = features.user_session_features(spark, data)
        assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_segment_reports_cover_every_segment(spark, data_root):
    data = os.path.join(data_root, "sf0.01")
    st = Stages(spark, data)
    labels = {r.segment for r in st.segments().select("segment").distinct().collect()}
    assert {r.segment for r in segments.persona_report(spark, data).collect()} == labels
