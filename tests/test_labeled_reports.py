"""Segment reports equal their SQL when both read the same segment labels.

k-means labels depend on the solver, so the reports cannot be checked against
fixed values; given the labels, though, every report is deterministic. The
labels found by the analysis are written once and read by DuckDB as a
``segments`` table.
"""

import os

import pytest
from pyspark.sql import functions as F

from loyaltylens.operators.scoring import PERK_ORDER
from loyaltylens.plans import perks, segments
from loyaltylens.plans.perks import SAMPLE_COLUMNS
from loyaltylens.plans.reference_sql import labeled_reference_sql
from loyaltylens.plans.stages import Stages

from compare import duck, rows_equal

REPORTS = {
    "score_profile": segments.score_profile,
    "perk_mix": segments.perk_mix,
    "top_perks": segments.top_perks,
    "perk_mix_cumulative": segments.perk_mix_cumulative,
    "segment_perk_summary": segments.segment_perk_summary,
    "segment_fingerprint": segments.segment_fingerprint,
    "persona_compact": segments.persona_compact,
    "segment_inertia": segments.segment_inertia,
    "silhouette_score": segments.silhouette_score,
    "perk_score_table": perks.perk_score_table,
    "segment_overview": segments.segment_overview,
    "persona_report": segments.persona_report,
}

_labels: dict[str, str] = {}


def _labels_path(spark, data_dir, tmp_path_factory):
    if data_dir not in _labels:
        out = str(tmp_path_factory.mktemp("segments"))
        segments.kmeans_segments(spark, data_dir).write.mode("overwrite").parquet(out)
        _labels[data_dir] = os.path.join(out, "*.parquet")
    return _labels[data_dir]


def test_every_labeled_sql_has_a_report():
    assert set(labeled_reference_sql()) == set(REPORTS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_matches_sql_on_same_labels(spark, data_root, tmp_path_factory, folder, name):
    data_dir = os.path.join(data_root, folder)
    path = _labels_path(spark, data_dir, tmp_path_factory)
    df = REPORTS[name](spark, data_dir)
    cols, expected = duck(labeled_reference_sql()[name], data_dir, {"segments": path})
    assert df.columns == cols
    ok, why = rows_equal([tuple(r) for r in df.collect()], expected)
    assert ok, why


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sample_per_perk_matches_brute_force(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    users = Stages(spark, data_dir).segmented_users()
    rows = users.select(*SAMPLE_COLUMNS, F.xxhash64(F.lit(42), F.col("user_id")).alias("h")).collect()
    by_perk: dict = {}
    for r in rows:
        by_perk.setdefault(r["assigned_perk"], []).append(r)
    expected = []
    for members in by_perk.values():
        members.sort(key=lambda r: (r["h"], r["user_id"]))
        expected += [tuple(r[c] for c in SAMPLE_COLUMNS) for r in members[:5]]
    got = perks.sample_per_perk(spark, data_dir)
    assert got.columns == SAMPLE_COLUMNS
    ok, why = rows_equal([tuple(r) for r in got.collect()], expected)
    assert ok, why


def test_perk_mix_before_gating_counts_the_ungated_choice(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    users = Stages(spark, data_dir).segmented_users().select("segment", "assigned_perk").collect()
    for row in segments.perk_mix(spark, data_dir, places=None, perk="assigned_perk").collect():
        chosen = [u["assigned_perk"] for u in users if u["segment"] == row["segment"]]
        for perk in PERK_ORDER:
            assert row[perk] == pytest.approx(chosen.count(perk) / len(chosen))
