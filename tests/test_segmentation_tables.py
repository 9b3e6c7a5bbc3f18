"""Segmentation analyses on the real tables agree with each other.

The sweep fits every k and feature set in one batch; its (set A, k = 4) row uses
the seeds and settings of the final segmentation, so it must report that
segmentation's silhouette and inertia. The seed-stability matrix must be a
symmetric agreement matrix with a unit diagonal.
"""

import os

import pytest
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import VectorAssembler

from loyaltylens.operators.segmentation import FEATURE_SET_A
from loyaltylens.plans import segments
from loyaltylens.plans.stages import Stages


def test_sweep_row_equals_final_segmentation(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    sweep = {(r.feature_set, r.k): r for r in segments.k_sweep(spark, data_dir).collect()}
    assert set(sweep) == {(s, k) for s in ("A", "B") for k in range(2, 11)}
    for r in sweep.values():
        assert -1.0 <= r.squared_silhouette <= 1.0 and r.inertia >= 0.0
    stages = Stages(spark, data_dir)
    labelled = stages.scaled().join(stages.segments(), "user_id")
    vectors = VectorAssembler(inputCols=FEATURE_SET_A, outputCol="features").transform(labelled)
    sil = ClusteringEvaluator(predictionCol="segment").evaluate(vectors)
    inertia = segments.segment_inertia(spark, data_dir).first().inertia
    assert sweep[("A", 4)].squared_silhouette == pytest.approx(round(sil, 4), abs=1e-9)
    assert sweep[("A", 4)].inertia == pytest.approx(inertia, abs=0.006)


def test_seed_stability_is_an_agreement_matrix(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    rows = segments.seed_stability(spark, data_dir).collect()
    cells = {(r.seed_a, r.seed_b): r.ari for r in rows}
    seeds = sorted({a for a, _ in cells})
    assert len(seeds) == 5 and len(cells) == 25
    for a in seeds:
        assert cells[(a, a)] == 1.0
        for b in seeds:
            assert cells[(a, b)] == cells[(b, a)]
            assert -1.0 <= cells[(a, b)] <= 1.0
    off = [v for (a, b), v in cells.items() if a != b]
    for r in rows:
        assert r.mean_offdiag_ari == pytest.approx(sum(off) / len(off), abs=1e-12)
