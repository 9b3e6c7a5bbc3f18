"""Principal components of the real feature tables equal a NumPy eigen-decomposition.

The standardized set A is collected (it is small at these scales) and decomposed
with NumPy; each component's largest absolute loading is made positive, the
convention the analyses document.
"""

import os

import numpy as np
import pytest

from loyaltylens.operators.segmentation import FEATURE_SET_A
from loyaltylens.plans import segments


def _numpy_pca(x, n=2):
    w, v = np.linalg.eigh(np.cov(x, rowvar=False))
    order = np.argsort(w)[::-1]
    w, v = w[order], v[:, order][:, :n]
    idx = np.abs(v).argmax(0)
    v = v * np.where(v[idx, np.arange(n)] < 0, -1.0, 1.0)
    return w[:n] / w.sum(), v


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pca_matches_numpy_on_real_features(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    pdf = segments.standard_scale(spark, data_dir).select("user_id", *FEATURE_SET_A).toPandas()
    x = pdf[FEATURE_SET_A].to_numpy(dtype=float)
    ratio, v = _numpy_pca(x)

    ev = {r.component: r.explained_variance_ratio for r in segments.pca_explained_variance(spark, data_dir).collect()}
    assert ev["pc1"] == pytest.approx(ratio[0], abs=1e-9)
    assert ev["pc2"] == pytest.approx(ratio[1], abs=1e-9)
    assert ev["total"] == pytest.approx(ratio.sum(), abs=1e-9)

    loadings = segments.pca_loadings(spark, data_dir).collect()
    for j, comp in enumerate(["pc1", "pc2"]):
        rows = sorted((r for r in loadings if r.component == comp), key=lambda r: r.rank)
        top = sorted(range(len(FEATURE_SET_A)), key=lambda i: (-v[i, j], FEATURE_SET_A[i]))[:10]
        assert [r.feature for r in rows] == [FEATURE_SET_A[i] for i in top]
        for r in rows:
            assert r.loading == pytest.approx(v[FEATURE_SET_A.index(r.feature), j], abs=1e-7)

    expected = dict(zip(pdf["user_id"], x @ v))
    got = segments.pca_projection(spark, data_dir).collect()
    assert len(got) == len(expected)
    for r in got:
        assert (r.pc1, r.pc2) == pytest.approx(tuple(expected[r.user_id]), abs=1e-7)
