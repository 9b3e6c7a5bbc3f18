import numpy as np
import pytest
from pyspark.sql import functions as F

from loyaltylens.functions.quantiles import approx_column_quantiles, column_quantiles, grouped_quantiles


def _expected(values, p):
    return float(np.quantile(np.array(values, dtype=float), p, method="linear"))


@pytest.mark.parametrize("hot_rows", [5, 4_000_000])
def test_grouped_quantiles_match_numpy(spark, hot_rows):
    rng = np.random.default_rng(7)
    rows = []
    # group 0 is hot with many ties, group 1 continuous, group 2 tiny, group 3 a single value
    rows += [(0, float(v)) for v in rng.integers(0, 40, 3000)]
    rows += [(1, float(v)) for v in rng.standard_normal(500)]
    rows += [(2, 3.0), (2, 1.0), (2, None)]
    rows += [(3, 9.5)]
    rows += [(None, 2.0), (None, 4.0)]
    df = spark.createDataFrame(rows, "g int, x double")
    probs = [0.01, 0.25, 0.5, 0.99]
    out = grouped_quantiles(df, ["g"], "x", probs, ["a", "b", "c", "d"], hot_rows=hot_rows, grid=8).collect()
    got = {r["g"]: [r["a"], r["b"], r["c"], r["d"]] for r in out}
    for g in [0, 1, 2, 3, None]:
        vals = [x for gg, x in rows if gg == g and x is not None]
        for p, v in zip(probs, got[g]):
            assert v == pytest.approx(_expected(vals, p), rel=1e-12, abs=1e-12)


def test_global_quantile_hot_path(spark):
    df = spark.range(0, 1001).select((F.col("id") * 0.5).alias("x"))
    out = grouped_quantiles(df, [], "x", [0.01, 0.99], ["lo", "hi"], hot_rows=10, grid=4).first()
    assert out["lo"] == pytest.approx(5.0)
    assert out["hi"] == pytest.approx(495.0)


def test_hot_path_without_broadcasts(spark):
    df = spark.range(0, 2002).select((F.col("id") % 2).alias("g"), F.floor(F.col("id") / 2).cast("double").alias("x"))
    out = grouped_quantiles(df, ["g"], "x", [0.25, 0.999], ["lo", "hi"], hot_rows=10, grid=4, broadcast_bytes=0).collect()
    assert sorted((r["g"], r["lo"], r["hi"]) for r in out) == [(0, 250.0, 999.0), (1, 250.0, 999.0)]


def test_column_quantiles_bounds_1_to_100(spark):
    df = spark.createDataFrame([(float(i),) for i in range(1, 101)] + [(None,)], "x double")
    row = column_quantiles(df, ["x"], [0.01, 0.99], ["lower", "upper"]).first()
    assert row["lower"] == pytest.approx(1.99)
    assert row["upper"] == pytest.approx(99.01)


def test_approx_quantiles_are_present_values(spark):
    df = spark.range(0, 10000).select((F.col("id") * 3).cast("double").alias("x"))
    row = approx_column_quantiles(df, ["x"], [0.01, 0.99], ["lower", "upper"]).first()
    assert row["lower"] % 3 == 0 and abs(row["lower"] / 3 - 100) <= 11
    assert row["upper"] % 3 == 0 and abs(row["upper"] / 3 - 9900) <= 11
