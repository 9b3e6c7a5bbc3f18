"""User segmentation: standardization, k-means with restarts, and its evaluation.

K-means with restarts (and a sweep over k and feature sets) is run as a batch:
every Lloyd iteration of every run happens in one distributed pass. Each task
assigns its rows to the nearest centre of every run with vectorized NumPy
(``mapInPandas``) and emits only per-(run, cluster) sums; a grouped sum reduces
them. The driver holds the centres (runs x k x d numbers) and nothing else, so
240 fits cost as many passes as the longest single fit, not 240 times that.

Starting centres are drawn from all rows in a few passes (see ``seed_runs``).

There are two silhouettes. ``silhouette`` measures Euclidean distances from at
most ``max_anchors`` hash-chosen users to all users, summed per (anchor, cluster)
inside the tasks; it is exact when every user is an anchor, and an unbiased
estimate of the mean otherwise. ``squared_silhouettes`` takes squared distances,
whose means follow from each cluster's centroid and spread. It is exact for any
number of users at linear cost, and scores many models together. Neither ever
materializes a pair of rows.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Feature set A: discount, hotel, session and baggage behaviour.
FEATURE_SET_A = [
    "discount_flight_proportion", "average_flight_discount", "scaled_ADS_per_km", "bargain_index",
    "hotel_trips_count", "median_hotel_nights", "median_hotel_rate", "total_hotel_cost_est_usd",
    "median_session_duration_sec", "median_page_clicks", "pct_cancellation_sessions", "checked_bags_sum",
    "seats_sum",
]
# Feature set B: set A plus spend, volume and tenure.
FEATURE_SET_B = FEATURE_SET_A + [
    "total_flight_base_fare_usd", "total_travel_spend_est_usd", "flight_trips_count", "total_distance_km",
    "tenure_days", "sessions_count",
]
FEATURE_SETS = {"A": FEATURE_SET_A, "B": FEATURE_SET_B}

# Python workers receive this module's task functions by value, so executors need
# only NumPy and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Rounds of seeding over all rows, and points proposed per round for each centre asked for.
SEED_ROUNDS = 4
SEED_OVERSAMPLING = 3
DEFAULT_MAX_ANCHORS = 4_096
# Distances to centres that a task holds at a time.
BLOCK_DISTANCES = 60_000
# Rows per distance block inside a task: anchors x rows doubles stay small.
ROW_CHUNK = 1_024


def fit_standard(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row with the mean and population standard deviation of each column."""
    return df.agg(
        *[F.avg(c).alias(f"__mu_{c}") for c in cols], *[F.stddev_pop(c).alias(f"__sd_{c}") for c in cols]
    )


def standard_scale(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ("user_id",)) -> DataFrame:
    """Z-scores with population std; a constant column becomes 0 and a missing value the mean (0)."""
    return apply_standard(df, fit_standard(df, cols), cols, keep)


def apply_standard(df: DataFrame, fit: DataFrame, cols: Sequence[str], keep: Sequence[str] = ("user_id",)) -> DataFrame:
    """Z-scores with the means and deviations that ``fit_standard`` found, here or in an earlier run."""
    j = df.crossJoin(F.broadcast(fit))
    out = []
    for c in cols:
        mu, sd = F.col(f"__mu_{c}"), F.col(f"__sd_{c}")
        z = (F.coalesce(F.col(c).cast("double"), mu) - mu) / sd
        out.append(F.when(sd > 0, z).otherwise(F.lit(0.0)).alias(c))
    return j.select(*keep, *out)


def feature_matrix_qc(raw: DataFrame, scaled: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: missing cells before scaling; mean and sample std after scaling, to three places."""
    before = raw.agg(*[F.count_if(F.col(c).isNull()).alias(f"m{i}") for i, c in enumerate(cols)])
    after = scaled.agg(
        *[F.avg(c).alias(f"a{i}") for i, c in enumerate(cols)], *[F.stddev_samp(c).alias(f"s{i}") for i, c in enumerate(cols)]
    )
    j = before.crossJoin(after)

    def r3(c):
        return F.rint(c * 1000) / 1000 + F.lit(0.0)

    return j.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"m{i}").cast("long").alias("missing_before"),
                        r3(F.col(f"a{i}")).alias("mean_after"),
                        r3(F.col(f"s{i}")).alias("std_after"),
                    )
                    for i, c in enumerate(cols)
                ]
            )
        ).alias("e")
    ).select("e.*")


@dataclass
class KMeansRun:
    """One k-means run: its feature columns, k, seed and current centres."""

    cols: list[str]
    k: int
    seed: int
    centers: np.ndarray
    inertia: float = float("inf")
    converged: bool = False


def _kmeans_pp(sample: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """Greedy k-means++ seeding on weighted points in memory."""
    n = len(sample)
    centers = [sample[rng.choice(n, p=weights / weights.sum())]]
    d2 = ((sample - centers[0]) ** 2).sum(1) * weights
    trials = 2 + int(np.log(k))
    for _ in range(1, k):
        total = d2.sum()
        probs = d2 / total if total > 0 else np.full(n, 1.0 / n)
        cand = rng.choice(n, size=trials, p=probs)
        best, best_d2, best_pot = None, None, np.inf
        for c in cand:
            nd2 = np.minimum(d2, ((sample - sample[c]) ** 2).sum(1) * weights)
            pot = nd2.sum()
            if pot < best_pot:
                best, best_d2, best_pot = c, nd2, pot
        centers.append(sample[best])
        d2 = best_d2
    return np.array(centers, dtype=float)


def _nearest(x: np.ndarray, c: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    d2 = (x * x).sum(1)[:, None] - 2.0 * x @ c.T + (c * c).sum(1)[None, :]
    lab = d2.argmin(1)
    return lab, np.maximum(d2[np.arange(len(x)), lab], 0.0)


def _row_blocks(batches, cols: list[str], centers: int):
    """Rows as matrices, so short that their distances to that many centres stay in the processor's cache."""
    size = max(64, BLOCK_DISTANCES // max(centers, 1))
    for pdf in batches:
        xa = pdf[cols].to_numpy(dtype=float)
        for lo in range(0, len(xa), size):
            yield np.ascontiguousarray(xa[lo:lo + size])


def _lloyd_partials(runs: list[KMeansRun], all_cols: list[str], dim: int):
    """Per-task partial sums (count, squared error, coordinate sums) per run and cluster.

    Runs with equally many centres are stacked, with 0 for columns that a run doesn't use. One
    matrix product then gives the distances of all of them, and another one their sums.
    """
    index = [[all_cols.index(c) for c in r.cols] for r in runs]
    used = np.array(sorted({tuple(np.isin(range(len(all_cols)), idx).astype(float)) for idx in index}))
    stacks = []
    for k in sorted({len(r.centers) for r in runs} - {0}):
        ids = [i for i, r in enumerate(runs) if len(r.centers) == k]
        c = np.zeros((len(ids), k, len(all_cols)))
        for at, i in enumerate(ids):
            c[at][:, index[i]] = runs[i].centers
        stacks.append((ids, c, (c * c).sum(2)))

    def fn(batches):
        found = [np.zeros((c.shape[0] * c.shape[1], 1 + len(all_cols) + len(used))) for _, c, _ in stacks]
        for x in _row_blocks(batches, all_cols, max((c.shape[0] * c.shape[1] for _, c, _ in stacks), default=0)):
            summed = np.hstack([np.ones((len(x), 1)), x, (x * x) @ used.T])
            for (ids, c, norms), total in zip(stacks, found):
                near = (c.reshape(len(total), -1) @ x.T).reshape(*norms.shape, len(x)) - norms[:, :, None] / 2
                own = near == near.max(1, keepdims=True)
                if np.count_nonzero(own) > len(ids) * len(x):
                    own &= own.cumsum(1) == 1  # of equally near centres the first one counts
                total += own.reshape(len(total), -1).astype(float) @ summed
        rows = []
        for (ids, c, norms), total in zip(stacks, found):
            for at, i in enumerate(ids):
                squares = 1 + len(all_cols) + int(np.flatnonzero((used == np.isin(range(len(all_cols)), index[i])).all(1))[0])
                for j, t in enumerate(total[at * c.shape[1]:(at + 1) * c.shape[1]]):
                    sse = t[squares] - 2 * t[1:1 + len(all_cols)] @ c[at, j] + t[0] * norms[at, j]
                    sums = t[1:][index[i]].tolist()
                    rows.append([i, j, int(t[0]), max(float(sse), 0.0), *sums, *[0.0] * (dim - len(sums))])
        yield pd.DataFrame(rows, columns=["run", "cluster", "n", "sse", *[f"s{i}" for i in range(dim)]])

    return fn


def fit_kmeans_runs(
    x: DataFrame,
    runs: list[KMeansRun],
    max_iter: int = 300,
    tol: float = 1e-4,
) -> list[KMeansRun]:
    """Lloyd iterations for all runs together, one distributed pass per iteration.

    ``x`` holds the scaled feature columns. Stops a run when its centres move by
    less than ``tol`` times the mean feature variance, like scikit-learn.
    """
    if not any(len(r.centers) for r in runs):
        return runs  # no rows
    all_cols = sorted({c for r in runs for c in r.cols})
    dim = max(len(r.cols) for r in runs)
    data = x.select(*all_cols)
    var = data.agg(*[F.var_pop(c).alias(c) for c in all_cols]).first()
    scale = {c: float(var[c] or 0.0) for c in all_cols}
    schema = "run int, cluster int, n long, sse double, " + ", ".join(f"s{i} double" for i in range(dim))
    for _ in range(max_iter):
        active = [r for r in runs if not r.converged]
        if not active:
            break
        parts = data.mapInPandas(_lloyd_partials(active, all_cols, dim), schema)
        agg = parts.groupBy("run", "cluster").agg(
            F.sum("n").alias("n"), F.sum("sse").alias("sse"), *[F.sum(f"s{i}").alias(f"s{i}") for i in range(dim)]
        ).collect()
        by_run: dict[int, list] = {}
        for row in agg:
            by_run.setdefault(row["run"], []).append(row)
        for ri, r in enumerate(active):
            rows = by_run.get(ri, [])
            new = r.centers.copy()
            sse = 0.0
            for row in rows:
                sse += row["sse"]
                if row["n"] > 0:
                    new[row["cluster"]] = np.array([row[f"s{i}"] for i in range(len(r.cols))]) / row["n"]
            shift = float(((new - r.centers) ** 2).sum())
            r.inertia = sse
            r.centers = new
            thr = tol * float(np.mean([scale[c] for c in r.cols]))
            if shift <= thr:
                r.converged = True
    # final inertia with the final centres
    parts = data.mapInPandas(_lloyd_partials(runs, all_cols, dim), schema)
    for row in parts.groupBy("run").agg(F.sum("sse").alias("sse")).collect():
        runs[row["run"]].inertia = float(row["sse"])
    return runs


def _gap(x: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Squared distance from each row to the nearest known point."""
    half, size = (known * known).sum(1)[:, None] / 2, max(64, BLOCK_DISTANCES // len(known))
    near = [(known @ x[lo:lo + size].T - half).max(0) for lo in range(0, len(x), size)]
    return np.maximum((x * x).sum(1) - 2 * np.concatenate(near), 0.0)


def _propose(specs: list[tuple[list[int], int, np.ndarray]], all_cols: list[str], salt: int):
    """Per task and run, the rows drawn with a chance that grows with their distance to known points."""

    def fn(batches):
        best = [[] for _ in specs]
        for pdf in batches:
            xa, h = pdf[all_cols].to_numpy(dtype=float), pdf["__h"].to_numpy().astype(np.uint64)
            own = {tuple(idx): np.ascontiguousarray(xa[:, idx]) for idx, _, _ in specs}
            for i, (idx, size, known) in enumerate(specs):
                far = _gap(own[tuple(idx)], known[:, idx]) if len(known) else np.ones(len(xa))
                u = np.random.Generator(np.random.PCG64([salt, i])).integers(1, 2**63, 1, np.uint64) | np.uint64(1)
                mixed = (h ^ (h >> np.uint64(31))) * u
                draw = ((mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(11)) / 2.0**53
                with np.errstate(divide="ignore"):
                    order = np.where(far > 1e-12, -np.log(draw + 1e-300) / far, np.inf)
                limit = best[i][-1][1] if len(best[i]) == size else np.inf
                taken = np.flatnonzero(order < limit)
                if len(taken) > size:
                    taken = taken[np.argpartition(order[taken], size)[:size]]
                best[i] = sorted(best[i] + [(i, o, *row) for o, row in zip(order[taken].tolist(), xa[taken].tolist())])[:size]
        yield pd.DataFrame([r for rows in best for r in rows], columns=["run", "order", *[f"x{j}" for j in range(len(all_cols))]])

    return fn


def seed_runs(
    x: DataFrame, settings: Sequence[tuple[list[str], int, int]], n_init: int, key: str = "user_id"
) -> list[KMeansRun]:
    """Starting centres for ``n_init`` restarts of every (cols, k, seed) setting, from all rows.

    Each round draws a few points per run from the whole table, likelier the farther they lie
    from those drawn before (as in k-means||), so small remote clusters are found at any size.
    The points, weighted by how many rows are nearest to them, then go through k-means++.
    Only these points reach the driver; their number depends on k alone.
    """
    all_cols = sorted({c for cols, _, _ in settings for c in cols})
    plans = [(list(cols), k, seed, i) for cols, k, seed in settings for i in range(n_init)]
    data = x.select(F.xxhash64(F.col(key)).alias("__h"), *[F.col(c).cast("double").alias(c) for c in all_cols])
    known = [np.zeros((0, len(all_cols))) for _ in plans]
    schema = "run int, order double, " + ", ".join(f"x{j} double" for j in range(len(all_cols)))
    index = [[all_cols.index(c) for c in cols] for cols, _, _, _ in plans]
    first = Window.partitionBy("run").orderBy("order", *[f"x{j}" for j in range(len(all_cols))])
    for round_ in range(SEED_ROUNDS):
        salt = hash((round_, *[p[2] for p in plans], n_init)) & 0xFFFFFFFF
        specs = [(idx, SEED_OVERSAMPLING * p[1], old) for idx, p, old in zip(index, plans, known)]
        drawn = data.mapInPandas(_propose(specs, all_cols, salt), schema).withColumn("__r", F.row_number().over(first))
        for row in drawn.where(F.col("__r") <= SEED_OVERSAMPLING * max(p[1] for p in plans)).orderBy("run", "__r").collect():
            if row["__r"] <= specs[row["run"]][1]:
                known[row["run"]] = np.vstack([known[row["run"]], row[2:-1]])
    near = [KMeansRun(cols, k, seed, old[:, idx]) for (cols, k, seed, _), old, idx in zip(plans, known, index)]
    dim = max(map(len, index))
    schema = "run int, cluster int, n long, sse double, " + ", ".join(f"s{j} double" for j in range(dim))
    counts = data.mapInPandas(_lloyd_partials(near, all_cols, dim), schema).groupBy("run", "cluster").agg(F.sum("n").alias("n"))
    weights = [np.zeros(len(r.centers)) for r in near]
    for row in counts.collect():
        weights[row["run"]][row["cluster"]] = row["n"]
    for r, w, (_, k, seed, i) in zip(near, weights, plans):
        distinct = len(np.unique(r.centers, axis=0))
        if not distinct:
            continue  # no rows, so no centres
        r.centers = _kmeans_pp(r.centers, np.maximum(w, 1e-9), min(k, distinct), np.random.default_rng([seed, i]))
    return near


def best_runs(runs: list[KMeansRun]) -> dict[tuple, KMeansRun]:
    """The lowest-inertia run per (feature set, k, seed)."""
    best: dict[tuple, KMeansRun] = {}
    for r in runs:
        key = (tuple(r.cols), r.k, r.seed)
        if key not in best or r.inertia < best[key].inertia:
            best[key] = r
    return best


def assign_segments(x: DataFrame, run: KMeansRun, key: str = "user_id", label: str = "segment") -> DataFrame:
    """Labels every row by its nearest centre; labels are renumbered by cluster size, largest first.

    ``run.centers`` is put in the order of the labels. Without rows there are no labels.
    """
    centers = run.centers
    cols = run.cols
    if not len(centers):
        return x.select(key, F.lit(None).cast("int").alias(label)).limit(0)

    def fn(batches):
        for pdf in batches:
            lab, _ = _nearest(pdf[cols].to_numpy(dtype=float), centers)
            yield pd.DataFrame({key: pdf[key].to_numpy(), "__raw": lab.astype("int32")})

    key_type = x.schema[key].dataType.simpleString()
    raw = x.select(key, *cols).mapInPandas(fn, f"{key} {key_type}, __raw int")
    sizes = raw.groupBy("__raw").count().collect()
    order = sorted(sizes, key=lambda r: (-r["count"], tuple(centers[r["__raw"]])))
    mapping = {r["__raw"]: i for i, r in enumerate(order)}
    run.centers = centers[[r["__raw"] for r in order]]
    expr = F.create_map(*[F.lit(v) for kv in mapping.items() for v in kv])
    return raw.select(key, expr[F.col("__raw")].cast("int").alias(label))


def kmeans_segments(
    x: DataFrame, cols: Sequence[str], k: int = 4, seed: int = 42, n_init: int = 10, key: str = "user_id", max_iter: int = 300
) -> tuple[DataFrame, KMeansRun]:
    """Labels from the lowest-inertia of ``n_init`` k-means runs; returns (labels, chosen run)."""
    runs = fit_kmeans_runs(x, seed_runs(x, [(list(cols), k, seed)], n_init, key), max_iter)
    best = min(runs, key=lambda r: r.inertia)
    return assign_segments(x, best, key), best


def inertia(df: DataFrame, cols: Sequence[str], label: str) -> DataFrame:
    """Sum of squared distances to each row's own segment centroid: sum of count x var_pop."""
    per = df.groupBy(label).agg(F.count(F.lit(1)).alias("__n"), *[F.var_pop(c).alias(f"__v{i}") for i, c in enumerate(cols)])
    term = sum((F.col(f"__v{i}") for i in range(len(cols))), F.lit(0.0)) * F.col("__n")
    return per.agg(F.sum(term).alias("inertia"))


def _distances(anchors: np.ndarray, x: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((anchors * anchors).sum(1)[:, None] - 2.0 * anchors @ x.T + (x * x).sum(1)[None, :], 0.0))


def _anchor_sums(anchors: np.ndarray, cols: list[str], label: str):
    """Per task: summed distance and count from every anchor to the rows of each label."""

    def fn(batches):
        acc: dict[int, tuple[np.ndarray, int]] = {}
        for pdf in batches:
            xa = pdf[cols].to_numpy(dtype=float)
            la = pdf[label].to_numpy()
            for lo in range(0, len(xa), ROW_CHUNK):
                x, lab = xa[lo:lo + ROW_CHUNK], la[lo:lo + ROW_CHUNK]
                d = _distances(anchors, x)
                for g in np.unique(lab):
                    m = lab == g
                    s, c = acc.get(int(g), (np.zeros(len(anchors)), 0))
                    acc[int(g)] = (s + d[:, m].sum(1), c + int(m.sum()))
        rows = [(a, g, float(s[a]), c) for g, (s, c) in acc.items() for a in range(len(anchors))]
        yield pd.DataFrame(rows, columns=["anchor", "cluster", "dist", "n"])

    return fn


def _silhouettes_from_sums(sums: pd.DataFrame, own: np.ndarray) -> np.ndarray | None:
    """Silhouette of each anchor from per-(anchor, cluster) distance sums and counts."""
    if sums["cluster"].nunique() < 2:
        return None
    pivot_d = sums.pivot_table(index="anchor", columns="cluster", values="dist", aggfunc="sum", fill_value=0.0)
    counts = sums.groupby("cluster")["n"].max()
    clusters = list(pivot_d.columns)
    d = pivot_d.reindex(range(len(own)), fill_value=0.0).to_numpy()
    n = counts.reindex(clusters).to_numpy(dtype=float)
    pos = {g: i for i, g in enumerate(clusters)}
    scores = np.zeros(len(own))
    for a, g in enumerate(own):
        i = pos[int(g)]
        if n[i] <= 1:
            continue
        a_val = d[a, i] / (n[i] - 1)
        others = np.delete(d[a] / np.where(n > 0, n, np.inf), i)
        b_val = float(others.min())
        denom = max(a_val, b_val)
        scores[a] = 0.0 if denom == 0 else (b_val - a_val) / denom
    return scores


def silhouette(
    df: DataFrame, cols: Sequence[str], label: str, key: str = "user_id", max_anchors: int = DEFAULT_MAX_ANCHORS
) -> DataFrame:
    """Mean Euclidean silhouette; exact when rows <= ``max_anchors``, else estimated on hash-chosen anchors.

    Each label has its own anchors, equally many where it has enough rows, so small segments are
    measured as well as large ones. One row: ``silhouette`` (null with fewer than two labels),
    ``anchors`` used, and ``standard_error`` of the estimate, which is 0 where it is exact.
    """
    cols = list(cols)
    spark, schema = df.sparkSession, "silhouette double, anchors int, standard_error double"
    labelled = df.where(F.col(label).isNotNull())
    sizes = {r[0]: r[1] for r in labelled.groupBy(label).count().collect()}
    total = sum(sizes.values())
    if not total:
        return spark.createDataFrame([(None, 0, None)], schema)
    each = max_anchors if total <= max_anchors else max(max_anchors // len(sizes), 2)
    order = Window.partitionBy(label).orderBy(F.xxhash64(F.col(key)), F.col(key))
    ranked = labelled.select(key, label, *cols, F.row_number().over(order).alias("__r"))
    anc = ranked.where(F.col("__r") <= each).toPandas()
    pts = anc[cols].to_numpy(dtype=float)
    sums = (
        df.where(F.col(label).isNotNull())
        .select(label, *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in cols])
        .mapInPandas(_anchor_sums(pts, cols, label), "anchor int, cluster long, dist double, n long")
        .groupBy("anchor", "cluster")
        .agg(F.sum("dist").alias("dist"), F.sum("n").alias("n"))
        .toPandas()
    )
    own = anc[label].to_numpy()
    scores = _silhouettes_from_sums(sums, own)
    if scores is None:
        return spark.createDataFrame([(None, len(anc), None)], schema)
    mean, variance = 0.0, 0.0
    for name, size in sizes.items():
        drawn = scores[own == name]
        mean += size / total * float(drawn.mean())
        if len(drawn) < size:
            variance += (size / total) ** 2 * float(drawn.var(ddof=1)) / len(drawn) * (1 - len(drawn) / size)
    return spark.createDataFrame([(mean, len(anc), variance**0.5)], schema)


def _squared_silhouette_sums(specs: list, all_cols: list[str]):
    """Per task and model: the summed silhouettes of its rows and their number."""

    def fn(batches):
        total, rows = np.zeros(len(specs)), 0
        for pdf in batches:
            xa = pdf[all_cols].to_numpy(dtype=float)
            rows += len(xa)
            for i, (idx, centers, n, means, spread) in enumerate(specs):
                x = xa[:, idx]
                own, _ = _nearest(x, centers)
                at = np.arange(len(x))
                # The mean squared distance to a cluster's rows is that to its centroid plus its spread.
                d = ((x * x).sum(1)[:, None] - 2.0 * x @ means.T + (means * means).sum(1)[None, :]).clip(0.0) + spread
                inside = d[at, own] * n[own] / np.maximum(n[own] - 1, 1)
                d[at, own] = np.inf
                d[:, n == 0] = np.inf
                outside = d.min(1)
                larger = np.maximum(inside, outside)
                total[i] += np.where((n[own] > 1) & (larger > 0), (outside - inside) / np.where(larger > 0, larger, 1.0), 0.0).sum()
        yield pd.DataFrame({"run": range(len(specs)), "total": total, "n": rows})

    return fn


def squared_silhouettes(x: DataFrame, runs: list[KMeansRun]) -> list[float | None]:
    """Mean silhouette with squared Euclidean distance of several fitted models, over all rows.

    One pass finds each cluster's size, centroid and spread, a second one scores the rows.
    None where a model has fewer than two clusters with rows.
    """
    all_cols, dim = sorted({c for r in runs for c in r.cols}), max(len(r.cols) for r in runs)
    data = x.select(*all_cols)
    schema = "run int, cluster int, n long, sse double, " + ", ".join(f"s{i} double" for i in range(dim))
    sums = data.mapInPandas(_lloyd_partials(runs, all_cols, dim), schema).groupBy("run", "cluster")
    specs = [
        ([all_cols.index(c) for c in r.cols], r.centers, np.zeros(len(r.centers)), r.centers.copy(), np.zeros(len(r.centers)))
        for r in runs
    ]
    for row in sums.agg(*[F.sum(c).alias(c) for c in ("n", "sse", *[f"s{i}" for i in range(dim)])]).collect():
        idx, centers, n, means, spread = specs[row["run"]]
        if row["n"]:
            g = row["cluster"]
            n[g] = row["n"]
            means[g] = np.array([row[f"s{i}"] for i in range(len(idx))]) / row["n"]
            spread[g] = max(row["sse"] / row["n"] - ((means[g] - centers[g]) ** 2).sum(), 0.0)
    scored = data.mapInPandas(_squared_silhouette_sums(specs, all_cols), "run int, total double, n long")
    found = {r["run"]: r for r in scored.groupBy("run").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect()}
    return [
        found[i]["total"] / found[i]["n"] if (spec[2] > 0).sum() > 1 else None for i, spec in enumerate(specs)
    ]


def pca_fit(scaled: DataFrame, cols: Sequence[str], n: int = 2):
    """MLlib PCA on standardized (already centred) features."""
    vec = VectorAssembler(inputCols=list(cols), outputCol="__features").transform(scaled)
    model = PCA(k=n, inputCol="__features", outputCol="__pca").fit(vec)
    return model, vec


def _signs(model) -> np.ndarray:
    pc = model.pc.toArray()
    idx = np.abs(pc).argmax(0)
    return np.where(pc[idx, np.arange(pc.shape[1])] < 0, -1.0, 1.0)


def pca_projection(scaled: DataFrame, cols: Sequence[str], n: int = 2, keep: Sequence[str] = ("user_id",)) -> DataFrame:
    """Coordinates on the first ``n`` components; each component's largest loading is made positive."""
    model, vec = pca_fit(scaled, cols, n)
    signs = _signs(model)
    out = model.transform(vec).withColumn("__arr", vector_to_array("__pca"))
    return out.select(*keep, *[(F.col("__arr")[i] * float(signs[i])).alias(f"pc{i + 1}") for i in range(n)])


def pca_explained_variance(scaled: DataFrame, cols: Sequence[str], n: int = 2) -> DataFrame:
    """Explained variance ratio per component and their sum."""
    model, _ = pca_fit(scaled, cols, n)
    ev = [float(v) for v in model.explainedVariance.toArray()]
    rows = [(f"pc{i + 1}", v) for i, v in enumerate(ev)] + [("total", float(sum(ev)))]
    return scaled.sparkSession.createDataFrame(rows, "component string, explained_variance_ratio double")


def pca_loadings(scaled: DataFrame, cols: Sequence[str], n: int = 2, top: int = 10) -> DataFrame:
    """Feature weights per component, the ``top`` largest by signed value per component."""
    model, _ = pca_fit(scaled, cols, n)
    pc = model.pc.toArray() * _signs(model)[None, :]
    rows = []
    for j in range(pc.shape[1]):
        order = sorted(range(len(cols)), key=lambda i: (-pc[i, j], cols[i]))[:top]
        rows += [(f"pc{j + 1}", r + 1, cols[i], float(pc[i, j])) for r, i in enumerate(order)]
    return scaled.sparkSession.createDataFrame(rows, "component string, rank int, feature string, loading double")
