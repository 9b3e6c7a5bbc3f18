"""Exact quantiles with linear interpolation, safe for skewed and global groups.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, so a global bound over all session rows, or a median over
the one agency account that holds a tenth of all sessions, would have to fit in
a single task. This module computes the same numbers without that limit:

1. Values are reduced to ``(group, value, weight)`` by a map-side combined
   aggregation hashed on the pair, which spreads a hot group over all tasks.
2. Groups whose row count stays below ``hot_rows`` are ranked with an ordinary
   window sorted by value; each task holds at most ``hot_rows`` values.
3. Hot groups are narrowed level by level: an approximate sketch
   (``percentile_approx``, bounded memory, merged partially) proposes ``grid``
   split points, every value is placed in a cell by a branch-free binary search,
   cells are counted exactly, and only the cell holding each target rank is
   kept. Each level divides the candidates by roughly ``grid``, so a few levels
   bring any group below ``hot_rows``, where the exact window finishes.

Only per-level maxima (one number) reach the driver. The split and target
tables hold one row per hot group and target; they are broadcast only when the
hot group count (measured first) keeps them under ``broadcast_bytes``. Each
level stores its split points and the candidates it leaves, so no level repeats
the work of an earlier one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loyaltylens.functions.columns import interpolate
from loyaltylens.session import store

DEFAULT_HOT_ROWS = 4_000_000
# Session setting overriding the row count above which a group takes the narrowing path.
HOT_ROWS_CONF = "spark.loyaltylens.quantiles.hotGroupRows"
DEFAULT_GRID = 256
DEFAULT_BROADCAST_BYTES = 64 << 20
# Assumed size of a row of group keys and a few numbers, chosen high.
_ROW_BYTES = 256
MAX_LEVELS = 12

_V, _W, _N, _CUM, _T, _R, _B, _F, _S, _C, _CW, _CM, _CB, _TO, _VAL = (
    "__v", "__w", "__n", "__cum", "__t", "__r", "__b", "__f", "__s", "__c", "__cw", "__cm", "__cb", "__to", "__val",
)


def quantile_name(p: float) -> str:
    return "q" + f"{p:g}".replace(".", "_").replace("-", "m")


def _lower_bound(splits: str, value: str, length: int) -> list[tuple[str, Column]]:
    """Column steps computing how many of the sorted ``splits`` are strictly below ``value``."""
    steps: list[tuple[str, Column]] = [("__pos", F.lit(0))]
    step = 1
    while step * 2 <= length:
        step *= 2
    while step >= 1:
        pos = F.col("__pos")
        nxt = pos + F.lit(step)
        probe = F.element_at(F.col(splits), nxt.cast("int"))
        steps.append(("__pos", F.when((nxt <= length) & (probe < F.col(value)), nxt).otherwise(pos)))
        step //= 2
    return steps


def _maybe_broadcast(df: DataFrame, rows: int, limit: int, numbers: int = 0) -> DataFrame:
    """Broadcasts ``rows`` rows, each with an array of ``numbers`` doubles, if they fit in ``limit`` bytes."""
    return F.broadcast(df) if rows * (_ROW_BYTES + 8 * numbers) <= limit else df


def _null_safe_on(left: str, right: str, cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


def _small_groups(vc: DataFrame, keys: list[str], probs: Sequence[float], names: Sequence[str]) -> DataFrame:
    """Exact quantiles by a window sorted by value; every group here is bounded in size."""
    w_all = Window.partitionBy(*keys) if keys else Window.partitionBy()
    w_run = (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy(_V).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = vc.select(*keys, _V, F.sum(_W).over(w_all).alias(_N), F.sum(_W).over(w_run).alias(_CUM))
    aggs = []
    for i, p in enumerate(probs):
        pos = (F.col(_N) - 1).cast("double") * F.lit(float(p))
        lo, hi = F.floor(pos), F.ceil(pos)
        aggs += [
            F.min(F.when(F.col(_CUM) > lo, F.col(_V))).alias(f"__lo{i}"),
            F.min(F.when(F.col(_CUM) > hi, F.col(_V))).alias(f"__hi{i}"),
            F.max(pos - lo).alias(f"__fr{i}"),
        ]
    out = ranked.groupBy(*keys).agg(*aggs)
    return out.select(
        *keys,
        *[interpolate(F.col(f"__lo{i}"), F.col(f"__hi{i}"), F.col(f"__fr{i}")).alias(n) for i, n in enumerate(names)],
    )


def _hot_groups(
    vc: DataFrame,
    sizes: DataFrame,
    keys: list[str],
    probs: Sequence[float],
    names: Sequence[str],
    hot_count: int,
    hot_rows: int,
    grid: int,
    broadcast_bytes: int,
) -> DataFrame:
    """Exact quantiles of groups too large for one task, by sketch-guided exact narrowing."""
    n_targets = 2 * len(probs)
    target_rows = hot_count * n_targets
    entries = []
    for i, p in enumerate(probs):
        pos = (F.col(_N) - 1).cast("double") * F.lit(float(p))
        for side, rank in ((0, F.floor(pos)), (1, F.ceil(pos))):
            entries.append(
                F.struct(F.lit(2 * i + side).alias(_T), rank.cast("long").alias(_R), (pos - F.floor(pos)).alias(_F))
            )
    state = sizes.select(*keys, F.explode(F.array(*entries)).alias("__e")).select(
        *keys, "__e." + _T, "__e." + _R, "__e." + _F, F.lit(0).cast("long").alias(_B)
    )
    cand = store(vc.select(*keys, F.lit(None).cast("int").alias(_T), _V, _W))
    gkeys = keys + [_T]
    fractions = [k / grid for k in range(1, grid)]
    accuracy = grid * 40

    for _level in range(MAX_LEVELS):
        splits = store(cand.groupBy(*gkeys).agg(F.percentile_approx(_V, fractions, accuracy).alias(_S)))
        tagged = cand.alias("c").join(
            _maybe_broadcast(splits.alias("s"), target_rows, broadcast_bytes, grid), _null_safe_on("c", "s", gkeys)
        ).select(*[F.col(f"c.{k}") for k in gkeys], F.col("c." + _V), F.col("c." + _W), F.col("s." + _S))
        for name, expr in _lower_bound(_S, _V, grid - 1):
            tagged = tagged.withColumn(name, expr)
        tagged = tagged.select(*gkeys, _V, _W, F.col("__pos").alias(_C))
        cells = tagged.groupBy(*gkeys, _C).agg(F.sum(_W).alias(_CW), F.count(F.lit(1)).alias(_CM))
        before = Window.partitionBy(*gkeys).orderBy(_C).rowsBetween(Window.unboundedPreceding, -1)
        cells = cells.withColumn(_CB, F.coalesce(F.sum(_CW).over(before), F.lit(0)))
        cond = F.lit(True)
        for k in keys:
            cond = cond & F.col(f"k.{k}").eqNullSafe(F.col(f"t.{k}"))
        cond = cond & (F.col("k." + _T).isNull() | (F.col("k." + _T) == F.col("t." + _T)))
        lo_rank = F.col("t." + _B) + F.col("k." + _CB)
        cond = cond & (lo_rank <= F.col("t." + _R)) & (F.col("t." + _R) < lo_rank + F.col("k." + _CW))
        chosen = cells.alias("k").join(_maybe_broadcast(state.alias("t"), target_rows, broadcast_bytes), cond).select(
            *[F.col(f"k.{k}") for k in keys],
            F.col("k." + _T).alias(_TO),
            F.col("t." + _T).alias(_T),
            F.col("k." + _C).alias(_C),
            F.col("t." + _R).alias(_R),
            F.col("t." + _F).alias(_F),
            lo_rank.alias(_B),
            F.col("k." + _CM).alias(_CM),
        )
        chosen = store(chosen)
        widest = chosen.agg(F.max(_CM)).first()[0] or 0
        link = chosen.select(*keys, _TO, _C, _T)
        jcond = _null_safe_on("g", "l", keys) & F.col("g." + _T).eqNullSafe(F.col("l." + _TO)) & (
            F.col("g." + _C) == F.col("l." + _C)
        )
        cand = tagged.alias("g").join(_maybe_broadcast(link.alias("l"), target_rows, broadcast_bytes), jcond).select(
            *[F.col(f"g.{k}") for k in keys], F.col("l." + _T).alias(_T), F.col("g." + _V), F.col("g." + _W)
        )
        cand = store(cand)
        state = chosen.select(*keys, _T, _R, _F, _B)
        if widest <= hot_rows:
            break

    w_run = Window.partitionBy(*gkeys).orderBy(_V).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = cand.select(*gkeys, _V, F.sum(_W).over(w_run).alias(_CUM))
    picked = (
        ranked.alias("r")
        .join(_maybe_broadcast(state.alias("t"), target_rows, broadcast_bytes), _null_safe_on("r", "t", gkeys))
        .groupBy(*[F.col(f"r.{k}").alias(k) for k in gkeys])
        .agg(
            F.min(F.when(F.col("t." + _B) + F.col("r." + _CUM) > F.col("t." + _R), F.col("r." + _V))).alias(_VAL),
            F.max(F.col("t." + _F)).alias(_F),
        )
    )
    aggs = []
    for i in range(len(probs)):
        aggs += [
            F.max(F.when(F.col(_T) == 2 * i, F.col(_VAL))).alias(f"__lo{i}"),
            F.max(F.when(F.col(_T) == 2 * i + 1, F.col(_VAL))).alias(f"__hi{i}"),
            F.max(F.when(F.col(_T) == 2 * i, F.col(_F))).alias(f"__fr{i}"),
        ]
    out = picked.groupBy(*keys).agg(*aggs)
    return out.select(
        *keys,
        *[interpolate(F.col(f"__lo{i}"), F.col(f"__hi{i}"), F.col(f"__fr{i}")).alias(n) for i, n in enumerate(names)],
    )


def grouped_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str | Column,
    probs: Sequence[float],
    names: Sequence[str] | None = None,
    hot_rows: int | None = None,
    grid: int = DEFAULT_GRID,
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
    weight: str | None = None,
) -> DataFrame:
    """Exact quantiles of ``value`` per group with linear interpolation between order statistics.

    Nulls and NaN are skipped. ``weight`` names a column that says how many values a row stands
    for. Groups without a value have no row. Returns the key
    columns and one double column per probability, named by ``names`` or ``q<p>``.
    ``hot_rows`` defaults to the session setting ``spark.loyaltylens.quantiles.hotGroupRows``.
    Runs one small job to count groups above ``hot_rows``; when there are none the
    result is a single lazy plan.
    """
    keys = list(keys)
    if hot_rows is None:
        hot_rows = int(df.sparkSession.conf.get(HOT_ROWS_CONF, str(DEFAULT_HOT_ROWS)))
    names = list(names) if names is not None else [quantile_name(p) for p in probs]
    val = F.col(value) if isinstance(value, str) else value
    rows = F.col(weight) if weight else F.lit(1)
    x = df.select(*keys, val.cast("double").alias(_V), rows.cast("long").alias(_W))
    x = x.where(F.col(_V).isNotNull() & ~F.isnan(F.col(_V)))
    vc = x.groupBy(*keys, _V).agg(F.sum(_W).alias(_W))
    sizes = x.groupBy(*keys).agg(F.sum(_W).alias(_N))
    hot = sizes.where(F.col(_N) > hot_rows)
    hot_count = hot.count()
    if hot_count == 0:
        return _small_groups(vc, keys, probs, names)
    if not keys:
        return _hot_groups(vc, hot, keys, probs, names, hot_count, hot_rows, grid, broadcast_bytes)
    hot_keys = hot.select(*keys)
    small_vc = vc.alias("v").join(
        _maybe_broadcast(hot_keys.alias("h"), hot_count, broadcast_bytes), _null_safe_on("v", "h", keys), "left_anti"
    )
    hot_vc = vc.alias("v").join(
        _maybe_broadcast(hot_keys.alias("h"), hot_count, broadcast_bytes), _null_safe_on("v", "h", keys), "left_semi"
    )
    small = _small_groups(small_vc, keys, probs, names)
    big = _hot_groups(hot_vc, hot, keys, probs, names, hot_count, hot_rows, grid, broadcast_bytes)
    return small.unionByName(big)


def grouped_medians(df: DataFrame, keys: Sequence[str], cols: dict[str, str], **kwargs) -> DataFrame:
    """Exact medians of several columns per group in one job; ``cols`` maps source column to output name.

    The columns are unpivoted to (keys, feature, value), so one shuffle and one
    size check serve all of them. Groups with no value in a column get null there.
    """
    keys = list(keys)
    long = df.select(
        *keys,
        F.explode(F.array(*[F.struct(F.lit(c).alias("__feature"), F.col(c).cast("double").alias("__x")) for c in cols])).alias("__e"),
    ).select(*keys, "__e.__feature", "__e.__x")
    med = grouped_quantiles(long, keys + ["__feature"], "__x", [0.5], ["__m"], **kwargs)
    return med.groupBy(*keys).agg(*[F.max(F.when(F.col("__feature") == c, F.col("__m"))).alias(out) for c, out in cols.items()])


def value_counts(df: DataFrame, cols: Sequence[str], by: dict[str, str] | None = None) -> DataFrame:
    """How often each value of several numeric columns occurs: ``column_name``, ``value``, ``n``.

    ``by`` maps new key columns to the columns they are taken from. Nulls and NaN are left out.
    The result is small next to the rows, and all quantiles, counts and shares follow from it.
    """
    keys = [F.col(c).alias(name) for name, c in (by or {}).items()]
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in cols])
    long = df.select(*keys, F.inline(entries)).where("value is not null and not isnan(value)")
    counts = long.groupBy(*(by or {}), "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return store(counts)


def counted_quantiles(
    counts: DataFrame, cols: Sequence[str], probs: Sequence[float], names: Sequence[str], by: Sequence[str] = (), **kwargs
) -> DataFrame:
    """Exact quantiles of each column in a result of ``value_counts``, columns in the given order.

    A column without any value has null quantiles, or no row where there are keys ``by``.
    """
    q = grouped_quantiles(counts, [*by, "column_name"], "value", probs, names, weight="n", **kwargs)
    if by:
        return q
    labels = counts.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)], "column_name string, __ord int")
    return labels.join(q, "column_name", "left").orderBy("__ord").drop("__ord")


def column_quantiles(
    df: DataFrame, cols: Sequence[str], probs: Sequence[float], names: Sequence[str] | None = None, **kwargs
) -> DataFrame:
    """Exact quantiles of several numeric columns in one pass, one output row per column."""
    return counted_quantiles(value_counts(df, cols), cols, probs, names or [quantile_name(p) for p in probs], **kwargs)


def approx_column_quantiles(
    df: DataFrame,
    cols: Sequence[str],
    probs: Sequence[float],
    names: Sequence[str],
    accuracy: int = 10_000,
    label: str = "column_name",
) -> DataFrame:
    """Approximate quantiles (rank error at most n / accuracy) of several columns in one pass.

    Each result is a value present in the column. Columns without any value have no row.
    Memory per column is bounded by the sketch size, independent of the row count.
    """
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        x = F.when(~F.isnan(x), x)
        aggs.append(F.percentile_approx(x, list(probs), accuracy).alias(f"__q_{c}"))
        aggs.append(F.count(x).alias(f"__n_{c}"))
    row = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias(label),
            *[F.col(f"__q_{c}")[i].cast("double").alias(n) for i, n in enumerate(names)],
            F.col(f"__n_{c}").alias("__n"),
        )
        for c in cols
    ]
    out = row.select(F.explode(F.array(*entries)).alias("__e")).select("__e.*")
    return out.where(F.col("__n") > 0).drop("__n")
