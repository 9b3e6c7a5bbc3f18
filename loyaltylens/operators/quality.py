"""Data-quality and profiling reports.

Each report scans its input once (plus one exact-quantile job where bounds are
needed) with conditional aggregates for all columns together, then unpivots
the single result row into one row per column or measure.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loyaltylens.functions.columns import pct_half_even
from loyaltylens.functions.quantiles import column_quantiles, counted_quantiles
from loyaltylens.session import store


def _long(row: DataFrame, entries: list[Column]) -> DataFrame:
    return row.select(F.explode(F.array(*entries)).alias("__e")).select("__e.*")


def key_counts(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Rows, distinct non-null keys, and rows repeating an earlier key (null counts as one more key)."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.col(key)).alias("distinct_keys"),
        F.max(F.col(key).isNull().cast("int")).alias("__has_null"),
    ).select(
        F.lit(table_name).alias("table_name"),
        "rows",
        "distinct_keys",
        (F.col("rows") - F.col("distinct_keys") - F.coalesce(F.col("__has_null"), F.lit(0))).cast("long").alias(
            "repeated_rows"
        ),
    )


def approx_key_counts(df: DataFrame, key: str, table_name: str, rsd: float = 0.02) -> DataFrame:
    """Exact rows and a HyperLogLog++ estimate of distinct non-null keys (relative std. error ``rsd``)."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct(F.col(key), rsd).cast("long").alias("approx_distinct_keys")
    ).select(F.lit(table_name).alias("table_name"), "rows", "approx_distinct_keys")


def missingness(df: DataFrame, table_name: str, top: int | None = None) -> DataFrame:
    """Null count and pct of table rows per column; ``top`` keeps the worst columns per table."""
    cols = df.columns
    row = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(cols)])
    out = _long(
        row,
        [
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(c).alias("column_name"),
                F.col(f"__n{i}").cast("long").alias("nulls"),
                pct_half_even(F.col(f"__n{i}"), F.col("__rows")).alias("pct_null"),
            )
            for i, c in enumerate(cols)
        ],
    )
    if top is not None:
        w = Window.partitionBy("table_name").orderBy(F.desc("nulls"), F.asc("column_name"))
        out = out.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") <= top).drop("__rank")
    return out


def measure_table(df: DataFrame, measures: list[tuple[str, Column]], total: Column) -> DataFrame:
    """Counts each named predicate in one pass: rows (measure, count, pct of ``total``)."""
    row = df.agg(F.count(F.lit(1)).alias("__all"), *[F.count_if(p).alias(f"__m{i}") for i, (_, p) in enumerate(measures)])
    row = row.withColumn("__total", total)
    return _long(
        row,
        [
            F.struct(
                F.lit(name).alias("measure"),
                F.col(f"__m{i}").cast("long").alias("count"),
                pct_half_even(F.col(f"__m{i}"), F.col("__total")).alias("pct"),
            )
            for i, (name, _) in enumerate(measures)
        ],
    )


def hotel_nights_qc(extract: DataFrame) -> DataFrame:
    """Extract rows with and without a hotel, and hotel rows whose nights are null, zero or negative."""
    has = F.col("hotel_name").isNotNull()
    n = F.col("hotel_nights")
    return measure_table(
        extract,
        [
            ("all_rows", F.lit(True)),
            ("with_hotel", has),
            ("without_hotel", ~has),
            ("nights_null", has & n.isNull()),
            ("nights_zero", has & (n == 0)),
            ("nights_negative", has & (n < 0)),
        ],
        F.col("__all"),
    )


def nights_repair_qc(repaired: DataFrame) -> DataFrame:
    """Anomalous nights before repair, how many were fixed and how many remain (always 0)."""
    has = F.col("hotel_name").isNotNull()
    anomalous = has & (F.col("hotel_nights") <= 0)
    return measure_table(
        repaired,
        [
            ("anomalies_before", anomalous),
            ("fixed", anomalous & F.col("hotel_nights_clean").isNotNull()),
            ("remaining", has & (F.col("hotel_nights_clean") <= 0)),
        ],
        F.col("__all"),
    )


def booking_price_qc(extract: DataFrame) -> DataFrame:
    """Booked flights without fare and booked hotels without rate, pct of max(booked, 1)."""
    fb = F.col("flight_booked").eqNullSafe(True)
    hb = F.col("hotel_booked").eqNullSafe(True)
    row = extract.agg(
        F.count_if(fb).alias("fb"),
        F.count_if(fb & F.col("flight_base_fare_usd").isNull()).alias("fm"),
        F.count_if(hb).alias("hb"),
        F.count_if(hb & F.col("hotel_per_room_usd").isNull()).alias("hm"),
    )
    return _long(
        row,
        [
            F.struct(
                F.lit(kind).alias("kind"),
                F.col(b).cast("long").alias("booked"),
                F.col(m).cast("long").alias("missing_price"),
                pct_half_even(F.col(m), F.greatest(F.col(b), F.lit(1))).alias("pct_missing"),
            )
            for kind, b, m in (("flight", "fb", "fm"), ("hotel", "hb", "hm"))
        ],
    )


def page_clicks_qc(extract: DataFrame, min_clicks: int = 2) -> DataFrame:
    """Minimum page clicks and the rows below ``min_clicks`` (null clicks are not low)."""
    row = extract.agg(
        F.min("page_clicks").alias("min_clicks"),
        F.count_if(F.col("page_clicks") < min_clicks).cast("long").alias("low_click_rows"),
        F.count(F.lit(1)).alias("__all"),
    )
    return row.select("min_clicks", "low_click_rows", pct_half_even("low_click_rows", "__all").alias("pct_low_click"))


def _outside(low: str, high: str) -> Column:
    return F.coalesce(F.sum(F.when((F.col("value") < F.col(low)) | (F.col("value") > F.col(high)), F.col("n"))), F.lit(0))


def winsor_report(counts: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: bounds, non-null count, values capped low and high, pct capped.

    ``counts`` is a result of ``value_counts``. A column without values has counts of 0.
    """
    bounds = store(counted_quantiles(counts, cols, [0.01, 0.99], ["lower", "upper"]))  # one row per column
    capped = lambda outside: F.coalesce(F.sum(F.when(outside, F.col("n"))), F.lit(0))
    found = counts.join(F.broadcast(bounds), "column_name").groupBy("column_name").agg(
        F.sum("n").alias("non_null"),
        capped(F.col("value") < F.col("lower")).alias("capped_low"),
        capped(F.col("value") > F.col("upper")).alias("capped_high"),
    )
    found = bounds.join(found, "column_name", "left").na.fill(0, ["non_null", "capped_low", "capped_high"])
    return found.withColumn("pct_capped", pct_half_even(F.col("capped_low") + F.col("capped_high"), F.col("non_null")))


def outlier_comparison(counts: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Percentile clipping against the 1.5 x IQR rule per column, worst IQR share first.

    ``counts`` is a result of ``value_counts``. Columns without values are left out.
    """
    q = counted_quantiles(counts, cols, [0.01, 0.99, 0.25, 0.75], ["q01", "q99", "q25", "q75"])
    q = q.withColumn("iqr", F.col("q75") - F.col("q25"))
    q = q.withColumns({"iqr_low": F.col("q25") - 1.5 * F.col("iqr"), "iqr_high": F.col("q75") + 1.5 * F.col("iqr")})
    found = counts.join(F.broadcast(q), "column_name").groupBy(*q.columns).agg(
        F.sum("n").alias("non_null"), _outside("q01", "q99").alias("by_pct"), _outside("iqr_low", "iqr_high").alias("by_iqr")
    )
    return found.select(
        "column_name", "non_null", *q.columns[1:],
        pct_half_even(F.col("by_pct"), F.col("non_null")).alias("pct_outside_pct"),
        pct_half_even(F.col("by_iqr"), F.col("non_null")).alias("pct_outside_iqr"),
    ).orderBy(F.desc("pct_outside_iqr"), F.asc("column_name"))


def unit_range_qc(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: non-null values and values outside [0, 1]."""
    row = df.agg(
        *[F.count(c).alias(f"nn{i}") for i, c in enumerate(cols)],
        *[F.count_if((F.col(c) < 0) | (F.col(c) > 1)).alias(f"out{i}") for i, c in enumerate(cols)],
    )
    return _long(
        row,
        [
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"nn{i}").cast("long").alias("non_null"),
                F.col(f"out{i}").cast("long").alias("outside"),
            )
            for i, c in enumerate(cols)
        ],
    )


def spend_distribution(users: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per spend column (nulls as 0): min, median, p95, p99, max and pct of zero values."""
    filled = users.select(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in cols])
    q = column_quantiles(filled, cols, [0.5, 0.95, 0.99], ["median", "p95", "p99"])
    row = filled.agg(
        F.count(F.lit(1)).alias("__n"),
        *[F.min(c).alias(f"mn{i}") for i, c in enumerate(cols)],
        *[F.max(c).alias(f"mx{i}") for i, c in enumerate(cols)],
        *[F.count_if(F.col(c) == 0).alias(f"z{i}") for i, c in enumerate(cols)],
    )
    simple = _long(
        row,
        [
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"mn{i}").alias("min"),
                F.col(f"mx{i}").alias("max"),
                pct_half_even(F.col(f"z{i}"), F.col("__n")).alias("pct_zero"),
            )
            for i, c in enumerate(cols)
        ],
    )
    return simple.join(q, "column_name", "left").select("column_name", "min", "median", "p95", "p99", "max", "pct_zero")
