"""Repair, flagging and winsorizing of the session extract.

Winsorizing is split into a fit (one exact-quantile job over the extract) and an
apply that broadcasts the single row of bounds to every task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyaltylens.functions.columns import clip, flag, rint_long, with_fit
from loyaltylens.functions.quantiles import approx_column_quantiles, counted_quantiles, value_counts

# Session measures clipped to their 1st and 99th percentiles.
WINSOR_COLUMNS = [
    "session_duration_sec", "page_clicks", "flight_base_fare_usd", "hotel_per_room_usd",
    "flight_seats", "flight_checked_bags", "hotel_nights_clean", "hotel_rooms",
]
# Count-like winsorized columns rounded back to whole numbers.
INT_WINSOR_COLUMNS = ["page_clicks", "flight_seats", "flight_checked_bags", "hotel_nights_clean", "hotel_rooms"]
DEFAULT_LOW, DEFAULT_HIGH = 0.01, 0.99


def calendar_nights(check_in: str = "hotel_check_in_time", check_out: str = "hotel_check_out_time"):
    """Calendar days from the check-in date to the check-out date; times of day do not matter."""
    return F.datediff(F.to_date(F.col(check_out)), F.to_date(F.col(check_in))).cast("long")


def repair_nights(
    df: DataFrame,
    nights: str = "hotel_nights",
    present: str | None = "hotel_name",
    check_in: str = "hotel_check_in_time",
    check_out: str = "hotel_check_out_time",
    out: str = "hotel_nights_clean",
    inferred: str | None = "hotel_nights_inferred",
) -> DataFrame:
    """Replaces nights <= 0 of a present hotel row by the positive calendar-day span, else null.

    Null nights stay null; positive nights are kept.
    """
    days = calendar_nights(check_in, check_out)
    anomalous = (F.col(nights) <= 0) if present is None else (F.col(present).isNotNull() & (F.col(nights) <= 0))
    fixed = F.when(anomalous, F.when(days > 0, days)).otherwise(F.col(nights))
    if inferred:
        df = df.withColumn(inferred, days)
    return df.withColumn(out, fixed.cast("long"))


def quality_flags(df: DataFrame, min_clicks: int = 2) -> DataFrame:
    """Adds never-null flags: booked flight without fare, booked hotel without rate, low clicks."""
    return df.withColumns(
        {
            "flight_price_missing_when_booked": flag("flight_booked") & F.col("flight_base_fare_usd").isNull(),
            "hotel_price_missing_when_booked": flag("hotel_booked") & F.col("hotel_per_room_usd").isNull(),
            "low_click_session": F.coalesce(F.col("page_clicks") < min_clicks, F.lit(False)),
        }
    )


def fit_winsor_bounds(
    df: DataFrame, cols: Sequence[str] = WINSOR_COLUMNS, lo: float = DEFAULT_LOW, hi: float = DEFAULT_HIGH,
    by: str | None = None,
) -> DataFrame:
    """Exact ``lo`` and ``hi`` quantiles per column: rows (column_name, lower, upper).

    With ``by``, each of its values has bounds of its own, in rows that carry it as ``__by``.
    """
    counts = value_counts(df, cols, {"__by": by} if by else {})
    return counted_quantiles(counts, cols, [lo, hi], ["lower", "upper"], ["__by"] if by else [])


def fit_winsor_bounds_approx(
    df: DataFrame,
    cols: Sequence[str] = WINSOR_COLUMNS,
    lo: float = DEFAULT_LOW,
    hi: float = DEFAULT_HIGH,
    accuracy: int = 10_000,
) -> DataFrame:
    """Sketch-based bounds with rank error at most n / accuracy; one pass, bounded memory."""
    return approx_column_quantiles(df, cols, [lo, hi], ["lower", "upper"], accuracy)


def apply_winsor(
    df: DataFrame,
    bounds: DataFrame,
    cols: Sequence[str] = WINSOR_COLUMNS,
    int_cols: Sequence[str] = INT_WINSOR_COLUMNS,
    suffix: str = "_winsor",
    by: str | None = None,
) -> DataFrame:
    """Adds ``<col>_winsor`` clipped to the fitted bounds, keeping nulls; count columns rounded half to even."""
    wide = bounds.groupBy(*(["__by"] if by else [])).agg(
        *[F.max(F.when(F.col("column_name") == c, F.col("lower"))).alias(f"__lo_{c}") for c in cols],
        *[F.max(F.when(F.col("column_name") == c, F.col("upper"))).alias(f"__hi_{c}") for c in cols],
    )
    out = with_fit(df, wide, by)
    new = {}
    for c in cols:
        clipped = clip(F.col(c).cast("double"), F.col(f"__lo_{c}"), F.col(f"__hi_{c}"))
        new[c + suffix] = rint_long(clipped) if c in int_cols else clipped
    return out.withColumns(new).drop(*[f"__lo_{c}" for c in cols], *[f"__hi_{c}" for c in cols])


def cleaned_sessions(extract: DataFrame, bounds: DataFrame | None = None) -> DataFrame:
    """The cleaned, flagged and winsorized session table (54 columns)."""
    repaired = quality_flags(repair_nights(extract))
    if bounds is None:
        bounds = fit_winsor_bounds(repaired)
    return apply_winsor(repaired, bounds)
