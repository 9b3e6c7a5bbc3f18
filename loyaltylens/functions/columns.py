"""Column builders shared by the operators.

Every builder returns a native Spark ``Column`` so expressions stay inside
whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text tokens accepted as booleans after trimming and lower-casing.
TRUE_TOKENS = ("true", "t", "1", "yes", "y")
FALSE_TOKENS = ("false", "f", "0", "no", "n")

# A plain decimal literal: optional sign, digits with an optional fraction, or a bare fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# Date, then a space or 'T', then HH:mm with optional seconds and up to six fraction digits.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?$"

EARTH_RADIUS_KM = 6371.0


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: str | Column) -> Column:
    """Removes leading and trailing white space, tabs and line breaks included."""
    return F.regexp_replace(_col(c).cast("string"), r"^\s+|\s+$", "")


def normalize_bool(c: str | Column) -> Column:
    """Text or boolean to a three-valued boolean; unknown tokens become null."""
    t = F.lower(strip_text(c))
    return F.when(t.isin(*TRUE_TOKENS), F.lit(True)).when(t.isin(*FALSE_TOKENS), F.lit(False))


def bool_to_int(c: str | Column, unknown: int | None = None) -> Column:
    """Boolean as 1 or 0; null (or an unknown token) maps to ``unknown``."""
    b = normalize_bool(c)
    out = b.cast("int")
    return out if unknown is None else F.coalesce(out, F.lit(unknown))


def flag(c: str | Column) -> Column:
    """True only when the value is true; null and false both give false."""
    return F.coalesce(_col(c).cast("boolean"), F.lit(False))


def parse_double(c: str | Column) -> Column:
    """Parses a decimal literal; anything else ('NaN', 'n/a', '12%', '') is null."""
    t = strip_text(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def parse_long(c: str | Column) -> Column:
    """Parses a whole number, accepting a zero fraction ('12.0' is 12), exactly for every long."""
    t, d = strip_text(c), parse_double(c)
    plain = F.regexp_replace(t, r"\.0*$", "").try_cast("long")
    return F.when(t.rlike(r"^[+-]?[0-9]+(\.0*)?$"), plain).when(d == F.floor(d), d.try_cast("long"))


def parse_timestamp(c: str | Column) -> Column:
    """Parses 'yyyy-MM-dd HH:mm[:ss[.ffffff]]' with a space or 'T'; bad text is null."""
    t = strip_text(c)
    return F.when(t.rlike(TIMESTAMP_PATTERN), F.regexp_replace(t, "T", " ").try_cast("timestamp_ntz"))


def blank_to_null(c: str | Column) -> Column:
    """Keeps text unchanged except that empty or all-blank text becomes null."""
    col = _col(c)
    return F.when(strip_text(col) != "", col)


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Elapsed seconds from start to end with the fraction kept; negative when end is earlier."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(1_000_000.0)


def whole_days_between(start: str | Column, end: str | Column) -> Column:
    """Floor of the elapsed days between two timestamps (two hours early is -1)."""
    micros = F.timestamp_diff("MICROSECOND", _col(start).cast("timestamp_ntz"), _col(end).cast("timestamp_ntz"))
    return F.floor(micros / F.lit(86_400_000_000.0)).cast("long")


def haversine_km(lat1: str | Column, lon1: str | Column, lat2: str | Column, lon2: str | Column) -> Column:
    """One-way great-circle distance in km on a sphere of radius 6371 km."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = F.radians(_col(lat2) - _col(lat1))
    dlmb = F.radians(_col(lon2) - _col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(EARTH_RADIUS_KM) * F.lit(2.0) * F.asin(F.sqrt(a))


def round_half_even(c: str | Column, places: int) -> Column:
    """Rounds like pandas: scale, round half to even, unscale; then clears negative zero."""
    scale = float(10**places)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def pct_half_even(part: str | Column, whole: str | Column, places: int = 2) -> Column:
    """100 x part / whole rounded half to even; null when the whole is 0 or null."""
    w = _col(whole)
    return F.when(w != 0, round_half_even(F.lit(100.0) * _col(part) / w, places))


def pct_half_up(part: str | Column, whole: str | Column) -> Column:
    """100 x part / whole rounded half away from zero to 2 places, computed exactly on integers.

    Mirrors SQL's decimal ROUND: the quotient is formed in integer arithmetic so no binary
    fraction can push a value across the rounding boundary. Null when the whole is 0.
    """
    p, w = _col(part).cast("long"), _col(whole).cast("long")
    num = (F.lit(20000) * p + w).cast("long")
    den = (F.lit(2) * w).cast("long")
    scaled = ((num - F.pmod(num, den)) / den).cast("long")
    return F.when(w != 0, scaled.cast("double") / F.lit(100.0))


def safe_divide(a: str | Column, b: str | Column, default: float | None = 0.0) -> Column:
    """a / b, or ``default`` when b is 0 or either side is null."""
    q = F.try_divide(_col(a).cast("double"), _col(b).cast("double"))
    return q if default is None else F.coalesce(q, F.lit(float(default)))


def clip(c: str | Column, lo: str | Column, hi: str | Column) -> Column:
    """Limits a value to [lo, hi], keeping nulls (least/greatest would turn null into a bound)."""
    x = _col(c)
    return F.when(x.isNull(), x).when(x < _col(lo), _col(lo)).when(x > _col(hi), _col(hi)).otherwise(x)


def rint_long(c: str | Column) -> Column:
    """Rounds half to even and casts to a long, keeping nulls."""
    return F.rint(_col(c)).cast("long")


def with_fit(df: DataFrame, fit: DataFrame, by: str | None = None) -> DataFrame:
    """Adds fitted values to every row: those of the one row of ``fit``, or of the row for the same ``by``.

    ``fit`` is broadcast. It has one row for each population that was fitted, which are few.
    """
    if by is None:
        return df.crossJoin(F.broadcast(fit))
    return df.join(F.broadcast(fit), F.col(by) == F.col("__by"), "left").drop("__by")


def interpolate(lo: Column, hi: Column, frac: Column) -> Column:
    """Linear interpolation between two order statistics, as numpy's linear method computes it."""
    diff = hi - lo
    return F.when(frac >= 0.5, hi - diff * (F.lit(1.0) - frac)).otherwise(lo + diff * frac)
