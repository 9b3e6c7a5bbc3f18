"""The sketch-based analyses stay within their stated error of the exact answers.

Exact values come from DuckDB over the same tables: the sorted non-null values of
each clipped measure, and exact row and distinct-key counts.
"""

import bisect
import os

import pytest

from loyaltylens.plans import quality
from loyaltylens.plans.reference_sql import _EXTRACT

from compare import duck

MEASURES = [
    "session_duration_sec", "flight_base_fare_usd", "hotel_per_room_usd", "page_clicks",
    "flight_seats", "flight_checked_bags", "nights_clean", "hotel_rooms",
]

KEYS = {"sessions": "session_id", "flights": "trip_id", "hotels": "trip_id", "session_feed": "session_id"}


def _rank_ok(sorted_vals, value, p):
    """Whether some 1-based position holding ``value`` lies within 0.001 n + 1 of p n."""
    n = len(sorted_vals)
    first = bisect.bisect_left(sorted_vals, value) + 1
    last = bisect.bisect_right(sorted_vals, value)
    if first > last:
        return False
    slack = 0.001 * n + 1
    return first <= p * n + slack and last >= p * n - slack


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_bounds_within_rank_error(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got = {r.column_name: (r.lower, r.upper) for r in quality.approx_winsor_bounds(spark, data_dir).collect()}
    expected_cols = set()
    for name in MEASURES:
        _, rows = duck(f"WITH {_EXTRACT} SELECT {name}::DOUBLE FROM repaired WHERE {name} IS NOT NULL ORDER BY 1", data_dir)
        vals = [r[0] for r in rows]
        if not vals:
            continue
        expected_cols.add(name)
        lower, upper = got[name]
        assert _rank_ok(vals, lower, 0.01), (name, lower)
        assert _rank_ok(vals, upper, 0.99), (name, upper)
    assert set(got) == expected_cols


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_key_counts_within_five_percent(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got = {r.table_name: (r.rows, r.approx_distinct_keys) for r in quality.approx_key_counts(spark, data_dir).collect()}
    assert set(got) == set(KEYS)
    for table, key in KEYS.items():
        _, rows = duck(f"SELECT COUNT(*), COUNT(DISTINCT {key}) FROM {table}", data_dir)
        n_rows, n_keys = rows[0]
        assert got[table][0] == n_rows, table
        assert abs(got[table][1] - n_keys) <= 0.05 * n_keys, (table, got[table][1], n_keys)
