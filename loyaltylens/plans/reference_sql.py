"""Reference SQL for the deterministic analyses, written for DuckDB over the source tables.

Each constant states independently what one analysis returns, over views named
``sessions``, ``users``, ``flights``, ``hotels`` and ``session_feed``. The test
suite runs them and compares with the Spark results. Shared steps are common
table expressions assembled from the building blocks below.
"""

from __future__ import annotations

from loyaltylens.operators.reports import DEFAULT_RATIONALE, PERK_RATIONALE

# Cohort: scoped rows, per-user counts and the users above seven.
_COHORT = """
scoped AS (
  SELECT * FROM sessions WHERE session_start >= TIMESTAMP '2023-01-04 00:00:00'
),
user_counts AS (
  SELECT user_id, COUNT(*)::BIGINT AS session_count,
         COALESCE(BOOL_OR(flight_booked IS TRUE), FALSE) AS any_flight,
         COALESCE(BOOL_OR(hotel_booked IS TRUE), FALSE) AS any_hotel,
         COALESCE(BOOL_OR(flight_booked IS TRUE OR hotel_booked IS TRUE), FALSE) AS any_booking,
         SUM(CASE WHEN cancellation IS TRUE THEN 1 ELSE 0 END)::BIGINT AS cancellation_sessions,
         MAX(session_start) AS last_session_start
  FROM scoped GROUP BY user_id
),
cohort AS (SELECT * FROM user_counts WHERE session_count > 7)
"""

# The session extract and the repaired, flagged rows.
_EXTRACT = _COHORT + """,
extract AS (
  SELECT s.session_id, s.user_id, s.trip_id, s.session_start, s.session_end,
         date_diff('microsecond', s.session_start, s.session_end) / 1000000.0 AS session_duration_sec,
         s.page_clicks, s.flight_discount, s.hotel_discount, s.flight_discount_amount, s.hotel_discount_amount,
         s.flight_booked, s.hotel_booked, s.cancellation,
         u.birthdate, u.gender, u.married, u.has_children, u.home_country, u.home_city, u.home_airport,
         u.home_airport_lat, u.home_airport_lon, u.sign_up_date,
         f.destination AS flight_destination, f.destination_airport AS flight_destination_airport,
         f.seats AS flight_seats, f.return_flight_booked AS flight_return_flight_booked,
         f.departure_time AS flight_departure_time, f.return_time AS flight_return_time,
         f.checked_bags AS flight_checked_bags, f.trip_airline AS flight_airline,
         f.destination_airport_lat AS flight_destination_airport_lat,
         f.destination_airport_lon AS flight_destination_airport_lon, f.base_fare_usd AS flight_base_fare_usd,
         h.hotel_name, h.nights AS hotel_nights, h.rooms AS hotel_rooms, h.check_in_time AS hotel_check_in_time,
         h.check_out_time AS hotel_check_out_time, h.hotel_per_room_usd
  FROM scoped s
  JOIN (SELECT user_id FROM cohort) c ON c.user_id = s.user_id
  JOIN users u ON u.user_id = s.user_id
  LEFT JOIN flights f ON f.trip_id = s.trip_id
  LEFT JOIN hotels h ON h.trip_id = s.trip_id
),
repaired AS (
  SELECT *,
         CASE WHEN hotel_name IS NOT NULL AND hotel_nights <= 0 THEN
              CASE WHEN date_diff('day', CAST(hotel_check_in_time AS DATE), CAST(hotel_check_out_time AS DATE)) > 0
                   THEN date_diff('day', CAST(hotel_check_in_time AS DATE), CAST(hotel_check_out_time AS DATE)) END
              ELSE hotel_nights END::BIGINT AS nights_clean,
         COALESCE(page_clicks < 2, FALSE) AS low_click_session
  FROM extract
)
"""

_MEASURES = [
    "session_duration_sec", "flight_base_fare_usd", "hotel_per_room_usd", "page_clicks",
    "flight_seats", "flight_checked_bags", "nights_clean", "hotel_rooms",
]
_INT_MEASURES = ["page_clicks", "flight_seats", "flight_checked_bags", "nights_clean", "hotel_rooms"]


def _bounds_select() -> str:
    parts = []
    for c in _MEASURES:
        parts.append(f"quantile_cont({c}::DOUBLE, 0.01) AS lo_{c}, quantile_cont({c}::DOUBLE, 0.99) AS hi_{c}")
    return "bounds AS (SELECT " + ",\n  ".join(parts) + " FROM repaired)"


def _clip(c: str) -> str:
    expr = f"CASE WHEN {c} IS NULL THEN NULL WHEN {c} < lo_{c} THEN lo_{c} WHEN {c} > hi_{c} THEN hi_{c} ELSE {c}::DOUBLE END"
    if c in _INT_MEASURES:
        return f"round_even({expr}, 0)::BIGINT AS w_{c}"
    return f"{expr} AS w_{c}"


# Winsorized rows and the trip rollup.
_TRIPS = _EXTRACT + ",\n" + _bounds_select() + ",\nclipped AS (SELECT r.*, " + ", ".join(_clip(c) for c in _MEASURES) + """
  FROM repaired r CROSS JOIN bounds
),
trips AS (
  SELECT user_id, trip_id,
         COALESCE(MAX(flight_booked), FALSE) AS flight_booked_any,
         COALESCE(MAX(hotel_booked), FALSE) AS hotel_booked_any,
         COALESCE(MAX(flight_discount), FALSE) AS flight_discount_any,
         MAX(flight_discount_amount) AS amount,
         MAX(w_flight_base_fare_usd) AS fare, MAX(w_flight_seats) AS seats, MAX(w_flight_checked_bags) AS bags,
         MAX(flight_destination_airport_lat) AS dlat, MAX(flight_destination_airport_lon) AS dlon,
         MAX(home_airport_lat) AS hlat, MAX(home_airport_lon) AS hlon,
         MAX(w_nights_clean) AS nights, MAX(w_hotel_rooms) AS rooms, MAX(w_hotel_per_room_usd) AS rate,
         MAX(hotel_name) AS hotel_name
  FROM clipped WHERE trip_id IS NOT NULL GROUP BY user_id, trip_id
),
trip_values AS (
  SELECT *,
         6371.0 * 2.0 * asin(sqrt(pow(sin(radians(dlat - hlat) / 2), 2)
             + cos(radians(hlat)) * cos(radians(dlat)) * pow(sin(radians(dlon - hlon) / 2), 2))) AS distance_km,
         CASE WHEN flight_booked_any AND flight_discount_any THEN fare * amount END AS savings_usd,
         rate * rooms::DOUBLE * nights::DOUBLE AS cost
  FROM trips
),
flight_users AS (
  SELECT user_id, COUNT(*)::BIGINT AS flight_trips_count,
         COALESCE(SUM(fare), 0.0) AS total_flight_base_fare_usd,
         COALESCE(SUM(seats), 0)::BIGINT AS seats_sum, COALESCE(SUM(bags), 0)::BIGINT AS checked_bags_sum,
         COUNT(*) FILTER (WHERE flight_discount_any)::BIGINT AS discounted_flight_trips,
         AVG(amount) AS average_flight_discount,
         COALESCE(SUM(distance_km), 0.0) AS total_distance_km, COALESCE(SUM(savings_usd), 0.0) AS total_savings_usd
  FROM trip_values WHERE flight_booked_any GROUP BY user_id
),
discount_users AS (
  SELECT *, COALESCE(discounted_flight_trips::DOUBLE / NULLIF(flight_trips_count, 0), 0.0) AS discount_flight_proportion,
         COALESCE(total_savings_usd / NULLIF(total_distance_km, 0.0), 0.0) AS ads
  FROM flight_users
),
ads_range AS (SELECT MIN(ads) AS mn, MAX(ads) AS mx FROM discount_users),
ratio_users AS (
  SELECT d.*, CASE WHEN mx > mn THEN (ads - mn) / (mx - mn) ELSE 0.0 END AS scaled_ads
  FROM discount_users d CROSS JOIN ads_range
),
hotel_users AS (
  SELECT user_id, COUNT(*)::BIGINT AS hotel_trips_count, COALESCE(SUM(cost), 0.0) AS total_hotel_cost_est_usd,
         quantile_cont(nights::DOUBLE, 0.5) AS median_hotel_nights, quantile_cont(rate, 0.5) AS median_hotel_rate
  FROM trip_values WHERE hotel_name IS NOT NULL GROUP BY user_id
),
session_users AS (
  SELECT user_id,
         quantile_cont(w_session_duration_sec, 0.5) AS median_session_duration_sec,
         quantile_cont(w_page_clicks::DOUBLE, 0.5) AS median_page_clicks,
         round_even(100.0 * AVG(CASE WHEN cancellation IS TRUE THEN 1.0 ELSE 0.0 END), 2) AS pct_cancellation_sessions,
         MAX(has_children) AS has_children
  FROM clipped GROUP BY user_id
)
"""

# Score inputs per cohort user and the five ungated and gated scores.
_SCORES = _TRIPS + """,
inputs AS (
  SELECT c.user_id,
         COALESCE(s.pct_cancellation_sessions, 0.0) AS pc, COALESCE(s.median_session_duration_sec, 0.0) AS sd,
         COALESCE(s.median_page_clicks, 0.0) AS mc,
         COALESCE(r.discount_flight_proportion, 0.0) AS dp, COALESCE(r.average_flight_discount, 0.0) AS ad,
         COALESCE(r.scaled_ads, 0.0) AS sa,
         COALESCE(r.discount_flight_proportion * COALESCE(r.average_flight_discount, 0.0) * r.scaled_ads, 0.0) AS bi,
         COALESCE(h.hotel_trips_count, 0)::DOUBLE AS ht, COALESCE(h.median_hotel_nights, 0.0) AS hn,
         CASE WHEN COALESCE(h.hotel_trips_count, 0) > 0 THEN h.median_hotel_rate ELSE 0.0 END AS hr,
         CASE WHEN COALESCE(r.seats_sum, 0) > 0 THEN r.checked_bags_sum::DOUBLE / r.seats_sum ELSE 0.0 END AS bs,
         COALESCE(r.seats_sum, 0)::DOUBLE AS ss,
         CASE WHEN s.has_children IS TRUE THEN 1.0 ELSE 0.0 END AS hc,
         COALESCE(r.flight_trips_count, 0) AS ft
  FROM cohort c
  LEFT JOIN session_users s ON s.user_id = c.user_id
  LEFT JOIN ratio_users r ON r.user_id = c.user_id
  LEFT JOIN hotel_users h ON h.user_id = c.user_id
),
ranges AS (
  SELECT MIN(pc) pc0, MAX(pc) pc1, MIN(sd) sd0, MAX(sd) sd1, MIN(mc) mc0, MAX(mc) mc1, MIN(dp) dp0, MAX(dp) dp1,
         MIN(ad) ad0, MAX(ad) ad1, MIN(sa) sa0, MAX(sa) sa1, MIN(bi) bi0, MAX(bi) bi1, MIN(ht) ht0, MAX(ht) ht1,
         MIN(hn) hn0, MAX(hn) hn1, MIN(hr) hr0, MAX(hr) hr1, MIN(bs) bs0, MAX(bs) bs1, MIN(ss) ss0, MAX(ss) ss1,
         MIN(hc) hc0, MAX(hc) hc1
  FROM inputs
),
normed AS (
  SELECT i.user_id, i.pc AS pct_cancellation_sessions, i.ft AS flight_trips_count, i.ht AS hotel_trips_count, i.ss AS seats_sum,
         CASE WHEN pc1 > pc0 THEN (pc - pc0) / (pc1 - pc0) ELSE 0.0 END AS n_pc,
         CASE WHEN sd1 > sd0 THEN (sd - sd0) / (sd1 - sd0) ELSE 0.0 END AS n_sd,
         CASE WHEN mc1 > mc0 THEN (mc - mc0) / (mc1 - mc0) ELSE 0.0 END AS n_mc,
         CASE WHEN dp1 > dp0 THEN (dp - dp0) / (dp1 - dp0) ELSE 0.0 END AS n_dp,
         CASE WHEN ad1 > ad0 THEN (ad - ad0) / (ad1 - ad0) ELSE 0.0 END AS n_ad,
         CASE WHEN sa1 > sa0 THEN (sa - sa0) / (sa1 - sa0) ELSE 0.0 END AS n_sa,
         CASE WHEN bi1 > bi0 THEN (bi - bi0) / (bi1 - bi0) ELSE 0.0 END AS n_bi,
         CASE WHEN ht1 > ht0 THEN (ht - ht0) / (ht1 - ht0) ELSE 0.0 END AS n_ht,
         CASE WHEN hn1 > hn0 THEN (hn - hn0) / (hn1 - hn0) ELSE 0.0 END AS n_hn,
         CASE WHEN hr1 > hr0 THEN (hr - hr0) / (hr1 - hr0) ELSE 0.0 END AS n_hr,
         CASE WHEN bs1 > bs0 THEN (bs - bs0) / (bs1 - bs0) ELSE 0.0 END AS n_bs,
         CASE WHEN ss1 > ss0 THEN (ss - ss0) / (ss1 - ss0) ELSE 0.0 END AS n_ss,
         CASE WHEN hc1 > hc0 THEN (hc - hc0) / (hc1 - hc0) ELSE 0.0 END AS n_hc
  FROM inputs i CROSS JOIN ranges
),
scores AS (
  SELECT user_id, pct_cancellation_sessions, flight_trips_count, hotel_trips_count, seats_sum,
         0.6::DOUBLE * n_pc + 0.2::DOUBLE * n_sd + 0.2::DOUBLE * n_mc AS no_cancellation_fees,
         0.35::DOUBLE * n_dp + 0.25::DOUBLE * n_ad + 0.2::DOUBLE * n_sa + 0.2::DOUBLE * n_bi AS exclusive_discounts,
         0.45::DOUBLE * n_ht + 0.35::DOUBLE * n_hn + 0.2::DOUBLE * n_hr AS free_hotel_meal,
         0.35::DOUBLE * n_ht + 0.25::DOUBLE * n_hn + 0.25::DOUBLE * (1.0 - n_hr) + 0.15::DOUBLE * n_bi
             AS one_night_free_hotel_with_flight,
         0.45::DOUBLE * n_bs + 0.3::DOUBLE * n_ss + 0.25::DOUBLE * n_hc AS free_checked_bag
  FROM normed
),
gated AS (
  SELECT user_id,
         CASE WHEN pct_cancellation_sessions > 0 THEN no_cancellation_fees ELSE 0.0 END AS no_cancellation_fees,
         CASE WHEN flight_trips_count > 0 THEN exclusive_discounts ELSE 0.0 END AS exclusive_discounts,
         CASE WHEN hotel_trips_count > 0 THEN free_hotel_meal ELSE 0.0 END AS free_hotel_meal,
         CASE WHEN hotel_trips_count > 0 THEN one_night_free_hotel_with_flight ELSE 0.0 END AS one_night_free_hotel_with_flight,
         CASE WHEN flight_trips_count > 0 AND seats_sum > 0 THEN free_checked_bag ELSE 0.0 END AS free_checked_bag
  FROM scores
)
"""


def _choice(t: str) -> str:
    best = (
        f"greatest({t}.no_cancellation_fees, {t}.exclusive_discounts, {t}.free_hotel_meal, "
        f"{t}.one_night_free_hotel_with_flight, {t}.free_checked_bag)"
    )
    perks = ["no_cancellation_fees", "exclusive_discounts", "free_hotel_meal", "one_night_free_hotel_with_flight", "free_checked_bag"]
    return "CASE " + " ".join(f"WHEN {t}.{p} = {best} THEN '{p}'" for p in perks) + " END"


_ASSIGNED = _SCORES + f""",
assigned AS (
  SELECT s.user_id, {_choice('s')} AS assigned_perk, {_choice('g')} AS assigned_perk_final
  FROM scores s JOIN gated g ON g.user_id = s.user_id
)
"""


def _pct_up(part: str, whole: str) -> str:
    return f"CASE WHEN {whole} <> 0 THEN ((20000 * {part} + {whole}) // (2 * {whole})) / 100.0 END"


def _pct_even(part: str, whole: str) -> str:
    return f"CASE WHEN {whole} <> 0 THEN round_even(100.0 * {part} / {whole}, 2) END"


ACTIVE_COHORT_SQL = f"WITH {_COHORT} SELECT user_id, session_count FROM cohort"

COHORT_SIZE_STATS_SQL = f"""WITH {_COHORT}
SELECT COUNT(*)::BIGINT AS cohort_users, MIN(session_count) AS min_sessions,
       quantile_cont(session_count::DOUBLE, 0.5) AS median_sessions,
       quantile_cont(session_count::DOUBLE, 0.75) AS p75_sessions, MAX(session_count) AS max_sessions
FROM cohort"""

COHORT_BOOKING_RATES_SQL = f"""WITH {_COHORT},
t AS (SELECT COUNT(*)::BIGINT AS n, SUM(any_booking::INT)::BIGINT AS b, SUM(any_flight::INT)::BIGINT AS f,
             SUM(any_hotel::INT)::BIGINT AS h FROM cohort)
SELECT n AS cohort_users, b AS users_with_any_booking, {_pct_up('b', 'n')} AS pct_users_with_any_booking,
       f AS users_with_flight_booking, h AS users_with_hotel_booking FROM t"""

COHORT_CANCELLATION_SHARE_SQL = f"""WITH {_COHORT},
t AS (SELECT SUM(session_count)::BIGINT AS s, SUM(cancellation_sessions)::BIGINT AS c, COUNT(*)::BIGINT AS n,
             COUNT(*) FILTER (WHERE cancellation_sessions > 0)::BIGINT AS u FROM cohort)
SELECT s AS cohort_sessions, c AS cancellation_sessions, {_pct_up('c', 's')} AS pct_cancellation_sessions,
       n AS cohort_users, u AS users_with_any_cancellation, {_pct_up('u', 'n')} AS pct_users_with_any_cancellation FROM t"""

COHORT_DEFINITION_COMPARE_SQL = f"""WITH {_COHORT}
SELECT COUNT(*)::BIGINT AS baseline_users, COUNT(*) FILTER (WHERE any_booking)::BIGINT AS booking_users FROM cohort"""

COHORT_THRESHOLD_SWEEP_SQL = f"""WITH {_COHORT},
t AS (SELECT th AS min_sessions, COUNT(*)::BIGINT AS users, COUNT(*) FILTER (WHERE any_booking)::BIGINT AS booked_users
      FROM user_counts JOIN (VALUES (3), (5), (7), (10)) v(th) ON session_count > th GROUP BY th)
SELECT min_sessions::BIGINT AS min_sessions, users, booked_users, {_pct_up('booked_users', 'users')} AS pct_booked
FROM t ORDER BY min_sessions"""

COHORT_ACTIVITY_BY_MONTH_SQL = f"""WITH {_COHORT}
SELECT date_trunc('month', s.session_start)::DATE AS month, COUNT(*)::BIGINT AS sessions,
       COUNT(DISTINCT s.user_id)::BIGINT AS active_users,
       COUNT(*) FILTER (WHERE s.flight_booked IS TRUE)::BIGINT AS flight_booked_sessions,
       COUNT(*) FILTER (WHERE s.hotel_booked IS TRUE)::BIGINT AS hotel_booked_sessions,
       COUNT(*) FILTER (WHERE s.cancellation IS TRUE)::BIGINT AS cancellation_sessions
FROM scoped s JOIN cohort c ON c.user_id = s.user_id
GROUP BY 1"""

COHORT_SESSION_EXTRACT_SQL = f"WITH {_EXTRACT} SELECT * FROM extract"

SCAN_SOURCES_SQL = """
WITH trip_ids AS (SELECT DISTINCT trip_id FROM sessions WHERE trip_id IS NOT NULL)
SELECT 'sessions' AS table_name, COUNT(*)::BIGINT AS rows, COUNT(*) FILTER (WHERE session_id IS NULL)::BIGINT AS null_keys,
       (SELECT COUNT(*) FROM sessions s WHERE NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = s.user_id))::BIGINT AS orphan_refs
FROM sessions
UNION ALL
SELECT 'users', COUNT(*), COUNT(*) FILTER (WHERE user_id IS NULL), 0 FROM users
UNION ALL
SELECT 'flights', COUNT(*), COUNT(*) FILTER (WHERE trip_id IS NULL),
       (SELECT COUNT(*) FROM flights f WHERE NOT EXISTS (SELECT 1 FROM trip_ids t WHERE t.trip_id = f.trip_id))
FROM flights
UNION ALL
SELECT 'hotels', COUNT(*), COUNT(*) FILTER (WHERE trip_id IS NULL),
       (SELECT COUNT(*) FROM hotels h WHERE NOT EXISTS (SELECT 1 FROM trip_ids t WHERE t.trip_id = h.trip_id))
FROM hotels"""

SESSION_KEY_COUNTS_SQL = """
SELECT 'sessions' AS table_name, COUNT(*)::BIGINT AS rows, COUNT(DISTINCT session_id)::BIGINT AS distinct_keys,
       (COUNT(*) - COUNT(DISTINCT session_id) - MAX(CASE WHEN session_id IS NULL THEN 1 ELSE 0 END))::BIGINT AS repeated_rows
FROM sessions
UNION ALL SELECT 'flights', COUNT(*), COUNT(DISTINCT trip_id),
       COUNT(*) - COUNT(DISTINCT trip_id) - MAX(CASE WHEN trip_id IS NULL THEN 1 ELSE 0 END) FROM flights
UNION ALL SELECT 'hotels', COUNT(*), COUNT(DISTINCT trip_id),
       COUNT(*) - COUNT(DISTINCT trip_id) - MAX(CASE WHEN trip_id IS NULL THEN 1 ELSE 0 END) FROM hotels
UNION ALL SELECT 'users', COUNT(*), COUNT(DISTINCT user_id),
       COUNT(*) - COUNT(DISTINCT user_id) - MAX(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END) FROM users"""

NIGHTS_REPAIR_SQL = """
SELECT trip_id, nights,
       CASE WHEN nights <= 0 THEN
            CASE WHEN date_diff('day', CAST(check_in_time AS DATE), CAST(check_out_time AS DATE)) > 0
                 THEN date_diff('day', CAST(check_in_time AS DATE), CAST(check_out_time AS DATE)) END
            ELSE nights END::BIGINT AS nights_clean
FROM hotels"""

NIGHTS_REPAIR_QC_SQL = f"""WITH {_EXTRACT},
t AS (SELECT COUNT(*) AS n,
             COUNT(*) FILTER (WHERE hotel_name IS NOT NULL AND hotel_nights <= 0) AS a,
             COUNT(*) FILTER (WHERE hotel_name IS NOT NULL AND hotel_nights <= 0 AND nights_clean IS NOT NULL) AS f,
             COUNT(*) FILTER (WHERE hotel_name IS NOT NULL AND nights_clean <= 0) AS r FROM repaired)
SELECT 'anomalies_before' AS measure, a::BIGINT AS count, {_pct_even('a', 'n')} AS pct FROM t
UNION ALL SELECT 'fixed', f::BIGINT, {_pct_even('f', 'n')} FROM t
UNION ALL SELECT 'remaining', r::BIGINT, {_pct_even('r', 'n')} FROM t"""

SESSION_QUALITY_FLAGS_SQL = f"""WITH {_EXTRACT}
SELECT session_id,
       COALESCE(flight_booked IS TRUE AND flight_base_fare_usd IS NULL, FALSE) AS flight_price_missing_when_booked,
       COALESCE(hotel_booked IS TRUE AND hotel_per_room_usd IS NULL, FALSE) AS hotel_price_missing_when_booked,
       low_click_session
FROM repaired"""

WINSOR_BOUNDS_SQL = f"WITH {_EXTRACT}, {_bounds_select()}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, lo_{c} AS lower, hi_{c} AS upper FROM bounds" for c in _MEASURES
)

WINSOR_REPORT_SQL = f"WITH {_EXTRACT}, {_bounds_select()}\n" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, lo_{c} AS lower, hi_{c} AS upper, COUNT({c})::BIGINT AS non_null,
       COUNT(*) FILTER (WHERE {c} < lo_{c})::BIGINT AS capped_low, COUNT(*) FILTER (WHERE {c} > hi_{c})::BIGINT AS capped_high,
       {_pct_even(f"(COUNT(*) FILTER (WHERE {c} < lo_{c}) + COUNT(*) FILTER (WHERE {c} > hi_{c}))", f"COUNT({c})")} AS pct_capped
FROM repaired CROSS JOIN bounds GROUP BY lo_{c}, hi_{c}"""
    for c in _MEASURES
)

OUTLIER_COMPARISON_SQL = f"WITH {_EXTRACT},\nq AS (\n" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, COUNT({c})::BIGINT AS non_null,
       quantile_cont({c}::DOUBLE, 0.01) AS q01, quantile_cont({c}::DOUBLE, 0.99) AS q99,
       quantile_cont({c}::DOUBLE, 0.25) AS q25, quantile_cont({c}::DOUBLE, 0.75) AS q75
FROM repaired"""
    for c in _MEASURES
) + """),
b AS (SELECT *, q75 - q25 AS iqr, q25 - 1.5 * (q75 - q25) AS iqr_low, q75 + 1.5 * (q75 - q25) AS iqr_high FROM q),
v AS (""" + "\nUNION ALL\n".join(f"SELECT '{c}' AS column_name, {c}::DOUBLE AS x FROM repaired" for c in _MEASURES) + f"""),
c AS (SELECT b.column_name,
             COUNT(*) FILTER (WHERE x < q01 OR x > q99) AS op,
             COUNT(*) FILTER (WHERE x < iqr_low OR x > iqr_high) AS oi
      FROM v JOIN b ON b.column_name = v.column_name GROUP BY b.column_name)
SELECT b.column_name, non_null, q01, q99, q25, q75, iqr, iqr_low, iqr_high,
       {_pct_even('op', 'non_null')} AS pct_outside_pct, {_pct_even('oi', 'non_null')} AS pct_outside_iqr
FROM b JOIN c ON c.column_name = b.column_name WHERE non_null > 0
ORDER BY pct_outside_iqr DESC, column_name"""

HOTEL_NIGHTS_QC_SQL = f"""WITH {_EXTRACT},
t AS (SELECT COUNT(*) AS n, COUNT(hotel_name) AS w,
             COUNT(*) FILTER (WHERE hotel_name IS NOT NULL AND hotel_nights IS NULL) AS nn,
             COUNT(*) FILTER (WHERE hotel_name IS NOT NULL AND hotel_nights = 0) AS nz,
             COUNT(*) FILTER (WHERE hotel_name IS NOT NULL AND hotel_nights < 0) AS ng FROM extract)
SELECT 'all_rows' AS measure, n::BIGINT AS count, {_pct_even('n', 'n')} AS pct FROM t
UNION ALL SELECT 'with_hotel', w::BIGINT, {_pct_even('w', 'n')} FROM t
UNION ALL SELECT 'without_hotel', (n - w)::BIGINT, {_pct_even('(n - w)', 'n')} FROM t
UNION ALL SELECT 'nights_null', nn::BIGINT, {_pct_even('nn', 'n')} FROM t
UNION ALL SELECT 'nights_zero', nz::BIGINT, {_pct_even('nz', 'n')} FROM t
UNION ALL SELECT 'nights_negative', ng::BIGINT, {_pct_even('ng', 'n')} FROM t"""

BOOKING_PRICE_QC_SQL = f"""WITH {_EXTRACT},
t AS (SELECT COUNT(*) FILTER (WHERE flight_booked IS TRUE) AS fb,
             COUNT(*) FILTER (WHERE flight_booked IS TRUE AND flight_base_fare_usd IS NULL) AS fm,
             COUNT(*) FILTER (WHERE hotel_booked IS TRUE) AS hb,
             COUNT(*) FILTER (WHERE hotel_booked IS TRUE AND hotel_per_room_usd IS NULL) AS hm FROM extract)
SELECT 'flight' AS kind, fb::BIGINT AS booked, fm::BIGINT AS missing_price, {_pct_even('fm', 'greatest(fb, 1)')} AS pct_missing FROM t
UNION ALL SELECT 'hotel', hb::BIGINT, hm::BIGINT, {_pct_even('hm', 'greatest(hb, 1)')} FROM t"""

PAGE_CLICKS_QC_SQL = f"""WITH {_EXTRACT}
SELECT MIN(page_clicks) AS min_clicks, COUNT(*) FILTER (WHERE page_clicks < 2)::BIGINT AS low_click_rows,
       {_pct_even('COUNT(*) FILTER (WHERE page_clicks < 2)', 'COUNT(*)')} AS pct_low_click
FROM extract"""

_PROFILES = _COHORT + """,
profiles AS (
  SELECT c.user_id, c.session_count,
         floor(date_diff('microsecond', CAST(u.sign_up_date AS TIMESTAMP), c.last_session_start) / 86400000000.0)::BIGINT AS tenure_days,
         round_even(floor(date_diff('microsecond', CAST(u.birthdate AS TIMESTAMP), c.last_session_start) / 86400000000.0) / 365.25, 1) AS age_years,
         u.home_country, u.home_city, u.gender
  FROM cohort c JOIN users u ON u.user_id = c.user_id
)
"""

TENURE_AGE_SQL = f"WITH {_PROFILES} SELECT user_id, tenure_days, age_years FROM profiles"

USER_PLAUSIBILITY_QC_SQL = f"""WITH {_PROFILES}
SELECT MIN(age_years) AS age_min, MAX(age_years) AS age_max,
       COUNT(*) FILTER (WHERE age_years < 13 OR age_years > 100)::BIGINT AS ages_outside,
       MIN(tenure_days) AS tenure_min, MAX(tenure_days) AS tenure_max,
       COUNT(*) FILTER (WHERE tenure_days < 0)::BIGINT AS tenure_negative,
       MIN(session_count) AS sessions_min, quantile_cont(session_count::DOUBLE, 0.5) AS sessions_median,
       MAX(session_count) AS sessions_max
FROM profiles"""

USER_SESSION_FEATURES_SQL = f"""WITH {_TRIPS}
SELECT user_id, COUNT(*)::BIGINT AS sessions_count, MIN(session_start) AS first_session_start,
       MAX(session_start) AS last_session_start,
       quantile_cont(w_session_duration_sec, 0.5) AS median_session_duration_sec,
       quantile_cont(w_page_clicks::DOUBLE, 0.5) AS median_page_clicks,
       round_even(100.0 * AVG(CASE WHEN cancellation IS TRUE THEN 1.0 ELSE 0.0 END), 2) AS pct_cancellation_sessions,
       round_even(100.0 * AVG(CASE WHEN page_clicks < 2 THEN 1.0 ELSE 0.0 END), 2) AS pct_low_click_sessions,
       round_even(100.0 * AVG(CASE WHEN flight_discount IS TRUE THEN 1.0 ELSE 0.0 END), 2) AS pct_sessions_flight_discount_offered,
       round_even(100.0 * AVG(CASE WHEN hotel_discount IS TRUE THEN 1.0 ELSE 0.0 END), 2) AS pct_sessions_hotel_discount_offered
FROM clipped GROUP BY user_id"""

USER_FLIGHT_FEATURES_SQL = f"""WITH {_TRIPS}
SELECT user_id, flight_trips_count, total_flight_base_fare_usd, seats_sum, checked_bags_sum, discounted_flight_trips,
       average_flight_discount FROM flight_users"""

USER_HOTEL_FEATURES_SQL = f"WITH {_TRIPS} SELECT * FROM hotel_users"

USER_STATIC_ATTRIBUTES_SQL = f"""WITH {_EXTRACT}
SELECT user_id, MAX(birthdate) AS birthdate, MAX(gender) AS gender, MAX(married) AS married,
       MAX(has_children) AS has_children, MAX(home_country) AS home_country, MAX(home_city) AS home_city,
       MAX(home_airport) AS home_airport, MAX(sign_up_date) AS sign_up_date
FROM extract GROUP BY user_id"""

TRIP_DISTANCE_SAVINGS_SQL = f"WITH {_TRIPS} SELECT user_id, trip_id, distance_km, savings_usd FROM trip_values WHERE flight_booked_any"

BAGS_PER_SEAT_SQL = f"""WITH {_TRIPS}
SELECT user_id, CASE WHEN seats_sum > 0 THEN checked_bags_sum::DOUBLE / seats_sum ELSE 0.0 END AS bags_per_seat FROM flight_users"""

DISCOUNT_RATIOS_SQL = f"""WITH {_TRIPS}
SELECT user_id, discount_flight_proportion, total_distance_km, total_savings_usd, ads AS ADS_per_km,
       scaled_ads AS scaled_ADS_per_km,
       discount_flight_proportion * COALESCE(average_flight_discount, 0.0) * scaled_ads AS bargain_index
FROM ratio_users"""

UNIT_RANGE_QC_SQL = f"""WITH {_TRIPS}
SELECT 'discount_flight_proportion' AS column_name, COUNT(discount_flight_proportion)::BIGINT AS non_null,
       COUNT(*) FILTER (WHERE discount_flight_proportion < 0 OR discount_flight_proportion > 1)::BIGINT AS outside FROM ratio_users
UNION ALL SELECT 'average_flight_discount', COUNT(average_flight_discount),
       COUNT(*) FILTER (WHERE average_flight_discount < 0 OR average_flight_discount > 1) FROM ratio_users
UNION ALL SELECT 'scaled_ADS_per_km', COUNT(scaled_ads), COUNT(*) FILTER (WHERE scaled_ads < 0 OR scaled_ads > 1) FROM ratio_users"""

SPEND_DISTRIBUTION_SQL = f"""WITH {_TRIPS},
spend AS (
  SELECT COALESCE(f.total_flight_base_fare_usd, 0.0) AS fl, COALESCE(h.total_hotel_cost_est_usd, 0.0) AS ho
  FROM cohort c LEFT JOIN flight_users f ON f.user_id = c.user_id LEFT JOIN hotel_users h ON h.user_id = c.user_id
),
v AS (SELECT 'total_flight_base_fare_usd' AS column_name, fl AS x FROM spend
      UNION ALL SELECT 'total_hotel_cost_est_usd', ho FROM spend
      UNION ALL SELECT 'total_travel_spend_est_usd', fl + ho FROM spend)
SELECT column_name, MIN(x) AS min, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.95) AS p95,
       quantile_cont(x, 0.99) AS p99, MAX(x) AS max, {_pct_even('COUNT(*) FILTER (WHERE x = 0)', 'COUNT(*)')} AS pct_zero
FROM v GROUP BY column_name"""

CLEANED_SESSION_TABLE_SQL = f"""WITH {_TRIPS}
SELECT * EXCLUDE (nights_clean, low_click_session, {", ".join("w_" + c for c in _MEASURES)}),
       date_diff('day', CAST(hotel_check_in_time AS DATE), CAST(hotel_check_out_time AS DATE))::BIGINT AS hotel_nights_inferred,
       nights_clean AS hotel_nights_clean,
       COALESCE(flight_booked, FALSE) AND flight_base_fare_usd IS NULL AS flight_price_missing_when_booked,
       COALESCE(hotel_booked, FALSE) AND hotel_per_room_usd IS NULL AS hotel_price_missing_when_booked,
       low_click_session,
       w_session_duration_sec AS session_duration_sec_winsor, w_page_clicks AS page_clicks_winsor,
       w_flight_base_fare_usd AS flight_base_fare_usd_winsor, w_hotel_per_room_usd AS hotel_per_room_usd_winsor,
       w_flight_seats AS flight_seats_winsor, w_flight_checked_bags AS flight_checked_bags_winsor,
       w_nights_clean AS hotel_nights_clean_winsor, w_hotel_rooms AS hotel_rooms_winsor
FROM clipped"""

TRIP_ROLLUP_SQL = f"""WITH {_TRIPS},
rollup AS (
  SELECT user_id, trip_id, MIN(session_start) AS trip_first_session,
         COALESCE(MAX(flight_booked), FALSE) AS flight_booked_any, COALESCE(MAX(hotel_booked), FALSE) AS hotel_booked_any,
         COALESCE(MAX(flight_discount), FALSE) AS flight_discount_any, MAX(hotel_discount) AS hotel_discount_any,
         MAX(flight_discount_amount) AS fda, MAX(hotel_discount_amount) AS hda, MAX(w_flight_base_fare_usd) AS fare,
         MAX(w_flight_seats) AS seats, MAX(w_flight_checked_bags) AS bags, MAX(flight_return_flight_booked) AS ret,
         MAX(flight_destination_airport_lat) AS dlat, MAX(flight_destination_airport_lon) AS dlon,
         MAX(home_airport_lat) AS hlat, MAX(home_airport_lon) AS hlon, MAX(w_nights_clean) AS nights,
         MAX(w_hotel_rooms) AS rooms, MAX(w_hotel_per_room_usd) AS rate, MAX(hotel_name) AS hotel_name
  FROM clipped WHERE trip_id IS NOT NULL GROUP BY user_id, trip_id
)
SELECT user_id, trip_id, trip_first_session, flight_booked_any, hotel_booked_any, flight_discount_any, hotel_discount_any,
       fda AS flight_discount_amount_trip, hda AS hotel_discount_amount_trip, fare AS flight_base_fare_usd_trip,
       seats AS flight_seats_trip, bags AS flight_checked_bags_trip, ret AS flight_return_trip,
       dlat AS dest_lat, dlon AS dest_lon, hlat AS home_lat, hlon AS home_lon, nights AS hotel_nights_trip,
       rooms AS hotel_rooms_trip, rate AS hotel_rate_trip, hotel_name AS hotel_name_trip,
       6371.0 * 2.0 * asin(sqrt(pow(sin(radians(dlat - hlat) / 2), 2)
           + cos(radians(hlat)) * cos(radians(dlat)) * pow(sin(radians(dlon - hlon) / 2), 2))) AS flight_distance_km,
       CASE WHEN flight_booked_any AND flight_discount_any THEN fare * fda END AS flight_savings_usd,
       rate * rooms::DOUBLE * nights::DOUBLE AS hotel_cost_est_usd
FROM rollup"""

# Flight metrics zero-filled for users without flights, hotel medians for users without hotels.
_IMPUTED_FLIGHT = [
    "discount_flight_proportion", "average_flight_discount", "ADS_per_km", "scaled_ADS_per_km", "bargain_index",
    "total_distance_km", "total_savings_usd", "seats_sum", "checked_bags_sum", "discounted_flight_trips",
]
_IMPUTED_HOTEL = ["median_hotel_nights", "median_hotel_rate"]
_IMPUTED_COUNTS = ["flight_trips_count", "hotel_trips_count"]


def _imputed(c: str) -> str:
    if c in ("average_flight_discount", "median_hotel_nights") or c in _IMPUTED_COUNTS:
        return f"COALESCE({c}, 0) AS {c}"
    gate = "flight_trips_count" if c in _IMPUTED_FLIGHT else "hotel_trips_count"
    return f"CASE WHEN COALESCE({gate}, 0) = 0 THEN COALESCE({c}, 0) ELSE {c} END AS {c}"


FEATURE_MISSING_COUNTS_SQL = f"""WITH {_TRIPS},
before AS (
  SELECT c.user_id, r.discount_flight_proportion, r.average_flight_discount, r.ads AS ADS_per_km,
         r.scaled_ads AS scaled_ADS_per_km,
         r.discount_flight_proportion * COALESCE(r.average_flight_discount, 0.0) * r.scaled_ads AS bargain_index,
         r.total_distance_km, r.total_savings_usd, r.seats_sum, r.checked_bags_sum, r.discounted_flight_trips,
         h.median_hotel_nights, h.median_hotel_rate, r.flight_trips_count, h.hotel_trips_count
  FROM cohort c LEFT JOIN ratio_users r ON r.user_id = c.user_id LEFT JOIN hotel_users h ON h.user_id = c.user_id
),
after AS (SELECT {", ".join(_imputed(c) for c in _IMPUTED_FLIGHT + _IMPUTED_HOTEL + _IMPUTED_COUNTS)} FROM before)
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, (SELECT COUNT(*) FROM before WHERE {c} IS NULL)::BIGINT AS nulls_before, "
    f"(SELECT COUNT(*) FROM after WHERE {c} IS NULL)::BIGINT AS nulls_after"
    for c in _IMPUTED_FLIGHT + _IMPUTED_HOTEL + _IMPUTED_COUNTS
)

# The per-user feature table with its imputation rules.
_FEATURE_CTES = """,
sess AS (
  SELECT user_id, COUNT(*)::BIGINT AS sessions_count, MIN(session_start) AS first_session_start,
         MAX(session_start) AS last_session_start,
         quantile_cont(w_session_duration_sec, 0.5) AS median_session_duration_sec,
         quantile_cont(w_page_clicks::DOUBLE, 0.5) AS median_page_clicks,
         round_even(100.0 * AVG(CASE WHEN cancellation IS TRUE THEN 1.0 ELSE 0.0 END), 2) AS pct_cancellation_sessions,
         round_even(100.0 * AVG(CASE WHEN page_clicks < 2 THEN 1.0 ELSE 0.0 END), 2) AS pct_low_click_sessions,
         round_even(100.0 * AVG(CASE WHEN flight_discount IS TRUE THEN 1.0 ELSE 0.0 END), 2) AS pct_sessions_flight_discount_offered,
         round_even(100.0 * AVG(CASE WHEN hotel_discount IS TRUE THEN 1.0 ELSE 0.0 END), 2) AS pct_sessions_hotel_discount_offered
  FROM clipped GROUP BY user_id
),
features AS (
  SELECT s.user_id, u.birthdate, u.gender, u.married, u.has_children, u.home_country, u.home_city, u.home_airport,
         u.sign_up_date, s.sessions_count, s.first_session_start, s.last_session_start, s.median_session_duration_sec,
         s.median_page_clicks, s.pct_cancellation_sessions, s.pct_low_click_sessions,
         s.pct_sessions_flight_discount_offered, s.pct_sessions_hotel_discount_offered,
         COALESCE(r.flight_trips_count, 0)::BIGINT AS flight_trips_count,
         COALESCE(r.total_flight_base_fare_usd, 0.0) AS total_flight_base_fare_usd,
         COALESCE(r.seats_sum, 0)::BIGINT AS seats_sum, COALESCE(r.checked_bags_sum, 0)::BIGINT AS checked_bags_sum,
         COALESCE(r.discounted_flight_trips, 0)::BIGINT AS discounted_flight_trips,
         COALESCE(r.average_flight_discount, 0.0) AS average_flight_discount,
         COALESCE(r.total_distance_km, 0.0) AS total_distance_km, COALESCE(r.total_savings_usd, 0.0) AS total_savings_usd,
         COALESCE(r.discount_flight_proportion, 0.0) AS discount_flight_proportion, COALESCE(r.ads, 0.0) AS ADS_per_km,
         COALESCE(r.scaled_ads, 0.0) AS scaled_ADS_per_km,
         COALESCE(r.discount_flight_proportion * COALESCE(r.average_flight_discount, 0.0) * r.scaled_ads, 0.0) AS bargain_index,
         COALESCE(h.hotel_trips_count, 0)::BIGINT AS hotel_trips_count,
         COALESCE(h.total_hotel_cost_est_usd, 0.0) AS total_hotel_cost_est_usd,
         COALESCE(h.median_hotel_nights, 0.0) AS median_hotel_nights,
         CASE WHEN h.user_id IS NULL THEN 0.0 ELSE h.median_hotel_rate END AS median_hotel_rate,
         floor(date_diff('microsecond', CAST(u.sign_up_date AS TIMESTAMP), s.last_session_start) / 86400000000.0)::BIGINT AS tenure_days,
         round_even(floor(date_diff('microsecond', CAST(u.birthdate AS TIMESTAMP), s.last_session_start) / 86400000000.0) / 365.25, 1) AS age_years,
         COALESCE(r.total_flight_base_fare_usd, 0.0) + COALESCE(h.total_hotel_cost_est_usd, 0.0) AS total_travel_spend_est_usd
  FROM sess s JOIN users u ON u.user_id = s.user_id
  LEFT JOIN ratio_users r ON r.user_id = s.user_id LEFT JOIN hotel_users h ON h.user_id = s.user_id
)
"""
_FEATURES = _TRIPS + _FEATURE_CTES

USER_FEATURE_TABLE_SQL = f"WITH {_FEATURES} SELECT * FROM features"

# Standardized features: set A, then spend, volume and tenure (set B).
_SET_B = [
    "discount_flight_proportion", "average_flight_discount", "scaled_ADS_per_km", "bargain_index",
    "hotel_trips_count", "median_hotel_nights", "median_hotel_rate", "total_hotel_cost_est_usd",
    "median_session_duration_sec", "median_page_clicks", "pct_cancellation_sessions", "checked_bags_sum",
    "seats_sum", "total_flight_base_fare_usd", "total_travel_spend_est_usd", "flight_trips_count", "total_distance_km",
    "tenure_days", "sessions_count",
]
_SCALED = _FEATURES + ",\nfit AS (SELECT " + ", ".join(
    f"AVG({c}) AS mu_{c}, stddev_pop({c}) AS sd_{c}" for c in _SET_B
) + " FROM features),\nscaled AS (SELECT user_id, " + ", ".join(
    f"CASE WHEN sd_{c} > 0 THEN (COALESCE({c}::DOUBLE, mu_{c}) - mu_{c}) / sd_{c} ELSE 0.0 END AS {c}" for c in _SET_B
) + " FROM features CROSS JOIN fit)\n"

STANDARD_SCALE_SQL = f"WITH {_SCALED} SELECT * FROM scaled"

FEATURE_MATRIX_QC_SQL = f"WITH {_SCALED}" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, (SELECT COUNT(*) FROM features WHERE {c} IS NULL)::BIGINT AS missing_before, "
    f"(SELECT round_even(AVG({c}), 3) + 0.0 FROM scaled) AS mean_after, "
    f"(SELECT round_even(stddev_samp({c}), 3) + 0.0 FROM scaled) AS std_after"
    for c in _SET_B
)

PERK_SCORES_SQL = f"""WITH {_SCORES}
SELECT user_id, no_cancellation_fees, exclusive_discounts, free_hotel_meal, one_night_free_hotel_with_flight,
       free_checked_bag FROM scores"""

PERK_GATING_SQL = f"WITH {_SCORES} SELECT * FROM gated"

MINMAX_SCALE_SQL = f"""WITH {_SCORES},
trips_range AS (SELECT MIN(ft)::DOUBLE AS ft0, MAX(ft)::DOUBLE AS ft1 FROM inputs)
SELECT n.user_id, n_pc AS pct_cancellation_sessions, n_sd AS median_session_duration_sec, n_mc AS median_page_clicks,
       n_dp AS discount_flight_proportion, n_ad AS average_flight_discount, n_sa AS scaled_ADS_per_km,
       n_bi AS bargain_index, n_ht AS hotel_trips_count, n_hn AS median_hotel_nights, n_hr AS median_hotel_rate,
       n_bs AS bags_per_seat, n_ss AS seats_sum, n_hc AS has_children_int,
       CASE WHEN ft1 > ft0 THEN (i.ft - ft0) / (ft1 - ft0) ELSE 0.0 END AS flight_trips_count
FROM normed n JOIN inputs i ON i.user_id = n.user_id CROSS JOIN trips_range"""

ASSIGN_PERK_SQL = f"WITH {_SCORES} SELECT s.user_id, {_choice('s')} AS assigned_perk FROM scores s"

PERK_ASSIGNMENT_SQL = f"WITH {_ASSIGNED} SELECT * FROM assigned"

PERK_DISTRIBUTION_SQL = f"""WITH {_ASSIGNED}
SELECT assigned_perk_final AS perk, COUNT(*)::BIGINT AS users,
       round_even(100.0 * COUNT(*) / (SELECT COUNT(*) FROM assigned), 2) AS pct
FROM assigned WHERE assigned_perk_final IS NOT NULL GROUP BY assigned_perk_final ORDER BY users DESC, perk"""

GATING_SHIFT_SQL = f"""WITH {_ASSIGNED},
b AS (SELECT assigned_perk AS perk, round_even(100.0 * COUNT(*) / (SELECT COUNT(*) FROM assigned), 2) AS pct
      FROM assigned WHERE assigned_perk IS NOT NULL GROUP BY 1),
a AS (SELECT assigned_perk_final AS perk, round_even(100.0 * COUNT(*) / (SELECT COUNT(*) FROM assigned), 2) AS pct
      FROM assigned WHERE assigned_perk_final IS NOT NULL GROUP BY 1)
SELECT COALESCE(a.perk, b.perk) AS perk, COALESCE(b.pct, 0.0) AS pct_before, COALESCE(a.pct, 0.0) AS pct_after,
       COALESCE(a.pct, 0.0) - COALESCE(b.pct, 0.0) AS delta
FROM a FULL OUTER JOIN b ON a.perk = b.perk ORDER BY pct_after DESC, perk"""

SEGMENT_SIZES_SQL = f"""WITH {_PROFILES}
SELECT home_country AS segment, COUNT(*)::BIGINT AS users,
       round_even(100.0 * COUNT(*) / (SELECT COUNT(*) FROM profiles), 2) AS pct
FROM profiles GROUP BY home_country ORDER BY segment"""

REPORT_CSV_EXPORT_SQL = SEGMENT_SIZES_SQL

SEGMENT_PROFILE_SQL = f"""WITH {_PROFILES}
SELECT home_country AS segment, COUNT(*)::BIGINT AS size, quantile_cont(session_count::DOUBLE, 0.5) AS median_sessions,
       AVG(session_count) AS mean_sessions, stddev_samp(session_count) AS std_sessions
FROM profiles GROUP BY home_country ORDER BY segment"""

TOP_CATEGORIES_SQL = f"""WITH {_PROFILES},
c AS (SELECT home_country, home_city, COUNT(*) AS n FROM profiles WHERE home_city IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY home_country ORDER BY n DESC, home_city) AS rk FROM c),
t AS (SELECT home_country, string_agg(home_city || ' (' || n || ')', ', ' ORDER BY rk) AS top FROM r WHERE rk <= 3 GROUP BY 1)
SELECT s.home_country AS segment, COALESCE(t.top, '') AS top
FROM (SELECT DISTINCT home_country FROM profiles) s LEFT JOIN t ON t.home_country IS NOT DISTINCT FROM s.home_country
ORDER BY segment"""

ADJUSTED_RAND_INDEX_SQL = f"""WITH {_PROFILES},
x AS (SELECT home_country AS a, gender AS b FROM profiles WHERE home_country IS NOT NULL AND gender IS NOT NULL),
cells AS (SELECT a, b, COUNT(*)::DOUBLE AS n FROM x GROUP BY a, b),
ra AS (SELECT SUM(s * (s - 1) / 2) AS a2, SUM(s) AS nn FROM (SELECT SUM(n) AS s FROM cells GROUP BY a)),
rb AS (SELECT SUM(s * (s - 1) / 2) AS b2 FROM (SELECT SUM(n) AS s FROM cells GROUP BY b)),
ri AS (SELECT SUM(n * (n - 1) / 2) AS i2 FROM cells),
t AS (SELECT nn, a2, b2, i2, a2 * b2 / (nn * (nn - 1) / 2) AS e FROM ra, rb, ri)
SELECT COALESCE(nn, 0)::BIGINT AS users,
       CASE WHEN nn IS NULL OR (a2 + b2) / 2 - e = 0 THEN 1.0 ELSE (i2 - e) / ((a2 + b2) / 2 - e) END AS ari
FROM t"""


def all_reference_sql() -> dict[str, str]:
    """Analysis name -> reference SQL."""
    return {**_core_sql(), **_FEED_SQL, **_CHANGES_SQL}


def _core_sql() -> dict[str, str]:
    return {
        "active_cohort": ACTIVE_COHORT_SQL,
        "cohort_size_stats": COHORT_SIZE_STATS_SQL,
        "cohort_booking_rates": COHORT_BOOKING_RATES_SQL,
        "cohort_cancellation_share": COHORT_CANCELLATION_SHARE_SQL,
        "cohort_definition_compare": COHORT_DEFINITION_COMPARE_SQL,
        "cohort_threshold_sweep": COHORT_THRESHOLD_SWEEP_SQL,
        "cohort_session_extract": COHORT_SESSION_EXTRACT_SQL,
        "cohort_activity_by_month": COHORT_ACTIVITY_BY_MONTH_SQL,
        "scan_sources": SCAN_SOURCES_SQL,
        "session_key_counts": SESSION_KEY_COUNTS_SQL,
        "nights_repair": NIGHTS_REPAIR_SQL,
        "nights_repair_qc": NIGHTS_REPAIR_QC_SQL,
        "session_quality_flags": SESSION_QUALITY_FLAGS_SQL,
        "winsor_bounds": WINSOR_BOUNDS_SQL,
        "winsor_report": WINSOR_REPORT_SQL,
        "outlier_comparison": OUTLIER_COMPARISON_SQL,
        "hotel_nights_qc": HOTEL_NIGHTS_QC_SQL,
        "booking_price_qc": BOOKING_PRICE_QC_SQL,
        "page_clicks_qc": PAGE_CLICKS_QC_SQL,
        "tenure_age": TENURE_AGE_SQL,
        "user_plausibility_qc": USER_PLAUSIBILITY_QC_SQL,
        "user_session_features": USER_SESSION_FEATURES_SQL,
        "user_flight_features": USER_FLIGHT_FEATURES_SQL,
        "user_hotel_features": USER_HOTEL_FEATURES_SQL,
        "user_static_attributes": USER_STATIC_ATTRIBUTES_SQL,
        "trip_rollup": TRIP_ROLLUP_SQL,
        "cleaned_session_table": CLEANED_SESSION_TABLE_SQL,
        "feature_missing_counts": FEATURE_MISSING_COUNTS_SQL,
        "minmax_scale": MINMAX_SCALE_SQL,
        "user_feature_table": USER_FEATURE_TABLE_SQL,
        "standard_scale": STANDARD_SCALE_SQL,
        "feature_matrix_qc": FEATURE_MATRIX_QC_SQL,
        "trip_distance_savings": TRIP_DISTANCE_SAVINGS_SQL,
        "bags_per_seat": BAGS_PER_SEAT_SQL,
        "discount_ratios": DISCOUNT_RATIOS_SQL,
        "unit_range_qc": UNIT_RANGE_QC_SQL,
        "spend_distribution": SPEND_DISTRIBUTION_SQL,
        "perk_scores": PERK_SCORES_SQL,
        "perk_gating": PERK_GATING_SQL,
        "assign_perk": ASSIGN_PERK_SQL,
        "perk_assignment": PERK_ASSIGNMENT_SQL,
        "perk_distribution": PERK_DISTRIBUTION_SQL,
        "gating_shift": GATING_SHIFT_SQL,
        "segment_sizes": SEGMENT_SIZES_SQL,
        "report_csv_export": REPORT_CSV_EXPORT_SQL,
        "segment_profile": SEGMENT_PROFILE_SQL,
        "top_categories": TOP_CATEGORIES_SQL,
        "adjusted_rand_index": ADJUSTED_RAND_INDEX_SQL,
    }


def _strip(c: str) -> str:
    return f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def _bool(c: str) -> str:
    t = f"lower({_strip(c)})"
    return f"CASE WHEN {t} IN ('true', 't', '1', 'yes', 'y') THEN TRUE WHEN {t} IN ('false', 'f', '0', 'no', 'n') THEN FALSE END"


def _num(c: str) -> str:
    t = _strip(c)
    return f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN CAST({t} AS DOUBLE) END"


def _int(c: str) -> str:
    d = _num(c)
    return f"CASE WHEN {d} = floor({d}) THEN CAST(floor({d}) AS BIGINT) END"


def _ts(c: str) -> str:
    t = _strip(c)
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\\.[0-9]{1,6})?)?"
    return f"CASE WHEN regexp_full_match({t}, '{pattern}') THEN TRY_CAST(replace({t}, 'T', ' ') AS TIMESTAMP) END"


# The feed parsed by the documented rules, with validity.
_PARSED_FEED = f"""
parsed AS (
  SELECT batch_id, exported_at, session_id,
         {_int('user_id')} AS user_id,
         CASE WHEN {_strip('trip_id')} <> '' THEN trip_id END AS trip_id,
         {_ts('session_start')} AS session_start, {_ts('session_end')} AS session_end,
         {_int('page_clicks')} AS page_clicks,
         {_bool('flight_discount')} AS flight_discount, {_bool('hotel_discount')} AS hotel_discount,
         {_num('flight_discount_amount')} AS flight_discount_amount, {_num('hotel_discount_amount')} AS hotel_discount_amount,
         {_bool('flight_booked')} AS flight_booked, {_bool('hotel_booked')} AS hotel_booked,
         {_bool('cancellation')} AS cancellation,
         COALESCE({_strip('session_id')} <> '', FALSE) AS id_ok
  FROM session_feed
),
valid AS (
  SELECT * EXCLUDE (id_ok) FROM parsed WHERE id_ok AND user_id IS NOT NULL AND session_start IS NOT NULL
)
"""

FEED_INGEST_SQL = f"WITH {_PARSED_FEED} SELECT * FROM valid"

FEED_QUARANTINE_SUMMARY_SQL = f"""WITH {_PARSED_FEED},
bad AS (
  SELECT batch_id, session_id,
         CASE WHEN NOT id_ok THEN 'blank session_id' WHEN user_id IS NULL THEN 'user_id not a whole number'
              WHEN session_start IS NULL THEN 'session_start unparseable' END AS reason
  FROM parsed
)
SELECT batch_id, reason, COUNT(*)::BIGINT AS "rows", COUNT(DISTINCT session_id)::BIGINT AS distinct_sessions
FROM bad WHERE reason IS NOT NULL GROUP BY batch_id, reason"""

FEED_STREAM_USER_ACTIVITY_SQL = f"""WITH {_PARSED_FEED}
SELECT user_id, COUNT(DISTINCT session_id)::BIGINT AS sessions, MIN(session_start) AS first_start,
       MAX(session_start) AS last_start, COUNT(DISTINCT batch_id)::BIGINT AS batches
FROM valid GROUP BY user_id"""

FEED_BATCH_AUDIT_SQL = f"""WITH {_PARSED_FEED},
firsts AS (SELECT batch_id, MIN(exported_at) AS first_export FROM parsed GROUP BY batch_id),
flagged AS (
  SELECT p.*, (p.id_ok AND p.user_id IS NOT NULL AND p.session_start IS NOT NULL) AS ok, f.first_export
  FROM parsed p JOIN firsts f ON f.batch_id = p.batch_id
)
SELECT batch_id, COUNT(*)::BIGINT AS rows_read, COUNT(*) FILTER (WHERE ok)::BIGINT AS rows_valid,
       COUNT(*) FILTER (WHERE NOT ok)::BIGINT AS rows_quarantined,
       COUNT(DISTINCT CASE WHEN ok THEN session_id END)::BIGINT AS distinct_sessions,
       COUNT(*) FILTER (WHERE ok AND session_start < first_export - INTERVAL 24 HOUR)::BIGINT AS late_rows
FROM flagged GROUP BY batch_id ORDER BY batch_id"""

FEED_UPSERT_SESSIONS_SQL = f"""WITH {_PARSED_FEED},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY batch_id DESC, exported_at DESC) AS rk FROM valid
),
newest AS (SELECT * EXCLUDE (rk, batch_id, exported_at) FROM ranked WHERE rk = 1),
kept AS (
  SELECT DISTINCT ON (session_id) * FROM sessions s
  WHERE NOT EXISTS (SELECT 1 FROM newest n WHERE n.session_id = s.session_id)
)
SELECT session_id, user_id, trip_id, session_start, session_end, page_clicks, flight_discount, hotel_discount,
       flight_discount_amount, hotel_discount_amount, flight_booked, hotel_booked, cancellation FROM kept
UNION ALL
SELECT session_id, user_id, trip_id, session_start, session_end, page_clicks, flight_discount, hotel_discount,
       flight_discount_amount, hotel_discount_amount, flight_booked, hotel_booked, cancellation FROM newest"""

STREAM_ACTIVE_COHORT_SQL = ACTIVE_COHORT_SQL


SELECT_FEATURES_SQL = f"WITH {_FEATURES} SELECT user_id, {', '.join(_SET_B)} FROM features"

_RULE_LABELS = """,
labels AS (
  SELECT c.user_id, LEAST(COALESCE(h.hotel_trips_count, 0), 3)::BIGINT AS segment
  FROM cohort c LEFT JOIN hotel_users h ON h.user_id = c.user_id
)
"""
SEGMENT_RULE_LABELS_SQL = f"WITH {_TRIPS}{_RULE_LABELS} SELECT * FROM labels"

_PERKS = ["no_cancellation_fees", "exclusive_discounts", "free_hotel_meal", "one_night_free_hotel_with_flight", "free_checked_bag"]
PERK_MIX_UNGATED_SQL = f"WITH {_ASSIGNED}{_RULE_LABELS} SELECT segment, " + ", ".join(
    f"round_even(COUNT(*) FILTER (WHERE assigned_perk = '{p}')::DOUBLE / COUNT(*), 3) AS {p}" for p in _PERKS
) + " FROM labels JOIN assigned USING (user_id) GROUP BY segment"

TRIP_OUTCOMES_SQL = """
WITH trips AS (
  SELECT user_id, trip_id,
         MIN(session_start) FILTER (WHERE (flight_booked IS TRUE OR hotel_booked IS TRUE) AND cancellation IS NOT TRUE) AS booked_at,
         MIN(session_start) FILTER (WHERE cancellation IS TRUE) AS cancelled_at
  FROM sessions WHERE trip_id IS NOT NULL GROUP BY user_id, trip_id
),
flown AS (SELECT DISTINCT ON (trip_id) trip_id, departure_time, base_fare_usd FROM flights),
stays AS (
  SELECT trip_id, check_in_time, hotel_per_room_usd * rooms * CASE WHEN nights > 0 THEN nights
         WHEN nights <= 0 AND date_diff('day', check_in_time::DATE, check_out_time::DATE) > 0
         THEN date_diff('day', check_in_time::DATE, check_out_time::DATE) END AS cost
  FROM hotels
),
joined AS (
  SELECT t.*, CASE WHEN f.trip_id IS NULL THEN h.check_in_time ELSE f.departure_time END AS departs_at,
         COALESCE(f.base_fare_usd, 0) + COALESCE(h.cost, 0) AS value_usd
  FROM trips t LEFT JOIN flown f ON f.trip_id = t.trip_id LEFT JOIN stays h ON h.trip_id = t.trip_id
)
SELECT user_id, trip_id, booked_at, cancelled_at, departs_at,
       date_diff('day', cancelled_at::DATE, departs_at::DATE) AS notice_days, value_usd
FROM joined"""


def _assigned_over(sessions: str) -> str:
    """The perk assignment over another table of sessions."""
    return f"(WITH {_ASSIGNED.replace('FROM sessions', f'FROM {sessions}')} SELECT * FROM assigned)"


_SNAPSHOTS = ["2023-05-01", "2023-06-01", "2023-07-01", "2023-08-01"]
PERK_HISTORY_SQL = "\nUNION ALL\n".join(
    f"SELECT DATE '{d}' AS snapshot, user_id, assigned_perk_final FROM "
    + _assigned_over(f"(SELECT * FROM sessions WHERE session_start < TIMESTAMP '{d} 00:00:00') s")
    for d in _SNAPSHOTS
)

REWARD_REFRESH_SQL = f"""WITH loaded AS (SELECT DISTINCT ON (session_id) * FROM sessions),
merged AS ({FEED_UPSERT_SESSIONS_SQL}),
old AS (SELECT * FROM {_assigned_over('loaded')}),
new AS (SELECT * FROM {_assigned_over('merged')})
SELECT user_id, old.assigned_perk_final AS perk_before, new.assigned_perk_final AS perk_after,
       CASE WHEN old.user_id IS NULL THEN 'joined' WHEN new.user_id IS NULL THEN 'left'
            WHEN old.assigned_perk_final IS NOT DISTINCT FROM new.assigned_perk_final THEN 'kept' ELSE 'changed' END AS change
FROM old FULL JOIN new USING (user_id)"""

_CHANGES_SQL = {
    "select_features": SELECT_FEATURES_SQL,
    "segment_rule_labels": SEGMENT_RULE_LABELS_SQL,
    "perk_mix_ungated": PERK_MIX_UNGATED_SQL,
    "trip_outcomes": TRIP_OUTCOMES_SQL,
    "perk_history": PERK_HISTORY_SQL,
    "reward_refresh": REWARD_REFRESH_SQL,
}


def _missing(table: str, cols: list[str]) -> str:
    parts = [
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, COUNT(*) FILTER (WHERE \"{c}\" IS NULL)::BIGINT AS nulls, "
        f"{_pct_even(f'COUNT(*) FILTER (WHERE \"{c}\" IS NULL)', 'COUNT(*)')} AS pct_null FROM {table}"
        for c in cols
    ]
    return "\nUNION ALL\n".join(parts)


TABLE_MISSINGNESS_SQL = "\nUNION ALL\n".join(
    [
        _missing("users", ["user_id", "birthdate", "gender", "married", "has_children", "home_country", "home_city",
                           "home_airport", "home_airport_lat", "home_airport_lon", "sign_up_date"]),
        _missing("sessions", ["session_id", "user_id", "trip_id", "session_start", "session_end", "page_clicks",
                              "flight_discount", "hotel_discount", "flight_discount_amount", "hotel_discount_amount",
                              "flight_booked", "hotel_booked", "cancellation"]),
        _missing("flights", ["trip_id", "destination", "destination_airport", "seats", "return_flight_booked",
                             "departure_time", "return_time", "checked_bags", "trip_airline", "destination_airport_lat",
                             "destination_airport_lon", "base_fare_usd"]),
        _missing("hotels", ["trip_id", "hotel_name", "nights", "rooms", "check_in_time", "check_out_time",
                            "hotel_per_room_usd"]),
    ]
)

_FEED_SQL = {
    "feed_ingest": FEED_INGEST_SQL,
    "feed_quarantine_summary": FEED_QUARANTINE_SUMMARY_SQL,
    "feed_stream_user_activity": FEED_STREAM_USER_ACTIVITY_SQL,
    "feed_batch_audit": FEED_BATCH_AUDIT_SQL,
    "feed_upsert_sessions": FEED_UPSERT_SESSIONS_SQL,
    "stream_active_cohort": STREAM_ACTIVE_COHORT_SQL,
    "table_missingness": TABLE_MISSINGNESS_SQL,
}


# Reports over given segment labels. Besides the sources these read a ``segments``
# table (user_id, segment), so they check the report logic for whichever labels
# the clustering produced; they are not part of ``all_reference_sql``.
_PERK_NAMES = ["no_cancellation_fees", "exclusive_discounts", "free_hotel_meal", "one_night_free_hotel_with_flight", "free_checked_bag"]


def _even(expr: str, places: int) -> str:
    scale = f"{10 ** places}.0"
    return f"(round_even(({expr}) * {scale}, 0) / {scale} + 0.0)"


_LABELED = _ASSIGNED + """,
labeled AS (
  SELECT s.*, a.assigned_perk_final, g.segment
  FROM scores s JOIN assigned a ON a.user_id = s.user_id JOIN segments g ON g.user_id = s.user_id
),
sizes AS (SELECT segment, COUNT(*) AS n FROM labeled GROUP BY segment),
perk_counts AS (SELECT segment, assigned_perk_final AS perk, COUNT(*) AS k FROM labeled GROUP BY 1, 2),
shares AS (
  SELECT z.segment, p.perk, z.n, COALESCE(c.k, 0)::DOUBLE / z.n AS share
  FROM sizes z CROSS JOIN (VALUES """ + ", ".join(f"('{p}')" for p in _PERK_NAMES) + """) p(perk)
  LEFT JOIN perk_counts c ON c.segment = z.segment AND c.perk = p.perk
)
"""

SCORE_PROFILE_SQL = f"WITH {_LABELED} SELECT segment, " + ", ".join(
    f"quantile_cont({p}, 0.5) AS {p}" for p in _PERK_NAMES
) + " FROM labeled GROUP BY segment"

PERK_MIX_SQL = f"WITH {_LABELED} SELECT segment, " + ", ".join(
    f"MAX(CASE WHEN perk = '{p}' THEN {_even('share', 3)} END) AS {p}" for p in _PERK_NAMES
) + " FROM shares GROUP BY segment"

TOP_PERKS_SQL = f"""WITH {_LABELED},
ranked AS (SELECT *, row_number() OVER (PARTITION BY segment ORDER BY share DESC, perk) AS r FROM shares)
SELECT segment, MAX(CASE WHEN r = 1 THEN perk END) AS top_perk, MAX(CASE WHEN r = 1 THEN {_even('share * 100', 1)} END) AS top_perk_pct,
       MAX(CASE WHEN r = 2 THEN perk END) AS second_perk, MAX(CASE WHEN r = 2 THEN {_even('share * 100', 1)} END) AS second_perk_pct
FROM ranked GROUP BY segment"""

PERK_MIX_CUMULATIVE_SQL = f"""WITH {_LABELED},
pcts AS (SELECT segment, perk, {_even(_even('share', 4) + ' * 100', 1)} AS pct FROM shares)
SELECT segment, perk, pct,
       COALESCE(SUM(pct) OVER (PARTITION BY segment ORDER BY perk ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) AS pct_before
FROM pcts"""

_TOP_BY_NAME = "CASE " + " ".join(f"WHEN m.{p} = m.best THEN '{p}'" for p in sorted(_PERK_NAMES)) + " END"

SEGMENT_PERK_SUMMARY_SQL = f"""WITH {_LABELED},
mix AS (
  SELECT segment, {", ".join(f"MAX(CASE WHEN perk = '{p}' THEN {_even('share', 3)} END) AS {p}" for p in _PERK_NAMES)}
  FROM shares GROUP BY segment
),
best AS (SELECT *, greatest({", ".join(_PERK_NAMES)}) AS best FROM mix),
total AS (SELECT SUM(n) AS t FROM sizes)
SELECT z.segment, z.n::BIGINT AS segment_size, {_even('100.0 * z.n / t', 2)} AS segment_pct,
       {_TOP_BY_NAME} AS top_perk, {_even('m.best * 100', 1)} AS top_perk_pct,
       {", ".join(f"{_even(f'm.{p} * 100', 1)} AS {p}" for p in _PERK_NAMES)}
FROM sizes z JOIN best m ON m.segment = z.segment CROSS JOIN total"""


_FINGERPRINT = [
    "discount_flight_proportion", "average_flight_discount", "bargain_index", "pct_cancellation_sessions",
    "median_session_duration_sec", "median_page_clicks", "hotel_trips_count", "median_hotel_nights",
    "median_hotel_rate", "total_hotel_cost_est_usd", "seats_sum", "checked_bags_sum",
]
# Feature -> short name in the compact persona table.
_COMPACT = {
    "median_session_duration_sec": "session_dur_med_s", "median_page_clicks": "clicks_med",
    "pct_cancellation_sessions": "cancel_pct", "discount_flight_proportion": "disc_flight_pct",
    "average_flight_discount": "disc_avg", "bargain_index": "bargain_idx", "hotel_trips_count": "hotel_trips",
    "median_hotel_rate": "hotel_rate_med", "seats_sum": "seats_sum", "checked_bags_sum": "bags_sum",
}

_LABELED_FEATURES = _LABELED + _FEATURE_CTES + """,
labeled_features AS (SELECT f.*, g.segment FROM features f JOIN segments g ON g.user_id = f.user_id)
"""

SEGMENT_FINGERPRINT_SQL = f"""WITH {_LABELED_FEATURES},
medians AS (
  """ + "\n  UNION ALL ".join(
    f"SELECT segment, '{c}' AS feature, quantile_cont({c}::DOUBLE, 0.5) AS median FROM labeled_features GROUP BY segment"
    for c in _FINGERPRINT
) + """
),
spread AS (SELECT feature, AVG(median) AS mu, stddev_pop(median) AS sd FROM medians GROUP BY feature)
SELECT m.segment, m.feature, m.median,
       COALESCE(CASE WHEN s.sd <> 0 THEN (m.median - s.mu) / s.sd END, 0.0) + 0.0 AS z
FROM medians m JOIN spread s ON s.feature = m.feature"""

PERSONA_COMPACT_SQL = f"""WITH {_LABELED_FEATURES},
ranked AS (SELECT *, row_number() OVER (PARTITION BY segment ORDER BY share DESC, perk) AS r FROM shares),
tops AS (
  SELECT segment, MAX(CASE WHEN r = 1 THEN perk END) AS top_perk, MAX(CASE WHEN r = 1 THEN {_even('share * 100', 1)} END) AS top_perk_pct,
         MAX(CASE WHEN r = 2 THEN perk END) AS second_perk, MAX(CASE WHEN r = 2 THEN {_even('share * 100', 1)} END) AS second_perk_pct
  FROM ranked GROUP BY segment
),
meds AS (SELECT segment, {", ".join(f"quantile_cont({c}::DOUBLE, 0.5) AS {c}" for c in _COMPACT)} FROM labeled_features GROUP BY segment),
total AS (SELECT SUM(n) AS t FROM sizes)
SELECT z.segment, z.n::BIGINT AS size, {_even('100.0 * z.n / t', 2)} AS share_pct, o.top_perk, o.top_perk_pct,
       o.second_perk, o.second_perk_pct, {", ".join(f"{_even(f'd.{c}', 2)} AS {short}" for c, short in _COMPACT.items())}
FROM sizes z CROSS JOIN total LEFT JOIN tops o ON o.segment = z.segment LEFT JOIN meds d ON d.segment = z.segment"""


_SET_A = _SET_B[:13]

_LABELED_SCALED = _SCALED.rstrip("\n") + """,
labeled_scaled AS (SELECT s.*, g.segment FROM scaled s JOIN segments g ON g.user_id = s.user_id)
"""

SEGMENT_INERTIA_SQL = f"""WITH {_LABELED_SCALED},
centroids AS (SELECT segment, {", ".join(f"AVG({c}) AS m_{c}" for c in _SET_A)} FROM labeled_scaled GROUP BY segment)
SELECT SUM({" + ".join(f"pow(x.{c} - c.m_{c}, 2)" for c in _SET_A)}) AS inertia
FROM labeled_scaled x JOIN centroids c ON c.segment = x.segment"""

# All pairs: exact, and affordable only for the small test tables (the analysis itself
# never forms pairs, and is exact only up to its anchor count).
SILHOUETTE_SCORE_SQL = f"""WITH {_LABELED_SCALED},
pairs AS (
  SELECT a.user_id, a.segment AS own, b.segment AS other,
         sqrt({" + ".join(f"pow(a.{c} - b.{c}, 2)" for c in _SET_A)}) AS d
  FROM labeled_scaled a JOIN labeled_scaled b ON a.user_id <> b.user_id
),
means AS (SELECT user_id, own, other, AVG(d) AS md FROM pairs GROUP BY 1, 2, 3),
cluster_sizes AS (SELECT segment, COUNT(*) AS n FROM labeled_scaled GROUP BY segment),
point AS (
  SELECT m.user_id, MAX(z.n) AS n, MAX(CASE WHEN other = own THEN md END) AS a,
         MIN(CASE WHEN other <> own THEN md END) AS b
  FROM means m JOIN cluster_sizes z ON z.segment = m.own GROUP BY m.user_id
)
SELECT AVG(CASE WHEN n <= 1 OR greatest(a, b) = 0 THEN 0.0 ELSE (b - a) / greatest(a, b) END) AS silhouette,
       (SELECT COUNT(*) FROM labeled_scaled)::INTEGER AS anchors, 0.0::DOUBLE AS standard_error
FROM point"""

PERK_SCORE_TABLE_SQL = f"""WITH {_ASSIGNED}
SELECT s.user_id, g.segment, a.assigned_perk, {", ".join(f"s.{p}" for p in _PERK_NAMES)}
FROM scores s JOIN assigned a ON a.user_id = s.user_id LEFT JOIN segments g ON g.user_id = s.user_id"""


_OVERVIEW = [
    "sessions_count", "tenure_days", "age_years", "flight_trips_count", "hotel_trips_count",
    "total_flight_base_fare_usd", "total_hotel_cost_est_usd", "total_travel_spend_est_usd", "total_distance_km",
    "total_savings_usd", "seats_sum", "checked_bags_sum", "median_session_duration_sec", "median_page_clicks",
    "pct_cancellation_sessions", "pct_low_click_sessions", "pct_sessions_flight_discount_offered",
    "pct_sessions_hotel_discount_offered", "discount_flight_proportion", "average_flight_discount", "ADS_per_km",
    "scaled_ADS_per_km", "bargain_index", "median_hotel_nights", "median_hotel_rate",
]

SEGMENT_OVERVIEW_SQL = f"""WITH {_LABELED_FEATURES},
total AS (SELECT SUM(n) AS t FROM sizes),
meds AS (SELECT segment, {", ".join(f"quantile_cont({c}::DOUBLE, 0.5) AS {c}" for c in _OVERVIEW)} FROM labeled_features GROUP BY segment),
family AS (
  SELECT segment, {_even("AVG(CASE WHEN has_children THEN 1.0 WHEN NOT has_children THEN 0.0 END) * 100", 2)} AS pct_has_children,
         {_even("AVG(CASE WHEN married THEN 1.0 WHEN NOT married THEN 0.0 END) * 100", 2)} AS pct_married
  FROM labeled_features GROUP BY segment
),
countries AS (
  SELECT segment, home_country, COUNT(*) AS k,
         row_number() OVER (PARTITION BY segment ORDER BY COUNT(*) DESC, home_country) AS r
  FROM labeled_features WHERE home_country IS NOT NULL GROUP BY segment, home_country
),
top_countries AS (
  SELECT segment, string_agg(home_country || ' (' || k || ')', ', ' ORDER BY r) AS top_home_country
  FROM countries WHERE r <= 3 GROUP BY segment
)
SELECT z.segment, z.n::BIGINT AS segment_size, {_even('100.0 * z.n / t', 2)} AS segment_pct,
       {", ".join(f"d.{c}" for c in _OVERVIEW)}, f.pct_has_children, f.pct_married,
       COALESCE(c.top_home_country, '') AS top_home_country
FROM sizes z CROSS JOIN total LEFT JOIN meds d ON d.segment = z.segment LEFT JOIN family f ON f.segment = z.segment
LEFT JOIN top_countries c ON c.segment = z.segment"""


_PERSONA = [
    "sessions_count", "median_session_duration_sec", "median_page_clicks", "pct_cancellation_sessions",
    "flight_trips_count", "discount_flight_proportion", "average_flight_discount", "bargain_index", "seats_sum",
    "checked_bags_sum", "hotel_trips_count", "median_hotel_nights", "median_hotel_rate", "total_hotel_cost_est_usd",
]


def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


# The rationale texts are the library's own; the SQL checks sizes, perks and medians.
_RATIONALE = "CASE " + " ".join(
    f"WHEN o.top_perk = {_quote(p)} THEN {_quote(t)}" for p, t in PERK_RATIONALE.items()
) + f" ELSE {_quote(DEFAULT_RATIONALE)} END"

PERSONA_REPORT_SQL = f"""WITH {_LABELED_FEATURES},
ranked AS (SELECT *, row_number() OVER (PARTITION BY segment ORDER BY share DESC, perk) AS r FROM shares),
tops AS (
  SELECT segment, MAX(CASE WHEN r = 1 THEN perk END) AS top_perk, MAX(CASE WHEN r = 1 THEN {_even('share * 100', 1)} END) AS top_perk_pct
  FROM ranked GROUP BY segment
),
meds AS (SELECT segment, {", ".join(f"quantile_cont({c}::DOUBLE, 0.5) AS {c}" for c in _PERSONA)} FROM labeled_features GROUP BY segment),
total AS (SELECT SUM(n) AS t FROM sizes)
SELECT z.segment, z.n::BIGINT AS segment_size, {_even('100.0 * z.n / t', 2)} AS segment_pct, o.top_perk, o.top_perk_pct,
       {", ".join(f"{_even(f'd.{c}', 2)} AS {c}" for c in _PERSONA)}, {_RATIONALE} AS perk_rationale
FROM sizes z CROSS JOIN total LEFT JOIN tops o ON o.segment = z.segment LEFT JOIN meds d ON d.segment = z.segment"""


def labeled_reference_sql() -> dict[str, str]:
    """Report name -> SQL over the sources plus a ``segments`` table of labels."""
    return {
        "score_profile": SCORE_PROFILE_SQL,
        "perk_mix": PERK_MIX_SQL,
        "top_perks": TOP_PERKS_SQL,
        "perk_mix_cumulative": PERK_MIX_CUMULATIVE_SQL,
        "segment_perk_summary": SEGMENT_PERK_SUMMARY_SQL,
        "segment_fingerprint": SEGMENT_FINGERPRINT_SQL,
        "persona_compact": PERSONA_COMPACT_SQL,
        "segment_inertia": SEGMENT_INERTIA_SQL,
        "silhouette_score": SILHOUETTE_SCORE_SQL,
        "perk_score_table": PERK_SCORE_TABLE_SQL,
        "segment_overview": SEGMENT_OVERVIEW_SQL,
        "persona_report": PERSONA_REPORT_SQL,
    }
