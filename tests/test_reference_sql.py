"""Each deterministic analysis equals its reference SQL run by DuckDB on the same tables."""

import os

import pytest

from loyaltylens.plans import changes, cohort, features, perks, quality, segments
from loyaltylens.streaming import feed
from loyaltylens.plans.reference_sql import all_reference_sql

from compare import duck, rows_equal

ANALYSES = {
    "active_cohort": cohort.active_cohort,
    "cohort_size_stats": cohort.cohort_size_stats,
    "cohort_booking_rates": cohort.cohort_booking_rates,
    "cohort_cancellation_share": cohort.cohort_cancellation_share,
    "cohort_definition_compare": cohort.cohort_definition_compare,
    "cohort_threshold_sweep": cohort.cohort_threshold_sweep,
    "cohort_session_extract": cohort.cohort_session_extract,
    "cohort_activity_by_month": cohort.cohort_activity_by_month,
    "scan_sources": quality.scan_sources,
    "session_key_counts": quality.session_key_counts,
    "nights_repair": quality.nights_repair,
    "nights_repair_qc": quality.nights_repair_qc,
    "session_quality_flags": quality.session_quality_flags,
    "winsor_bounds": quality.winsor_bounds,
    "winsor_report": quality.winsor_report,
    "outlier_comparison": quality.outlier_comparison,
    "hotel_nights_qc": quality.hotel_nights_qc,
    "booking_price_qc": quality.booking_price_qc,
    "page_clicks_qc": quality.page_clicks_qc,
    "tenure_age": cohort.tenure_age,
    "user_plausibility_qc": cohort.user_plausibility_qc,
    "user_session_features": features.user_session_features,
    "user_flight_features": features.user_flight_features,
    "user_hotel_features": features.user_hotel_features,
    "user_static_attributes": features.user_static_attributes,
    "trip_distance_savings": features.trip_distance_savings,
    "trip_rollup": features.trip_rollup,
    "cleaned_session_table": features.cleaned_session_table,
    "feature_missing_counts": features.feature_missing_counts,
    "minmax_scale": perks.minmax_scale,
    "user_feature_table": features.user_feature_table,
    "standard_scale": segments.standard_scale,
    "feature_matrix_qc": segments.feature_matrix_qc,
    "bags_per_seat": features.bags_per_seat,
    "discount_ratios": features.discount_ratios,
    "unit_range_qc": features.unit_range_qc,
    "spend_distribution": features.spend_distribution,
    "perk_scores": perks.perk_scores,
    "perk_gating": perks.perk_gating,
    "assign_perk": perks.assign_perk,
    "perk_assignment": perks.perk_assignment,
    "perk_distribution": perks.perk_distribution,
    "gating_shift": perks.gating_shift,
    "segment_sizes": segments.segment_sizes,
    "report_csv_export": segments.report_csv_export,
    "segment_profile": segments.segment_profile,
    "top_categories": segments.top_categories,
    "adjusted_rand_index": segments.adjusted_rand_index,
    "feed_quarantine_summary": feed.feed_quarantine_summary,
    "feed_ingest": feed.feed_ingest,
    "feed_stream_user_activity": feed.feed_stream_user_activity,
    "feed_batch_audit": feed.feed_batch_audit,
    "feed_upsert_sessions": feed.feed_upsert_sessions,
    "stream_active_cohort": feed.stream_active_cohort,
    "table_missingness": quality.table_missingness,
    "select_features": features.select_features,
    "segment_rule_labels": segments.segment_rule_labels,
    "perk_mix_ungated": segments.perk_mix_ungated,
    "trip_outcomes": changes.trip_outcomes,
    "perk_history": changes.perk_history,
    "reward_refresh": changes.reward_refresh,
}

SQL = all_reference_sql()

# Sessions whose newest feed version is tied between unequal rows: either row is right.
AMBIGUOUS_UPSERTS = """
SELECT DISTINCT session_id FROM (
  SELECT session_id, batch_id, exported_at, COUNT(DISTINCT (user_id, trip_id, session_start, session_end, page_clicks,
         flight_discount, hotel_discount, flight_discount_amount, hotel_discount_amount, flight_booked, hotel_booked,
         cancellation)) AS versions,
         rank() OVER (PARTITION BY session_id ORDER BY batch_id DESC, exported_at DESC) AS rk
  FROM session_feed GROUP BY session_id, batch_id, exported_at
) WHERE rk = 1 AND versions > 1
"""


def test_every_reference_has_an_analysis():
    assert set(SQL) == set(ANALYSES)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ANALYSES))
def test_matches_reference(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    df = ANALYSES[name](spark, data_dir)
    cols, expected = duck(SQL[name], data_dir)
    assert df.columns == cols
    got = [tuple(r) for r in df.collect()]
    if name == "feed_upsert_sessions":
        skip = {r[0] for r in duck(AMBIGUOUS_UPSERTS, data_dir)[1]}
        got = [r for r in got if r[0] not in skip]
        expected = [r for r in expected if r[0] not in skip]
    ok, why = rows_equal(got, expected)
    assert ok, why
