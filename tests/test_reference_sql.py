"""Each job against its reference SQL (DuckDB over the same tables)."""

from __future__ import annotations

import pytest

from hackney.plans import dimensions, facts, ingest, quality, reports, streams
from tests.conftest import data_dir, duck_for
from tests.frames import assert_same_rows, rows_of_duck, rows_of_spark

CASES = {
    "stage_yellow_trips": (facts.stage_yellow_trips, facts.STAGE_YELLOW_SQL),
    "stage_green_trips": (facts.stage_green_trips, facts.STAGE_GREEN_SQL),
    "yellow_fact_build": (facts.yellow_fact_build, facts.YELLOW_FACT_SQL),
    "green_fact_build": (facts.green_fact_build, facts.GREEN_FACT_SQL),
    "fact_high_water_marks": (facts.fact_high_water_marks, facts.FACT_HIGH_WATER_MARKS_SQL),
    "monthly_revenue_by_payment": (reports.monthly_revenue_by_payment,
                                   reports.MONTHLY_REVENUE_BY_PAYMENT_SQL),
    "kpi_summary": (reports.kpi_summary, reports.KPI_SUMMARY_SQL),
    "daily_trip_volume": (reports.daily_trip_volume, reports.DAILY_TRIP_VOLUME_SQL),
    "monthly_trip_volume": (reports.monthly_trip_volume, reports.MONTHLY_TRIP_VOLUME_SQL),
    "yoy_change": (reports.yoy_change, reports.YOY_CHANGE_SQL),
    "seasonality": (reports.seasonality, reports.SEASONALITY_SQL),
    "top_zones": (reports.top_zones, reports.TOP_ZONES_SQL),
    "zone_concentration": (reports.zone_concentration, reports.ZONE_CONCENTRATION_SQL),
    "popular_routes": (reports.popular_routes, reports.POPULAR_ROUTES_SQL),
    "top_toll_zones": (reports.top_toll_zones, reports.TOP_TOLL_ZONES_SQL),
    "fare_components": (reports.fare_components, reports.FARE_COMPONENTS_SQL),
    "fare_by_distance": (reports.fare_by_distance, reports.FARE_BY_DISTANCE_SQL),
    "fare_distribution": (reports.fare_distribution, reports.FARE_DISTRIBUTION_SQL),
    "distance_distribution": (reports.distance_distribution, reports.DISTANCE_DISTRIBUTION_SQL),
    "passenger_patterns": (reports.passenger_patterns, reports.PASSENGER_PATTERNS_SQL),
    "congestion_trend": (reports.congestion_trend, reports.CONGESTION_TREND_SQL),
    "vendor_payment_matrix": (reports.vendor_payment_matrix, reports.VENDOR_PAYMENT_MATRIX_SQL),
    "payment_mix": (reports.payment_mix, reports.PAYMENT_MIX_SQL),
    "tip_patterns": (reports.tip_patterns, reports.TIP_PATTERNS_SQL),
    "efficiency_by_hour": (reports.efficiency_by_hour, reports.EFFICIENCY_BY_HOUR_SQL),
    "peak_hours": (reports.peak_hours, reports.PEAK_HOURS_SQL),
    "airport_patterns": (reports.airport_patterns, reports.AIRPORT_PATTERNS_SQL),
    "service_comparison": (reports.service_comparison, reports.SERVICE_COMPARISON_SQL),
    "hail_vs_dispatch": (reports.hail_vs_dispatch, reports.HAIL_VS_DISPATCH_SQL),
    "zone_compliance": (reports.zone_compliance, reports.ZONE_COMPLIANCE_SQL),
    "efficiency_by_pickup_zone": (reports.efficiency_by_pickup_zone,
                                  reports.EFFICIENCY_BY_PICKUP_ZONE_SQL),
    "fare_compliance": (reports.fare_compliance, reports.FARE_COMPLIANCE_SQL),
    "volume_anomalies": (reports.volume_anomalies, reports.VOLUME_ANOMALIES_SQL),
    "yellow_fact_incremental": (facts.yellow_fact_incremental, facts.YELLOW_FACT_INCREMENTAL_SQL),
    "green_fact_incremental": (facts.green_fact_incremental, facts.GREEN_FACT_INCREMENTAL_SQL),
    "late_trip_backfill": (facts.late_trip_backfill, facts.LATE_TRIP_BACKFILL_SQL),
    "late_rows_skipped": (facts.late_rows_skipped, facts.LATE_ROWS_SKIPPED_SQL),
    "yellow_stream_load": (streams.yellow_stream_load, facts.YELLOW_STREAM_LOAD_SQL),
    "green_stream_load": (streams.green_stream_load, facts.GREEN_STREAM_LOAD_SQL),
    "stream_hourly_volume": (streams.stream_hourly_volume, streams.STREAM_HOURLY_VOLUME_SQL),
    "vendor_feed_gaps": (streams.vendor_feed_gaps, streams.VENDOR_FEED_GAPS_SQL),
    "ambiguous_trip_keys": (facts.ambiguous_trip_keys, facts.AMBIGUOUS_TRIP_KEYS_SQL),
    "rejection_funnel": (facts.rejection_funnel, facts.REJECTION_FUNNEL_SQL),
    "rejected_trip_quarantine": (facts.rejected_trip_quarantine, facts.REJECTED_TRIP_QUARANTINE_SQL),
    "null_violations": (quality.null_violations, quality.NULL_VIOLATIONS_SQL),
    "relationship_violations": (quality.relationship_violations, quality.RELATIONSHIP_VIOLATIONS_SQL),
    "unaccepted_code_values": (quality.unaccepted_code_values, quality.UNACCEPTED_CODE_VALUES_SQL),
    "expression_violations": (quality.expression_violations, quality.EXPRESSION_VIOLATIONS_SQL),
    "value_range_violations": (quality.value_range_violations, quality.VALUE_RANGE_VIOLATIONS_SQL),
    "quality_check_suite": (quality.quality_check_suite, quality.QUALITY_CHECK_SUITE_SQL),
    "zone_id_in_range": (quality.zone_id_in_range, quality.ZONE_ID_IN_RANGE_SQL),
    "feed_freshness": (quality.feed_freshness, quality.FEED_FRESHNESS_SQL),
    "file_month_reconciliation": (quality.file_month_reconciliation,
                                  quality.FILE_MONTH_RECONCILIATION_SQL),
    "landing_inventory": (ingest.landing_inventory, ingest.LANDING_INVENTORY_SQL),
    "undersized_files": (ingest.undersized_files, ingest.UNDERSIZED_FILES_SQL),
    "missing_months": (ingest.missing_months, ingest.MISSING_MONTHS_SQL),
    "files_to_load": (ingest.files_to_load, ingest.FILES_TO_LOAD_SQL),
    "record_key_profile": (ingest.record_key_profile, ingest.RECORD_KEY_PROFILE_SQL),
    "raw_trip_landing": (ingest.raw_trip_landing, ingest.RAW_TRIP_LANDING_SQL),
    "zone_dimension_build": (dimensions.zone_dimension_build, dimensions.ZONE_DIMENSION_SQL),
    "zone_borough_best_match": (dimensions.zone_borough_best_match, dimensions.ZONE_BEST_MATCH_SQL),
    "ambiguous_zone_matches": (dimensions.ambiguous_zone_matches,
                               dimensions.AMBIGUOUS_ZONE_MATCHES_SQL),
    "borough_dimension_build": (dimensions.borough_dimension_build, dimensions.BOROUGH_DIMENSION_SQL),
    "trip_star_build": (dimensions.trip_star_build, dimensions.TRIP_STAR_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    job, sql = CASES[name]
    d = data_dir(folder)
    actual = rows_of_spark(job(spark, d))
    expected = rows_of_duck(duck_for(d), sql)
    assert_same_rows(actual, expected)
