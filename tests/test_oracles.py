"""Every job that a DuckDB SQL text can state is compared with it, on two data sets.

The second data set holds nulls, repeated rows and repeated keys.
"""

import os

import pytest

from cabmeter.plans import demand, dispatch, fleet, ingest, models, profiles, streams, trips
from conftest import duck
from frames import assert_same_rows

PAIRS = {
    "clean_for_duration": (trips.clean_for_duration, trips.CLEAN_FOR_DURATION_SQL),
    "clean_for_fare": (trips.clean_for_fare, trips.CLEAN_FOR_FARE_SQL),
    "cleaning_rule_report": (trips.cleaning_rule_report, trips.CLEANING_RULE_REPORT_SQL),
    "enrich_trips": (trips.enrich_trips, trips.ENRICH_TRIPS_SQL),
    "duration_seconds": (trips.duration_seconds, trips.DURATION_SECONDS_SQL),
    "trip_preview": (trips.trip_preview, trips.TRIP_PREVIEW_SQL),
    "trips_view": (trips.trips_view, trips.TRIPS_VIEW_SQL),
    "row_counts": (trips.row_counts, trips.ROW_COUNTS_SQL),
    "trip_ingest": (ingest.trip_ingest, ingest.TRIP_INGEST_SQL),
    "green_trip_ingest": (ingest.green_trip_ingest, ingest.GREEN_TRIP_INGEST_SQL),
    "trip_quarantine": (ingest.trip_quarantine, ingest.TRIP_QUARANTINE_SQL),
    "trip_repair": (ingest.trip_repair, ingest.TRIP_REPAIR_SQL),
    "shared_ride_pairs": (dispatch.shared_ride_pairs, dispatch.SHARED_RIDE_PAIRS_SQL),
    "fleet_union": (fleet.fleet_union, fleet.FLEET_UNION_SQL),
    "duration_feature_table": (demand.duration_feature_table, demand.DURATION_FEATURE_TABLE_SQL),
    "fare_model_input": (models.fare_model_input, models.FARE_MODEL_INPUT_SQL),
    "green_fare_cleaning": (trips.green_fare_cleaning, trips.GREEN_FARE_CLEANING_SQL),
    "trip_dedup": (trips.trip_dedup, trips.TRIP_DEDUP_SQL),
    "rejected_trips": (trips.rejected_trips, trips.REJECTED_TRIPS_SQL),
    "baseline_metrics": (models.baseline_metrics, models.BASELINE_METRICS_SQL),
    "duration_by_weekday": (profiles.duration_by_weekday, profiles.DURATION_BY_WEEKDAY_SQL),
    "column_histogram": (profiles.column_histogram, profiles.COLUMN_HISTOGRAM_SQL),
    "kernel_density": (profiles.kernel_density, profiles.KERNEL_DENSITY_SQL),
    "correlation_matrix": (profiles.correlation_matrix, profiles.CORRELATION_MATRIX_SQL),
    "scatter_density": (profiles.scatter_density, profiles.SCATTER_DENSITY_SQL),
    "cluster_map": (demand.cluster_map, demand.CLUSTER_MAP_SQL),
    "fare_distance_trend": (profiles.fare_distance_trend, profiles.FARE_DISTANCE_TREND_SQL),
    "describe_columns": (profiles.describe_columns, profiles.DESCRIBE_COLUMNS_SQL),
    "quartile_summary": (profiles.quartile_summary, profiles.QUARTILE_SUMMARY_SQL),
    "null_counts": (profiles.null_counts, profiles.NULL_COUNTS_SQL),
    "passenger_share": (profiles.passenger_share, profiles.PASSENGER_SHARE_SQL),
    "trips_by_hour": (profiles.trips_by_hour, profiles.TRIPS_BY_HOUR_SQL),
    "mean_fare_by_passengers": (profiles.mean_fare_by_passengers,
                                profiles.MEAN_FARE_BY_PASSENGERS_SQL),
    "sample_fraction": (models.sample_fraction, models.SAMPLE_FRACTION_SQL),
    "weighted_split": (models.weighted_split, models.WEIGHTED_SPLIT_SQL),
    "holdout_split": (models.holdout_split, models.HOLDOUT_SPLIT_SQL),
    "unit_variance_scaling": (models.unit_variance_scaling, models.UNIT_VARIANCE_SCALING_SQL),
    "train_standardization": (models.train_standardization, models.TRAIN_STANDARDIZATION_SQL),
    "nearest_zone_assignment": (trips.nearest_zone_assignment, trips.NEAREST_ZONE_ASSIGNMENT_SQL),
    "cluster_cost": (demand.cluster_cost, demand.CLUSTER_COST_SQL),
    "mean_baseline": (models.mean_baseline, models.MEAN_BASELINE_SQL),
    "streaming_trip_ingest": (streams.streaming_trip_ingest, streams.STREAMING_TRIP_INGEST_SQL),
    "streaming_hourly_revenue": (streams.streaming_hourly_revenue,
                                 streams.STREAMING_HOURLY_REVENUE_SQL),
    "streaming_zone_counts": (streams.streaming_zone_counts, streams.STREAMING_ZONE_COUNTS_SQL),
    "streaming_dedup": (streams.streaming_dedup, streams.STREAMING_DEDUP_SQL),
    "amount_consistency_check": (fleet.amount_consistency_check,
                                 fleet.AMOUNT_CONSISTENCY_CHECK_SQL),
    "out_of_span_trips": (fleet.out_of_span_trips, fleet.OUT_OF_SPAN_TRIPS_SQL),
    "pickup_heatmap": (demand.pickup_heatmap, demand.PICKUP_HEATMAP_SQL),
    "vendor_summary": (fleet.vendor_summary, fleet.VENDOR_SUMMARY_SQL),
    "zone_travel_time": (demand.zone_travel_time, demand.ZONE_TRAVEL_TIME_SQL),
    "fleet_monthly_comparison": (fleet.fleet_monthly_comparison,
                                 fleet.FLEET_MONTHLY_COMPARISON_SQL),
    "data_quality_profile": (fleet.data_quality_profile, fleet.DATA_QUALITY_PROFILE_SQL),
    "zone_od_matrix": (demand.zone_od_matrix, demand.ZONE_OD_MATRIX_SQL),
    "top_routes": (demand.top_routes, demand.TOP_ROUTES_SQL),
    "hourly_zone_demand": (demand.hourly_zone_demand, demand.HOURLY_ZONE_DEMAND_SQL),
    "weekday_hour_counts": (demand.weekday_hour_counts, demand.WEEKDAY_HOUR_COUNTS_SQL),
    "daily_trip_summary": (demand.daily_trip_summary, demand.DAILY_TRIP_SUMMARY_SQL),
    "monthly_revenue_by_payment": (fleet.monthly_revenue_by_payment,
                                   fleet.MONTHLY_REVENUE_BY_PAYMENT_SQL),
    "rate_code_summary": (demand.rate_code_summary, demand.RATE_CODE_SUMMARY_SQL),
    "tip_rate_by_hour": (demand.tip_rate_by_hour, demand.TIP_RATE_BY_HOUR_SQL),
    "speed_by_hour_weekday": (demand.speed_by_hour_weekday, demand.SPEED_BY_HOUR_WEEKDAY_SQL),
    "fare_per_mile_by_zone": (demand.fare_per_mile_by_zone, demand.FARE_PER_MILE_BY_ZONE_SQL),
    "duration_by_zone_hour": (demand.duration_by_zone_hour, demand.DURATION_BY_ZONE_HOUR_SQL),
    "route_fare_outliers": (demand.route_fare_outliers, demand.ROUTE_FARE_OUTLIERS_SQL),
    "trips_under_way": (demand.trips_under_way, demand.TRIPS_UNDER_WAY_SQL),
    "fleet_zone_od_matrix": (fleet.fleet_zone_od_matrix, fleet.FLEET_ZONE_OD_MATRIX_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} data")
    fn, sql = PAIRS[name]
    got = fn(spark, data_dir).toPandas()
    want = duck(data_dir, sql)
    assert_same_rows(got, want)
