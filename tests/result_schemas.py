"""Output schemas of the named queries, which downstream consumers depend on."""

RESULT_SCHEMAS = {
    "refresh_trip_model": (
        "ride_id STRING, member_casual STRING, rideable_type STRING, started_at TIMESTAMP_NTZ, "
        "ended_at TIMESTAMP_NTZ, start_station_id STRING, start_station_name STRING, end_station_id STRING, "
        "end_station_name STRING, start_hour INT, weekday_name STRING, weekday_num INT, duration_min DOUBLE"
    ),
    "usage_dashboard": (
        "rolled_up INT, member_casual STRING, rideable_type STRING, weekday_num INT, start_hour INT, "
        "total_rides BIGINT, avg_duration_min DOUBLE, member_share DOUBLE"
    ),
    "key_findings_report": (
        "total_rides BIGINT, member_rides BIGINT, member_avg_min DOUBLE, casual_avg_min DOUBLE, casual_uplift DOUBLE, "
        "peak_gap_weekday STRING, peak_gap_min DOUBLE, busiest_station STRING, busiest_rides BIGINT, "
        "busiest_share DOUBLE, station_rows BIGINT, sunday_casual_share DOUBLE"
    ),
    "headline_measures": (
        "total_rides BIGINT, timed_rides BIGINT, avg_duration_min DOUBLE, id_zero_share DOUBLE, member_share DOUBLE"
    ),
    "slicer_card_measures": (
        "choice_id BIGINT, total_rides BIGINT, avg_duration_min DOUBLE, id_zero_rides BIGINT, id_zero_share DOUBLE"
    ),
    "rides_by_rider_type": (
        "member_casual STRING, total_rides BIGINT, ride_share DOUBLE, avg_duration_min DOUBLE, "
        "uplift_vs_member DOUBLE"
    ),
    "rides_by_hour": "start_hour INT, total_rides BIGINT, avg_duration_min DOUBLE, member_share DOUBLE",
    "weekday_duration_gap": (
        "weekday_num INT, weekday_name STRING, casual_avg_min DOUBLE, member_avg_min DOUBLE, gap_min DOUBLE, "
        "is_peak BOOLEAN"
    ),
    "weekday_minutes_share": (
        "weekday_num INT, member_casual STRING, weekday_name STRING, total_minutes DOUBLE, share_of_weekday DOUBLE, "
        "share_of_all DOUBLE"
    ),
    "peak_hours": (
        "member_casual STRING, day_type STRING, start_hour INT, total_rides BIGINT, hour_share DOUBLE, hour_rank INT"
    ),
    "daily_ridership_trend": (
        "member_casual STRING, ride_date DATE, total_rides BIGINT, avg_rides_7d DOUBLE, week_change DOUBLE, "
        "month_to_date BIGINT"
    ),
    "duration_percentiles": (
        "member_casual STRING, rideable_type STRING, timed_rides BIGINT, p25_min DOUBLE, p50_min DOUBLE, "
        "p75_min DOUBLE, p90_min DOUBLE, p99_min DOUBLE"
    ),
    "station_ride_share": "station_name STRING, total_rides BIGINT, ride_share DOUBLE, cumulative_share DOUBLE",
    "network_size_and_spread": (
        "side STRING, station_ids BIGINT, station_names BIGINT, used_names BIGINT, max_rides BIGINT, "
        "min_rides BIGINT, median_rides DOUBLE"
    ),
    "monthly_station_rank_moves": (
        "start_month DATE, station_name STRING, total_rides BIGINT, rank_desc INT, previous_rank INT, rank_gain INT, "
        "entered_top BOOLEAN"
    ),
    "weekend_pass_targets": (
        "station_name STRING, casual_rides BIGINT, casual_minutes DOUBLE, casual_minutes_share DOUBLE, "
        "round_trip_share DOUBLE, target_rank INT"
    ),
    "duplicate_station_names": (
        "station_id STRING, station_name STRING, lat DECIMAL(9,4), lng DECIMAL(9,4), holders BIGINT, "
        "station_rides BIGINT, name_rides BIGINT"
    ),
    "unknown_station_rate": "unknown_sides BIGINT, unknown_station_pct DOUBLE",
    "warehouse_integrity_audit": (
        "column_name STRING, null_rows BIGINT, unknown_rows BIGINT, matched_rows BIGINT, orphan_rows BIGINT, "
        "orphan_keys BIGINT, unused_keys BIGINT, unknown_pct DOUBLE"
    ),
    "duration_outlier_audit": (
        "member_casual STRING, rideable_type STRING, duration_class STRING, rides BIGINT, ride_share DOUBLE, "
        "total_seconds BIGINT, same_station_rides BIGINT"
    ),
    "station_flow_matrix": (
        "start_station_id STRING, end_station_id STRING, start_station_name STRING, end_station_name STRING, "
        "total_rides BIGINT, avg_duration_min DOUBLE, reverse_rides BIGINT, origin_share DOUBLE"
    ),
    "top_routes": (
        "member_casual STRING, day_type STRING, route_no INT, start_station_id STRING, end_station_id STRING, "
        "total_rides BIGINT"
    ),
    "station_hourly_net_flow": (
        "station_id STRING, day_type STRING, hour_of_day INT, departures BIGINT, arrivals BIGINT, net_inflow BIGINT"
    ),
    "daily_dock_out_exposure": (
        "station_id STRING, ride_date DATE, bikes_needed BIGINT, docks_needed BIGINT, closing_balance BIGINT, "
        "lowest_at TIMESTAMP_NTZ"
    ),
    "peak_bikes_in_use": "rideable_type STRING, ride_date DATE, peak_rides BIGINT, peak_at TIMESTAMP_NTZ",
    "station_idle_gaps": (
        "station_id STRING, idle_from TIMESTAMP_NTZ, idle_until TIMESTAMP_NTZ, idle_hours DOUBLE, arrivals BIGINT"
    ),
    "stream_hourly_measures": (
        "hour_start TIMESTAMP_NTZ, total_rides BIGINT, avg_duration_min DOUBLE, member_share DOUBLE"
    ),
    "export_star_files": "table_name STRING, record_text STRING",
    "top_stations": "station_name STRING, total_rides BIGINT, rank_desc INT, rank_asc INT",
    "bottom_stations": "station_name STRING, total_rides BIGINT, rank_desc INT, rank_asc INT",
    "operations_dashboard": (
        "view_type STRING, side STRING, station_name STRING, total_rides BIGINT, rank_desc INT, rank_asc INT"
    ),
    "sliced_station_views": (
        "choice_id BIGINT, station_name STRING, view_type STRING, total_rides BIGINT, rank_desc INT, rank_asc INT"
    ),
    "stream_station_leaderboard": "station_name STRING, total_rides BIGINT, ride_share DOUBLE, rank_desc INT",
    "station_demand_surges": (
        "station_id STRING, ride_date DATE, total_rides BIGINT, expected_rides DOUBLE, surge_score DOUBLE"
    ),
    "category_dimensions": "dimension STRING, label STRING, label_id INT, first_row_seq BIGINT, trip_rows BIGINT",
    "encode_categories": "row_seq BIGINT, ride_id STRING, rideable_type_id INT, member_type_id INT",
    "drop_stationless_trips": (
        "row_seq BIGINT, source_file STRING, ride_id STRING, rideable_type STRING, started_at TIMESTAMP_NTZ, "
        "ended_at TIMESTAMP_NTZ, start_station_name STRING, start_station_id STRING, end_station_name STRING, "
        "end_station_id STRING, start_lat DOUBLE, start_lng DOUBLE, end_lat DOUBLE, end_lng DOUBLE, "
        "member_casual STRING"
    ),
    "row_drop_metrics": "rows_in BIGINT, rows_out BIGINT, rows_dropped BIGINT, drop_pct DOUBLE",
    "stationless_trips": "row_seq BIGINT, source_file STRING, ride_id STRING, empty_side STRING",
    "recover_start_stations": (
        "row_seq BIGINT, start_station_name STRING, start_station_id STRING, donor_row_seq BIGINT"
    ),
    "recover_end_names": "row_seq BIGINT, end_station_id STRING, end_station_name STRING, donor_row_seq BIGINT",
    "normalize_station_ids": "raw_id STRING, station_id STRING, second_pass_id STRING, uses BIGINT",
    "station_observations": (
        "side STRING, station_name STRING, station_id STRING, lat DOUBLE, lng DOUBLE, row_seq BIGINT, uses BIGINT"
    ),
    "station_dimension": "station_id STRING, station_name STRING, lat DOUBLE, lng DOUBLE, side STRING, row_seq BIGINT",
    "stations_by_id": "station_id STRING, station_name STRING, lat DOUBLE, lng DOUBLE, side STRING, row_seq BIGINT",
    "station_id_by_name": "station_name STRING, station_id STRING",
    "station_id_by_coords": "lat DOUBLE, lng DOUBLE, station_id STRING",
    "merged_station_ids": "station_id STRING, kept_station_id STRING, station_name STRING, uses BIGINT",
    "station_id_provenance": (
        "side STRING, id_source STRING, trip_rows BIGINT, overridden BIGINT, unknown_ids BIGINT, orphan_ids BIGINT"
    ),
    "coordinate_override_conflicts": (
        "fallback_id STRING, assigned_id STRING, start_sides BIGINT, end_sides BIGINT, first_row_seq BIGINT"
    ),
    "delivery_quality_report": (
        "source_file STRING, rows_in BIGINT, rows_dropped BIGINT, drop_pct DOUBLE, missing_id_pct DOUBLE, "
        "bad_durations BIGINT, resent_rows BIGINT, main_month DATE, late_rows BIGINT"
    ),
    "raw_column_profile": (
        "column_name STRING, null_values BIGINT, distinct_values BIGINT, max_length INT, too_long BIGINT"
    ),
    "station_identity_groups": (
        "station_id STRING, sightings BIGINT, group_id STRING, group_ids BIGINT, group_names BIGINT"
    ),
    "station_coordinate_drift": (
        "station_id STRING, sightings BIGINT, median_lat DOUBLE, median_lng DOUBLE, far_sightings BIGINT, "
        "stored_offset_m DOUBLE"
    ),
    "snap_to_nearest_station": "row_seq BIGINT, side STRING, station_id STRING, distance_m DOUBLE, candidates BIGINT",
    "upsert_stations": "station_id STRING, station_name STRING, lat DOUBLE, lng DOUBLE, change_type STRING",
    "extend_category_dimensions": "dimension STRING, label STRING, label_id BIGINT, is_new BOOLEAN",
    "merge_daily_measures": (
        "ride_date DATE, member_casual STRING, rideable_type STRING, total_rides BIGINT, timed_rides BIGINT, "
        "avg_duration_min DOUBLE, files BIGINT"
    ),
    "stream_trip_facts": (
        "row_seq BIGINT, ride_id STRING, rideable_type_id BIGINT, member_type_id BIGINT, started_at TIMESTAMP_NTZ, "
        "ended_at TIMESTAMP_NTZ, start_station_id STRING, end_station_id STRING"
    ),
    "stream_station_registry": (
        "station_id STRING, first_name STRING, latest_name STRING, sightings BIGINT, first_seen TIMESTAMP_NTZ, "
        "last_seen TIMESTAMP_NTZ, is_new BOOLEAN"
    ),
    "validate_trip_folder": "file_name STRING, files BIGINT, size_bytes BIGINT, size_mb DOUBLE, data_rows BIGINT",
    "header_contract_report": "file_path STRING, status STRING, missing_columns STRING, extra_columns INT",
    "scan_trip_files": (
        "file_name STRING, row_no BIGINT, ride_id STRING, rideable_type STRING, started_at TIMESTAMP_NTZ, "
        "ended_at TIMESTAMP_NTZ, start_station_name STRING, start_station_id STRING, end_station_name STRING, "
        "end_station_id STRING, start_lat DOUBLE, start_lng DOUBLE, end_lat DOUBLE, end_lng DOUBLE, "
        "member_casual STRING"
    ),
    "stream_trip_files": (
        "file_name STRING, data_rows BIGINT, stationless_rows BIGINT, member_rows BIGINT, first_start TIMESTAMP_NTZ, "
        "last_start TIMESTAMP_NTZ"
    ),
    "cleaning_run_summary": (
        "folder STRING, status STRING, valid_files BIGINT, rows_in BIGINT, rows_dropped BIGINT, rows_out BIGINT, "
        "drop_pct DOUBLE, station_rows BIGINT, unknown_station_pct DOUBLE"
    ),
    "reload_dimensions": "table_name STRING, entry_id STRING, label STRING, lat DECIMAL(9,4), lng DECIMAL(9,4)",
    "reload_warehouse": (
        "ride_id STRING, rideable_type_id INT, member_type_id INT, started_at TIMESTAMP_NTZ, ended_at TIMESTAMP_NTZ, "
        "start_station_id STRING, end_station_id STRING"
    ),
    "fact_load_rejects": "file_path STRING, line_no BIGINT, line_text STRING, reason STRING, column_name STRING",
    "resume_fact_load": "file_path STRING, status STRING, data_lines BIGINT, loaded_rows BIGINT",
    "repeated_ride_ids": (
        "ride_id STRING, copies BIGINT, versions BIGINT, files BIGINT, first_row_seq BIGINT, last_row_seq BIGINT"
    ),
    "stream_distinct_rides": (
        "ride_id STRING, rideable_type STRING, started_at TIMESTAMP_NTZ, ended_at TIMESTAMP_NTZ, "
        "start_station_name STRING, start_station_id STRING, end_station_name STRING, end_station_id STRING, "
        "start_lat DOUBLE, start_lng DOUBLE, end_lat DOUBLE, end_lng DOUBLE, member_casual STRING, row_seq BIGINT, "
        "copies BIGINT"
    ),
    "station_name_history": (
        "station_id STRING, version_no INT, station_name STRING, valid_from DATE, valid_to DATE, days_seen BIGINT"
    ),
    "off_dock_hotspots": (
        "cell_lat BIGINT, cell_lng BIGINT, cells BIGINT, trip_ends BIGINT, centre_lat DOUBLE, centre_lng DOUBLE"
    ),
    "distance_and_speed": (
        "member_casual STRING, rideable_type STRING, too_fast_rides BIGINT, measured_rides BIGINT, avg_km DOUBLE, "
        "speed_kmh DOUBLE"
    ),
}
