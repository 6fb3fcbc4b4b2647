"""DuckDB reference SQL for the queries in ``cleaning``."""

from spokehouse.queries.shared_sql import (
    CLEANING_CTES,
    DELIVERED_CTE,
    KEPT_TRIPS_CTE,
    SIDES_CTES,
    IS_STATIONLESS,
    VALID_DURATION_SECONDS,
    is_empty,
    haversine_metres_sql,
    normalized,
    is_usable_position_sql,
)
from spokehouse.schema import TRIP_COLUMNS

_CLEANED = f"WITH {DELIVERED_CTE}, {CLEANING_CTES}"

BUILD_STAR_SCHEMA = f"{_CLEANED} SELECT * FROM fact"

CATEGORY_DIMENSIONS = """
SELECT dimension, label, (row_number() OVER (PARTITION BY dimension ORDER BY min(row_seq)) - 1)::INT AS label_id,
       min(row_seq) AS first_row_seq, count(*) AS trip_rows
FROM (
    SELECT 'members' AS dimension, member_casual AS label, row_seq FROM raw_trips
    UNION ALL SELECT 'rideable', rideable_type, row_seq FROM raw_trips
)
WHERE label IS NOT NULL GROUP BY dimension, label
"""

ENCODE_CATEGORIES = f"""{_CLEANED}
SELECT row_seq, ride_id, rideable_type_id, member_type_id
FROM delivered LEFT JOIN rider_ids USING (member_casual) LEFT JOIN vehicle_ids USING (rideable_type)
"""

DROP_STATIONLESS_TRIPS = f"WITH {DELIVERED_CTE}, {KEPT_TRIPS_CTE} SELECT * FROM kept"

ROW_DROP_METRICS = f"""
WITH {DELIVERED_CTE}, {KEPT_TRIPS_CTE}
SELECT (SELECT count(*) FROM raw_trips) AS rows_in, count(*) AS rows_out,
       (SELECT count(*) FROM raw_trips) - count(*) AS rows_dropped,
       coalesce(100 - 100 * count(*) / nullif((SELECT count(*) FROM raw_trips), 0), 0) AS drop_pct
FROM kept
"""

STATIONLESS_TRIPS = f"""
WITH {DELIVERED_CTE}
SELECT row_seq, source_file, ride_id,
       CASE WHEN {is_empty("start")} AND {is_empty("end")} THEN 'both' WHEN {is_empty("start")} THEN 'start' ELSE 'end'
       END AS empty_side
FROM delivered WHERE {IS_STATIONLESS}
"""

RECOVER_START_STATIONS = f"""{_CLEANED}
SELECT k.row_seq, coalesce(k.start_station_name, d.start_station_name) AS start_station_name,
       coalesce(k.start_station_id, d.start_station_id) AS start_station_id, d.row_seq AS donor_row_seq
FROM kept k LEFT JOIN start_donors d
    ON k.start_lat IS NOT DISTINCT FROM d.start_lat AND k.start_lng IS NOT DISTINCT FROM d.start_lng
WHERE k.start_station_name IS NULL OR k.start_station_id IS NULL
"""

RECOVER_END_NAMES = f"""{_CLEANED}
SELECT k.row_seq, k.end_station_id, d.end_station_name, d.row_seq AS donor_row_seq
FROM kept k LEFT JOIN end_donors d ON k.end_station_id = d.end_station_id WHERE k.end_station_name IS NULL
"""

NORMALIZE_STATION_IDS = f"""
WITH {SIDES_CTES}
SELECT raw_id, station_id, {normalized("station_id")} AS second_pass_id, count(*) AS uses
FROM sides WHERE raw_id IS NOT NULL GROUP BY raw_id, station_id
"""

STATION_OBSERVATIONS = f"""
WITH {SIDES_CTES}, {KEPT_TRIPS_CTE}
SELECT side, station_name, raw_id AS station_id, lat, lng, min(row_seq) AS row_seq, count(*) AS uses
FROM sides SEMI JOIN kept USING (row_seq) GROUP BY side, station_name, raw_id, lat, lng
"""

STATIONS_BY_ID = f"{_CLEANED} SELECT * EXCLUDE (side_no) FROM first_per_id"

STATION_ID_BY_NAME = f"{_CLEANED} SELECT station_name, station_id FROM last_with_name"

STATION_ID_BY_COORDS = f"{_CLEANED} SELECT lat, lng, station_id FROM last_at_position WHERE lat + lng IS NOT NULL"

STATION_DIMENSION = f"{_CLEANED} SELECT * EXCLUDE (side_no) FROM station_rows"

MERGED_STATION_IDS = f"""{_CLEANED}
SELECT f.station_id, s.station_id AS kept_station_id, f.station_name,
       (SELECT count(*) FROM cleaned_sides WHERE id_twice = f.station_id) AS uses
FROM first_per_id f JOIN station_rows s
    ON f.station_name = s.station_name AND f.lat IS NOT DISTINCT FROM s.lat AND f.lng IS NOT DISTINCT FROM s.lng
WHERE f.station_id <> s.station_id
"""

STATION_ID_PROVENANCE = f"""{_CLEANED}
SELECT side,
       CASE WHEN position_id IS NOT NULL THEN 'coordinates' WHEN id_once IS NOT NULL THEN 'own_id'
            WHEN name_id IS NOT NULL THEN 'name' ELSE 'none' END AS id_source,
       count(*) AS trip_rows, count(*) FILTER (id_twice <> assigned_id) AS overridden,
       count(*) FILTER (assigned_id = '-1') AS unknown_ids,
       count(*) FILTER (assigned_id <> '-1' AND assigned_id NOT IN (SELECT station_id FROM station_rows)) AS orphan_ids
FROM resolved GROUP BY side, id_source
"""

COORDINATE_OVERRIDE_CONFLICTS = f"""{_CLEANED}
SELECT fallback_id, assigned_id, count(*) FILTER (side = 'start') AS start_sides,
       count(*) FILTER (side = 'end') AS end_sides, min(row_seq) AS first_row_seq
FROM resolved WHERE fallback_id <> assigned_id GROUP BY ALL
"""

REPEATED_RIDE_IDS = f"""
WITH {DELIVERED_CTE}, {KEPT_TRIPS_CTE}
SELECT ride_id, count(*) AS copies, count(DISTINCT ({", ".join(TRIP_COLUMNS)})) AS versions,
       count(DISTINCT source_file) AS files, min(row_seq) AS first_row_seq, max(row_seq) AS last_row_seq
FROM kept GROUP BY ride_id HAVING count(*) > 1
"""

DELIVERY_QUALITY_REPORT = f"""
WITH {DELIVERED_CTE},
main_months AS (
    SELECT source_file, date_trunc('month', started_at)::DATE AS main_month
    FROM delivered WHERE started_at IS NOT NULL GROUP BY source_file, main_month
    QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY count(*) DESC, main_month) = 1
),
numbered AS (SELECT *, row_number() OVER (PARTITION BY ride_id ORDER BY row_seq) AS copy_no FROM delivered)
SELECT source_file, count(*) AS rows_in, count(*) FILTER ({IS_STATIONLESS}) AS rows_dropped,
       100 * rows_dropped / rows_in AS drop_pct,
       100 * (count(*) FILTER (start_station_id IS NULL) + count(*) FILTER (end_station_id IS NULL)) / (2 * rows_in)
           AS missing_id_pct,
       count(*) FILTER ({VALID_DURATION_SECONDS} IS NULL) AS bad_durations,
       count(ride_id) FILTER (copy_no > 1) AS resent_rows, main_month,
       count(*) FILTER (started_at < main_month) AS late_rows
FROM numbered LEFT JOIN main_months USING (source_file) GROUP BY source_file, main_month
"""

_TEXT_LIMITS = {
    "ride_id": 50,
    "rideable_type": 20,
    "start_station_name": 100,
    "start_station_id": 20,
    "end_station_name": 100,
    "end_station_id": 20,
    "member_casual": 20,
}


def _column_profile_sql(name: str) -> str:
    length_stats_sql = "NULL::INT, NULL::BIGINT"
    if name in _TEXT_LIMITS:
        too_long_count_sql = f"count(*) FILTER (length({name}) > {_TEXT_LIMITS[name]})"
        length_stats_sql = (
            f"max(length({name}))::INT AS max_length, {too_long_count_sql} AS too_long"
        )
    return f"""
SELECT '{name}' AS column_name, count(*) - count({name}) AS null_values, count(DISTINCT {name}) AS distinct_values,
       {length_stats_sql}
FROM delivered"""


RAW_COLUMN_PROFILE = f"WITH {DELIVERED_CTE} " + " UNION ALL ".join(
    map(_column_profile_sql, TRIP_COLUMNS)
)

STATION_COORDINATE_DRIFT = f"""
WITH {SIDES_CTES},
placed AS (
    SELECT station_id, lat, lng, median(lat) OVER station AS median_lat, median(lng) OVER station AS median_lng
    FROM sides WHERE station_id IS NOT NULL AND {is_usable_position_sql("lat", "lng")} WINDOW station AS (PARTITION BY station_id)
),
scatter AS (
    SELECT station_id, count(*) AS sightings, median_lat, median_lng,
           count(*) FILTER ({haversine_metres_sql("lat", "lng", "median_lat", "median_lng")} > 100) AS far_sightings
    FROM placed GROUP BY ALL
),
offsets AS (
    SELECT scatter.*, {haversine_metres_sql("lat::DOUBLE", "lng::DOUBLE", "median_lat", "median_lng")} AS offset_m
    FROM scatter LEFT JOIN stations USING (station_id)
)
SELECT * EXCLUDE (offset_m), CASE WHEN offset_m < 0.001 THEN 0 ELSE offset_m END AS stored_offset_m FROM offsets
"""

SNAP_TO_NEAREST_STATION = f"""
WITH {SIDES_CTES},
off_dock AS (SELECT * FROM sides WHERE raw_id IS NULL AND station_name IS NULL AND {is_usable_position_sql("lat", "lng")}),
near AS (
    SELECT row_seq, side, s.station_id, {haversine_metres_sql("o.lat", "o.lng", "s.lat::DOUBLE", "s.lng::DOUBLE")} AS distance_m
    FROM off_dock o JOIN stations s ON s.lat::DOUBLE BETWEEN o.lat - 0.001 AND o.lat + 0.001 WHERE distance_m <= 100
),
measured AS (
    SELECT *, min(distance_m) OVER one_side AS least_m, count(*) OVER one_side AS candidates
    FROM near WINDOW one_side AS (PARTITION BY row_seq, side)
),
nearest AS (
    SELECT * FROM measured WHERE distance_m <= least_m + 1e-6
    QUALIFY row_number() OVER (PARTITION BY row_seq, side ORDER BY station_id) = 1
)
SELECT row_seq, side, nearest.station_id, distance_m, coalesce(candidates, 0) AS candidates
FROM off_dock LEFT JOIN nearest USING (row_seq, side)
"""

STATION_NAME_HISTORY = f"""
WITH {SIDES_CTES},
daily AS (
    SELECT station_id, seen_at::DATE AS seen_on, station_name FROM sides
    WHERE station_id IS NOT NULL AND station_name IS NOT NULL AND seen_at IS NOT NULL
    GROUP BY station_id, seen_on, station_name
    QUALIFY row_number() OVER (PARTITION BY station_id, seen_on ORDER BY count(*) DESC, station_name) = 1
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY seen_on)
            - row_number() OVER (PARTITION BY station_id, station_name ORDER BY seen_on) AS run
    FROM daily
)
SELECT station_id, (row_number() OVER in_order)::INT AS version_no, station_name, min(seen_on) AS valid_from,
       lead(min(seen_on)) OVER in_order AS valid_to, count(*) AS days_seen
FROM runs GROUP BY station_id, station_name, run WINDOW in_order AS (PARTITION BY station_id ORDER BY min(seen_on))
"""

STATION_IDENTITY_GROUPS = f"""
WITH RECURSIVE {SIDES_CTES},
ids AS (SELECT station_id, count(*) AS sightings FROM sides WHERE station_id IS NOT NULL GROUP BY ALL),
named AS (SELECT DISTINCT station_id, station_name FROM sides WHERE station_id IS NOT NULL AND station_name <> ''),
reached AS (
    SELECT station_id, station_id AS other FROM ids
    UNION
    SELECT r.station_id, b.station_id
    FROM reached r JOIN named a ON r.other = a.station_id JOIN named b USING (station_name)
)
SELECT i.station_id, i.sightings, first(o.station_id ORDER BY o.sightings DESC, o.station_id) AS group_id,
       count(DISTINCT other) AS group_ids, count(DISTINCT station_name) AS group_names
FROM ids i
JOIN reached r ON i.station_id = r.station_id
JOIN ids o ON other = o.station_id
LEFT JOIN named n ON other = n.station_id
GROUP BY ALL
"""
