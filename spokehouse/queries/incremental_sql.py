"""DuckDB reference SQL that computes the final results of the ``incremental`` queries in a single batch."""

from spokehouse.queries.cleaning_sql import CATEGORY_DIMENSIONS
from spokehouse.queries.files_sql import landing_folder_ctes
from spokehouse.queries.shared_sql import (
    DELIVERED_CTE,
    DOCK_EVENTS_CTE,
    EVENT_COUNTS,
    KEPT_TRIPS_CTE,
    MEASURES,
    TRIP_MODEL_CTE,
    SIDES_CTES,
    IS_STATIONLESS,
    VALID_DURATION_SECONDS,
    normalized,
    round_coordinate_sql,
)

UPSERT_TRIP_FACTS = f"""
WITH {DELIVERED_CTE}, {KEPT_TRIPS_CTE},
winners AS (
    SELECT ride_id, ride_type_id AS rideable_type_id, member_type_id, started_at, ended_at,
           coalesce({normalized("start_station_id")}, '-1') AS start_station_id,
           coalesce({normalized("end_station_id")}, '-1') AS end_station_id
    FROM kept LEFT JOIN members USING (member_casual) LEFT JOIN rideable USING (rideable_type)
    WHERE ride_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY row_seq DESC) = 1
)
SELECT *, if(EXISTS (FROM trips t WHERE t.ride_id = w.ride_id), 'updated', 'inserted') AS change_type FROM winners w
UNION ALL
SELECT *, 'kept' FROM trips ANTI JOIN winners USING (ride_id)
"""

UPSERT_STATIONS = f"""
WITH {SIDES_CTES},
winners AS (
    SELECT station_id, station_name, {round_coordinate_sql("lat")} AS lat, {round_coordinate_sql("lng")} AS lng
    FROM sides WHERE station_id IS NOT NULL AND station_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY side_no, row_seq) = 1
)
SELECT w.*, CASE WHEN s.station_id IS NULL THEN 'inserted'
                 WHEN w.station_name <> s.station_name OR w.lat IS DISTINCT FROM s.lat::DOUBLE
                      OR w.lng IS DISTINCT FROM s.lng::DOUBLE THEN 'updated'
                 ELSE 'unchanged' END AS change_type
FROM winners w LEFT JOIN stations s ON w.station_id = s.station_id
UNION ALL
SELECT station_id, station_name, lat::DOUBLE, lng::DOUBLE, 'unseen' FROM stations ANTI JOIN winners USING (station_id)
"""

EXTEND_CATEGORY_DIMENSIONS = f"""
WITH observed AS ({CATEGORY_DIMENSIONS}),
listed AS (
    SELECT 'members' AS dimension, member_casual AS label, member_type_id AS label_id FROM members
    UNION ALL SELECT 'rideable', rideable_type, ride_type_id FROM rideable
)
SELECT *, false AS is_new FROM listed
UNION ALL
SELECT dimension, label,
       (SELECT coalesce(max(label_id), -1) FROM listed l WHERE l.dimension = o.dimension)
       + row_number() OVER (PARTITION BY dimension ORDER BY first_row_seq),
       true
FROM observed o ANTI JOIN listed USING (dimension, label)
"""

MERGE_DAILY_MEASURES = f"""
SELECT started_at::DATE AS ride_date, member_casual, rideable_type, count(*) AS total_rides,
       count({VALID_DURATION_SECONDS}) AS timed_rides, avg({VALID_DURATION_SECONDS}) / 60 AS avg_duration_min,
       count(DISTINCT source_file) AS files
FROM raw_trips GROUP BY ALL
"""

STREAM_TRIP_FILES = f"""
WITH {landing_folder_ctes("data")}
SELECT file_name, count(*) AS data_rows, count(*) FILTER ({IS_STATIONLESS}) AS stationless_rows,
       count(*) FILTER (member_casual = 'member') AS member_rows,
       min(started_at) AS first_start, max(started_at) AS last_start
FROM scanned GROUP BY file_name
"""


def _resolve_station_id_sql(side: str) -> str:
    return f"""coalesce(
        (SELECT max(station_id) FROM stations WHERE lat::DOUBLE = {side}_lat AND lng::DOUBLE = {side}_lng),
        {normalized(f"{side}_station_id")},
        (SELECT max(station_id) FROM stations WHERE station_name = {side}_station_name),
        '-1') AS {side}_station_id"""


STREAM_TRIP_FACTS = f"""
WITH {DELIVERED_CTE}, {KEPT_TRIPS_CTE}
SELECT row_seq, ride_id, ride_type_id AS rideable_type_id, member_type_id, started_at, ended_at,
       {_resolve_station_id_sql("start")}, {_resolve_station_id_sql("end")}
FROM kept LEFT JOIN members USING (member_casual) LEFT JOIN rideable USING (rideable_type)
"""

STREAM_DISTINCT_RIDES = """
SELECT * EXCLUDE (row_seq, source_file), row_seq, count(*) OVER (PARTITION BY ride_id) AS copies
FROM raw_trips WHERE ride_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY row_seq DESC) = 1
"""

STREAM_HOURLY_MEASURES = f"""
WITH {TRIP_MODEL_CTE}
SELECT date_trunc('hour', started_at) AS hour_start, {MEASURES} FROM model WHERE started_at IS NOT NULL GROUP BY ALL
"""

STREAM_STATION_LEADERBOARD = f"""
WITH {TRIP_MODEL_CTE}
SELECT start_station_name AS station_name, count(*) AS total_rides,
       count(*) / (SELECT count(*) FROM trips) AS ride_share,
       (dense_rank() OVER (ORDER BY count(*) DESC))::INT AS rank_desc
FROM model GROUP BY start_station_name QUALIFY rank_desc <= 10
"""

STREAM_DOCK_OUT_ALERTS = f"""
WITH {DOCK_EVENTS_CTE}
SELECT station_id, time_bucket(INTERVAL 15 MINUTE, seen_at) - to_minutes(earlier) AS window_start, {EVENT_COUNTS},
       departures - arrivals AS net_outflow
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM dock_events)
GROUP BY station_id, window_start HAVING net_outflow >= 2
"""

STREAM_STATION_REGISTRY = f"""
WITH {SIDES_CTES}
SELECT station_id, first(station_name ORDER BY row_seq, side_no) AS first_name,
       last(station_name ORDER BY row_seq, side_no) AS latest_name, count(*) AS sightings,
       min(seen_at) AS first_seen, max(seen_at) AS last_seen,
       station_id NOT IN (SELECT station_id FROM stations) AS is_new
FROM sides WHERE station_id IS NOT NULL AND station_name IS NOT NULL GROUP BY station_id
"""

STREAM_STATION_BUSY_SPELLS = f"""
WITH {DOCK_EVENTS_CTE},
pauses AS (
    SELECT *, epoch_us(seen_at) - epoch_us(lag(seen_at) OVER (PARTITION BY station_id ORDER BY seen_at)) AS pause_us
    FROM dock_events WHERE change < 0
),
numbered AS (
    SELECT *, count(*) FILTER (pause_us > 900000000) OVER (PARTITION BY station_id ORDER BY seen_at) AS spell_no
    FROM pauses
)
SELECT station_id, min(seen_at) AS spell_start, max(seen_at) AS spell_end, count(*) AS departures
FROM numbered GROUP BY station_id, spell_no HAVING count(*) >= 2
"""
