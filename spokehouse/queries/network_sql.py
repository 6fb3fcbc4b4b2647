"""DuckDB reference SQL for the exact queries in ``network``."""

from spokehouse.queries.shared_sql import (
    DOCK_EVENTS_CTE,
    EVENT_COUNTS,
    TRIP_MODEL_CTE,
    VALID_DURATION_SECONDS,
    day_type_sql,
    haversine_metres_sql,
    is_usable_position_sql,
)

_KNOWN_STATIONS = "start_station_id <> '-1' AND end_station_id <> '-1'"

STATION_FLOW_MATRIX = f"""
WITH {TRIP_MODEL_CTE},
routes AS (
    SELECT start_station_id, end_station_id, start_station_name, end_station_name, count(*) AS total_rides,
           avg(valid_seconds) / 60 AS avg_duration_min
    FROM model WHERE {_KNOWN_STATIONS} GROUP BY ALL
)
SELECT r.*, coalesce(back.total_rides, 0) AS reverse_rides,
       r.total_rides / sum(r.total_rides) OVER (PARTITION BY r.start_station_id) AS origin_share
FROM routes r LEFT JOIN routes back
    ON r.start_station_id = back.end_station_id AND r.end_station_id = back.start_station_id
"""

TOP_ROUTES = f"""
WITH {TRIP_MODEL_CTE}
SELECT member_casual, {day_type_sql("started_at")} AS day_type,
       (row_number() OVER (
           PARTITION BY member_casual, day_type ORDER BY count(*) DESC, start_station_id, end_station_id
       ))::INT AS route_no,
       start_station_id, end_station_id, count(*) AS total_rides
FROM model WHERE {_KNOWN_STATIONS} AND start_station_id <> end_station_id AND started_at IS NOT NULL
GROUP BY member_casual, day_type, start_station_id, end_station_id QUALIFY route_no <= 10
"""

STATION_HOURLY_NET_FLOW = f"""
WITH {DOCK_EVENTS_CTE}
SELECT station_id, {day_type_sql("seen_at")} AS day_type, hour(seen_at)::INT AS hour_of_day, {EVENT_COUNTS},
       arrivals - departures AS net_inflow
FROM dock_events GROUP BY station_id, day_type, hour_of_day
"""

DAILY_DOCK_OUT_EXPOSURE = f"""
WITH {DOCK_EVENTS_CTE},
balances AS (
    SELECT *, (sum(change) OVER (PARTITION BY station_id, seen_at::DATE ORDER BY seen_at))::BIGINT AS balance
    FROM dock_events
)
SELECT station_id, seen_at::DATE AS ride_date, greatest(-min(balance), 0) AS bikes_needed,
       greatest(max(balance), 0) AS docks_needed, sum(change)::BIGINT AS closing_balance,
       CASE WHEN min(balance) < 0 THEN first(seen_at ORDER BY balance, seen_at) END AS lowest_at
FROM balances GROUP BY station_id, ride_date
"""

PEAK_BIKES_IN_USE = f"""
WITH {TRIP_MODEL_CTE},
changes AS (
    SELECT rideable_type, unnest([started_at, ended_at, ended_at::DATE::TIMESTAMP]) AS instant,
           unnest([1, -1, 0]) AS change
    FROM model WHERE valid_seconds IS NOT NULL
),
levels AS (
    SELECT rideable_type, instant::DATE AS ride_date,
           (sum(change) OVER (PARTITION BY rideable_type ORDER BY instant))::BIGINT AS peak_rides, instant AS peak_at
    FROM changes
)
SELECT * FROM levels WHERE peak_rides > 0
QUALIFY row_number() OVER (PARTITION BY rideable_type, ride_date ORDER BY peak_rides DESC, peak_at) = 1
"""

STATION_IDLE_GAPS = f"""
WITH {DOCK_EVENTS_CTE},
gaps AS (
    SELECT station_id, seen_at AS idle_from,
           lead(seen_at) OVER (PARTITION BY station_id ORDER BY seen_at) AS idle_until,
           (epoch_us(idle_until) - epoch_us(idle_from)) / 3.6e9 AS idle_hours
    FROM dock_events WHERE change < 0 QUALIFY idle_hours >= 24
)
SELECT g.*, count(seen_at) AS arrivals
FROM gaps g LEFT JOIN (FROM dock_events WHERE change > 0) a
    ON g.station_id = a.station_id AND seen_at > idle_from AND seen_at < idle_until
GROUP BY ALL
"""

STATION_DEMAND_SURGES = f"""
WITH {DOCK_EVENTS_CTE},
counts AS (
    SELECT station_id, seen_at::DATE AS ride_date, count(*) AS total_rides
    FROM dock_events WHERE change < 0 GROUP BY ALL
),
comparisons AS (SELECT *, ride_date - unnest([7, 14, 21, 28]) AS earlier FROM counts)
SELECT c.station_id, c.ride_date, c.total_rides, avg(coalesce(e.total_rides, 0)) AS expected_rides,
       (c.total_rides - expected_rides) / sqrt(expected_rides + 1) AS surge_score
FROM comparisons c LEFT JOIN counts e ON c.station_id = e.station_id AND c.earlier = e.ride_date
WHERE earlier IN (SELECT ride_date FROM counts)
GROUP BY c.station_id, c.ride_date, c.total_rides HAVING count(*) >= 2 AND surge_score >= 3
"""

DISTANCE_AND_SPEED = f"""
WITH measured AS (
    SELECT member_casual, rideable_type, {haversine_metres_sql("start_lat", "start_lng", "end_lat", "end_lng")} / 1000 AS km,
           {VALID_DURATION_SECONDS} / 3600 AS length_h, km / length_h > 50 AS is_too_fast
    FROM raw_trips
)
SELECT member_casual, rideable_type, count(*) FILTER (is_too_fast) AS too_fast_rides,
       count(*) FILTER (NOT is_too_fast) AS measured_rides, avg(km) FILTER (NOT is_too_fast) AS avg_km,
       sum(km) FILTER (NOT is_too_fast) / sum(length_h) FILTER (NOT is_too_fast) AS speed_kmh
FROM measured WHERE is_too_fast IS NOT NULL GROUP BY ALL
"""

OFF_DOCK_HOTSPOTS = f"""
WITH RECURSIVE off_dock AS (
    SELECT end_lat, end_lng, [floor(end_lat * 1000)::BIGINT, floor(end_lng * 1000)::BIGINT] AS cell
    FROM raw_trips WHERE end_station_name IS NULL AND end_station_id IS NULL AND {is_usable_position_sql("end_lat", "end_lng")}
),
dense AS (
    SELECT cell FROM off_dock GROUP BY cell HAVING count(*) >= 2 AND count(*) * 2000 >= (SELECT count(*) FROM off_dock)
),
touching AS (
    SELECT a.cell AS other, b.cell AS neighbour FROM dense a JOIN dense b
        ON b.cell[1] BETWEEN a.cell[1] - 1 AND a.cell[1] + 1 AND abs(a.cell[2] - b.cell[2]) <= 1
),
reached AS (
    SELECT cell, cell AS other FROM dense UNION SELECT cell, neighbour FROM reached JOIN touching USING (other)
),
hotspots AS (SELECT cell, min(other) AS hotspot FROM reached GROUP BY cell)
SELECT hotspot[1] AS cell_lat, hotspot[2] AS cell_lng, count(DISTINCT cell) AS cells, count(*) AS trip_ends,
       avg(end_lat) AS centre_lat, avg(end_lng) AS centre_lng
FROM off_dock JOIN hotspots USING (cell) GROUP BY hotspot
"""
