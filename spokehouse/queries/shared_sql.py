"""SQL fragments shared by the DuckDB reference queries.

The reference queries apply the rules row by row, without the Spark code's scalability
optimizations, so that they validate it independently.
"""

WHITE_SPACE = r"\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"

DURATION_SECONDS = "date_diff('second', date_trunc('second', started_at), date_trunc('second', ended_at))"
VALID_DURATION_SECONDS = (
    f"CASE WHEN {DURATION_SECONDS} BETWEEN 60 AND 86400 THEN {DURATION_SECONDS} END"
)


def normalized(raw_id: str) -> str:
    stripped = (
        f"regexp_replace({raw_id}, '^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$', '', 'g')"
    )
    return rf"nullif(nullif(nullif(regexp_replace(rtrim({stripped}, '_'), '\.0+$', ''), ''), 'nan'), 'None')"


def round_coordinate_sql(coordinate: str) -> str:
    return f"round_even({coordinate} * 1e4, 0) / 1e4"


def is_usable_position_sql(lat: str, lng: str) -> str:
    return f"({lat} BETWEEN -90 AND 90 AND {lng} BETWEEN -180 AND 180 AND NOT ({lat} = 0 AND {lng} = 0))"


def haversine_metres_sql(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> str:
    haversine = (
        f"pow(sin(radians({lat_b} - {lat_a}) / 2), 2)"
        f" + cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lng_b} - {lng_a}) / 2), 2)"
    )
    has_valid_positions = f"{is_usable_position_sql(lat_a, lng_a)} AND {is_usable_position_sql(lat_b, lng_b)}"
    return f"(CASE WHEN {has_valid_positions} THEN 2 * 6371000 * asin(sqrt(least({haversine}, 1))) END)"


def day_type_sql(timestamp: str) -> str:
    return f"CASE WHEN isodow({timestamp}) >= 6 THEN 'weekend' ELSE 'workday' END"


def is_empty(side: str) -> str:
    return f"({side}_station_name IS NULL AND {side}_station_id IS NULL AND {side}_lat IS NULL AND {side}_lng IS NULL)"


IS_STATIONLESS = f"({is_empty('start')} OR {is_empty('end')})"

# Defines `delivered`: raw_trips with NaN coordinates replaced by null.
DELIVERED_CTE = """
delivered AS (
    SELECT * REPLACE (
        nullif(start_lat, 'NaN'::DOUBLE) AS start_lat, nullif(start_lng, 'NaN'::DOUBLE) AS start_lng,
        nullif(end_lat, 'NaN'::DOUBLE) AS end_lat, nullif(end_lng, 'NaN'::DOUBLE) AS end_lng)
    FROM raw_trips
)"""

KEPT_TRIPS_CTE = f"kept AS (SELECT * FROM delivered WHERE NOT {IS_STATIONLESS})"

# Defines `sides`: raw trips unpivoted into start and end rows, with the station id both raw and normalized once.
SIDES_CTES = f"""{DELIVERED_CTE},
sides AS (
    SELECT *, {normalized('raw_id')} AS station_id
    FROM (
        SELECT row_seq, 'start' AS side, 0 AS side_no, start_station_id AS raw_id, start_station_name AS station_name,
               start_lat AS lat, start_lng AS lng, started_at AS seen_at
        FROM delivered
        UNION ALL
        SELECT row_seq, 'end', 1, end_station_id, end_station_name, end_lat, end_lng, ended_at FROM delivered
    )
)"""

# Cleans `delivered` to produce `rider_ids`, `vehicle_ids`, `station_rows` and `fact`.
CLEANING_CTES = f"""{KEPT_TRIPS_CTE},
rider_ids AS (
    SELECT member_casual, (row_number() OVER (ORDER BY min(row_seq)) - 1)::INT AS member_type_id
    FROM delivered WHERE member_casual IS NOT NULL GROUP BY member_casual
),
vehicle_ids AS (
    SELECT rideable_type, (row_number() OVER (ORDER BY min(row_seq)) - 1)::INT AS rideable_type_id
    FROM delivered WHERE rideable_type IS NOT NULL GROUP BY rideable_type
),
start_donors AS (
    SELECT * FROM kept WHERE start_station_name IS NOT NULL AND start_station_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY start_lat, start_lng ORDER BY row_seq) = 1
),
end_donors AS (
    SELECT * FROM kept WHERE end_station_name IS NOT NULL AND end_station_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY end_station_id ORDER BY row_seq) = 1
),
recovered AS (
    SELECT k.row_seq, 'start' AS side, 0 AS side_no, coalesce(k.start_station_id, d.start_station_id) AS raw_id,
           coalesce(k.start_station_name, d.start_station_name) AS station_name, k.start_lat AS lat, k.start_lng AS lng
    FROM kept k LEFT JOIN start_donors d
        ON k.start_lat IS NOT DISTINCT FROM d.start_lat AND k.start_lng IS NOT DISTINCT FROM d.start_lng
    UNION ALL
    SELECT k.row_seq, 'end', 1, k.end_station_id, coalesce(k.end_station_name, d.end_station_name), k.end_lat, k.end_lng
    FROM kept k LEFT JOIN end_donors d ON k.end_station_id = d.end_station_id
),
cleaned_sides AS (
    SELECT *, {normalized('id_once')} AS id_twice FROM (SELECT *, {normalized('raw_id')} AS id_once FROM recovered)
),
first_per_id AS (
    SELECT id_twice AS station_id, station_name, {round_coordinate_sql('lat')} AS lat, {round_coordinate_sql('lng')} AS lng,
           side, side_no, row_seq
    FROM cleaned_sides WHERE id_twice IS NOT NULL AND station_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_twice ORDER BY side_no, row_seq) = 1
),
station_rows AS (
    SELECT * FROM first_per_id
    QUALIFY row_number() OVER (PARTITION BY station_name, lat, lng ORDER BY side_no, row_seq) = 1
),
last_at_position AS (
    SELECT * FROM station_rows QUALIFY row_number() OVER (PARTITION BY lat, lng ORDER BY side_no DESC, row_seq DESC) = 1
),
last_with_name AS (
    SELECT * FROM station_rows
    QUALIFY row_number() OVER (PARTITION BY station_name ORDER BY side_no DESC, row_seq DESC) = 1
),
resolved AS (
    SELECT s.*, p.station_id AS position_id, n.station_id AS name_id,
           coalesce({normalized('coalesce(p.station_id, id_once, n.station_id)')}, '-1') AS assigned_id,
           coalesce({normalized('coalesce(id_once, n.station_id, p.station_id)')}, '-1') AS fallback_id
    FROM cleaned_sides s
    LEFT JOIN last_at_position p ON s.lat = p.lat AND s.lng = p.lng
    LEFT JOIN last_with_name n ON s.station_name = n.station_name
),
fact AS (
    SELECT k.row_seq, ride_id, rideable_type_id, member_type_id, started_at, ended_at,
           s.assigned_id AS start_station_id, e.assigned_id AS end_station_id
    FROM kept k
    LEFT JOIN rider_ids USING (member_casual)
    LEFT JOIN vehicle_ids USING (rideable_type)
    JOIN resolved s ON s.row_seq = k.row_seq AND s.side = 'start'
    JOIN resolved e ON e.row_seq = k.row_seq AND e.side = 'end'
)"""

# Defines `model`: warehouse trips enriched with category labels, station names and date parts.
TRIP_MODEL_CTE = f"""
model AS (
    SELECT t.*, member_casual, rideable_type, s.station_name AS start_station_name, e.station_name AS end_station_name,
           hour(started_at)::INT AS start_hour, isodow(started_at)::INT AS weekday_num,
           dayname(started_at) AS weekday_name, started_at::DATE AS ride_date, {VALID_DURATION_SECONDS} AS valid_seconds
    FROM trips t
    LEFT JOIN members USING (member_type_id)
    LEFT JOIN rideable ON rideable_type_id = ride_type_id
    LEFT JOIN stations s ON start_station_id = s.station_id
    LEFT JOIN stations e ON end_station_id = e.station_id
)"""

MEASURES = """
    count(*) AS total_rides, avg(valid_seconds) / 60 AS avg_duration_min,
    count(*) FILTER (member_casual = 'member') / count(*) AS member_share"""

# Defines `dock_events`: departures (-1) and arrivals (+1) with a known station and a non-null timestamp.
DOCK_EVENTS_CTE = """
dock_events AS (
    SELECT * FROM (
        SELECT start_station_id AS station_id, started_at AS seen_at, -1 AS change FROM trips
        UNION ALL
        SELECT end_station_id, ended_at, 1 FROM trips
    ) WHERE station_id <> '-1' AND seen_at IS NOT NULL
)"""

EVENT_COUNTS = "count(*) FILTER (change < 0) AS departures, count(*) FILTER (change > 0) AS arrivals"
