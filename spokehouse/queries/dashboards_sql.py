"""DuckDB reference SQL for the queries in ``dashboards``."""

from spokehouse.queries.shared_sql import (
    MEASURES,
    TRIP_MODEL_CTE,
    DURATION_SECONDS,
    day_type_sql,
)

_MEMBER_MEAN = "avg(valid_seconds) FILTER (member_casual = 'member') / 60"
_CASUAL_MEAN = "avg(valid_seconds) FILTER (member_casual = 'casual') / 60"

# Defines the name_rides CTE: start and end ride counts per station name, including the null name if it has rides.
_NAME_RIDES = f"""{TRIP_MODEL_CTE},
name_rides AS (
    SELECT side, station_name, count(ride) AS total_rides
    FROM (
        SELECT 'start' AS side, start_station_name AS station_name, 1 AS ride FROM model
        UNION ALL SELECT 'end', end_station_name, 1 FROM model
        UNION ALL SELECT unnest(['start', 'end']), station_name, NULL FROM stations
    ) GROUP BY ALL
)"""

_IS_SHOWN = """CASE view_type
    WHEN 'Top 10 Busy' THEN rank_desc <= 10 WHEN 'Bottom 10 Busy' THEN rank_asc <= 10 ELSE true END"""


def _rank_columns_sql(partition_by: str) -> str:
    return f"""
    (dense_rank() OVER (PARTITION BY {partition_by} ORDER BY total_rides DESC))::INT AS rank_desc,
    (dense_rank() OVER (PARTITION BY {partition_by} ORDER BY total_rides))::INT AS rank_asc"""


REFRESH_TRIP_MODEL = f"""
WITH {TRIP_MODEL_CTE}
SELECT ride_id, member_casual, rideable_type, started_at, ended_at, start_station_id, start_station_name,
       end_station_id, end_station_name, start_hour, weekday_name, weekday_num, valid_seconds / 60 AS duration_min
FROM model
"""

USAGE_DASHBOARD = f"""
WITH {TRIP_MODEL_CTE}
SELECT grouping(member_casual, rideable_type, weekday_num, start_hour)::INT AS rolled_up,
       member_casual, rideable_type, weekday_num, start_hour, {MEASURES}
FROM model GROUP BY CUBE (member_casual, rideable_type, weekday_num, start_hour) HAVING count(*) > 0
"""

OPERATIONS_DASHBOARD = f"""
WITH {_NAME_RIDES},
ranked AS (SELECT *, {_rank_columns_sql("side")} FROM name_rides)
SELECT * FROM (SELECT unnest(['All Stations', 'Top 10 Busy', 'Bottom 10 Busy']) AS view_type, * FROM ranked)
WHERE {_IS_SHOWN}
"""

_START_VIEW = f"SELECT * EXCLUDE (view_type, side) FROM ({OPERATIONS_DASHBOARD}) WHERE side = 'start' AND view_type"

TOP_STATIONS = f"{_START_VIEW} = 'Top 10 Busy'"

BOTTOM_STATIONS = f"{_START_VIEW} = 'Bottom 10 Busy'"

RIDES_BY_HOUR = f"WITH {TRIP_MODEL_CTE} SELECT start_hour, {MEASURES} FROM model GROUP BY start_hour"

UNKNOWN_STATION_RATE = """
SELECT count(*) FILTER (station_id = '-1') AS unknown_sides,
       100 * unknown_sides / greatest(count(*), 1) AS unknown_station_pct
FROM (SELECT unnest([start_station_id, end_station_id]) AS station_id FROM trips)
"""

WEEKDAY_DURATION_GAP = f"""
WITH {TRIP_MODEL_CTE},
gaps AS (
    SELECT weekday_num, weekday_name, {_CASUAL_MEAN} AS casual_avg_min, {_MEMBER_MEAN} AS member_avg_min,
           casual_avg_min - member_avg_min AS gap_min
    FROM model WHERE started_at IS NOT NULL GROUP BY weekday_num, weekday_name
)
SELECT *, coalesce(gap_min >= max(gap_min) OVER () - 1e-12, false) AS is_peak FROM gaps
"""

KEY_FINDINGS_REPORT = f"""
WITH {TRIP_MODEL_CTE},
peak AS (SELECT * FROM ({WEEKDAY_DURATION_GAP}) WHERE is_peak ORDER BY weekday_num LIMIT 1),
hub AS (
    SELECT start_station_name, count(*) AS rides FROM model WHERE start_station_name IS NOT NULL
    GROUP BY ALL ORDER BY rides DESC, start_station_name LIMIT 1
)
SELECT count(*) AS total_rides, count(*) FILTER (member_casual = 'member') AS member_rides,
       {_MEMBER_MEAN} AS member_avg_min, {_CASUAL_MEAN} AS casual_avg_min,
       casual_avg_min / member_avg_min - 1 AS casual_uplift,
       (SELECT weekday_name FROM peak) AS peak_gap_weekday, (SELECT gap_min FROM peak) AS peak_gap_min,
       (SELECT start_station_name FROM hub) AS busiest_station, (SELECT rides FROM hub) AS busiest_rides,
       (SELECT rides FROM hub) / count(*) AS busiest_share, (SELECT count(*) FROM stations) AS station_rows,
       coalesce(sum(valid_seconds) FILTER (weekday_num = 7 AND member_casual = 'casual'), 0)
       / sum(valid_seconds) FILTER (weekday_num = 7) AS sunday_casual_share
FROM model
"""

HEADLINE_MEASURES = f"""
WITH {TRIP_MODEL_CTE}
SELECT count(*) AS total_rides, count(valid_seconds) AS timed_rides, avg(valid_seconds) / 60 AS avg_duration_min,
       count(*) FILTER (member_type_id = 0) / greatest(count(*), 1) AS id_zero_share,
       count(*) FILTER (member_casual = 'member') / greatest(count(*), 1) AS member_share
FROM model
"""

RIDES_BY_RIDER_TYPE = f"""
WITH {TRIP_MODEL_CTE}
SELECT member_casual, count(*) AS total_rides, count(*) / (SELECT count(*) FROM trips) AS ride_share,
       avg(valid_seconds) / 60 AS avg_duration_min,
       avg_duration_min / (SELECT {_MEMBER_MEAN} FROM model) - 1 AS uplift_vs_member
FROM model GROUP BY member_casual
"""

WEEKDAY_MINUTES_SHARE = f"""
WITH {TRIP_MODEL_CTE}
SELECT weekday_num, member_casual, weekday_name, sum(valid_seconds) / 60 AS total_minutes,
       sum(valid_seconds) / sum(sum(valid_seconds)) OVER (PARTITION BY weekday_num) AS share_of_weekday,
       sum(valid_seconds) / sum(sum(valid_seconds)) OVER () AS share_of_all
FROM model WHERE valid_seconds IS NOT NULL GROUP BY weekday_num, member_casual, weekday_name
"""

PEAK_HOURS = f"""
WITH {TRIP_MODEL_CTE},
counts AS (
    SELECT member_casual, {day_type_sql("started_at")} AS day_type, start_hour, count(*) AS rides
    FROM model WHERE started_at IS NOT NULL GROUP BY ALL
),
all_hours AS (
    SELECT member_casual, day_type, start_hour, sum(rides)::BIGINT AS total_rides
    FROM (FROM counts UNION ALL SELECT member_casual, day_type, unnest(range(24))::INT, 0 FROM counts) GROUP BY ALL
)
SELECT *, total_rides / sum(total_rides) OVER (PARTITION BY member_casual, day_type) AS hour_share,
       (dense_rank() OVER (PARTITION BY member_casual, day_type ORDER BY total_rides DESC))::INT AS hour_rank
FROM all_hours
"""

DAILY_RIDERSHIP_TREND = f"""
WITH {TRIP_MODEL_CTE},
daily AS (SELECT member_casual, ride_date, count(*) AS total_rides FROM model WHERE started_at IS NOT NULL GROUP BY ALL)
SELECT d.member_casual, d.ride_date, d.total_rides,
       sum(e.total_rides) FILTER (e.ride_date >= d.ride_date - 6) / 7 AS avg_rides_7d,
       d.total_rides / sum(e.total_rides) FILTER (e.ride_date = d.ride_date - 7) - 1 AS week_change,
       (sum(e.total_rides) FILTER (e.ride_date >= date_trunc('month', d.ride_date)))::BIGINT AS month_to_date
FROM daily d JOIN daily e ON d.member_casual IS NOT DISTINCT FROM e.member_casual AND e.ride_date <= d.ride_date
GROUP BY d.member_casual, d.ride_date, d.total_rides
"""

DURATION_PERCENTILES = f"""
WITH {TRIP_MODEL_CTE}
SELECT member_casual, rideable_type, count(*) AS timed_rides,
       {", ".join(f"quantile_cont(valid_seconds / 60, 0.{p}) AS p{p}_min" for p in (25, 50, 75, 90, 99))}
FROM model WHERE valid_seconds IS NOT NULL GROUP BY ALL
"""

STATION_RIDE_SHARE = f"""
WITH {_NAME_RIDES},
used AS (SELECT station_name, total_rides FROM name_rides WHERE side = 'start' AND total_rides > 0)
SELECT *, total_rides / (SELECT count(*) FROM trips) AS ride_share,
       (SELECT sum(total_rides) FROM used o WHERE o.total_rides >= u.total_rides) / (SELECT count(*) FROM trips)
           AS cumulative_share
FROM used u
"""

NETWORK_SIZE_AND_SPREAD = f"""
WITH {_NAME_RIDES},
used AS (SELECT * FROM name_rides WHERE station_name IS NOT NULL AND total_rides > 0)
SELECT side, (SELECT count(*) FROM stations) AS station_ids,
       (SELECT count(DISTINCT station_name) FROM stations) AS station_names, count(station_name) AS used_names,
       max(total_rides) AS max_rides, min(total_rides) AS min_rides, median(total_rides::DOUBLE) AS median_rides
FROM (SELECT unnest(['start', 'end']) AS side) LEFT JOIN used USING (side) GROUP BY side
"""

SLICED_STATION_VIEWS = f"""
WITH {TRIP_MODEL_CTE},
rides AS (
    SELECT choice_id, start_station_name AS station_name, 1 AS ride
    FROM slicer_choices c JOIN model m
        ON (c.member_casual IS NULL OR c.member_casual = m.member_casual)
       AND (c.rideable_type IS NULL OR c.rideable_type = m.rideable_type)
       AND (c.weekday_num IS NULL OR c.weekday_num = m.weekday_num)
       AND (c.start_hour IS NULL OR c.start_hour = m.start_hour)
    UNION ALL
    SELECT choice_id, unnest((SELECT list(station_name) FROM stations)), NULL FROM slicer_choices
),
counts AS (
    SELECT choice_id, station_name,
           CASE list_distinct(view_types) WHEN ['Top 10 Busy'] THEN 'Top 10 Busy'
                WHEN ['Bottom 10 Busy'] THEN 'Bottom 10 Busy' ELSE 'All Stations' END AS view_type,
           count(ride) AS total_rides
    FROM rides JOIN slicer_choices USING (choice_id) GROUP BY ALL
)
SELECT * FROM (SELECT *, {_rank_columns_sql("choice_id")} FROM counts) WHERE {_IS_SHOWN}
"""

MONTHLY_STATION_RANK_MOVES = f"""
WITH {TRIP_MODEL_CTE},
ranked AS (
    SELECT date_trunc('month', started_at)::DATE AS start_month, start_station_name AS station_name,
           count(*) AS total_rides,
           (dense_rank() OVER (PARTITION BY start_month ORDER BY count(*) DESC))::INT AS rank_desc
    FROM model WHERE started_at IS NOT NULL AND start_station_name IS NOT NULL GROUP BY start_month, station_name
)
SELECT r.*, p.rank_desc AS previous_rank, p.rank_desc - r.rank_desc AS rank_gain,
       r.rank_desc <= 10 AND coalesce(p.rank_desc > 10, true) AS entered_top
FROM ranked r LEFT JOIN ranked p ON r.station_name = p.station_name AND r.start_month = p.start_month + INTERVAL 1 MONTH
"""

WEEKEND_PASS_TARGETS = f"""
WITH {TRIP_MODEL_CTE},
used AS (
    SELECT *, CASE WHEN member_casual = 'casual' THEN valid_seconds END AS casual_seconds
    FROM model WHERE weekday_num >= 6 AND start_station_name IS NOT NULL
)
SELECT start_station_name AS station_name, count(casual_seconds) AS casual_rides,
       sum(casual_seconds) / 60 AS casual_minutes, sum(casual_seconds) / sum(valid_seconds) AS casual_minutes_share,
       count(casual_seconds) FILTER (start_station_id = end_station_id) / casual_rides AS round_trip_share,
       (dense_rank() OVER (ORDER BY sum(casual_seconds) DESC))::INT AS target_rank
FROM used GROUP BY start_station_name HAVING casual_rides > 0
"""

DUPLICATE_STATION_NAMES = """
SELECT * EXCLUDE (station_rides), count(*) OVER namesakes AS holders, station_rides,
       (sum(station_rides) OVER namesakes)::BIGINT AS name_rides
FROM (SELECT *, (SELECT count(*) FROM trips WHERE start_station_id = station_id) AS station_rides FROM stations)
WINDOW namesakes AS (PARTITION BY station_name) QUALIFY holders > 1
"""


def _foreign_key_audit_sql(foreign_key: str, dimension: str, key: str) -> str:
    is_unknown = f"{foreign_key} = '-1'" if dimension == "stations" else "false"
    return f"""
SELECT '{foreign_key}' AS column_name, count(*) FILTER (kind = 'null') AS null_rows,
       count(*) FILTER (kind = 'unknown') AS unknown_rows, count(*) FILTER (kind = 'matched') AS matched_rows,
       count(*) FILTER (kind = 'orphan') AS orphan_rows, count(DISTINCT id) FILTER (kind = 'orphan') AS orphan_keys,
       (SELECT count(*) FROM {dimension} d ANTI JOIN trips t ON d.{key} = t.{foreign_key}) AS unused_keys,
       100 * unknown_rows / greatest(count(*), 1) AS unknown_pct
FROM (
    SELECT {foreign_key} AS id,
           CASE WHEN {foreign_key} IS NULL THEN 'null' WHEN {is_unknown} THEN 'unknown'
                WHEN {foreign_key} IN (SELECT {key} FROM {dimension}) THEN 'matched' ELSE 'orphan' END AS kind
    FROM trips
)"""


WAREHOUSE_INTEGRITY_AUDIT = " UNION ALL ".join(
    [
        _foreign_key_audit_sql("rideable_type_id", "rideable", "ride_type_id"),
        _foreign_key_audit_sql("member_type_id", "members", "member_type_id"),
        _foreign_key_audit_sql("start_station_id", "stations", "station_id"),
        _foreign_key_audit_sql("end_station_id", "stations", "station_id"),
    ]
)

DURATION_OUTLIER_AUDIT = f"""
WITH {TRIP_MODEL_CTE}
SELECT member_casual, rideable_type,
       CASE WHEN length_s IS NULL THEN 'missing' WHEN length_s < 0 THEN 'negative' WHEN length_s < 60 THEN 'too_short'
            WHEN length_s <= 86400 THEN 'valid' ELSE 'too_long' END AS duration_class,
       count(*) AS rides, count(*) / sum(count(*)) OVER (PARTITION BY member_casual, rideable_type) AS ride_share,
       sum(length_s)::BIGINT AS total_seconds,
       count(*) FILTER (start_station_id = end_station_id AND start_station_id <> '-1') AS same_station_rides
FROM (SELECT *, {DURATION_SECONDS} AS length_s FROM model) GROUP BY member_casual, rideable_type, duration_class
"""
