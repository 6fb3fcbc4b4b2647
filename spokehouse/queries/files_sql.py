"""DuckDB reference SQL for the queries in ``files``, run against the archived lines."""

from spokehouse.queries.shared_sql import (
    CLEANING_CTES,
    VALID_DURATION_SECONDS,
    WHITE_SPACE,
)
from spokehouse.schema import COORDINATE_COLUMNS, TRIP_COLUMNS

# Strings parsed as null, defined here to stay independent of the implementation under test.
_MISSING_WORDS = tuple(
    "|NA|N/A|n/a|#N/A|#N/A N/A|#NA|<NA>|NULL|null|None|NaN|-NaN|nan|-nan|1.#IND|-1.#IND|1.#QNAN|-1.#QNAN".split(
        "|"
    )
)
_REQUIRED = str(list(TRIP_COLUMNS))
_FIELD = '"(?:[^"]|"")*"|[^,"]*'


def _fields(record: str) -> str:
    """Return SQL that splits a CSV record and unquotes its fields; an empty field is null unless it was quoted."""
    return f"""list_transform(
        regexp_extract_all({record} || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE nullif(f, '') END)"""


def _parse_timestamp_sql(text: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    is_well_formed = f"regexp_full_match({text}, '{pattern}') AND {text} >= '0001'"
    return f"CASE WHEN {is_well_formed} THEN try_cast({text} AS TIMESTAMP) END"


def _parse_integer_sql(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN try_cast({text} AS INT) END"


def _parse_coordinate_sql(text: str) -> str:
    return f"CASE WHEN isfinite(try_cast({text} AS DOUBLE)) THEN try_cast({text} AS DOUBLE) END"


def _is_csv_in_folder_sql(folder: str) -> str:
    return rf"regexp_full_match(file_path, '{folder}/[^/]*\.csv')"


def landing_folder_ctes(folder: str) -> str:
    """Build the CTEs headers, valid_files, delivered (string timestamps) and scanned (parsed timestamps)."""
    column_exprs = ", ".join(
        f"fields[list_position(header, '{name}')] AS {name}" for name in TRIP_COLUMNS
    )
    nullify_exprs = ", ".join(
        f"if({name} IN {_MISSING_WORDS}, NULL, {name}) AS {name}"
        for name in TRIP_COLUMNS
    )
    coordinate_exprs = ", ".join(
        f"{_parse_coordinate_sql(name)} AS {name}" for name in COORDINATE_COLUMNS
    )
    return rf"""
records AS (
    SELECT file_path, row_number() OVER (PARTITION BY file_path ORDER BY line_no) - 1 AS row_no,
           {_fields(r"regexp_replace(line_text, '^\x{feff}|\r$', '', 'g')")} AS fields
    FROM inbox_lines
    WHERE {_is_csv_in_folder_sql(folder)} AND regexp_matches(line_text, '[^{WHITE_SPACE}\x{{feff}}]')
),
headers AS (
    SELECT file_path, list_transform(fields, lambda f: coalesce(f, '')) AS header FROM records WHERE row_no = 0
),
valid_files AS (SELECT * FROM headers WHERE list_has_all(header, {_REQUIRED})),
by_name AS (
    SELECT row_number() OVER (ORDER BY file_path, row_no) AS row_seq, split_part(file_path, '/', -1) AS file_name,
           row_no, {column_exprs}
    FROM records JOIN valid_files USING (file_path) WHERE row_no > 0
),
delivered AS (SELECT * REPLACE ({coordinate_exprs}) FROM (SELECT * REPLACE ({nullify_exprs}) FROM by_name)),
scanned AS (
    SELECT * EXCLUDE (row_seq) REPLACE ({_parse_timestamp_sql("started_at")} AS started_at, {_parse_timestamp_sql("ended_at")} AS ended_at)
    FROM delivered
)"""


_IS_WRITTEN = "(EXISTS (FROM valid_files) AND NOT EXISTS (SELECT 1 FROM kept GROUP BY ride_id HAVING count(*) > 1))"

VALIDATE_TRIP_FOLDER = f"""
WITH {landing_folder_ctes("data")},
sizes AS (SELECT file_path, sum(strlen(line_text) + 1)::BIGINT AS size_bytes FROM inbox_lines GROUP BY file_path),
inventory AS (
    SELECT split_part(file_path, '/', -1) AS file_name, 1::BIGINT AS files, size_bytes,
           round_even(size_bytes * 100 / 1048576, 0) / 100 AS size_mb,
           (SELECT max(row_no) FROM records r WHERE r.file_path = v.file_path) AS data_rows
    FROM valid_files v JOIN sizes USING (file_path)
)
SELECT * FROM inventory
UNION ALL
SELECT 'TOTAL', count(*), coalesce(sum(size_bytes), 0)::BIGINT, round(coalesce(sum(size_mb), 0), 2),
       coalesce(sum(data_rows), 0)::BIGINT
FROM inventory
"""

HEADER_CONTRACT_REPORT = f"""
WITH {landing_folder_ctes("data")}
SELECT file_path,
       CASE WHEN NOT {_is_csv_in_folder_sql("data")} THEN 'ignored' WHEN header IS NULL THEN 'empty'
            WHEN list_has_all(header, {_REQUIRED}) THEN 'valid' ELSE 'missing_columns' END AS status,
       CASE WHEN header IS NOT NULL THEN coalesce(array_to_string(
           list_sort(list_filter({_REQUIRED}, lambda name: NOT list_contains(header, name))), ','), '')
       END AS missing_columns,
       len(list_filter(header, lambda name: NOT list_contains({_REQUIRED}, name)))::INT AS extra_columns
FROM (SELECT DISTINCT file_path FROM inbox_lines) LEFT JOIN headers USING (file_path)
"""

SCAN_TRIP_FILES = f"WITH {landing_folder_ctes('data')} SELECT * FROM scanned"

CLEAN_TRIP_FOLDER = f"""
WITH {landing_folder_ctes("data")}, {CLEANING_CTES}
SELECT * EXCLUDE (row_seq) FROM fact WHERE {_IS_WRITTEN}
"""


def _run_summary_sql(folder: str) -> str:
    return f"""(
WITH {landing_folder_ctes(folder)}, {CLEANING_CTES},
counts AS (
    SELECT (SELECT count(*) FROM valid_files) AS valid_files, (SELECT count(*) FROM delivered) AS rows_in,
           count(*) AS rows_out, {_IS_WRITTEN} AS is_written,
           count(*) FILTER (start_station_id = '-1') + count(*) FILTER (end_station_id = '-1') AS unknown_sides
    FROM fact
)
SELECT '{folder}' AS folder,
       CASE WHEN is_written THEN 'written' WHEN valid_files = 0 THEN 'no_valid_files'
            ELSE 'repeated_ride_ids' END AS status,
       valid_files, rows_in, rows_in - rows_out AS rows_dropped, rows_out,
       100 * (rows_in - rows_out) / greatest(rows_in, 1) AS drop_pct,
       CASE WHEN is_written THEN (SELECT count(*) FROM station_rows) END AS station_rows,
       CASE WHEN is_written THEN 100 * unknown_sides / greatest(2 * rows_out, 1) END AS unknown_station_pct
FROM counts)"""


CLEANING_RUN_SUMMARY = " UNION ALL ".join(
    map(_run_summary_sql, ("data", "data/resent", "old"))
)

FOLDER_TO_DASHBOARD = f"""
WITH {landing_folder_ctes("data")}, {CLEANING_CTES},
loaded AS (SELECT * REPLACE ({_parse_timestamp_sql("started_at")} AS started_at, {_parse_timestamp_sql("ended_at")} AS ended_at) FROM fact),
faults AS (
    SELECT 1 FROM fact f JOIN loaded l USING (row_seq)
    WHERE length(f.ride_id) > 50 OR length(f.start_station_id) > 20 OR length(f.end_station_id) > 20
       OR (f.started_at IS NULL) <> (l.started_at IS NULL) OR (f.ended_at IS NULL) <> (l.ended_at IS NULL)
    UNION ALL SELECT 1 FROM rider_ids WHERE length(member_casual) > 20
    UNION ALL SELECT 1 FROM vehicle_ids WHERE length(rideable_type) > 20
    UNION ALL SELECT 1 FROM station_rows
    WHERE length(station_id) > 20 OR length(station_name) > 100 OR greatest(abs(lat), abs(lng)) >= 1e5
),
rides AS (
    SELECT station_name, 1 AS ride, {VALID_DURATION_SECONDS} AS valid_seconds, member_casual
    FROM loaded LEFT JOIN rider_ids USING (member_type_id) LEFT JOIN station_rows ON start_station_id = station_id
    UNION ALL
    SELECT station_name, NULL, NULL, NULL FROM station_rows
)
SELECT station_name, count(ride) AS total_rides, avg(valid_seconds) / 60 AS avg_duration_min,
       count(*) FILTER (member_casual = 'member') / greatest(count(ride), 1) AS member_share,
       (dense_rank() OVER (ORDER BY count(ride) DESC))::INT AS rank_desc
FROM rides WHERE {_IS_WRITTEN} AND NOT EXISTS (FROM faults) GROUP BY station_name
"""


def _record(*columns: str) -> str:
    fields = (
        f"""CASE WHEN {column} IS NULL THEN '' WHEN regexp_matches({column}::VARCHAR, '^$|[,"\\r\\n]')
            THEN '"' || replace({column}::VARCHAR, '"', '""') || '"' ELSE {column}::VARCHAR END"""
        for column in columns
    )
    return f"concat_ws(',', {', '.join(fields)})"


_WRITTEN_TIMES = [
    f"strftime({name}, '%Y-%m-%d %H:%M:%S.%f')" for name in ("started_at", "ended_at")
]

EXPORT_STAR_FILES = f"""
SELECT 'trips' AS table_name,
       {_record("ride_id", "rideable_type_id", "member_type_id", *_WRITTEN_TIMES, "start_station_id", "end_station_id")}
       AS record_text
FROM trips
UNION ALL SELECT 'stations', {_record("station_id", "station_name", "lat", "lng")} FROM stations
UNION ALL SELECT 'members', {_record("member_casual", "member_type_id")} FROM members
UNION ALL SELECT 'rideable', {_record("rideable_type", "ride_type_id")} FROM rideable
"""


def _data_lines_sql(table: str) -> str:
    """Return a subquery of non-header lines with their parsed fields in ``f``, which is null for malformed quoting."""
    return rf"""(
    SELECT *, CASE WHEN regexp_full_match(record, '({_FIELD})(,({_FIELD}))*') THEN {_fields("record")} END AS f
    FROM (SELECT *, regexp_replace(line_text, '\r$', '') AS record FROM {table} WHERE line_text IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY line_no) > 1
)"""


_IS_FACT_FILE = "starts_with(file_path, 'cleaned_df') AND ends_with(file_path, '.csv')"

_FACT_LINES = f"""
fact_lines AS (
    SELECT *, CASE
        WHEN len(f) IS DISTINCT FROM 7 THEN ['field_count', NULL]
        WHEN length(f[1]) > 50 THEN ['too_long', 'ride_id']
        WHEN f[2] IS NOT NULL AND {_parse_integer_sql("f[2]")} IS NULL THEN ['bad_integer', 'rideable_type_id']
        WHEN f[3] IS NOT NULL AND {_parse_integer_sql("f[3]")} IS NULL THEN ['bad_integer', 'member_type_id']
        WHEN f[4] IS NOT NULL AND {_parse_timestamp_sql("f[4]")} IS NULL THEN ['bad_timestamp', 'started_at']
        WHEN f[5] IS NOT NULL AND {_parse_timestamp_sql("f[5]")} IS NULL THEN ['bad_timestamp', 'ended_at']
        WHEN length(f[6]) > 20 THEN ['too_long', 'start_station_id']
        WHEN length(f[7]) > 20 THEN ['too_long', 'end_station_id']
    END AS fault
    FROM {_data_lines_sql("export_fact_lines")} WHERE {_IS_FACT_FILE}
)"""

RELOAD_WAREHOUSE = f"""
WITH {_FACT_LINES}
SELECT f[1] AS ride_id, {_parse_integer_sql("f[2]")} AS rideable_type_id, {_parse_integer_sql("f[3]")} AS member_type_id,
       {_parse_timestamp_sql("f[4]")} AS started_at, {_parse_timestamp_sql("f[5]")} AS ended_at, f[6] AS start_station_id, f[7] AS end_station_id
FROM fact_lines QUALIFY count(fault) OVER (PARTITION BY file_path) = 0
"""

FACT_LOAD_REJECTS = f"""
WITH {_FACT_LINES}
SELECT file_path, line_no, line_text, fault[1] AS reason, fault[2] AS column_name
FROM fact_lines WHERE fault IS NOT NULL
"""

RESUME_FACT_LOAD = f"""
WITH {_FACT_LINES}
SELECT file_path, if(count(fault) = 0, 'loaded', 'rejected') AS status, count(line_no) AS data_lines,
       if(count(fault) = 0, count(line_no), 0) AS loaded_rows
FROM (SELECT DISTINCT file_path FROM export_fact_lines WHERE {_IS_FACT_FILE}) LEFT JOIN fact_lines USING (file_path)
GROUP BY file_path
"""

RELOAD_DIMENSIONS = f"""
WITH lines AS {_data_lines_sql("export_dim_lines")},
entries AS (
    SELECT if(file_path = 'member_df.csv', 'members', 'rideable') AS table_name,
           ({_parse_integer_sql("f[2]")})::VARCHAR AS entry_id, f[1] AS label,
           NULL::DECIMAL(9, 4) AS lat, NULL::DECIMAL(9, 4) AS lng,
           len(f) IS DISTINCT FROM 2 OR length(f[1]) > 20 OR (f[2] IS NOT NULL AND entry_id IS NULL) AS is_bad
    FROM lines WHERE file_path IN ('member_df.csv', 'rideable_df.csv')
    UNION ALL
    SELECT 'stations', f[1], f[2], try_cast(f[3] AS DECIMAL(9, 4)) AS lat, try_cast(f[4] AS DECIMAL(9, 4)) AS lng,
           len(f) IS DISTINCT FROM 4 OR length(f[1]) > 20 OR length(f[2]) > 100
           OR (f[3] IS NOT NULL AND lat IS NULL) OR (f[4] IS NOT NULL AND lng IS NULL)
    FROM lines WHERE file_path = 'stations_df.csv'
)
SELECT * EXCLUDE (is_bad) FROM entries QUALIFY count(*) FILTER (is_bad) OVER (PARTITION BY table_name) = 0
"""
