"""DuckDB SQL fragments shared by the report queries. All timestamps are timezone-naive and in UTC."""

from clickweir.functions.measures import STATE_TOTAL_COLUMNS, total_name
from clickweir.schemas import EVENT_FIELDS, EVENT_TYPES


def utc(timestamp_expr: str) -> str:
    return f"make_timestamp(epoch_us({timestamp_expr}))"


def parse_timestamp(expr: str) -> str:
    expr = f"trim({expr}, ' ')"
    naive_pattern = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    return rf"""CASE
        WHEN starts_with({expr}, '0000') THEN NULL
        WHEN regexp_full_match({expr}, '{naive_pattern}') THEN try_cast({expr} AS TIMESTAMP)
        WHEN regexp_full_match({expr}, '{naive_pattern}(Z|[+-]\d\d:\d\d)') THEN {utc(f"try_cast({expr} AS TIMESTAMPTZ)")}
    END"""


def window_start(timestamp_expr: str) -> str:
    return f"time_bucket(INTERVAL 10 MINUTE, {timestamp_expr})"


def count_event_type(event_type: str) -> str:
    return f"count(*) FILTER (event_type = '{event_type}')"


def parse_integer(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS BIGINT) END"


EVENT_COLUMNS = ", ".join(EVENT_FIELDS)
SEVEN_TOTALS = ", ".join(STATE_TOTAL_COLUMNS)
KNOWN_TYPES = str(EVENT_TYPES)

_TYPE_TOTALS = ", ".join(
    f"{count_event_type(event_type)} AS {total_name(event_type)}"
    for event_type in EVENT_TYPES
)
ACTIVITY_MEASURES = f"count(*) AS total_pageviews, sum(session_duration)::BIGINT AS total_duration, {_TYPE_TOTALS}"
STATE_MEASURES = f"coalesce(sum(session_duration), 0)::BIGINT AS total_duration, count(*) AS total_pageviews, {_TYPE_TOTALS}"

# Events with their landing date and parsed ``time``. TIMED_EVENTS requires a valid timestamp;
# SESSION_EVENTS also requires user and session IDs.
EVENTS = f"""(
    SELECT *, {utc("landed_at")}::DATE AS landed_date, {parse_timestamp("event_time")} AS time FROM web_events
)"""
TIMED_EVENTS = (
    f"(SELECT *, time::DATE AS event_date FROM {EVENTS} WHERE time IS NOT NULL)"
)
SESSION_EVENTS = f"(SELECT * FROM {TIMED_EVENTS} WHERE user_id IS NOT NULL AND session_id IS NOT NULL)"

# Timestamped sightings with their window start as ``event_time``, and their counts per window and animal.
SIGHTINGS = f"""(
    SELECT {window_start(utc("seen_at"))} AS event_time, animal, {utc("seen_at")} AS seen_at,
        {utc("landed_at")}::DATE AS landed_date
    FROM animal_sightings WHERE seen_at IS NOT NULL
)"""
SIGHTING_COUNTS = f"(SELECT event_time, animal, count(*) AS total_count FROM {SIGHTINGS} GROUP BY ALL)"

# CSV_LINES splits every line into unquoted ``fields``; CSV_EVENTS maps data lines to event columns by position.
CSV_LINES = r"""(
    SELECT *, line_no <> 1 AND trim(line_text, ' ') <> '' AS is_data,
        [nullif(regexp_replace(field, '^"(.*)"$', '\1'), '')
            FOR field IN regexp_extract_all(line_text || ',', '("[^"]*"|[^,]*),', 1)] AS fields
    FROM event_csv_lines
)"""
CSV_EVENTS = f"""(
    SELECT *, fields[1] AS user_id, fields[2] AS session_id, fields[3] AS pageview_id,
        {parse_integer("fields[4]")} AS session_duration, fields[5] AS event_type, fields[6] AS event_time,
        {parse_timestamp("fields[6]")} AS time
    FROM {CSV_LINES} WHERE is_data
)"""
