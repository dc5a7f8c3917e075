"""Ingestion and data quality checks for delivered files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.functions.measures import round_to_long
from clickweir.ingest import csv_lines, date_table, profile
from clickweir.ingest.backfill import DailyFigures
from clickweir.ingest.landing import landed_before, get_last_landing_date
from clickweir.ingest.redelivery import count_duplicate_events, find_redelivered_files
from clickweir.operators.conform import conform_events
from clickweir.plans import sql_parts as sql
from clickweir.schemas import EVENT_FIELDS, EVENT_HEADER
from clickweir.sources.tables import read_table, web_events
from clickweir.workspace import Workspace, unique_path


def csv_event_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all CSV data lines, including malformed ones, into the event schema with file ID and line number."""
    return csv_lines.parse_lines(read_table(spark, data_dir, "event_csv_lines"))


PARSED_LINES_SQL = f"SELECT file_id, line_no, {sql.EVENT_COLUMNS}, time AS parsed_time FROM {sql.CSV_EVENTS}"


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid CSV lines, quarantine invalid ones with a reason, and return the quarantined lines."""
    output_path = Workspace(spark, "quarantine").path("output")
    return csv_lines.load_or_quarantine(
        read_table(spark, data_dir, "event_csv_lines"), output_path, "archive"
    ).quarantined


QUARANTINED_LINES_SQL = f"""
SELECT file_id, line_no, line_text,
    CASE WHEN len(fields) <> 6 THEN 'field_count' WHEN session_duration IS NULL THEN 'bad_duration'
        WHEN time IS NULL THEN 'bad_time' END AS reason
FROM {sql.CSV_EVENTS} WHERE reason IS NOT NULL
"""


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each CSV file's header validity, malformed line counts and event time range."""
    return csv_lines.audit_files(read_table(spark, data_dir, "event_csv_lines"))


FILE_AUDIT_SQL = f"""
SELECT file_id, bool_or(line_no = 1 AND line_text = '{EVENT_HEADER}') AS header_ok,
    count(*) FILTER (is_data) AS data_lines, count(*) FILTER (line_no <> 1 AND NOT is_data) AS blank_lines,
    count(*) FILTER (is_data AND len(fields) < 6) AS short_lines,
    count(*) FILTER (is_data AND len(fields) > 6) AS long_lines,
    min(time) FILTER (is_data) AS first_time, max(time) FILTER (is_data) AS last_time
FROM (SELECT *, {sql.parse_timestamp("fields[6]")} AS time FROM {sql.CSV_LINES}) GROUP BY file_id
"""


def csv_read_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read CSV events with columns matched by header name, rejecting files with missing or duplicate columns.

    All rejected files are listed in a new directory under the shared directory. The report persists after
    the run, and its path is logged.
    """
    events, rejected_files = csv_lines.read_by_header(
        read_table(spark, data_dir, "event_csv_lines")
    )
    if not rejected_files.isEmpty():
        csv_lines.report_rejected_files(
            rejected_files, unique_path(spark, "refused-files")
        )
    return events


_HEADERS = f"""(
    SELECT file_id, [lower(trim(field, ' ')) FOR field IN fields] AS names FROM {sql.CSV_LINES} WHERE line_no = 1
)"""

EVENTS_BY_HEADER_SQL = f"""
WITH by_name AS (
    SELECT file_id, line_no, {", ".join(f"fields[list_position(names, '{name}')] AS {name}" for name in EVENT_FIELDS)}
    FROM {sql.CSV_LINES} JOIN {_HEADERS} USING (file_id)
    WHERE is_data AND list_sort([name FOR name IN names IF name IN {EVENT_FIELDS}]) = {sorted(EVENT_FIELDS)}
)
SELECT * REPLACE (
    {sql.parse_integer("session_duration")} AS session_duration, {sql.parse_timestamp("event_time")} AS event_time
)
FROM by_name
"""


def csv_refused_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CSV files that fail header validation, with their missing and duplicate columns."""
    rejected_files = csv_lines.read_by_header(
        read_table(spark, data_dir, "event_csv_lines")
    ).refused
    return rejected_files.select(
        "file_id",
        *(F.array_join(name, ",").alias(name) for name in ("missing", "repeated")),
    )


REFUSED_FILES_SQL = f"""
SELECT file_id, coalesce(string_agg(field, ',' ORDER BY place) FILTER (times = 0), '') AS missing,
    coalesce(string_agg(field, ',' ORDER BY place) FILTER (times > 1), '') AS repeated
FROM (
    SELECT file_id, field, place, len([name FOR name IN names IF name = field]) AS times
    FROM (SELECT *, unnest({list(EVENT_FIELDS)}) AS field, unnest(range(6)) AS place FROM {_HEADERS})
)
GROUP BY file_id HAVING bool_or(times <> 1)
"""


def conform_foreign_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform an external tracker's ``events`` table to the event schema so that every job can read it.

    The source stores the session ID in JSON field ``k``, and durations as doubles that must be multiplied by 100.
    """
    column_mapping = {
        "session_id": F.get_json_object("props", "$.k"),
        "pageview_id": "event_id",
        "session_duration": round_to_long(F.col("value") * 100),
        "event_time": "ts",
    }
    return conform_events(read_table(spark, data_dir, "events"), column_mapping)


CONFORMED_EVENTS_SQL = """
SELECT user_id::VARCHAR AS user_id,
    CASE WHEN json_valid(props) THEN json_extract_string(props, '$.k') END AS session_id,
    event_id::VARCHAR AS pageview_id, try_cast(round(value * 100) AS BIGINT) AS session_duration, event_type,
    ts::TIMESTAMP AS event_time
FROM events
"""


def event_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each event column for nulls, invalid values, cardinality and skew."""
    return profile.profile_columns(web_events(spark, data_dir))


_INVALID_CONDITIONS = {
    "session_duration": "session_duration < 0",
    "event_type": f"event_type NOT IN {sql.KNOWN_TYPES}",
    "event_time": "time IS NULL",
}

COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
        count(DISTINCT {name}) AS distinct_count,
        (SELECT coalesce(max(n), 0) FROM (SELECT count({name}) AS n FROM web_events GROUP BY {name})) AS top_count,
        count({name}) FILTER ({_INVALID_CONDITIONS.get(name, "false")}) AS invalid_count
    FROM {sql.EVENTS}
    """ for name in EVENT_FIELDS)


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event files that duplicate an earlier file under a new ID."""
    return find_redelivered_files(web_events(spark, data_dir))


REDELIVERED_FILES_SQL = f"""
SELECT file_id, first(file_id) OVER (PARTITION BY content ORDER BY landed_at, file_id) AS original_file_id, row_count
FROM (
    SELECT file_id, min(landed_at) AS landed_at, count(*) AS row_count, list_sort(list(({sql.EVENT_COLUMNS}))) AS content
    FROM web_events GROUP BY file_id
)
QUALIFY file_id <> original_file_id
"""


def resent_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicates inflate each event type's totals, to decide whether to deduplicate."""
    return count_duplicate_events(web_events(spark, data_dir))


RESENT_EVENTS_SQL = f"""
SELECT event_type, count(*) AS delivered_rows, count(*) FILTER (NOT is_resent) AS distinct_events,
    count(*) FILTER (is_resent) AS resent_rows,
    coalesce(sum(session_duration) FILTER (is_resent), 0)::BIGINT AS resent_duration
FROM (SELECT *, row_number() OVER (PARTITION BY {sql.EVENT_COLUMNS}) > 1 AS is_resent FROM web_events)
GROUP BY event_type
"""


def event_date_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all events into a table partitioned by event date, and return a summary of each written partition."""
    output_path = Workspace(spark, "date-table").path("events")
    return date_table.summarize_dates(
        date_table.load_by_event_date(
            web_events(spark, data_dir), output_path, "archive"
        )
    )


# Omits the summary's ``stored_files`` column, which depends on how the table was written.
DATE_SUMMARY_SQL = f"""
SELECT time::DATE AS event_date, count(*) AS row_count, sum(session_duration)::BIGINT AS total_duration,
    count(DISTINCT file_id) AS source_files, min(time) AS first_time, max(time) AS last_time
FROM {sql.EVENTS} GROUP BY 1
"""


def late_date_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily aggregates from earlier deliveries, apply the latest delivery, and return the restated dates."""
    events = web_events(spark, data_dir)
    last_landing_date = get_last_landing_date(events)
    daily_aggregates = DailyFigures(spark, Workspace(spark, "backfill").path("figures"))
    daily_aggregates.apply(
        events.filter(landed_before(last_landing_date)), f"before-{last_landing_date}"
    )
    return daily_aggregates.apply(
        events.filter(~landed_before(last_landing_date)), str(last_landing_date)
    )


RESTATED_DATES_SQL = f"""
WITH marked AS (SELECT *, landed_date = (SELECT max(landed_date) FROM {sql.EVENTS}) AS is_new FROM {sql.TIMED_EVENTS})
SELECT event_date, event_type, count(*) FILTER (NOT is_new) AS old_count, count(*) AS total_count,
    count(DISTINCT user_id) AS total_users
FROM marked WHERE event_date IN (SELECT event_date FROM marked WHERE is_new) GROUP BY event_date, event_type
"""


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile event arrival delays by landing date."""
    return profile.profile_delays(web_events(spark, data_dir))


DELAY_PROFILE_SQL = f"""
SELECT landed_date, count(*) AS event_count, count(*) FILTER (delay < 0) AS early_count,
    count(*) FILTER (delay > 600_000_000) AS over_10_minutes, count(*) FILTER (delay > 3_600_000_000) AS over_1_hour,
    count(*) FILTER (delay > 86_400_000_000) AS over_1_day,
    floor(max(delay)::DECIMAL(24, 0) * 0.000001)::BIGINT AS max_delay_seconds
FROM (SELECT landed_date, epoch_us(landed_at) - epoch_us(time) AS delay FROM {sql.TIMED_EVENTS})
GROUP BY landed_date
"""
