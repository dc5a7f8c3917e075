"""Row-level streaming jobs and live views, run by replaying the stored feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickweir.jobs import event_rows, fan_out, live_views
from clickweir.plans import sql_parts as sql
from clickweir.sources.replay import replay, unpack_csv_files
from clickweir.sources.tables import read_table, table_path


def _stream_view(
    spark: SparkSession, data_dir: str, view: live_views.LiveView
) -> DataFrame:
    return replay(spark, view.refresh, table_path(data_dir, "web_events"))


def windowed_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the CSV files to Parquet with event times floored to the window start, and return the output."""
    csv_source = unpack_csv_files(read_table(spark, data_dir, "event_csv_lines"))
    return replay(spark, event_rows.append_windowed_events, csv_source)


WINDOWED_EVENTS_SQL = f"""
SELECT user_id, session_id, pageview_id, session_duration, event_type, {sql.window_start("time")} AS event_time
FROM {sql.CSV_EVENTS} WHERE time IS NOT NULL
"""


def stream_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the event stream and return the output."""
    return replay(
        spark, event_rows.append_distinct_events, table_path(data_dir, "web_events")
    )


DISTINCT_EVENTS_SQL = f"SELECT DISTINCT {sql.EVENT_COLUMNS} FROM web_events"


def one_read_three_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out a single stream read to three count tables, and return each table's row and event counts."""
    return fan_out.reconcile(
        replay(spark, fan_out.keep_count_tables, table_path(data_dir, "web_events"))
    )


COUNT_TABLE_SIZES_SQL = f"""
SELECT 'user_totals' AS output_name, count(DISTINCT [user_id]) AS row_count, count(*) AS event_count FROM web_events
UNION ALL
SELECT 'user_type_counts', count(DISTINCT [user_id, event_type]), count(*) FROM web_events
UNION ALL
SELECT 'window_counts', count(DISTINCT ({sql.window_start("time")}, event_type)), count(*) FROM {sql.TIMED_EVENTS}
"""


def user_event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute streaming event counts per user and event type."""
    return _stream_view(spark, data_dir, live_views.type_counts_per_user())


USER_TYPE_COUNTS_SQL = (
    "SELECT user_id, event_type, count(*) AS event_count FROM web_events GROUP BY ALL"
)


def event_type_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute streaming event counts per 10-minute window and event type, including late events."""
    return _stream_view(spark, data_dir, live_views.counts_per_window())


TYPE_WINDOW_COUNTS_SQL = f"""
SELECT {sql.window_start("time")} AS event_time, event_type, count(*) AS total_count
FROM {sql.TIMED_EVENTS} GROUP BY 1, 2
"""


def sliding_window_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed events, distinct users and purchases in one-hour windows sliding every 10 minutes."""
    return _stream_view(spark, data_dir, live_views.sliding_activity())


SLIDING_ACTIVITY_SQL = f"""
SELECT {sql.window_start("time")} - back * INTERVAL 10 MINUTE AS window_start, count(*) AS event_count,
    count(DISTINCT user_id) AS user_count, {sql.count_event_type("purchase")} AS purchases
FROM (SELECT *, unnest(range(6)) AS back FROM {sql.TIMED_EVENTS}) GROUP BY 1
"""


def inactivity_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's streamed events into visits, split by inactivity gaps of over 30 minutes."""
    return _stream_view(spark, data_dir, live_views.visits())


VISITS_SQL = f"""
WITH marked AS (
    SELECT *, time > lag(time) OVER (PARTITION BY user_id ORDER BY time) + INTERVAL 30 MINUTE AS after_pause
    FROM {sql.TIMED_EVENTS} WHERE user_id IS NOT NULL
)
SELECT user_id, min(time) AS visit_start, max(time) AS visit_end, count(*) AS event_count,
    {sql.count_event_type("purchase")} AS purchases
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY time) AS visit FROM marked)
GROUP BY user_id, visit
"""


def ad_click_purchase_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join streamed ad clicks to purchases made in the same session within the next 30 minutes."""
    return _stream_view(spark, data_dir, live_views.click_purchase_matches())


CLICK_PURCHASE_MATCHES_SQL = f"""
WITH instants AS (SELECT DISTINCT user_id, session_id, event_type, time FROM {sql.SESSION_EVENTS})
SELECT c.user_id, c.session_id, c.time AS click_time, p.time AS purchase_time
FROM (FROM instants WHERE event_type = 'ad_click') c
LEFT JOIN (FROM instants WHERE event_type = 'purchase') p
    ON p.user_id = c.user_id AND p.session_id = c.session_id AND p.time BETWEEN c.time AND c.time + INTERVAL 30 MINUTE
"""


def hourly_trending_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten most viewed pages per hour from the event stream."""
    return _stream_view(spark, data_dir, live_views.trending_pages())


TRENDING_PAGES_SQL = f"""
SELECT hour_start, (row_number() OVER (PARTITION BY hour_start ORDER BY view_count DESC, pageview_id))::INT AS place,
    pageview_id, view_count
FROM (
    SELECT date_trunc('hour', time) AS hour_start, pageview_id, count(*) AS view_count
    FROM {sql.TIMED_EVENTS} WHERE event_type = 'page_view' AND pageview_id IS NOT NULL GROUP BY ALL
)
QUALIFY place <= 10
"""


def user_burst_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored alerts for users with at least 30 events or 10 ad clicks in one 10-minute window."""
    return _stream_view(spark, data_dir, live_views.burst_alerts())


BURST_ALERTS_SQL = f"""
SELECT user_id, {sql.window_start("time")} AS window_start, count(*) AS event_count,
    {sql.count_event_type("ad_click")} AS ad_clicks
FROM {sql.TIMED_EVENTS} WHERE user_id IS NOT NULL GROUP BY 1, 2 HAVING event_count >= 30 OR ad_clicks >= 10
"""


def approx_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed events and estimate distinct sessions per user, using bounded state."""
    return _stream_view(spark, data_dir, live_views.estimated_sessions())


def billable_ad_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Throttle streamed ad clicks to one billable click per user per 10 minutes, with suppressed click counts."""
    return _stream_view(spark, data_dir, live_views.billable_clicks())


BILLED_CLICKS_SQL = f"""
WITH RECURSIVE clicks AS (
    SELECT user_id, time FROM {sql.TIMED_EVENTS} WHERE event_type = 'ad_click' AND user_id IS NOT NULL
),
billed AS (
    SELECT user_id, min(time) AS click_time FROM clicks GROUP BY user_id
    UNION ALL
    SELECT user_id, min(time) FROM billed JOIN clicks USING (user_id)
    WHERE time >= click_time + INTERVAL 10 MINUTE GROUP BY user_id
)
SELECT user_id, click_time, count(*) - 1 AS suppressed_clicks FROM billed JOIN clicks USING (user_id)
WHERE time >= click_time AND time < click_time + INTERVAL 10 MINUTE GROUP BY user_id, click_time
"""
