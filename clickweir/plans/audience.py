"""Reports on users and on site-wide traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickweir.analytics import audience, identity, sketches, traffic
from clickweir.plans import sql_parts as sql
from clickweir.sources.tables import web_events
from clickweir.workspace import Workspace


def active_users_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts of daily, new and rolling seven-day active users."""
    return audience.count_active_users(web_events(spark, data_dir))


_ACTIVE_DAYS = f"""(
    SELECT DISTINCT user_id, event_date AS day, min(event_date) OVER (PARTITION BY user_id) AS first_day
    FROM {sql.TIMED_EVENTS} WHERE user_id IS NOT NULL
)"""

ACTIVE_USERS_SQL = f"""
SELECT event_date, count(*) FILTER (day = event_date) AS daily_users,
    count(*) FILTER (first_day = event_date) AS new_users, count(DISTINCT user_id) AS weekly_users
FROM (SELECT DISTINCT day AS event_date FROM {_ACTIVE_DAYS})
JOIN {_ACTIVE_DAYS} ON day BETWEEN event_date - 6 AND event_date
GROUP BY event_date
"""


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention for user cohorts defined by first active date."""
    return audience.compute_cohort_retention(web_events(spark, data_dir))


RETENTION_SQL = f"""
SELECT first_day AS cohort_date, (day - first_day)::INT AS day_offset, count(*) AS active_users, cohort_users,
    count(*) / cohort_users AS retention
FROM {_ACTIVE_DAYS}
JOIN (SELECT first_day, count(DISTINCT user_id) AS cohort_users FROM {_ACTIVE_DAYS} GROUP BY ALL) USING (first_day)
GROUP BY first_day, day, cohort_users
"""


def top_users_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most active users per event type, with their share of that type's events."""
    return audience.rank_most_active_users(web_events(spark, data_dir))


MOST_ACTIVE_USERS_SQL = f"""
SELECT event_type, (row_number() OVER (PARTITION BY event_type ORDER BY count(*) DESC, user_id))::INT AS place,
    user_id, count(*) AS event_count, count(*) / sum(count(*)) OVER (PARTITION BY event_type) AS share
FROM web_events WHERE user_id IS NOT NULL AND event_type IN {sql.KNOWN_TYPES}
GROUP BY event_type, user_id QUALIFY place <= 10
"""


def linked_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of user IDs linked by shared session IDs."""
    return identity.group_linked_users(web_events(spark, data_dir))


LINKED_USERS_SQL = """
WITH RECURSIVE members AS (SELECT DISTINCT user_id, session_id FROM web_events WHERE user_id IS NOT NULL),
reachable(user_id, other) AS (
    SELECT user_id, user_id FROM members
    UNION
    SELECT reachable.user_id, far.user_id
    FROM reachable JOIN members near ON near.user_id = other JOIN members far ON far.session_id = near.session_id
)
SELECT user_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_users,
    (sum(events) OVER (PARTITION BY group_id))::BIGINT AS group_events
FROM (SELECT user_id, min(other) AS group_id FROM reachable GROUP BY user_id)
JOIN (SELECT user_id, count(*) AS events FROM web_events GROUP BY user_id) USING (user_id)
"""


def activity_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events, exact distinct users and duration over a cube of date and event type."""
    return traffic.compute_subtotals(web_events(spark, data_dir))


SUBTOTALS_SQL = f"""
SELECT ['date_type', 'date', 'type', 'all'][grouping(event_date, event_type) + 1] AS grain, event_date, event_type,
    count(*) AS event_count, count(DISTINCT user_id) AS user_count, sum(session_duration)::BIGINT AS total_duration
FROM {sql.TIMED_EVENTS} GROUP BY CUBE (event_date, event_type) HAVING count(*) > 0
"""


def window_traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10-minute windows in which an event type exceeds three times its rate over the preceding hour."""
    return traffic.detect_spikes(web_events(spark, data_dir))


TRAFFIC_SPIKES_SQL = f"""
WITH counts AS (
    SELECT {sql.window_start("time")} AS window_start, event_type, count(*) AS total_count
    FROM {sql.TIMED_EVENTS} GROUP BY ALL
)
SELECT w.*, coalesce(sum(earlier.total_count), 0)::BIGINT AS prior_count
FROM counts w LEFT JOIN counts earlier ON earlier.event_type IS NOT DISTINCT FROM w.event_type
    AND earlier.window_start >= w.window_start - INTERVAL 1 HOUR AND earlier.window_start < w.window_start
GROUP BY w.window_start, w.event_type, w.total_count HAVING w.total_count >= 10 AND 2 * w.total_count > prior_count
"""


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store user sketches per date and event type, and estimate daily and seven-day active users from them."""
    sketch_path = Workspace(spark, "user-sketches").path("summaries")
    return sketches.estimate_active_users(
        sketches.store_user_sketches(
            web_events(spark, data_dir), sketch_path, "archive"
        )
    )


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of reported durations per event type."""
    return sketches.estimate_duration_quantiles(web_events(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (users and pages with at least 1% of events) using bounded memory."""
    return sketches.find_heavy_hitters(web_events(spark, data_dir))
