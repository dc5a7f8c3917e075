"""Operational reports on the jobs' stored outputs and state size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickweir.analytics import state_sizing, stored_outputs
from clickweir.functions.measures import STATE_TOTAL_COLUMNS
from clickweir.operators.ranking import latest_per_key
from clickweir.plans import sql_parts as sql
from clickweir.sinks.batch_log import BatchLog
from clickweir.sources.tables import read_table, web_events
from clickweir.workspace import Workspace


def state_log_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's current totals from their latest batch in the state log."""
    return latest_per_key(
        read_table(spark, data_dir, "user_state_log"), ["user_id"], "batch_id"
    )


LATEST_STATE_SQL = f"""
SELECT DISTINCT user_id, batch_id, {sql.SEVEN_TOTALS} FROM user_state_log
QUALIFY batch_id = max(batch_id) OVER (PARTITION BY user_id)
"""


def state_log_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact all but the five latest state log batches into a base snapshot, and return the compacted log."""
    records = read_table(spark, data_dir, "user_state_log")
    state_log = BatchLog(
        spark,
        Workspace(spark, "compaction").path("log"),
        ["user_id"],
        records.drop("batch_id").schema,
    )
    state_log.compact_from(records)
    return state_log.read()


COMPACTED_LOG_SQL = f"""
SELECT DISTINCT batch_id, user_id, {sql.SEVEN_TOTALS}, in_base
FROM (SELECT *, dense_rank() OVER (ORDER BY batch_id DESC) > 5 AS in_base FROM user_state_log)
QUALIFY NOT in_base OR batch_id = max(batch_id) OVER (PARTITION BY user_id, in_base)
"""


def state_log_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's version history from the state log, with each version's validity range and deltas."""
    return stored_outputs.build_version_history(
        read_table(spark, data_dir, "user_state_log")
    )


STATE_HISTORY_SQL = """
SELECT user_id, batch_id, lead(batch_id) OVER versions AS next_batch_id, total_pageviews, total_duration,
    total_pageviews - lag(total_pageviews, 1, 0) OVER versions AS added_pageviews,
    total_duration - lag(total_duration, 1, 0) OVER versions AS added_duration
FROM (SELECT DISTINCT * FROM user_state_log) WINDOW versions AS (PARTITION BY user_id ORDER BY batch_id)
"""


def state_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each state log batch for duplicate rows from retries and users whose totals decreased."""
    return stored_outputs.audit_batches(read_table(spark, data_dir, "user_state_log"))


BATCH_AUDIT_SQL = f"""
WITH judged AS (
    SELECT batch_id, row_number() OVER versions = 1 AS is_new,
        {" OR ".join(f"{name} < lag({name}) OVER versions" for name in STATE_TOTAL_COLUMNS)} AS fell
    FROM (SELECT DISTINCT * FROM user_state_log) WINDOW versions AS (PARTITION BY user_id ORDER BY batch_id)
)
SELECT batch_id, stored_rows, count(*) AS user_count, stored_rows - count(*) AS extra_copies,
    count(*) FILTER (is_new) AS new_users, count(*) FILTER (fell) AS fallen_users
FROM judged JOIN (SELECT batch_id, count(*) AS stored_rows FROM user_state_log GROUP BY batch_id) USING (batch_id)
GROUP BY batch_id, stored_rows
"""


def snapshot_daily_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users added, changed or removed between consecutive snapshots."""
    return stored_outputs.diff_snapshots(read_table(spark, data_dir, "user_snapshots"))


SNAPSHOT_CHANGES_SQL = f"""
WITH numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY run_date) AS run, [{sql.SEVEN_TOTALS}] AS totals FROM user_snapshots
),
runs AS (SELECT DISTINCT run, run_date FROM numbered)
SELECT this_run.run_date, coalesce(b.user_id, a.user_id) AS user_id, last_run.run_date AS previous_date,
    CASE WHEN a.run IS NULL THEN 'added' WHEN b.run IS NULL THEN 'removed' ELSE 'changed' END AS status,
    coalesce(b.total_pageviews, 0) - coalesce(a.total_pageviews, 0) AS added_pageviews,
    coalesce(b.total_duration, 0) - coalesce(a.total_duration, 0) AS added_duration,
    coalesce(b.total_purchases, 0) - coalesce(a.total_purchases, 0) AS added_purchases
FROM numbered a FULL JOIN numbered b ON b.run = a.run + 1 AND a.user_id IS NOT DISTINCT FROM b.user_id
JOIN runs this_run ON this_run.run = coalesce(b.run, a.run + 1)
JOIN runs last_run ON last_run.run = this_run.run - 1
WHERE a.totals IS DISTINCT FROM b.totals
"""


def state_growth_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the state keys after each daily batch for jobs whose state never expires."""
    return state_sizing.compute_state_growth(web_events(spark, data_dir))


STATE_GROWTH_SQL = f"""
SELECT day AS landed_date, count(*) FILTER (e.landed_date = day) AS input_rows,
    count(DISTINCT [user_id]) FILTER (e.landed_date = day) AS touched_users, count(DISTINCT [user_id]) AS user_keys,
    count(DISTINCT [user_id, event_type]) AS user_type_keys, count(DISTINCT [user_id, session_id]) AS user_session_keys
FROM (SELECT DISTINCT landed_date AS day FROM {sql.EVENTS}) JOIN {sql.EVENTS} e ON e.landed_date <= day
GROUP BY day
"""


def batch_summed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-user overcount caused by summing distinct session counts across daily batches."""
    return state_sizing.compute_session_overcount(web_events(spark, data_dir))


SESSION_OVERCOUNT_SQL = f"""
SELECT user_id, count(DISTINCT landed_date) AS active_batches,
    count(DISTINCT (landed_date, session_id)) AS summed_sessions, count(DISTINCT [session_id]) AS exact_sessions,
    summed_sessions - exact_sessions AS overcount
FROM {sql.EVENTS} GROUP BY user_id
"""


def session_register_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions that are missing from the session date index, or indexed with no events or the wrong dates."""
    return stored_outputs.find_session_index_gaps(
        read_table(spark, data_dir, "session_dates"), web_events(spark, data_dir)
    )


REGISTER_GAPS_SQL = f"""
SELECT user_id, session_id, coalesce(events, 0) AS event_count, first_seen, last_seen, first_listed, last_listed,
    CASE WHEN first_listed IS NULL THEN 'unlisted' WHEN events IS NULL THEN 'unseen'
        WHEN last_listed < first_seen OR first_listed > last_seen THEN 'misdated' END AS status
FROM (
    SELECT user_id, session_id, count(*) AS events, min(time)::DATE AS first_seen, max(time)::DATE AS last_seen
    FROM {sql.EVENTS} GROUP BY user_id, session_id
)
FULL JOIN (
    SELECT user_id, session_id, min(event_date) AS first_listed, max(event_date) AS last_listed
    FROM session_dates WHERE event_date IS NOT NULL GROUP BY user_id, session_id
) USING (user_id, session_id)
WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND status IS NOT NULL
"""
