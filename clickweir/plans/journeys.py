"""Reports on sessions, pages and navigation paths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickweir.analytics import pages, sessions
from clickweir.plans import sql_parts as sql
from clickweir.sources.tables import web_events


def session_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each session's time range, activity totals, entry and exit pages, and purchase flag."""
    return sessions.summarize_sessions(web_events(spark, data_dir))


SESSION_SUMMARIES_SQL = f"""
SELECT user_id, session_id, min(time) AS started_at, max(time) AS ended_at, count(*) AS event_count,
    count(DISTINCT pageview_id) AS page_count, sum(session_duration)::BIGINT AS total_duration,
    first(pageview_id ORDER BY time, pageview_id) FILTER (pageview_id IS NOT NULL) AS entry_page,
    last(pageview_id ORDER BY time, pageview_id) FILTER (pageview_id IS NOT NULL) AS exit_page,
    {sql.count_event_type("purchase")} > 0 AS purchased
FROM {sql.SESSION_EVENTS} GROUP BY user_id, session_id
"""


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions that reach each funnel stage in order: page view, ad click, form submit, purchase."""
    return sessions.compute_funnel(web_events(spark, data_dir))


PURCHASE_FUNNEL_SQL = f"""
WITH RECURSIVE stages(stage, event_type) AS (
    VALUES (1, 'page_view'), (2, 'ad_click'), (3, 'form_submit'), (4, 'purchase')
),
steps AS (SELECT user_id, session_id, stage, time FROM {sql.SESSION_EVENTS} JOIN stages USING (event_type)),
reached AS (
    SELECT * FROM steps WHERE stage = 1
    UNION
    SELECT steps.* FROM reached JOIN steps ON steps.user_id = reached.user_id AND steps.session_id = reached.session_id
        AND steps.stage = reached.stage + 1 AND steps.time > reached.time
)
SELECT stage, event_type, count(user_id) AS session_count,
    count(user_id) / nullif(lag(count(user_id)) OVER (ORDER BY stage), 0) AS conversion
FROM stages LEFT JOIN (SELECT DISTINCT user_id, session_id, stage FROM reached) USING (stage)
GROUP BY stage, event_type
"""


def last_click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the user's latest ad click in a seven-day lookback window, across sessions."""
    return sessions.attribute_purchases(web_events(spark, data_dir))


LAST_CLICK_SQL = f"""
WITH instants AS (
    SELECT user_id, event_type, time, count(*) AS row_count, min(pageview_id) AS page
    FROM {sql.TIMED_EVENTS} WHERE user_id IS NOT NULL GROUP BY user_id, event_type, time
)
SELECT p.user_id, p.time AS purchase_time, p.row_count AS purchase_rows, c.time AS click_time, c.page AS click_page
FROM (FROM instants WHERE event_type = 'purchase') p
LEFT JOIN (FROM instants WHERE event_type = 'ad_click') c
    ON c.user_id = p.user_id AND c.time BETWEEN p.time - INTERVAL 168 HOUR AND p.time
QUALIFY row_number() OVER (PARTITION BY p.user_id, p.time ORDER BY c.time DESC) = 1
"""


def concurrent_sessions_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count session starts and peak concurrent sessions per hour."""
    return sessions.compute_session_concurrency(web_events(spark, data_dir))


CONCURRENT_SESSIONS_SQL = f"""
WITH spans AS (SELECT min(time) AS opened, max(time) AS closed FROM {sql.SESSION_EVENTS} GROUP BY user_id, session_id)
SELECT date_trunc('hour', opened) AS hour_start, count(*) AS started_sessions, max(open_then) AS peak_sessions
FROM (
    SELECT opened, (SELECT count(*) FROM spans other WHERE s.opened BETWEEN other.opened AND other.closed) AS open_then
    FROM spans s
)
GROUP BY 1
"""


def top_page_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most common three-page navigation paths."""
    return pages.find_top_paths(web_events(spark, data_dir))


COMMON_PATHS_SQL = f"""
WITH visits AS (
    SELECT user_id, session_id, time, pageview_id FROM {sql.SESSION_EVENTS}
    WHERE event_type = 'page_view' AND pageview_id IS NOT NULL
    QUALIFY pageview_id IS DISTINCT FROM
        lag(pageview_id) OVER (PARTITION BY user_id, session_id ORDER BY time, pageview_id)
),
paths AS (
    SELECT user_id, session_id, pageview_id AS first_page, lead(pageview_id) OVER in_order AS second_page,
        lead(pageview_id, 2) OVER in_order AS third_page
    FROM visits WINDOW in_order AS (PARTITION BY user_id, session_id ORDER BY time, pageview_id)
)
SELECT (row_number() OVER (ORDER BY count(*) DESC, first_page, second_page, third_page))::INT AS place,
    first_page, second_page, third_page, count(*) AS path_count, count(DISTINCT [user_id, session_id]) AS session_count
FROM paths WHERE third_page IS NOT NULL GROUP BY first_page, second_page, third_page QUALIFY place <= 100
"""


def page_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distinct users, ad click rate, purchases and median reported duration per page."""
    return pages.compute_page_engagement(web_events(spark, data_dir))


PAGE_ENGAGEMENT_SQL = f"""
SELECT pageview_id, count(*) AS event_count, count(DISTINCT user_id) AS user_count,
    {sql.count_event_type("page_view")} AS page_views, {sql.count_event_type("ad_click")} AS ad_clicks,
    {sql.count_event_type("purchase")} AS purchases, ad_clicks / nullif(page_views, 0) AS click_rate,
    median(session_duration::DOUBLE) AS median_duration
FROM web_events WHERE pageview_id IS NOT NULL GROUP BY pageview_id
"""


def page_covisits(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each page, return the five pages most often viewed in the same session."""
    return pages.find_co_viewed_pages(web_events(spark, data_dir))


PAGE_COVISITS_SQL = """
WITH viewed AS (SELECT DISTINCT user_id, session_id, pageview_id FROM web_events WHERE event_type = 'page_view')
SELECT a.pageview_id,
    (row_number() OVER (PARTITION BY a.pageview_id ORDER BY count(*) DESC, b.pageview_id))::INT AS place,
    b.pageview_id AS related_page, count(*) AS shared_sessions
FROM viewed a JOIN viewed b ON a.user_id = b.user_id AND a.session_id = b.session_id AND a.pageview_id <> b.pageview_id
GROUP BY a.pageview_id, b.pageview_id HAVING count(*) >= 2 QUALIFY place <= 5
"""


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank pages by their stationary probability in a random walk over the observed page transitions."""
    return pages.compute_page_importance(web_events(spark, data_dir))


def page_purchase_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability of reaching a purchase from each page, based on the observed transitions."""
    return pages.compute_purchase_probability(web_events(spark, data_dir))
