"""Test that sketch-based reports stay within their error bounds relative to exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickweir.analytics import sketches
from clickweir.plans import audience, sql_parts
from tests.helpers import (
    EVENTS_DDL,
    assert_rows,
    noon_plus,
    make_event,
    make_df,
    records,
    run_sql,
)

pytestmark = pytest.mark.slow


@pytest.fixture(params=["large_tables", "awkward_tables"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_estimated_active_users_are_within_five_percent(spark, data_dir):
    query = f"""
        SELECT event_date + ahead::INT, event_type, count(*) FILTER (ahead = 0) AS events,
            count(DISTINCT user_id) FILTER (ahead = 0), count(DISTINCT user_id)
        FROM (SELECT *, unnest(range(7)) AS ahead FROM {sql_parts.TIMED_EVENTS} WHERE user_id IS NOT NULL)
        GROUP BY 1, 2 HAVING events > 0
    """
    exact = {row[:2]: row[2:] for row in records(run_sql(data_dir, query))}

    estimates = {
        row[:2]: row[2:]
        for row in records(audience.approx_active_users(spark, data_dir))
    }

    assert estimates.keys() == exact.keys()
    for key, (event_count, *user_counts) in exact.items():
        assert estimates[key][0] == event_count
        assert estimates[key][1:] == pytest.approx(user_counts, rel=0.05, abs=2)


def test_daily_sketches_merge_without_raw_events(spark, tmp_path):
    for day, users in enumerate(["abc", "cd"]):
        events = make_df(
            spark,
            EVENTS_DDL,
            [make_event(user, time=noon_plus(days=day)) for user in users],
        )
        user_sketches = sketches.store_user_sketches(
            events, str(tmp_path), f"day-{day}"
        )

    assert_rows(
        sketches.estimate_active_users(user_sketches).drop("event_date", "event_type"),
        [(3, 3, 3), (2, 2, 4)],
    )


def test_late_rows_merge_into_daily_sketch_idempotently(spark, tmp_path):
    on_time = [make_event(f"u{i}") for i in range(100)]
    late = [make_event("u1"), make_event("straggler")]

    for delivery, events in [("monday", on_time), ("tuesday", late), ("tuesday", late)]:
        user_sketches = sketches.store_user_sketches(
            make_df(spark, EVENTS_DDL, events), str(tmp_path), delivery
        )

    assert_rows(
        sketches.estimate_active_users(user_sketches).drop("event_date", "event_type"),
        [(102, 101, 101)],
    )


def test_quantiles_are_observed_values_within_half_percent_rank_error(spark, data_dir):
    query = """
        SELECT event_type, list(session_duration) FROM web_events WHERE session_duration IS NOT NULL GROUP BY 1
    """
    durations = {
        event_type: sorted(values)
        for event_type, values in records(run_sql(data_dir, query))
    }

    estimates = {
        row[:2]: row[2:]
        for row in records(audience.approx_duration_quantiles(spark, data_dir))
    }

    assert estimates.keys() == {
        (event_type, percentile)
        for event_type in durations
        for percentile in (50, 90, 99)
    }
    for (event_type, percentile), (count, estimate) in estimates.items():
        values = durations[event_type]
        assert count == len(values)
        assert estimate in values
        assert 100 * bisect_left(values, estimate) / count <= percentile + 0.5
        assert 100 * bisect_right(values, estimate) / count >= percentile - 0.5
        assert (
            estimates[event_type, 50]
            <= estimates[event_type, 90]
            <= estimates[event_type, 99]
        )


def test_heavy_hitters_are_keys_with_at_least_one_percent_frequency(spark, data_dir):
    expected = []
    for column in ("user_id", "pageview_id"):
        counts = Counter(
            records(
                run_sql(
                    data_dir,
                    f"SELECT {column} FROM web_events WHERE {column} IS NOT NULL",
                )
            )
        )
        total = counts.total()
        expected += [
            (column, value, count)
            for (value,), count in counts.items()
            if 100 * count >= total
        ]

    assert_rows(audience.approx_heavy_keys(spark, data_dir), expected)


def test_detects_heavy_hitter_at_exactly_one_percent_among_unique_keys(spark):
    key = F.when(F.col("id") % 100 == 0, "heavy").otherwise(F.col("id").cast("string"))

    heavy_hitters = sketches.find_heavy_hitters(
        spark.range(50_000).select(key.alias("user_id")), ["user_id"]
    )

    assert_rows(heavy_hitters, [("user_id", "heavy", 500)])
