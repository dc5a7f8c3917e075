"""Check the reports' physical plans for column pruning, predicate pushdown and shuffle counts."""

import re

import pytest

from clickweir.plans import audience, intake, journeys, sightings, upkeep

SESSION_TIME_COLUMNS = "user_id session_id event_time"


@pytest.fixture
def plan_of(spark, small_tables, capsys):
    def explain_report(report) -> str:
        report(spark, small_tables).explain("formatted")
        return capsys.readouterr().out

    return explain_report


def get_scanned_columns(plan: str) -> set[str]:
    return set(
        re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: struct<(.*)>", plan)))
    )


@pytest.mark.parametrize(
    ("report", "columns", "most_shuffles"),
    [
        (intake.csv_event_parse, "file_id line_no line_text", 0),
        (intake.csv_file_audit, "file_id line_no line_text", 1),
        (intake.arrival_delay_profile, "event_time landed_at", 1),
        (sightings.animal_counts_reconcile, "seen_at animal event_time total_count", 1),
        (upkeep.session_register_gaps, f"{SESSION_TIME_COLUMNS} event_date", 1),
        (audience.window_traffic_spikes, "event_type event_time", 2),
        (audience.approx_duration_quantiles, "session_duration event_type", 1),
        (journeys.purchase_funnel, f"{SESSION_TIME_COLUMNS} event_type", 2),
        (journeys.top_page_paths, f"{SESSION_TIME_COLUMNS} event_type pageview_id", 2),
        (
            journeys.session_summaries,
            f"{SESSION_TIME_COLUMNS} event_type pageview_id session_duration",
            2,
        ),
    ],
)
def test_report_prunes_columns_limits_shuffles_and_avoids_python_udfs(
    plan_of, report, columns, most_shuffles
):
    plan = plan_of(report)

    assert get_scanned_columns(plan) == set(columns.split())
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) <= most_shuffles
    assert not re.search("Python|Pandas|CartesianProduct|NestedLoopJoin", plan)


@pytest.mark.parametrize(
    ("report", "pushed"),
    [
        (journeys.top_page_paths, "EqualTo(event_type,page_view)"),
        (journeys.purchase_funnel, "In(event_type"),
        (journeys.session_summaries, "IsNotNull(session_id)"),
        (audience.retention_cohorts, "IsNotNull(user_id)"),
    ],
)
def test_filters_are_pushed_down_to_file_scan(plan_of, report, pushed):
    (filters,) = re.findall(r"PushedFilters: (.*)", plan_of(report))

    assert pushed in filters


@pytest.mark.parametrize(
    "report", [journeys.last_click_attribution, audience.top_users_by_type]
)
def test_report_with_reused_aggregate_scans_events_once(
    spark, small_tables, capsys, report
):
    result = report(spark, small_tables)
    result.collect()

    result.explain()

    final_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == 1


def test_top_users_applies_window_group_limit_before_shuffle(plan_of):
    assert re.search(
        r"row_number\(\), 10, Partial", plan_of(audience.top_users_by_type)
    )
