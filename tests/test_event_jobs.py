import pytest
from pyspark.errors import StreamingQueryException

from clickweir.jobs import event_rows, fan_out, live_views
from clickweir.schemas import EVENT_FIELDS, SchemaError
from clickweir.sinks.keyed_table import KeyedTable
from clickweir.streaming.runner import Every
from tests.helpers import (
    EVENTS_DDL,
    assert_rows,
    noon_plus,
    deliver_csv,
    deliver_parquet,
    make_event,
    delete_last_commit,
    make_df,
)


def test_windowed_events_are_appended_exactly_once_after_crash(spark, folders):
    source, output, checkpoint = folders
    deliver_csv(
        source,
        [
            make_event(time=time)
            for time in (
                noon_plus(10, microseconds=-1),
                noon_plus(10),
                noon_plus(10),
                "n/a",
            )
        ],
    )
    event_rows.append_windowed_events(spark, *folders)
    delete_last_commit(checkpoint)
    deliver_csv(source, [make_event(time=noon_plus(-1))])

    event_rows.append_windowed_events(spark, *folders)

    assert_rows(
        spark.read.parquet(output).select("event_time"),
        [(noon_plus(0),), (noon_plus(10),), (noon_plus(10),), (noon_plus(-10),)],
    )


def test_mid_stream_restart_does_not_lose_or_duplicate_rows(spark, folders):
    for i in range(12):
        deliver_csv(folders[0], [make_event(duration=i)])
    event_rows.append_windowed_events(
        spark, *folders, files_per_batch=1, schedule=Every("300 milliseconds", 1)
    )

    output_df = event_rows.append_windowed_events(spark, *folders, files_per_batch=None)

    assert_rows(output_df.select("session_duration"), [(i,) for i in range(12)])


def test_windowed_events_reject_schema_mismatch(spark):
    with pytest.raises(SchemaError, match="session_id is missing"):
        event_rows.assign_event_windows(
            make_df(spark, EVENTS_DDL, []).drop("session_id")
        )


def test_missing_csv_column_fails_job_when_headers_are_checked(spark, folders):
    source, output, _ = folders
    deliver_csv(source, [make_event()])
    deliver_csv(source, [make_event()[1:]], header=",".join(EVENT_FIELDS[1:]))

    with pytest.raises(StreamingQueryException, match="FAILED_READ_FILE"):
        event_rows.append_windowed_events(
            spark, *folders, files_per_batch=1, check_headers=True
        )

    assert_rows(spark.read.parquet(output).select("user_id"), [("u1",)])


def test_events_are_deduplicated_across_batches_and_restarts(spark, folders):
    source, _, checkpoint = folders
    null_event = (None,) * 6
    reformatted_event = make_event(time=f"{noon_plus().isoformat()}Z")
    deliver_parquet(source, [make_event(), make_event(), null_event])
    deliver_parquet(source, [make_event(), reformatted_event])
    event_rows.append_distinct_events(spark, *folders, files_per_batch=1)
    delete_last_commit(checkpoint)
    deliver_parquet(
        source, [make_event(), null_event, reformatted_event, make_event("u2")]
    )

    assert_rows(
        event_rows.append_distinct_events(spark, *folders),
        [make_event(), null_event, reformatted_event, make_event("u2")],
    )


def test_downstream_job_counts_deduplicated_events_exactly_once_after_crash(
    spark, folders, tmp_path
):
    source, deduplicated_dir, checkpoint = folders
    downstream_dirs = (
        deduplicated_dir,
        str(tmp_path / "counts"),
        str(tmp_path / "counts-checkpoint"),
    )
    deliver_parquet(source, [make_event(), make_event()])

    for _ in range(2):
        event_rows.append_distinct_events(spark, *folders)
        counts = live_views.type_counts_per_user().refresh(spark, *downstream_dirs)
        delete_last_commit(checkpoint)

    assert_rows(counts, [("u1", "page_view", 1)])


def test_restart_recovers_from_failure_between_table_writes(
    spark, folders, monkeypatch
):
    deliver_parquet(
        folders[0], [make_event(), make_event(kind=None), make_event(None, time="n/a")]
    )
    original_add_batch = KeyedTable.add_batch

    def fail_on_second_table(table, batch, batch_id):
        if table.root.endswith("user_type_counts"):
            raise OSError("disk full")
        return original_add_batch(table, batch, batch_id)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="disk full"
    ):
        patch.setattr(KeyedTable, "add_batch", fail_on_second_table)
        fan_out.keep_count_tables(spark, *folders)
    deliver_parquet(folders[0], [make_event()])
    tables = fan_out.keep_count_tables(spark, *folders)

    assert_rows(
        fan_out.reconcile(tables),
        [("user_totals", 2, 4), ("user_type_counts", 3, 4), ("window_counts", 2, 3)],
    )
    assert_rows(
        tables["window_counts"].read(),
        [(noon_plus(), "page_view", 2), (noon_plus(), None, 1)],
    )


def reports_after_each_delivery(spark, folders, view, *deliveries):
    """Yield the view's report after each delivery, asserting that it matches a batch run over the same events."""
    all_events = []
    for events in deliveries:
        deliver_parquet(folders[0], events)
        all_events += events
        report = view.refresh(spark, *folders)
        assert_rows(report, view.compute(make_df(spark, EVENTS_DDL, all_events)))
        yield report


def test_window_duration_and_category_are_configurable(spark, folders):
    view = live_views.counts_per_window("pageview_id", "1 hour")

    (counts,) = reports_after_each_delivery(
        spark,
        folders,
        view,
        [
            make_event(),
            make_event(time=noon_plus(59)),
            make_event(page=None, time=noon_plus(60)),
        ],
    )

    assert_rows(counts, [(noon_plus(), "home", 2), (noon_plus(60), None, 1)])


def test_late_event_merges_two_visits(spark, folders):
    just_after_timeout = noon_plus(90, microseconds=1)
    initial_events = [
        make_event(time=noon_plus(0)),
        make_event(time=noon_plus(60), kind="purchase"),
        make_event(time=just_after_timeout),
    ]

    before, after = reports_after_each_delivery(
        spark,
        folders,
        live_views.visits(),
        initial_events,
        [make_event(time=noon_plus(30))],
    )

    assert before.count() == 3
    assert_rows(
        after,
        [
            ("u1", noon_plus(0), noon_plus(60), 3, 1),
            ("u1", just_after_timeout, just_after_timeout, 1, 0),
        ],
    )


def test_late_purchase_replaces_unmatched_click_row(spark, folders):
    times = [
        noon_plus(29, microseconds=-1),
        noon_plus(29),
        noon_plus(59),
        noon_plus(59, microseconds=1),
    ]
    purchases = [make_event(kind="purchase", time=time) for time in times] + [
        make_event("u2", kind="purchase", time=noon_plus(30))
    ]
    view = live_views.click_purchase_matches()

    before, after = reports_after_each_delivery(
        spark,
        folders,
        view,
        [make_event(kind="ad_click", time=noon_plus(29))],
        purchases,
    )

    assert_rows(before, [("u1", "s1", noon_plus(29), None)])
    assert_rows(
        after,
        [
            ("u1", "s1", noon_plus(29), noon_plus(29)),
            ("u1", "s1", noon_plus(29), noon_plus(59)),
        ],
    )


def test_previously_unranked_page_enters_top_n_with_full_count(spark, folders):
    deliveries = [
        [make_event(page=page) for page in pages] for pages in ("aaabbbccd", "ccdd")
    ]

    before, after = reports_after_each_delivery(
        spark, folders, live_views.trending_pages(places=2), *deliveries
    )

    assert_rows(before, [(noon_plus(), 1, "a", 3), (noon_plus(), 2, "b", 3)])
    assert_rows(after, [(noon_plus(), 1, "c", 4), (noon_plus(), 2, "a", 3)])


def test_burst_alert_fires_at_threshold_and_updates_counts(spark, folders):
    click = make_event(kind="ad_click")

    reports = reports_after_each_delivery(
        spark, folders, live_views.burst_alerts(), [click] * 9, [click], [make_event()]
    )

    for report, expected in zip(
        reports,
        [[], [("u1", noon_plus(), 10, 10)], [("u1", noon_plus(), 11, 10)]],
        strict=True,
    ):
        assert_rows(report, expected)
