import datetime as dt
import time

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from clickweir.jobs import dated_totals, user_profiles
from clickweir.schemas import SchemaError
from clickweir.sinks.keyed_table import VERSION, KeyedTable
from clickweir.sources.files import event_stream
from clickweir.streaming.fold import StateSpec, run_stateful_aggregation
from clickweir.streaming.runner import PerDelivery
from tests.helpers import (
    EVENTS_DDL,
    assert_rows,
    noon_plus,
    deliver_parquet,
    make_event,
    file_mtimes,
    delete_last_commit,
    make_df,
    records,
    list_visible_names,
)

MONDAY, TUESDAY, WEDNESDAY = (dt.date(2026, 5, day) for day in (4, 5, 6))


def read_users_in_state(spark, checkpoint):
    return (
        spark.read.format("statestore")
        .load(checkpoint)
        .filter("NOT key._is_tick")
        .select("key.user_id")
    )


def test_session_is_counted_once_across_batches_restarts_and_partial_writes(
    spark, folders, monkeypatch
):
    source = folders[0]
    deliver_parquet(source, [make_event(session="s1"), make_event(session=None)])
    user_profiles.keep_user_profiles(spark, *folders)
    deliver_parquet(
        source,
        [
            make_event(session="s1", kind="ad_click"),
            make_event(session="s2"),
            make_event("u2", session="s1"),
        ],
    )
    deliver_parquet(
        source, [make_event(session="s2", duration=None), make_event(session=None)]
    )

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "add_batch", None)
        user_profiles.keep_user_profiles(spark, *folders, files_per_batch=1)
    profiles = user_profiles.keep_user_profiles(spark, *folders, files_per_batch=1)

    assert_rows(profiles.totals(), [("u1", 3, 6, 5, 1), ("u2", 1, 1, 1, 0)])


def test_totals_by_type_are_published_as_plain_parquet_after_every_run(spark, folders):
    source, output, _ = folders
    deliver_parquet(source, [make_event(), make_event(None), make_event(time="n/a")])
    user_profiles.publish_totals_by_type(spark, *folders)
    deliver_parquet(source, [make_event(), make_event(session="s2", kind=None)])

    user_profiles.publish_totals_by_type(spark, *folders)

    expected = [("u1", 2, 3, 3, 0, "page_view", 2), ("u1", 2, 3, 3, 0, None, 1)]
    assert_rows(spark.read.parquet(f"{output}/joined"), expected)


def test_totals_by_type_reject_input_with_missing_column(spark, folders):
    deliver_parquet(folders[0], [("u1",)], "user_id string")

    with pytest.raises(SchemaError, match="event_time is missing"):
        user_profiles.publish_totals_by_type(spark, *folders)


@pytest.mark.parametrize(
    ("bad_file", "complaint"),
    [
        (([make_event()[:-1]], EVENTS_DDL.rpartition(",")[0]), "event_time is missing"),
        (
            ([make_event(page=None)], EVENTS_DDL.replace("pageview_id", "page")),
            "pageview_id is missing",
        ),
        (
            ([make_event(duration=0.5)], EVENTS_DDL.replace("bigint", "double")),
            "session_duration",
        ),
    ],
)
def test_error_names_invalid_file_among_valid_files_after_restart(
    spark, folders, bad_file, complaint
):
    source, _, checkpoint = folders
    deliver_parquet(source, [make_event()])
    user_profiles.publish_totals_by_type(spark, *folders)
    deliver_parquet(source, [make_event()])
    deliver_parquet(source, *bad_file)

    with pytest.raises(
        StreamingQueryException, match=f"{list_visible_names(source)[-1]}.*{complaint}"
    ):
        user_profiles.publish_totals_by_type(spark, *folders)

    assert list_visible_names(f"{checkpoint}/commits") == ["0"]


def test_invalid_file_is_rejected_when_source_starts_empty(spark, folders):
    source, _, checkpoint = folders
    deliveries = (
        deliver_parquet(source, [("u1",)], "user_id string") for _ in range(1)
    )

    with pytest.raises(StreamingQueryException, match="parquet: session_id is missing"):
        user_profiles.publish_totals_by_type(
            spark, *folders, schedule=PerDelivery(deliveries, atomic=True)
        )

    assert list_visible_names(f"{checkpoint}/commits") == []


def test_joined_rows_are_readable_while_job_runs_and_only_changes_are_written(
    spark, folders
):
    source, output, checkpoint = folders
    updates = user_profiles.open_joined_updates_table(spark, output)
    snapshots = []

    def deliver_and_snapshot():
        for events in (
            [make_event(), make_event("u2")],
            [make_event(session="s2", kind=None)],
        ):
            yield deliver_parquet(source, events)
            snapshots.append(
                sorted(records(updates.read().select("user_id", "total_pageviews")))
            )

    user_profiles.publish_totals_by_type(
        spark, *folders, schedule=PerDelivery(deliver_and_snapshot(), atomic=True)
    )
    delete_last_commit(checkpoint)
    user_profiles.publish_joined_updates(spark, *folders)

    assert snapshots == [[("u1", 1), ("u2", 1)], [("u1", 2), ("u1", 2), ("u2", 1)]]
    written_df = updates.rows_of(updates.merges())[
        [VERSION, "user_id", "total_sessions", "event_type", "event_count"]
    ]
    first_batch_rows = [(1, "u1", 1, "page_view", 1), (1, "u2", 1, "page_view", 1)]
    assert_rows(
        written_df,
        [*first_batch_rows, (2, "u1", 2, "page_view", 1), (2, "u1", 2, None, 1)],
    )


def test_mergeable_aggregation_writes_only_updated_keys_and_never_reads_output(
    spark, folders, monkeypatch
):
    deliver_parquet(folders[0], [make_event(), make_event("u2")])
    deliver_parquet(
        folders[0], [make_event(duration=9, kind="late", time=noon_plus(-1))]
    )

    with monkeypatch.context() as patch:
        patch.setattr(KeyedTable, "rows_of", None)
        table = user_profiles.keep_activity_spans(spark, *folders, files_per_batch=1)

    assert_rows(
        table.rows_of(table.merges(after=1)),
        [("u1", 2, 9, noon_plus(-1), noon_plus(), "page_view", 2)],
    )


def test_stateful_aggregation_applies_order_dependent_update_once_per_key_and_batch(
    spark, folders
):
    source, output, checkpoint = folders
    smoothed_rate = StateSpec(
        keys=["session_id"],
        start={"rate": F.lit(8.0), "unit": F.lit("events")},
        digest={"events": F.count("*")},
        update=lambda state, batch_agg: {
            "rate": (state["rate"] + batch_agg["events"]) / 2
        },
    )
    deliver_parquet(source, [make_event(session=None)] * 4 + [make_event()] * 2)
    deliver_parquet(source, [make_event(session=None)] * 2)
    run_stateful_aggregation(
        event_stream(spark, source, "parquet", 1), smoothed_rate, output, checkpoint
    )
    delete_last_commit(checkpoint)
    deliver_parquet(source, [make_event()])

    table = run_stateful_aggregation(
        event_stream(spark, source, "parquet", 1), smoothed_rate, output, checkpoint
    )

    expected_updates = [
        (None, 6.0, "events", 1),
        ("s1", 5.0, "events", 1),
        (None, 4.0, "events", 2),
        ("s1", 3.0, "events", 3),
    ]
    assert_rows(table.rows_of(table.merges()), expected_updates)
    assert_rows(table.read(), [(None, 4.0, "events"), ("s1", 3.0, "events")])


def test_state_spec_cannot_update_field_without_initial_value(spark, folders):
    source, output, checkpoint = folders
    spec = StateSpec(
        ["user_id"],
        {"total": F.lit(0)},
        {"n": F.count("*")},
        lambda _, batch_agg: {"sum": batch_agg["n"]},
    )

    with pytest.raises(ValueError, match="no starting value: sum"):
        run_stateful_aggregation(event_stream(spark, source), spec, output, checkpoint)


def test_late_event_updates_only_its_date_partition(spark, folders):
    source, output, _ = folders
    deliver_parquet(
        source, [make_event(), make_event("u2"), make_event(time=noon_plus(days=1))]
    )
    dated_totals.keep_daily_activity(spark, *folders)
    tuesday_mtimes = file_mtimes(f"{output}/event_date={TUESDAY}")
    deliver_parquet(source, [make_event(), make_event(time="n/a")])

    table = dated_totals.keep_daily_activity(spark, *folders)

    assert list_visible_names(output) == [
        f"event_date={MONDAY}",
        f"event_date={TUESDAY}",
    ]
    assert file_mtimes(f"{output}/event_date={TUESDAY}") == tuesday_mtimes
    assert_rows(
        table.read().select("event_date", "user_id", "total_pageviews"),
        [(MONDAY, "u1", 2), (MONDAY, "u2", 1), (TUESDAY, "u1", 1)],
    )


def test_extreme_timestamps_get_separate_date_partitions(spark, folders):
    times = [
        "0001-01-01T00:00:00+02:00",
        "1582-10-10T00:00:00",
        "9999-12-31T23:59:59-03:00",
    ]
    deliver_parquet(folders[0], [make_event(time=time) for time in times])

    table = dated_totals.keep_daily_activity(spark, *folders)

    dates = table.read().select(F.col("event_date").cast("string"))
    assert_rows(dates, [("0000-12-31",), ("1582-10-10",), ("+10000-01-01",)])


def test_session_totals_are_written_to_every_registered_date_after_crash(
    spark, folders
):
    source, _, checkpoint = folders
    register_rows = [("u1", "s1", date) for date in (MONDAY, MONDAY, TUESDAY, None)]
    register_rows += [(None, "s1", MONDAY), ("u9", "s9", MONDAY)]
    register = make_df(
        spark, "user_id string, session_id string, event_date date", register_rows
    )
    deliver_parquet(source, [make_event(), make_event(None)])
    dated_totals.keep_session_totals(spark, *folders, register=register)
    delete_last_commit(checkpoint)
    deliver_parquet(source, [make_event(), make_event(session="unlisted")])

    table = dated_totals.keep_session_totals(spark, *folders, register=register)

    assert_rows(
        table.read().select("user_id", "session_id", "event_date", "total_pageviews"),
        [
            ("u1", "s1", MONDAY, 2),
            ("u1", "s1", TUESDAY, 2),
            (None, "s1", None, 1),
            ("u1", "unlisted", None, 1),
        ],
    )
