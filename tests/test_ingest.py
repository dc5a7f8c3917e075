import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickweir.ingest import csv_lines, date_table
from clickweir.ingest.backfill import DailyFigures
from clickweir.ingest.profile import profile_columns
from clickweir.ingest.redelivery import find_redelivered_files
from clickweir.plans.intake import csv_read_by_header
from clickweir.schemas import EVENT_FIELDS, EVENT_HEADER
from clickweir.sources.tables import read_table
from tests.awkward_tables import write_tables
from tests.helpers import (
    DELIVERED_EVENTS_DDL,
    EVENTS_DDL,
    NOON,
    assert_rows,
    noon_plus,
    make_event,
    file_mtimes,
    make_df,
    list_visible_names,
)

MONDAY = dt.date(2026, 5, 4)
TUESDAY = dt.date(2026, 5, 5)


def create_lines_df(spark, *files):
    rows = [
        (file_id, line_no, text)
        for file_id, lines in enumerate(files)
        for line_no, text in enumerate(lines, start=1)
    ]
    return make_df(spark, "file_id bigint, line_no bigint, line_text string", rows)


def test_each_data_line_is_loaded_or_quarantined_exactly_once_across_reruns(
    spark, awkward_tables, tmp_path
):
    lines = read_table(spark, awkward_tables, "event_csv_lines")

    for _ in range(2):
        loaded, quarantined = csv_lines.load_or_quarantine(
            lines, str(tmp_path), "monday"
        )

    key_cols = ["file_id", "line_no"]
    assert list_visible_names(tmp_path / "delivery=monday") == [
        "outcome=loaded",
        "outcome=quarantined",
    ]
    assert_rows(
        loaded.select(key_cols).union(quarantined.select(key_cols)),
        csv_lines.parse_lines(lines).select(key_cols),
    )


def test_valid_lines_are_loaded_as_typed_columns(spark, tmp_path):
    lines = create_lines_df(spark, [EVENT_HEADER, f',,"a,b",-5,,{NOON}'])

    loaded, quarantined = csv_lines.load_or_quarantine(lines, str(tmp_path), "monday")

    assert_rows(loaded, [(0, 2, None, None, "a,b", -5, None, NOON)])
    assert_rows(quarantined, [])


@pytest.mark.parametrize("max_broadcast_layouts", [0, 10])
def test_files_are_read_by_header_or_rejected_with_reason(spark, max_broadcast_layouts):
    lines = create_lines_df(
        spark,
        [
            'Event_Time,device, USER_ID ,"session_id",pageview_id,event_type,session_duration',
            f"{NOON},tv,u,s,p,t,3",
        ],
        ["user_id,session_id,pageview_id,event_type,EVENT_TYPE", "u,s,p,t,t"],
    )

    events, rejected_files = csv_lines.read_by_header(lines, max_broadcast_layouts)

    assert_rows(events, [(0, 2, "u", "s", "p", 3, "t", NOON)])
    assert [tuple(row) for row in rejected_files.collect()] == [
        (1, ["session_duration", "event_time"], ["event_type"])
    ]


def test_profile_of_empty_input_lists_every_column(spark):
    assert_rows(
        profile_columns(make_df(spark, EVENTS_DDL, [])),
        [(name, 0, 0, 0, 0, 0) for name in EVENT_FIELDS],
    )


@pytest.mark.parametrize("max_broadcast_suspects", [0, 10])
def test_redelivery_detection_is_exact_when_all_hashes_collide(
    spark, max_broadcast_suspects
):
    users_by_file = ["aab", "abb", "bab", "aba", "ccc", "bba", "a"]
    rows = [
        (*make_event(user), file_id, noon_plus(-file_id))
        for file_id, users in enumerate(users_by_file)
        for user in users
    ]
    constant_hash = F.lit(0).cast("bigint")

    duplicates = find_redelivered_files(
        make_df(spark, DELIVERED_EVENTS_DDL, rows),
        constant_hash,
        max_broadcast_suspects,
    )

    assert_rows(duplicates, [(0, 3, 3), (1, 5, 3), (2, 5, 3)])


def test_load_by_event_date_adds_late_rows_idempotently_and_respects_rows_per_file(
    spark, tmp_path
):
    first_delivery = make_df(
        spark,
        DELIVERED_EVENTS_DDL,
        [(*make_event(), file_id, NOON) for file_id in (1, 1, 2, 2, 3)],
    )
    second_delivery = make_df(
        spark,
        DELIVERED_EVENTS_DDL,
        [
            (*make_event(time=time), 4, NOON)
            for time in (noon_plus(days=1), "n/a", NOON)
        ],
    )

    for delivery, events in [
        ("monday", first_delivery),
        ("tuesday", second_delivery),
        ("monday", first_delivery),
    ]:
        table = date_table.load_by_event_date(
            events, str(tmp_path), delivery, rows_per_file=3
        )

    assert_rows(
        date_table.summarize_dates(table).select(
            "event_date", "row_count", "source_files", "stored_files"
        ),
        [(MONDAY, 6, 4, 3), (TUESDAY, 1, 1, 1), (None, 1, 1, 1)],
    )


def test_backfill_is_idempotent_and_rewrites_only_affected_partitions(spark, tmp_path):
    initial_events = [
        make_event(),
        make_event(kind=None),
        make_event(time=noon_plus(days=1)),
    ]
    late_events = [make_event(), make_event("u2"), make_event(None, kind="purchase")]
    incremental, full_load = (
        DailyFigures(spark, str(tmp_path / name)) for name in ("stepwise", "at-once")
    )
    incremental.apply(make_df(spark, EVENTS_DDL, initial_events), "old")
    tuesday_mtimes = file_mtimes(f"{incremental.root}/event_date={TUESDAY}")

    for _ in range(2):
        restated = incremental.apply(make_df(spark, EVENTS_DDL, late_events), "new")
        assert_rows(
            restated,
            [
                (MONDAY, "page_view", 1, 3, 2),
                (MONDAY, None, 1, 1, 1),
                (MONDAY, "purchase", 0, 1, 0),
            ],
        )

    full_load.apply(make_df(spark, EVENTS_DDL, initial_events + late_events), "all")
    assert_rows(incremental.read(), full_load.read())
    assert file_mtimes(f"{incremental.root}/event_date={TUESDAY}") == tuesday_mtimes


def test_persisted_report_lists_every_rejected_file(spark, tmp_path, caplog):
    data_dir = write_tables(
        tmp_path / "tables",
        {"event_csv_lines": [(file_id, 1, "user_id") for file_id in range(150)]},
    )

    assert csv_read_by_header(spark, data_dir).count() == 0

    rejected_count, report_dir = caplog.records[-1].args
    assert (
        rejected_count
        == spark.read.parquet(report_dir).select("file_id").distinct().count()
        == 150
    )
