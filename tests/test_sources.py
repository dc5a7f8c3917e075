import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from clickweir.ingest.csv_lines import parse_lines
from clickweir.jobs.live_views import counts_per_window
from clickweir.operators.conform import conform_events
from clickweir.schemas import EVENT_FIELDS, EVENT_SCHEMA, SchemaError
from clickweir.sources.files import event_stream, read_events
from clickweir.sources.lines import read_lines
from clickweir.sources.replay import DailyReplay, unpack_csv_files
from clickweir.sources.tables import read_table
from tests.helpers import (
    DELIVERED_EVENTS_DDL,
    EVENTS_DDL,
    NOON,
    assert_rows,
    noon_plus,
    deliver_csv,
    deliver_parquet,
    make_event,
    make_df,
    settings,
)


def test_malformed_csv_rows_are_kept_with_null_fields(spark, folders):
    source = folders[0]
    # Synthetic malformed lines.
    deliver_csv(
        source,
        [
            "u1,s,p,abc,page_view,t",
            ",s,p,5,PAGE_VIEW,x,extra",
            "",
            "u2,s,p",
            '"u,3","",p,"7",,',
        ],
    )

    assert_rows(
        read_events(spark, source),
        [
            ("u1", "s", "p", None, "page_view", "t"),
            (None, "s", "p", 5, "PAGE_VIEW", "x"),
            ("u2", "s", "p", None, None, None),
            ("u,3", None, "p", 7, None, None),
        ],
    )


def test_csv_line_with_many_extra_fields_is_parsed(spark, folders):
    deliver_csv(folders[0], [(*make_event(), *range(30_000)), make_event("u2")])

    assert_rows(read_events(spark, folders[0]), [make_event(), make_event("u2")])


@pytest.mark.parametrize("source_format", ["csv", "parquet"])
def test_stream_has_declared_schema_before_any_file_arrives(
    spark, folders, source_format
):
    stream = event_stream(spark, folders[0], source_format)

    assert stream.isStreaming
    assert stream.schema == EVENT_SCHEMA


def test_unknown_format_is_rejected(spark, folders):
    with pytest.raises(ValueError, match="source_format"):
        event_stream(spark, folders[0], "json")


def test_incompatible_parquet_schema_reports_all_mismatches(spark, folders):
    incompatible_schema = "user_id string, session_id array<int>, session_duration double, event_type string, event_time string"
    deliver_parquet(folders[0], [], incompatible_schema)

    with pytest.raises(
        SchemaError,
        match="session_id has .*; pageview_id is missing; session_duration has",
    ):
        event_stream(spark, folders[0], "parquet")


def test_numeric_ids_and_narrow_integers_are_widened(spark, folders):
    narrow_schema = EVENTS_DDL.replace("user_id string", "user_id int").replace(
        "bigint", "smallint"
    )
    deliver_parquet(folders[0], [make_event(user=7)], narrow_schema)

    events = read_events(spark, folders[0], "parquet")

    assert events.schema == EVENT_SCHEMA
    assert_rows(events, [make_event(user="7")])


@pytest.mark.parametrize(
    ("mapping", "complaint"),
    [
        ({"user_id": "visitor"}, "does not fit"),
        (
            {"session_duration": "user_id"},
            "session_duration has the unusable type string",
        ),
        ({"event_time": "session_duration"}, "event_time has the unusable type bigint"),
        ({"device": "user_id"}, "not event fields: device"),
    ],
)
def test_invalid_mapping_is_rejected_before_any_row_is_read(spark, mapping, complaint):
    fail_on_read_df = (
        make_df(spark, EVENTS_DDL, [make_event()])
        .repartition(1)
        .filter(F.raise_error("a row was read").isNull())
    )

    with pytest.raises(SchemaError, match=complaint):
        conform_events(fail_on_read_df, mapping)


def test_mapping_can_swap_columns(spark):
    swapped = conform_events(
        make_df(spark, EVENTS_DDL, [make_event()]),
        {"user_id": "session_id", "session_id": "user_id"},
    )

    assert_rows(swapped, [("s1", "u1", "home", 1, "page_view", NOON)])


def test_job_can_read_conformed_events(spark, folders):
    conform_events(
        make_df(spark, EVENTS_DDL, [make_event(time=noon_plus(11))])
    ).write.mode("append").parquet(folders[0])

    assert_rows(
        counts_per_window().refresh(spark, *folders), [(noon_plus(10), "page_view", 1)]
    )


def test_line_numbers_are_preserved_across_file_splits(spark, folders):
    for length in (300, 2):
        deliver_csv(
            folders[0],
            [
                "" if number % 7 == 0 else f"{number} of {length}"
                for number in range(length)
            ],
        )
    files = sorted(Path(folders[0]).iterdir())

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        lines = read_lines(spark, folders[0])

    expected = [
        (path.name, *line)
        for path in files
        for line in enumerate(path.read_text().splitlines(), start=1)
    ]
    assert_rows(
        lines.withColumn("file_id", F.substring_index("file_id", "/", -1)), expected
    )


def test_archived_lines_round_trip_through_part_files(spark, awkward_tables):
    lines = read_table(spark, awkward_tables, "event_csv_lines")
    lines_with_gaps = lines.filter(
        (F.col("line_no") != 21) & ((F.col("file_id") != 2) | (F.col("line_no") != 1))
    )

    folder = unpack_csv_files(lines_with_gaps, lines_per_part=20)

    events = read_events(spark, folder)
    assert len(events.inputFiles()) > lines.select("file_id").distinct().count()
    assert_rows(events, parse_lines(lines_with_gaps).select(*EVENT_FIELDS))


def test_deliveries_arrive_one_utc_date_at_a_time(spark):
    arrival_times = [
        noon_plus(hours=12, microseconds=-1),
        noon_plus(hours=12),
        noon_plus(days=5),
    ]
    deliveries = DailyReplay(
        make_df(
            spark,
            DELIVERED_EVENTS_DDL,
            [(*make_event(), n, time) for n, time in enumerate(arrival_times)],
        )
    )
    assert not list(Path(deliveries.landing.removeprefix("file:")).iterdir())

    cumulative_counts = {
        date: read_events(spark, deliveries.landing, "parquet").count()
        for date in deliveries
    }

    assert cumulative_counts == {
        dt.date(2026, 5, 4): 1,
        dt.date(2026, 5, 5): 2,
        dt.date(2026, 5, 9): 3,
    }
