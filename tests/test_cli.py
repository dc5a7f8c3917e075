from pathlib import Path

import pytest

from clickweir import cli
from clickweir.schemas import EVENT_FIELDS
from clickweir.streaming.runner import AVAILABLE_NOW, Every
from tests.helpers import (
    NOON,
    SIGHTINGS_DDL,
    assert_rows,
    noon_plus,
    deliver_csv,
    deliver_parquet,
    make_event,
    make_df,
    list_visible_names,
)


@pytest.fixture
def run(spark, tmp_path_factory):
    """Provide a function that runs a CLI command and returns its exported rows as a DataFrame."""

    def run_and_read_export(*args: str):
        export_dir = str(tmp_path_factory.mktemp("export") / "rows")
        cli.run(spark, cli.build_parser().parse_args([*args, "--export", export_dir]))
        return spark.read.parquet(export_dir)

    return run_and_read_export


@pytest.mark.parametrize("name", [*cli.COMMANDS, "report"])
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([name, "--help"])

    assert "--export" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("name", "files_per_batch", "live"),
    [
        ("snapshot-user-totals", 2, Every("10 seconds")),
        ("log-user-state", 1, Every("10 seconds")),
        ("append-windowed-events", 2, Every("1 second", wait_seconds=10)),
        ("publish-totals-by-type", 10, Every("10 seconds")),
        ("upsert-sighting-counts", 10, Every("10 seconds")),
    ],
)
def test_cli_defaults_match_job_defaults(name, files_per_batch, live):
    options = cli.build_parser().parse_args([name, "in", "out", "checkpoint"])

    assert not options.live
    assert cli.COMMANDS[name].parameters["schedule"].default == AVAILABLE_NOW
    assert (options.files_per_batch, Every(options.interval, options.wait)) == (
        files_per_batch,
        live,
    )


def test_options_are_passed_to_streaming_job(run, folders):
    deliver_csv(folders[0], [make_event(kind="scroll"), make_event()])

    totals = run(
        "snapshot-user-totals",
        *folders,
        "--run-date",
        "2026-05-04",
        "--event-types",
        "scroll",
    )

    assert list_visible_names(folders[1]) == ["2026-05-04"]
    assert_rows(totals, [("u1", 2, 2, 1)])


def test_live_view_accepts_view_and_stream_options(run, folders):
    deliver_csv(folders[0], [make_event(), make_event(time=noon_plus(59))])

    counts = run(
        "counts-per-window",
        *folders,
        "--source-format",
        "csv",
        "--category",
        "user_id",
        "--window",
        "1 hour",
    )

    assert_rows(counts, [(NOON, "u1", 2)])


def test_table_arguments_are_loaded_from_paths(spark, run, folders, tmp_path):
    initial_counts_path = str(tmp_path / "opening")
    make_df(
        spark,
        "event_time timestamp, animal string, total_count bigint",
        [(NOON, "owl", 7)],
    ).write.parquet(initial_counts_path)
    deliver_parquet(folders[0], [(noon_plus(1), "owl")], SIGHTINGS_DDL)

    assert_rows(
        run("add-sighting-counts", *folders, "--opening", initial_counts_path),
        [(NOON, "owl", 8)],
    )
    assert_rows(
        run("record-count-merges", folders[1]).drop("merge_id"),
        [(1, 1, 0, 1, 7), (2, 0, 1, 1, 8)],
    )


def test_compacts_state_log_and_recovers_state(run, folders):
    source, output, checkpoint = folders
    for _ in range(3):
        deliver_csv(source, [make_event()])
    logged_state = run("log-user-state", *folders)

    superseded = run("compact-state-log", output, "--recent-batches", "1")

    assert_rows(superseded, [(f"{output}/batch_{batch_id}",) for batch_id in range(3)])
    assert_rows(run("recover-user-state", checkpoint), logged_state.drop("batch_id"))


def test_csv_files_are_audited_and_loaded(spark, run, folders):
    source, output, _ = folders
    # Synthetic malformed lines.
    deliver_csv(source, [make_event(), "", "too,short", make_event(duration="12.5")])

    audit = run("audit-csv-files", source)
    quarantine_reasons = run("load-csv-files", source, output, "--delivery", "monday")

    assert_rows(audit.drop("file_id"), [(True, 3, 1, 1, 0, NOON, NOON)])
    assert_rows(quarantine_reasons, [("field_count", 1), ("bad_duration", 1)])
    assert_rows(
        spark.read.parquet(output)
        .filter("outcome = 'loaded'")
        .select("line_no", "event_time"),
        [(2, NOON)],
    )


def test_load_csv_by_header_output_is_readable_by_downstream_jobs(
    run, folders, tmp_path
):
    source, output, checkpoint = folders
    loaded_dir = str(tmp_path / "loaded")
    deliver_csv(source, [make_event()[::-1]], header=",".join(reversed(EVENT_FIELDS)))
    deliver_csv(source, [make_event()[1:]], header=",".join(EVENT_FIELDS[1:]))

    rejected_files = run(
        "load-csv-by-header", source, loaded_dir, "--delivery", "monday"
    )

    assert [row.missing for row in rejected_files.collect()] == [["user_id"]]
    assert (
        rejected_files.sparkSession.read.parquet(
            f"{loaded_dir}/_refused/delivery=monday"
        ).collect()
        == rejected_files.collect()
    )
    assert_rows(
        run("visits", loaded_dir, output, checkpoint), [("u1", NOON, NOON, 1, 0)]
    )


@pytest.mark.parametrize(
    ("command", "account"),
    [
        (["load-event-table", "--delivery", "monday", "--rows-per-file", "2"], (3,)),
        (["backfill-daily-figures", "--delivery", "monday"], ("page_view", 0, 3, 2)),
        (["sketch-active-users", "--delivery", "monday"], ("page_view", 3, 2, 2)),
    ],
)
def test_events_are_loaded_into_tables_partitioned_by_date(
    run, folders, command, account
):
    source, output, _ = folders
    deliver_parquet(source, [make_event(), make_event(), make_event("u2")])

    assert_rows(run(*command, source, output), [(NOON.date(), *account)])
    assert list_visible_names(output) == [f"event_date={NOON.date()}"]


def test_report_prints_to_stdout_without_export(spark, small_tables, capsys):
    cli.run(
        spark, cli.build_parser().parse_args(["report", "csv_file_audit", small_tables])
    )

    assert "header_ok" in capsys.readouterr().out


def test_readme_lists_every_command_and_report():
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")

    assert [
        name for name in (*cli.COMMANDS, *cli.REPORTS) if f"`{name}`" not in readme
    ] == []
