"""Command-line interface with one subcommand per job, plus ``report`` for the built-in reports."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from operator import methodcaller
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from clickweir.jobs import (
    dated_totals,
    event_rows,
    fan_out,
    file_intake,
    live_views,
    loads,
    sighting_counts,
    user_profiles,
    user_totals,
)
from clickweir.plans import (
    audience,
    event_streams,
    intake,
    journeys,
    predictions,
    sightings,
    upkeep,
    user_jobs,
)
from clickweir.session import session_builder
from clickweir.sources.files import SOURCE_FORMATS
from clickweir.streaming.runner import AVAILABLE_NOW, Every


@dataclass(frozen=True)
class Command:
    """A job exposed as a CLI subcommand.

    result: maps the job's return value to a DataFrame of its current output.
    live: the default trigger schedule when running with ``--live``.
    """

    job: Callable
    purpose: str
    parameters: Mapping[str, inspect.Parameter]
    result: Callable[[Any], DataFrame] = lambda df: df
    live: Every = Every("10 seconds")

    @property
    def streams(self) -> bool:
        return "schedule" in self.parameters


def _make_job_command(job: Callable, *args, **kwargs) -> Command:
    return Command(
        job, inspect.getdoc(job), inspect.signature(job).parameters, *args, **kwargs
    )


def _make_view_command(view_factory: Callable[..., live_views.LiveView]) -> Command:
    """Build a command that refreshes a live view, exposing the parameters of both the factory and ``refresh``."""
    view_parameters = inspect.signature(view_factory).parameters

    def refresh(spark: SparkSession, **kwargs) -> DataFrame:
        view = view_factory(
            **{name: kwargs.pop(name) for name in view_parameters if name in kwargs}
        )
        return view.refresh(spark, **kwargs)

    return Command(
        refresh,
        inspect.getdoc(view_factory),
        {**inspect.signature(view_factory().refresh).parameters, **view_parameters},
    )


_READ = methodcaller("read")
_LATEST = methodcaller("latest")

COMMANDS = {
    "snapshot-user-totals": _make_job_command(
        user_totals.snapshot_user_totals, _LATEST
    ),
    "log-user-state": _make_job_command(user_totals.log_user_state, _LATEST),
    "upsert-user-state": _make_job_command(user_totals.upsert_user_state, _READ),
    "expire-idle-users": _make_job_command(user_totals.expire_idle_users),
    "keep-user-profiles": _make_job_command(
        user_profiles.keep_user_profiles, user_profiles.UserProfiles.totals
    ),
    "publish-totals-by-type": _make_job_command(user_profiles.publish_totals_by_type),
    "publish-joined-updates": _make_job_command(
        user_profiles.publish_joined_updates, _READ
    ),
    "keep-activity-spans": _make_job_command(user_profiles.keep_activity_spans, _READ),
    "keep-daily-activity": _make_job_command(dated_totals.keep_daily_activity, _READ),
    "keep-session-totals": _make_job_command(dated_totals.keep_session_totals, _READ),
    "keep-count-tables": _make_job_command(
        fan_out.keep_count_tables, fan_out.reconcile
    ),
    "take-in-event-files": _make_job_command(
        file_intake.take_in_event_files, file_intake.Intake.refused
    ),
    "append-windowed-events": _make_job_command(
        event_rows.append_windowed_events, live=event_rows.SHORT_RUN_SCHEDULE
    ),
    "append-distinct-events": _make_job_command(event_rows.append_distinct_events),
    "upsert-sighting-counts": _make_job_command(
        sighting_counts.upsert_sighting_counts,
        _READ,
        sighting_counts.CONTINUOUS_SCHEDULE,
    ),
    "merge-sighting-counts": _make_job_command(
        sighting_counts.merge_sighting_counts, live=sighting_counts.CONTINUOUS_SCHEDULE
    ),
    "add-sighting-counts": _make_job_command(
        sighting_counts.add_sighting_counts, _READ, sighting_counts.CONTINUOUS_SCHEDULE
    ),
    "append-closed-windows": _make_job_command(
        sighting_counts.append_closed_windows, live=sighting_counts.CONTINUOUS_SCHEDULE
    ),
    "type-counts-per-user": _make_view_command(live_views.type_counts_per_user),
    "counts-per-window": _make_view_command(live_views.counts_per_window),
    "sliding-activity": _make_view_command(live_views.sliding_activity),
    "visits": _make_view_command(live_views.visits),
    "click-purchase-matches": _make_view_command(live_views.click_purchase_matches),
    "billable-clicks": _make_view_command(live_views.billable_clicks),
    "trending-pages": _make_view_command(live_views.trending_pages),
    "burst-alerts": _make_view_command(live_views.burst_alerts),
    "estimated-sessions": _make_view_command(live_views.estimated_sessions),
    "sighting-rollups": _make_view_command(live_views.sighting_rollups),
    "audit-csv-files": _make_job_command(loads.audit_csv_files),
    "load-csv-files": _make_job_command(loads.load_csv_files),
    "load-csv-by-header": _make_job_command(loads.load_csv_by_header),
    "load-event-table": _make_job_command(loads.load_event_table),
    "backfill-daily-figures": _make_job_command(loads.backfill_daily_figures),
    "sketch-active-users": _make_job_command(loads.sketch_active_users),
    "compact-state-log": _make_job_command(user_totals.compact_state_log),
    "record-count-merges": _make_job_command(sighting_counts.record_count_merges),
    "recover-user-state": _make_job_command(user_totals.recover_user_state),
}

REPORTS = {
    name: report
    for module in (
        audience,
        event_streams,
        intake,
        journeys,
        predictions,
        sightings,
        upkeep,
        user_jobs,
    )
    for name, report in inspect.getmembers(module, inspect.isfunction)
    if report.__module__ == module.__name__ and not name.startswith("_")
}

# Locations are positional arguments and settings are options. Each command exposes only those that match a
# parameter of its job.
_LOCATION_ARGS = {
    "source": "folder of input files",
    "output": "folder that the job writes",
    "table": "catalog table that the job writes",
    "checkpoint": "folder for progress and state, from which the next run resumes",
}
_OPTION_ARGS = {
    "source_format": {"choices": SOURCE_FORMATS, "help": "format of the source files"},
    "files_per_batch": {"type": int, "help": "most files to read in one micro-batch"},
    "check_headers": {
        "action": "store_true",
        "help": "stop at a CSV file whose header names other columns",
    },
    "run_date": {
        "type": dt.date.fromisoformat,
        "help": "name of the snapshot's folder; today if not given",
    },
    "event_types": {"nargs": "+", "help": "event types that get a total of their own"},
    "output_files": {
        "type": int,
        "help": "files per written folder; one per task if not given",
    },
    "rows_per_file": {"type": int, "help": "most rows in one written file"},
    "idle_seconds": {
        "type": float,
        "help": "how long a user must be without events to count as idle",
    },
    "within_seconds": {
        "type": int,
        "help": "how long after a click a purchase, or another click, belongs to it",
    },
    "category": {"help": "the column to count by"},
    "places": {"type": int, "help": "length of each leaderboard"},
    "min_events": {"type": int, "help": "events in one window that raise an alert"},
    "min_ad_clicks": {
        "type": int,
        "help": "ad clicks in one window that raise an alert",
    },
    "window": {"help": "length of the event-time windows"},
    "lateness": {"help": "how long after its end a window stays open"},
    "time_column": {"help": "the column that holds a sighting's time"},
    "delivery": {
        "help": "name of this delivery; loading it again under the same name adds nothing"
    },
    "recent_batches": {"type": int, "help": "newest batches to leave out of the base"},
    "opening": {"metavar": "PARQUET", "help": "stored rows to carry on from"},
    "register": {
        "metavar": "PARQUET",
        "help": "the dates under which each session is filed",
    },
}
_TABLE_OPTIONS = ("opening", "register")


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("clickweir").setLevel(logging.INFO)
    run(session_builder(f"clickweir {options.command}").getOrCreate(), options)


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a parsed command. Export the result if requested; otherwise show it, except for streaming jobs."""
    command = COMMANDS.get(options.command)
    result = (
        _run_job(spark, command, options)
        if command
        else REPORTS[options.name](spark, options.data_dir)
    )
    if options.export:
        result.write.parquet(options.export)
    elif not (command and command.streams):
        result.show(truncate=80)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="clickweir", description="Restartable clickstream jobs and reports."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        summary = command.purpose.partition("\n")[0]
        _add_job_arguments(
            subparsers.add_parser(name, help=summary, description=command.purpose),
            command,
        )

    report_parser = subparsers.add_parser(
        "report", help="Run a ready-made report over a folder of stored tables."
    )
    report_parser.add_argument(
        "name", choices=sorted(REPORTS), metavar="NAME", help="one of: %(choices)s"
    )
    report_parser.add_argument(
        "data_dir", help="folder that holds the tables as <name>.parquet"
    )

    for subparser in subparsers.choices.values():
        subparser.add_argument(
            "--export", metavar="FOLDER", help="new Parquet folder for the result"
        )
    return parser


def _add_job_arguments(parser: argparse.ArgumentParser, command: Command) -> None:
    for name, parameter in command.parameters.items():
        if name in _LOCATION_ARGS:
            parser.add_argument(name, help=_LOCATION_ARGS[name])
        elif name in _OPTION_ARGS:
            required = parameter.default is parameter.empty
            option = parser.add_argument(
                f"--{name.replace('_', '-')}", required=required, **_OPTION_ARGS[name]
            )
            if not required and parameter.default is not None:
                option.default = parameter.default
                option.help += " (default: %(default)s)"
    if command.streams:
        interval = command.live.interval
        wait_seconds = command.live.wait_seconds
        parser.add_argument(
            "--live",
            action="store_true",
            help="keep looking for files instead of stopping",
        )
        parser.add_argument(
            "--interval",
            default=interval,
            help="how often, if live (default: %(default)s)",
        )
        parser.add_argument(
            "--wait",
            type=float,
            default=wait_seconds,
            help="seconds to stay live (default: %(default)s)",
        )


def _run_job(
    spark: SparkSession, command: Command, options: argparse.Namespace
) -> DataFrame:
    job_kwargs = {
        name: value
        for name, value in vars(options).items()
        if name in command.parameters and value is not None
    }
    job_kwargs |= {
        name: spark.read.parquet(job_kwargs[name])
        for name in _TABLE_OPTIONS
        if name in job_kwargs
    }
    if command.streams:
        job_kwargs["schedule"] = (
            Every(options.interval, options.wait) if options.live else AVAILABLE_NOW
        )
    return command.result(command.job(spark, **job_kwargs))
