"""Helpers for building test inputs and comparing results."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import time
from collections import Counter
from collections.abc import Iterable, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickweir.schemas import EVENT_HEADER

EVENTS_DDL = (
    "user_id string, session_id string, pageview_id string, session_duration bigint, event_type string, "
    "event_time string"
)
DELIVERED_EVENTS_DDL = f"{EVENTS_DDL}, file_id bigint, landed_at timestamp"
SIGHTINGS_DDL = "seen_at timestamp, animal string"

NOON = dt.datetime(2026, 5, 4, 12)

_modification_times = itertools.count(int(time.time()) - 3600)


def noon_plus(minutes: float = 0, **timedelta_kwargs: float) -> dt.datetime:
    """Return a naive UTC datetime at the given offset from ``NOON``."""
    return NOON + dt.timedelta(minutes=minutes, **timedelta_kwargs)


def make_event(
    user="u1", session="s1", page="home", duration=1, kind="page_view", time=NOON
) -> tuple:
    return (
        user,
        session,
        page,
        duration,
        kind,
        time.isoformat() if isinstance(time, dt.datetime) else time,
    )


def arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame, interpreting naive datetimes as UTC."""
    return spark.createDataFrame(arrow_table(schema, rows))


def deliver_csv(
    folder: str, lines: Iterable[str | tuple], header: str = EVENT_HEADER
) -> None:
    """Write a CSV file to ``folder`` with a later modification time than all previously delivered files."""
    csv_lines = (
        (
            line
            if isinstance(line, str)
            else ",".join("" if field is None else str(field) for field in line)
        )
        for line in lines
    )
    with _atomic_file_write(folder, "csv") as path:
        path.write_text("\n".join([header, *csv_lines]) + "\n", encoding="utf-8")


def deliver_parquet(
    folder: str, rows: Iterable[Sequence], schema: str = EVENTS_DDL
) -> None:
    """Write a Parquet file to ``folder`` with a later modification time than all previously delivered files."""
    with _atomic_file_write(folder, "parquet") as path:
        pq.write_table(arrow_table(schema, rows), path)


@contextmanager
def _atomic_file_write(folder: str, suffix: str):
    """Yield a hidden staging path, then atomically rename it to a visible file in ``folder``."""
    mtime = next(_modification_times)
    staging_path = Path(folder) / f".{mtime}"
    yield staging_path
    os.utime(staging_path, (mtime, mtime))
    staging_path.rename(Path(folder) / f"{mtime}.{suffix}")


def records(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to naive UTC datetimes."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    columns = (
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table
    )
    return list(zip(*(column.to_pylist() for column in columns)))


def assert_rows(actual_df: DataFrame, expected: Iterable[Sequence] | DataFrame) -> None:
    """Assert that the rows match, including duplicate counts but ignoring order."""

    def count_rows(rows) -> Counter:
        return Counter(
            tuple(
                round(value, 9) if isinstance(value, float) else value for value in row
            )
            for row in rows
        )

    actual_counts = count_rows(records(actual_df))
    expected_counts = count_rows(
        records(expected) if isinstance(expected, DataFrame) else expected
    )
    assert (
        actual_counts == expected_counts
    ), f"unexpected {list(actual_counts - expected_counts)[:5]}, missing {list(expected_counts - actual_counts)[:5]}"


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(conn.sql(query))


def file_mtimes(folder: str | Path) -> dict[str, int]:
    """Return the modification time of every file under ``folder``, for asserting that nothing changed."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def list_visible_names(folder: str | Path) -> list[str]:
    return sorted(
        name for name in os.listdir(folder) if not name.startswith((".", "_"))
    )


def delete_last_commit(checkpoint: str) -> None:
    """Simulate a crash between a micro-batch's write and its commit, so the batch is retried on restart."""
    commits_dir = Path(checkpoint) / "commits"
    last_batch_id = max(list_visible_names(commits_dir), key=int)
    (commits_dir / last_batch_id).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Temporarily set session config. The keys must not already be set, as previous values are not restored."""
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)
