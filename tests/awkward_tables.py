"""Generators for small test tables that consist mostly of edge cases.

All rows are synthetic, including the malformed CSV lines. Values have low cardinality and timestamps lie on a coarse
grid, so ties, exact boundary values and duplicate keys are common.
"""

from __future__ import annotations

import datetime as dt
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from clickweir.functions.measures import STATE_TOTAL_COLUMNS
from clickweir.operators.hot_keys import HOT_KEY_ROWS
from clickweir.schemas import EVENT_HEADER, EVENT_TYPES

# This date range spans the start of daylight saving time in the test session's time zone.
FIRST_DAY = dt.datetime(2026, 3, 6, tzinfo=dt.timezone.utc)
LANDING_DAYS = (0, 2, 7, 9)

USER_IDS = ["guest"] * 6 + [
    "u1",
    "u2",
    "u3",
    "U1",
    " u1",
    "",
    None,
    "café",
    "café",
    "～",
    "\U0001f600",
]
SESSION_IDS = ["s1"] * 3 + ["s2", "s3", "", None]
PAGES = ["home"] * 3 + [
    "a",
    "b",
    "c",
    "d",
    "e",
    "f",
    "g",
    "h",
    "B",
    "a,b",
    "",
    None,
    "～",
    "\U0001f600",
]
TYPES = ["page_view"] * 6 + [
    *EVENT_TYPES,
    "ad_click",
    "Purchase",
    "purchase ",
    "",
    None,
]
DURATIONS = [None, None, 0, 1, 7, 7, 30, -5, 65_535, 65_536, -70_000, 2**33, 2**53 + 1]
UNPARSEABLE_TIMES = [
    None,
    "",
    "n/a",
    "now",
    "11/05/2026 18:42",
    "1778234567890",
    "2026-02-30T00:00:00",
    "12:30:00",
]
ANIMALS = ["dog", "dog", "cat", "Dog", "dog ", "", None]

_UTC_TIMESTAMP = pa.timestamp("us", "UTC")
_TOTALS = [(name, pa.int64()) for name in STATE_TOTAL_COLUMNS]
SCHEMAS = {
    "web_events": [
        ("user_id", pa.string()),
        ("session_id", pa.string()),
        ("pageview_id", pa.string()),
        ("session_duration", pa.int64()),
        ("event_type", pa.string()),
        ("event_time", pa.string()),
        ("file_id", pa.int64()),
        ("landed_at", _UTC_TIMESTAMP),
    ],
    "event_csv_lines": [
        ("file_id", pa.int64()),
        ("line_no", pa.int64()),
        ("line_text", pa.string()),
    ],
    "session_dates": [
        ("user_id", pa.string()),
        ("session_id", pa.string()),
        ("event_date", pa.date32()),
    ],
    "animal_sightings": [
        ("seen_at", _UTC_TIMESTAMP),
        ("animal", pa.string()),
        ("landed_at", _UTC_TIMESTAMP),
    ],
    "animal_counts": [
        ("event_time", _UTC_TIMESTAMP),
        ("animal", pa.string()),
        ("total_count", pa.int64()),
    ],
    "user_state_log": [("batch_id", pa.int64()), ("user_id", pa.string()), *_TOTALS],
    "user_snapshots": [("run_date", pa.date32()), ("user_id", pa.string()), *_TOTALS],
    "events": [
        ("event_id", pa.int64()),
        ("ts", pa.timestamp("us")),
        ("user_id", pa.int64()),
        ("event_type", pa.string()),
        ("value", pa.float64()),
        ("props", pa.string()),
    ],
    "user_reviews": [
        ("user_id", pa.string()),
        ("automated", pa.bool_()),
        ("held_out", pa.bool_()),
    ],
}
SCHEMAS["screened_events"] = SCHEMAS["web_events"][:6]


def write_tables(
    data_dir: Path, rows_by_table: dict[str, list[tuple]], files: int = 1
) -> str:
    """Write each table as a directory of ``files`` Parquet files. Tables missing from ``rows_by_table`` are empty."""
    for name, fields in SCHEMAS.items():
        schema = pa.schema(fields)
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True)
        for part in range(files):
            records = [
                dict(zip(schema.names, row))
                for row in rows_by_table.get(name, [])[part::files]
            ]
            pq.write_table(
                pa.Table.from_pylist(records, schema),
                table_dir / f"part-{part}.parquet",
            )
    return str(data_dir)


def edge_case_rows(seed: int = 0) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    return {
        "web_events": _web_events(rng),
        "event_csv_lines": _csv_lines(rng),
        "session_dates": _session_dates(rng),
        "animal_sightings": _sightings(rng),
        "animal_counts": _animal_counts(rng),
        "user_state_log": _state_log(rng),
        "user_snapshots": _snapshots(rng),
        "events": _foreign_events(rng),
    }


def skewed_events(seed: int = 0) -> list[tuple]:
    """Return edge-case events plus a hot crawler session, with one page view heavily duplicated in two more files."""
    rng = random.Random(seed)
    landed_at = _random_landing_time(rng, 0)

    def make_crawler_event(event_type: str) -> tuple:
        event_time = FIRST_DAY + dt.timedelta(seconds=rng.randrange(10_000))
        return (
            "crawler",
            "endless",
            rng.choice([*PAGES, *map(str, range(90))]),
            0,
            event_type,
            event_time.isoformat(),
        )

    session_events = [
        (*make_crawler_event(event_type), 1000, landed_at)
        for event_type in ["page_view"] * HOT_KEY_ROWS + [*EVENT_TYPES]
    ]
    duplicates = [
        (*session_events[0][:6], file_id, landed_at) for file_id in (1001, 1002)
    ] * HOT_KEY_ROWS
    return _web_events(rng) + session_events + duplicates


def _random_time(rng: random.Random, day: int) -> dt.datetime:
    """Return a timestamp within a microsecond of a five-minute boundary, usually near the start of ``day``."""
    days_late = rng.choice([0] * 8 + [2, 7])
    minutes = 5 * rng.randrange(-6, 20)
    return FIRST_DAY + dt.timedelta(
        day - days_late, minutes=minutes, microseconds=rng.choice([0, 0, 0, 1, -1])
    )


def _random_landing_time(rng: random.Random, day: int) -> dt.datetime:
    return FIRST_DAY + dt.timedelta(day, seconds=rng.choice([0, 3600, 86_399.999999]))


def _random_time_string(rng: random.Random, day: int) -> str | None:
    timestamp = _random_time(rng, day)
    naive_iso = timestamp.replace(tzinfo=None).isoformat()
    offset_iso = timestamp.astimezone(
        dt.timezone(dt.timedelta(minutes=rng.choice([120, -210])))
    ).isoformat()
    clock_reset_iso = rng.choice(
        ["2000-01-01T00:00:00.5", "1969-12-31T23:59:59.999999"]
    )
    format_variants = [
        naive_iso,
        naive_iso,
        naive_iso.replace("T", " "),
        f"{naive_iso}Z",
        f" {naive_iso} ",
        offset_iso,
    ]
    return rng.choice(
        format_variants * 3 + [rng.choice(UNPARSEABLE_TIMES), clock_reset_iso]
    )


def _random_event(rng: random.Random, day: int) -> tuple:
    return (
        *map(rng.choice, (USER_IDS, SESSION_IDS, PAGES, DURATIONS, TYPES)),
        _random_time_string(rng, day),
    )


def _web_events(rng: random.Random) -> list[tuple]:
    files = [
        (day, [_random_event(rng, day) for _ in range(60)])
        for day in LANDING_DAYS
        for _ in range(4)
    ]
    event_a = _random_event(rng, 0)
    event_b = _random_event(rng, 0)
    burst_event = ("robot", "r1", "home", 0, "ad_click", "2026-03-08T07:00:00")
    files += [
        (7, files[0][1][::-1]),
        (0, files[5][1]),
        (2, [event_a, event_a, event_b]),
        (2, [event_a, event_b, event_b]),
        (2, [(None, "x", None, None, None, None)]),
        (2, [("x", None, None, None, None, None)]),
        (9, [("x", None, None, None, None, None)]),
        (2, [burst_event] * 10),
        (
            2,
            [
                (
                    "loner",
                    "alone",
                    "unvisited",
                    None,
                    "page_view",
                    "2026-03-08T07:09:59.999999",
                )
            ]
            * 30,
        ),
    ]
    return [
        (*event, file_id, _random_landing_time(rng, day))
        for file_id, (day, events) in enumerate(files)
        for event in events
    ]


def _csv_lines(rng: random.Random) -> list[tuple]:
    def format_field(value) -> str:
        text = "" if value is None else str(value)
        return f'"{text}"' if "," in text or rng.random() < 0.1 else text

    durations = [
        "12.5",
        "n/a",
        " 7",
        "7 ",
        "+7",
        "-",
        "1e3",
        "٧",
        '"1,204"',
        str(2**63),
        f"00{2**40}",
    ]
    malformed_lines = [
        *(
            f"u1,s1,a,{duration},page_view,2026-03-08T00:00:00"
            for duration in durations
        ),
        *(
            "",
            "   ",
            ",,,,,",
            ",",
            '""',
            "# rotated",
            "u2,s2,b",
            " u1 , s1 ,a,1,purchase ,",
            EVENT_HEADER,
        ),
        "u2,s2,b,3,purchase,2026-03-08T00:10:00,phone,",
    ]
    headers = [
        *[EVENT_HEADER] * 5,
        "session_id,user_id,pageview_id,session_duration,event_type,event_time",
        f"device,{EVENT_HEADER}",
        f"{EVENT_HEADER},USER_ID",
        EVENT_HEADER.upper().replace(",", ", "),
        EVENT_HEADER.replace("user_id", '"user_id"'),
        EVENT_HEADER.removesuffix(",event_time"),
        "u9,s9,a,1,purchase,2026-03-08T00:00:00",
        "",
    ]
    files = [[EVENT_HEADER]]
    for header in headers:
        lines = [
            ",".join(map(format_field, _random_event(rng, 2))) for _ in range(15)
        ] + malformed_lines
        files.append([header, *rng.sample(lines, len(lines))])
    return [
        (file_id, line_no, text)
        for file_id, lines in enumerate(files)
        for line_no, text in enumerate(lines, start=1)
    ]


def _session_dates(rng: random.Random) -> list[tuple]:
    dates = [None, *(FIRST_DAY.date() + dt.timedelta(day) for day in range(3))]
    return [
        (rng.choice([*USER_IDS, "nobody"]), rng.choice(SESSION_IDS), rng.choice(dates))
        for _ in range(70)
    ]


def _sightings(rng: random.Random) -> list[tuple]:
    rows = [
        (_random_time(rng, day), rng.choice(ANIMALS), _random_landing_time(rng, day))
        for day in LANDING_DAYS
        for _ in range(80)
    ]
    null_timestamp_row = (None, "dog", _random_landing_time(rng, 4))
    return [*rows, null_timestamp_row]


def _animal_counts(rng: random.Random) -> list[tuple]:
    windows = [FIRST_DAY + dt.timedelta(minutes=10 * step) for step in range(-8, 6)]
    keys = [(window, animal) for window in windows for animal in dict.fromkeys(ANIMALS)]
    return [(*key, rng.randrange(3)) for key in rng.sample(keys, 50)]


def _state_log(rng: random.Random) -> list[tuple]:
    rows = []
    for batch_id in (0, 1, 3, 9, 10, 11, 25, 100):
        for user_id in rng.sample(list(dict.fromkeys(USER_IDS)), 5):
            totals = [
                batch_id + rng.choice([0] * 9 + [200]) for _ in STATE_TOTAL_COLUMNS
            ]
            rows += [(batch_id, user_id, *totals)] * rng.choice([1, 1, 2, 3])
    return rows


def _snapshots(rng: random.Random) -> list[tuple]:
    base_date = FIRST_DAY.date()
    return [
        (
            base_date - dt.timedelta(days_ago),
            user_id,
            rng.choice([None, 0]),
            5,
            1,
            1,
            1,
            rng.choice([0, 0, 1]),
            days_ago // 5,
        )
        for days_ago in (1, 2, 4, 5)
        for user_id in rng.sample([*dict.fromkeys(USER_IDS), "gone", "quiet"], 11)
    ]


def _foreign_events(rng: random.Random) -> list[tuple]:
    values = [
        None,
        0.125,
        -0.125,
        0.285,
        1.005,
        float("nan"),
        float("inf"),
        1e17,
        9e16,
        -1e300,
        2.0**63 / 100,
    ]
    props = [None, "", "junk", "[1]", '[{"k": 1}]', "{}"]
    props += ['{"k": null}', '{"k": -7}', '{"k": "a\\"b"}', '{"j": {"k": 1}}']
    timestamps = [
        None,
        dt.datetime(2026, 3, 8, 2, 30),
        dt.datetime(2026, 11, 1, 1, 30),
        dt.datetime(1969, 1, 1, 0, 0, 0, 1),
    ]
    return [
        (
            index // 2,
            rng.choice(timestamps),
            rng.choice([None, -1, 2**40]),
            rng.choice(TYPES),
            value,
            prop,
        )
        for index, (value, prop) in enumerate(
            (value, prop) for value in values for prop in props
        )
    ]
