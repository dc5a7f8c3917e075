import csv
import datetime as dt
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from clickweir.functions.csv_fields import field_at, parse_integer, split_fields
from clickweir.functions.measures import round_to_long
from clickweir.functions.times import floor_time, parse_timestamp, utc_date, ntz_to_utc
from clickweir.session import clone_session
from tests.helpers import assert_rows, make_df


def test_iso_timestamps_parse_as_utc(spark):
    expected = {
        "2026-05-07T22:49:42.198836": dt.datetime(2026, 5, 7, 22, 49, 42, 198836),
        " 2026-05-07 22:49:42.5 ": dt.datetime(2026, 5, 7, 22, 49, 42, 500000),
        "2026-05-07T22:49:42Z": dt.datetime(2026, 5, 7, 22, 49, 42),
        "2026-05-08T00:49:42+02:00": dt.datetime(2026, 5, 7, 22, 49, 42),
        "2026-05-07T22:49:42.12345-03:30": dt.datetime(2026, 5, 8, 2, 19, 42, 123450),
        "2026-03-08T02:30:00": dt.datetime(2026, 3, 8, 2, 30),
        "2024-02-29T00:00:00": dt.datetime(2024, 2, 29),
        "0001-01-01T00:00:00": dt.datetime(1, 1, 1),
    }
    df = make_df(spark, "text string", [(text,) for text in expected])

    assert_rows(df.select("text", parse_timestamp("text")), expected.items())


def test_invalid_timestamps_parse_as_null(spark):
    malformed = [
        None,
        "",
        "now",
        "12:30:00",
        "2026",
        "1778234567890",
        "07/05/2026 22:49",
        "2026-05-07T22:49:42\n",
    ]
    out_of_range = [
        "2026-02-29T00:00:00",
        "2026-13-01T00:00:00",
        "2026-05-07T24:00:00",
        "2026-05-07T22:49:60",
    ]
    df = make_df(
        spark,
        "text string",
        [(text,) for text in [*malformed, *out_of_range, "0000-01-01T00:00:00"]],
    )

    assert_rows(df.filter(parse_timestamp("text").isNotNull()), [])


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata"])
def test_near_canonical_timestamps_are_parsed_strictly(spark, zone):
    canonical = "2026-05-07T22:49:42.198836"
    # Generate malformed timestamps by mutating a valid one.
    texts = {
        canonical[:i] + char + canonical[i + 1 :]
        for i in range(len(canonical))
        for char in "09aFTZ+-:. \té"
    }
    texts |= {
        canonical[: -len(suffix)] + suffix
        for suffix in ("UTC", "GMT0", "+02", "+02:00", "face")
    }

    def parse_strict(text: str) -> dt.datetime | None:
        match = re.fullmatch(
            r" *(\d{4})-(\d\d)-(\d\d)[T ](\d\d):(\d\d):(\d\d)\.(\d{1,6})Z? *", text
        )
        try:
            return match and dt.datetime(
                *map(int, match.groups()[:6]), int(match[7].ljust(6, "0"))
            )
        except ValueError:
            return None

    df = make_df(
        clone_session(spark, {"spark.sql.session.timeZone": zone}),
        "text string",
        zip(texts),
    )

    assert_rows(
        df.select("text", parse_timestamp("text")),
        [(text, parse_strict(text)) for text in texts],
    )


def test_round_to_long_rounds_half_away_from_zero_and_returns_null_out_of_range(spark):
    in_range = {
        0.5: 1,
        -2.5: -3,
        1.5: 2,
        0.49999999999999994: 0,
        2.0**52 + 1: 2**52 + 1,
        -(2.0**63): -(2**63),
    }
    cases = [
        *in_range.items(),
        *(
            (value, None)
            for value in (None, 2.0**63, -1e19, math.inf, -math.inf, math.nan)
        ),
    ]
    df = make_df(spark, "value double, expected bigint", cases)

    assert_rows(
        df.select(round_to_long(F.col("value")), "expected"),
        [(expected, expected) for _, expected in cases],
    )


def test_dates_and_time_buckets_are_floored_in_utc_before_and_after_epoch(spark):
    times = [
        dt.datetime(1969, 12, 31, 23, 59, 59, 999999),
        dt.datetime(2026, 5, 4),
        dt.datetime(2026, 5, 4, 0, 19, 59),
    ]
    df = make_df(spark, "time timestamp", [(time,) for time in times])

    assert_rows(
        df.select(utc_date("time"), floor_time("time", 600)),
        [
            (dt.date(1969, 12, 31), dt.datetime(1969, 12, 31, 23, 50)),
            (dt.date(2026, 5, 4), dt.datetime(2026, 5, 4)),
            (dt.date(2026, 5, 4), dt.datetime(2026, 5, 4, 0, 10)),
        ],
    )


def test_ntz_timestamp_in_session_dst_gap_is_interpreted_as_utc(spark):
    dst_gap_time = F.lit("2026-03-08 02:30:00.000001").cast("timestamp_ntz")

    assert_rows(
        spark.range(1).select(ntz_to_utc(dst_gap_time)),
        [(dt.datetime(2026, 3, 8, 2, 30, 0, 1),)],
    )


def test_parse_integer_accepts_only_plain_64_bit_integers(spark):
    valid = {
        "7": 7,
        "+7": 7,
        "-0007": -7,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    invalid = dict.fromkeys(
        ["", "-", " 7", "7 ", "7\n", "12.5", "1e3", "٧", "7L", str(2**63), None]
    )
    df = make_df(spark, "text string", [(text,) for text in valid | invalid])

    assert_rows(
        df.select("text", parse_integer(F.col("text"))), (valid | invalid).items()
    )


def test_split_fields_matches_stdlib_csv_reader(spark):
    rng = random.Random(1)
    cells = ["", "a", " b ", "書籍", '""', '"c"', '","', '"d,e,"', '" "']
    lines = [",".join(rng.choices(cells, k=rng.randint(2, 8))) for _ in range(500)]
    fields = split_fields(F.col("line"))
    unquoted = F.transform(fields, lambda _, position: field_at(fields, position))

    actual = (
        make_df(spark, "line string", [(line,) for line in lines])
        .select("line", unquoted)
        .collect()
    )

    assert dict(actual) == {
        line: [field or None for field in next(csv.reader([line]))] for line in lines
    }
