from pathlib import Path

import pytest
from pyspark.sql import functions as F

from clickweir.functions.times import parse_timestamp
from clickweir.jobs.file_intake import take_in_event_files
from clickweir.streaming.runner import LostCheckpointError
from tests.helpers import (
    EVENTS_DDL,
    NOON,
    assert_rows,
    deliver_parquet,
    make_event,
    delete_last_commit,
    list_visible_names,
)


def test_loads_valid_files_and_records_rejections_exactly_once_after_crash(
    spark, folders
):
    source, output, checkpoint = folders
    assert_rows(take_in_event_files(spark, *folders).events(), [])
    reordered_ddl = ", ".join([*reversed(EVENTS_DDL.split(", ")), "extra int"])
    deliver_parquet(source, [(*make_event("reordered")[::-1], 1)], reordered_ddl)
    deliver_parquet(source, [make_event()[:-1]], EVENTS_DDL.rpartition(",")[0])
    take_in_event_files(spark, *folders)
    delete_last_commit(checkpoint)
    deliver_parquet(source, [], EVENTS_DDL.replace("bigint", "array<bigint>"))
    castable_ddl = EVENTS_DDL.replace("user_id string", "user_id int").replace(
        "time string", "time timestamp"
    )
    deliver_parquet(source, [(*make_event(7)[:-1], NOON)], castable_ddl)
    deliver_parquet(source, [make_event("odd name")])
    Path(source, list_visible_names(source)[-1]).rename(
        Path(source, "odd [1] {a} 100%.parquet")
    )
    # Simulate a corrupt Parquet file.
    Path(source, "torn.parquet").write_text("this is not what its name says")

    result = take_in_event_files(spark, *folders)

    file_names = list_visible_names(source)
    assert_rows(
        result.refused().withColumn(
            "source_file", F.substring_index("source_file", "/", -1)
        ),
        [
            (file_names[1], "event_time", "missing_column"),
            (file_names[2], "session_duration", "bad_type"),
            ("torn.parquet", None, "not_parquet"),
        ],
    )
    loaded = result.events().select("user_id", parse_timestamp("event_time"))
    assert_rows(loaded, [("reordered", NOON), ("7", NOON), ("odd name", NOON)])
    with pytest.raises(LostCheckpointError):
        take_in_event_files(spark, source, output, f"{checkpoint}-new")
