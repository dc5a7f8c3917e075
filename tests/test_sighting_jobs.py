import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException

from clickweir import storage
from clickweir.jobs import sighting_counts
from clickweir.operators.windows import WATERMARK_SHIFT_DAYS
from clickweir.plans.sightings import animal_counts_merge_history
from clickweir.sinks.keyed_table import KeyedTable
from clickweir.sinks.merge_history import record_merges
from clickweir.streaming.runner import PerDelivery
from tests.awkward_tables import write_tables
from tests.helpers import (
    SIGHTINGS_DDL,
    assert_rows,
    noon_plus,
    deliver_parquet,
    delete_last_commit,
    make_df,
)

COUNTS_SCHEMA = "event_time timestamp, animal string, total_count bigint"


def deliver_sightings(source, *sightings):
    rows = [
        (None if minute is None else noon_plus(minute), animal)
        for minute, animal in sightings
    ]
    deliver_parquet(source, rows, SIGHTINGS_DDL)


def test_new_sighting_updates_one_row_and_retry_adds_no_history(spark, folders):
    source, _, checkpoint = folders
    deliver_sightings(
        source,
        (1, "dog"),
        (9, "dog"),
        (2, "cat"),
        (3, "cat"),
        (10, "dog"),
        (None, "dog"),
    )
    table = sighting_counts.upsert_sighting_counts(spark, *folders)
    assert_rows(
        table.read(),
        [(noon_plus(0), "dog", 2), (noon_plus(0), "cat", 2), (noon_plus(10), "dog", 1)],
    )
    delete_last_commit(checkpoint)
    deliver_sightings(source, (5, "dog"))

    table = sighting_counts.upsert_sighting_counts(spark, *folders)

    assert_rows(
        table.read(),
        [(noon_plus(0), "dog", 3), (noon_plus(0), "cat", 2), (noon_plus(10), "dog", 1)],
    )
    assert_rows(
        record_merges(table, "total_count").drop("merge_id"),
        [(1, 3, 0, 3, 5), (2, 0, 1, 3, 6)],
    )


def test_streamed_counts_overwrite_stored_counts_while_job_runs(spark, folders):
    deliver_parquet(
        folders[0], [(noon_plus(1), None)], "timestamp timestamp, animal string"
    )
    initial_counts = make_df(
        spark, COUNTS_SCHEMA, [(noon_plus(0), None, 50), (noon_plus(0), "owl", 7)]
    )

    table = sighting_counts.upsert_sighting_counts(
        spark,
        *folders,
        opening=initial_counts,
        time_column="timestamp",
        schedule=PerDelivery([], atomic=True),
    )

    assert_rows(table.read(), [(noon_plus(0), None, 1), (noon_plus(0), "owl", 7)])


def test_catalog_table_without_merge_support_is_rejected_and_unchanged(spark, folders):
    make_df(spark, COUNTS_SCHEMA, [(noon_plus(0), "owl", 7)]).write.saveAsTable(
        "default.plain_counts", format="parquet"
    )
    deliver_sightings(folders[0], (1, "owl"))

    with pytest.raises(StreamingQueryException, match="does not support MERGE"):
        sighting_counts.merge_sighting_counts(
            spark, folders[0], "default.plain_counts", folders[2]
        )

    assert_rows(spark.table("plain_counts"), [(noon_plus(0), "owl", 7)])


def test_additive_merge_resumes_table_after_checkpoint_loss(spark, folders, tmp_path):
    source, output, _ = folders
    deliver_sightings(source, (1, "dog"), (2, "dog"))
    sighting_counts.upsert_sighting_counts(spark, *folders)
    new_source = tmp_path / "new-source"
    new_checkpoint = str(tmp_path / "new-checkpoint")
    new_source.mkdir()
    deliver_sightings(new_source, (3, "dog"), (3, None))

    sighting_counts.add_sighting_counts(spark, str(new_source), output, new_checkpoint)
    delete_last_commit(new_checkpoint)
    deliver_sightings(new_source, (4, None))
    table = sighting_counts.add_sighting_counts(
        spark, str(new_source), output, new_checkpoint
    )

    assert_rows(table.read(), [(noon_plus(0), "dog", 3), (noon_plus(0), None, 2)])


def test_closed_windows_are_published_once_and_stay_closed_after_restart(
    spark, folders
):
    source, _, checkpoint = folders
    deliver_sightings(source, (1, "dog"), (11, "dog"), (15, "cat"))
    published = sighting_counts.append_closed_windows(
        spark, *folders, lateness="5 minutes"
    )
    assert_rows(published, [(noon_plus(0), "dog", 1)])
    delete_last_commit(checkpoint)
    deliver_sightings(source, (2, "dog"), (2, "owl"), (12, "dog"), (34, "fox"))

    published = sighting_counts.append_closed_windows(
        spark, *folders, lateness="5 minutes"
    )

    assert_rows(
        published,
        [
            (noon_plus(0), "dog", 1),
            (noon_plus(10), "dog", 2),
            (noon_plus(10), "cat", 1),
        ],
    )
    state = spark.read.format("statestore").load(checkpoint)
    assert_rows(
        state.select("key.window.start", "key.animal"),
        [(noon_plus(30, days=WATERMARK_SHIFT_DAYS), "fox")],
    )


@pytest.mark.parametrize(
    ("window", "start_minute"), [("10 minutes", 50), ("11 minutes", 49)]
)
def test_initial_watermark_does_not_drop_pre_epoch_windows(
    spark, folders, window, start_minute
):
    deliver_parquet(
        folders[0],
        [(dt.datetime(1969, 12, 31, 23, 59), "owl"), (noon_plus(), "fox")],
        SIGHTINGS_DDL,
    )

    published = sighting_counts.append_closed_windows(spark, *folders, window=window)

    assert_rows(published, [(dt.datetime(1969, 12, 31, 23, start_minute), "owl", 1)])


def test_merge_history_preserves_dates_after_interrupted_merge(
    spark, tmp_path, monkeypatch
):
    original_upsert_batch = KeyedTable.upsert_batch

    def upsert_after_failed_attempt(table, batch, batch_id):
        storage.make_folder(spark, f"{table.root}/v0000000002_upsert_broken-off")
        return original_upsert_batch(table, batch, batch_id)

    monkeypatch.setattr(KeyedTable, "upsert_batch", upsert_after_failed_attempt)
    tables = write_tables(
        tmp_path,
        {
            "animal_sightings": [
                (noon_plus(), "owl", noon_plus(days=day)) for day in (0, 2)
            ]
        },
    )

    history = animal_counts_merge_history(spark, tables)

    assert_rows(
        history,
        [(noon_plus().date(), 1, 0, 1, 1), (noon_plus(days=2).date(), 0, 1, 1, 2)],
    )
