import os
import threading
import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from clickweir.jobs.event_rows import append_distinct_events, append_windowed_events
from clickweir.jobs.fan_out import keep_count_tables
from clickweir.jobs.user_profiles import keep_activity_spans, keep_user_profiles
from clickweir.sources.files import event_stream
from clickweir.streaming.runner import (
    AVAILABLE_NOW,
    Every,
    LostCheckpointError,
    PerDelivery,
    run_stream,
)
from tests.helpers import deliver_csv, make_event, file_mtimes, settings

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


def collect_batch_sizes(
    spark, folders, schedule=AVAILABLE_NOW, files_per_batch=None
) -> dict[int, int]:
    source, _, checkpoint = folders
    sizes = {}
    run_stream(
        event_stream(spark, source, "csv", files_per_batch),
        lambda batch, batch_id: sizes.update({batch_id: batch.count()}),
        mode="append",
        checkpoint=checkpoint,
        schedule=schedule,
    )
    return sizes


def test_available_now_batches_files_and_reads_only_new_files_on_restart(
    spark, folders
):
    for row_count in (1, 2, 4):
        deliver_csv(folders[0], [make_event()] * row_count)
    assert collect_batch_sizes(spark, folders, files_per_batch=2) == {0: 3, 1: 4}
    assert collect_batch_sizes(spark, folders) == {}

    deliver_csv(folders[0], [make_event()] * 8)

    assert collect_batch_sizes(spark, folders) == {2: 8}


def test_fixed_interval_picks_up_new_files_and_stops_after_timeout(spark, folders):
    delivery_timer = threading.Timer(1, deliver_csv, (folders[0], [make_event()]))
    start_time = time.monotonic()
    delivery_timer.start()

    sizes = collect_batch_sizes(
        spark, folders, Every("200 milliseconds", wait_seconds=5)
    )

    assert sizes == {0: 1}
    assert time.monotonic() - start_time >= 5
    assert not spark.streams.active


@pytest.mark.parametrize("atomic", [True, False])
def test_each_delivery_is_one_micro_batch(spark, folders, atomic):
    deliveries = (
        deliver_csv(folders[0], [make_event()] * row_count)
        for row_count in (1, 2, 3, 4)
    )

    assert collect_batch_sizes(spark, folders, PerDelivery(deliveries, atomic)) == {
        0: 1,
        1: 2,
        2: 3,
        3: 4,
    }


@pytest.mark.parametrize(
    "schedule",
    [AVAILABLE_NOW, Every("1 second"), PerDelivery([], atomic=True)],
    ids=repr,
)
def test_sink_failure_propagates_and_batch_is_retried_on_restart(
    spark, folders, schedule
):
    source, _, checkpoint = folders
    deliver_csv(source, [make_event()])

    def failing_sink(batch, batch_id):
        raise OSError("disk full")

    with pytest.raises(StreamingQueryException, match="disk full"):
        run_stream(
            event_stream(spark, source),
            failing_sink,
            mode="append",
            checkpoint=checkpoint,
            schedule=schedule,
        )

    assert not spark.streams.active
    assert collect_batch_sizes(spark, folders) == {0: 1}


def test_file_with_old_mtime_is_still_read(spark, folders):
    deliver_csv(folders[0], [make_event()])
    collect_batch_sizes(spark, folders)
    deliver_csv(folders[0], [make_event()] * 2)
    a_year_ago = time.time() - 365 * 86_400
    os.utime(max(Path(folders[0]).iterdir()), (a_year_ago, a_year_ago))

    assert collect_batch_sizes(spark, folders) == {1: 2}


@pytest.mark.parametrize(
    "job",
    [
        append_windowed_events,
        append_distinct_events,
        keep_user_profiles,
        keep_activity_spans,
        keep_count_tables,
    ],
)
def test_checkpoint_dependent_output_rejects_new_checkpoint(spark, folders, job):
    source, output, checkpoint = folders
    deliver_csv(source, [make_event()])
    job(spark, *folders, source_format="csv")
    mtimes_before = file_mtimes(output)

    with pytest.raises(LostCheckpointError, match="needs a new output"):
        job(spark, source, output, f"{checkpoint}-new", source_format="csv")

    assert file_mtimes(output) == mtimes_before


def test_state_store_defaults_to_rocksdb_unless_configured(spark, folders):
    source, _, checkpoint = folders
    deliver_csv(source, [make_event()])
    on_heap_provider = spark.conf.get(STATE_STORE_PROVIDER_KEY)
    used_providers = []

    def run_query(name: str) -> None:
        run_stream(
            event_stream(spark, source),
            lambda batch, _: used_providers.append(
                batch.sparkSession.conf.get(STATE_STORE_PROVIDER_KEY)
            ),
            mode="append",
            checkpoint=f"{checkpoint}/{name}",
        )

    run_query("default")
    assert spark.conf.get(STATE_STORE_PROVIDER_KEY, None) is None
    with settings(spark, {STATE_STORE_PROVIDER_KEY: on_heap_provider}):
        run_query("chosen")

    assert "RocksDB" in used_providers[0]
    assert used_providers[1] == on_heap_provider


def test_source_is_initialized_before_stream_config_is_unset(
    spark, folders, monkeypatch
):
    source, _, checkpoint = folders
    deliver_csv(source, [make_event()])
    source_initialized = []
    original_unset = type(spark.conf).unset

    def unset_spy(conf, key):
        source_initialized.append(Path(checkpoint, "sources", "0").exists())
        original_unset(conf, key)

    monkeypatch.setattr(type(spark.conf), "unset", unset_spy)

    assert collect_batch_sizes(spark, folders) == {0: 1}
    assert source_initialized and all(source_initialized)
