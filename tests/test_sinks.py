import datetime as dt
import random
import shutil
from pathlib import Path

import pyarrow.dataset
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from clickweir.sinks.dated_table import DatePartitionedTable
from clickweir.sinks.keyed_table import KeyedTable
from clickweir.sinks.merge_history import record_merges
from tests.helpers import assert_rows, file_mtimes, make_df

KEY_VALUE_SCHEMA = "key string, value bigint"
MONDAY = dt.date(2026, 5, 4)
TUESDAY = dt.date(2026, 5, 5)


@pytest.fixture
def pairs(spark):
    return lambda *rows: make_df(spark, KEY_VALUE_SCHEMA, rows)


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(
        spark,
        str(tmp_path),
        ["key"],
        StructType.fromDDL(KEY_VALUE_SCHEMA),
        compact_after=4,
    )


def remove_success_marker(folder: str | Path) -> None:
    (Path(folder) / "_SUCCESS").unlink()


def test_upsert_updates_matched_rows_and_inserts_new_rows_with_null_safe_keys(
    table, pairs
):
    assert_rows(table.read(), [])

    table.upsert(pairs(("dog", 2), ("cat", 2), (None, 1), ("fox", 4)), "first")
    table.upsert(pairs(("dog", 3), (None, 5), ("owl", 1), ("fox", None)), "second")

    assert_rows(
        table.read(), [("dog", 3), ("cat", 2), (None, 5), ("owl", 1), ("fox", None)]
    )
    assert_rows(table.read(as_of=1), [("dog", 2), ("cat", 2), (None, 1), ("fox", 4)])
    assert_rows(
        table.look_up(pairs((None, 0), ("cat", 0), ("eel", 0))), [(None, 5), ("cat", 2)]
    )


def test_replaying_old_merges_is_idempotent(table, pairs):
    table.add_batch(pairs(("dog", 2)), 0)
    table.upsert_batch(pairs(("cat", 1)), 1)
    table.upsert_batch(pairs(("cat", 9)), 2)
    mtimes_before = file_mtimes(table.root)

    table.add_batch(pairs(("dog", 2)), 0)
    table.upsert_batch(pairs(("cat", 1)), 1)

    assert file_mtimes(table.root) == mtimes_before
    assert_rows(table.read(), [("dog", 2), ("cat", 9)])


def test_uncommitted_merge_is_invisible_and_retry_applies_once(table, pairs):
    table.add(pairs(("dog", 1)), "first")
    remove_success_marker(table.add(pairs(("dog", 10)), "second").folder)
    assert_rows(table.read(), [("dog", 1)])

    table.add(pairs(("dog", 10)), "second")

    assert_rows(table.read(), [("dog", 11)])


def test_mixed_merges_compactions_and_history_match_reference_dict(spark, table, pairs):
    rng = random.Random(2)
    expected = {}
    expected_history = []
    for version in range(1, 11):
        rows = [
            (key, rng.randrange(-3, 9))
            for key in rng.sample(["a", "b", "c", "d", "e", None], version % 4)
        ]
        updated_count = sum(key in expected for key, _ in rows)
        if rng.random() < 0.5:
            table.add(pairs(*rows), f"m{version}")
            expected.update({key: expected.get(key, 0) + value for key, value in rows})
        else:
            table.upsert(pairs(*rows), f"m{version}")
            expected.update(rows)
        expected_history.append(
            (
                version,
                f"m{version}",
                len(rows) - updated_count,
                updated_count,
                len(expected),
                sum(expected.values()),
            )
        )
        assert_rows(table.read(), expected.items())
        if version in (3, 10):
            assert_rows(record_merges(table, "value"), expected_history)

    assert len(table.superseded()) == 8
    for folder in table.superseded():
        shutil.rmtree(folder)
    table.add(pairs(("a", 100)), "m8")
    assert_rows(KeyedTable(spark, table.root, ["key"]).read(), expected.items())
    assert_rows(record_merges(table, "value"), expected_history)


def test_small_merges_do_not_rewrite_large_table(spark, table, pairs):
    table.upsert(
        spark.range(20_000)
        .select(F.md5(F.col("id").cast("string")), "id")
        .toDF("key", "value"),
        "opening",
    )

    for number in range(4):
        table.upsert(pairs(("dog", number)), f"m{number}")

    assert table.superseded() == []
    assert_rows(table.read().filter("key = 'dog'"), [("dog", 3)])


def test_merge_id_with_path_traversal_is_rejected(table, pairs):
    with pytest.raises(ValueError, match="may hold only"):
        table.upsert(pairs(), "x/../../elsewhere")


def test_partitioned_table_rewrites_only_affected_partitions_and_recovers_lost_partition(
    spark, tmp_path
):
    schema = f"event_date date, {KEY_VALUE_SCHEMA}"
    partitioned_table = DatePartitionedTable(
        spark, str(tmp_path), ["key"], StructType.fromDDL(schema)
    )
    first_batch = make_df(
        spark,
        schema,
        [(MONDAY, "a", 1), (TUESDAY, "a", 1), (TUESDAY, "b", 1), (None, "a", 1)],
    )
    partitioned_table.upsert_batch(first_batch, 0)
    partitioned_table.publish()
    monday_mtimes = file_mtimes(tmp_path / f"event_date={MONDAY}")
    second_batch = make_df(spark, schema, [(TUESDAY, "a", 2), (None, None, 7)])

    partitioned_table.upsert_batch(second_batch, 1)
    shutil.rmtree(tmp_path / f"event_date={TUESDAY}")
    partitioned_table.upsert_batch(second_batch, 1)
    partitioned_table.publish()

    expected = [
        (MONDAY, "a", 1),
        (TUESDAY, "a", 2),
        (TUESDAY, "b", 1),
        (None, "a", 1),
        (None, None, 7),
    ]
    assert_rows(partitioned_table.read(), expected)
    assert file_mtimes(tmp_path / f"event_date={MONDAY}") == monday_mtimes
    assert pyarrow.dataset.dataset(tmp_path, partitioning="hive").count_rows() == len(
        expected
    )


def test_large_partition_is_rewritten_only_after_change_threshold(spark, tmp_path):
    def make_batch(row_count, value):
        return spark.range(row_count, numPartitions=1).withColumns(
            {"event_date": F.lit(MONDAY), "n": F.lit(value)}
        )

    partitioned_table = DatePartitionedTable(
        spark, str(tmp_path), ["id"], make_batch(0, 0).schema
    )
    partitioned_table.upsert_batch(make_batch(1000, 0), 0)
    partitioned_table.publish()
    mtimes_before = file_mtimes(tmp_path / f"event_date={MONDAY}")

    for batch_id in range(1, 29):
        partitioned_table.upsert_batch(make_batch(2, batch_id), batch_id)

    assert file_mtimes(tmp_path / f"event_date={MONDAY}") == mtimes_before
    assert_rows(partitioned_table.read().groupBy("n").count(), [(0, 998), (28, 2)])
    partitioned_table.upsert_batch(make_batch(600, 29), 29)
    assert_rows(
        spark.read.parquet(str(tmp_path)).groupBy("n").count(), [(0, 400), (29, 600)]
    )


def test_small_lookup_pushes_down_key_filter(spark, tmp_path, capsys):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.upsert(spark.range(1000).withColumn("n", F.lit(1)), "all")

    table.look_up(spark.range(7, 8)).explain("formatted")

    assert "EqualTo(id,7)" in capsys.readouterr().out
    assert table.look_up(spark.range(500, 1500)).count() == 500
