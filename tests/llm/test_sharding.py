from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickweir.llm import sharding
from clickweir.llm.queries import NUM_SHARDS, document_shards
from clickweir.llm.sharding import (
    assign_shards,
    fill_slots,
    make_shard_names,
    find_rows_to_move,
    write_shards,
)
from clickweir.sources.tables import read_table
from tests.helpers import assert_rows, make_df, records, list_visible_names
from tests.llm.corpus import (
    DOCUMENTS_DDL,
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    uses_python_udf,
    with_extra_columns,
)


def test_fills_slots_round_robin_in_preference_order(monkeypatch):
    preferences = {
        "a": [3, 0, 4, 1, 5, 2, 6],
        "b": [0, 2, 4, 6, 1, 3, 5],
        "c": [3, 4, 5, 6, 0, 1, 2],
    }
    monkeypatch.setattr(
        sharding, "_preferences", lambda shard, _: iter(preferences[shard])
    )

    assert fill_slots(["c", "a", "b"], 7) == ["b", "a", "b", "a", "c", "c", "a"]


@pytest.mark.parametrize("count, slots", [(1, 2), (7, 7), (100, 65_537)])
def test_slot_counts_per_shard_differ_by_at_most_one(count, slots):
    slots_per_shard = Counter(fill_slots(make_shard_names(count), slots))

    assert len(slots_per_shard) == count
    assert max(slots_per_shard.values()) - min(slots_per_shard.values()) <= 1


@pytest.mark.parametrize(
    "shards, slots",
    [([], 7), (["a", "a"], 7), (["a"], 9), (["a"], 1), (["a", "b", "c"], 2)],
)
def test_rejects_invalid_shards_or_slot_count(shards, slots):
    with pytest.raises(ValueError):
        fill_slots(shards, slots)


def test_assigns_shards_from_lookup_table_without_shuffle(spark):
    shards = make_shard_names(10)
    lookup_table = fill_slots(shards)

    assigned = assign_shards(spark.range(20_000).toDF("doc_id"), shards)

    assert "hashpartitioning" not in get_executed_plan(assigned)
    assert not uses_python_udf(assigned)
    rows = records(assigned)
    assert all(shard == lookup_table[slot] for _, slot, shard in rows)
    assert all(
        1800 < size < 2200 for size in Counter(shard for *_, shard in rows).values()
    )


def test_adding_shard_reassigns_near_minimal_fraction_of_rows(spark):
    ids = spark.range(20_000).toDF("doc_id")
    assigned = assign_shards(ids, make_shard_names(19))
    expanded_shards = make_shard_names(20)

    rows_to_move = find_rows_to_move(assigned, expanded_shards)

    assert_rows(
        rows_to_move.select("doc_id", "slot", "new_shard"),
        assign_shards(ids, expanded_shards).exceptAll(assigned),
    )
    assert 0.04 < rows_to_move.count() / 20_000 < 0.065


def test_writes_all_edge_case_rows(spark, tmp_path):
    rows = [
        (None, "no id"),
        (None, "no id"),
        (0, "same id"),
        *enumerate([*EDGE_CASE_TEXTS, LONG_TEXT]),
    ]
    docs = with_extra_columns(
        make_df(spark, DOCUMENTS_DDL, rows), "slot", "shard", "owner"
    )

    written = write_shards(docs, str(tmp_path / "shards"), ["007", "b, c"], slots=101)

    assert_rows(
        written.select("doc_id", "text", "owner"), [(*row, "owner") for row in rows]
    )
    assert (
        written.select("doc_id", "shard").distinct().count()
        == written.select("doc_id").distinct().count()
    )
    assert_rows(written.select("shard").distinct(), [("007",), ("b, c",)])
    assert len(list_visible_names(tmp_path / "shards")) == 2


def test_empty_input_writes_no_rows(spark, tmp_path):
    assert (
        write_shards(documents(spark, []), str(tmp_path / "shards"), ["a"]).count() == 0
    )


def test_document_shards_report_matches_shard_assignments(spark, small_tables):
    assigned = assign_shards(
        read_table(spark, small_tables, "documents"), make_shard_names(NUM_SHARDS)
    )

    assert_rows(
        document_shards(spark, small_tables),
        assigned.select("doc_id", "slot", "shard", F.crc32("text")),
    )
