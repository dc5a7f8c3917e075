import itertools
import random
import struct
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from clickweir.llm.byte_bpe import TokenizerFile
from clickweir.llm.queries import (
    BYTE_BPE_FILE,
    stored_token_ids,
    resolve_tokenizer_path,
)
from clickweir.llm.token_files import StorageLayout, TokenFiles
from clickweir.llm.words import WordTokenCache
from tests.helpers import assert_rows, make_df, records, settings
from tests.llm.corpus import (
    DOCUMENTS_DDL,
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    random_text,
    stored,
    with_extra_columns,
)

EOS_TOKEN_ID = 2
MULTI_FILE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def reference_token_ids(texts, name=BYTE_BPE_FILE):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def with_stream_offsets(rows):
    """Return the expected ``(doc_id, start, n_tokens, ids)`` for rows given in storage order."""
    token_lists = [
        [*ids, EOS_TOKEN_ID] for ids in reference_token_ids(text for _, text in rows)
    ]
    offsets = itertools.accumulate(map(len, token_lists), initial=0)
    return [
        (doc_id, start, len(ids), ids)
        for (doc_id, _), start, ids in zip(rows, offsets, token_lists)
    ]


def write(docs, output_dir, layout=StorageLayout()):
    with settings(docs.sparkSession, MULTI_FILE_SETTINGS):
        encoder = TokenizerFile(resolve_tokenizer_path(BYTE_BPE_FILE))
        return TokenFiles(docs.sparkSession, str(output_dir)).write(
            docs, encoder, EOS_TOKEN_ID, layout
        )


@pytest.mark.parametrize("name", [BYTE_BPE_FILE, "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(name):
    rng = random.Random(4)
    fragments = [
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\u00a0",
        "\u2003",
        "\u3000",
        "\x1c",
        "'s",
        "'",
        "a",
        "é",
        "—",
        "7",
        "!",
        "<",
    ]
    fragments += ["<|endoftext|>", "😀", ".", ",", "\r"]
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "".join(rng.choices(fragments, k=size % 12)) for size in range(5000)
    ]
    batches = [pa.array(texts), pa.array(["", ""]), pa.array([], pa.string())]

    encoded = TokenizerFile(resolve_tokenizer_path(name)).encode_batches(batches)

    assert [
        ids for batch in encoded for ids in batch.to_pylist()
    ] == reference_token_ids([*texts, "", ""], name)


@pytest.mark.parametrize(
    "max_bytes, encoded_words", [(1000, b"a b c d"), (10, b"a b c d c")]
)
def test_word_cache_encodes_each_word_once_until_full(max_bytes, encoded_words):
    cache_misses = []

    def encode_as_bytes(words):
        cache_misses.extend(words.to_pylist())
        return pa.array(map(list, words.to_pylist()), pa.list_(pa.int32()))

    cache = WordTokenCache(encode_as_bytes, max_bytes)

    for block in (b"a b", b"c a", b"", b"d b c"):
        assert cache.ids_of(pa.array(block.split(), pa.binary())).to_pylist() == list(
            map(list, block.split())
        )
    assert cache_misses == encoded_words.split()


@pytest.mark.parametrize("batch_rows", ["2", "10000"])
def test_edge_case_rows_round_trip_in_order(spark, tmp_path, batch_rows):
    rows = [
        (None, "no id"),
        (-5, "a tie"),
        (-5, "b tie"),
        (-5, "b tie"),
        *enumerate([*EDGE_CASE_TEXTS, LONG_TEXT]),
    ]
    docs = with_extra_columns(
        make_df(spark, DOCUMENTS_DDL, rows[::-1]), "part", "offset", "token_ids"
    )

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}):
        files = write(docs, tmp_path)

    assert records(files.documents().orderBy("start")) == with_stream_offsets(rows)
    assert len(list(tmp_path.glob("tokens/*.parquet"))) > 1


@pytest.mark.parametrize(
    "encoding, stored_as",
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_parquet_files_use_configured_layout(spark, tmp_path, encoding, stored_as):
    docs = documents(spark, (random_text(300, i) for i in range(800)))

    write(
        docs,
        tmp_path,
        StorageLayout(encoding, row_group_bytes=48 << 10, page_bytes=16 << 10),
    )

    files = [pq.ParquetFile(path) for path in sorted(tmp_path.glob("tokens/*.parquet"))]
    row_groups = [
        file.metadata.row_group(i) for file in files for i in range(file.num_row_groups)
    ]
    assert [
        doc_id
        for file in files
        for doc_id in file.read(["doc_id"])["doc_id"].to_pylist()
    ] == list(range(800))
    assert len(row_groups) > len(files)
    assert all(
        group.column(0).has_column_index and group.column(4).has_offset_index
        for group in row_groups
    )
    assert all(
        stored_as in group.column(4).encodings
        for group in row_groups
        if group.num_rows > 4
    )


def test_selective_reads(spark, tmp_path):
    rows = [(i, random_text(i % 7, i)) for i in range(100)]
    expected = with_stream_offsets(rows)
    token_stream = [token for *_, ids in expected for token in ids]
    files = write(make_df(spark, DOCUMENTS_DDL, rows), tmp_path)

    filtered_df = files.documents().filter("doc_id = 40")

    assert "EqualTo(doc_id,40)" in get_executed_plan(filtered_df)
    assert records(filtered_df) == [expected[40]]
    assert "token_ids" not in get_executed_plan(files.metadata())
    for start, end in [
        (0, 1),
        (expected[50][1], expected[51][1]),
        (123, 456),
        (0, 10**6),
        (10**6, 10**7),
        (9, 9),
    ]:
        slices = records(files.token_range(start, end).orderBy("start"))
        assert [token for *_, ids in slices for token in ids] == token_stream[start:end]


def test_empty_input_writes_empty_dataset_and_rejects_overwrite(spark, tmp_path):
    assert write(documents(spark, []), tmp_path).documents().count() == 0
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write(documents(spark, ["more"]), tmp_path)


def test_stored_token_ids_report_matches_reference(spark, medium_tables):
    rows = with_stream_offsets(
        sorted(stored(medium_tables, "documents", "doc_id", "text"))
    )

    expected = [
        (*metadata, zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for *metadata, ids in rows
    ]
    assert_rows(stored_token_ids(spark, medium_tables), expected)
