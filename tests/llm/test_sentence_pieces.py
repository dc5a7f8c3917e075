import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from clickweir.llm.arrays import lengths_to_offsets
from clickweir.llm.merge_rounds import LONG_WORD_THRESHOLD, MergeTable
from clickweir.llm.queries import (
    PIECE_MODEL_FILE,
    piece_round_trips,
    resolve_tokenizer_path,
)
from clickweir.llm.sentence_pieces import SentencePieceModel
from clickweir.llm.token_files import TokenFiles
from tests.helpers import assert_rows, make_df, records
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    stored,
    with_extra_columns,
)


@pytest.fixture(scope="module")
def model():
    return SentencePieceModel(resolve_tokenizer_path(PIECE_MODEL_FILE))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=resolve_tokenizer_path(PIECE_MODEL_FILE))


def apply_merges_sequentially(word, merges):
    while candidates := [
        (merges[pair][0], pos)
        for pos, pair in enumerate(zip(word, word[1:]))
        if pair in merges
    ]:
        _, pos = min(candidates)
        word = [*word[:pos], merges[word[pos], word[pos + 1]][1], *word[pos + 2 :]]
    return word


def test_merge_rounds_match_sequential_merges_with_tied_ranks():
    rng = random.Random(9)
    merges = {
        (rng.randrange(8), rng.randrange(8)): (rng.randrange(6), rng.randrange(8))
        for _ in range(30)
    }
    words = [
        rng.choices(range(8), k=size)
        for size in (
            *range(40),
            *range(40),
            LONG_WORD_THRESHOLD,
            LONG_WORD_THRESHOLD + 1,
            900,
        )
    ]

    symbols, _ = MergeTable(merges).apply(
        np.array(sum(words, []), np.int32), lengths_to_offsets(list(map(len, words)))
    )

    assert symbols.tolist() == [
        symbol for word in words for symbol in apply_merges_sequentially(word, merges)
    ]


def test_token_ids_for_random_texts_match_sentencepiece(model, library):
    rng = random.Random(10)
    pieces = [
        library.id_to_piece(token_id).replace("▁", " ") for token_id in range(32_000)
    ]
    pieces += [" ", "   ", "\n", "\r\n", "▁", "\x00", "🧑", "\u0378"] * 1500
    texts = ["".join(rng.choices(pieces, k=size % 30)) for size in range(4000)]
    texts += [" " * size + "a" for size in range(70)]

    encoded = model.encode_batches(
        [pa.array(texts), pa.array([""]), pa.array([], pa.string()), pa.array(["\n"])]
    )

    assert [
        token_ids for batch in encoded for token_ids in batch.to_pylist()
    ] == library.encode([*texts, "", "\n"])


def test_edge_case_texts_round_trip(spark, model, library):
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT, "z" * 200_000]
    docs = with_extra_columns(documents(spark, texts), "token_ids", "decoded")
    encoded = library.encode([text or "" for text in texts])
    expected = [
        (doc_id, token_ids, library.decode(token_ids))
        for doc_id, token_ids in enumerate(encoded)
    ]

    single_step = docs.select("doc_id", model.round_trip("text").alias("both")).select(
        "doc_id", "both.*"
    )
    two_step = docs.select("doc_id", model.encode("text").alias("ids")).withColumn(
        "back", model.decode("ids")
    )

    assert get_executed_plan(single_step).count("ArrowEvalPython") == 1
    assert sorted(records(single_step)) == sorted(records(two_step)) == expected
    assert [decoded for *_, decoded in expected] == [
        (text or "").replace("▁", " ") for text in texts
    ]


def test_decodes_edge_case_token_ids(spark, model, library):
    rows = [
        (0, None),
        (1, []),
        (2, [1, 264, None, 2]),
        (3, [264, 32_000, -1]),
        (4, [229, 153]),
    ]

    decoded = make_df(spark, "row int, ids array<int>", rows).select(
        "row", model.decode("ids")
    )

    assert_rows(
        decoded,
        [(0, ""), (1, ""), (2, "a"), (3, library.decode([264, 0, 0])), (4, "��")],
    )


def test_pieces_can_be_stored_as_token_files(spark, model, library, tmp_path):
    files = TokenFiles(spark, str(tmp_path)).write(
        documents(spark, ["Hello there", None]), model, library.eos_id()
    )

    assert_rows(
        files.documents().select("doc_id", model.decode("token_ids")),
        [(0, "Hello there"), (1, "")],
    )


def test_empty_input_returns_no_rows(spark, model):
    assert_rows(documents(spark, []).select(model.round_trip("text")), [])


def test_piece_round_trips_report_matches_sentencepiece(spark, library, medium_tables):
    def build_expected_row(doc_id, text):
        token_ids = library.encode(text or "")
        hash_inputs = ",".join(map(str, token_ids)), library.decode(token_ids)
        return (
            doc_id,
            len(token_ids),
            *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
        )

    expected = [
        build_expected_row(*doc)
        for doc in stored(medium_tables, "documents", "doc_id", "text")
    ]
    assert_rows(piece_round_trips(spark, medium_tables), expected)
