import random
import shutil

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from clickweir.llm.queries import PIECE_MODEL_FILE, resolve_tokenizer_path
from clickweir.sources.tables import read_table
from tests.helpers import arrow_table, records
from tests.llm.corpus import stored, with_extra_columns

DOCUMENTS_DDL = "doc_id bigint, text string, lang string, source string, n_chars bigint"
CLEAN, LEAKY, JUNK, EMPTY, COPY, NEAR_COPY, CONTAMINATED = range(10_001, 10_008)


def write_input_tables(target_dir, data_dir, rows):
    for table in ("labels", "benchmark"):
        shutil.copyfile(f"{data_dir}/{table}.parquet", target_dir / f"{table}.parquet")
    pq.write_table(arrow_table(DOCUMENTS_DDL, rows), target_dir / "documents.parquet")
    return str(target_dir)


@pytest.fixture(scope="module")
def planted(medium_tables):
    """Return synthetic texts by doc_id, covering each case a stage must detect. The password is fake."""
    benchmark_texts = [text for (text,) in stored(medium_tables, "benchmark", "text")]
    rng = random.Random(11)
    words = " ".join(benchmark_texts).split()
    clean_text, leaky_prefix, contaminated_prefix = (
        " ".join(rng.sample(words, 200)) for _ in range(3)
    )
    return {
        CLEAN: clean_text,
        LEAKY: f"{leaky_prefix} password=madeup-madeup",
        JUNK: "!! ".join(clean_text.upper().split()),
        EMPTY: None,
        COPY: clean_text,
        NEAR_COPY: f"and {clean_text}",
        CONTAMINATED: f"{contaminated_prefix} {benchmark_texts[0]}",
    }


@pytest.fixture(scope="module")
def tables(tmp_path_factory, medium_tables, planted):
    rows = stored(
        medium_tables, "documents", "doc_id", "text", "lang", "source", "n_chars"
    )
    rows += [(doc_id, text, None, None, None) for doc_id, text in planted.items()]
    return write_input_tables(tmp_path_factory.mktemp("corpus"), medium_tables, rows)


def test_each_stage_drops_expected_documents_and_preserves_schema(
    spark, tables, planted, tmp_path
):
    docs = with_extra_columns(
        read_table(spark, tables, "documents"), "score", "hits", "spans", "component_id"
    )
    docs = docs.union(docs.filter(f"doc_id = {CLEAN}"))
    expected_dtypes, remaining_ids = docs.dtypes, [CLEAN, *planted]

    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES,
        [{JUNK, EMPTY}, {COPY, NEAR_COPY}, {CONTAMINATED}, set()],
    ):
        stage(spark, docs, tables).write.parquet(str(tmp_path / name))
        docs, remaining_ids = spark.read.parquet(str(tmp_path / name)), [
            doc_id for doc_id in remaining_ids if doc_id not in dropped_ids
        ]

        assert docs.dtypes == expected_dtypes
        assert (
            sorted(
                doc_id
                for (doc_id,) in records(docs.select("doc_id"))
                if doc_id in planted
            )
            == remaining_ids
        )


def test_pipeline_outputs_token_ids_of_redacted_texts(spark, tables, planted):
    processor = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(PIECE_MODEL_FILE)
    )

    result = dict(
        records(corpus_pipeline.run(spark, tables).select("doc_id", "token_ids"))
    )

    decoded = {
        doc_id: processor.decode(token_ids)
        for doc_id, token_ids in result.items()
        if doc_id in planted
    }
    assert decoded == {
        CLEAN: planted[CLEAN],
        LEAKY: planted[LEAKY].replace("madeup-madeup", "[SECRET]"),
    }
    assert len(result) > 600


def test_empty_input_returns_no_rows(spark, medium_tables, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_input_tables(tmp_path, medium_tables, [])
        ).count()
        == 0
    )
