import zlib

import numpy as np
import pyarrow as pa
import pytest

from clickweir.llm.network import fit_network, fit_temperature
from clickweir.llm.quality import fit_quality_model
from clickweir.llm.queries import quality_scores
from clickweir.llm.random_indexing import (
    CONTEXT_DIMENSIONS,
    learn_context_vectors,
    mean_pool,
)
from tests.helpers import assert_rows, make_df, records
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    stored,
    with_extra_columns,
)

LABELS_DDL = "doc_id bigint, quality int"


def junk(seed):
    """Generate low-quality text: uppercase words ending in "!!" for odd seeds, one repeated word for even seeds."""
    words = random_text(40, seed).split()
    return " ".join(
        [word.upper() + "!!" for word in words] if seed % 2 else words[:1] * 40
    )


TEXTS = [*(random_text(40, seed) for seed in range(120)), *map(junk, range(60))]
LABEL_ROWS = [(doc_id, int(doc_id < 120)) for doc_id in range(180)]


@pytest.fixture(scope="module")
def model(spark):
    return fit_quality_model(
        documents(spark, TEXTS), make_df(spark, LABELS_DDL, LABEL_ROWS)
    )


def score_texts(spark, model, texts):
    return [
        score
        for _, score in sorted(
            records(documents(spark, texts).select("doc_id", model.score()))
        )
    ]


def test_words_in_the_same_contexts_get_the_same_vector(spark):
    vectors = learn_context_vectors(
        documents(spark, ["a cat sleeps", "a dog sleeps", "to run fast", "alone", None])
    )

    cat, dog, run, alone = mean_pool(pa.array(["cat", "dog", "run", "alone"]), vectors)[
        0
    ][:, :CONTEXT_DIMENSIONS]

    assert cat @ dog == pytest.approx(1)
    assert abs(cat @ run) < 0.5
    assert not alone.any()


def test_network_learns_noisy_xor_with_calibrated_probabilities():
    rng = np.random.default_rng(5)
    features = rng.uniform(-1, 1, (8000, 2))
    labels = ((features.prod(axis=1) > 0) ^ (rng.random(8000) < 0.1)).astype(float)

    probabilities = fit_network(features[:4000], labels[:4000]).probabilities(
        features[4000:]
    )

    accuracy = np.mean((probabilities > 0.5) == labels[4000:])
    assert accuracy > 0.85
    assert np.maximum(probabilities, 1 - probabilities).mean() == pytest.approx(
        accuracy, abs=0.06
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(6)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(20_000) < 1 / (1 + np.exp(-logits))).astype(float)

    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_scores_full_text_without_truncation(spark, model):
    mixed_text = random_text(2000, 900) + " " + " ".join(map(junk, range(500)))

    clean_score, uppercase_score, repetitive_score, mixed_score = score_texts(
        spark, model, [LONG_TEXT, junk(901), junk(902), mixed_text]
    )

    assert clean_score > 0.9
    assert max(uppercase_score, repetitive_score, mixed_score) < 0.3


def test_edge_case_texts_get_valid_scores(spark, model):
    scores = score_texts(spark, model, EDGE_CASE_TEXTS)

    assert scores[:4] == [0, 0, 0, 0]
    assert scores[5] == scores[6]
    assert all(0 <= score <= 1 for score in scores)


def test_filter_drops_low_quality_documents_and_leaves_others_unchanged(spark, model):
    docs = with_extra_columns(
        documents(spark, [random_text(40, 903), junk(904), None]), "score", "quality"
    )

    assert_rows(
        model.keep_good(docs.union(docs)),
        [(0, random_text(40, 903), "score", "quality")] * 2,
    )


def test_partitioning_and_invalid_labels_do_not_affect_model(spark, model):
    docs = with_extra_columns(
        documents(spark, [*TEXTS, None, " "]), "quality", "features"
    ).repartition(5)
    invalid_labels = [(180, 1), (181, 0), (None, 1), (0, None), (1, 7), (999, 0)]

    refit_model = fit_quality_model(
        docs,
        make_df(spark, LABELS_DDL, [*invalid_labels, *LABEL_ROWS, *LABEL_ROWS[:9]]),
    )

    assert score_texts(spark, refit_model, TEXTS) == score_texts(spark, model, TEXTS)


def test_subsampled_training_preserves_accuracy_and_context_vectors(spark, model):
    sampled_model = fit_quality_model(
        documents(spark, TEXTS),
        make_df(spark, LABELS_DDL, LABEL_ROWS),
        max_training_rows=60,
    )

    assert np.array_equal(sampled_model.context_vectors, model.context_vectors)
    assert [
        int(score >= 0.7) for score in score_texts(spark, sampled_model, TEXTS)
    ] == [label for _, label in LABEL_ROWS]


@pytest.mark.parametrize(
    "texts, marks", [([], LABEL_ROWS), (TEXTS, []), (TEXTS, LABEL_ROWS[:5])]
)
def test_keeps_all_documents_when_trained_without_negative_examples(
    spark, texts, marks
):
    model = fit_quality_model(
        documents(spark, texts), make_df(spark, LABELS_DDL, marks)
    )

    assert model.keep_good(documents(spark, texts)).count() == len(texts)


def test_held_out_accuracy_on_stored_documents(spark, medium_tables):
    report = {
        doc_id: values
        for doc_id, *values in records(quality_scores(spark, medium_tables))
    }
    labels = stored(medium_tables, "labels", "doc_id", "quality")
    held_out = [
        (label, report[doc_id][2]) for doc_id, label in labels if report[doc_id][0]
    ]

    assert len(report) == len(stored(medium_tables, "documents", "doc_id"))
    assert all(
        row[0] == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in report.items()
    )
    assert np.mean([predicted for label, predicted in held_out if label == 1]) >= 0.97
    assert np.mean([predicted for label, predicted in held_out if label == 0]) <= 0.1
