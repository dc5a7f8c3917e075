import itertools
import random
from fractions import Fraction

import pytest

from clickweir.llm import jaccard, shingles
from clickweir.llm.jaccard import JaccardJoin
from clickweir.llm.queries import similar_document_groups
from tests.helpers import assert_rows, make_df, records, settings
from tests.llm.corpus import (
    DOCUMENTS_DDL,
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    reference_components,
    stored,
    with_extra_columns,
)


def shingle_set(text, length):
    words = tuple((text or "").encode().lower().split())
    return frozenset(
        words[start : start + length]
        for start in range(max(len(words) - length + 1, bool(words)))
    )


def brute_force_pairs(shingle_sets, threshold):
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    for (left_id, a), (right_id, b) in itertools.combinations(
        sorted(shingle_sets.items()), 2
    ):
        if (
            a
            and b
            and denominator * min(len(a), len(b)) >= numerator * max(len(a), len(b))
        ):
            overlap = len(a & b)
            if denominator * overlap >= numerator * (len(a) + len(b) - overlap):
                yield left_id, right_id, overlap / (len(a) + len(b) - overlap)


def brute_force_groups(rows, length, threshold):
    shingle_sets = {doc_id: shingle_set(text, length) for doc_id, text in rows}
    components = reference_components(
        shingle_sets, brute_force_pairs(shingle_sets, threshold)
    )
    return [
        (doc_id, len(shingle_sets[doc_id]), component)
        for doc_id, component in components.items()
    ]


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice(
            [[], [f"typo{rng.randrange(10**6)}"], [words[pos], "and"]]
        )
    return " ".join(words)


def make_near_duplicates(seed):
    """Generate chains of near-duplicates, some sharing a passage, so many pairs fall on each side of any threshold."""
    rng = random.Random(seed)
    texts = [
        random_text(rng.randrange(20, 90), i, 40) + f" {random_text(30, 99)}" * (i % 2)
        for i in range(12)
    ]
    while len(texts) < 300:
        texts.append(apply_random_edits(rng.choice(texts), rng.randrange(3), rng))
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize("length, threshold", [(5, 0.8), (4, 0.85), (1, 0.5)])
def test_links_and_groups_match_brute_force(spark, length, threshold):
    texts = [*EDGE_CASE_TEXTS, *make_near_duplicates(length)]
    min_id_by_set = {
        shingle_set(text, length): doc_id
        for doc_id, text in reversed(list(enumerate(texts)))
    }

    join = JaccardJoin(documents(spark, texts), length, threshold, tile_sets=8)

    assert_rows(
        join.links(),
        brute_force_pairs(
            {doc_id: doc_shingles for doc_shingles, doc_id in min_id_by_set.items()},
            threshold,
        ),
    )
    assert_rows(join.groups(), brute_force_groups(enumerate(texts), length, threshold))


def test_extra_leader_rounds_do_not_change_groups(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "_FEW_COMPARISONS", 0)
    texts = make_near_duplicates(7)

    assert_rows(
        JaccardJoin(documents(spark, texts)).groups(),
        brute_force_groups(enumerate(texts), 5, 0.8),
    )


def test_similarity_threshold_is_inclusive(spark):
    def make_numbered_words(prefix, count):
        return " ".join(f"{prefix}{i}" for i in range(count))

    texts = [
        make_numbered_words("a", 17),
        make_numbered_words("A", 20),
        make_numbered_words("b", 16),
        make_numbered_words("b", 19),
    ]

    assert_rows(
        JaccardJoin(documents(spark, texts), words=1, threshold=0.85).links(),
        [(0, 1, 0.85)],
    )


def test_groups_large_near_duplicate_cluster_without_verifying_all_pairs(
    spark, monkeypatch
):
    rng = random.Random(8)
    base_text = random_text(300, 8)
    texts = [
        *(apply_random_edits(base_text, 1, rng) for _ in range(1500)),
        *[base_text] * 500,
    ]
    texts += [f"{random_text(60, 9)} {random_text(60, 10 + i)}" for i in range(1000)]
    pair_counts = []
    original_verify = JaccardJoin._verified

    def count_and_verify(join, pairs):
        pair_counts.append(pairs.count())
        return original_verify(join, pairs)

    monkeypatch.setattr(JaccardJoin, "_verified", count_and_verify)
    groups = JaccardJoin(documents(spark, texts)).groups()

    assert_rows(
        groups.drop("n_shingles"),
        [(doc_id, 0 if doc_id < 2000 else doc_id) for doc_id in range(3000)],
    )
    assert sum(pair_counts) < 5 * 1500


def test_deduplication_keeps_one_document_per_group_and_preserves_columns(spark):
    retained_rows = [
        (-1, LONG_TEXT),
        (1, "Two words"),
        (1, "Two words"),
        (3, None),
        (4, None),
        (5, " "),
        (None, "two words"),
    ]
    duplicate_rows = [
        (2, "two\tWORDS"),
        (2, "two\tWORDS"),
        (6, "a new start " + LONG_TEXT),
    ]
    extra_columns = ("key", "size", "set", "component", "duplicate", "a.b")

    join = JaccardJoin(
        with_extra_columns(
            make_df(spark, DOCUMENTS_DDL, retained_rows + duplicate_rows),
            *extra_columns,
        )
    )

    assert_rows(
        join.drop_near_duplicates(), [(*row, *extra_columns) for row in retained_rows]
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_empty_corpus_and_empty_texts(spark, texts):
    assert_rows(
        JaccardJoin(documents(spark, texts)).groups(),
        [(doc_id, 0, doc_id) for doc_id in range(len(texts))],
    )


def test_exclusive_shingle_counts_are_correct_when_buckets_overflow(spark, monkeypatch):
    monkeypatch.setattr(shingles, "_SHINGLES_PER_BUCKET", 50)
    texts = make_near_duplicates(11)
    shingle_sets = {shingle_set(text, 3) for text in texts}
    expected_counts = (
        len(doc_shingles.difference(*(shingle_sets - {doc_shingles})))
        for doc_shingles in shingle_sets
    )

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        counts = records(
            shingles.count_exclusive_shingles(
                documents(spark, texts).coalesce(3), 3, 0
            ).select("private")
        )

    assert sorted(counts) == sorted((count,) for count in expected_counts if count)


def test_similar_document_groups_report_matches_brute_force(spark, medium_tables):
    rows = stored(medium_tables, "documents", "doc_id", "text")

    assert_rows(
        similar_document_groups(spark, medium_tables), brute_force_groups(rows, 4, 0.85)
    )
