"""Random-indexing word vectors and mean-pooled document vectors.

Each word has a sparse index vector of +1 and -1 entries derived from its hash. Its context vector is the sum of its
neighbours' index vectors across the corpus, with right-hand neighbours shifted by one position. See Sahlgren, "An
Introduction to Random Indexing" (2005). Words are hashed into a fixed-size table (the hashing trick), so there is no
vocabulary that grows with the corpus.

Context vectors carry little signal for rare words, so each word vector has a second part: the sum of the index vectors
of its surface features, such as containing uppercase letters or repeating the previous word.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweir.llm.arrays import (
    to_list_array,
    rows_of,
    run_start_mask,
    get_text_buffers,
    iter_text_slices,
)
from clickweir.llm.columns import to_valid_utf8
from clickweir.llm.words import Words, byte_set, in_byte_set, split_words

WORD_SLOTS = 1 << 14
CONTEXT_DIMENSIONS = 64
FEATURE_DIMENSIONS = 32
DIMENSIONS = CONTEXT_DIMENSIONS + FEATURE_DIMENSIONS

_INDEX_SIGNS = (1, -1, 1, -1)

# One binary feature per byte set (the word contains a byte from it), plus one for repeating the previous word.
_FEATURE_BYTE_SETS = tuple(
    map(
        byte_set,
        (
            rb"[a-z]",
            rb"[A-Z]",
            rb"[0-9]",
            rb"[.,]",
            rb"[!?]",
            rb"[^A-Za-z0-9.,!?\x80-\xFF]",
        ),
    )
)
_NUM_FEATURES = len(_FEATURE_BYTE_SETS) + 1


def learn_context_vectors(docs: DataFrame) -> np.ndarray:
    """Compute the L2-normalised context vector of each word slot from all words in ``docs``.

    Each task computes partial sums, and only the fixed-size aggregate is collected to the driver. The sums are
    integers, so the result does not depend on how the documents are partitioned.
    """
    partial_sums = docs.select(to_valid_utf8().alias("text")).mapInArrow(
        _sum_context_vectors, "slot long, sums array<long>"
    )
    sums = F.array(
        *(F.sum(F.col("sums")[dimension]) for dimension in range(CONTEXT_DIMENSIONS))
    )
    slot_totals = partial_sums.groupBy("slot").agg(sums.alias("sums")).toArrow()
    vectors = np.zeros((WORD_SLOTS, CONTEXT_DIMENSIONS))
    values = slot_totals["sums"].combine_chunks().flatten().to_numpy()
    vectors[slot_totals["slot"].to_numpy()] = values.reshape(-1, CONTEXT_DIMENSIONS)
    return (
        vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    ).astype(np.float32)


def mean_pool(
    texts: pa.Array, context_vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's mean word vector (zero if it has no words) and word count."""
    words = split_words(texts)
    slots = _hashes_to_slots(words.hashes())
    row_ids = rows_of(words.bounds)
    n_words = np.diff(words.bounds)
    context_sums = np.zeros((len(texts), CONTEXT_DIMENSIONS))
    for row, (row_start, row_end) in enumerate(itertools.pairwise(words.bounds)):
        for start in range(row_start, row_end, WORD_SLOTS):
            context_sums[row] += context_vectors[
                slots[start : min(start + WORD_SLOTS, row_end)]
            ].sum(axis=0)
    feature_counts = np.stack(
        [
            np.bincount(row_ids[mask], minlength=len(texts))
            for mask in _iter_feature_masks(words, row_ids)
        ],
        axis=1,
    )
    return (
        np.hstack([context_sums, feature_counts @ _build_feature_vectors()])
        / np.maximum(n_words, 1)[:, None],
        n_words,
    )


def _hashes_to_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(WORD_SLOTS - 1)).astype(np.int64)


def _sum_context_vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    context_sums = np.zeros((WORD_SLOTS, CONTEXT_DIMENSIONS), np.int64)
    flat_sums = context_sums.reshape(-1)
    for texts in iter_text_slices(batch["text"] for batch in batches):
        words = split_words(texts)
        hashes = words.hashes()
        right_indices = np.flatnonzero(~run_start_mask(rows_of(words.bounds)))
        left = hashes[right_indices - 1]
        right = hashes[right_indices]
        for shift, (word_hashes, neighbour_hashes) in enumerate(
            [(right, left), (left, right)]
        ):
            slot_offsets = _hashes_to_slots(word_hashes) * CONTEXT_DIMENSIONS
            # Each of the hash's upper four bytes selects one non-zero position in the index vector.
            for sign, positions in zip(
                _INDEX_SIGNS, neighbour_hashes.view(np.uint8).reshape(-1, 8).T[4:]
            ):
                np.add.at(
                    flat_sums,
                    slot_offsets + (positions + shift) % CONTEXT_DIMENSIONS,
                    sign,
                )
    nonzero_slots = np.flatnonzero(context_sums.any(axis=1))
    sums = to_list_array(
        context_sums[nonzero_slots].ravel(),
        np.arange(len(nonzero_slots) + 1) * CONTEXT_DIMENSIONS,
    )
    yield pa.record_batch([nonzero_slots, sums], ["slot", "sums"])


def _iter_feature_masks(words: Words, row_ids: np.ndarray) -> Iterator[np.ndarray]:
    """Yield a boolean mask over the words for each surface feature."""
    data, offsets = get_text_buffers(words.distinct)
    for feature_bytes in _FEATURE_BYTE_SETS:
        yield np.logical_or.reduceat(in_byte_set(data, feature_bytes), offsets[:-1])[
            words.codes
        ]
    yield ~(run_start_mask(words.codes) | run_start_mask(row_ids))


def _build_feature_vectors() -> np.ndarray:
    """Build the surface features' index vectors, with disjoint non-zero positions so that features cannot collide."""
    positions = np.random.default_rng(0).permutation(FEATURE_DIMENSIONS)[
        : _NUM_FEATURES * len(_INDEX_SIGNS)
    ]
    vectors = np.zeros((_NUM_FEATURES, FEATURE_DIMENSIONS), np.int64)
    np.put_along_axis(
        vectors, positions.reshape(_NUM_FEATURES, -1), _INDEX_SIGNS, axis=1
    )
    return vectors
