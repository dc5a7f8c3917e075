"""Split batches of text into words so that expensive steps run once per distinct word."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from clickweir.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    to_list_array,
    unpack_list_array,
    get_text_buffers,
    iter_text_slices,
)

# Distinct words are looked up once per text block of this size.
VOCABULARY_BLOCK_BYTES = 8 << 20

# Approximate size limit of the per-task word cache. Frequent words appear early, so entries are never evicted.
MAX_CACHE_BYTES = 16 << 20

_WINDOW_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Maps text bytes and offsets to a mask of the bytes before which a text can be split without changing its tokens.
BoundaryFinder = Callable[[np.ndarray, np.ndarray], np.ndarray]


def byte_set(pattern: bytes) -> bytes:
    """Build a lookup table with 1 for each byte that matches the single-byte ``pattern`` and 0 otherwise."""
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


def in_byte_set(data: np.ndarray, lookup_table: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that belong to a ``byte_set``."""
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


NOT_SPACE = byte_set(rb"[^\x20\x09-\x0D]")


class Words(NamedTuple):
    """Dictionary-encoded words in text order. Word ``i`` is ``distinct[codes[i]]``, at bytes ``starts[i]:ends[i]``."""

    starts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray
    distinct: pa.Array
    bounds: np.ndarray

    def each(self, func: Callable[[bytes], int], dtype: type) -> np.ndarray:
        """Map ``func`` over all words, calling it once per distinct word."""
        values = map(func, self.distinct.to_numpy(zero_copy_only=False))
        return np.fromiter(values, dtype, len(self.distinct))[self.codes]

    def hashes(self) -> np.ndarray:
        return self.each(xxhash.xxh3_64_intdigest, np.uint64)


def split_words(texts: pa.Array, word_bytes: bytes = NOT_SPACE) -> Words:
    """Split each text into maximal runs of ``word_bytes``. Offsets are relative to the concatenated ``texts``."""
    data, offsets = get_text_buffers(texts)
    in_word = in_byte_set(data, word_bytes)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    encoded = to_binary_array(
        data[in_word], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    return Words(
        starts,
        ends,
        encoded.indices.to_numpy(),
        encoded.dictionary,
        np.searchsorted(starts, offsets),
    )


def hash_ngrams(values: np.ndarray, ngram_size: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of ``ngram_size`` values. The high bits are the best mixed."""
    values = values.astype(np.uint64, copy=False)
    hashes = np.zeros(max(len(values) - ngram_size + 1, 0), np.uint64)
    for shift in range(ngram_size):
        hashes += values[shift : shift + len(hashes)]
        hashes *= _WINDOW_MULTIPLIER
    return hashes


class WordTokenCache:
    """A per-task cache of token ids by word. Once it is full, uncached words are re-encoded on every lookup."""

    def __init__(
        self,
        encode_words: Callable[[pa.Array], pa.ListArray],
        max_bytes: int = MAX_CACHE_BYTES,
    ):
        self._encode_words = encode_words
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def ids_of(self, distinct_words: pa.Array) -> pa.ListArray:
        indices = (
            pc.index_in(distinct_words, self._words).fill_null(-1).to_numpy().copy()
        )
        is_new = indices < 0
        new_words = distinct_words.filter(is_new)
        indices[is_new] = len(self._words) + np.arange(len(new_words))
        ids = pa.concat_arrays(
            [
                self._ids,
                *map(self._encode_words, iter_text_slices([new_words], 1 << 17)),
            ]
        )
        if self._words.nbytes + self._ids.nbytes < self._max_bytes:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return ids.take(indices)


def encode_by_word(
    batches: Iterable[pa.Array],
    find_boundaries: BoundaryFinder,
    encode_words: Callable[[pa.Array], pa.ListArray],
    normalize: Callable[[pa.Array], pa.Array] = lambda texts: texts,
) -> Iterator[pa.ListArray]:
    """Tokenize texts by encoding their distinct words and concatenating the token ids in text order."""
    cache = WordTokenCache(encode_words)
    for block in iter_text_slices(batches, VOCABULARY_BLOCK_BYTES):
        words, word_offsets = zip(
            *(
                _split_at_boundaries(normalize(texts), find_boundaries)
                for texts in iter_text_slices([block])
            )
        )
        distinct_words, codes = _dictionary_encode(words)
        del words
        word_token_ids = cache.ids_of(distinct_words)
        for slice_codes, offsets in zip(codes, word_offsets):
            ids, id_offsets = unpack_list_array(word_token_ids.take(slice_codes))
            yield to_list_array(ids, id_offsets[offsets])


def _split_at_boundaries(
    texts: pa.Array, find_boundaries: BoundaryFinder
) -> tuple[pa.Array, np.ndarray]:
    """Split ``texts`` into a flat array of words, and return it with each text's offsets into that array."""
    data, offsets = get_text_buffers(texts)
    is_boundary = np.append(find_boundaries(data, offsets), True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries).cast(pa.binary()), np.searchsorted(
        boundaries, offsets
    )


def _dictionary_encode(chunks: tuple[pa.Array, ...]) -> tuple[pa.Array, list[pa.Array]]:
    """Return a shared dictionary of the distinct values in ``chunks``, and each chunk's indices into it."""
    encoded = [
        chunk
        for chunk in pa.chunked_array(chunks).dictionary_encode().chunks
        if len(chunk)
    ]
    indices = (chunk.indices for chunk in encoded)
    dictionary = encoded[-1].dictionary if encoded else chunks[0]
    return dictionary, [
        next(indices) if len(chunk) else pa.array([], pa.int32()) for chunk in chunks
    ]
