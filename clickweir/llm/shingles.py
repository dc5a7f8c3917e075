"""Build shingle sets (hashed word n-grams) from texts and count the shingles exclusive to each set.

Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer words than the shingle length
produces a single shingle of all its words, and a text with no words produces none.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame

from clickweir.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    to_list_array,
    map_batches,
    run_start_mask,
    get_text_buffers,
    iter_text_slices,
)
from clickweir.llm.columns import to_valid_utf8
from clickweir.llm.words import split_words, hash_ngrams

# A shingle is the high bits of a 64-bit hash. The spare bits are reserved for its sort rank.
SHINGLE_BITS = 56

_SHINGLES_PER_BUCKET = 2_000_000
_COMBINED_TEXT_BYTES = 3 << 20
_BLOCK_SCHEMA = "bucket long, owners binary, values binary"
_MULTIPLE_OWNERS = 0


def summarize_shingle_set(words: int, with_shingles: bool = False) -> Column:
    """Summarise the shingle set of the ``text`` column as a struct.

    The fields are a 128-bit digest split into ``key`` and ``check``, the set's ``size`` and, optionally, ``shingles``.
    """
    fields = {"key": "long", "check": "long", "size": "long"} | (
        {"shingles": "array<long>"} if with_shingles else {}
    )

    def summarize_batches(batches: Iterable[pa.Array]) -> Iterator[pa.StructArray]:
        for texts in iter_text_slices(batches):
            shingles, sizes, digests = _build_shingle_sets(texts, words)
            columns = [
                *digests.T,
                sizes,
                to_list_array(shingles, lengths_to_offsets(sizes)),
            ]
            yield pa.StructArray.from_arrays(columns[: len(fields)], list(fields))

    return map_batches(
        to_valid_utf8(),
        summarize_batches,
        ", ".join(f"`{name}` {data_type}" for name, data_type in fields.items()),
    )


def count_exclusive_shingles(
    docs: DataFrame, words: int, total_shingles: int
) -> DataFrame:
    """Return ``key, private``: a tight lower bound on the number of shingles exclusive to each distinct set.

    Sets with no exclusive shingles are omitted. This is the only step that shuffles every shingle, so shingles are
    packed into blocks at 32 bits each. Hash collisions can only make a shingle appear shared. A map-side combine emits
    each shingle once per text block, no matter how many sets contain it.
    """
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = max(num_partitions, total_shingles // _SHINGLES_PER_BUCKET)

    def bucket_by_shingle(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_slices(
            (batch["text"] for batch in batches), _COMBINED_TEXT_BYTES
        ):
            sets = (
                _build_shingle_sets(texts, words) for texts in iter_text_slices([block])
            )
            owners, shingles = _combine_postings(
                [
                    (np.repeat(digests[:, 0], sizes), hashes)
                    for hashes, sizes, digests in sets
                ]
            )
            quotients, bucket_ids = np.divmod(shingles, num_buckets)
            yield _pack_blocks(bucket_ids, owners, quotients)

    def count_by_owner(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        postings, num_pending = [], 0
        for batch in batches:
            postings.append(_unpack_blocks(batch))
            num_pending += len(postings[-1][0])
            if num_pending > 2 * _SHINGLES_PER_BUCKET:
                postings = [_combine_postings(postings)]
                num_pending = 0
        owners, _ = _combine_postings(postings)
        owners, counts = np.unique(
            owners[owners != _MULTIPLE_OWNERS], return_counts=True
        )
        yield _pack_blocks(owners % num_buckets, owners, counts)

    def sum_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owners, counts = map(np.concatenate, zip(*map(_unpack_blocks, batches)))
        keys, key_indices = np.unique(owners, return_inverse=True)
        yield pa.record_batch(
            [keys, np.bincount(key_indices, counts).astype(np.int64)],
            ["key", "private"],
        )

    blocks = docs.select(to_valid_utf8().alias("text")).mapInArrow(
        bucket_by_shingle, _BLOCK_SCHEMA
    )
    partial_counts = blocks.groupBy("bucket").applyInArrow(
        count_by_owner, _BLOCK_SCHEMA
    )
    return partial_counts.groupBy("bucket").applyInArrow(
        sum_counts, "key long, private long"
    )


def _build_shingle_sets(
    texts: pa.Array, ngram_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated shingle sets of ``texts``, the size of each set, and its digest as two integers."""
    words = split_words(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    ngram_hashes = hash_ngrams(word_hashes, ngram_size)
    sets = []
    for start, end in itertools.pairwise(words.bounds.tolist()):
        if end - start < ngram_size:
            sets.append(hash_ngrams(word_hashes[start:end], max(end - start, 1)))
        else:
            sorted_hashes = np.sort(ngram_hashes[start : end - ngram_size + 1])
            sets.append(sorted_hashes[run_start_mask(sorted_hashes)])
    digests = np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, sets)), np.int64
    ).reshape(-1, 2)
    shingles = (np.concatenate(sets) >> np.uint64(64 - SHINGLE_BITS)).view(np.int64)
    return shingles, np.array(list(map(len, sets))), digests


def _combine_postings(
    postings: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate postings by shingle, pairing each shingle with its sole owner or ``_MULTIPLE_OWNERS``.

    Input order is preserved because runs of the same owner compress well. ``postings`` is cleared to free its memory.
    """
    owners, shingles = map(np.concatenate, zip(*postings))
    postings.clear()
    order = np.argsort(shingles)
    duplicates = np.flatnonzero(~run_start_mask(shingles[order]))
    run_starts = np.maximum.accumulate(
        np.where(np.diff(duplicates, prepend=-1) > 1, duplicates - 1, 0)
    )
    run_starts = order[run_starts]
    duplicates = order[duplicates]
    del order
    owners[run_starts[owners[run_starts] != owners[duplicates]]] = _MULTIPLE_OWNERS
    return np.delete(owners, duplicates), np.delete(shingles, duplicates)


def _pack_blocks(
    bucket_ids: np.ndarray, owners: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    """Pack the owners and the low 32 bits of the values into one row per bucket."""
    bucket_ids, order = np.divmod(
        np.sort(bucket_ids << 32 | np.arange(len(bucket_ids))), 1 << 32
    )
    offsets = np.flatnonzero(np.append(run_start_mask(bucket_ids), True))
    columns = (owners[order], values[order].astype(np.uint32))
    packed = (
        to_binary_array(column, offsets * column.itemsize).cast(pa.binary())
        for column in columns
    )
    return pa.record_batch(
        [bucket_ids[offsets[:-1]], *packed], ["bucket", "owners", "values"]
    )


def _unpack_blocks(blocks: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return get_text_buffers(blocks["owners"])[0].view(np.int64), get_text_buffers(
        blocks["values"]
    )[0].view(np.uint32)
