"""Detect and remove benchmark contamination in training data.

Texts are tokenized into words of digits, letters and non-ASCII characters, with ASCII letters lowercased. Benchmark
items are split into n-grams of ``window_words`` words, and a shorter item forms a single n-gram. The n-gram hashes are
broadcast and probed at every position of every document, and each match is verified word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Literal, NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweir.functions.evaluation import evaluate_once
from clickweir.llm.arrays import (
    to_list_array,
    map_batches,
    concat_ranges,
    get_text_buffers,
    iter_text_slices,
)
from clickweir.llm.columns import replace_spans, span, unique_column_name, to_valid_utf8
from clickweir.llm.words import Words, byte_set, split_words, hash_ngrams
from clickweir.workspace import Workspace

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5

# Maximum benchmark text per broadcast. Its n-gram index takes about 15x as much memory in each Python worker.
MAX_BROADCAST_BYTES = 16 << 20

_WORD_BYTES = byte_set(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
_HITS_SCHEMA = "n_words long, words array<struct<number long, start long, end long>>, item_ids array<string>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    threshold_percent: float = CONTAMINATED_PERCENT,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return ``doc_id, n_words, n_hit, item_ids, spans, contaminated`` for every row of ``docs``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. A hit is a word covered by a matching n-gram, and
    ``spans`` are the runs of consecutive hits. ``item_ids`` lists the matching benchmark items as sorted strings. A
    document is contaminated if it has hits and they make up at least ``threshold_percent`` of its words. Null texts on
    either side and null item ids are treated as empty strings, and benchmark items are deduplicated.

    Documents are not shuffled. A benchmark over ``max_broadcast_bytes`` takes multiple passes, with the same result.
    """
    scanned_df = _with_hits(
        docs.select("doc_id", "text"),
        "hits",
        benchmark,
        window_words,
        max_broadcast_bytes,
    )
    hits = F.col("hits")
    return scanned_df.select(
        "doc_id",
        hits["n_words"].alias("n_words"),
        F.size(hits["words"]).cast("long").alias("n_hit"),
        F.sort_array(hits["item_ids"]).alias("item_ids"),
        _merge_hit_spans(hits["words"]).alias("spans"),
        _is_contaminated(hits, threshold_percent).alias("contaminated"),
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    remove: Literal["documents", "spans"] = "documents",
    window_words: int = WINDOW_WORDS,
    threshold_percent: float = CONTAMINATED_PERCENT,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Drop contaminated documents or, with ``remove="spans"``, keep all documents and remove every matching span.

    If there is an ``n_chars`` column, it is recomputed for the modified texts. Other columns are unchanged.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"can remove documents or spans, not {remove!r}")
    hits_col = unique_column_name(docs, "hits")
    scanned_df = _with_hits(
        docs, hits_col, benchmark, window_words, max_broadcast_bytes
    )
    hits = F.col(hits_col)
    if remove == "documents":
        return scanned_df.where(~_is_contaminated(hits, threshold_percent)).drop(
            hits_col
        )
    clean_df = scanned_df.withColumn(
        "text", replace_spans(F.col("text"), _merge_hit_spans(hits["words"]), "")
    )
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        clean_df = clean_df.withColumn(
            "n_chars",
            F.when(F.size(hits["words"]) > 0, length).otherwise(F.col("n_chars")),
        )
    return clean_df.drop(hits_col)


def _is_contaminated(hits: Column, threshold_percent: float) -> Column:
    n_hit = F.size(hits["words"]).cast("long")
    return (n_hit > 0) & (100 * n_hit >= threshold_percent * hits["n_words"])


def _merge_hit_spans(words: Column) -> Column:
    """Merge consecutive matched words into spans. ``words`` must be sorted by position."""

    def run_bounds(step: int) -> Column:
        return F.filter(
            words,
            lambda word, i: ~F.get(words, i + step)["number"].eqNullSafe(
                word["number"] + step
            ),
        )

    return F.zip_with(
        run_bounds(-1),
        run_bounds(1),
        lambda first, last: span(first["start"], last["end"]),
    )


def _with_hits(
    docs: DataFrame,
    hits_col: str,
    benchmark: DataFrame,
    window_words: int,
    max_bytes: int,
) -> DataFrame:
    partitions = _partition_benchmark(benchmark, max_bytes)
    scanned_df = docs.withColumn(
        hits_col, evaluate_once(_find_hits(partitions[0], window_words))
    )
    if len(partitions) == 1:
        return scanned_df
    workspace = Workspace(docs.sparkSession, "contamination")
    stored_df = docs
    for partition in partitions[1:]:
        # Materialize each pass so that a worker holds only one broadcast in memory at a time.
        previous_df = stored_df
        stored_df = workspace.store(scanned_df)
        workspace.release(previous_df)
        temp_col = unique_column_name(stored_df, "more")
        old_hits = F.col(hits_col)
        new_hits = F.col(temp_col)
        merged = old_hits.withField(
            "words", F.sort_array(F.array_union(old_hits["words"], new_hits["words"]))
        )
        merged = merged.withField(
            "item_ids", F.array_union(old_hits["item_ids"], new_hits["item_ids"])
        )
        scanned_df = (
            stored_df.withColumn(temp_col, _find_hits(partition, window_words))
            .withColumn(hits_col, evaluate_once(merged))
            .drop(temp_col)
        )
    return scanned_df


def _partition_benchmark(benchmark: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Deduplicate and hash-partition the items so each partition fits in ``max_bytes``, excluding its largest item."""
    items = benchmark.select(
        to_valid_utf8(F.col("item_id").cast("string")).alias("item_id"),
        to_valid_utf8().alias("text"),
    )
    items = items.distinct()
    item_bytes = F.octet_length("item_id") + F.octet_length("text")
    n_partitions = 1
    while True:
        partition_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_partitions))
        partition_sizes = items.groupBy(partition_id).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("bytes")
        )
        if partition_sizes.where(F.col("bytes") > max_bytes).isEmpty():
            return [items.where(partition_id == i) for i in range(n_partitions)]
        n_partitions *= 2


def _find_hits(items: DataFrame, window_words: int) -> Column:
    """Broadcast an n-gram index of ``items`` and return an expression for its matches in the ``text`` column."""
    table = items.toArrow()
    item_ids = table["item_id"].combine_chunks().dictionary_encode()
    words = _tokenize(table["text"].combine_chunks())
    vocabulary = {word: code for code, word in enumerate(words.distinct.to_pylist())}
    indexes = [
        tuple(index)
        for index in _build_ngram_indexes(
            words, item_ids.indices.to_numpy(), window_words
        )
    ]
    broadcast = items.sparkSession.sparkContext.broadcast(
        (vocabulary, indexes, item_ids.dictionary)
    )
    return map_batches(
        to_valid_utf8(),
        lambda batches: map(
            _ContaminationScanner(*broadcast.value).scan, iter_text_slices(batches)
        ),
        _HITS_SCHEMA,
    )


class _NgramIndex(NamedTuple):
    """Index of the distinct n-grams of one length: sorted packed word codes, hashes, and the items containing each."""

    length: int
    codes: np.ndarray
    hashes: np.ndarray
    items: np.ndarray
    item_bounds: np.ndarray


def _tokenize(texts: pa.Array) -> Words:
    return split_words(pc.ascii_lower(texts), _WORD_BYTES)


def _pack_ngrams(codes: np.ndarray, positions: np.ndarray, length: int) -> np.ndarray:
    """Pack the ``length`` word codes starting at each position into a single comparable value."""
    return (
        codes[positions[:, None] + np.arange(length)]
        .view(f"V{codes.itemsize * length}")
        .ravel()
    )


def _build_ngram_indexes(
    words: Words, item_codes: np.ndarray, window_words: int
) -> Iterator[_NgramIndex]:
    word_counts = np.diff(words.bounds)
    lengths = np.minimum(word_counts, window_words)
    for length in np.unique(lengths[lengths > 0]).tolist():
        item_idx = np.flatnonzero(lengths == length)
        ngram_counts = word_counts[item_idx] - length + 1
        positions = concat_ranges(words.bounds[item_idx], ngram_counts)
        codes, ngram_idx = np.unique(
            _pack_ngrams(words.codes, positions, length), return_inverse=True
        )
        order = np.argsort(ngram_idx)
        hashes = np.unique(hash_ngrams(words.codes, length)[positions])
        bounds = np.searchsorted(ngram_idx[order], np.arange(len(codes) + 1))
        yield _NgramIndex(
            length,
            codes,
            hashes,
            np.repeat(item_codes[item_idx], ngram_counts)[order],
            bounds,
        )


class _ContaminationScanner:
    """Per-task scanner that matches texts against one broadcast benchmark partition."""

    def __init__(
        self, vocabulary: dict[bytes, int], indexes: list[tuple], item_ids: pa.Array
    ):
        self.vocabulary = vocabulary
        self.item_ids = item_ids
        self.windows = [_NgramIndex(*fields) for fields in indexes]
        self.hash_sets = [pd.Index(index.hashes) for index in self.windows]

    def scan(self, texts: pa.Array) -> pa.StructArray:
        words = _tokenize(texts)
        codes = words.each(lambda word: self.vocabulary.get(word, -1), np.int32)
        is_hit = np.zeros(len(codes), bool)
        text_items = [np.empty(0, np.int64)]
        for index, hash_set in zip(self.windows, self.hash_sets):
            positions, text_idx, ngram_idx = _find_ngram_matches(
                codes, words.bounds, index, hash_set
            )
            is_hit[positions[:, None] + np.arange(index.length)] = True
            text_idx, ngram_idx = np.divmod(
                np.unique(text_idx * len(index.codes) + ngram_idx), len(index.codes)
            )
            start = index.item_bounds[ngram_idx]
            end = index.item_bounds[ngram_idx + 1]
            text_items.append(
                np.repeat(text_idx, end - start) << 32
                | index.items[concat_ranges(start, end - start)]
            )
        text_idx, item_codes = np.divmod(np.unique(np.concatenate(text_items)), 1 << 32)
        item_ids = to_list_array(
            self.item_ids.take(item_codes),
            np.searchsorted(text_idx, np.arange(len(texts) + 1)),
        )
        fields = [
            np.diff(words.bounds),
            _locate_words(texts, words, np.flatnonzero(is_hit)),
            item_ids,
        ]
        return pa.StructArray.from_arrays(fields, ["n_words", "words", "item_ids"])


def _find_ngram_matches(
    codes: np.ndarray, bounds: np.ndarray, index: _NgramIndex, hash_set: pd.Index
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starting word position, text index and n-gram index of every verified match."""
    positions = np.flatnonzero(
        hash_set.get_indexer(hash_ngrams(codes, index.length)) >= 0
    )
    text_idx = np.searchsorted(bounds, positions, "right") - 1
    candidates = _pack_ngrams(codes, positions, index.length)
    ngram_idx = np.minimum(
        np.searchsorted(index.codes, candidates), len(index.codes) - 1
    )
    is_match = (index.codes[ngram_idx] == candidates) & (
        positions + index.length <= bounds[text_idx + 1]
    )
    return positions[is_match], text_idx[is_match], ngram_idx[is_match]


def _locate_words(texts: pa.Array, words: Words, word_idx: np.ndarray) -> pa.ListArray:
    """Return, for each text, the word position and code point offsets of its words in ``word_idx``."""
    data, bounds = get_text_buffers(texts)
    continuation_offsets = np.flatnonzero(data & 0xC0 == 0x80)
    text_idx = np.searchsorted(words.bounds, word_idx, "right") - 1
    text_start, start, end = (
        offsets - np.searchsorted(continuation_offsets, offsets)
        for offsets in (bounds[text_idx], words.starts[word_idx], words.ends[word_idx])
    )
    fields = [word_idx - words.bounds[text_idx], start - text_start, end - text_start]
    locations = pa.StructArray.from_arrays(fields, ["number", "start", "end"])
    return to_list_array(locations, np.searchsorted(word_idx, words.bounds))
