"""Vectorised byte-pair encoding (BPE) of a batch of words, using merge rounds over flat NumPy arrays."""

from __future__ import annotations

import heapq
from collections.abc import Mapping

import numpy as np
import pandas as pd

from clickweir.llm.arrays import lengths_to_offsets, concat_ranges, run_start_mask

# Each round applies one merge per word. The rare longer words use a heap, which is equivalent but not quadratic.
LONG_WORD_THRESHOLD = 256

_NO_MERGE = np.iinfo(np.int32).max


def pack_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


class MergeTable:
    """BPE merge rules, as ``(left, right): (rank, merged)``. Applied lowest rank first, with ties broken leftmost."""

    def __init__(self, merges: Mapping[tuple[int, int], tuple[int, int]]):
        self.merges = merges
        left, right = np.array(list(merges), np.int64).reshape(-1, 2).T
        self.pairs = pd.Index(pack_pair_keys(left, right))
        # The last entry is a sentinel for missing pairs, for which get_indexer returns -1.
        self.ranks, self.merged = np.array(
            [*merges.values(), (_NO_MERGE, -1)], np.int32
        ).T.copy()

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge pairs within each word until no rule applies. Return the resulting symbols and their start positions."""
        result = symbols.copy()
        starts, lengths = offsets[:-1], np.diff(offsets)
        is_long = lengths > LONG_WORD_THRESHOLD
        for start, end in zip(starts[is_long], offsets[1:][is_long]):
            result[start:end] = self._merge_by_heap(symbols[start:end].tolist())
        use_rounds = (lengths > 1) & ~is_long
        self._merge_in_rounds(
            result,
            concat_ranges(starts[use_rounds], lengths[use_rounds]),
            lengths[use_rounds],
        )
        positions = np.flatnonzero(result >= 0)
        return result[positions], positions

    def _merge_in_rounds(
        self, symbols: np.ndarray, active: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Merge in place, marking removed symbols with -1. ``active`` holds the symbol indices of unfinished words."""

        def lookup_merge_ids(indices: np.ndarray) -> np.ndarray:
            return self.pairs.get_indexer(
                pack_pair_keys(symbols[active[indices]], symbols[active[indices + 1]])
            )

        offsets = lengths_to_offsets(lengths)
        merge_ids = np.append(lookup_merge_ids(np.arange(len(active) - 1)), -1)
        merge_ids[offsets[1:] - 1] = -1
        while len(active):
            ranks = self.ranks[merge_ids]
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            has_merge = min_ranks != _NO_MERGE
            word_ids = np.repeat(np.arange(len(lengths)), lengths)
            keep_mask = has_merge[word_ids]
            candidates = np.flatnonzero((ranks == min_ranks[word_ids]) & keep_mask)
            merge_pos = candidates[run_start_mask(word_ids[candidates])]
            symbols[active[merge_pos]], symbols[active[merge_pos + 1]] = (
                self.merged[merge_ids[merge_pos]],
                -1,
            )

            keep_mask[merge_pos + 1] = False
            pos_in_word = merge_pos - offsets[:-1][has_merge]
            active, merge_ids, lengths = (
                active[keep_mask],
                merge_ids[keep_mask],
                lengths[has_merge] - 1,
            )
            offsets = lengths_to_offsets(lengths)

            # Only the pairs on either side of a merged symbol have changed.
            merge_pos = offsets[:-1] + pos_in_word
            merge_ids[merge_pos] = -1
            changed_pos = np.concatenate(
                [merge_pos[pos_in_word > 0] - 1, merge_pos[pos_in_word < lengths - 1]]
            )
            merge_ids[changed_pos] = lookup_merge_ids(changed_pos)

    def _merge_by_heap(self, word: list[int]) -> list[int]:
        symbols = [*word, -1]
        next_pos = list(range(1, len(symbols) + 1))
        prev_pos = list(range(-1, len(word)))
        heap: list[tuple[int, int, tuple[int, int]]] = []

        def push_candidate(pos: int) -> None:
            if (
                pos >= 0
                and (pair := (symbols[pos], symbols[next_pos[pos]])) in self.merges
            ):
                heapq.heappush(heap, (self.merges[pair][0], pos, pair))

        for pos in range(len(word)):
            push_candidate(pos)
        while heap:
            _, pos, pair = heapq.heappop(heap)
            right_pos = next_pos[pos]
            if (symbols[pos], symbols[right_pos]) == pair:
                symbols[pos], symbols[right_pos] = self.merges[pair][1], -1
                next_pos[pos] = next_pos[right_pos]
                prev_pos[next_pos[pos]] = pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return symbols[:-1]
