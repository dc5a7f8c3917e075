"""Encode and decode text with a SentencePiece BPE model.

The sentencepiece library handles model loading, normalisation and decoding. Encoding is implemented here as vectorised
merge rounds over the distinct words of each text block, and produces the same token ids as the library.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from clickweir.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    unpack_list_array,
    map_batches,
    concat_ranges,
    run_start_mask,
    iter_slices,
    get_text_buffers,
)
from clickweir.llm.columns import to_valid_utf8
from clickweir.llm.merge_rounds import MergeTable, pack_pair_keys
from clickweir.llm.words import encode_by_word

# The character that represents a space in normalised text and in pieces.
_SPACE_MARKER = "▁"
_DECODE_BATCH_SIZE = 1 << 18


class SentencePieceModel:
    """A BPE model with byte fallback. The model file is read on the driver and serialised with the tasks.

    Encoding adds no BOS or EOS tokens and does no sampling. Null or empty text encodes to an empty array, and a null or
    empty array decodes to an empty string. Models that merge rounds cannot reproduce, such as unigram, are rejected.
    """

    def __init__(self, path: str):
        self.model = Path(path).read_bytes()
        if not _Codec(self.model).matches_library():
            raise ValueError(f"{path} is not a plain BPE model with byte fallback")

    def encode(self, text: Column | str) -> Column:
        """Encode ``text`` as an array of token ids."""
        return map_batches(to_valid_utf8(text), self.encode_batches, "array<int>")

    def decode(self, token_ids: Column | str) -> Column:
        """Decode an array of token ids. Null ids are skipped, and out-of-vocabulary ids decode as the unknown token."""
        non_null_ids = F.array_compact(token_ids).cast("array<long>")
        return map_batches(
            non_null_ids, lambda batches: _Codec(self.model).decode(batches), "string"
        )

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode ``text`` in a single Python pass, returning a ``(token_ids, decoded)`` struct."""

        def encode_and_decode(batches: Iterable[pa.Array]) -> Iterator[pa.StructArray]:
            codec = _Codec(self.model)
            for ids in codec.encode(batches):
                decoded = pa.concat_arrays(list(codec.decode([ids])))
                yield pa.StructArray.from_arrays(
                    [ids, decoded], ["token_ids", "decoded"]
                )

        return map_batches(
            to_valid_utf8(text),
            encode_and_decode,
            "token_ids array<int>, decoded string",
        )

    def encode_batches(self, batches: Iterable[pa.Array]) -> Iterator[pa.ListArray]:
        """Yield the token ids of each text in input order, in batches of bounded size."""
        return _Codec(self.model).encode(batches)


class _Codec:
    """A loaded model. A symbol is a piece id, or ``size`` plus the code point for an out-of-vocabulary character."""

    def __init__(self, model: bytes):
        self.library = processor = SentencePieceProcessor(model_proto=model)
        self.size = processor.get_piece_size()
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        normal_ids = (
            piece_id
            for piece_id in range(self.size)
            if not any(check(piece_id) for check in special_checks)
        )
        self.pieces = {
            processor.id_to_piece(piece_id).replace(_SPACE_MARKER, " "): piece_id
            for piece_id in normal_ids
        }
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{value:02X}>") for value in range(256)],
            np.int32,
        )

        self.symbols = np.arange(self.size, self.size + 0x110000, dtype=np.int32)
        chars = [piece for piece in self.pieces if len(piece) == 1]
        self.symbols[list(map(ord, chars))] = [self.pieces[char] for char in chars]
        self.merges = self._merges()
        inner_pairs = {
            pair
            for piece in self.pieces
            for pair in itertools.pairwise(map(ord, piece))
        }
        self.inner_pairs = pd.Index(
            pack_pair_keys(*np.array(sorted(inner_pairs), np.int64).reshape(-1, 2).T)
        )

    def _merges(self) -> MergeTable:
        """Build the merge table from all symbol pairs that concatenate to a piece, ranked by descending piece score."""
        symbol_ids = {
            char: int(self.symbols[ord(char)]) for char in set("".join(self.pieces))
        } | self.pieces
        _, ranks = np.unique(
            [-self.library.get_score(piece_id) for piece_id in self.pieces.values()],
            return_inverse=True,
        )
        return MergeTable(
            {
                (symbol_ids[piece[:split]], symbol_ids[piece[split:]]): (rank, piece_id)
                for (piece, piece_id), rank in zip(self.pieces.items(), ranks.tolist())
                for split in range(1, len(piece))
                if piece[:split] in symbol_ids and piece[split:] in symbol_ids
            }
        )

    def matches_library(self) -> bool:
        """Return whether this codec and the library produce the same ids for the concatenation of all pieces."""
        has_byte_fallback = all(map(self.library.is_byte, self.byte_ids.tolist()))
        if not has_byte_fallback or any(
            " " in piece.lstrip(" ") for piece in self.pieces
        ):
            return False
        text = "".join(self.pieces)
        return next(
            self.encode([pa.array([text])])
        ).flatten().to_numpy().tolist() == self.library.encode(text)

    def encode(self, batches: Iterable[pa.Array]) -> Iterator[pa.ListArray]:
        return encode_by_word(
            batches, _find_word_starts, self._encode_words, self._normalize
        )

    def decode(self, batches: Iterable[pa.ListArray]) -> Iterator[pa.Array]:
        for batch in batches:
            for rows in iter_slices(
                batch, unpack_list_array(batch)[1], _DECODE_BATCH_SIZE
            ):
                ids, offsets = unpack_list_array(rows)
                ids = np.where(
                    (ids >= 0) & (ids < self.size), ids, self.library.unk_id()
                ).tolist()
                texts = [
                    self.library.decode(ids[start:end])
                    for start, end in itertools.pairwise(offsets)
                ]
                yield pa.array(texts, pa.string())

    def _normalize(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                self.library.normalize(text).replace(_SPACE_MARKER, " ")
                for text in texts.to_pylist()
            ],
            pa.string(),
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        code_points = np.frombuffer(
            get_text_buffers(words)[0].tobytes().decode().encode("utf-32-le"), np.int32
        )
        offsets = lengths_to_offsets(pc.utf8_length(words.cast(pa.string())).to_numpy())
        # Characters never adjacent in any piece cannot merge. Splitting there keeps words short in unspaced scripts.
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = (
            self.inner_pairs.get_indexer(
                pack_pair_keys(code_points[:-1], code_points[1:])
            )
            < 0
        )
        is_boundary[offsets] = True
        symbols, positions = self.merges.apply(
            self.symbols[code_points], np.flatnonzero(is_boundary)
        )
        ids, id_offsets = self._with_byte_fallback(symbols)
        return to_list_array(ids, id_offsets[np.searchsorted(positions, offsets)])

    def _with_byte_fallback(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Convert symbols to token ids and offsets. An out-of-vocabulary character expands to one id per UTF-8 byte."""
        oov_indices = np.flatnonzero(symbols >= self.size)
        code_points = symbols[oov_indices] - self.size
        id_counts = np.ones(len(symbols), np.int64)
        id_counts[oov_indices] = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], code_points, "right"
        )
        ids = np.repeat(symbols, id_counts)
        offsets = lengths_to_offsets(id_counts)
        utf8_bytes = np.frombuffer(
            code_points.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids[concat_ranges(offsets[oov_indices], id_counts[oov_indices])] = (
            self.byte_ids[utf8_bytes]
        )
        return ids, offsets


def _find_word_starts(data: np.ndarray, _bounds: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first space in each run of spaces."""
    is_space = data == ord(" ")
    return is_space & run_start_mask(is_space)
