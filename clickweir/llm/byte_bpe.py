"""Encode text to token IDs using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

from clickweir.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    to_list_array,
    get_text_buffers,
    iter_text_slices,
)
from clickweir.llm.words import byte_set, encode_by_word, in_byte_set

# Bytes that never start the UTF-8 encoding of a Unicode whitespace character.
_NEVER_SPACE = byte_set(rb"[^\x00-\x20\xC2\xE1-\xE3]")

# In each pair, a byte from the first set followed by a byte from the second is always a token boundary.
_TOKEN_BOUNDARIES = (
    (byte_set(rb"[A-Za-z0-9]"), byte_set(rb"[.,;:!?]")),
    (byte_set(rb"[!-~]"), byte_set(rb"\n")),
)


class TokenizerFile:
    """Encoder equivalent to ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    The tokenizer file is read on the driver and its contents are serialized with the tasks.
    """

    def __init__(self, path: str):
        self.definition = Path(path).read_text(encoding="utf-8")

    def encode_batches(self, batches: Iterable[pa.Array]) -> Iterator[pa.ListArray]:
        """Return the token IDs of each text, in input order and in bounded-size batches."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if _splits_at_spaces(tokenizer):
            word_encoder = _WordEncoder(tokenizer)
            return encode_by_word(batches, word_encoder.cuts, word_encoder.encode)
        return (_encode(tokenizer, texts) for texts in iter_text_slices(batches))


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    # Only the batch API can skip computing offsets. Single-item batches keep encoding on the task's own core.
    encodings = (
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
        for text in texts.to_pylist()
    )
    return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))


def _splits_at_spaces(tokenizer: Tokenizer) -> bool:
    """Return whether ``tokenizer`` is a plain byte-level BPE where a word's leading space always starts a new token."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            tokenizer.token_to_id(char) is not None for char in pre_tokenizer.alphabet()
        )
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and not any(re.search("[ \n.,;:!?]", token.content) for token in added_tokens)
    )


class _WordEncoder:
    """Encoder that tokenizes distinct words as one text, then splits the IDs by word using token byte lengths."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        vocabulary = tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        word_start_bytes = bytearray(_NEVER_SPACE)
        for token_id, token in tokenizer.get_added_tokens_decoder().items():
            content = token.content.encode()
            self.token_bytes[token_id] = len(content)
            word_start_bytes[content[0]] = False
        self.word_starts = bytes(word_start_bytes)

    def cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of split points: spaces before a word in the same text, and word-ending punctuation or newlines."""
        is_boundary = data == ord(" ")
        is_boundary[:-1] &= in_byte_set(data[1:], self.word_starts)
        is_boundary[offsets[offsets > 0] - 1] = False
        for left_bytes, right_bytes in _TOKEN_BOUNDARIES:
            is_boundary[1:] |= in_byte_set(data[:-1], left_bytes) & in_byte_set(
                data[1:], right_bytes
            )
        return is_boundary

    def encode(self, words: pa.Array) -> pa.ListArray:
        data, offsets = get_text_buffers(words)
        # Start a new text wherever BPE could merge a word with the preceding word in the buffer.
        is_text_start = np.append(~self.cuts(data, offsets)[offsets[:-1]], True)
        is_text_start[0] = True
        texts = to_binary_array(data, offsets[is_text_start]).cast(pa.large_string())
        token_ids = _encode(self.tokenizer, texts).flatten().to_numpy()
        return to_list_array(
            token_ids,
            np.searchsorted(lengths_to_offsets(self.token_bytes[token_ids]), offsets),
        )
