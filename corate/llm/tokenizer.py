"""Batch encoding and decoding with a ``tokenizers`` BPE model."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Sequence
from functools import cached_property, lru_cache
from itertools import chain, compress
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from corate.llm.arrays import (
    LOW_BYTE_MASKS,
    GOLDEN_RATIO_MULTIPLIER,
    PIECE_BYTES,
    WordSpans,
    to_list_array,
    uint64_windows,
    is_whitespace,
    from_list_array,
    lengths_to_offsets,
    mix64,
)

DEFAULT_TOKENIZER_FILE = "word_bpe_49k.json"

# The word cache has 2^20 slots, each holding a word of up to 15 bytes and up to 8 token ids.
_SLOT_BITS, _WORD_BYTES, _WORD_IDS = 20, 15, 8
# Used to detect byte-level tokenizers that ignore case and whitespace.
_PROBE_TEXT = (
    "It's  a\tTEST,\n\nisn't it!! Naïve ÉTÉ größer voilà 12.5% -- zqxj-q, (The) end... "
)
# Byte-level vocabularies map unprintable bytes to code points starting at U+0100.
_UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CODEPOINT = {
    byte: 0x100 + index for index, byte in enumerate(_UNPRINTABLE_BYTES)
}
# Splits long texts into chunks, extending each chunk to the next word boundary.
_CHUNK_PATTERN = re.compile(rb"(?s).{1,%d}\S*" % PIECE_BYTES)


class Codec:
    """Batch tokenizer that matches ``tokenizers`` without special tokens, padding or truncation.

    A few frequent words make up most of a corpus. If the tokenizer ignores case and whitespace,
    words are looked up in a fixed-size cache and the library is called only on a cache miss.
    """

    def __init__(self, definition: str):
        self.library = Tokenizer.from_str(definition)
        self.library.no_padding()
        self.library.no_truncation()
        self._model = self.library.model
        self.n_ids = max(self.library.get_vocab().values()) + 1
        added_tokens = self.library.get_added_tokens_decoder().values()
        self._specials = [token.content.encode().lower() for token in added_tokens]
        self._id_type = np.min_scalar_type(self.n_ids)
        probe = [_PROBE_TEXT.encode()]
        self._by_word = [
            self._encode_from_memory(probe)[0].tolist()
        ] == self._encode_whole(probe)

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts into a flat array of token ids and the offsets of each text."""
        if not self._by_word or max(map(len, texts), default=0) <= PIECE_BYTES:
            return self._encode_at_once(texts)
        chunked_texts = (_CHUNK_PATTERN.findall(text) or [b""] for text in texts)
        id_lists = [
            np.concatenate([self._encode_at_once([chunk])[0] for chunk in chunks])
            for chunks in chunked_texts
        ]
        return np.concatenate(id_lists), lengths_to_offsets(
            [len(ids) for ids in id_lists]
        )

    def _encode_at_once(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        cacheable = [self._by_word and not self._holds_special(text) for text in texts]
        ids, offsets = self._encode_from_memory(list(compress(texts, cacheable)))
        if all(cacheable):
            return ids, offsets
        cached_ids = iter(np.split(ids, offsets[1:-1]))
        uncached_ids = iter(
            self._encode_whole(
                [text for text, use_cache in zip(texts, cacheable) if not use_cache]
            )
        )
        return self._end_to_end(
            [next(cached_ids if use_cache else uncached_ids) for use_cache in cacheable]
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids, keeping special tokens. Null lists are treated as empty."""
        if self.library.decoder is not None:
            id_lists = [row or [] for row in ids.to_pylist()]
            return pa.array(
                self.library.decode_batch(id_lists, skip_special_tokens=False)
            )
        values, offsets = from_list_array(ids)
        return pc.binary_join(to_list_array(self._tokens.take(values), offsets), " ")

    @cached_property
    def _tokens(self) -> pa.Array:
        return pa.array(map(self.library.id_to_token, range(self.n_ids)), pa.string())

    @cached_property
    def _memory(self) -> np.ndarray:
        """Word cache. A slot has a 128-bit key (bytes, length), then ids padded with ``n_ids``."""
        return np.zeros(
            (2**_SLOT_BITS, 2 + _WORD_IDS * self._id_type.itemsize // 8), np.uint64
        )

    def _encode_from_memory(
        self, texts: Sequence[bytes]
    ) -> tuple[np.ndarray, np.ndarray]:
        data, starts, ends, text_offsets = _split_words(texts)
        windows = uint64_windows(data)
        lengths = ends - starts
        key_low = windows[starts] & LOW_BYTE_MASKS.take(lengths, mode="clip")
        key_high = windows[starts + 8] & LOW_BYTE_MASKS[:8].take(
            lengths - 8, mode="clip"
        )
        key_high |= np.minimum(lengths, 255).view(np.uint64) << np.uint64(56)
        slots = (
            (mix64(key_low) + key_high) * GOLDEN_RATIO_MULTIPLIER
            >> np.uint64(64 - _SLOT_BITS)
        ).view(np.int64)
        entries = self._memory.take(slots, axis=0)
        misses = np.flatnonzero(
            (entries[:, 0] != key_low) | (entries[:, 1] != key_high)
        )
        padded_ids = np.ascontiguousarray(entries[:, 2:]).view(self._id_type)

        words = [
            data[start:end]
            for start, end in zip(starts[misses].tolist(), ends[misses].tolist())
        ]
        ids_by_word = {word: self._encode_word(word) for word in set(words)}
        new_ids, new_offsets = self._end_to_end([ids_by_word[word] for word in words])
        new_counts = np.diff(new_offsets)
        fits_slot = (new_counts <= _WORD_IDS) & (lengths[misses] <= _WORD_BYTES)
        new_padded_ids = np.full((len(misses), _WORD_IDS), self.n_ids, self._id_type)
        new_padded_ids[np.arange(_WORD_IDS) < (new_counts * fits_slot)[:, None]] = (
            new_ids[np.repeat(fits_slot, new_counts)]
        )
        padded_ids[misses] = new_padded_ids
        to_cache = misses[fits_slot]
        self._memory[slots[to_cache]] = np.column_stack(
            [
                key_low[to_cache],
                key_high[to_cache],
                new_padded_ids[fits_slot].view(np.uint64),
            ]
        )

        is_token = padded_ids != self.n_ids
        counts = np.bitwise_count(is_token.view(np.uint64).ravel()).astype(np.int64)
        insert_positions = np.repeat(
            lengths_to_offsets(counts)[misses[~fits_slot]], new_counts[~fits_slot]
        )
        ids = padded_ids.take(np.flatnonzero(is_token))
        ids = np.insert(
            ids, insert_positions, new_ids[np.repeat(~fits_slot, new_counts)]
        )
        counts[misses] = new_counts
        return ids, lengths_to_offsets(counts)[text_offsets]

    def _holds_special(self, text: bytes) -> bool:
        lowercased = text.lower()
        return any(token in lowercased for token in self._specials)

    def _encode_word(self, word: bytes) -> list[int]:
        """Encode one word.

        Words of Latin-1 letters need no Unicode composition or splitting, so they go directly to
        the BPE model.
        """
        text = word.decode(errors="replace")
        if not text.isalpha() or not (text.isascii() or max(text) <= "\xff"):
            return self.library.encode(text, add_special_tokens=False).ids
        if not text.isascii():
            text = text.lower().encode().decode("latin-1").translate(_BYTE_TO_CODEPOINT)
        return [token.id for token in self._model.tokenize(text)]

    def _encode_whole(self, texts: Sequence[bytes]) -> list[list[int]]:
        strings = (text.decode(errors="replace") for text in texts)
        return [
            self.library.encode(string, add_special_tokens=False).ids
            for string in strings
        ]

    def _end_to_end(
        self, id_lists: Sequence[list[int]]
    ) -> tuple[np.ndarray, np.ndarray]:
        offsets = lengths_to_offsets([len(ids) for ids in id_lists])
        return (
            np.fromiter(chain.from_iterable(id_lists), self._id_type, offsets[-1]),
            offsets,
        )


def broadcast_codec(
    spark: SparkSession, path: str | None = None
) -> Callable[[], Codec]:
    """Broadcast a tokenizer file and return a function that tasks call to load its ``Codec``.

    ``path`` defaults to ``word_bpe_49k.json`` in the ``TOKENIZER_DIR`` directory.
    """
    tokenizer_file = (
        Path(path)
        if path
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )
    definition = spark.sparkContext.broadcast(
        tokenizer_file.read_text(encoding="utf-8")
    )
    return lambda: _load_codec(definition.value)


def _split_words(texts: Sequence[bytes]) -> WordSpans:
    """Lowercase texts and split on whitespace and between an ASCII letter and common punctuation."""
    data = b" ".join([b"", *texts, b""]).lower()
    codes = np.frombuffer(data, np.uint8)
    is_space = is_whitespace(codes)
    is_letter = codes - np.uint8(ord("a")) < 26
    is_punct = codes - np.uint8(ord("!")) < 15
    punct_boundary = is_letter[:-1] & is_punct[1:]
    starts = np.flatnonzero((is_space[:-1] > is_space[1:]) | punct_boundary) + 1
    ends = np.flatnonzero((is_space[:-1] < is_space[1:]) | punct_boundary) + 1
    text_offsets = np.searchsorted(
        starts, lengths_to_offsets([len(text) + 1 for text in texts])
    )
    return WordSpans(data, starts, ends, text_offsets)


@lru_cache(maxsize=1)
def _load_codec(definition: str) -> Codec:
    return Codec(definition)
