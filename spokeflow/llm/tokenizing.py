"""Tokenization with the `tokenizers` library, using a per-worker cache to avoid re-encoding repeated words.

Token ids are serialized as binary values of little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import os
import struct
import unicodedata
from array import array
from itertools import count
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from spokeflow.llm.texts import (
    LOW_BYTE_MASKS,
    WHITE_SPACE,
    combine_hashes,
    concat_ranges,
    trim_cache,
    word_ids,
)

_SLOT_BITS = 22
_SLOT_DTYPE = np.dtype(
    [("low", np.uint64), ("high", np.uint64), ("first", np.int32), ("count", np.int32)]
)
_KEY_BYTES = 15
_MAX_CACHED_IDS = 2**24
_MAX_CACHED_LONG_WORDS = 2**17
_PROBE_TEXT = "It's  a Straße b.c, d...\n\n Éa  x1,5 I.\u0301 <|a|>\t'd' end. "

_SPACE, _LETTER, _STOP = 1, 2, 3
_BYTE_CLASSES = bytes(
    _SPACE * (byte in WHITE_SPACE)
    + _LETTER * bytes([byte]).isalpha()
    + _STOP * (byte in b",.")
    for byte in range(256)
)


def byte_alphabet() -> list[str]:
    """Return each byte's vocabulary character: itself if visible, otherwise the next code point from U+0100."""
    substitutes = iter(range(256, 512))
    return [
        chr(byte if chr(byte).isprintable() and byte != 0x20 else next(substitutes))
        for byte in range(256)
    ]


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer_json(path: str) -> str:
    """Read a tokenizer's JSON definition. Only the driver reads the file; workers receive it by broadcast."""
    return Path(path).read_text(encoding="utf-8")


class CachingTokenizer:
    """Cached equivalent of `Tokenizer.encode(text, add_special_tokens=False)`, with no truncation or padding.

    Caching benefits tokenizers that lowercase and discard whitespace. Texts are split on whitespace and between
    a letter and a comma or period, and purely alphabetic words are passed directly to the tokenizer's model.
    If word-level encoding gives different ids for a probe text, it falls back to encoding whole texts.

    The cache is direct-mapped and backed by bounded arrays: each word hashes to one slot, overwriting any previous
    entry. Slots store the word's exact key, so hash collisions never produce a false hit.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._alphabet = byte_alphabet()
        self._slots = np.zeros(2**_SLOT_BITS, _SLOT_DTYPE)
        self._ids = array("I")
        self._long_words: dict[bytes, int] = {}
        self._serials = count()
        probe = [_PROBE_TEXT.encode()]
        self._by_words = np.array_equal(
            self._encode_words(probe)[0], self._encode_whole(probe)[0]
        )

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        return (
            self._encode_words(texts) if self._by_words else self._encode_whole(texts)
        )

    def _encode_whole(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            self._tokenizer.encode(
                text.decode(errors="replace"), add_special_tokens=False
            ).ids
            for text in texts
        ]
        return np.concatenate([np.array(seq, "<u4") for seq in ids]), np.array(
            [len(seq) for seq in ids]
        )

    def _encode_words(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        if len(self._ids) > _MAX_CACHED_IDS:
            self._slots["high"], self._ids = 0, array("I")
        data = b" ".join(texts)
        starts, lengths = _find_word_spans(data)
        low, high = self._keys(data, starts, lengths)
        slots = (combine_hashes(high, low) >> np.uint64(64 - _SLOT_BITS)).view(np.int64)
        entries = self._slots.take(slots)
        misses = np.flatnonzero((entries["low"] != low) | (entries["high"] != high))
        word_idx, new_words = word_ids(data, starts[misses], lengths[misses])
        offsets = [len(self._ids)]
        for word in new_words.to_numpy(zero_copy_only=False):
            self._ids.extend(self._encode_word(word.decode(errors="replace")))
            offsets.append(len(self._ids))
        new_entries = [
            low[misses],
            high[misses],
            np.take(offsets, word_idx),
            np.diff(offsets)[word_idx],
        ]
        self._slots[slots[misses]] = entries[misses] = np.rec.fromarrays(
            new_entries, _SLOT_DTYPE
        )

        counts = entries["count"].astype(np.int64)
        ids = np.frombuffer(self._ids, np.uint32)[
            concat_ranges(entries["first"], counts)
        ]
        word_offsets = np.searchsorted(
            starts, np.cumsum([0, *(len(text) + 1 for text in texts)])
        )
        return ids, np.diff(np.append(0, np.cumsum(counts))[word_offsets])

    def _keys(
        self, data: bytes, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return collision-free (low, high) cache keys: a word's bytes and length, or a serial id for long words."""
        uint64_view = np.ndarray(len(data) + 9, "<u8", data + bytes(16), strides=(1,))
        low, high = (
            uint64_view[starts + pos] & LOW_BYTE_MASKS.take(lengths - pos, mode="clip")
            for pos in (0, 8)
        )
        high |= lengths.view(np.uint64) << np.uint64(56)
        trim_cache(self._long_words, _MAX_CACHED_LONG_WORDS)
        long_idx = np.flatnonzero(lengths > _KEY_BYTES)
        words = (
            data[i:j]
            for i, j in zip(
                starts[long_idx].tolist(), (starts + lengths)[long_idx].tolist()
            )
        )
        low[long_idx], high[long_idx] = (
            list(map(self._long_words.setdefault, words, self._serials)),
            2**64 - 1,
        )
        return low, high

    def _encode_word(self, word: str) -> list[int]:
        lowered = word.lower()
        # Python lowercases a capital sigma based on its position in the word, but `tokenizers` does not.
        if (
            lowered.isalpha()
            and "Σ" not in word
            and unicodedata.is_normalized("NFC", word)
        ):
            encoded = (
                lowered
                if lowered.isascii()
                else lowered.encode().decode("latin-1").translate(self._alphabet)
            )
            return [token.id for token in self._model.tokenize(encoded)]
        return self._tokenizer.encode(word, add_special_tokens=False).ids


def _find_word_spans(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and length of each word. A comma or period after a letter starts a new word."""
    classes = np.frombuffer((b" " + data + b" ").translate(_BYTE_CLASSES), np.uint8)
    is_space = classes == _SPACE
    is_punct_boundary = (classes[:-1] == _LETTER) & (classes[1:] == _STOP)
    starts = np.flatnonzero(is_space[:-1] & ~is_space[1:] | is_punct_boundary)
    return (
        starts,
        np.flatnonzero(~is_space[:-1] & is_space[1:] | is_punct_boundary) - starts,
    )
