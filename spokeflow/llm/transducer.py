"""Byte-level BPE as a streaming transducer with bounded lookahead (Berglund and van der Merwe 2023).

Future input can change a token only through a chain of merges of increasing rank, so the merge list bounds how
far back a change can propagate. The encoder buffers that many bytes and emits all tokens before them. Memory
usage is independent of the length of the text, or of any single word.
"""

from __future__ import annotations

import codecs
import json
import re
import unicodedata
from heapq import heapify, heappop, heappush

import numpy as np
import regex
from tokenizers.pre_tokenizers import ByteLevel

from spokeflow.llm.texts import concat_ranges, trim_cache
from spokeflow.llm.tokenizing import byte_alphabet, pack_ids

# Byte-level pre-tokenization splits text into pieces. Merges never cross piece boundaries.
PRETOKENIZE_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# A piece is final once two characters follow it. The last four of a pending piece determine how it can continue.
_LOOKAHEAD_CHARS = 2
_PENDING_CHARS = 4
_MAX_CACHED_PIECES = 650_000
_MAX_CACHED_PIECE_CHARS = 64


def _compile_fast_pattern() -> re.Pattern:
    """Compile `PRETOKENIZE_PATTERN` for the Latin, Greek and Cyrillic blocks using `re`, which is 3x as fast."""
    chars = "".join(map(chr, range(0x500)))
    letters, numbers, spaces = (
        "".join(regex.findall(pattern, chars))
        for pattern in (r"\p{L}", r"\p{N}", r"\s")
    )
    word_pattern = f" ?[{letters}]+| ?[{numbers}]+| ?[^{spaces}{letters}{numbers}]+"
    return re.compile(
        f"'(?:s|t|re|ve|m|ll|d)|{word_pattern}|[{spaces}]+(?![^{spaces}])|[{spaces}]+"
    )


_FAST_PRETOKENIZE_PATTERN = _compile_fast_pattern()
_SLOW_PATH_CHARS = re.compile("[\u0500-\U0010ffff]")


class Vocabulary(dict):
    """BPE lookup tables parsed from tokenizer JSON. As a dict, it maps complete pieces to their packed token ids."""

    def __init__(self, definition: str):
        super().__init__()
        spec = json.loads(definition)
        _check_supported(spec)
        vocab = spec["model"]["vocab"]
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]
        self.merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}

        char_to_byte = {char: byte for byte, char in enumerate(byte_alphabet())}
        id_to_bytes = {
            token_id: bytes(map(char_to_byte.__getitem__, token))
            for token, token_id in vocab.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self.special.items()
        }
        self.spellings = [
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 2)
        ]
        self.lookahead = compute_lookahead_bound(self.merges, self.spellings)
        self.marks = re.compile(
            "("
            + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True)))
            + ")"
        )

        self._byte_ids = [vocab[char] for char in char_to_byte]
        self._ranks = [{} for _ in range(len(self.spellings) + 1)]
        for rank, (left, right, _) in enumerate(self.merges):
            self._ranks[left][right] = rank << 32
        self._letters = np.frombuffer(b"".join(self.spellings), np.uint8)
        self._lengths = np.array([len(token_bytes) for token_bytes in self.spellings])
        self._starts = np.cumsum(self._lengths) - self._lengths

    def __missing__(self, piece: str) -> bytes:
        finalized, remainder = self.settle(piece.encode())
        packed = finalized + pack_ids(self.merge(remainder))
        if len(piece) <= _MAX_CACHED_PIECE_CHARS:
            trim_cache(self, _MAX_CACHED_PIECES)
            self[piece] = packed
        return packed

    def settle(self, data: bytes) -> tuple[bytes, bytes]:
        """Encode the stable prefix of a possibly incomplete piece, returning its packed ids and the remaining bytes."""
        start = 0
        finalized = []
        window = 8 * self.lookahead + 256
        while len(data) - start > window:
            stable_end = start + window - self.lookahead
            for token in self.merge(data[start : start + window]):
                if start + len(self.spellings[token]) > stable_end:
                    break
                start += len(self.spellings[token])
                finalized.append(token)
        return pack_ids(finalized) if finalized else b"", data[start:]

    def merge(self, data: bytes) -> list[int]:
        """Apply BPE merges in rank order, breaking ties from left to right."""
        ranks = self._ranks
        merges = self.merges
        token_bytes = self.spellings
        tokens = [*map(self._byte_ids.__getitem__, data), -1]
        prev_pos = list(range(-1, len(data)))
        heap = [
            rank | pos
            for pos in range(len(data))
            if (rank := ranks[tokens[pos]].get(tokens[pos + 1])) is not None
        ]
        heapify(heap)
        while heap:
            rank, pos = divmod(heappop(heap), 2**32)
            left, right, merged = merges[rank]
            if (
                tokens[pos] == left
                and tokens[right_pos := pos + len(token_bytes[left])] == right
            ):
                next_pos = right_pos + len(token_bytes[right])
                tokens[pos], tokens[right_pos], prev_pos[next_pos] = merged, -1, pos
                if (rank := ranks[merged].get(tokens[next_pos])) is not None:
                    heappush(heap, rank | pos)
                if (rank := ranks[tokens[prev_pos[pos]]].get(merged)) is not None:
                    heappush(heap, rank | prev_pos[pos])
        return [token for token in tokens if token >= 0]

    def spell(self, packed: bytes) -> bytes:
        """Decode packed token ids to bytes, skipping out-of-vocabulary ids."""
        ids = np.minimum(np.frombuffer(packed, "<u4"), len(self.spellings) - 1)
        return self._letters[
            concat_ranges(self._starts[ids], self._lengths[ids])
        ].tobytes()


def compute_lookahead_bound(
    merges: list[tuple[int, int, int]], token_bytes: list[bytes]
) -> int:
    """Return how many bytes must follow a token to guarantee that further input cannot change it or earlier tokens.

    Merges are processed in rank order. `bounds[t]` is the maximum distance from the start of the first unstable
    token to the end of the known input, if that token is t. A merge with t on the right also makes its left token
    unstable, and a merge with t on the left makes the merged token the first unstable one.
    """
    bounds, seen = [0] * len(token_bytes), set()
    for left, right, merged in merges:
        if merged in seen:
            raise ValueError(
                "a merge makes a token that an earlier merge has made or used"
            )
        seen.update((left, right, merged))
        bounds[merged] = bounds[left] = max(
            bounds[left], bounds[right] + len(token_bytes[left])
        )
    return max(bounds)


class StreamingEncoder:
    """Incrementally encode text in chunks of any size. The concatenated output is the packed ids of the full text."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._unmarked = ""
        self._unsplit = ""
        self._unmerged = b""

    @property
    def held(self) -> int:
        """Size of the buffered input: a possible special token prefix, pending pieces, and the lookahead."""
        return len(self._unmarked) + len(self._unsplit) + len(self._unmerged)

    def feed(self, chunk: str, last: bool = False) -> bytes:
        text = self._unmarked + chunk
        special_tokens = self._vocabulary.special
        packed = []
        stable_end = (
            len(text)
            if last
            else max(0, len(text) - max(map(len, special_tokens), default=1) + 1)
        )
        start = 0
        for match in self._vocabulary.marks.finditer(text) if special_tokens else ():
            if match.start() < stable_end:
                packed += self._split(text[start : match.start()], True), pack_ids(
                    [special_tokens[match[0]]]
                )
                start = match.end()
        packed.append(self._split(text[start:stable_end], last))
        self._unmarked = text[max(start, stable_end) :]
        return b"".join(packed)

    def _split(self, chunk: str, last: bool) -> bytes:
        vocabulary = self._vocabulary
        pieces = _pretokenize(self._unsplit + chunk)
        pending = []
        packed = []
        while pieces and not last and sum(map(len, pending)) < _LOOKAHEAD_CHARS:
            pending.insert(0, pieces.pop())
        if pieces and self._unmerged:
            finalized, remainder = vocabulary.settle(
                self._unmerged + pieces.pop(0).encode()
            )
            packed, self._unmerged = [
                finalized,
                pack_ids(vocabulary.merge(remainder)),
            ], b""
        packed.extend(map(vocabulary.__getitem__, pieces))
        if pending and len(pending[0]) > _PENDING_CHARS:
            prefix, pending[0] = (
                pending[0][:-_PENDING_CHARS],
                pending[0][-_PENDING_CHARS:],
            )
            finalized, self._unmerged = vocabulary.settle(
                self._unmerged + prefix.encode()
            )
            packed.append(finalized)
        self._unsplit = "".join(pending)
        return b"".join(packed)


class StreamingDecoder:
    """Incrementally decode packed ids in chunks of any size, buffering up to three bytes of an incomplete character.

    Invalid UTF-8 is replaced with U+FFFD.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self.unfinished = b""

    def feed(self, packed: bytes, last: bool = False) -> str:
        data = self.unfinished + self._vocabulary.spell(packed)
        text, consumed = codecs.utf_8_decode(data, "replace", last)
        self.unfinished = data[consumed:]
        return text


def _pretokenize(text: str) -> list[str]:
    """Split text into pieces, deferring to `tokenizers` for new characters that Unicode versions disagree on."""
    slow_path_chars = set(_SLOW_PATH_CHARS.findall(text))
    if any(unicodedata.category(char) == "Cn" for char in slow_path_chars):
        return [
            text[start:end]
            for _, (start, end) in ByteLevel(add_prefix_space=False).pre_tokenize_str(
                text
            )
        ]
    return (
        PRETOKENIZE_PATTERN if slow_path_chars else _FAST_PRETOKENIZE_PATTERN
    ).findall(text)


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    pretokenizer = spec["pre_tokenizer"] or {}
    flags = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    flags += [
        model.get("ignore_merges"),
        spec["normalizer"],
        pretokenizer.get("add_prefix_space"),
    ]
    flags += [
        token[name]
        for token in spec["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    ]
    if (
        model["type"] != "BPE"
        or pretokenizer.get("type") != "ByteLevel"
        or not pretokenizer["use_regex"]
        or any(flags)
    ):
        raise ValueError("only plain byte-level BPE tokenizers can be streamed")
