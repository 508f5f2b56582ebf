"""Split texts into passages and extract surface features and hashed words for each."""

from __future__ import annotations

import numpy as np

from spokeflow.llm.quality_rules import in_repeated_window
from spokeflow.llm.texts import BLOCK_BYTES, is_duplicated, word_hashes, word_spans

PASSAGE_WORDS = 64

# Unlisted ASCII bytes belong to class 0. The last class holds the bytes of multi-byte UTF-8 characters.
_BYTE_CLASSES = [
    b"aeiouy",
    b"bcdfghjklmnpqrstvwxz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t",
    b"\n\r",
    b".",
    b",;:",
    b"!?",
    b"\"'()[]-",
    b"#*$%&@^~=+_",
    b"|<>{}/\\",
    bytes(range(0x80, 0x100)),
]
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_BYTE_TO_CLASS = bytes(
    sum(
        class_id for class_id, members in enumerate(_BYTE_CLASSES, 1) if byte in members
    )
    for byte in range(256)
)
_LENGTH_BIN_EDGES = np.array([2, 3, 5, 8, 12, 20])

NUM_FEATURES = _NUM_BYTE_CLASSES + len(_LENGTH_BIN_EDGES) + 1 + 4

WORD_BUCKETS = 2**14

PASSAGE_DTYPE = np.dtype(
    [("features", np.float32, NUM_FEATURES), ("words", np.uint16, PASSAGE_WORDS)]
)


def extract_passages(text: bytes) -> np.ndarray:
    """Split the whole text evenly into passages of at most 64 words and return a `PASSAGE_DTYPE` record for each.

    `features` holds the square roots of these fractions: bytes in each class, words in each length bin, words
    duplicated within the passage, words equal to the previous word, words in a window repeated anywhere in the
    text, and passage length relative to `PASSAGE_WORDS`. `words` holds hash buckets, with bucket 0 as padding.
    A text with no words yields one passage.
    """
    starts, lengths = word_spans(text)
    byte_classes = np.frombuffer(text.translate(_BYTE_TO_CLASS), np.uint8)
    hashes = word_hashes(text, starts, lengths)
    n_passages = max(1, -(-len(hashes) // PASSAGE_WORDS))
    passage_ids = np.arange(len(hashes)) * n_passages // max(1, len(hashes))
    word_counts = np.bincount(passage_ids, minlength=n_passages)

    bounds = np.concatenate(
        [[0], starts[np.cumsum(word_counts)[:-1]], [len(byte_classes)]]
    )
    class_counts = np.zeros(n_passages * _NUM_BYTE_CLASSES)
    for start in range(0, len(byte_classes), BLOCK_BYTES):
        row_offsets = np.repeat(
            np.arange(n_passages) * _NUM_BYTE_CLASSES,
            np.diff(bounds.clip(start, start + BLOCK_BYTES)),
        )
        class_counts += np.bincount(
            row_offsets + byte_classes[start : start + BLOCK_BYTES],
            minlength=len(class_counts),
        )

    n_bins = len(_LENGTH_BIN_EDGES) + 1
    length_bins = np.searchsorted(_LENGTH_BIN_EDGES, lengths, "right")
    repetition_masks = (
        is_duplicated(hashes + passage_ids.view(np.uint64)),
        hashes == np.roll(hashes, 1),
        in_repeated_window(hashes),
    )
    word_feature_counts = np.column_stack(
        [
            np.bincount(
                passage_ids * n_bins + length_bins, minlength=n_passages * n_bins
            ).reshape(n_passages, n_bins),
            *(
                np.bincount(passage_ids[mask], minlength=n_passages)
                for mask in repetition_masks
            ),
        ]
    )
    fractions = [
        class_counts.reshape(n_passages, _NUM_BYTE_CLASSES)
        / np.maximum(np.diff(bounds), 1)[:, None],
        word_feature_counts / np.maximum(word_counts, 1)[:, None],
        word_counts[:, None] / PASSAGE_WORDS,
    ]
    passages = np.zeros(n_passages, PASSAGE_DTYPE)
    passages["features"] = np.sqrt(np.hstack(fractions))
    passages["words"][np.arange(PASSAGE_WORDS) < word_counts[:, None]] = (
        1 + hashes % np.uint64(WORD_BUCKETS - 1)
    )
    return passages
