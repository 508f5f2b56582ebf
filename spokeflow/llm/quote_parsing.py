"""Parse a message into unquoted text and blocks of `>`-prefixed lines, and hash the passages of both.

A line's quote level is its number of leading `>` markers. Case and whitespace are normalized before hashing,
so re-wrapping a quote does not change its hash.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import xxhash

MIN_SENTENCE_CHARS = 16

# Number of deeper quote levels included in the hash of a full-context passage.
FULL_CONTEXT = 2

# Sentinel block index that represents all of a message's blocks combined.
ALL_BLOCKS = -1

_QUOTE_PREFIX = re.compile(r"[ \t]{0,3}(?:>[ \t]*)+")
# Attribution lines that mail clients insert before a quote, in English, French, German and Spanish.
_ATTRIBUTION = re.compile(
    r".{0,200}\b(?:wrote|writes|a écrit|schrieb|escribió)\b.{0,100}:\s*"
)
_SENTENCE_END = re.compile(r"(?<=[.!?]) ")


class MessagePart(NamedTuple):
    """Consecutive lines of a message. If `block` is set, they count as a quote when that block matches an original."""

    block: int | None
    text: str


class Passage(NamedTuple):
    """Hash of a fraction `weight` of a quote level, plus `context` deeper levels. Level 0 has no block."""

    passage: int
    level: int
    weight: float
    context: int
    block: int | None = None
    attributed: bool = False


PARSED_SCHEMA = (
    "parts array<struct<block: int, text: string>>, passages array<struct<"
    "passage: long, level: int, weight: float, context: int, block: int, attributed: boolean>>"
)


def split_quote_levels(text: str) -> dict[int, list[str]]:
    """Group runs of consecutive lines by quote level, stripping the markers. Level 0 is the unquoted text.

    An attribution line such as "Ann wrote:" is treated as part of the following quote and dropped.
    """
    runs: list[tuple[int, list[str]]] = []
    for line in text.split("\n"):
        prefix = _QUOTE_PREFIX.match(line)
        level, line = (
            (prefix[0].count(">"), line[prefix.end() :]) if prefix else (0, line)
        )
        if not runs or runs[-1][0] != level:
            runs.append((level, []))
        runs[-1][1].append(line)
    levels = defaultdict(list)
    for (level, lines), (next_level, _) in zip(runs, [*runs[1:], (0, [])]):
        run = "\n".join(lines).rstrip()
        if run := _strip_attribution(run) if next_level > level else run:
            levels[level].append(run.lstrip("\r\n"))
    return levels


def parse_message(text: str) -> tuple[list[MessagePart], list[Passage]]:
    """Return the parts that may be the message's own text, in order, and its authored and quoted passages.

    Attributed blocks are always quotes and blank blocks have no content, so both are excluded from the parts.
    """
    message_levels = _normalize_levels(text)
    parts, passages, n_blocks = [], list(_extract_passages(message_levels, 0)), 0
    for has_quote_prefix, lines in groupby(
        text.split("\n"), lambda line: bool(_QUOTE_PREFIX.match(line))
    ):
        lines = "\n".join(lines)
        if not has_quote_prefix:
            parts.append(MessagePart(None, lines))
            continue
        preceding_text = parts.pop().text if parts else ""
        attributed, levels = _strip_attribution(
            preceding_text
        ) != preceding_text, _normalize_levels(lines)
        parts.append(MessagePart(None, _strip_attribution(preceding_text)))
        if levels and not attributed:
            parts.append(MessagePart(n_blocks, lines))
        for level in {1, *levels} if levels or attributed else ():
            passages += [
                Passage(*passage[:4], n_blocks, attributed)
                for passage in _extract_passages(levels, level)
            ]
        n_blocks += 1
    if n_blocks > 1 and 1 in message_levels:
        combined_hash = _hash_passage(" ".join(message_levels[1]))
        if all(passage.passage != combined_hash for passage in passages):
            passages.append(Passage(combined_hash, 1, 1.0, 0, ALL_BLOCKS))
    return parts, passages


def _strip_attribution(text: str) -> str:
    before, _, last_line = text.rstrip().rpartition("\n")
    return before.rstrip() if _ATTRIBUTION.fullmatch(last_line) else text


def _normalize_levels(text: str) -> dict[int, list[str]]:
    return {
        level: [" ".join(run.casefold().split()) for run in runs]
        for level, runs in split_quote_levels(text).items()
    }


def _extract_passages(levels: dict[int, list[str]], level: int) -> Iterator[Passage]:
    """Yield a level's full text and longer sentences, then the full text (even if empty) with increasing context."""
    runs = levels.get(level, [])
    full_text = " ".join(runs)
    sentences = {
        part
        for run in runs
        for part in _SENTENCE_END.split(run)
        if len(part) >= MIN_SENTENCE_CHARS
    }
    yield from (
        Passage(_hash_passage(part), level, len(part) / len(full_text), 0)
        for part in sorted(sentences | {full_text})
        if part
    )
    for context in range(1, FULL_CONTEXT + 1):
        # Sort so that order is ignored: a reply may place its quote above or below its own `>`-prefixed lines.
        full_text += "\n" + " ".join(sorted(levels.get(level + context, [])))
        if (
            full_text.strip()
            or context == FULL_CONTEXT
            and not any(other_level > level for other_level in levels)
        ):
            yield Passage(_hash_passage(full_text), level, 1.0, context)


def _hash_passage(passage: str) -> int:
    return xxhash.xxh3_64_intdigest(passage.encode()) - 2**63
