"""Small test corpora. All texts are synthetic, including the junk text and malformed characters."""

from __future__ import annotations

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = {
    "aa": ["ka", "ri", "to", "mi", "na", "su", "ke", "yo", "wa", "ta"],
    "bb": ["sch", "ung", "ber", "ei", "lich", "ö", "pf", "en", "heit", "ge"],
    "cc": ["ло", "ва", "ст", "ни", "ко", "ра", "ый", "же", "пр", "до"],
}

# Two words constructed to collide under the fast hash function.
HASH_COLLISION_PAIR = ("vljpwiakzzyzwzzz", "hufpilgihicnskin")

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Names that could conflict with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "score",
    "size",
    "label",
    "rank",
    "row",
    "id",
    "copies",
    "fingerprint",
    "block",
    "draw",
    "with.dot",
]
CONFLICTING_COLUMNS += [
    "hash",
    "part",
    "mask",
    "node",
    "group",
    "digest",
    "shard",
    "count",
    "with`tick",
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_prose(rng: random.Random, words: int, lang: str = "aa") -> str:
    tokens = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)
    ]
    return (
        "".join(
            token + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for token in tokens
        )
        .strip()
        .capitalize()
    )


def generate_junk(rng: random.Random, words: int) -> str:
    return " ".join(
        word + rng.choice(["###", "$$$", " |"])
        for word in generate_prose(rng, words).split()
    )


def make_clean_rows(
    count: int, seed: int = 0, words: tuple[int, int] = (25, 200)
) -> list[tuple]:
    rng = random.Random(seed)
    languages = list(SYLLABLES)
    return [
        (
            doc_id,
            generate_prose(rng, rng.randint(*words), languages[doc_id % 3]),
            languages[doc_id % 3],
            f"s{doc_id % 4}",
        )
        for doc_id in range(count)
    ]


def make_edge_case_rows(first_id: int = 10_000) -> list[tuple]:
    """Build rows with null, empty, blank, very short and unusual texts, plus one longer than a block."""
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "12 345 ?!",
        "One",
        "two WORDS",
        " ".join(f"{word} 1 2 3 4 5 6 7" for word in HASH_COLLISION_PAIR),
        "no break here\x1c\x85 J̌ İ ΣΑΣ 😀😀 漢字かな \x00 é",
        "It's  they'll<|endoftext|> <|ENDOFTEXT|>x'<|startoftext|>\r\n\r\n  1,5.",
        "same line\nsame line\n\n\nsame line\r\n  \nother",
        generate_prose(random.Random(9), 220_000),
    ]
    return [(first_id + index, text, None, None) for index, text in enumerate(texts)]


def make_mixed_rows() -> list[tuple]:
    """Build a mix of prose, junk, uppercase text, exact and near duplicates, and edge cases."""
    rng = random.Random(4)
    clean_rows = make_clean_rows(120)
    texts = [generate_junk(rng, 60) for _ in range(30)] + [
        row[1].upper() for row in clean_rows[:6]
    ]
    texts += [row[1] + suffix for row in clean_rows[6:20] for suffix in ("", " more")]
    return (
        clean_rows
        + [(500 + index, text, None, "s1") for index, text in enumerate(texts)]
        + make_edge_case_rows()
    )


def make_document_table(rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from `rows`, with extra columns to expose name conflicts in operators."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array([name] * len(rows), pa.string()))
    return table


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(make_document_table(rows)).repartition(3)


def make_labels(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "doc_id long, quality int")


def collect_by_id(df: DataFrame) -> dict:
    return {row["doc_id"]: row for row in df.toArrow().to_pylist()}
