"""Synthetic test documents and the edge cases that every operator must handle."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "12 + 34",
    "﻿no break spaces\x1fhere\x85too \x00 nul",
    "😀 ünïcödé İß 漢字 é ́x",
    "same line\n\n \n \nsame line\nsame line \nsame line\r\n",
    "again " * 200,
    "x" * 300_000,
]

# Names that collide with the operators' internal columns.
CLASHING_COLUMNS = (
    "row",
    "host",
    "signals",
    "fingerprint",
    "place",
    "leaks",
    "spans",
    "body",
    "key",
    "size",
    "draw",
    "a.b",
)


def prose(
    seed: int,
    words: int = 80,
    syllables: str = "ba de fi go ku la me ni po ru sa te vi wo zu",
) -> str:
    """Generate pseudo-words that are unlikely to repeat. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(2, 4))) for _ in range(words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(
    spark: SparkSession, texts: Iterable[str | None], **columns: Iterable
) -> DataFrame:
    """Build a documents DataFrame with sequential IDs from 0, unless `doc_id` is given in `columns`."""
    texts = list(texts)
    columns = {"doc_id": range(len(texts)), "text": texts, **columns}
    return make_df(
        spark,
        DOCUMENT_SCHEMA,
        [dict(zip(columns, row)) for row in zip(*columns.values(), strict=True)],
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CLASHING_COLUMNS))


def collect_sorted(df: DataFrame, key: str = "doc_id") -> list:
    return sorted(df.collect(), key=lambda row: row[key])
