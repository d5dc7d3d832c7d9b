"""Small test corpora. All prose, junk text and insults are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tickerloom.sources.tables import create_local_dataframe

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

# Names that collide with the operators' intermediate columns.
CONFLICTING_COLUMN_NAMES = [
    *(
        "row",
        "rank",
        "hash",
        "content",
        "key",
        "size",
        "digest",
        "draw",
        "group",
        "score",
        "label",
        "copies",
    ),
    *(
        "source_key",
        "whole",
        "cutoff",
        "component",
        "kept_id",
        "n_tokens",
        "place",
        "origin",
        "with.dot",
    ),
]

_SYLLABLES = {
    "en": ["th", "er", "on", "an", "ing", "sh", "wh", "ea"],
    "de": ["sch", "ei", "ung", "ü", "ch", "keit", "ß", "pf"],
    "el": ["το", "και", "να", "ος", "μα", "ει", "πο", "λη"],
}


def prose(seed: int, words: int, lang: str = "en") -> str:
    """Generate text from random syllables. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(words)
    )


# Covers nulls in every column, empty and very long texts, a duplicate row, and one id with two different texts.
EDGE_CASE_ROWS = [
    (1, prose(1, 40), "en", "a"),
    (1, prose(1, 40), "en", "a"),
    (2, prose(1, 40), "en", "b"),
    (3, None, None, None),
    (4, "", "en", "a"),
    (5, " \t\r\n", "en", ""),
    (6, prose(6, 60_000), "en", "b"),
    (7, prose(7, 30, "de"), "de", None),
    (7, prose(8, 30, "de"), "de", "a"),
    (None, prose(9, 30), "en", "a"),
    (None, None, None, None),
    (-(1 << 63), "one", None, "b"),
    ((1 << 63) - 1, "12 \x00 😀 <|endoftext|>", "en", "b"),
]


def make_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` tuples with optional ``lang`` and ``source``."""
    padded = [(*row, None, None)[:4] for row in rows]
    return create_local_dataframe(
        spark,
        [(*row, None if row[1] is None else len(row[1])) for row in padded],
        SCHEMA,
    )


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build a multi-partition edge-case DataFrame with conflicting column names and a non-comparable map column."""
    extra_cols = [lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    return (
        make_documents(spark, EDGE_CASE_ROWS)
        .repartition(3)
        .select("*", *extra_cols, expr("map('k', 1) AS tags"))
    )


def multisets_equal(left: list, right: list) -> bool:
    """Return whether two lists contain the same items with the same counts, ignoring order."""
    return sorted(map(repr, left)) == sorted(map(repr, right))
