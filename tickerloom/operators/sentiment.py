"""Rule-based sentiment scoring of short texts, implemented as native Spark expressions.

Follows the VADER rules of Hutto and Gilbert (ICWSM 2014). Each lexicon word contributes its valence, adjusted
for capitalization, the three preceding words and a contrastive "but". Punctuation adds emphasis to the
sum, which is then normalized to the range [-1, 1].
"""

from __future__ import annotations

import json
import zlib
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, from_json, lit, monotonically_increasing_id

from tickerloom.functions.binding import let
from tickerloom.functions.text import tokens_sql
from tickerloom.operators.joins import lookup_join
from tickerloom.operators.panel import require_columns, with_row_id
from tickerloom.settings import EPSILON
from tickerloom.sources.scratch import materialize

# Weights from the published VADER rules.
CAPITALS_BOOST = 0.733
MODIFIER_BOOST = 0.293
MODIFIER_DECAY = (1.0, 0.95, 0.9)
NEGATION_FACTOR = -0.74
BEFORE_CONTRAST, AFTER_CONTRAST = 0.5, 1.5
EXCLAMATION_BOOST, MAX_EXCLAMATIONS = 0.292, 4
QUESTION_BOOSTS = (0.0, 0.0, 0.36, 0.54, 0.96)
NORMALIZATION_ALPHA = 15

# Scores have four decimal places and are summed as scaled integers, so means do not depend on row order.
SCORE_SCALE = 10_000

# Maximum number of words and modifiers to inline in the query plan. Larger lexicons use a join.
MAX_INLINE_WORDS = 20_000

# Features of the whole ``text`` used by the rules. Each expression may reference earlier ones.
_TEXT_FEATURE_EXPRS = {
    "words": tokens_sql("text"),
    "lowered": "transform(words, word -> lower(word))",
    "contrast": "nullif(array_position(lowered, 'but'), 0) - 1",
    "has_lower_case": "upper(text) != text",
}

# Per-word expressions derived from the text features. ``place`` is the word's zero-based index.
_CAPS_EMPHASIS_SQL = "has_lower_case AND upper(words[place]) = words[place]"
_CLAUSE_FACTOR_SQL = f"CASE WHEN place < contrast THEN {BEFORE_CONTRAST}D WHEN place > contrast THEN {AFTER_CONTRAST}D ELSE 1D END"
_PRECEDING_WORD_EXPRS = [
    f"get(lowered, place - {distance})"
    for distance in range(1, len(MODIFIER_DECAY) + 1)
]
_EFFECT_COLUMNS = [
    f"effect_{distance}" for distance in range(1, len(MODIFIER_DECAY) + 1)
]


def _word_weight_sql(
    caps_emphasis: str, clause_factor: str, effects: Sequence[str]
) -> str:
    """Build SQL for a word's adjusted ``valence``, given the effects of the preceding words, nearest first."""
    boosts = [f"if({caps_emphasis}, {CAPITALS_BOOST}D, 0D)"] + [
        f"CASE {effect} WHEN 'boost' THEN 1 WHEN 'dampen' THEN -1 ELSE 0 END * {MODIFIER_BOOST * decay}D"
        for effect, decay in zip(effects, MODIFIER_DECAY, strict=True)
    ]
    negations = [
        f"if({effect} = 'negate', {NEGATION_FACTOR}D, 1D)" for effect in effects
    ]
    return f"(valence + sign(valence) * ({' + '.join(boosts)})) * {' * '.join(negations)} * {clause_factor}"


def _punctuation_emphasis_sql() -> str:
    """Build SQL for the magnitude that exclamation and question marks in ``text`` add to its valence sum."""
    exclamations, questions = (
        f"octet_length(text) - octet_length(replace(text, '{mark}'))" for mark in "!?"
    )
    question_boosts = ", ".join(f"{boost}D" for boost in QUESTION_BOOSTS)
    return (
        f"least({exclamations}, {MAX_EXCLAMATIONS}) * {EXCLAMATION_BOOST}D"
        f" + array({question_boosts})[least({questions}, {len(QUESTION_BOOSTS) - 1})]"
    )


def _scaled_score_sql(total: str, emphasis: str) -> str:
    """Build SQL for the scaled integer score of a text whose word weights sum to ``total``."""
    bindings = {
        "total": total,
        "stressed": f"if(abs(total) >= {EPSILON}, total + sign(total) * ({emphasis}), 0D)",
    }
    return let(
        bindings,
        f"bigint(rint({SCORE_SCALE} * (stressed / sqrt(stressed * stressed + {NORMALIZATION_ALPHA}))))",
    )


def _mean_score(scaled_sum_sql: str, texts_sql: str) -> Column:
    return expr(
        f"coalesce(try_divide({scaled_sum_sql}, array_size({texts_sql}) * {SCORE_SCALE}D), 0D)"
    )


class Lexicon(ABC):
    """Sentiment scorer for text columns. Null and blank texts score 0."""

    @staticmethod
    def of(
        words: DataFrame, modifiers: DataFrame, max_inline_words: int = MAX_INLINE_WORDS
    ) -> Lexicon:
        """Create a scorer from ``(token, valence)`` and ``(token, effect)`` tables, inlining them if small enough."""
        entries = words.select("token", "valence").unionByName(
            modifiers.select("token", "effect"), allowMissingColumns=True
        )
        head = entries.coalesce(1).take(max_inline_words + 1)
        if len(head) > max_inline_words:
            return JoinedLexicon(words, modifiers)
        return InlineLexicon(
            {entry.token: entry.valence for entry in head if entry.valence is not None},
            {entry.token: entry.effect for entry in head if entry.effect is not None},
        )

    def score(self, df: DataFrame, text_column: str, score_column: str) -> DataFrame:
        """Add the sentiment score of ``text_column`` as ``score_column``."""
        require_columns(df, [text_column], "The table to score")
        return self._with_mean(df, f"array(string(`{text_column}`))", score_column)

    def mean_score(
        self, df: DataFrame, array_column: str, score_column: str
    ) -> DataFrame:
        """Add the mean sentiment score of the texts in ``array_column``, or 0 for an empty array."""
        require_columns(df, [array_column], "The table to score")
        return self._with_mean(df, f"`{array_column}`", score_column)

    @abstractmethod
    def _with_mean(self, df: DataFrame, texts_sql: str, score_column: str) -> DataFrame:
        """Add the mean score of the texts in the SQL array expression ``texts_sql``."""


def _build_hash_table(entries: Mapping[str, object], value_type: str) -> Column:
    """Build a literal hash table for :func:`_hash_lookup_sql`, bucketed because Spark scans maps linearly."""
    buckets = [{} for _ in range(len(entries) // 2 + 1)]
    for token, value in entries.items():
        buckets[zlib.crc32(token.encode()) % len(buckets)][token] = value
    return from_json(lit(json.dumps(buckets)), f"array<map<string, {value_type}>>")


def _hash_lookup_sql(words: str, table: str) -> str:
    """Build SQL that looks up each word of an array in a hash table, returning null for missing keys."""
    return f"transform({words}, word -> try_element_at({table}[int(crc32(word) % size({table}))], word))"


def _inline_score_sql() -> str:
    """Build SQL for the scaled score of ``text`` using the ``_valences`` and ``_effects`` hash tables."""
    effects = _hash_lookup_sql(f"array({', '.join(_PRECEDING_WORD_EXPRS)})", "_effects")
    weight = _word_weight_sql(
        _CAPS_EMPHASIS_SQL,
        _CLAUSE_FACTOR_SQL,
        [f"effects[{index}]" for index in range(len(_PRECEDING_WORD_EXPRS))],
    )
    weights = f"""
        transform({_hash_lookup_sql("lowered", "_valences")},
                  (valence, place) -> if(valence IS NULL, 0D, {let({"effects": effects}, weight)}))"""
    return _scaled_score_sql(
        let(
            _TEXT_FEATURE_EXPRS,
            f"aggregate({weights}, 0D, (so_far, weight) -> so_far + weight)",
        ),
        _punctuation_emphasis_sql(),
    )


class InlineLexicon(Lexicon):
    """Scorer for size-limited lexicons that runs in a single projection, with no join or shuffle."""

    def __init__(self, valences: Mapping[str, float], effects: Mapping[str, str]):
        self._tables = {
            "_valences": _build_hash_table(valences, "double"),
            "_effects": _build_hash_table(effects, "string"),
        }

    def _with_mean(self, df: DataFrame, texts_sql: str, score_column: str) -> DataFrame:
        scaled_sum_sql = f"aggregate({texts_sql}, 0L, (points, text) -> points + {_inline_score_sql()})"
        return (
            df.withColumns(self._tables)
            .withColumn(score_column, _mean_score(scaled_sum_sql, texts_sql))
            .drop(*self._tables)
        )


def _match_lexicon_words(
    texts: DataFrame, words: DataFrame, modifiers: DataFrame
) -> DataFrame:
    """Return one row per lexicon match in ``text`` with its weight adjustments, preserving the other columns."""
    passthrough_columns = [column for column in texts.columns if column != "text"]
    for name, sql in _TEXT_FEATURE_EXPRS.items():
        texts = texts.withColumn(name, expr(sql))
    tokens = texts.selectExpr(
        "*", "posexplode_outer(lowered) AS (place, token)"
    ).selectExpr(
        *passthrough_columns,
        "token",
        f"{_CAPS_EMPHASIS_SQL} AS shouted",
        f"{_CLAUSE_FACTOR_SQL} AS clause_factor",
        *(
            f"{word} AS word_of_{effect}"
            for word, effect in zip(_PRECEDING_WORD_EXPRS, _EFFECT_COLUMNS, strict=True)
        ),
    )
    matches = lookup_join(tokens, words.select("token", "valence"), "token")
    for effect in _EFFECT_COLUMNS:
        lookup = modifiers.selectExpr(
            f"token AS word_of_{effect}", f"effect AS {effect}"
        )
        matches = lookup_join(matches, lookup, f"word_of_{effect}", "left")
    return matches


class JoinedLexicon(Lexicon):
    """Scorer that joins tokens to the lexicon tables, supporting lexicons of any size."""

    def __init__(self, words: DataFrame, modifiers: DataFrame):
        self._words = words
        self._modifiers = modifiers

    def _with_mean(self, df: DataFrame, texts_sql: str, score_column: str) -> DataFrame:
        # Materialize so both sides of the final join see the same IDs even if a task is retried.
        df_with_ids = materialize(
            df.withColumn("_row", monotonically_increasing_id()), "texts"
        )
        texts = df_with_ids.selectExpr(
            "_row", f"posexplode({texts_sql}) AS (item, text)"
        )
        scaled_sums = (
            _match_lexicon_words(
                texts.withColumn("emphasis", expr(_punctuation_emphasis_sql())),
                self._words,
                self._modifiers,
            )
            .groupBy("_row", "item", "emphasis")
            .agg(
                expr(
                    f"sum({_word_weight_sql('shouted', 'clause_factor', _EFFECT_COLUMNS)}) AS weight"
                )
            )
            .groupBy("_row")
            .agg(expr(f"sum({_scaled_score_sql('weight', 'emphasis')}) AS _points"))
        )
        scored = df_with_ids.join(scaled_sums, "_row", "left").withColumn(
            score_column, _mean_score("_points", texts_sql)
        )
        return scored.drop("_row", "_points")


def summarize_lexicon_usage(
    news: DataFrame, words: DataFrame, modifiers: DataFrame
) -> DataFrame:
    """Count headline matches, negated matches, distinct rows and distinct tickers for each lexicon word."""
    texts = with_row_id(news).selectExpr("row_id", "ticker", "headline AS text")
    is_negated = f"'negate' IN ({', '.join(_EFFECT_COLUMNS)})"
    sum_exprs = [expr(f"sum({name}) AS {name}") for name in ("hits", "negated_hits")]
    # Pre-aggregate at each level to avoid skew from frequent words or high-volume tickers.
    usage = (
        _match_lexicon_words(texts, words, modifiers)
        .groupBy("token", "ticker", "row_id")
        .agg(expr("count(*) AS hits"), expr(f"count_if({is_negated}) AS negated_hits"))
        .groupBy("token", "ticker")
        .agg(*sum_exprs, expr("count(*) AS n_rows"))
        .groupBy("token")
        .agg(
            *sum_exprs,
            expr("sum(n_rows) AS n_rows"),
            expr("count(ticker) AS n_tickers"),
        )
    )
    return words.join(usage, "token", "left").fillna(
        0, ["hits", "negated_hits", "n_rows", "n_tickers"]
    )
