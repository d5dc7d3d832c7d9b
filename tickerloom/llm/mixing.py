"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

Sizes are word counts. The integer part of a source's target divided by its size is the number of full copies of
each of its documents. The remainder is filled by a fixed-size sample. Each document has an inclusion probability
``p``, proportional to its preference, and a uniform random value ``u``. Documents are ranked by
``odds(u) / odds(p)`` and selected in that order until the target is met to within half a document.

A null source is treated as its own source and sorts last. Null text has zero words, and documents with zero words
receive only the full copies. ``u`` is a hash of the ID and text, so it is deterministic and supports null IDs. Rows
with the same ID and text tie in rank; at the cutoff, only as many as fit are sampled. Empty input yields an empty mix.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    log1p,
    monotonically_increasing_id,
    regexp_count,
    sha2,
    unhex,
    when,
)

from tickerloom.llm.rows import document_id, unpack_rows, pack_row
from tickerloom.llm.staging import stage, uniform
from tickerloom.llm.tasks import normalized_text
from tickerloom.llm.words import WORD_PATTERN
from tickerloom.operators.joins import lookup_join
from tickerloom.operators.panel import with_position

# Absorbs floating-point error: a copy count this close below an integer is rounded up.
_ROUNDING_TOLERANCE = 1e-12


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Column:
    """Return an expression that maps source names to weights, using ``default`` for unlisted sources."""
    cases = [
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return coalesce(*cases, lit(float(default)))


def cyclic_weights(weights: Sequence[float]) -> Column:
    """Return an expression that assigns weights round-robin to sources in code point order."""
    return get(
        lit([float(weight) for weight in weights]),
        (col("position") % len(weights)).cast("int"),
    )


@dataclass(frozen=True)
class MixSettings:
    """Configuration for a corpus mix.

    ``weights`` is an expression over ``source`` (the name), ``position`` (the index among the sorted sources) and
    ``source_size``. A budget of ``share`` times the corpus word count is allocated by weight, with each source
    capped at ``max_copies`` times its size. ``preference`` maps a document's size to its relative probability of
    an extra copy; the default slightly favours longer documents.
    """

    weights: Column
    share: float = 1.0
    max_copies: int = 2
    preference: Callable[[Column], Column] = log1p
    seed: int = 0

    def __post_init__(self):
        if not 0 <= self.share < math.inf or self.max_copies < 1:
            raise ValueError(
                "A mix needs a finite share of at least 0 and max_copies of at least 1"
            )


class CorpusMix:
    """A sampling plan for a corpus, computed from document sizes alone and applied without shuffling the text."""

    def __init__(self, docs: DataFrame, settings: MixSettings):
        self._docs, self._recipe = docs, settings
        self._measured = stage(_measure_documents(docs, settings), "sizes")
        quotas = stage(_compute_quotas(self._measured, settings), "quotas")
        cutoffs = _compute_cutoffs(_with_pareto_rank(self._measured, quotas))
        self._plan = stage(quotas.join(cutoffs, "source_key", "left"), "mix-plan")

    def report(self) -> DataFrame:
        """Return each row's ``size``, ``copies`` and words ``taken``, along with its source's size and ``target``."""
        return self._with_copies(self._measured).selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * copies AS taken",
            "copies",
            "source",
        )

    def rows(self) -> DataFrame:
        """Return the mixed corpus, repeating each input row by its copy count and preserving all columns."""
        with_copies = self._with_copies(
            _measure_documents(self._docs, self._recipe, pack_row())
        )
        return unpack_rows(
            with_copies.select("row", explode(array_repeat(lit(0), "copies")))
        )

    def _with_copies(self, doc_stats: DataFrame) -> DataFrame:
        ranked = _with_pareto_rank(doc_stats, self._plan).withColumn(
            "sampled", expr("rank <= cutoff")
        )
        if not self._plan.filter("tied_taken < tied").isEmpty():
            ranked = _break_ties(ranked)
        return ranked.withColumn("copies", expr("whole + if(sampled, 1, 0)"))


def _measure_documents(
    docs: DataFrame, settings: MixSettings, *extra_columns: Column
) -> DataFrame:
    source = col("source").cast("string")
    stats = docs.select(
        document_id(),
        source.alias("source"),
        unhex(coalesce(sha2(source, 256), lit(""))).alias("source_key"),
        regexp_count(normalized_text(), lit(WORD_PATTERN)).cast("long").alias("size"),
        uniform(settings.seed, document_id(), normalized_text()).alias("draw"),
        *extra_columns,
    )
    return stats.withColumn(
        "preference",
        greatest(settings.preference(col("size")).cast("double"), lit(0.0)),
    )


def _compute_quotas(doc_stats: DataFrame, settings: MixSettings) -> DataFrame:
    """Compute each source's target, number of full copies (``whole``) and remaining words to sample (``rest``)."""
    sources = doc_stats.groupBy("source_key", "source").agg(
        F.sum("size").alias("source_size"),
        count("*").alias("n_rows"),
        # Sum as decimals so the result does not depend on aggregation order.
        expr(
            "double(sum(CAST(size * preference AS DECIMAL(28, 6)))) AS preferred_size"
        ),
    )
    sources = with_position(
        sources, [col("source").asc_nulls_last()], "position"
    ).withColumns(
        {
            "weight": greatest(settings.weights, lit(0.0)),
            "cap": col("source_size") * settings.max_copies,
        }
    )
    target = least(
        col("cap").cast("double"),
        col("weight") * _words_per_weight(sources, settings.share),
    )
    return sources.withColumn("target", target).selectExpr(
        "source_key",
        "source_size",
        "target",
        f"int(coalesce(floor(try_divide(target, source_size) + {_ROUNDING_TOLERANCE}), 0)) AS whole",
        "greatest(target - whole * source_size, 0) AS rest",
        "coalesce(try_divide(rest, preferred_size), 0) AS chance_per_preference",
        "ceil(sqrt(n_rows)) AS n_bins",
    )


def _words_per_weight(sources: DataFrame, share: float) -> float:
    """Compute words per unit of weight by water-filling, iteratively reallocating the excess of capped sources."""
    level, prev_n_capped = 0.0, -1
    while True:
        is_capped = col("cap") <= col("weight") * level
        n_capped, total_words, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size"),
            F.sum(when(is_capped, col("cap"))),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return level
        level = (share * total_words - (capped_words or 0)) / uncapped_weight
        prev_n_capped = n_capped


def _with_pareto_rank(doc_stats: DataFrame, quotas: DataFrame) -> DataFrame:
    """Add the Pareto rank ``q / (1 + q)``, where ``q = odds(u) / odds(p)``. It is 0 for ``p = 1``, 1 for ``p = 0``."""
    return lookup_join(doc_stats, quotas, "source_key").selectExpr(
        "*",
        "least(preference * chance_per_preference, 1) AS inclusion",
        "draw * (1 - inclusion) / (draw * (1 - inclusion) + inclusion * (1 - draw)) AS rank",
    )


def _compute_cutoffs(ranked: DataFrame) -> DataFrame:
    """Compute each source's cutoff rank, the number of rows ``tied`` at that rank, and how many of them to sample.

    To avoid sorting an entire source in one task, a histogram with ``sqrt(n_rows)`` bins locates the bin that
    contains the cutoff, and only that bin's rows are sorted.
    """
    binned = ranked.filter("rest > 0 AND size > 0 AND rank < 1").withColumn(
        "bin", expr("floor(rank * n_bins)")
    )
    histogram = binned.groupBy("source_key", "rest", "bin").agg(
        expr("sum(size) AS words"), expr("max(rank) AS rank")
    )
    histogram = stage(_with_preceding_word_count(histogram), "rank-histogram")
    boundary_bins = histogram.filter(
        "before <= rest AND before + words > rest"
    ).selectExpr("source_key", "bin", "before AS before_bin")
    boundary_rows = lookup_join(binned, boundary_bins, ["source_key", "bin"])
    ties = boundary_rows.groupBy("source_key", "rest", "before_bin", "rank").agg(
        expr("sum(size) AS words"), expr("count(*) AS tied")
    )
    taken_sql = "least(floor((rest - before_bin - before) * tied / words + 0.5), tied) AS tied_taken"
    sampled = (
        _with_preceding_word_count(ties)
        .selectExpr("source_key", "rank", "tied", taken_sql)
        .filter("tied_taken > 0")
    )
    fully_sampled_bins = histogram.filter("before + words <= rest").select(
        "source_key", "rank"
    )
    cutoff = expr("max(struct(rank AS cutoff, tied, tied_taken)) AS last")
    ranks = sampled.unionByName(fully_sampled_bins, allowMissingColumns=True)
    return ranks.groupBy("source_key").agg(cutoff).select("source_key", "last.*")


def _break_ties(df: DataFrame) -> DataFrame:
    """Sample only ``tied_taken`` of the duplicate rows at each cutoff, using distributed row numbering."""
    needs_tiebreak = expr("(rank = cutoff AND tied_taken < tied) IS TRUE")
    # Materialize the generated IDs so they are stable across task retries.
    duplicates = stage(
        df.filter(needs_tiebreak).withColumn("origin", monotonically_increasing_id()),
        "tied-rows",
    )
    # Row numbers are consecutive within a source, so each remainder occurs exactly once.
    numbered = with_position(duplicates, ["source_key", "origin"], "place")
    resolved = numbered.withColumn("sampled", expr("place % tied < tied_taken"))
    return df.filter(~needs_tiebreak).unionByName(resolved.select(df.columns))


def _with_preceding_word_count(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "before",
        expr("sum(words) OVER (PARTITION BY source_key ORDER BY rank) - words"),
    )
