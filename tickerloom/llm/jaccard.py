"""Exact Jaccard self-join on word shingles, with near-duplicate grouping by connected components.

1. Collapse documents with identical shingle sets into an equivalence class, represented by its smallest id.
2. Count shingles across the corpus and prune sets with too many unique shingles to match any other set.
3. Index the remaining sets by their token-combination prefixes.
4. Treat sets that share a signature as candidates, and verify them by their intersection size.

Near-duplicate groups are never expanded into all pairs. Bucket members are first compared with a single hub, and
then only with members of other components, so every edge that could change a component is still tested.
Shingles are compared by 64-bit hash.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tickerloom.llm.components import (
    with_component,
    connected_components,
    merge_components,
)
from tickerloom.llm.prefixes import PrefixFilterScheme
from tickerloom.llm.ragged import Ragged, to_contiguous_array
from tickerloom.llm.rows import document_id, unpack_rows, pack_row
from tickerloom.llm.shingles import hash_bucket, set_profiles, shared_shingles
from tickerloom.llm.staging import stage
from tickerloom.llm.tasks import normalized_text
from tickerloom.operators.joins import lookup_join

# Stop hub passes once at most this many pairs remain per index entry, or a pass eliminates too few pairs.
_PAIRS_PER_ENTRY = 8
_MIN_PROGRESS = 0.25

# Large buckets are salted to keep the members and candidate pairs per salt within these limits.
_MEMBERS_PER_SALT = 100_000
_PAIRS_PER_SALT = 2_000_000

_SET_SCHEMA = "key bigint, doc_id bigint, size bigint, shingles binary, signatures array<bigint>, reaches array<bigint>"


@dataclass(frozen=True)
class JaccardSettings:
    """Join settings: ``width`` is the number of words per shingle and ``threshold`` the minimum similarity to match.

    The other settings affect performance only. ``class_counts`` sets the frequency cutoffs for indexing shingles
    in pairs, triples and so on, and ``bucket_size`` sets how many shingles a task processes at once.
    """

    width: int = 5
    threshold: float = 0.8
    class_counts: tuple[int, ...] = (32, 1024)
    bucket_size: int = 1 << 20

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A Jaccard join needs a width of at least 1 and a threshold above 0, up to 1"
            )

    @property
    def scheme(self) -> PrefixFilterScheme:
        """The prefix filter scheme for these settings. The threshold is a fraction so that comparisons are exact."""
        return PrefixFilterScheme(
            Fraction(self.threshold).limit_denominator(1_000_000), self.class_counts
        )


class JaccardJoin:
    """Similarity index over a corpus, used to find near-duplicate groups or similar pairs.

    Texts that are null or have no words have an empty shingle set and never match. Rows with a null id cannot be
    referenced, so they never match either. Rows that share an id are treated as one document, which matches anything
    that any of their texts matches. Empty input produces empty results.
    """

    def __init__(self, docs: DataFrame, settings: JaccardSettings = JaccardSettings()):
        self._docs, self._scheme = docs, settings.scheme
        texts = _assign_text_keys(docs)
        self._profiles = stage(set_profiles(texts, settings.width), "set-profiles")
        self._linkable = self._profiles.filter("doc_id IS NOT NULL AND size > 0")
        classes = self._linkable.groupBy("digest", "size").agg(
            F.min("doc_id").alias("doc_id"),
            min_by("key", "doc_id").alias("key"),
            count("*").alias("copies"),
        )
        self._classes = stage(classes, "set-classes")
        self._sets = stage(
            _build_set_index(
                texts.filter("doc_id IS NOT NULL"), self._classes, settings
            ),
            "sets",
        )

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its component) for every row."""
        rows = self._profiles.selectExpr("doc_id", "size AS n_shingles")
        return with_component(rows, "doc_id", self._components(), "component_id")

    def one_per_group(self) -> DataFrame:
        """Drop near-duplicates, returning the input rows with the smallest id in each group, with all columns."""
        duplicates = self._components().toDF("doc_id", "kept_id")
        rows = lookup_join(
            self._docs.select(document_id(), pack_row()), duplicates, "doc_id", "left"
        )
        return unpack_rows(rows.filter("kept_id IS NULL"))

    def members(self) -> DataFrame:
        """Return the ``doc_id`` and representative ``class_id`` of each row whose shingle set has a duplicate."""
        duplicates = self._classes.filter("copies > 1").selectExpr(
            "digest", "doc_id AS class_id"
        )
        return lookup_join(
            self._linkable.select("digest", "doc_id"), duplicates, "digest"
        ).select("doc_id", "class_id")

    def pairs(self) -> DataFrame:
        """Return every matching pair of classes as ``left_id``, ``right_id`` and ``similarity``.

        Unlike :meth:`groups`, the output grows quadratically with the size of a near-duplicate group.
        """
        entries = self._entries().withColumn("component", col("doc_id"))
        members = _get_bucket_members(
            entries, stage(_find_active_buckets(entries), "buckets")
        )
        return self._verified(
            _generate_candidate_pairs(members, lit(True), col("n_members"))
        )

    def _entries(self) -> DataFrame:
        explode_expr = "inline(arrays_zip(signatures, reaches)) AS (signature, reach)"
        return self._sets.selectExpr("key", "doc_id", "size", explode_expr)

    def _components(self) -> DataFrame:
        components = connected_components(self.members())
        entries = self._entries()
        pair_limit, prev_pairs = None, math.inf
        while True:
            entries = with_component(entries, "doc_id", components, "component")
            buckets = stage(_find_active_buckets(entries), "buckets")
            n_entries, n_pairs = buckets.selectExpr(
                "sum(n_members)", "sum(double(n_members) * n_outside)"
            ).first()
            if not n_pairs:
                return components
            members = stage(_get_bucket_members(entries, buckets), "members")
            last_pass = pair_limit is not None and (
                n_pairs <= pair_limit or n_pairs > (1 - _MIN_PROGRESS) * prev_pairs
            )
            if last_pass:
                candidates = _generate_candidate_pairs(
                    members, expr("component != largest"), col("n_outside")
                )
            else:
                candidates = _generate_candidate_pairs(
                    members, expr("key = hub"), lit(1)
                )
            components = merge_components(
                components, self._verified(candidates).drop("similarity")
            )
            if last_pass:
                return components
            entries = members.filter("key != hub AND n_members > 2").select(
                self._entries().columns
            )
            pair_limit = pair_limit or _PAIRS_PER_ENTRY * n_entries
            prev_pairs = n_pairs

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Return the candidate pairs that meet the similarity threshold, identified by component id."""
        pairs = stage(candidates, "candidates")
        for side in ("left", "right"):
            sets = self._sets.selectExpr(
                f"key AS {side}_key",
                f"size AS {side}_size",
                f"shingles AS {side}_shingles",
            )
            pairs = pairs.join(sets, f"{side}_key")
        # Marked nondeterministic only to prevent pushdown of the filter below, which would evaluate the UDF twice.
        overlap = arrow_udf(_intersection_sizes, "bigint").asNondeterministic()(
            "left_shingles", "right_shingles"
        )
        scored = pairs.withColumn("common", overlap).withColumn(
            "either", expr("left_size + right_size - common")
        )
        threshold = self._scheme.threshold
        meets_threshold = (
            col("common") * threshold.denominator >= col("either") * threshold.numerator
        )
        return scored.filter(meets_threshold).selectExpr(
            "left_id", "right_id", "common / either AS similarity"
        )


def _assign_text_keys(docs: DataFrame) -> DataFrame:
    """Normalize each text and assign it a unique ``key``: its id, or a hash of id and text if any ids repeat."""
    texts = docs.select(document_id(), normalized_text().alias("text"))
    has_unique_ids = (
        texts.filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .count()
        .filter("count > 1")
        .isEmpty()
    )
    return texts.withColumn(
        "key", col("doc_id") if has_unique_ids else xxhash64("doc_id", "text")
    )


def _build_set_index(
    texts: DataFrame, classes: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Index the classes that could match another class, with their shared shingles and signatures."""
    n_shingles = classes.selectExpr("sum(size * copies)").first()[0] or 0
    n_buckets = max(1, math.ceil(n_shingles / settings.bucket_size))
    scheme = settings.scheme
    shingle_blocks, route = shared_shingles(
        texts, settings.width, n_buckets, settings.bucket_size
    )

    def get_bucket(keys: pa.Array) -> pa.Array:
        return pa.array(hash_bucket(to_contiguous_array(keys).to_numpy(), n_buckets))

    def build_index(blocks: pa.Table, sets: pa.Table) -> pa.Table:
        return _index_bucket(*route.unpack(blocks), sets, scheme)

    sets = classes.select(
        arrow_udf(get_bucket, "bigint")("key").alias("bucket"),
        "key",
        "doc_id",
        "size",
        "copies",
    )
    return shingle_blocks.cogroup(sets.groupBy("bucket")).applyInArrow(
        build_index, _SET_SCHEMA
    )


def _index_bucket(
    text_keys: np.ndarray,
    shingles: np.ndarray,
    counts: np.ndarray,
    sets: pa.Table,
    scheme: PrefixFilterScheme,
) -> pa.Table:
    set_keys, sizes, n_copies = (
        to_contiguous_array(sets[name]).to_numpy() for name in ("key", "size", "copies")
    )
    order = np.argsort(text_keys)
    starts, ends = (
        np.searchsorted(text_keys[order], set_keys, side) for side in ("left", "right")
    )
    min_overlap = scheme.least_overlap(sizes)
    rows = []
    packed_shingles = []
    signatures = []
    size_bounds = []
    for row in np.flatnonzero(ends - starts >= min_overlap):
        shingle_idx = order[starts[row] : ends[row]]
        # Shingles that occur only in duplicates of this set cannot overlap with any other set.
        shingle_idx = shingle_idx[counts[shingle_idx] > n_copies[row]]
        tokens, first_idx = np.unique(shingles[shingle_idx], return_index=True)
        if len(tokens) >= min_overlap[row]:
            row_signatures, row_size_bounds = scheme.signatures(
                tokens, counts[shingle_idx[first_idx]], int(sizes[row])
            )
            rows.append(row)
            packed_shingles.append(tokens.tobytes())
            signatures.append(row_signatures)
            size_bounds.append(row_size_bounds)
    return (
        sets.select(["key", "doc_id", "size"])
        .take(pa.array(rows, pa.int64()))
        .append_column("shingles", pa.array(packed_shingles, pa.binary()))
        .append_column("signatures", pa.array(signatures, pa.list_(pa.int64())))
        .append_column("reaches", pa.array(size_bounds, pa.list_(pa.int64())))
    )


def _find_active_buckets(entries: DataFrame) -> DataFrame:
    """Find signature buckets where sets from different components could match, using a two-stage aggregation.

    The hub is chosen from the bucket's smallest component, with ties going to the highest ``reach / size`` ratio.
    """
    component_stats = entries.groupBy("signature", "component").agg(
        expr("count(*) AS n"),
        expr("min(size) AS least_size"),
        expr("max(reach) AS most_reach"),
        expr("max(reach / size) AS room"),
        expr("min(key) AS key"),
    )
    buckets = component_stats.groupBy("signature").agg(
        expr("sum(n) AS n_members"),
        expr("sum(n) - max(n) AS n_outside"),
        expr("max(struct(n, component)).component AS largest"),
        expr("min(struct(n, -room, key)).key AS hub"),
        expr("min(least_size) AS least_size"),
        expr("max(most_reach) AS most_reach"),
    )
    return buckets.filter("n_outside > 0 AND least_size <= most_reach")


def _get_bucket_members(entries: DataFrame, buckets: DataFrame) -> DataFrame:
    """Join entries to their bucket statistics, keeping those that satisfy the bucket's size bounds."""
    members = entries.join(buckets, "signature").filter(
        "least_size <= reach AND size <= most_reach"
    )
    return members.drop("least_size", "most_reach")


def _generate_candidate_pairs(
    members: DataFrame, is_probe: Column, n_probes: Column
) -> DataFrame:
    """Return distinct pairs of probes and same-bucket members of other components that satisfy both size bounds.

    Large buckets are salted to limit skew: members are split across salts and probes are replicated to each salt.
    """
    n_salts = ceil(
        col("n_members")
        * greatest(lit(1 / _MEMBERS_PER_SALT), n_probes / _PAIRS_PER_SALT)
    )
    entry = struct("component", "key", "size", "reach")
    probes = members.filter(is_probe).select(
        "signature",
        explode(sequence(lit(0), n_salts - 1)).alias("salt"),
        entry.alias("one"),
    )
    salted_members = members.select(
        "signature", pmod(xxhash64("key"), n_salts).alias("salt"), entry.alias("other")
    )
    return (
        probes.join(salted_members, ["signature", "salt"])
        .filter(
            "one.component != other.component AND one.size <= other.reach AND other.size <= one.reach"
        )
        .selectExpr("least(one, other) AS low", "greatest(one, other) AS high")
        .select("low.key", "high.key", "low.component", "high.component")
        .toDF("left_key", "right_key", "left_id", "right_id")
        .distinct()
    )


def _intersection_sizes(left: pa.Array, right: pa.Array) -> pa.Array:
    """Return the intersection size of each pair of sorted shingle sets."""
    pairs = zip(
        Ragged.from_binary(left, np.uint64),
        Ragged.from_binary(right, np.uint64),
        strict=True,
    )
    return pa.array(
        [
            len(np.intersect1d(set_a, set_b, assume_unique=True))
            for set_a, set_b in pairs
        ],
        pa.int64(),
    )
