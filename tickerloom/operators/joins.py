"""Broadcast and salted joins for skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit
from pyspark.sql.types import AtomicType, VariantType

from tickerloom.sources.scratch import materialize

# Broadcast threshold for a lookup's hash table, estimated as a slot per row, a word per cell, and string/binary bytes.
MAX_BROADCAST_BYTES = 48 << 20
_SLOT_BYTES, _CELL_BYTES = 48, 8

ROWS_PER_SALT = 50_000
MAX_SALTS = 10_000

# Keys ranked beyond this limit account for too small a share of the rows to need salting.
MAX_HOT_KEYS = 10_000


def lookup_join(
    facts: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join skewed facts to a lookup table with one row per non-null key, using an ``inner`` or ``left`` join.

    The lookup must have a flat schema. Estimating its size triggers a scan, so it should be materialized or cheap
    to compute. If it is too large to broadcast, hot keys are salted.
    """
    keys = [on] if isinstance(on, str) else list(on)
    length_exprs = [
        f"coalesce(octet_length(`{name}`), 0)"
        for name, dtype in lookup.dtypes
        if dtype in ("string", "binary")
    ]
    row_bytes = " + ".join(
        [f"{_SLOT_BYTES + _CELL_BYTES * len(lookup.columns)}L", *length_exprs]
    )
    if (lookup.selectExpr(f"sum({row_bytes})").first()[0] or 0) <= MAX_BROADCAST_BYTES:
        return facts.join(broadcast(lookup), keys, how)
    return salted_join(facts, lookup, keys, how)


def _join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_aliases = {key: f"_twin_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def _find_hot_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the join keys that need salting, with the number of salts for each side."""
    tagged_keys = left.selectExpr(*keys, "'left' AS _side").unionByName(
        right.selectExpr(*keys, "'right' AS _side")
    )
    salt_counts = [
        expr(
            f"least(count_if(_side = '{side}') DIV {ROWS_PER_SALT} + 1, {MAX_SALTS}) AS _{side}_salts"
        )
        for side in ("left", "right")
    ]
    n_buckets = expr("_left_salts * _right_salts")
    return (
        tagged_keys.groupBy(*keys)
        .agg(*salt_counts)
        .filter(n_buckets > 1)
        .orderBy(n_buckets.desc(), *keys)
        .limit(MAX_HOT_KEYS)
    )


def _add_salts(
    rows: DataFrame,
    hot_keys: DataFrame,
    keys: Sequence[str],
    side: str,
    other_side: str,
) -> DataFrame:
    """Assign each row a salt for its own side and replicate it for every salt of the other side.

    The salt is a hash of the row's content, so partitioning is deterministic across task retries.
    """
    hashable_columns = [
        f.name
        for f in rows.schema
        if isinstance(f.dataType, AtomicType) and f.dataType != VariantType()
    ]
    row_hash = f"xxhash64({', '.join(f'`{column}`' for column in hashable_columns)})"
    return (
        _join_null_safe(rows, broadcast(hot_keys), keys, "left")
        .withColumn(
            f"_{side}_salt", expr(f"pmod({row_hash}, coalesce(_{side}_salts, 1))")
        )
        .withColumn(
            f"_{other_side}_salt",
            expr(f"explode(sequence(0, coalesce(_{other_side}_salts, 1) - 1))"),
        )
    )


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a null-safe, many-to-many ``left`` or ``inner`` join, salting hot keys on either side.

    Each hot key is split into (left salt, right salt) buckets, and each row pair matches in exactly one bucket.
    Identical rows get the same salt, so keep an ID column on any side that may have many duplicates.

    Neither side is broadcast. Spark bases that decision on file size, and a few megabytes of Parquet
    with repetitive keys can expand into a gigabyte-sized hash table.
    """
    hot_keys = materialize(_find_hot_keys(left, right, keys), "hot-keys")
    if hot_keys.isEmpty():
        return _join_null_safe(left, right.hint("merge"), keys, how)
    salted_keys = [*keys, "_left_salt", "_right_salt"]
    salted_right = _add_salts(right, hot_keys, keys, "right", "left").drop(
        "_left_salts", "_right_salts"
    )
    salted_right = salted_right.withColumn("_matched", lit(True)).hint("merge")
    joined = _join_null_safe(
        _add_salts(left, hot_keys, keys, "left", "right"),
        salted_right,
        salted_keys,
        how,
    )
    # A key with multiple right salts always has a match, so drop left replicas that landed in an empty bucket.
    return joined.filter("_matched OR coalesce(_right_salts, 1) = 1").drop(
        "_matched", "_left_salt", "_right_salt", "_left_salts", "_right_salts"
    )
