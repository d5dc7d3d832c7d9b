"""Helpers that prevent Spark from evaluating an expensive expression more than once per row."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def let(bindings: Mapping[str, str], body: str) -> str:
    """Build SQL that evaluates each binding once per row and exposes it by name to later bindings and ``body``.

    Spark does not eliminate common subexpressions inside array lambdas or conditional branches, so a parsed
    document or token array would otherwise be recomputed at every reference there.
    """
    for name, expr in reversed(list(bindings.items())):
        body = f"transform(array({expr}), {name} -> {body})[0]"
    return body


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression so that downstream filters reuse its result instead of re-evaluating it.

    Predicate pushdown through a projection inlines the expressions a filter references, regardless of their
    cost. Pushdown stops at a generator, so the expression is wrapped in one that yields a single row.
    """
    return explode(array(expr))
