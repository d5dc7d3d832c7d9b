"""Connected components via hooking and pointer jumping, using only joins and partial aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from tickerloom.llm.staging import stage


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for a two-column edge list. A component's id is its smallest node id.

    That root node is omitted from the result; :func:`with_component` fills it in.

    In each iteration, a node picks its smallest neighbour as parent, moves its other edges to that parent, and
    points to its grandparent. Path lengths halve, so the iteration count is logarithmic in the component size.
    Adjacency lists are never collected, and each iteration is materialized, so losing an executor requires
    recomputing at most one iteration.
    """
    edges = stage(_canonicalize_edges(input_edges), "edges")
    while True:
        endpoints = edges.selectExpr(
            "inline(array(struct(high AS node, low), struct(low AS node, bigint(NULL) AS low)))"
        )
        nodes = endpoints.groupBy("node").agg(
            F.min("low").alias("component"), count("*").alias("degree")
        )
        parents = stage(nodes.filter("component IS NOT NULL"), "parents")
        if parents.filter("degree > 1").isEmpty():
            return parents.drop("degree")
        with_parents = with_component(
            with_component(edges, "high", parents, "parent"),
            "low",
            parents,
            "above_low",
        )
        edges = stage(
            _canonicalize_edges(
                with_parents.selectExpr("if(low = parent, high, parent)", "above_low")
            ),
            "edges",
        )


def merge_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge components connected by new edges, whose endpoints must be current component ids."""
    merged = connected_components(edges)
    relabelled = with_component(
        components.toDF("node", "before"), "before", merged, "component"
    ).drop("before")
    return stage(relabelled.unionByName(merged), "components")


def with_component(
    df: DataFrame, id_col: str, components: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the component of each id in ``id_col``. An unmatched id is its own component."""
    lookup = components.select(
        col("node").alias(id_col), col("component").alias(output_col)
    )
    return df.join(lookup, id_col, "left").withColumn(
        output_col, coalesce(output_col, id_col)
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    pairs = edges.toDF("one", "other").filter("one != other")
    return pairs.selectExpr(
        "greatest(one, other) AS high", "least(one, other) AS low"
    ).distinct()
