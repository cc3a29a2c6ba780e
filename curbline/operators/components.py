"""Connected components by randomized contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from curbline.operators.reshape import explode_records
from curbline.operators.skew import lookup
from curbline.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` that has an edge to another node.

    ``edges`` has bigint columns ``a`` and ``b``; direction and duplicates are ignored. A component
    is labeled with one of its node IDs. Each iteration merges nodes into neighbors until no edges
    remain. Iterations alternate between the smallest neighbor, which collapses dense clusters at
    once, and a random one, which keeps the iteration count logarithmic even for long chains.
    """
    edges, mappings = _normalize_edges(edges), []
    while not mappings or not edges.isEmpty():
        mapping = materialize(_contract_edges(edges, turn=len(mappings)), "merges")
        mappings.append(mapping)
        edges = _normalize_edges(
            _relabel_nodes(_relabel_nodes(edges, "a", mapping), "b", mapping)
        )

    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = materialize(_relabel_nodes(mapping, "component", labels), "components")
    return labels.select("node", "component")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return materialize(ordered.where(col("a") != col("b")).distinct(), "links")


def _contract_edges(edges: DataFrame, turn: int) -> DataFrame:
    """Map each node to the lowest-ranked of itself and its neighbors in iteration ``turn``."""

    def rank(node: Column) -> Column:
        return xxhash64(lit(turn), node) if turn % 2 else node

    a, b = col("a"), col("b")
    min_endpoint = when(rank(a) < rank(b), a).otherwise(b)
    candidates = edges.select(
        explode_records({"node": node, "choice": min_endpoint} for node in (a, b))
    )
    return candidates.groupBy("node").agg(
        min_by("choice", rank(col("choice"))).alias("component")
    )


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace node IDs in ``column`` with their component, leaving unmatched nodes unchanged."""
    mapping = labels.select(
        col("node").alias(column), col("component").alias("new_name")
    )
    relabeled = lookup(df, mapping, [column]).withColumn(
        column, coalesce("new_name", column)
    )
    return relabeled.drop("new_name")
