"""Compute the connected components of a graph of any size by iterative contraction."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    min_by,
    when,
)

from riskweir.llm.corpus import ScratchSpace
from riskweir.operators.ranks import random_key
from riskweir.operators.skew import salted_join

# With a fixed node ordering, a component of diameter d collapses after d contractions. Periodically
# randomizing the ordering shrinks long chains by a constant factor each time.
_CONTRACTIONS_PER_ORDER = 3


def connected_components(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each `node` in the edge list (`a`, `b`) to the `root` that identifies its component.

    Each node merges into the lowest-ranked of itself and its neighbours, until no edges remain.
    """
    mappings = []
    edges = scratch.store(_normalize_edges(edges), "edges")
    while not edges.isEmpty():
        seed = len(mappings) // _CONTRACTIONS_PER_ORDER
        rank_a, rank_b = (
            random_key(name, seed, "contraction") if seed else col(name)
            for name in "ab"
        )
        endpoints = edges.select(
            explode(array("a", "b")).alias("node"),
            when(rank_a < rank_b, col("a")).otherwise(col("b")).alias("first"),
            least(rank_a, rank_b).alias("place"),
        )
        mapping = endpoints.groupBy("node").agg(min_by("first", "place").alias("root"))
        mappings.append(scratch.store(mapping, "merges"))
        relabeled_a = scratch.store(
            relabel(edges, "a", mappings[-1], "b").distinct(), "edges"
        )
        edges = scratch.store(
            _normalize_edges(relabel(relabeled_a, "b", mappings[-1], "a")), "edges"
        )

    roots = mappings.pop() if mappings else edges.toDF("node", "root")
    for mapping in reversed(mappings):
        roots = scratch.store(relabel(mapping, "root", roots, "node"), "roots")
    return roots


def relabel(
    df: DataFrame, column: str, roots: DataFrame, salt_column: str
) -> DataFrame:
    """Replace each node in `column` with its root, leaving nodes not in `roots` unchanged."""
    joined = salted_join(
        df, roots.toDF(column, "new_root"), [column], salt_column, "left"
    )
    return joined.withColumn(column, coalesce("new_root", column)).select(*df.columns)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return ordered.filter("a < b").distinct()
