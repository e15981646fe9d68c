"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

In each iteration, every node merges into the lowest-ranked node among itself and its neighbours
under a pseudo-random ordering. The graph shrinks by a constant factor on average, so even a long
chain needs only a logarithmic number of iterations, each processing less data than the last.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from marketspark.functions.values import alias_columns
from marketspark.operators.joins import lookup_join
from marketspark.sources.workspace import ScratchTables, scratch_table

# Reusing an ordering for a few iterations lets a hub's merge target absorb all its neighbours.
_STEPS_PER_ORDERING = 3


def connected_components(
    edges: DataFrame, source_col: str, target_col: str
) -> DataFrame:
    """Return each non-isolated ``node`` with its ``component`` and the component's ``size``.

    A component is identified by its minimum node ID.
    """
    with ScratchTables() as scratch:
        remaining_edges = scratch.table(
            _deduplicate_edges(edges.select(*alias_columns(a=source_col, b=target_col)))
        )
        merge_history = []
        while not merge_history or not remaining_edges.isEmpty():
            merges = scratch.table(
                _find_merge_targets(
                    remaining_edges, seed=len(merge_history) // _STEPS_PER_ORDERING
                )
            )
            contracted = _deduplicate_edges(
                _apply_merges(_apply_merges(remaining_edges, "a", merges), "b", merges)
            )
            remaining_edges = scratch.table(contracted, replacing=remaining_edges)
            merge_history.append(merges)

        # Compose the merges in reverse order so that the smallest tables are joined first.
        roots = merge_history.pop()
        for merges in reversed(merge_history):
            roots = _apply_merges(merges, "into", roots)
        roots = scratch_table(roots)
    components = roots.groupBy("into").agg(
        *alias_columns(component=F.min("node"), size=count("*"))
    )
    return lookup_join(roots, components, "into").drop("into")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    ordered = edges.select(*alias_columns(a=least("a", "b"), b=greatest("a", "b")))
    return ordered.filter(col("a") < col("b")).distinct()


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(node_col: str) -> Column:
        return struct(*alias_columns(rank=xxhash64(lit(seed), node_col), node=node_col))

    symmetric_edges = edges.union(edges.select("b", "a")).toDF("node", "neighbour")
    merge_target = least(sort_key("node"), F.min(sort_key("neighbour")))
    return symmetric_edges.groupBy("node").agg(merge_target["node"].alias("into"))


def _apply_merges(df: DataFrame, node_col: str, merges: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its merge target, if it has one."""
    joined = lookup_join(df, merges.toDF(node_col, "_merged"), node_col, "left")
    return joined.withColumn(node_col, coalesce("_merged", node_col)).drop("_merged")
