"""Exact co-occurrence counts for item pairs that share at least two baskets of any size.

Generating all pairs in a basket is quadratic, and almost every pair in a huge basket occurs nowhere
else. Prefix filtering (Chaudhuri, Ganti and Kaushik, 2006) prunes those pairs: with baskets ordered
by size, a pair that shares two must co-occur in one that is not the largest for either item. Each
item is therefore withheld from its largest basket if that basket exceeds a size threshold, and the
withheld co-occurrence is looked up afterwards for candidate pairs found elsewhere. The largest
basket overall generates no pairs, and the remaining items of the other large baskets are
self-joined in tiles distributed across the cluster.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from marketspark.functions.values import alias_columns
from marketspark.operators.joins import lookup_join, fan_out_join
from marketspark.sources.workspace import ScratchTables, scratch_table


def find_cooccurring_pairs(
    basket_items: DataFrame,
    basket_col: str,
    item_col: str,
    *,
    big_above: int = 32,
    tile_size: int = 512,
) -> DataFrame:
    """Return pairs ``item_a < item_b`` with ``n_shared >= 2``, along with each item's basket count.

    ``basket_items`` must contain distinct, non-null (basket, item) rows. ``big_above`` and
    ``tile_size`` affect performance only.
    """
    basket_items = basket_items.select(*alias_columns(basket=basket_col, item=item_col))
    basket_sizes = basket_items.groupBy("basket").agg(count("*").alias("size"))
    large_baskets = scratch_table(basket_sizes.filter(col("size") > big_above))
    large_basket_items = scratch_table(
        lookup_join(basket_items, large_baskets, "basket")
    )
    withheld_baskets = large_basket_items.groupBy("item").agg(
        F.max(struct("size", "basket")).alias("withheld")
    )
    items = scratch_table(
        basket_items.groupBy("item")
        .agg(count("*").alias("n_baskets"))
        .filter(col("n_baskets") >= 2)
        .join(withheld_baskets, "item", "left")
    )

    small_basket_rows = lookup_join(
        basket_items, large_baskets, "basket", "left_anti"
    ).withColumn("strips", lit(1))
    prefix_rows = lookup_join(large_basket_items, items, "item").filter(
        col("basket") != col("withheld.basket")
    )
    bucket_counts = prefix_rows.groupBy("basket").agg(
        ceil(count("*") / tile_size).alias("strips")
    )
    large_basket_rows = lookup_join(
        prefix_rows.select("basket", "item"), bucket_counts, "basket"
    )
    pairs = _count_cooccurrences(small_basket_rows.unionByName(large_basket_rows))
    for side in "ab":
        pairs = lookup_join(
            pairs, items.toDF(*[f"{c}_{side}" for c in items.columns]), f"item_{side}"
        )
    return _add_withheld_cooccurrence(pairs, large_basket_items).filter(
        col("n_shared") >= 2
    )


def find_connecting_pairs(
    basket_items: DataFrame, basket_col: str, item_col: str, scratch: ScratchTables
) -> DataFrame:
    """Return enough pairs to give the same connected components as ``find_cooccurring_pairs``.

    Two items sharing two baskets form a 4-cycle. Each cycle is found from its highest-degree vertex
    as two paths to the opposite vertex (Chiba and Nishizeki, 1985), so no path passes through a
    hub. Items shared by two baskets are paired only with the minimum item among them.
    """
    edges = basket_items = basket_items.select(
        *alias_columns(basket=basket_col, item=item_col)
    )
    for side in basket_items.columns:
        degrees = basket_items.groupBy(side).count().filter("count > 1")
        edges = lookup_join(edges, degrees.toDF(side, f"{side}_degree"), side)
    edges = scratch.table(edges)
    item_ranks_higher = col("item_degree") > col("basket_degree")

    def find_two_hop_paths(
        end_col: str, middle_col: str, end_ranks_higher: Column
    ) -> DataFrame:
        columns = [middle_col, end_col, f"{end_col}_degree"]
        first_hops = (
            edges.filter(end_ranks_higher)
            .select(*columns)
            .toDF("middle", "a", "degree_a")
        )
        joined = lookup_join(
            edges.select(*columns).toDF("middle", "b", "degree_b"), first_hops, "middle"
        )
        return joined.filter("degree_b < degree_a OR degree_b = degree_a AND b < a")

    def find_cycles(paths: DataFrame) -> DataFrame:
        aggregates = alias_columns(least=F.min("middle"), n_paths=count("*"))
        return paths.groupBy("a", "b").agg(*aggregates).filter("n_paths > 1")

    item_path_pairs = find_cycles(
        find_two_hop_paths("item", "basket", item_ranks_higher)
    ).select("a", "b")
    basket_paths = find_two_hop_paths("basket", "item", ~item_ranks_higher)
    basket_path_pairs = lookup_join(
        basket_paths, find_cycles(basket_paths), ["a", "b"]
    ).select("least", "middle")
    return item_path_pairs.union(basket_path_pairs).toDF("item_a", "item_b")


def _count_cooccurrences(basket_items: DataFrame) -> DataFrame:
    """Count co-occurrences per item pair using a tiled self-join.

    Each basket's items are hashed into ``strips`` buckets, and each pair of buckets forms one tile.
    """
    bucket = pmod(F.hash("item"), col("strips"))
    all_buckets = explode(sequence(lit(0), col("strips") - 1))
    left = basket_items.select(
        "basket", *alias_columns(item_a="item", strip_a=bucket, strip_b=all_buckets)
    )
    right = basket_items.select(
        "basket", *alias_columns(item_b="item", strip_a=all_buckets, strip_b=bucket)
    )
    tiles = fan_out_join(left, right, ["basket", "strip_a", "strip_b"])
    cooccurrences = tiles.filter(col("item_a") < col("item_b"))
    return cooccurrences.groupBy("item_a", "item_b").agg(count("*").alias("n_met"))


def _add_withheld_cooccurrence(
    pairs: DataFrame, large_basket_items: DataFrame
) -> DataFrame:
    """Add any co-occurrence skipped by prefix filtering to each pair's count.

    Only the smaller of the two withheld baskets can contain both items, so one lookup is enough.
    """
    a_is_smaller = col("withheld_a") <= col("withheld_b")
    join_keys = {
        "basket": least("withheld_a", "withheld_b")["basket"],
        "item": when(a_is_smaller, col("item_b")).when(~a_is_smaller, col("item_a")),
    }
    joined = lookup_join(
        pairs.withColumns(join_keys), large_basket_items, ["basket", "item"], "left"
    )
    n_shared = col("n_met") + col("size").isNotNull().cast("int")
    return joined.select(
        "item_a", "item_b", n_shared.alias("n_shared"), "n_baskets_a", "n_baskets_b"
    )
