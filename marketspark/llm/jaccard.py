"""An exact Jaccard self-join on word n-grams, as a blocked sparse matrix product.

If A is the document-shingle incidence matrix, A times its transpose holds all intersection sizes.
Size-based filters prune that product without false negatives. At threshold t, a set of n shingles
shares at least t * n with any match, so

- columns with a single entry are dropped, and then the rows with fewer than t * n entries left;
- prefix and length filters apply: a row's prefix is its n - ceil(t * n) + 1 rarest shingles,
  matching rows have overlapping prefixes, and the smaller of the two has at least t times the size
  of the larger (Bayardo, Ma and Srikant, 2007).

Rows that pass these filters form candidate groups, and the product is computed only within groups.
Identical sets are deduplicated, large groups are split into tiles, and each tile returns a spanning
forest and link counts instead of its pairs. Counting links requires every tile of a group. When
only the connected components are needed, tiles between already connected rows are skipped.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import partial
from itertools import compress
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    first,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh3_128_digest

from marketspark.functions.values import alias_columns, total
from marketspark.llm.arrays import (
    ranges_to_mask,
    to_byte_buffers,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from marketspark.llm.census import Lookup, with_census
from marketspark.llm.frames import (
    Columns,
    dealt,
    map_groups,
    text_bytes,
    text_version,
    explode_repeats,
)
from marketspark.llm.overlaps import count_overlaps
from marketspark.llm.units import Words, window_fingerprints
from marketspark.operators.components import connected_components
from marketspark.operators.joins import lookup_join
from marketspark.sources.workspace import ScratchTables, scratch_table

# The last three columns are null for rows that cannot have a link.
_MATRIX_SCHEMA = """
    doc_id long, version long, repeats long, n_shingles long,
    digest binary, shared binary, rarest array<long>
"""
_FOREST_SCHEMA = (
    "doc_id long, digest binary, root_id long, root_digest binary, n_links long"
)
# Number of fine-grained blocks per full-size block.
_FINE = 16


class BlockSize(NamedTuple):
    """Approximate limits on the number of rows and entries in a matrix block."""

    rows: int = 512
    entries: int = 1 << 19

    def blocks(self, condition: Column) -> Column:
        """Return an aggregate for the number of blocks needed by rows matching ``condition``."""
        n_rows = count_if(condition)
        n_entries = total(when(condition, col("n_shingles")))
        return least(
            F.ceil(greatest(n_rows / self.rows, n_entries / self.entries)), n_rows
        )

    def fine(self) -> "BlockSize":
        return BlockSize(ceil(self.rows / _FINE), ceil(self.entries / _FINE))


def find_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    size: BlockSize = BlockSize(),
    *,
    count_links: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and optionally ``n_links`` for each row.

    Each text is represented by its set of ``width``-word shingles, with A to Z lowercased; a
    shorter text yields a single shingle. Shingles are compared by 64-bit fingerprint. Two rows are
    linked if their Jaccard similarity is at least ``threshold``, and ``component_id`` is the
    smallest id in the connected component.

    A null or blank text has an empty set and no links. A row with a null id has no links and a null
    component. Rows that share an id are separate documents, so duplicate rows are linked to each
    other. Other columns are ignored.

    Within a group of near-duplicates, finding components takes linear time, while counting links
    takes quadratic time. A task needs up to 25 times the size of its longest text in memory.
    """
    clusters = _cluster_documents(docs, width, threshold, size, count_links).drop(
        "version"
    )
    return explode_repeats(clusters if count_links else clusters.drop("n_links"))


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    size: BlockSize = BlockSize(),
) -> DataFrame:
    """Keep the row with the smallest id in each connected component, preserving the input schema.

    Rows without links are kept. Rows with the same id and text are deduplicated by keeping the one
    whose other columns sort first when serialized as JSON.
    """
    clusters = _cluster_documents(docs, width, threshold, size, count_links=False)
    duplicates = clusters.filter(col("doc_id") != col("component_id"))
    keys = alias_columns(doc_id=col("doc_id").cast("long"), version=text_version())
    first_row = min_by("original", to_json(col("original").dropFields("text"))).alias(
        "original"
    )
    wrapped = docs.select(*keys, struct("*").alias("original"))
    distinct_docs = wrapped.groupBy("doc_id", "version").agg(first_row)
    return distinct_docs.join(duplicates, ["doc_id", "version"], "left_anti").select(
        "original.*"
    )


def _cluster_documents(
    docs: DataFrame, width: int, threshold: float, size: BlockSize, count_links: bool
) -> DataFrame:
    ratio = Fraction(threshold).limit_denominator(10**6)
    if width < 1 or not 0 < ratio <= 1:
        raise ValueError(
            "width must be at least 1, and threshold above 0 and at most 1"
        )
    texts = docs.select(
        col("doc_id").cast("long"),
        *alias_columns(version=text_version(), text=text_bytes()),
    )
    emit_shingles = partial(_emit_shingles, width=width)
    build_rows = partial(_build_matrix_rows, width=width, ratio=ratio)

    with ScratchTables() as scratch:
        matrix = scratch.table(
            with_census(texts, emit_shingles, build_rows, _MATRIX_SCHEMA, scratch)
        )
        candidates = matrix.filter(isnotnull("digest"))
        set_aggs = [
            first(name).alias(name) for name in ("n_shingles", "shared", "rarest")
        ]
        doc_aggs = alias_columns(doc_id=F.min("doc_id"), copies=F.sum("repeats"))
        sets = scratch.table(candidates.groupBy("digest").agg(*doc_aggs, *set_aggs))
        members = scratch.table(_build_candidate_groups(sets, ratio))

        def link_members(flagged: DataFrame) -> DataFrame:
            tiles = _assign_tiles(sets, flagged, size, scratch)
            link_tile = partial(_link_tile, ratio=ratio)
            return scratch.table(
                map_groups(tiles, ["group", "low", "high"], link_tile, _FOREST_SCHEMA)
            )

        if count_links:
            forest = link_members(members.withColumn("is_open", lit(True)))
        else:
            forest = _build_spanning_forest(members, link_members, size)

        doc_columns = ["doc_id", "version", "repeats", "n_shingles"]
        clustered = lookup_join(
            candidates, _assign_set_clusters(sets, forest), "digest"
        )
        singletons = matrix.filter(isnull("digest")).select(
            *doc_columns, "doc_id", lit(0)
        )
        return scratch_table(
            clustered.select(*doc_columns, "component_id", "n_links").union(singletons)
        )


def _build_candidate_groups(sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Build candidate groups such that any two linked sets share at least one group.

    Sets are bucketed by rare shingle and power-of-two size band. A bucket's group id is the minimum
    hash of its sets, so the many buckets shared by two near-duplicates collapse into one group.
    """

    def size_band(size: Column) -> Column:
        return length(F.bin(size))

    min_match_size = expr(f"n_shingles * {ratio.numerator} div {ratio.denominator}")
    bands = explode(sequence(size_band(min_match_size), size_band(col("n_shingles"))))
    probes = sets.withColumn("band", bands).select(
        "digest", "n_shingles", "band", explode("rarest").alias("shingle")
    )
    buckets = probes.groupBy("shingle", "band").agg(
        *alias_columns(group=F.min(xxhash64("digest")), n_sets=F.count("*"))
    )
    candidates = lookup_join(probes, buckets.filter("n_sets > 1"), ["shingle", "band"])
    return candidates.select("group", "digest", "n_shingles").distinct()


def _build_spanning_forest(
    members: DataFrame, link_members: Callable[[DataFrame], DataFrame], size: BlockSize
) -> DataFrame:
    """Find enough links to span every component, in linear time for a group of near-duplicates.

    The first pass compares a small block of each group with the whole group. The second compares
    only the remaining members outside the group's largest component with the rest.
    """
    n_full_blocks, n_fine_blocks = (
        block_size.blocks(lit(True)) for block_size in (size, size.fine())
    )
    n_blocks = greatest(n_full_blocks, least(n_fine_blocks, lit(2 * _FINE)))
    groups = members.groupBy("group").agg(n_blocks.alias("blocks"))
    in_first_block = pmod(xxhash64("digest"), "blocks") == 0
    flagged = (
        lookup_join(members, groups, "group")
        .withColumn("is_open", in_first_block)
        .drop("blocks")
    )
    forest = link_members(flagged)
    remaining = flagged.filter(~col("is_open"))
    if remaining.isEmpty():
        return forest
    labelled = lookup_join(remaining, _label_components(forest), "digest", "left")
    largest_agg = F.max(struct("count", "component"))["component"].alias("largest")
    largest = (
        labelled.dropna()
        .groupBy("group", "component")
        .count()
        .groupBy("group")
        .agg(largest_agg)
    )
    is_outside = coalesce(col("component") != col("largest"), lit(True))
    second_pass = lookup_join(labelled, largest, "group", "left").withColumn(
        "is_open", is_outside
    )
    return forest.union(link_members(second_pass))


def _assign_tiles(
    sets: DataFrame, members: DataFrame, size: BlockSize, scratch: ScratchTables
) -> DataFrame:
    """Replicate each set to every block pair (``low``, ``high``) that contains it, in each group.

    Blocks of ``is_open`` members are numbered first, and only pairs that include one are generated.
    The other blocks are no larger, which balances tasks and at most doubles the replication.
    """
    is_open, block, n_open, n_blocks = map(
        col, ("is_open", "block", "n_open", "n_blocks")
    )
    open_blocks = size.blocks(is_open)
    fine_per_block = least(size.fine().blocks(is_open), lit(_FINE))
    closed_blocks = F.ceil(try_divide(size.fine().blocks(~is_open), fine_per_block))
    closed_blocks = greatest(closed_blocks, size.blocks(~is_open))
    load = open_blocks * greatest(
        F.count("*") / size.rows, F.sum("n_shingles") / size.entries
    )
    group_aggs = alias_columns(
        n_open=open_blocks, n_blocks=open_blocks + closed_blocks, load=load
    )
    groups = scratch.table(members.groupBy("group").agg(*group_aggs).filter(n_open > 0))
    block_id = when(is_open, pmod(F.hash("digest"), n_open))
    block_id = block_id.otherwise(n_open + pmod(F.hash("digest"), n_blocks - n_open))
    n_tiles = when(is_open, n_blocks).otherwise(n_open)
    assignments = collect_list(
        struct("group", *alias_columns(block=block_id, partners=n_tiles))
    )
    memberships = (
        lookup_join(members, groups, "group")
        .groupBy("digest")
        .agg(assignments.alias("groups"))
    )
    tiles = (
        sets.drop("rarest")
        .join(memberships, "digest")
        .select("*", inline("groups"))
        .withColumn(
            "earlier",
            F.filter("groups.group", lambda group_id: group_id < col("group")),
        )
        .withColumn("other", explode(sequence(lit(0), col("partners") - 1)))
        .withColumns({"low": least(block, "other"), "high": greatest(block, "other")})
        .drop("groups", "partners", "other")
    )
    return dealt(
        tiles, ["group", "low", "high"], ceil(groups.agg(total("load")).first()[0])
    )


def _label_components(forest: DataFrame) -> DataFrame:
    """Label each linked set with its ``component``: the id and digest of the smallest member."""
    root = struct(*alias_columns(doc_id="root_id", digest="root_digest"))
    edges = forest.select(*alias_columns(node=struct("doc_id", "digest"), root=root))
    return connected_components(edges, "node", "root").select(
        "node.digest", "component"
    )


def _assign_set_clusters(sets: DataFrame, forest: DataFrame) -> DataFrame:
    """Return each set's ``component_id`` and its per-document link count, ``n_links``."""
    degrees = forest.groupBy("digest").agg(F.sum("n_links").alias("degree"))
    joined = sets.join(_label_components(forest), "digest", "left").join(
        degrees, "digest", "left"
    )
    n_links = col("copies") - 1 + zeroifnull("degree")
    return joined.select(
        "digest",
        *alias_columns(
            component_id=coalesce("component.doc_id", "doc_id"), n_links=n_links
        ),
    )


def _hash_padded_words(
    block: pa.Table, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return word hashes, zero-padded to at least ``width`` per text, with offsets and lengths."""
    data, offsets = to_byte_buffers(block["text"])
    words = Words(np.frombuffer(data.tobytes().lower(), np.uint8), offsets)
    lengths = np.diff(words.offsets)
    hashes = words.fingerprints()
    starts = lengths_to_offsets(np.maximum(lengths, width))
    padded = np.zeros(starts[-1], np.uint64)
    padded[ranges_to_mask(starts[:-1], starts[:-1] + lengths, starts[-1])] = hashes
    return padded, starts, lengths


def _build_shingle_sets(block: pa.Table, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingles of each text. Short texts are padded to one shingle."""
    padded, starts, lengths = _hash_padded_words(block, width)
    shingles = window_fingerprints(padded, width)
    sets = []
    for start, count in zip(starts, np.maximum(lengths - width + 1, lengths > 0)):
        doc_shingles = np.sort(shingles[start : start + count])
        sets.append(
            np.concatenate(
                [
                    doc_shingles[:1],
                    doc_shingles[1:][doc_shingles[1:] != doc_shingles[:-1]],
                ]
            )
        )
    return sets


def _emit_shingles(block: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Emit each row's shingles, twice for rows with duplicates so that they count as shared."""
    sets = _build_shingle_sets(block, width)
    shingles = np.concatenate([*sets, *compress(sets, block["repeats"].to_numpy() > 1)])
    return shingles, np.zeros(len(shingles), np.uint32)


def _build_matrix_rows(
    block: pa.Table, look_up: Lookup, width: int, ratio: Fraction
) -> Columns:
    sets = _build_shingle_sets(block, width)
    sizes = np.array([len(shingles) for shingles in sets])
    frequencies = np.split(look_up(np.concatenate(sets)).counts, np.cumsum(sizes)[:-1])

    def build_row(
        doc_id: int | None, shingles: np.ndarray, frequency: np.ndarray
    ) -> tuple:
        shared = shingles[frequency > 1]
        min_overlap = max(1, ceil(ratio * len(shingles)))
        if doc_id is None or len(shared) < min_overlap:
            return None, None, None
        by_frequency = shared[np.argsort(frequency[frequency > 1], kind="stable")]
        prefix = by_frequency[: len(shared) - min_overlap + 1].view(np.int64)
        return xxh3_128_digest(shingles.tobytes()), shared.tobytes(), prefix

    rows = map(build_row, block["doc_id"].to_pylist(), sets, frequencies)
    return (
        block["doc_id"],
        block["version"],
        block["repeats"],
        sizes,
        *map(list, zip(*rows)),
    )


def _link_tile(tile: pa.Table, ratio: Fraction) -> Columns:
    """Return the component root and linked document count for each set with a link in this tile."""
    tile = tile.sort_by(
        [("block", "ascending"), ("doc_id", "ascending"), ("digest", "ascending")]
    )
    blocks, sizes, copies = (
        tile[name].to_numpy() for name in ("block", "n_shingles", "copies")
    )
    left = slice(0, np.searchsorted(blocks, tile["low"][0].as_py(), "right"))
    right = slice(np.searchsorted(blocks, tile["high"][0].as_py()), len(tile))

    data, offsets = to_byte_buffers(tile["shared"])
    intersection = count_overlaps(
        offsets_to_row_indices(offsets // 8), data.view(np.uint64), left, right
    )
    union = sizes[left, None] + sizes[right] - intersection
    is_linked = intersection * ratio.denominator >= union * ratio.numerator
    # Two sets may share several groups. Count the pair only in the first to avoid double counting.
    earlier = tile["earlier"].combine_chunks()
    if len(groups := earlier.flatten().to_numpy()):
        is_linked &= (
            count_overlaps(
                earlier.value_parent_indices().to_numpy(), groups, left, right
            )
            == 0
        )
    a, b = np.nonzero(np.triu(is_linked, 1 - right.start))
    b = b + right.start

    n_links = np.zeros(len(tile), np.int64)
    np.add.at(n_links, np.append(a, b), copies[np.append(b, a)])
    nodes = np.flatnonzero(n_links)
    node_keys = tile.select(["doc_id", "digest"])
    roots = _find_component_roots(a, b, len(tile))[nodes]
    return (
        *node_keys.take(nodes).columns,
        *node_keys.take(roots).columns,
        n_links[nodes],
    )


def _find_component_roots(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """Return the smallest node in each node's component, given the edges from ``a`` to ``b``."""
    roots = np.arange(size)
    while (roots_differ := roots[a] != roots[b]).any():
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
