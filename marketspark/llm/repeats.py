"""Co-locate duplicate passages in shards that fit a single task, then find and remove them.

Comparing all pairs of shards would be quadratic. Instead, each text window is represented by its
anchor: the minimum fingerprint of the shorter n-grams inside it (winnowing; Schleimer, Wilkerson
and Aiken, 2003). Identical windows have identical anchors, so

- a window whose anchor occurs once in the corpus has no duplicates and can be skipped;
- any other window is routed, like its duplicates, to the shard of the anchor's owner, one of the
  locations where it occurs. Adjacent windows usually share an owner and are sent as one excerpt.

Fingerprints are only used for routing. Duplicates are confirmed in the shard by comparing the text.

An owner with too much text for one shard, such as a licence or a cluster of duplicates, is split
across several. The first occurrence in one split may still duplicate text in another, so these few
windows go through another pass, each as its own anchor.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from marketspark.functions.values import alias_columns
from marketspark.llm.arrays import (
    Ranges,
    binary_array,
    ranges_to_mask,
    to_byte_buffers,
    list_array,
    lengths_to_offsets,
    row_sums,
    find_row_indices,
    run_offsets,
    find_true_runs,
)
from marketspark.llm.census import Lookup, with_census
from marketspark.llm.frames import (
    Columns,
    join_as_struct,
    dealt,
    map_groups,
    get_unused_column_name,
    text_bytes,
    text_version,
    with_arrow_columns,
)
from marketspark.llm.units import (
    Units,
    mix_bits,
    window_fingerprints,
    window_start_mask,
)
from marketspark.operators.joins import lookup_join, union_by_name
from marketspark.sources.workspace import ScratchTables, scratch_table

# An excerpt holds a document's units in the range [start, end).
_EXCERPT_SCHEMA = "doc_id long, version long, start long, end long, text binary"
_ROUTED_EXCERPT_SCHEMA = f"{_EXCERPT_SCHEMA}, owner long"
# Each pass reduces the shards per owner by at least this factor, which guarantees termination.
_FAN_IN = 8
_WINDOWS_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class RepeatSearch:
    """A search for duplicate windows of ``window`` units, anchored by n-grams of ``anchor`` units.

    ``find`` receives a shard's excerpts in corpus order, with their document ids. It returns ranges
    of the shard's units in which every window is a duplicate.
    """

    units: type[Units]
    find: Callable[[Units, np.ndarray, int], Ranges]
    window: int
    anchor: int
    shard_units: int

    def __post_init__(self) -> None:
        if not 1 <= self.anchor <= self.window <= self.shard_units // 2:
            raise ValueError(
                "a window needs at least one unit, and a shard at least two windows"
            )

    def report(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return a block's anchors and location tags. An anchor's minimum tag is its owner."""
        return self._anchored(block)[-2:]

    def route(self, block: pa.Table, lookup: Lookup) -> Columns:
        """Return the excerpts that may contain duplicates, each with its owner."""
        block, units, (starts, ends), anchors, _ = self._anchored(block)
        _, counts, owners = lookup(anchors)
        starts = starts[counts > 1]
        ends = ends[counts > 1]
        owners = owners[counts > 1]
        # An excerpt ends where the owner or the text changes, at a gap, or when it gets too long.
        skipped = starts - lengths_to_offsets(ends - starts)[:-1]
        rows = find_row_indices(units.offsets, starts)
        chunk_ids = 4 * (starts - units.offsets[rows]) // self.shard_units
        runs = run_offsets(owners, rows, skipped, chunk_ids)
        starts = starts[runs[:-1]]
        ends = ends[runs[1:] - 1] + self.window - 1
        locations = _places(block, units, starts, ends)
        return *locations, _slice_texts(units, starts, ends), owners[runs[:-1]]

    def settle(self, shard: pa.Table) -> Columns:
        """Return the duplicate spans with null text, followed by the unresolved excerpts."""
        shard = shard.sort_by(
            [(name, "ascending") for name in ("doc_id", "version", "start")]
        )
        units = self.units(*to_byte_buffers(shard["text"]))
        overlap = self.window - 1
        starts, ends = self.find(units, shard["doc_id"].to_numpy(), self.window)
        texts = [None] * len(starts)
        if shard["split_owner"][0].is_valid:
            is_duplicate = ranges_to_mask(starts, ends - overlap, units.offsets[-1])
            is_unresolved = (
                window_start_mask(units.offsets, self.window) & ~is_duplicate
            )
            run_starts, run_ends = find_true_runs(is_unresolved, units.offsets)
            texts += _slice_texts(units, run_starts, run_ends + overlap)
            starts = np.append(starts, run_starts)
            ends = np.append(ends, run_ends + overlap)
        return *_places(shard, units, starts, ends), texts

    def _anchored(
        self, block: pa.Table
    ) -> tuple[pa.Table, Units, Ranges, np.ndarray, np.ndarray]:
        """Return a block's distinct excerpts, units, window runs, anchors and location tags."""
        block = block.sort_by(
            [(name, "ascending") for name in ("doc_id", "version", "start")]
        )
        keys = [block[name].to_numpy() for name in ("doc_id", "version", "start")]
        block = block.take(run_offsets(*keys)[:-1])
        units = self.units(*to_byte_buffers(block["text"]))
        (starts, ends), anchors = find_anchor_runs(units, self.window, self.anchor)
        rows = find_row_indices(units.offsets, starts)
        positions = block["start"].to_numpy()[rows] + starts - units.offsets[rows]
        # Segments are sized so that their windows fit in half a shard, even if sent separately.
        segment_ids = positions // (self.shard_units // (2 * self.window))
        doc_hashes = mix_bits(block["doc_id"].to_numpy() ^ block["version"].to_numpy())
        tags = doc_hashes[rows].astype(np.uint32) + segment_ids.astype(np.uint32)
        return block, units, (starts, ends), anchors, tags


def find_repeated_spans(docs: DataFrame, search: RepeatSearch) -> DataFrame:
    """Return the duplicate unit ranges per ``doc_id`` and ``version``. Ranges may overlap."""
    excerpts = _split_into_excerpts(docs, search)
    span_dfs = []
    max_splits = 2**31 - 1
    with ScratchTables() as scratch:
        while True:
            routed = with_census(
                excerpts, search.report, search.route, _ROUTED_EXCERPT_SCHEMA, scratch
            )
            routed = scratch.table(routed)
            shards, n_splits = _assign_shards(
                routed, search.shard_units, max_splits, scratch
            )
            results = map_groups(
                shards, ["split_owner", "shard"], search.settle, _EXCERPT_SCHEMA
            )
            results = scratch.table(results, replacing=routed)
            span_dfs.append(results.filter(isnull("text")).drop("text"))
            if n_splits == 1:
                return scratch_table(union_by_name(span_dfs))
            excerpts = results.filter(isnotnull("text")).drop("end")
            search, max_splits = replace(search, anchor=search.window), ceil(
                n_splits / _FAN_IN
            )


def find_anchor_runs(
    units: Units, window: int, anchor: int
) -> tuple[Ranges, np.ndarray]:
    """Return the runs of windows that share an anchor occurrence, and the anchor of each run.

    A run also ends where an occurrence slides out of the window. Identical windows are therefore
    never in the same run, and their anchor is counted twice even if they overlap.
    """
    unit_hashes = units.fingerprints()
    is_valid = window_start_mask(units.offsets, window)
    is_text_start = np.zeros(len(unit_hashes) + 1, bool)
    is_text_start[units.offsets] = True
    batch_results = [
        (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))
    ]
    for offset in range(0, len(unit_hashes) - window + 1, _WINDOWS_PER_BATCH):
        fingerprints = window_fingerprints(
            unit_hashes[offset : offset + _WINDOWS_PER_BATCH + window - 1], anchor
        )
        minima = _sliding_minimum(fingerprints, window - anchor + 1)
        batch = slice(offset, offset + len(minima))
        is_run_start = is_text_start[batch].copy()
        is_run_start[0] = True
        is_run_start[1:] |= (minima[1:] != minima[:-1]) | (
            fingerprints[: len(minima) - 1] == minima[:-1]
        )
        is_run_start[1:] |= is_valid[batch][1:] != is_valid[batch][:-1]
        edges = np.append(np.flatnonzero(is_run_start), len(minima))
        is_valid_run = is_valid[batch][edges[:-1]]
        starts = edges[:-1][is_valid_run]
        ends = edges[1:][is_valid_run]
        batch_results.append((starts + offset, ends + offset, minima[starts]))
    starts, ends, anchors = map(np.concatenate, zip(*batch_results))
    return (starts, ends), anchors


def remove_spans(
    docs: DataFrame,
    spans: DataFrame,
    units: type[Units],
    size: str,
    whole_characters: bool = True,
) -> DataFrame:
    """Add a unit count column named by ``size``, ``n_removed``, ``removed`` ranges and ``kept``.

    With ``whole_characters``, spans are widened to character boundaries and ``kept`` is a string.
    """

    def remove_from_batch(texts: pa.Array, span_lists: pa.Array) -> Columns:
        tokenized = units(*to_byte_buffers(texts))
        base = np.repeat(
            tokenized.offsets[:-1], span_lists.value_lengths().fill_null(0).to_numpy()
        )
        starts, ends = (
            base + bound.to_numpy() for bound in span_lists.flatten().flatten()
        )
        if whole_characters:
            starts, ends = tokenized.widened(starts, ends)
        starts, ends = find_true_runs(
            ranges_to_mask(starts, ends, tokenized.offsets[-1]), tokenized.offsets
        )
        span_offsets = np.searchsorted(starts, tokenized.offsets)
        base = np.repeat(tokenized.offsets[:-1], np.diff(span_offsets))
        removed = pa.StructArray.from_arrays(
            [starts - base, ends - base], ["start", "end"]
        )

        byte_starts, byte_ends = tokenized.byte_ranges(starts, ends)
        kept_bytes = tokenized.data[
            ~ranges_to_mask(byte_starts, byte_ends, len(tokenized.data))
        ]
        kept_offsets = (
            tokenized.byte_offsets
            - lengths_to_offsets(byte_ends - byte_starts)[span_offsets]
        )
        counts = np.diff(tokenized.offsets), row_sums(ends - starts, span_offsets)
        return (
            *counts,
            list_array(removed, span_offsets),
            binary_array(kept_bytes, kept_offsets),
        )

    spans_agg = collect_list(struct("start", "end")).alias("spans")
    spans_by_doc = spans.groupBy("doc_id", "version").agg(spans_agg)
    temp_col = get_unused_column_name(docs)
    join_keys = {"doc_id": col("doc_id").cast("long"), "version": text_version()}
    schema = (
        f"{size} long, n_removed long, removed array<struct<start: long, end: long>>"
    )
    inputs = [text_bytes(), col(temp_col)["spans"]]
    joined = join_as_struct(docs, spans_by_doc, temp_col, **join_keys)
    result = with_arrow_columns(
        joined, remove_from_batch, inputs, f"{schema}, kept binary"
    ).drop(temp_col)
    return (
        result.withColumn("kept", col("kept").cast("string"))
        if whole_characters
        else result
    )


def _split_into_excerpts(docs: DataFrame, search: RepeatSearch) -> DataFrame:
    """Split long texts into chunks that overlap just enough for every window to fit in one."""
    text = col("text")
    step = search.shard_units // 2
    texts = docs.filter(isnotnull("doc_id")).select(
        col("doc_id").cast("long"),
        *alias_columns(version=text_version(), text=text_bytes()),
    )
    chunks = when(
        length(text) > step, search.units.excerpts(text, step, search.window - 1)
    )
    exploded = texts.select(
        "doc_id", "version", posexplode(chunks.otherwise(array(text)))
    )
    start = col("pos").cast("long") * step
    return exploded.select("doc_id", "version", *alias_columns(start=start, text="col"))


def _assign_shards(
    routed: DataFrame, shard_units: int, max_splits: int, scratch: ScratchTables
) -> tuple[DataFrame, int]:
    """Return the excerpts partitioned into shards, and the largest shard count of any owner."""
    spark = routed.sparkSession
    size_in_shards = F.sum(col("end") - col("start")) / shard_units
    n_splits = least(F.ceil(size_in_shards), lit(max_splits))
    skewed_owners = scratch.table(
        routed.groupBy("owner").agg(n_splits.alias("parts")).filter("parts > 1")
    )
    n_shards = max(
        ceil(routed.agg(size_in_shards).first()[0] or 0),
        spark.sparkContext.defaultParallelism,
    )
    salt = pmod(xxhash64("doc_id", "start"), "parts")
    shards = lookup_join(routed, skewed_owners, "owner", "left").withColumns(
        {
            "split_owner": when(isnotnull("parts"), col("owner")),
            "shard": coalesce(salt, pmod(xxhash64("owner"), n_shards)),
        }
    )
    partitioned = dealt(shards, ["split_owner", "shard"], n_shards)
    return partitioned, skewed_owners.agg(F.max("parts")).first()[0] or 1


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values


def _places(
    excerpts: pa.Table, units: Units, starts: np.ndarray, ends: np.ndarray
) -> Columns:
    """Map ranges of the excerpts' units to document keys and document-relative offsets."""
    rows = find_row_indices(units.offsets, starts)
    shift = excerpts["start"].to_numpy()[rows] - units.offsets[rows]
    keys = [excerpts[name].to_numpy()[rows] for name in ("doc_id", "version")]
    return *keys, starts + shift, ends + shift


def _slice_texts(units: Units, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    return [
        units.data[start:end].tobytes()
        for start, end in zip(*units.byte_ranges(starts, ends))
    ]
