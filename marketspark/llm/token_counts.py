"""Count SentencePiece tokens per document without encoding whole documents.

No piece crosses a word start or a line feed, so a text's token count is the sum over the pre-tokens
between those boundaries. Each distinct pre-token in the corpus is encoded once, and its piece count
is joined to its per-document frequency. The few frequent pre-tokens, which would be hot keys in
that join, are broadcast. Only the rare ones are shuffled.
"""

import re
from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    isnull,
    length,
    lit,
    replace,
    when,
)
from sentencepiece import SentencePieceProcessor

from marketspark.functions.values import alias_columns
from marketspark.llm.arrays import (
    binary_array,
    expand_ranges,
    to_byte_buffers,
    offsets_to_row_indices,
    row_sums,
)
from marketspark.llm.frames import (
    Columns,
    map_batches,
    text_bytes,
    text_version,
    explode_repeats,
)
from marketspark.operators.joins import lookup_join
from marketspark.sources.workspace import scratch_table

# SentencePiece's space symbol. In input text it is equivalent to a space.
SPACE_MARKER = "▁"
_MAX_BROADCAST_TOKEN_BYTES = 24
_PIECE_COUNT_SCHEMA = "pre_token binary, occurrences long, n_pieces int"
# Rows with a null pre-token hold a document's size and the token count of its frequent pre-tokens.
_FREQUENCY_SCHEMA = (
    "doc_id long, version long, pre_token binary, amount long, n_bytes long"
)


class PieceCountLookup(NamedTuple):
    """Piece counts of short pre-tokens, sorted once so that each batch only needs binary search."""

    keys: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, counts: pa.Table) -> Self:
        keys = cls._keys_of(counts["pre_token"])
        order = np.argsort(keys)
        # Append a sentinel above all other keys so that every search result is in bounds.
        keys_with_sentinel = np.append(keys[order], b"\xff" * keys.itemsize)
        return cls(
            keys_with_sentinel, np.pad(counts["n_pieces"].to_numpy()[order], (0, 1))
        )

    def n_pieces(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return the piece count of each pre-token, or 0 if it is not in the table."""
        indices = np.searchsorted(self.keys, keys := self._keys_of(pre_tokens))
        return np.where(self.keys[indices] == keys, self.counts[indices], 0)

    @staticmethod
    def _keys_of(pre_tokens: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Encode as padded bytes plus length. Long pre-tokens get a length no stored key has."""
        data, offsets = to_byte_buffers(pre_tokens)
        lengths = np.minimum(np.diff(offsets), _MAX_BROADCAST_TOKEN_BYTES + 1)
        width = _MAX_BROADCAST_TOKEN_BYTES + 2
        keys = np.zeros((len(lengths), width), np.uint8)
        keys[np.arange(width) < lengths[:, None]] = data[
            expand_ranges(offsets[:-1], lengths)
        ]
        keys[:, -1] = lengths
        return keys.view(f"S{width}").ravel()


def count_tokens(
    docs: DataFrame, model_path: str, max_broadcast: int = 1 << 22
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` in UTF-8, and ``n_tokens`` for each input row.

    BOS and EOS tokens are not counted, and control strings such as ``<s>`` are ordinary text. Null
    or empty text has no tokens. Rows with a null or duplicate id are counted independently, and
    other columns are ignored. A task needs up to 30 times the size of its longest text in memory.

    A pre-token is broadcast if it has at most 24 bytes and makes up more than ``1 / max_broadcast``
    of all occurrences, so the broadcast has fewer than ``max_broadcast`` entries for any corpus.
    """
    counts = scratch_table(compute_piece_counts(docs, model_path))
    total = counts.agg(F.sum("occurrences")).first()[0] or 0
    is_short = length("pre_token") <= _MAX_BROADCAST_TOKEN_BYTES
    is_frequent = is_short & (col("occurrences") > max(1, total // max_broadcast))
    lookup = PieceCountLookup.of(
        counts.filter(is_frequent).select("pre_token", "n_pieces").toArrow()
    )
    # Broadcast a plain tuple: pickle refers to the class by name, and executors may fail to import it.
    broadcast_lookup = docs.sparkSession.sparkContext.broadcast(tuple(lookup))
    compute_frequencies = partial(_compute_frequencies, frequent=broadcast_lookup)

    texts = docs.select(
        col("doc_id").cast("long"),
        *alias_columns(
            version=text_version(),
            n_bytes=length(text_bytes()),
            text=_normalized_text(),
        ),
    )
    # Salt null join keys to avoid skew. Any value works, as long as the rows do not all share one.
    join_key = coalesce(
        "pre_token", F.hash("doc_id", "version").cast("string").cast("binary")
    )
    frequencies = map_batches(texts, compute_frequencies, _FREQUENCY_SCHEMA).withColumn(
        "pre_token", join_key
    )
    joined = lookup_join(frequencies, counts.filter(~is_frequent), "pre_token", "left")

    token_count = col("amount") * when(isnull("n_bytes"), col("n_pieces")).otherwise(1)
    doc_totals = joined.groupBy("doc_id", "version").agg(
        *alias_columns(
            n_bytes=F.max("n_bytes"),
            tokens=F.sum(token_count),
            repeats=count("n_bytes"),
        )
    )
    n_tokens = expr("tokens div repeats").alias("n_tokens")
    return explode_repeats(doc_totals.select("doc_id", "n_bytes", n_tokens, "repeats"))


def compute_piece_counts(docs: DataFrame, model_path: str) -> DataFrame:
    """Return each distinct ``pre_token`` in the corpus with its ``occurrences`` and ``n_pieces``.

    Raises ``ValueError`` if the model normalizes text or has pieces that span words or lines.
    """
    model = Path(model_path).read_bytes()
    if not _has_additive_token_counts(SentencePieceProcessor(model_proto=model)):
        raise ValueError(f"the tokens of {model_path} cannot be counted word by word")
    texts = docs.select(_normalized_text().alias("text"))
    batch_counts = map_batches(
        texts, _count_occurrences, "pre_token binary, occurrences long"
    )
    corpus_counts = batch_counts.groupBy("pre_token").agg(
        F.sum("occurrences").alias("occurrences")
    )
    return map_batches(
        corpus_counts, partial(_count_pieces, model=model), _PIECE_COUNT_SCHEMA
    )


def _has_additive_token_counts(model: SentencePieceProcessor) -> bool:
    cross_boundary_pattern = re.compile(
        f"[^{SPACE_MARKER}]{SPACE_MARKER}|.\n|\n.", re.DOTALL
    )
    probe = " A  ﬁ\n\tb "
    return (
        not any(
            cross_boundary_pattern.search(model.id_to_piece(piece_id))
            for piece_id in range(len(model))
        )
        and model.is_byte(model.piece_to_id("<0x0A>"))
        and model.normalize(probe) == f" {probe}".replace(" ", SPACE_MARKER)
    )


def _normalized_text() -> Column:
    """Replace space markers with spaces and prefix non-empty text with a space, like the model."""
    text = replace(col("text").cast("string"), lit(SPACE_MARKER), lit(" "))
    return when(col("text") != "", concat(lit(" "), text)).cast("binary")


def _pre_tokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    data, offsets = to_byte_buffers(texts)
    is_space = data == ord(" ")
    is_line_feed = data == ord("\n")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        (is_space[1:] & ~is_space[:-1]) | is_line_feed[1:] | is_line_feed[:-1]
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return binary_array(data, boundaries).dictionary_encode(), np.searchsorted(
        boundaries, offsets
    )


def _count_occurrences(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        pre_tokens, _ = _pre_tokenize(batch["text"])
        yield pre_tokens.dictionary, np.bincount(pre_tokens.indices.to_numpy())


def _count_pieces(batches: Iterable[pa.RecordBatch], model: bytes) -> Iterator[Columns]:
    """Count pieces per pre-token. A leading line feed isolates it from the model's dummy prefix."""
    processor = SentencePieceProcessor(model_proto=model)
    prefix_length = len(processor.encode("\n"))
    for batch in batches:
        texts = [b"\n" + pre_token for pre_token in batch["pre_token"].to_pylist()]
        yield *batch.columns, [
            len(ids) - prefix_length for ids in processor.encode(texts, num_threads=1)
        ]


def _compute_frequencies(
    batches: Iterable[pa.RecordBatch], frequent: Broadcast
) -> Iterator[Columns]:
    for batch in batches:
        pre_tokens, offsets = _pre_tokenize(batch["text"])
        vocab = pre_tokens.dictionary
        doc_ids = batch["doc_id"]
        versions = batch["version"]
        pairs = offsets_to_row_indices(offsets) << 32 | pre_tokens.indices.to_numpy()
        pairs, frequencies = np.unique(pairs, return_counts=True)
        rows, vocab_ids = pairs >> 32, pairs & 0xFFFFFFFF

        piece_counts = PieceCountLookup(*frequent.value).n_pieces(vocab)[vocab_ids]
        token_counts = row_sums(
            piece_counts * frequencies, np.searchsorted(rows, np.arange(len(offsets)))
        )
        yield doc_ids, versions, pa.nulls(len(batch)), token_counts, batch["n_bytes"]

        is_rare = piece_counts == 0
        rows = rows[is_rare]
        rare_pre_tokens = vocab.take(vocab_ids[is_rare])
        yield doc_ids.take(rows), versions.take(rows), rare_pre_tokens, frequencies[
            is_rare
        ], pa.nulls(len(rows))
