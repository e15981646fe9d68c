"""Toxicity scoring with a factorization machine over hashed terms.

Terms are words and their prefixes (stems), so what the model learns about an insult generalizes to
its inflected forms. Spark draws a bounded sample of the labelled texts and selects the hash slots
associated with either label, plus the most frequent ones, which may matter only in interactions.
The model is fitted on these features and is small enough to ship with the scoring tasks.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count_if,
    desc,
    lit,
    ln,
    try_divide,
    xxhash64,
    zeroifnull,
)

from marketspark.functions.values import alias_columns
from marketspark.llm.arrays import (
    expand_ranges,
    list_array,
    lengths_to_offsets,
    row_sums,
    run_offsets,
)
from marketspark.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    TrainingConfig,
    fit,
    probability,
)
from marketspark.llm.frames import Columns, map_batches, valid_text, with_arrow_columns
from marketspark.llm.units import TermCounts, hash_strings
from marketspark.operators.joins import lookup_join, union_by_name
from marketspark.session import create_small_dataframe
from marketspark.sources.tables import Table
from marketspark.sources.workspace import ScratchTables

STEM_LENGTHS = (4, 5, 7)
# A text can have a thousand terms, so use a wide hash to avoid collisions with toxic terms.
_SLOT_BITS = 40
_N_COMMON_SLOTS = 256
# Critical value of the G-test at p = 0.001.
_CHI_SQUARE_THRESHOLD = 10.83
# Pseudo-count of texts added to each slot, split between the labels according to the class priors.
_SMOOTHING = 4
_MODEL_SCHEMA = "slots array<long>, bias array<double>, weights array<double>, factors array<double>"


class ToxicityModel(NamedTuple):
    """A factorization machine whose features are the hash ``slots``, sorted in ascending order."""

    slots: np.ndarray
    machine: FactorizationMachine

    def save(self, spark: SparkSession, path: str) -> None:
        row = [values.ravel() for values in (self.slots, *self.machine)]
        Table(spark, path).replace(create_small_dataframe(spark, _MODEL_SCHEMA, [row]))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        slots, bias, weights, factors = map(np.array, Table(spark, path).read().first())
        shape = len(factors) // max(len(slots), 1), len(slots)
        return cls(
            slots.astype(np.int64),
            FactorizationMachine(bias, weights, factors.reshape(shape)),
        )


def train(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    *,
    max_examples: int = 12_000,
    max_slots: int = 2048,
) -> ToxicityModel:
    """Train on the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1 in ``labels``.

    Uses at most ``max_examples`` full texts, half per label, and at most ``max_slots`` hash slots
    in addition to the most frequent ones. The bias is corrected for the true class proportions.

    Null ids and null labels are ignored, and an id with conflicting labels is treated as toxic. For
    duplicate ids, the text that sorts first is used, and identical texts are deduplicated per
    label. Null texts are treated as empty. With no training examples, every score is 0.5. Training
    is deterministic.
    """
    with ScratchTables() as scratch:
        sample, bias_correction = _sample_by_label(
            docs, labels, max_examples // 2, config.seed, scratch
        )
        texts = docs.select(col("doc_id").cast("long"), valid_text().alias("text"))
        grouped = texts.join(broadcast(sample), "doc_id").groupBy("doc_id", "toxic")
        examples = scratch.table(
            grouped.agg(F.min("text").alias("text")).drop("doc_id").distinct()
        )
        slots, prior_scales = _select_feature_slots(examples, max_slots)
        feature_matrix, targets = _collect_training_data(examples, slots)
    machine = fit(feature_matrix, targets, prior_scales, config)
    return ToxicityModel(slots, machine._replace(bias=machine.bias + bias_correction))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column with the probability that each text is toxic.

    The score depends only on the full text, so duplicate rows get the same score. Null and empty
    texts are scored from the bias alone. A task needs up to 30 times its longest text in memory.
    """
    # Unpack the model, since its class depends on modules that may not be available on executors.
    slots, machine = model

    def score_batch(texts: pa.Array) -> Columns:
        return [probability(machine.log_odds(features(texts, slots)))]

    return with_arrow_columns(docs, score_batch, [valid_text()], "score double")


def features(texts: pa.Array, slots: np.ndarray) -> SparseRows:
    """Return saturated term frequencies for ``slots``: 1 for one occurrence, and always below 2."""
    rows, matched_slots, counts = _hash_terms(texts, slots)
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    return SparseRows(
        offsets, np.searchsorted(slots, matched_slots), 2 * counts / (counts + 1)
    )


def _count_labels(df: DataFrame) -> np.ndarray:
    return np.array(df.agg(count_if(~col("toxic")), count_if("toxic")).first())


def _sample_by_label(
    docs: DataFrame,
    labels: DataFrame,
    max_per_label: int,
    seed: int,
    scratch: ScratchTables,
) -> tuple[DataFrame, float]:
    """Return a stratified sample of ids and labels, and the log-odds correction for downsampling."""
    doc_id = col("doc_id").cast("long")
    valid_labels = labels.select(doc_id, col("toxic").cast("boolean")).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(bool_or("toxic").alias("toxic"))
    labelled = scratch.table(
        lookup_join(docs.select(doc_id).distinct(), doc_labels, "doc_id")
    )
    sort_keys = xxhash64("doc_id", lit(seed)), "doc_id"
    samples = [
        labelled.filter(col("toxic") == v).sort(*sort_keys).limit(max_per_label)
        for v in (False, True)
    ]
    clean_log_ratio, toxic_log_ratio = np.log(
        np.maximum(_count_labels(labelled) / max_per_label, 1)
    )
    return union_by_name(samples), toxic_log_ratio - clean_log_ratio


def _select_feature_slots(
    examples: DataFrame, max_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select slots by G-test and frequency, with prior scales that grow with label association."""
    totals = dict(zip(("clean", "toxic"), _count_labels(examples).tolist()))
    class_priors = {
        label: (n + 1) / (sum(totals.values()) + 2) for label, n in totals.items()
    }
    batch_counts = map_batches(
        examples, _count_slots_by_label, "slot long, clean long, toxic long"
    )
    counts = batch_counts.groupBy("slot").agg(
        *[F.sum(label).alias(label) for label in totals]
    )

    doc_freq = col("clean") + col("toxic")
    cells = [(col(label), doc_freq * class_priors[label]) for label in totals]
    cells += [
        (n - col(label), n - doc_freq * class_priors[label])
        for label, n in totals.items()
    ]
    g_stat = 2 * sum(
        zeroifnull(observed * ln(try_divide(observed, expected)))
        for observed, expected in cells
    )
    counts = counts.filter(doc_freq > 1).withColumn("surprise", g_stat)
    significant = counts.filter(col("surprise") > _CHI_SQUARE_THRESHOLD).sort(
        desc("surprise"), "slot"
    )
    common = counts.sort(doc_freq.desc(), "slot").limit(_N_COMMON_SLOTS)

    log_clean, log_toxic = (
        ln(col(label) / class_priors[label] + _SMOOTHING) for label in totals
    )
    prior_scale = (1 + F.abs(log_toxic - log_clean) ** 3) / 10
    selected = (
        significant.limit(max_slots).union(common).select("slot", prior_scale).toArrow()
    )
    slots, first_indices = np.unique(selected[0].to_numpy(), return_index=True)
    return slots, selected[1].to_numpy()[first_indices]


def _collect_training_data(
    examples: DataFrame, slots: np.ndarray
) -> tuple[SparseRows, np.ndarray]:
    """Collect features and labels to the driver, in an order independent of partitioning."""
    input_cols = [col("text")]
    output_schema = "features array<int>, values array<float>"
    featurized = with_arrow_columns(
        examples, partial(_build_feature_arrays, slots=slots), input_cols, output_schema
    )
    keyed = featurized.select(
        *alias_columns(lot=xxhash64("text", "toxic")), "toxic", "features", "values"
    )
    _, labels, indices, values = map(
        pa.ChunkedArray.combine_chunks, keyed.toArrow().sort_by("lot")
    )
    offsets = lengths_to_offsets(indices.value_lengths().to_numpy())
    feature_matrix = SparseRows(
        offsets, indices.flatten().to_numpy(), values.flatten().to_numpy()
    )
    return feature_matrix, labels.to_numpy(zero_copy_only=False)


def _build_feature_arrays(texts: pa.Array, slots: np.ndarray) -> Columns:
    offsets, indices, values = features(texts, slots)
    return list_array(indices, offsets), list_array(values.astype(np.float32), offsets)


def _count_slots_by_label(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        rows, slots, _ = _hash_terms(batch["text"])
        packed_keys = np.sort(
            2 * slots + batch["toxic"].to_numpy(zero_copy_only=False)[rows]
        )
        runs = run_offsets(packed_keys // 2)
        toxic_counts = row_sums(packed_keys % 2, runs)
        yield packed_keys[runs[:-1]] // 2, np.diff(runs) - toxic_counts, toxic_counts


def _hash_terms(
    texts: pa.Array, slot_filter: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Return row indices, slots and term counts sorted by row, limited to ``slot_filter`` if set."""
    term_counts = TermCounts.of(texts)
    token_indices, slots = map(
        np.concatenate, zip(*_hash_words_and_stems(term_counts.distinct, slot_filter))
    )
    term_offsets = lengths_to_offsets(np.bincount(term_counts.terms))
    doc_freqs = np.diff(term_offsets)[token_indices]
    entry_indices = expand_ranges(term_offsets[token_indices], doc_freqs)
    keys = term_counts.rows[entry_indices] << _SLOT_BITS | np.repeat(slots, doc_freqs)
    order = np.argsort(keys)
    runs = run_offsets(keys[order])
    counts = row_sums(term_counts.counts[entry_indices[order]], runs)
    return *np.divmod(keys[order[runs[:-1]]], 1 << _SLOT_BITS), counts


def _hash_words_and_stems(
    tokens: pa.Array, slot_filter: np.ndarray | None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield token indices and hash slots, first for whole words and then for each stem length."""
    lower = pc.utf8_lower(tokens.cast(pa.large_string()))
    word_lists = pc.ascii_split_whitespace(
        pc.replace_substring_regex(lower, r"[^\pL\pM\pN]+", " ")
    )
    words = word_lists.flatten()
    token_indices = word_lists.value_parent_indices().to_numpy()
    lengths = pc.utf8_length(words).to_numpy()
    for stem_length in (0, *STEM_LENGTHS):
        terms = pc.utf8_slice_codeunits(
            words, 0, stem_length or None
        ).dictionary_encode()
        slots = (
            (hash_strings(terms.dictionary) + stem_length) % (1 << _SLOT_BITS)
        ).astype(np.int64)
        slot_mask = (
            np.full(len(slots), True)
            if slot_filter is None
            else pc.is_in(slots, pa.array(slot_filter))
        )
        term_indices = terms.indices.to_numpy()
        word_mask = np.asarray(slot_mask)[term_indices] & (
            lengths >= max(stem_length, 1)
        )
        yield token_indices[word_mask], slots[term_indices[word_mask]]
