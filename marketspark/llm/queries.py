"""Queries that run the corpus operators on the tables in a data directory with standard settings.

Texts and token ids are reported as digests, which are small and easy to compare between runs.
Vocabulary files are read from ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment
variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_min,
    col,
    concat,
    concat_ws,
    crc32,
    expr,
    lit,
    regexp_extract_all,
    sha2,
    size,
    struct,
    transform,
)

from marketspark.functions.values import alias_columns
from marketspark.llm import (
    bpe,
    chat,
    jaccard,
    lexical,
    mixing,
    packing,
    periodic,
    quality,
    relative_lz,
    search,
    suffix_array,
    token_counts,
    toxicity,
)
from marketspark.llm.units import WORD_PATTERN
from marketspark.operators.joins import union_by_name
from marketspark.sources.workspace import result_folder

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
END_OF_TEXT = b"<|endoftext|>"
CONTEXT_TOKENS = 4096
SOURCE_WEIGHTS = (1, 2, 3)
TOXICITY_THRESHOLD = 0.7


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 vectors by inner product for every 100th vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search.search_top_k(
        vectors.filter(col("vec_id") % 100 == 0), vectors, unique_ids=True
    )


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Tokenise all documents and write them as packed training rows of 4,096 tokens."""
    vocabulary = bpe.ByteBpe(resolve_vocabulary_path(BYTE_VOCABULARY, tokenizer_dir))
    end_id = vocabulary.special_ids[END_OF_TEXT]
    layout = packing.PackFormat(
        CONTEXT_TOKENS, vocabulary.size, pad_id=end_id, end_id=end_id
    )
    tokens = bpe.encode(read_table(spark, data_dir, "documents"), vocabulary)
    output_path = result_folder(spark, "packed_sequences", data_dir, output_dir)
    return packing.write_packs(tokens, layout, output_path)


def chat_example_audit(turns: DataFrame) -> DataFrame:
    """Expand conversations into training examples and audit their contents."""
    return union_by_name(
        map(chat.audit, chat.build_examples_by_length(turns, keep_unanswered=True))
    )


def copied_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word sequences that occur in earlier documents and summarise each result."""
    deduplicated_df = relative_lz.remove_copied_passages(
        read_table(spark, data_dir, "documents")
    )
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", _words_digest("kept").alias("kept_sha256")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity of 0.8 on five-word shingles."""
    return jaccard.find_near_duplicates(read_table(spark, data_dir, "documents"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 100-byte substrings that occur earlier in the corpus and summarise each result."""
    docs = read_table(spark, data_dir, "documents")
    deduplicated_df = suffix_array.remove_repeated_bytes(docs, whole_characters=False)
    summary_cols = alias_columns(
        n_spans=size("removed").cast("long"), kept_sha256=sha2("kept", 256)
    )
    return deduplicated_df.select("doc_id", "n_bytes", "n_removed", *summary_cols)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the word count to sample per document, with round-robin source weights 1, 2 and 3."""
    docs = read_table(spark, data_dir, "documents")
    mixture_df = mixing.compute_mixture(
        docs, mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS)
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mixture_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count SentencePiece tokens per document and flag documents over the 4,096-token context."""
    model_path = resolve_vocabulary_path(PIECE_VOCABULARY, tokenizer_dir)
    counts_df = token_counts.count_tokens(
        read_table(spark, data_dir, "documents"), model_path
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's basic metrics, if it is too short or repetitive, and if it passes."""
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    evaluated_df = quality.evaluate_quality(
        read_table(spark, data_dir, "documents"), measures=measures
    )
    is_repetitive = (
        col("n_repeat_words") * 100 > col("n_words") * quality.MAX_REPEAT_PERCENT
    )
    base_failed = (col("n_words") < quality.MIN_WORDS) | is_repetitive
    return evaluated_df.select(
        "doc_id", *measures, base_failed.alias("base_failed"), "kept"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's byte-level BPE tokens and of the decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return encode_and_decode(docs, tokenizer_dir).drop("token_ids")


def encode_and_decode(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Round-trip each document through byte-level BPE.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256``, ``decoded_sha256`` and ``token_ids``.
    """
    vocabulary = bpe.ByteBpe(resolve_vocabulary_path(BYTE_VOCABULARY, tokenizer_dir))
    ids_csv = array_join(col("token_ids").cast("array<string>"), ",")
    return bpe.round_trip(docs, vocabulary).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        *alias_columns(
            ids_sha256=sha2(ids_csv, 256), decoded_sha256=sha2("decoded", 256)
        ),
        "token_ids",
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 matching documents per benchmark item, to check for contamination."""
    items = read_table(spark, data_dir, "benchmark").select(
        *alias_columns(query_id="item_id"), "text"
    )
    hits = lexical.search(items, read_table(spark, data_dir, "documents"))
    return hits.withColumnRenamed("query_id", "item_id")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity probability, holding out a third of labels for validation."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    scored_df = toxicity.score(docs, toxicity.train(docs, labels.filter(~held_out)))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id", *alias_columns(held_out=held_out, score="score", predicted=predicted)
    )


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Report each document's run count, longest run, and digests of its runs and collapsed text."""

    def build_sort_key(run: Column) -> Column:
        return struct(-run["length"], run.alias("run"))

    def format_run(run: Column) -> Column:
        return concat(
            concat_ws(",", run["start"], run["length"], run["period"]), lit("\n")
        )

    longest_run = array_min(transform("runs", build_sort_key))["run"]
    collapsed_df = periodic.collapse_runs(docs).withColumn("longest", longest_run)
    return collapsed_df.select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        "longest.*",
        expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        sha2(array_join(transform("runs", format_run), ""), 256).alias("runs_sha256"),
        _words_digest("kept").alias("collapsed_sha256"),
    )


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def resolve_vocabulary_path(filename: str, tokenizer_dir: str | None = None) -> str:
    if not (directory := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"name the folder that holds {filename}, or set TOKENIZER_DIR")
    return os.path.join(directory, filename)


def _words_digest(text_col: str) -> Column:
    return sha2(
        array_join(regexp_extract_all(text_col, lit(WORD_PATTERN), 0), " "), 256
    )
