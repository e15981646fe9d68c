"""From raw documents to training tokens: filter, deduplicate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All stages except the last preserve their input
columns, regardless of column names. Every stage accepts an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, length, struct, when

from marketspark.llm import jaccard, mixing, quality, queries, suffix_array
from marketspark.session import build_session
from marketspark.sources.tables import Table
from marketspark.sources.workspace import ScratchTables, scratch_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Apply the quality rules to the text column only. Null and empty texts are also dropped."""
    return quality.filter_by_quality(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate rows and keep the lowest id in each cluster of near-duplicates.

    Exact duplicates are identified by a null-safe comparison of id and text, ignoring other
    columns. Otherwise, rows with a null id or no words are not clustered and are retained.
    """
    return jaccard.drop_near_duplicates(docs)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping the first occurrence, and update ``n_chars``.

    Documents that become empty are dropped. Documents with nothing to remove and rows with a null
    id or text are unchanged. Duplicate rows have the same spans removed.
    """
    packed_df = docs.select(
        "doc_id", "text", struct("*").dropFields("text").alias("others")
    )
    deduped_df = suffix_array.remove_repeated_bytes(packed_df)
    is_unchanged = col("n_removed") == 0
    columns = {name: col("others")[name] for name in docs.columns}
    columns["text"] = when(isnotnull("text"), col("kept"))
    if "n_chars" in columns:
        columns["n_chars"] = when(is_unchanged, columns["n_chars"]).otherwise(
            length("kept")
        )
    retained_df = deduped_df.filter(is_unchanged | (col("kept") != ""))
    return retained_df.select(*[value.alias(name) for name, value in columns.items()])


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample with round-robin source weights of 1, 2 and 3, emitting each row up to three times.

    Ids are preserved and null is treated as a separate source. Rows with no words are dropped, and
    duplicate rows are sampled the same number of times.
    """
    return mixing.resample(
        docs, mixing.assign_round_robin_weights(docs, queries.SOURCE_WEIGHTS)
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with digests of the ids and of the decoded text.

    Null text is treated as empty.
    """
    return queries.encode_and_decode(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("ngram_jaccard_join", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_text),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet.

    The final result overwrites the table in ``output_dir`` if given. Otherwise it is written to a
    scratch table that lasts until the application ends.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    checkpoint_df = None
    *upstream_stages, (_, final_stage) = STAGES
    write_output = Table(spark, output_dir).replace if output_dir else scratch_table
    with ScratchTables() as scratch:
        for _, stage in upstream_stages:
            docs = checkpoint_df = scratch.table(
                stage(spark, docs, sf_dir), replacing=checkpoint_df
            )
        return write_output(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output", help="the folder in which to store the table of tokens"
    )
    arguments = parser.parse_args()
    tokens = run(build_session(), arguments.data, arguments.output)
    tokens.selectExpr("count(*) AS n_documents", "sum(n_tokens) AS n_tokens").show()
