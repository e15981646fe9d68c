import duckdb
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from marketspark.llm.bpe import ByteBpe
from marketspark.llm.queries import BYTE_VOCABULARY, resolve_vocabulary_path


@pytest.fixture(scope="session")
def sample_docs(sample_dir) -> list[tuple]:
    """Return (doc_id, text) for every sample document."""
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def sample_tables(sample_dir) -> duckdb.DuckDBPyConnection:
    """Return an in-memory DuckDB with views on the sample documents, embeddings and benchmark."""
    connection = duckdb.connect()
    for name in ("documents", "embeddings", "benchmark"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'")
    return connection


@pytest.fixture(scope="session")
def vocabulary() -> ByteBpe:
    return ByteBpe(resolve_vocabulary_path(BYTE_VOCABULARY))


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(resolve_vocabulary_path(BYTE_VOCABULARY))
