"""Test helpers for building small inputs and comparing results."""

import math
import os
import subprocess
import sys
import uuid
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketspark import Marketplace
from marketspark.definitions import build_definition_sql
from marketspark.sources.catalog import STORED_NAMES
from marketspark.sources.schemas import ALL_TABLES

SQL_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}

# Force small inputs through the same execution paths that large inputs take on a cluster.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
_PACKAGE_INSTALLED_EXIT_CODE = 77


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def frame(spark, schema: str, rows):
    """Create a DataFrame from a DDL schema string and row tuples."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(_to_arrow_table(struct_type, rows), struct_type)


def create_table_df(spark, name: str, rows):
    """Create an input table DataFrame from tuples or dicts. Missing columns default to null."""
    return spark.createDataFrame(
        _to_arrow_table(ALL_TABLES[name], rows), ALL_TABLES[name]
    )


def create_market(spark, **tables) -> Marketplace:
    """Create a Marketplace from the given rows. Unspecified tables are empty."""
    return Marketplace(lambda name: create_table_df(spark, name, tables.get(name, [])))


def write_table(path: Path, name: str, rows) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    # Streaming file sources skip hidden files, so write one and rename it to avoid partial reads.
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(_to_arrow_table(ALL_TABLES[name], rows), temp_path)
    temp_path.rename(path)


def write_files(output_dir: Path, files: dict[str, str]) -> str:
    for name, text in files.items():
        (output_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / name).write_bytes(text.encode())
    return str(output_dir)


def write_market(output_dir: Path, **tables) -> str:
    """Write the given rows as marketplace Parquet tables. Unspecified tables are empty."""
    for name in ALL_TABLES:
        write_table(
            output_dir / f"{STORED_NAMES.get(name, name)}.parquet",
            name,
            tables.get(name, []),
        )
    return str(output_dir)


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in ALL_TABLES:
        stored_name = STORED_NAMES.get(name, name)
        connection.execute(
            f"CREATE VIEW {stored_name} AS FROM '{data_dir}/{stored_name}.parquet'"
        )
    return connection


def copy_market_with_overrides(data_dir, output_dir: Path, **overrides: str) -> str:
    """Copy a marketplace dataset, overriding columns of the given tables with SQL expressions."""
    connection = connect_duckdb(data_dir)
    for name in ALL_TABLES:
        stored_name = STORED_NAMES.get(name, name)
        columns = (
            f"* REPLACE ({overrides[stored_name]})" if stored_name in overrides else "*"
        )
        connection.execute(
            f"COPY (SELECT {columns} FROM {stored_name}) TO '{output_dir}/{stored_name}.parquet'"
        )
    return str(output_dir)


def run_sql_definition(name: str, data_dir):
    """Run a SQL definition in DuckDB and return the result as a pandas DataFrame."""
    return connect_duckdb(data_dir).sql(build_definition_sql(name)).df()


def assert_matches_definition(df, name: str, data_dir) -> None:
    expected = connect_duckdb(data_dir).sql(build_definition_sql(name))
    assert [(column, SQL_TYPES[dtype]) for column, dtype in df.dtypes] == [
        (column, str(dtype)) for column, dtype in zip(expected.columns, expected.types)
    ]
    assert_rows(df, expected.fetchall())


def assert_rows(df, expected, tolerance: float = 1e-9) -> None:
    """Assert that ``df`` has exactly the expected rows, in any order, with a float tolerance."""
    actual = sorted(map(tuple, df.collect()), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        matches = [
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ]
        assert all(
            matches
        ), f"column {matches.index(False)} differs:\n{actual_row}\n{expected_row}"


def get_executed_plan(df) -> str:
    """Return the physical plan, including any adaptive query execution (AQE) changes so far."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_stages(spark):
    """Yield a list that is populated on exit with metrics for the stages run inside the block."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    stages = []
    sc.addJobTag(tag)
    try:
        yield stages
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    tracked_stage_ids = filter(sc.statusTracker().getStageInfo, stage_ids)
    stages.extend(map(jvm_sc.statusStore().lastStageAttempt, tracked_stage_ids))


def list_scratch_dirs(spark) -> set[Path]:
    return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("marketspark/*"))


def run_concurrently(func, cases) -> dict[object, Future]:
    """Return a completed future per case. Runs concurrently because small jobs leave cores idle."""
    with ThreadPoolExecutor(5) as pool:
        return {case: pool.submit(func, case) for case in cases}


def run_without_package_on_workers(work_dir: Path, code: str) -> None:
    """Run ``code`` with a ``spark`` session whose Python workers cannot import the package."""
    script = f"""
import importlib.util, sys
sys.path.insert(0, {str(Path(__file__).parents[1])!r})
from marketspark.session import build_session, run_concurrently
options = {{"spark.sql.shuffle.partitions": "2", "spark.checkpoint.dir": {str(work_dir)!r}}}
spark = build_session("local[4]", options | {{"spark.driver.memory": "3g"}})
found = spark.sparkContext.range(1).map(lambda _: bool(importlib.util.find_spec("marketspark")))
if found.first():
    sys.exit({_PACKAGE_INSTALLED_EXIT_CODE})
{code}"""
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    command = [sys.executable, "-c", script]
    process = subprocess.run(
        command, cwd=work_dir, env=env, capture_output=True, timeout=900
    )
    if process.returncode == _PACKAGE_INSTALLED_EXIT_CODE:
        pytest.skip("the library is installed, so every worker has it")
    assert process.returncode == 0, process.stderr.decode()[-4000:]


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _to_arrow_table(schema: StructType, rows) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    assert all(set(record) <= set(schema.names) for record in records)
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def _values_match(actual, wanted, tolerance: float) -> bool:
    if isinstance(actual, float) and wanted is not None:
        return math.isclose(actual, wanted, rel_tol=tolerance, abs_tol=tolerance)
    return actual == wanted


def _sort_key(row):
    """Sort by non-numeric values first, so floating-point noise rarely affects row order."""
    numeric = [
        (i, float(f"{v:.7g}")) for i, v in enumerate(row) if isinstance(v, int | float)
    ]
    non_numeric = [
        (i, str(v)) for i, v in enumerate(row) if not isinstance(v, int | float)
    ]
    return non_numeric, [(i, round(value, 6)) for i, value in numeric]
