from tests.support import run_without_package_on_workers

ALL_OPERATORS_SCRIPT = """
import corpus_pipeline
from marketspark.llm import queries

def chat(spark, folder):
    return queries.chat_example_audit(queries.read_table(spark, folder, "conversations"))

def loops(spark, folder):
    return queries.periodic_run_report(queries.read_table(spark, folder, "documents"))

names = '''near_duplicate_classes copied_passages repeated_bytes source_mix nearest_embeddings
    packed_sequences document_token_counts quality_verdicts bpe_round_trip benchmark_search
    toxicity_scores'''
jobs = [corpus_pipeline.run, *(getattr(queries, name) for name in names.split()), chat, loops]
assert all(run_concurrently(spark, lambda job: job(spark, {data_dir!r}).collect(), jobs))
"""


def test_all_operators_run_without_package_installed_on_executors(data_root, tmp_path):
    code = ALL_OPERATORS_SCRIPT.format(data_dir=str(data_root / "sf0.001"))
    run_without_package_on_workers(tmp_path, code)
