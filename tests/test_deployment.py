from tests.support import run_without_package_on_workers

PYTHON_TASKS_SCRIPT = """
from marketspark.registry import QUERIES

names = "stream_seller_review_cost csv_catalog category_summary_leaders significant_coefficients"
names += " one_star_fixed_effects"
jobs = [QUERIES[name] for name in names.split()]
assert all(run_concurrently(spark, lambda job: job(spark, {data_dir!r}).collect(), jobs))
"""


def test_python_tasks_run_without_package_on_executors(data_root, tmp_path):
    code = PYTHON_TASKS_SCRIPT.format(data_dir=str(data_root / "sf0.001"))
    run_without_package_on_workers(tmp_path, code)
