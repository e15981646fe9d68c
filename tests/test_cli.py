import pytest

from marketspark import cli
from marketspark.registry import QUERIES
from marketspark.sources.tables import Table
from tests.support import assert_matches_definition, write_files


def test_list_describes_every_query(capsys):
    assert cli.main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert set(descriptions) == set(QUERIES)


@pytest.mark.parametrize("name", ["seller_economics", "zip_centroids"])
def test_run_writes_result_under_query_name(spark, awkward_dir, tmp_path, name):
    assert (
        cli.main(["run", name, "--data", awkward_dir, "--output", str(tmp_path)]) == 0
    )
    assert_matches_definition(
        Table(spark, f"{tmp_path}/{name}").read(), name, awkward_dir
    )


def test_ingest_fails_on_invalid_value_only_in_strict_mode(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", {"our_order_items.csv": "price\nfree\n"})
    command = ["ingest", "--input", input_dir, "--output", f"{tmp_path}/out"]
    command += ["--strip", "our_", ".csv"]
    assert cli.main([*command, "--strict"]) == cli.EXIT_VALIDATION_FAILED
    assert cli.main(command) == 0


def test_build_without_exports_exits_before_writing_output(spark, tmp_path):
    with pytest.raises(SystemExit, match="no export"):
        cli.main(
            ["build", "--input", f"{tmp_path}/typo", "--output", f"{tmp_path}/out"]
        )
    assert not (tmp_path / "out").exists()


def test_strict_ingest_requires_infer_times_for_nonstandard_timestamps(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in", {"order_items.csv": "shipping_limit_date\n5.1.2023\n"}
    )
    command = [
        "ingest",
        "--input",
        input_dir,
        "--output",
        f"{tmp_path}/out",
        "--strict",
    ]
    assert (cli.main(command), cli.main([*command, "--infer-times"])) == (
        cli.EXIT_VALIDATION_FAILED,
        0,
    )
