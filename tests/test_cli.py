"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from gridloom import cli
from gridloom.operators.wide_profiles import FactorLayout
from tests.support import collect_tuples

PROJECT_ROOT = Path(__file__).parents[1]


def test_runs_job_with_options_and_saves_result(spark, small_dir, tmp_path):
    cli.main(
        [
            "forced_capacity_bounds",
            small_dir,
            "--extras-mw",
            "[1, 2.5]",
            "--save",
            f"{tmp_path}/out.parquet",
        ]
    )
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/out.parquet").select("extra_mw").distinct()
    ) == [(1,), (2.5,)]


def test_options_are_parsed_by_type():
    options = cli.build_parser().parse_args(
        ["model_inputs_build", "data", "--scenario", "007", "--period", "2030"]
    )
    assert (options.scenario, options.period) == ("007", 2030)
    options = cli.build_parser().parse_args(
        ["capacity_factor_ingest", "in", "--layout", "{prefix: X}", "--strict", "true"]
    )
    assert (options.layout, options.strict) == (FactorLayout(prefix="X"), True)
    assert (
        cli.build_parser()
        .parse_args(["adequacy_report", "data", "--whole-system"])
        .whole_system
        is True
    )


def test_invalid_input_exits_with_error_message(small_dir):
    with pytest.raises(SystemExit, match="no case matches"):
        cli.main(["model_inputs_build", small_dir, "--scenario", "nobody"])


def test_help_and_docs_cover_every_job():
    help_text = cli.build_parser().format_help()
    job_docs = (PROJECT_ROOT / "docs/jobs.md").read_text(encoding="utf-8")
    for name, job in cli.discover_jobs().items():
        assert name in help_text
        assert f"`{name}`" in job_docs and job.__doc__.splitlines()[0] in job_docs


def test_example_cases_pass_validation(spark, tmp_path):
    data_dir = str(tmp_path)
    table_path = f"{tmp_path}/model_cases.parquet"
    cli.main(
        [
            "import_case_files",
            str(PROJECT_ROOT / "examples"),
            "--output",
            table_path,
            "--strict",
        ]
    )
    cli.main(["case_validation", data_dir, "--strict"])
    assert collect_tuples(spark.read.parquet(table_path), "scenario") == [
        ("Linked",),
        ("North",),
    ]
