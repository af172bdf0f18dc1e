"""Test publications that have too many scenarios for one partition folder per scenario."""

from pathlib import Path

import pandas as pd
import pytest

from gridloom.plans.ingest import bundles
from gridloom.plans.market import imported, islanding, portfolios, studies
from gridloom.plans.prepare import inputs
from gridloom.plans.publish import results
from gridloom.sources import bundle_store
from gridloom.sources.bundle_store import BundleStore
from tests import systems
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_tuples,
    write_folder,
)
from tests.test_shared_store import write_source_data
from tests.test_stores import write_solved_runs

LARGE_COUNT = 600


def list_scenario_folders(store_dir: Path) -> set[str]:
    return {
        folder.name.partition("=")[2]
        for folder in store_dir.glob("*/publication=*/scenario_folder=*")
    }


def test_large_islanding_study_writes_few_files_and_rerun_replaces_only_selected_run(
    spark, tmp_path
):
    def run_study(demand_mw: float, **filters) -> None:
        data_dir = write_folder(
            tmp_path / str(demand_mw),
            model_cases=[
                systems.case("AB", scenario=f"S{n}") for n in range(LARGE_COUNT)
            ],
            model_runs=[
                systems.run(n, "AB", scenario=f"S{n}") for n in range(LARGE_COUNT)
            ],
            optimal_capacities=[
                systems.asset(n, "A", "gas", 9, 1) for n in range(LARGE_COUNT)
            ],
            demand_profiles=systems.demand("A", [demand_mw]),
        )
        islanding.islanding_study(spark, data_dir, store.root, **filters)

    store = BundleStore(spark, f"{tmp_path}/store")
    format_scenario = "A_dispatch_fixed_2030_from_S{}_A_weather_2009".format
    run_study(5)
    assert len(store.table("hourly_dispatch").inputFiles()) == 2
    run_study(7, source_run_id=3)
    assert collect_tuples(
        store.table("hourly_dispatch"), "weather_year", "dispatch_mw"
    ) == [(2009, 5)] * 599 + [(2009, 7)]
    assert [
        collect_tuples(
            store.table("hourly_dispatch", format_scenario(n)), "dispatch_mw"
        )
        for n in (2, 3)
    ] == [[(5,)], [(7,)]]


def test_large_publication_writes_few_files_and_replaces_runs_in_dedicated_folders(
    spark, tmp_path
):
    output = f"{tmp_path}/store"
    results.result_store_publish(
        spark,
        write_solved_runs(tmp_path / "few", (-1, "S1", 0, True), (-2, "T", 0, True)),
        output,
    )
    many_runs_dir = write_solved_runs(
        tmp_path / "many", *((n, f"S{n}", 1, False) for n in range(LARGE_COUNT))
    )
    contents = collect_tuples(
        results.result_store_publish(spark, many_runs_dir, output),
        "run_id",
        "flow_rows",
        "dispatch_mwh",
    )
    assert contents == [(-2, 1, -2), *((n, 0, n) for n in range(LARGE_COUNT))]
    assert (
        len(
            list(tmp_path.glob("store/hourly_dispatch/*/*/weather_year=2009/*.parquet"))
        )
        == 4
    )


@pytest.fixture
def crowded(monkeypatch, tmp_path) -> Path:
    """Return a store path and force shared folders, even for a single scenario."""
    monkeypatch.setattr(bundle_store, "MAX_OWN_FOLDERS", 0)
    return tmp_path / "store"


def test_model_inputs_use_shared_folders(spark, awkward_dir, crowded):
    result_df = inputs.model_inputs_build(spark, awkward_dir, str(crowded))
    assert assert_matches_sql(result_df, "model_inputs_build", awkward_dir)
    assert list_scenario_folders(crowded) == {"shared"}
    for file in crowded.glob("bus_inputs/*/*/*/*.parquet"):
        assert (
            pd.read_parquet(file)
            .set_index(["scenario", "period", "timestep"])
            .index.is_monotonic_increasing
        )


def test_scenario_sweep_uses_shared_folders(spark, awkward_dir, crowded):
    result_df = studies.scenario_dispatch_sweep(spark, awkward_dir, str(crowded))
    assert assert_matches_sql(result_df, "scenario_dispatch_sweep", awkward_dir)
    assert list_scenario_folders(crowded) == {"shared"}


def setup_wind_candidates(spark, base_dir: Path, buses: str) -> tuple:
    """Return a data directory and two candidates; the 10 MW wind candidate displaces all gas at the first bus."""
    wind = systems.asset(1, "A", "wind_2030", 1, 0, "wind")
    data_dir = write_folder(
        base_dir / "data",
        model_cases=[systems.case(buses)],
        model_runs=[systems.run(1, buses)],
        optimal_capacities=[
            wind,
            *(systems.asset(1, bus, "gas", 20, 5) for bus in buses),
        ],
        demand_profiles=[row for bus in buses for row in systems.demand(bus, [10])],
        capacity_factors=systems.factors("A", "onshore_wind", [1]),
    )
    candidate_exprs = (
        "1L AS run_id",
        "id AS candidate",
        "'A_wind_2030' AS asset",
        "10 * id AS mw",
    )
    return data_dir, spark.range(2).selectExpr(*candidate_exprs)


def read_wind_dispatch(spark, store_dir: Path) -> list[tuple]:
    return collect_tuples(
        BundleStore(spark, str(store_dir))
        .table("hourly_dispatch")
        .where("carrier = 'wind'"),
        "dispatch_mw",
    )


def test_forced_build_reselection_uses_shared_folders(spark, tmp_path, crowded):
    portfolios.forced_build_reselection(
        spark, *setup_wind_candidates(spark, tmp_path, "AB"), str(crowded)
    )
    assert read_wind_dispatch(spark, crowded) == [
        (10,),
        (10,),
    ] and list_scenario_folders(crowded) == {"shared"}


def test_imported_store_study_returns_same_results_with_shared_folders(
    spark, tmp_path, monkeypatch
):
    source_dir = str(write_source_data(tmp_path))
    expected = imported.imported_store_study(spark, source_dir, extra_mw=40).toPandas()
    monkeypatch.setattr(bundle_store, "MAX_OWN_FOLDERS", 0)
    actual_df = imported.imported_store_study(
        spark, source_dir, f"{tmp_path}/store", extra_mw=40
    )
    assert_same_rows(actual_df.toPandas(), expected)
    assert len(expected) and list_scenario_folders(tmp_path / "store") == {"shared"}


def test_linked_portfolio_choice_uses_shared_folders(spark, tmp_path, crowded):
    portfolios.linked_portfolio_choice(
        spark, *setup_wind_candidates(spark, tmp_path, "AB"), str(crowded)
    )
    assert read_wind_dispatch(spark, crowded) == [(10,)] and list_scenario_folders(
        crowded
    ) == {"shared"}


def test_parquet_import_returns_same_results_with_shared_folders(
    spark, tmp_path, monkeypatch
):
    source_dir = str(write_source_data(tmp_path))
    expected = collect_tuples(bundles.import_parquet_bundles(spark, source_dir))
    monkeypatch.setattr(bundle_store, "MAX_OWN_FOLDERS", 0)
    assert (
        collect_tuples(
            bundles.import_parquet_bundles(spark, source_dir, f"{tmp_path}/store")
        )
        == expected
    )
    assert expected and list_scenario_folders(tmp_path / "store") == {"shared"}


def test_bundle_registry_uses_shared_folders(spark, tmp_path, crowded):
    registered_df = bundles.bundle_run_registry(
        spark, str(write_source_data(tmp_path)), str(crowded)
    )
    stored_df = (
        BundleStore(spark, str(crowded))
        .table("hourly_dispatch")
        .select("folder", "period")
        .distinct()
    )
    assert collect_tuples(stored_df) == collect_tuples(
        registered_df, "folder", "period"
    ) and list_scenario_folders(crowded) == {"shared"}


def test_single_bus_portfolio_choice_uses_shared_folders(spark, tmp_path, crowded):
    portfolios.single_bus_portfolio_choice(
        spark, *setup_wind_candidates(spark, tmp_path, "A"), str(crowded)
    )
    assert read_wind_dispatch(spark, crowded) == [(10,)] and list_scenario_folders(
        crowded
    ) == {"shared"}


def test_linked_sweep_uses_shared_folders(spark, awkward_dir, crowded):
    result_df = studies.linked_dispatch_sweep(spark, awkward_dir, str(crowded))
    assert assert_matches_sql(result_df, "linked_dispatch_sweep", awkward_dir)
    assert list_scenario_folders(crowded) == {"shared"}


def test_csv_import_uses_shared_folders(spark, awkward_dir, crowded):
    result_df = bundles.result_bundle_import(spark, awkward_dir, str(crowded))
    assert assert_matches_sql(result_df, "result_bundle_import", awkward_dir)
    assert list_scenario_folders(crowded) == {"shared"}
