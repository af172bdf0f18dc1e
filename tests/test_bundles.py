"""Tests for importing solver output folders (bundles)."""

import json

import pandas as pd
import pytest

from gridloom.errors import InputError
from gridloom.plans.compare.welfare import cost_based_welfare, welfare_effects
from gridloom.plans.ingest import bundles
from gridloom.plans.publish.upkeep import list_job_findings
from gridloom.plans.reports.hourly import hourly_balance
from gridloom.sources.bundle_store import BundleStore
from tests import systems
from tests.support import (
    assert_matches_sql,
    hour,
    query,
    collect_tuples,
    write_files,
    write_folder,
)

pytestmark = pytest.mark.usefixtures("side_by_side")


def make_csv_bundle(folder: str, mw: float) -> dict[str, str]:
    return {
        f"{folder}/plants.csv": "name,carrier,p_nom,build_year\nwind_2030,wind,100,2030",
        f"{folder}/plants_p.csv": f"period,timestep,wind_2030\n2030,2009-01-01 00:00:00,{mw}",
        f"{folder}/marginal_price.csv": "period,timestep,electricity\n2030,2009-01-01 00:00:00,50",
    }


def test_import_from_directory_tree_matches_reference_sql(spark, awkward_dir, tmp_path):
    file_contents_sql = """SELECT path, string_agg(line, chr(10) ORDER BY line_no) AS text
        FROM (SELECT DISTINCT * FROM file_lines) GROUP BY 1"""
    source = write_files(
        tmp_path / "in", dict(query(awkward_dir, file_contents_sql).values)
    )
    assert_matches_sql(bundles.run_catalog(spark, source), "run_catalog", awkward_dir)
    dispatch_df = bundles.result_bundle_import(spark, source, f"{tmp_path}/store")
    assert_matches_sql(dispatch_df, "result_bundle_import", awkward_dir)
    incomplete_df = list_job_findings(
        spark, f"{tmp_path}/store", "bundle_import"
    ).where("reason = 'incomplete'")
    assert collect_tuples(incomplete_df, "folder", "files") == [
        ("output/c/weather_2009", ["plants_p.csv"])
    ]


def test_reimport_overwrites_only_the_reimported_bundle(spark, tmp_path):
    output = f"{tmp_path}/store"
    extra_files = {
        "output/a/links_p0.csv": "period,timestep,x\n2030,2009-01-01 00:00:00,3",
        "output/b/model_metadata.json": '{"active_model": "B", "weather_year": 2009, "solver": "s"}',
    }
    initial_source = write_files(
        tmp_path / "1",
        {
            **make_csv_bundle("output/a", 1),
            **make_csv_bundle("output/b", 2),
            **extra_files,
        },
    )
    bundles.result_bundle_import(spark, initial_source, output)
    store = BundleStore(spark, output)
    assert store.table("hourly_flows").count() == 1

    dispatch_df = bundles.result_bundle_import(
        spark, write_files(tmp_path / "2", make_csv_bundle("output/a", 7)), output
    )
    assert collect_tuples(dispatch_df, "folder", "bus", "dispatch_mw") == [
        ("output/a", "electricity", 7),
        ("output/b", "electricity", 2),
    ]
    assert collect_tuples(store.catalog(), "scenario", "weather_year", "solver") == [
        ("B", 2009, "s"),
        ("a", None, None),
    ]
    assert store.table("hourly_flows").count() == 0
    assert ("state_of_charge_mwh", "double") in store.table(
        "hourly_storage_levels"
    ).dtypes
    assert collect_tuples(hourly_balance(spark, output), "demand", "price") == [
        (2, 50),
        (7, 50),
    ]


def test_root_folder_is_a_run_only_without_nested_runs(spark, tmp_path):
    source = write_files(tmp_path, {"output/a/plants.csv": "name"})
    with pytest.raises(InputError, match="no folder"):
        bundles.run_catalog(spark, source)
    write_files(tmp_path, make_csv_bundle("output", 1))
    assert collect_tuples(bundles.run_catalog(spark, source), "folder", "scenario") == [
        ("output", None)
    ]
    write_files(tmp_path, make_csv_bundle("output/a/weather_1995", 1))
    assert collect_tuples(
        bundles.run_catalog(spark, source), "scenario", "weather_year"
    ) == [("a", 1995)]


def make_parquet_bundle(
    folder: str, mw: float = 100, price: float = 9, old: bool = False, **metadata
) -> dict[str, bytes]:
    """Build a pandas-written bundle for one wind farm and one hour. Legacy (`old`) bundles omit the generator's bus."""
    plant = {
        "generator": ["DK_wind_2030"],
        "carrier": "wind",
        "build_year": 2030,
        **({} if old else {"bus": "DK"}),
    }
    time_cols = {
        "period": [2030],
        "timestep": pd.Series([hour(0)], dtype="datetime64[ns]"),
    }
    costs = {
        "lifetime": 30,
        "capital_cost": 1e5,
        "marginal_cost": 0.0,
        "battery_technology": pd.NA,
    }
    tables = {
        "optimal_capacities": pd.DataFrame({**plant, **costs, "p_nom_opt_mw": mw}),
        "hourly_dispatch": pd.DataFrame({**time_cols, **plant, "dispatch_mw": 5.0}),
        "hourly_prices": pd.DataFrame(
            {**time_cols, "bus": "DK", "price_eur_per_mwh": price}
        ),
        "hourly_interconnector_flows": pd.DataFrame(
            columns=["period", "timestep", "link"]
        ),
    }
    files = {
        f"output/{folder}/{name}.parquet": table.to_parquet()
        for name, table in tables.items()
    }
    metadata_json = json.dumps({"model_regions": {"DK": {}}, **metadata})
    return {**files, f"output/{folder}/model_metadata.json": metadata_json.encode()}


def make_forced_run_metadata(base_output_dir: str) -> dict:
    return {
        "base_model_case": "S",
        "forced_capacity": {"extra_mw": 10, "base_output_dir": base_output_dir},
    }


def test_imported_runs_use_case_weights_and_pair_by_base_output_dir(spark, tmp_path):
    source = write_folder(
        tmp_path / "in", only=["model_cases"], model_cases=[systems.case("A")]
    )
    write_files(
        tmp_path / "in",
        {
            **make_parquet_bundle("S/weather_2009", mw=1),
            **make_parquet_bundle(
                "renamed +ø/weather_2009", old=True, active_model="S"
            ),
            **make_parquet_bundle(
                "more/weather_2009",
                mw=110,
                price=7,
                **make_forced_run_metadata("output/renamed +ø/weather_2009/"),
            ),
        },
    )
    output = f"{tmp_path}/store"
    measures_df = bundles.import_parquet_bundles(spark, source, output).where(
        "folder LIKE '%ø%'"
    )
    assert collect_tuples(measures_df.drop("folder")) == [
        ("dispatch_mw", "DK_wind_2030", 2030, hour(0), "DK", None, "wind", 2030, 5),
        ("p_nom_opt_mw", "DK_wind_2030", None, None, "DK", None, "wind", 2030, 100),
        ("price_eur_per_mwh", "DK", 2030, hour(0), "DK", None, None, None, 9),
    ]
    # Over ten years: 10 MW of extra capacity at 100,000 EUR/MW, and 5 MWh priced 2 EUR/MWh lower.
    assert collect_tuples(
        cost_based_welfare(spark, output), "sew_meur", "sew_meur_per_mw"
    ) == [(-10, -1)]
    effect = welfare_effects(spark, output).where("level = 'all'").first()
    assert (
        effect.consumer_surplus_meur,
        effect.producer_surplus_meur,
    ) == pytest.approx((1e-4, -10.0001))


def test_registry_reports_unreadable_unweighted_and_unpaired_bundles(spark, tmp_path):
    files = {
        **make_parquet_bundle("S"),
        **make_parquet_bundle("S/weather_1995", price=float("inf")),
        **make_parquet_bundle("torn"),
        "output/torn/hourly_interconnector_flows.parquet": b"PAR1",
        "output/half/notes.txt": b"",
        **make_parquet_bundle(
            "by name/weather_1995", **make_forced_run_metadata("output/gone")
        ),
        **make_parquet_bundle(
            "orphan/weather_1995", **make_forced_run_metadata("output/torn")
        ),
        **make_parquet_bundle(
            "island/weather_2009",
            base_model_case="S",
            dispatch_model=True,
            source_weather_year=1995,
        ),
        **make_parquet_bundle("stranger", forced_capacity={}),
    }
    file_rows = [{"path": path, "content": content} for path, content in files.items()]
    source = write_folder(
        tmp_path / "1", bundle_files=file_rows, model_cases=[systems.case("A")]
    )
    output = f"{tmp_path}/store"
    registry_df = bundles.bundle_run_registry(spark, source, output)
    assert collect_tuples(
        registry_df,
        "scenario",
        "kind",
        "base_folder",
        "paired_by",
        "weight",
        "weight_known",
    ) == [
        ("S", "base", None, None, 10, True),
        ("by name", "forced", "output/S/weather_1995", "name", 10, True),
        ("island", "fixed", "output/S/weather_1995", "name", 10, True),
        ("orphan", "forced", None, None, 10, True),
        ("stranger", "base", None, None, 1, False),
    ]
    assert (
        BundleStore(spark, output).table("hourly_prices", "S").first().price_eur_per_mwh
        is None
    )

    bundles.bundle_run_registry(
        spark,
        write_files(tmp_path / "2", make_parquet_bundle("torn")),
        output,
        "output",
        {2030: 5},
    )
    assert collect_tuples(
        list_job_findings(spark, output, "bundle_import"), "folder", "reason"
    ) == [
        ("output/S", "not_a_run_folder"),
        ("output/half", "incomplete"),
        ("output/orphan/weather_1995", "no_base"),
        ("output/stranger", "no_weight"),
    ]
