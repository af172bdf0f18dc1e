"""Test a single store shared by imported, published and study runs."""

import io
import json
from collections import defaultdict
from pathlib import Path

import pandas as pd
import pytest

from gridloom import plain_sql, schemas
from gridloom.errors import InputError
from gridloom.plans.compare.welfare import welfare_effects
from gridloom.plans.ingest import bundles
from gridloom.plans.market.imported import imported_store_study
from gridloom.plans.market.studies import forced_build_study
from gridloom.plans.publish.results import result_store_publish
from gridloom.plans.publish.upkeep import list_job_findings
from gridloom.sources.bundle_store import BundleStore
from gridloom.sources.pandas_files import BUNDLE_FILES
from gridloom.sources.tables import Tables
from tests import plain_market, systems
from tests.support import (
    assert_same_rows,
    query,
    collect_tuples,
    stopped_before_commit,
    write_files,
    write_folder,
)

pytestmark = pytest.mark.usefixtures("side_by_side")

LINK = systems.link("A", "B", 20)
WELFARE_COLUMNS = (
    "consumer_surplus_meur",
    "producer_surplus_meur",
    "congestion_rent_meur",
    "sew_meur",
    "reclearing_meur",
)


def make_solved_bundle(
    folder: str,
    wind: str = "wind_2030",
    wind_mw: float = 100,
    price: float = 60,
    **metadata,
) -> dict:
    """Build a two-hour bundle in which wind at A generates 50 and 25 MW and gas at B covers the remaining demand.

    Each row has a duplicate with a lower value.
    """
    assets = [
        systems.asset(0, "A", wind, wind_mw, 0, "wind", capital_cost=100),
        systems.asset(0, "B", "gas_2030", 100, 50),
        *(systems.shedding(0, bus) for bus in "AB"),
    ]
    tables = {
        "optimal_capacities": ("p_nom_opt_mw", assets),
        "hourly_dispatch": (
            "dispatch_mw",
            systems.dispatch(assets[0], [50, 25])
            + systems.dispatch(assets[1], [30, 55]),
        ),
        "hourly_prices": (
            "price_eur_per_mwh",
            [row for bus in "AB" for row in systems.prices(0, bus, [price] * 2)],
        ),
        "hourly_flows": ("flow_bus0_to_bus1_mw", systems.flows(0, LINK, [10, -15])),
    }
    model_metadata = {
        "model_regions": {bus: systems.region(bus) for bus in "AB"},
        "interconnectors": [LINK],
        **metadata,
    }
    files = {f"output/{folder}/model_metadata.json": json.dumps(model_metadata)}
    for name, (value_col, rows) in tables.items():
        pdf = pd.DataFrame(
            [{**row, value_col: row[value_col] - 1} for row in rows] + rows
        )
        files[f"output/{folder}/{BUNDLE_FILES[name]}"] = pdf.rename(
            columns={"asset": "generator"}
        ).to_parquet()
    return files


def write_source_data(tmp_path: Path) -> Path:
    """Write a solved base run and input profiles, with demand extending one hour beyond its dispatch."""
    write_folder(
        tmp_path / "data",
        only=["model_cases", "demand_profiles", "capacity_factors"],
        model_cases=[
            systems.case(
                "AB", [LINK], capacity_limits=[{"technology": "wind", "limit_mw": 150}]
            )
        ],
        demand_profiles=systems.demand("A", [40, 40, 0])
        + systems.demand("B", [40, 40, 7]),
        capacity_factors=systems.factors("A", "onshore_wind", [0.5, 0.25]),
    )
    return Path(
        write_files(
            tmp_path / "data",
            make_solved_bundle("S/weather_2009", run_at="2026-01-01T00:00:00+00:00"),
        )
    )


def test_imported_store_study_adds_forced_build_idempotently(spark, tmp_path):
    """Adding 40 MW congests the link in the first hour, so A's price is 0. All other prices fall from 60 to 50."""
    source_dir = write_source_data(tmp_path)
    imported_metadata = {
        "base_model_case": "S",
        "forced_capacity": {"extra_mw": 10, "base_output_dir": "output/S/weather_2009"},
    }
    write_files(
        source_dir,
        make_solved_bundle("older/weather_2009", price=99, active_model="S")
        | make_solved_bundle("S/weather_1990")
        | make_solved_bundle("S/weather_1991", wind="wind_2020")
        | make_solved_bundle("S/weather_1992", wind_mw=111)
        | make_solved_bundle("theirs/weather_2009", wind_mw=110, **imported_metadata),
    )
    output = f"{tmp_path}/store"
    study_folder = "output/S_forced_A_wind_2030_plus_40MW/weather_2009"
    for _ in range(2):
        effects_df = imported_store_study(
            spark, str(source_dir), output, extra_mw=40
        ).where("level = 'detail'")
        assert collect_tuples(
            effects_df, "folder", "base_folder", "origin", "bus", *WELFARE_COLUMNS
        ) == [
            pytest.approx((folder, "output/S/weather_2009", *rest))
            for folder, *rest in [
                (study_folder, "study", "A", 0.028, -0.0675, 0.005, -0.0345, 0.0005),
                (study_folder, "study", "B", 0.008, -0.0085, 0.005, 0.0045, -0.0005),
                (
                    "output/theirs/weather_2009",
                    "imported",
                    "A",
                    0,
                    -0.01,
                    0,
                    -0.01,
                    None,
                ),
                ("output/theirs/weather_2009", "imported", "B", 0, 0, 0, 0, None),
            ]
        ]
    assert collect_tuples(
        list_job_findings(spark, output, "imported_store_study"), "folder", "reason"
    ) == [
        ("output/S/weather_1990", "no_hours"),
        ("output/S/weather_1991", "unknown_asset"),
        ("output/S/weather_1992", "over_limit"),
    ]
    (run,) = BundleStore(spark, output).runs().where("origin = 'study'").collect()
    assert (run.folder, run.base_folder, run.forced_capacity) == (
        study_folder,
        "output/S/weather_2009",
        (100, 40, 140),
    )


def test_import_publish_study_and_welfare_pipeline_runs_in_one_folder(spark, tmp_path):
    folder = str(write_source_data(tmp_path))
    measures_df = bundles.import_parquet_bundles(spark, folder, output=folder)
    assert measures_df.where("measure = 'dispatch_mw'").count() == 8
    assert collect_tuples(
        result_store_publish(spark, folder, output=folder),
        "dispatch_rows",
        "dispatch_mwh",
    ) == [(4, 160)]
    forced_build_study(spark, folder, output=folder, extra_mw=40)
    # Over ten years: 20 MWh less gas in the first two hours, 7 MWh more in the third, and 40 MW at 100 EUR/MW.
    total_df = welfare_effects(spark, folder).where("level = 'all'")
    assert collect_tuples(total_df, "sew_meur") == [
        pytest.approx((10 * (1000 - 350 - 4000) / 1e6,))
    ]
    assert collect_tuples(BundleStore(spark, folder).runs(), "origin", "kind") == [
        ("imported", "base"),
        ("study", "forced"),
    ]


def test_failed_publication_preserves_findings(spark, tmp_path):
    source_dir = write_source_data(tmp_path)
    output = f"{tmp_path}/store"
    flows_path = source_dir / "output/S/weather_2009" / BUNDLE_FILES["hourly_flows"]
    valid_bytes = flows_path.read_bytes()
    flows_path.write_bytes(b"")
    bundles.import_parquet_bundles(spark, str(source_dir), output)
    flows_path.write_bytes(valid_bytes)
    with stopped_before_commit(output, 2):
        bundles.import_parquet_bundles(spark, str(source_dir), output)
    assert collect_tuples(
        list_job_findings(spark, output, "bundle_import"), "reason", "files"
    ) == [("unreadable", [flows_path.name])]
    assert BundleStore(spark, output).runs().isEmpty()


def test_schema_evolution_allows_new_columns_and_tables_but_rejects_type_changes(
    spark, tmp_path
):
    store = BundleStore(spark, f"{tmp_path}/store")
    runs_df = spark.range(2).selectExpr(
        "id AS run_id", "string(id) AS scenario", "2009S AS weather_year"
    )
    store.publish(
        runs_df, {"hourly_prices": runs_df.selectExpr("*", "7D AS price_eur_per_mwh")}
    )
    rerun_df = runs_df.where("run_id = 1").selectExpr(
        "5L AS run_id", "scenario", "weather_year", "'A' AS bus"
    )
    store.publish_runs(rerun_df, hourly_prices=rerun_df, hourly_flows=rerun_df)

    tables = Tables(spark, store.root)
    assert collect_tuples(store.runs(), "run_id", "folder") == [
        (0, "output/0/weather_2009"),
        (5, "output/1/weather_2009"),
    ]
    assert collect_tuples(tables.prices, "run_id", "bus", "price_eur_per_mwh") == [
        (0, None, 7),
        (5, "A", None),
    ]
    assert collect_tuples(tables.flows, "run_id") == [(5,)]
    with pytest.raises(InputError, match=r"another type for \['bus'\]"):
        store.publish(
            rerun_df, {"hourly_prices": runs_df.selectExpr("*", "1 AS bus")}, ["folder"]
        )

    BundleStore(spark, f"{tmp_path}/other").publish(runs_df.drop("run_id"), {})
    with pytest.raises(InputError, match="does not hold model runs"):
        bundles.import_parquet_bundles(
            spark, str(write_source_data(tmp_path)), f"{tmp_path}/other"
        )


def test_sample_bundle_study_matches_reference_implementation(
    spark, medium_dir, tmp_path
):
    actual = imported_store_study(spark, medium_dir, f"{tmp_path}/store").toPandas()
    runs = {
        run["folder"]: run
        for run in BundleStore(spark, f"{tmp_path}/store").runs().toArrow().to_pylist()
    }
    files = dict(pd.read_parquet(f"{medium_dir}/bundle_files.parquet").values)
    imported_results = {
        folder: reference_bundle(files, folder)
        for folder, run in runs.items()
        if run["origin"] == "imported"
    }

    def write_data_dir(name: str, results_by_folder: dict) -> str:
        rows_by_table = defaultdict(list)
        for folder, bundle in results_by_folder.items():
            for table, records in bundle.items():
                rows_by_table[table] += [
                    {**record, "run_id": runs[folder]["run_id"]} for record in records
                ]
        profiles = {
            name: query(medium_dir, f"FROM {name}")
            for name in ("demand_profiles", "capacity_factors")
        }
        write_folder(
            tmp_path / name,
            ["model_runs", *schemas.RESULT_TABLES],
            model_runs=runs.values(),
            **rows_by_table,
        )
        return write_files(
            tmp_path / name,
            {f"{name}.parquet": pdf.to_parquet() for name, pdf in profiles.items()},
        )

    weather = query(
        write_data_dir("profiles", {}), plain_sql.build_query("hours_in_any_weather")
    )
    folder_by_run_id = {run["run_id"]: folder for folder, run in runs.items()}
    study_folders = runs.keys() - imported_results.keys()
    assert study_folders and set(actual.origin) == {"imported", "study"}
    for extra_mw, columns in {
        1000: WELFARE_COLUMNS[:-1],
        0: WELFARE_COLUMNS[-1:],
    }.items():
        forced_results = {
            name: reference_forced_results(
                runs[name], imported_results, weather, extra_mw
            )
            for name in study_folders
        }
        expected = query(
            write_data_dir(str(extra_mw), imported_results | forced_results),
            plain_sql.build_query("welfare_effects"),
        )
        expected["folder"] = expected.run_id.map(folder_by_run_id)
        expected["reclearing_meur"] = expected.sew_meur.where(
            expected.folder.isin(study_folders)
        )
        compare_cols = ["folder", "level", "bus", "period", *columns]
        assert_same_rows(actual[compare_cols], expected[compare_cols])


def reference_bundle(files: dict[str, bytes], folder: str) -> dict[str, list[dict]]:
    """Read and deduplicate a bundle's tables, keeping the row with the largest value for each key."""
    columns_by_table = {
        "optimal_capacities": ["asset", "p_nom_opt_mw"],
        "hourly_dispatch": ["period", "timestep", "asset", "dispatch_mw"],
        "hourly_prices": ["period", "timestep", "bus", "price_eur_per_mwh"],
        "hourly_flows": ["period", "timestep", "link", "flow_bus0_to_bus1_mw"],
    }
    tables = {}
    for name, (*key_cols, value_col) in columns_by_table.items():
        if content := files.get(f"{folder}/{BUNDLE_FILES[name]}"):
            pdf = pd.read_parquet(io.BytesIO(content)).rename(
                columns={"generator": "asset"}
            )
            pdf = pdf.sort_values(value_col, ascending=False).drop_duplicates(key_cols)
            tables[name] = (
                pdf.astype(object).where(pdf.notna(), None).to_dict("records")
            )
    buses = {row["bus"] for row in tables["hourly_prices"]}
    for row in tables["optimal_capacities"] + tables["hourly_dispatch"]:
        row.setdefault(
            "bus",
            max(
                (bus for bus in buses if row["asset"].startswith(f"{bus}_")),
                default="electricity",
            ),
        )
    return tables


def reference_forced_results(
    run: dict, results: dict, weather: pd.DataFrame, extra_mw: float
) -> dict[str, list[dict]]:
    """Re-clear each hour of the base run with extra wind and return the tables. Parallel links are treated as one."""
    base_tables, (bus_a, bus_b) = results[run["base_folder"]], (
        region["bus"] for region in run["regions"]
    )
    link_mw = sum(
        link["capacity_mw"]
        for link in run["interconnectors"]
        if {link["bus0"], link["bus1"]} == {bus_a, bus_b}
    )
    assets = [
        {
            **asset,
            "p_nom_opt_mw": asset["p_nom_opt_mw"]
            + extra_mw * (asset["asset"] == f"{bus_a}_wind_2030"),
        }
        for asset in base_tables["optimal_capacities"]
    ]
    run_weather = weather[
        (weather.run_id == run["run_id"])
        & (weather.weather_year == run["weather_year"])
    ]
    column_mapping = {"demand_mw": "demand", "wind_cf": "wind", "solar_cf": "solar"}
    hourly_inputs = (
        run_weather.rename(columns=column_mapping)
        .set_index(["period", "timestep", "bus"])
        .to_dict("index")
    )
    tables = defaultdict(list, optimal_capacities=assets)
    for period, timestep in {
        (row["period"], row["timestep"]) for row in base_tables["hourly_dispatch"]
    }:
        time_key = {"period": period, "timestep": timestep}
        bus_inputs = {
            bus: hourly_inputs.get((period, timestep, bus)) for bus in (bus_a, bus_b)
        }
        if all(bus_inputs.values()):
            active_assets = plain_market.get_active_assets(assets, period)
            clearing = plain_market.clear(active_assets, bus_inputs, link_mw)
            tables["hourly_dispatch"] += [
                {**time_key, **asset, "dispatch_mw": clearing.dispatch[asset["asset"]]}
                for asset in active_assets
            ]
            tables["hourly_prices"] += [
                {**time_key, "bus": bus, "price_eur_per_mwh": clearing.prices[bus]}
                for bus in bus_inputs
            ]
            tables["hourly_flows"].append(
                {
                    **time_key,
                    "link": "",
                    "bus0": bus_a,
                    "bus1": bus_b,
                    "flow_bus0_to_bus1_mw": clearing.flow,
                }
            )
    return tables
