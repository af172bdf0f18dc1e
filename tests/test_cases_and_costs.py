"""Tests for case file import and the derived costs, assets and model inputs, using hand-calculated values."""

import pytest

from gridloom.errors import InputError
from gridloom.functions.naming import forced_scenario
from gridloom.plans.prepare import cases, inputs, networks
from tests import systems
from tests.support import collect_tuples, write_files, write_folder

pytestmark = pytest.mark.usefixtures("side_by_side")

CASE_FILE = """
investment_periods: [2030, 2040]
climate_years: [1995, 2009]
active_model: South
model_cases:
  South:
    demand_zones: [S1, S2]
  Linked:
    regions:
      SE: {demand_zones: [S1, S2], capacity_factor_zone: S2}
      NO: {demand_zones: [NO], capacity_factor_zone: NO}
    interconnectors:
      - {bus0: SE, bus1: NO, capacity_mw: 700}
period_weights: {2030: 10, 2040: 5}
discount_rate: 0.05
gas_price_eur_per_mwh_fuel: {2030: 35, 2040: 40.5}
load_shedding: {variable_cost_eur_per_mwh: 9000, max_capacity_mw: 500000}
capacity_limits_mw: {wind: 4000, solar: 3000, gas_turbine: 2000, gas_turbine_cc: 1000, long: 500}
battery_technologies:
  long: {duration_hours: 10, investable_periods: [2040, 2060]}
"""


def test_case_file_produces_valid_cases_and_network_assets(spark, tmp_path):
    data_dir = tmp_path / "data"
    source = write_files(tmp_path / "in", {"study.yaml": CASE_FILE})
    cases.import_case_files(spark, source, f"{data_dir}/model_cases.parquet")
    assert cases.case_validation(spark, str(data_dir), strict=True).isEmpty()
    assert collect_tuples(cases.case_bus_zones(spark, str(data_dir))) == [
        ("Linked", "NO", "NO", 1, "NO", ["Linked_interconnector"], 700),
        ("Linked", "SE", "S1", 0, "S2", ["Linked_interconnector"], 700),
        ("Linked", "SE", "S2", 0, "S2", ["Linked_interconnector"], 700),
        ("South", "electricity", "S1", 0, "DKW1", [], 0),
        ("South", "electricity", "S2", 0, "DKW1", [], 0),
    ]
    assets_df = networks.build_network_assets(spark, str(data_dir), f"{tmp_path}/out")
    assert assets_df.count() == 3 * (8 + 1 + 1)
    assert collect_tuples(
        assets_df.where("carrier = 'battery'"),
        "asset",
        "p_nom_max",
        "max_hours",
        "efficiency",
    ) == [
        (name, 500, 10, 0.86**0.5)
        for name in ("NO_long_2040", "SE_long_2040", "long_2040")
    ]
    output_tables = {
        name: spark.read.parquet(f"{tmp_path}/out/{name}.parquet")
        for name in ("loads", "links", "incomplete_assets")
    }
    assert collect_tuples(output_tables["loads"], "load") == [
        ("demand",),
        ("demand_NO",),
        ("demand_SE",),
    ]
    assert collect_tuples(output_tables["links"]) == [
        ("Linked", "Linked_interconnector", "SE", "NO", 700, -700)
    ]
    assert output_tables["incomplete_assets"].isEmpty()


def test_case_files_are_parsed_or_quarantined_with_a_reason(spark, tmp_path):
    minimal_yaml = """
        investment_periods: ["2030.0", 2030]
        period_weights: &ten {'2030': " 10 "}
        discount_rate: 0
        eurdkk: 7.2
        gas_price_eur_per_mwh_fuel: {2030: 99}
        gas_price_dkk_per_gj_fuel: *ten
        load_shedding: {variable_cost_eur_per_mwh: 1e4, max_capacity_mw: 5e5}
        capacity_limits_mw: {}
        battery_technologies:
    """
    invalid_files = {
        "invalid_yaml": CASE_FILE[:30],
        "wrong_layout": "- a list",
        "missing_key:discount_rate": CASE_FILE.replace("discount_rate", "interest"),
        "unreadable_number": CASE_FILE.replace("4000", "tbd"),
        "unknown_active_model": CASE_FILE.replace("model: South", "model: North"),
        "missing_weight": CASE_FILE.replace(", 2040: 5", ""),
        "missing_fuel_price": minimal_yaml.replace("7.2", "0"),
    }
    files = {
        **invalid_files,
        "a.yaml": minimal_yaml.replace("\n", "\r\n"),
        "b.yaml": CASE_FILE,
        "c.yml": "outdated",
    }
    source = write_folder(
        tmp_path / "in",
        case_files=[{"path": path, "content": text} for path, text in files.items()],
    )
    write_files(tmp_path / "in", {"c.yml": minimal_yaml})
    imported_df = cases.import_case_files(spark, source, f"{tmp_path}/cases.parquet")

    defaults = (
        "DK",
        "electricity",
        2030,
        True,
        [1982],
        ["DKE1", "DKW1"],
        "DKW1",
        10,
        0,
        1e4,
        5e5,
        None,
        5,
    )
    defaults += ([], 0, [], [])
    assert collect_tuples(imported_df.where("path != 'b.yaml'")) == [
        ("a.yaml", *defaults),
        ("c.yml", *defaults),
    ]
    assert collect_tuples(
        imported_df.where("bus = 'NO'"),
        "active",
        "weight",
        "link_mw",
        "batteries",
        "round_trips",
    ) == [
        (False, 5, 700, ["long"], [0.86]),
        (False, 10, 700, [], []),
    ]
    quarantine = dict(
        collect_tuples(
            spark.read.parquet(f"{tmp_path}/cases.quarantine.parquet"), "path", "reason"
        )
    )
    name_conflicts = dict.fromkeys(["a.yaml", "c.yml"], "name_used_more_than_once")
    assert quarantine == {path: path for path in invalid_files} | name_conflicts
    with pytest.raises(InputError, match="have faults"):
        cases.import_case_files(spark, source, strict=True)


def test_invalid_cases_fail_strict_validation_and_report_incomplete_assets(
    spark, tmp_path
):
    data_dir = write_folder(
        tmp_path / "data", model_cases=[systems.case("A", voll=None)]
    )
    with pytest.raises(InputError, match="voll"):
        cases.case_validation(spark, data_dir, strict=True)
    networks.build_network_assets(spark, data_dir, str(tmp_path))
    incomplete_df = spark.read.parquet(f"{tmp_path}/incomplete_assets.parquet")
    assert collect_tuples(incomplete_df, "asset", "missing") == [
        ("load_shedding", ["marginal_cost"])
    ]


def test_costs_use_the_effective_catalog_year(spark, tmp_path):
    columns = (
        "technology",
        "year",
        "efficiency",
        "lifetime_years",
        "investment_meur_per_mw",
        "variable_om",
        "fixed_om",
    )
    entries = [
        ("wind", 2030, None, 30, 1.0, 2, 10_000),
        ("wind", 2040, None, 20, 0.5, 2, 9_000),
        ("solar", 2030, None, 40, 0.5, None, 5_000),
        ("gas_turbine", 2030, 0.4, 25, 0.6, 4, 8_000),
        ("gas_turbine_cc", 2030, 0.5, 25, 0.6, 4, 8_000),
    ]
    battery = {"technology": "cell", "duration_hours": 6}
    data_dir = write_folder(
        tmp_path,
        tech_catalog=[
            {"edition": "e", **dict(zip(columns, entry))} for entry in entries
        ],
        model_cases=[
            systems.case(
                "A", periods=[2030, 2025, 2045], edition="e", batteries=[battery]
            )
        ],
    )
    costs = {
        (row.technology, row.period): row
        for row in networks.technology_costs(spark, data_dir).collect()
    }

    assert costs["wind", 2030].capital_cost == pytest.approx(67_830.099)
    assert costs["solar", 2030].capital_cost == pytest.approx(30_261.745)
    assert costs["solar", 2030].marginal_cost == 0
    assert costs["gas_turbine", 2030].marginal_cost == pytest.approx(
        80 * 3.6 / 7.47 / 0.4 + 4
    )
    assert [
        costs["wind", period].unit_capex_eur_per_mw for period in (2025, 2030, 2045)
    ] == [1e6, 1e6, 5e5]
    assert costs["wind", 2045].lifetime == 30
    battery_cost = (
        networks.battery_costs(spark, data_dir).where("period = 2030").first()
    )
    assert (battery_cost.unit_capex_eur_per_mw, battery_cost.capital_cost) == (
        960_000,
        pytest.approx(105_543.456),
    )


def test_model_inputs_sum_zones_per_bus_and_use_2040_profiles_for_2050(spark, tmp_path):
    regions = [
        {"bus": "DK", "demand_zones": ["E", "W", "W"], "capacity_factor_zone": "W"}
    ]
    data_dir = write_folder(
        tmp_path,
        model_cases=[systems.case([], periods=[2030, 2050, 2060], regions=regions)],
        demand_profiles=systems.demand("E", [10])
        + systems.demand("W", [20])
        + systems.demand("W", [25, None], target_year=2040),
        capacity_factors=systems.factors("W", "onshore_wind", [0.25, 0.5])
        + systems.factors("E", "solar", [1]),
    )
    assert collect_tuples(
        inputs.model_inputs_build(spark, data_dir),
        "period",
        "demand_mw",
        "wind_cf",
        "solar_cf",
    ) == [
        (2030, 30, 0.25, None),
        (2050, 0, None, None),
        (2050, 25, None, None),
    ]


def test_forced_scenario_names_include_formatted_capacity(spark):
    amounts_df = spark.sql("SELECT explode(array(1000D, 12.5D, 0D, 1e7, 0.25D)) AS mw")
    names = [
        name
        for (name,) in amounts_df.selectExpr(
            forced_scenario("'S'", "'wind'", "mw")
        ).collect()
    ]
    assert names == [
        f"S_forced_wind_plus_{amount}MW"
        for amount in ("1000", "12p5", "0", "10000000", "0p25")
    ]
