"""Tests that compare job output with hand-calculated results for a small ensemble.

Region A has 100 MW of wind and 30 MW of gas at 50 EUR/MWh. Region B has 40 MW of gas at 80 EUR/MWh. A 20 MW link
connects them. Run 1 is their least-cost dispatch over four hours:

    demand A     40   60    70    50        demand B   30   30    30    40
    wind offer  100   50     0  6.25        gas B      10   10    40    40
    wind         60   50     0  6.25        flow A>B   20   20   -10     0
    gas A         0   30    30    30        price B    80   80  VOLL  VOLL
    shed A        0    0    30 13.75        price A     0   80  VOLL  VOLL

Run 2 forces an extra 20 MW of wind. Run 0 is a superseded version of run 1 with the same results as run 2.
Run 3 is region A islanded. Run 4 is the base case in another weather year and contains invalid data.
"""

import pytest

from gridloom.cli import discover_jobs
from gridloom.conventions import IS_ACTIVE
from gridloom.operators import market
from gridloom.plans.compare.welfare import congestion_rents, forced_pair_audit
from gridloom.plans.prepare.networks import fixed_fleet_assets
from tests import systems
from tests.support import to_line_rows, hour, collect_tuples, write_folder
from tests.systems import VOLL

LINK = systems.link("A", "B", 20)
H0, H1, H2, H3 = map(hour, range(4))
BUS_A_FILTER = "run_id = 1 AND bus = 'A'"
WIND = "A_wind_2030"
GAS = "A_gas_turbine_2030"
SHED = "A_load_shedding"
GAS_B = "B_gas_turbine_2030"
LOAD_WEIGHTED_PRICE = 1_204_800 / 220

BUNDLE = {
    "output/S/plants.csv": "carrier,name,p_nom,p_nom_opt\nwind,A_x_wind,5,\ngas,other,5,7.5",
    "output/S/plants_p.csv": "period,timestep,other",
    "output/S/storage_units.csv": "name,bus,p_nom,max_hours\ncell,B,2,4",
    "output/S/links.csv": "name,bus0,bus1\ncable,A,B",
    "output/S/links_p0.csv": f"period,timestep,cable,stray\n2030,{H0},-3,n/a\n2030,no time,1,1",
    "output/S/marginal_price.csv": f"period,timestep,A,A_x\n2030,{H0},-1.5,",
    "output/S/state_of_charge.csv": f"period,timestep,cell\n2030,{H1},8",
}


def results(
    run: dict,
    wind_mw: float,
    dispatch: dict,
    prices: dict,
    flows: list,
    bus_a: str = "A",
) -> dict[str, list]:
    assets = [
        systems.asset(
            0,
            "A",
            "wind_2030",
            wind_mw,
            0,
            "wind",
            capital_cost=1000,
            unit_capex_eur_per_mw=2e6,
        ),
        systems.asset(
            0,
            "A",
            "gas_turbine_2030",
            30,
            50,
            capital_cost=500,
            unit_capex_eur_per_mw=5e5,
        ),
        systems.shedding(0, "A"),
    ]
    assets = [{**asset, "bus": bus_a} for asset in assets]
    if GAS_B in dispatch:
        assets += [
            systems.asset(0, "B", "gas_turbine_2030", 40, 80, capital_cost=500),
            systems.shedding(0, "B"),
        ]
    tables = {
        "model_runs": [run],
        "optimal_capacities": assets,
        "hourly_dispatch": [
            row
            for asset in assets
            for row in systems.dispatch(asset, dispatch.get(asset["asset"], []))
        ],
        "hourly_prices": [
            row
            for bus, values in prices.items()
            for row in systems.prices(0, bus, values)
        ],
        "hourly_flows": systems.flows(0, LINK, flows),
    }
    for row in (row for rows in tables.values() for row in rows):
        row.update({label: run[label] for label in systems.labels(0)})
        row["timestep"] = row.get("timestep", H0).replace(year=run["weather_year"])
    return tables


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    base_dispatch = {
        WIND: [60, 50, 0, 6.25],
        GAS: [0, 30, 30, 30],
        SHED: [0, 0, 30, 13.75],
        GAS_B: [10, 10, 40, 40],
    }
    forced_dispatch = {
        **base_dispatch,
        WIND: [60, 60, 0, 7.5],
        GAS: [0, 20, 30, 30],
        SHED: [0, 0, 30, 12.5],
    }
    island_dispatch = {
        WIND: [40, 50, 0, 6.25],
        GAS: [0, 10, 30, 30],
        SHED: [0, 0, 40, 13.75],
    }
    prices_a = [0, 50, VOLL, VOLL]
    prices_b = [80, 80, VOLL, VOLL]
    flows = [20, 20, -10, 0]
    forced_run = systems.run(
        2, "AB", [LINK], scenario="F", kind="forced", base_run_id=1
    )
    island_run = systems.run(
        3, ["electricity"], scenario="I", kind="fixed", base_run_id=1
    )
    island_run["fixed_fleet"] = {"source_region": "A", "period": 2030}
    runs = [
        results(
            systems.run(0, "AB", [LINK]),
            120,
            forced_dispatch,
            {"A": prices_a, "B": prices_b},
            flows,
        ),
        results(
            systems.run(1, "AB", [LINK]),
            100,
            base_dispatch,
            {"A": [0, 80, VOLL, VOLL], "B": prices_b},
            flows,
        ),
        results(
            forced_run, 120, forced_dispatch, {"A": prices_a, "B": prices_b}, flows
        ),
        results(
            island_run,
            100,
            island_dispatch,
            {"electricity": prices_a},
            [],
            bus_a="electricity",
        ),
        results(
            systems.run(4, "AB", [LINK], weather_year=2010),
            100,
            {WIND: [40, None], GAS_B: [30, 45]},
            {},
            [],
        ),
    ]
    return write_folder(
        tmp_path_factory.mktemp("worked"),
        **{name: [row for run in runs for row in run[name]] for name in runs[0]},
        model_cases=[
            systems.case("AB", [LINK], climate_years=[2009, 2010]),
            systems.case("A", scenario="One"),
        ],
        demand_profiles=[
            *systems.demand("A", [40, 60, 70, 50]),
            *systems.demand("B", [30, 30, 30, 40]),
            *systems.demand("B", [30, 30], weather_year=2010),
        ],
        capacity_factors=[
            *systems.factors("A", "onshore_wind", [1, 0.5, 0, 0.0625]),
            *systems.factors("A", "solar", [0] * 4) * 2,
        ],
        file_lines=to_line_rows(BUNDLE),
    )


def test_fixed_fleet_assets_are_valid_supply_curve_input(spark, data_dir, tmp_path):
    fixed_fleet_assets(spark, data_dir, str(tmp_path))
    fleet_df = spark.read.parquet(f"{tmp_path}/fixed_assets.parquet").where(
        "source_run_id = 1 AND source_region = 'A'"
    )
    assert collect_tuples(
        fleet_df.select("bus", "extendable", "capital_cost").distinct()
    ) == [("electricity", False, 0)]
    assert collect_tuples(
        fleet_df,
        "asset",
        "p_nom_opt_mw",
        "p_nom_min",
        "p_nom_max",
        "build_year",
        "lifetime",
    ) == [
        ("gas_turbine_2030", 30, 0, 0, 2030, 30),
        ("gas_turbine_cc_2030", 0, 0, 0, 2030, None),
        ("load_shedding", 1e6, None, None, 0, 999),
        ("solar_2030", 0, 0, 0, 2030, None),
        ("wind_2030", 100, 0, 0, 2030, 30),
    ]
    curve_df = market.supply_curves(fleet_df.where(IS_ACTIVE), keys=["source_run_id"])
    assert collect_tuples(curve_df, "merit_rank", "carrier") == [
        (1, "wind"),
        (2, "gas"),
        (3, "load_shedding"),
    ]


def test_congestion_rents_handle_saturation_adverse_flows_and_missing_prices(
    spark, tmp_path
):
    """The link earns 20 x 30 EUR in the first hour and loses 5 x 30 EUR in the second, weighted over ten years."""
    data_dir = write_folder(
        tmp_path,
        model_runs=[systems.run(1, "AB", [LINK])],
        hourly_flows=systems.flows(1, LINK, [20, -5, -20, None])
        + systems.flows(1, systems.link("A", "X", 9), [9]),
        hourly_prices=systems.prices(1, "A", [10, 10, None, 10])
        + systems.prices(1, "B", [40] * 4),
    )
    assert collect_tuples(congestion_rents(spark, data_dir)) == [
        (1, "A-B", 2030, 2, 4500, 1, 2)
    ]


def test_forced_run_is_comparable_only_if_it_otherwise_matches_base_run(
    spark, tmp_path
):
    def make_forced_run(run_id: int, buses: str, links: list, **overrides) -> dict:
        lineage = {
            "kind": "forced",
            "base_run_id": 1,
            "forced": {"asset": WIND, "extra_mw": 20},
        }
        return systems.run(run_id, buses, links, **lineage | overrides)

    base_dispatch = {WIND: [60, 50], GAS_B: [10, 10]}
    weights = [{"period": 2030, "weight": None}]
    runs = [
        results(systems.run(1, "AB", [LINK]), 100, base_dispatch, {}, [20, 20]),
        results(
            make_forced_run(2, "BA", [LINK]),
            120,
            {WIND: [50, 50.005], GAS_B: [20, 10]},
            {},
            [10, 20],
        ),
        results(make_forced_run(3, "AB", [LINK]), 119, base_dispatch, {}, [20, 20]),
        results(
            make_forced_run(4, "AB", [], period_weights=weights),
            120,
            {WIND: [40, 31, 9]},
            {},
            [],
        ),
        results(
            make_forced_run(5, "AB", [LINK], base_run_id=99), 120, base_dispatch, {}, []
        ),
    ]
    data_dir = write_folder(
        tmp_path,
        **{name: [row for run in runs for row in run[name]] for name in runs[0]},
    )
    assert collect_tuples(forced_pair_audit(spark, data_dir)) == [
        (2, 1, [], 0, 20, 0, 0, True),
        (3, 1, [], 0, 19, 0, 0, False),
        (4, 1, ["interconnectors", "period_weights"], 2, 20, 3, 1, False),
        (5, None, None, None, None, None, None, False),
    ]
