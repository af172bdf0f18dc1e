"""Tests that studies publish runs compatible with the standard reports."""

import shutil

import pytest

from gridloom.errors import InputError
from gridloom.plans.compare.runs import outage_comparison
from gridloom.plans.compare.welfare import cost_based_welfare, welfare_effects
from gridloom.plans.market import islanding, studies
from gridloom.plans.publish.upkeep import list_job_findings
from gridloom.plans.reports.hourly import hourly_balance
from gridloom.schemas import RESULT_TABLES
from gridloom.sources.bundle_store import BundleStore
from tests import systems
from tests.support import collect_tuples, write_folder

pytestmark = pytest.mark.usefixtures("side_by_side")

LINK = systems.link("B", "A", 30)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    """Write a solved two-region run in which A has wind and a battery and B has only an old gas plant."""
    limits = [{"technology": "wind", "limit_mw": 150}]
    return write_folder(
        tmp_path_factory.mktemp("data"),
        model_cases=[
            systems.case(
                "AB", [LINK], climate_years=[2009, 2010, 2011], capacity_limits=limits
            ),
            systems.case("A", scenario="never run"),
        ],
        model_runs=[systems.run(1, "AB", [LINK])],
        optimal_capacities=[
            systems.asset(1, "A", "wind_2030", 100, 0, "wind", capital_cost=7),
            systems.asset(
                1, "A", "cell_2030", 10, 0, "battery", max_hours=4, round_trip=0.64
            ),
            systems.asset(1, "B", "gas_2020", 100, 50, build_year=2020),
            *(systems.shedding(1, bus) for bus in "AB"),
        ],
        demand_profiles=[
            row
            for bus in "AB"
            for year in (2009, 2010)
            for row in systems.demand(bus, [40, 40], weather_year=year)
        ],
        capacity_factors=systems.factors("A", "onshore_wind", [0.5, 0.25]),
    )


def skipped(spark, output, job, *columns):
    return collect_tuples(
        list_job_findings(spark, output, job.__name__), *columns, "reason"
    )


def test_sweep_reports_skipped_cases_and_is_idempotent(spark, data_dir, tmp_path):
    output = f"{tmp_path}/store"
    store = BundleStore(spark, output)
    totals_df = studies.scenario_dispatch_sweep(spark, data_dir, output)
    assert collect_tuples(totals_df, "weather_year", "bus", "shed_mwh") == [
        (2009, "A", 15),
        (2009, "B", 0),
        (2010, "A", 80),
        (2010, "B", 0),
    ]
    expected_skips = [(2009, "no_fleet"), (2011, "no_bus_with_hours_and_assets")]
    assert (
        skipped(spark, output, studies.scenario_dispatch_sweep, "weather_year")
        == expected_skips
    )
    assert collect_tuples(hourly_balance(spark, output), "demand") == [(40,)] * 8
    expected_tables = [collect_tuples(store.table(name)) for name in RESULT_TABLES]

    assert (
        studies.scenario_dispatch_sweep(
            spark, data_dir, output, scenario="S", weather_year=2010
        ).count()
        == 2
    )
    assert [
        collect_tuples(store.table(name)) for name in RESULT_TABLES
    ] == expected_tables
    catalog_df = store.catalog().where("run_at IS NOT NULL")
    assert collect_tuples(
        catalog_df, "weather_year", "fleet_run_id", "regions.bus"
    ) == [(year, 1, ["A", "B"]) for year in (2009, 2010)]

    studies.linked_dispatch_sweep(spark, data_dir, output, weather_year=2009)
    assert collect_tuples(
        store.table("hourly_flows"), "link", "flow_bus0_to_bus1_mw"
    ) == [("B-A", -10), ("B-A", 15)]
    assert skipped(spark, output, studies.linked_dispatch_sweep, "scenario") == [
        ("never run", "not_two_regions")
    ]
    assert (
        skipped(spark, output, studies.scenario_dispatch_sweep, "weather_year")
        == expected_skips
    )


def test_forced_build_is_published_as_separate_scenario(spark, data_dir, tmp_path):
    output = f"{tmp_path}/store"
    valuation_df = studies.forced_build_study(
        spark, data_dir, output, region="A", extra_mw=12.5
    )
    assert collect_tuples(valuation_df) == [
        (1, 2030, "S_forced_A_wind_2030_plus_12p5MW", 0, -468.75, 87.5, 3812.5)
    ]
    (run,) = BundleStore(spark, output).catalog().collect()
    assert (run.kind, run.base_run_id, tuple(run.forced_capacity)) == (
        "forced",
        1,
        (100, 12.5, 112.5),
    )
    balance_df = hourly_balance(spark, output).where("bus = 'A'")
    assert collect_tuples(
        balance_df, "demand", "wind", "interconnector_export", "price"
    ) == [
        (40, 28.125, 0, 50),
        (40, 56.25, -16.25, 50),
    ]

    for invalid_kwargs in ({"extra_mw": 51}, {"region": "B"}):
        assert studies.forced_build_study(
            spark, data_dir, output, **invalid_kwargs
        ).isEmpty()
    rejected_builds = skipped(spark, output, studies.forced_build_study, "extra_mw")
    assert rejected_builds == [(51, "over_limit"), (1000, "unknown_asset")]
    assert BundleStore(spark, output).catalog().count() == 1


def test_islanding_uses_unprefixed_asset_names_and_zero_capital_cost(
    spark, data_dir, tmp_path
):
    output = f"{tmp_path}/store"
    store = BundleStore(spark, output)
    totals_df = islanding.islanding_study(
        spark, data_dir, output, source_run_id=1, period=2030, weather_years=[2009]
    )
    assert collect_tuples(
        totals_df, "island_scenario", "eens_mwh", "idle_battery_mw"
    ) == [("A_dispatch_fixed_2030_from_S_A_weather_2009", 15, 10)]
    assert skipped(spark, output, islanding.islanding_study, "bus") == [
        ("B", "empty_fleet")
    ]
    assert collect_tuples(
        store.table("optimal_capacities"), "bus", "asset", "capital_cost"
    ) == [
        ("electricity", name, 0) for name in ("cell_2030", "load_shedding", "wind_2030")
    ]
    (run,) = store.catalog().collect()
    assert (run.base_run_id, tuple(run.fixed_fleet)) == (1, ("A", 2009, 2030))
    assert run.fixed_capacities_mw == {"cell_2030": 10, "wind_2030": 100}

    older_fleet_totals_df = islanding.islanding_study(
        spark, data_dir, output, region="B", keep_older=True
    )
    assert collect_tuples(
        older_fleet_totals_df, "weather_year", "variable_cost_eur"
    ) == [(2009, 4000), (2010, 4000)]
    assert collect_tuples(
        store.catalog(), "fixed_fleet.source_region", "weather_year"
    ) == [
        ("A", 2009),
        ("B", 2009),
        ("B", 2010),
    ]
    with pytest.raises(InputError, match="no linked base run"):
        islanding.islanding_study(spark, data_dir, region="C")


def test_studies_and_comparisons_chain_within_one_folder(spark, data_dir, tmp_path):
    data_dir = shutil.copytree(data_dir, f"{tmp_path}/data")
    studies.linked_dispatch_sweep(spark, data_dir, output=data_dir, weather_year=2009)
    studies.forced_build_study(spark, data_dir, output=data_dir, extra_mw=12.5)
    islanding.islanding_study(spark, data_dir, output=data_dir)

    savings_meur = 10 * (468.75 - 87.5) / 1e6
    assert cost_based_welfare(spark, data_dir).first().sew_meur == pytest.approx(
        savings_meur
    )
    assert welfare_effects(spark, data_dir).where(
        "level = 'all'"
    ).first().sew_meur == pytest.approx(savings_meur)
    assert outage_comparison(spark, data_dir).count() == 14
