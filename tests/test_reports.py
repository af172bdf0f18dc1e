"""Test reports and comparisons against hand-calculated values."""

from inspect import signature

import pytest

from gridloom import plain_sql
from gridloom.cli import discover_jobs
from gridloom.errors import InputError
from gridloom.operators import documents
from gridloom.operators.balance import compute_bus_balance
from gridloom.plans.compare import runs, welfare
from gridloom.plans.reports import assets, hourly, periods
from gridloom.sources.tables import Tables
from tests import systems
from tests.support import assert_matches_sql, hour, query, collect_tuples, write_folder


def test_reports_for_two_trading_regions(spark, tmp_path):
    link = systems.link("DK", "NL", 1000)
    wind_farms = [
        systems.asset(1, bus, "wind", 100, 0, "wind", capital_cost=1)
        for bus in ("DK", "NL")
    ]
    data_dir = write_folder(
        tmp_path,
        model_runs=[systems.run(1, ["DK", "NL"], [link])],
        optimal_capacities=wind_farms,
        hourly_dispatch=systems.dispatch(wind_farms[0], [70, 70])
        + systems.dispatch(wind_farms[1], [60, 60]),
        hourly_prices=systems.prices(1, "DK", [50, 50])
        + systems.prices(1, "NL", [60, 60]),
        hourly_flows=systems.flows(1, link, [10, -5]),
    )
    balance_df = hourly.hourly_balance(spark, data_dir)
    assert collect_tuples(
        balance_df, "bus", "demand", "interconnector_import", "interconnector_export"
    ) == [
        ("DK", 60, 0, -10),
        ("DK", 75, 5, 0),
        ("NL", 55, 0, -5),
        ("NL", 70, 10, 0),
    ]
    system_balance_df = hourly.system_hourly_balance(spark, data_dir)
    assert (
        collect_tuples(system_balance_df, "demand", "price_bus", "price")
        == [(130, "DK", 50)] * 2
    )
    assert (
        collect_tuples(periods.trade_report(spark, data_dir), "utilisation_pct")
        == [(0.75,)] * 2
    )
    assert collect_tuples(welfare.welfare_components(spark, data_dir)) == [
        (1, "DK", 2030, -67_500, 69_000, 250),
        (1, "NL", 2030, -75_000, 71_000, 250),
    ]
    assert collect_tuples(welfare.system_cost(spark, data_dir), "total_eur") == [
        (2_000,)
    ]


@pytest.fixture(scope="module")
def one_bus_dir(awkward_dir, awkward_tables, tmp_path_factory) -> str:
    """Write the edge-case results with each run mapped to a single `system` bus, using the prices of its price bus."""
    balance = query(awkward_dir, plain_sql.build_query("system_hourly_balance"))
    price_buses = set(zip(balance["run_id"], balance["price_bus"]))
    tables = {
        name: awkward_tables[name]
        for name in ("optimal_capacities", "hourly_dispatch", "hourly_prices")
    }
    tables["hourly_prices"] = [
        row
        for row in tables["hourly_prices"]
        if (row["run_id"], row["bus"]) in price_buses
    ]
    single_bus_tables = {
        name: [{**row, "bus": "system"} for row in rows]
        for name, rows in tables.items()
    }
    return write_folder(tmp_path_factory.mktemp("one_bus"), **single_bus_tables)


@pytest.mark.parametrize(
    "name",
    [
        name
        for name, job in discover_jobs().items()
        if "whole_system" in signature(job).parameters
    ],
)
def test_whole_system_report_matches_single_bus_report(
    spark, awkward_dir, one_bus_dir, name
):
    assert (
        assert_matches_sql(
            discover_jobs()[name](spark, awkward_dir, whole_system=True),
            name,
            one_bus_dir,
        )
        > 0
    )


def test_missing_flow_table_is_treated_as_no_trade(spark, tmp_path):
    rows = systems.dispatch(systems.asset(1, "A", "gas", 9, 0), [4, 6])
    data_dir = write_folder(tmp_path, only=["hourly_dispatch"], hourly_dispatch=rows)
    assert collect_tuples(
        periods.adequacy_report(spark, data_dir), "hours", "peak_demand_mw"
    ) == [(2, 6)]


def test_stress_week_is_centred_on_worst_shedding_episode(spark, tmp_path):
    cases = {
        "an exact half goes to the even row": ({200: 0.1}, 116),
        "so does the next half": ({201: 0.1}, 118),
        "no shedding": ({}, 0),
        "the earlier of equal episodes": ({100: 5, 250: 5}, 16),
        "energy beats height": ({90: 9, 150: 5, 151: 5}, 67),
        "at the end": ({299: 1}, 132),
    }
    rows = [
        row
        for bus, (shed_by_hour, _) in cases.items()
        for row in systems.dispatch(
            systems.shedding(1, bus), [shed_by_hour.get(n, 0) for n in range(300)]
        )
    ]
    data_dir = write_folder(tmp_path, hourly_dispatch=rows)
    weeks = hourly.week_presets(spark, data_dir).toPandas().groupby(["bus", "preset"])
    assert set(weeks.size()) == {168}
    for bus, (_, expected_start) in cases.items():
        starts = [
            weeks["timestep"].min()[bus, preset]
            for preset in ("shed", "winter", "summer")
        ]
        assert starts == [hour(expected_start), hour(132), hour(132)], bus


def test_period_report_has_distinct_week_hours_and_full_duration_curve(spark, tmp_path):
    dispatch = systems.dispatch(
        systems.shedding(1, "A"), [5 * (n == 400) for n in range(1000)]
    )
    prices = systems.prices(1, "A", [None, *range(999)])
    tables = Tables(
        spark, write_folder(tmp_path, hourly_dispatch=dispatch, hourly_prices=prices)
    )
    balance_df = compute_bus_balance(tables.dispatch, prices=tables.prices)

    report = documents.build_period_reports(balance_df).first()
    assert [week.first_hour for week in report.weeks] == [
        f"{hour(n):%Y-%m-%d %H:%M}" for n in (336, 832, 316)
    ]
    assert report.week_hours.timestep == [
        f"{hour(n):%Y-%m-%d %H:%M}" for n in (*range(316, 504), *range(832, 1000))
    ]
    assert report.duration_curve.price == [*range(998, -1, -1), None]
    assert (
        len(
            documents.build_period_reports(balance_df, all_hours=True)
            .first()
            .week_hours.demand
        )
        == 1000
    )


def test_dispatch_stack_accepts_date_and_order_parameters(spark, tmp_path):
    rows = [
        row
        for carrier, mw in {"wind": 5, "gas": 3, "battery": -2, "solar": 0}.items()
        for row in systems.dispatch(
            systems.asset(1, "A", carrier, 9, 0, carrier), [mw] * 25
        )
    ]
    data_dir = write_folder(tmp_path, hourly_dispatch=rows)
    stack_df = hourly.week_dispatch_stack(
        spark, data_dir, month=1, day=2, order=["solar", "wind", "battery", "gas"]
    )
    assert collect_tuples(stack_df, "timestep", "carrier", "base_mw", "top_mw") == [
        (hour(24), "battery", 0, -2),
        (hour(24), "gas", 5, 8),
        (hour(24), "wind", 0, 5),
    ]
    with pytest.raises(InputError, match="cannot stack"):
        hourly.week_dispatch_stack(spark, data_dir, order=["coal"])


def test_storage_ledger_applies_charge_and_discharge_losses(spark, tmp_path):
    battery = systems.asset(
        1, "A", "cell", 90, 0, "battery", round_trip=0.64, max_hours=0.5
    )
    data_dir = write_folder(
        tmp_path,
        optimal_capacities=[battery],
        hourly_dispatch=systems.dispatch(battery, [-100, 64]),
    )
    assert collect_tuples(
        assets.storage_ledger(spark, data_dir),
        "level_mwh",
        "power_breach",
        "energy_breach",
        "cyclic",
    ) == [
        (0, False, False, True),
        (80, True, True, True),
    ]


def test_lineage_resolves_long_chains_and_returns_null_for_cycles(spark, tmp_path):
    parents = {n: n - 1 for n in range(300)} | {
        400: 401,
        401: 402,
        402: 400,
        403: 402,
        500: 500,
    }
    data_dir = write_folder(
        tmp_path,
        model_runs=[
            systems.run(n, "A", scenario=str(n % 200), base_run_id=parent)
            for n, parent in parents.items()
        ],
    )
    lineage_df = runs.run_lineage(spark, data_dir)
    assert_matches_sql(lineage_df, "run_lineage", data_dir)
    assert collect_tuples(
        lineage_df.where("run_id IN (299, 403)"), "root_run_id", "depth", "stale"
    ) == [
        (None, None, None),
        (0, 299, True),
    ]


def test_storage_audit_validates_levels_against_dispatch_and_capacity(spark, tmp_path):
    # At 80 percent one-way efficiency, charging 10 MW stores 8 MWh and discharging 6.4 MW draws 8 MWh.
    reported_levels = {
        "fine": [8, 8, 0],
        "lossless": [10, 10, 3.6],
        "high": [48, 48, 40],
    }
    reported_levels |= {"gaps": [None, 8, None], "ghost": [-1]}
    batteries = {
        name: systems.asset(
            1, "A", name, 10, 0, "battery", max_hours=4, round_trip=0.64
        )
        for name in reported_levels
    }
    level_rows = [
        row
        for name, values in reported_levels.items()
        for row in systems.dispatch(batteries[name], values)
    ]
    data_dir = write_folder(
        tmp_path,
        optimal_capacities=[
            battery for name, battery in batteries.items() if name != "ghost"
        ],
        hourly_dispatch=[
            row
            for battery in batteries.values()
            for row in systems.dispatch(battery, [-10, 0, 6.4])
        ],
        hourly_storage_levels=[
            {**row, "state_of_charge_mwh": row["dispatch_mw"]} for row in level_rows
        ],
    )
    assert collect_tuples(
        discover_jobs()["storage_level_audit"](spark, data_dir).drop("run_id", "period")
    ) == [
        ("A_fine", 3, 3, 0, 0, None, 0, "ok"),
        ("A_gaps", 3, 0, 0, 0, None, 0, "unchecked"),
        ("A_ghost", 1, 0, 0, 0, None, 1, "unknown_battery"),
        ("A_high", 3, 3, 0, 0, None, 2, "faulty"),
        ("A_lossless", 3, 3, 2, pytest.approx(1.6), hour(0), 0, "faulty"),
    ]
