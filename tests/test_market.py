"""Test market clearing and capacity sizing against hand calculations and brute-force references."""

import math
from collections import defaultdict
from itertools import combinations, product

import numpy as np
import pandas as pd
import pytest

from gridloom import plain_sql
from gridloom.conventions import SERIES_KEYS
from gridloom.plans.market import clearing, sizing
from tests import systems
from tests.support import assert_same_rows, query, collect_tuples, write_folder


@pytest.fixture(scope="module", params=["medium_dir", "awkward_dir"])
def markets(request) -> tuple[str, pd.DataFrame]:
    """Return a data directory and all of its hourly offers."""
    data_dir = request.getfixturevalue(request.param)
    return data_dir, query(data_dir, plain_sql.build_query("hourly_offers"))


def compute_supply_margins(offers: pd.DataFrame, mask: pd.Series) -> np.ndarray:
    """Return the hourly sum of the offers selected by `mask` minus demand, in time order."""
    hourly = offers.assign(mw=offers["offer_mw"].where(mask, 0)).groupby("timestep")
    return (hourly["mw"].sum() - hourly["demand_mw"].first()).to_numpy()


def test_two_regions_trade_up_to_link_capacity_and_never_shed_to_export(
    spark, tmp_path
):
    links = {1: 0, 2: 60, 3: 500}
    plants = [("A", "base", 100, 0), ("A", "mid", 50, 70), ("B", "peak", 80, 200)]
    data_dir = write_folder(
        tmp_path,
        model_runs=[
            systems.run(run_id, "AB", [systems.link("B", "A", mw)])
            for run_id, mw in links.items()
        ],
        optimal_capacities=[
            systems.asset(run_id, *plant) for run_id in links for plant in plants
        ]
        + [systems.shedding(run_id, bus) for run_id in links for bus in "AB"],
        demand_profiles=systems.demand("A", [50, 50]) + systems.demand("B", [120, 200]),
    )
    columns = (
        "run_id",
        "cost_eur",
        "flow_mw",
        "congested",
        "shed_a_mw",
        "shed_b_mw",
        "price_a",
        "price_b",
    )
    assert collect_tuples(clearing.two_region_coupling(spark, data_dir), *columns) == [
        (1, 416_000, 0, True, 0, 40, 0, 10_000),
        (1, 1_216_000, 0, True, 0, 120, 0, 10_000),
        (2, 12_700, 60, True, 0, 0, 70, 200),
        (2, 616_700, 60, True, 0, 60, 70, 10_000),
        (3, 7_500, 100, False, 0, 0, 200, 200),
        (3, 219_500, 100, False, 0, 20, 10_000, 10_000),
    ]


def test_screening_curve_breaks_even_where_cost_lines_intersect(spark, tmp_path):
    data_dir = write_folder(
        tmp_path,
        model_runs=[systems.run(1, "A")],
        optimal_capacities=[
            systems.asset(1, "A", "base", 0, 10, capital_cost=35 * 8760 / 5),
            systems.asset(1, "A", "peak", 0, 20, capital_cost=10 * 8760 / 5),
            systems.shedding(1, "A", 27),
        ],
        demand_profiles=systems.demand("A", [40, 100, 20, 60, 80]),
    )
    assert collect_tuples(
        sizing.screening_curve_sizing(spark, data_dir), "asset", "size_mw", "energy_mwh"
    ) == [
        ("A_base", 60, 240),
        ("A_load_shedding", 20, 20),
        ("A_peak", 20, 40),
    ]
    optimum = collect_tuples(
        sizing.single_bus_expansion(spark, data_dir), "asset", "size_mw"
    )
    assert optimum == [("A_base", pytest.approx(60)), ("A_peak", pytest.approx(20))]


def test_battery_adequacy_matches_sequential_simulation(spark, markets):
    data_dir, offers = markets
    batteries = query(
        data_dir, "SELECT * FROM optimal_capacities WHERE carrier = 'battery'"
    )
    efficiency, expected = math.sqrt(0.86), []
    for (run_id, bus, period), series in offers.groupby(list(SERIES_KEYS)):
        active = batteries.query(
            "run_id == @run_id and bus == @bus and build_year <= @period < build_year + lifetime"
        )
        mw = active["p_nom_opt_mw"].clip(lower=0)
        power = mw.sum()
        storage = (mw * active["max_hours"].clip(lower=0)).sum()
        charge, deficits, discharges = storage, [], []
        for margin in compute_supply_margins(series, ~series["sheds"]):
            deficits.append(max(-margin, 0))
            discharges.append(min(deficits[-1], power, efficiency * charge))
            charge = min(
                charge
                + efficiency * min(max(margin, 0), power)
                - discharges[-1] / efficiency,
                storage,
            )
        unserved = np.subtract(deficits, discharges)
        expected.append(
            (
                run_id,
                bus,
                period,
                power,
                storage,
                sum(deficits),
                sum(discharges),
                unserved.sum(),
                (unserved > 1e-6).sum(),
            )
        )
    result = clearing.battery_backed_adequacy(spark, data_dir).toPandas()
    assert_same_rows(result, pd.DataFrame(expected, columns=result.columns))


def test_capacity_credit_matches_bisection(spark, markets):
    data_dir, offers = markets
    result = (
        clearing.wind_capacity_credit(spark, data_dir)
        .toPandas()
        .set_index(list(SERIES_KEYS))
    )
    assert len(result) == offers.groupby(list(SERIES_KEYS)).ngroups
    for key, series in offers.groupby(list(SERIES_KEYS)):
        unserved = np.maximum(
            -compute_supply_margins(series, ~series["sheds"]), 0
        ).sum()
        deficits = -compute_supply_margins(
            series, ~series["sheds"] & (series["carrier"] != "wind")
        )
        low, high = 0, max(deficits.max(), 0)
        while high - low > 1e-5:
            middle = (low + high) / 2
            low, high = (
                (low, middle)
                if np.maximum(deficits - middle, 0).sum() <= unserved + 1e-9
                else (middle, high)
            )
        assert list(result.loc[key, ["eens_mwh", "firm_mw"]]) == pytest.approx(
            [unserved, high], abs=1e-4
        )


def test_meshed_flows_are_feasible_and_match_min_cut_cost(spark, markets):
    data_dir, offers = markets
    runs = query(
        data_dir,
        "SELECT run_id, len(regions) AS buses, coalesce(interconnectors, []) AS links FROM model_runs",
    )
    runs = runs[runs["buses"] >= 3].set_index("run_id")
    result = {
        tuple(row[:3]): row
        for row in clearing.meshed_market_coupling(spark, data_dir).collect()
    }
    offers_by_hour = {}
    for offer in (
        offers[offers["run_id"].isin(runs.index)]
        .sort_values("marginal_cost")
        .itertuples()
    ):
        offers_by_hour.setdefault(
            (offer.run_id, offer.period, offer.timestep.to_pydatetime()), []
        ).append(offer)

    served_hours = set()
    for key, merit_order in offers_by_hour.items():
        demand = {step.bus: step.demand_mw for step in merit_order}
        supplied = sum(step.dispatch_mw for step in merit_order)
        if (
            len(demand) < runs.at[key[0], "buses"]
            or supplied < sum(demand.values()) - 1e-6
        ):
            continue
        served_hours.add(key)
        links = [
            (
                link["bus0"],
                link["bus1"],
                max(link["capacity_mw"] or 0, 0)
                * (len({link["bus0"], link["bus1"]} & set(demand)) == 2),
            )
            for link in runs.at[key[0], "links"]
        ]
        row = result[key]
        assert row.cost_eur == pytest.approx(
            min_cut_cost(merit_order, demand, links), abs=1e-3
        )
        assert row.isolated_cost_eur == pytest.approx(
            sum(step.dispatch_mw * step.marginal_cost for step in merit_order), abs=1e-3
        )
        assert cost_with_flows(
            merit_order, demand, links, row.flows_mw
        ) == pytest.approx(row.cost_eur, abs=1e-3)
    assert served_hours and served_hours == set(result)


def min_cut_cost(merit_order: list, demand: dict, links: list) -> float:
    """Return the minimum dispatch cost, given that each merit-order prefix can serve as much as its minimum cut."""
    subsets = [
        set(buses)
        for size in range(len(demand) + 1)
        for buses in combinations(demand, size)
    ]
    cuts = np.array(
        [
            sum(demand[bus] for bus in subset)
            + sum(mw for a, b, mw in links if (a in subset) != (b in subset))
            for subset in subsets
        ]
    )
    cost = 0
    for step in merit_order:
        updated_cuts = cuts + [
            step.offer_mw * (step.bus not in subset) for subset in subsets
        ]
        cost = cost + step.marginal_cost * (updated_cuts.min() - cuts.min())
        cuts = updated_cuts
    return cost


def cost_with_flows(merit_order: list, demand: dict, links: list, flows: list) -> float:
    residual, cost = dict(demand), 0
    for (bus0, bus1, capacity), flow in zip(links, flows, strict=True):
        assert abs(flow) <= capacity + 1e-9
        if capacity:
            residual[bus0], residual[bus1] = (
                residual[bus0] + flow,
                residual[bus1] - flow,
            )
    assert min(residual.values()) > -1e-6
    for step in merit_order:
        mw = min(step.offer_mw, residual[step.bus])
        residual[step.bus], cost = (
            residual[step.bus] - mw,
            cost + mw * step.marginal_cost,
        )
    assert max(residual.values()) < 1e-6
    return cost


def test_perturbing_greenfield_sizes_saves_at_most_half_a_percent(spark, markets):
    data_dir, offers = markets
    assets = query(data_dir, "SELECT * FROM optimal_capacities ORDER BY marginal_cost")
    result = (
        sizing.single_bus_expansion(spark, data_dir)
        .toPandas()
        .set_index([*SERIES_KEYS, "asset"])
        .sort_index()
    )
    expected_count = 0
    for (run_id, bus, period), series in offers[offers["kind"] == "base"].groupby(
        list(SERIES_KEYS)
    ):
        bus_assets = assets.query("run_id == @run_id and bus == @bus")
        voll = bus_assets.query("carrier == 'load_shedding'")["marginal_cost"].min()
        plants = bus_assets.query("carrier not in ('battery', 'load_shedding')")
        options = plants.query(
            "build_year == @period and capital_cost > 0 and marginal_cost >= 0"
        )
        if math.isnan(voll) or options.empty:
            continue
        expected_count += len(options)
        hours = series.drop_duplicates("timestep")
        solution = result.loc[(run_id, bus, period)].loc[options["asset"]]
        deltas = np.array(list(product((0, 1, -1), repeat=len(options))))
        trials = np.maximum(
            solution["size_mw"].to_numpy()
            + np.concatenate([deltas * mw for mw in (0.5, 5, 200)]),
            0,
        )

        residual_mw = np.tile(hours["demand_mw"].to_numpy(), (len(trials), 1))
        opex = 0
        for sizes, option in zip(trials.T, options.itertuples()):
            factor = (
                hours[f"{option.carrier}_cf"].to_numpy()
                if option.carrier in ("wind", "solar")
                else 1
            )
            dispatch_mw = np.minimum(residual_mw, sizes[:, None] * factor) * (
                option.marginal_cost < voll
            )
            residual_mw = residual_mw - dispatch_mw
            opex = opex + dispatch_mw * option.marginal_cost
        costs = trials @ options["capital_cost"].to_numpy() + 8760 * (
            opex + residual_mw * voll
        ).mean(axis=1)
        assert list(solution["annual_cost_eur"]) == pytest.approx(
            [costs[0]] * len(options), rel=1e-10
        )
        assert costs[0] <= costs.min() * 1.005
    assert expected_count == len(result) > 0


def test_greenfield_cost_is_within_optimality_gap_of_best_vertex(spark, tmp_path):
    """Cost is linear between hyperplanes where cumulative supply equals hourly demand, so its minimum is at a vertex."""
    rng = np.random.default_rng(0)
    tables = defaultdict(list)
    min_costs = []
    merit_order = ["solar", "wind", "gas", "gas"]
    for run_id in range(12):
        bus, demand = str(run_id), rng.integers(0, 100, 5)
        carriers = rng.permutation(merit_order) if run_id % 2 else merit_order
        marginal_costs = np.sort(rng.integers(0, 200, 4))
        capital_costs = rng.integers(20_000, 300_000, 4)
        factors = {
            "wind": rng.integers(0, 9, 5) / 8,
            "solar": rng.integers(0, 5, 5) / 8,
            "gas": np.ones(5),
        }
        offers = np.array([factors[carrier] for carrier in carriers]).T
        planes = np.vstack(
            [
                np.eye(4, 5),
                *(np.c_[offers * (np.arange(4) <= step), demand] for step in range(4)),
            ]
        )
        equations = planes[list(combinations(range(len(planes)), 4))]
        equations = equations[abs(np.linalg.det(equations[..., :4])) > 1e-9]
        sizes = np.maximum(
            np.linalg.solve(equations[..., :4], equations[..., 4:])[..., 0], 0
        )
        served = np.minimum((sizes[:, None] * offers).cumsum(axis=2), demand[:, None])
        hourly_costs = (
            np.diff(served, prepend=0) @ marginal_costs
            + (demand - served[..., -1]) * systems.VOLL
        )
        min_costs.append(
            (sizes @ capital_costs + 8760 * hourly_costs.mean(axis=1)).min()
        )

        tables["model_runs"].append(systems.run(run_id, [bus]))
        tables["demand_profiles"] += systems.demand(bus, demand.tolist())
        tables["capacity_factors"] += systems.factors(
            bus, "onshore_wind", factors["wind"]
        )
        tables["capacity_factors"] += systems.factors(bus, "solar", factors["solar"])
        tables["optimal_capacities"].append(systems.shedding(run_id, bus))
        for n, carrier in enumerate(carriers):
            plant = systems.asset(
                run_id,
                bus,
                str(n),
                0,
                marginal_costs[n],
                carrier,
                capital_cost=capital_costs[n],
            )
            tables["optimal_capacities"].append(plant)
    result = sizing.single_bus_expansion(spark, write_folder(tmp_path, **tables))
    ratio = (
        np.array(
            [
                cost
                for _, cost in collect_tuples(
                    result.select("run_id", "annual_cost_eur").distinct()
                )
            ]
        )
        / min_costs
    )
    assert 1 - 1e-9 <= ratio.min() and ratio.max() <= 1.005
