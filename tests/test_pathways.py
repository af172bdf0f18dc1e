"""Test single-region investment pathway selection against hand calculations and an hourly reference implementation."""

import random
from collections import defaultdict
from itertools import product

import pytest

from gridloom.operators import portfolios
from gridloom.operators.lone_markets import LoneMarkets
from gridloom.operators.runs import with_case_settings
from gridloom.plans.compare.welfare import welfare_effects
from gridloom.plans.market.portfolios import (
    candidate_ranking,
    forced_build_reselection,
    single_bus_portfolio_choice,
)
from gridloom.plans.publish.upkeep import list_job_findings
from gridloom.sources.tables import Tables
from tests import plain_market, systems
from tests.support import make_df, collect_tuples, without_broadcasts, write_folder

pytestmark = pytest.mark.usefixtures("side_by_side")

# Converts EUR per hour to EUR per ten-year period.
HOURS_PER_DECADE = 10 * 8760
# Gas capacity (MW) that each pathway builds in 2030 and 2040.
PATHWAYS = {
    "at once": (100, 0),
    "in steps": (40, 60),
    "late": (0, 100),
    "lean": (30, 60),
}


def make_candidates_df(spark, candidates: dict[tuple, dict[str, float]]):
    """Build a candidates DataFrame from asset sizes keyed by (run_id, candidate)."""
    rows = [
        {"run_id": run_id, "candidate": name, "asset": asset, "mw": mw}
        for (run_id, name), sizes in candidates.items()
        for asset, mw in sizes.items()
    ]
    return make_df(
        spark, "run_id bigint, candidate string, asset string, mw double", rows
    )


def make_pathways(*run_ids: int) -> dict:
    return {
        (run_id, name): dict(zip(("gas_2030", "gas_2040"), sizes))
        for run_id in run_ids
        for name, sizes in PATHWAYS.items()
    }


def make_vintage_asset(
    run_id: int,
    carrier: str,
    year: int,
    marginal_cost: float,
    capital_cost: float,
    **fields,
) -> dict:
    fields = {
        "asset": f"{carrier}_{year}",
        "build_year": year,
        "capital_cost": capital_cost,
        **fields,
    }
    return systems.asset(run_id, "A", "", 0, marginal_cost, carrier, **fields)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    """Write a two-hour dataset with demand of 20 and 40 MW in 2030, and 60 and 100 MW in 2040.

    Gas has a marginal cost of 50 EUR/MWh, and wind a constant capacity factor of 0.5. Capital costs per MW and hour
    are 5 EUR for 2030 gas, 3 EUR for 2040 gas and 30 EUR for wind. Run 2 has no profiles, and run 3 has two regions.
    """
    weights = {
        "period_weights": [{"period": period, "weight": 10} for period in (2030, 2040)]
    }
    plants = [
        ("gas", 2030, 50, 5 * 8760),
        ("gas", 2040, 50, 3 * 8760),
        ("wind", 2030, 0, 30 * 8760),
    ]
    return write_folder(
        tmp_path_factory.mktemp("data"),
        model_cases=[systems.case("A", periods=(2030, 2040))],
        model_runs=[
            systems.run(1, "A", **weights),
            systems.run(2, "A", weather_year=1990),
            systems.run(3, "AB"),
        ],
        optimal_capacities=[
            *(
                make_vintage_asset(run_id, *plant)
                for run_id in (1, 2)
                for plant in plants
            ),
            systems.shedding(1, "A"),
        ],
        demand_profiles=systems.demand("A", [20, 40])
        + systems.demand("A", [60, 100], target_year=2040),
        capacity_factors=[
            hour
            for year in (2030, 2040)
            for hour in systems.factors(
                "A", "onshore_wind", [0.5] * 2, target_year=year
            )
        ],
    )


def test_staged_build_is_cheapest_because_early_capacity_stays_active(
    spark, data_dir, tmp_path
):
    output = f"{tmp_path}/store"
    selected = single_bus_portfolio_choice(
        spark, data_dir, make_candidates_df(spark, make_pathways(1, 2, 3)), output
    )
    assert collect_tuples(selected) == [
        (
            1,
            "in steps",
            4,
            580 * HOURS_PER_DECADE,
            5500 * HOURS_PER_DECADE,
            6080 * HOURS_PER_DECADE,
            0,
        )
    ]
    assert collect_tuples(
        list_job_findings(spark, output, "single_bus_portfolio_choice"),
        "run_id",
        "reason",
    ) == [
        (2, "no_hours"),
        (3, "not_a_one_region_base_run"),
    ]
    published = Tables(spark, output)
    assert collect_tuples(
        published.store.runs(), "scenario", "source_run_id", "candidate"
    ) == [("S_chosen", 1, "in steps")]
    assert collect_tuples(
        published.dispatch.where("dispatch_mw > 0"), "period", "asset", "dispatch_mw"
    ) == [
        *((2030, "gas_2030", mw) for mw in (20, 40)),
        *((2040, "gas_2030", mw) for mw in (40, 40)),
        *((2040, "gas_2040", mw) for mw in (20, 60)),
    ]
    assert (
        collect_tuples(published.prices, "scenario", "price_eur_per_mwh")
        == [("S_chosen", 50)] * 4
    )


def test_ranking_orders_by_cost_and_breaks_ties_by_name(spark, data_dir):
    duplicates = {
        (1, name): make_pathways(1)[1, "in steps"] for name in (None, "the same")
    }
    ranked = candidate_ranking(
        spark,
        data_dir,
        make_candidates_df(spark, make_pathways(1) | duplicates),
        within_pct=10,
        linked=False,
    )
    assert collect_tuples(ranked, "rank", "candidate", "candidates", "extra_eur") == [
        (1, None, 6, 0),
        (2, "in steps", 6, 0),
        (3, "the same", 6, 0),
        (4, "at once", 6, 420 * HOURS_PER_DECADE),
    ]


def test_ranking_is_empty_without_candidates(spark, data_dir):
    assert candidate_ranking(
        spark, data_dir, make_candidates_df(spark, {}), linked=False
    ).isEmpty()


def test_forced_wind_displaces_gas_in_both_periods(spark, data_dir, tmp_path):
    """In each period, 20 MW of wind costs 600 EUR/h and saves 500 EUR/h of fuel and 50 EUR/h of 2030 gas capital."""
    output = f"{tmp_path}/store"
    candidates = make_candidates_df(spark, make_pathways(1))
    result = forced_build_reselection(
        spark, data_dir, candidates, output, extra_mw=20, linked=False
    )
    assert collect_tuples(result) == [
        (
            1,
            20,
            "in steps",
            "lean",
            1100 * HOURS_PER_DECADE,
            -1000 * HOURS_PER_DECADE,
            0,
            -10,
            -100 * HOURS_PER_DECADE,
            -200 * HOURS_PER_DECADE,
        )
    ]
    effects = welfare_effects(spark, output).where("level = 'detail'")
    two_hour_sew_meur = (2 * 500 * 10 - 550 * HOURS_PER_DECADE) / 1e6
    assert (
        collect_tuples(effects, "sew_meur") == [pytest.approx((two_hour_sew_meur,))] * 2
    )


def reference_costs(
    fleet: list[dict], weather: dict[int, list[dict]], weights: dict
) -> tuple[float, float]:
    """Return a fleet's total cost and its shed load in MWh."""
    total_cost = shed_mwh = 0
    for period, hours in weather.items():
        assets = plain_market.get_active_assets(fleet, period)
        annual_cost = sum(
            asset["p_nom_opt_mw"] * asset["capital_cost"] for asset in assets
        )
        for hour in hours:
            residual_mw = hour["demand"]
            for asset in assets:
                mw = min(
                    residual_mw, asset["p_nom_opt_mw"] * hour.get(asset["carrier"], 1)
                )
                residual_mw = residual_mw - mw
                shed_mwh = shed_mwh + mw * (asset["carrier"] == "load_shedding")
                annual_cost += mw * asset["marginal_cost"] * 8760 / len(hours)
        total_cost += annual_cost * (1 if weights[period] is None else weights[period])
    return total_cost, shed_mwh


def test_shared_fleets_are_deduplicated_and_costs_match_reference(spark, tmp_path):
    """Cover retiring vintages, negative marginal costs, edge-case weights, and insufficient or no load shedding."""
    rng = random.Random(8)
    tables = defaultdict(list)
    weather = {}
    candidates = {}
    expected = []
    for period in (2030, 2040):
        demand, wind = (
            [rng.randrange(upper) / 8 for _ in range(period // 5 - 400)]
            for upper in (900, 9)
        )
        tables["demand_profiles"] += systems.demand("A", demand, target_year=period)
        tables["capacity_factors"] += systems.factors(
            "A", "onshore_wind", wind, target_year=period
        )
        weather[period] = [
            {"demand": mw, "wind": factor} for mw, factor in zip(demand, wind)
        ]
    for run_id, weight_2040 in enumerate((None, 5, 0, -1)):
        weights = {2030: 10, 2040: weight_2040}
        period_weights = [
            {"period": period, "weight": weight} for period, weight in weights.items()
        ]
        tables["model_runs"].append(
            systems.run(run_id, "A", period_weights=period_weights)
        )
        fleet = [
            make_vintage_asset(
                run_id,
                carrier,
                year,
                rng.randrange(*cost_range),
                rng.randrange(200_000),
                lifetime=lifetime,
            )
            for carrier, cost_range, lifetime in (
                ("wind", (-5, 3), 10),
                ("gas", (40, 90), 30),
            )
            for year in weights
        ]
        fleet += [
            systems.shedding(run_id, "A") | {"p_nom_opt_mw": 5 if run_id == 1 else 1e6}
        ] * (run_id > 0)
        tables["optimal_capacities"] += fleet
        builds = (
            [
                {f"wind_{year}": rng.randrange(100), f"gas_{year}": mw}
                for mw in rng.sample(range(1, 90), 7)
            ]
            for year in weights
        )
        for index, (build_2030, build_2040) in enumerate(product(*builds)):
            sizes = candidates[run_id, f"{index:02}"] = build_2030 | build_2040
            resized = [
                asset
                | {"p_nom_opt_mw": sizes.get(asset["asset"], asset["p_nom_opt_mw"])}
                for asset in fleet
            ]
            expected.append(
                pytest.approx(
                    (
                        run_id,
                        f"{index:02}",
                        *reference_costs(resized, weather, weights),
                    ),
                    abs=1e-3,
                )
            )

    cleared_counts = []

    class CountingMarkets(LoneMarkets):
        def _running_costs(self, distinct_fleets):
            cleared_counts.extend(
                collect_tuples(distinct_fleets.groupBy("period").count())
            )
            return super()._running_costs(distinct_fleets)

    spark = spark.newSession()
    inputs = Tables(spark, write_folder(tmp_path, **tables))
    with without_broadcasts(spark):
        runs = with_case_settings(
            inputs.runs, inputs.cases, ["capacity_limits"], "left"
        )
        markets = CountingMarkets.of(
            runs, inputs.capacities, inputs.demand, inputs.factors
        )
        scored = markets.score(
            portfolios.validate_candidates(
                portfolios.normalize_candidate_sizes(
                    make_candidates_df(spark, candidates)
                ),
                markets,
            )
        )
    assert (
        collect_tuples(scored, "run_id", "candidate", "total_eur", "shed_mwh")
        == expected
    )
    assert cleared_counts == [(2030, 4 * 7), (2040, 4 * 49)]
