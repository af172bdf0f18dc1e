"""Test portfolio selection against hand calculations and brute-force clearing of every candidate."""

import random
from collections import defaultdict

import pytest

from gridloom.errors import InputError
from gridloom.operators import portfolios
from gridloom.operators.linked_markets import LinkedMarkets
from gridloom.operators.runs import with_case_settings
from gridloom.plans.compare.welfare import forced_pair_audit, welfare_effects
from gridloom.plans.market.portfolios import (
    candidate_ranking,
    forced_build_reselection,
    linked_portfolio_choice,
    near_optimal_sizes,
)
from gridloom.plans.publish.upkeep import list_job_findings
from gridloom.sources.tables import Tables
from tests import plain_market, systems
from tests.support import make_df, collect_tuples, without_broadcasts, write_folder

pytestmark = pytest.mark.usefixtures("side_by_side")

CANDIDATE_SCHEMA = "run_id bigint, candidate string, asset string, mw double"
# Converts EUR per hour to EUR per ten-year period.
HOURS_PER_DECADE = 10 * 8760


def make_candidates_df(spark, rows):
    return make_df(
        spark,
        CANDIDATE_SCHEMA,
        [dict(zip(("run_id", "candidate", "asset", "mw"), row)) for row in rows],
    )


def make_gas_candidates(run_id: int) -> list[tuple]:
    return [
        (run_id, name, "B_gas_2030", mw)
        for name, mw in {"lean": 45, "tight": 55, "ample": 100}.items()
    ]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    """Write a two-hour dataset where A has 100 MW of wind (yielding 50 and 25 MW), B has gas, and each has a 40 MW load.

    Capital costs per MW and hour are 30 EUR for wind and 5 EUR for gas, whose marginal cost is 50 EUR/MWh.
    Run 2 duplicates run 1, run 3 has no profiles, and run 4 has one region.
    """
    link = systems.link("A", "B", 20)
    return write_folder(
        tmp_path_factory.mktemp("data"),
        model_cases=[
            systems.case(
                "AB", [link], capacity_limits=[{"technology": "wind", "limit_mw": 150}]
            )
        ],
        model_runs=[
            *(systems.run(run_id, "AB", [link]) for run_id in (1, 2)),
            systems.run(3, "AB", [link], weather_year=1990),
            systems.run(4, "A"),
        ],
        optimal_capacities=[
            asset
            for run_id in (1, 2, 3)
            for asset in (
                systems.asset(
                    run_id, "A", "wind_2030", 100, 0, "wind", capital_cost=30 * 8760
                ),
                systems.asset(run_id, "B", "gas_2030", 100, 50, capital_cost=5 * 8760),
                *(systems.shedding(run_id, bus) for bus in "AB"),
            )
        ],
        demand_profiles=systems.demand("A", [40, 40]) + systems.demand("B", [40, 40]),
        capacity_factors=systems.factors("A", "onshore_wind", [0.5, 0.25]),
    )


def test_publishes_selected_candidates_and_rerun_overwrites_only_its_runs(
    spark, data_dir, tmp_path
):
    output = f"{tmp_path}/store"
    edge_cases = [
        (1, "typo", "B_gaz", 1),
        (1, "huge", "A_wind_2030", 151),
        (1, "tight", "A_wind_2030", None),
    ]
    tied = [(1, "tight too", "B_gas_2030", mw) for mw in (55, -3)]
    candidates = make_candidates_df(
        spark,
        [
            *edge_cases,
            *tied,
            *(row for run_id in (1, 2, 3, 4) for row in make_gas_candidates(run_id)),
        ],
    )
    selected = linked_portfolio_choice(spark, data_dir, candidates, output)
    costs = (
        3275 * HOURS_PER_DECADE,
        2125 * HOURS_PER_DECADE,
        5400 * HOURS_PER_DECADE,
        0,
    )
    assert collect_tuples(selected) == [
        (1, "tight", 4, *costs),
        (2, "tight", 3, *costs),
    ]
    findings = [
        (1, "huge", "over_limit", ["A_wind_2030"]),
        (1, "typo", "unknown_asset", ["B_gaz"]),
        (3, None, "no_hours", None),
        (4, None, "not_a_two_region_base_run", None),
    ]
    assert (
        collect_tuples(list_job_findings(spark, output, "linked_portfolio_choice"))
        == findings
    )

    (tmp_path / "again.csv").write_text(
        "run_id,candidate,asset,mw\n2,lean,B_gas_2030,45\n"
    )
    assert collect_tuples(
        linked_portfolio_choice(spark, data_dir, f"{tmp_path}/again.csv", output),
        "shed_mwh",
    ) == [(10,)]
    published = Tables(spark, output)
    assert collect_tuples(
        published.store.runs(),
        "scenario",
        "source_run_id",
        "candidate",
        "objective_eur",
    ) == [
        ("S_chosen", 2, "lean", (3225 + 51_875) * HOURS_PER_DECADE),
        ("S_chosen_from_1", 1, "tight", 5400 * HOURS_PER_DECADE),
    ]
    assert collect_tuples(
        published.capacities.where("carrier = 'gas'"), "p_nom_opt_mw"
    ) == [(45,), (55,)]
    assert collect_tuples(published.flows, "flow_bus0_to_bus1_mw") == [
        (-15,),
        (-5,),
        (10,),
        (10,),
    ]
    assert (
        collect_tuples(list_job_findings(spark, output, "linked_portfolio_choice"))
        == findings
    )
    with pytest.raises(InputError, match="lacks the columns"):
        linked_portfolio_choice(spark, data_dir, candidates.drop("mw"), output)


def test_forced_wind_reduces_gas_capacity_and_run_pair_feeds_reports(
    spark, data_dir, tmp_path
):
    """With 140 MW of wind, 45 MW of gas is enough. In the high-wind hour the link is congested and A's price is 0."""
    output = f"{tmp_path}/store"
    candidates = make_candidates_df(
        spark, [*make_gas_candidates(1), (2, "windy", "A_wind_2030", 120)]
    )
    result = forced_build_reselection(spark, data_dir, candidates, output, extra_mw=40)
    assert collect_tuples(result) == [
        (
            1,
            140,
            "tight",
            "lean",
            1150 * HOURS_PER_DECADE,
            -500 * HOURS_PER_DECADE,
            0,
            -10,
            -650 * HOURS_PER_DECADE,
            -700 * HOURS_PER_DECADE,
        )
    ]
    assert collect_tuples(
        list_job_findings(spark, output, "forced_build_reselection"), "run_id", "reason"
    ) == [(2, "over_limit")]
    base, forced = Tables(spark, output).store.runs().orderBy("kind").collect()
    assert (forced.base_run_id, forced.source_run_id, forced.forced_capacity) == (
        base.run_id,
        1,
        (100, 40, 140),
    )

    effects = welfare_effects(spark, output).where("level = 'detail'")
    assert collect_tuples(
        effects,
        "bus",
        "consumer_surplus_meur",
        "producer_surplus_meur",
        "congestion_rent_meur",
    ) == [
        pytest.approx(("A", 0.02, -105.14, 0.005)),
        pytest.approx(("B", 0, 4.38, 0.005)),
    ]
    assert collect_tuples(
        forced_pair_audit(spark, output), "added_mw", "comparable"
    ) == [(40, True)]


def test_near_optimal_sizes_span_candidates_within_five_percent(
    spark, data_dir, tmp_path
):
    """45 MW of spare gas adds 225 EUR to the hourly cost of 5,400 EUR, while the "lean" candidate sheds load."""
    output = f"{tmp_path}/store"
    candidates = make_candidates_df(
        spark, [*make_gas_candidates(1), (1, "typo", "B_gaz", 1)]
    )
    ranges = near_optimal_sizes(spark, data_dir, candidates, output).where(
        "carrier != 'load_shedding'"
    )
    assert collect_tuples(ranges) == [
        (1, "A_wind_2030", "A", "wind", 2030, 100, 100, 100, 2),
        (1, "B_gas_2030", "B", "gas", 2030, 55, 55, 100, 2),
    ]
    assert collect_tuples(list_job_findings(spark, output, "near_optimal_sizes")) == [
        (1, "typo", "unknown_asset", ["B_gaz"])
    ]
    with pytest.raises(InputError, match="between 0 and 100"):
        candidate_ranking(spark, data_dir, candidates, within_pct=-1)


class RandomSystems:
    """Random two-period runs with retiring vintages, negative marginal costs, and insufficient or no load shedding."""

    LIMIT_MW = 90

    def __init__(self, folder):
        rng, tables = random.Random(4), defaultdict(list)
        self.weather = defaultdict(lambda: defaultdict(dict))
        self.runs = {}
        self.fleets = {}
        self.candidates = {}
        for bus, period in ((bus, period) for bus in "AB" for period in (2030, 2040)):
            demand, wind = (
                [rng.randrange(upper) / 8 for _ in range(6)] for upper in (900, 9)
            )
            tables["demand_profiles"] += systems.demand(bus, demand, target_year=period)
            tables["capacity_factors"] += systems.factors(
                bus, "onshore_wind", wind, target_year=period
            )
            for n in range(6):
                self.weather[period][n][bus] = {"demand": demand[n], "wind": wind[n]}
        for run_id in range(12):
            weights = [
                {"period": 2030, "weight": 10},
                {"period": 2040, "weight": (None, 5, 0, -1)[run_id % 4]},
            ]
            link = systems.link("B", "A", (0, 15, 500)[run_id % 3])
            self.runs[run_id] = systems.run(
                run_id, "AB", [link], period_weights=weights
            )
            plants = [
                systems.asset(
                    run_id,
                    bus,
                    f"{carrier}_{year}",
                    rng.randrange(100),
                    rng.randrange(*cost_range),
                    carrier,
                )
                | {
                    "build_year": year,
                    "lifetime": rng.choice([10, 30]),
                    "capital_cost": rng.randrange(200_000),
                }
                for bus in "AB"
                for carrier, cost_range in {"wind": (-5, 3), "gas": (40, 90)}.items()
                for year in (2030, 2040)
            ]
            shedding = [
                systems.shedding(run_id, bus)
                | {"p_nom_opt_mw": 1e6 if run_id > 3 else 5}
                for bus in "AB"
            ]
            self.fleets[run_id] = plants + shedding[: 2 * (run_id > 1)]
            self.candidates[run_id] = {
                f"{n:03}": {
                    plant["asset"]: rng.randrange(100)
                    for plant in rng.sample(plants, 4)
                }
                for n in range(200 if run_id == 5 else 25)
            }
        limits = [
            {"technology": name, "limit_mw": self.LIMIT_MW}
            for name in ("wind", "gas_turbine")
        ]
        self.data_dir = write_folder(
            folder,
            model_cases=[systems.case("AB", capacity_limits=limits)],
            model_runs=self.runs.values(),
            optimal_capacities=sum(self.fleets.values(), []),
            **tables,
        )

    def table(self, spark):
        entries = (
            (run_id, *entry)
            for run_id, fleets in self.candidates.items()
            for entry in fleets.items()
        )
        return make_candidates_df(
            spark,
            [
                (run_id, name, *size)
                for run_id, name, sizes in entries
                for size in sizes.items()
            ],
        )

    def sizes(self, run_id: int, name: str) -> dict[str, float]:
        return {
            asset["asset"]: asset["p_nom_opt_mw"] for asset in self.fleets[run_id]
        } | self.candidates[run_id][name]

    def totals(self, run_id: int, **size_overrides: float) -> dict[str, float]:
        """Return the total cost of each candidate within the capacity limits."""
        run = self.runs[run_id]
        base_fleet = self.fleets[run_id]
        totals = {}
        for name in self.candidates[run_id]:
            sizes = self.sizes(run_id, name) | size_overrides
            if any(
                sizes[asset["asset"]] > max(asset["p_nom_opt_mw"], self.LIMIT_MW)
                for asset in base_fleet
            ):
                continue
            fleet, totals[name] = [
                asset | {"p_nom_opt_mw": sizes[asset["asset"]]} for asset in base_fleet
            ], 0
            for period, weight in (entry.values() for entry in run["period_weights"]):
                assets, link_mw = (
                    plain_market.get_active_assets(fleet, period),
                    run["interconnectors"][0]["capacity_mw"],
                )
                hours = [
                    plain_market.clear(assets, weather, link_mw)
                    for weather in self.weather[period].values()
                ]
                for asset in assets:
                    mwh = (
                        8760
                        * sum(hour.dispatch[asset["asset"]] for hour in hours)
                        / len(hours)
                    )
                    annual_cost = (
                        asset["p_nom_opt_mw"] * asset["capital_cost"]
                        + mwh * asset["marginal_cost"]
                    )
                    totals[name] += annual_cost * (1 if weight is None else weight)
        return totals


@pytest.fixture(scope="module")
def world(spark, tmp_path_factory) -> RandomSystems:
    return RandomSystems(tmp_path_factory.mktemp("systems"))


def test_lower_bounds_hold_and_prune_most_candidates_but_keep_cheapest(spark, world):
    spark = spark.newSession()
    tables = Tables(spark, world.data_dir)
    with without_broadcasts(spark):
        runs = with_case_settings(
            tables.runs, tables.cases, ["capacity_limits"], "left"
        )
        markets = LinkedMarkets.of(
            runs, tables.capacities, tables.demand, tables.factors
        )
        scored = markets.score(
            portfolios.validate_candidates(
                portfolios.normalize_candidate_sizes(world.table(spark)), markets
            )
        )
        selected = collect_tuples(
            portfolios.select_cheapest(scored), "run_id", "candidate", "candidates"
        )

    totals = {run_id: world.totals(run_id) for run_id in world.runs}
    assert selected == [
        (run_id, min(costs, key=costs.get), len(costs))
        for run_id, costs in totals.items()
    ]
    for row in scored.collect():
        true_cost = totals[row.run_id][row.candidate]
        assert row.bound_eur <= true_cost + 1e-3 and row.total_eur in (
            None,
            pytest.approx(true_cost, rel=1e-12),
        )
    prunable = scored.where("run_id > 3 AND run_id % 4 != 3")
    assert prunable.where("total_eur IS NOT NULL").count() < 0.1 * prunable.count()


def test_pruning_keeps_all_near_optimal_candidates(spark, world):
    expected = []
    for run_id in world.runs:
        ranked = sorted((cost, name) for name, cost in world.totals(run_id).items())
        min_cost = ranked[0][0]
        near_optimal = [
            (name, cost, cost - min_cost)
            for cost, name in ranked
            if cost - min_cost <= 0.8 * abs(min_cost)
        ]
        expected += [
            pytest.approx((run_id, rank, *entry), abs=1e-3)
            for rank, entry in enumerate(near_optimal, 1)
        ]
    assert len(expected) > 3 * len(world.runs)
    result = candidate_ranking(spark, world.data_dir, world.table(spark), within_pct=80)
    assert (
        collect_tuples(result, "run_id", "rank", "candidate", "total_eur", "extra_eur")
        == expected
    )


def test_forced_build_reselection_matches_brute_force(spark, world):
    expected = []
    for run_id in world.runs:
        base_costs = world.totals(run_id)
        base_best = min(base_costs, key=base_costs.get)
        forced_mw = world.sizes(run_id, base_best)["B_wind_2040"] + 30
        if forced_mw <= world.LIMIT_MW:
            forced_costs = world.totals(run_id, B_wind_2040=forced_mw)
            forced_best = min(forced_costs, key=forced_costs.get)
            welfare_deltas = (
                base_costs[base_best] - forced_costs[name]
                for name in (forced_best, base_best)
            )
            expected.append(
                pytest.approx(
                    (run_id, forced_mw, base_best, forced_best, *welfare_deltas),
                    abs=1e-3,
                )
            )
    build_options = {"region": "B", "build_year": 2040, "extra_mw": 30}
    result = forced_build_reselection(
        spark, world.data_dir, world.table(spark), **build_options
    )
    columns = (
        "run_id",
        "forced_mw",
        "free_candidate",
        "forced_candidate",
        "sew_eur",
        "short_run_sew_eur",
    )
    assert collect_tuples(result, *columns) == expected
    assert not result.where("free_candidate != forced_candidate").isEmpty()
