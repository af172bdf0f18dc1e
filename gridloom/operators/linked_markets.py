"""Evaluate candidate fleet costs for two-region runs, including trade over the link.

Market coupling takes two passes over a fleet's offers and produces a row per hour, so most candidates are pruned
first. Each gets a lower bound that is a simple sum over hours and offers, the greater of:

- the cost of both buses pooled, as if the link had unlimited capacity;
- the cost of each bus alone, as if both could use the link's full capacity for free.

The candidate with the lowest bound is coupled first, followed only by those whose bound does not exceed its cost.
This finds the same optimum as coupling every candidate.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.conventions import HOURS_PER_YEAR, RUN_PERIOD_KEYS, SCENARIO_YEAR_KEYS
from gridloom.functions import formulas, named, total
from gridloom.functions.finance import period_weight
from gridloom.operators import coupling, market
from gridloom.operators.portfolios import (
    BATCH_SIZE,
    VARIANT_ID,
    Markets,
    fleets,
    get_assets_with_limits,
)
from gridloom.operators.runs import explode_run_series
from gridloom.operators.sizing import COST_TOLERANCE
from gridloom.operators.skew import FanOut, salted_join
from gridloom.workspace import materialize, materialize_all

# Relative margin by which a bound may exceed the best known cost, to allow for both ties and rounding error.
_BOUND_TOLERANCE = 10 * COST_TOLERANCE


class LinkedMarkets(Markets):
    """Markets for two-region runs. A period is included only if both regions have hours and offers in it."""

    NETWORK = (*SCENARIO_YEAR_KEYS, "regions", "period_weights", "bus_a", "link_mw")
    OTHER_RUN = "not_a_two_region_base_run"

    @classmethod
    def of(
        cls,
        runs: DataFrame,
        capacities: DataFrame,
        demand: DataFrame,
        factors: DataFrame,
    ) -> "LinkedMarkets":
        two_region_runs = materialize(coupling.get_two_region_runs(runs))
        hours = coupling.build_paired_hours(two_region_runs, demand, factors)
        assets, hours = materialize_all(
            get_assets_with_limits(two_region_runs, capacities), hours
        )
        offer_summary = (
            market.offers(
                market.get_active_assets(
                    explode_run_series(two_region_runs, "period_weights"), assets
                )
            )
            .groupBy(*RUN_PERIOD_KEYS)
            .agg(
                *named(
                    weight=f"max({period_weight()})", both_offer="min(bus) < max(bus)"
                )
            )
        )
        peak_aggs = {
            f"peak_mw_{side}": f"max(demand_mw_{side})" for side in coupling.SIDES
        }
        periods = (
            hours.groupBy(*RUN_PERIOD_KEYS)
            .agg(*named(hours="count(*)", **peak_aggs))
            .join(offer_summary, list(RUN_PERIOD_KEYS))
        )
        periods_sql = f"sort_array(collect_list(struct(period, weight, hours, {', '.join(peak_aggs)})))"
        periods_by_run = (
            periods.where("both_offer")
            .groupBy("run_id")
            .agg(*named(periods=periods_sql))
        )
        return cls(
            materialize(
                two_region_runs.drop("capacity_limits").join(
                    periods_by_run, "run_id", "left"
                )
            ),
            assets,
            hours,
        )

    def result_tables(
        self, runs: DataFrame, assets: DataFrame
    ) -> dict[str, DataFrame | FanOut]:
        curves = materialize(coupling.build_pooled_curves(runs, assets))
        coupled = materialize(
            coupling.couple(coupling.map_hours_to_variants(runs, self.hours), curves)
        )
        return coupling.result_tables(runs, assets, curves, coupled)

    def _costs(
        self, variants: DataFrame, preferred_candidates: DataFrame | None, slack: float
    ) -> DataFrame:
        batch_columns = formulas(
            batch=f"xxhash64(source_run_id, pmod(run_id, ceil(candidates / {BATCH_SIZE})))"
        )
        curves = coupling.build_pooled_curves(
            variants, fleets(variants.withColumns(batch_columns), self, "batch")
        )
        curves = materialize(
            curves.drop(*SCENARIO_YEAR_KEYS, "asset", "bus", "bus_a", "carrier")
        )
        variant_metadata = variants.select(
            "run_id", "source_run_id", "periods", "candidate", "candidates"
        )
        bounds = materialize(
            _compute_lower_bounds(
                variants.withColumns(batch_columns), curves, self
            ).join(variant_metadata, "run_id")
        )

        initial_variants = bounds.groupBy("source_run_id").agg(
            *named(run_id="min(struct(bound_eur, run_id)).run_id")
        )
        if preferred_candidates is not None:
            initial_variants = initial_variants.union(
                preferred_candidates.selectExpr("run_id", VARIANT_ID)
            )
        initial_costs = materialize(
            _running_costs(
                bounds.join(initial_variants, "run_id", "left_semi"), curves, self
            )
        )
        min_cost_agg = named(eur="min(capital_eur + variable_eur)")
        best_costs = materialize(
            initial_costs.join(bounds, "run_id")
            .groupBy("source_run_id")
            .agg(*min_cost_agg)
        )
        remaining_variants = (
            salted_join(bounds, best_costs, ["source_run_id"], ["run_id"])
            .where(
                F.col("bound_eur")
                <= F.col("eur") + (slack + _BOUND_TOLERANCE) * F.abs("eur")
            )
            .join(initial_costs, "run_id", "left_anti")
        )
        return bounds.join(
            initial_costs.union(_running_costs(remaining_variants, curves, self)),
            "run_id",
            "left",
        )


def _compute_lower_bounds(
    variants: DataFrame, curves: DataFrame, markets: LinkedMarkets
) -> DataFrame:
    """Compute `capital_eur` and `bound_eur` for each variant. Variants in a batch share one copy of the hours."""
    batches = variants.selectExpr("batch AS run_id", "source_run_id").distinct()
    hours = coupling.map_hours_to_variants(batches, markets.hours).withColumnRenamed(
        "run_id", "batch"
    )
    nonzero_cost_offers = curves.where("p_nom_opt_mw > 0 AND marginal_cost != 0")
    relaxed_costs = coupling.compute_relaxed_costs(
        hours, nonzero_cost_offers, ["batch", "period"]
    )
    fleet_aggs = named(
        capital_eur=total("p_nom_opt_mw * capital_cost", where="NOT sheds"),
        firm_mw_a=total("firm_mw", where="at_a"),
        firm_mw_b=total("firm_mw", where="NOT at_a"),
    )
    # Demand beyond even the shedding capacity has no cost, so in that case the pooled cost may exceed the true cost.
    pooled_cost_sql = "CASE WHEN firm_mw_a >= peak_mw_a AND firm_mw_b >= peak_mw_b THEN pooled_eur END"
    variable_bound_sql = f"coalesce(greatest({pooled_cost_sql}, apart_eur), 0) * {HOURS_PER_YEAR} / hours"
    bound_sql = (
        f"if(weight < 0, double('-inf'), weight * (capital_eur + {variable_bound_sql}))"
    )
    return (
        curves.groupBy(*RUN_PERIOD_KEYS)
        .agg(*fleet_aggs)
        .join(relaxed_costs, list(RUN_PERIOD_KEYS), "left")
        .join(variants.selectExpr("run_id", "inline(periods)"), list(RUN_PERIOD_KEYS))
        .groupBy("run_id")
        .agg(
            *named(
                capital_eur="sum(weight * capital_eur)", bound_eur=f"sum({bound_sql})"
            )
        )
    )


def _running_costs(
    variants: DataFrame, curves: DataFrame, markets: LinkedMarkets
) -> DataFrame:
    """Compute `variable_eur` and `shed_mwh` for each variant using full hourly market coupling."""
    variants = materialize(variants.select("run_id", "source_run_id", "periods"))
    variant_curves = salted_join(
        curves, variants.select("run_id"), ["run_id"], ["period"], "left_semi"
    )
    return (
        coupling.couple(
            coupling.map_hours_to_variants(variants, markets.hours), variant_curves
        )
        .groupBy(*RUN_PERIOD_KEYS)
        .agg(
            *named(
                yearly_eur=f"avg(cost_eur) * {HOURS_PER_YEAR}",
                shed_mwh="sum(shed_a_mw + shed_b_mw)",
            )
        )
        .join(variants.selectExpr("run_id", "inline(periods)"), list(RUN_PERIOD_KEYS))
        .groupBy("run_id")
        .agg(*named(variable_eur="sum(weight * yearly_eur)", shed_mwh="sum(shed_mwh)"))
    )
