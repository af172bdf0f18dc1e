"""Evaluate candidate fleet costs for single-region runs.

Without a link, the running cost is a simple sum over hours and offers, so no candidate is pruned. Instead, fleets are
deduplicated: pathways that diverge only in a later period have the same active assets until then, and each distinct
fleet of a period is joined to the hours only once.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gridloom.conventions import HOURS_PER_YEAR, IS_ACTIVE, RUN_PERIOD_KEYS, SERIES_KEYS
from gridloom.functions import formulas, named, total
from gridloom.functions.finance import period_weight
from gridloom.operators import market
from gridloom.operators.portfolios import (
    BATCH_SIZE,
    Markets,
    fleets,
    get_assets_with_limits,
)
from gridloom.operators.runs import filter_results_by_runs, explode_run_series
from gridloom.operators.skew import (
    FanOut,
    salted_join,
    fan_out_join,
    estimate_partition_count,
)
from gridloom.workspace import materialize, materialize_all


class LoneMarkets(Markets):
    """Markets for single-region runs. A period is included only if it has hours and offers."""

    NETWORK = ()
    OTHER_RUN = "not_a_one_region_base_run"

    @classmethod
    def of(
        cls,
        runs: DataFrame,
        capacities: DataFrame,
        demand: DataFrame,
        factors: DataFrame,
    ) -> "LoneMarkets":
        runs = materialize(runs.where("size(regions) = 1"))
        series = explode_run_series(runs, "period_weights")
        assets, hours = materialize_all(
            get_assets_with_limits(runs, capacities),
            market.build_market_hours(series, demand, factors),
        )
        offers = market.offers(market.get_active_assets(series, assets))
        weights = offers.groupBy(*RUN_PERIOD_KEYS).agg(
            *named(weight=f"max({period_weight()})")
        )
        periods_by_run = (
            hours.groupBy(*RUN_PERIOD_KEYS)
            .agg(*named(hours="count(*)"))
            .join(weights, list(RUN_PERIOD_KEYS))
            .groupBy("run_id")
            .agg(
                *named(
                    periods="sort_array(collect_list(struct(period, weight, hours)))"
                )
            )
        )
        return cls(
            materialize(
                runs.drop("capacity_limits").join(periods_by_run, "run_id", "left")
            ),
            assets,
            hours,
        )

    def result_tables(
        self, runs: DataFrame, assets: DataFrame
    ) -> dict[str, DataFrame | FanOut]:
        curves = materialize(
            market.supply_curves(
                market.get_active_assets(explode_run_series(runs), assets)
            )
        )
        hours = self._hours_for(
            runs.select("run_id", "source_run_id"), "run_id", together=SERIES_KEYS
        )
        cleared = materialize(market.clear(hours, curves))
        return {
            "optimal_capacities": filter_results_by_runs(assets, runs),
            "hourly_dispatch": market.build_dispatch_table(cleared, curves),
            "hourly_prices": filter_results_by_runs(market.prices(cleared), runs),
        }

    def _costs(
        self, variants: DataFrame, preferred_candidates: DataFrame | None, slack: float
    ) -> DataFrame:
        period_fleets = materialize(self._stages(variants))
        running_costs = materialize(
            self._running_costs(period_fleets.dropDuplicates(["fleet"]))
        )
        cost_aggs = named(
            capital_eur="sum(weight * capital_eur)",
            variable_eur=total(f"weight * running_eur * {HOURS_PER_YEAR} / hours"),
            shed_mwh=total("shed_mwh"),
        )
        return (
            salted_join(period_fleets, running_costs, ["fleet"], ["run_id"], "left")
            .groupBy("run_id")
            .agg(*cost_aggs)
            .withColumns(formulas(bound_eur="capital_eur + variable_eur"))
            .join(variants, "run_id")
        )

    def _stages(self, variants: DataFrame) -> DataFrame:
        """Return one row per variant and period with `capital_eur`, `offers` and a `fleet` hash identifying the offers."""
        assets = (
            fleets(variants, self, "periods", "candidates")
            .selectExpr("*", "inline(periods)")
            .where(IS_ACTIVE)
        )
        offer_sql = "CASE WHEN p_nom_opt_mw > 0 THEN struct(asset, carrier, marginal_cost, p_nom_opt_mw) END"
        fleet_aggs = named(
            capital_eur=total("p_nom_opt_mw * capital_cost", where="NOT sheds"),
            offers=f"sort_array(collect_list({offer_sql}))",
        )
        return (
            market.offers(assets)
            .groupBy(*RUN_PERIOD_KEYS, "source_run_id", "candidates", "weight", "hours")
            .agg(*fleet_aggs)
            .withColumns(formulas(fleet="xxhash64(source_run_id, period, offers)"))
        )

    def _running_costs(self, distinct_fleets: DataFrame) -> DataFrame:
        """Compute `running_eur` and `shed_mwh` per `fleet`, aggregating its hours in the same stage as the join."""
        batch_sql = f"xxhash64(source_run_id, period, pmod(fleet, ceil(candidates / {BATCH_SIZE}))) AS batch"
        batched = materialize(
            distinct_fleets.selectExpr(
                batch_sql, "source_run_id", "period", "fleet", "offers"
            )
        )
        hours = self._hours_for(
            batched.select("batch", "source_run_id", "period").distinct(),
            "batch",
            ["batch"],
        )
        offers = self._spread(batched, "batch").selectExpr(
            "batch", "fleet", "inline(offers)"
        )
        relevant_offers = market.supply_curves(offers, ["batch", "fleet"]).where(
            "marginal_cost != 0 OR sheds"
        )
        return (
            market.with_fleet(hours, relevant_offers, ["batch"])
            .withColumns(formulas(dispatch_mw=market.DISPATCH_MW))
            .groupBy("batch", "fleet")
            .agg(
                *named(
                    running_eur="sum(dispatch_mw * marginal_cost)",
                    shed_mwh=total("dispatch_mw", where="sheds"),
                )
            )
            .drop("batch")
        )

    def _hours_for(
        self, targets: DataFrame, id_column: str, together: Sequence[str]
    ) -> DataFrame:
        """Join each target to the hours of its `source_run_id`, using all its columns except `id_column` as join keys."""
        hours = self.hours.withColumnRenamed("run_id", "source_run_id")
        target_hours = fan_out_join(
            targets, hours, targets.drop(id_column).columns, [id_column]
        )
        return self._spread(target_hours.drop("source_run_id"), *together)

    def _spread(self, df: DataFrame, *keys: str) -> DataFrame:
        """Repartition by `keys`. Hours and offers need equal partition counts, or their join would reshuffle one side."""
        return df.repartition(estimate_partition_count(self.hours), *keys)
