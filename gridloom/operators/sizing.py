"""Heuristics for sizing the fleet of one bus and period without running a full capacity expansion."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridloom.conventions import HOURS_PER_YEAR, IS_GAS, IS_SHEDDING, SERIES_KEYS
from gridloom.functions import formulas, lookup, named, total
from gridloom.functions.windows import whole
from gridloom.operators import market
from gridloom.operators.networks import TECHNOLOGY_OF_ASSET

SCALE_PCTS = (50, 100, 150)
COST_TOLERANCE = 1e-9

_SCALE_CONDITIONS = {
    "wind_pct": "carrier = 'wind'",
    "solar_pct": "carrier = 'solar'",
    "gas_pct": IS_GAS,
}
_CANDIDATE_KEYS = (*SERIES_KEYS, *_SCALE_CONDITIONS)


def find_cheapest_portfolio(
    hours: DataFrame, assets: DataFrame, scale_pcts: Sequence[int] = SCALE_PCTS
) -> DataFrame:
    """Grid-search `scale_pcts` for each fleet's wind, solar and gas, and return the mix with the lowest annual cost.

    `assets` must include their case's `capacity_limits`. Candidates that scale an asset up beyond its limit are
    excluded. Only the supply curves are replicated per candidate. Their join with `hours` feeds directly into an
    aggregation, so the joined rows are never shuffled or materialized.
    """
    # The cheapest offer is kept for every hour even when not dispatched, so its row count is the number of hours.
    annual_variable_cost = f"sum(dispatch_mw * marginal_cost) * {HOURS_PER_YEAR} / count_if(merit_rank = 1)"
    series_window = Window.partitionBy(*SERIES_KEYS)
    return (
        market.dispatch(hours, _build_candidate_curves(assets, scale_pcts))
        .where("merit_rank = 1 OR dispatch_mw > 0")
        .groupBy(*_CANDIDATE_KEYS)
        .agg(
            *named(
                annual_cost_eur=f"first(capital_eur) + {annual_variable_cost}",
                shed_mwh=total("dispatch_mw", "sheds"),
            )
        )
        .withColumns(
            {
                "least_eur": F.min("annual_cost_eur").over(series_window),
                "candidates": F.count("*").over(series_window),
            }
        )
        .where(f"annual_cost_eur - least_eur <= {COST_TOLERANCE} * abs(least_eur)")
        .groupBy(*SERIES_KEYS)
        .agg(
            F.min(
                F.struct(
                    *_SCALE_CONDITIONS, "annual_cost_eur", "shed_mwh", "candidates"
                )
            ).alias("winner")
        )
        .select(*SERIES_KEYS, "winner.*")
    )


def size_by_screening_curve(
    hours: DataFrame, active_assets: DataFrame, bus_assets: DataFrame
) -> DataFrame:
    """Size the period's gas plants and load shedding to cover the residual load after wind and solar."""
    renewables = market.compute_supply_totals(active_assets).withColumn(
        "firm_mw", F.lit(0.0)
    )
    options = bus_assets.where(f"{IS_SHEDDING} OR ({IS_GAS} AND build_year = period)")
    return allocate_residual_load(hours, renewables, collect_asset_options(options))


def collect_asset_options(assets: DataFrame) -> DataFrame:
    """Collect the assets of each series into an `options` array."""
    options_sql = "collect_list(struct(asset, carrier, capital_cost, marginal_cost))"
    return assets.groupBy(*SERIES_KEYS).agg(*named(options=options_sql))


def allocate_residual_load(
    hours: DataFrame, existing_supply: DataFrame, asset_options: DataFrame
) -> DataFrame:
    """Compute each asset option's `size_mw` and `energy_mwh` to cover the load not met by `existing_supply`.

    The residual load duration curve is split into bands, where the k-th band is needed for k hours. Each band is
    assigned to the cheapest option at that annual utilization. `asset_options` comes from `collect_asset_options`.
    """
    duration_window = Window.partitionBy(*SERIES_KEYS).orderBy(F.desc("residual_mw"))
    cheapest_asset = f"""array_min(transform(options, option -> struct(
        all_hours * option.capital_cost + {HOURS_PER_YEAR} * band_hours * option.marginal_cost AS cost,
        option.capital_cost AS capital_cost,
        option.asset AS asset
    ))).asset"""
    is_chosen = "asset = chosen"
    return (
        market.with_fleet(hours, existing_supply)
        .withColumn(
            "residual_mw", F.expr(f"greatest(demand_mw - {market.offered_mw_sql()}, 0)")
        )
        .withColumns(
            {
                "band_hours": F.row_number().over(duration_window).cast("bigint"),
                "band_mw": F.col("residual_mw")
                - F.lead("residual_mw", 1, 0.0).over(duration_window),
                "all_hours": F.count("*").over(whole(duration_window)),
            }
        )
        .where("band_mw > 0 OR band_hours = 1")
        .transform(market.with_fleet, asset_options)
        .withColumns(formulas(chosen=cheapest_asset))
        .selectExpr(*SERIES_KEYS, "band_mw", "band_hours", "chosen", "inline(options)")
        .groupBy(*SERIES_KEYS, "asset", "carrier")
        .agg(
            *named(
                size_mw=total("band_mw", where=is_chosen),
                energy_mwh=total("band_mw * band_hours", where=is_chosen),
            )
        )
    )


def _build_candidate_curves(assets: DataFrame, scale_pcts: Sequence[int]) -> DataFrame:
    """Build the supply curve and annual `capital_eur` of each candidate within the capacity limits."""
    candidates = assets.withColumn(
        "limit_mw", F.expr(lookup("capacity_limits", TECHNOLOGY_OF_ASSET))
    )
    # Repartition by series before exploding so the windows below and the hourly join reuse the same partitioning.
    candidates = candidates.drop("capacity_limits").repartition(*SERIES_KEYS)
    for name in _SCALE_CONDITIONS:
        candidates = candidates.withColumn(name, F.explode(F.lit(list(scale_pcts))))
    pct_sql = f"CASE {' '.join(f'WHEN {condition} THEN {name}' for name, condition in _SCALE_CONDITIONS.items())} ELSE 100 END"
    candidate_window = Window.partitionBy(*_CANDIDATE_KEYS)
    return (
        candidates.withColumn(
            "p_nom_opt_mw", F.expr(f"{market.INSTALLED_MW} * ({pct_sql} / 100)")
        )
        .transform(market.supply_curves, _CANDIDATE_KEYS)
        .withColumns(
            {
                "out": F.expr(
                    f"count_if({pct_sql} > 100 AND p_nom_opt_mw > limit_mw)"
                ).over(candidate_window),
                "capital_eur": F.expr(
                    "sum(if(sheds, 0, p_nom_opt_mw * capital_cost))"
                ).over(candidate_window),
            }
        )
        .where("out = 0 AND (merit_rank = 1 OR p_nom_opt_mw > 0)")
    )
