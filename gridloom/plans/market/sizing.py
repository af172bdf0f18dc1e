"""Capacity sizing, solved independently for each base run, bus and period."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gridloom.operators import greenfield, market, sizing
from gridloom.operators.runs import (
    filter_base_runs,
    explode_run_series,
    with_case_settings,
)
from gridloom.plans.market.clearing import load_hours_and_assets
from gridloom.sources.tables import Tables


def least_cost_portfolio(
    spark: SparkSession, data_dir: str, pcts: Sequence[int] = sizing.SCALE_PCTS
) -> DataFrame:
    """Grid-search wind, solar and gas scaling factors for each base fleet, treating each bus in isolation.

    Dispatches every combination of `pcts` within the case's limits and returns the one with the lowest annual cost.
    """
    tables = Tables(spark, data_dir)
    runs = filter_base_runs(tables.runs)
    series_with_limits = explode_run_series(
        with_case_settings(runs, tables.cases, ["capacity_limits"], "left"),
        "capacity_limits",
    )
    hours = market.build_market_hours(
        explode_run_series(runs), tables.demand, tables.factors
    )
    return sizing.find_cheapest_portfolio(
        hours, market.get_active_assets(series_with_limits, tables.capacities), pcts
    )


def screening_curve_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate residual load (net of wind and solar) to gas plants and load shedding at least cost.

    Returns the capacity and energy of each option. This is the exact optimum for a single bus without storage.
    """
    tables = Tables(spark, data_dir)
    series = explode_run_series(filter_base_runs(tables.runs))
    return sizing.size_by_screening_curve(
        *load_hours_and_assets(tables, series),
        market.get_bus_assets(series, tables.capacities)
    )


def single_bus_expansion(
    spark: SparkSession, data_dir: str, gap: float = greenfield.COST_GAP
) -> DataFrame:
    """Optimize greenfield capacity for each bus and period, ignoring links, capacity limits and batteries.

    The annual cost is guaranteed to be within the relative optimality `gap` of the minimum.
    """
    tables = Tables(spark, data_dir)
    series = explode_run_series(filter_base_runs(tables.runs))
    hours = market.build_market_hours(series, tables.demand, tables.factors)
    return greenfield.optimize_sizes(
        hours, market.get_bus_assets(series, tables.capacities), gap
    )
