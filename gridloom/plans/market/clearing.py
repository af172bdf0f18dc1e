"""Market clearing for the fleets of solved runs, using the current profiles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gridloom.conventions import BUS_HOUR_KEYS, RUN_HOUR_KEYS
from gridloom.operators import adequacy, coupling, market, meshed
from gridloom.operators.runs import explode_run_series
from gridloom.sources.tables import Tables


def merit_order_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's hourly offer and dispatch, ignoring links and batteries."""
    tables = Tables(spark, data_dir)
    hours, assets = load_hours_and_assets(tables, explode_run_series(tables.runs))
    dispatched = market.dispatch(hours, market.supply_curves(assets))
    return dispatched.select(
        *BUS_HOUR_KEYS, "asset", "carrier", "offer_mw", "dispatch_mw"
    )


def clearing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly clearing price, marginal asset and reserve for each bus in isolation."""
    tables = Tables(spark, data_dir)
    hours, assets = load_hours_and_assets(tables, explode_run_series(tables.runs))
    curves = market.supply_curves(assets)
    cleared = market.with_marginal_asset(market.clear(hours, curves), curves)
    return cleared.select(
        *BUS_HOUR_KEYS, "demand_mw", "price", "marginal_asset", "reserve_mw"
    )


def two_region_coupling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Couple the markets of each two-region run, trading until prices converge or the link is congested.

    Returns one row per hour, with the flow from the first region (`a`) to the second (`b`).
    """
    return coupling.couple(*_load_two_region_inputs(Tables(spark, data_dir))).select(
        *RUN_HOUR_KEYS,
        "flow_mw",
        "congested",
        "price_a",
        "price_b",
        "shed_a_mw",
        "shed_b_mw",
        "cost_eur"
    )


def link_capacity_sweep(
    spark: SparkSession, data_dir: str, link_pcts: Sequence[int] = (0, 50, 100, 200)
) -> DataFrame:
    """Compute the value of interconnection by clearing each two-region run at several link capacities.

    `saving_eur` is the operating cost saved compared with having no link.
    """
    return coupling.value_links(
        *_load_two_region_inputs(Tables(spark, data_dir)), link_pcts
    )


def meshed_market_coupling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute least-cost trade for each run with three or more regions, and compare its cost with no trade.

    Returns one row per hour in which every bus could meet its own demand, with a flow per interconnector.
    """
    tables = Tables(spark, data_dir)
    runs = tables.runs.where("size(regions) >= 3")
    hours, assets = load_hours_and_assets(tables, explode_run_series(runs))
    return meshed.couple(runs, hours, market.supply_curves(assets))


def battery_backed_adequacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of an isolated bus's shortfall batteries cover, assuming they charge from every surplus."""
    tables = Tables(spark, data_dir)
    return adequacy.compute_battery_coverage(
        *load_hours_and_assets(tables, explode_run_series(tables.runs))
    )


def wind_capacity_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wind's capacity credit: the firm MW that could replace it without increasing unserved energy."""
    tables = Tables(spark, data_dir)
    return adequacy.compute_wind_capacity_credit(
        *load_hours_and_assets(tables, explode_run_series(tables.runs))
    )


def load_hours_and_assets(
    tables: Tables, series: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the market inputs for each series: hourly demand and weather, and active assets."""
    return market.build_market_hours(
        series, tables.demand, tables.factors
    ), market.get_active_assets(series, tables.capacities)


def _load_two_region_inputs(tables: Tables) -> tuple[DataFrame, DataFrame]:
    runs = coupling.get_two_region_runs(tables.runs)
    return coupling.build_paired_hours(
        runs, tables.demand, tables.factors
    ), coupling.build_pooled_curves(runs, tables.capacities)
