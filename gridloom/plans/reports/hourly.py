"""Hourly reports for solved runs. With `whole_system`, each run's buses are aggregated into one series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gridloom.conventions import BUS_HOUR_KEYS, CARRIERS, RUN_HOUR_KEYS, SERIES_KEYS
from gridloom.operators import curves, weeks
from gridloom.operators.balance import (
    with_system_bus,
    compute_bus_balance,
    compute_system_balance,
)
from gridloom.plans.reports.views import load_hourly_balance
from gridloom.sources.tables import Tables


def hourly_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly demand, output by carrier, imports, exports and price for each bus."""
    tables = Tables(spark, data_dir)
    balance = compute_bus_balance(tables.dispatch, tables.flows, tables.prices)
    return balance.select(
        *BUS_HOUR_KEYS,
        "demand",
        *CARRIERS,
        "interconnector_import",
        "interconnector_export",
        "price"
    )


def system_hourly_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the system-wide hourly balance for each run. The price comes from `price_bus` and is never averaged."""
    tables = Tables(spark, data_dir)
    balance = compute_system_balance(tables.runs, tables.dispatch, tables.prices)
    return balance.select(*RUN_HOUR_KEYS, "demand", *CARRIERS, "price_bus", "price")


def price_duration_curve(
    spark: SparkSession, data_dir: str, whole_system: bool = False
) -> DataFrame:
    """Rank the hours of each series by descending price to show the duration of each price level."""
    balance = load_hourly_balance(Tables(spark, data_dir), whole_system)
    return curves.rank_by_price(balance).select(
        *SERIES_KEYS, "hour_rank", "timestep", "price", "demand"
    )


def price_duration_thinned(
    spark: SparkSession,
    data_dir: str,
    step: int = curves.PLOT_STEP_HOURS,
    whole_system: bool = False,
) -> DataFrame:
    """Downsample each price duration curve to every `step`-th point for plotting, capping spikes at the cost of gas."""
    tables = Tables(spark, data_dir)
    capacities = (
        with_system_bus(tables.capacities) if whole_system else tables.capacities
    )
    return curves.downsample_for_plotting(
        load_hourly_balance(tables, whole_system, trade=False), capacities, step
    )


def load_duration_curve(
    spark: SparkSession, data_dir: str, whole_system: bool = False
) -> DataFrame:
    """Rank the hours of each series by descending demand, including gas output and load shedding."""
    return curves.rank_by_demand(
        load_hourly_balance(Tables(spark, data_dir), whole_system, priced=False)
    ).selectExpr(
        *SERIES_KEYS,
        "hour_rank",
        "timestep",
        "demand",
        "gas + gas_turbine_cc AS gas_mw",
        "load_shedding AS shed_mw"
    )


def shedding_episodes(
    spark: SparkSession, data_dir: str, whole_system: bool = False
) -> DataFrame:
    """Return each load shedding episode with its duration, unserved energy and peak."""
    return weeks.find_shedding_episodes(
        load_hourly_balance(
            Tables(spark, data_dir), whole_system, trade=False, priced=False
        )
    )


def week_presets(
    spark: SparkSession, data_dir: str, whole_system: bool = False
) -> DataFrame:
    """Select three weeks per series for plotting: mid-January, mid-July and the week of the worst shortage."""
    value_columns = ("demand", "load_shedding", "price")
    balance = load_hourly_balance(Tables(spark, data_dir), whole_system).select(
        *BUS_HOUR_KEYS, *value_columns
    )
    return weeks.explode_preset_weeks(balance).select(
        *SERIES_KEYS, "preset", "timestep", "label", *value_columns
    )


def week_dispatch_stack(
    spark: SparkSession,
    data_dir: str,
    month: int = 1,
    day: int = 15,
    order: Sequence[str] = weeks.STACK_ORDER,
    whole_system: bool = False,
) -> DataFrame:
    """Return stacked bars (`base_mw` to `top_mw`) per hour and dispatched carrier for the week starting on a date."""
    balance = load_hourly_balance(Tables(spark, data_dir), whole_system, priced=False)
    return weeks.build_dispatch_stack(weeks.select_week(balance, month, day), order)
