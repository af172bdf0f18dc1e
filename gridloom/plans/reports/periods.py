"""Metrics per run, bus and period. With `whole_system`, each run's buses are aggregated into one series."""

from pyspark.sql import DataFrame, SparkSession

from gridloom.conventions import SERIES_KEYS
from gridloom.operators import reports
from gridloom.operators.balance import with_system_bus, compute_bus_balance
from gridloom.plans.reports.views import load_hourly_balance
from gridloom.sources.tables import Tables


def adequacy_report(
    spark: SparkSession, data_dir: str, whole_system: bool = False
) -> DataFrame:
    """Return resource adequacy metrics: load shedding hours (LOLE), unserved energy (EENS) and demand."""
    balance = load_hourly_balance(Tables(spark, data_dir), whole_system, priced=False)
    return reports.compute_series_totals(balance).select(
        *SERIES_KEYS, *reports.ADEQUACY_COLUMNS
    )


def scarcity_pricing(
    spark: SparkSession, data_dir: str, whole_system: bool = False
) -> DataFrame:
    """Return the mean price with and without shortage hours, and the cost of unserved energy."""
    tables = Tables(spark, data_dir)
    totals = reports.compute_series_totals(
        load_hourly_balance(tables, whole_system, trade=False)
    )
    capacities = (
        with_system_bus(tables.capacities) if whole_system else tables.capacities
    )
    return reports.with_lost_load_value(totals, capacities).select(
        *SERIES_KEYS, *reports.SCARCITY_COLUMNS
    )


def capture_prices(
    spark: SparkSession, data_dir: str, whole_system: bool = False
) -> DataFrame:
    """Compare each technology's output-weighted mean price per MWh with the demand-weighted price."""
    balance = load_hourly_balance(Tables(spark, data_dir), whole_system)
    return reports.compute_series_totals(balance).selectExpr(
        *SERIES_KEYS, "inline(capture)"
    )


def generation_shares(
    spark: SparkSession, data_dir: str, whole_system: bool = False
) -> DataFrame:
    """Return generation per carrier in TWh and percent, including load shedding and excluding imports."""
    balance = load_hourly_balance(
        Tables(spark, data_dir), whole_system, trade=False, priced=False
    )
    return reports.compute_series_totals(balance).selectExpr(
        *SERIES_KEYS, "inline(shares)"
    )


def trade_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return import dependence and interconnector utilisation for each bus. Transit flows net to zero."""
    tables = Tables(spark, data_dir)
    totals = reports.compute_series_totals(
        compute_bus_balance(tables.dispatch, tables.flows)
    )
    trade_metrics = reports.with_utilisation(
        totals, reports.compute_link_capacities(tables.runs)
    )
    return trade_metrics.select(*SERIES_KEYS, "hours", *reports.TRADE_COLUMNS)
