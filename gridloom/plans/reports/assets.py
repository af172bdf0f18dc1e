"""Reports on each run's installed capacity and asset performance."""

from pyspark.sql import DataFrame, SparkSession

from gridloom.conventions import SERIES_KEYS
from gridloom.operators import assets
from gridloom.sources.tables import Tables


def built_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's capacity additions in MW by build year, carrier and `view`.

    Every run has a `system` view; multi-bus runs also have `region:{bus}` views.
    """
    capacities = Tables(spark, data_dir).capacities
    return assets.built_capacity(
        assets.expand_to_views(capacities, assets.runs_with_several_buses(capacities))
    )


def unit_capex_by_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's per-MW and total capex in MEUR.

    Older runs did not record overnight costs. They are flagged as `legacy` and report annual capital costs instead.
    """
    return assets.compute_unit_capex(Tables(spark, data_dir).capacities)


def active_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active (built and not yet retired) capacity in MW by bus, dispatched period and carrier."""
    tables = Tables(spark, data_dir)
    return assets.active_capacity(
        tables.dispatch.select(*SERIES_KEYS).distinct(), tables.capacities
    )


def capacity_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stack active capacity by carrier, with each carrier's share of the fleet, to show the capacity mix over time."""
    return assets.build_capacity_stack(active_capacity(spark, data_dir))


def asset_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each asset's market margin with its annual capital cost. At an optimum, new capacity breaks even."""
    tables = Tables(spark, data_dir)
    return assets.compute_profitability(
        tables.capacities, tables.dispatch, tables.prices
    )


def storage_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each battery's hourly state of charge from its dispatch schedule, and flag limit violations."""
    tables = Tables(spark, data_dir)
    return assets.reconstruct_storage_levels(tables.capacities, tables.dispatch)


def storage_level_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the solver's reported state of charge against each battery's dispatch and capacity, per period.

    The status is `ok`, `faulty`, `unchecked` (missing values) or `unknown_battery` (not listed in its run).
    """
    tables = Tables(spark, data_dir)
    return assets.audit_storage_levels(
        tables.capacities, tables.dispatch, tables.levels
    )


def renewable_curtailment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wind and solar curtailment as available energy minus dispatched energy."""
    tables = Tables(spark, data_dir)
    return assets.compute_curtailment(
        tables.runs, tables.capacities, tables.dispatch, tables.factors
    )
