"""Jobs that compare runs with their parents, and reruns with their predecessors."""

from pyspark.sql import DataFrame, SparkSession

from gridloom.operators import comparisons, reports, runs, welfare
from gridloom.operators.balance import compute_bus_balance
from gridloom.sources.tables import Tables
from gridloom.workspace import materialize


def outage_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare fourteen supply, trade and price metrics between a region's linked and islanded runs."""
    tables = Tables(spark, data_dir)
    outage_sides, balance = _load_outage_inputs(tables)
    totals = (
        reports.compute_series_totals(balance)
        .transform(
            reports.with_utilisation, reports.compute_link_capacities(tables.runs)
        )
        .transform(reports.with_lost_load_value, tables.capacities)
    )
    return comparisons.compare_outage_metrics(outage_sides, totals)


def outage_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly rows for the `week_presets` of each islanded region, and the same hours of the linked run."""
    return comparisons.get_outage_weeks(*_load_outage_inputs(Tables(spark, data_dir)))


def run_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each rerun's largest differences from its predecessor, to detect changed results (e.g. a new solver)."""
    tables = Tables(spark, data_dir)
    reruns = materialize(
        runs.with_predecessor(
            runs.filter_runs_with_results(
                tables.runs, tables.capacities, tables.dispatch
            )
        )
    )
    costs = welfare.compute_system_cost(tables.runs, tables.capacities, tables.dispatch)
    return comparisons.reconcile_reruns(
        reruns, tables.capacities, tables.dispatch, tables.prices, costs
    )


def run_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each run's lineage to its root, and flag it as `stale` if any ancestor has since been rerun."""
    return runs.resolve_lineage(Tables(spark, data_dir).runs)


def _load_outage_inputs(tables: Tables) -> tuple[DataFrame, DataFrame]:
    """Return the linked and islanded sides of each outage, and the hourly bus balance for those runs."""
    outage_sides = materialize(runs.get_outage_sides(tables.runs))
    outage_tables = tables.narrowed_to(outage_sides)
    return outage_sides, compute_bus_balance(
        outage_tables.dispatch, outage_tables.flows, outage_tables.prices
    )
