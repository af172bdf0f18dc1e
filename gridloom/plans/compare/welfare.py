"""Jobs for system cost, welfare distribution and the effects of forced builds."""

from pyspark.sql import DataFrame, SparkSession

from gridloom.operators import comparisons, welfare
from gridloom.operators.balance import compute_bus_balance
from gridloom.operators.runs import (
    get_forced_pairs,
    filter_runs_with_results,
    get_pair_run_ids,
    with_parent,
)
from gridloom.sources.tables import Tables
from gridloom.workspace import materialize


def system_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute capital, variable and load-shedding costs per run and period, multiplied by the period weight."""
    tables = Tables(spark, data_dir)
    return welfare.compute_system_cost(tables.runs, tables.capacities, tables.dispatch)


def welfare_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute consumer surplus, producer surplus and congestion rent per run, region and period."""
    return _compute_welfare_components(Tables(spark, data_dir))


def congestion_rents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each link's congestion rent and hours at full capacity, to show where more interconnection would pay."""
    tables = Tables(spark, data_dir)
    return welfare.compute_congestion_rents(tables.runs, tables.prices, tables.flows)


def welfare_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in `welfare_components` of each forced run relative to its parent, in MEUR.

    `level` distinguishes the `detail` rows from the totals per `bus`, per `period` and for `all`.
    """
    tables = Tables(spark, data_dir)
    pairs = _get_pairs_with_results(
        tables.runs, tables.capacities, tables.dispatch, tables.prices
    )
    return welfare.compute_effects(
        pairs, _compute_welfare_components(tables.narrowed_to(get_pair_run_ids(pairs)))
    )


def welfare_gains_and_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stack the welfare gains and losses of each forced build, to show the transfers behind its net effect."""
    return welfare.stack_gains_and_losses(welfare_effects(spark, data_dir))


def cost_based_welfare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the system cost savings of each forced build: in total, per year and per forced MW."""
    tables = Tables(spark, data_dir)
    pairs = _get_pairs_with_results(tables.runs, tables.capacities, tables.dispatch)
    pair_tables = tables.narrowed_to(get_pair_run_ids(pairs))
    return welfare.compute_cost_effects(
        pairs,
        welfare.compute_system_cost(
            pair_tables.runs, pair_tables.capacities, pair_tables.dispatch
        ),
    )


def physical_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each `measure` between the parent and the forced run, to show how the rest of the system responds."""
    tables = Tables(spark, data_dir)
    pairs = _get_pairs_with_results(tables.runs, tables.capacities, tables.dispatch)
    pair_tables = tables.narrowed_to(get_pair_run_ids(pairs))
    return comparisons.compute_physical_deltas(
        pairs, pair_tables.capacities, pair_tables.dispatch, pair_tables.prices
    )


def forced_pair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each forced run differs from its parent only by the stated MW, so its welfare effect is reliable.

    Lists the changed settings, and counts assets with mismatched costs, hours present in only one run and hours
    with mismatched demand. Unless both runs have results, `comparable` is false and the metrics are null.
    """
    tables = Tables(spark, data_dir)
    pairs = _get_pairs_with_results(tables.runs, tables.capacities, tables.dispatch)
    pair_tables = tables.narrowed_to(get_pair_run_ids(pairs))
    audit_results = comparisons.audit_pairs(
        pairs,
        tables.runs,
        pair_tables.capacities,
        compute_bus_balance(pair_tables.dispatch, pair_tables.flows),
    )
    forced_runs = with_parent(tables.runs.where("kind = 'forced'"), tables.runs).select(
        "run_id", "parent_run_id"
    )
    return forced_runs.join(audit_results, "run_id", "left").fillna(
        {"comparable": False}
    )


def _compute_welfare_components(tables: Tables) -> DataFrame:
    return welfare.compute_components(
        tables.runs, tables.capacities, tables.dispatch, tables.prices, tables.flows
    )


def _get_pairs_with_results(runs: DataFrame, *results: DataFrame) -> DataFrame:
    """Return the pairs of forced and parent runs where both have rows in every result table."""
    return materialize(get_forced_pairs(runs, filter_runs_with_results(runs, *results)))
