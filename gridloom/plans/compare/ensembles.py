"""Jobs that compare and aggregate results across scenarios and weather years."""

from pyspark.sql import DataFrame, SparkSession

from gridloom.conventions import SCENARIO_YEAR_KEYS
from gridloom.operators import curves, ensembles, reports
from gridloom.operators.balance import compute_bus_balance, compute_system_balance
from gridloom.operators.runs import filter_runs_with_results, latest
from gridloom.sources.tables import Tables


def scenario_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank scenarios by mean price per weather year and period, with their energy mix, using their latest runs."""
    tables = Tables(spark, data_dir)
    totals = reports.compute_series_totals(
        compute_system_balance(tables.runs, tables.dispatch, tables.prices)
    )
    return ensembles.compare_scenarios(
        _get_latest_runs_with_results(tables.runs, tables.dispatch, tables.prices),
        totals,
    )


def regional_mix_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the energy mix across the latest runs of all scenarios, with linked runs split into their regions."""
    tables = Tables(spark, data_dir)
    totals = reports.compute_series_totals(compute_bus_balance(tables.dispatch))
    return ensembles.compare_regional_mix(
        _get_latest_runs_with_results(tables.runs, tables.dispatch), totals
    )


def ensemble_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the weather years and periods in which scenarios can be compared, and flag series of unequal length."""
    tables = Tables(spark, data_dir)
    return ensembles.compute_coverage(
        _get_latest_runs_with_results(tables.runs, tables.dispatch), tables.dispatch
    )


def ensemble_adequacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scenario's mean and worst-year resource adequacy across all its weather years."""
    tables = Tables(spark, data_dir)
    return ensembles.compute_adequacy_across_years(
        _get_latest_runs_with_results(tables.runs, tables.dispatch), tables.dispatch
    )


def ensemble_price_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scenario's exact price duration curve in 1% exceedance steps, across all its runs and buses."""
    return curves.compute_price_exceedance(Tables(spark, data_dir).prices)


def approx_output_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five quantiles of hourly asset output for each carrier, per scenario and overall."""
    return ensembles.estimate_output_quantiles(Tables(spark, data_dir).dispatch)


def approx_scarcity_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct hours and scenarios with a supply shortage, per weather year and overall."""
    return ensembles.estimate_scarcity_hours(Tables(spark, data_dir).dispatch)


def _get_latest_runs_with_results(runs: DataFrame, *results: DataFrame) -> DataFrame:
    return latest(
        filter_runs_with_results(
            runs.select("run_id", "run_at", "regions", *SCENARIO_YEAR_KEYS), *results
        )
    )
