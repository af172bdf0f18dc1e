"""Jobs that build hourly model inputs and analyze their source profiles."""

from pyspark.sql import DataFrame, SparkSession

from gridloom.conventions import HOURS_PER_YEAR, SCENARIO_YEAR_KEYS
from gridloom.operators import cases, profiles, quality, weather
from gridloom.operators.cases import CASE_SERIES_KEYS
from gridloom.sources.bundle_store import BundleStore
from gridloom.sources.tables import Tables
from gridloom.workspace import resolve_output_path


def model_inputs_build(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    scenario: str | None = None,
    period: int | None = None,
) -> DataFrame:
    """Build hourly demand, wind and solar model inputs for each case and bus.

    Stores the inputs by scenario and weather year, sorted by period and hour, and returns the full stored table.
    Rebuilding a case or period overwrites only its own data. An unknown case or period raises an error.
    """
    tables = Tables(spark, data_dir)
    planned_runs = cases.expand_cases_to_runs(
        cases.select(tables.cases, scenario, period=period)
    )
    series = cases.explode_planned_series(planned_runs)
    inputs = profiles.build_unpartitioned_bus_inputs(
        series, tables.demand, tables.factors, CASE_SERIES_KEYS
    )
    keys = [*SCENARIO_YEAR_KEYS, "period"]
    store = BundleStore(spark, resolve_output_path(spark, output, "model_inputs"))
    planned_periods = cases.explode_planned_periods(planned_runs).select(
        *keys, "regions"
    )
    store.publish(
        planned_periods,
        {"bus_inputs": inputs.drop("zones_with_value")},
        keys,
        ["period", "timestep"],
    )
    return store.table("bus_inputs")


def system_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each case to hourly copper-plate inputs, summing demand and averaging wind and solar across buses."""
    tables = Tables(spark, data_dir)
    series = cases.explode_planned_series(cases.expand_cases_to_runs(tables.cases))
    return profiles.aggregate_system_inputs(series, tables.demand, tables.factors)


def synthetic_profiles(
    spark: SparkSession, data_dir: str, hours: int = HOURS_PER_YEAR
) -> DataFrame:
    """Generate synthetic demand, wind and solar profiles per case and period, for testing before real data exists."""
    return profiles.generate_synthetic_profiles(Tables(spark, data_dir).cases, hours)


def profile_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality for both profile stores: duplicates, nulls and out-of-range values per series.

    A series is `complete` if it has 8,760 hours, and `clean` if each hour appears exactly once with a value in range.
    """
    tables = Tables(spark, data_dir)
    return quality.compute_profile_quality(tables.demand, tables.factors)


def rank_weather_years(
    spark: SparkSession, data_dir: str, calm_below: float = weather.CALM_THRESHOLD
) -> DataFrame:
    """Rank each zone's weather years by descending system stress, to select years for adequacy studies.

    Years are ordered by their longest interval with both wind and solar under `calm_below`, then by peak demand.
    """
    tables = Tables(spark, data_dir)
    return weather.rank_years(tables.demand, tables.factors, calm_below)


def select_representative_days(
    spark: SparkSession, data_dir: str, count: int = weather.NUM_REPRESENTATIVE_DAYS
) -> DataFrame:
    """Select representative days from each zone's actual wind and solar profiles to reduce the size of a study.

    Returns every complete day with its nearest representative day and the squared distance between them.
    """
    return weather.assign_representative_days(Tables(spark, data_dir).factors, count)
