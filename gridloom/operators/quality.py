"""Data quality checks for profiles and deliveries. Each check returns its findings as a DataFrame."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.conventions import (
    FACTOR_TECHNOLOGIES,
    HOURS_PER_YEAR,
    SCENARIO_YEAR_KEYS,
    TARGET_YEARS,
    ZONE_YEAR_KEYS,
)
from gridloom.functions import formulas, named, total
from gridloom.functions.clock import target_year
from gridloom.operators.cases import expand_cases_to_runs, explode_planned_series
from gridloom.operators.profiles import DEMAND, FACTORS, get_current_values
from gridloom.operators.skew import salted_join
from gridloom.operators.stacking import union_by_name
from gridloom.operators.wide_profiles import (
    FACTOR_FILE_KEYS,
    FactorLayout,
    factor_files,
    find_missing_factor_files,
)
from gridloom.workspace import materialize


def compute_profile_quality(demand: DataFrame, factors: DataFrame) -> DataFrame:
    """Report completeness, duplicates, nulls, value range and total for every stored series."""
    series_keys = ("source", "zone", "technology", "target_year", "weather_year")
    demand_hours = get_current_values(demand, DEMAND).selectExpr(
        "'demand' AS source",
        *ZONE_YEAR_KEYS,
        "'demand' AS technology",
        "loads",
        "double(demand_mw) AS value",
    )
    factor_hours = get_current_values(factors, FACTORS).selectExpr(
        "'capacity_factor' AS source",
        *FACTORS.series,
        "loads",
        "double(capacity_factor) AS value",
    )
    return (
        union_by_name(demand_hours, factor_hours)
        .groupBy(*series_keys)
        .agg(
            *named(
                raw_rows="sum(loads)",
                hours="count(*)",
                null_hours="count_if(value IS NULL)",
                out_of_range_hours="count_if(value < 0 OR (source = 'capacity_factor' AND value > 1))",
                min_value="min(value)",
                max_value="max(value)",
                total=total("value"),
            )
        )
        .withColumns(
            formulas(
                complete=f"hours = {HOURS_PER_YEAR}",
                clean="raw_rows = hours AND null_hours + out_of_range_hours = 0",
            )
        )
    )


def summarize_demand(demand: DataFrame) -> DataFrame:
    """Return the row count, demand range and energy per weather year. The row with a null year is the grand total."""
    return demand.rollup("weather_year").agg(
        *named(
            rows="count(*)",
            min_mw="min(demand_mw)",
            max_mw="max(demand_mw)",
            twh=f"{total('demand_mw')} / 1e6",
        )
    )


def summarize_factors(factors: DataFrame) -> DataFrame:
    """Return the row count and capacity-factor range per weather year. The row with a null year is the grand total."""
    return factors.rollup("weather_year").agg(
        *named(
            rows="count(*)",
            min_cf="min(capacity_factor)",
            max_cf="max(capacity_factor)",
        )
    )


def find_missing_series(
    cases: DataFrame, demand: DataFrame, factors: DataFrame
) -> DataFrame:
    """Return the demand, wind and solar series that a case requires but that have no stored rows."""
    loads = union_by_name(
        demand.selectExpr(*ZONE_YEAR_KEYS, "'demand' AS series"),
        factors.where(f"technology IN {FACTOR_TECHNOLOGIES}").selectExpr(
            *ZONE_YEAR_KEYS, "technology AS series"
        ),
    )
    stored = materialize(loads.distinct())
    buses = explode_planned_series(expand_cases_to_runs(cases)).withColumn(
        "target_year", F.expr(target_year("period", "int"))
    )
    required = union_by_name(
        buses.selectExpr("*", "explode(demand_zones) AS zone", "'demand' AS series"),
        buses.selectExpr(
            "*",
            "capacity_factor_zone AS zone",
            f"explode(array{FACTOR_TECHNOLOGIES}) AS series",
        ),
    ).where("zone IS NOT NULL")
    missing = salted_join(
        required, stored, stored.columns, spread_by=["scenario"], how="left_anti"
    )
    return missing.select(
        *SCENARIO_YEAR_KEYS, "period", "zone", "series", "target_year"
    ).distinct()


def find_undelivered_files(
    files: DataFrame, cases: DataFrame, factors: DataFrame, layout: FactorLayout
) -> DataFrame:
    """Return the undelivered capacity-factor files for zones that a case requires or that were partially delivered."""
    delivered = factor_files(files.select("path").distinct(), layout)
    weather_zones = (
        "coalesce(regions.capacity_factor_zone, array(capacity_factor_zone))"
    )
    case_zones = cases.selectExpr(
        "scenario", f"explode(array_distinct({weather_zones})) AS zone"
    )
    required_zones = (
        union_by_name(case_zones, delivered.select("zone"))
        .where("zone IS NOT NULL")
        .groupBy("zone")
        .agg(*named(cases="count(scenario)"))
    )
    stored = factors.selectExpr(*FACTOR_FILE_KEYS, "true AS stored").distinct()
    return (
        find_missing_factor_files(delivered, required_zones, layout)
        .join(stored, list(FACTOR_FILE_KEYS), "left")
        .selectExpr(*FACTOR_FILE_KEYS, "coalesce(stored, false) AS stored", "cases")
    )


def classify_delivered_zones(
    new_demand: DataFrame, new_factors: DataFrame, known_zones: DataFrame
) -> DataFrame:
    """Assign each delivered zone a `status`: `known`, `no_demand`, `no_factors`, or `added` if it is new and complete."""

    def coverage_sql(technologies: Sequence[str]) -> str:
        exists_sql = "bool_or(technology = '{}' AND target_year = {})".format
        return " AND ".join(
            exists_sql(name, year) for name in technologies for year in TARGET_YEARS
        )

    metrics = {
        "cf_rows": "count_if(technology != 'demand')",
        "demand_rows": "count_if(technology = 'demand')",
        "peak_demand_mw": "max(demand_mw)",
        "min_cf": "min(capacity_factor)",
        "max_cf": "max(capacity_factor)",
    }
    status = """CASE
        WHEN known THEN 'known'
        WHEN NOT has_demand THEN 'no_demand'
        WHEN NOT has_factors THEN 'no_factors'
        ELSE 'added'
    END"""
    return (
        union_by_name(new_demand.withColumn("technology", F.lit("demand")), new_factors)
        .groupBy("zone")
        .agg(
            *named(
                **metrics,
                has_demand=coverage_sql(["demand"]),
                has_factors=coverage_sql(FACTOR_TECHNOLOGIES),
            )
        )
        .join(
            known_zones.selectExpr("zone", "true AS known").distinct(), "zone", "left"
        )
        .selectExpr("zone", f"{status} AS status", *metrics)
    )
