"""Convert the regions of linked runs into islands: standalone single-bus runs with fixed fleets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom import schemas
from gridloom.conventions import (
    IS_SHEDDING,
    SCENARIO_YEAR_KEYS,
    SERIES_KEYS,
    SINGLE_BUS,
)
from gridloom.functions import formulas, named, total
from gridloom.functions.naming import build_fixed_scenario_name
from gridloom.operators.cases import with_defaults
from gridloom.operators.market import INSTALLED_MW
from gridloom.operators.runs import (
    filter_base_runs,
    explode_run_series,
    with_case_settings,
)

# Select expressions that key an island by its source run and region.
SOURCE_KEY = (
    "base_run_id AS run_id",
    "source_region AS bus",
    "period",
    "weather_year",
    "scenario AS island_scenario",
)


def regions(
    runs: DataFrame, cases: DataFrame, weather_years: Sequence[int] | None = None
) -> DataFrame:
    """Return the series of multi-region base runs with the `climate_years` to evaluate (default: the case setting)."""
    linked_runs = with_case_settings(
        filter_base_runs(runs).where("size(regions) > 1"),
        with_defaults(cases),
        ["climate_years"],
        "inner",
    )
    if weather_years is not None:
        linked_runs = linked_runs.withColumn(
            "climate_years", F.lit(list(weather_years)).cast("array<smallint>")
        )
    return explode_run_series(linked_runs, "run_at", "climate_years", "period_weights")


def get_regions_without_fleet(source_series: DataFrame, fleets: DataFrame) -> DataFrame:
    """Return the rows of `regions` that have no assets other than load shedding."""
    empty_regions = source_series.join(
        fleets.where(f"NOT {IS_SHEDDING}"), list(SERIES_KEYS), "left_anti"
    )
    return empty_regions.selectExpr(*SERIES_KEYS, "'empty_fleet' AS reason")


def build_island_runs(source_series: DataFrame, fleets: DataFrame) -> DataFrame:
    """Build one single-bus, single-series run per weather year for each region that has a fleet."""
    capacities = (
        fleets.where(f"NOT {IS_SHEDDING}")
        .repartition(*SERIES_KEYS)
        .groupBy(*SERIES_KEYS, "local_name")
        .agg(
            *named(
                mw="sum(p_nom_opt_mw)",
                battery_mw=total(INSTALLED_MW, where="carrier = 'battery'"),
            )
        )
        .groupBy(*SERIES_KEYS)
        .agg(
            *named(
                fixed_capacities_mw="map_from_entries(sort_array(collect_list(struct(local_name, mw))))",
                battery_mw="sum(battery_mw)",
            )
        )
    )
    return (
        source_series.join(capacities, list(SERIES_KEYS))
        .withColumn("island_year", F.explode(F.array_distinct("climate_years")))
        .withColumns(
            formulas(
                run_id="xxhash64(run_id, bus, period, island_year)",
                scenario=build_fixed_scenario_name(
                    "bus", "period", "scenario", "bus", "weather_year"
                ),
                weather_year="island_year",
                kind="'fixed'",
                bus=f"'{SINGLE_BUS}'",
                regions=f"array(struct('{SINGLE_BUS}' AS bus, demand_zones, capacity_factor_zone))",
                interconnectors=f"CAST(array() AS {schemas.INTERCONNECTORS})",
                period_weights="filter(period_weights, entry -> entry.period = period)",
                base_scenario="scenario",
                base_run_id="run_id",
                source_region="bus",
                fixed_fleet="struct(bus AS source_region, weather_year AS source_weather_year, period)",
            )
        )
    )


def assets(islands: DataFrame, fleets: DataFrame) -> DataFrame:
    """Return each island's fleet, with `capital_cost` set to zero because it is a sunk cost."""
    column_mapping = {"run_id": "base_run_id", "bus": "source_region"}
    return (
        islands.select(*SERIES_KEYS, *SCENARIO_YEAR_KEYS, *column_mapping.values())
        .join(
            fleets.withColumnsRenamed(column_mapping),
            [*column_mapping.values(), "period"],
        )
        .withColumn("capital_cost", F.lit(0.0))
    )
