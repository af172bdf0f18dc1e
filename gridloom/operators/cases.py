"""Flatten nested case definitions into tables of buses, links, periods and weather years."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.conventions import (
    DEFAULT_FACTOR_ZONE,
    DEFAULT_WEATHER_YEAR,
    SCENARIO_YEAR_KEYS,
    SINGLE_BUS,
    TECHNOLOGY_CARRIERS,
)
from gridloom.errors import require_non_empty
from gridloom.functions import array_total, formulas, lookup, named
from gridloom.functions.finance import fuel_price

CASE_SERIES_KEYS = (*SCENARIO_YEAR_KEYS, "period", "bus")
REQUIRED_SETTINGS = ("investment_periods", "discount_rate", "voll", "shedding_max_mw")

LINKS_AT_BUS = "filter(interconnectors, link -> link.bus0 = bus OR link.bus1 = bus)"
LINK_MW_AT_BUS = array_total(f"{LINKS_AT_BUS}.capacity_mw")
IS_USABLE_LINK = """link.capacity_mw > 0 AND link.bus0 != link.bus1
    AND array_contains(regions.bus, link.bus0) AND array_contains(regions.bus, link.bus1)"""


def with_defaults(cases: DataFrame) -> DataFrame:
    """Fill in defaults for optional fields: the single region of a flat case, link names and the weather year."""
    return cases.withColumns(
        formulas(
            regions=f"""coalesce(regions, array(named_struct(
                'bus', '{SINGLE_BUS}',
                'demand_zones', demand_zones,
                'capacity_factor_zone', coalesce(capacity_factor_zone, '{DEFAULT_FACTOR_ZONE}')
            )))""",
            interconnectors="""transform(coalesce(interconnectors, array()), link -> named_struct(
                'name', coalesce(link.name, concat(scenario, '_interconnector')),
                'bus0', link.bus0,
                'bus1', link.bus1,
                'capacity_mw', link.capacity_mw
            ))""",
            climate_years=f"coalesce(climate_years, array({DEFAULT_WEATHER_YEAR}S))",
        )
    )


def select(
    cases: DataFrame,
    scenario: str | None = None,
    weather_year: int | None = None,
    period: int | None = None,
) -> DataFrame:
    """Filter case definitions by scenario, weather year and/or period. Raise an error if the filters match nothing."""
    filters = {"scenario": scenario, "weather_year": weather_year, "period": period}
    active_filters = {
        name: value for name, value in filters.items() if value is not None
    }
    if not active_filters:
        return cases
    cases = with_defaults(cases)
    if scenario is not None:
        cases = cases.where(F.col("scenario") == scenario)
    if weather_year is not None:
        cases = _filter_to_year(cases, "climate_years", weather_year)
    if period is not None:
        cases = _filter_to_year(cases, "investment_periods", period).withColumn(
            "period_weights",
            F.filter("period_weights", lambda entry: entry["period"] == period),
        )
    require_non_empty(cases, f"no case matches {active_filters}")
    return cases


def expand_cases_to_runs(cases: DataFrame) -> DataFrame:
    """Return one row per case and distinct `weather_year`, with a `run_id` hashed from the scenario and year."""
    return (
        with_defaults(cases)
        .selectExpr("*", "explode(array_distinct(climate_years)) AS weather_year")
        .selectExpr("*", "xxhash64(scenario, weather_year) AS run_id", "'base' AS kind")
    )


def explode_planned_periods(planned_runs: DataFrame) -> DataFrame:
    """Return one row per planned run and distinct investment `period`, with the run's regions."""
    period_sql = "explode(array_distinct(investment_periods)) AS period"
    return planned_runs.selectExpr("run_id", *SCENARIO_YEAR_KEYS, "regions", period_sql)


def explode_planned_series(planned_runs: DataFrame) -> DataFrame:
    """Return one row per planned run, distinct investment `period` and `bus`, with the bus's zones."""
    return explode_planned_periods(planned_runs).selectExpr(
        "run_id", *SCENARIO_YEAR_KEYS, "period", "inline(regions)"
    )


def explode_bus_zones(cases: DataFrame) -> DataFrame:
    """Return one row per case, bus and demand zone, with the bus's position, capacity factor zone and links."""
    return (
        with_defaults(cases)
        .selectExpr(
            "scenario", "interconnectors", "posexplode(regions) AS (bus_order, region)"
        )
        .select("*", "region.*")
        .selectExpr(
            "scenario",
            "bus",
            "explode(array_distinct(demand_zones)) AS demand_zone",
            "bus_order",
            "capacity_factor_zone",
            f"array_sort({LINKS_AT_BUS}.name) AS links",
            f"{LINK_MW_AT_BUS} AS link_mw",
        )
    )


def resolve_effective_settings(imported_cases: DataFrame) -> DataFrame:
    """Return the effective settings for each imported case, bus and distinct period."""
    investable_batteries = "filter(batteries, battery -> coalesce(array_contains(battery.investable_periods, period), true))"
    return (
        with_defaults(imported_cases)
        .selectExpr("* EXCEPT (demand_zones, capacity_factor_zone)", "inline(regions)")
        .selectExpr("*", "explode(array_distinct(investment_periods)) AS period")
        .selectExpr(
            *("path", "scenario", "bus", "period", "active"),
            "CAST(climate_years AS array<int>) AS climate_years",
            *("demand_zones", "capacity_factor_zone"),
            f"{lookup('period_weights', 'period')} AS weight",
            *("discount_rate", "voll", "shedding_max_mw"),
            f"""{lookup("capacity_limits", "'wind'")} AS wind_limit_mw""",
            f"{fuel_price('period')} AS fuel_eur_per_mwh",
            f"array_sort({LINKS_AT_BUS}.name) AS links",
            f"{LINK_MW_AT_BUS} AS link_mw",
            f"sort_array({investable_batteries}).technology AS batteries",
            f"sort_array({investable_batteries}).round_trip AS round_trips",
        )
    )


def get_sweep_status(
    cases: DataFrame, runs: DataFrame, complete_runs: DataFrame
) -> DataFrame:
    """Return the output folder, attempt count, latest complete run and status for each case and weather year."""
    attempts = (
        runs.where("kind = 'base'")
        .join(complete_runs.selectExpr("run_id", "true AS complete"), "run_id", "left")
        .groupBy(*SCENARIO_YEAR_KEYS)
        .agg(
            *named(
                attempts="count(*)",
                run_id="max(CASE WHEN complete THEN struct(run_at, run_id) END).run_id",
            )
        )
    )
    return (
        expand_cases_to_runs(cases)
        .drop("run_id")
        .join(attempts, list(SCENARIO_YEAR_KEYS), "left")
        .selectExpr(
            *SCENARIO_YEAR_KEYS,
            "concat('output/', scenario, if(size(climate_years) = 1, '', concat('/weather_', weather_year))) AS folder",
            "coalesce(attempts, 0) AS attempts",
            "run_id",
            "CASE WHEN run_id IS NOT NULL THEN 'done' WHEN attempts > 0 THEN 'failed' ELSE 'pending' END AS status",
        )
    )


def faults(cases: DataFrame) -> DataFrame:
    """Return one row per case, violated `rule` and offending `subject`. Valid cases produce no rows."""

    def build_missing_keys_sql(keys: str, entries: str) -> str:
        return f"filter({keys}, subject -> {lookup(entries, 'subject')} IS NULL)"

    missing_settings = ", ".join(
        f"CASE WHEN {name} IS NULL THEN '{name}' END" for name in REQUIRED_SETTINGS
    )
    technologies = f"concat(array{tuple(TECHNOLOGY_CARRIERS)}, coalesce(batteries.technology, array()))"
    fuel_prices = "coalesce(gas_dkk_per_gj, gas_dkk_per_mwh, gas_eur_per_mwh)"
    link_endpoints = "concat(interconnectors.bus0, interconnectors.bus1)"
    rules = {
        "missing_setting": f"array_compact(array({missing_settings}))",
        "missing_weight": build_missing_keys_sql(
            "investment_periods", "period_weights"
        ),
        "missing_fuel_price": build_missing_keys_sql("investment_periods", fuel_prices),
        "missing_limit": build_missing_keys_sql(technologies, "capacity_limits"),
        "no_demand_zones": "filter(regions, region -> coalesce(array_size(region.demand_zones), 0) = 0).bus",
        "unknown_bus": f"filter({link_endpoints}, bus -> bus IS NULL OR NOT array_contains(regions.bus, bus))",
    }
    rule_entries = ", ".join(
        f"'{rule}', CAST({subjects} AS array<string>)"
        for rule, subjects in rules.items()
    )
    return (
        with_defaults(cases)
        .selectExpr("scenario", f"explode(map({rule_entries})) AS (rule, subjects)")
        .selectExpr(
            "scenario",
            "rule",
            "explode(array_distinct(transform(subjects, s -> coalesce(s, '')))) AS subject",
        )
    )


def _filter_to_year(cases: DataFrame, years_col: str, year: int) -> DataFrame:
    return cases.withColumn(years_col, F.filter(years_col, lambda x: x == year)).where(
        F.size(years_col) > 0
    )
