"""Explicit schemas for the stored tables. Schemas are never inferred from files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

Schema = Mapping[str, str]

REGIONS = "array<struct<bus: string, demand_zones: array<string>, capacity_factor_zone: string>>"
INTERCONNECTORS = (
    "array<struct<name: string, bus0: string, bus1: string, capacity_mw: double>>"
)
PERIOD_WEIGHTS = "array<struct<period: int, weight: double>>"
FUEL_PRICES = "array<struct<period: int, price: double>>"

_ZONE_YEAR = {"zone": "string", "target_year": "smallint", "weather_year": "smallint"}
_LOAD_METADATA = {"source_file": "string", "loaded_at": "timestamp_ntz"}
_RUN = {"run_id": "bigint", "scenario": "string", "weather_year": "smallint"}
_RUN_HOUR = {**_RUN, "period": "int", "timestep": "timestamp_ntz"}

FILE_LINES = {"path": "string", "line_no": "int", "line": "string"}
BINARY_FILES = {"path": "string", "content": "binary"}
CASE_FILES = {"path": "string", "content": "string"}
SHEET_CELLS = {
    "path": "string",
    "sheet": "string",
    "row_idx": "int",
    "col_idx": "int",
    "cell": "string",
}

CAPACITY_FACTORS = {
    **_ZONE_YEAR,
    "technology": "string",
    "timestep": "timestamp_ntz",
    "capacity_factor": "float",
    **_LOAD_METADATA,
}
DEMAND_PROFILES = {
    **_ZONE_YEAR,
    "timestep": "timestamp_ntz",
    "demand_mw": "float",
    **_LOAD_METADATA,
}

CATALOG_METRICS = (
    "efficiency",
    "lifetime_years",
    "investment_meur_per_mw",
    "variable_om",
    "fixed_om",
)
TECH_CATALOG = {
    "edition": "string",
    "technology": "string",
    "year": "smallint",
    **dict.fromkeys(CATALOG_METRICS, "float"),
}

MODEL_CASES = {
    "scenario": "string",
    "edition": "string",
    "investment_periods": "array<int>",
    "climate_years": "array<smallint>",
    "demand_zones": "array<string>",
    "capacity_factor_zone": "string",
    "regions": REGIONS,
    "interconnectors": INTERCONNECTORS,
    "period_weights": PERIOD_WEIGHTS,
    "discount_rate": "double",
    "eurdkk": "double",
    "gas_dkk_per_gj": FUEL_PRICES,
    "gas_dkk_per_mwh": FUEL_PRICES,
    "gas_eur_per_mwh": FUEL_PRICES,
    "voll": "double",
    "shedding_max_mw": "double",
    "capacity_limits": "array<struct<technology: string, limit_mw: double>>",
    "batteries": "array<struct<technology: string, duration_hours: double, round_trip: double, "
    "investable_periods: array<int>>>",
}

MODEL_RUNS = {
    **_RUN,
    "kind": "string",
    "run_at": "timestamp_ntz",
    "solver": "string",
    "regions": REGIONS,
    "interconnectors": INTERCONNECTORS,
    "period_weights": PERIOD_WEIGHTS,
    "base_scenario": "string",
    "base_run_id": "bigint",
    "forced": "struct<asset: string, extra_mw: double>",
    "fixed_fleet": "struct<source_region: string, source_weather_year: smallint, period: int>",
}

# Run metadata in a result store. Each run kind populates only the fields that apply to it.
RUN_METADATA = {
    **MODEL_RUNS,
    "folder": "string",
    "origin": "string",
    "base_folder": "string",
    "source_run_id": "bigint",
    "candidate": "string",
    "fleet_run_id": "bigint",
    "target_scenario": "string",
    "objective_eur": "double",
    "forced_capacity": "struct<base_mw: double, extra_mw: double, forced_mw: double>",
    "fixed_capacities_mw": "map<string, double>",
}

OPTIMAL_CAPACITIES = {
    **_RUN,
    "asset": "string",
    "bus": "string",
    "carrier": "string",
    "build_year": "int",
    "lifetime": "double",
    "p_nom_opt_mw": "double",
    "capital_cost": "double",
    "unit_capex_eur_per_mw": "double",
    "marginal_cost": "double",
    "battery_technology": "string",
    "max_hours": "double",
    "round_trip": "double",
}
HOURLY_DISPATCH = {
    **_RUN_HOUR,
    "asset": "string",
    "dispatch_mw": "double",
    "bus": "string",
    "carrier": "string",
    "build_year": "int",
}
HOURLY_PRICES = {**_RUN_HOUR, "bus": "string", "price_eur_per_mwh": "double"}
HOURLY_FLOWS = {
    **_RUN_HOUR,
    "link": "string",
    "bus0": "string",
    "bus1": "string",
    "flow_bus0_to_bus1_mw": "double",
}
HOURLY_STORAGE_LEVELS = {
    **_RUN_HOUR,
    "asset": "string",
    "state_of_charge_mwh": "double",
}

RESULT_TABLES = {
    "optimal_capacities": OPTIMAL_CAPACITIES,
    "hourly_dispatch": HOURLY_DISPATCH,
    "hourly_prices": HOURLY_PRICES,
    "hourly_flows": HOURLY_FLOWS,
    "hourly_storage_levels": HOURLY_STORAGE_LEVELS,
}

# Imported rows record their source `folder`. `outranked` is set if another row with the same key has a larger value.
_IMPORT_METADATA = {"folder": "string", "outranked": "boolean"}
_SURPLUSES = dict.fromkeys(
    ("consumer_surplus_eur", "producer_surplus_eur", "congestion_rent_eur"), "double"
)

# Result store tables. `recleared_welfare` is the welfare of a forced run's base run, cleared like the forced run.
STORED_RESULTS = {
    **{name: {**schema, **_IMPORT_METADATA} for name, schema in RESULT_TABLES.items()},
    "recleared_welfare": {**_RUN, "bus": "string", "period": "int", **_SURPLUSES},
}

# A run is complete once it has rows in these tables.
REQUIRED_RESULTS = ("optimal_capacities", "hourly_dispatch", "hourly_prices")

TABLES = {
    "file_lines": FILE_LINES,
    "workbooks": BINARY_FILES,
    "bundle_files": BINARY_FILES,
    "case_files": CASE_FILES,
    "sheet_cells": SHEET_CELLS,
    "capacity_factors": CAPACITY_FACTORS,
    "demand_profiles": DEMAND_PROFILES,
    "tech_catalog": TECH_CATALOG,
    "model_cases": MODEL_CASES,
    "model_runs": MODEL_RUNS,
    **RESULT_TABLES,
}


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


def conform(frame: DataFrame, schema: Schema) -> DataFrame:
    """Select and cast the schema's columns in order, filling missing columns with nulls."""
    existing_columns = set(frame.columns)
    return frame.selectExpr(
        *(
            f"CAST({name if name in existing_columns else 'NULL'} AS {dtype}) AS {name}"
            for name, dtype in schema.items()
        )
    )


def empty(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    return conform(spark.range(0).limit(0), schema)


def get_repartition_key(results: DataFrame) -> str:
    """Return the column that best distributes a single run's result rows across partitions."""
    return "timestep" if "timestep" in results.columns else "asset"
