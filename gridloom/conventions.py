"""Key columns, domain constants and tolerances shared by all jobs.

A *series* is the data for one run, bus and period. It has at most one row per hour of a weather year, so its
size is bounded regardless of run or scenario size. Windows and sequential steps operate within a series;
larger groups are pre-aggregated or distributed with `gridloom.operators.skew`.
"""

SERIES_KEYS = ("run_id", "bus", "period")
BUS_HOUR_KEYS = (*SERIES_KEYS, "timestep")
ASSET_KEYS = ("run_id", "asset")
RUN_PERIOD_KEYS = ("run_id", "period")
RUN_HOUR_KEYS = (*RUN_PERIOD_KEYS, "timestep")
SCENARIO_YEAR_KEYS = ("scenario", "weather_year")
ZONE_YEAR_KEYS = ("zone", "target_year", "weather_year")

# Asset reporting categories, in report order.
CARRIERS = ("wind", "solar", "gas", "gas_turbine_cc", "battery", "load_shedding")

# Maps each investable generation technology to its reporting carrier.
TECHNOLOGY_CARRIERS = {
    "wind": "wind",
    "solar": "solar",
    "gas_turbine": "gas",
    "gas_turbine_cc": "gas_turbine_cc",
}

# Technologies and planning years for which profiles are available.
FACTOR_TECHNOLOGIES = ("onshore_wind", "solar")
TARGET_YEARS = (2030, 2040)

# Maps each period without profiles to its fallback target year.
FALLBACK_TARGET_YEARS = {2050: 2040}

# Defaults for settings omitted from a case definition.
SINGLE_BUS = "electricity"
DEFAULT_FACTOR_ZONE = "DKW1"
DEFAULT_WEATHER_YEAR = 1982
DEFAULT_ROUND_TRIP_EFFICIENCY = 0.86

# Result tables record load shedding with build year 0 and this lifetime.
SHEDDING_LIFETIME = 999

HOURS_PER_YEAR = 8760
HOURS_PER_WEEK = 168

# Power at or below this tolerance is treated as numerical noise from the solver.
EPSILON_MW = 1e-6

IS_SHEDDING = "(carrier = 'load_shedding')"
IS_GAS = "(carrier IN ('gas', 'gas_turbine_cc'))"
IS_ACTIVE = (
    f"({IS_SHEDDING} OR (build_year <= period AND period < build_year + lifetime))"
)
