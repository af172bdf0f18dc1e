"""Deduplicate and upsert stored hourly profiles, and derive bus inputs from them."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom import schemas
from gridloom.conventions import HOURS_PER_YEAR, SCENARIO_YEAR_KEYS, ZONE_YEAR_KEYS
from gridloom.functions import formulas, named, total
from gridloom.functions.clock import timestamp_from_date_and_hours, target_year
from gridloom.operators.skew import (
    prefilter_tables,
    fan_out_join,
    spread,
    repartition_by_size,
)
from gridloom.operators.stacking import union_by_name
from gridloom.workspace import materialize


@dataclass(frozen=True)
class ProfileKind:
    """Metadata for one of the two profile tables: its name, schema, series key columns and value column."""

    table: str
    schema: schemas.Schema
    series: tuple[str, ...]
    value: str

    @property
    def hour(self) -> list[str]:
        """The key columns that identify one hour of a series."""
        return [*self.series, "timestep"]


DEMAND = ProfileKind(
    "demand_profiles", schemas.DEMAND_PROFILES, ZONE_YEAR_KEYS, "demand_mw"
)
FACTORS = ProfileKind(
    "capacity_factors",
    schemas.CAPACITY_FACTORS,
    (*ZONE_YEAR_KEYS, "technology"),
    "capacity_factor",
)

# Change-tracking columns that `merge_delivery` adds to each hourly row.
CHANGE_LOG_COLUMNS = {"action": "string", "previous": "float"}

# The columns that determine a bus's hourly inputs. Many cases, runs and periods share the same values.
_ZONE_SET_KEYS = ("demand_zones", "capacity_factor_zone", "target_year", "weather_year")


def current_rows(loads: DataFrame, kind: ProfileKind) -> DataFrame:
    """Deduplicate to one row per hour, preferring the latest load, then the largest value, then the greatest file name.

    Uses an aggregate rather than a window, so that duplicates are partially aggregated before the shuffle.
    """
    latest_sql = f"max(struct(loaded_at, {kind.value}, source_file))"
    return (
        loads.groupBy(*kind.hour)
        .agg(*named(winner=latest_sql))
        .select(*kind.hour, "winner.*")
        .select(*kind.schema)
    )


def get_current_values(loads: DataFrame, kind: ProfileKind) -> DataFrame:
    """Return the values of `current_rows` and the number of `loads` per hour, without reading file names."""
    grouped = spread(loads, *kind.hour).groupBy(*kind.hour)
    return grouped.agg(*named(**{kind.value: _current(kind.value)}, loads="count(*)"))


def current_weather(factors: DataFrame) -> DataFrame:
    """Return the current `wind_cf` and `solar_cf` per zone and hour, deduplicating and pivoting in one aggregate."""
    return factors.groupBy(*DEMAND.hour).agg(*named(**_current_factor_exprs()))


def build_zone_hours(demand: DataFrame, factors: DataFrame) -> DataFrame:
    """Return the `current_weather` per zone and hour, with the current `demand_mw` and a `has_demand` flag.

    Deduplication requires a sort, so repartition first. Otherwise a scan task would sort tens of millions of rows.
    """
    loads = union_by_name(
        demand.selectExpr("*", "true AS is_demand"),
        factors.selectExpr("*", "false AS is_demand"),
    )
    grouped = repartition_by_size(loads, *ZONE_YEAR_KEYS).groupBy(*DEMAND.hour)
    return grouped.agg(
        *named(
            has_demand="bool_or(is_demand)",
            demand_mw=_current("demand_mw", "is_demand"),
            **_current_factor_exprs(),
        )
    )


def deduplicate_delivery(
    delivery: DataFrame, kind: ProfileKind, precedence: Sequence[str]
) -> DataFrame:
    """Keep one delivered row per hour: the one that sorts highest by the `precedence` columns."""
    top_row_sql = (
        f"max_by(struct({kind.value}, source_file), struct({', '.join(precedence)}))"
    )
    return (
        delivery.groupBy(*kind.hour)
        .agg(*named(winner=top_row_sql))
        .select(*kind.hour, "winner.*")
    )


def merge_delivery(
    stored: DataFrame, delivered: DataFrame, kind: ProfileKind
) -> DataFrame:
    """Upsert delivered rows into the stored rows, overwriting even where the delivered value is null.

    Each hour also gets its `action` (`inserted`, `replaced` or `kept`) and its `previous` value. If the delivered
    value and file match the stored ones, the stored row and its load time are preserved. The merge is therefore
    idempotent.
    """
    is_unchanged = (
        f"old.{kind.value} <=> new.{kind.value} AND old.source_file = new.source_file"
    )
    payload = f"struct({kind.value}, source_file, loaded_at)"
    return (
        stored.selectExpr(*kind.hour, f"{payload} AS old")
        .join(delivered.selectExpr(*kind.hour, f"{payload} AS new"), kind.hour, "full")
        .withColumns(
            formulas(
                winner=f"CASE WHEN new IS NULL OR {is_unchanged} THEN old ELSE new END",
                action="CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'kept' ELSE 'replaced' END",
                previous=f"old.{kind.value}",
            )
        )
        .select(*kind.hour, "winner.*", *CHANGE_LOG_COLUMNS)
    )


def summarize_demand_changes(merged: DataFrame) -> DataFrame:
    """Summarize each demand series affected by `merge_delivery`: hours by action, energy before and after, new peak."""
    action_counts = {
        action: f"count_if(action = '{action}')"
        for action in ("inserted", "replaced", "kept")
    }
    return (
        merged.groupBy(*ZONE_YEAR_KEYS)
        .agg(
            *named(
                **action_counts,
                before_mwh=total("previous"),
                after_mwh=total("demand_mw"),
                peak_mw="max(demand_mw)",
            )
        )
        .where("inserted + replaced > 0")
    )


def bus_inputs(
    buses: DataFrame,
    demand: DataFrame,
    factors: DataFrame,
    keys: Sequence[str],
    together: Sequence[str] = (),
) -> DataFrame:
    """Return hourly `demand_mw`, `wind_cf` and `solar_cf` for each row of `buses`, which must be unique on `keys`.

    Each row of `buses` provides a `weather_year`, a `period`, its `demand_zones` and a `capacity_factor_zone`. The
    output covers every hour present in any demand zone; `zones_with_value` counts the non-null zones per hour.

    Values are deduplicated once per zone, and each distinct set of zones is summed once, before the fan-out join
    to the buses. The result is partitioned by `together` (by default `keys`), so joins, windows and aggregates on
    those columns need no shuffle.
    """
    return repartition_by_size(
        build_unpartitioned_bus_inputs(buses, demand, factors, keys),
        *(together or keys),
    )


def build_unpartitioned_bus_inputs(
    buses: DataFrame, demand: DataFrame, factors: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return `bus_inputs` without the final repartition, for callers that handle partitioning themselves."""
    keyed_buses = buses.withColumns(
        formulas(
            target_year=target_year("period"),
            demand_zones="sort_array(array_distinct(demand_zones))",
        )
    ).withColumn("zone_set", F.xxhash64(F.to_json(F.struct(*_ZONE_SET_KEYS))))
    summed = build_zone_set_hours(
        keyed_buses.select("zone_set", *_ZONE_SET_KEYS), demand, factors
    )
    return fan_out_join(
        keyed_buses.select("zone_set", *keys), summed, ["zone_set"], keys
    ).select(*keys, *summed.columns[1:])


def build_zone_set_hours(
    zone_sets: DataFrame, demand: DataFrame, factors: DataFrame
) -> DataFrame:
    """Return hourly total demand and weather for each distinct `zone_set`. The input may contain duplicates."""
    roles = formulas(
        for_demand="array_contains(demand_zones, zone)",
        for_weather="zone = capacity_factor_zone",
    )
    zones = zone_sets.withColumn(
        "zone",
        F.expr("explode(array_union(demand_zones, array(capacity_factor_zone)))"),
    )
    required_zones = materialize(
        zones.withColumns(roles).select("zone_set", *ZONE_YEAR_KEYS, *roles).distinct()
    )
    zone_hours = build_zone_hours(
        *prefilter_tables([demand, factors], required_zones.select(*ZONE_YEAR_KEYS))
    )
    return (
        fan_out_join(required_zones, zone_hours, ZONE_YEAR_KEYS, ["zone_set"])
        .withColumns(formulas(demand_mw="CASE WHEN for_demand THEN demand_mw END"))
        .groupBy("zone_set", "timestep")
        .agg(
            *named(
                has_demand="bool_or(for_demand AND has_demand)",
                zones_with_value="count(demand_mw)",
                demand_mw=total("demand_mw"),
                **{
                    name: f"double(max(CASE WHEN for_weather THEN {name} END))"
                    for name in ("wind_cf", "solar_cf")
                },
            )
        )
        .where("has_demand")
        .drop("has_demand")
    )


def aggregate_system_inputs(
    buses: DataFrame, demand: DataFrame, factors: DataFrame
) -> DataFrame:
    """Aggregate `bus_inputs` over each case's buses: total demand and the unweighted mean of non-null factors."""
    period_keys = (*SCENARIO_YEAR_KEYS, "period")
    hour_keys = (*period_keys, "timestep")
    return (
        bus_inputs(buses, demand, factors, (*period_keys, "bus"), together=hour_keys)
        .groupBy(*hour_keys)
        .agg(
            *named(
                buses="count(*)",
                demand_mw="sum(demand_mw)",
                wind_cf="avg(wind_cf)",
                solar_cf="avg(solar_cf)",
            )
        )
    )


def generate_synthetic_profiles(
    cases: DataFrame, hours: int = HOURS_PER_YEAR
) -> DataFrame:
    """Generate synthetic demand, wind and solar profiles per case and period, for trial runs without source data.

    Profiles follow daily and seasonal sinusoids. The hour index continues across periods. Capacity factors
    stay between 0 and 1 by construction.
    """
    return (
        cases.selectExpr(
            "scenario",
            "posexplode(array_sort(array_distinct(investment_periods))) AS (earlier, period)",
        )
        .transform(spread, "scenario", "period")
        .selectExpr(
            "*", f"{timestamp_from_date_and_hours('period', '1', '1', '0')} AS new_year"
        )
        .selectExpr("*", f"explode(sequence(0, {hours - 1})) AS hour")
        .withColumns(
            formulas(
                day=f"(earlier * {hours}L + hour) % 24 / 24", season=f"hour / {hours}"
            )
        )
        .selectExpr(
            "scenario",
            "period",
            "new_year + make_dt_interval(0, hour) AS timestep",
            "float(900 + 180 * sin(2 * pi() * day) + 70 * cos(2 * pi() * season)) AS demand_mw",
            "float(0.45D + 0.18D * sin(2 * pi() * (season + 0.15D))) AS wind_cf",
            "float(sin(pi() * day) * (0.55D + 0.15D * sin(2 * pi() * season))) AS solar_cf",
        )
    )


def _current(value_col: str, condition: str = "true") -> str:
    """Build SQL for the most recently loaded value among rows matching `condition`, taking the largest on ties."""
    return f"max(CASE WHEN {condition} THEN struct(loaded_at, {value_col}) END).{value_col}"


def _current_factor_exprs() -> dict[str, str]:
    technologies = {"wind_cf": "onshore_wind", "solar_cf": "solar"}
    return {
        column: _current("capacity_factor", f"technology = '{name}'")
        for column, name in technologies.items()
    }
