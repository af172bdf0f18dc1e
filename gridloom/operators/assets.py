"""Asset reports for solved runs: capacity, profitability and operation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridloom.conventions import (
    ASSET_KEYS,
    BUS_HOUR_KEYS,
    CARRIERS,
    DEFAULT_ROUND_TRIP_EFFICIENCY,
    EPSILON_MW,
    HOURS_PER_YEAR,
    IS_ACTIVE,
    IS_SHEDDING,
    SERIES_KEYS,
)
from gridloom.functions import formulas, named, total
from gridloom.functions.clock import target_year
from gridloom.functions.windows import so_far, whole
from gridloom.operators.market import INSTALLED_MW
from gridloom.operators.profiles import FACTORS, get_current_values
from gridloom.operators.skew import (
    broadcast_if_small,
    lookup_join,
    prefilter_tables,
    spread,
)
from gridloom.operators.stacking import union_by_name

LEVEL_TOLERANCE_MWH = 1e-3
# Solvers report storage levels to three decimal places.
REPORTED_TOLERANCE_MWH = 0.01
ONE_WAY_EFFICIENCY = (
    f"sqrt(if(round_trip > 0, round_trip, {DEFAULT_ROUND_TRIP_EFFICIENCY}D))"
)

_GAINED_MWH = "if(mw < 0, -mw * efficiency, -mw / efficiency)"


def expand_to_views(df: DataFrame, regional_keys: DataFrame) -> DataFrame:
    """Emit each row with `view` set to `system`, and again with `region:{bus}` if it matches `regional_keys`.

    `regional_keys` lists either runs or (run, bus) pairs.
    """
    return (
        df.join(
            regional_keys.withColumn("regional", F.lit(True)),
            regional_keys.columns,
            "left",
        )
        .withColumn(
            "view",
            F.expr(
                "explode(if(regional, array('system', concat('region:', bus)), array('system')))"
            ),
        )
        .drop("regional")
    )


def runs_with_several_buses(capacities: DataFrame) -> DataFrame:
    """Return the `run_id` of each run with assets at more than one bus."""
    return (
        capacities.select("run_id", "bus")
        .distinct()
        .groupBy("run_id")
        .count()
        .where("count > 1")
        .drop("count")
    )


def built_capacity(capacities_by_view: DataFrame) -> DataFrame:
    """Sum new capacity by build year and carrier. Expects capacities expanded by `expand_to_views`."""
    return (
        capacities_by_view.where(f"NOT {IS_SHEDDING}")
        .groupBy("run_id", "view", "build_year", "carrier")
        .agg(*named(built_mw=f"sum({INSTALLED_MW})", assets="count(*)"))
    )


def active_capacity(periods: DataFrame, capacities: DataFrame) -> DataFrame:
    """Sum active capacity and count distinct build years by carrier, for the `periods` of each run or bus."""
    return (
        periods.join(
            capacities.where(f"NOT {IS_SHEDDING}"), periods.drop("period").columns
        )
        .where(IS_ACTIVE)
        .groupBy(*SERIES_KEYS, "carrier")
        .agg(
            *named(
                active_mw=f"sum({INSTALLED_MW})", vintages="count(DISTINCT build_year)"
            )
        )
    )


def build_capacity_stack(active_capacities: DataFrame) -> DataFrame:
    """Convert `active_capacity` output to stacked bar segments from `base_mw` to `top_mw`.

    Known carriers are stacked in report order, followed by any others sorted by name.
    """
    carrier_order = F.expr(f"nullif(array_position(array{CARRIERS}, carrier), 0)")
    stack_window = Window.partitionBy(*SERIES_KEYS).orderBy(
        carrier_order.asc_nulls_last(), "carrier"
    )
    top_mw, total_mw = (
        F.sum("active_mw").over(frame(stack_window)) for frame in (so_far, whole)
    )
    share_pct = F.try_divide(100 * F.col("active_mw"), total_mw)
    bar_cols = named(
        base_mw=top_mw - F.col("active_mw"),
        top_mw=top_mw,
        share_pct=F.coalesce(share_pct, F.lit(0.0)),
    )
    return active_capacities.select(*SERIES_KEYS, "carrier", "active_mw", *bar_cols)


def compute_unit_capex(capacities: DataFrame) -> DataFrame:
    """Compute each asset's overnight cost per MW and total investment.

    `legacy` runs recorded no overnight cost, so their annuity is reported instead.
    """
    legacy_flags = capacities.groupBy("run_id").agg(
        *named(legacy="count(unit_capex_eur_per_mw) = 0")
    )
    return (
        capacities.where(f"NOT {IS_SHEDDING}")
        .join(legacy_flags, "run_id")
        .selectExpr(
            *ASSET_KEYS,
            "bus",
            "carrier",
            "build_year",
            "legacy",
            "if(legacy, capital_cost, unit_capex_eur_per_mw) / 1e6 AS capex_meur_per_mw",
            f"capex_meur_per_mw * {INSTALLED_MW} AS investment_meur",
        )
    )


def compute_earnings(
    dispatch: DataFrame, prices: DataFrame, group_keys: list[str]
) -> DataFrame:
    """Aggregate `hours`, `energy_mwh` and `revenue_eur` over rows with non-null dispatch and price."""
    price_lookup = broadcast_if_small(
        prices.selectExpr(*BUS_HOUR_KEYS, "price_eur_per_mwh AS price")
    )
    priced_mw = "CASE WHEN price IS NOT NULL THEN dispatch_mw END"
    return (
        dispatch.join(price_lookup, list(BUS_HOUR_KEYS), "left")
        .groupBy(*group_keys)
        .agg(
            *named(
                hours=f"count({priced_mw})",
                energy_mwh=total(priced_mw),
                revenue_eur=total("dispatch_mw * price"),
            )
        )
    )


def compute_profitability(
    capacities: DataFrame, dispatch: DataFrame, prices: DataFrame
) -> DataFrame:
    """Compute each active asset's margin and cost recovery (annualised margin over annual capital cost)."""
    return (
        compute_earnings(dispatch, prices, [*ASSET_KEYS, "period"])
        .join(capacities, list(ASSET_KEYS))
        .where(f"{IS_ACTIVE} AND NOT {IS_SHEDDING}")
        .selectExpr(
            *ASSET_KEYS,
            "period",
            "carrier",
            "hours",
            "energy_mwh",
            "revenue_eur",
            "revenue_eur - energy_mwh * marginal_cost AS margin_eur",
            f"{INSTALLED_MW} * capital_cost AS capital_eur",
            f"try_divide(try_divide(100 * margin_eur * {HOURS_PER_YEAR}, hours), capital_eur) AS recovery_pct",
        )
    )


def reconstruct_storage_levels(capacities: DataFrame, dispatch: DataFrame) -> DataFrame:
    """Reconstruct each battery's end-of-hour state of charge from its dispatch and flag limit violations.

    Dispatch does not record the initial state of charge, so use the lowest one that keeps every level non-negative.
    """
    time_window = Window.partitionBy(*ASSET_KEYS, "period").orderBy("timestep")
    period_aggs = {"lowest_mwh": F.min, "closing_mwh": F.last}
    return (
        dispatch.selectExpr(
            *ASSET_KEYS, "period", "timestep", "coalesce(dispatch_mw, 0) AS mw"
        )
        .join(broadcast_if_small(_select_batteries(capacities)), list(ASSET_KEYS))
        .withColumn(
            "gained_mwh", F.expr(f"sum({_GAINED_MWH})").over(so_far(time_window))
        )
        .withColumns(
            {
                name: agg_fn("gained_mwh").over(whole(time_window))
                for name, agg_fn in period_aggs.items()
            }
        )
        .selectExpr(
            *ASSET_KEYS,
            "period",
            "timestep",
            "gained_mwh + greatest(-lowest_mwh, 0) AS level_mwh",
            f"abs(mw) - power_mw > {EPSILON_MW} AS power_breach",
            f"coalesce(level_mwh - power_mw * max_hours > {LEVEL_TOLERANCE_MWH}, false) AS energy_breach",
            f"abs(closing_mwh) <= {LEVEL_TOLERANCE_MWH} AS cyclic",
        )
    )


def audit_storage_levels(
    capacities: DataFrame, dispatch: DataFrame, levels: DataFrame
) -> DataFrame:
    """Validate reported storage levels against dispatch and energy capacity.

    Return violation counts and a `status` per battery and period. Each hour is compared with the previous hour
    present in either table. Levels are cyclic, so the first hour is compared with the last.
    """
    batteries = _select_batteries(capacities)
    period_keys = (*ASSET_KEYS, "period")
    asset_dispatch = dispatch.selectExpr(*period_keys, "timestep", "dispatch_mw AS mw")
    battery_dispatch = lookup_join(
        asset_dispatch, batteries.select(*ASSET_KEYS).distinct(), ASSET_KEYS
    )
    time_window = Window.partitionBy(*period_keys).orderBy("timestep")
    final_level = F.last("level").over(whole(time_window))
    prev_level = F.when(
        F.row_number().over(time_window) > 1, F.lag("level").over(time_window)
    ).otherwise(final_level)
    is_mismatched = f"gap_mwh > {REPORTED_TOLERANCE_MWH}"
    is_out_of_range = (
        f"greatest(-level, level - power_mw * max_hours) > {REPORTED_TOLERANCE_MWH}"
    )
    status_sql = """CASE
        WHEN NOT is_battery THEN 'unknown_battery'
        WHEN mismatched_hours + out_of_range_hours > 0 THEN 'faulty'
        WHEN checked_hours = 0 THEN 'unchecked'
        ELSE 'ok'
    END"""
    return (
        union_by_name(
            battery_dispatch,
            levels.selectExpr(*period_keys, "timestep", "state_of_charge_mwh AS level"),
        )
        .transform(spread, *ASSET_KEYS)
        .groupBy(*period_keys, "timestep")
        .agg(*named(mw="max(mw)", level="max(level)"))
        .withColumn("before", prev_level)
        .join(broadcast_if_small(batteries), list(ASSET_KEYS), "left")
        .withColumns(formulas(gap_mwh=f"abs(level - before - {_GAINED_MWH})"))
        .groupBy(*period_keys)
        .agg(
            *named(
                is_battery="count(efficiency) > 0",
                hours="count(*)",
                checked_hours="count(gap_mwh)",
                mismatched_hours=f"count_if({is_mismatched})",
                max_gap_mwh=f"max(if({is_mismatched}, gap_mwh, 0))",
                first_mismatch=f"min(CASE WHEN {is_mismatched} THEN timestep END)",
                out_of_range_hours=f"count_if({is_out_of_range})",
            )
        )
        .selectExpr("* EXCEPT (is_battery)", f"{status_sql} AS status")
    )


def compute_curtailment(
    runs: DataFrame, capacities: DataFrame, dispatch: DataFrame, factors: DataFrame
) -> DataFrame:
    """Compare realised and potential wind and solar output, over hours with both dispatch and a capacity factor."""
    zones = runs.selectExpr("run_id", "weather_year", "inline(regions)").selectExpr(
        "run_id", "bus", "weather_year", "capacity_factor_zone AS zone"
    )
    renewable_dispatch = dispatch.where(
        "carrier IN ('wind', 'solar') AND dispatch_mw IS NOT NULL"
    ).selectExpr(*BUS_HOUR_KEYS, "asset", "dispatch_mw", "carrier = 'wind' AS is_wind")
    asset_capacities = capacities.select(
        *ASSET_KEYS, "carrier", "build_year", "lifetime", "p_nom_opt_mw"
    )
    (factors,) = prefilter_tables([factors], zones.select("zone", "weather_year"))
    current_factors = get_current_values(factors, FACTORS).where(
        "capacity_factor IS NOT NULL"
    )
    return (
        lookup_join(renewable_dispatch, asset_capacities, ASSET_KEYS)
        .where(IS_ACTIVE)
        .transform(lookup_join, zones, ["run_id", "bus"])
        .withColumns(
            formulas(
                target_year=target_year("period"),
                technology="if(is_wind, 'onshore_wind', 'solar')",
            )
        )
        .transform(spread, *FACTORS.hour)
        .groupBy(*SERIES_KEYS, "is_wind", *FACTORS.hour)
        .agg(
            *named(realised_mw="sum(dispatch_mw)", installed_mw=f"sum({INSTALLED_MW})")
        )
        .join(current_factors.hint("merge"), FACTORS.hour)
        .groupBy(*SERIES_KEYS, *named(carrier="if(is_wind, 'wind', 'solar')"))
        .agg(
            *named(
                hours="count(*)",
                realised_mwh="sum(realised_mw)",
                potential_mwh="sum(installed_mw * least(greatest(double(capacity_factor), 0), 1))",
            )
        )
        .withColumns(formulas(curtailed_mwh="potential_mwh - realised_mwh"))
        .withColumns(
            formulas(curtailed_pct="try_divide(100 * curtailed_mwh, potential_mwh)")
        )
    )


def _select_batteries(capacities: DataFrame) -> DataFrame:
    battery_exprs = (
        f"{INSTALLED_MW} AS power_mw",
        "max_hours",
        f"{ONE_WAY_EFFICIENCY} AS efficiency",
    )
    return capacities.where("carrier = 'battery'").selectExpr(
        *ASSET_KEYS, *battery_exprs
    )
