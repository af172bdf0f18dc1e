"""Resource adequacy contributions of batteries and wind at an isolated bus."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridloom.conventions import DEFAULT_ROUND_TRIP_EFFICIENCY, EPSILON_MW, SERIES_KEYS
from gridloom.functions import named
from gridloom.functions.windows import so_far, whole
from gridloom.operators.market import (
    INSTALLED_MW,
    offered_mw_sql,
    compute_supply_totals,
    with_fleet,
)


def compute_battery_coverage(
    hourly_df: DataFrame,
    assets: DataFrame,
    round_trip_efficiency: float = DEFAULT_ROUND_TRIP_EFFICIENCY,
) -> DataFrame:
    """Compute the shortfall covered by each series' batteries, modelled as one battery that starts fully charged.

    The battery charges during any surplus and discharges during any shortfall. Each state of charge depends on the
    previous one and is clamped between empty and full. Window functions cannot express this recurrence, so each
    series is folded in time order with `aggregate`.
    """
    batteries = (
        assets.where("carrier = 'battery'")
        .groupBy(*SERIES_KEYS)
        .agg(
            *named(
                power_mw=f"sum({INSTALLED_MW})",
                storage_mwh=f"sum({INSTALLED_MW} * greatest(max_hours, 0))",
            )
        )
    )
    one_way_efficiency_sql = f"sqrt(double({round_trip_efficiency}))"
    discharge_sql = f"least(-margin, power_mw, {one_way_efficiency_sql} * state.level)"
    dispatch_sql = f"""aggregate(
        margins,
        named_struct('level', storage_mwh, 'delivered_mwh', 0D, 'eens_mwh', 0D, 'lole_hours', 0L),
        (state, margin) -> CASE
            WHEN margin >= 0 THEN named_struct(
                'level', least(state.level + {one_way_efficiency_sql} * least(margin, power_mw), storage_mwh),
                'delivered_mwh', state.delivered_mwh,
                'eens_mwh', state.eens_mwh,
                'lole_hours', state.lole_hours
            )
            ELSE named_struct(
                'level', greatest(state.level - {discharge_sql} / {one_way_efficiency_sql}, 0),
                'delivered_mwh', state.delivered_mwh + {discharge_sql},
                'eens_mwh', state.eens_mwh + (-margin - {discharge_sql}),
                'lole_hours', state.lole_hours + if(-margin - {discharge_sql} > {EPSILON_MW}, 1, 0)
            )
        END
    )"""
    ordered_margins_sql = "sort_array(collect_list(struct(timestep, margin))).margin"
    return (
        with_fleet(hourly_df, compute_supply_totals(assets))
        .withColumn("margin", F.expr(f"{offered_mw_sql()} - demand_mw"))
        .groupBy(*SERIES_KEYS)
        .agg(
            *named(
                margins=ordered_margins_sql, shortfall_mwh="sum(greatest(-margin, 0))"
            )
        )
        .join(batteries, list(SERIES_KEYS), "left")
        .fillna(0.0, ["power_mw", "storage_mwh"])
        .selectExpr(
            *SERIES_KEYS,
            "power_mw",
            "storage_mwh",
            "shortfall_mwh",
            f"inline(array({dispatch_sql}))",
        )
        .drop("level")
    )


def compute_wind_capacity_credit(hourly_df: DataFrame, assets: DataFrame) -> DataFrame:
    """Compute the minimum constant `firm_mw` that could replace each series' wind without increasing unserved energy.

    This has a closed form, so no search is needed. With the hourly shortfalls excluding wind sorted in descending
    order, the unserved energy with F MW of firm capacity is the maximum over k of (sum of top k shortfalls) - k * F.
    The capacity credit is therefore the maximum over k of (sum of top k shortfalls - allowed unserved energy) / k.
    """
    gap_window = Window.partitionBy(*SERIES_KEYS).orderBy(F.desc("gap_mw"))
    return (
        with_fleet(hourly_df, compute_supply_totals(assets))
        .withColumn("gap_mw", F.expr("demand_mw - firm_mw - solar_mw * solar_cf"))
        .withColumn(
            "unserved_mw", F.expr(f"greatest(demand_mw - {offered_mw_sql()}, 0)")
        )
        .withColumns(
            {
                "gaps": F.row_number().over(gap_window),
                "gaps_mwh": F.sum("gap_mw").over(so_far(gap_window)),
                "eens_mwh": F.sum("unserved_mw").over(whole(gap_window)),
            }
        )
        .groupBy(*SERIES_KEYS)
        .agg(
            *named(
                wind_mw="first(wind_mw)",
                eens_mwh="first(eens_mwh)",
                firm_mw="least(greatest(max((gaps_mwh - eens_mwh) / gaps), 0), first(wind_mw))",
            )
        )
    )
