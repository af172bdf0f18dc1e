"""Map a region's solved fleet onto a single-bus network with fixed, non-extendable capacities."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridloom.conventions import (
    IS_ACTIVE,
    IS_SHEDDING,
    SERIES_KEYS,
    SINGLE_BUS,
    TECHNOLOGY_CARRIERS,
)
from gridloom.functions import named, total
from gridloom.functions.naming import strip_bus_prefix
from gridloom.operators.market import get_bus_assets
from gridloom.operators.networks import CARRIER_OF_TECHNOLOGY
from gridloom.operators.runs import (
    filter_base_runs,
    explode_run_series,
    with_case_settings,
)
from gridloom.operators.stacking import union_by_name

_ASSET_PROPERTIES = ("lifetime", "marginal_cost", "max_hours", "round_trip")


def extract_region_fleets(
    series: DataFrame, capacities: DataFrame, keep_older: bool = False
) -> DataFrame:
    """Return the assets each series uses when its bus is islanded, with the bus prefix stripped in `local_name`.

    Includes load shedding and the assets built in that period or, with `keep_older`, all assets still in service.
    """
    return (
        get_bus_assets(series, capacities)
        .where(IS_ACTIVE if keep_older else f"{IS_SHEDDING} OR build_year = period")
        .withColumn("local_name", F.expr(strip_bus_prefix("asset", "bus")))
    )


def match_to_networks(
    runs: DataFrame, cases: DataFrame, capacities: DataFrame
) -> DataFrame:
    """Match each region's newly built assets to those in its case's single-bus network for the same period.

    An asset is `fixed` if it is in both, `zeroed` if only in the network and `unknown` if only in the fleet.
    A fleet with an unknown asset is not `usable`.
    """
    series = explode_run_series(
        with_case_settings(filter_base_runs(runs), cases, ["batteries"], "inner"),
        "batteries",
    )
    investable_batteries_sql = "filter(batteries, battery -> coalesce(array_contains(battery.investable_periods, period), true))"
    technologies_sql = f"concat(array{tuple(TECHNOLOGY_CARRIERS)}, coalesce({investable_batteries_sql}.technology, array()))"
    network_assets = series.selectExpr(
        *SERIES_KEYS, f"explode({technologies_sql}) AS technology"
    ).selectExpr(
        *SERIES_KEYS,
        "concat(technology, '_', period) AS asset",
        f"coalesce({CARRIER_OF_TECHNOLOGY}, 'battery') AS carrier",
        "true AS in_network",
    )
    fleet_assets = (
        extract_region_fleets(series, capacities)
        .where(f"NOT {IS_SHEDDING}")
        .selectExpr(
            *SERIES_KEYS,
            "local_name AS asset",
            "p_nom_opt_mw",
            *_ASSET_PROPERTIES,
            "false AS in_network",
        )
    )
    status_sql = "CASE WHEN bool_and(in_network) THEN 'zeroed' WHEN bool_or(in_network) THEN 'fixed' ELSE 'unknown' END"
    passthrough_columns = {
        name: f"max({name})" for name in ("carrier", *_ASSET_PROPERTIES)
    }
    fleet_window = Window.partitionBy(*SERIES_KEYS)
    return (
        union_by_name(fleet_assets, network_assets)
        .repartition(*SERIES_KEYS)
        .groupBy(*SERIES_KEYS, "asset")
        .agg(
            *named(
                p_nom_mw=total("p_nom_opt_mw"), status=status_sql, **passthrough_columns
            )
        )
        .withColumn(
            "usable", F.expr("bool_and(status != 'unknown')").over(fleet_window)
        )
        .withColumn("empty", F.expr("bool_and(status = 'zeroed')").over(fleet_window))
        .where("NOT empty")
        .drop("empty")
    )


def build_fixed_networks(matched_fleets: DataFrame, capacities: DataFrame) -> DataFrame:
    """Build single-bus networks from the usable matched fleets, with non-extendable assets and sunk capital costs.

    Load shedding is copied unchanged from the source bus. The output has all columns needed for market dispatch.
    """
    usable_fleets = matched_fleets.where("usable")
    fixed_columns = named(
        build_year="period",
        p_nom_opt_mw="p_nom_mw",
        p_nom_min="0D",
        p_nom_max="0D",
        capital_cost="0D",
    )
    fixed_assets = usable_fleets.select(
        *SERIES_KEYS, "asset", "carrier", *fixed_columns, *_ASSET_PROPERTIES
    )
    shedding_assets = (
        extract_region_fleets(usable_fleets.select(*SERIES_KEYS).distinct(), capacities)
        .where(IS_SHEDDING)
        .withColumn("asset", F.col("local_name"))
        .select(
            *SERIES_KEYS,
            "asset",
            "carrier",
            "build_year",
            "p_nom_opt_mw",
            "capital_cost",
            *_ASSET_PROPERTIES,
        )
    )
    return (
        union_by_name(fixed_assets, shedding_assets)
        .withColumnsRenamed({"run_id": "source_run_id", "bus": "source_region"})
        .withColumns({"bus": F.lit(SINGLE_BUS), "extendable": F.lit(False)})
    )
