"""Completeness and consistency checks for stored results. Each check returns its findings as a DataFrame."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom import schemas
from gridloom.conventions import (
    ASSET_KEYS,
    BUS_HOUR_KEYS,
    EPSILON_MW,
    IS_ACTIVE,
    RUN_HOUR_KEYS,
    SERIES_KEYS,
)
from gridloom.functions import named, total
from gridloom.operators.balance import compute_bus_balance
from gridloom.operators.market import INSTALLED_MW
from gridloom.operators.profiles import bus_inputs
from gridloom.operators.skew import lookup_join
from gridloom.operators.stacking import union_by_name
from gridloom.workspace import materialize

BALANCE_TOLERANCE_MW = 0.01


def audit_bundles(
    runs: DataFrame,
    capacities: DataFrame,
    dispatch: DataFrame,
    prices: DataFrame,
    flows: DataFrame,
) -> DataFrame:
    """Check each run for missing tables, and count missing values and dispatch rows above installed capacity."""
    audit_rows = union_by_name(
        _hourly_completeness(runs, dispatch, prices, flows),
        _find_overloads(capacities, dispatch),
        capacities.select(*ASSET_KEYS),
        runs.selectExpr("run_id", "greatest(size(interconnectors), 0) AS links"),
    )
    findings = audit_rows.groupBy("run_id").agg(
        *named(
            listed="count(links) > 0",
            complete="count(asset) > 0 AND count_if(dispatched) > 0 AND count_if(has_prices) > 0",
            hours="count_if(dispatched)",
            null_dispatch_rows=total("nulls"),
            over_capacity_rows="count(overload)",
            unpriced_bus_hours=total("unpriced"),
            missing_link_hours=f"count_if(dispatched) * max(links) - {total('links_reported', where='dispatched')}",
        )
    )
    return findings.where("listed").drop("listed")


def audit_energy_balance(
    runs: DataFrame, dispatch: DataFrame, flows: DataFrame, demand: DataFrame
) -> DataFrame:
    """Reconcile hourly dispatch plus net imports against the profile store's current demand, per series.

    An hour is checked only if every demand zone of the bus has a value for it.
    """
    regions = runs.selectExpr("run_id", "weather_year", "inline(regions)")
    series = materialize(
        dispatch.select(*SERIES_KEYS).distinct().join(regions, ["run_id", "bus"])
    )
    empty_factors = schemas.empty(demand.sparkSession, schemas.CAPACITY_FACTORS)
    expected_demand = (
        series.withColumn("zones_needed", F.size(F.array_distinct("demand_zones")))
        .transform(
            bus_inputs,
            demand,
            empty_factors,
            [*SERIES_KEYS, "zones_needed"],
            together=BUS_HOUR_KEYS,
        )
        .where("zones_with_value = zones_needed")
        .select(*BUS_HOUR_KEYS, "demand_mw")
    )
    is_unbalanced = f"gap_mw > {BALANCE_TOLERANCE_MW}"
    return (
        compute_bus_balance(dispatch, flows)
        .join(expected_demand.hint("merge"), list(BUS_HOUR_KEYS), "left")
        .withColumn("gap_mw", F.expr("abs(supply - demand_mw)"))
        .groupBy(*SERIES_KEYS)
        .agg(
            *named(
                hours="count(*)",
                checked_hours="count(gap_mw)",
                unbalanced_hours=f"count_if({is_unbalanced})",
                max_gap_mw=f"max(if({is_unbalanced}, gap_mw, 0))",
                first_gap=f"min(CASE WHEN {is_unbalanced} THEN timestep END)",
            )
        )
    )


def _hourly_completeness(
    runs: DataFrame, dispatch: DataFrame, prices: DataFrame, flows: DataFrame
) -> DataFrame:
    """Flag which tables cover each run and hour, and count null dispatch rows, unpriced buses and reported links."""
    expected_links = runs.selectExpr("run_id", "explode(interconnectors.name) AS link")
    non_null_flows = flows.where("flow_bus0_to_bus1_mw IS NOT NULL")
    reported_flows = lookup_join(
        non_null_flows, expected_links.distinct(), ["run_id", "link"]
    )
    bus_hours = (
        union_by_name(
            dispatch.select(*BUS_HOUR_KEYS, "carrier", "dispatch_mw"),
            prices.select(*BUS_HOUR_KEYS, "price_eur_per_mwh"),
        )
        .groupBy(*BUS_HOUR_KEYS)
        .agg(
            *named(
                dispatched="count(carrier) > 0",
                has_prices="count(carrier) < count(*)",
                nulls="count(carrier) - count(dispatch_mw)",
                unpriced="count(carrier) > 0 AND count(price_eur_per_mwh) = 0",
            )
        )
    )
    return (
        union_by_name(bus_hours, reported_flows.select(*RUN_HOUR_KEYS, "link"))
        .groupBy(*RUN_HOUR_KEYS)
        .agg(
            *named(
                dispatched="bool_or(dispatched)",
                has_prices="bool_or(has_prices)",
                nulls="sum(nulls)",
                unpriced="count_if(unpriced)",
                links_reported="count(link)",
            )
        )
    )


def _find_overloads(capacities: DataFrame, dispatch: DataFrame) -> DataFrame:
    """Find dispatch rows that exceed their asset's capacity, taken as 0 for unknown or inactive assets.

    Capacity is compared with each period's peak first, so hourly rows are joined only to the overloaded assets.
    """
    period_keys = [*ASSET_KEYS, "period"]
    asset_capacities = capacities.select(
        *ASSET_KEYS, "carrier", "build_year", "lifetime", "p_nom_opt_mw"
    )
    nonzero_dispatch = dispatch.selectExpr(
        *period_keys, "abs(dispatch_mw) AS mw"
    ).where(f"mw > {EPSILON_MW}")
    join_key = F.struct(*period_keys).alias("key")
    overloaded_assets = materialize(
        nonzero_dispatch.groupBy(*period_keys)
        .agg(*named(peak_mw="max(mw)"))
        .join(asset_capacities.hint("merge"), list(ASSET_KEYS), "left")
        .withColumn("size_mw", F.expr(f"if({IS_ACTIVE}, {INSTALLED_MW}, 0)"))
        .where(f"peak_mw - size_mw > {EPSILON_MW}")
        .select(join_key, "size_mw")
    )
    return (
        lookup_join(nonzero_dispatch.select(join_key, "mw"), overloaded_assets, ["key"])
        .where(f"mw - size_mw > {EPSILON_MW}")
        .selectExpr("key.run_id", "true AS overload")
    )
