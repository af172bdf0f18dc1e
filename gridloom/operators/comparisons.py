"""Run comparisons: islanded vs. linked, forced vs. parent, and rerun vs. previous run."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridloom.conventions import (
    ASSET_KEYS,
    BUS_HOUR_KEYS,
    EPSILON_MW,
    IS_SHEDDING,
    SERIES_KEYS,
)
from gridloom.functions import named, total
from gridloom.operators.audits import BALANCE_TOLERANCE_MW
from gridloom.operators.market import INSTALLED_MW
from gridloom.operators.runs import join_pair_results
from gridloom.operators.skew import salted_join, fan_out_join
from gridloom.operators.stacking import union_by_name
from gridloom.operators.weeks import (
    STACK_ORDER,
    explode_preset_weeks,
    with_active_carriers,
)

OUTAGE_METRICS = {
    "demand_twh": "demand_twh",
    "peak_demand_gw": "peak_demand_mw / 1000",
    "lole_hours": "lole_hours",
    "eens_gwh": "eens_mwh / 1000",
    "eens_pct": "eens_pct",
    "peak_shed_gw": "peak_shed_mw / 1000",
    "gas_twh": "gas_twh",
    "import_twh": "import_twh",
    "export_twh": "export_twh",
    "utilisation_pct": "utilisation_pct",
    "mean_price": "mean_price",
    "mean_price_no_shed": "mean_price_no_shed",
    "voll": "voll",
    "voll_meur": "voll_meur",
}
_OUTAGE_CARRIERS = tuple(name for name in STACK_ORDER if name != "battery")
_OUTAGE_SIDES = ("linked", "islanded")

# Settings that must match for two runs to be comparable. Arrays are sorted so that element order is ignored.
_SETTINGS = {
    "interconnectors": "sort_array(coalesce(interconnectors, array()))",
    "period_weights": "sort_array(coalesce(period_weights, array()))",
    "regions": """sort_array(transform(coalesce(regions, array()), region -> struct(
        region.bus, sort_array(coalesce(region.demand_zones, array())), region.capacity_factor_zone
    )))""",
    "weather_year": "array(weather_year)",
}
_ASSET_ATTRIBUTES = (
    "bus",
    "carrier",
    "build_year",
    "lifetime",
    "capital_cost",
    "marginal_cost",
    "max_hours",
    "round_trip",
)


def compare_outage_metrics(sides: DataFrame, totals: DataFrame) -> DataFrame:
    """Compare each region's linked and islanded metrics where both sides from `get_outage_sides` have totals."""
    metrics = ", ".join(
        f"'{name}', coalesce(double({expr}), 0)"
        for name, expr in OUTAGE_METRICS.items()
    )
    series_metrics = totals.selectExpr(*SERIES_KEYS, f"map({metrics}) AS metrics")
    return (
        fan_out_join(sides, series_metrics, SERIES_KEYS, user_keys=["fixed_run_id"])
        .selectExpr(
            "fixed_run_id AS run_id",
            "parent_run_id",
            "side",
            "explode(metrics) AS (metric, value)",
        )
        .groupBy("run_id", "metric", "parent_run_id")
        .agg(
            *named(
                **{
                    side: f"max(CASE WHEN side = '{side}' THEN value END)"
                    for side in _OUTAGE_SIDES
                }
            )
        )
        .selectExpr("*", "islanded - linked AS delta")
        .where("delta IS NOT NULL")
    )


def get_outage_weeks(sides: DataFrame, balance: DataFrame) -> DataFrame:
    """Return the preset weeks of each islanded region and the matching hours from its linked run."""
    value_columns = ("demand", "net_import", "price", *_OUTAGE_CARRIERS)
    hours = balance.selectExpr(
        *SERIES_KEYS, "timestep", f"struct({', '.join(value_columns)}) AS hour"
    )
    pivoted_hours = (
        fan_out_join(sides, hours, SERIES_KEYS, user_keys=["fixed_run_id"])
        .selectExpr(
            "fixed_run_id AS run_id", "parent_run_id", "side", "timestep", "hour"
        )
        .repartition("run_id")
        .groupBy("run_id", "parent_run_id", "timestep")
        .agg(
            *named(
                **{
                    side: f"first(CASE WHEN side = '{side}' THEN hour END, true)"
                    for side in _OUTAGE_SIDES
                }
            )
        )
        .withColumn(
            "linked_hours", F.count("linked").over(Window.partitionBy("run_id"))
        )
        .where("islanded IS NOT NULL AND linked_hours > 0")
        .withColumn("load_shedding", F.col("islanded.load_shedding"))
    )
    week_keys = ("run_id", "preset", "side")
    return (
        explode_preset_weeks(pivoted_hours, ["run_id"])
        .selectExpr(
            "*", "stack(2, 'linked', linked, 'islanded', islanded) AS (side, hour)"
        )
        .where("hour IS NOT NULL")
        .select(*week_keys, "timestep", "parent_run_id", "hour.*")
        .transform(with_active_carriers, week_keys, _OUTAGE_CARRIERS)
        .select(
            *week_keys,
            "timestep",
            "parent_run_id",
            "demand",
            "load_shedding",
            "net_import",
            "price",
            "carriers",
        )
    )


def compute_physical_deltas(
    pairs: DataFrame, capacities: DataFrame, dispatch: DataFrame, prices: DataFrame
) -> DataFrame:
    """Compute capacity, overnight investment, generation and mean price for both runs of each pair, with deltas."""
    overnight_eur = total(f"{INSTALLED_MW} * unit_capex_eur_per_mw")
    capacity_metrics = (
        capacities.where(f"NOT {IS_SHEDDING}")
        .groupBy("run_id", *named(item="carrier", year="build_year"))
        .agg(
            *named(
                capacity_mw=f"sum({INSTALLED_MW})",
                overnight_meur=f"{overnight_eur} / 1e6",
            )
        )
        .unpivot(
            ["run_id", "item", "year"],
            ["capacity_mw", "overnight_meur"],
            "measure",
            "value",
        )
    )
    generation = dispatch.groupBy("run_id", *named(item="carrier", year="period")).agg(
        *named(measure="'generation_mwh'", value=total("dispatch_mw"))
    )
    mean_prices = prices.groupBy("run_id", *named(item="bus", year="period")).agg(
        *named(measure="'mean_price'", value="avg(price_eur_per_mwh)")
    )

    def pivot_value_sql(condition: str) -> str:
        return f"coalesce(max(CASE WHEN {condition} THEN value END), if(measure = 'mean_price', NULL, 0))"

    return (
        join_pair_results(
            pairs, capacity_metrics.unionByName(generation).unionByName(mean_prices)
        )
        .groupBy("run_id", "measure", "item", "year")
        .agg(
            *named(
                parent_value=pivot_value_sql("is_parent"),
                forced_value=pivot_value_sql("NOT is_parent"),
            )
        )
        .selectExpr("*", "forced_value - parent_value AS delta")
    )


def reconcile_reruns(
    reruns: DataFrame,
    capacities: DataFrame,
    dispatch: DataFrame,
    prices: DataFrame,
    costs: DataFrame,
) -> DataFrame:
    """Compare each rerun with its previous run on the quantities that equivalent optimal solutions must share.

    Flows and dispatch by bus are not compared: they can differ between two solutions of the same cost. Values are
    signed (+1 for the rerun, -1 for the previous run), so summing them gives the differences without a self-join.
    """
    hour_keys = ("run_id", "period", "timestep")
    quantities = union_by_name(
        dispatch.select(
            *hour_keys,
            *named(quantity="'dispatch'", item="carrier", value="dispatch_mw"),
        ),
        prices.select(
            *hour_keys,
            *named(quantity="'price'", item="bus", value="price_eur_per_mwh"),
        ),
        capacities.select(
            "run_id", *named(quantity="'capacity'", item="asset", value="p_nom_opt_mw")
        ),
        costs.select("run_id", *named(quantity="'cost'", value="total_eur")),
    )
    signed_runs = reruns.withColumnRenamed("run_id", "rerun_id").selectExpr(
        "*", "stack(2, 1, rerun_id, -1, previous_run_id) AS (sign, run_id)"
    )
    diff_filters = {
        "max_capacity_diff_mw": "quantity = 'capacity'",
        "max_dispatch_diff_mw": "quantity = 'dispatch'",
        "max_price_diff": "quantity = 'price' AND readings = 2",
    }
    return (
        salted_join(quantities, signed_runs, ["run_id"], spread_by=["timestep", "item"])
        .groupBy(
            "rerun_id", "previous_run_id", "quantity", "period", "timestep", "item"
        )
        .agg(*named(change=total("sign * value"), readings="count(value)"))
        .groupBy(*named(run_id="rerun_id"), "previous_run_id")
        .agg(
            *named(
                **{
                    name: f"max(CASE WHEN {condition} THEN abs(change) END)"
                    for name, condition in diff_filters.items()
                },
                shed_diff_mwh=total(
                    "change", where="quantity = 'dispatch' AND item = 'load_shedding'"
                ),
                cost_diff_eur=total("change", where="quantity = 'cost'"),
            )
        )
        .selectExpr(
            "*", f"greatest({', '.join(diff_filters)}) <= {EPSILON_MW} AS agrees"
        )
    )


def audit_pairs(
    pairs: DataFrame, runs: DataFrame, capacities: DataFrame, balance: DataFrame
) -> DataFrame:
    """Report input differences between each forced run and its parent, and flag whether they are `comparable`.

    The asset and hourly rows of both runs are keyed by pair and then aggregated. This avoids skew: a parent with
    many forced runs is never processed by a single task.
    """
    settings = runs.selectExpr(
        "run_id", *(f"{expr} AS {name}" for name, expr in _SETTINGS.items())
    )
    changed_settings_sql = ", ".join(
        f"if(min({name}) <=> max({name}), NULL, '{name}')" for name in _SETTINGS
    )
    setting_diffs = (
        join_pair_results(pairs, settings)
        .groupBy("run_id", "extra_mw")
        .agg(*named(changed_settings=f"array_compact(array({changed_settings_sql}))"))
    )
    attributes_sql = f"struct({', '.join(_ASSET_ATTRIBUTES)})"
    added_mw_sql = "CASE WHEN count_if(asset = forced_asset) = 2 THEN sum(if(is_parent, -p_nom_opt_mw, p_nom_opt_mw)) END"
    asset_diffs = (
        join_pair_results(
            pairs.join(
                runs.selectExpr("run_id", "forced.asset AS forced_asset"), "run_id"
            ),
            capacities,
        )
        .groupBy(*ASSET_KEYS)
        .agg(
            *named(
                changed=f"count(*) != 2 OR min({attributes_sql}) != max({attributes_sql})",
                added_mw=added_mw_sql,
            )
        )
        .groupBy("run_id")
        .agg(*named(changed_assets="count_if(changed)", added_mw="max(added_mw)"))
    )
    gap_hours_sql = f"count_if(sides = 2 AND gap_mw > {BALANCE_TOLERANCE_MW})"
    hourly_diffs = (
        join_pair_results(pairs, balance.select(*BUS_HOUR_KEYS, "supply"))
        .groupBy(*BUS_HOUR_KEYS)
        .agg(*named(sides="count(*)", gap_mw="max(supply) - min(supply)"))
        .groupBy("run_id")
        .agg(
            *named(
                unmatched_hours="count_if(sides = 1)", demand_gap_hours=gap_hours_sql
            )
        )
    )
    diff_count_sql = (
        "size(changed_settings) + changed_assets + unmatched_hours + demand_gap_hours"
    )
    comparable_sql = f"({diff_count_sql} = 0 AND abs(added_mw - extra_mw) <= {EPSILON_MW}) IS TRUE AS comparable"
    return (
        setting_diffs.join(asset_diffs, "run_id")
        .join(hourly_diffs, "run_id")
        .selectExpr("* EXCEPT (extra_mw)", comparable_sql)
    )
