"""Merit-order clearing of fixed fleets. Each bus clears independently, with links and batteries idle.

An asset offers `firm_mw + wind_mw * wind_cf + solar_mw * solar_cf`, with only one of the three sizes set. This is
linear in the two hourly capacity factors, as is the sum of all cheaper offers. Cumulative sums are therefore computed
once per fleet, and clearing an hour needs only arithmetic, with no per-hour sorting of offers.

Prices are short-run marginal costs. Unlike capacity expansion prices, they do not recover capital costs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridloom.conventions import (
    BUS_HOUR_KEYS,
    EPSILON_MW,
    IS_ACTIVE,
    IS_SHEDDING,
    SCENARIO_YEAR_KEYS,
    SERIES_KEYS,
)
from gridloom.functions import formulas, named, total
from gridloom.functions.windows import earlier
from gridloom.operators.profiles import bus_inputs
from gridloom.operators.skew import FanOut

INSTALLED_MW = "greatest(p_nom_opt_mw, 0)"
OFFER_SIZES = {
    "firm_mw": f"if(carrier IN ('wind', 'solar'), 0, {INSTALLED_MW})",
    "wind_mw": f"if(carrier = 'wind', {INSTALLED_MW}, 0)",
    "solar_mw": f"if(carrier = 'solar', {INSTALLED_MW}, 0)",
}
MERIT_ORDER = ("marginal_cost", "asset")
WEATHER_COLUMNS = ("demand_mw", "wind_cf", "solar_cf")


def offered_mw_sql(size_suffix: str = "", factor_suffix: str = "") -> str:
    """Return SQL for the offered MW, using the size and capacity factor columns with the given suffixes."""
    return f"(firm_mw{size_suffix} + wind_mw{size_suffix} * wind_cf{factor_suffix} + solar_mw{size_suffix} * solar_cf{factor_suffix})"


def dispatched_mw_sql(demand_sql: str, cheaper_supply_sql: str, offer_sql: str) -> str:
    """Return SQL for the MW dispatched from an offer after all cheaper offers are exhausted."""
    return f"least(greatest({demand_sql} - {cheaper_supply_sql}, 0), {offer_sql})"


DISPATCH_MW = dispatched_mw_sql(
    "demand_mw", offered_mw_sql("_before"), offered_mw_sql()
)


def build_market_hours(
    series: DataFrame,
    demand: DataFrame,
    factors: DataFrame,
    together: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Return hourly demand and capacity factors per series, with nulls set to 0 and values clamped to valid ranges."""
    return bus_inputs(series, demand, factors, SERIES_KEYS, together).selectExpr(
        *BUS_HOUR_KEYS,
        "greatest(demand_mw, 0) AS demand_mw",
        "least(greatest(wind_cf, 0), 1) AS wind_cf",
        "least(greatest(solar_cf, 0), 1) AS solar_cf",
    )


def get_bus_assets(series: DataFrame, capacities: DataFrame) -> DataFrame:
    """Return all assets at the bus of each series, regardless of vintage."""
    return series.drop("demand_zones", "capacity_factor_zone").join(
        capacities.drop(*SCENARIO_YEAR_KEYS), ["run_id", "bus"]
    )


def get_active_assets(series: DataFrame, capacities: DataFrame) -> DataFrame:
    """Return the assets at the bus of each series that are active in its period."""
    return get_bus_assets(series, capacities).where(IS_ACTIVE)


def offers(assets: DataFrame) -> DataFrame:
    """Return the assets that participate in the market (all except batteries), with their three offer size columns."""
    return assets.where("carrier != 'battery'").withColumns(
        formulas(**OFFER_SIZES, sheds=IS_SHEDDING)
    )


def supply_curves(
    assets: DataFrame, keys: Sequence[str] = SERIES_KEYS, shedding_last: bool = False
) -> DataFrame:
    """Return each fleet's `offers` with their `merit_rank` and the cumulative sizes of all cheaper offers.

    Cost ties are broken by asset name. With `shedding_last`, plants rank ahead of load shedding at equal cost.
    """
    merit_window = Window.partitionBy(*keys).orderBy(
        *(("marginal_cost", "sheds", "asset") if shedding_last else MERIT_ORDER)
    )
    cumulative_sizes = {
        f"{size}_before": F.coalesce(
            F.sum(size).over(earlier(merit_window)), F.lit(0.0)
        )
        for size in OFFER_SIZES
    }
    return offers(assets).withColumns(
        {"merit_rank": F.row_number().over(merit_window), **cumulative_sizes}
    )


def compute_supply_totals(assets: DataFrame) -> DataFrame:
    """Sum the offer sizes, excluding load shedding, for each series that has at least one offer."""
    return (
        offers(assets)
        .groupBy(*SERIES_KEYS)
        .agg(*named(**{size: total(size, where="NOT sheds") for size in OFFER_SIZES}))
    )


def with_fleet(
    hours: DataFrame,
    fleet: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    how: str = "inner",
) -> DataFrame:
    """Join hours to their fleet's few rows with a sort-merge join, which can spill to disk at any input size."""
    return hours.join(fleet.hint("merge"), list(keys), how)


def dispatch(hours: DataFrame, curves: DataFrame, how: str = "inner") -> DataFrame:
    """Return one row per hour and offering asset, with its `offer_mw` and `dispatch_mw`."""
    return _with_dispatch(with_fleet(hours, curves, how=how))


def build_dispatch_table(hours: DataFrame, curves: DataFrame) -> FanOut:
    """Return `dispatch` as a deferred fan-out, so the store generates the rows inside its write tasks."""
    return FanOut(hours, curves, SERIES_KEYS, _with_dispatch)


def clear(hours: DataFrame, curves: DataFrame, how: str = "inner") -> DataFrame:
    """Compute each hour's `price`, the `marginal_rank` that sets it, `reserve_mw`, `shed_mw` and `cost_eur`.

    The most expensive dispatched asset sets the price, so demand exactly at a supply curve step gets the lower price.
    If nothing is dispatched, the cheapest available offer sets it. With `how="left"`, hours without offers are kept.
    """

    def marginal_value_sql(column: str) -> str:
        dispatched, available = (
            f"CASE WHEN {mw} > {EPSILON_MW} THEN {column} END"
            for mw in ("dispatch_mw", "offer_mw")
        )
        return f"coalesce(max({dispatched}), min({available}))"

    return (
        dispatch(hours, curves, how)
        .groupBy(*BUS_HOUR_KEYS)
        .agg(
            *named(
                **{name: f"first({name})" for name in WEATHER_COLUMNS},
                price=marginal_value_sql("marginal_cost"),
                marginal_rank=marginal_value_sql("merit_rank"),
                reserve_mw=f"{total('offer_mw', where='NOT sheds')} - first(demand_mw)",
                shed_mw=total("dispatch_mw", where="sheds"),
                cost_eur=total("dispatch_mw * marginal_cost"),
            )
        )
    )


def with_marginal_asset(cleared: DataFrame, curves: DataFrame) -> DataFrame:
    """Add the price-setting asset's name. Aggregating this string in `clear` would force sort-based aggregation."""
    asset_names = curves.groupBy(*SERIES_KEYS).agg(
        *named(assets="array_sort(collect_list(struct(merit_rank, asset))).asset")
    )
    return (
        with_fleet(cleared, asset_names)
        .withColumn("marginal_asset", F.expr("assets[marginal_rank - 1]"))
        .drop("assets")
    )


def prices(cleared: DataFrame) -> DataFrame:
    """Select the prices of cleared hours using the result table's column names."""
    return cleared.selectExpr(*BUS_HOUR_KEYS, "price AS price_eur_per_mwh")


def summarize(cleared: DataFrame) -> DataFrame:
    """Aggregate the cleared hours of each series, without weighting or annualizing."""
    return cleared.groupBy(*SERIES_KEYS).agg(
        *named(
            hours="count(*)",
            demand_mwh="sum(demand_mw)",
            shed_mwh="sum(shed_mw)",
            lole_hours=f"count_if(shed_mw > {EPSILON_MW})",
            variable_cost_eur="sum(cost_eur)",
            mean_price="avg(price)",
        )
    )


def _with_dispatch(hourly_offers: DataFrame) -> DataFrame:
    return hourly_offers.withColumns(
        formulas(offer_mw=offered_mw_sql(), dispatch_mw=DISPATCH_MW)
    )
