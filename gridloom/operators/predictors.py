"""Bus-hour features available before the solver runs: fleet, demand, weather and calendar.

The standalone merit order of each bus explains most of a price or a shortage, so its results are the main
predictors. The effects of links and batteries are left for the model to learn.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridloom.conventions import BUS_HOUR_KEYS, RUN_HOUR_KEYS, SERIES_KEYS
from gridloom.functions import formulas, named, total
from gridloom.functions.windows import so_far, whole
from gridloom.operators import market, reports
from gridloom.operators.profiles import bus_inputs
from gridloom.operators.runs import latest, explode_run_series
from gridloom.operators.skew import salted_join
from gridloom.workspace import materialize

PRICE_CAP = 300

# Far below any real value, so that a tree can separate rows with a missing predictor from the others.
_MISSING_SENTINEL = -1000.0
# Lookback window within which a shortage is assumed to have drained the batteries.
_RECENT_HOURS = 12

# Sizes are normalized by the series' mean demand, so that the model generalizes across small and large buses.
_SIZE_FEATURES = {
    "margin": "margin_mw",
    "margin_with_imports": "margin_mw + import_mw",
    "margin_with_battery": "margin_mw + battery_mw",
    "margin_with_both": "margin_mw + import_mw + battery_mw",
    "margin_with_charge_left": "margin_mw + import_mw + least(battery_mw, greatest(battery_mwh - recent_gap_mwh, 0))",
    "recent_gap": "recent_gap_mwh",
    "renewable_surplus": "renewable_mw - demand_mw",
    "link_share": "link_mw",
}
PREDICTORS = {
    "hour": "hour(timestep)",
    "month": "month(timestep)",
    "price_alone": "price_alone",
    "price_importing": "price_importing",
    "price_exporting": "price_exporting",
    "price_nearby": "price_nearby",
    "price_coupled": "least(greatest(price_nearby, price_importing), price_exporting)",
    **{
        name: f"try_divide({mw}, mean_demand_mw)" for name, mw in _SIZE_FEATURES.items()
    },
}


@dataclass(frozen=True)
class PredictorSources:
    """Input tables that predictors may be derived from. Prices and dispatch are excluded."""

    runs: DataFrame
    capacities: DataFrame
    demand: DataFrame
    factors: DataFrame


def with_predictors(examples: DataFrame, sources: PredictorSources) -> DataFrame:
    """Add the `PREDICTORS` columns to each example, filling nulls and unmatched hours with a sentinel value."""
    return examples.join(build_predictors(sources), list(BUS_HOUR_KEYS), "left").fillna(
        _MISSING_SENTINEL, list(PREDICTORS)
    )


def build_predictors(sources: PredictorSources) -> DataFrame:
    """Compute the `PREDICTORS` for every bus-hour that has profiles and a fleet, whether or not it was solved.

    Values are rounded so that Spark's floating-point summation order cannot change a tree split.
    """
    lookback_window = (
        Window.partitionBy(*SERIES_KEYS)
        .orderBy("timestep")
        .rowsBetween(-_RECENT_HOURS, -1)
    )
    hour_window = Window.partitionBy(*RUN_HOUR_KEYS)
    rounded = {
        name: f"coalesce(rint(({sql}) * 10000) / 10000, {_MISSING_SENTINEL}D)"
        for name, sql in PREDICTORS.items()
    }
    return (
        _compute_standalone_features(sources)
        .withColumn(
            "recent_gap_mwh",
            F.coalesce(
                F.expr("sum(greatest(-margin_mw, 0))").over(lookback_window), F.lit(0)
            ),
        )
        .withColumns(
            {
                "price_nearby": F.avg("price_alone").over(hour_window),
                "run_margin_mw": F.sum("margin_mw").over(hour_window),
            }
        )
        .withColumns(
            formulas(import_mw="least(link_mw, greatest(run_margin_mw - margin_mw, 0))")
        )
        .select(*BUS_HOUR_KEYS, *named(**rounded))
    )


def _compute_standalone_features(sources: PredictorSources) -> DataFrame:
    """Compute each bus's margin and price in isolation, and its prices at full import and full export capacity."""

    def price_sql(demand: str) -> str:
        is_dispatched = (
            f"merit_rank = 1 OR {market.offered_mw_sql('_before')} < {demand}"
        )
        return (
            f"least(max(CASE WHEN {is_dispatched} THEN marginal_cost END), {PRICE_CAP})"
        )

    series = _resolve_series(sources.runs)
    bus_hour_cols = (
        "demand_mw",
        "mean_demand_mw",
        "link_mw",
        "battery_mw",
        "battery_mwh",
    )
    return (
        market.dispatch(
            _forward_fill_hours(series, sources),
            market.supply_curves(_build_fleets(series, sources)),
        )
        .groupBy(*BUS_HOUR_KEYS)
        .agg(
            *named(
                **{name: f"first({name})" for name in bus_hour_cols},
                margin_mw=f"{total('offer_mw', where='NOT sheds')} - first(demand_mw)",
                renewable_mw="sum(offer_mw - firm_mw)",
                price_alone=price_sql("demand_mw"),
                price_importing=price_sql("demand_mw - link_mw"),
                price_exporting=price_sql("demand_mw + link_mw"),
            )
        )
    )


def _resolve_series(runs: DataFrame) -> DataFrame:
    """Return the series of all runs. Legacy runs without regions or periods fall back to their scenario's latest."""
    array_cols = ("regions", "period_weights")
    complete = runs.dropna(subset=array_cols).select(
        "scenario", "run_at", "run_id", F.struct(*array_cols).alias("usual")
    )
    defaults = latest(complete, per=["scenario"]).select("scenario", "usual")
    fill_exprs = formulas(
        **{name: f"coalesce({name}, usual.{name})" for name in array_cols}
    )
    runs = salted_join(
        runs, defaults, ["scenario"], spread_by=["run_id"], how="left"
    ).withColumns(fill_exprs)
    return materialize(explode_run_series(runs))


def _build_fleets(series: DataFrame, sources: PredictorSources) -> DataFrame:
    """Return the active assets, each with the link and battery capacity of its bus."""
    battery_mw = F.expr(f"if(carrier = 'battery', {market.INSTALLED_MW}, 0)")
    storage = {
        "battery_mw": battery_mw,
        "battery_mwh": battery_mw * F.expr("greatest(max_hours, 0)"),
    }
    return (
        market.get_active_assets(series, sources.capacities)
        .join(reports.compute_link_capacities(sources.runs), ["run_id", "bus"], "left")
        .fillna({"link_mw": 0.0})
        .withColumns(
            {
                name: F.sum(size).over(Window.partitionBy(*SERIES_KEYS))
                for name, size in storage.items()
            }
        )
    )


def _forward_fill_hours(series: DataFrame, sources: PredictorSources) -> DataFrame:
    """Return hourly demand and weather, treating nulls as missing data and forward-filling them."""
    window = Window.partitionBy(*SERIES_KEYS).orderBy("timestep")
    series_aggs = {
        "zones": F.max("zones_with_value"),
        "mean_demand_mw": F.avg("demand_mw"),
    }
    last_known = {
        name: F.last(name, ignorenulls=True).over(so_far(window))
        for name in market.WEATHER_COLUMNS
    }
    return (
        bus_inputs(series, sources.demand, sources.factors, SERIES_KEYS)
        .withColumns(
            {name: agg.over(whole(window)) for name, agg in series_aggs.items()}
        )
        .withColumns(
            formulas(demand_mw="CASE WHEN zones_with_value = zones THEN demand_mw END")
        )
        .withColumns(
            {name: F.greatest(value, F.lit(0)) for name, value in last_known.items()}
        )
    )
