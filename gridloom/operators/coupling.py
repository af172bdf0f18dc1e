"""Joint market clearing of two linked regions, `a` (the first) and `b`.

Both regions are first cleared as one pool. The implied flow is capped at what the exporter can supply without
shedding load, and then at the link capacity. Each bus is then cleared separately, with its demand adjusted by that
flow. The first cap does not affect cost, but without it a region could shed its own load in order to export.

All joins and aggregations are keyed by run and period, so hourly input already partitioned that way is not shuffled.
`linked_hours` processes each group's hours and offers as arrays, so tasks hold no per-hour aggregation state.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridloom import schemas
from gridloom.conventions import (
    EPSILON_MW,
    RUN_HOUR_KEYS,
    RUN_PERIOD_KEYS,
    SCENARIO_YEAR_KEYS,
    SERIES_KEYS,
)
from gridloom.functions import array_total, formulas, named
from gridloom.functions.windows import earlier
from gridloom.operators import linked_hours, market
from gridloom.operators.market import (
    OFFER_SIZES,
    WEATHER_COLUMNS,
    offered_mw_sql,
    dispatched_mw_sql,
)
from gridloom.operators.runs import filter_results_by_runs, explode_run_series
from gridloom.operators.skew import (
    FanOut,
    broadcast_if_small,
    fan_out_join,
    repartition_by_size,
)

SIDES = ("a", "b")

_LINK_CONNECTS_BUSES = """link.capacity_mw > 0 AND (
    link.bus0 = bus_a AND link.bus1 = bus_b OR link.bus0 = bus_b AND link.bus1 = bus_a
)"""
_CONNECTING_LINKS = f"filter(interconnectors, link -> {_LINK_CONNECTS_BUSES})"
_OWN_OFFER = f"if(at_a, {offered_mw_sql('', '_a')}, {offered_mw_sql('', '_b')})"
_CHEAPER_OFFERS_MW = {
    side: offered_mw_sql(f"_before_{side}", f"_{side}") for side in SIDES
}
_PAIRED_WEATHER_COLUMNS = tuple(
    f"{name}_{side}" for side in SIDES for name in WEATHER_COLUMNS
)
_SIZE_COLUMNS = tuple(
    f"{size}{suffix}"
    for size in OFFER_SIZES
    for suffix in ("", "_before_a", "_before_b")
)
_RESULT_COLUMNS = (
    "price_a",
    "price_b",
    "shed_a_mw",
    "shed_b_mw",
    "cost_eur",
    "cost_a_eur",
    "cost_b_eur",
)
_DISPATCH_MW = dispatched_mw_sql(
    "if(at_a, demand_mw_a + flow_mw, demand_mw_b - flow_mw)",
    f"if(at_a, {_CHEAPER_OFFERS_MW['a']}, {_CHEAPER_OFFERS_MW['b']})",
    _OWN_OFFER,
)


def get_two_region_runs(runs: DataFrame) -> DataFrame:
    """Return the runs with exactly two regions, adding `bus_a`, `bus_b` and the link capacity `link_mw`."""
    return (
        runs.where("size(regions) = 2")
        .withColumns(formulas(bus_a="get(regions, 0).bus", bus_b="get(regions, 1).bus"))
        .withColumn("link_mw", F.expr(array_total(f"{_CONNECTING_LINKS}.capacity_mw")))
    )


def build_pooled_curves(pairs: DataFrame, capacities: DataFrame) -> DataFrame:
    """Combine both buses' offers into one merit order, with the cumulative size of cheaper offers at each bus."""
    assets = market.get_active_assets(
        explode_run_series(pairs, "bus_a", "link_mw"), capacities
    )
    preceding_window = earlier(
        Window.partitionBy(*RUN_PERIOD_KEYS).orderBy(*market.MERIT_ORDER)
    )
    cumulative_sizes = {
        f"{size}_before_{side}": F.coalesce(
            F.expr(f"sum(if({condition}, {size}, 0))").over(preceding_window),
            F.lit(0.0),
        )
        for side, condition in zip(SIDES, ("at_a", "NOT at_a"))
        for size in OFFER_SIZES
    }
    return (
        market.offers(assets)
        .withColumn("at_a", F.expr("bus = bus_a"))
        .withColumns(cumulative_sizes)
    )


def build_paired_hours(
    pairs: DataFrame, demand: DataFrame, factors: DataFrame
) -> DataFrame:
    """Pivot demand and capacity factors into per-side columns, keeping only hours present for both buses."""
    sides = explode_run_series(pairs, "bus_a").withColumn(
        "bus", F.expr("if(bus = bus_a, 'a', 'b')")
    )
    columns = {
        f"{name}_{side}": f"max(CASE WHEN bus = '{side}' THEN {name} END)"
        for side in SIDES
        for name in WEATHER_COLUMNS
    }
    return (
        market.build_market_hours(sides, demand, factors, together=RUN_PERIOD_KEYS)
        .groupBy(*RUN_HOUR_KEYS)
        .agg(*named(**columns))
        .where("demand_mw_a IS NOT NULL AND demand_mw_b IS NOT NULL")
    )


def map_hours_to_variants(variants: DataFrame, hours: DataFrame) -> DataFrame:
    """Copy the `build_paired_hours` rows of each variant's `source_run_id` to the variant's own `run_id`."""
    source_hours = hours.withColumnRenamed("run_id", "source_run_id")
    variant_hours = fan_out_join(
        variants.select("run_id", "source_run_id"),
        source_hours,
        ["source_run_id"],
        ["run_id"],
    )
    return repartition_by_size(variant_hours.drop("source_run_id"), *RUN_PERIOD_KEYS)


def couple(
    hours: DataFrame, curves: DataFrame, link_pcts: Sequence[int] = (100,)
) -> DataFrame:
    """Compute hourly flow from `a` to `b`, congestion, prices, shedding and cost for each link capacity percentage.

    The pool does not depend on the link, so it is cleared once for all percentages.
    """
    columns = {
        "timestep": dict(hours.dtypes)["timestep"],
        "link_pct": _infer_percent_type(link_pcts),
        **dict.fromkeys((*_PAIRED_WEATHER_COLUMNS, "link_mw", "flow_mw"), "double"),
        "congested": "boolean",
        **dict.fromkeys(_RESULT_COLUMNS, "double"),
    }
    return _apply_per_group(
        hours, curves, RUN_PERIOD_KEYS, linked_hours.coupled, columns, list(link_pcts)
    )


def compute_relaxed_costs(
    hours: DataFrame, curves: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute two costs per run and period: as one pool, and with each bus importing the full link capacity for free.

    Curves are matched to hours on `keys`, which include the period, so many runs can share one copy of the hours.
    """
    return _apply_per_group(
        hours,
        curves,
        keys,
        linked_hours.relaxed_costs,
        {"pooled_eur": "double", "apart_eur": "double"},
    )


def dispatch(coupled: DataFrame, curves: DataFrame) -> DataFrame:
    """Compute each asset's `dispatch_mw` for hours whose `flow_mw` is already known."""
    return build_dispatch_table(coupled, curves).rows()


def build_dispatch_table(coupled: DataFrame, curves: DataFrame) -> FanOut:
    """Return the `dispatch` rows as a deferred `FanOut`, which a store expands inside its write tasks."""
    dispatch_columns = formulas(dispatch_mw=_DISPATCH_MW)
    return FanOut(
        coupled,
        curves.drop("link_mw"),
        RUN_PERIOD_KEYS,
        lambda offers: offers.withColumns(dispatch_columns),
    )


def unpivot_bus_prices(coupled: DataFrame, pairs: DataFrame) -> DataFrame:
    """Unpivot the two prices of each coupled hour into one row per bus."""
    buses = broadcast_if_small(
        pairs.select("run_id", *SCENARIO_YEAR_KEYS, "bus_a", "bus_b")
    )
    unpivot_sql = "stack(2, bus_a, price_a, bus_b, price_b) AS (bus, price_eur_per_mwh)"
    return coupled.join(buses, "run_id").selectExpr(
        *RUN_HOUR_KEYS, *SCENARIO_YEAR_KEYS, unpivot_sql
    )


def allocate_link_flows(coupled: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return one flow row per coupled hour and interconnector, splitting the flow across parallel links by capacity."""
    shares = pairs.selectExpr("*", "explode(interconnectors) AS link").selectExpr(
        "run_id",
        *SCENARIO_YEAR_KEYS,
        f"if({_LINK_CONNECTS_BUSES}, if(link.bus0 = bus_a, 1, -1) * try_divide(link.capacity_mw, link_mw), 0) AS share",
        "link.bus0",
        "link.bus1",
        "link.name AS link",
    )
    hourly_shares = coupled.join(broadcast_if_small(shares), "run_id")
    return hourly_shares.withColumns(formulas(flow_bus0_to_bus1_mw="flow_mw * share"))


def result_tables(
    pairs: DataFrame, fleets: DataFrame, curves: DataFrame, coupled: DataFrame
) -> dict[str, DataFrame | FanOut]:
    """Return the capacities, dispatch, prices and flows of the coupled runs in `pairs`, keyed by table name."""
    tables = {
        "optimal_capacities": filter_results_by_runs(fleets, pairs),
        "hourly_dispatch": build_dispatch_table(
            coupled, filter_results_by_runs(curves, pairs)
        ),
        "hourly_prices": unpivot_bus_prices(coupled, pairs),
        "hourly_flows": allocate_link_flows(coupled, pairs),
    }
    return {
        name: table.transform(schemas.conform, schemas.RESULT_TABLES[name])
        for name, table in tables.items()
    }


def summarize(coupled: DataFrame, pairs: DataFrame) -> DataFrame:
    """Aggregate the coupled hours by bus and period. Totals are neither weighted nor annualized."""
    unpivot_sql = """stack(2,
        true, demand_mw_a, -flow_mw, shed_a_mw, cost_a_eur, price_a,
        false, demand_mw_b, flow_mw, shed_b_mw, cost_b_eur, price_b
    ) AS (at_a, demand_mw, import_mw, shed_mw, cost_eur, price)"""
    aggregations = {
        "hours": "count(*)",
        "demand_mwh": "sum(demand_mw)",
        "import_mwh": "sum(greatest(import_mw, 0))",
        "export_mwh": "sum(greatest(-import_mw, 0))",
        "congested_hours": "count_if(congested)",
        "shed_mwh": "sum(shed_mw)",
        "lole_hours": f"count_if(shed_mw > {EPSILON_MW})",
        "variable_cost_eur": "sum(cost_eur)",
        "mean_price": "avg(price)",
    }
    return (
        coupled.selectExpr(*RUN_PERIOD_KEYS, "congested", unpivot_sql)
        .groupBy(*RUN_PERIOD_KEYS, "at_a")
        .agg(*named(**aggregations))
        .join(pairs.select("run_id", "bus_a", "bus_b"), "run_id")
        .withColumns(formulas(bus="if(at_a, bus_a, bus_b)"))
        .select(*SERIES_KEYS, *aggregations)
    )


def value_links(
    hours: DataFrame, curves: DataFrame, link_pcts: Sequence[int]
) -> DataFrame:
    """Compute totals per run, period and link capacity percentage, with the cost saving relative to no link."""
    columns = {
        "link_pct": _infer_percent_type(link_pcts),
        "link_mw": "double",
        **dict.fromkeys(("congested_hours", "lole_hours"), "bigint"),
        **dict.fromkeys(("eens_mwh", "traded_mwh", "cost_eur", "saving_eur"), "double"),
    }
    return _apply_per_group(
        hours,
        curves,
        RUN_PERIOD_KEYS,
        linked_hours.link_values,
        columns,
        list(link_pcts),
    )


def _apply_per_group(
    hours: DataFrame,
    curves: DataFrame,
    keys: Sequence[str],
    func: Callable,
    columns: schemas.Schema,
    *args,
) -> DataFrame:
    """Cogroup hours and offers by `keys` and apply `func`, which must return the run, the period and `columns`."""
    schema = StructType.fromDDL(
        schemas.to_ddl({**dict(curves.select(*RUN_PERIOD_KEYS).dtypes), **columns})
    )
    arrow_schema = to_arrow_schema(schema)
    key_types = dict(curves.select(*keys).dtypes)

    def group_by_keys(df: DataFrame, *column_names: str):
        # Unlike a join, a cogroup does not coerce the keys of its two sides to a common type.
        cast_keys = (
            f"CAST({key} AS {dtype}) AS {key}" for key, dtype in key_types.items()
        )
        return df.selectExpr(
            *cast_keys, *(name for name in column_names if name not in keys)
        ).groupBy(*keys)

    grouped_offers = group_by_keys(
        curves, "run_id", "at_a", "sheds", "marginal_cost", "link_mw", *_SIZE_COLUMNS
    )
    cogrouped = group_by_keys(hours, "timestep", *_PAIRED_WEATHER_COLUMNS).cogroup(
        grouped_offers
    )
    return cogrouped.applyInArrow(
        lambda hours_table, offers_table: func(
            hours_table, offers_table, arrow_schema, *args
        ),
        schema,
    )


def _infer_percent_type(link_pcts: Sequence[float]) -> str:
    return "double" if any(isinstance(pct, float) for pct in link_pcts) else "int"
