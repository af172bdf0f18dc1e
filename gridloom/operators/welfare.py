"""System cost and socio-economic welfare, and how a forced build changes them.

Periods are weighted by the number of years they represent, without discounting. Hours are not scaled to a full year.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridloom.conventions import (
    ASSET_KEYS,
    BUS_HOUR_KEYS,
    EPSILON_MW,
    IS_ACTIVE,
    IS_SHEDDING,
    RUN_HOUR_KEYS,
    RUN_PERIOD_KEYS,
    SERIES_KEYS,
)
from gridloom.functions import formulas, named, total
from gridloom.functions.finance import period_weight
from gridloom.functions.windows import so_far, whole
from gridloom.operators.balance import UNPIVOT_FLOWS_SQL
from gridloom.operators.runs import join_pair_results
from gridloom.operators.skew import broadcast_if_small, spread
from gridloom.operators.stacking import union_by_name

COMPONENTS = ("consumer_surplus", "producer_surplus", "congestion_rent")
TOLERANCE_EUR = 1e-6
TOLERANCE_MEUR = 1e-6

_HOURS_OF_DAY = range(24)
_CAPITAL_COST = total(
    "p_nom_opt_mw * capital_cost", where=f"{IS_ACTIVE} AND NOT {IS_SHEDDING}"
)


def compute_system_cost(
    runs: DataFrame, capacities: DataFrame, dispatch: DataFrame
) -> DataFrame:
    """Compute weighted capital, variable and shedding costs per run and period.

    Covers runs that have capacities, and periods that have a weight or dispatch. Dispatch is aggregated per asset
    before costs are joined, so only totals are shuffled.
    """
    operating_costs = (
        dispatch.groupBy(*ASSET_KEYS, "period")
        .agg(*named(mwh="sum(dispatch_mw)"))
        .join(capacities, list(ASSET_KEYS), "left")
        .selectExpr(*RUN_PERIOD_KEYS, "carrier", "mwh * marginal_cost AS eur")
    )
    annual_costs = {
        "capital_eur": _CAPITAL_COST,
        "variable_eur": "first(variable)",
        "shedding_eur": "first(shedding)",
    }
    return (
        union_by_name(
            operating_costs,
            runs.selectExpr("run_id", "explode(period_weights.period) AS period"),
        )
        .groupBy(*RUN_PERIOD_KEYS)
        .agg(
            *named(
                variable=total("eur", where=f"NOT {IS_SHEDDING}"),
                shedding=total("eur", where=IS_SHEDDING),
            )
        )
        .join(runs.select("run_id", "period_weights"), "run_id")
        .selectExpr(
            *RUN_PERIOD_KEYS, "variable", "shedding", f"{period_weight()} AS weight"
        )
        .join(capacities, "run_id")
        .groupBy(*RUN_PERIOD_KEYS, "weight")
        .agg(
            *named(**{name: f"weight * {cost}" for name, cost in annual_costs.items()})
        )
        .selectExpr("*", "capital_eur + variable_eur + shedding_eur AS total_eur")
    )


def compute_link_rents(
    runs: DataFrame, prices: DataFrame, flows: DataFrame
) -> DataFrame:
    """Compute weighted rent and hour counts per link, bus pair and period, for links between the run's regions."""
    deduplicated_links = "filter(interconnectors, (link, n) -> array_position(interconnectors.name, link.name) = n + 1)"
    ratings = runs.selectExpr("run_id", f"inline({deduplicated_links})").selectExpr(
        "run_id", "name AS link", "capacity_mw"
    )
    price_by_bus = "map_from_entries(collect_list(struct(bus, price_eur_per_mwh)))"
    hourly_prices = (
        spread(prices, *RUN_HOUR_KEYS)
        .groupBy(*RUN_HOUR_KEYS)
        .agg(*named(price_at=price_by_bus))
    )
    rent = "flow_bus0_to_bus1_mw * (price_at[bus1] - price_at[bus0])"
    return (
        flows.join(broadcast_if_small(ratings), ["run_id", "link"], "left")
        .transform(spread, *RUN_HOUR_KEYS)
        .join(hourly_prices.hint("merge"), list(RUN_HOUR_KEYS), "left")
        .groupBy(*RUN_PERIOD_KEYS, "link", "bus0", "bus1")
        .agg(
            *named(
                priced_hours=f"count({rent})",
                unweighted_eur=total(rent),
                adverse_hours=f"count_if({rent} < -{TOLERANCE_EUR})",
                full_hours=f"count_if(abs(flow_bus0_to_bus1_mw) >= capacity_mw - {EPSILON_MW})",
            )
        )
        .join(runs.select("run_id", "regions", "period_weights"), "run_id")
        .where(
            "array_contains(regions.bus, bus0) AND array_contains(regions.bus, bus1)"
        )
        .selectExpr("*", f"unweighted_eur * {period_weight()} AS rent_eur")
    )


def compute_congestion_rents(
    runs: DataFrame, prices: DataFrame, flows: DataFrame
) -> DataFrame:
    """Compute congestion rent per run, link and period, with counts of priced, adverse-flow and full-capacity hours."""
    aggs = {
        name: f"sum({name})"
        for name in ("priced_hours", "rent_eur", "adverse_hours", "full_hours")
    }
    return (
        compute_link_rents(runs, prices, flows)
        .groupBy("run_id", "link", "period")
        .agg(*named(**aggs))
    )


def compute_components(
    runs: DataFrame,
    capacities: DataFrame,
    dispatch: DataFrame,
    prices: DataFrame,
    flows: DataFrame,
) -> DataFrame:
    """Compute consumer surplus, producer surplus and congestion rent per run, region and period.

    Demand is fixed, so consumer surplus is known only up to a constant and is reported as negated consumer payments.
    With complete data, the three components summed over all regions equal the negated system cost.
    """
    regions = runs.selectExpr("run_id", "period_weights", "explode(regions.bus) AS bus")
    rents = compute_link_rents(runs, prices, flows)
    dfs = [
        regions.selectExpr("run_id", "bus", "explode(period_weights.period) AS period"),
        _compute_surplus(capacities, dispatch, prices, flows),
        rents.selectExpr(
            *RUN_PERIOD_KEYS,
            "explode(array(bus0, bus1)) AS bus",
            "rent_eur / 2 AS rent",
        ),
    ]
    return (
        union_by_name(*dfs)
        .groupBy(*SERIES_KEYS)
        .agg(
            *named(
                **{name: total(name) for name in ("paid", "margin", "rent")},
                only_rent="count(rent) = count(*)",
            )
        )
        .where("NOT only_rent")
        .join(regions, ["run_id", "bus"])
        .selectExpr(
            *SERIES_KEYS, "paid", "margin", "rent", f"{period_weight()} AS weight"
        )
        .join(capacities, ["run_id", "bus"], "left")
        .groupBy(*SERIES_KEYS)
        .agg(
            *named(
                consumer_surplus_eur="first(weight) * first(paid)",
                producer_surplus_eur=f"first(weight) * (first(margin) - {_CAPITAL_COST})",
                congestion_rent_eur="first(rent)",
            )
        )
    )


def compute_effects(pairs: DataFrame, welfare: DataFrame) -> DataFrame:
    """Compute forced-minus-parent deltas of `compute_components` in MEUR.

    Results are grouped by the parent's regions and by period, with totals at each aggregation `level`.
    """
    pair_keys = ["run_id", "parent_run_id"]
    deltas = {
        f"{name}_meur": f"sum(if(is_parent, -{name}_eur, {name}_eur)) / 1e6"
        for name in COMPONENTS
    }
    return (
        join_pair_results(pairs, welfare)
        .repartition("run_id")
        .withColumn(
            "parent_has_bus",
            F.bool_or("is_parent").over(Window.partitionBy("run_id", "bus")),
        )
        .where("parent_has_bus")
        .groupingSets(
            [
                [*pair_keys, "bus", "period"],
                [*pair_keys, "bus"],
                [*pair_keys, "period"],
                pair_keys,
            ],
            *pair_keys,
            "bus",
            "period",
        )
        .agg(*named(**deltas))
        .selectExpr(
            "run_id",
            "if(bus IS NULL, if(period IS NULL, 'all', 'period'), if(period IS NULL, 'bus', 'detail')) AS level",
            "coalesce(bus, 'Total') AS bus",
            "coalesce(period, 0) AS period",
            "parent_run_id",
            *deltas,
            f"{' + '.join(deltas)} AS sew_meur",
        )
    )


def stack_gains_and_losses(effects: DataFrame) -> DataFrame:
    """Stack the detail rows of `compute_effects` into bars per forced run and period: gains up, losses down."""
    structs = ", ".join(
        f"named_struct('component', '{name}', 'meur', {name}_meur)"
        for name in COMPONENTS
    )
    stack_window = Window.partitionBy(*RUN_PERIOD_KEYS, "is_loss").orderBy(
        "bus", "layer"
    )
    return (
        effects.where("level = 'detail'")
        .selectExpr(
            *RUN_PERIOD_KEYS, "bus", f"posexplode(array({structs})) AS (layer, change)"
        )
        .selectExpr("*", "change.*", f"change.meur < -{TOLERANCE_MEUR} AS is_loss")
        .withColumn("top_meur", F.sum("meur").over(so_far(stack_window)))
        .withColumn("side_meur", F.sum("meur").over(whole(stack_window)))
        .selectExpr(
            *RUN_PERIOD_KEYS,
            "bus",
            "component",
            "meur",
            "top_meur - meur AS base_meur",
            "top_meur",
            "side_meur",
        )
    )


def compute_cost_effects(pairs: DataFrame, costs: DataFrame) -> DataFrame:
    """Compute the welfare effect of each forced build as the negated change in `compute_system_cost` results.

    Forcing a build cannot improve a true optimum, so a gain flags the pair as `suspect`.
    """
    cost_columns = {
        "capex": "capital_eur",
        "opex": "variable_eur",
        "shedding": "shedding_eur",
    }
    deltas = {
        f"delta_{name}_meur": f"sum(if(is_parent, -{cost}, {cost})) / 1e6"
        for name, cost in cost_columns.items()
    }
    return (
        join_pair_results(pairs, costs)
        .groupBy("run_id", "parent_run_id", "extra_mw")
        .agg(*named(**deltas, years=total("weight", where="NOT is_parent")))
        .selectExpr(
            "run_id",
            "parent_run_id",
            *deltas,
            f"0 - ({' + '.join(deltas)}) AS sew_meur",
            "try_divide(sew_meur, years) AS sew_meur_per_year",
            "try_divide(sew_meur, extra_mw) AS sew_meur_per_mw",
            f"sew_meur > {TOLERANCE_MEUR} AS suspect",
        )
    )


def _compute_surplus(
    capacities: DataFrame, dispatch: DataFrame, prices: DataFrame, flows: DataFrame
) -> DataFrame:
    """Compute negated consumer payments (`paid`) and producer `margin` for each asset of a series and its imports.

    Output is matched to prices in daily arrays and costs are joined to the totals, so hourly rows are never shuffled.
    """
    imports = flows.selectExpr(*RUN_HOUR_KEYS, UNPIVOT_FLOWS_SQL).withColumnRenamed(
        "import_mw", "mw"
    )
    supply = union_by_name(
        dispatch.selectExpr(*BUS_HOUR_KEYS, "asset", "dispatch_mw AS mw"), imports
    )
    daily_arrays = union_by_name(
        _collect_daily_arrays(supply, [*SERIES_KEYS, "asset"], "sum", "mw"),
        _collect_daily_arrays(
            prices.selectExpr(*BUS_HOUR_KEYS, "price_eur_per_mwh AS price"),
            SERIES_KEYS,
            "max",
            "price",
        ),
    )
    daily_aggs = formulas(
        price="first(price, true)",
        dispatched="bit_or(CASE WHEN asset IS NOT NULL THEN hours END)",
    )
    volume_terms = [
        f"if(getbit(dispatched, {h}) = 1 AND price[{h}] IS NOT NULL, coalesce(mw[{h}], 0), 0)"
        for h in _HOURS_OF_DAY
    ]
    revenue_terms = [
        f"{mw} * coalesce(price[{h}], 0)" for h, mw in zip(_HOURS_OF_DAY, volume_terms)
    ]
    return (
        spread(daily_arrays, *SERIES_KEYS)
        .withColumns(
            {
                name: agg.over(Window.partitionBy(*SERIES_KEYS, "day"))
                for name, agg in daily_aggs.items()
            }
        )
        .where("dispatched IS NOT NULL")
        .groupBy(*SERIES_KEYS, "asset")
        .agg(
            *named(
                mwh=f"sum({' + '.join(volume_terms)})",
                revenue=f"sum({' + '.join(revenue_terms)})",
            )
        )
        .join(
            capacities.select(*ASSET_KEYS, "marginal_cost").hint("merge"),
            list(ASSET_KEYS),
            "left",
        )
        .selectExpr(
            *SERIES_KEYS, "-revenue AS paid", "revenue - mwh * marginal_cost AS margin"
        )
    )


def _collect_daily_arrays(
    hourly: DataFrame, keys: Sequence[str], agg_func: str, value_column: str
) -> DataFrame:
    """Aggregate to one row per key and `day`, with `value_column` as an array indexed by hour.

    `hours` is a bitmask of the hours that have a row. `day` retains the minutes of its timesteps, so timestamps that
    are not on the hour are grouped separately.
    """
    hourly_aggs = ", ".join(
        f"{agg_func}({value_column}) FILTER (WHERE hour = {h})" for h in _HOURS_OF_DAY
    )
    return (
        hourly.withColumns(formulas(hour="coalesce(hour(timestep), 0)"))
        .groupBy(*keys, *named(day="timestep - make_dt_interval(0, hour)"))
        .agg(
            *named(
                hours="bit_or(shiftleft(1, hour))",
                **{value_column: f"array({hourly_aggs})"},
            )
        )
    )
