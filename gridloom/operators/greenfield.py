"""Greenfield capacity optimization for one bus and period, with a guaranteed optimality gap.

Given wind and solar capacities, the screening curve sizes every plant with a higher marginal cost exactly. So only
wind, solar and plants ahead of them in the merit order need a numerical search, which uses the ellipsoid method. Cost
is convex in their sizes, and the hourly prices at any point give a cutting plane that bounds it from below. Each cut
shrinks an ellipsoid containing all sizes that could still improve on the best cost by more than the gap, and the
search ends when it is empty. The ellipsoid summarizes all earlier cuts, so none need to be stored, and the iteration
count grows only quadratically with the number of searched plants.

Hours are partitioned by series once. The search, screening curve and final cost calculation reuse that partitioning.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridloom.conventions import HOURS_PER_YEAR, IS_SHEDDING, SERIES_KEYS
from gridloom.errors import InputError
from gridloom.functions import formulas, named
from gridloom.functions.windows import earlier
from gridloom.operators import market
from gridloom.operators.market import WEATHER_COLUMNS
from gridloom.operators.sizing import collect_asset_options, allocate_residual_load
from gridloom.operators.skew import spread
from gridloom.tasks import register_pickle_by_value
from gridloom.workspace import cached, materialize

register_pickle_by_value(__name__)

COST_GAP = 0.005

# Maps the sizes of the searched plants to the annual cost and its subgradient.
_CostFunction = Callable[[np.ndarray], tuple[float, np.ndarray]]


def optimize_sizes(
    hours: DataFrame, bus_assets: DataFrame, gap: float = COST_GAP
) -> DataFrame:
    """Optimize `size_mw` for each of the period's plants, with no capacity limits and unlimited load shedding.

    `annual_cost_eur` is the exact cost of these sizes under merit-order dispatch. It exceeds the optimum by at most
    the fraction `gap`.
    """
    if gap <= 0:
        raise InputError("the gap must be positive")
    options = materialize(_get_build_options(bus_assets))
    with cached(spread(hours, *SERIES_KEYS)) as hours:
        best_sizes = materialize(_search_sizes(hours, options, gap))
        searched = options.join(best_sizes, list(SERIES_KEYS)).withColumns(
            formulas(p_nom_opt_mw="coalesce(get(sizes, axis), 0)")
        )
        screened = allocate_residual_load(
            hours,
            market.compute_supply_totals(searched),
            collect_asset_options(options.where("screened")),
        )
        size_columns = formulas(p_nom_opt_mw="if(screened, size_mw, p_nom_opt_mw)")
        sized_assets = searched.join(
            screened.drop("carrier"), [*SERIES_KEYS, "asset"], "left"
        ).withColumns(size_columns)
        return materialize(_with_annual_cost(hours, materialize(sized_assets)))


def _get_build_options(bus_assets: DataFrame) -> DataFrame:
    """Return the build options and the cheapest shedding asset of each series that has load shedding.

    An option has a search `axis`, is `screened`, or is neither because another option dominates it on both costs.
    """
    is_plant = f"NOT {IS_SHEDDING} AND carrier != 'battery'"
    is_option = f"{is_plant} AND build_year = period AND capital_cost > 0 AND marginal_cost >= 0"
    series_window = Window.partitionBy(*SERIES_KEYS)
    cheapest_shedding = F.expr(
        f"min(CASE WHEN {IS_SHEDDING} THEN struct(marginal_cost, asset) END)"
    ).over(series_window)
    preceding_window = earlier(
        Window.partitionBy(*SERIES_KEYS, "kind").orderBy(
            "marginal_cost", "capital_cost", "asset"
        )
    )
    is_dominated = F.coalesce(
        F.min("capital_cost").over(preceding_window) <= F.col("capital_cost"),
        F.lit(False),
    )
    is_viable_renewable = (
        "kind != 'firm' AND NOT outdone AND marginal_cost < backstop.marginal_cost"
    )
    max_renewable_cost = F.expr(
        f"max(CASE WHEN {is_viable_renewable} THEN marginal_cost END)"
    ).over(series_window)
    is_searched = F.expr(
        f"coalesce({is_viable_renewable} OR NOT outdone AND marginal_cost < last_renewable, false)"
    )
    searched_running_count = F.count_if(is_searched).over(
        series_window.orderBy(*market.MERIT_ORDER)
    )
    return (
        bus_assets.withColumn("backstop", cheapest_shedding)
        .where(f"backstop IS NOT NULL AND (asset = backstop.asset OR {is_option})")
        .withColumns(
            formulas(
                kind="if(carrier IN ('wind', 'solar'), carrier, 'firm')",
                capital_cost=f"if({IS_SHEDDING}, 0, capital_cost)",
            )
        )
        .withColumn("outdone", is_dominated)
        .withColumn("last_renewable", max_renewable_cost)
        .withColumn("screened", ~is_searched & F.expr("kind = 'firm' AND NOT outdone"))
        .withColumn("axis", F.when(is_searched, searched_running_count.cast("int") - 1))
        .select(
            *SERIES_KEYS,
            "asset",
            "carrier",
            "kind",
            "capital_cost",
            "marginal_cost",
            "screened",
            "axis",
        )
    )


def _search_sizes(hours: DataFrame, options: DataFrame, gap: float) -> DataFrame:
    """Return the best `sizes` of each series, indexed by axis. Each row collects at most one year of hours."""

    @F.arrow_udf("array<double>")
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                [
                    _find_optimal_sizes(*_build_cost_function(series), gap)
                    for series in batch
                ],
                pa.list_(pa.float64()),
            )

    axes_sql = "collect_list(CASE WHEN axis IS NOT NULL THEN struct(axis, kind, capital_cost, marginal_cost) END)"
    screened_sql = (
        "collect_list(CASE WHEN screened THEN struct(capital_cost, marginal_cost) END)"
    )
    series_options = options.groupBy(*SERIES_KEYS).agg(
        *named(axes=f"sort_array({axes_sql})", screened=screened_sql)
    )
    series_hours = hours.groupBy(*SERIES_KEYS).agg(
        *named(hours=f"sort_array(collect_list(struct({', '.join(WEATHER_COLUMNS)})))")
    )
    sizes = search(F.struct("hours", "axes", "screened"))
    return market.with_fleet(series_hours, series_options).select(
        *SERIES_KEYS, sizes.alias("sizes")
    )


def _build_cost_function(series: pa.StructScalar) -> tuple[_CostFunction, np.ndarray]:
    """Return a series' cost as a function of the searched plants' sizes, along with their capital costs.

    If the searched plants cover an hour's demand, the marginal plant sets its price. The hour with the n-th largest
    residual load is priced at the screening curve's incremental cost of running for n hours instead of n - 1.
    """
    demand, wind, solar = (
        column.to_numpy() for column in series["hours"].values.flatten()
    )
    axes = series["axes"].as_py()
    annual_scale = HOURS_PER_YEAR / len(demand)
    factors_by_kind = {"firm": np.ones_like(demand), "wind": wind, "solar": solar}
    factors = np.array([factors_by_kind[axis["kind"]] for axis in axes])
    capital_costs, marginal_costs = (
        np.array([axis[field] for axis in axes])
        for field in ("capital_cost", "marginal_cost")
    )
    durations = np.arange(len(demand) + 1)
    cost_curves = [
        option["capital_cost"] / annual_scale + option["marginal_cost"] * durations
        for option in series["screened"].as_py()
    ]
    residual_prices = np.diff(np.min(cost_curves, axis=0))

    def evaluate_cost(sizes: np.ndarray) -> tuple[float, np.ndarray]:
        surplus = np.cumsum(sizes[:, None] * factors, axis=0) - demand
        deficit_indices = np.flatnonzero(surplus[-1] < 0)
        price = marginal_costs[(surplus[:-1] < 0).sum(axis=0)]
        price[deficit_indices[np.argsort(surplus[-1, deficit_indices])]] = (
            residual_prices[: len(deficit_indices)]
        )
        subgradient = capital_costs - annual_scale * (
            factors * np.maximum(price - marginal_costs[:, None], 0)
        ).sum(axis=1)
        return annual_scale * price @ demand + subgradient @ sizes, subgradient

    return evaluate_cost, capital_costs


def _find_optimal_sizes(
    cost_fn: _CostFunction, capital_costs: np.ndarray, gap: float
) -> np.ndarray:
    """Minimize `cost_fn` with the ellipsoid method. The initial zero-capacity cost bounds the investment in any plant."""
    num_axes = len(capital_costs)
    best_sizes = np.zeros_like(capital_costs)
    best_cost = cost_fn(best_sizes)[0] if num_axes else 0
    centre = best_cost / capital_costs / 2
    shape = np.diag(centre * math.sqrt(num_axes))
    while best_cost > 0:
        sizes = np.maximum(centre, 0)
        cost, subgradient = cost_fn(sizes)
        if cost < best_cost:
            best_sizes, best_cost = sizes, cost
        # A better solution must satisfy the objective cut and the non-negativity cuts. Apply the deepest one.
        normals = np.vstack([subgradient @ shape, -shape])
        violations = np.append(
            cost + subgradient @ (centre - sizes) - best_cost / (1 + gap), -centre
        )
        norms = np.linalg.norm(normals, axis=1)
        if not (violations < norms).all():
            break
        cut_index = np.argmax(violations / norms)
        depth = violations[cut_index] / norms[cut_index]
        direction = normals[cut_index] / norms[cut_index]
        parallel_scale = num_axes * (1 - depth) / (num_axes + 1)
        orthogonal_scale = num_axes * math.sqrt(
            (1 - depth**2) / max(num_axes**2 - 1, 1)
        )
        centre = centre - shape @ direction * (1 - parallel_scale)
        shape = orthogonal_scale * shape + (
            parallel_scale - orthogonal_scale
        ) * np.outer(shape @ direction, direction)
    return best_sizes


def _with_annual_cost(hours: DataFrame, sized_assets: DataFrame) -> DataFrame:
    annual_cost_sql = f"first(p_nom_opt_mw * capital_cost) + avg(dispatch_mw * marginal_cost) * {HOURS_PER_YEAR}"
    return (
        market.dispatch(hours, market.supply_curves(sized_assets))
        .groupBy(*SERIES_KEYS, "asset", "sheds")
        .agg(*named(size_mw="first(p_nom_opt_mw)", annual_cost_eur=annual_cost_sql))
        .withColumn(
            "annual_cost_eur",
            F.sum("annual_cost_eur").over(Window.partitionBy(*SERIES_KEYS)),
        )
        .where("NOT sheds")
        .drop("sheds")
    )
