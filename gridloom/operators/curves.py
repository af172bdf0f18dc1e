"""Duration curves: the hourly values of a series or a whole ensemble, sorted in descending order."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridloom.conventions import IS_GAS, SERIES_KEYS
from gridloom.functions import named
from gridloom.operators.skew import with_running_count

PLOT_STEP_HOURS = 90


def rank_by_price(balance: DataFrame) -> DataFrame:
    """Add `hour_rank` by descending price, with null prices last."""
    return _add_hour_rank(balance, F.col("price"))


def rank_by_demand(balance: DataFrame) -> DataFrame:
    """Add `hour_rank` by descending demand, rounded to six decimals so that solver noise does not break ties."""
    return _add_hour_rank(balance, F.round("demand", 6))


def downsample_for_plotting(
    balance: DataFrame, capacities: DataFrame, step: int = PLOT_STEP_HOURS
) -> DataFrame:
    """Keep every `step`-th point of each price duration curve.

    Plotted prices are capped at the bus's highest gas marginal cost so that spikes do not flatten the chart.
    """
    max_gas_costs = (
        capacities.where(IS_GAS)
        .groupBy("run_id", "bus")
        .agg(*named(dearest_gas="max(marginal_cost)"))
    )
    return (
        rank_by_price(balance)
        .where((F.col("hour_rank") - 1) % step == 0)
        .join(max_gas_costs, ["run_id", "bus"], "left")
        .selectExpr(
            *SERIES_KEYS,
            "hour_rank",
            "timestep",
            "price",
            "greatest(dearest_gas, 1) AS cap",
            "if(price > cap, cap, price) AS shown_price",
            "coalesce(price > cap, false) AS capped",
        )
    )


def compute_price_exceedance(prices: DataFrame) -> DataFrame:
    """Compute the exact price at each whole percent of exceedance, over all runs and buses of a scenario and period.

    A scenario can be arbitrarily large, so rows are counted per distinct price and then ranked using range
    partitioning. Each distinct price spans a range of ranks and yields the percentages that fall within it.
    """
    group_keys = ["scenario", "period"]
    price_counts = (
        prices.where("price_eur_per_mwh IS NOT NULL")
        .groupBy(*group_keys, *named(price="price_eur_per_mwh"))
        .agg(*named(ties="count(*)"))
    )
    return (
        with_running_count(price_counts, group_keys, [F.desc("price")], "ties")
        .selectExpr(
            "*",
            "if(count_before = 0, 0, 100 * count_before DIV count_all + 1) AS first_pct",
            "100 * (count_before + ties) DIV count_all AS last_pct",
        )
        .where("first_pct <= last_pct")
        .withColumn(
            "exceedance_pct", F.expr("explode(sequence(int(first_pct), int(last_pct)))")
        )
        .selectExpr(*group_keys, "exceedance_pct", "price", "count_all AS hours")
    )


def _add_hour_rank(balance: DataFrame, sort_column: Column) -> DataFrame:
    rank_window = Window.partitionBy(*SERIES_KEYS).orderBy(
        sort_column.desc_nulls_last(), "timestep"
    )
    return balance.withColumn("hour_rank", F.row_number().over(rank_window))
