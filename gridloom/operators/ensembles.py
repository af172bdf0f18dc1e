"""Statistics across runs: over the weather years of a scenario, the scenarios of a weather year, or all runs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.conventions import (
    EPSILON_MW,
    IS_SHEDDING,
    SCENARIO_YEAR_KEYS,
    SERIES_KEYS,
)
from gridloom.functions import named, total
from gridloom.operators.skew import with_running_count, salted_join
from gridloom.workspace import materialize

OUTPUT_PERCENTS = (1, 10, 50, 90, 99)

# Quantile rank error is at most 1 / accuracy; the relative error of distinct counts is about 1.04 / sqrt(2 ** bits).
QUANTILE_ACCURACY = 1000
DISTINCT_SKETCH_BITS = 14

_MIX_CARRIERS = {
    "renewable_pct": ("wind", "solar"),
    "gas_pct": ("gas", "gas_turbine_cc"),
    "battery_pct": ("battery",),
    "shed_pct": ("load_shedding",),
}


def compare_scenarios(runs: DataFrame, system_totals: DataFrame) -> DataFrame:
    """Return each run's baseload price and energy mix, ranked by price within each weather year and period."""
    carrier_share_sql = "map_from_arrays(shares.carrier, shares.share_pct)['{}']".format
    mix_columns = {
        name: " + ".join(map(carrier_share_sql, carriers))
        for name, carriers in _MIX_CARRIERS.items()
    }
    group_keys = ["weather_year", "period"]
    price_level_sql = "coalesce(round(mean_price, 6), double('infinity'))"
    metrics = materialize(
        system_totals.join(runs.select("run_id", *SCENARIO_YEAR_KEYS), "run_id").select(
            *group_keys,
            "scenario",
            "run_id",
            *named(
                baseload_price="mean_price", **mix_columns, price_level=price_level_sql
            ),
        )
    )
    price_counts = with_running_count(
        metrics.groupBy(*group_keys, "price_level").count(),
        group_keys,
        ["price_level"],
        "count",
    )
    return salted_join(
        metrics, price_counts, [*group_keys, "price_level"], spread_by=["run_id"]
    ).selectExpr(
        *metrics.drop("price_level").columns,
        "CASE WHEN baseload_price IS NOT NULL THEN int(count_before + 1) END AS price_rank",
        "count_all AS scenarios",
    )


def compare_regional_mix(runs: DataFrame, totals: DataFrame) -> DataFrame:
    """Return the energy mix of each region in the given runs, with each share's deviation from the all-region mean.

    Regions are compared within a weather year and period. For a single-region run, `area` is the scenario name.
    """
    group_keys = ["weather_year", "period", "carrier"]
    area_sql = "if(size(regions) > 1, concat(scenario, ' / ', bus), scenario) AS area"
    region_columns = ("weather_year", "period", area_sql, "scenario", "bus", "run_id")
    mix = materialize(
        totals.join(runs, "run_id").selectExpr(*region_columns, "inline(shares)")
    )
    mean_shares = mix.groupBy(*group_keys).agg(*named(mean_pct="avg(share_pct)"))
    mix_with_means = salted_join(mix, mean_shares, group_keys, spread_by=["run_id"])
    return mix_with_means.selectExpr(
        *mix.columns, "share_pct - mean_pct AS above_mean_pct"
    )


def compute_coverage(runs: DataFrame, dispatch: DataFrame) -> DataFrame:
    """Report the weather years and periods covered by the given runs, and whether their series have equal length."""
    return (
        dispatch.groupBy(*SERIES_KEYS)
        .agg(*named(hours="count(DISTINCT timestep)"))
        .join(runs, "run_id")
        .groupBy("weather_year", "period")
        .agg(
            *named(
                scenarios="count(DISTINCT scenario)",
                series="count(*)",
                fewest_hours="min(hours)",
                most_hours="max(hours)",
            )
        )
        .selectExpr("*", "fewest_hours = most_hours AS comparable")
    )


def compute_adequacy_across_years(runs: DataFrame, dispatch: DataFrame) -> DataFrame:
    """Compute expected and worst-case loss of load per scenario, bus and period. Assumes one run per weather year."""
    has_shedding = f"load_shedding > {EPSILON_MW}"
    # Non-shedding rows only show that a series exists, so null their hour to pre-aggregate them before the shuffle.
    shedding_hour_sql = (
        f"CASE WHEN {IS_SHEDDING} AND dispatch_mw != 0 THEN timestep END"
    )
    return (
        dispatch.groupBy(*SERIES_KEYS, *named(hour=shedding_hour_sql))
        .agg(*named(load_shedding=total("dispatch_mw", where=IS_SHEDDING)))
        .groupBy(*SERIES_KEYS)
        .agg(
            *named(
                lole=f"count_if({has_shedding})",
                eens=total("load_shedding", where=has_shedding),
            )
        )
        .join(runs.select("run_id", *SCENARIO_YEAR_KEYS), "run_id")
        .groupBy("scenario", "bus", "period")
        .agg(
            *named(
                weather_years="sort_array(collect_set(weather_year))",
                mean_lole_hours="avg(lole)",
                mean_eens_mwh="avg(eens)",
                max_eens_mwh="max(eens)",
                worst_weather_year="min(struct(-eens, weather_year)).weather_year",
                years_with_shedding="count_if(lole > 0)",
            )
        )
    )


def estimate_output_quantiles(
    dispatch: DataFrame, percentiles: Sequence[int] = OUTPUT_PERCENTS
) -> DataFrame:
    """Estimate quantiles of hourly asset output per carrier, by scenario and overall.

    Only fixed-size sketches are shuffled, so large scenarios do not cause skew.
    """
    non_null_dispatch = dispatch.where("dispatch_mw IS NOT NULL")
    quantiles = F.percentile_approx(
        "dispatch_mw", [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )
    return (
        non_null_dispatch.groupingSets(
            [["scenario", "carrier"], ["carrier"]], "scenario", "carrier"
        )
        .agg(
            *named(
                readings="count(*)",
                quantiles=quantiles,
                level="if(grouping(scenario) = 1, 'all', 'scenario')",
            )
        )
        .withColumn("scenario", F.expr("if(level = 'all', '', scenario)"))
        .select(
            "*",
            F.explode(F.map_from_arrays(F.lit(list(percentiles)), "quantiles")).alias(
                "pct", "dispatch_mw"
            ),
        )
        .select("level", "scenario", "carrier", "pct", "readings", "dispatch_mw")
    )


def estimate_scarcity_hours(dispatch: DataFrame) -> DataFrame:
    """Estimate the number of distinct hours and scenarios with load shedding, by period, by weather year and overall.

    HyperLogLog sketches are built once at the finest grain and merged for the rollup levels.
    """
    distinct_columns = {"distinct_hours": "timestep", "distinct_scenarios": "scenario"}
    sketches = {
        name: f"hll_sketch_agg(xxhash64({column}), {DISTINCT_SKETCH_BITS})"
        for name, column in distinct_columns.items()
    }
    estimates = {
        name: f"hll_sketch_estimate(hll_union_agg({name}))" for name in distinct_columns
    }
    return (
        dispatch.where(f"{IS_SHEDDING} AND dispatch_mw > {EPSILON_MW}")
        .groupBy("weather_year", "period")
        .agg(*named(shed_rows="count(*)", **sketches))
        .rollup("weather_year", "period")
        .agg(*named(shed_rows="sum(shed_rows)", **estimates))
        .selectExpr(
            "CASE WHEN weather_year IS NULL THEN 'all' WHEN period IS NULL THEN 'year' ELSE 'period' END AS level",
            "coalesce(weather_year, 0S) AS weather_year",
            "coalesce(period, 0) AS period",
            "shed_rows",
            *distinct_columns,
        )
    )
