"""Forced builds: runs in which one asset's capacity is increased relative to a base run."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.conventions import (
    ASSET_KEYS,
    IS_ACTIVE,
    RUN_PERIOD_KEYS,
    SCENARIO_YEAR_KEYS,
)
from gridloom.functions import formulas, lookup, named
from gridloom.functions.finance import period_weight
from gridloom.functions.naming import build_asset_name, forced_scenario
from gridloom.operators.runs import (
    filter_base_runs,
    explode_run_series,
    with_case_settings,
)

REQUEST_KEYS = ("run_id", "asset", "extra_mw")


def build_variant_requests(
    runs: DataFrame, technology: str, increments_mw: Sequence[float]
) -> DataFrame:
    """Build one request to add `technology` capacity per base run, region, build year and increment."""
    return (
        explode_run_series(filter_base_runs(runs))
        .withColumnRenamed("period", "build_year")
        .withColumn("technology", F.lit(technology))
        .withColumn(
            "extra_mw",
            F.explode(F.lit([float(increment) for increment in increments_mw])),
        )
        .withColumn("asset", F.concat_ws("_", "bus", "technology", "build_year"))
    )


def build_requests(
    runs: DataFrame,
    region: str | None,
    technology: str,
    build_year: int,
    extra_mw: float,
) -> DataFrame:
    """Build one request per base run to add capacity to an asset. If `region` is None, use the run's first region."""
    first_region_sql = "get(regions, 0).bus"
    request_columns = formulas(
        region=first_region_sql if region is None else F.lit(region),
        local_name=F.lit(f"{technology}_{build_year}"),
        technology=F.lit(technology),
        extra_mw=F.lit(float(extra_mw)),
    )
    asset_name_sql = build_asset_name(
        "region", "local_name", f"size(regions) > 1 OR region != {first_region_sql}"
    )
    return (
        filter_base_runs(runs)
        .withColumns(request_columns)
        .withColumn("asset", F.expr(asset_name_sql))
    )


def validate_requests(
    requests: DataFrame, cases: DataFrame, capacities: DataFrame
) -> DataFrame:
    """Validate forced-build requests and, for valid ones, set `p_nom_min` and `p_nom_max` to the forced capacity.

    A request has `run_id`, `scenario`, `asset`, `technology` and `extra_mw`. Its `status` is set to `ok`,
    `unknown_asset` or `over_limit`. If the case or its limit is missing, no limit is enforced.
    """
    base_capacities = capacities.selectExpr(
        "run_id", "asset", "p_nom_opt_mw AS base_mw"
    )
    forced_mw_sql = "CASE WHEN status = 'ok' THEN base_mw + extra_mw END"
    return (
        with_case_settings(requests, cases, ["capacity_limits"], "left")
        .join(base_capacities, ["run_id", "asset"], "left")
        .withColumns(
            formulas(
                forced_scenario=forced_scenario("scenario", "asset", "extra_mw"),
                status=f"""CASE
                    WHEN base_mw IS NULL THEN 'unknown_asset'
                    WHEN base_mw + extra_mw > {lookup("capacity_limits", "technology")} THEN 'over_limit'
                    ELSE 'ok'
                END""",
            )
        )
        .withColumns(formulas(p_nom_min=forced_mw_sql, p_nom_max=forced_mw_sql))
        .drop("capacity_limits")
    )


def get_rejected_requests(validated_requests: DataFrame) -> DataFrame:
    """Return the requests that failed validation, with the rejection reason."""
    return validated_requests.where("status != 'ok'").selectExpr(
        *REQUEST_KEYS, *SCENARIO_YEAR_KEYS, "status AS reason"
    )


def build_forced_runs(validated_requests: DataFrame) -> DataFrame:
    """Convert each request that passed validation into a forced run that references its base run."""
    return validated_requests.where("status = 'ok'").withColumns(
        formulas(
            run_id="xxhash64(forced_scenario, weather_year, run_id)",
            scenario="forced_scenario",
            kind="'forced'",
            base_scenario="scenario",
            base_run_id="run_id",
            forced="struct(asset, extra_mw)",
            forced_capacity="struct(base_mw, extra_mw, p_nom_max AS forced_mw)",
        )
    )


def build_enlarged_fleets(forced_runs: DataFrame, capacities: DataFrame) -> DataFrame:
    """Build each forced run's short-run capacities: the base run's fleet with `extra_mw` added to the forced asset."""
    base_fleets = capacities.drop(*SCENARIO_YEAR_KEYS).withColumnRenamed(
        "run_id", "base_run_id"
    )
    return (
        forced_runs.select("run_id", *SCENARIO_YEAR_KEYS, "base_run_id", "forced")
        .join(base_fleets, "base_run_id")
        .withColumns(
            formulas(
                p_nom_opt_mw="p_nom_opt_mw + if(asset = forced.asset, forced.extra_mw, 0)"
            )
        )
    )


def compute_short_run_value(
    forced_runs: DataFrame, fleets: DataFrame, coupled: DataFrame
) -> DataFrame:
    """Compute the shedding and cost deltas (forced minus base) and the welfare effect for each period.

    `coupled` must contain the hours of both the forced runs and their base runs.
    """
    totals = coupled.groupBy(*RUN_PERIOD_KEYS).agg(
        *named(shed_mwh="sum(shed_a_mw + shed_b_mw)", cost_eur="sum(cost_eur)")
    )
    base_totals = totals.toDF("base_run_id", "period", "base_shed_mwh", "base_cost_eur")
    vintages = fleets.select(
        *ASSET_KEYS, "carrier", "build_year", "lifetime", "capital_cost"
    )
    return (
        forced_runs.join(vintages, list(ASSET_KEYS))
        .join(totals, "run_id")
        .join(base_totals, ["base_run_id", "period"])
        .selectExpr(
            "base_run_id AS run_id",
            "period",
            "forced_scenario",
            "shed_mwh - base_shed_mwh AS delta_shed_mwh",
            "cost_eur - base_cost_eur AS delta_variable_cost_eur",
            f"if({IS_ACTIVE}, extra_mw * capital_cost, 0) AS delta_capital_cost_eur",
            f"(0 - delta_variable_cost_eur - delta_capital_cost_eur) * {period_weight()} AS sew_eur",
        )
    )
