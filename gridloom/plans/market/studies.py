"""Studies that derive new runs from solved ones, clear their markets, and publish to a result store at `output`."""

from pyspark.sql import DataFrame, SparkSession

from gridloom.conventions import SCENARIO_YEAR_KEYS, SERIES_KEYS
from gridloom.functions import formulas
from gridloom.operators import cases, coupling, forced, market
from gridloom.operators.runs import (
    filter_base_runs,
    filter_runs_with_results,
    latest,
    filter_results_by_runs,
)
from gridloom.operators.stacking import union_by_name
from gridloom.plans.market.publishing import publish_study
from gridloom.sources.findings import record_findings
from gridloom.sources.tables import Tables
from gridloom.workspace import materialize, materialize_all, resolve_output_path


def scenario_dispatch_sweep(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    scenario: str | None = None,
    weather_year: int | None = None,
) -> DataFrame:
    """Dispatch each case's latest fleet across its weather years, treating each bus in isolation.

    `scenario` and `weather_year` optionally filter the sweep. Returns totals per bus and period. Skipped runs are
    recorded as findings (see `list_job_findings`).
    """
    tables = Tables(spark, data_dir)
    output = resolve_output_path(spark, output, "results")
    selected_cases = cases.select(tables.cases, scenario, weather_year)
    planned_runs, capacities = _plan_runs_with_latest_fleets(tables, selected_cases)
    series = cases.explode_planned_series(
        planned_runs.where("fleet_run_id IS NOT NULL")
    )
    curves = market.supply_curves(market.get_active_assets(series, capacities))
    cleared = materialize(
        market.clear(
            market.build_market_hours(series, tables.demand, tables.factors), curves
        )
    )

    runs = materialize(filter_runs_with_results(planned_runs, cleared))
    publish_study(
        output,
        runs,
        solver="merit_order",
        optimal_capacities=filter_results_by_runs(capacities, runs),
        hourly_dispatch=market.build_dispatch_table(cleared, curves),
        hourly_prices=filter_results_by_runs(market.prices(cleared), runs),
    )
    reason_expr = "if(fleet_run_id IS NULL, 'no_fleet', 'no_bus_with_hours_and_assets')"
    _record_skipped_runs(
        output,
        "scenario_dispatch_sweep",
        selected_cases,
        planned_runs,
        runs,
        reason_expr,
    )
    return _key_totals_by_case(market.summarize(cleared), planned_runs)


def linked_dispatch_sweep(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    scenario: str | None = None,
    weather_year: int | None = None,
) -> DataFrame:
    """Dispatch each two-region case's latest fleet across its weather years, with market coupling.

    `scenario` and `weather_year` optionally filter the sweep. Returns demand, trade, shortage, cost and mean price per
    bus and period. Batteries are not dispatched. Skipped runs are recorded as findings (see `list_job_findings`).
    """
    tables = Tables(spark, data_dir)
    output = resolve_output_path(spark, output, "results")
    selected_cases = cases.select(tables.cases, scenario, weather_year)
    planned_runs, capacities = _plan_runs_with_latest_fleets(tables, selected_cases)
    period_columns = formulas(
        period_weights="transform(array_distinct(investment_periods), y -> struct(y AS period))"
    )
    two_region_runs = coupling.get_two_region_runs(
        planned_runs.where("fleet_run_id IS NOT NULL")
    ).withColumns(period_columns)
    curves = materialize(coupling.build_pooled_curves(two_region_runs, capacities))
    coupled = materialize(
        coupling.couple(
            coupling.build_paired_hours(two_region_runs, tables.demand, tables.factors),
            curves,
        )
    )

    runs = materialize(filter_runs_with_results(planned_runs, coupled))
    results = coupling.result_tables(
        coupling.get_two_region_runs(runs), capacities, curves, coupled
    )
    publish_study(output, runs, solver="market_coupling", **results)
    reason_expr = """CASE WHEN size(regions) != 2 THEN 'not_two_regions' WHEN fleet_run_id IS NULL THEN 'no_fleet'
        ELSE 'no_hours_or_assets_at_a_bus' END"""
    _record_skipped_runs(
        output, "linked_dispatch_sweep", selected_cases, planned_runs, runs, reason_expr
    )
    return _key_totals_by_case(
        coupling.summarize(coupled, two_region_runs), planned_runs
    )


def forced_build_study(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    region: str | None = None,
    technology: str = "wind",
    build_year: int = 2030,
    extra_mw: float = 1000,
) -> DataFrame:
    """Compute the short-run value of adding capacity to each two-region base run, holding all other assets fixed.

    `region` defaults to each run's first region. Runs that lack the asset or would exceed its limit are recorded as
    findings (see `list_job_findings`). If a base case was rerun, all its runs are evaluated, but only the forced run
    derived from the latest one is published.
    """
    tables = Tables(spark, data_dir)
    output = resolve_output_path(spark, output, "results")
    requests = forced.build_requests(
        coupling.get_two_region_runs(tables.runs),
        region,
        technology,
        build_year,
        extra_mw,
    )
    builds = materialize(
        forced.validate_requests(requests, tables.cases, tables.capacities)
    )
    forced_runs = forced.build_forced_runs(builds)
    fleets, latest_runs = materialize_all(
        forced.build_enlarged_fleets(forced_runs, tables.capacities),
        latest(forced_runs, order=["run_at", "base_run_id"]),
    )

    run_columns = (
        "run_id",
        *SCENARIO_YEAR_KEYS,
        "regions",
        "period_weights",
        "bus_a",
        "link_mw",
    )
    combined_runs = (
        builds.where("status = 'ok'")
        .select(*run_columns)
        .union(forced_runs.select(*run_columns))
    )
    curves = materialize(
        coupling.build_pooled_curves(
            combined_runs, union_by_name(tables.capacities, fleets)
        )
    )
    coupled = materialize(
        coupling.couple(
            coupling.build_paired_hours(combined_runs, tables.demand, tables.factors),
            curves,
        )
    )
    results = coupling.result_tables(latest_runs, fleets, curves, coupled)
    publish_study(output, latest_runs, solver="market_coupling", **results)
    record_findings(
        output,
        "forced_build_study",
        builds.select(*forced.REQUEST_KEYS),
        forced.get_rejected_requests(builds),
    )
    return forced.compute_short_run_value(forced_runs, fleets, coupled)


def _plan_runs_with_latest_fleets(
    tables: Tables, selected_cases: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the planned runs with their case's latest `fleet_run_id`, if any, and the assets each run inherits."""
    solved_runs = filter_runs_with_results(
        filter_base_runs(tables.runs).select("scenario", "run_id", "run_at"),
        tables.capacities,
    )
    latest_fleets = latest(solved_runs, per=["scenario"]).selectExpr(
        "scenario", "run_id AS fleet_run_id"
    )
    planned_runs = materialize(
        cases.expand_cases_to_runs(selected_cases).join(
            latest_fleets, "scenario", "left"
        )
    )
    fleet_assets = tables.capacities.drop(*SCENARIO_YEAR_KEYS).withColumnRenamed(
        "run_id", "fleet_run_id"
    )
    return planned_runs, planned_runs.select("run_id", "fleet_run_id").join(
        fleet_assets, "fleet_run_id"
    )


def _record_skipped_runs(
    output: str,
    job_name: str,
    selected_cases: DataFrame,
    planned_runs: DataFrame,
    completed_runs: DataFrame,
    reason_expr: str,
) -> None:
    skipped = union_by_name(
        planned_runs.join(completed_runs, "run_id", "left_anti").selectExpr(
            *SCENARIO_YEAR_KEYS, f"{reason_expr} AS reason"
        ),
        selected_cases.where("size(climate_years) = 0").selectExpr(
            "scenario", "'no_weather_year' AS reason"
        ),
    )
    record_findings(
        output,
        job_name,
        union_by_name(
            planned_runs.select(*SCENARIO_YEAR_KEYS), selected_cases.select("scenario")
        ),
        skipped,
    )


def _key_totals_by_case(totals: DataFrame, planned_runs: DataFrame) -> DataFrame:
    return totals.join(planned_runs, "run_id").select(
        *cases.CASE_SERIES_KEYS, "fleet_run_id", *totals.drop(*SERIES_KEYS).columns
    )
