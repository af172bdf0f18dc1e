"""Simulate islanded operation of a region after its interconnectors fail."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.conventions import IS_ACTIVE, SERIES_KEYS
from gridloom.errors import require_non_empty
from gridloom.operators import fixed_fleets, islands, market
from gridloom.operators.runs import (
    filter_runs_with_results,
    latest,
    filter_results_by_runs,
)
from gridloom.plans.market.publishing import publish_study
from gridloom.sources.findings import record_findings
from gridloom.sources.tables import Tables
from gridloom.workspace import materialize, resolve_output_path


def islanding_study(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    source_run_id: int | None = None,
    region: str | None = None,
    period: int | None = None,
    weather_years: Sequence[int] | None = None,
    keep_older: bool = False,
) -> DataFrame:
    """Run merit-order dispatch for each region's fixed fleet in isolation, with its batteries idle.

    Each region of each linked base run is simulated for its case's weather years and published to the result store
    at `output`. Optional arguments filter by source run, region or period, or override the weather years. The fleet
    consists of the assets the region built in the period; `keep_older` adds older assets that are still in service.
    Regions without a fleet are recorded in the store's `job_findings`.
    """
    tables = Tables(spark, data_dir)
    output = resolve_output_path(spark, output, "results")
    regions = _select_regions(
        tables, weather_years, run_id=source_run_id, bus=region, period=period
    )
    fleets = materialize(
        fixed_fleets.extract_region_fleets(
            regions.select(*SERIES_KEYS), tables.capacities, keep_older
        )
    )
    runs = materialize(islands.build_island_runs(regions, fleets))
    assets = islands.assets(runs, fleets)
    curves = materialize(market.supply_curves(assets.where(IS_ACTIVE)))
    cleared = materialize(
        market.clear(
            market.build_market_hours(runs, tables.demand, tables.factors),
            curves,
            "left",
        )
    )
    # Reruns of a source run produce duplicate island names. The store holds one run per name, so keep the latest.
    latest_runs = materialize(
        latest(filter_runs_with_results(runs, cleared), order=["run_at", "base_run_id"])
    )
    publish_study(
        output,
        latest_runs,
        solver="merit_order",
        optimal_capacities=_with_local_asset_names(assets, latest_runs),
        hourly_dispatch=market.dispatch(
            cleared, _with_local_asset_names(curves, latest_runs)
        ),
        hourly_prices=filter_results_by_runs(market.prices(cleared), latest_runs),
    )
    record_findings(
        output,
        "islanding_study",
        regions.select(*SERIES_KEYS),
        islands.get_regions_without_fleet(regions, fleets),
    )
    metric_columns = (
        "hours",
        "lole_hours",
        "shed_mwh AS eens_mwh",
        "variable_cost_eur",
        "mean_price",
    )
    totals = market.summarize(cleared).join(runs, list(SERIES_KEYS))
    return totals.selectExpr(
        *islands.SOURCE_KEY, *metric_columns, "battery_mw AS idle_battery_mw"
    )


def _select_regions(
    tables: Tables, weather_years: Sequence[int] | None, **filters: str | int | None
) -> DataFrame:
    regions = islands.regions(tables.runs, tables.cases, weather_years)
    active_filters = {
        column: value for column, value in filters.items() if value is not None
    }
    for column, value in active_filters.items():
        regions = regions.where(F.col(column) == value)
    if active_filters:
        require_non_empty(regions, f"no linked base run matches {active_filters}")
    return regions


def _with_local_asset_names(assets: DataFrame, runs: DataFrame) -> DataFrame:
    return filter_results_by_runs(assets, runs).withColumn("asset", F.col("local_name"))
