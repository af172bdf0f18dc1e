"""Jobs that prepare technology costs and network assets, including fixed-fleet and forced-build variants."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gridloom.conventions import SERIES_KEYS
from gridloom.operators import costs, fixed_fleets, forced, networks
from gridloom.operators.costs import COST_KEY
from gridloom.sources.sinks import write_table, write_tables
from gridloom.sources.tables import Tables
from gridloom.workspace import materialize, resolve_output_path


def technology_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute costs per MW-year and per MWh for wind, solar and both gas technologies, by case and period.

    Capex, O&M and efficiency come from the catalog; the discount rate and gas price come from the case. Cases whose
    catalog edition is missing a technology are handled by `fallback_costs`.
    """
    tables = Tables(spark, data_dir)
    return costs.catalog_costs(tables.cases, tables.catalog).select(
        *COST_KEY,
        "unit_capex_eur_per_mw",
        "capital_cost",
        "fuel_eur_per_mwh",
        "marginal_cost",
        "lifetime",
    )


def fallback_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute costs from built-in defaults for cases not covered by `technology_costs`, so drafts can still run."""
    tables = Tables(spark, data_dir)
    return costs.fallback_costs(tables.cases, tables.catalog).select(
        *COST_KEY, *costs.FALLBACK_COLUMNS, "in_catalog"
    )


def battery_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute costs, one-way efficiency and the `investable` flag for each case, battery type and period."""
    return costs.battery_costs(Tables(spark, data_dir).cases).select(
        *COST_KEY,
        "unit_capex_eur_per_mw",
        "capital_cost",
        "marginal_cost",
        "lifetime",
        "efficiency",
        "investable",
    )


def build_network_assets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build each case's network, and return the assets available for investment and dispatch with bounds and costs.

    Writes `assets`, `loads` and `links` under `output`. Assets missing a limit or a cost are also written to
    `incomplete_assets`.
    """
    tables = Tables(spark, data_dir)
    output = resolve_output_path(spark, output, "networks")
    assets, *_ = write_tables(
        {
            f"{output}/assets.parquet": networks.assets(tables.cases, tables.catalog),
            f"{output}/loads.parquet": networks.loads(tables.cases),
            f"{output}/links.parquet": networks.links(tables.cases),
        }
    )
    write_table(
        networks.incomplete_assets(assets), f"{output}/incomplete_assets.parquet"
    )
    return assets.select(*networks.ASSETS)


def fixed_fleet_assets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate each region's new capacity against its case's single-bus network before an islanding study.

    Returns one row per asset in either the fleet or the network, with status `fixed`, `zeroed` or `unknown`. Fleets
    with no unknown assets are written to `{output}/fixed_assets.parquet`, with investment disabled and capital costs
    treated as sunk.
    """
    tables = Tables(spark, data_dir)
    output = resolve_output_path(spark, output, "fixed_fleets")
    fleets = materialize(
        fixed_fleets.match_to_networks(tables.runs, tables.cases, tables.capacities)
    )
    write_table(
        fixed_fleets.build_fixed_networks(fleets, tables.capacities),
        f"{output}/fixed_assets.parquet",
    )
    return fleets.select(*SERIES_KEYS, "asset", "p_nom_mw", "status", "usable")


def forced_capacity_bounds(
    spark: SparkSession,
    data_dir: str,
    technology: str = "wind",
    extras_mw: Sequence[float] = (12.5, 1000),
) -> DataFrame:
    """List the forced-build variants for every base run, region, build year and capacity increment.

    Each row has a scenario name and, if its `status` is `ok`, the capacity to use as both lower and upper bound.
    """
    tables = Tables(spark, data_dir)
    builds = forced.validate_requests(
        forced.build_variant_requests(tables.runs, technology, extras_mw),
        tables.cases,
        tables.capacities,
    )
    variant_keys = ("run_id", "bus", "build_year", "extra_mw")
    return builds.select(
        *variant_keys,
        "asset",
        "forced_scenario",
        "base_mw",
        "p_nom_min",
        "p_nom_max",
        "status",
    )
