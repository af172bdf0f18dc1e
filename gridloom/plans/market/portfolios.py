"""Portfolio selection for one- and two-region runs, either unconstrained or with a forced build of one asset.

`candidates` is a DataFrame, or the path to a Parquet or CSV table, with an `mw` value per `run_id`, `candidate` and
`asset`. Assets omitted from a candidate keep their capacity from the run. Costs are annualized for each period and
multiplied by the period weight. Batteries are excluded from both dispatch and costs. Jobs with a `linked` option
process two-region base runs when it is true and single-region base runs otherwise.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.errors import InputError
from gridloom.functions import formulas, named, total
from gridloom.operators import forced, portfolios
from gridloom.operators.linked_markets import LinkedMarkets
from gridloom.operators.lone_markets import LoneMarkets
from gridloom.operators.portfolios import CANDIDATE_KEYS, COST_COLUMNS, Markets
from gridloom.operators.runs import filter_base_runs, with_case_settings
from gridloom.operators.skew import filter_by_keys
from gridloom.operators.stacking import union_by_name
from gridloom.plans.market.publishing import publish_study
from gridloom.sources.findings import record_findings
from gridloom.sources.sinks import read_table
from gridloom.sources.tables import Tables
from gridloom.workspace import materialize, resolve_output_path

# Maps each side of a reselection (unconstrained or forced) to the `kind` of its published run.
_SIDES = {"free": "chosen", "forced": "forced"}


def linked_portfolio_choice(
    spark: SparkSession,
    data_dir: str,
    candidates: DataFrame | str,
    output: str | None = None,
) -> DataFrame:
    """Select the least-cost candidate fleet for each two-region base run, accounting for trade and all vintages.

    Each selected fleet is published to the result store at `output` under the scenario `{scenario}_chosen`, and is
    returned with its costs and the number of `candidates` considered. Candidates with unknown assets or expansions
    beyond a capacity limit, and runs with no selection, are recorded as findings (see `list_job_findings`).
    """
    return _select_portfolios(
        "linked_portfolio_choice",
        Tables(spark, data_dir),
        candidates,
        output,
        linked=True,
    )


def single_bus_portfolio_choice(
    spark: SparkSession,
    data_dir: str,
    candidates: DataFrame | str,
    output: str | None = None,
) -> DataFrame:
    """Select the least-cost investment pathway for each single-region base run, accounting for all vintages.

    Unlike per-period sizing, this carries the capacity and cost of earlier builds into later periods. Results and
    findings are published as in `linked_portfolio_choice`, and the two jobs can share a store.
    """
    return _select_portfolios(
        "single_bus_portfolio_choice",
        Tables(spark, data_dir),
        candidates,
        output,
        linked=False,
    )


def candidate_ranking(
    spark: SparkSession,
    data_dir: str,
    candidates: DataFrame | str,
    output: str | None = None,
    within_pct: float = 5,
    linked: bool = True,
) -> DataFrame:
    """Rank the near-optimal candidate fleets of each run by cost.

    Returns every candidate within `within_pct` percent of its run's lowest cost, with exact costs and `extra_eur`.
    Rejected candidates and skipped runs are recorded as findings at `output` (see `list_job_findings`).
    """
    return _rank_portfolios(
        "candidate_ranking",
        Tables(spark, data_dir),
        candidates,
        output,
        within_pct,
        linked,
    )[0]


def near_optimal_sizes(
    spark: SparkSession,
    data_dir: str,
    candidates: DataFrame | str,
    output: str | None = None,
    within_pct: float = 5,
    linked: bool = True,
) -> DataFrame:
    """Compute each asset's capacity range across near-optimal fleets, to distinguish essential from optional builds.

    `least_mw` and `most_mw` are the minimum and maximum over the `fleets` returned by `candidate_ranking`.
    Rejected candidates and skipped runs are recorded as findings at `output` (see `list_job_findings`).
    """
    tables = Tables(spark, data_dir)
    return portfolios.compute_size_ranges(
        *_rank_portfolios(
            "near_optimal_sizes", tables, candidates, output, within_pct, linked
        )
    )


def forced_build_reselection(
    spark: SparkSession,
    data_dir: str,
    candidates: DataFrame | str,
    output: str | None = None,
    region: str | None = None,
    technology: str = "wind",
    build_year: int = 2030,
    extra_mw: float = 1000,
    linked: bool = True,
) -> DataFrame:
    """Compute the long-run value of extra capacity by forcing its build and reselecting the rest of the fleet.

    In every candidate, the asset is pinned to its capacity in the unconstrained optimum plus `extra_mw`. `region`
    defaults to each run's first region. Both optima are published to the result store at `output`, with the
    unconstrained run as the forced run's parent, so `welfare_effects` and `compute_physical_deltas` can use that store.
    Runs that lack the asset or would exceed its limit are recorded as findings (see `list_job_findings`), along with
    everything `linked_portfolio_choice` reports.

    Returns forced minus unconstrained results per source run. `short_run_sew_eur` is the welfare effect with all
    other assets held fixed, so its difference from `sew_eur` is the value of reoptimizing the fleet.
    """
    tables = Tables(spark, data_dir)
    output = resolve_output_path(spark, output, "results")
    markets, validated = _load_markets_and_candidates(tables, candidates, linked)
    free_optima = materialize(portfolios.select_cheapest(markets.score(validated)))
    free_sizes = filter_by_keys(
        validated, free_optima.select(*CANDIDATE_KEYS)
    ).selectExpr("*", "run_id AS source_run_id")
    requests = forced.build_requests(
        markets.runs.join(free_optima, "run_id", "left_semi"),
        region,
        technology,
        build_year,
        extra_mw,
    )
    builds = materialize(
        forced.validate_requests(
            requests, tables.cases, portfolios.fleets(free_sizes, markets)
        )
    )

    valid_builds = builds.where("status = 'ok'")
    pinned = portfolios.pin_asset_sizes(
        validated, valid_builds.selectExpr("run_id", "asset", "p_nom_max AS mw")
    )
    scored = markets.score(pinned, favourites=free_optima)
    build_specs = valid_builds.selectExpr(
        "run_id",
        "forced_scenario",
        "asset AS pinned_asset",
        "struct(base_mw, extra_mw, p_nom_max AS forced_mw) AS build",
    )
    free_runs = portfolios.build_portfolio_runs(
        free_optima.join(build_specs, "run_id"),
        validated,
        markets,
        "concat(forced_scenario, '_free')",
    )
    forced_optima = portfolios.select_cheapest(scored).join(build_specs, "run_id")
    forced_runs = portfolios.build_portfolio_runs(
        forced_optima, pinned, markets, "concat(forced_scenario, '_long_run')"
    )
    runs = materialize(
        union_by_name(free_runs, _link_to_parent_runs(forced_runs, free_runs))
    )

    fleets = _clear_and_publish(output, runs, markets)
    region_label = (region or "the first region") + ("" if linked else " alone")
    request_columns = {
        "request": F.lit(
            f"{float(extra_mw)} MW of {technology}_{build_year} in {region_label}"
        )
    }
    rejected = forced.get_rejected_requests(builds).selectExpr(
        "run_id", "reason", "array(asset) AS assets"
    )
    findings = union_by_name(
        portfolios.faults(validated, markets), rejected
    ).withColumns(request_columns)
    record_findings(
        output,
        "forced_build_reselection",
        _get_run_ids(validated).withColumns(request_columns),
        findings,
    )
    return _compute_long_run_value(
        runs, fleets, filter_by_keys(scored, free_optima.select(*CANDIDATE_KEYS))
    )


def _select_portfolios(
    job_name: str,
    tables: Tables,
    candidates: DataFrame | str,
    output: str | None,
    linked: bool,
) -> DataFrame:
    output = resolve_output_path(tables.spark, output, "results")
    markets, validated = _load_markets_and_candidates(tables, candidates, linked)
    optima = portfolios.select_cheapest(markets.score(validated))
    runs = materialize(
        portfolios.build_portfolio_runs(
            optima, validated, markets, scenario="concat(scenario, '_chosen')"
        )
    )
    _clear_and_publish(output, runs, markets)
    record_findings(
        output, job_name, _get_run_ids(validated), portfolios.faults(validated, markets)
    )
    return runs.selectExpr(
        "source_run_id AS run_id", "candidate", "candidates", *COST_COLUMNS
    )


def _rank_portfolios(
    job_name: str,
    tables: Tables,
    candidates: DataFrame | str,
    output: str | None,
    within_pct: float,
    linked: bool,
) -> tuple[DataFrame, DataFrame, Markets]:
    """Return the ranking, along with the validated candidates and markets used to compute it."""
    if not 0 <= within_pct <= 100:
        raise InputError("within_pct must be between 0 and 100")
    output = resolve_output_path(tables.spark, output, "results")
    slack = within_pct / 100
    markets, validated = _load_markets_and_candidates(tables, candidates, linked)
    ranked = portfolios.rank_candidates(markets.score(validated, slack=slack), slack)
    record_findings(
        output, job_name, _get_run_ids(validated), portfolios.faults(validated, markets)
    )
    return ranked, validated, markets


def _load_markets_and_candidates(
    tables: Tables, candidates: DataFrame | str, linked: bool
) -> tuple[Markets, DataFrame]:
    raw_candidates = (
        read_table(tables.spark, candidates)
        if isinstance(candidates, str)
        else candidates
    )
    candidate_sizes = materialize(portfolios.normalize_candidate_sizes(raw_candidates))
    referenced_runs = filter_base_runs(tables.runs).join(
        _get_run_ids(candidate_sizes), "run_id", "left_semi"
    )
    runs_with_limits = with_case_settings(
        referenced_runs, tables.cases, ["capacity_limits"], "left"
    )
    markets = (LinkedMarkets if linked else LoneMarkets).of(
        runs_with_limits, tables.capacities, tables.demand, tables.factors
    )
    return markets, materialize(
        portfolios.validate_candidates(candidate_sizes, markets)
    )


def _get_run_ids(df: DataFrame) -> DataFrame:
    return df.select("run_id").distinct()


def _link_to_parent_runs(forced_runs: DataFrame, free_runs: DataFrame) -> DataFrame:
    lineage_columns = named(
        base_run_id="run_id", base_scenario="scenario", base_folder="folder"
    )
    parent_runs = free_runs.select("source_run_id", *lineage_columns)
    forced_columns = formulas(
        kind="'forced'",
        forced="struct(pinned_asset AS asset, build.extra_mw)",
        forced_capacity="build",
    )
    return (
        forced_runs.drop("base_run_id", "base_scenario")
        .join(parent_runs, "source_run_id")
        .withColumns(forced_columns)
    )


def _clear_and_publish(output: str, runs: DataFrame, markets: Markets) -> DataFrame:
    """Publish the selected runs with their hourly results, and return their fleets."""
    fleets = materialize(portfolios.fleets(runs, markets))
    publish_study(
        output, runs, solver="portfolio_choice", **markets.result_tables(runs, fleets)
    )
    return fleets


def _compute_long_run_value(
    runs: DataFrame, fleets: DataFrame, short_run_costs: DataFrame
) -> DataFrame:
    other_mw_agg = named(other_mw=total("p_nom_opt_mw", where="asset != pinned_asset"))
    other_capacity = (
        fleets.join(runs.select("run_id", "pinned_asset"), "run_id")
        .groupBy("run_id")
        .agg(*other_mw_agg)
    )
    result_struct = (
        f"struct(candidate, {', '.join(COST_COLUMNS)}, other_mw, build.forced_mw)"
    )
    pivot_exprs = {
        side: f"max(CASE WHEN kind = '{kind}' THEN {result_struct} END)"
        for side, kind in _SIDES.items()
    }
    delta_metrics = ("capital_eur", "variable_eur", "shed_mwh", "other_mw")
    return (
        runs.join(other_capacity, "run_id")
        .groupBy(*named(run_id="source_run_id"))
        .agg(*named(**pivot_exprs))
        .join(
            short_run_costs.selectExpr("run_id", "total_eur AS unadapted_eur"), "run_id"
        )
        .selectExpr(
            "run_id",
            "forced.forced_mw",
            *(f"{side}.candidate AS {side}_candidate" for side in pivot_exprs),
            *(
                f"forced.{metric} - free.{metric} AS delta_{metric}"
                for metric in delta_metrics
            ),
            "0 - delta_capital_eur - delta_variable_eur AS sew_eur",
            "free.total_eur - unadapted_eur AS short_run_sew_eur",
        )
    )
