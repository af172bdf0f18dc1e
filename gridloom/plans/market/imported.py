"""Run a forced-build study on imported solver results, within the same result store."""

from pyspark.sql import DataFrame, SparkSession

from gridloom.conventions import RUN_HOUR_KEYS, SCENARIO_YEAR_KEYS
from gridloom.functions import formulas
from gridloom.functions.naming import RUN_FOLDER_SQL
from gridloom.operators import coupling, forced, welfare
from gridloom.operators.runs import (
    filter_base_runs,
    filter_runs_with_results,
    latest,
    get_pair_run_ids,
    get_stored_pairs,
)
from gridloom.operators.skew import as_rows
from gridloom.operators.stacking import union_by_name
from gridloom.plans.ingest import bundles
from gridloom.plans.market.publishing import publish_study
from gridloom.sources.bundle_store import BundleStore
from gridloom.sources.findings import record_findings
from gridloom.sources.tables import Tables
from gridloom.workspace import materialize, materialize_all, resolve_output_path


def imported_store_study(
    spark: SparkSession,
    source_dir: str,
    output: str | None = None,
    region: str | None = None,
    technology: str = "wind",
    build_year: int = 2030,
    extra_mw: float = 1000,
    root: str = bundles.DEFAULT_ROOT,
) -> DataFrame:
    """Import Parquet bundles, add a forced build for each two-region base run, and compute the welfare effects.

    The latest imported base run per scenario and weather year gets the extra MW, by default in its first region, and
    is re-cleared over its dispatched hours using the profiles in `source_dir`. Base runs that lack the asset, would
    exceed its limit or have no matching hours are recorded in the `job_findings` of the store at `output`.

    Returns the `welfare_effects` of every forced run in the store by folder, regardless of `origin`. The study's
    market model leaves batteries idle and so differs from the solver's. `reclearing_meur` is the part of `sew_meur`
    caused by this difference alone, i.e. the effect of re-clearing with no added capacity.
    """
    output = resolve_output_path(spark, output, "results")
    bundles.import_parquet(BundleStore(spark, output), source_dir, root, None)

    input_tables = Tables(spark, source_dir)
    store_tables = Tables(spark, output)
    imported_runs = filter_base_runs(store_tables.store.runs()).where(
        "origin = 'imported' AND weather_year IS NOT NULL"
    )
    base_runs = coupling.get_two_region_runs(
        latest(imported_runs, order=["run_at", "folder"])
    )
    requests = forced.build_requests(
        base_runs, region, technology, build_year, extra_mw
    )
    _clear_and_publish_builds(
        materialize(
            forced.validate_requests(
                requests, input_tables.cases, store_tables.capacities
            )
        ),
        input_tables,
        store_tables,
    )
    return _compute_stored_effects(Tables(spark, output))


def _clear_and_publish_builds(
    builds: DataFrame, input_tables: Tables, store_tables: Tables
) -> None:
    """Clear each valid build and its unchanged base run the same way. For the base run, publish only the welfare."""
    base_runs = builds.where("status = 'ok'").withColumns(
        formulas(source_run_id="run_id", objective_eur="double(NULL)")
    )
    base_tables = store_tables.narrowed_to(base_runs)
    forced_runs = forced.build_forced_runs(base_runs).withColumns(
        formulas(base_folder="folder", folder=RUN_FOLDER_SQL)
    )
    forced_runs = forced_runs.withColumns(formulas(run_id="xxhash64(folder)"))
    all_runs = union_by_name(base_runs, forced_runs)
    dispatched_hours = base_tables.dispatch.select(*RUN_HOUR_KEYS).distinct()
    fleets, hours = materialize_all(
        union_by_name(
            base_tables.capacities.join(base_runs, "run_id", "left_semi"),
            forced.build_enlarged_fleets(forced_runs, base_tables.capacities),
        ),
        coupling.build_paired_hours(
            base_runs, input_tables.demand, input_tables.factors
        ).join(dispatched_hours, list(RUN_HOUR_KEYS), "left_semi"),
    )
    curves = materialize(coupling.build_pooled_curves(all_runs, fleets))
    coupled = materialize(
        coupling.couple(coupling.map_hours_to_variants(all_runs, hours), curves)
    )

    runs = materialize(filter_runs_with_results(forced_runs, coupled))
    base_welfare = welfare.compute_components(
        base_runs,
        *map(
            as_rows, coupling.result_tables(base_runs, fleets, curves, coupled).values()
        ),
    )
    run_keys = runs.select("base_run_id", "run_id", *SCENARIO_YEAR_KEYS)
    publish_study(
        store_tables.folder,
        runs,
        solver="market_coupling",
        recleared_welfare=base_welfare.withColumnRenamed("run_id", "base_run_id").join(
            run_keys, "base_run_id"
        ),
        **coupling.result_tables(runs, fleets, curves, coupled),
    )
    finding_keys = ("folder", "asset", "extra_mw")
    failed_builds = builds.join(
        runs.selectExpr("base_run_id AS run_id"), "run_id", "left_anti"
    )
    findings = failed_builds.selectExpr(
        *finding_keys, "if(status = 'ok', 'no_hours', status) AS reason"
    )
    record_findings(
        store_tables.folder,
        "imported_store_study",
        builds.select(*finding_keys),
        findings,
    )


def _compute_stored_effects(store_tables: Tables) -> DataFrame:
    runs = materialize(
        filter_runs_with_results(
            store_tables.store.runs(),
            store_tables.capacities,
            store_tables.dispatch,
            store_tables.prices,
        )
    )
    pairs = materialize(get_stored_pairs(runs))
    pair_tables = store_tables.narrowed_to(get_pair_run_ids(pairs))
    components = materialize(
        welfare.compute_components(
            runs,
            pair_tables.capacities,
            pair_tables.dispatch,
            pair_tables.prices,
            pair_tables.flows,
        )
    )

    # A forced run may also be a parent, so key its re-cleared base by its id's bitwise complement to avoid a collision.
    inverted_run_id = formulas(run_id="~run_id")
    recleared_welfare = store_tables.store.table("recleared_welfare")
    recleared_pairs = pairs.join(recleared_welfare, "run_id", "left_semi").withColumns(
        inverted_run_id
    )
    join_keys = ["run_id", "level", "bus", "period"]
    reclearing_effects = welfare.compute_effects(
        recleared_pairs,
        union_by_name(components, recleared_welfare.withColumns(inverted_run_id)),
    ).withColumns(inverted_run_id)
    metric_columns = [
        f"{name}_meur" for name in (*welfare.COMPONENTS, "sew", "reclearing")
    ]
    return (
        welfare.compute_effects(pairs, components)
        .join(
            reclearing_effects.selectExpr(*join_keys, "sew_meur AS reclearing_meur"),
            join_keys,
            "left",
        )
        .join(pairs, "run_id")
        .select("folder", *join_keys[1:], "base_folder", "origin", *metric_columns)
    )
