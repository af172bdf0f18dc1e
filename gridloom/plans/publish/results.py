"""Jobs that publish solved runs to a result store and export their reports as JSON documents."""

from pyspark.sql import DataFrame, SparkSession

from gridloom.conventions import RUN_PERIOD_KEYS, SCENARIO_YEAR_KEYS
from gridloom.errors import require_non_empty
from gridloom.functions import named, total
from gridloom.operators import documents
from gridloom.operators.runs import (
    filter_runs_with_results,
    latest,
    filter_results_by_runs,
    with_missing_tables,
)
from gridloom.operators.skew import filter_by_keys
from gridloom.operators.stacking import union_by_name
from gridloom.schemas import REQUIRED_RESULTS, RESULT_TABLES
from gridloom.sources.bundle_store import BundleStore
from gridloom.sources.findings import record_findings
from gridloom.sources.sinks import write_documents
from gridloom.sources.tables import Tables
from gridloom.workspace import materialize, resolve_output_path

_ROW_COUNT_COLUMNS = {
    "optimal_capacities": "capacity_rows",
    "hourly_dispatch": "dispatch_rows",
    "hourly_prices": "price_rows",
    "hourly_flows": "flow_rows",
}


def result_store_publish(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest complete run per scenario and weather year into a result store, and return stored row counts.

    A run is published only if it is newer than the stored one, so publication order does not matter and a restart
    skips completed work. Runs missing a required table are recorded as findings (see `list_job_findings`).
    """
    tables = Tables(spark, data_dir)
    store = BundleStore(spark, resolve_output_path(spark, output, "results"))
    runs = materialize(
        with_missing_tables(
            tables.runs, {name: tables.read(name) for name in REQUIRED_RESULTS}
        )
    )
    complete_runs = runs.where("size(missing_tables) = 0")
    incomplete_runs = runs.where("size(missing_tables) > 0").select(
        "run_id", *SCENARIO_YEAR_KEYS, "missing_tables"
    )
    _publish_newer_runs(tables, latest(complete_runs), store)
    record_findings(
        store.root, "result_store_publish", runs.select("run_id"), incomplete_runs
    )
    return _summarize_stored_runs(store, complete_runs)


def export_dashboard_reports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    documents_per_file: int | None = None,
    all_hours: bool = False,
) -> DataFrame:
    """Export all reports for each latest complete run as one JSON document, and return the document summaries.

    `data_dir` may be a result store. Existing documents in `output` are overwritten. The output is JSON Lines, which
    keeps the file count low for large ensembles; set `documents_per_file=1` for one file per run. Hourly dispatch
    covers the three preset weeks, or the whole year with `all_hours`.
    """
    tables = Tables(spark, data_dir)
    output = resolve_output_path(spark, output, "reports")
    runs = materialize(
        latest(
            filter_runs_with_results(
                tables.runs, tables.capacities, tables.dispatch, tables.prices
            )
        )
    )
    require_non_empty(runs, f"no run in {data_dir} has capacities, dispatch and prices")
    tables = tables.narrowed_to(runs)
    balance = documents.build_view_balance(
        runs, tables.dispatch, tables.prices, tables.flows
    )
    period_reports = documents.build_period_reports(balance, all_hours)
    periods = tables.dispatch.select(*RUN_PERIOD_KEYS).distinct()
    write_documents(
        documents.build_run_documents(runs, tables.capacities, periods, period_reports),
        output,
        documents_per_file,
    )
    return documents.extract_summaries(
        spark.read.schema(documents.SUMMARY_SCHEMA).json(output)
    )


def _publish_newer_runs(
    tables: Tables, candidates: DataFrame, store: BundleStore
) -> None:
    if store.exists():
        latest_stored = (
            store.runs()
            .groupBy(*SCENARIO_YEAR_KEYS)
            .agg(*named(held="max(struct(run_at, run_id))"))
        )
        unpublished_runs = filter_by_keys(
            candidates, store.runs().select("run_id", "run_at"), "left_anti"
        )
        joined = unpublished_runs.join(latest_stored, list(SCENARIO_YEAR_KEYS), "left")
        candidates = joined.where("held IS NULL OR held < struct(run_at, run_id)")
    runs = materialize(candidates)
    if not (store.exists() and runs.isEmpty()):
        results = {
            name: filter_results_by_runs(tables.read(name), runs)
            for name in RESULT_TABLES
            if tables.has(name)
        }
        store.publish_runs(runs.selectExpr("*", "'published' AS origin"), **results)


def _summarize_stored_runs(store: BundleStore, complete_runs: DataFrame) -> DataFrame:
    """Summarize each stored run from its data files, including the number of complete runs it supersedes."""
    store_tables = Tables(store.spark, store.root)
    tagged_tables = (
        store_tables.read(name).selectExpr("*", f"true AS {count_column}")
        for name, count_column in _ROW_COUNT_COLUMNS.items()
    )
    run_stats = (
        union_by_name(*tagged_tables)
        .groupBy("run_id", *SCENARIO_YEAR_KEYS)
        .agg(
            *named(
                **{
                    count_column: f"count({count_column})"
                    for count_column in _ROW_COUNT_COLUMNS.values()
                },
                dispatch_mwh=total("dispatch_mw"),
            )
        )
    )
    replaced_counts = (
        complete_runs.join(store.catalog(), "run_id", "left_anti")
        .groupBy(*SCENARIO_YEAR_KEYS)
        .count()
    )
    return run_stats.join(replaced_counts, list(SCENARIO_YEAR_KEYS), "left").selectExpr(
        *SCENARIO_YEAR_KEYS,
        "run_id",
        "coalesce(count, 0) AS replaced_runs",
        *_ROW_COUNT_COLUMNS.values(),
        "dispatch_mwh",
    )
