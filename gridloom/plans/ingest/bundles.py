"""Ingest solver output folders into long-format result tables.

Bundles are read from `{source_dir}/{root}`, as a folder tree or packed into a table; see `DeliveryReader`. An import
overwrites only previous imports of the same folders. Runs get their period weights from their case in
`{source_dir}/model_cases.parquet`, falling back to `period_weights`. Skipped folders, runs without weights and
derived runs without a base run are recorded in the store's `job_findings`, under the name `bundle_import`.

Duplicate rows are all stored, but reports and studies see only the row with the largest value for each key.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridloom import schemas
from gridloom.conventions import SCENARIO_YEAR_KEYS
from gridloom.errors import require_non_empty
from gridloom.functions import formulas, lookup, named
from gridloom.functions.naming import (
    FILE_NAME_SQL,
    PARENT_FOLDER_SQL,
    infer_bus_from_name,
)
from gridloom.operators import bundle_metadata, solver_bundles
from gridloom.operators.bundle_metadata import METADATA_FILE
from gridloom.operators.skew import RANGE_COLUMN, salted_join
from gridloom.operators.stacking import union_by_name
from gridloom.sources import pandas_files
from gridloom.sources.bundle_store import BundleStore
from gridloom.sources.deliveries import DeliveryReader
from gridloom.sources.findings import record_findings
from gridloom.sources.pandas_files import BUNDLE_FILES, RESULT_COLUMNS
from gridloom.sources.tables import Tables
from gridloom.workspace import materialize, resolve_output_path

DEFAULT_ROOT = "output"

_RUN_KEYS = ("run_id", *SCENARIO_YEAR_KEYS)

# Per result table: the value column, the entity name column, and the renames for link endpoint columns.
_MEASURE_SPECS = {
    "optimal_capacities": ("p_nom_opt_mw", "asset", {}),
    "hourly_dispatch": ("dispatch_mw", "asset", {}),
    "hourly_prices": ("price_eur_per_mwh", "bus", {}),
    "hourly_flows": ("flow_bus0_to_bus1_mw", "link", {"bus0": "bus", "bus1": "to_bus"}),
    "hourly_storage_levels": ("state_of_charge_mwh", "asset", {}),
}
_MEASUREMENT_TYPES = {
    **dict.fromkeys(("folder", "measure", "name"), "string"),
    "period": "int",
    "timestep": "timestamp_ntz",
    **dict.fromkeys(("bus", "to_bus", "carrier"), "string"),
    "build_year": "int",
    "value": "double",
}


def run_catalog(
    spark: SparkSession, source_dir: str, root: str = DEFAULT_ROOT
) -> DataFrame:
    """Catalog a solver's output tree, returning one row per complete run folder with its metadata.

    Only metadata files are opened; all other files are just listed. Raises an error if no run is found.
    """
    reader = DeliveryReader(spark, source_dir)
    folders = solver_bundles.discover_folders(reader.paths(f"{root}/"))
    bundles = materialize(
        bundle_metadata.select_run_bundles(
            solver_bundles.filter_complete_bundles(folders), root
        )
    )
    require_non_empty(
        bundles, f"no folder under {root} holds all of {solver_bundles.REQUIRED_FILES}"
    )
    bundles_with_metadata = bundle_metadata.with_metadata(
        bundles, reader.lines(f"{root}/", [METADATA_FILE]), root
    )
    return bundle_metadata.build_catalog_entries(bundles_with_metadata)


def bundle_capacities(
    spark: SparkSession, source_dir: str, root: str = DEFAULT_ROOT
) -> DataFrame:
    """Read each bundle's capacities from current or legacy layouts, one row per plant and storage unit.

    Uses the optimised capacity, falling back to the nominal capacity. If a file has no bus column, the bus is
    inferred from the asset name prefix.
    """
    return solver_bundles.capacities(*_read_lines_and_bundles(spark, source_dir, root))


def bundle_flows(
    spark: SparkSession, source_dir: str, root: str = DEFAULT_ROOT
) -> DataFrame:
    """Read each bundle's link flows, one row per link and hour, positive from `bus0` to `bus1`."""
    lines, bundles = _read_lines_and_bundles(spark, source_dir, root)
    layouts = materialize(
        solver_bundles.parse_matrix_layouts(lines, bundles, [solver_bundles.FLOW_FILE])
    )
    return solver_bundles.flows(lines, layouts)


def bundle_prices_and_levels(
    spark: SparkSession, source_dir: str, root: str = DEFAULT_ROOT
) -> DataFrame:
    """Read each bundle's bus prices and battery levels, one row per `measure`, `name` and hour."""
    lines, bundles = _read_lines_and_bundles(spark, source_dir, root)
    layouts = solver_bundles.parse_matrix_layouts(
        lines, bundles, list(solver_bundles.MEASURES)
    )
    measurements = solver_bundles.parse_prices_and_levels(lines, layouts)
    return measurements.select(
        "folder", "measure", "period", "timestep", "name", "value"
    )


def result_bundle_import(
    spark: SparkSession,
    source_dir: str,
    output: str | None = None,
    root: str = DEFAULT_ROOT,
    period_weights: Mapping[int, float] | None = None,
) -> DataFrame:
    """Import CSV bundles into a result store as five long-format tables plus metadata, and return the dispatch."""
    store = BundleStore(spark, resolve_output_path(spark, output, "results"))
    lines = DeliveryReader(spark, source_dir).lines(f"{root}/", [".csv", METADATA_FILE])
    status_columns = formulas(
        skipped="if(size(missing_files) > 0, 'incomplete', NULL)",
        periods="CAST(NULL AS array<int>)",
    )
    folders = materialize(
        solver_bundles.discover_folders_with_headers(lines).withColumns(status_columns)
    )
    runs = _build_imported_runs(store, source_dir, folders, lines, root, period_weights)
    bundles = runs.select("folder", *_RUN_KEYS, "headers")
    layouts = materialize(solver_bundles.parse_matrix_layouts(lines, bundles))
    _publish(
        store,
        folders.withColumnRenamed("missing_files", "faulty_files"),
        runs,
        optimal_capacities=solver_bundles.capacities(lines, bundles),
        hourly_dispatch=solver_bundles.dispatch(lines, layouts),
        hourly_flows=solver_bundles.flows(lines, layouts),
        hourly_prices=solver_bundles.prices(lines, layouts),
        hourly_storage_levels=solver_bundles.parse_storage_levels(lines, layouts),
    )
    dispatch = _read_imported_rows(store, "hourly_dispatch")
    return dispatch.select(
        "folder",
        "period",
        "timestep",
        "asset",
        "dispatch_mw",
        "bus",
        "carrier",
        "build_year",
    )


def import_parquet_bundles(
    spark: SparkSession,
    source_dir: str,
    output: str | None = None,
    root: str = DEFAULT_ROOT,
    period_weights: Mapping[int, float] | None = None,
) -> DataFrame:
    """Import a tree of Parquet bundles, including legacy layouts, into a result store and return all measurements.

    Folders are selected as in `run_catalog`; a folder with an unreadable table is skipped entirely. Returns one row
    per imported row of the five tables, with its `measure`, entity `name` and `value`.
    """
    store = BundleStore(spark, resolve_output_path(spark, output, "results"))
    import_parquet(store, source_dir, root, period_weights)
    tables = (
        _read_imported_rows(store, table)
        .withColumnsRenamed(endpoint_renames)
        .withColumns(
            formulas(measure=f"'{value_column}'", name=name_column, value=value_column)
        )
        for table, (
            value_column,
            name_column,
            endpoint_renames,
        ) in _MEASURE_SPECS.items()
    )
    return schemas.conform(union_by_name(*tables), _MEASUREMENT_TYPES)


def bundle_run_registry(
    spark: SparkSession,
    source_dir: str,
    output: str | None = None,
    root: str = DEFAULT_ROOT,
    period_weights: Mapping[int, float] | None = None,
) -> DataFrame:
    """Import Parquet bundles as runs that reports can weight and pair, and return their registration details.

    The store is written as in `import_parquet_bundles`. Returns one row per bundle and dispatched period, with
    the base run's folder and the period weight, which defaults to 1 if unknown.
    """
    store = BundleStore(spark, resolve_output_path(spark, output, "results"))
    runs = import_parquet(store, source_dir, root, period_weights).selectExpr(
        "*", "explode(periods) AS period"
    )
    weight_sql = lookup("case_weights", "period")
    return runs.select(
        *(
            "folder",
            "period",
            *SCENARIO_YEAR_KEYS,
            "run_at",
            "kind",
            "base_folder",
            "paired_by",
        ),
        *named(
            weight=f"coalesce({weight_sql}, 1)",
            weight_known=f"{weight_sql} IS NOT NULL",
        ),
    )


def import_parquet(
    store: BundleStore, source_dir: str, root: str, weights: Mapping[int, float] | None
) -> DataFrame:
    """Publish the valid Parquet bundles and return their runs."""
    reader = DeliveryReader(store.spark, source_dir)
    files = reader.files("bundle_files", f"{root}/")
    parquet_files = reader.parquet_files(
        "bundle_files", f"{root}/", list(BUNDLE_FILES.values()), RESULT_COLUMNS
    )
    tables = {
        name: parquet_files.rows(f"/{file}") for name, file in BUNDLE_FILES.items()
    }
    folders = materialize(
        _validate_parquet_folders(files, tables, parquet_files.faults(), root)
    )
    metadata = reader.files("bundle_files", f"{root}/", METADATA_FILE)
    lines = metadata.selectExpr(
        "path", "0 AS line_no", "try_validate_utf8(string(content)) AS line"
    )
    runs = _build_imported_runs(store, source_dir, folders, lines, root, weights)

    run_lookup = runs.select("folder", *_RUN_KEYS, "buses")
    results = {}
    for name, df in tables.items():
        runs_by_path = run_lookup.withColumns(
            formulas(path=f"concat(folder, '/{BUNDLE_FILES[name]}')")
        )
        results[name] = salted_join(
            df, runs_by_path, ["path"], spread_by=["timestep", "asset"]
        )
    for name in ("optimal_capacities", "hourly_dispatch"):
        results[name] = results[name].withColumns(
            formulas(bus=f"if(has_bus, bus, {infer_bus_from_name('asset', 'buses')})")
        )
    _publish(store, folders, runs, **results)
    return runs


def _validate_parquet_folders(
    files: DataFrame, tables: Mapping[str, DataFrame], file_errors: DataFrame, root: str
) -> DataFrame:
    """Return every folder with its priced `buses`, dispatched `periods` and any skip reason in `skipped`."""
    folders = solver_bundles.discover_folders(files, pandas_files.REQUIRED_FILES)
    run_folders = bundle_metadata.select_run_bundles(
        solver_bundles.filter_complete_bundles(folders), root
    ).selectExpr("folder", "true AS chosen")
    file_details = union_by_name(
        file_errors.selectExpr("path", f"{FILE_NAME_SQL} AS file"),
        tables["hourly_prices"].select("path", "bus").distinct(),
        tables["hourly_dispatch"].select("path", "period").distinct(),
    ).withColumns(formulas(folder=PARENT_FOLDER_SQL))
    columns_to_collect = {
        "unreadable_files": "file",
        "buses": "bus",
        "periods": "period",
    }
    folder_details = file_details.groupBy("folder").agg(
        *named(
            **{
                name: f"sort_array(collect_set({column}))"
                for name, column in columns_to_collect.items()
            }
        )
    )
    status_columns = formulas(
        skipped="""CASE WHEN size(missing_files) > 0 THEN 'incomplete' WHEN chosen IS NULL THEN 'not_a_run_folder'
            WHEN size(unreadable_files) > 0 THEN 'unreadable' END""",
        faulty_files="if(size(missing_files) > 0, missing_files, unreadable_files)",
    )
    return (
        folders.join(run_folders, "folder", "left")
        .join(folder_details, "folder", "left")
        .withColumns(status_columns)
    )


def _read_lines_and_bundles(
    spark: SparkSession, source_dir: str, root: str
) -> tuple[DataFrame, DataFrame]:
    lines = DeliveryReader(spark, source_dir).lines(f"{root}/")
    bundles = solver_bundles.filter_complete_bundles(
        solver_bundles.discover_folders_with_headers(lines)
    )
    return lines, materialize(bundles.select("folder", "headers"))


def _build_imported_runs(
    store: BundleStore,
    source_dir: str,
    found: DataFrame,
    lines: DataFrame,
    root: str,
    weights: Mapping | None,
) -> DataFrame:
    """Build weighted runs from the folders that are not `skipped`. Base runs may also come from earlier imports."""
    tables = Tables(store.spark, source_dir)
    cases = (
        tables.cases
        if tables.has("model_cases")
        else schemas.empty(store.spark, schemas.MODEL_CASES)
    )
    existing_folders = (
        store.runs()
        .where("origin IS DISTINCT FROM 'study'")
        .selectExpr("folder", "true")
    )
    folders = found.selectExpr("folder", "skipped IS NULL AS imported").union(
        existing_folders
    )
    runs = bundle_metadata.bundles_to_runs(
        bundle_metadata.with_metadata(found.where("skipped IS NULL"), lines, root)
    )
    weighted_runs = bundle_metadata.with_period_weights(runs, cases, weights or {})
    return materialize(bundle_metadata.with_base_runs(weighted_runs, folders, root))


def _publish(
    store: BundleStore, found: DataFrame, runs: DataFrame, **results: DataFrame
) -> None:
    missing_weight_sql = "size(period_weights) = 0 OR exists(period_weights.weight, weight -> weight IS NULL)"
    findings = union_by_name(
        found.where("skipped IS NOT NULL").selectExpr(
            "folder", "skipped AS reason", "faulty_files AS files"
        ),
        runs.where(missing_weight_sql).selectExpr("folder", "'no_weight' AS reason"),
        runs.where("kind != 'base' AND base_run_id IS NULL").selectExpr(
            "folder", "'no_base' AS reason"
        ),
    )
    store.publish_runs(
        runs.withColumn("origin", F.lit("imported")), finish=_flag_duplicates, **results
    )
    record_findings(store.root, "bundle_import", found.select("folder"), findings)


def _flag_duplicates(rows: DataFrame, table: str) -> DataFrame:
    """Flag every row except the one with the largest value per key as `outranked`. A key never spans files.

    The key shares a prefix with the store's sort order and includes its range column, so the window and the write
    share one shuffle and sort.
    """
    value_column, name_column, _ = _MEASURE_SPECS[table]
    candidate_columns = (
        "weather_year",
        "scenario",
        "run_id",
        name_column,
        "period",
        "timestep",
        RANGE_COLUMN,
    )
    partition_keys = [column for column in candidate_columns if column in rows.columns]
    tiebreakers = [
        column
        for column in schemas.RESULT_TABLES[table]
        if column not in (*partition_keys, *_RUN_KEYS, value_column)
    ]
    row_number = F.row_number().over(
        Window.partitionBy(*partition_keys).orderBy(
            *map(F.desc, (value_column, *tiebreakers))
        )
    )
    return rows.withColumn("outranked", row_number > 1)


def _read_imported_rows(store: BundleStore, table: str) -> DataFrame:
    return store.table(table).where("folder IS NOT NULL")
