"""Jobs that import and validate case definitions and plan scenario sweeps."""

from pyspark.sql import DataFrame, SparkSession

from gridloom.errors import require_empty
from gridloom.operators import cases, quality
from gridloom.operators.runs import filter_runs_with_results
from gridloom.operators.skew import spread
from gridloom.operators.stacking import union_by_name
from gridloom.sources import case_files
from gridloom.sources.deliveries import DeliveryReader
from gridloom.sources.sinks import get_sidecar_path, write_tables
from gridloom.sources.tables import Tables
from gridloom.workspace import materialize, resolve_output_path


def import_case_files(
    spark: SparkSession,
    source_dir: str,
    output: str | None = None,
    edition: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Import a directory tree of YAML case files into a `model_cases` table, using one catalog `edition`.

    Returns each case's effective settings per bus and period, with defaults applied and fuel prices in EUR. Rejected
    files and duplicate case names are listed in a `quarantine` sidecar table. Duplicates are retained and distinguished
    by `path`, but downstream jobs expect unique names. With `strict`, either problem raises an error.
    """
    output = resolve_output_path(spark, output, "model_cases.parquet")
    files = DeliveryReader(spark, source_dir).files("case_files", names="*.{yaml,yml}")
    parsed = materialize(case_files.parse_case_files(spread(files, "path")))
    definitions = case_files.extract_cases(parsed, edition)
    duplicate_names = definitions.groupBy("scenario").count().where("count > 1")
    validation_errors = union_by_name(
        parsed.where("reason IS NOT NULL").select("path", "reason"),
        definitions.join(duplicate_names, "scenario").selectExpr(
            "path", "'name_used_more_than_once' AS reason", "scenario"
        ),
    )
    if strict:
        require_empty(validation_errors, "case files have faults")
    written_cases, _ = write_tables(
        {output: definitions, get_sidecar_path(output, "quarantine"): validation_errors}
    )
    return cases.resolve_effective_settings(written_cases)


def case_validation(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Validate hand-written cases before solving, returning one error row per case, `rule` and `subject`.

    The rules cover missing settings, periods without a weight or fuel price, technologies without a limit, regions
    without demand and links with unknown endpoints. With `strict`, any violation raises an error.
    """
    validation_errors = cases.faults(Tables(spark, data_dir).cases)
    if strict:
        require_empty(validation_errors, "case definitions have faults")
    return validation_errors


def case_bus_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each case to its source data, returning one row per bus and demand zone with the bus's links."""
    return cases.explode_bus_zones(Tables(spark, data_dir).cases)


def scenario_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sweep status of each case and weather year: `done`, `failed` or `pending`.

    Only a base run with capacities, dispatch and prices counts as done.
    """
    tables = Tables(spark, data_dir)
    complete_runs = filter_runs_with_results(
        tables.runs, tables.capacities, tables.dispatch, tables.prices
    )
    return cases.get_sweep_status(tables.cases, tables.runs, complete_runs)


def zone_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each profile that a case requires but that has no data in the profile stores."""
    tables = Tables(spark, data_dir)
    return quality.find_missing_series(tables.cases, tables.demand, tables.factors)
