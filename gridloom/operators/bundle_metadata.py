"""Identify the result bundles that represent runs and parse their JSON metadata."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom import schemas
from gridloom.functions import array_total, formulas, lookup, named, parsing
from gridloom.functions.naming import FILE_NAME_SQL, PARENT_FOLDER_SQL
from gridloom.operators.skew import salted_join

METADATA_FILE = "model_metadata.json"

# Schema of the metadata file. Base, forced and fixed-fleet runs each write a subset of these fields.
METADATA_FIELD_TYPES = {
    "active_model": "string",
    "weather_year": "string",
    "run_at": "string",
    "solver": "string",
    "objective": "double",
    "model_regions": "map<string, struct<demand_zones: array<string>, capacity_factor_zone: string>>",
    "interconnectors": schemas.INTERCONNECTORS,
    "base_model_case": "string",
    "forced_capacity": "struct<generator: string, base_capacity_mw: double, extra_mw: double, "
    "forced_capacity_mw: double, base_output_dir: string>",
    "dispatch_model": "boolean",
    "source_output_dir": "string",
    "source_model_case": "string",
    "source_region": "string",
    "source_weather_year": "smallint",
    "fixed_capacity_period": "int",
    "fixed_capacities_mw": "map<string, double>",
}
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def select_run_bundles(bundles: DataFrame, root: str = "output") -> DataFrame:
    """Select the bundles that represent runs.

    Use a case's weather-year subfolders, or the case folder if it has none. Fall back to the root only if no case
    has a bundle at either level.
    """
    relative_path = F.substr("folder", F.lit(len(root) + 1))
    candidates = bundles.withColumns(
        formulas(
            depth=F.size(F.split(relative_path, "/")) - 1,
            case_folder=F.concat(F.lit(root), F.substring_index(relative_path, "/", 2)),
        )
    ).where("depth <= 2")
    ancestors = F.slice(F.array(F.lit(root), "case_folder"), 1, F.col("depth"))
    ancestor_folders = candidates.select(
        F.explode(ancestors).alias("folder")
    ).distinct()
    return candidates.join(ancestor_folders, "folder", "left_anti").select(
        *bundles.columns
    )


def with_metadata(
    bundles: DataFrame, lines: DataFrame, root: str = "output"
) -> DataFrame:
    """Add each bundle's parsed `metadata`, `scenario`, `weather_year` and `run_at`.

    `metadata` is null unless the file contains exactly one valid JSON object. Its scenario and weather year take
    precedence over those inferred from the folder path.
    """
    # Spark's JSON parser stops after the first value. Wrap the text in an array so trailing content is an error.
    json_objects = F.from_json(
        F.expr("concat('[', text, ']')"),
        "array<map<string, string>>",
        _STRICT_JSON_OPTIONS,
    )
    documents = (
        lines.where(f"{FILE_NAME_SQL} = '{METADATA_FILE}'")
        .groupBy(*named(folder=PARENT_FOLDER_SQL))
        .agg(
            *named(
                text=r"array_join(array_sort(collect_set(struct(line_no, line))).line, '\n')"
            )
        )
        .where(
            F.col("text").rlike(r"(?s)^\s*\{.*\}\s*\z") & (F.size(json_objects) == 1)
        )
        .select(
            "folder",
            *named(
                metadata=F.from_json(
                    "text", schemas.to_ddl(METADATA_FIELD_TYPES), _STRICT_JSON_OPTIONS
                ),
                is_forced="size(json_object_keys(get_json_object(text, '$.forced_capacity'))) > 0",
            ),
        )
    )
    folder_scenario = F.get(F.split(F.substr("folder", F.lit(len(root) + 1)), "/"), 1)
    metadata_year = parsing.to_exact_int(
        parsing.parse_double(F.col("metadata.weather_year"))
    )
    folder_year = F.regexp_extract("folder", r"/weather_(\d+)\z", 1)
    return bundles.join(documents, "folder", "left").withColumns(
        formulas(
            scenario=F.coalesce("metadata.active_model", folder_scenario),
            weather_year=F.coalesce(
                metadata_year.try_cast("smallint"), folder_year.try_cast("smallint")
            ),
            run_at=parsing.parse_utc_timestamp(F.col("metadata.run_at")),
        )
    )


def build_catalog_entries(bundles_with_metadata: DataFrame) -> DataFrame:
    """Build one summary row per bundle from the output of `with_metadata`."""
    return bundles_with_metadata.selectExpr(
        "folder",
        "scenario",
        "weather_year",
        "metadata IS NOT NULL AS has_metadata",
        "run_at",
        "greatest(size(metadata.model_regions), 0) AS regions",
        f"{array_total('metadata.interconnectors.capacity_mw')} AS link_mw",
        "has_flows",
    )


def bundles_to_runs(bundles_with_metadata: DataFrame) -> DataFrame:
    """Convert the output of `with_metadata` to model runs, hashing each folder path to get the `run_id`.

    Derived runs also get their base run's recorded path (`recorded_folder`) and conventional path (`named_folder`).
    """
    return bundles_with_metadata.selectExpr(
        "* EXCEPT (metadata, is_forced)",
        "xxhash64(folder) AS run_id",
        "CASE WHEN is_forced THEN 'forced' WHEN metadata.dispatch_model THEN 'fixed' ELSE 'base' END AS kind",
        """trim(TRAILING '/' FROM CASE kind
            WHEN 'forced' THEN metadata.forced_capacity.base_output_dir WHEN 'fixed' THEN metadata.source_output_dir
        END) AS recorded_folder""",
        """CASE WHEN kind != 'base' THEN
            concat(metadata.base_model_case, '/weather_', coalesce(metadata.source_weather_year, weather_year))
        END AS named_folder""",
        "coalesce(metadata.base_model_case, scenario) AS case_name",
        "metadata.solver",
        "metadata.objective AS objective_eur",
        """transform(map_entries(metadata.model_regions), region -> named_struct(
            'bus', region.key,
            'demand_zones', region.value.demand_zones,
            'capacity_factor_zone', region.value.capacity_factor_zone
        )) AS regions""",
        "metadata.interconnectors",
        "coalesce(metadata.base_model_case, metadata.source_model_case) AS base_scenario",
        """CASE WHEN kind = 'forced' THEN named_struct(
            'asset', metadata.forced_capacity.generator, 'extra_mw', metadata.forced_capacity.extra_mw
        ) END AS forced""",
        """CASE WHEN kind = 'forced' THEN named_struct(
            'base_mw', metadata.forced_capacity.base_capacity_mw,
            'extra_mw', metadata.forced_capacity.extra_mw,
            'forced_mw', metadata.forced_capacity.forced_capacity_mw
        ) END AS forced_capacity""",
        """CASE WHEN kind = 'fixed' THEN named_struct(
            'source_region', metadata.source_region,
            'source_weather_year', metadata.source_weather_year,
            'period', metadata.fixed_capacity_period
        ) END AS fixed_fleet""",
        "metadata.fixed_capacities_mw",
    )


def with_period_weights(
    runs: DataFrame, cases: DataFrame, default_weights: Mapping[int, float]
) -> DataFrame:
    """Add `period_weights` from each run's case, falling back to `default_weights`; metadata does not record them.

    If a run's dispatched `periods` are known, include exactly those, with null for missing weights. Otherwise
    include every period with a weight, restricted to the run's own period for fixed-fleet runs.
    """
    entries = ", ".join(
        f"({int(period)}, double({float(weight)}))"
        for period, weight in default_weights.items()
    )
    default_weights_sql = f"CAST(array({entries}) AS {schemas.PERIOD_WEIGHTS})"
    case_weights = cases.selectExpr(
        "scenario AS case_name", "period_weights AS case_weights"
    )
    is_applicable = "entry.weight IS NOT NULL AND entry.period = coalesce(fixed_fleet.period, entry.period)"
    dispatched_weights = f"transform(periods, period -> struct(period, {lookup('case_weights', 'period')} AS weight))"
    return (
        salted_join(runs, case_weights, ["case_name"], spread_by=["folder"], how="left")
        .withColumns(
            formulas(case_weights=f"coalesce(case_weights, {default_weights_sql})")
        )
        .withColumns(
            formulas(
                period_weights=f"coalesce({dispatched_weights}, filter(case_weights, entry -> {is_applicable}))"
            )
        )
    )


def with_base_runs(
    runs: DataFrame, folders: DataFrame, root: str = "output"
) -> DataFrame:
    """Add each derived run's `base_folder`, `base_run_id` and match method (`paired_by`); all null if unmatched.

    `folders` lists every `folder` containing a file, with an `imported` flag. The recorded folder takes precedence
    if any file exists under it, even if it is not a run. Only otherwise is the base run looked up by name.
    """
    ancestors = "transform(split(folder, '/'), (name, depth) -> substring_index(folder, '/', depth + 1))"
    non_empty_folders = folders.selectExpr(
        f"explode({ancestors}) AS recorded_folder", "'recorded' AS found_by"
    ).distinct()
    imported_folders = (
        folders.where("imported")
        .selectExpr("folder AS candidate", "folder AS base_folder")
        .distinct()
    )
    fallback_folder = F.concat(F.lit(f"{root}/"), "named_folder")
    return (
        salted_join(
            runs,
            non_empty_folders,
            ["recorded_folder"],
            spread_by=["folder"],
            how="left",
        )
        .withColumn(
            "candidate",
            F.when(F.isnull("found_by"), fallback_folder).otherwise(
                F.col("recorded_folder")
            ),
        )
        .transform(
            salted_join,
            imported_folders,
            ["candidate"],
            spread_by=["folder"],
            how="left",
        )
        .selectExpr(
            *runs.columns,
            "base_folder",
            "CASE WHEN base_folder IS NOT NULL THEN xxhash64(base_folder) END AS base_run_id",
            "CASE WHEN base_folder IS NOT NULL THEN coalesce(found_by, 'name') END AS paired_by",
        )
    )
