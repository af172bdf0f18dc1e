"""Parse folders of wide-format solver CSV output into long-format result tables.

A bundle contains *component lists* (one line per asset or link) and *matrices* (one line per hour, one column per
name). Each file has its own header, so columns are resolved by name per file. Headers and lists are first reduced
to one small *layout* per matrix. Data lines are joined only to that layout, so unpivoted cells are never shuffled.

Columns of `bundles` other than `headers`, such as the run, are propagated to all output rows of that bundle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.functions import ends_in, formulas, named, parsing
from gridloom.functions.naming import (
    FILE_NAME_SQL,
    PARENT_FOLDER_SQL,
    infer_bus_from_name,
)
from gridloom.operators.skew import salted_join

PRICE_FILE = "marginal_price.csv"
LEVEL_FILE = "state_of_charge.csv"
FLOW_FILE = "links_p0.csv"
DISPATCH_FILES = ("plants_p.csv", "storage_units_p.csv")
MATRIX_FILES = (*DISPATCH_FILES, FLOW_FILE, PRICE_FILE, LEVEL_FILE)
REQUIRED_FILES = ("plants.csv", "plants_p.csv", PRICE_FILE)

# The component list that describes each matrix's columns, and the measure name for matrices without a list.
_COMPONENT_LIST_FILES = {
    "plants_p.csv": "plants.csv",
    "storage_units_p.csv": "storage_units.csv",
    FLOW_FILE: "links.csv",
}
MEASURES = {PRICE_FILE: "price_eur_per_mwh", LEVEL_FILE: "state_of_charge_mwh"}

_HOUR_COLUMNS = ("period", "timestep")


def discover_folders(
    files: DataFrame, required: Sequence[str] = REQUIRED_FILES
) -> DataFrame:
    """Return each folder containing one of the files, with the `missing_files` it needs to be a complete bundle."""
    return _group_files_by_folder(
        files.selectExpr("path", "string(NULL) AS header"), required
    ).drop("headers")


def discover_folders_with_headers(lines: DataFrame) -> DataFrame:
    """Discover folders from CSV lines, including the `headers` of their lists and matrices keyed by file name."""
    return _group_files_by_folder(
        lines.selectExpr("path", "CASE WHEN line_no = 0 THEN line END AS header"),
        REQUIRED_FILES,
    )


def filter_complete_bundles(folders: DataFrame) -> DataFrame:
    """Return the discovered folders that contain all required files."""
    return folders.where("size(missing_files) = 0").drop("missing_files")


def capacities(lines: DataFrame, bundles: DataFrame) -> DataFrame:
    """Parse plants and storage units into one table, supporting both the old and new component list schemas."""
    return _parse_component_lists(
        lines, bundles, [_COMPONENT_LIST_FILES[file] for file in DISPATCH_FILES]
    ).select(
        *bundles.drop("headers").columns,
        *named(
            asset="name",
            bus="bus",
            carrier="carrier",
            build_year="build_year",
            lifetime=_get_numeric_field("lifetime"),
            p_nom_opt_mw=F.coalesce(
                _get_numeric_field("p_nom_opt"), _get_numeric_field("p_nom")
            ),
            capital_cost=_get_numeric_field("capital_cost"),
            unit_capex_eur_per_mw=_get_numeric_field("unit_capex_eur_per_mw"),
            marginal_cost=_get_numeric_field("marginal_cost"),
            battery_technology=_get_field("battery_technology"),
            max_hours=_get_numeric_field("max_hours"),
        ),
    )


def parse_matrix_layouts(
    lines: DataFrame, bundles: DataFrame, files: Sequence[str] = MATRIX_FILES
) -> DataFrame:
    """Return one row per matrix with its period and timestep positions and its value `columns`.

    Each column has a `position` and a `name`. Its `listed` metadata comes from the first line with that name in
    the matrix's component list, if any.
    """
    file_columns = [*bundles.drop("headers").columns, "path", "file"]
    hour_positions = {
        f"{name}_at": _header_position_sql(name) for name in _HOUR_COLUMNS
    }
    value_columns = (
        _get_headers(bundles, files)
        .select(
            *file_columns,
            *named(**hour_positions),
            F.posexplode("header").alias("position", "name"),
        )
        .where(f"name NOT IN {_HOUR_COLUMNS}")
    )
    struct_fields = ["position", "name"]
    if list_to_matrix := {
        _COMPONENT_LIST_FILES[file]: file
        for file in files
        if file in _COMPONENT_LIST_FILES
    }:
        components = (
            _parse_component_lists(lines, bundles, list(list_to_matrix))
            .replace(list_to_matrix, subset="file")
            .withColumns(
                {endpoint: _get_field(endpoint) for endpoint in ("bus0", "bus1")}
            )
            .groupBy("folder", "file", "name")
            .agg(
                *named(
                    listed="min_by(struct(bus, carrier, build_year, bus0, bus1), line_no)"
                )
            )
        )
        value_columns = value_columns.join(
            components, ["folder", "file", "name"], "left"
        )
        struct_fields.append("listed")
    return value_columns.groupBy(*file_columns, *hour_positions).agg(
        F.collect_list(F.struct(*struct_fields)).alias("columns")
    )


def dispatch(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Parse hourly dispatch per asset. Bus, carrier and build year are null for assets not in the component list."""
    asset_columns = ("listed.bus", "listed.carrier", "listed.build_year")
    return _unpivot_matrices(
        lines,
        layouts,
        DISPATCH_FILES,
        "name AS asset",
        "value AS dispatch_mw",
        *asset_columns,
    )


def flows(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Parse hourly flow per link. The endpoint buses are null for links not in the component list."""
    endpoints = ("listed.bus0", "listed.bus1")
    return _unpivot_matrices(
        lines,
        layouts,
        [FLOW_FILE],
        "name AS link",
        *endpoints,
        "value AS flow_bus0_to_bus1_mw",
    )


def prices(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Parse hourly prices per bus."""
    return _unpivot_matrices(
        lines, layouts, [PRICE_FILE], "name AS bus", f"value AS {MEASURES[PRICE_FILE]}"
    )


def parse_storage_levels(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Parse hourly state of charge per storage unit."""
    return _unpivot_matrices(
        lines,
        layouts,
        [LEVEL_FILE],
        "name AS asset",
        f"value AS {MEASURES[LEVEL_FILE]}",
    )


def parse_prices_and_levels(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Parse prices and storage levels in a single pass, as `name` and `value` rows labeled by `measure`."""
    cells = _unpivot_matrices(
        lines, layouts, list(MEASURES), "file AS measure", "name", "value"
    )
    return cells.replace(MEASURES, subset="measure")


def _group_files_by_folder(files: DataFrame, required: Sequence[str]) -> DataFrame:
    """Group files by folder, collecting only known bundle files so the arrays stay small in large folders."""
    is_known = F.col("file").isin(
        *required, *MATRIX_FILES, *_COMPONENT_LIST_FILES.values()
    )
    header = F.when(
        is_known & F.col("header").isNotNull(), F.struct("file", F.split("header", ","))
    )
    return (
        files.distinct()
        .withColumns(formulas(folder=PARENT_FOLDER_SQL, file=FILE_NAME_SQL))
        .groupBy("folder")
        .agg(
            *named(
                files=F.collect_set(F.when(is_known, F.col("file"))),
                headers=F.collect_list(header),
            )
        )
        .select(
            "folder",
            *named(
                missing_files=F.array_except(F.lit(list(required)), "files"),
                has_flows=F.array_contains("files", FLOW_FILE),
                headers="map_from_entries(headers)",
            ),
        )
    )


def _get_headers(bundles: DataFrame, files: Sequence[str]) -> DataFrame:
    """Return the `path` and `header` of each requested file present in a bundle."""
    return (
        bundles.selectExpr("*", "explode(headers) AS (file, header)")
        .where(F.col("file").isin(*files))
        .withColumns(formulas(path="concat(folder, '/', file)"))
    )


def _parse_component_lists(
    lines: DataFrame, bundles: DataFrame, files: Sequence[str]
) -> DataFrame:
    """Parse component lists, dropping unnamed lines. If a list has no bus column, infer the bus from the name."""
    priced_buses = formulas(
        buses=f"array_except(headers['{PRICE_FILE}'], array{_HOUR_COLUMNS})"
    )
    headers = _get_headers(bundles, files).withColumns(priced_buses).drop("headers")
    bus = F.when(F.array_contains("header", "bus"), _get_field("bus")).otherwise(
        F.expr(infer_bus_from_name("name", "buses"))
    )
    return (
        _split_data_lines(lines, files, headers)
        .withColumn("name", _get_field("name"))
        .where("name IS NOT NULL")
        .withColumns({"bus": bus, "carrier": _get_field("carrier")})
        .withColumn(
            "build_year", parsing.to_exact_int(_get_numeric_field("build_year"))
        )
    )


def _unpivot_matrices(
    lines: DataFrame, layouts: DataFrame, files: Sequence[str], *select_exprs: str
) -> DataFrame:
    """Unpivot to one row per line and value column, dropping lines that lack an integer period or a valid timestep."""
    bundle_columns = layouts.drop(
        "path", "file", "period_at", "timestep_at", "columns"
    ).columns
    period, timestep, value = (
        F.expr(f"get(fields, {position})")
        for position in ("period_at", "timestep_at", "position")
    )
    return (
        _split_data_lines(lines, files, layouts.where(F.col("file").isin(*files)))
        .withColumn("period", parsing.to_exact_int(parsing.parse_double(period)))
        .withColumn("timestep", parsing.timestep(timestep))
        .selectExpr(
            "*",
            "inline(CASE WHEN period IS NOT NULL AND timestep IS NOT NULL THEN columns END)",
        )
        .withColumn("value", parsing.parse_double(value))
        .selectExpr(*bundle_columns, *_HOUR_COLUMNS, *select_exprs)
    )


def _split_data_lines(
    lines: DataFrame, files: Sequence[str], file_metadata: DataFrame
) -> DataFrame:
    """Deduplicate non-header lines, join them to `file_metadata` by path and split them into `fields`."""
    data_lines = (
        lines.where(ends_in("path", (f"/{file}" for file in files)))
        .where("line_no > 0")
        .distinct()
    )
    return salted_join(
        data_lines, file_metadata, ["path"], spread_by=["line_no"]
    ).withColumn("fields", F.split("line", ","))


def _header_position_sql(name: str) -> str:
    return f"int(array_position(header, '{name}')) - 1"


def _get_field(name: str) -> Column:
    """Return a field by header name, or null if the column is missing or the field is empty."""
    return F.expr(f"nullif(get(fields, {_header_position_sql(name)}), '')")


def _get_numeric_field(name: str) -> Column:
    return parsing.parse_double(_get_field(name))
