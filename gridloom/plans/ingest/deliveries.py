"""Ingest capacity-factor files, demand workbooks and technology sheets into long-format tables.

`source_dir` holds the delivered files, as a folder tree or packed into tables; see `DeliveryReader`. `output` is
written as Parquet or CSV depending on its extension, overwriting any previous output. Sidecar reports are written
next to it: for `demand.csv`, rejected input goes to `demand.quarantine.parquet`.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.errors import require_empty
from gridloom.functions import named
from gridloom.functions.parsing import parse_double
from gridloom.operators import catalog_sheets, quality, wide_profiles
from gridloom.operators.catalog_sheets import METRIC_ROWS, SHEET, MetricRows
from gridloom.operators.stacking import union_by_name
from gridloom.operators.wide_profiles import (
    DEMAND_LAYOUT,
    FACTOR_LAYOUT,
    DemandLayout,
    FactorLayout,
    accepted,
    rejected,
)
from gridloom.sources import workbooks
from gridloom.sources.deliveries import DeliveryReader
from gridloom.sources.sinks import (
    get_sidecar_path,
    get_table_format,
    write_with_quarantine,
    write_table,
    write_tables,
)
from gridloom.sources.tables import Tables
from gridloom.workspace import materialize, resolve_output_path, run_concurrently


def capacity_factor_ingest(
    spark: SparkSession,
    source_dir: str,
    output: str | None = None,
    layout: FactorLayout = FACTOR_LAYOUT,
    strict: bool = False,
) -> DataFrame:
    """Load wind and solar CSV files and unpivot their weather-year columns to one row per zone and hour.

    Also writes the `quarantine`, `summary` and `missing` sidecars. A zone with any delivered file is expected to
    have all of them. With `strict`, a missing file fails the job.
    """
    output = _resolve_output_path(spark, output, "capacity_factors")
    reader = DeliveryReader(spark, source_dir)
    delivered_files = wide_profiles.factor_files(
        reader.paths(layout.folder).distinct(), layout
    )
    missing_files = wide_profiles.find_missing_factor_files(
        delivered_files, delivered_files.select("zone").distinct(), layout
    )
    if strict:
        require_empty(missing_files, "capacity-factor files are missing")
    lines = reader.lines(layout.folder)
    headers, _ = run_concurrently(
        spark,
        partial(materialize, wide_profiles.parse_factor_headers(lines, layout)),
        partial(write_table, missing_files, get_sidecar_path(output, "missing")),
    )
    parsed = wide_profiles.parse_factor_files(
        reader.without_repeats(lines), headers, layout
    )
    factors = write_with_quarantine(
        parsed,
        output,
        wide_profiles.FACTOR_COLUMNS,
        ["path", "line_no", "weather_year"],
    )
    write_table(quality.summarize_factors(factors), get_sidecar_path(output, "summary"))
    return factors


def demand_ingest(
    spark: SparkSession,
    source_dir: str,
    output: str | None = None,
    layout: DemandLayout = DEMAND_LAYOUT,
) -> DataFrame:
    """Load xlsx demand workbooks (one sheet per zone) as one row per zone and hour.

    Also writes a `quarantine` sidecar and a `summary` of row count, range and TWh per weather year.
    """
    output = _resolve_output_path(spark, output, "demand_profiles")
    cells = materialize(
        workbooks.extract_cells(
            DeliveryReader(spark, source_dir).workbooks(layout.folder)
        )
    )
    parsed = wide_profiles.parse_demand_sheets(cells, layout)
    demand = write_with_quarantine(
        parsed,
        output,
        wide_profiles.DEMAND_COLUMNS,
        ["path", "sheet", "row_idx", "weather_year"],
    )
    write_table(quality.summarize_demand(demand), get_sidecar_path(output, "summary"))
    return demand


def tech_catalog_ingest(
    spark: SparkSession,
    source_dir: str,
    output: str | None = None,
    metric_rows: MetricRows = METRIC_ROWS,
    year: int = 2040,
    anchors: tuple[int, int] = (2030, 2050),
    sheet_technologies: Mapping[str, str] | None = None,
    year_columns: Mapping[int, int] | None = None,
) -> DataFrame:
    """Parse the central cost estimates from the data sheets under `catalog/` and interpolate a missing year.

    `sheet_technologies` maps sheet names to technologies where the two differ. The catalog is written sorted by
    year, with `quarantine` and `missing_anchors` sidecars. The written table also has an `edition` column (the
    workbook's folder name), so that it can be used as `tech_catalog`.
    """
    output = _resolve_output_path(spark, output, "tech_catalog")
    cells = DeliveryReader(spark, source_dir).sheet_cells("catalog/")
    renamed = accepted(cells).replace(dict(sheet_technologies or {}), subset="sheet")
    parsed = materialize(
        catalog_sheets.parse_catalog_sheets(renamed, metric_rows, year_columns)
    )
    catalog = catalog_sheets.interpolate_year(accepted(parsed), year, *anchors)
    written_catalog, *_ = write_tables(
        {
            output: catalog.selectExpr(
                "*", "split_part(path, '/', -2) AS edition"
            ).orderBy("year", *SHEET),
            get_sidecar_path(output, "quarantine"): union_by_name(
                rejected(parsed, *SHEET).distinct(), rejected(cells, "path")
            ),
            get_sidecar_path(output, "missing_anchors"): catalog_sheets.missing_anchors(
                accepted(parsed), year, *anchors
            ),
        }
    )
    return written_catalog.drop("edition")


def workbook_cell_scan(
    spark: SparkSession, source_dir: str, output: str | None = None
) -> DataFrame:
    """List the non-empty cells of all delivered workbooks, for inspecting layouts that are not supported yet.

    A cell has either a `number_value` or a `text_value`. Unreadable files go to `{output}/quarantine.parquet`.
    """
    output = resolve_output_path(spark, output, "workbook_cells")
    cells = materialize(
        workbooks.extract_cells(DeliveryReader(spark, source_dir).workbooks())
    )
    write_table(rejected(cells, "path"), f"{output}/quarantine.parquet")
    value_columns = named(
        number_value=F.when(F.col("is_number"), parse_double(F.col("cell"))),
        text_value="CASE WHEN NOT is_number THEN cell END",
    )
    return accepted(cells).select("path", "sheet", "row_idx", "col_idx", *value_columns)


def missing_source_files(
    spark: SparkSession,
    data_dir: str,
    strict: bool = False,
    layout: FactorLayout = FACTOR_LAYOUT,
) -> DataFrame:
    """List undelivered capacity-factor files, so that they are detected before a sweep needs them.

    A zone is expected if a case uses its weather or if some of its files were delivered. `stored` indicates whether
    the store already has the data, and `cases` counts the cases that use the zone. With `strict`, any missing file
    raises an error.
    """
    tables = Tables(spark, data_dir)
    paths = DeliveryReader(spark, data_dir).paths(layout.folder)
    missing_files = quality.find_undelivered_files(
        paths, tables.cases, tables.factors, layout
    )
    if strict:
        require_empty(missing_files, "capacity-factor files are missing")
    return missing_files


def _resolve_output_path(spark: SparkSession, output: str | None, name: str) -> str:
    """Resolve the output path, failing fast on an unsupported file extension."""
    output = resolve_output_path(spark, output, f"{name}.parquet")
    get_table_format(output)
    return output
