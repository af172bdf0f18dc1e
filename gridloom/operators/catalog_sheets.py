"""Parse technology data sheets, which have one column per year and estimate type, into catalogue rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridloom.errors import InputError
from gridloom.functions import formulas, named
from gridloom.functions.parsing import parse_double, to_float32, parse_year
from gridloom.schemas import CATALOG_METRICS

MetricRows = Mapping[str, Mapping[str, int]]

YEAR_ROW = 1
ESTIMATE_ROW = 2
CENTRAL_ESTIMATE = "ctrl"

# Zero-based row index of each metric in each technology's sheet.
_GAS_ROWS = {
    "efficiency": 7,
    "lifetime_years": 12,
    "investment_meur_per_mw": 27,
    "variable_om": 30,
    "fixed_om": 31,
}
METRIC_ROWS = {
    "wind": {
        "lifetime_years": 8,
        "investment_meur_per_mw": 15,
        "variable_om": 22,
        "fixed_om": 23,
    },
    "solar": {"lifetime_years": 8, "investment_meur_per_mw": 15, "fixed_om": 23},
    "gas_turbine": _GAS_ROWS,
    "gas_turbine_cc": _GAS_ROWS,
}

SHEET = ("path", "technology")


def parse_catalog_sheets(
    cells: DataFrame,
    metric_rows: MetricRows = METRIC_ROWS,
    year_columns: Mapping[int, int] | None = None,
) -> DataFrame:
    """Return one row per sheet and year with a central estimate. Rows of rejected sheets have a non-null `reason`.

    Only sheets named in `metric_rows` are read. Unless `year_columns` maps each year to a column, central estimate
    columns are detected from their headers, keeping the leftmost for duplicate years. A metric with no row or cell
    is null, but any non-numeric metric cell rejects the whole sheet.
    """
    unknown_metrics = sorted(
        {metric for rows in metric_rows.values() for metric in rows}
        - set(CATALOG_METRICS)
    )
    if unknown_metrics:
        raise InputError(
            f"unknown metrics {unknown_metrics}; the catalogue holds {list(CATALOG_METRICS)}"
        )

    cells = cells.withColumnRenamed("sheet", "technology").where(
        F.col("technology").isin(list(metric_rows))
    )
    if year_columns:
        year = F.map_from_arrays(
            F.lit(list(year_columns.values())), F.lit(list(year_columns))
        )[F.col("col_idx")]
    else:
        year = F.when(
            F.lower(F.trim("estimate")) == CENTRAL_ESTIMATE, parse_year(F.col("year"))
        )
    parsed_metrics = {
        metric: to_float32(parse_double(F.col(metric))) for metric in CATALOG_METRICS
    }
    non_null_count = f"size(array_compact(array({', '.join(CATALOG_METRICS)})))"
    central_estimates = (
        _extract_sheet_columns(cells, metric_rows)
        .withColumn("year", year.cast("smallint"))
        .where("year IS NOT NULL")
        .repartition(*SHEET)
        .withColumn(
            "leftmost", F.min("col_idx").over(Window.partitionBy(*SHEET, "year"))
        )
        .where("col_idx = leftmost")
        .withColumns(formulas(cells_filled=non_null_count, **parsed_metrics))
        .withColumn(
            "unreadable",
            F.expr(f"bool_or({non_null_count} < cells_filled)").over(
                Window.partitionBy(*SHEET)
            ),
        )
    )
    reason = "CASE WHEN year IS NULL THEN 'no_central_estimate' WHEN unreadable THEN 'cell_is_no_number' END"
    sheets = cells.select(*SHEET).distinct()
    return sheets.join(central_estimates, list(SHEET), "left").select(
        *SHEET, "year", *CATALOG_METRICS, *named(reason=reason)
    )


def interpolate_year(
    catalog: DataFrame, year: int, from_year: int, to_year: int
) -> DataFrame:
    """Add a linearly interpolated row for `year` to each sheet that lacks it and has both anchor years."""
    if from_year == to_year:
        raise InputError("interpolation needs two different anchor years")
    fraction = (year - from_year) / (to_year - from_year)

    def interpolate_metric(metric: str) -> str:
        start, end = (
            f"max(CASE WHEN year = {anchor} THEN double({metric}) END)"
            for anchor in (from_year, to_year)
        )
        return f"float({start} + ({end} - {start}) * double({fraction}))"

    interpolated_rows = (
        catalog.groupBy(*SHEET)
        .agg(
            *named(
                years="collect_set(int(year))",
                **{metric: interpolate_metric(metric) for metric in CATALOG_METRICS},
            )
        )
        .where(
            f"array_contains(years, {from_year}) AND array_contains(years, {to_year})"
        )
        .where(f"NOT array_contains(years, {year})")
        .selectExpr(
            *SHEET,
            f"smallint({year}) AS year",
            *CATALOG_METRICS,
            "true AS interpolated",
        )
    )
    return catalog.selectExpr(
        *SHEET, "year", *CATALOG_METRICS, "false AS interpolated"
    ).unionByName(interpolated_rows)


def missing_anchors(
    catalog: DataFrame, year: int, from_year: int, to_year: int
) -> DataFrame:
    """Return the missing anchor years that prevent interpolation, for each sheet that lacks `year`."""
    return (
        catalog.groupBy(*SHEET)
        .agg(*named(years="collect_set(int(year))"))
        .where(f"NOT array_contains(years, {year})")
        .selectExpr(
            *SHEET,
            f"explode(array_except(array({from_year}, {to_year}), years)) AS missing_anchor_year",
        )
    )


def _extract_sheet_columns(cells: DataFrame, metric_rows: MetricRows) -> DataFrame:
    """Pivot cells to one row per sheet column, with the raw text of its `year`, `estimate` and each metric."""
    used_rows = {
        YEAR_ROW,
        ESTIMATE_ROW,
        *(row for rows in metric_rows.values() for row in rows.values()),
    }
    row_by_field = {"year": F.lit(YEAR_ROW), "estimate": F.lit(ESTIMATE_ROW)}
    for metric in CATALOG_METRICS:
        row_indices = F.lit([rows.get(metric, -1) for rows in metric_rows.values()])
        row_by_field[metric] = F.map_from_arrays(F.lit(list(metric_rows)), row_indices)[
            F.col("technology")
        ]
    return (
        cells.where(F.col("row_idx").isin(sorted(used_rows)))
        .groupBy(*SHEET, "col_idx")
        .agg(
            *(
                F.max(F.when(F.col("row_idx") == row, F.col("cell"))).alias(name)
                for name, row in row_by_field.items()
            )
        )
    )
