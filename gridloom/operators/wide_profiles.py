"""Unpivot raw hourly profiles from wide format (one column per weather year) to long format.

Both parsers return accepted and rejected records in one DataFrame, distinguished by `reason`. A job computes that
DataFrame once and splits it into its output table and its quarantine.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom import schemas
from gridloom.conventions import TARGET_YEARS
from gridloom.functions import formulas, named
from gridloom.functions.clock import timestamp_from_date_and_hours
from gridloom.functions.naming import FILE_NAME_SQL
from gridloom.functions.parsing import (
    parse_double,
    to_float32,
    to_exact_int,
    parse_year,
)
from gridloom.operators.skew import salted_join
from gridloom.operators.stacking import union_by_name
from gridloom.workspace import materialize

FACTOR_COLUMNS = (
    "target_year",
    "weather_year",
    "zone",
    "technology",
    "timestep",
    "capacity_factor",
    "source_file",
)
DEMAND_COLUMNS = (
    "target_year",
    "weather_year",
    "zone",
    "timestep",
    "demand_mw",
    "source_file",
)
FACTOR_FILE_KEYS = ("zone", "target_year", "technology")

_DAY_MONTH_PATTERN = r"^\s*(\d{1,2})\.(\d{1,2})\.\s*\z"


@dataclass(frozen=True)
class FactorLayout:
    """Capacity-factor file layout: `{folder}{target_year}/{prefix}_{kind}_{target_year}_{zone}_edition {x}.csv`.

    `other_files` maps paths in `folder` that do not follow this convention to their zone, target year and technology.
    """

    folder: str = "cf/"
    prefix: str = "CF"
    kinds: Mapping[str, str] = field(
        default_factory=lambda: {"Wind_Onshore": "onshore_wind", "SolarPV": "solar"}
    )
    preamble_lines: int = 10
    target_years: Sequence[int] = TARGET_YEARS
    other_files: Mapping[str, tuple[str, int, str]] = field(default_factory=dict)

    @property
    def pattern(self) -> str:
        """Regex that matches a file path and captures its target year, kind and zone."""
        kinds = "|".join(map(re.escape, self.kinds))
        name_pattern = (
            rf"{re.escape(self.prefix)}_({kinds})_\1_([^/]+?)_edition [^/]*\.csv"
        )
        return rf"^{re.escape(self.folder)}(\d{{4}})/{name_pattern}\z"


@dataclass(frozen=True)
class DemandLayout:
    """Demand workbook layout, one sheet per zone. `names` matches paths within `folder` and captures the target year."""

    folder: str = "demand/"
    names: str = r"[^/]+/(\d{4})_[^/]*\.xlsx"
    header_row: int = 7

    @property
    def pattern(self) -> str:
        """Regex that matches the full path of a workbook."""
        return rf"^{re.escape(self.folder)}(?:{self.names})\z"


FACTOR_LAYOUT = FactorLayout()
DEMAND_LAYOUT = DemandLayout()


def accepted(parsed: DataFrame) -> DataFrame:
    """Return the rows that have no rejection `reason`."""
    return parsed.where("reason IS NULL")


def rejected(parsed: DataFrame, *id_columns: str) -> DataFrame:
    """Return the `id_columns` and `reason` of each rejected row, for quarantine."""
    return parsed.where("reason IS NOT NULL").select(*id_columns, "reason")


def factor_files(files: DataFrame, layout: FactorLayout = FACTOR_LAYOUT) -> DataFrame:
    """Filter to rows whose `path` is a capacity-factor file, and add the metadata derived from the path."""
    technologies = F.create_map(
        *(F.lit(text) for pair in layout.kinds.items() for text in pair)
    )
    year, kind, zone = (
        F.regexp_extract("path", layout.pattern, group) for group in (1, 2, 3)
    )
    metadata = {
        "zone": zone,
        "target_year": year.try_cast("smallint"),
        "technology": technologies[kind],
    }
    for name, values in zip(FACTOR_FILE_KEYS, zip(*layout.other_files.values())):
        override = F.map_from_arrays(
            F.lit(list(layout.other_files)), F.lit(list(values))
        )[F.col("path")]
        metadata[name] = F.coalesce(
            override.cast(schemas.CAPACITY_FACTORS[name]), metadata[name]
        )
    is_factor_file = F.col("path").rlike(layout.pattern) | F.col("path").isin(
        list(layout.other_files)
    )
    return files.where(is_factor_file).withColumns(
        formulas(**metadata, source_file=FILE_NAME_SQL)
    )


def find_missing_factor_files(
    files: DataFrame, zones: DataFrame, layout: FactorLayout = FACTOR_LAYOUT
) -> DataFrame:
    """Return the expected zone, target year and technology combinations that have no file of any edition."""
    return (
        zones.withColumn(
            "target_year",
            F.explode(F.lit(list(layout.target_years)).cast("array<smallint>")),
        )
        .withColumn("technology", F.explode(F.lit(sorted(set(layout.kinds.values())))))
        .join(files, list(FACTOR_FILE_KEYS), "left_anti")
    )


def parse_factor_headers(
    lines: DataFrame, layout: FactorLayout = FACTOR_LAYOUT
) -> DataFrame:
    """Return one row per capacity-factor file, with its path metadata, column positions and any rejection `reason`."""
    line_no = F.col("line_no")
    header_lines = (
        lines.where(line_no <= layout.preamble_lines)
        .groupBy("path")
        .agg(
            F.max(F.when(line_no == layout.preamble_lines, F.col("line"))).alias("line")
        )
    )
    labels = F.expr(
        "transform(split(line, ','), (label, position) -> struct(position, label))"
    )
    return _parse_header(
        factor_files(header_lines, layout), labels, ("Date", "Hour")
    ).drop("line")


def parse_factor_files(
    lines: DataFrame, headers: DataFrame, layout: FactorLayout = FACTOR_LAYOUT
) -> DataFrame:
    """Parse capacity-factor files into one row per data line and weather year, plus one per invalid header.

    `headers` is the output of `parse_factor_headers`. Dates are `DD.MM.` and hours are 1-based, so hour 25 falls on
    the next day. An unparseable value becomes null but keeps its row; only an invalid date or hour rejects a cell.
    """
    data_lines = lines.where(F.col("line_no") > layout.preamble_lines)
    date = F.expr("get(fields, date_at)")
    cells = (
        salted_join(
            data_lines,
            accepted(headers).drop("reason"),
            ["path"],
            spread_by=["line_no"],
        )
        .withColumn("fields", F.split("line", ","))
        .withColumns(
            formulas(
                day=F.regexp_extract(date, _DAY_MONTH_PATTERN, 1).try_cast("int"),
                month=F.regexp_extract(date, _DAY_MONTH_PATTERN, 2).try_cast("int"),
                hour=to_exact_int(parse_double(F.expr("get(fields, hour_at)"))) - 1,
            )
        )
        .selectExpr("*", "inline(years)")
        .withColumn(
            "capacity_factor", to_float32(parse_double(F.expr("get(fields, position)")))
        )
        .transform(_with_timestep)
        .select(*FACTOR_COLUMNS, "path", "line_no", "reason")
    )
    return union_by_name(cells, rejected(headers, "path", *FACTOR_FILE_KEYS))


def parse_demand_sheets(
    cells: DataFrame, layout: DemandLayout = DEMAND_LAYOUT
) -> DataFrame:
    """Parse demand sheets into one row per data row and weather year, plus one per invalid header.

    The sheet name is the zone. Months and hours are 0-based and days are 1-based; the `Date` column is not used.
    Rows of `cells` that already have a `reason` (unreadable workbooks) are passed through.
    """
    demand_cells = cells.where(F.col("path").rlike(layout.pattern))
    cells = accepted(demand_cells)
    unreadable = rejected(demand_cells, "path")
    sheet_keys = ["path", "sheet"]
    row_idx = F.col("row_idx")
    label = f"CASE WHEN row_idx = {layout.header_row} THEN struct(col_idx AS position, cell AS label) END AS entry"
    headers = materialize(
        cells.selectExpr(*sheet_keys, label)
        .distinct()
        .groupBy(*sheet_keys)
        .agg(*named(labels="collect_list(entry)"))
        .transform(_parse_header, F.col("labels"), ("Date", "Month", "Day", "Hour"))
        .withColumns(
            formulas(
                target_year=F.regexp_extract("path", layout.pattern, 1).try_cast(
                    "smallint"
                ),
                zone="sheet",
                source_file=FILE_NAME_SQL,
            )
        )
    )
    data_rows = materialize(
        cells.where(row_idx > layout.header_row)
        .withColumn("number", parse_double(F.col("cell")))
        .groupBy("row_idx", *sheet_keys)
        .agg(*named(cells="collect_set(struct(col_idx, number))"))
        .selectExpr(
            *sheet_keys, "row_idx", "cells.col_idx AS filled", "cells.number AS numbers"
        )
    )

    def get_cell_value(position: str) -> Column:
        return F.expr(f"get(numbers, int(array_position(filled, {position})) - 1)")

    month, day, hour = (
        to_exact_int(get_cell_value(f"{name}_at")) for name in ("month", "day", "hour")
    )
    demand = (
        salted_join(
            data_rows,
            accepted(headers).drop("reason"),
            sheet_keys,
            spread_by=["row_idx"],
        )
        .withColumns(formulas(month=month + 1, day=day, hour=hour))
        .selectExpr("*", "inline(years)")
        .withColumn("demand_mw", to_float32(get_cell_value("position")))
        .transform(_with_timestep)
        .select(*DEMAND_COLUMNS, *sheet_keys, "row_idx", "reason")
    )
    return union_by_name(demand, rejected(headers, *sheet_keys), unreadable)


def _parse_header(
    tables: DataFrame, labels: Column, calendar: Sequence[str]
) -> DataFrame:
    """Add the positions of the calendar columns (`date_at`, ...) and weather `years`, and any rejection `reason`.

    A valid header has each calendar column once, at least one weather year, no duplicate years and no other columns.
    """

    def parse_year_entry(entry: Column) -> Column:
        return F.struct(
            *named(position=entry["position"], weather_year=parse_year(entry["label"]))
        )

    years = F.filter(
        F.transform("labels", parse_year_entry),
        lambda entry: entry["weather_year"].isNotNull(),
    )
    positions = {
        f"{name.lower()}_at": f"get(filter(labels, entry -> entry.label = '{name}'), 0).position"
        for name in calendar
    }
    reason = f"""CASE
        WHEN labels IS NULL OR size(labels) = 0 THEN 'no_header'
        WHEN {" OR ".join(f"{position} IS NULL" for position in positions)} THEN 'calendar_column_missing'
        WHEN size(years) = 0 THEN 'no_weather_year'
        WHEN size(labels) > size(years) + {len(calendar)} THEN 'unexpected_column'
        WHEN size(array_distinct(years.weather_year)) < size(years) THEN 'repeated_weather_year'
    END"""
    return (
        tables.withColumn("labels", labels)
        .withColumns(formulas(years=years, **positions))
        .withColumn("reason", F.expr(reason))
        .drop("labels")
    )


def _with_timestep(cells: DataFrame) -> DataFrame:
    timestep = timestamp_from_date_and_hours("weather_year", "month", "day", "hour")
    reason = "CASE WHEN hour IS NULL THEN 'bad_hour' WHEN timestep IS NULL THEN 'bad_date' END"
    return cells.withColumn("timestep", F.expr(timestep)).withColumn(
        "reason", F.expr(reason)
    )
