"""Helpers for building small test inputs and comparing results."""

import io
import zipfile
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridloom import plain_sql, schemas
from gridloom.sources.filesystem import Manifest

LOADED_AT = datetime(2026, 1, 1)


def hour(number: int, year: int = 2009) -> datetime:
    return datetime(year, 1, 1) + timedelta(hours=number)


def make_arrow_table(schema: schemas.Schema | str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from dicts, with nulls for omitted fields. Requires an active Spark session."""
    ddl = schema if isinstance(schema, str) else schemas.to_ddl(schema)
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(ddl)))


def make_df(
    spark: SparkSession, schema: schemas.Schema | str, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows),
        schema if isinstance(schema, str) else schemas.to_ddl(schema),
    )


def write_folder(
    folder: Path, only: Iterable[str] = schemas.TABLES, **tables: Iterable[Mapping]
) -> str:
    """Write a Parquet file for each table in `only` (all by default). Tables with no rows given are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in only:
        pq.write_table(
            make_arrow_table(schemas.TABLES[name], tables.pop(name, [])),
            folder / f"{name}.parquet",
        )
    assert not tables, f"unknown tables {list(tables)}"
    return str(folder)


def write_files(folder: Path, files: Mapping[str, str | bytes]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


def to_line_rows(files: Mapping[str, str]) -> list[dict]:
    return [
        {"path": path, "line_no": line_no, "line": line}
        for path, text in files.items()
        for line_no, line in enumerate(text.split("\n"))
    ]


def to_cell_rows(path: str, sheet: str, rows: Mapping[int, list]) -> list[dict]:
    return [
        {
            "path": path,
            "sheet": sheet,
            "row_idx": row_idx,
            "col_idx": col_idx,
            "cell": str(value),
        }
        for row_idx, values in rows.items()
        for col_idx, value in enumerate(values)
        if value is not None
    ]


def make_workbook(
    sheets: Mapping[str, Mapping[int, list] | str], shared_strings: str = ""
) -> bytes:
    """Build an XLSX file. Each sheet is either a mapping of row index to values or raw `sheetData` XML content."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} sheetId="{n}" r:id="r{n}"/>'
        for n, name in enumerate(sheets, 1)
    )
    relationships = [
        f'<Relationship Id="s" Type="{rels_ns}/sharedStrings" Target="/xl/sharedStrings.xml"/>'
    ]
    parts = {
        "xl/workbook.xml": f'<workbook {main_xmlns} xmlns:r="{rels_ns}"><sheets>{sheets_xml}</sheets></workbook>',
        "xl/sharedStrings.xml": f"<sst {main_xmlns}>{shared_strings}</sst>",
    }
    for n, rows in enumerate(sheets.values(), 1):
        relationships.append(
            f'<Relationship Id="r{n}" Type="{rels_ns}/worksheet" Target="worksheets/part{n}.xml"/>'
        )
        sheet_data = (
            rows
            if isinstance(rows, str)
            else "".join(_row_xml(*row) for row in sorted(rows.items()))
        )
        parts[f"xl/worksheets/part{n}.xml"] = (
            f"<worksheet {main_xmlns}><sheetData>{sheet_data}</sheetData></worksheet>"
        )
    parts["xl/_rels/workbook.xml.rels"] = (
        f"<Relationships>{''.join(relationships)}</Relationships>"
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def query(data_dir: str, sql: str) -> pd.DataFrame:
    """Run DuckDB SQL over the tables of a data folder."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return pa.table(connection.sql(sql)).to_pandas()


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame) -> None:
    """Assert equality, ignoring row order and rounding error.

    Monetary columns are differences of large sums, so they get a looser tolerance of 0.001 EUR.
    """
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for name in actual:
        tolerance = 1e-3 if name.endswith("_eur") else 1e-7
        pd.testing.assert_series_equal(
            actual[name], expected[name], check_dtype=False, rtol=1e-9, atol=tolerance
        )


def assert_matches_sql(result_df: DataFrame, query_name: str, data_dir: str) -> int:
    """Assert that a job's result matches its reference SQL query, and return the row count."""
    expected = query(data_dir, plain_sql.build_query(query_name))
    assert_same_rows(result_df.toArrow().to_pandas(), expected)
    return len(expected)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]):
    original_conf = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def executed_plans(spark: SparkSession):
    """Yield a list that is filled on exit with the physical plan of every query in the block, including writes."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()

    def run_marker_query() -> int:
        spark.range(0).collect()
        listener_bus.waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    plans, start_id = [], run_marker_query()
    yield plans
    for execution_id in range(start_id + 1, run_marker_query()):
        if (execution := status_store.execution(execution_id)).isDefined():
            plans.append(
                execution.get()
                .physicalPlanDescription()
                .partition("== Initial Plan ==")[0]
            )


class SimulatedFailure(Exception):
    pass


@contextmanager
def stopped_before_commit(folder: str, number: int):
    """Simulate a job failure after its data is written but before the store commits manifest `number`."""
    original_commit = Manifest.commit

    def commit_or_fail(manifest: Manifest, content: dict) -> None:
        if manifest.folder == f"{folder}/_manifests" and manifest.number + 1 == number:
            raise SimulatedFailure
        original_commit(manifest, content)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(Manifest, "commit", commit_or_fail)
        yield


def without_broadcasts(spark: SparkSession):
    """Disable automatic broadcast joins so that queries are planned as they would be at cluster scale."""
    return settings(
        spark,
        {
            f"spark.sql.{scope}autoBroadcastJoinThreshold": "-1"
            for scope in ("", "adaptive.")
        },
    )


def _sort_rows(pdf: pd.DataFrame) -> pd.DataFrame:
    non_float_cols = [name for name in pdf if pdf[name].dtype.kind != "f"]
    pdf = pdf.assign(**{name: pdf[name].map(str) for name in non_float_cols})
    sort_keys = pdf[non_float_cols].join(pdf.drop(columns=non_float_cols).round(5))
    return pdf.loc[sort_keys.sort_values(list(sort_keys.columns)).index].reset_index(
        drop=True
    )


def _row_xml(row_idx: int, values: list) -> str:
    cells = []
    for col_idx, value in enumerate(values):
        address = f"{chr(ord('A') + col_idx)}{row_idx + 1}"
        if isinstance(value, str):
            cells.append(
                f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
            )
        elif value is not None:
            cells.append(f'<c r="{address}"><v>{value}</v></c>')
    return f'<row r="{row_idx + 1}">{"".join(cells)}</row>'
