"""Tests for ingesting CSV files and workbooks from disk."""

from datetime import datetime

import pytest

from gridloom import plain_sql, schemas
from gridloom.errors import InputError
from gridloom.operators.wide_profiles import FactorLayout
from gridloom.plans.ingest import deliveries
from gridloom.sources import workbooks
from gridloom.sources.deliveries import read_lines
from tests.support import (
    assert_same_rows,
    make_df,
    query,
    collect_tuples,
    settings,
    make_workbook,
    write_files,
)

# All files in this module, including the malformed ones, are synthetic test data.
PREAMBLE = "free text, with commas\n" * 10
SOLAR_PATH = "cf/2030/CF_SolarPV_2030_Ø+1 %_edition 2023.2.csv"
FACTOR_FILES = {
    SOLAR_PATH: PREAMBLE
    + "Date,Hour,1982.0,1984.0\r\n01.02.,1,0.25,0.5\r\n31.12.,25,0.75,\r\n29.02.,1,n/a,1\r\n",
    "cf/2040/CF_SolarPV_2040_Ø+1 %_edition 1.csv": PREAMBLE
    + "Date,Time,1982\n01.02.,1,0.25\n",
    "cf/2030/notes.csv": "nothing",
}
DEMAND_SHEET = {
    7: ["Date", "Month", "Day", "Hour", 1982, 1983],
    8: [1, 0, 1, 0, 10, 20],
    9: [1, 0, 1, 1, 11, "x"],
    11: ["Sum"],
}
CATALOG_SHEET = {
    1: [None, None, 2030, 2050, 2030, "Note"],
    2: [None, None, "ctrl", "CTRL", "lower", "ctrl"],
    8: [None, None, 30, 30, 25, "x"],
    15: [None, None, 1.0, 0.5, 0.75, "y"],
}


@pytest.mark.parametrize("suffix", ["parquet", "csv"])
def test_capacity_factor_ingest_writes_long_table_and_reports(spark, tmp_path, suffix):
    source = write_files(tmp_path / "in box", FACTOR_FILES)
    factors_df = deliveries.capacity_factor_ingest(
        spark, source, f"{tmp_path}/cf.{suffix}"
    )

    assert collect_tuples(
        factors_df, "weather_year", "timestep", "capacity_factor"
    ) == [
        (1982, datetime(1982, 2, 1), 0.25),
        (1982, datetime(1983, 1, 1), 0.75),
        (1984, datetime(1984, 2, 1), 0.5),
        (1984, datetime(1984, 2, 29), 1.0),
        (1984, datetime(1985, 1, 1), None),
    ]
    assert set(collect_tuples(factors_df, "zone", "technology", "source_file")) == {
        ("Ø+1 %", "solar", SOLAR_PATH.split("/")[-1])
    }
    quarantine_df = spark.read.parquet(f"{tmp_path}/cf.quarantine.parquet")
    assert collect_tuples(quarantine_df, "reason", "line_no") == [
        ("bad_date", 13),
        ("calendar_column_missing", None),
    ]
    missing_df = spark.read.parquet(f"{tmp_path}/cf.missing.parquet")
    assert collect_tuples(missing_df, "target_year", "technology") == [
        (2030, "onshore_wind"),
        (2040, "onshore_wind"),
    ]


def test_rerun_with_custom_layout_overwrites_table(spark, tmp_path):
    output = f"{tmp_path}/cf.parquet"
    deliveries.capacity_factor_ingest(
        spark, write_files(tmp_path / "first", FACTOR_FILES), output
    )
    second_source = write_files(
        tmp_path / "second",
        {"2030/X_PV_2030_Z_edition 1.csv": "Date,Hour,1990\n01.01.,1,0.5"},
    )
    layout = FactorLayout(
        folder="",
        prefix="X",
        kinds={"PV": "solar"},
        preamble_lines=0,
        target_years=[2030],
    )
    factors_df = deliveries.capacity_factor_ingest(
        spark, second_source, output, layout, strict=True
    )
    assert collect_tuples(factors_df, "zone", "weather_year") == [("Z", 1990)]


def test_strict_modes_fail_on_missing_files(spark, tmp_path, awkward_dir):
    source = write_files(tmp_path / "in", FACTOR_FILES)
    with pytest.raises(InputError, match="onshore_wind"):
        deliveries.capacity_factor_ingest(
            spark, source, f"{tmp_path}/cf.csv", strict=True
        )
    with pytest.raises(InputError, match="missing"):
        deliveries.missing_source_files(spark, awkward_dir, strict=True)


def test_rejects_unknown_output_suffix_and_non_table_folder(spark, tmp_path, small_dir):
    with pytest.raises(InputError, match="must end in"):
        deliveries.capacity_factor_ingest(spark, small_dir, f"{tmp_path}/cf.xlsx")
    write_files(tmp_path / "mine.csv", {"thesis.txt": "keep me"})
    with pytest.raises(InputError, match="not a table"):
        deliveries.capacity_factor_ingest(spark, small_dir, f"{tmp_path}/mine.csv")
    assert (tmp_path / "mine.csv/thesis.txt").read_text() == "keep me"


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    source = write_files(
        tmp_path, {"a/long.csv": "\n".join(str(n) for n in range(5000))}
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        lines_df = read_lines(spark, source)
    assert collect_tuples(lines_df) == [("a/long.csv", n, str(n)) for n in range(5000)]


def test_demand_ingest_writes_long_table_and_reports(spark, tmp_path):
    workbook = make_workbook({"DKE1": DEMAND_SHEET, "Notes": {0: ["hello"]}})
    source = write_files(
        tmp_path / "in",
        {"demand/b/2030_a b.xlsx": workbook, "demand/b/2040_torn.xlsx": workbook[:-40]},
    )
    demand_df = deliveries.demand_ingest(spark, source, f"{tmp_path}/demand.csv")

    assert collect_tuples(demand_df, "zone", "timestep", "demand_mw") == [
        ("DKE1", datetime(1982, 1, 1, 0), 10),
        ("DKE1", datetime(1982, 1, 1, 1), 11),
        ("DKE1", datetime(1983, 1, 1, 0), 20),
        ("DKE1", datetime(1983, 1, 1, 1), None),
    ]
    reasons = collect_tuples(
        spark.read.parquet(f"{tmp_path}/demand.quarantine.parquet"), "reason"
    )
    assert [reason.split(":")[0] for (reason,) in reasons] == [
        "bad_hour",
        "bad_hour",
        "no_header",
        "unreadable_workbook",
    ]
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/demand.summary.parquet")) == [
        (None, 4, 10, 20, 41e-6),
        (1982, 2, 10, 11, 21e-6),
        (1983, 2, 20, 20, 20e-6),
    ]


def test_demand_from_workbooks_matches_reference_sql(spark, awkward_dir):
    columns = ["target_year", "weather_year", "zone", "timestep", "demand_mw"]
    expected = query(awkward_dir, plain_sql.build_query("delivered_demand"))[columns]
    assert_same_rows(
        deliveries.demand_ingest(spark, awkward_dir)
        .select(*columns)
        .toArrow()
        .to_pandas(),
        expected,
    )


def test_cell_scan_returns_exactly_the_source_cells(
    spark, awkward_dir, awkward_tables, tmp_path
):
    expected = {
        (c["path"], c["sheet"], c["row_idx"], c["col_idx"]): c["cell"]
        for c in awkward_tables["sheet_cells"]
    }
    actual = deliveries.workbook_cell_scan(spark, awkward_dir, str(tmp_path)).collect()
    assert sorted(row[:4] for row in actual) == sorted(expected)
    for *cell_key, number, text in actual:
        assert (
            text == expected[tuple(cell_key)]
            if number is None
            else (number, text) == (float(expected[tuple(cell_key)]), None)
        )
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/quarantine.parquet"), "path"
    ) == [("demand/torn/2030_x.xlsx",)]


@pytest.mark.parametrize("piece_bytes", [1, workbooks.CHUNK_BYTES])
def test_parses_all_cell_types_regardless_of_chunk_size(spark, piece_bytes):
    shared_strings = """<si><t xml:space="preserve"> ø </t></si>
        <si><r><t>ri</t></r><r><t>ch_x000D_</t></r><rPh><t>hint</t></rPh></si><si><t/></si>"""
    rows_xml = """<row r="4" spans="1:2"><c r="AB4" t="s"><v>0</v></c><c t='s'><v>1</v></c><c t="s"><v>2</v></c></row>
        <row><c t="s"/><c><f>1+6</f><v>7</v></c><c t="str"><f>A1</f><v>007</v></c></row><row/>
        <row><c t="b"><v>1</v></c><c t="e"><v>#N/A</v></c><c s="3"/></row>
        <row ht="9" r="90"><c r="A90" t="inlineStr"><is><t>&lt;row&gt;</t></is></c></row>"""
    files = {
        "sound": make_workbook({"Tab & more": rows_xml, "Empty": ""}, shared_strings),
        "broken in its second sheet": make_workbook(
            {"Fine": {0: [1]}, "Torn": '<row r="1"><c></row>'}
        ),
        "points at no string": make_workbook(
            {"Tab": '<row><c t="s"><v>5</v></c></row>'}
        ),
        "empty": b"",
    }
    files_df = make_df(
        spark,
        schemas.BINARY_FILES,
        [{"path": path, "content": content} for path, content in files.items()],
    )
    cells_df = workbooks.extract_cells(files_df, piece_bytes)

    assert collect_tuples(
        cells_df.where("reason IS NULL"), "row_idx", "col_idx", "cell", "is_number"
    ) == [
        (3, 27, " ø ", False),
        (3, 28, "rich\r", False),
        (4, 1, "7", True),
        (4, 2, "007", False),
        (6, 0, "TRUE", False),
        (6, 1, "#N/A", False),
        (89, 0, "<row>", False),
    ]
    assert collect_tuples(cells_df.where("reason IS NOT NULL"), "path") == [
        (path,) for path in sorted(files) if path != "sound"
    ]


def test_catalog_uses_central_estimates_and_interpolates(spark, tmp_path):
    sheets = {
        "20 Turbines": CATALOG_SHEET,
        "solar": {**CATALOG_SHEET, 1: [None, None, 2030]},
        "tidal": {**CATALOG_SHEET, 8: [None, None, 30, "tbd"]},
        "wave": {0: ["no estimates"]},
    }
    source = write_files(
        tmp_path / "in", {"catalog/spring/data.xlsx": make_workbook(sheets)}
    )
    metric_rows = dict.fromkeys(
        ["wind", "solar", "tidal", "wave"],
        {"lifetime_years": 8, "investment_meur_per_mw": 15},
    )
    output = f"{tmp_path}/catalog.parquet"
    catalog_df = deliveries.tech_catalog_ingest(
        spark, source, output, metric_rows, 2035, (2030, 2050), {"20 Turbines": "wind"}
    )

    assert collect_tuples(
        catalog_df,
        "technology",
        "year",
        "efficiency",
        "investment_meur_per_mw",
        "interpolated",
    ) == [
        ("solar", 2030, None, 1.0, False),
        ("wind", 2030, None, 1.0, False),
        ("wind", 2035, None, 0.875, True),
        ("wind", 2050, None, 0.5, False),
    ]
    output_pdf = query(source, f"SELECT year, edition FROM '{output}/*.parquet'")
    assert list(output_pdf["year"]) == [2030, 2030, 2035, 2050] and set(
        output_pdf["edition"]
    ) == {"spring"}
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/catalog.quarantine.parquet"),
        "technology",
        "reason",
    ) == [
        ("tidal", "cell_is_no_number"),
        ("wave", "no_central_estimate"),
    ]
    missing_anchors_df = spark.read.parquet(
        f"{tmp_path}/catalog.missing_anchors.parquet"
    )
    assert collect_tuples(missing_anchors_df, "technology", "missing_anchor_year") == [
        ("solar", 2050)
    ]


def test_catalog_rejects_unknown_metrics(spark, small_dir):
    with pytest.raises(InputError, match="colour"):
        deliveries.tech_catalog_ingest(
            spark, small_dir, metric_rows={"wind": {"colour": 3}}
        )


def test_ingests_explicitly_listed_files_with_nonstandard_names(spark, tmp_path):
    source = write_files(
        tmp_path,
        {
            **FACTOR_FILES,
            "cf/it's windy.csv": PREAMBLE + "Date,Hour,1990\n01.01.,1,0.5",
        },
    )
    layout = FactorLayout(
        other_files={"cf/it's windy.csv": ("Z", 2035, "offshore_wind")}
    )
    factors_df = deliveries.capacity_factor_ingest(spark, source, layout=layout)
    series_keys = set(collect_tuples(factors_df, "zone", "target_year", "technology"))
    assert series_keys == {("Z", 2035, "offshore_wind"), ("Ø+1 %", 2030, "solar")}


def test_explicit_year_columns_override_detection(spark, tmp_path):
    source = write_files(
        tmp_path, {"catalog/e/x.xlsx": make_workbook({"wind": CATALOG_SHEET})}
    )
    catalog_df = deliveries.tech_catalog_ingest(
        spark, source, year_columns={2030: 4, 2050: 3}
    )
    assert collect_tuples(catalog_df, "year", "investment_meur_per_mw") == [
        (2030, 0.75),
        (2040, 0.625),
        (2050, 0.5),
    ]


def test_rejects_missing_source_folder(spark, tmp_path):
    with pytest.raises(InputError, match="there is no folder"):
        deliveries.demand_ingest(spark, str(tmp_path))
