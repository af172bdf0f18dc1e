"""Distributed cell extraction from xlsx workbooks.

A zip archive is not splittable, but nearly all the cost is in parsing its XML. The first stage therefore splits
each sheet into chunks at row boundaries, and a shuffle distributes the chunks across the cluster for parsing.
"""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree
from xml.parsers import expat

import pandas as pd
from pyspark.sql import DataFrame

from gridloom import schemas
from gridloom.operators.skew import spread
from gridloom.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

CHUNK_BYTES = 1 << 19

_CHUNK_SCHEMA = {
    "path": "string",
    "sheet": "string",
    "first_row": "int",
    "xml": "binary",
    "strings": "map<int, string>",
    "reason": "string",
}
_CELL_SCHEMA = {**schemas.SHEET_CELLS, "is_number": "boolean", "reason": "string"}

# Matches a row's opening tag and captures the row number, if present.
_ROW_TAG = re.compile(rb"<(?:\w+:)?row(?:\s[^>]*?\br=[\"'](\d+)|\sr=[\"'](\d+)|[\s/>])")
_ROWS_END = re.compile(rb"</(?:\w+:)?sheetData\s*>")
# Captures the value of a cell of type "s", which is an index into the workbook's shared strings.
_STRING_INDEX = re.compile(
    rb"\st=[\"']s[\"'][^>]*(?<!/)>(?:(?!</(?:\w+:)?c>).)*?<(?:\w+:)?v(?:\s[^>]*)?>\s*(\d+)",
    re.DOTALL,
)
_ESCAPED_CHARACTER = re.compile(r"_x((?![Dd][89A-Fa-f])[0-9A-Fa-f]{4})_")
_READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    expat.ExpatError,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


def extract_cells(workbooks: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Return one row per non-empty cell: `path`, `sheet`, `row_idx`, `col_idx`, `cell` as a string, and `is_number`.

    Formula cells return their cached result. A corrupt or incomplete workbook produces no cells, only a single
    error row with its path and a `reason`.
    """

    def split_workbooks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                try:
                    rows = [
                        (path, *chunk, None)
                        for chunk in _split_workbook(content, chunk_bytes)
                    ]
                except _READ_ERRORS as error:
                    rows = [
                        (path, None, 0, None, None, f"unreadable_workbook: {error}")
                    ]
                if rows:
                    yield pd.DataFrame(rows, columns=list(_CHUNK_SCHEMA))

    def parse_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, sheet, first_row, xml, shared_strings, reason in batch.itertuples(
                index=False
            ):
                cells = (
                    [(None, None, None, None)]
                    if reason
                    else _parse_cells(xml, first_row, shared_strings)
                )
                if rows := [(path, sheet, *cell, reason) for cell in cells]:
                    yield pd.DataFrame(rows, columns=list(_CELL_SCHEMA))

    chunks = spread(workbooks.select("path", "content"), "path").mapInPandas(
        split_workbooks, schemas.to_ddl(_CHUNK_SCHEMA)
    )
    return spread(chunks, "path", "sheet", "first_row").mapInPandas(
        parse_chunks, schemas.to_ddl(_CELL_SCHEMA)
    )


def _split_workbook(content: bytes, chunk_bytes: int) -> Iterator[tuple]:
    """Yield the sheet name, first row index, compressed XML and referenced shared strings of each workbook chunk."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    relationships = ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    parts = {
        rel.get("Id"): posixpath.normpath(posixpath.join("/xl", rel.attrib["Target"]))[
            1:
        ]
        for rel in relationships
    }
    shared_strings = [
        _extract_display_text(item)
        for rel in relationships
        if rel.attrib["Type"].endswith("/sharedStrings")
        for item in ElementTree.fromstring(archive.read(parts[rel.get("Id")])).iterfind(
            "{*}si"
        )
    ]
    for sheet in ElementTree.fromstring(archive.read("xl/workbook.xml")).iterfind(
        "{*}sheets/{*}sheet"
    ):
        attributes = {name.rpartition("}")[2]: value for name, value in sheet.items()}
        for first_row, xml in _split_sheet(
            archive.read(parts[attributes["id"]]), chunk_bytes
        ):
            expat.ParserCreate(namespace_separator=" ").Parse(xml, True)
            used_strings = {
                int(index): shared_strings[int(index)]
                for index in _STRING_INDEX.findall(xml)
            }
            yield attributes["name"], first_row, zlib.compress(xml, 1), used_strings


def _split_sheet(xml: bytes, chunk_bytes: int) -> Iterator[tuple[int, bytes]]:
    """Split a sheet at row boundaries into standalone documents that each keep the XML before and after the rows."""
    split_points, row_idx = [], -1
    for match in _ROW_TAG.finditer(xml):
        row_idx = int(match[match.lastindex]) - 1 if match.lastindex else row_idx + 1
        if not split_points or match.start() - split_points[-1][1] >= chunk_bytes:
            split_points.append((row_idx, match.start()))
    end_tag = _ROWS_END.search(xml)
    if not split_points or not end_tag:
        yield 0, xml
        return
    end_offsets = [start for _, start in split_points[1:]] + [end_tag.start()]
    for (first_row, start), end in zip(split_points, end_offsets):
        yield first_row, xml[: split_points[0][1]] + xml[start:end] + xml[
            end_tag.start() :
        ]


def _parse_cells(
    xml: bytes, first_row: int, shared_strings: dict[int, str]
) -> Iterator[tuple[int, int, str, bool]]:
    sheet = ElementTree.fromstring(zlib.decompress(xml))
    namespace = sheet.tag[: sheet.tag.find("}") + 1]
    row_idx = first_row - 1
    for row in sheet.iterfind(f"{namespace}sheetData/{namespace}row"):
        row_idx = int(row.get("r")) - 1 if row.get("r", "").isdecimal() else row_idx + 1
        col_idx = -1
        for cell in row.iter(f"{namespace}c"):
            col_idx = _column_index(cell.get("r")) if cell.get("r") else col_idx + 1
            cell_type = cell.get("t", "n")
            text = cell.findtext(f"{namespace}v", "")
            if cell_type == "inlineStr":
                text = "".join(
                    _extract_display_text(item) for item in cell.iter(f"{namespace}is")
                )
            elif cell_type == "s":
                text = (
                    shared_strings.get(int(text)) if text.strip().isdecimal() else None
                )
            elif cell_type == "b":
                text = {"0": "FALSE", "1": "TRUE"}.get(text)
            if text:
                yield row_idx, col_idx, text, cell_type == "n"


def _extract_display_text(item: ElementTree.Element) -> str:
    """Concatenate plain text and rich text runs, excluding phonetic hints."""
    text = "".join(
        part.text or ""
        for part in (*item.iterfind("{*}t"), *item.iterfind("{*}r/{*}t"))
    )
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _column_index(address: str) -> int:
    index = 0
    for letter in address.rstrip("0123456789"):
        index = index * 26 + ord(letter) - ord("A") + 1
    return index - 1
