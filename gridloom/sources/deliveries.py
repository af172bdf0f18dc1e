"""Readers for raw input files in a data folder: CSV, JSON and YAML text, Excel workbooks and Parquet."""

from collections.abc import Callable, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridloom import schemas
from gridloom.errors import InputError
from gridloom.functions import ends_in, named
from gridloom.functions.windows import earlier
from gridloom.operators.skew import broadcast_if_small, filter_by_keys
from gridloom.operators.stacking import union_by_name
from gridloom.schemas import TABLES
from gridloom.sources import workbooks
from gridloom.sources.filesystem import Location
from gridloom.sources.pandas_files import ParquetFiles, list_files
from gridloom.sources.tables import Tables
from gridloom.workspace import materialize

_WORKBOOK_GLOB = "*.xlsx"


class DeliveryReader:
    """Reads files recursively from a folder, identifying each by its relative `path`.

    Millions of small files are slow to list and open, so they may also be packed into the folder's `file_lines`,
    `workbooks`, `sheet_cells`, `case_files` and `bundle_files` tables. These tables are read together with the
    directory tree, and a loose file overrides a packed file with the same path. Every `subfolder` must end in a
    slash, or be empty to read the whole tree.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._tables = Tables(spark, folder)

    def paths(self, subfolder: str) -> DataFrame:
        """List each file's `path` without reading its content. The result may contain duplicates."""
        return self._both(
            "file_lines", subfolder, "*", lambda: self._tree(subfolder, "*")
        ).select("path")

    def lines(self, subfolder: str, suffixes: Sequence[str] = (".csv",)) -> DataFrame:
        """Read numbered lines from files ending in one of `suffixes`. Packed lines may contain duplicates."""
        pattern = f"*{{{','.join(suffixes)}}}"
        read_loose = partial(read_lines, self.spark, self.folder, subfolder, pattern)
        return self._both("file_lines", subfolder, pattern, read_loose).where(
            ends_in("path", suffixes)
        )

    def without_repeats(self, lines: DataFrame) -> DataFrame:
        """Deduplicate `lines`. Only packed lines can have duplicates, so skip the shuffle if all files are loose."""
        return lines.distinct() if self._tables.has("file_lines") else lines

    def files(self, table: str, subfolder: str = "", names: str = "*") -> DataFrame:
        """Read the `path` and `content` of files packed into `table` and of loose files matching the `names` glob."""
        return self._both(
            table,
            subfolder,
            names,
            lambda: schemas.conform(self._tree(subfolder, names), TABLES[table]),
        )

    def parquet_files(
        self, table: str, subfolder: str, names: Sequence[str], columns: schemas.Schema
    ) -> ParquetFiles:
        """Find Parquet files matching `names`, loose or packed into `table`, using `columns` as the read schema."""
        root = Location(self.spark, self.folder).absolute_path()
        search_folder = f"{self.folder}/{subfolder}"
        loose_files = {}
        if (
            not self._tables.has(table)
            or Location(self.spark, search_folder).is_folder()
        ):
            uris_by_path = list_files(
                self.spark,
                _require_folder(self.spark, search_folder),
                f"{{{','.join(names)}}}",
            )
            loose_files = {
                path.removeprefix(root).lstrip("/"): uri
                for path, uri in uris_by_path.items()
            }
        if not self._tables.has(table):
            return ParquetFiles(self.spark, columns, loose_files)
        path_filter = F.col("path").startswith(subfolder) & ends_in(
            "path", [f"/{name}" for name in names]
        )
        packed_files = self._tables.read(table).where(path_filter)
        if loose_files:
            packed_files = filter_by_keys(
                packed_files,
                self.spark.createDataFrame(pa.table({"path": list(loose_files)})),
                "left_anti",
            )
        return ParquetFiles(self.spark, columns, loose_files, packed_files)

    def workbooks(self, subfolder: str = "") -> DataFrame:
        """Read the `path` and `content` of each workbook."""
        return self.files("workbooks", subfolder, _WORKBOOK_GLOB)

    def sheet_cells(self, subfolder: str) -> DataFrame:
        """Read the non-empty cells of all sheets. An unreadable workbook yields one row with a rejection `reason`."""

        def read_loose_cells() -> DataFrame:
            return materialize(
                workbooks.extract_cells(self._tree(subfolder, _WORKBOOK_GLOB))
            )

        cells = self._both("sheet_cells", subfolder, _WORKBOOK_GLOB, read_loose_cells)
        return schemas.conform(cells, {**schemas.SHEET_CELLS, "reason": "string"})

    def _tree(self, subfolder: str, names: str) -> DataFrame:
        return read_files(self.spark, self.folder, subfolder, names)

    def _both(
        self,
        table: str,
        subfolder: str,
        names: str,
        read_loose: Callable[[], DataFrame],
    ) -> DataFrame:
        if not self._tables.has(table):
            return read_loose()
        packed_rows = self._tables.read(table).where(
            F.col("path").startswith(subfolder)
        )
        has_folder = Location(self.spark, f"{self.folder}/{subfolder}").is_folder()
        if (
            not has_folder
            or not (loose_files := self._tree(subfolder, names)).inputFiles()
        ):
            return packed_rows
        return union_by_name(
            filter_by_keys(packed_rows, loose_files.select("path"), "left_anti"),
            read_loose(),
        )


def read_lines(
    spark: SparkSession, folder: str, subfolder: str = "", names: str = "*.csv"
) -> DataFrame:
    """Read matching files under `subfolder` as lines, with paths relative to `folder` and zero-based line numbers.

    Spark's CSV reader cannot skip a preamble or handle a different header in each file, so lines are
    numbered here and parsed later. Large files are still read in parallel blocks: a line's number is its
    offset within its block plus the line count of all preceding blocks.
    """
    text = spark.read.schema("line string").text(
        _require_folder(spark, f"{folder}/{subfolder}"),
        recursiveFileLookup=True,
        pathGlobFilter=names,
    )
    position_columns = named(
        path=_relative_path(spark, folder),
        block="_metadata.file_block_start",
        position="monotonically_increasing_id()",
    )
    lines = materialize(text.select("line", *position_columns))
    preceding_blocks = earlier(Window.partitionBy("path").orderBy("block"))
    blocks = materialize(
        lines.groupBy("path", "block")
        .agg(*named(first_position="min(position)", length="count(*)"))
        .withColumn("lines_before", F.sum("length").over(preceding_blocks))
    )
    line_no = F.expr("coalesce(lines_before, 0) + position - first_position")
    numbered_lines = lines.join(
        broadcast_if_small(blocks), ["path", "block"]
    ).withColumn("line_no", line_no)
    return schemas.conform(numbered_lines, schemas.FILE_LINES)


def read_files(
    spark: SparkSession, folder: str, subfolder: str = "", names: str = "*"
) -> DataFrame:
    """Read matching files under `subfolder`, with paths relative to `folder`. Selecting only `path` reads no content."""
    search_folder = _require_folder(spark, f"{folder}/{subfolder}")
    files = spark.read.load(
        search_folder, "binaryFile", recursiveFileLookup=True, pathGlobFilter=names
    )
    return files.select(_relative_path(spark, folder).alias("path"), "content")


def _require_folder(spark: SparkSession, folder: str) -> str:
    if not Location(spark, folder).is_folder():
        raise InputError(f"there is no folder {folder}")
    return folder


def _relative_path(spark: SparkSession, folder: str) -> Column:
    """Return each row's source file path relative to `folder`."""
    encoded_path = F.regexp_replace(
        "_metadata.file_path", "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", ""
    )
    # Spark percent-encodes the path but leaves "+" unescaped, which url_decode would turn into a space.
    absolute_path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    root = Location(spark, folder).absolute_path().rstrip("/") + "/"
    return F.substr(absolute_path, F.lit(len(root) + 1))
