"""Readers for Parquet files written with pandas by single-machine tools: result bundles and prepared profiles.

These files have schema drift: nanosecond timestamps, varying integer widths, untyped empty columns, and columns
missing from older runs. No single schema can read them all, so tasks inspect the footers and the files are grouped by
layout (physical schema). Each group goes through Spark's native reader, which splits large files and prunes columns.
Only files that it cannot fully read, and files stored as binary content in a table, are cast with Arrow, one at a time.
"""

import json
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridloom import schemas
from gridloom.functions import ends_in, finite, named
from gridloom.operators.skew import salted_join, spread
from gridloom.operators.stacking import union_by_name
from gridloom.tasks import register_pickle_by_value
from gridloom.workspace import materialize

register_pickle_by_value(__name__)

# File name of each result table within a bundle.
BUNDLE_FILES = {
    "optimal_capacities": "optimal_capacities.parquet",
    "hourly_dispatch": "hourly_dispatch.parquet",
    "hourly_prices": "hourly_prices.parquet",
    "hourly_flows": "hourly_interconnector_flows.parquet",
    "hourly_storage_levels": "hourly_storage_state_of_charge.parquet",
}
REQUIRED_FILES = tuple(BUNDLE_FILES[name] for name in schemas.REQUIRED_RESULTS)
RESULT_COLUMNS = {
    name: dtype
    for table in schemas.RESULT_TABLES.values()
    for name, dtype in table.items()
    if name not in schemas.MODEL_RUNS
}

# Maps source column names to their canonical names.
_COLUMN_RENAMES = {
    "generator": "asset",
    "storage_unit": "asset",
    "timestamp": "timestep",
}

_INTEGER_TYPES = {
    "int8": "tinyint",
    "int16": "smallint",
    "int32": "int",
    "int64": "bigint",
}
_NANOSECOND_TIMESTAMP = "timestamp[ns]"
# For each target type, the compatible Arrow source types and the Spark type each is read as.
_COMPATIBLE_TYPES = {
    **dict.fromkeys(("smallint", "int", "bigint"), _INTEGER_TYPES),
    **dict.fromkeys(
        ("float", "double"), {**_INTEGER_TYPES, "float": "float", "double": "double"}
    ),
    "string": {"string": "string", "large_string": "string"},
    "timestamp_ntz": {
        "timestamp[ms]": "timestamp_ntz",
        "timestamp[us]": "timestamp_ntz",
        _NANOSECOND_TIMESTAMP: "bigint",
    },
}
_FILE_METADATA_SCHEMA = {"path": "string", "fault": "string", "has_bus": "boolean"}


class ParquetFiles:
    """Reads many Parquet files into the target schema `columns`. Missing columns and non-finite numbers become null.

    `file_uris` maps the output `path` of each standalone file to its URI. `packed_files` holds the `path` and binary
    `content` of additional files. A file has a fault if it cannot be fully read, contains a value that cannot be cast
    safely, or lacks a `required` column. Like Spark's file index, this keeps a driver-side entry per standalone file.
    """

    def __init__(
        self,
        spark: SparkSession,
        columns: schemas.Schema,
        file_uris: Mapping[str, str],
        packed_files: DataFrame | None = None,
        required: Sequence[str] = (),
    ):
        self._spark = spark
        self._columns = columns
        self._loose = file_uris
        self._layouts, self._damaged = (
            self._sort_by_layout(required) if file_uris else ({}, [])
        )
        binary_dfs = (
            [] if packed_files is None else [packed_files.select("path", "content")]
        )
        if (
            fallback_paths := file_uris.keys()
            - self._layouts.keys()
            - set(self._damaged)
        ):
            contents = spark.read.load(
                self._globs(fallback_paths), "binaryFile"
            ).select("_metadata.file_path", "content")
            binary_dfs.append(self._with_path(contents, fallback_paths))
        self._decoded = schemas.empty(spark, {**_FILE_METADATA_SCHEMA, **columns})
        if binary_dfs:
            self._decoded = materialize(
                _decode_files(union_by_name(*binary_dfs), columns, required)
            )

    def faults(self) -> DataFrame:
        """Return the `path` and `fault` of each invalid file."""
        corrupt_files = self._listing(path=self._damaged).selectExpr(
            "path", "'unreadable'"
        )
        return (
            self._decoded.where("fault IS NOT NULL")
            .select("path", "fault")
            .union(corrupt_files)
        )

    def rows(self, suffix: str = "") -> DataFrame:
        """Return the rows of files whose `path` ends with `suffix`. `has_bus` flags files with a `bus` column.

        The result may include some of the rows of an invalid file.
        """
        decoded = (
            self._decoded.where("fault IS NULL")
            .where(ends_in("path", [suffix]))
            .drop("fault")
        )
        layouts = {
            path: layout
            for path, layout in self._layouts.items()
            if path.endswith(suffix)
        }
        return (
            union_by_name(
                decoded, self._with_path(self._scan(layouts), layouts).drop("lossy")
            )
            if layouts
            else decoded
        )

    def _sort_by_layout(
        self, required: Sequence[str]
    ) -> tuple[dict[str, str], list[str]]:
        """Return the layouts of the files Spark fully reads in a validation scan, and the paths with corrupt footers."""
        listing = spread(
            self._listing(path=self._loose, uri=self._loose.values()), "path"
        )
        read_footers = partial(_read_footers, columns=self._columns, required=required)
        footers = listing.mapInArrow(
            read_footers, "path string, layout string, rows bigint, damaged boolean"
        ).collect()
        layouts, valid_counts = {
            file.path: file.layout for file in footers if file.layout
        }, {}
        if layouts:
            # The digest is computed only to force the reader to decode every column.
            aggregates = named(
                rows="count_if(NOT lossy)",
                digest=f"max(xxhash64({', '.join(self._columns)}))",
            )
            file_stats = (
                self._scan(layouts, ignoreCorruptFiles=True)
                .groupBy("file_path")
                .agg(*aggregates)
            )
            valid_counts = {file.file_path: file.rows for file in file_stats.collect()}
        readable = (
            file
            for file in footers
            if file.layout
            and file.rows == valid_counts.get(self._file_path(file.path), 0)
        )
        return {file.path: file.layout for file in readable}, [
            file.path for file in footers if file.damaged
        ]

    def _scan(self, layouts: Mapping[str, str], **options: bool) -> DataFrame:
        paths_by_layout = defaultdict(list)
        session = _clone_session_with_nanos_as_long(self._spark)
        for path, layout in layouts.items():
            paths_by_layout[layout].append(path)
        schema = {
            "file_path": "string",
            "has_bus": "boolean",
            "lossy": "boolean",
            **self._columns,
        }
        scans = [schemas.empty(self._spark, schema)]
        for layout, paths in paths_by_layout.items():
            read_schema, exprs = _build_conversion(json.loads(layout), self._columns)
            scan = session.read.load(
                self._globs(paths),
                "parquet",
                read_schema,
                **{"ignoreCorruptFiles": False, **options},
            )
            scans.append(
                schemas.conform(
                    scan.select("_metadata.file_path", *named(**exprs)), schema
                )
            )
        return union_by_name(*scans)

    def _with_path(self, df: DataFrame, paths: Iterable[str]) -> DataFrame:
        path_lookup = self._listing(file_path=map(self._file_path, paths), path=paths)
        return salted_join(df, path_lookup, ["file_path"], spread_by=df.columns).drop(
            "file_path"
        )

    def _listing(self, **columns: Iterable[str]) -> DataFrame:
        table = pa.table(
            {
                name: pa.array(list(values), pa.string())
                for name, values in columns.items()
            }
        )
        return self._spark.createDataFrame(table)

    def _file_path(self, path: str) -> str:
        """Return a file's URI as Spark reports it in `_metadata.file_path`, which omits an empty host."""
        return self._loose[path].replace(":///", ":/", 1)

    def _globs(self, paths: Iterable[str]) -> list[str]:
        return [
            re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(self._loose[path]))
            for path in paths
        ]


def list_files(
    spark: SparkSession, root: str, pattern: str = "*.parquet"
) -> dict[str, str]:
    """Map the absolute path of each matching file at or under `root` to its URI, including empty files."""
    files = spark.read.load(
        root, "binaryFile", recursiveFileLookup=True, pathGlobFilter=pattern
    )
    return {unquote(urlsplit(uri).path): uri for uri in files.inputFiles()}


def _clone_session_with_nanos_as_long(spark: SparkSession) -> SparkSession:
    """Clone the session to read nanosecond timestamps as longs. A scan keeps the config of the session it came from."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(name, value)
    session.conf.set("spark.sql.legacy.parquet.nanosAsLong", True)
    return session


def _read_footers(
    batches: Iterator[pa.RecordBatch], columns: schemas.Schema, required: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Read each file's Parquet footer. Files that Arrow cannot access get no layout, so Spark loads them as binary."""
    schema = pa.schema(
        {
            "path": pa.string(),
            "layout": pa.string(),
            "rows": pa.int64(),
            "damaged": pa.bool_(),
        }
    )

    def read_footer(path: str, uri: str) -> dict:
        try:
            file_system, fs_path = FileSystem.from_uri(quote(uri, safe="%/:@"))
            file = file_system.open_input_file(fs_path)
        except (pa.ArrowException, OSError):
            return {"path": path}
        try:
            with file, pq.ParquetFile(file) as parquet:
                layout = _infer_layout(parquet.schema_arrow, columns, required)
                return {
                    "path": path,
                    "layout": layout,
                    "rows": parquet.metadata.num_rows,
                }
        except (pa.ArrowException, OSError) as error:
            return {"path": path, "damaged": isinstance(error, pa.ArrowInvalid)}

    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            [read_footer(**file) for file in batch.to_pylist()], schema
        )


def _infer_layout(
    schema: pa.Schema, columns: schemas.Schema, required: Sequence[str]
) -> str | None:
    """Return the Arrow types of the selected columns by source name as JSON, or None if the schema is incompatible."""
    fields = [
        field for field in schema if _normalize_column_name(field.name) in columns
    ]
    types = {
        field.name: str(
            field.type.value_type if pa.types.is_dictionary(field.type) else field.type
        )
        for field in fields
    }
    names = set(map(_normalize_column_name, types))
    readable = all(
        dtype == "null"
        or dtype in _COMPATIBLE_TYPES[columns[_normalize_column_name(label)]]
        for label, dtype in types.items()
    )
    unique_and_complete = len(names) == len(fields) and names.issuperset(required)
    return (
        json.dumps(types, sort_keys=True) if readable and unique_and_complete else None
    )


def _build_conversion(
    layout: Mapping[str, str], columns: schemas.Schema
) -> tuple[StructType, dict[str, str]]:
    """Build a layout's read schema and the SQL expressions for the target columns, `lossy` and `has_bus`."""
    read_schema = StructType()
    exprs = {}
    lossy_conditions = ["false"]
    for label, dtype in layout.items():
        if dtype == "null":
            continue
        name, expr = _normalize_column_name(label), label
        read_schema.add(
            label, StructType.fromDDL(_COMPATIBLE_TYPES[columns[name]][dtype])
        )
        if dtype == _NANOSECOND_TIMESTAMP:
            expr = f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + ({label} DIV 1000) * INTERVAL 1 MICROSECOND"
        elif columns[name] in ("float", "double"):
            expr = finite(f"CAST({label} AS {columns[name]})")
        elif dtype in _INTEGER_TYPES:
            expr = f"try_cast({label} AS {columns[name]})"
            lossy_conditions.append(f"{label} IS NOT NULL AND {expr} IS NULL")
        exprs[name] = expr
    return read_schema, {
        "lossy": " OR ".join(lossy_conditions),
        "has_bus": str("bus" in layout),
        **exprs,
    }


def _decode_files(
    files: DataFrame, columns: schemas.Schema, required: Sequence[str]
) -> DataFrame:
    """Decode each file's binary `content` with Arrow. For an invalid file, the last row reports the `fault`."""
    schema = StructType.fromDDL(schemas.to_ddl({**_FILE_METADATA_SCHEMA, **columns}))
    arrow_schema = to_arrow_schema(schema)
    dtypes = dict(zip(arrow_schema.names, arrow_schema.types))

    def decode_file(path: str, content: pa.Buffer) -> Iterator[pa.RecordBatch]:
        parquet = pq.ParquetFile(pa.BufferReader(content))
        labels = parquet.schema_arrow.names
        if missing := sorted(set(required) - set(map(_normalize_column_name, labels))):
            yield pa.RecordBatch.from_pylist(
                [{"path": path, "fault": f"lacks {', '.join(missing)}"}], arrow_schema
            )
            return
        for batch in parquet.iter_batches(use_threads=False):
            data = {
                _normalize_column_name(label): batch[label]
                for label in labels
                if _normalize_column_name(label) in columns
            }
            data = {
                name: _safe_cast(values, dtypes[name]) for name, values in data.items()
            }
            for name, value in (("path", path), ("has_bus", "bus" in labels)):
                data[name] = pa.repeat(pa.scalar(value, dtypes[name]), len(batch))
            arrays = [
                data[name] if name in data else pa.nulls(len(batch), dtype)
                for name, dtype in dtypes.items()
            ]
            yield pa.record_batch(arrays, arrow_schema)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                try:
                    yield from decode_file(path, content.as_buffer())
                except (pa.ArrowException, OSError, KeyError):
                    yield pa.RecordBatch.from_pylist(
                        [{"path": path, "fault": "unreadable"}], arrow_schema
                    )

    return files.select("path", "content").mapInArrow(decode_batches, schema)


def _normalize_column_name(label: str) -> str:
    return _COLUMN_RENAMES.get(label, label)


def _safe_cast(values: pa.Array, kind: pa.DataType) -> pa.Array:
    """Cast without data loss, except that timestamps may lose nanoseconds. Non-finite floats become null."""
    values = values.cast(kind, safe=not pa.types.is_timestamp(kind))
    return (
        pc.if_else(pc.is_finite(values), values, None)
        if pa.types.is_floating(kind)
        else values
    )
