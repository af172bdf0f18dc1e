"""File sinks: Parquet or CSV for tables, and JSON for documents."""

import uuid
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.errors import InputError
from gridloom.sources.filesystem import Location
from gridloom.workspace import run_concurrently

# Whitespace in names is significant, and names may contain quotes, commas and line breaks.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}
_FORMATS = {".parquet": ("parquet", {}), ".csv": ("csv", _CSV_OPTIONS)}
_SUCCESS_MARKER_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def get_table_format(path: str) -> tuple[str, dict]:
    """Return the Spark format and options for a path's extension. Only .parquet and .csv are supported."""
    for suffix, format_spec in _FORMATS.items():
        if path.lower().endswith(suffix):
            return format_spec
    raise InputError(
        f"cannot tell how to write {path}: the name must end in .parquet or .csv"
    )


def get_sidecar_path(path: str, label: str) -> str:
    """Return the path of a table's sidecar report, e.g. `factors.{label}.parquet` for `factors.csv`."""
    return f"{path.rpartition('.')[0]}.{label}.parquet"


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise if `path` holds anything but a Spark-written table, so that a typo cannot overwrite unrelated data."""
    location = Location(spark, path)
    if not location.exists():
        return
    unexpected_files = [name for name in location.find("*") if not _is_table_part(name)]
    if unexpected_files or not location.is_folder():
        raise InputError(
            f"{path} exists and is not a table from an earlier run; choose another output"
        )


def write_table(table: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` in the format of its extension, and return a DataFrame that reads it back."""
    spark = table.sparkSession
    file_format, options = get_table_format(path)
    require_replaceable(spark, path)
    table.write.save(path, file_format, "overwrite", **options)
    return spark.read.load(path, file_format, table.schema, **options)


def write_with_quarantine(
    parsed: DataFrame, path: str, columns: Sequence[str], location_cols: Sequence[str]
) -> DataFrame:
    """Write `columns` of the valid rows like `write_table`, and quarantine `location_cols` of rows with a `reason`.

    The input is computed once, by a single write to a new staging directory partitioned by `rejected`. The accepted
    partition holds the final data files, which are then moved into place. Each rejected row has its details serialized
    as JSON into the last of `columns`, which must be a string. The existing table is kept until all rows are staged.
    """
    spark, (file_format, options), payload_col = (
        parsed.sparkSession,
        get_table_format(path),
        columns[-1],
    )
    empty_df = parsed.select(*columns).limit(0)
    error_schema = parsed.select(*location_cols, "reason").schema
    staging_dir = f"{path}.staging-{uuid.uuid4().hex}"
    quarantine_path = get_sidecar_path(path, "quarantine")
    accepted_dir = f"{staging_dir}/rejected=false"
    rejected_dir = f"{staging_dir}/rejected=true"
    for output_path in (path, quarantine_path):
        require_replaceable(spark, output_path)

    def scan(folder: str) -> DataFrame:
        return spark.read.load(folder, file_format, empty_df.schema, **options)

    payload = F.when(F.isnull("reason"), F.col(payload_col)).otherwise(
        F.to_json(F.struct(*error_schema.names))
    )
    flagged_df = parsed.select(
        *columns[:-1],
        payload.alias(payload_col),
        F.isnotnull("reason").alias("rejected"),
    )
    try:
        flagged_df.write.save(
            staging_dir, file_format, partitionBy="rejected", **options
        )
        rejected_df = (
            scan(rejected_dir) if Location(spark, rejected_dir).exists() else empty_df
        )
        write_table(
            rejected_df.select(
                F.inline(F.array(F.from_json(payload_col, error_schema)))
            ),
            quarantine_path,
        )
        empty_df.write.option(_SUCCESS_MARKER_KEY, False).save(
            path, file_format, "overwrite", **options
        )
        for name in Location(spark, accepted_dir).find("part-*"):
            Location(spark, f"{accepted_dir}/{name}").move_to(f"{path}/{name}")
        Location(spark, f"{path}/_SUCCESS").create_text("")
    finally:
        Location(spark, staging_dir).remove()
    return scan(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table in the format of the path's extension. All CSV columns are read as strings."""
    file_format, options = get_table_format(path)
    if not Location(spark, path).exists():
        raise InputError(f"there is no table {path}")
    return spark.read.load(path, file_format, **options)


def write_tables(tables: Mapping[str, DataFrame]) -> list[DataFrame]:
    """Run `write_table` concurrently for several tables, keyed by output path."""
    spark = next(iter(tables.values())).sparkSession
    return run_concurrently(
        spark, *(partial(write_table, table, path) for path, table in tables.items())
    )


def write_documents(
    documents: DataFrame, folder: str, max_records_per_file: int | None = None
) -> None:
    """Write the rows as JSON Lines, overwriting any previous output."""
    require_replaceable(documents.sparkSession, folder)
    documents.write.save(
        folder, "json", "overwrite", maxRecordsPerFile=max_records_per_file or 0
    )


def _is_table_part(name: str) -> bool:
    return (
        name.startswith(("part-", ".part-", "_SUCCESS", "._SUCCESS", "_temporary"))
        or "=" in name
    )
