"""Versioned tables partitioned by scenario and weather year. Each publication upserts only its own bundles.

    {root}/{table}/publication=.../scenario_folder=.../weather_year=.../*.parquet
    {root}/catalog/publication=.../*.json      one JSON document per bundle
    {root}/_manifests/                         committed publications

Each partition folder has a fixed write, commit and listing cost, regardless of row count. If a publication would need
more than `MAX_OWN_FOLDERS` per table, all its scenarios go into `scenario_folder=shared`, still partitioned by weather
year. Each file there holds a sorted range of scenarios, so readers can skip data using Parquet statistics.

A bundle is the set of rows sharing a key across all tables. Its latest publication supersedes earlier ones, even in
tables where that publication has no rows. Writes are append-only, so readers never see a partially replaced bundle.

Model runs are keyed by `folder`, their actual or equivalent path in a solver's output tree, so imported, published
and study runs share one store. Tables and columns can be added later, and read as empty or null for earlier bundles.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridloom import schemas
from gridloom.conventions import SCENARIO_YEAR_KEYS
from gridloom.errors import InputError
from gridloom.functions.naming import RUN_FOLDER_SQL, safe_folder_name
from gridloom.operators.skew import (
    RANGE_COLUMN,
    FanOut,
    RangePartitioner,
    as_rows,
    salted_join,
    get_partition_count,
    filter_by_keys,
)
from gridloom.sources.filesystem import Location, Manifest
from gridloom.workspace import run_concurrently

MAX_OWN_FOLDERS = 500
# Target runs per task when writing shared folders. The session's partition count is the minimum task count.
RUNS_PER_TASK = 400

_MAX_RANGES = 2048
_CATALOG = "catalog"
_SHARED_FOLDER = "scenario_folder=shared"
_PARTITION_COLUMNS = ("scenario_folder", "weather_year")
_SCENARIO_FOLDER = safe_folder_name("coalesce(scenario, '')")
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_RUN_KEY = ["folder"]
_FOLDER_OR_DEFAULT = f"coalesce(folder, {RUN_FOLDER_SQL})"

Finalizer = Callable[[DataFrame, str], DataFrame]


class BundleStore:
    """A bundle store at `root`, which need not exist yet. Supports a single writer and concurrent readers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    def exists(self) -> bool:
        """Return whether the store has a committed publication."""
        return Manifest.latest(self.spark, self.root).number > 0

    def publish(
        self,
        catalog: DataFrame,
        tables: Mapping[str, DataFrame | FanOut],
        keys: Sequence[str] = SCENARIO_YEAR_KEYS,
        order: Sequence[str] = (),
        finish: Finalizer | None = None,
    ) -> None:
        """Upsert the bundles listed in `catalog` (one row per bundle) with their data from `tables`.

        Within each file, the rows of a scenario and weather year are sorted by `order`. `finish` is called with each
        table and its name just before writing, and may modify values. If the table has `RANGE_COLUMN` at that point,
        its value is constant within a run, and a window whose partition keys include it needs no shuffle. The assets
        of a `FanOut` must have the same scenario and weather year as the catalog entry for their `run_id`.
        """
        manifest = Manifest.latest(self.spark, self.root)
        content = {
            "keys": list(keys),
            "schemas": {},
            "publications": {},
            **manifest.content,
        }
        incoming_schemas = {
            name: dict(as_rows(table).dtypes)
            for name, table in {_CATALOG: catalog, **tables}.items()
        }
        if _get_key_columns(content) != list(keys):
            raise InputError(
                f"the store at {self.root} holds bundles with other keys or tables"
            )
        evolved_schemas = {
            name: _evolve_schema(
                name, content["schemas"].get(name, {}), incoming_schemas[name]
            )
            for name in incoming_schemas
        }

        publication = manifest.new_version()
        if catalog.select(*SCENARIO_YEAR_KEYS).distinct().count() > MAX_OWN_FOLDERS:
            write, tables = _write_shared_partition, _partition_by_run_ranges(
                catalog, tables
            )
        else:
            write, tables = _write_rows, {
                name: as_rows(table) for name, table in tables.items()
            }
        if finish:
            tables = {name: finish(rows, name) for name, rows in tables.items()}
        run_concurrently(
            self.spark,
            partial(_write_catalog, catalog, self._folder(_CATALOG, publication)),
            *(
                partial(write, rows, self._folder(name, publication), order)
                for name, rows in tables.items()
            ),
        )
        publications = {**content["publications"], publication: list(incoming_schemas)}
        manifest.commit(
            {
                **content,
                "schemas": content["schemas"] | evolved_schemas,
                "publications": publications,
            }
        )

    def publish_runs(
        self,
        runs: DataFrame,
        finish: Finalizer | None = None,
        **results: DataFrame | FanOut,
    ) -> None:
        """Publish model runs and their result tables, passed by table name. Omitted tables read as empty.

        `folder` defaults to `output/{scenario}/weather_{year}`, so a run without one replaces that scenario and year.
        """
        tables = {
            name: results[name].transform(schemas.conform, schemas.STORED_RESULTS[name])
            for name in results
        }
        self.publish(_to_run_metadata(runs), tables, _RUN_KEY, finish=finish)

    def runs(self) -> DataFrame:
        """Return the catalog of model runs, or an empty DataFrame if nothing has been published."""
        if not self.exists():
            return schemas.empty(self.spark, schemas.RUN_METADATA)
        if not _has_run_catalog(self._content()):
            raise InputError(f"the store at {self.root} does not hold model runs")
        return self.catalog()

    def catalog(self) -> DataFrame:
        """Return the latest metadata for each bundle."""
        return (
            self._history(self._content())
            .where("NOT replaced")
            .drop("publication", "replaced")
        )

    def table(self, name: str, scenario: str | None = None) -> DataFrame:
        """Read each bundle's latest rows from a table. Passing `scenario` filters the rows and prunes partitions."""
        content = self._content()
        if scenario is None:
            return self._rows(content, name, self._in_use(content))
        scenario_key = self.spark.range(1).select(F.lit(scenario).alias("scenario"))
        subfolders = [
            f"scenario_folder={scenario_key.selectExpr(_SCENARIO_FOLDER).first()[0]}",
            _SHARED_FOLDER,
        ]
        return self._rows(
            content, name, self._in_use(content, scenario_key), subfolders
        ).where(F.col("scenario") == scenario)

    def table_of(self, name: str, bundles: DataFrame) -> DataFrame:
        """Read rows matching `bundles`, whose columns must exist in catalog and table. Skips unrelated publications."""
        content = self._content()
        return filter_by_keys(
            self._rows(content, name, self._in_use(content, bundles)), bundles
        )

    def commits(self, max_per_batch: int | None = None) -> DataFrame:
        """Return a streaming DataFrame with one row per committed publication."""
        reader = self.spark.readStream.schema("unread string").option(
            "maxFileAge", "36500d"
        )
        if max_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_per_batch)
        manifests = reader.json(f"{self.root}/_manifests/*.json")
        return manifests.selectExpr(
            "concat('v', substring_index(_metadata.file_name, '.', 1)) AS commit"
        )

    def touched_by(self, commits: DataFrame) -> DataFrame:
        """Return the full catalog history for every bundle key published by `commits`."""
        content = self._content()
        history = self._history(content).withColumn(
            "commit", F.substring_index("publication", "-", 1)
        )
        return filter_by_keys(
            history,
            history.join(commits, "commit", "left_semi").select(
                *_get_key_columns(content)
            ),
        )

    def unused(self) -> list[str]:
        """List the table folders of fully superseded or uncommitted publications."""
        content = self._content()
        active_publications = self._in_use(content)
        table_names = ",".join(content["schemas"].keys() - {_CATALOG})
        folders = Location(self.spark, self.root).find(
            f"{{{table_names}}}/publication=*"
        )
        return [
            f"{self.root}/{folder}"
            for folder in folders
            if folder.partition("=")[2] not in active_publications
        ]

    def _content(self) -> dict:
        content = Manifest.latest(self.spark, self.root).content
        if not content:
            raise InputError(f"nothing has been published to {self.root}")
        return content

    def _history(self, content: dict) -> DataFrame:
        latest_publication = F.max("publication").over(
            Window.partitionBy(*_get_key_columns(content))
        )
        folders = [
            self._folder(_CATALOG, publication)
            for publication in content["publications"]
        ]
        entries = self._scan(content, _CATALOG, folders, "json")
        if _has_run_catalog(content):
            entries = _to_run_metadata(entries, publication="string")
        return entries.withColumn("replaced", F.col("publication") < latest_publication)

    def _in_use(self, content: dict, bundles: DataFrame | None = None) -> set[str]:
        """Return the publications containing the latest version of any bundle, optionally limited to `bundles`."""
        if len(content["publications"]) == 1:
            return set(content["publications"])
        current_entries = self._history(content).where("NOT replaced")
        current_entries = (
            current_entries
            if bundles is None
            else filter_by_keys(current_entries, bundles)
        )
        return {
            row.publication
            for row in current_entries.select("publication").distinct().collect()
        }

    def _rows(
        self,
        content: dict,
        name: str,
        publications: set[str],
        subfolders: Sequence[str] = ("",),
    ) -> DataFrame:
        if name not in content["schemas"]:
            return schemas.empty(self.spark, schemas.STORED_RESULTS[name])
        folders = [
            f"{self._folder(name, version)}/{subfolder}"
            for version in sorted(publications)
            for subfolder in subfolders
        ]
        rows = self._scan(
            content,
            name,
            [folder for folder in folders if Location(self.spark, folder).exists()],
        )
        if len(content["publications"]) > 1:
            join_keys = ["run_id"] if _has_run_catalog(content) else content["keys"]
            replaced_keys = (
                self._history(content)
                .where("replaced")
                .select("publication", *join_keys)
            )
            # A large catalog is not broadcast, so even an anti join against no keys would shuffle and sort all rows.
            if not replaced_keys.where(
                F.col("publication").isin(*publications)
            ).isEmpty():
                rows = filter_by_keys(rows, replaced_keys, "left_anti")
        return schemas.conform(
            rows, schemas.STORED_RESULTS.get(name, {}) | content["schemas"][name]
        )

    def _scan(
        self, content: dict, name: str, folders: list[str], file_format: str = "parquet"
    ) -> DataFrame:
        schema = {**content["schemas"][name], "publication": "string"}
        if not folders:
            return schemas.empty(self.spark, schema)
        return self.spark.read.load(
            folders, file_format, schemas.to_ddl(schema), basePath=f"{self.root}/{name}"
        )

    def _folder(self, name: str, publication: str) -> str:
        return f"{self.root}/{name}/publication={publication}"


def _has_run_catalog(content: dict) -> bool:
    return "run_id" in content["schemas"].get(_CATALOG, {})


def _get_key_columns(content: dict) -> list[str]:
    return _RUN_KEY if _has_run_catalog(content) else content["keys"]


def _to_run_metadata(runs: DataFrame, **extra_columns: str) -> DataFrame:
    return schemas.conform(runs, schemas.RUN_METADATA | extra_columns).withColumn(
        "folder", F.expr(_FOLDER_OR_DEFAULT)
    )


def _evolve_schema(
    table_name: str, held: schemas.Schema, offered: schemas.Schema
) -> schemas.Schema:
    """Merge the stored and incoming schemas. Reject type changes, which would make existing files unreadable."""
    conflicting_columns = [
        name for name, dtype in offered.items() if held.get(name, dtype) != dtype
    ]
    if conflicting_columns:
        raise InputError(
            f"the stored table {table_name} has another type for {conflicting_columns}"
        )
    return {**held, **offered}


def _write_catalog(catalog: DataFrame, folder: str) -> None:
    catalog.write.option("timestampNTZFormat", _TIMESTAMP_FORMAT).json(folder)


def _write_rows(rows: DataFrame, folder: str, order: Sequence[str]) -> None:
    """Write partitioned Parquet, rebalancing to limit files per folder while splitting large scenarios across tasks."""
    (
        rows.hint("rebalance", *SCENARIO_YEAR_KEYS)
        .withColumn("scenario_folder", F.expr(_SCENARIO_FOLDER))
        .sortWithinPartitions(*_PARTITION_COLUMNS, *order)
        .write.partitionBy(*_PARTITION_COLUMNS)
        .parquet(folder)
    )


def _partition_by_run_ranges(
    catalog: DataFrame, tables: Mapping[str, DataFrame | FanOut]
) -> dict[str, DataFrame]:
    """Range-partition each table about evenly by run count. Bounds come from the catalog, so no table is evaluated."""
    frames = (catalog, *map(as_rows, tables.values()))
    range_keys = [
        name
        for name in ("weather_year", "scenario", "run_id")
        if all(name in frame.columns for frame in frames)
    ]
    runs = catalog.select(*range_keys).distinct()
    target_partitions = min(math.ceil(runs.count() / RUNS_PER_TASK), _MAX_RANGES)
    partitioner = RangePartitioner(
        runs, max(target_partitions, get_partition_count(catalog.sparkSession))
    )
    return {
        name: _repartition_table(table, runs, partitioner)
        for name, table in tables.items()
    }


def _repartition_table(
    table: DataFrame | FanOut, runs: DataFrame, partitioner: RangePartitioner
) -> DataFrame:
    """Range-partition a table. The sides of a `FanOut` are co-partitioned and joined in file order to avoid a reshuffle.

    This uses scenario and weather year as join keys, so if either is null for any run, the sides are joined first.
    """
    if (
        not isinstance(table, FanOut)
        or not runs.where("scenario IS NULL OR weather_year IS NULL").isEmpty()
    ):
        return partitioner.deal(as_rows(table))
    hours = salted_join(table.hours, runs, ["run_id"], spread_by=["timestep"])
    join_keys = list(dict.fromkeys([*runs.columns, *table.keys, RANGE_COLUMN]))
    return replace(
        table,
        hours=partitioner.deal(hours),
        assets=partitioner.deal(table.assets),
        keys=join_keys,
    ).rows()


def _write_shared_partition(rows: DataFrame, folder: str, order: Sequence[str]) -> None:
    """Write the shared partition. Rows from `_partition_by_run_ranges` yield a file per task plus one per weather year."""
    (
        rows.drop(RANGE_COLUMN)
        .sortWithinPartitions("weather_year", "scenario", *order)
        .write.partitionBy("weather_year")
        .parquet(f"{folder}/{_SHARED_FOLDER}")
    )
