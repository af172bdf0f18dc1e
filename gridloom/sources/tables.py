"""Batch and streaming readers for the named tables in a data directory."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from gridloom import schemas
from gridloom.errors import InputError
from gridloom.operators.profiles import DEMAND, FACTORS
from gridloom.operators.skew import prefilter_tables
from gridloom.sources.bundle_store import BundleStore
from gridloom.sources.filesystem import Location
from gridloom.sources.keyed_table import KeyedTable

PROFILE_TABLES = {kind.table: kind for kind in (FACTORS, DEMAND)}
# Buckets per weather year in a new profile store. `compact_profiles` increases the count once a store has grown.
PROFILE_BUCKETS = 8

# These tables are read as empty when they are missing.
OPTIONAL_TABLES = ("tech_catalog", "hourly_flows", "hourly_storage_levels")

# Limits the micro-batch size on a large backlog, so that an interruption loses little work.
_BATCH_BYTES_PER_CORE = 1 << 30


def profile_store(spark: SparkSession, folder: str, name: str) -> KeyedTable:
    """Return the updatable store for a profile table: one row per hour, partitioned by weather year, keyed by series."""
    kind = PROFILE_TABLES[name]
    return KeyedTable(
        spark,
        f"{folder}/{name}",
        kind.schema,
        kind.series,
        ["weather_year"],
        PROFILE_BUCKETS,
    )


def _cached_table_property(name: str) -> cached_property:
    return cached_property(lambda tables: tables.read(name))


class Tables:
    """Reads `{folder}/{name}.parquet`, a single file or a directory, with the table's declared schema.

    If the directory is a result store, runs and results are read from the store, so every report can run against
    the output of a sweep, a study or an import. Likewise, a profile store in the directory takes precedence over
    the table it was seeded from.
    """

    factors = _cached_table_property("capacity_factors")
    demand = _cached_table_property("demand_profiles")
    catalog = _cached_table_property("tech_catalog")
    cases = _cached_table_property("model_cases")
    runs = _cached_table_property("model_runs")
    capacities = _cached_table_property("optimal_capacities")
    dispatch = _cached_table_property("hourly_dispatch")
    prices = _cached_table_property("hourly_prices")
    flows = _cached_table_property("hourly_flows")
    levels = _cached_table_property("hourly_storage_levels")

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    @cached_property
    def store(self) -> BundleStore | None:
        """The result store in this directory, or None if there is none."""
        store = BundleStore(self.spark, self.folder)
        return store if store.exists() else None

    def has(self, name: str) -> bool:
        """Return whether the table exists, either in the result store or as `{name}.parquet`."""
        if name in schemas.RESULT_TABLES and self.store:
            return True
        return Location(self.spark, self._path(name)).exists()

    def read(self, name: str) -> DataFrame:
        """Read the current contents of one of `schemas.TABLES`."""
        schema = schemas.TABLES[name]
        if name == "model_runs" and self.store:
            return schemas.conform(self.store.runs(), schema)
        if name in schemas.RESULT_TABLES and self.store:
            return schemas.conform(
                self.store.table(name).where("outranked IS NOT TRUE"), schema
            )
        if (
            name in PROFILE_TABLES
            and (store := profile_store(self.spark, self.folder, name)).exists()
        ):
            return store.read()
        if name in OPTIONAL_TABLES and not self.has(name):
            return schemas.empty(self.spark, schema)
        return self.spark.read.schema(schemas.to_ddl(schema)).parquet(self._path(name))

    def narrowed_to(self, runs: DataFrame) -> "Tables":
        """Return a view with the result tables prefiltered to `runs`. Rows of other runs may still be present."""
        view = Tables(self.spark, self.folder)
        view.capacities, view.dispatch, view.prices, view.flows = prefilter_tables(
            [self.capacities, self.dispatch, self.prices, self.flows],
            runs.select("run_id"),
        )
        return view

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a plain Parquet table as a file stream. Raises `InputError` if it is missing or in a result store."""
        if (name in schemas.RESULT_TABLES and self.store) or not self.has(name):
            raise InputError(f"{self.folder} has no plain table {name} to watch")
        reader = self.spark.readStream.schema(schemas.to_ddl(schemas.TABLES[name]))
        # By default, Spark skips files more than a week older than the newest file it has seen.
        reader = reader.option("maxFileAge", "36500d")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        else:
            cores = self.spark.sparkContext.defaultParallelism
            reader = reader.option("maxBytesPerTrigger", cores * _BATCH_BYTES_PER_CORE)
        if Location(self.spark, self._path(name)).is_folder():
            return reader.parquet(self._path(name))
        # The file source accepts only directories and globs, so use a glob that matches just this file.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
