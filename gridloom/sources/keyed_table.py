"""A Parquet table with atomic upserts by key, at a cost roughly proportional to the rows replaced.

    {root}/rows/version=.../[{column}=.../][bucket=.../]*.parquet
    {root}/replaced/version=.../*.parquet      tombstones: keys whose rows in earlier versions are superseded
    {root}/_manifests/                         the committed versions

Each change is written as a new version and then committed to the manifest. Unlike a dynamic partition overwrite,
a failure at any point cannot lose rows. Versions accumulate until `compact` is called.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom import schemas
from gridloom.operators.skew import broadcast_if_small, filter_by_keys
from gridloom.sources.filesystem import Location, Manifest
from gridloom.workspace import cached, materialize


@dataclass(frozen=True)
class KeyedTable:
    """A table at `root` whose rows are replaced by `key`, partitioned by the integer columns in `divide_by`.

    Each partition is hash-bucketed by key into `buckets` buckets, so a key lookup scans only the matching ones. The
    bucket count is fixed by the first write and can be changed only by compaction.

    `replace`, `append`, `merge` and `upsert` return a DataFrame that reads back the rows they wrote.
    """

    spark: SparkSession
    root: str
    schema: schemas.Schema
    key: Sequence[str]
    divide_by: Sequence[str] = ()
    buckets: int = 1

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._manifest().number > 0

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a micro-batch was already committed, which can happen when it is replayed after a restart."""
        return batch_id <= self._manifest().content.get("batch_id", -1)

    def keys_of(self, rows: DataFrame) -> DataFrame:
        """Return the distinct keys of `rows`, materialized to avoid recomputation."""
        return materialize(schemas.conform(rows, self._key_schema).distinct())

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return a snapshot of the table, optionally filtered to `keys`. Later writes do not affect the result."""
        versions = self._versions()
        rows = self._current(versions)
        if keys is None or not versions:
            return rows.drop("bucket")
        keys = schemas.conform(keys, self._key_schema)
        buckets = self._stored_buckets()
        range_exprs = (
            f"struct(min({name}), max({name}), bool_or({name} IS NULL))"
            for name in self.key
        )
        partition_expr = f"concat_ws('/', array({', '.join(f'string({name})' for name in self._levels(buckets))}))"
        # The collected set is bounded by buckets times distinct `divide_by` values, regardless of the number of keys.
        partitions, *ranges = (
            self._bucketed(keys, buckets)
            .selectExpr(f"collect_set({partition_expr})", *range_exprs)
            .first()
        )
        rows = rows.where(F.expr(partition_expr).isin(partitions))
        # Rows are sorted by key, so a key range filter lets Parquet skip more data within those partitions.
        for name, (min_value, max_value, has_null) in zip(
            self.key, ranges, strict=True
        ):
            rows = (
                rows
                if has_null
                else rows.where(F.col(name).between(min_value, max_value))
            )
        return filter_by_keys(rows.drop("bucket"), keys)

    def replace(
        self, keys: DataFrame | None, rows: DataFrame, batch_id: int | None = None
    ) -> DataFrame:
        """Atomically delete the existing rows for `keys` and insert `rows`."""
        return self._write(self._versions(), keys, rows, batch_id)

    def append(self, rows: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Append rows without checking for existing keys."""
        return self.replace(None, rows, batch_id)

    def merge(
        self,
        updates: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> DataFrame:
        """Union `updates` with the existing rows for their keys, apply `merge_fn`, and replace those rows."""
        updates = schemas.conform(updates, self.schema)
        if not self.exists():
            return self.append(merge_fn(updates), batch_id)
        keys = self.keys_of(updates)
        return self.replace(
            keys, merge_fn(self.read(keys).unionByName(updates)), batch_id
        )

    def upsert(self, rows: DataFrame) -> DataFrame:
        """Insert `rows`, replacing all existing rows with the same keys."""
        with cached(rows):
            return self.replace(rows, rows)

    def compact(self, buckets: int | None = None) -> None:
        """Rewrite the current rows as one version, optionally with a new bucket count. Old versions stay on disk."""
        self._write([], None, self.read(), buckets=buckets)

    def version_count(self) -> int:
        """Return the number of versions a read has to scan."""
        return len(self._versions())

    @property
    def _key_schema(self) -> schemas.Schema:
        return {name: self.schema[name] for name in self.key}

    def _manifest(self) -> Manifest:
        return Manifest.latest(self.spark, self.root)

    def _versions(self) -> list[dict]:
        return self._manifest().content.get("versions", [])

    def _stored_buckets(self) -> int:
        content = self._manifest().content
        return content.get("layout", {}).get("buckets", 1) if content else self.buckets

    def _levels(self, buckets: int) -> list[str]:
        return [*self.divide_by, "bucket"] if buckets > 1 else list(self.divide_by)

    def _bucketed(self, rows: DataFrame, buckets: int) -> DataFrame:
        return (
            rows.withColumn("bucket", F.pmod(F.xxhash64(*self.key), F.lit(buckets)))
            if buckets > 1
            else rows
        )

    def _write(
        self,
        previous_versions: list[dict],
        keys: DataFrame | None,
        rows: DataFrame,
        batch_id: int | None = None,
        buckets: int | None = None,
    ) -> DataFrame:
        manifest = self._manifest()
        buckets = buckets or self._stored_buckets()
        version = {
            "name": manifest.new_version(),
            "replaces": bool(previous_versions) and keys is not None,
        }
        version_dir = self._folder("rows", version)
        partition_cols = self._levels(buckets)
        rebalanced = self._bucketed(schemas.conform(rows, self.schema), buckets).hint(
            "rebalance", *partition_cols
        )
        rebalanced.sortWithinPartitions(*partition_cols, *self.key).write.parquet(
            version_dir, partitionBy=partition_cols
        )
        if version["replaces"]:
            schemas.conform(keys, self._key_schema).distinct().write.parquet(
                self._folder("replaced", version)
            )
        layout = {
            "schema": dict(self.schema),
            "key": list(self.key),
            "divide_by": list(self.divide_by),
        }
        layout["buckets"] = buckets
        progress = {} if batch_id is None else {"batch_id": batch_id}
        manifest.commit(
            {
                **manifest.content,
                **progress,
                "layout": layout,
                "versions": [*previous_versions, version],
            }
        )
        return self._scan("rows", [version], self.schema).drop("version")

    def _current(self, versions: list[dict]) -> DataFrame:
        rows = self._scan("rows", versions, {**self.schema, "bucket": "int"})
        if any(version["replaces"] for version in versions):
            tombstones = self._replaced(versions).groupBy(
                F.struct(*self.key).alias("_key")
            )
            tombstones = broadcast_if_small(
                tombstones.agg(F.max("version").alias("_since"))
            )
            is_superseded = (F.struct(*self.key) == F.col("_key")) & (
                F.col("version") < F.col("_since")
            )
            rows = rows.join(tombstones, is_superseded, "left_anti")
        return rows.drop("version")

    def _replaced(self, versions: list[dict]) -> DataFrame:
        return self._scan(
            "replaced",
            [version for version in versions if version["replaces"]],
            self._key_schema,
        )

    def _scan(
        self, subdir: str, versions: list[dict], schema: schemas.Schema
    ) -> DataFrame:
        schema = {**schema, "version": "string"}
        if not versions:
            return schemas.empty(self.spark, schema)
        reader = self.spark.read.schema(schemas.to_ddl(schema)).option(
            "basePath", f"{self.root}/{subdir}"
        )
        return reader.parquet(
            *(self._folder(subdir, version) for version in versions)
        ).select(*schema)

    def _folder(self, subdir: str, version: dict) -> str:
        return f"{self.root}/{subdir}/version={version['name']}"


def list_unused_versions(spark: SparkSession, root: str) -> list[str]:
    """List the unreferenced version directories of the table at `root`, left by compaction or by failed jobs."""
    active_versions = {
        version["name"]
        for version in Manifest.latest(spark, root).content.get("versions", [])
    }
    version_dirs = Location(spark, root).find("{rows,replaced}/version=*")
    return [
        f"{root}/{path}"
        for path in version_dirs
        if path.partition("=")[2] not in active_versions
    ]
