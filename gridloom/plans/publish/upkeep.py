"""Store maintenance: listing job findings, compacting tables and identifying reclaimable storage."""

from pyspark.sql import DataFrame, SparkSession

from gridloom.errors import InputError
from gridloom.sources.bundle_store import BundleStore
from gridloom.sources.filesystem import Manifest
from gridloom.sources.findings import read_findings
from gridloom.sources.keyed_table import KeyedTable, list_unused_versions
from gridloom.sources.tables import PROFILE_TABLES, profile_store


def list_job_findings(spark: SparkSession, store_dir: str, name: str) -> DataFrame:
    """List the skipped items and warnings recorded by the job `name` across all its writes to a result store."""
    return read_findings(spark, store_dir, name)


def compact_profiles(
    spark: SparkSession, data_dir: str, buckets: int | None = None
) -> DataFrame:
    """Compact the profile stores in `data_dir` to drop superseded series, and list the folders no longer in use.

    An upsert reads only the buckets containing its series. As a store grows, set `buckets` to target about 1 GB each.
    """
    stores = [
        store
        for name in PROFILE_TABLES
        if (store := profile_store(spark, data_dir, name)).exists()
    ]
    for store in stores:
        store.compact(buckets)
    return _folders_to_df(
        spark,
        [
            folder
            for store in stores
            for folder in list_unused_versions(spark, store.root)
        ],
    )


def compact_table(spark: SparkSession, store_dir: str) -> DataFrame:
    """Compact a stopped stream's table into a single version, and list the folders no longer in use."""
    layout = Manifest.latest(spark, store_dir).content.get("layout")
    if not layout:
        raise InputError(
            f"{store_dir} is not a table that has recorded its columns and key"
        )
    KeyedTable(spark, store_dir, **layout).compact()
    return _folders_to_df(spark, list_unused_versions(spark, store_dir))


def list_unused_folders(spark: SparkSession, store_dir: str) -> DataFrame:
    """List the unused folders in a result store, profile store or streaming table.

    Nothing is removed. The folders can be deleted once no job is reading or writing the store.
    """
    manifest_content = Manifest.latest(spark, store_dir).content
    if not manifest_content:
        raise InputError(f"{store_dir} is not a store")
    if "publications" in manifest_content:
        return _folders_to_df(spark, BundleStore(spark, store_dir).unused())
    return _folders_to_df(spark, list_unused_versions(spark, store_dir))


def _folders_to_df(spark: SparkSession, folders: list[str]) -> DataFrame:
    return spark.createDataFrame([(folder,) for folder in folders], "folder string")
