"""Working storage that outlives any executor, under the folder named by `spark.checkpoint.dir`."""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from gridloom.sources.filesystem import Location

log = logging.getLogger(__name__)

_listed_scratch: ContextVar[list[Location]] = ContextVar("listed_scratch")


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gridloom-"))
    return sc.getCheckpointDir()


def resolve_output_path(spark: SparkSession, output: str | None, name: str) -> str:
    """Return `output` if given, otherwise a new path in the shared directory that is not deleted on exit."""
    if output is None:
        output = f"{shared_root(spark)}/gridloom/outputs/{uuid.uuid4().hex}/{name}"
        log.info("writing %s to %s", name, output)
    return str(output).rstrip("/")


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table in the shared directory and return a scan of that table.

    This truncates the lineage, gives the optimizer accurate size statistics and survives executor loss. The table
    is written to a unique directory, which is deleted when the application exits.
    """
    spark = frame.sparkSession
    path = f"{shared_root(spark)}/gridloom/scratch/{uuid.uuid4().hex}"
    frame.write.parquet(path, compression="zstd")
    location = Location(spark, path)
    location.remove_at_exit()
    _listed_scratch.get([]).append(location)
    return spark.read.schema(frame.schema).parquet(path)


def materialize_all(*frames: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        frames[0].sparkSession, *(partial(materialize, frame) for frame in frames)
    )


class Scratch:
    """Track the tables materialized inside `with scratch:`, so that a long-running job can delete them early."""

    def __init__(self):
        self._tables = []

    def __enter__(self) -> "Scratch":
        self._token = _listed_scratch.set(self._tables)
        return self

    def __exit__(self, *_) -> None:
        _listed_scratch.reset(self._token)

    def release(self) -> None:
        """Delete the tracked tables. DataFrames that read from them must not be used afterwards."""
        while self._tables:
            self._tables.pop().remove()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within the `with` block. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run independent Spark actions concurrently, so that straggler tasks in one do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
