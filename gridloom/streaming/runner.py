"""Helpers for running streaming queries that write to tables."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from gridloom.sources.bundle_store import BundleStore
from gridloom.sources.keyed_table import KeyedTable
from gridloom.workspace import Scratch

# Reads a result table by name.
ResultReader = Callable[[str], DataFrame]
# Processes a micro-batch, given its rows and batch ID.
BatchHandler = Callable[[DataFrame, int], None]


def run_stream(
    stream_df: DataFrame,
    apply_batch: BatchHandler,
    output: str,
    poll_every: str | None = None,
) -> None:
    """Pass each micro-batch to `apply_batch`, resuming from the checkpoint under `output` if one exists.

    By default the query processes all available files and stops. With `poll_every`, such as "1 minute", it keeps
    running. On restart, Spark replays the last batch with the same ID and rows, so `apply_batch` must either be
    idempotent or skip batch IDs it has already applied. Its scratch tables are deleted after each batch.
    """

    def apply_and_release(batch_df: DataFrame, batch_id: int) -> None:
        with Scratch() as scratch:
            apply_batch(batch_df, batch_id)
        scratch.release()

    writer = stream_df.writeStream.foreachBatch(apply_and_release).outputMode("update")
    trigger = {"processingTime": poll_every} if poll_every else {"availableNow": True}
    query = (
        writer.option("checkpointLocation", f"{output}/_checkpoint")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def with_compaction(
    apply_batch: BatchHandler, tables: Sequence[KeyedTable], compact_every: int | None
) -> BatchHandler:
    """Wrap `apply_batch` to compact tables with more than `compact_every` versions after each batch, if it is set."""

    def apply_and_compact(batch_df: DataFrame, batch_id: int) -> None:
        apply_batch(batch_df, batch_id)
        for table in tables:
            if table.version_count() > compact_every:
                table.compact()

    return apply_and_compact if compact_every else apply_batch


def stream_store_commits(
    store: BundleStore,
    table: KeyedTable,
    summarize: Callable[[ResultReader], DataFrame],
    commits_per_batch: int | None = None,
    poll_every: str | None = None,
    compact_every: int | None = None,
) -> None:
    """Keep `table` in sync with `summarize` applied to a result store, recomputing only the keys each commit affects.

    The stream reads the store's commits, so it never sees a partial write. Runs are committed atomically, and
    replacing a run also replaces its aggregates. Each key is fully recomputed, which makes replays idempotent.
    """

    def refresh_affected_keys(commits_df: DataFrame, _batch_id: int) -> None:
        keys = table.keys_of(store.touched_by(commits_df))
        table.replace(keys, summarize(partial(store.table_of, bundles=keys)))

    batch_handler = with_compaction(refresh_affected_keys, [table], compact_every)
    run_stream(
        store.commits(commits_per_batch),
        batch_handler,
        f"{table.root}/_publications",
        poll_every,
    )
