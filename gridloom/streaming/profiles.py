"""Streaming ingestion of profile loads, including duplicate deliveries and late revisions.

Any hour may be revised at any time, so the state is as large as the data. It is therefore kept in the output
table rather than in Spark's state store. Deduplication uses a max aggregation, which makes replays idempotent.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gridloom.conventions import ZONE_YEAR_KEYS
from gridloom.functions import named, total
from gridloom.operators.profiles import DEMAND, FACTORS, current_rows
from gridloom.sources.keyed_table import KeyedTable
from gridloom.sources.tables import PROFILE_BUCKETS, Tables, profile_store
from gridloom.streaming.runner import with_compaction, run_stream
from gridloom.workspace import resolve_output_path

DAILY_DEMAND = {
    "zone": "string",
    "target_year": "smallint",
    "weather_year": "smallint",
    "day": "date",
    "hours": "bigint",
    "null_hours": "bigint",
    "energy_mwh": "double",
    "peak_mw": "float",
    "last_loaded_at": "timestamp_ntz",
}


def stream_profile_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    poll_every: str | None = None,
    compact_every: int | None = None,
) -> DataFrame:
    """Upsert incoming wind and solar profiles, keeping the current row per series and hour, and return the table."""
    store = profile_store(
        spark, resolve_output_path(spark, output, "profiles"), FACTORS.table
    )

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        store.merge(batch_df, partial(current_rows, kind=FACTORS))

    process_batch = with_compaction(upsert_batch, [store], compact_every)
    run_stream(
        Tables(spark, data_dir).stream(FACTORS.table, files_per_batch),
        process_batch,
        store.root,
        poll_every,
    )
    return store.read()


def stream_daily_demand(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    poll_every: str | None = None,
    compact_every: int | None = None,
) -> DataFrame:
    """Maintain daily energy and peak demand per series from incoming demand profiles, and return the daily table.

    A revision can lower a peak, so the daily aggregates cannot be updated from their previous values. They are
    recomputed from the current hourly rows of each series in the micro-batch.
    """
    output = resolve_output_path(spark, output, "daily_demand")
    hourly = KeyedTable(
        spark,
        f"{output}/current_hours",
        DEMAND.schema,
        ZONE_YEAR_KEYS,
        buckets=PROFILE_BUCKETS,
    )
    daily = KeyedTable(spark, f"{output}/days", DAILY_DEMAND, ZONE_YEAR_KEYS)

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        daily.upsert(
            daily_demand(hourly.merge(batch_df, partial(current_rows, kind=DEMAND)))
        )

    process_batch = with_compaction(upsert_batch, [hourly, daily], compact_every)
    run_stream(
        Tables(spark, data_dir).stream(DEMAND.table, files_per_batch),
        process_batch,
        daily.root,
        poll_every,
    )
    return daily.read()


def daily_demand(hourly_demand: DataFrame) -> DataFrame:
    """Aggregate hourly demand by series and calendar day."""
    return hourly_demand.groupBy(*ZONE_YEAR_KEYS, *named(day="date(timestep)")).agg(
        *named(
            hours="count(*)",
            null_hours="count_if(demand_mw IS NULL)",
            energy_mwh=total("demand_mw"),
            peak_mw="max(demand_mw)",
            last_loaded_at="max(loaded_at)",
        )
    )
