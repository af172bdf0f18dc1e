"""Streaming load shedding metrics, updated as the runs of a sweep arrive.

`data_dir` either contains a plain `hourly_dispatch` table or is a result store, where each commit counts as one file.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridloom.conventions import (
    EPSILON_MW,
    IS_SHEDDING,
    SCENARIO_YEAR_KEYS,
    SERIES_KEYS,
)
from gridloom.functions import named, total
from gridloom.functions.windows import earlier
from gridloom.sources.keyed_table import KeyedTable
from gridloom.sources.tables import Tables
from gridloom.streaming.runner import (
    ResultReader,
    with_compaction,
    stream_store_commits,
    run_stream,
)
from gridloom.workspace import resolve_output_path

BRIDGED_HOURS = 3

_ABOVE_TOLERANCE = f"dispatch_mw > {EPSILON_MW}"
_IS_SHORTAGE = f"{IS_SHEDDING} AND {_ABOVE_TOLERANCE}"
_TOTALS_SCHEMA = {
    "scenario": "string",
    "weather_year": "smallint",
    "period": "int",
    **dict.fromkeys(("readings", "null_readings", "shed_readings"), "bigint"),
    **dict.fromkeys(("shed_mwh", "peak_shed_mw"), "double"),
    **dict.fromkeys(("first_shed", "last_shed"), "timestamp_ntz"),
}
_EVENTS_SCHEMA = {
    "run_id": "bigint",
    "bus": "string",
    "period": "int",
    "first_hour": "timestamp_ntz",
    "last_hour": "timestamp_ntz",
    "readings": "bigint",
    "energy_mwh": "double",
    "peak_mw": "double",
}


def stream_adequacy_totals(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    poll_every: str | None = None,
    compact_every: int | None = None,
) -> DataFrame:
    """Maintain running load shedding totals per scenario, weather year and period as the runs of a sweep arrive.

    Spark keeps the totals as streaming state, one small row per key, and each micro-batch upserts the changed rows.
    """
    tables = Tables(spark, data_dir)
    output = resolve_output_path(spark, output, "adequacy_totals")
    if tables.store:
        table = KeyedTable(spark, output, _TOTALS_SCHEMA, key=SCENARIO_YEAR_KEYS)
        stream_store_commits(
            tables.store,
            table,
            _compute_shedding_totals,
            files_per_batch,
            poll_every,
            compact_every,
        )
    else:
        table = KeyedTable(
            spark, output, _TOTALS_SCHEMA, key=[*SCENARIO_YEAR_KEYS, "period"]
        )
        running_totals_df = _compute_shedding_totals(
            partial(tables.stream, files_per_batch=files_per_batch)
        )
        batch_handler = with_compaction(
            lambda updates_df, _: table.upsert(updates_df), [table], compact_every
        )
        run_stream(running_totals_df, batch_handler, table.root, poll_every)
    return table.read()


def stream_shedding_sessions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    poll_every: str | None = None,
    compact_every: int | None = None,
) -> DataFrame:
    """Sessionize a sweep's load shedding: readings at most three wall-clock hours apart form one shortage event.

    Without a watermark, Spark's session windows would have to re-emit every event in every micro-batch. Instead,
    each new hour becomes a single-hour event and is merged with the stored events for its run.
    """
    tables = Tables(spark, data_dir)
    events = KeyedTable(
        spark,
        resolve_output_path(spark, output, "shedding_events"),
        _EVENTS_SCHEMA,
        key=["run_id"],
    )

    def merge_batch(readings_df: DataFrame, batch_id: int) -> None:
        if not events.has_batch(batch_id):
            events.merge(_readings_to_events(readings_df), join_events, batch_id)

    if tables.store:
        stream_store_commits(
            tables.store,
            events,
            _compute_run_events,
            files_per_batch,
            poll_every,
            compact_every,
        )
    else:
        batch_handler = with_compaction(merge_batch, [events], compact_every)
        run_stream(
            tables.stream("hourly_dispatch", files_per_batch).where(_IS_SHORTAGE),
            batch_handler,
            events.root,
            poll_every,
        )
    return events.read()


def join_events(events: DataFrame, bridged_hours: int = BRIDGED_HOURS) -> DataFrame:
    """Merge events within each series that overlap or are at most `bridged_hours` apart."""
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("first_hour", "last_hour")
    session_cutoff = F.max("last_hour").over(
        earlier(series_window)
    ) + F.make_dt_interval(hours=F.lit(bridged_hours))
    return (
        events.withColumn("opens", F.col("first_hour") > session_cutoff)
        .withColumn("event", F.count_if("opens").over(series_window))
        .groupBy(*SERIES_KEYS, "event")
        .agg(
            *named(
                first_hour="min(first_hour)",
                last_hour="max(last_hour)",
                readings="sum(readings)",
                energy_mwh="sum(energy_mwh)",
                peak_mw="max(peak_mw)",
            )
        )
        .drop("event")
    )


def _compute_shedding_totals(results: ResultReader) -> DataFrame:
    agg_exprs = named(
        readings="count(*)",
        null_readings="count_if(dispatch_mw IS NULL)",
        shed_readings=f"count_if({_ABOVE_TOLERANCE})",
        shed_mwh=total("dispatch_mw", where=_ABOVE_TOLERANCE),
        peak_shed_mw=f"max(if({_ABOVE_TOLERANCE}, dispatch_mw, 0))",
        first_shed=f"min(CASE WHEN {_ABOVE_TOLERANCE} THEN timestep END)",
        last_shed=f"max(CASE WHEN {_ABOVE_TOLERANCE} THEN timestep END)",
    )
    return (
        results("hourly_dispatch")
        .where(IS_SHEDDING)
        .groupBy(*SCENARIO_YEAR_KEYS, "period")
        .agg(*agg_exprs)
    )


def _readings_to_events(readings_df: DataFrame) -> DataFrame:
    return readings_df.groupBy(
        *SERIES_KEYS, *named(first_hour="timestep", last_hour="timestep")
    ).agg(
        *named(
            readings="count(*)",
            energy_mwh="sum(dispatch_mw)",
            peak_mw="max(dispatch_mw)",
        )
    )


def _compute_run_events(results: ResultReader) -> DataFrame:
    return join_events(
        _readings_to_events(results("hourly_dispatch").where(_IS_SHORTAGE))
    )
