"""Compute revenue per carrier from separate dispatch and price streams.

A stream-stream join without a watermark would keep every dispatch row in the state store indefinitely. Each bus
has only one price per hour, so dispatch rows are buffered until that price arrives and only prices are retained.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.conventions import BUS_HOUR_KEYS, RUN_PERIOD_KEYS
from gridloom.functions import named
from gridloom.operators.skew import broadcast_if_small
from gridloom.operators.stacking import union_by_name
from gridloom.sources.keyed_table import KeyedTable
from gridloom.sources.tables import Tables
from gridloom.streaming.runner import (
    ResultReader,
    with_compaction,
    stream_store_commits,
    run_stream,
)
from gridloom.workspace import cached, resolve_output_path

_CARRIER_KEY = (*RUN_PERIOD_KEYS, "carrier")
_BUS_HOUR_SCHEMA = {
    "run_id": "bigint",
    "bus": "string",
    "period": "int",
    "timestep": "timestamp_ntz",
}
_PRICES_SCHEMA = {**_BUS_HOUR_SCHEMA, "price": "double"}
_PENDING_DISPATCH_SCHEMA = {
    **_BUS_HOUR_SCHEMA,
    "carrier": "string",
    "rows": "bigint",
    "energy_mwh": "double",
}
_TOTALS_SCHEMA = {
    "matched_rows": "bigint",
    "energy_mwh": "double",
    "revenue_eur": "double",
}
_REVENUE_SCHEMA = {
    "run_id": "bigint",
    "period": "int",
    "carrier": "string",
    **_TOTALS_SCHEMA,
}


def stream_carrier_revenue(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    poll_every: str | None = None,
    compact_every: int | None = None,
) -> DataFrame:
    """Stream dispatch and prices, which may arrive in either order, and return the revenue totals per carrier.

    `data_dir` may be a result store, in which case each commit counts as one file.
    """
    tables = Tables(spark, data_dir)
    output = resolve_output_path(spark, output, "carrier_revenue")
    ledger = RevenueLedger(spark, output)
    if tables.store:
        stream_store_commits(
            tables.store,
            ledger.revenue,
            _compute_run_revenue,
            files_per_batch,
            poll_every,
            compact_every,
        )
    else:
        stream_df = union_by_name(
            *_read_dispatch_and_prices(
                lambda name: tables.stream(name, files_per_batch)
            )
        )
        batch_handler = with_compaction(
            ledger.apply_batch,
            [ledger.prices, ledger.waiting, ledger.revenue],
            compact_every,
        )
        run_stream(stream_df, batch_handler, output, poll_every)
    return ledger.revenue.read()


class RevenueLedger:
    """Join state stored in three tables under `output`: received prices, unmatched dispatch and running revenue."""

    def __init__(self, spark: SparkSession, output: str):
        self.prices = KeyedTable(
            spark, f"{output}/prices", _PRICES_SCHEMA, key=["run_id"]
        )
        self.waiting = KeyedTable(
            spark,
            f"{output}/waiting_dispatch",
            _PENDING_DISPATCH_SCHEMA,
            key=["run_id"],
        )
        self.revenue = KeyedTable(
            spark, f"{output}/revenue", _REVENUE_SCHEMA, key=["run_id"]
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch idempotently. `waiting` is committed last, so a replay reads the same pending rows."""
        if self.waiting.has_batch(batch_id):
            return
        if not self.prices.has_batch(batch_id):
            self.prices.append(batch_df.where("price IS NOT NULL"), batch_id)
        run_keys = self.waiting.keys_of(batch_df)
        pending_dispatch_df = self.waiting.read(run_keys).unionByName(
            batch_df.where("price IS NULL").drop("price")
        )
        with cached(
            _join_dispatch_to_prices(pending_dispatch_df, self.prices.read(run_keys))
        ) as joined_df:
            if not self.revenue.has_batch(batch_id):
                self.revenue.merge(
                    _filter_matched(joined_df), _sum_by_carrier, batch_id
                )
            self.waiting.replace(run_keys, joined_df.where("bus IS NOT NULL"), batch_id)


def _read_dispatch_and_prices(results: ResultReader) -> tuple[DataFrame, DataFrame]:
    dispatch_df = results("hourly_dispatch").where("dispatch_mw IS NOT NULL")
    prices_df = results("hourly_prices").where("price_eur_per_mwh IS NOT NULL")
    return (
        dispatch_df.selectExpr(
            *BUS_HOUR_KEYS, "carrier", "1L AS rows", "dispatch_mw AS energy_mwh"
        ),
        prices_df.selectExpr(*BUS_HOUR_KEYS, "price_eur_per_mwh AS price"),
    )


def _compute_run_revenue(results: ResultReader) -> DataFrame:
    return _filter_matched(
        _join_dispatch_to_prices(*_read_dispatch_and_prices(results))
    )


def _filter_matched(joined_df: DataFrame) -> DataFrame:
    return joined_df.where("bus IS NULL").withColumnRenamed("rows", "matched_rows")


def _join_dispatch_to_prices(dispatch_df: DataFrame, prices_df: DataFrame) -> DataFrame:
    """Left join dispatch to prices and aggregate the result.

    Matched rows roll up into carrier totals with a null bus and timestep. Unmatched rows keep those join keys so
    that a later batch can match them.
    """
    unmatched_key_exprs = {
        name: f"CASE WHEN price IS NULL THEN {name} END" for name in ("bus", "timestep")
    }
    return (
        dispatch_df.join(broadcast_if_small(prices_df), list(BUS_HOUR_KEYS), "left")
        .groupBy(*_CARRIER_KEY, *named(**unmatched_key_exprs))
        .agg(
            *named(
                rows="sum(rows)",
                energy_mwh="sum(energy_mwh)",
                revenue_eur="sum(energy_mwh * price)",
            )
        )
    )


def _sum_by_carrier(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_CARRIER_KEY).agg(
        *(F.sum(name).alias(name) for name in _TOTALS_SCHEMA)
    )
