"""Hourly supply balance, the basis for most reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.conventions import BUS_HOUR_KEYS, CARRIERS, RUN_HOUR_KEYS, SINGLE_BUS
from gridloom.functions import formulas, named, total
from gridloom.operators.stacking import union_by_name

UNPIVOT_FLOWS_SQL = "stack(2, bus1, flow_bus0_to_bus1_mw, bus0, -flow_bus0_to_bus1_mw) AS (bus, import_mw)"


def compute_bus_balance(
    dispatch: DataFrame, flows: DataFrame | None = None, prices: DataFrame | None = None
) -> DataFrame:
    """Return one row per dispatched bus and hour, with dispatch pivoted by carrier, trade, `demand` and `price`.

    `demand` is derived as the sum of the six known carriers plus `net_import`; `supply` includes all carriers.
    Exports are negative. Trade is zero if `flows` is omitted, and the price is null if `prices` is omitted.

    The inputs are unioned and aggregated rather than joined. This takes a single shuffle, of rows already
    partially aggregated over assets and links.
    """
    null_cols = named(import_mw="double(NULL)", price="double(NULL)")
    dfs = [dispatch.select(*BUS_HOUR_KEYS, "carrier", "dispatch_mw", *null_cols)]
    if flows is not None:
        dfs.append(flows.selectExpr(*RUN_HOUR_KEYS, UNPIVOT_FLOWS_SQL))
    if prices is not None:
        dfs.append(prices.selectExpr(*BUS_HOUR_KEYS, "price_eur_per_mwh AS price"))
    return (
        union_by_name(*dfs)
        .groupBy(*BUS_HOUR_KEYS)
        .agg(
            *named(
                **{
                    carrier: total("dispatch_mw", where=f"carrier = '{carrier}'")
                    for carrier in CARRIERS
                },
                supply=f"{total('dispatch_mw')} + {total('import_mw')}",
                net_import=total("import_mw"),
                price="max(price)",
                assets="count(carrier)",
            )
        )
        .where("assets > 0")
        .drop("assets")
        .withColumns(
            formulas(
                demand=" + ".join([*CARRIERS, "net_import"]),
                interconnector_import="greatest(net_import, 0)",
                interconnector_export="least(net_import, 0)",
            )
        )
    )


def compute_system_balance(
    runs: DataFrame, dispatch: DataFrame, prices: DataFrame | None = None
) -> DataFrame:
    """Compute each run's balance as a single `system` bus, priced at its `price_bus` if `prices` is given."""
    if prices is None:
        return compute_bus_balance(with_system_bus(dispatch))
    price_buses = select_price_buses(runs, prices)
    system_prices = prices.join(
        price_buses.withColumnRenamed("price_bus", "bus"),
        ["run_id", "bus"],
        "left_semi",
    )
    return compute_bus_balance(
        with_system_bus(dispatch), prices=with_system_bus(system_prices)
    ).join(price_buses, "run_id", "left")


def with_system_bus(results: DataFrame) -> DataFrame:
    """Set `bus` to `system` on every row of a result table."""
    return results.withColumn("bus", F.lit("system"))


def select_price_buses(runs: DataFrame, prices: DataFrame) -> DataFrame:
    """Select each run's reference price bus: the single bus, else the first listed region, else the first by name."""
    region_buses = runs.selectExpr(
        "run_id", "posexplode(regions.bus) AS (bus_order, bus)"
    )
    return (
        prices.select("run_id", "bus")
        .distinct()
        .join(region_buses, ["run_id", "bus"], "left")
        .groupBy("run_id")
        .agg(
            *named(
                price_bus=f"min_by(bus, struct(bus != '{SINGLE_BUS}', bus_order IS NULL, bus_order, bus))"
            )
        )
    )
