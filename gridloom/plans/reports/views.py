"""Shared report input: one series per bus or, with `whole_system`, one series per run named `system`."""

from pyspark.sql import DataFrame

from gridloom.operators.balance import compute_bus_balance, compute_system_balance
from gridloom.sources.tables import Tables


def load_hourly_balance(
    tables: Tables, whole_system: bool, trade: bool = True, priced: bool = True
) -> DataFrame:
    """Load the hourly balance for a report. Disable `trade` to skip reading flows, or `priced` to skip prices."""
    prices = tables.prices if priced else None
    if whole_system:
        return compute_system_balance(tables.runs, tables.dispatch, prices)
    return compute_bus_balance(tables.dispatch, tables.flows if trade else None, prices)
