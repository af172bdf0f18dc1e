"""Completeness and consistency checks for stored results."""

from pyspark.sql import DataFrame, SparkSession

from gridloom.operators import audits
from gridloom.sources.tables import Tables


def result_bundle_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing tables, null dispatch values, missing hourly prices, missing flows and overloads per stored run."""
    tables = Tables(spark, data_dir)
    return audits.audit_bundles(
        tables.runs, tables.capacities, tables.dispatch, tables.prices, tables.flows
    )


def energy_balance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each run's supply with stored demand and report any imbalance, for example after a demand revision."""
    tables = Tables(spark, data_dir)
    return audits.audit_energy_balance(
        tables.runs, tables.dispatch, tables.flows, tables.demand
    )
