"""Electricity-system scenario analytics on Apache Spark.

Scenario, weather year, bus and planning period are ordinary key columns, so one DataFrame plan covers a
whole ensemble of model runs.
"""

__version__ = "0.1.0"
