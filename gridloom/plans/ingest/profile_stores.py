"""Load a data folder's deliveries into the profile stores.

The stores are located under `output` and are seeded from the data folder's tables on first use. Every step is
atomic and idempotent, so an interrupted job can simply be rerun. Rejected files, sheets and cells are listed
in `{output}/{table}.quarantine.parquet`.
"""

import dataclasses
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom import schemas
from gridloom.conventions import ZONE_YEAR_KEYS
from gridloom.errors import InputError, require_empty
from gridloom.functions import formulas
from gridloom.functions.clock import UTC_NOW
from gridloom.operators import profiles, quality, wide_profiles
from gridloom.operators.profiles import DEMAND, FACTORS, ProfileKind
from gridloom.operators.skew import salted_join, filter_by_keys
from gridloom.operators.stacking import union_by_name
from gridloom.operators.wide_profiles import (
    DEMAND_LAYOUT,
    FACTOR_LAYOUT,
    DemandLayout,
    FactorLayout,
)
from gridloom.sources.deliveries import DeliveryReader
from gridloom.sources.filesystem import Location
from gridloom.sources.keyed_table import KeyedTable
from gridloom.sources.pandas_files import ParquetFiles, list_files
from gridloom.sources.sinks import write_table
from gridloom.sources.tables import Tables, profile_store
from gridloom.workspace import materialize, resolve_output_path, run_concurrently

# Descending sort columns for deduplicating each delivered hour: keep the latest edition, then its last line.
_PRECEDENCE = {
    FACTORS.table: ("source_file", "line_no"),
    DEMAND.table: ("path", "row_idx"),
}


def capacity_factor_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    layout: FactorLayout = FACTOR_LAYOUT,
) -> DataFrame:
    """Upsert delivered wind and solar files into the store, keeping the latest edition of each hour.

    Returns the updated store. `action` indicates whether an hour was `inserted`, `replaced` or `kept`.
    """
    tables = Tables(spark, data_dir)
    output = resolve_output_path(spark, output, "profiles")
    store, delivery = run_concurrently(
        spark,
        partial(_open_seeded_store, tables, output, FACTORS),
        partial(_read_delivered_factors, tables, output, layout),
    )
    upserted, unchanged = _upsert(store, delivery, FACTORS)
    merged = union_by_name(upserted, unchanged.withColumn("action", F.lit("kept")))
    return merged.select(*FACTORS.hour, "capacity_factor", "source_file", "action")


def demand_revision_merge(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    layout: DemandLayout = DEMAND_LAYOUT,
) -> DataFrame:
    """Upsert delivered demand sheets into the store and summarize the changes per series.

    Returns each affected series with its hour counts by action, its energy before and after, and its new peak, so
    that implausible demand revisions are easy to spot.
    """
    tables = Tables(spark, data_dir)
    output = resolve_output_path(spark, output, "profiles")
    store, delivery = run_concurrently(
        spark,
        partial(_open_seeded_store, tables, output, DEMAND),
        partial(_read_delivered_demand, tables, output, layout),
    )
    upserted, _ = _upsert(store, delivery, DEMAND)
    return profiles.summarize_demand_changes(upserted)


def price_area_onboarding(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    demand_layout: DemandLayout = DEMAND_LAYOUT,
    factor_layout: FactorLayout = FACTOR_LAYOUT,
) -> DataFrame:
    """Add new zones to both stores, each with a single-bus case, once their demand, wind and solar are delivered.

    Incomplete zones are listed in `held_back.parquet`. The cases are written first and determine which zones are
    appended, so if a job fails after writing a zone to only one store, a rerun adds it to the other.
    """
    tables = Tables(spark, data_dir)
    output = resolve_output_path(spark, output, "profiles")
    demand_store, factor_store, new_demand, new_factors = run_concurrently(
        spark,
        partial(_open_seeded_store, tables, output, DEMAND),
        partial(_open_seeded_store, tables, output, FACTORS),
        partial(_read_delivered_demand, tables, output, demand_layout),
        partial(_read_delivered_factors, tables, output, factor_layout),
    )
    existing_zones = union_by_name(
        tables.demand.select("zone"), tables.factors.select("zone")
    )
    zones = materialize(
        quality.classify_delivered_zones(new_demand, new_factors, existing_zones)
    )

    cases = _open_case_table(spark, output)
    flat_cases = zones.where("status = 'added'").selectExpr(
        "zone AS scenario",
        "array(zone) AS demand_zones",
        "zone AS capacity_factor_zone",
    )
    cases.append(flat_cases.join(cases.read(), "scenario", "left_anti"))

    onboarded_zones = cases.read().selectExpr("scenario AS zone")
    incomplete_zones = zones.where(
        "status IN ('no_demand', 'no_factors')"
    ).withColumnRenamed("status", "reason")
    run_concurrently(
        spark,
        partial(_append_zones, demand_store, new_demand, DEMAND, onboarded_zones),
        partial(_append_zones, factor_store, new_factors, FACTORS, onboarded_zones),
        partial(write_table, incomplete_zones, f"{output}/held_back.parquet"),
    )
    return zones


def import_prepared_profiles(
    spark: SparkSession, factor_files: str, demand_files: str, output: str | None = None
) -> DataFrame:
    """Upsert long-format profile tables prepared with pandas into both stores, as input for studies.

    Each of the two paths is a Parquet file, a folder of them or a glob. Incoming hours replace stored ones, and
    duplicate hours keep the largest value. Nothing is written unless all files exist, are readable, have all
    columns and contain no null keys. Returns the union of both updated stores, distinguished by `source`.
    """
    tables = Tables(spark, resolve_output_path(spark, output, "profiles"))
    input_paths = {FACTORS.table: factor_files, DEMAND.table: demand_files}
    kinds = (FACTORS, DEMAND)
    prepared = run_concurrently(
        spark,
        *(
            partial(_read_prepared_profiles, spark, input_paths[kind.table], kind)
            for kind in kinds
        ),
    )

    def upsert_profiles(df: DataFrame, kind: ProfileKind) -> DataFrame:
        store = profile_store(spark, tables.folder, kind.table)
        if tables.has(kind.table):
            _open_seeded_store(tables, tables.folder, kind)
        _upsert(store, df, kind, precedence=(kind.value, "source_file"))
        return store.read().withColumnRenamed(kind.value, "value")

    factors, demand = run_concurrently(
        spark, *(partial(upsert_profiles, *pair) for pair in zip(prepared, kinds))
    )
    all_profiles = union_by_name(
        factors.selectExpr("*", "'capacity_factor' AS source"),
        demand.selectExpr("*", "'demand' AS source", "'demand' AS technology"),
    )
    return all_profiles.select(
        "source",
        "zone",
        "technology",
        *ZONE_YEAR_KEYS[1:],
        "timestep",
        "value",
        "source_file",
    )


def onboarded_cases(spark: SparkSession, output: str) -> DataFrame:
    """List the flat case definitions that onboarding has written under `output`, ready to be configured."""
    return _open_case_table(spark, output).read()


def _open_case_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{output}/onboarded_cases", schemas.MODEL_CASES, key=["scenario"]
    )


def _open_seeded_store(tables: Tables, output: str, kind: ProfileKind) -> KeyedTable:
    store = profile_store(tables.spark, output, kind.table)
    if not store.exists():
        store.append(profiles.current_rows(tables.read(kind.table), kind))
    return store


def _read_prepared_profiles(
    spark: SparkSession, place: str, kind: ProfileKind
) -> DataFrame:
    schema = {
        name: kind.schema[name] for name in (*kind.hour, kind.value, "source_file")
    }
    matched_files = (
        list_files(spark, place) if Location(spark, place).matches_any() else {}
    )
    if not matched_files:
        raise InputError(f"there is no Parquet file at {place}")
    files = ParquetFiles(spark, schema, matched_files, required=list(schema))
    null_key_rows = files.rows().where(
        " OR ".join(f"{name} IS NULL" for name in (*kind.hour, "source_file"))
    )
    file_errors = files.faults().union(
        null_key_rows.selectExpr("path", "'holds a null key'").distinct()
    )
    require_empty(file_errors, f"files of {kind.table} cannot be imported")
    return files.rows()


def _read_delivered_factors(
    tables: Tables, output: str, layout: FactorLayout
) -> DataFrame:
    reader = DeliveryReader(tables.spark, tables.folder)
    lines = reader.lines(layout.folder)
    headers = materialize(wide_profiles.parse_factor_headers(lines, layout))
    parsed = wide_profiles.parse_factor_files(
        reader.without_repeats(lines), headers, layout
    )
    return _quarantine_rejected_rows(
        materialize(parsed), f"{output}/{FACTORS.table}", "line_no"
    )


def _read_delivered_demand(
    tables: Tables, output: str, layout: DemandLayout
) -> DataFrame:
    cells = DeliveryReader(tables.spark, tables.folder).sheet_cells(layout.folder)
    return _quarantine_rejected_rows(
        wide_profiles.parse_demand_sheets(cells, layout),
        f"{output}/{DEMAND.table}",
        "sheet",
        "row_idx",
    )


def _quarantine_rejected_rows(
    parsed: DataFrame, store_root: str, *place: str
) -> DataFrame:
    """Write rejected rows to the store's quarantine sidecar and return the accepted rows."""
    write_table(
        wide_profiles.rejected(parsed, "path", *place, "weather_year"),
        f"{store_root}.quarantine.parquet",
    )
    return wide_profiles.accepted(parsed)


def _deduplicate_and_timestamp(
    delivery: DataFrame, kind: ProfileKind, precedence: Sequence[str] = ()
) -> DataFrame:
    deduplicated = profiles.deduplicate_delivery(
        delivery, kind, precedence or _PRECEDENCE[kind.table]
    )
    return deduplicated.withColumns(formulas(loaded_at=UTC_NOW))


def _upsert(
    store: KeyedTable,
    delivery: DataFrame,
    kind: ProfileKind,
    precedence: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Merge the delivery into the affected series. Returns the rewritten rows and the store's remaining rows.

    The change log is stored in extra columns that other readers ignore, so reporting on it needs only a scan.
    """
    store_with_change_log = dataclasses.replace(
        store, schema={**store.schema, **profiles.CHANGE_LOG_COLUMNS}
    )
    affected_keys = store.keys_of(delivery)
    unchanged = filter_by_keys(store.read(), affected_keys, "left_anti")
    merged = profiles.merge_delivery(
        store.read(affected_keys),
        _deduplicate_and_timestamp(delivery, kind, precedence),
        kind,
    )
    return store_with_change_log.replace(affected_keys, merged), unchanged


def _append_zones(
    store: KeyedTable, delivery: DataFrame, kind: ProfileKind, zones: DataFrame
) -> None:
    """Append the delivered rows for the `zones` that are not in the store yet."""
    new_zones = zones.join(store.read().select("zone").distinct(), "zone", "left_anti")
    store.append(
        _deduplicate_and_timestamp(
            salted_join(delivery, new_zones, ["zone"], spread_by=["timestep"]), kind
        )
    )
