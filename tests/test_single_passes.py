"""Test that jobs avoid redundant computation, shuffles and sorts of hourly rows."""

import re

import pytest
from pyspark.sql import functions as F

from gridloom.operators import coupling, skew
from gridloom.plans.ingest import bundles
from gridloom.plans.market import clearing, portfolios, studies
from gridloom.plans.prepare import inputs
from gridloom.plans.publish import results
from gridloom.sources import bundle_store
from gridloom.sources.bundle_store import BundleStore
from gridloom.sources.tables import Tables
from tests import systems
from tests.support import (
    executed_plans,
    collect_tuples,
    settings,
    without_broadcasts,
    write_folder,
)
from tests.test_scale import capture_plan, get_downstream_operators
from tests.test_shared_folders import setup_wind_candidates
from tests.test_shared_store import write_source_data
from tests.test_stores import write_solved_runs


@pytest.fixture
def store(spark, monkeypatch, tmp_path) -> BundleStore:
    """Return a store that uses shared folders, even for a single scenario."""
    monkeypatch.setattr(bundle_store, "MAX_OWN_FOLDERS", 0)
    return BundleStore(spark, f"{tmp_path}/store")


def test_publish_computes_each_row_once(spark, store):
    call_count = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda x: call_count.add(1) or x, "long")
    runs_df = spark.range(50).selectExpr(
        "string(id) AS scenario", "2009S AS weather_year", "id"
    )
    store.publish(runs_df, {"values": runs_df.withColumn("id", counting_udf("id"))})
    assert call_count.value == 50 and collect_tuples(
        store.table("values"), "id"
    ) == collect_tuples(runs_df, "id")


def test_publish_task_count_scales_with_run_count(spark, tmp_path, store, monkeypatch):
    monkeypatch.setattr(bundle_store, "RUNS_PER_TASK", 4)
    data_dir = write_solved_runs(
        tmp_path / "data", *((n, f"S{n}", 1, False) for n in range(20))
    )
    contents_df = results.result_store_publish(spark, data_dir, store.root)
    assert collect_tuples(contents_df, "run_id", "dispatch_mwh") == [
        (n, n) for n in range(20)
    ]
    assert len(store.table("hourly_dispatch").inputFiles()) == 5


def test_range_partitioner_orders_partitions_and_handles_null_and_unseen_keys(spark):
    df = spark.range(200).selectExpr(
        "nullif(id % 3, 0) AS year", "string(nullif(id % 11, 4)) AS name", "id"
    )
    partitioned_df = skew.RangePartitioner(
        df.where("id < 33 AND id != 15").select("year", "name"), 7
    ).deal(df)
    rows = partitioned_df.select("*", F.spark_partition_id().alias("task")).collect()
    partition_ids = [
        row.task
        for row in sorted(rows, key=lambda row: (row.year or 0, row.name or ""))
    ]
    assert (
        len(partition_ids) == 200
        and partition_ids == sorted(partition_ids)
        and set(partition_ids) == set(range(7))
    )


def capture_plans(spark, job, *args) -> list[str]:
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}), executed_plans(
        spark
    ) as plans:
        job(spark, *args).collect()
    return plans


def find_write_plan(table: str, plans: list[str]) -> str:
    (write_plan,) = (plan for plan in plans if re.search(f"Command .*/{table}/", plan))
    return write_plan


def test_model_inputs_fan_out_once(spark, tmp_path, store):
    plans = capture_plans(
        spark,
        inputs.model_inputs_build,
        setup_wind_candidates(spark, tmp_path, "A")[0],
        store.root,
    )
    assert "rangepartitioning" not in find_write_plan("bus_inputs", plans)
    assert collect_tuples(store.table("bus_inputs"), "demand_mw", "wind_cf") == [
        (10, 1)
    ]


def test_scenario_sweep_computes_dispatch_once(spark, tmp_path, store):
    plans = capture_plans(
        spark,
        studies.scenario_dispatch_sweep,
        setup_wind_candidates(spark, tmp_path, "A")[0],
        store.root,
    )
    assert "rangepartitioning" not in find_write_plan("hourly_dispatch", plans)
    assert collect_tuples(store.table("hourly_dispatch"), "carrier", "dispatch_mw") == [
        ("gas", 9),
        ("wind", 1),
    ]


def test_reselection_computes_cost_bounds_without_joining_hours_to_offers(
    spark, tmp_path
):
    plans = capture_plans(
        spark,
        portfolios.forced_build_reselection,
        *setup_wind_candidates(spark, tmp_path, "AB"),
    )
    assert "Join [batch" not in "".join(plans)


@pytest.mark.parametrize(
    ("demand_mw", "pooled_eur", "apart_eur"), [(30, 120, 100), (float("inf"), 610, 120)]
)
def test_relaxed_costs_cover_all_hours_of_a_long_period(
    spark, tmp_path, demand_mw, pooled_eur, apart_eur
):
    num_hours = 7000
    wind = systems.asset(1, "A", "wind", 20, 1, "wind")
    data_dir = write_folder(
        tmp_path,
        model_runs=[systems.run(1, "AB", [systems.link("A", "B", 5)])],
        optimal_capacities=[
            wind,
            systems.asset(1, "A", "gas", 25, 2),
            systems.asset(1, "B", "gas", 55, 10),
        ],
        demand_profiles=systems.demand("A", [demand_mw] * num_hours)
        + systems.demand("B", [10, 12] * (num_hours // 2)),
        capacity_factors=systems.factors("A", "onshore_wind", [0.5] * num_hours),
    )
    tables = Tables(spark, data_dir)
    runs_df = coupling.get_two_region_runs(tables.runs)
    hourly_df = coupling.build_paired_hours(runs_df, tables.demand, tables.factors)
    costs_df = coupling.compute_relaxed_costs(
        hourly_df,
        coupling.build_pooled_curves(runs_df, tables.capacities),
        ["run_id", "period"],
    )
    assert collect_tuples(costs_df) == [
        (1, 2030, pooled_eur * num_hours, apart_eur * num_hours)
    ]


def test_store_read_avoids_shuffle_unless_rows_were_replaced(spark, store, capsys):
    def publish(*range_args: int, value: int) -> None:
        runs_df = spark.range(*range_args).selectExpr(
            "string(id) AS scenario", "2009S AS weather_year"
        )
        store.publish(runs_df, {"values": runs_df.withColumn("value", F.lit(value))})

    publish(0, 2, value=1)
    publish(2, 3, value=2)
    with without_broadcasts(spark):
        assert "Exchange" not in capture_plan(store.table("values"), capsys)
        publish(1, 2, value=3)
        assert collect_tuples(store.table("values"), "scenario", "value") == [
            ("0", 1),
            ("1", 3),
            ("2", 2),
        ]


def test_linked_portfolio_choice_joins_hours_to_offers_only_when_publishing(
    spark, tmp_path, store
):
    plans = capture_plans(
        spark,
        portfolios.linked_portfolio_choice,
        *setup_wind_candidates(spark, tmp_path, "AB"),
        store.root,
    )
    assert "rangepartitioning" not in find_write_plan("hourly_dispatch", plans)
    assert not re.search(r"Join \[batch|first\(demand_mw_a", "".join(plans))


def test_parquet_import_ranks_and_writes_with_one_shuffle_and_one_sort(
    spark, tmp_path, store
):
    plans = capture_plans(
        spark,
        bundles.import_parquet_bundles,
        str(write_source_data(tmp_path)),
        store.root,
    )
    write_plan = find_write_plan("hourly_dispatch", plans)
    assert (
        write_plan.count(" Exchange "),
        write_plan.count(" Sort "),
        write_plan.count(" Window "),
    ) == (1, 1, 1)


def test_bundle_registry_parses_paths_per_file_not_per_row(spark, tmp_path, store):
    plans = capture_plans(
        spark, bundles.bundle_run_registry, str(write_source_data(tmp_path)), store.root
    )
    paths = [
        path
        for plan in plans
        for path in get_downstream_operators(plan, "/hourly_dispatch.parquet)")
    ]
    assert len(paths) >= 2
    for path in paths:
        assert "substring_index" not in "".join(path).rpartition("Aggregate")[2]


def test_single_bus_portfolio_choice_computes_dispatch_once(spark, tmp_path, store):
    plans = capture_plans(
        spark,
        portfolios.single_bus_portfolio_choice,
        *setup_wind_candidates(spark, tmp_path, "A"),
        store.root,
    )
    assert "rangepartitioning" not in find_write_plan("hourly_dispatch", plans)
    assert collect_tuples(store.table("hourly_dispatch"), "carrier", "dispatch_mw") == [
        ("gas", 0),
        ("wind", 10),
    ]


def test_linked_sweep_computes_results_once(spark, tmp_path, store):
    plans = capture_plans(
        spark,
        studies.linked_dispatch_sweep,
        setup_wind_candidates(spark, tmp_path, "AB")[0],
        store.root,
    )
    assert all(
        "rangepartitioning" not in find_write_plan(table, plans)
        for table in ("hourly_dispatch", "hourly_prices")
    )
    assert collect_tuples(store.table("hourly_dispatch"), "bus", "dispatch_mw") == [
        ("A", 1),
        ("A", 9),
        ("B", 10),
    ]


def test_forced_build_clearing_avoids_extra_hourly_aggregation(spark, tmp_path):
    plans = capture_plans(
        spark,
        studies.forced_build_study,
        setup_wind_candidates(spark, tmp_path, "AB")[0],
    )
    (path,) = (
        path
        for plan in plans
        for path in get_downstream_operators(plan, "partial_max(CASE WHEN (bus")
    )
    assert sum("Aggregate" in node for node in path) == 1


def test_null_cost_offer_is_dispatched_first_without_adding_cost_or_setting_price(
    spark, tmp_path
):
    data_dir = write_folder(
        tmp_path,
        model_runs=[systems.run(1, "AB", [systems.link("A", "B", 5)])],
        optimal_capacities=[
            systems.asset(1, "A", "gas", 50, None),
            systems.asset(1, "B", "gas", 50, 7),
        ],
        demand_profiles=systems.demand("A", [10, 10]) + systems.demand("B", [2, 8]),
    )
    coupled_df = clearing.two_region_coupling(spark, data_dir)
    assert collect_tuples(coupled_df, "flow_mw", "price_a", "price_b", "cost_eur") == [
        (2, None, None, 0),
        (5, None, 7, 21),
    ]


def test_csv_import_shuffles_unpivoted_rows_once(spark, awkward_dir, store):
    write_plan = find_write_plan(
        "hourly_dispatch",
        capture_plans(spark, bundles.result_bundle_import, awkward_dir, store.root),
    )
    (path,) = get_downstream_operators(write_plan, "Generate inline")
    assert sum(" Exchange " in node for node in path) == 1
