"""Partition counts scale with input size, and rows fan out only after the last shuffle and sort."""

import re
from contextlib import nullcontext

import pytest

from gridloom.operators import skew
from gridloom.plans.market import portfolios, studies
from gridloom.plans.prepare import inputs
from gridloom.sources import bundle_store
from gridloom.sources.bundle_store import BundleStore
from tests.support import collect_tuples, without_broadcasts
from tests.test_scale import get_downstream_operators
from tests.test_shared_folders import setup_wind_candidates
from tests.test_single_passes import capture_plans, find_write_plan


@pytest.fixture
def store(spark, monkeypatch, tmp_path) -> BundleStore:
    """Return a store that uses shared folders even for a single scenario."""
    monkeypatch.setattr(bundle_store, "MAX_OWN_FOLDERS", 0)
    return BundleStore(spark, f"{tmp_path}/store")


@pytest.fixture
def large_files(monkeypatch) -> None:
    """Lower the bytes-per-task target so that even tiny files need more than the session's two partitions."""
    monkeypatch.setattr(skew, "STORED_BYTES_PER_TASK", 500, raising=False)


def count_shuffle_partitions(marker: str, key: str, plans: list[str]) -> list[int]:
    """Return the partition count of each repartition by `key` downstream of an operator matching `marker`."""
    operators = "\n".join(
        op
        for plan in plans
        for path in get_downstream_operators(plan, marker)
        for op in path
    )
    return [
        int(count)
        for count in re.findall(
            rf"hashpartitioning\({key}#.*, (\d+)\), REPARTITION_BY_NUM", operators
        )
    ]


def test_profile_sort_partitions_scale_with_input_size(
    spark, tmp_path, store, large_files
):
    plans = capture_plans(
        spark,
        inputs.model_inputs_build,
        setup_wind_candidates(spark, tmp_path, "A")[0],
        store.root,
    )
    assert min(
        count_shuffle_partitions("demand_profiles.parquet", "zone", plans)
    ) > skew.get_partition_count(spark)
    assert collect_tuples(store.table("bus_inputs"), "demand_mw", "wind_cf") == [
        (10, 1)
    ]


def test_in_memory_input_uses_default_partition_count(spark, large_files):
    df = spark.createDataFrame([(1,), (2,)], "id int")
    assert skew.repartition_by_size(
        df, "id"
    ).rdd.getNumPartitions() == skew.get_partition_count(spark)


def is_written_without_shuffle_or_sort(plans: list[str]) -> bool:
    """Return whether dispatch is written with no shuffle or sort after the join of hours and assets."""
    downstream_plan, _, join_plan = find_write_plan("hourly_dispatch", plans).partition(
        "SortMergeJoin"
    )
    return "period#" in join_plan.partition("\n")[0] and not re.search(
        " (Exchange|Sort) ", downstream_plan
    )


@pytest.mark.parametrize("broadcasts", [True, False])
def test_scenario_sweep_writes_dispatch_without_shuffle_or_sort(
    spark, tmp_path, store, broadcasts
):
    with nullcontext() if broadcasts else without_broadcasts(spark):
        plans = capture_plans(
            spark,
            studies.scenario_dispatch_sweep,
            setup_wind_candidates(spark, tmp_path, "A")[0],
            store.root,
        )
    assert is_written_without_shuffle_or_sort(plans)
    assert not re.search(
        rf"hashpartitioning\(.*{skew.RANGE_COLUMN}",
        find_write_plan("hourly_dispatch", plans),
    )
    assert collect_tuples(store.table("hourly_dispatch"), "carrier", "dispatch_mw") == [
        ("gas", 9),
        ("wind", 1),
    ]


@pytest.mark.parametrize("unnamed", [-1, 3])
def test_published_fan_out_matches_join_with_duplicates_and_null_scenarios(
    spark, store, unnamed
):
    label_exprs = (
        f"string(nullif(id % 5, {unnamed})) AS scenario",
        "smallint(2009 + id % 2) AS weather_year",
    )
    runs = spark.range(12).selectExpr("id AS run_id", *label_exprs)
    hours = spark.range(60).selectExpr(
        "nullif(id % 14, 1) AS run_id", "id % 4 AS timestep"
    )
    assets = runs.selectExpr("*", "explode(array(1, 2, 2)) AS asset")
    fan_out = skew.FanOut(
        hours,
        assets,
        ["run_id"],
        lambda joined: joined.select(*assets.columns, "timestep"),
    )
    store.publish(runs, {"values": fan_out})
    columns = fan_out.rows().columns
    assert store.table("values").select(columns).exceptAll(fan_out.rows()).isEmpty()
    assert store.table("values").count() == fan_out.rows().count() == 141


def test_linked_choice_builds_size_map_once_and_scales_scoring_partitions(
    spark, tmp_path, store, large_files
):
    plans = capture_plans(
        spark,
        portfolios.linked_portfolio_choice,
        *setup_wind_candidates(spark, tmp_path, "AB"),
        store.root,
    )
    assert "element_at(map_from_entries(sizes" not in "".join(plans)
    scoring_plans = [plan for plan in plans if "FlatMapCoGroups" in plan]
    assert min(
        count_shuffle_partitions("FileScan", "run_id", scoring_plans)
    ) > skew.get_partition_count(spark)


def test_single_bus_choice_scales_scoring_and_writes_without_shuffle_or_sort(
    spark, tmp_path, store, large_files
):
    plans = capture_plans(
        spark,
        portfolios.single_bus_portfolio_choice,
        *setup_wind_candidates(spark, tmp_path, "A"),
        store.root,
    )
    assert is_written_without_shuffle_or_sort(plans)
    assert max(
        count_shuffle_partitions("FileScan", "batch", plans)
    ) > skew.get_partition_count(spark)
    assert collect_tuples(store.table("hourly_dispatch"), "carrier", "dispatch_mw") == [
        ("gas", 0),
        ("wind", 10),
    ]


def test_linked_sweep_writes_dispatch_without_shuffle_or_sort(spark, tmp_path, store):
    plans = capture_plans(
        spark,
        studies.linked_dispatch_sweep,
        setup_wind_candidates(spark, tmp_path, "AB")[0],
        store.root,
    )
    assert is_written_without_shuffle_or_sort(plans)
    assert collect_tuples(store.table("hourly_dispatch"), "bus", "dispatch_mw") == [
        ("A", 1),
        ("A", 9),
        ("B", 10),
    ]


def test_forced_build_partitions_scale_with_input_size(
    spark, tmp_path, store, large_files
):
    plans = capture_plans(
        spark,
        studies.forced_build_study,
        setup_wind_candidates(spark, tmp_path, "AB")[0],
        store.root,
    )
    assert min(
        count_shuffle_partitions("demand_profiles.parquet", "run_id", plans)
    ) > skew.get_partition_count(spark)
