"""Test the utilities that distribute work evenly and tolerate executor loss."""

import re
from contextlib import nullcontext
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridloom import workspace
from gridloom.operators import profiles, skew
from gridloom.plans.compare import ensembles, welfare
from gridloom.plans.ingest import deliveries
from gridloom.plans.market import clearing, sizing
from gridloom.plans.prepare import inputs
from gridloom.plans.publish import results
from gridloom.plans.reports import hourly, periods
from gridloom.sources.tables import Tables
from tests import systems
from tests.support import (
    executed_plans,
    collect_tuples,
    settings,
    without_broadcasts,
    write_folder,
)

TASKS = 8


@pytest.fixture
def cluster_like(spark):
    conf = {
        "spark.sql.shuffle.partitions": str(TASKS),
        "spark.sql.adaptive.enabled": "false",
    }
    with without_broadcasts(spark), settings(spark, conf):
        yield


def largest_partition_share(df: DataFrame) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def capture_plan(df: DataFrame, capsys) -> str:
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}):
        df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, cluster_like, how):
    fact_df = spark.range(300).selectExpr("id", "nullif(id % 5, 4) AS key")
    lookup_df = spark.range(6).selectExpr("id % 3 AS key", "id AS value")
    assert collect_tuples(
        skew.salted_join(fact_df, lookup_df, ["key"], ["id"], how)
    ) == collect_tuples(fact_df.join(lookup_df, "key", how))


def test_fan_out_join_matches_plain_join_with_more_hot_keys_than_tasks(
    spark, cluster_like
):
    consumers_df = spark.range(3000).selectExpr(
        "id", "nullif(if(id < 1000, 0, id % 20), 7) AS key"
    )
    shared_df = spark.range(36).selectExpr("id % 18 AS key", "id AS value")
    joined_df = skew.fan_out_join(consumers_df, shared_df, ["key"], ["id"])
    assert collect_tuples(joined_df, "id", "value") == collect_tuples(
        consumers_df.join(shared_df, "key"), "id", "value"
    )


def test_hot_key_is_spread_across_partitions(spark, cluster_like):
    skewed_df = spark.range(4000).selectExpr("id", "0 AS key")
    lookup_df = spark.range(3).selectExpr("int(id) AS key", "id AS value")
    assert (
        largest_partition_share(skew.salted_join(skewed_df, lookup_df, ["key"], ["id"]))
        < 0.4
    )
    assert (
        largest_partition_share(
            skew.fan_out_join(skewed_df, lookup_df, ["key"], ["id"])
        )
        < 0.4
    )


def test_null_keys_are_spread_across_partitions(spark, cluster_like):
    skewed_df = spark.range(4000).selectExpr("id", "if(id < 10, id, NULL) AS key")
    assert (
        largest_partition_share(
            skew.salted_join(
                skewed_df, spark.range(3).toDF("key"), ["key"], ["id"], "left"
            )
        )
        < 0.4
    )


def test_only_small_lookups_are_broadcast(spark, capsys):
    fact_df = spark.range(10**6).selectExpr("id", "id % 7 AS key")
    for num_rows, expect_shuffle in [(10, False), (10**8, True)]:
        lookup_df = spark.range(num_rows).toDF("key")
        assert (
            "SortMergeJoin"
            in capture_plan(
                skew.salted_join(fact_df, lookup_df, ["key"], ["id"]), capsys
            )
        ) == expect_shuffle


def test_fits_broadcast_measures_actual_size_of_underestimated_lookups(spark):
    assert skew.fits_broadcast(spark.range(50_000))
    assert not skew.fits_broadcast(
        spark.range(50_000).selectExpr("id", "explode(sequence(1, 20))")
    )
    assert not skew.fits_broadcast(
        spark.range(1000).selectExpr("id", "explode(sequence(id, 100000))")
    )
    assert not skew.fits_broadcast(
        spark.range(100).selectExpr("repeat(string(id), 1000000)")
    )


def test_prefilter_is_skipped_when_it_requires_a_shuffle(spark):
    fact_df, keys_df = spark.range(10), spark.range(3)
    assert skew.prefilter_tables([fact_df], keys_df)[0].count() == 3
    with without_broadcasts(spark):
        assert skew.prefilter_tables([fact_df], keys_df) == [fact_df]


def test_running_count_matches_window_without_partition_skew(spark, cluster_like):
    df = spark.range(3000).selectExpr(
        "if(id < 2900, 0, id % 3) AS key", "hash(id) AS value", "id % 4 AS ties"
    )
    actual_df = skew.with_running_count(df, ["key"], [F.desc("value")], "ties")
    window = Window.partitionBy("key")
    expected_df = df.select(
        "*",
        F.sum("ties").over(window.orderBy(F.desc("value"))) - F.col("ties"),
        F.sum("ties").over(window),
    )
    assert collect_tuples(
        actual_df, *df.columns, "count_before", "count_all"
    ) == collect_tuples(expected_df)
    assert largest_partition_share(actual_df.where("count_before >= 0")) < 0.5


def test_reports_shuffle_hourly_rows_once_and_prune_columns(
    spark, small_dir, cluster_like, capsys
):
    assert (
        capture_plan(hourly.hourly_balance(spark, small_dir), capsys).count("Exchange")
        == 1
    )
    plan = capture_plan(periods.adequacy_report(spark, small_dir), capsys)
    assert plan.count("Exchange") == 2 and "Sort" not in plan and "Join" not in plan
    assert "asset:string" not in plan and "scenario:string" not in plan


@pytest.mark.parametrize(
    "job",
    [
        clearing.merit_order_dispatch,
        clearing.clearing_prices,
        clearing.link_capacity_sweep,
    ],
)
def test_market_clearing_shuffles_once_after_fan_out(
    spark, small_dir, cluster_like, capsys, job
):
    plan = capture_plan(job(spark, small_dir), capsys)
    plan_after_fan_out = plan[: plan.index("Join [zone_set")]
    assert (
        plan_after_fan_out.count("Exchange") == 1
        and "Join" not in plan_after_fan_out.partition("Exchange")[2]
    )
    assert "source_file" not in plan


def test_dispatch_table_is_scanned_once(spark, small_dir, cluster_like, capsys):
    for job, expected_scans in [
        (welfare.welfare_components, (1, 2, 2)),
        (ensembles.approx_output_quantiles, (1, 0, 0)),
    ]:
        plan = capture_plan(job(spark, small_dir), capsys)
        assert (
            tuple(
                plan.count(f"hourly_{table}.parquet")
                for table in ("dispatch", "prices", "flows")
            )
            == expected_scans
        )


@pytest.mark.parametrize(
    "job", [deliveries.capacity_factor_ingest, deliveries.demand_ingest]
)
def test_ingest_parses_and_writes_hourly_rows_once(spark, awkward_dir, job):
    with executed_plans(spark) as plans:
        job(spark, awkward_dir)
    write_plan, cleanup_plan = (
        plan for plan in plans if re.search(r"FsRelationCommand .*\btimestep\b", plan)
    )
    assert (
        "FileScan" in write_plan
        and "FileScan" not in cleanup_plan
        and "<empty>" in cleanup_plan
    )
    assert "".join(plans).count("Generate inline(years") == 1


@pytest.mark.parametrize("broadcasts", [True, False])
def test_bus_inputs_match_across_join_strategies_and_shuffle_once(
    spark, tmp_path, broadcasts
):
    region = {"bus": "X", "demand_zones": ["A", "B"], "capacity_factor_zone": "B"}
    data_dir = write_folder(
        tmp_path,
        model_cases=[systems.case("", regions=[region, systems.region("A")])],
        demand_profiles=systems.demand("A", [10, 20]) + systems.demand("B", [1, None]),
        capacity_factors=systems.factors("B", "onshore_wind", [0.5, 0.25, 1]),
    )
    with nullcontext() if broadcasts else without_broadcasts(spark), executed_plans(
        spark
    ) as plans:
        actual = collect_tuples(
            inputs.model_inputs_build(spark, data_dir), "bus", "demand_mw", "wind_cf"
        )
    assert actual == [("A", 10, None), ("A", 20, None), ("X", 11, 0.5), ("X", 20, 0.25)]
    (write_plan,) = (
        plan for plan in plans if re.search("Command .*/bus_inputs/", plan)
    )
    assert write_plan.partition("Join")[0].count("Exchange") == 1


def count_partial_aggregate_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the number of rows output by the partial aggregations of demand."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    num_rows = 0
    while stack:
        node = stack.pop()
        stack += [node.children().apply(n) for n in range(node.children().size())]
        if "partial_sum(demand_mw" in node.simpleString(99):
            num_rows += node.metrics().apply("numOutputRows").value()
    return num_rows


@pytest.mark.parametrize("cases", [2, 300])
def test_zone_set_is_aggregated_once_regardless_of_case_count(spark, tmp_path, cases):
    demand = systems.demand("A", [1] * 9) + systems.demand("B", [2])
    tables = Tables(spark, write_folder(tmp_path, demand_profiles=demand))
    buses_df = spark.range(cases).selectExpr(
        "id",
        "if(id % 2 = 0, array('A', 'B'), array('B', 'A', 'B')) AS demand_zones",
        *("'A' AS capacity_factor_zone", "2030 AS period", "2009S AS weather_year"),
    )
    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "1"},
    ):
        hourly_df = profiles.bus_inputs(buses_df, tables.demand, tables.factors, ["id"])
        assert count_partial_aggregate_rows(hourly_df) == 9
    assert collect_tuples(hourly_df, "demand_mw") == [(1,)] * 8 * cases + [(3,)] * cases


def get_downstream_operators(plan: str, marker: str) -> list[list[str]]:
    """Return the downstream operators of each plan node that contains `marker`."""
    paths, ancestors = [], []
    for line in plan.splitlines():
        depth = re.match(r"[ :+-]*", line).end()
        ancestors = [node for node in ancestors if node[0] < depth]
        if marker in line:
            paths.append([text for _, text in ancestors])
        ancestors.append((depth, line))
    return paths


def test_sizing_search_is_single_pass_without_shuffling_hourly_rows(
    spark, awkward_dir, cluster_like
):
    with executed_plans(spark) as plans:
        sizing.single_bus_expansion(spark, awkward_dir)
    paths = [
        path
        for plan in plans
        for path in get_downstream_operators(plan, "InMemoryTableScan")
    ]
    assert len(paths) == 3
    for path in paths:
        assert "Exchange" not in "".join(path).rpartition("Aggregate")[2]


def test_dashboard_export_shuffles_hourly_arrays_once(spark, awkward_dir, cluster_like):
    with settings(spark, {"spark.sql.debug.maxToStringFields": "999"}), executed_plans(
        spark
    ) as plans:
        results.export_dashboard_reports(spark, awkward_dir)
    (path,) = (
        path
        for plan in plans
        for path in get_downstream_operators(
            plan, "partial_collect_list(struct(col1, isnull(price"
        )
    )
    assert sum("Exchange" in node for node in path) == 1


def test_scratch_tables_can_be_released_early(spark):
    retained_df = workspace.materialize(spark.range(1))
    with workspace.Scratch() as scratch:
        scratch_dfs = workspace.materialize_all(spark.range(2), spark.range(3))
    files = [
        Path(file.removeprefix("file:"))
        for df in scratch_dfs
        for file in df.inputFiles()
    ]
    assert files and all(file.exists() for file in files)
    scratch.release()
    assert not any(file.exists() for file in files) and retained_df.count() == 1


def test_scratch_tables_are_written_to_configured_folder(spark):
    (file,) = workspace.materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert workspace.shared_root(spark).removeprefix("file:") in file


def test_shared_root_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_root(SimpleNamespace(conf={}, sparkContext=context))
