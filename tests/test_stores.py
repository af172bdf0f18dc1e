"""Tests for idempotency and failure recovery in the profile stores and the result store."""

import json
from datetime import timedelta
from operator import itemgetter
from pathlib import Path

import pytest

from gridloom.errors import InputError
from gridloom.plans.ingest import profile_stores
from gridloom.plans.prepare.inputs import model_inputs_build
from gridloom.plans.publish import upkeep
from gridloom.plans.publish.results import (
    export_dashboard_reports,
    result_store_publish,
)
from gridloom.sources.bundle_store import BundleStore
from gridloom.sources.filesystem import Manifest
from gridloom.sources.keyed_table import KeyedTable
from gridloom.sources.tables import Tables, profile_store
from tests import systems
from tests.support import (
    LOADED_AT,
    assert_matches_sql,
    collect_tuples,
    settings,
    stopped_before_commit,
    make_workbook,
    write_files,
    write_folder,
)


def write_solved_runs(folder: Path, *runs: tuple[int, str, int, bool]) -> str:
    """Write complete runs from (run_id, scenario, microseconds after LOADED_AT, has_flows) tuples."""
    link = systems.link("A", "B", 5)
    plants = {run_id: systems.asset(run_id, "A", "gas", 9, 1) for run_id, *_ in runs}
    return write_folder(
        folder,
        model_runs=[
            systems.run(
                run_id,
                "AB",
                [link],
                scenario=scenario,
                run_at=LOADED_AT + timedelta(microseconds=offset_us),
            )
            for run_id, scenario, offset_us, _ in runs
        ],
        optimal_capacities=plants.values(),
        hourly_dispatch=[
            row
            for run_id, plant in plants.items()
            for row in systems.dispatch(plant, [run_id])
        ],
        hourly_prices=[
            row for run_id in plants for row in systems.prices(run_id, "A", [1])
        ],
        hourly_flows=[
            row
            for run_id, *_, has_flows in runs
            if has_flows
            for row in systems.flows(run_id, link, [1])
        ],
    )


def test_upsert_recovers_from_interruption_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    store = profile_store(spark, str(tmp_path), "capacity_factors")
    with stopped_before_commit(store.root, 2):
        profile_stores.capacity_factor_upsert(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(store.read(), "stream_profile_upsert", awkward_dir)

    merged_df = profile_stores.capacity_factor_upsert(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(merged_df, "capacity_factor_upsert", awkward_dir)
    expected_rows = collect_tuples(store.read())
    profile_stores.capacity_factor_upsert(spark, awkward_dir, str(tmp_path))
    assert collect_tuples(Tables(spark, str(tmp_path)).factors) == expected_rows
    assert list(tmp_path.glob("capacity_factors/rows/*/weather_year=2009"))

    unused_folders = [
        folder for (folder,) in upkeep.compact_profiles(spark, str(tmp_path)).collect()
    ]
    assert len(unused_folders) == 7 and collect_tuples(store.read()) == expected_rows
    assert not [
        file
        for file in store.read().inputFiles()
        for folder in unused_folders
        if folder in file
    ]


def test_demand_merge_is_idempotent_and_preserves_other_series(
    spark, awkward_dir, tmp_path
):
    store = profile_store(spark, str(tmp_path), "demand_profiles")
    with stopped_before_commit(store.root, 2):
        profile_stores.demand_revision_merge(spark, awkward_dir, str(tmp_path))
    unrevised_rows = collect_tuples(store.read().where("zone = 'DKW1'"))
    profile_stores.demand_revision_merge(spark, awkward_dir, str(tmp_path))
    expected_rows = collect_tuples(store.read())
    rerun_df = profile_stores.demand_revision_merge(spark, awkward_dir, str(tmp_path))

    assert collect_tuples(store.read()) == expected_rows
    assert rerun_df.where("inserted > 0 OR before_mwh != after_mwh").isEmpty()
    assert (
        unrevised_rows
        and collect_tuples(store.read().where("zone = 'DKW1'")) == unrevised_rows
    )
    assert not spark.read.parquet(
        f"{tmp_path}/demand_profiles.quarantine.parquet"
    ).isEmpty()


def test_onboarding_resumes_after_interruption_without_duplicates(
    spark, awkward_dir, tmp_path
):
    zones_df = profile_stores.price_area_onboarding(
        spark, awkward_dir, f"{tmp_path}/smooth"
    )
    with stopped_before_commit(f"{tmp_path}/rough/capacity_factors", 2):
        profile_stores.price_area_onboarding(spark, awkward_dir, f"{tmp_path}/rough")
    profile_stores.price_area_onboarding(spark, awkward_dir, f"{tmp_path}/rough")

    baseline, resumed, source = (
        Tables(spark, folder)
        for folder in (f"{tmp_path}/smooth", f"{tmp_path}/rough", awkward_dir)
    )
    assert collect_tuples(resumed.demand.drop("loaded_at")) == collect_tuples(
        baseline.demand.drop("loaded_at")
    )
    assert collect_tuples(resumed.factors.drop("loaded_at")) == collect_tuples(
        baseline.factors.drop("loaded_at")
    )
    added = collect_tuples(zones_df.where("status = 'added'"), "zone")
    assert (
        added
        and collect_tuples(
            resumed.factors.select("zone").subtract(source.factors.select("zone"))
        )
        == added
    )
    cases_df = profile_stores.onboarded_cases(spark, resumed.folder)
    assert collect_tuples(cases_df, "scenario", "demand_zones", "regions") == [
        (zone, [zone], None) for (zone,) in added
    ]
    held_back = collect_tuples(
        spark.read.parquet(f"{resumed.folder}/held_back.parquet"), "zone", "reason"
    )
    assert held_back == collect_tuples(
        zones_df.where("status LIKE 'no%'"), "zone", "status"
    )


def test_merge_rewrites_only_matching_keys(spark, tmp_path):
    def sum_by_id(df):
        return df.groupBy("id").sum("value").toDF("id", "value")

    table = KeyedTable(
        spark, str(tmp_path), {"id": "bigint", "value": "bigint"}, key=["id"]
    )
    table.append(spark.range(100).selectExpr("nullif(id, 0) AS id", "1 AS value"))
    snapshot_df = table.read()
    updates_df = spark.range(2).selectExpr("nullif(int(7 * id), 0) AS id", "1 AS value")
    for total in (2, 3):
        assert collect_tuples(table.merge(updates_df, sum_by_id)) == [
            (None, total),
            (7, total),
        ]
    table.upsert(spark.range(99, 101).selectExpr("id", "5 AS value"))
    assert dict(table.read().collect()) == dict.fromkeys(range(1, 99), 1) | {
        None: 3,
        7: 3,
        99: 5,
        100: 5,
    }
    assert collect_tuples(table.read().where("value > 1"), "id") == [
        (None,),
        (7,),
        (99,),
        (100,),
    ]
    assert collect_tuples(snapshot_df, "value") == [(1,)] * 100


def test_key_lookup_scans_only_matching_buckets(spark, tmp_path):
    def count_scanned_files() -> int:
        with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            lookup_df = table.read(
                spark.range(2).selectExpr("999 * id AS id", "int(id) AS year")
            )
            assert sorted(lookup_df.collect()) == [(0, 0), (999, 1)]
        return (
            lookup_df._jdf.queryExecution()
            .executedPlan()
            .collectLeaves()
            .head()
            .metrics()
            .apply("numFiles")
            .value()
        )

    table = KeyedTable(
        spark,
        str(tmp_path),
        {"id": "bigint", "year": "int"},
        ["id", "year"],
        ["year"],
        buckets=8,
    )
    assert (
        len(
            table.append(
                spark.range(1000).selectExpr("id", "id % 2 AS year")
            ).inputFiles()
        )
        == 16
    )
    assert count_scanned_files() == 2
    table.compact(buckets=20)
    assert len(table.read().inputFiles()) == 40 and count_scanned_files() == 2
    table.upsert(spark.range(1).selectExpr("id", "0 AS year"))
    assert count_scanned_files() == 3


def test_versions_are_compacted_only_on_request(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), {"id": "bigint", "value": "bigint"}, key=["id"]
    )
    data_files = table.append(
        spark.range(20_000).selectExpr("id", "abs(hash(id)) AS value"), batch_id=4
    ).inputFiles()
    for step in range(1, 18):
        data_files += table.upsert(
            spark.range(1).selectExpr(f"{step % 3} AS id", f"-{step} AS value")
        ).inputFiles()
    assert (
        collect_tuples(table.read().where("id < 3")) == [(0, -15), (1, -16), (2, -17)]
        and table.read().count() == 20_000
    )
    assert set(data_files) < set(table.read().inputFiles())
    assert upkeep.list_unused_folders(spark, table.root).isEmpty()

    expected_rows = collect_tuples(table.read())
    assert upkeep.compact_table(spark, table.root).count() == 18 + 17
    assert len(Manifest.latest(spark, table.root).content["versions"]) == 1
    assert collect_tuples(table.read()) == expected_rows and table.has_batch(4)


@pytest.mark.parametrize("packed", [[], ["file_lines", "sheet_cells"]])
def test_onboarding_reads_raw_files_with_or_without_packed_tables(
    spark, tmp_path, packed
):
    data_dir = write_folder(
        tmp_path, only=["demand_profiles", "capacity_factors", *packed]
    )
    sheet = {7: ["Date", "Month", "Day", "Hour", 2009], 8: [1, 0, 1, 0, 70]}
    csv_text = "\n" * 10 + "Date,Hour,2009\n01.01.,1,0.5"
    for year in (2030, 2040):
        factor_files = {
            f"cf/{year}/CF_{kind}_{year}_N_edition 1.csv": csv_text
            for kind in ("Wind_Onshore", "SolarPV")
        }
        write_files(
            tmp_path,
            {f"demand/b/{year}_x.xlsx": make_workbook({"N": sheet}), **factor_files},
        )
    zones_df = profile_stores.price_area_onboarding(spark, data_dir, output=data_dir)
    assert collect_tuples(zones_df) == [("N", "added", 4, 2, 70, 0.5, 0.5)]
    assert collect_tuples(
        Tables(spark, data_dir).demand, "target_year", "demand_mw"
    ) == [(2030, 70), (2040, 70)]


def test_conflicting_manifest_commit_fails(spark, tmp_path):
    first, second = (Manifest.latest(spark, str(tmp_path)) for _ in range(2))
    first.commit({"by": "first"})
    with pytest.raises(FileExistsError):
        second.commit({"by": "second"})
    assert Manifest.latest(spark, str(tmp_path)).content == {"by": "first"}


@pytest.mark.parametrize("order", [1, -1])
def test_keeps_latest_run_regardless_of_publish_order(spark, tmp_path, order):
    older_dir = write_solved_runs(
        tmp_path / "early", (9, "Same", 1, True), (2, "same", 0, True)
    )
    newer_dir = write_solved_runs(tmp_path / "late", (3, "Same", 2, False))
    for source_dir in [older_dir, newer_dir][::order]:
        summary_df = result_store_publish(spark, source_dir, f"{tmp_path}/store")
    assert collect_tuples(
        summary_df, "scenario", "run_id", "flow_rows", "dispatch_mwh"
    ) == [
        ("Same", 3, 0, 3),
        ("same", 2, 1, 2),
    ]
    assert list(
        tmp_path.glob(
            "store/hourly_dispatch/*/scenario_folder=Same-*/weather_year=2009/*.parquet"
        )
    )


def test_interrupted_publish_is_atomic_and_completes_on_retry(spark, tmp_path):
    output = f"{tmp_path}/store"
    result_store_publish(
        spark, write_solved_runs(tmp_path / "early", (1, "S", 0, True)), output
    )
    newer_dir = write_solved_runs(tmp_path / "late", (2, "S", 1, False))
    with stopped_before_commit(output, 2):
        result_store_publish(spark, newer_dir, output)
    committed = Tables(spark, output)
    for df in (
        committed.runs,
        committed.capacities,
        committed.dispatch,
        committed.flows,
    ):
        assert collect_tuples(df, "run_id") == [(1,)]

    for _ in range(2):
        assert collect_tuples(
            result_store_publish(spark, newer_dir, output), "run_id", "dispatch_rows"
        ) == [(2, 1)]
    assert Manifest.latest(spark, output).number == 2
    unused_folders = (
        upkeep.list_unused_folders(spark, output)
        .where("folder LIKE '%/hourly_dispatch/%'")
        .collect()
    )
    input_files = str(Tables(spark, output).dispatch.inputFiles())
    assert len(unused_folders) == 2 and not any(
        folder in input_files for (folder,) in unused_folders
    )


@pytest.mark.parametrize("count", [2, 300])
def test_store_partitions_by_scenario_and_prunes_on_read(spark, tmp_path, count):
    store = BundleStore(spark, str(tmp_path))
    runs_df = spark.range(count).selectExpr(
        "id AS run_id", "concat('case ', id) AS scenario", "2009 AS weather_year"
    )
    store.publish_runs(runs_df, hourly_prices=runs_df)
    assert (
        len(
            list(
                tmp_path.glob(
                    "hourly_prices/*/scenario_folder=case-*/weather_year=2009/*.parquet"
                )
            )
        )
        == count
    )
    scenario_df = store.table("hourly_prices", "case 1")
    assert (
        collect_tuples(scenario_df, "run_id", "weather_year") == [(1, 2009)]
        and len(scenario_df.inputFiles()) == 1
    )
    assert store.table("hourly_prices", "nobody").isEmpty()
    with pytest.raises(InputError, match="other keys or tables"):
        store.publish(spark.range(1), {}, ["id"])


def test_incomplete_run_remains_in_findings_until_complete(spark, tmp_path):
    output = f"{tmp_path}/store"
    result_store_publish(
        spark,
        write_folder(tmp_path / "1", model_runs=[systems.run(n, "A") for n in (1, 2)]),
        output,
    )
    result_store_publish(
        spark, write_solved_runs(tmp_path / "2", (2, "S", 0, False)), output
    )
    assert collect_tuples(
        upkeep.list_job_findings(spark, output, "result_store_publish"), "run_id"
    ) == [(1,)]


def test_inputs_can_be_rebuilt_for_one_case_and_period(spark, awkward_dir, tmp_path):
    scenario, period = (
        model_inputs_build(spark, awkward_dir, str(tmp_path))
        .select("scenario", "period")
        .first()
    )
    filtered_df = model_inputs_build(
        spark, awkward_dir, scenario=scenario, period=period
    )
    assert collect_tuples(filtered_df.select("scenario", "period").distinct()) == [
        (scenario, period)
    ]
    full_df = model_inputs_build(spark, awkward_dir, str(tmp_path), scenario, period)
    assert_matches_sql(full_df, "model_inputs_build", awkward_dir)
    for unmatched_filter in ({"scenario": "nobody"}, {"period": 1900}):
        with pytest.raises(InputError, match="no case matches"):
            model_inputs_build(spark, awkward_dir, **unmatched_filter)


def test_exports_one_report_document_per_run(spark, tmp_path):
    store_dir = f"{tmp_path}/store"
    output = tmp_path / "reports"
    export_dashboard_reports(
        spark, write_solved_runs(tmp_path / "old", (5, "gone", 0, True)), str(output)
    )
    result_store_publish(
        spark,
        write_solved_runs(tmp_path / "in", (7, "S", 0, True), (8, "T", 0, False)),
        store_dir,
    )
    export_dashboard_reports(spark, store_dir, str(output), documents_per_file=1)

    documents = sorted(
        (json.loads(path.read_text()) for path in output.glob("*.json")),
        key=itemgetter("scenario"),
    )
    assert [document["scenario"] for document in documents] == ["S", "T"]
    assert documents[0]["metadata"]["interconnectors"][0]["capacity_mw"] == 5
    region, system = documents[0]["views"]
    assert (region["view"], system["view"]) == ("region:A", "system")
    assert (
        region["built_capacity"][0]["built_mw"] == 9
        and region["capex"][0]["asset"] == "A_gas"
    )
    (period,) = region["periods"]
    assert period["security"]["utilisation_pct"] == 20
    assert period["duration_curve"] == {"price": [1], "demand": [6]}
    expected_week = {
        "label": "2009-01-01 to 2009-01-01",
        "first_hour": "2009-01-01 00:00",
        "last_hour": "2009-01-01 00:00",
    }
    assert period["weeks"] == [
        {"preset": preset, **expected_week} for preset in ("winter", "summer", "shed")
    ]
    assert (period["week_hours"]["timestep"], period["week_hours"]["gas"]) == (
        ["2009-01-01 00:00"],
        [7],
    )
    assert period["active_capacity"] == [
        {"carrier": "gas", "active_mw": 9, "vintages": 1}
    ]
    assert len(period["capture"]) == len(period["shares"]) == 6
    with pytest.raises(InputError, match="no run"):
        export_dashboard_reports(spark, write_folder(tmp_path / "none"))
