"""Streams end with the batch result, whatever the order of arrival and however they are stopped."""

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from gridloom import schemas, workspace
from gridloom.errors import InputError
from gridloom.plans.market.studies import scenario_dispatch_sweep
from gridloom.sources.bundle_store import BundleStore
from gridloom.sources.filesystem import Manifest
from gridloom.streaming import profiles, revenue, shedding
from tests import systems
from tests.support import (
    LOADED_AT,
    make_arrow_table,
    assert_matches_sql,
    collect_tuples,
)

PARTS = 3

# Each job with the tables that it reads and the commits that it makes per batch.
STREAMS = [
    (profiles.stream_profile_upsert, ["capacity_factors"], 1),
    (profiles.stream_daily_demand, ["demand_profiles"], 2),
    (shedding.stream_adequacy_totals, ["hourly_dispatch"], 1),
    (shedding.stream_shedding_sessions, ["hourly_dispatch"], 1),
    (revenue.stream_carrier_revenue, ["hourly_dispatch", "hourly_prices"], 3),
]


def write_input_part(folder: Path, name: str, rows: list[dict], part: int) -> None:
    """Write a random third of the rows. Each file is dated a year before the one that came before it."""
    shuffled = random.Random(0).sample(rows, len(rows))
    path = folder / f"{name}.parquet/{part}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schemas.TABLES[name], shuffled[part::PARTS]), path)
    dated = path.stat().st_mtime - part * 365 * 86400
    os.utime(path, (dated, dated))


@pytest.mark.parametrize(
    ("job", "names", "commits"), STREAMS, ids=[job.__name__ for job, *_ in STREAMS]
)
def test_a_stream_stopped_after_any_commit_resumes_to_the_batch_result(
    spark, awkward_tables, tmp_path, job, names, commits
):
    data_dir = tmp_path / "data"
    output = f"{tmp_path}/out"
    for name in names:
        write_input_part(data_dir, name, awkward_tables[name], 0)
    assert_matches_sql(job(spark, str(data_dir), output), job.__name__, str(data_dir))

    for name in names:
        for part in range(1, PARTS):
            write_input_part(data_dir, name, awkward_tables[name], part)
    commit = Manifest.commit

    def commit_and_stop(manifest: Manifest, content: dict) -> None:
        commit(manifest, content)
        raise RuntimeError("stopped for the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Manifest, "commit", commit_and_stop)
        for _ in range(commits):
            with pytest.raises(StreamingQueryException, match="stopped for the test"):
                job(spark, str(data_dir), output, files_per_batch=1)

    for _ in range(2):
        assert_matches_sql(
            job(spark, str(data_dir), output, files_per_batch=1),
            job.__name__,
            str(data_dir),
        )


def test_streams_follow_the_commits_of_a_result_store(spark, awkward_dir, tmp_path):
    store = BundleStore(spark, f"{tmp_path}/store")
    names = ("hourly_dispatch", "hourly_prices")

    def assert_streams_match_the_store(snapshot: Path) -> None:
        for name in names:
            store.table(name).write.parquet(f"{snapshot}/{name}.parquet")
        for job, *_ in STREAMS[2:]:
            assert assert_matches_sql(
                job(spark, store.root, f"{tmp_path}/{job.__name__}"),
                job.__name__,
                str(snapshot),
            )

    def publish_again(wanted: str, dispatch_mw: str) -> None:
        dispatch, prices = (store.table(name).where(wanted) for name in names)
        dispatch = dispatch.where("period = 2030").selectExpr(
            "* EXCEPT (dispatch_mw)", f"{dispatch_mw} AS dispatch_mw"
        )
        store.publish_runs(
            store.catalog().where(wanted),
            hourly_dispatch=dispatch,
            hourly_prices=prices,
        )

    scenario_dispatch_sweep(spark, awkward_dir, store.root)
    assert_streams_match_the_store(tmp_path / "first")

    publish_again("run_id % 2 = 0", "dispatch_mw + 1")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Manifest, "commit", lambda *_: None)
        publish_again("true", "999")
    assert_streams_match_the_store(tmp_path / "second")


@pytest.mark.parametrize("job", [job for job, *_ in STREAMS])
def test_a_folder_without_anything_to_watch_is_refused(spark, tmp_path, job):
    with pytest.raises(InputError, match="to watch"):
        job(spark, str(tmp_path))


@pytest.mark.parametrize("zones", [2, 200])
def test_a_revised_hour_rewrites_only_its_own_series(spark, tmp_path, zones):
    loads = tmp_path / "demand_profiles.parquet"
    output = tmp_path / "out"
    stored = [
        row for zone in range(zones) for row in systems.demand(str(zone), [1] * 48)
    ]
    revision = systems.demand("1", [5], loaded_at=LOADED_AT.replace(year=2027))
    loads.mkdir()
    for number, rows in enumerate([stored, revision]):
        pq.write_table(
            make_arrow_table(schemas.DEMAND_PROFILES, rows), loads / f"{number}.parquet"
        )
        days = profiles.stream_daily_demand(spark, str(tmp_path), str(output))
    assert collect_tuples(days, "energy_mwh") == [(24,)] * (2 * zones - 1) + [(28,)]
    for table, rewritten in (("current_hours", 48), ("days", 2)):
        assert pq.read_table(max(output.glob(f"{table}/rows/*"))).num_rows == rewritten


def test_a_long_stream_that_compacts_reads_few_files_and_leaves_no_scratch(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(workspace, "shared_root", lambda _: f"{tmp_path}/shared")
    loads = tmp_path / "capacity_factors.parquet"
    loads.mkdir()
    for number in range(10):
        revision = systems.factors(
            "Z", "solar", [number / 16], loaded_at=LOADED_AT.replace(minute=number)
        )
        pq.write_table(
            make_arrow_table(schemas.CAPACITY_FACTORS, revision),
            loads / f"{number}.parquet",
        )
    store = profiles.stream_profile_upsert(
        spark, str(tmp_path), f"{tmp_path}/out", files_per_batch=1, compact_every=3
    )
    assert (
        collect_tuples(store, "capacity_factor") == [(9 / 16,)]
        and len(store.inputFiles()) == 1
    )
    assert list((tmp_path / "shared/gridloom/scratch").iterdir()) == []
