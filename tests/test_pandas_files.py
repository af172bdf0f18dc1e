"""Test reading Parquet files with schema drift, using Spark's native reader with an Arrow fallback."""

import io
from datetime import datetime

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gridloom import schemas
from gridloom.errors import InputError
from gridloom.plans.ingest.profile_stores import import_prepared_profiles
from gridloom.plans.prepare.inputs import model_inputs_build
from gridloom.sources.pandas_files import ParquetFiles, list_files
from gridloom.sources.tables import Tables
from tests import systems
from tests.support import (
    executed_plans,
    make_df,
    collect_tuples,
    settings,
    write_files,
    write_folder,
)

COLUMNS = {
    "period": "int",
    "timestep": "timestamp_ntz",
    "asset": "string",
    "bus": "string",
    "mw": "double",
}
# The first timestamp falls in a DST gap in the test session's time zone.
HOURS = [datetime(2009, 3, 29, 2), datetime(2009, 3, 29, 3)]


def parquet(row_group_size: int | None = None, **columns) -> bytes:
    buffer = io.BytesIO()
    pq.write_table(pa.table(columns), buffer, row_group_size)
    return buffer.getvalue()


def test_path_and_binary_reads_match_and_only_incompatible_files_fall_back_to_arrow(
    spark, tmp_path
):
    valid_bytes = parquet(mw=np.arange(5000) / 7)
    native = {
        "new +ø [1]/a": parquet(
            period=[2030] * 2,
            timestep=pa.array(HOURS, "timestamp[ns]"),
            mw=[1.5, float("inf")],
        ),
        "100% {old}/a": parquet(
            mw=[3, 4],
            timestep=pa.array(HOURS, "timestamp[us]"),
            generator=["x", None],
            z=[1, 2],
        ),
        "year=1/a": parquet(
            period=pa.array([1], "int16"),
            bus=pa.nulls(1),
            asset=pa.array(["y"]).dictionary_encode(),
        ),
        "untyped": parquet(period=pa.nulls(0), mw=pa.nulls(0)),
    }
    fallback = {
        "zoned": parquet(
            period=[2030.0], timestep=pa.array(HOURS[:1], pa.timestamp("ns", "UTC"))
        ),
        "too large": parquet(period=[1 << 40]),
        "bad page": valid_bytes[:4] + bytes(200) + valid_bytes[204:],
    }
    corrupt = {"cut off": valid_bytes[:-9], "empty": b""}
    files = {
        f"{tmp_path}/{name}.parquet": content
        for name, content in (native | fallback | corrupt).items()
    }
    from_paths = ParquetFiles(
        spark, COLUMNS, list_files(spark, write_files(tmp_path, files))
    )
    binary_df = make_df(
        spark,
        schemas.BINARY_FILES,
        [{"path": path, "content": content} for path, content in files.items()],
    )
    from_binary = ParquetFiles(spark, COLUMNS, {}, binary_df)

    assert (
        collect_tuples(from_paths.rows()) == collect_tuples(from_binary.rows())
        and from_paths.rows().count() == 6
    )
    assert collect_tuples(from_paths.rows("[1]/a.parquet"), "timestep", "mw") == [
        (HOURS[0], 1.5),
        (HOURS[1], None),
    ]
    expected_errors = sorted(
        (f"{tmp_path}/{name}.parquet", "unreadable")
        for name in ("too large", "bad page", *corrupt)
    )
    assert (
        collect_tuples(from_paths.faults())
        == collect_tuples(from_binary.faults())
        == expected_errors
    )
    assert sum(str(tmp_path) in file for file in from_paths.rows().inputFiles()) == len(
        native
    )
    assert spark.conf.get("spark.sql.legacy.parquet.nanosAsLong") == "false"


def test_large_file_is_split_across_partitions(spark, tmp_path):
    hours = pd.date_range("1982", periods=200_000, freq="h")
    write_files(
        tmp_path,
        {
            "large.parquet": parquet(
                20_000, timestep=hours, mw=np.arange(len(hours)) / 7
            )
        },
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "300k"}), executed_plans(
        spark
    ) as plans:
        df = ParquetFiles(spark, COLUMNS, list_files(spark, str(tmp_path))).rows()
        partition_sizes = collect_tuples(
            df.groupBy(F.spark_partition_id()).agg(F.count("timestep").alias("hours")),
            "hours",
        )
    assert len(partition_sizes) >= 8 and sum(
        count for (count,) in partition_sizes
    ) == len(hours)
    assert "binaryFile" not in "".join(plans)


def test_prepared_profile_import_feeds_model_inputs_and_is_idempotent(spark, tmp_path):
    series = {
        "target_year": [2030] * 2,
        "weather_year": [2009] * 2,
        "zone": ["Z"] * 2,
        "source_file": ["f"] * 2,
    }
    hours = {
        unit: {**series, "timestamp": pa.array(HOURS, f"timestamp[{unit}]")}
        for unit in ("ns", "ms")
    }
    write_files(
        tmp_path,
        {
            "demand.parquet": parquet(**hours["ns"], demand_mw=[1.5, float("nan")]),
            "cf/wind.parquet": parquet(
                capacity_factor=[0.25, 2],
                technology=["onshore_wind"] * 2,
                **hours["ms"],
            ),
            "cf/again.parquet": parquet(
                **hours["ns"],
                capacity_factor=[0.5, None],
                technology=["onshore_wind"] * 2,
            ),
            "torn.parquet": b"PAR1",
            "keyless.parquet": parquet(
                **{**hours["ns"], "zone": ["Z", None]}, demand_mw=[1, 2]
            ),
        },
    )
    output = write_folder(
        tmp_path / "data", only=["model_cases"], model_cases=[systems.case("Z")]
    )
    imported = import_prepared_profiles(
        spark, f"{tmp_path}/cf", f"{tmp_path}/demand.parquet", output
    )
    assert collect_tuples(imported, "source", "technology", "timestep", "value") == [
        *(("capacity_factor", "onshore_wind", *hour) for hour in zip(HOURS, [0.5, 2])),
        *(("demand", "demand", *hour) for hour in zip(HOURS, [1.5, None])),
    ]
    assert collect_tuples(
        model_inputs_build(spark, output), "demand_mw", "wind_cf"
    ) == [(0, 2), (1.5, 0.5)]

    factors_before = collect_tuples(Tables(spark, output).factors)
    import_prepared_profiles(
        spark, f"{tmp_path}/cf/*.parquet", f"{tmp_path}/demand.parquet", output
    )
    error_cases = {
        "gone": "no Parquet file",
        "torn": "unreadable",
        "cf/wind": "lacks demand_mw",
        "keyless": "null key",
    }
    for name, message in error_cases.items():
        with pytest.raises(InputError, match=message):
            import_prepared_profiles(
                spark,
                f"{tmp_path}/cf/again.parquet",
                f"{tmp_path}/{name}.parquet",
                output,
            )
    assert collect_tuples(Tables(spark, output).factors) == factors_before
