"""Tests that approximate aggregations, clustering and ML models stay within their documented error bounds."""

import numpy as np
import pandas as pd
import pytest

from gridloom import plain_sql
from gridloom.plans.compare import ensembles
from gridloom.plans.predict import models
from gridloom.plans.prepare.inputs import select_representative_days
from tests import systems
from tests.support import (
    assert_same_rows,
    query,
    collect_tuples,
    settings,
    write_folder,
)

PREDICTOR_TABLES = (
    "model_runs",
    "optimal_capacities",
    "demand_profiles",
    "capacity_factors",
)


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_quantiles_are_within_half_a_percent_by_rank(spark, data_dir):
    dispatch_pdf = query(
        data_dir,
        "SELECT scenario, carrier, dispatch_mw FROM hourly_dispatch WHERE dispatch_mw IS NOT NULL",
    )
    levels_pdf = pd.concat(
        [
            dispatch_pdf.assign(level="scenario"),
            dispatch_pdf.assign(level="all", scenario=""),
        ]
    )
    groups = {
        key: group.to_numpy()
        for key, group in levels_pdf.groupby(["level", "scenario", "carrier"])[
            "dispatch_mw"
        ]
    }
    result = ensembles.approx_output_quantiles(spark, data_dir).collect()
    assert len(result) == 5 * len(groups)
    for level, scenario, carrier, pct, row_count, mw in result:
        group = groups[level, scenario, carrier]
        assert row_count == len(group) and mw in group
        assert (group < mw).sum() <= (pct / 100 + 0.005) * row_count + 1
        assert (group <= mw).sum() >= (pct / 100 - 0.005) * row_count - 1


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = query(
        data_dir,
        """SELECT coalesce(weather_year, 0), coalesce(period, 0), count(*),
            count(DISTINCT timestep), count(DISTINCT scenario)
        FROM hourly_dispatch WHERE carrier = 'load_shedding' AND dispatch_mw > 1e-6
        GROUP BY ROLLUP (weather_year, period) ORDER BY ALL""",
    ).to_numpy()
    estimated = np.array(
        collect_tuples(ensembles.approx_scarcity_hours(spark, data_dir).drop("level"))
    )
    assert (estimated[:, :3] == exact[:, :3]).all()
    assert estimated[:, 3:] == pytest.approx(exact[:, 3:], rel=0.05, abs=2)


def test_representative_days_are_within_five_percent_of_greedy_baseline(
    spark, medium_dir
):
    days_pdf = query(
        medium_dir,
        f"""SELECT capacity_factor_zone AS zone, target_year, weather_year, timestep::DATE AS day,
            list(wind_cf ORDER BY timestep) || list(solar_cf ORDER BY timestep) AS shape
        FROM ({plain_sql.build_query("current_weather")}) GROUP BY ALL HAVING count(wind_cf + solar_cf) = 24""",
    )
    result_pdf = select_representative_days(spark, medium_dir).toPandas()
    assert len(result_pdf) == len(days_pdf)
    greedy_total = 0
    for _, group in days_pdf.merge(result_pdf).groupby(["zone", "target_year"]):
        profiles = np.stack(group["shape"])
        distances = np.square(profiles[:, None] - profiles).sum(axis=2)
        index_by_day = {
            day: index
            for index, day in enumerate(zip(group["weather_year"], group["day"]))
        }
        assignments = np.array(
            [
                index_by_day[day]
                for day in zip(group["rep_weather_year"], group["rep_day"])
            ]
        )
        medoids = np.unique(assignments)
        assert (
            len(medoids) == min(4, len(group))
            and (assignments[medoids] == medoids).all()
        )
        assert group["distance"].to_numpy() == pytest.approx(
            distances[assignments, np.arange(len(group))]
        )
        assert group["distance"].to_numpy() == pytest.approx(
            distances[medoids].min(axis=0)
        )
        min_distances = np.full(len(group), np.inf)
        for _ in medoids:
            min_distances = min(np.minimum(distances, min_distances), key=np.sum)
        greedy_total += min_distances.sum()
    assert result_pdf["distance"].sum() <= 1.05 * greedy_total
    with settings(spark, {"spark.sql.shuffle.partitions": "5"}):
        assert_same_rows(
            select_representative_days(spark, medium_dir).toPandas(), result_pdf
        )


def test_identical_medoids_map_to_themselves_and_incomplete_days_are_excluded(
    spark, tmp_path
):
    solar = [0.0] * 24 * 6 + [None] + [0.0] * 23
    rows = systems.factors("Z", "onshore_wind", [0.5] * 24 * 7) + systems.factors(
        "Z", "solar", solar
    )
    result_df = select_representative_days(
        spark, write_folder(tmp_path, capacity_factors=rows)
    )
    assert result_df.count() == 6
    assert (
        result_df.where("day = rep_day").count()
        == result_df.select("rep_day").distinct().count()
        == 4
    )


def test_price_model_beats_median_baseline_and_can_be_reloaded(
    spark, medium_dir, tmp_path
):
    scored_pdf = models.price_surrogate_model(
        spark, medium_dir, str(tmp_path)
    ).toPandas()
    holdout_pdf = scored_pdf[scored_pdf["held_out"]]
    mae = (holdout_pdf["predicted"] - holdout_pdf["actual"]).abs().mean()
    baseline_mae = (
        (scored_pdf[~scored_pdf["held_out"]]["actual"].median() - holdout_pdf["actual"])
        .abs()
        .mean()
    )
    assert mae <= 0.3 * baseline_mae

    report = spark.read.parquet(f"{tmp_path}/quality.parquet").first()
    assert (report.rows, report.mae, report.baseline_mae) == pytest.approx(
        (len(holdout_pdf), mae, baseline_mae), rel=1e-3
    )
    screened_pdf = (
        models.screen_fleets(spark, medium_dir, report.model)
        .toPandas()
        .merge(scored_pdf)
    )
    assert (
        len(screened_pdf) > 0.9 * len(scored_pdf)
        and (screened_pdf["score"] == screened_pdf["predicted"]).all()
    )


def test_shedding_model_meets_holdout_auc_and_mse_thresholds(
    spark, medium_dir, tmp_path
):
    scored_pdf = models.shedding_risk_model(spark, medium_dir, str(tmp_path)).toPandas()
    holdout_pdf = scored_pdf[scored_pdf["held_out"]]
    is_shed = holdout_pdf["shed"]
    auc = (holdout_pdf["risk"].rank()[is_shed].mean() - (is_shed.sum() + 1) / 2) / (
        ~is_shed
    ).sum()
    mse, baseline_mse = (
        ((risk - is_shed) ** 2).mean()
        for risk in (
            holdout_pdf["risk"],
            scored_pdf[~scored_pdf["held_out"]]["shed"].mean(),
        )
    )
    assert (
        scored_pdf["risk"].between(0, 1).all()
        and auc >= 0.98
        and mse < baseline_mse / 3
    )

    report = spark.read.parquet(f"{tmp_path}/quality.parquet").first()
    assert (report.auc, report.mse, report.baseline_mse) == pytest.approx(
        (auc, mse, baseline_mse)
    )


@pytest.mark.parametrize(
    ("job", "table", "column"),
    [
        (models.price_surrogate_model, "hourly_prices", "price_eur_per_mwh"),
        (models.shedding_risk_model, "hourly_dispatch", "dispatch_mw"),
    ],
)
def test_predictions_are_independent_of_holdout_labels_and_row_order(
    spark, awkward_dir, awkward_tables, tmp_path, job, table, column
):
    modified_rows = [
        (
            {**row, column: 123.0}
            if row["timestep"].day % 3 == 0 and row[column] is not None
            else row
        )
        for row in awkward_tables[table]
    ]
    reversed_tables = {name: awkward_tables[name][::-1] for name in PREDICTOR_TABLES}
    modified_dir = write_folder(
        tmp_path, **reversed_tables, **{table: modified_rows[::-1]}
    )
    predictions = collect_tuples(job(spark, awkward_dir).drop("actual", "shed"))
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            collect_tuples(job(spark, modified_dir).drop("actual", "shed"))
            == predictions
        )
    assert np.isfinite([row[-1] for row in predictions]).all()


def test_risk_is_zero_without_load_shedding(spark, tmp_path):
    data_dir = write_folder(
        tmp_path, hourly_dispatch=systems.dispatch(systems.shedding(1, "A"), [0] * 96)
    )
    assert set(collect_tuples(models.shedding_risk_model(spark, data_dir), "risk")) == {
        (0,)
    }
