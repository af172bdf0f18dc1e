"""Surrogate models for the solver. Every third day of the month is held out for evaluation.

Each fitted model is saved to a new directory under `{output}/models`. `{output}/quality.parquet` records the latest
model's path and its holdout metrics alongside those of a constant baseline.
"""

import uuid
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.conventions import BUS_HOUR_KEYS
from gridloom.operators import learning
from gridloom.operators.predictors import (
    PredictorSources,
    build_predictors,
    with_predictors,
)
from gridloom.sources.sinks import write_table
from gridloom.sources.tables import Tables
from gridloom.workspace import materialize, resolve_output_path


def price_surrogate_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a surrogate model for the solver's hourly prices, and return the `predicted` and `actual` values."""
    tables = Tables(spark, data_dir)
    output = resolve_output_path(spark, output, "price_model")
    examples = learning.build_price_examples(tables.prices)
    return _train_and_evaluate(
        tables, examples, learning.predict_prices, learning.price_quality, output
    )


def shedding_risk_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a load-shedding classifier, and return the predicted `risk` and the `shed` label for each bus-hour."""
    tables = Tables(spark, data_dir)
    output = resolve_output_path(spark, output, "shedding_model")
    examples = learning.build_shedding_examples(tables.dispatch)
    return _train_and_evaluate(
        tables, examples, learning.predict_shedding, learning.shedding_quality, output
    )


def screen_fleets(spark: SparkSession, data_dir: str, model_dir: str) -> DataFrame:
    """Score every bus-hour of the runs in `data_dir`, solved or not, with a saved price or load-shedding model."""
    features = build_predictors(_get_predictor_sources(Tables(spark, data_dir)))
    return learning.score(features, PipelineModel.load(model_dir)).select(
        *BUS_HOUR_KEYS, "score"
    )


def _get_predictor_sources(tables: Tables) -> PredictorSources:
    return PredictorSources(
        tables.runs, tables.capacities, tables.demand, tables.factors
    )


def _train_and_evaluate(
    tables: Tables,
    examples: DataFrame,
    fit_predict: Callable[[DataFrame, str], DataFrame],
    evaluate: Callable[[DataFrame], DataFrame],
    output: str,
) -> DataFrame:
    examples = materialize(with_predictors(examples, _get_predictor_sources(tables)))
    model_dir = f"{output}/models/{uuid.uuid4().hex}"
    predictions = write_table(
        fit_predict(examples, model_dir), f"{output}/scores.parquet"
    )
    write_table(
        evaluate(predictions).withColumn("model", F.lit(model_dir)),
        f"{output}/quality.parquet",
    )
    return predictions
