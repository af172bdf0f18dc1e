"""Random forests that predict solver results, trained on the `build_predictors` features of solved runs."""

import math

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.conventions import BUS_HOUR_KEYS, EPSILON_MW, IS_SHEDDING
from gridloom.functions import formulas, named, total
from gridloom.operators.predictors import PREDICTORS, PRICE_CAP
from gridloom.operators.skew import with_running_count
from gridloom.workspace import cached

HOLDOUT_CONDITION = "day(timestep) % 3 = 0"

_FOREST_PARAMS = {
    "numTrees": 12,
    "maxDepth": 8,
    "maxBins": 64,
    "minInstancesPerNode": 5,
    "featureSubsetStrategy": "0.5",
    "seed": 1,
}
_ROWS_PER_TASK = 2_000_000
_MIN_TASKS = 8


def build_price_examples(prices: DataFrame) -> DataFrame:
    """Return each priced bus-hour with its `actual` price, capped so that shortage spikes do not dominate."""
    valid_prices = prices.where("price_eur_per_mwh IS NOT NULL")
    return valid_prices.selectExpr(
        *BUS_HOUR_KEYS,
        f"{HOLDOUT_CONDITION} AS held_out",
        f"least(price_eur_per_mwh, {PRICE_CAP}) AS actual",
    )


def build_shedding_examples(dispatch: DataFrame) -> DataFrame:
    """Return each bus-hour that has a non-null shedding dispatch, with a boolean `shed` label."""
    return (
        dispatch.where(f"{IS_SHEDDING} AND dispatch_mw IS NOT NULL")
        .groupBy(*BUS_HOUR_KEYS)
        .agg(
            *named(held_out=HOLDOUT_CONDITION, shed=f"sum(dispatch_mw) > {EPSILON_MW}")
        )
    )


def predict_prices(examples: DataFrame, model_dir: str) -> DataFrame:
    """Fit on the training split, save the model, and add the reloaded model's `predicted` price."""
    # Multiples of 1/16 sum exactly in any order, so rounding the labels makes the fit bitwise reproducible.
    labelled = examples.withColumns(formulas(label="rint(actual * 16) / 16"))
    model = _fit(labelled, RandomForestRegressor(**_FOREST_PARAMS), model_dir)
    return score(examples, model).selectExpr(
        *BUS_HOUR_KEYS, "held_out", "actual", "score AS predicted"
    )


def predict_shedding(examples: DataFrame, model_dir: str) -> DataFrame:
    """Fit on the training split, save the model, and add the reloaded model's shedding probability as `risk`."""
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
    labelled = examples.select(
        "*", F.col("shed").cast("double").alias("label", metadata=label_metadata)
    )
    model = _fit(
        labelled,
        RandomForestClassifier(impurity="entropy", **_FOREST_PARAMS),
        model_dir,
    )
    return score(examples, model).selectExpr(
        *BUS_HOUR_KEYS, "held_out", "shed", "score AS risk"
    )


def score(hours: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add the predicted price or shedding probability to `build_predictors` rows as `score` (0 if `model` is None)."""
    if model is None:
        return hours.withColumn("score", F.lit(0.0))
    scored = model.transform(hours)
    is_classifier = "probability" in scored.columns
    return scored.withColumn(
        "score",
        vector_to_array("probability")[1] if is_classifier else F.col("prediction"),
    )


def price_quality(scored: DataFrame) -> DataFrame:
    """Compute holdout mean absolute error for the model and a baseline that predicts the training median."""
    (median,) = scored.where("NOT held_out").approxQuantile("actual", [0.5], 1e-4) or [
        None
    ]
    baseline_mae = F.avg(F.abs(F.lit(median) - F.col("actual")))
    return scored.where("held_out").agg(
        *named(
            rows="count(*)",
            mae="avg(abs(predicted - actual))",
            baseline_mae=baseline_mae,
        )
    )


def shedding_quality(scored: DataFrame) -> DataFrame:
    """Compute holdout ROC AUC and MSE for the model and a baseline that predicts the training shedding rate."""
    (base_rate,) = scored.where("NOT held_out").agg(F.expr("avg(double(shed))")).first()
    class_counts = named(sheds="count_if(shed)", serves="count_if(NOT shed)")
    counts_by_risk = scored.where("held_out").groupBy("risk").agg(*class_counts)
    mse_sql = "try_divide(sum(sheds * pow(1 - {0}, 2) + serves * pow({0}, 2)), sum(sheds + serves))".format
    return (
        with_running_count(counts_by_risk, [], ["risk"], "serves")
        .withColumn("rate", F.lit(base_rate))
        .agg(
            *named(
                rows=total("sheds + serves"),
                auc="try_divide(sum(sheds * (count_before + serves / 2)), double(sum(sheds)) * sum(serves))",
                baseline_auc="0.5D",
                mse=mse_sql("risk"),
                baseline_mse=mse_sql("rate"),
            )
        )
    )


def _fit(
    labelled: DataFrame, estimator: Estimator, model_dir: str
) -> PipelineModel | None:
    """Fit the model, save it to `model_dir` and return it reloaded, or return None if there are no training rows.

    Random forests sample by row position, so rows are partitioned and sorted by key to make the fit independent of
    the cluster and the input file order.
    """
    training = labelled.where("NOT held_out")
    row_count = training.count()
    if not row_count:
        return None
    num_partitions = max(_MIN_TASKS, math.ceil(row_count / _ROWS_PER_TASK))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(PREDICTORS), outputCol="features"),
            estimator,
        ]
    )
    with cached(
        training.repartition(num_partitions, *BUS_HOUR_KEYS).sortWithinPartitions(
            *BUS_HOUR_KEYS
        )
    ) as sorted_training:
        pipeline.fit(sorted_training).save(model_dir)
    return PipelineModel.load(model_dir)
