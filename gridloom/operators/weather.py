"""Rank weather years by system stress and select representative days."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridloom.conventions import ZONE_YEAR_KEYS
from gridloom.functions import named, total
from gridloom.functions.windows import so_far
from gridloom.operators.profiles import current_weather, build_zone_hours
from gridloom.operators.skew import spread
from gridloom.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

CALM_THRESHOLD = 0.125
NUM_REPRESENTATIVE_DAYS = 4
_NUM_RESTARTS = 12

_DAY_ASSIGNMENT_SCHEMA = (
    "zone string, target_year smallint, weather_year smallint, day date, "
    "rep_weather_year smallint, rep_day date, distance double"
)


def rank_years(
    demand: DataFrame,
    capacity_factors: DataFrame,
    calm_threshold: float = CALM_THRESHOLD,
) -> DataFrame:
    """Rank each zone's weather years by their longest spell of low wind and solar output, then by peak demand.

    Hours missing demand, wind or solar are dropped. A spell requires consecutive timestamps, so a gap ends it.
    """
    time_window = Window.partitionBy(*ZONE_YEAR_KEYS).orderBy("timestep")
    expected_timestep = F.lag(
        F.expr("CASE WHEN calm THEN timestep + INTERVAL 1 HOUR END")
    ).over(time_window)
    continues_spell = expected_timestep.eqNullSafe(F.col("timestep"))
    spell_start = F.expr("max(CASE WHEN NOT continues THEN position END)").over(
        so_far(time_window)
    )
    stress_window = Window.partitionBy("zone", "target_year").orderBy(
        F.desc("longest_calm_hours"), F.desc("peak_demand_mw"), "weather_year"
    )
    return (
        build_zone_hours(demand, capacity_factors)
        .dropna(subset=["demand_mw", "wind_cf", "solar_cf"])
        .withColumn("calm", F.greatest("wind_cf", "solar_cf") < calm_threshold)
        .withColumns(
            {"position": F.row_number().over(time_window), "continues": continues_spell}
        )
        .withColumn("spell_hours", F.col("position") - spell_start + 1)
        .groupBy(*ZONE_YEAR_KEYS)
        .agg(
            *named(
                hours="count(*)",
                peak_demand_mw="double(max(demand_mw))",
                mean_wind_cf="avg(wind_cf)",
                mean_solar_cf="avg(solar_cf)",
                calm_demand_mwh=total("demand_mw", where="calm"),
                longest_calm_hours="bigint(max(if(calm, spell_hours, 0)))",
            )
        )
        .withColumn("stress_rank", F.row_number().over(stress_window))
    )


def get_complete_days(capacity_factors: DataFrame) -> DataFrame:
    """Return days with all 24 on-the-hour wind and solar readings, collected into a 48-value `shape` vector."""
    return (
        current_weather(capacity_factors)
        .dropna()
        .where("minute(timestep) = 0 AND extract(SECOND FROM timestep) = 0")
        .groupBy(*ZONE_YEAR_KEYS, *named(day="date(timestep)"))
        .agg(
            *named(
                hours="sort_array(collect_list(struct(timestep, wind_cf, solar_cf)))"
            )
        )
        .where("size(hours) = 24")
        .selectExpr(
            *ZONE_YEAR_KEYS, "day", "concat(hours.wind_cf, hours.solar_cf) AS shape"
        )
    )


def assign_representative_days(
    capacity_factors: DataFrame, num_clusters: int = NUM_REPRESENTATIVE_DAYS
) -> DataFrame:
    """Assign each complete day to the nearest of `num_clusters` actual days in its zone and target year (k-medoids).

    Each group has one row per calendar day and weather year (about 14,000 for forty years), so it is clustered
    in a single task. The cost is linear in the number of days because no all-pairs distances are computed.
    """

    def cluster_days(days: pa.Table) -> pa.Table:
        days = days.sort_by([("weather_year", "ascending"), ("day", "ascending")])
        features = (
            days["shape"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(days), -1)
            .astype(float)
        )
        medoids = _fit_medoids(
            features, _init_medoids(features, min(num_clusters, len(days)))
        )
        distances = np.square(features[medoids, None] - features).sum(axis=2)
        nearest = medoids[distances.argmin(axis=0)]
        nearest[medoids] = medoids
        return (
            days.drop_columns("shape")
            .append_column("rep_weather_year", days["weather_year"].take(nearest))
            .append_column("rep_day", days["day"].take(nearest))
            .append_column("distance", pa.array(distances.min(axis=0)))
        )

    group_keys = ("zone", "target_year")
    return (
        spread(get_complete_days(capacity_factors), *group_keys)
        .groupBy(*group_keys)
        .applyInArrow(cluster_days, _DAY_ASSIGNMENT_SCHEMA)
    )


def _init_medoids(features: np.ndarray, num_clusters: int) -> np.ndarray:
    """Sample one row of distinct day indices per restart, favoring days far from those already chosen (k-means++)."""
    rng = np.random.default_rng(0)
    medoids = rng.integers(len(features), size=(_NUM_RESTARTS, 1))
    while medoids.shape[1] < num_clusters:
        min_distances = _compute_medoid_distances(features, medoids).min(axis=1)
        medoids = np.column_stack(
            [
                medoids,
                (min_distances / rng.exponential(size=min_distances.shape)).argmax(
                    axis=1
                ),
            ]
        )
    return medoids


def _fit_medoids(features: np.ndarray, medoids: np.ndarray) -> np.ndarray:
    """Update all restarts together until none improves, then return the medoids of the lowest-cost restart.

    Under squared distance, the optimal medoid of a cluster is the member nearest to its centroid.
    """
    best_costs = np.inf
    while True:
        distances = _compute_medoid_distances(features, medoids)
        costs = distances.min(axis=1).clip(0).sum(axis=1)
        if not (costs < best_costs).any():
            return medoids[costs.argmin()]
        best_costs = np.minimum(best_costs, costs)
        membership = (
            distances.argmin(axis=1)[:, None] == np.arange(medoids.shape[1])[:, None]
        )
        centroids = membership @ features / membership.sum(axis=2, keepdims=True)
        medoids = np.where(
            membership, _compute_squared_distances(features, centroids), np.inf
        ).argmin(axis=2)


def _compute_medoid_distances(features: np.ndarray, medoids: np.ndarray) -> np.ndarray:
    """Return distances by restart, medoid and day. Self-distance is -inf so ties keep a medoid in its own cluster."""
    distances = _compute_squared_distances(features, features[medoids])
    np.put_along_axis(distances, medoids[..., None], -np.inf, axis=2)
    return distances


def _compute_squared_distances(features: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (
        np.square(centres).sum(axis=-1, keepdims=True)
        - 2 * centres @ features.T
        + np.square(features).sum(axis=1)
    )
