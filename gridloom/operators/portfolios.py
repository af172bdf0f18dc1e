"""Select the least-cost candidate fleet for each run, evaluated over all its hours and periods.

A fleet's cost is the capital cost of its vintages in every period in which they are active, plus annual operating cost,
all weighted by period. Operating cost depends on the run's network type and is computed by a `Markets` subclass.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.conventions import ASSET_KEYS, SCENARIO_YEAR_KEYS
from gridloom.errors import InputError
from gridloom.functions import formulas, lookup, named
from gridloom.functions.columns import finite
from gridloom.functions.naming import RUN_FOLDER_SQL
from gridloom.operators.market import INSTALLED_MW
from gridloom.operators.networks import TECHNOLOGY_OF_ASSET
from gridloom.operators.runs import latest
from gridloom.operators.sizing import COST_TOLERANCE
from gridloom.operators.skew import (
    FanOut,
    with_running_count,
    salted_join,
    fan_out_join,
)
from gridloom.operators.stacking import union_by_name
from gridloom.workspace import Scratch, materialize

CANDIDATE_KEYS = ("run_id", "candidate")
COST_COLUMNS = ("capital_eur", "variable_eur", "total_eur", "shed_mwh")
# Candidates are joined to their run's hours in batches of about this size, to distribute large runs across tasks.
BATCH_SIZE = 32
# During scoring, each candidate is treated as a separate run: a *variant* of its source run.
VARIANT_ID = "xxhash64(run_id, candidate)"

_IS_VALID = "size(unknown_assets) + size(over_limit) = 0"


@dataclass(frozen=True)
class Markets(ABC):
    """Inputs shared by a run's candidates: its `assets`, its `hours`, and the run with the `periods` that have hours."""

    # The run columns that variants require, and the reason reported for a run with a different network type.
    NETWORK: ClassVar[tuple[str, ...]]
    OTHER_RUN: ClassVar[str]

    runs: DataFrame
    assets: DataFrame
    hours: DataFrame

    @classmethod
    @abstractmethod
    def of(
        cls,
        runs: DataFrame,
        capacities: DataFrame,
        demand: DataFrame,
        factors: DataFrame,
    ) -> "Markets":
        """Build markets for the `runs` of this network type. Each run includes its case's `capacity_limits`."""

    @abstractmethod
    def result_tables(
        self, runs: DataFrame, assets: DataFrame
    ) -> dict[str, DataFrame | FanOut]:
        """Return capacities and hourly results by table name, for runs from `build_portfolio_runs` and their `fleets`."""

    @abstractmethod
    def _costs(
        self, variants: DataFrame, favourites: DataFrame | None, slack: float
    ) -> DataFrame:
        """Add `bound_eur`, `capital_eur`, `variable_eur` and `shed_mwh` to each variant."""

    def score(
        self,
        validated: DataFrame,
        favourites: DataFrame | None = None,
        slack: float = 0,
    ) -> DataFrame:
        """Return each valid candidate with its `COST_COLUMNS` and `bound_eur`, a lower bound on its total cost.

        A candidate may be pruned if its cost is certain to exceed the minimum by more than the fraction `slack`
        (at most 1). Pruned candidates have only a capital cost. Candidates in `favourites` are never pruned.
        """
        valid = validated.where(_IS_VALID)
        counts = valid.groupBy("run_id").agg(*named(candidates="count(*)"))
        networks = (
            self.runs.select("run_id", "periods", *self.NETWORK)
            .dropna(subset="periods")
            .join(counts, "run_id")
        )
        with Scratch() as scratch:
            variants = salted_join(
                valid, materialize(networks), ["run_id"], ["candidate"]
            )
            variants = variants.withColumns(
                formulas(source_run_id="run_id", run_id=VARIANT_ID)
            )
            costed = self._costs(materialize(variants), favourites, slack)
        total_exprs = formulas(
            run_id="source_run_id", total_eur="capital_eur + variable_eur"
        )
        scored = materialize(
            costed.withColumns(total_exprs).select(
                *CANDIDATE_KEYS, "candidates", "bound_eur", *COST_COLUMNS
            )
        )
        scratch.release()
        return scored


def get_assets_with_limits(runs: DataFrame, capacities: DataFrame) -> DataFrame:
    """Return the assets in each run's regions with their technology's `limit_mw`, clipping negative sizes to 0 MW."""
    size_exprs = formulas(
        p_nom_opt_mw=INSTALLED_MW,
        limit_mw=lookup("capacity_limits", TECHNOLOGY_OF_ASSET),
    )
    return (
        runs.selectExpr("run_id", "regions.bus AS buses", "capacity_limits")
        .join(capacities, "run_id")
        .where("array_contains(buses, bus)")
        .withColumns(size_exprs)
        .drop("buses", "capacity_limits", *SCENARIO_YEAR_KEYS)
    )


def normalize_candidate_sizes(candidates: DataFrame) -> DataFrame:
    """Deduplicate the input to one `mw` per `run_id`, `candidate` and `asset`. `candidate` may be any sortable type.

    The largest value is kept. Negative values become 0, and anything but a finite number is treated as null.
    """
    missing = {*CANDIDATE_KEYS, "asset", "mw"} - set(candidates.columns)
    if missing:
        raise InputError(f"the table of candidates lacks the columns {sorted(missing)}")
    return (
        candidates.groupBy(
            *named(run_id="try_cast(run_id AS bigint)"),
            "candidate",
            *named(asset="ifnull(asset, '')"),
        )
        .agg(*named(mw=f"max({finite('try_cast(mw AS double)')})"))
        .withColumns(formulas(mw="if(mw < 0, 0, mw)"))
    )


def validate_candidates(sizes: DataFrame, markets: Markets) -> DataFrame:
    """Return one row per candidate with its changed `sizes`, its `unknown_assets` and its `over_limit` assets.

    An asset that already exceeds its limit is accepted as long as its size does not increase.
    """
    checks = {
        "unknown_assets": "p_nom_opt_mw IS NULL",
        "over_limit": "mw > p_nom_opt_mw AND mw > limit_mw",
    }
    violations = {
        name: f"sort_array(collect_list(CASE WHEN {condition} THEN asset END))"
        for name, condition in checks.items()
    }
    return (
        salted_join(
            sizes,
            markets.assets.select(*ASSET_KEYS, "p_nom_opt_mw", "limit_mw"),
            ASSET_KEYS,
            ["candidate"],
            "left",
        )
        .groupBy(*CANDIDATE_KEYS)
        .agg(
            *named(
                sizes="collect_list(CASE WHEN mw != p_nom_opt_mw THEN struct(asset, mw) END)",
                **violations,
            )
        )
    )


def pin_asset_sizes(validated: DataFrame, pins: DataFrame) -> DataFrame:
    """Return the candidates of the runs in `pins`, overriding the size of each run's pinned `asset` with `mw`."""
    overrides = formulas(
        sizes="array_append(filter(sizes, stated -> stated.asset != asset), struct(asset, mw))",
        over_limit="array_remove(over_limit, asset)",
    )
    return (
        salted_join(validated, pins, ["run_id"], ["candidate"])
        .withColumns(overrides)
        .select(*validated.columns)
    )


def faults(validated: DataFrame, markets: Markets) -> DataFrame:
    """Return rejected candidates with their invalid `assets`, and runs with no candidate that can be scored."""
    reasons = "stack(2, 'unknown_asset', unknown_assets, 'over_limit', over_limit) AS (reason, assets)"
    matched = salted_join(
        validated, markets.runs.select("run_id"), ["run_id"], ["candidate"], "left_semi"
    )
    check_results = union_by_name(
        validated.selectExpr("run_id", f"{_IS_VALID} AS sound"),
        markets.runs.selectExpr("run_id", "periods IS NOT NULL AS clears"),
    )
    first_failure = f"""CASE WHEN count(clears) = 0 THEN '{markets.OTHER_RUN}'
        WHEN count_if(clears) = 0 THEN 'no_hours' WHEN count_if(sound) = 0 THEN 'no_candidate_left' END"""
    return union_by_name(
        matched.selectExpr("run_id", "string(candidate)", reasons).where(
            "size(assets) > 0"
        ),
        check_results.groupBy("run_id")
        .agg(*named(reason=first_failure))
        .where("reason IS NOT NULL"),
    )


def select_cheapest(scored: DataFrame) -> DataFrame:
    """Return the cheapest candidate for each run, breaking ties within `COST_TOLERANCE` by candidate name."""
    return (
        _filter_near_optimal(scored, 0)
        .groupBy("run_id")
        .agg(F.min(F.struct("candidate", "candidates", *COST_COLUMNS)).alias("winner"))
        .select("run_id", "winner.*")
    )


def rank_candidates(scored: DataFrame, slack: float) -> DataFrame:
    """Return candidates within the fraction `slack` of the minimum cost, with their `extra_eur` and `rank`.

    Candidates must have been scored with the same slack. Near ties are broken by name, as in `select_cheapest`.
    """
    cost_bucket = (
        f"coalesce(floor(try_divide(extra_eur, {COST_TOLERANCE} * abs(least_eur))), 0)"
    )
    near_optimal = _filter_near_optimal(scored, slack).withColumns(
        formulas(step=cost_bucket, one="1L")
    )
    ranked = with_running_count(near_optimal, ["run_id"], ["step", "candidate"], "one")
    return ranked.selectExpr(
        "run_id",
        "count_before + 1 AS rank",
        "candidate",
        "candidates",
        *COST_COLUMNS,
        "extra_eur",
    )


def compute_size_ranges(
    ranked: DataFrame, validated: DataFrame, markets: Markets
) -> DataFrame:
    """Return each asset's `chosen_mw` in the top-ranked fleet, and its `least_mw` and `most_mw` over all ranked fleets."""
    variants = _with_sizes(ranked, validated).withColumns(
        formulas(source_run_id="run_id", run_id=VARIANT_ID)
    )
    range_aggs = named(
        chosen_mw="max(CASE WHEN rank = 1 THEN p_nom_opt_mw END)",
        least_mw="min(p_nom_opt_mw)",
        most_mw="max(p_nom_opt_mw)",
        fleets="count(*)",
    )
    group_keys = (
        *named(run_id="source_run_id"),
        "asset",
        "bus",
        "carrier",
        "build_year",
    )
    return fleets(variants, markets, "rank").groupBy(*group_keys).agg(*range_aggs)


def build_portfolio_runs(
    selected: DataFrame, validated: DataFrame, markets: Markets, scenario: str
) -> DataFrame:
    """Build a run for each selected candidate, derived from its source run. `scenario` is a SQL expression.

    The folder includes the source run ID, so results for a source and its rerun do not overwrite each other. The ID is
    also appended to the scenario for all but the latest source, so latest-run reports use the latest source's result.
    """
    latest_runs = latest(
        markets.runs.select("run_id", "run_at", *SCENARIO_YEAR_KEYS)
    ).selectExpr("run_id", "true AS is_latest")
    run_exprs = formulas(
        scenario=scenario,
        kind="'chosen'",
        base_scenario="scenario",
        base_run_id="run_id",
        source_run_id="run_id",
        objective_eur="total_eur",
    )
    return (
        _with_sizes(selected, validated)
        .join(markets.runs.join(latest_runs, "run_id", "left"), "run_id")
        .withColumns(run_exprs)
        .withColumns(
            formulas(folder=f"concat({RUN_FOLDER_SQL}, '/from_', source_run_id)")
        )
        .withColumns(formulas(run_id="xxhash64(folder)"))
        .withColumns(
            formulas(
                scenario="if(is_latest, scenario, concat(scenario, '_from_', source_run_id))"
            )
        )
        .drop("is_latest")
    )


def fleets(variants: DataFrame, markets: Markets, *extra_cols: str) -> DataFrame:
    """Return the assets of each variant's `source_run_id`, with the variant's `sizes` and `run_id` applied."""
    assets = markets.assets.withColumnRenamed("run_id", "source_run_id")
    variant_sizes = variants.select(
        "run_id", "source_run_id", *named(sizes="map_from_entries(sizes)"), *extra_cols
    )
    size_exprs = formulas(
        p_nom_opt_mw="coalesce(try_element_at(sizes, asset), p_nom_opt_mw)"
    )
    return (
        fan_out_join(variant_sizes, assets, ["source_run_id"], ["run_id"])
        .withColumns(size_exprs)
        .drop("sizes")
    )


def _filter_near_optimal(scored: DataFrame, slack: float) -> DataFrame:
    costed = scored.where("total_eur IS NOT NULL")
    min_costs = costed.groupBy("run_id").agg(*named(least_eur="min(total_eur)"))
    return (
        salted_join(costed, min_costs, ["run_id"], ["candidate"])
        .withColumns(formulas(extra_eur="total_eur - least_eur"))
        .where(F.col("extra_eur") <= (slack + COST_TOLERANCE) * F.abs("least_eur"))
    )


def _with_sizes(candidates: DataFrame, validated: DataFrame) -> DataFrame:
    sizes = validated.select(F.struct(*CANDIDATE_KEYS).alias("key"), "sizes")
    return candidates.join(sizes, F.struct(*CANDIDATE_KEYS) == F.col("key")).drop("key")
