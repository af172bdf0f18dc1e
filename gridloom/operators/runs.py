"""Select model runs and resolve their parent-child lineage."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from gridloom import schemas
from gridloom.conventions import SCENARIO_YEAR_KEYS, SINGLE_BUS
from gridloom.functions import named
from gridloom.operators.skew import with_running_count, salted_join, fan_out_join
from gridloom.operators.stacking import union_by_name
from gridloom.workspace import materialize


def filter_base_runs(runs: DataFrame) -> DataFrame:
    """Return the base runs, which solve a case as defined with nothing forced or fixed."""
    return runs.where("kind = 'base'")


def filter_runs_with_results(runs: DataFrame, *tables: DataFrame) -> DataFrame:
    """Return the runs that have at least one row in every result table."""
    return runs.join(
        _build_presence_bitmask(tables)
        .where(f"bit_count(present) = {len(tables)}")
        .drop("present"),
        "run_id",
    )


def with_missing_tables(runs: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Add `missing_tables`, the names of the result tables that have no rows for each run."""
    missing_exprs = (
        f"if(getbit(present, {index}) = 1, NULL, '{name}')"
        for index, name in enumerate(tables)
    )
    runs_with_mask = runs.join(
        _build_presence_bitmask(list(tables.values())), "run_id", "left"
    )
    return runs_with_mask.selectExpr(
        *runs.columns,
        f"array_compact(array({', '.join(missing_exprs)})) AS missing_tables",
    )


def filter_results_by_runs(results: DataFrame, runs: DataFrame) -> DataFrame:
    """Filter a result table to the given runs, taking the scenario and weather year from `runs`."""
    run_labels = runs.select("run_id", *SCENARIO_YEAR_KEYS)
    return salted_join(
        results.drop(*SCENARIO_YEAR_KEYS),
        run_labels,
        ["run_id"],
        spread_by=[schemas.get_repartition_key(results)],
    )


def latest(
    runs: DataFrame,
    per: Sequence[str] = SCENARIO_YEAR_KEYS,
    order: Sequence[str] = ("run_at", "run_id"),
) -> DataFrame:
    """Return the latest run per group, by default scenario and weather year. Reruns are aggregated map-side."""
    latest_run = F.max_by(
        F.struct(*(name for name in runs.columns if name not in per)), F.struct(*order)
    )
    return runs.groupBy(*per).agg(latest_run.alias("newest")).select(*per, "newest.*")


def with_case_settings(
    runs: DataFrame, cases: DataFrame, settings: Sequence[str], how: str
) -> DataFrame:
    """Join the selected case settings to each run by scenario."""
    return salted_join(
        runs,
        cases.select("scenario", *settings),
        ["scenario"],
        spread_by=["run_id"],
        how=how,
    )


def explode_run_series(runs: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per run, weighted `period` and `bus`, with the bus's zones and the run's `extra_columns`."""
    run_columns = ("run_id", *SCENARIO_YEAR_KEYS, *extra_columns)
    periods = runs.selectExpr(
        *run_columns, "regions", "explode(period_weights.period) AS period"
    )
    return periods.selectExpr(*run_columns, "period", "inline(regions)")


def with_parent(children: DataFrame, runs: DataFrame) -> DataFrame:
    """Add `parent_run_id` and `parent_weather_year`.

    The parent is the recorded base run. If that run is missing, fall back to the latest run of the base scenario
    in the fleet's source weather year.
    """
    recorded_parents = runs.selectExpr(
        "run_id AS base_run_id", "struct(run_id, weather_year) AS recorded"
    )
    fallback_parents = latest(
        runs.select("run_id", "run_at", *SCENARIO_YEAR_KEYS)
    ).selectExpr(
        "scenario AS base_scenario",
        "weather_year AS source_year",
        "struct(run_id, weather_year) AS stand_in",
    )
    return (
        children.withColumn(
            "source_year", F.coalesce("fixed_fleet.source_weather_year", "weather_year")
        )
        .transform(
            salted_join,
            recorded_parents,
            ["base_run_id"],
            spread_by=["run_id"],
            how="left",
        )
        .transform(
            salted_join,
            fallback_parents,
            ["base_scenario", "source_year"],
            spread_by=["run_id"],
            how="left",
        )
        .selectExpr(
            *children.columns,
            "coalesce(recorded, stand_in).run_id AS parent_run_id",
            "coalesce(recorded, stand_in).weather_year AS parent_weather_year",
        )
    )


def get_forced_pairs(runs: DataFrame, usable_runs: DataFrame) -> DataFrame:
    """Return each forced run with its `parent_run_id` and `extra_mw`, if both runs are in `usable_runs`."""
    return (
        with_parent(runs.where("kind = 'forced'"), runs)
        .select("run_id", "parent_run_id", "forced.extra_mw")
        .join(usable_runs.select("run_id"), "run_id")
        .transform(
            salted_join,
            usable_runs.selectExpr("run_id AS parent_run_id"),
            ["parent_run_id"],
            spread_by=["run_id"],
        )
    )


def get_stored_pairs(runs: DataFrame) -> DataFrame:
    """Pair each stored forced run with the run currently in its `base_folder`, falling back to its base run."""
    by_folder = runs.selectExpr(
        "folder AS base_folder", "struct(run_id, folder) AS in_folder"
    )
    by_id = runs.selectExpr(
        "run_id AS base_run_id", "struct(run_id, folder) AS recorded"
    )
    return (
        runs.where("kind = 'forced'")
        .transform(
            salted_join, by_folder, ["base_folder"], spread_by=["run_id"], how="left"
        )
        .transform(
            salted_join, by_id, ["base_run_id"], spread_by=["run_id"], how="left"
        )
        .withColumn("parent", F.coalesce("in_folder", "recorded"))
        .where("parent IS NOT NULL")
        .selectExpr(
            "run_id",
            "folder",
            "origin",
            "parent.run_id AS parent_run_id",
            "parent.folder AS base_folder",
        )
    )


def get_pair_run_ids(pairs: DataFrame) -> DataFrame:
    """Return the `run_id` of both runs in each pair."""
    return pairs.selectExpr("explode(array(run_id, parent_run_id)) AS run_id")


def join_pair_results(pairs: DataFrame, results: DataFrame) -> DataFrame:
    """Join `results` to both runs of each pair, keyed by the pair's `run_id`. `is_parent` flags the parent's rows."""
    sides = pairs.selectExpr(
        "*", "stack(2, false, run_id, true, parent_run_id) AS (is_parent, side_run_id)"
    )
    side_results = results.withColumnRenamed("run_id", "side_run_id")
    return fan_out_join(
        sides, side_results, ["side_run_id"], user_keys=["run_id"]
    ).drop("side_run_id")


def get_outage_sides(runs: DataFrame) -> DataFrame:
    """Return the islanded (own) and linked (parent region) series of fixed-fleet runs in their parent's weather year."""
    sides_sql = f"""array(
        named_struct('side', 'islanded', 'run_id', run_id, 'bus', '{SINGLE_BUS}'),
        named_struct('side', 'linked', 'run_id', parent_run_id, 'bus', fixed_fleet.source_region)
    )"""
    return (
        with_parent(runs.where("kind = 'fixed'"), runs)
        .where("parent_weather_year = weather_year")
        .selectExpr(
            "run_id AS fixed_run_id",
            "parent_run_id",
            "fixed_fleet.period",
            f"inline({sides_sql})",
        )
    )


def with_predecessor(runs: DataFrame) -> DataFrame:
    """Return `run_id` and `previous_run_id` for each rerun of a scenario and weather year."""
    numbered_runs = with_running_count(
        runs.selectExpr("run_id", "run_at", *SCENARIO_YEAR_KEYS, "1L AS runs"),
        SCENARIO_YEAR_KEYS,
        ["run_at", "run_id"],
        "runs",
    )
    previous_runs = numbered_runs.selectExpr(
        *SCENARIO_YEAR_KEYS,
        "count_before + 1 AS count_before",
        "run_id AS previous_run_id",
    )
    return numbered_runs.join(
        previous_runs, [*SCENARIO_YEAR_KEYS, "count_before"]
    ).select("run_id", "previous_run_id")


def resolve_lineage(runs: DataFrame) -> DataFrame:
    """Return each run's parent, root and depth, flagging superseded ancestors (`stale`) and non-base roots (`orphan`).

    Pointer jumping doubles the number of ancestors covered in each iteration, so the join count is logarithmic in
    the chain length. Once an iteration resolves no new runs, the remaining ones lead into a cycle and get nulls.
    """
    latest_runs = latest(
        runs.select("run_id", "run_at", *SCENARIO_YEAR_KEYS)
    ).selectExpr("run_id", "false AS superseded")
    # `stale` covers the ancestors visited so far; `next_run_id` is the first unvisited ancestor.
    lineage, unresolved_count = _checkpoint_lineage(
        with_parent(runs, runs)
        .join(latest_runs, "run_id", "left")
        .selectExpr(
            "run_id",
            "parent_run_id",
            "coalesce(superseded, true) AS superseded",
            "parent_run_id AS next_run_id",
            "run_id AS root_run_id",
            "0 AS depth",
            "false AS stale",
            "kind != 'base' AS orphan",
        )
    )
    previous_unresolved_count = None
    while unresolved_count not in (0, previous_unresolved_count):
        ancestors = lineage.selectExpr(
            "run_id AS next_run_id",
            "struct(superseded, next_run_id, root_run_id, depth, stale, orphan) AS ahead",
        )
        extended = salted_join(
            lineage.where("next_run_id IS NOT NULL"),
            ancestors,
            ["next_run_id"],
            ["run_id"],
        ).selectExpr(
            "run_id",
            "parent_run_id",
            "superseded",
            "ahead.next_run_id",
            "ahead.root_run_id",
            "int(least(depth + 1L + ahead.depth, 2147483647)) AS depth",
            "stale OR ahead.superseded OR ahead.stale AS stale",
            "ahead.orphan",
        )
        previous_unresolved_count = unresolved_count
        lineage, unresolved_count = _checkpoint_lineage(
            lineage.where("next_run_id IS NULL").unionByName(extended)
        )

    lineage_columns = ("root_run_id", "depth", "stale", "orphan")
    resolved_exprs = {
        name: f"CASE WHEN next_run_id IS NULL THEN {name} END"
        for name in lineage_columns
    }
    return lineage.select("run_id", "parent_run_id", *named(**resolved_exprs))


def _build_presence_bitmask(tables: Sequence[DataFrame]) -> DataFrame:
    """Build a `present` bitmask of the tables containing each run. Only `run_id` is read and aggregated map-side."""
    table_masks = (
        table.selectExpr("run_id", f"{1 << index} AS mark")
        for index, table in enumerate(tables)
    )
    return (
        union_by_name(*table_masks)
        .groupBy("run_id")
        .agg(*named(present="bit_or(mark)"))
    )


def _checkpoint_lineage(lineage: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the lineage and, in the same pass, count the runs whose root is still unresolved."""
    observation = Observation()
    materialized = materialize(
        lineage.observe(observation, F.count("next_run_id").alias("open"))
    )
    return materialized, observation.get["open"]
