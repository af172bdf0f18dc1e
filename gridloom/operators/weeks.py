"""Load-shedding episode detection and preset week selection.

Both count rows rather than clock hours, because a series may contain only some blocks of days. All windows within a
function are partitioned by the series key first, so they share one shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridloom.conventions import EPSILON_MW, HOURS_PER_WEEK, SERIES_KEYS
from gridloom.errors import InputError
from gridloom.functions import named
from gridloom.functions.windows import so_far, whole

# The month and day on which each season's week starts.
SEASON_STARTS = {"winter": (1, 15), "summer": (7, 15)}
PRESETS = (*SEASON_STARTS, "shed")
IN_ANY_PRESET = " OR ".join(f"in_{preset}" for preset in PRESETS)

# Stacking order of carriers in a dispatch chart, from the axis outwards.
STACK_ORDER = (
    "gas_turbine_cc",
    "gas",
    "wind",
    "solar",
    "battery",
    "interconnector_import",
    "interconnector_export",
    "load_shedding",
)

_HAS_SHEDDING = f"load_shedding > {EPSILON_MW}"


def find_shedding_episodes(balance: DataFrame) -> DataFrame:
    """Aggregate consecutive rows with load shedding into episodes, numbered chronologically within each series."""
    return (
        _with_episode_ids(balance, SERIES_KEYS)
        .where(_HAS_SHEDDING)
        .groupBy(*SERIES_KEYS, "spell")
        .agg(
            *named(
                first_hour="min(timestep)",
                last_hour="max(timestep)",
                hours="count(*)",
                energy_mwh="sum(load_shedding)",
                peak_mw="max(load_shedding)",
            )
        )
        .withColumn(
            "spell",
            F.row_number().over(Window.partitionBy(*SERIES_KEYS).orderBy("spell")),
        )
        .withColumnRenamed("spell", "episode")
    )


def mark_preset_weeks(
    balance: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Add the `in_winter`, `in_summer` and `in_shed` flags for the three preset weeks of each series.

    A season's week begins on its start date, or is the last week if the series ends earlier. The `shed` week is
    centred on the episode with the most energy shed, or is the first week if there is no shedding.
    """
    series_window = Window.partitionBy(*keys)
    episode_window = Window.partitionBy(*keys, "spell")
    shed_mw = f"CASE WHEN {_HAS_SHEDDING} THEN load_shedding END"
    episode_aggs = {
        "spell_mwh": f"sum({shed_mw})",
        "spell_moment": f"sum(position * {shed_mw})",
    }
    severity_key = "struct(-spell_mwh, spell, spell_moment / spell_mwh AS centre)"
    series_aggs = {
        "length": "count(*)",
        "worst": f"min(CASE WHEN spell_mwh IS NOT NULL THEN {severity_key} END)",
    }
    starts = {}
    for season, (month, day) in SEASON_STARTS.items():
        series_aggs[season] = (
            f"min(CASE WHEN date(timestep) >= make_date(first_year, {month}, {day}) THEN position END)"
        )
        starts[season] = f"coalesce({season}, length)"
    # Round the centre to 9 decimals first, so floating-point error cannot change how an exact half is rounded.
    starts["shed"] = (
        f"bigint(coalesce(rint(rint(worst.centre * 1e9) / 1e9 - {(HOURS_PER_WEEK - 1) / 2}D), 0))"
    )
    max_start = f"length - {HOURS_PER_WEEK}"
    flags = {
        f"in_{preset}": f"position - greatest(least({start}, {max_start}), 0) BETWEEN 0 AND {HOURS_PER_WEEK - 1}"
        for preset, start in starts.items()
    }
    return (
        _with_episode_ids(balance, keys)
        .withColumns(
            {
                name: F.expr(sql).over(episode_window)
                for name, sql in episode_aggs.items()
            }
        )
        .withColumns(
            {name: F.expr(sql).over(series_window) for name, sql in series_aggs.items()}
        )
        .select(*balance.columns, *named(**flags))
    )


def explode_preset_weeks(
    balance: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Return each row flagged by `mark_preset_weeks` once per matching `preset`, with a date range `label`."""
    bounds = {
        f"{agg}_{preset}": F.expr(
            f"{agg}(CASE WHEN in_{preset} THEN timestep END)"
        ).over(Window.partitionBy(*keys))
        for preset in PRESETS
        for agg in ("min", "max")
    }
    labels = (
        f"'{name}', CASE WHEN in_{name} THEN {date_range_sql(f'min_{name}', f'max_{name}')} END"
        for name in PRESETS
    )
    return (
        mark_preset_weeks(balance, keys)
        .where(IN_ANY_PRESET)
        .withColumns(bounds)
        .selectExpr(
            *balance.columns,
            f"stack({len(PRESETS)}, {', '.join(labels)}) AS (preset, label)",
        )
        .where("label IS NOT NULL")
    )


def date_range_sql(first_hour: str, last_hour: str) -> str:
    """Return the SQL expression for a week's label, `YYYY-MM-DD to YYYY-MM-DD`."""
    return f"concat(date({first_hour}), ' to ', date({last_hour}))"


def select_week(balance: DataFrame, month: int, day: int) -> DataFrame:
    """Select up to a week of each series, starting on a date in its first year, clamped to the series' date range."""
    if not (1 <= month <= 12 and 1 <= day <= 31):
        raise InputError(f"month {month} and day {day} are no date")
    ordered_window = Window.partitionBy(*SERIES_KEYS).orderBy("timestep")
    bounds = {"first_day": F.min, "last_day": F.max}
    start_date = f"date_add(make_date(year(first_day), {month}, 1), {day - 1})"
    return (
        balance.withColumns(
            {
                name: agg("timestep").over(whole(ordered_window)).cast("date")
                for name, agg in bounds.items()
            }
        )
        .where(f"date(timestep) >= least({start_date}, last_day)")
        .withColumn("hour_of_week", F.row_number().over(ordered_window))
        .where(f"hour_of_week <= {HOURS_PER_WEEK}")
        .select(*balance.columns)
    )


def with_active_carriers(
    week: DataFrame, keys: Sequence[str], carriers: Sequence[str]
) -> DataFrame:
    """Add `carriers`: the given carriers active in any hour of the group, in order. Load shedding is always active."""
    group_window = Window.partitionBy(*keys)
    carrier_exprs = (
        (
            F.lit(name)
            if name == "load_shedding"
            else F.when(
                F.expr(f"max(abs({name}))").over(group_window) > EPSILON_MW, name
            )
        )
        for name in carriers
    )
    return week.withColumn("carriers", F.array(*carrier_exprs)).withColumn(
        "carriers", F.array_compact("carriers")
    )


def build_dispatch_stack(
    week: DataFrame, order: Sequence[str] = STACK_ORDER
) -> DataFrame:
    """Build a bar from `base_mw` to `top_mw` per hour and active carrier. Negative MW stack downwards separately."""
    unknown = [name for name in order if name not in STACK_ORDER]
    if unknown:
        raise InputError(f"cannot stack {unknown}; choose from {list(STACK_ORDER)}")
    bars = []
    for index, name in enumerate(order):
        same_sign_terms = (
            f"if(array_contains(carriers, '{prev}') AND ({prev} < 0) = ({name} < 0), {prev}, 0)"
            for prev in order[:index]
        )
        bars.append(
            f"named_struct('carrier', '{name}', 'mw', {name}, 'base_mw', {' + '.join(['0D', *same_sign_terms])})"
        )
    return (
        with_active_carriers(week, SERIES_KEYS, order)
        .selectExpr(
            *SERIES_KEYS, "timestep", "carriers", f"inline(array({', '.join(bars)}))"
        )
        .where("array_contains(carriers, carrier)")
        .selectExpr(
            *SERIES_KEYS,
            "timestep",
            "carrier",
            "mw",
            "base_mw",
            "base_mw + mw AS top_mw",
        )
    )


def _with_episode_ids(balance: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the zero-based row `position`, the series' `first_year` and the episode ID `spell`.

    `spell` is a running count of rows without shedding, so it is constant within an episode (gaps and islands).
    """
    ordered_window = Window.partitionBy(*keys).orderBy("timestep")
    return balance.withColumns(
        {
            "position": F.row_number().over(ordered_window) - 1,
            "first_year": F.year(F.first("timestep").over(so_far(ordered_window))),
            "spell": F.expr(f"sum(int(NOT {_HAS_SHEDDING}))").over(
                so_far(ordered_window)
            ),
        }
    )
