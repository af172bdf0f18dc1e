"""Combine all reports of a run into one nested document.

A document has a `system` view and, for multi-region runs, one view per region. Each view is treated as a separate
bus, so the standard report operators work for both kinds. Hourly data is stored as one array per column, which is
the format charts expect and is much more compact than an array of records.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gridloom import schemas
from gridloom.conventions import IS_GAS, SCENARIO_YEAR_KEYS, SERIES_KEYS
from gridloom.functions import formulas, named
from gridloom.functions.clock import format_timestamp_minutes
from gridloom.operators import assets, reports, weeks
from gridloom.operators.balance import compute_bus_balance, compute_system_balance
from gridloom.operators.stacking import union_by_name

SUMMARY = {
    "peak_demand_mw": "bround(peak_demand_mw, 3)",
    "energy_twh": "bround(demand_twh, 3)",
    "average_price": "bround(mean_price, 2)",
    "load_shedding_mwh": "bround(eens_mwh, 4)",
    "first_hour": format_timestamp_minutes("first_hour"),
    "last_hour": format_timestamp_minutes("last_hour"),
}
SUMMARY_SCHEMA = """scenario string, weather_year smallint, run_id bigint, views array<struct<
    view: string,
    periods: array<struct<
        period: int,
        summary: struct<
            peak_demand_mw: double, energy_twh: double, average_price: double, load_shedding_mwh: double,
            first_hour: string, last_hour: string
        >
    >>
>>"""

_VIEW_KEYS = ["run_id", "bus"]
_REGION_VIEW = "concat('region:', bus)"
_WEEK_COLUMNS = ("demand", "price", *weeks.STACK_ORDER)


def build_view_balance(
    runs: DataFrame, dispatch: DataFrame, prices: DataFrame, flows: DataFrame
) -> DataFrame:
    """Build the hourly balance for each view of the given runs, with the view name in the `bus` column."""
    system = (
        compute_system_balance(runs, dispatch, prices)
        .join(runs, "run_id", "left_semi")
        .drop("price_bus")
    )
    regional = compute_bus_balance(dispatch, flows, prices).join(
        _get_multi_region_buses(runs), _VIEW_KEYS, "left_semi"
    )
    return system.unionByName(regional.withColumns(formulas(bus=_REGION_VIEW)))


def build_period_reports(balance: DataFrame, all_hours: bool = False) -> DataFrame:
    """Compute the totals, `duration_curve` and preset `weeks` of each view and period in one pass over its hours.

    Weeks may overlap, so their hours are stored once in `week_hours` and each week records its first and last hour.
    With `all_hours`, the rest of the period is included too, so that a reader can select any week.
    """
    price_sort_struct = f"struct(price IS NULL, -price, timestep, {_round_columns_sql(['price', 'demand'])})"
    time_sort_struct = f"struct({format_timestamp_minutes('timestep')} AS timestep, {_round_columns_sql(_WEEK_COLUMNS)})"
    totals = reports.compute_series_totals(
        weeks.mark_preset_weeks(balance),
        duration_curve=f"sort_array(collect_list({price_sort_struct}))",
        week_hours=f"sort_array(collect_list(CASE WHEN {all_hours} OR {weeks.IN_ANY_PRESET} THEN {time_sort_struct} END))",
        weeks=f"array({', '.join(map(_week_struct_sql, weeks.PRESETS))})",
    )
    return totals.withColumns(
        formulas(
            duration_curve=_struct_of_arrays_sql("duration_curve", ["price", "demand"]),
            week_hours=_struct_of_arrays_sql(
                "week_hours", ["timestep", *_WEEK_COLUMNS]
            ),
        )
    )


def build_run_documents(
    runs: DataFrame,
    capacities: DataFrame,
    periods: DataFrame,
    period_reports: DataFrame,
) -> DataFrame:
    """Build one row per run with its `metadata` and `views`. Each view holds its capacities and period reports.

    `periods` lists the dispatched periods of each run. Each period record is built in the partition that aggregated
    its hours and is then shuffled once, by run. Only the record keys are sorted, not the records themselves.
    """

    def key_by_view(df: DataFrame) -> DataFrame:
        return assets.expand_to_views(df, _get_multi_region_buses(runs)).withColumns(
            formulas(bus="view")
        )

    view_capacities = key_by_view(capacities)
    built_capacity = assets.built_capacity(view_capacities).withColumnRenamed(
        "view", "bus"
    )
    view_names = runs.selectExpr("run_id", "'system' AS bus").union(
        _get_multi_region_buses(runs).selectExpr("run_id", _REGION_VIEW)
    )
    views = (
        view_names.join(
            _collect_records(built_capacity, _VIEW_KEYS, "built_capacity"),
            _VIEW_KEYS,
            "left",
        )
        .join(
            _collect_records(
                key_by_view(assets.compute_unit_capex(capacities)).drop("view"),
                _VIEW_KEYS,
                "capex",
            ),
            _VIEW_KEYS,
            "left",
        )
        .join(
            view_capacities.where(IS_GAS)
            .groupBy(*_VIEW_KEYS)
            .agg(*named(dearest_gas="max(marginal_cost)")),
            _VIEW_KEYS,
            "left",
        )
    )
    metadata_fields = ", ".join(
        name
        for name in schemas.MODEL_RUNS
        if name not in ("run_id", *SCENARIO_YEAR_KEYS)
    )
    fragments = union_by_name(
        _build_period_records(
            runs, view_capacities, periods, view_names, period_reports
        ),
        views.selectExpr(
            "run_id", "struct(bus AS name, built_capacity, capex, dearest_gas) AS view"
        ),
        runs.selectExpr(
            "run_id",
            f"struct({', '.join(SCENARIO_YEAR_KEYS)}, struct({metadata_fields}) AS metadata) AS head",
        ),
    )
    sorted_index_sql = "sort_array(transform(periods, (it, place) -> struct(it.view, it.record.period, place)))"
    view_periods_sql = f"transform(filter({sorted_index_sql}, it -> it.view = view.name), it -> periods[it.place].record)"
    view_struct_sql = f"struct(view.name AS view, {view_periods_sql} AS periods, view.built_capacity, view.capex, view.dearest_gas)"
    non_empty_views_sql = (
        "filter(sort_array(views), view -> array_contains(periods.view, view.name))"
    )
    return (
        fragments.repartition("run_id")
        .groupBy("run_id")
        .agg(
            *named(
                head="first(head, true)",
                views="collect_list(view)",
                periods="collect_list(period)",
            )
        )
        .where("size(periods) > 0")
        .selectExpr(
            "run_id",
            "head.*",
            f"transform({non_empty_views_sql}, view -> {view_struct_sql}) AS views",
        )
    )


def extract_summaries(documents: DataFrame) -> DataFrame:
    """Extract the summary of each view and period from documents read with `SUMMARY_SCHEMA`."""
    return (
        documents.selectExpr(*SCENARIO_YEAR_KEYS, "run_id", "inline(views)")
        .selectExpr(*SCENARIO_YEAR_KEYS, "run_id", "view", "inline(periods)")
        .select(*SCENARIO_YEAR_KEYS, "view", "period", "run_id", "summary.*")
    )


def _build_period_records(
    runs: DataFrame,
    view_capacities: DataFrame,
    periods: DataFrame,
    views: DataFrame,
    period_reports: DataFrame,
) -> DataFrame:
    """Build one record per view and period. Lookups are keyed by series first to avoid shuffling the hourly arrays."""
    series_lookup = (
        views.join(
            reports.compute_link_capacities(runs).withColumns(
                formulas(bus=_REGION_VIEW)
            ),
            _VIEW_KEYS,
            "left",
        )
        .join(reports.get_lost_load_values(view_capacities), _VIEW_KEYS, "left")
        .join(periods, "run_id")
        .join(
            _collect_records(
                assets.active_capacity(periods, view_capacities),
                SERIES_KEYS,
                "active_capacity",
            ),
            list(SERIES_KEYS),
            "left",
        )
    )
    derived_columns = formulas(
        link_mw="coalesce(link_mw, 0)",
        utilisation_pct=reports.UTILISATION_PCT,
        voll_meur=reports.VOLL_MEUR,
    )
    sections = (
        f"struct({', '.join(f'{expr} AS {name}' for name, expr in SUMMARY.items())}) AS summary",
        f"struct({', '.join((*reports.ADEQUACY_COLUMNS, *reports.SCARCITY_COLUMNS, *reports.TRADE_COLUMNS))}) AS security",
        *(
            "capture",
            "shares",
            "duration_curve",
            "weeks",
            "week_hours",
            "active_capacity",
        ),
    )
    return (
        period_reports.join(series_lookup.hint("merge"), list(SERIES_KEYS), "left")
        .withColumns(derived_columns)
        .selectExpr(
            "run_id",
            f"struct(bus AS view, struct(period, {', '.join(sections)}) AS record) AS period",
        )
    )


def _week_struct_sql(preset: str) -> str:
    first_hour, last_hour = (
        f"{agg_func}(CASE WHEN in_{preset} THEN timestep END)"
        for agg_func in ("min", "max")
    )
    return f"""named_struct(
        'preset', '{preset}', 'label', {weeks.date_range_sql(first_hour, last_hour)},
        'first_hour', {format_timestamp_minutes(first_hour)}, 'last_hour', {format_timestamp_minutes(last_hour)}
    )"""


def _get_multi_region_buses(runs: DataFrame) -> DataFrame:
    return runs.where("size(regions) > 1").selectExpr(
        "run_id", "explode(regions.bus) AS bus"
    )


def _collect_records(
    df: DataFrame, keys: Sequence[str], output_column: str
) -> DataFrame:
    """Group by `keys` and collect the remaining columns into a sorted array of structs."""
    fields = ", ".join(column for column in df.columns if column not in keys)
    return df.groupBy(*keys).agg(
        *named(**{output_column: f"sort_array(collect_list(struct({fields})))"})
    )


def _struct_of_arrays_sql(array_column: str, columns: Sequence[str]) -> str:
    return (
        f"struct({', '.join(f'{array_column}.{name} AS {name}' for name in columns)})"
    )


def _round_columns_sql(columns: Sequence[str]) -> str:
    return ", ".join(f"rint({name} * 1000) / 1000 AS {name}" for name in columns)
