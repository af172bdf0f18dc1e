"""Metrics per run, bus and period: security of supply, prices, energy mix and trade.

`compute_series_totals` defines every metric in one aggregate. Each report selects the columns it needs, and the
optimizer prunes the rest. Nothing is rounded, weighted or scaled to a full year.
"""

from pyspark.sql import DataFrame

from gridloom.conventions import CARRIERS, EPSILON_MW, IS_SHEDDING, SERIES_KEYS
from gridloom.functions import formulas, named, total
from gridloom.operators.cases import LINK_MW_AT_BUS

ADEQUACY_COLUMNS = (
    "hours",
    "peak_demand_mw",
    "demand_twh",
    "lole_hours",
    "eens_mwh",
    "eens_pct",
    "peak_shed_mw",
    "gas_twh",
)
SCARCITY_COLUMNS = ("mean_price", "mean_price_no_shed", "voll", "voll_meur")
TRADE_COLUMNS = ("import_twh", "export_twh", "link_mw", "utilisation_pct")

_REVENUE_CARRIERS = tuple(carrier for carrier in CARRIERS if carrier != "load_shedding")
_SHED_MW = "greatest(load_shedding, 0)"
_HAS_SHEDDING = f"load_shedding > {EPSILON_MW}"

UTILISATION_PCT = "coalesce(try_divide(100 * traded_mwh, link_mw * hours), 0)"
VOLL_MEUR = "eens_mwh * coalesce(voll, 0) / 1e6"


def compute_series_totals(balance: DataFrame, **extra_aggs: str) -> DataFrame:
    """Aggregate an hourly balance to one row per series, computing any `extra_aggs` in the same pass.

    `capture` and `shares` are arrays with one entry per technology.
    """
    return balance.groupBy(*SERIES_KEYS).agg(
        *named(
            hours="count(*)",
            first_hour="min(timestep)",
            last_hour="max(timestep)",
            peak_demand_mw="max(demand)",
            demand_twh="sum(demand) / 1e6",
            lole_hours=f"count_if({_HAS_SHEDDING})",
            eens_mwh=f"sum({_SHED_MW})",
            eens_pct=f"coalesce(try_divide(100 * sum({_SHED_MW}), sum(demand)), 0)",
            peak_shed_mw=f"max({_SHED_MW})",
            gas_twh="sum(gas + gas_turbine_cc) / 1e6",
            mean_price="avg(price)",
            mean_price_no_shed=f"if(bool_and({_HAS_SHEDDING}), 0, avg(CASE WHEN NOT {_HAS_SHEDDING} THEN price END))",
            import_twh="sum(interconnector_import) / 1e6",
            export_twh="sum(abs(interconnector_export)) / 1e6",
            traded_mwh="sum(abs(net_import))",
            capture=_capture_sql(),
            shares=_shares_sql(),
            **extra_aggs,
        )
    )


def compute_link_capacities(runs: DataFrame) -> DataFrame:
    """Return the interconnector capacity, `link_mw`, at each linked bus of each run."""
    endpoints = (
        "explode(array_union(interconnectors.bus0, interconnectors.bus1)) AS bus"
    )
    return runs.selectExpr("run_id", "interconnectors", endpoints).select(
        "run_id", "bus", *named(link_mw=LINK_MW_AT_BUS)
    )


def with_utilisation(totals: DataFrame, links: DataFrame) -> DataFrame:
    """Add each bus's `link_mw` from `compute_link_capacities`, and the percentage of it used by trade."""
    return (
        totals.join(links, ["run_id", "bus"], "left")
        .fillna({"link_mw": 0.0})
        .withColumns(formulas(utilisation_pct=UTILISATION_PCT))
    )


def get_lost_load_values(capacities: DataFrame) -> DataFrame:
    """Return the value of lost load (`voll`) per run and bus: the marginal cost of its first shedding asset by name."""
    return (
        capacities.where(IS_SHEDDING)
        .groupBy("run_id", "bus")
        .agg(*named(voll="min_by(marginal_cost, asset)"))
    )


def with_lost_load_value(totals: DataFrame, capacities: DataFrame) -> DataFrame:
    """Add each bus's `voll` and the cost of unserved energy at that price."""
    volls = get_lost_load_values(capacities)
    return totals.join(volls, ["run_id", "bus"], "left").withColumns(
        formulas(voll_meur=VOLL_MEUR)
    )


def _capture_sql() -> str:
    """Build SQL for capture prices and rates.

    The reference price is the mean price for demand, and the demand-weighted price for each technology.
    Hours with a null price add no revenue but keep their weight. A battery with a net energy loss has capture price 0.
    """

    def struct_sql(name: str, capture_price: str, reference_price: str) -> str:
        return f"""named_struct(
            'technology', '{name}',
            'capture_price', {capture_price},
            'reference_price', {reference_price},
            'capture_rate', try_divide({capture_price}, {reference_price})
        )"""

    def weighted_price(mw: str) -> str:
        return f"try_divide({total(f'{mw} * price')}, sum({mw}))"

    entries = (
        struct_sql(
            c, f"if(sum({c}) > 0, {weighted_price(c)}, 0)", weighted_price("demand")
        )
        for c in _REVENUE_CARRIERS
    )
    return f"array({struct_sql('demand', weighted_price('demand'), 'avg(price)')}, {', '.join(entries)})"


def _shares_sql() -> str:
    """Build SQL for each carrier's energy share. Only positive output counts, so charging does not reduce a battery's."""
    output = {carrier: f"sum(greatest({carrier}, 0))" for carrier in CARRIERS}
    entries = (f"""named_struct(
            'carrier', '{carrier}',
            'energy_twh', {mwh} / 1e6,
            'share_pct', coalesce(try_divide(100 * {mwh}, {" + ".join(output.values())}), 0)
        )""" for carrier, mwh in output.items())
    return f"array({', '.join(entries)})"
