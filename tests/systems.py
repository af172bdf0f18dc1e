"""Row builders for minimal power systems whose results can be calculated by hand."""

from collections.abc import Mapping, Sequence

from tests.support import LOADED_AT, hour

VOLL = 10_000


def region(bus: str) -> dict:
    """Build a region with a single zone named after its bus."""
    return {"bus": bus, "demand_zones": [bus], "capacity_factor_zone": bus}


def link(bus0: str, bus1: str, mw: float) -> dict:
    return {"name": f"{bus0}-{bus1}", "bus0": bus0, "bus1": bus1, "capacity_mw": mw}


def run(
    run_id: int, buses: Sequence[str], links: Sequence[dict] = (), **fields
) -> dict:
    return {
        **labels(run_id),
        "kind": "base",
        "run_at": LOADED_AT,
        "regions": [region(bus) for bus in buses],
        "interconnectors": list(links),
        "period_weights": [{"period": 2030, "weight": 10}],
        **fields,
    }


def labels(run_id: int) -> dict:
    return {"run_id": run_id, "scenario": "S", "weather_year": 2009}


def case(
    buses: Sequence[str],
    links: Sequence[dict] = (),
    periods: Sequence[int] = (2030,),
    **fields,
) -> dict:
    technologies = ("wind", "solar", "gas_turbine", "gas_turbine_cc", "cell")
    return {
        "scenario": "S",
        "investment_periods": list(periods),
        "climate_years": [2009],
        "regions": [region(bus) for bus in buses],
        "interconnectors": list(links),
        "period_weights": [{"period": period, "weight": 10} for period in periods],
        "discount_rate": 0.04,
        "eurdkk": 7.47,
        "gas_dkk_per_gj": [{"period": period, "price": 80} for period in periods],
        "voll": VOLL,
        "shedding_max_mw": 1e6,
        "capacity_limits": [
            {"technology": name, "limit_mw": 50_000} for name in technologies
        ],
        **fields,
    }


def asset(
    run_id: int,
    bus: str,
    name: str,
    mw: float,
    cost: float,
    carrier: str = "gas",
    **fields,
) -> dict:
    return {
        **labels(run_id),
        "asset": f"{bus}_{name}",
        "bus": bus,
        "carrier": carrier,
        "build_year": 2030,
        "lifetime": 30,
        "p_nom_opt_mw": mw,
        "capital_cost": 0,
        "marginal_cost": cost,
        **fields,
    }


def shedding(run_id: int, bus: str, cost: float = VOLL) -> dict:
    return asset(
        run_id,
        bus,
        "load_shedding",
        1e6,
        cost,
        "load_shedding",
        build_year=0,
        lifetime=999,
    )


def demand(zone: str, values: Sequence[float | None], **fields) -> list[dict]:
    return _profile(zone, "demand_mw", values, fields)


def factors(
    zone: str, technology: str, values: Sequence[float | None], **fields
) -> list[dict]:
    return _profile(
        zone, "capacity_factor", values, {"technology": technology, **fields}
    )


def dispatch(asset_row: dict, values: Sequence[float | None]) -> list[dict]:
    return _hourly(asset_row, "dispatch_mw", values)


def prices(run_id: int, bus: str, values: Sequence[float | None]) -> list[dict]:
    return _hourly({**labels(run_id), "bus": bus}, "price_eur_per_mwh", values)


def flows(run_id: int, link_row: dict, values: Sequence[float | None]) -> list[dict]:
    return _hourly(
        {**labels(run_id), **link_row, "link": link_row["name"]},
        "flow_bus0_to_bus1_mw",
        values,
    )


def _profile(zone: str, column: str, values: Sequence, fields: Mapping) -> list[dict]:
    base_row = {
        "zone": zone,
        "target_year": 2030,
        "weather_year": 2009,
        "source_file": "f",
        "loaded_at": LOADED_AT,
        **fields,
    }
    return [
        {**base_row, "timestep": hour(n, base_row["weather_year"]), column: value}
        for n, value in enumerate(values)
    ]


def _hourly(fields: Mapping, column: str, values: Sequence) -> list[dict]:
    return [
        {**fields, "period": 2030, "timestep": hour(n), column: value}
        for n, value in enumerate(values)
    ]
