"""Pure-Python reference for clearing one hour of a two-region market, used to validate the Spark jobs."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple


class Hour(NamedTuple):
    dispatch: dict[str, float]
    prices: dict[str, float | None]
    flow: float


def get_active_assets(fleet: Sequence[Mapping], period: int) -> list[Mapping]:
    """Return the assets that submit offers in the given period, sorted in merit order."""
    active = (
        asset
        for asset in fleet
        if asset["carrier"] == "load_shedding"
        or (
            asset["carrier"] != "battery"
            and 0 <= period - asset["build_year"] < asset["lifetime"]
        )
    )
    return sorted(active, key=lambda asset: (asset["marginal_cost"], asset["asset"]))


def clear(
    assets: Sequence[Mapping], weather: Mapping[str, Mapping], link_mw: float
) -> Hour:
    """Clear the market for one hour and return the dispatch, prices and link flow.

    `weather` maps each of the two buses to its `demand`, `wind` and `solar`.
    Order matters: flow is positive from the first bus to the second.
    """

    def get_available_mw(asset: Mapping) -> float:
        return max(asset["p_nom_opt_mw"], 0) * weather[asset["bus"]].get(
            asset["carrier"], 1
        )

    def dispatch_assets(
        buses: Sequence[str], remaining_mw: float
    ) -> tuple[dict[str, float], float | None]:
        dispatch, price = {}, None
        for asset in (asset for asset in assets if asset["bus"] in buses):
            dispatch[asset["asset"]] = mw = max(
                min(get_available_mw(asset), remaining_mw), 0
            )
            remaining_mw = remaining_mw - mw
            price = asset["marginal_cost"] if mw > 1e-6 else price
        return dispatch, price

    bus_a, bus_b = weather
    pool_dispatch, pool_price = dispatch_assets(
        (bus_a, bus_b), weather[bus_a]["demand"] + weather[bus_b]["demand"]
    )
    implied_flow = (
        sum(pool_dispatch[asset["asset"]] for asset in assets if asset["bus"] == bus_a)
        - weather[bus_a]["demand"]
    )
    exporter, sign = (bus_a, 1) if implied_flow > 0 else (bus_b, -1)
    generators = [
        asset
        for asset in assets
        if asset["bus"] == exporter and asset["carrier"] != "load_shedding"
    ]
    exportable_mw = min(
        abs(implied_flow),
        max(sum(map(get_available_mw, generators)) - weather[exporter]["demand"], 0),
    )
    flow = sign * min(exportable_mw, link_mw)
    (dispatch_a, price_a), (dispatch_b, price_b) = dispatch_assets(
        [bus_a], weather[bus_a]["demand"] + flow
    ), dispatch_assets([bus_b], weather[bus_b]["demand"] - flow)
    prices = (
        {bus_a: price_a, bus_b: price_b}
        if exportable_mw - link_mw > 1e-6
        else dict.fromkeys(weather, pool_price)
    )
    return Hour(dispatch_a | dispatch_b, prices, flow)
