"""Vectorized market coupling of two linked regions over one period, on arrays of shape (offers, hours).

Each public function takes cogrouped rows from `build_paired_hours` and `build_pooled_curves`. A group holds at most
one year of hours and is processed in blocks. As in Spark, NaN compares greater than any other number.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridloom.conventions import EPSILON_MW
from gridloom.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

_CELLS_PER_BLOCK = 1 << 14
_SIZE_COLUMNS = ("firm_mw", "wind_mw", "solar_mw")


class _HourBlock:
    """A block of hours with the available MW of each offer and the cumulative MW of cheaper offers at each bus."""

    def __init__(self, hours: pa.RecordBatch, offers: Mapping[str, np.ndarray]):
        self.hours = hours
        self.offers = offers
        self.at_a = offers["at_a"]
        self.demand_a = hours["demand_mw_a"].to_numpy()
        self.demand_b = hours["demand_mw_b"].to_numpy()
        self.cheaper_a, self.cheaper_b = self._offered("_before_a", "a"), self._offered(
            "_before_b", "b"
        )
        self.offer_mw = np.where(
            self.at_a, self._offered("", "a"), self._offered("", "b")
        )
        self.pooled_mw = self._taken(
            self.demand_a + self.demand_b - (self.cheaper_a + self.cheaper_b)
        )

    def local_mw(self, export_a: np.ndarray, export_b: np.ndarray) -> np.ndarray:
        """Return each offer's dispatch when its bus serves local demand plus exports."""
        residual_a = self.demand_a + export_a - self.cheaper_a
        residual_b = self.demand_b + export_b - self.cheaper_b
        return self._taken(np.where(self.at_a, residual_a, residual_b))

    def settle(self, link_pct: int) -> dict[str, np.ndarray | pa.Array]:
        """Compute hourly flow, congestion, prices, shedding and cost at `link_pct` percent of link capacity."""
        at_a, is_shedding, cost, has_cost = (
            self.offers[name] for name in ("at_a", "sheds", "marginal_cost", "priced")
        )
        link_mw = np.full(
            len(self.hours), self.offers["link_mw"].item(0) * (link_pct / 100)
        )
        spare_a = np.maximum(
            _masked_sum(self.offer_mw, at_a & ~is_shedding) - self.demand_a, 0
        )
        spare_b = np.maximum(
            _masked_sum(self.offer_mw, ~at_a & ~is_shedding) - self.demand_b, 0
        )
        unconstrained_flow_mw = np.maximum(
            np.fmin(_masked_sum(self.pooled_mw, at_a) - self.demand_a, spare_a),
            -spare_b,
        )
        # Adding zero turns -0.0 into 0.0.
        flow_mw = np.maximum(np.fmin(unconstrained_flow_mw, link_mw), -link_mw) + 0.0
        congested = _exceeds_tolerance(np.abs(unconstrained_flow_mw) - link_mw)
        dispatch_mw = self.local_mw(flow_mw, -flow_mw)
        cost_eur = dispatch_mw * cost
        is_dispatched = has_cost & _exceeds_tolerance(
            np.where(congested, dispatch_mw, self.pooled_mw)
        )
        result = {
            "link_pct": np.full(len(link_mw), link_pct),
            "link_mw": link_mw,
            "flow_mw": flow_mw,
        }
        for side, bus_mask in (("a", at_a), ("b", ~at_a)):
            can_set_price = is_dispatched & (bus_mask | ~congested)
            result[f"price_{side}"] = pa.array(
                np.where(can_set_price, cost, -np.inf).max(0),
                mask=~can_set_price.any(0),
            )
            result[f"shed_{side}_mw"] = _masked_sum(dispatch_mw, bus_mask & is_shedding)
            result[f"cost_{side}_eur"] = _masked_sum(cost_eur, bus_mask & has_cost)
        result["cost_eur"] = (
            _masked_sum(cost_eur, has_cost)
            if has_cost.any()
            else pa.nulls(len(link_mw), pa.float64())
        )
        return {**result, "congested": congested}

    def _offered(self, size_suffix: str, side: str) -> np.ndarray:
        firm, wind, solar = (self.offers[size + size_suffix] for size in _SIZE_COLUMNS)
        wind_cf, solar_cf = (
            self.hours[f"{kind}_cf_{side}"].to_numpy() for kind in ("wind", "solar")
        )
        return firm + wind * wind_cf + solar * solar_cf

    def _taken(self, residual_mw: np.ndarray) -> np.ndarray:
        return np.fmin(np.maximum(residual_mw, 0), self.offer_mw)


def coupled(
    hours: pa.Table, offers: pa.Table, schema: pa.Schema, link_pcts: Sequence[int]
) -> pa.Table:
    """Return one row per hour and link capacity percentage, or no rows if either bus has no offers."""
    batches = []
    if _both_buses_have_offers(offers):
        for block in _iter_blocks(hours, offers):
            for result in map(block.settle, link_pcts):
                columns = [
                    result[name] if name in result else block.hours[name]
                    for name in schema.names
                ]
                batches.append(pa.record_batch(columns, schema=schema))
    return pa.Table.from_batches(batches, schema)


def link_values(
    hours: pa.Table, offers: pa.Table, schema: pa.Schema, link_pcts: Sequence[int]
) -> pa.Table:
    """Return totals per link capacity percentage, including the cost saving relative to no link."""
    if not (len(hours) and _both_buses_have_offers(offers)):
        return schema.empty_table()
    block_results = [
        {pct: block.settle(pct) for pct in {0, *link_pcts}}
        for block in _iter_blocks(hours, offers)
    ]
    totals = {}
    has_cost = offers["marginal_cost"].null_count < len(offers)
    for pct, first_result in block_results[0].items():
        hourly = {
            name: np.concatenate([block[pct][name] for block in block_results])
            for name in first_result
        }
        shed_mw = hourly["shed_a_mw"] + hourly["shed_b_mw"]
        totals[pct] = {
            **{name: hours[name][0].as_py() for name in ("run_id", "period")},
            "link_pct": pct,
            "link_mw": hourly["link_mw"][0],
            "congested_hours": hourly["congested"].sum(),
            "lole_hours": _exceeds_tolerance(shed_mw).sum(),
            "eens_mwh": shed_mw.sum(),
            "traded_mwh": np.abs(hourly["flow_mw"]).sum(),
            "cost_eur": hourly["cost_eur"].sum() if has_cost else None,
        }
    for row in totals.values():
        row["saving_eur"] = (
            totals[0]["cost_eur"] - row["cost_eur"] if has_cost else None
        )
    return pa.Table.from_pylist([totals[pct] for pct in sorted(set(link_pcts))], schema)


def relaxed_costs(hours: pa.Table, offers: pa.Table, schema: pa.Schema) -> pa.Table:
    """Compute two relaxed costs per `run_id`: both buses pooled, and each bus alone with free use of the full link."""
    if not (len(hours) and len(offers)):
        return schema.empty_table()
    cost, link_mw, at_a = (
        offers[name].to_numpy() for name in ("marginal_cost", "link_mw", "at_a")
    )
    # Offered MW and the residual demand after cheaper offers are linear in the hourly `terms`, so use matrix products.
    terms = []
    offer_coeffs = []
    pooled_coeffs = []
    standalone_coeffs = []
    for side, bus_mask in (("a", at_a), ("b", ~at_a)):
        weather = (
            hours[f"{name}_{side}"].to_numpy()
            for name in ("wind_cf", "solar_cf", "demand_mw")
        )
        residual_coeffs = [
            *(-offers[f"{size}_before_{side}"].to_numpy() for size in _SIZE_COLUMNS),
            np.ones(len(offers)),
        ]
        terms += [np.ones(len(hours)), *weather]
        offer_coeffs += [
            *(bus_mask * offers[size].to_numpy() for size in _SIZE_COLUMNS),
            np.zeros(len(offers)),
        ]
        pooled_coeffs += residual_coeffs
        standalone_coeffs += [bus_mask * coeff for coeff in residual_coeffs]
    standalone_coeffs[0] += np.where(cost < 0, link_mw, -link_mw)
    terms = np.array(terms)
    coeffs = np.array([offer_coeffs, pooled_coeffs, standalone_coeffs]).transpose(
        0, 2, 1
    )
    mwh, block_size = np.zeros((2, len(offers))), max(
        _CELLS_PER_BLOCK // len(offers), 1
    )
    if np.isfinite(terms).all() and np.isfinite(coeffs).all():
        for start in range(0, len(hours), block_size):
            mw = coeffs @ terms[:, start : start + block_size]
            mwh += np.minimum(np.maximum(mw, 0, out=mw)[1:], mw[0], out=mw[1:]).sum(2)
    else:
        # In a matrix product, one infinite term would propagate NaN to the other bus's offers too.
        export_mw = np.where(cost < 0, link_mw, -link_mw)[:, None]
        for block in _iter_blocks(hours, offers):
            mwh += block.pooled_mw.sum(1), block.local_mw(export_mw, export_mw).sum(1)
    run_ids, run_indices = np.unique(offers["run_id"].to_numpy(), return_inverse=True)
    pooled_eur, standalone_eur = (np.bincount(run_indices, eur) for eur in mwh * cost)
    return pa.table(
        [run_ids, offers["period"][: len(run_ids)], pooled_eur, standalone_eur],
        schema=schema,
    )


def _iter_blocks(hours: pa.Table, offers: pa.Table) -> Iterator[_HourBlock]:
    columns = {name: offers[name].to_numpy()[:, None] for name in offers.column_names}
    columns["priced"] = offers["marginal_cost"].is_valid().to_numpy()[:, None]
    for batch in hours.to_batches(max(_CELLS_PER_BLOCK // len(offers), 1)):
        yield _HourBlock(batch, columns)


def _both_buses_have_offers(offers: pa.Table) -> bool:
    return pc.count_distinct(offers["at_a"]).as_py() == 2


def _masked_sum(values: np.ndarray, mask: np.ndarray) -> np.ndarray:
    return values[mask.ravel()].sum(0)


def _exceeds_tolerance(mw: np.ndarray) -> np.ndarray:
    return ~(mw <= EPSILON_MW)
