"""SQL expressions for financial calculations on cases and runs."""

from gridloom.functions.columns import finite, lookup

GJ_PER_MWH = 3.6


def annuity_factor(rate: str, years: str) -> str:
    """Return SQL for the annual payment per unit of principal over `years` at interest `rate`, or null if undefined."""
    discount_factor = finite(f"pow(1 + {rate}, -({years}))")
    return f"CASE WHEN {rate} = 0 THEN try_divide(1D, {years}) ELSE try_divide({rate}, 1 - {discount_factor}) END"


def fuel_price(period: str) -> str:
    """Return SQL for a case's gas price in EUR/MWh, using the first of its three price lists that is not null."""
    exchange_rate = "coalesce(eurdkk, 1)"
    return f"""CASE
        WHEN gas_dkk_per_gj IS NOT NULL THEN try_divide({lookup("gas_dkk_per_gj", period)} * {GJ_PER_MWH}D, {exchange_rate})
        WHEN gas_dkk_per_mwh IS NOT NULL THEN try_divide({lookup("gas_dkk_per_mwh", period)}, {exchange_rate})
        ELSE {lookup("gas_eur_per_mwh", period)}
    END"""


def period_weight(period: str = "period") -> str:
    """Return SQL for the number of years a period represents in a run, defaulting to 1."""
    return f"coalesce({lookup('period_weights', period)}, 1D)"
