"""Fixed-rate currency conversion to US dollars."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions._col import as_col

# US-dollar value of one unit of each currency, matched by exact, case-sensitive code.
USD_RATES = {
    "USD": "1",
    "CAD": "0.72",
    "EUR": "1.14",
    "SEK": "0.10",
    "AUD": "0.64",
    "JPY": "0.007",
    "GBP": "1.33",
    "NIS": "0.28",
}

USD_TYPE = "decimal(18,2)"


def usd_rate(code, rates: dict[str, str] | None = None) -> Column:
    """Rate of a currency code, NULL when the code is NULL or has no fixed rate."""
    code = as_col(code)
    rates = USD_RATES if rates is None else rates
    expr = None
    for k, v in rates.items():
        cond = code == F.lit(k)
        val = F.lit(Decimal(v)).cast("decimal(10,4)")
        expr = F.when(cond, val) if expr is None else expr.when(cond, val)
    return expr


def has_usd_rate(code, rates: dict[str, str] | None = None) -> Column:
    """True when the code has a fixed rate (NULL codes give False)."""
    return F.coalesce(usd_rate(code, rates).isNotNull(), F.lit(False))


def to_usd(amount, code, rates: dict[str, str] | None = None) -> Column:
    """Amount times the rate of ``code``, rounded half-up to cents as decimal(18,2).

    An unknown or NULL code leaves the amount unconverted (rate 1). The product
    is exact decimal arithmetic, so 1.25 EUR gives 1.43.
    """
    rate = F.coalesce(usd_rate(code, rates), F.lit(Decimal("1")).cast("decimal(10,4)"))
    return F.round(as_col(amount).cast("decimal(15,2)") * rate, 2).cast(USD_TYPE)
