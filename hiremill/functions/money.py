"""Decimal salary arithmetic. Results are rounded once, half away from zero, to two places."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, try_divide, when

MONEY_TYPE = "DECIMAL(12,2)"

# Exchange rates in roubles per unit, keyed by exact currency code.
Rates = Mapping[str, Decimal]


def pay() -> Column:
    """Return the lower salary bound in roubles, falling back to the upper bound."""
    return coalesce("salary_from_rub", "salary_to_rub")


def to_money(amount: Column) -> Column:
    """Cast an amount to ``MONEY_TYPE``, returning null on overflow."""
    return amount.try_cast(MONEY_TYPE)


def mean(total: Column, count: Column) -> Column:
    """Return ``total / count`` as ``MONEY_TYPE``, or null if the count is 0.

    ``avg`` keeps only six decimal places, so double rounding can be off by a cent in a large
    group. This division keeps eighteen.
    """
    return to_money(try_divide(total.cast("DECIMAL(22,2)"), count))


def salary_range_sums() -> list[Column]:
    """Build the partial aggregates ``bounds`` and ``ranges`` required by ``mean_midpoint``."""
    bounds_sum = expr("salary_from_rub + salary_to_rub")
    return [F.sum(bounds_sum).alias("bounds"), F.count(bounds_sum).alias("ranges")]


def mean_midpoint() -> Column:
    """Aggregate ``salary_range_sums`` rows into the mean midpoint of complete salary ranges."""
    return mean(F.sum("bounds"), F.sum("ranges") * 2)


def lookup_exchange_rate(currency_col: str, rates: Rates) -> Column:
    """Look up the exchange rate by exact currency code, returning null if there is no match."""
    currency = col(currency_col)
    rate_cases = [when(currency == code, _exact(rate)) for code, rate in rates.items()]
    return coalesce(*rate_cases) if rate_cases else lit(None).cast("DECIMAL(1,0)")


def monthly_salary(annual_col: str, annual_usd_col: str, monthly_col: str) -> Column:
    """Compute a monthly salary bound from the posting's first non-null amount."""
    return to_money(coalesce(coalesce(annual_col, annual_usd_col) / 12, monthly_col))


def monthly_salary_rub(
    annual_col: str,
    annual_usd_col: str,
    monthly_col: str,
    currency_col: str,
    rates: Rates,
) -> Column:
    """Compute a monthly salary bound in roubles.

    Non-USD currencies in ``rates`` are converted from the posted amount. USD, unlisted and null
    currencies use the USD rate, applied to the board's USD amount when available.
    """
    if "USD" not in rates:
        raise ValueError(
            "the rates must include USD, which stands in for unlisted currencies"
        )
    non_usd_rate = lookup_exchange_rate(
        currency_col, {code: rate for code, rate in rates.items() if code != "USD"}
    )
    usd_amount = when(non_usd_rate.isNull(), col(annual_usd_col))
    annual_amount = coalesce(usd_amount, annual_col, col(monthly_col) * 12)
    return to_money(annual_amount * coalesce(non_usd_rate, _exact(rates["USD"])) / 12)


def _exact(rate: Decimal | float) -> Column:
    return lit(Decimal(str(rate)))
