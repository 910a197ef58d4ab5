"""Exact arithmetic for prices, escrow amounts and payouts."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, ceil, lit, nullif, regexp_extract, when

from tillhouse.model import MONEY_TOTAL_TYPE, PRICE_TYPE

# The courier's percentage applies to the full amount; the owner's applies to the remainder.
COURIER_PERCENT = 20
OWNER_PERCENT = 80

_DECIMAL_PATTERN = r"\A\s*+([+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?)\s*+\z"


def parse_price(text: Column) -> Column:
    """Parse an ASCII decimal, rounding half-up to cents. Return null for an invalid price."""
    number = regexp_extract(text, _DECIMAL_PATTERN, 1)
    # Exact rounding of a value with an extreme exponent, such as 1e-99999999, would stall the task.
    in_range = number.try_cast("double").between(1e-3, 1e17)
    return nullif(when(in_range, number.try_cast(PRICE_TYPE)), lit(0))


def line_amount(quantity: Column, price: Column) -> Column:
    """Multiply quantity by unit price, with enough precision for any 64-bit quantity."""
    return (quantity.cast("decimal(19,0)") * price).cast(MONEY_TOTAL_TYPE)


def escrow_amount(price: Column) -> Column:
    """Return the amount held in escrow: the order total rounded up to an integer."""
    return ceil(price).cast("bigint")


def _percent_of(amount: Column, percent: int) -> Column:
    """Compute a truncated percentage, scaling hundreds and remainder separately to avoid overflow."""
    hundreds = call_function("div", amount, lit(100))
    return hundreds * percent + call_function("div", amount % 100 * percent, lit(100))


def split_escrow(amount: Column) -> dict[str, Column]:
    """Split an escrow into ``courier_payout``, ``owner_payout`` and the ``residual`` balance."""
    courier = _percent_of(amount, COURIER_PERCENT)
    owner = _percent_of(amount - courier, OWNER_PERCENT)
    return {
        "courier_payout": courier,
        "owner_payout": owner,
        "residual": amount - courier - owner,
    }
