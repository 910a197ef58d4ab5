"""Aggregates and ratios shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    concat_ws,
    lit,
    try_divide,
    when,
    xxhash64,
)

from tillhouse.model import MONEY_TOTAL_TYPE


def total(column: str, where: Column | None = None) -> Column:
    """Sum a column over the rows matching ``where``, returning 0 if there are none."""
    value = col(column) if where is None else when(where, col(column))
    return coalesce(F.sum(value), lit(0))


def sum_money(column: str, where: Column | None = None) -> Column:
    """Sum a column like :func:`total`, using a decimal type wide enough to avoid overflow."""
    value = col(column) if where is None else when(where, col(column))
    return coalesce(F.sum(value.cast(MONEY_TOTAL_TYPE)), lit(0).cast(MONEY_TOTAL_TYPE))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def set_fingerprint(column: str) -> Column:
    """Compute a 128-bit digest of a group's values, which must be distinct.

    The digest is independent of row order. The aggregation state has a fixed size, so sets of any
    size can be compared without collecting their values.
    """
    hashes = (F.hex(bit_xor(xxhash64(lit(seed), column))) for seed in (1, 2))
    return concat_ws(":", *hashes)
