"""Payment account addresses: 40 case-insensitive hex digits with an optional ``0x`` prefix."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, lower, substr, when

_ADDRESS_HEX_DIGITS = 40


def is_account(text: Column) -> Column:
    """Check whether the text is a well-formed account address. Whitespace is not trimmed."""
    return text.rlike(rf"\A(0[xX])?[0-9a-fA-F]{{{_ADDRESS_HEX_DIGITS}}}\z")


def normalize_account(text: Column) -> Column:
    """Normalize an address for comparison by lowercasing it and stripping the prefix."""
    lowered = lower(text)
    return when(lowered.startswith("0x"), substr(lowered, lit(3))).otherwise(lowered)


def canonical_account(text: Column) -> Column:
    """Format an address for storage as ``0x`` followed by lowercase hex digits."""
    return concat(lit("0x"), normalize_account(text))


def is_zero_account(text: Column) -> Column:
    """Check for the zero address, which an escrow treats as unassigned."""
    return normalize_account(text) == "0" * _ADDRESS_HEX_DIGITS
