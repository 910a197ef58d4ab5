"""Strict parsing of client-supplied JSON that distinguishes ``1``, ``1.0`` and ``"1"``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

# Without this setting, Spark rejects objects with duplicate keys.
ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}


def parse_with_checksum(text: Column) -> Column:
    """Parse ``[text, checksum of text]`` into a variant for :func:`verify_and_unwrap`.

    Spark's parser ignores trailing content after the first value. Wrapping the text in an array
    forces it to continue, and the checksum is the second element only if the text is exactly one
    JSON value.
    """
    checksum = xxhash64(text).cast("string")
    return try_parse_json(concat(lit("["), text, lit(","), checksum, lit("]")))


def verify_and_unwrap(wrapped: Column, text: Column) -> Column:
    """Unwrap a :func:`parse_with_checksum` result; null unless the text is exactly one value."""
    checksum_matches = try_variant_get(wrapped, "$[1]", "bigint") == xxhash64(text)
    return when(checksum_matches, try_variant_get(wrapped, "$[0]", "variant"))


def get_field(value: Column, key: str) -> Column:
    """Extract an object field. Only a missing key gives SQL null; a JSON null is preserved."""
    return try_variant_get(value, f"$.{key}", "variant")


def extract_records(value: Column, *keys: str) -> Column:
    """Extract the given fields from each array element, or return null for a non-array value.

    Non-object elements are treated as having no fields.
    """
    fields = ", ".join(f"{key}: variant" for key in keys)
    return try_variant_get(value, "$", f"array<struct<{fields}>>")


def as_positive_integer(value: Column) -> Column:
    """Return the value of a positive integer literal that fits in a bigint, otherwise null."""
    number = try_variant_get(value, "$", "bigint")
    return when((schema_of_variant(value) == "BIGINT") & (number > 0), number)


def as_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return when(
        schema_of_variant(value) == "STRING", try_variant_get(value, "$", "string")
    )
