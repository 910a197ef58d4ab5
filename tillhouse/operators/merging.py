"""Helpers to union DataFrames, explode rows and merge changes into stored counters."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, struct


def union_all(*frames: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def explode_rows(*rows: Mapping[str, Column]) -> Column:
    """Explode each input row into several, given as mappings from column name to value."""
    structs = (
        struct(*(value.alias(name) for name, value in row.items())) for row in rows
    )
    return inline(array(*structs))


def add_up(stored: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge the changes into the stored counters by summing every non-key column per key."""
    sums = [F.sum(name).alias(name) for name in changes.columns if name not in keys]
    return stored.unionByName(changes).groupBy(*keys).agg(*sums)
