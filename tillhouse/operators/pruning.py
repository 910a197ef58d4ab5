"""Pruning scans of large history tables to the keys in a batch."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import shiftright

from tillhouse.operators.sizes import is_small, will_be_broadcast

# Limits on the key buckets collected to the driver and the ranges pushed down to a scan. Many more
# ranges would exceed the size limit of the method that Spark generates for the filter.
_MAX_BUCKETS = 20_000
_MAX_RANGES = 32


def prune_by_key_ranges(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter a large table to ranges of an integer key that cover the keys in ``batch``.

    Parquet statistics let the scan skip the rest of a table that is clustered by that key (see
    :func:`cluster_by_first_column`), as tables with ids that increase over time are. A few old or
    unknown keys add only their own ranges. The batch is scanned to find the ranges, so it should be
    read directly from storage.
    """
    if is_small(table):
        return table
    predicates = (
        f"`{key}` >= {low} AND `{key}` <= {high}"
        for low, high in _compute_key_ranges(batch, key)
    )
    return table.filter(" OR ".join(predicates) or "false")


def _compute_key_ranges(batch: DataFrame, key: str) -> list[tuple[int, int]]:
    """Cover all keys with a few ranges by merging their buckets across all but the widest gaps."""
    for bits in range(4, 64, 8):
        buckets = batch.dropna(subset=key).groupBy(shiftright(key, bits))
        bounds = buckets.agg(F.min(key).alias("low"), F.max(key).alias("high"))
        collected = bounds.limit(_MAX_BUCKETS + 1).toArrow().sort_by("low")
        if len(collected) <= _MAX_BUCKETS:
            break
    if not len(collected):
        return []
    lows, highs = (
        collected[bound].to_numpy().astype(object) for bound in ("low", "high")
    )
    gap_indices = np.sort(np.argsort(highs[:-1] - lows[1:])[: _MAX_RANGES - 1])
    return list(
        zip(lows[np.append(0, gap_indices + 1)], highs[np.append(gap_indices, -1)])
    )


def cluster_by_first_column(table: DataFrame) -> DataFrame:
    """Sort a large table by its first column to enable data skipping in later scans."""
    return table if is_small(table) else table.orderBy(table.columns[0])


def prune_by_semi_join(
    table: DataFrame, batch: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Filter a large table to the keys in ``batch``, if that can be done without a shuffle.

    This requires the batch's keys to fit within Spark's broadcast threshold. A later join of a small
    batch to the full history then shuffles only the rows that it needs.
    """
    keys = [on] if isinstance(on, str) else list(on)
    batch_keys = batch.select(*keys)
    if is_small(table) or will_be_broadcast(table) or not will_be_broadcast(batch_keys):
        return table
    return table.join(batch_keys, keys, "left_semi").select(*table.columns)


def prune_by_keys(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Prune by key range and semi-join, keeping at least the rows matching the stored ``batch``."""
    return prune_by_semi_join(prune_by_key_ranges(table, batch, key), batch, key)
