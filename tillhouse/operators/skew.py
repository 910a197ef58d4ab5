"""Hot key detection and salted joins for skewed data.

Skew detection only affects how rows are partitioned. Results never depend on it.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple
from weakref import WeakKeyDictionary

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    lit,
    pmod,
    rand,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tillhouse.operators.pruning import prune_by_semi_join
from tillhouse.operators.sizes import (
    is_small,
    choose_partition_count,
    will_be_broadcast,
)
from tillhouse.scratch import materialize
from tillhouse.session import get_shuffle_partitions

# Minimum average number of rows per slice of a hot key.
MIN_SLICE_ROWS = "spark.tillhouse.skew.minSliceRows"
_DEFAULT_MIN_SLICE_ROWS = 5_000

SLICE_BOUNDARIES = "_cuts"
_KEY_HASH = "_key_hash"
_SALT = "_salt"
_TILE = "_tile"
_SAMPLES_PER_PARTITION = 32
_MIN_HOT_KEY_SAMPLES = 12
_TILE_ROWS = 256


class HotKeys(NamedTuple):
    """A DataFrame's hot keys, each with sorted sample rows that serve as slice boundaries."""

    keys: Sequence[str]
    cuts: DataFrame
    most_cuts: int

    def with_cuts(self, df: DataFrame) -> DataFrame:
        """Add the :data:`SLICE_BOUNDARIES` column, which is null for non-skewed keys."""
        return self._attach(df, col(SLICE_BOUNDARIES))

    def with_salt(
        self, df: DataFrame, salt_fn: Callable[[Column], Column]
    ) -> DataFrame:
        """Add a salt column derived from the key's slice count, which is 1 for non-skewed keys."""
        sliced = self._attach(df, size(SLICE_BOUNDARIES).alias("_slices"))
        return sliced.withColumn(_SALT, salt_fn(coalesce("_slices", lit(1)))).drop(
            "_slices"
        )

    def _attach(self, df: DataFrame, column: Column) -> DataFrame:
        lookup = broadcast(self.cuts.select(_KEY_HASH, column))
        hashed = df.withColumn(_KEY_HASH, xxhash64(*self.keys))
        return hashed.join(lookup, _KEY_HASH, "left").drop(_KEY_HASH)


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> HotKeys | None:
    """Sample a DataFrame for keys that would fill a large part of a shuffle partition or more.

    A small sample is randomly split into one bucket per shuffle partition, each capped at 32 rows.
    This bounds the data collected and broadcast, regardless of the input size.
    """
    spark = df.sparkSession
    slice_rows = int(spark.conf.get(MIN_SLICE_ROWS, str(_DEFAULT_MIN_SLICE_ROWS)))
    sort_key = struct(*order_by) if order_by else lit(0)
    bucket_window = Window.partitionBy(floor("draw")).orderBy("draw")
    hot_keys = (
        df.select(*keys, *order_by)
        .sample(1 / slice_rows, seed=1)
        .select(xxhash64(*keys).alias(_KEY_HASH), sort_key.alias("place"))
        .withColumn("draw", rand(seed=1 << 40) * get_shuffle_partitions(spark))
        .withColumn("in_lot", row_number().over(bucket_window))
        .filter(col("in_lot") <= _SAMPLES_PER_PARTITION)
        .groupBy(_KEY_HASH)
        .agg(sort_array(collect_list("place")).alias(SLICE_BOUNDARIES))
        .filter(size(SLICE_BOUNDARIES) >= _MIN_HOT_KEY_SAMPLES)
    )
    arrow_table = hot_keys.toArrow()
    if not arrow_table.num_rows:
        return None
    max_boundaries = pc.max(pc.list_value_length(arrow_table[SLICE_BOUNDARIES])).as_py()
    return HotKeys(
        keys, spark.createDataFrame(arrow_table, hot_keys.schema), max_boundaries
    )


_hot_key_cache: WeakKeyDictionary[DataFrame, dict[tuple[str, ...], HotKeys | None]] = (
    WeakKeyDictionary()
)


def _find_hot_keys_cached(df: DataFrame, *keys: str) -> HotKeys | None:
    """Memoize :func:`find_hot_keys` so a repeatedly joined DataFrame is sampled only once."""
    cache = _hot_key_cache.setdefault(df, {})
    if keys not in cache:
        cache[keys] = find_hot_keys(df, keys)
    return cache[keys]


def skew_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed fact table to a lookup table with few rows per key.

    A lookup within Spark's broadcast threshold needs no shuffle. Otherwise each hot key's fact rows
    are salted across tasks, and its lookup rows are replicated for every salt value. ``how`` is
    ``inner``, ``left``, ``left_semi`` or ``left_anti``. If ``facts`` is expensive to compute, pass
    a cheaper DataFrame with the same key distribution as ``probe`` to sample instead.
    """
    keys = [on] if isinstance(on, str) else list(on)
    probe = facts if probe is None else probe
    hot_keys = (
        None
        if is_small(probe) or will_be_broadcast(lookup)
        else _find_hot_keys_cached(probe, *keys)
    )
    if hot_keys is None:
        # In an inner join, Spark broadcasts a small fact table automatically.
        pruned_lookup = (
            lookup if how == "inner" else prune_by_semi_join(lookup, facts, keys)
        )
        return facts.join(pruned_lookup, keys, how)

    # Hash the row for a deterministic salt, so a retried task sends it to the same partition.
    salted = hot_keys.with_salt(facts, lambda n: pmod(F.hash(*facts.columns), n))
    replicated = hot_keys.with_salt(lookup, lambda n: explode(sequence(lit(0), n - 1)))
    return salted.join(replicated, [*keys, _SALT], how).drop(_SALT)


def flag_matches(
    facts: DataFrame,
    lookup: DataFrame,
    on: str,
    flag_col: str,
    *,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Add a boolean ``flag_col`` marking rows with a match in ``lookup`` (one row per key)."""
    flagged_keys = lookup.select(on, lit(True).alias(flag_col))
    return skew_join(facts, flagged_keys, on, "left", probe=probe).fillna(
        False, [flag_col]
    )


def repartition_evenly(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition for full parallelism before a step that is expensive for its input size."""
    return df.repartition(choose_partition_count(df), *keys)


def tiled_join(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Perform a many-to-many inner join in which both sides may be skewed.

    Each key's left rows are split into tiles of about 256 rows, and its right rows are replicated
    for every tile, so the output for a single key is spread across many tasks.
    """
    tile_count = ceil(count("*") / _TILE_ROWS).cast("int").alias("_tiles")
    hot_keys = materialize(left.groupBy(on).agg(tile_count).filter(col("_tiles") > 1))
    if hot_keys.isEmpty():
        return left.join(right, on)

    def with_tile(df: DataFrame, tile_id: Column) -> DataFrame:
        return (
            skew_join(df, hot_keys, on, "left")
            .withColumn(_TILE, tile_id)
            .drop("_tiles")
        )

    tiles_per_key = coalesce("_tiles", lit(1))
    tiled = with_tile(left, pmod(F.hash(*left.columns), tiles_per_key))
    replicated = with_tile(right, explode(sequence(lit(0), tiles_per_key - 1)))
    num_partitions = choose_partition_count(left, right)
    keys = [on, _TILE]
    return (
        tiled.repartition(num_partitions, *keys)
        .join(replicated.repartition(num_partitions, *keys), keys)
        .drop(_TILE)
    )
