"""First-come, first-served conflict resolution for all-or-nothing claims."""

from collections.abc import Iterator
from itertools import groupby
from math import ceil
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillhouse.operators.merging import union_all
from tillhouse.operators.skew import skew_join
from tillhouse.scratch import materialize


def resolve_claims(claims: DataFrame, claims_per_range: int = 500_000) -> DataFrame:
    """Resolve distinct ``claimant, item`` claims in claimant order and return those granted.

    A claimant is granted all of its items, or none if an earlier successful claimant holds any of
    them. Its outcome can therefore depend on an arbitrarily long chain of earlier claimants.

    Each pass splits the pending claims into even range partitions, resolves what it can within
    each, and removes the winners and any claimants that conflict with them. A pass resolves at
    least the claimants within the first partition and the head of every dependency chain, so even
    one chain through all claims takes about one pass per partition. A claimant with very many
    items is split across partitions.
    """
    pending = materialize(claims)
    granted = [pending.limit(0)]
    while pending_count := pending.count():
        newly_granted = materialize(
            _find_guaranteed_claims(pending, ceil(pending_count / claims_per_range))
        )
        granted.append(newly_granted)
        if pending_count <= claims_per_range:
            break
        resolved = skew_join(
            pending, newly_granted.select("item"), "item", "left_semi"
        ).select("claimant")
        pending = materialize(
            skew_join(pending, resolved.distinct(), "claimant", "left_anti")
        )
    return union_all(*granted)


def _find_guaranteed_claims(claims: DataFrame, ranges: int) -> DataFrame:
    """Return the claims of claimants that succeed regardless of outcomes in earlier partitions."""
    if ranges == 1:
        with_defaults = claims.withColumns(
            {"first_claimant": col("claimant"), "size": lit(0)}
        )
        return _unopposed_claims(with_defaults, ranges)
    first_claimants = claims.groupBy("item").agg(
        F.min("claimant").alias("first_claimant")
    )
    sizes = materialize(claims.groupBy("claimant").agg(count("*").alias("size")))
    enriched = skew_join(
        skew_join(claims, first_claimants, "item"), sizes, "claimant", probe=claims
    )
    unopposed = materialize(_unopposed_claims(enriched, ranges))
    unopposed_sizes = unopposed.groupBy("claimant").agg(count("*").alias("size"))
    winners = materialize(unopposed_sizes.intersect(sizes).select("claimant"))
    return skew_join(unopposed, winners, "claimant", "left_semi").select(
        "claimant", "item"
    )


def _unopposed_claims(claims: DataFrame, ranges: int) -> DataFrame:
    """Return a claimant's claims in each partition where none can conflict with an earlier winner.

    A claimant with fewer than ``size`` claims in a partition may still fail in another, so the
    claimants that conflict with it remain unresolved.
    """

    # Nested so that it is pickled by value and executors don't need the package installed.
    def resolve_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        unopposed = {}
        granted_items = set()
        unresolved_items = set()
        is_complete = False
        for claimant, claimant_rows in groupby(rows, key=itemgetter(0)):
            # The partition only sees every claim from the claimant that follows a split one.
            if not is_complete:
                complete_from = claimant
            _, items, first_claimants, sizes = zip(*claimant_rows)
            is_complete = len(items) >= sizes[0]
            if not granted_items.isdisjoint(items):
                continue
            is_unopposed = min(
                first_claimants
            ) >= complete_from and unresolved_items.isdisjoint(items)
            if is_unopposed:
                unopposed.update(dict.fromkeys(items, claimant))
            (
                granted_items if is_unopposed and is_complete else unresolved_items
            ).update(items)
        if unopposed:
            yield pa.record_batch(
                {"claimant": list(unopposed.values()), "item": list(unopposed)}
            )

    return (
        claims.select("claimant", "item", "first_claimant", "size")
        .repartitionByRange(ranges, "claimant", "item")
        .sortWithinPartitions("claimant")
        .mapInArrow(resolve_partition, "claimant bigint, item string")
    )
