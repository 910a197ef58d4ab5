"""Exact item co-occurrence counts for baskets of any size.

An *ordinary* basket fits in one row and yields a bounded number of pairs per item; identical ones
are deduplicated. A *bulk* basket is never collected into an array. Instead, items that appear in
exactly the same bulk baskets form an equivalence class, or *kind*, and only kinds are compared.
With many overlapping bulk baskets this is still quadratic, but a tiled join distributes the work
and the pairs are never materialized. The largest basket, which may contain the whole catalog, is
excluded from pair generation: each kind carries a membership flag for it instead.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    lit,
    max_by,
    posexplode,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tillhouse.functions.aggregates import set_fingerprint
from tillhouse.functions.checks import null_as_false
from tillhouse.operators.merging import explode_rows, union_all
from tillhouse.operators.ordering import top_per_group
from tillhouse.operators.skew import skew_join, repartition_evenly, tiled_join
from tillhouse.scratch import materialize
from tillhouse.session import map_concurrently

MAX_REGULAR_BASKET_SIZE = 512


def explode_pairs(df: DataFrame, column: str) -> DataFrame:
    """Explode a bounded-length array into pairs of a ``first`` element and a later ``second``."""
    following = F.slice(column, col("_place") + 2, F.size(column))
    return (
        df.select("*", posexplode(column).alias("_place", "first"))
        .withColumn("second", explode(following))
        .drop(column, "_place")
    )


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    first, second = col("first"), col("second")
    directions = explode_rows(
        {"item": first, "partner": second}, {"item": second, "partner": first}
    )
    return pairs.select(directions, "together")


def _both_in_largest() -> Column:
    return null_as_false(col("kind.in_largest") & col("other_kind.in_largest"))


class Baskets:
    """Co-occurrence statistics over ``basket, item`` rows, which are deduplicated first.

    ``members`` holds the distinct rows with their basket's ``size``, and ``frequencies`` the number
    of baskets containing each item. ``count`` is the total number of baskets, of which
    ``bulk_count`` are larger than ``max_ordinary_size``.
    """

    def __init__(
        self, rows: DataFrame, max_ordinary_size: int = MAX_REGULAR_BASKET_SIZE
    ):
        self.largest_ordinary = max_ordinary_size
        self._is_bulk = col("size") > max_ordinary_size
        self._distinct = materialize(rows.toDF("basket", "item").distinct())
        size = count("*").alias("size")
        fingerprint = set_fingerprint("item").alias("content")
        self.sizes, self.frequencies = map_concurrently(
            rows.sparkSession,
            materialize,
            [
                self._distinct.groupBy("basket").agg(size, fingerprint),
                self._distinct.groupBy("item").agg(count("*").alias("frequency")),
            ],
        )
        self.members = skew_join(self._distinct, self.sizes.drop("content"), "basket")
        stats = self.sizes.agg(
            count("*"), count_if(self._is_bulk), max_by("basket", "size"), F.max("size")
        )
        self.count, self.bulk_count, self._largest, self._largest_size = stats.first()

    def with_frequency(self, members: DataFrame) -> DataFrame:
        """Join each item's ``frequency`` onto a subset of the members."""
        return skew_join(members, self.frequencies, "item", probe=self._distinct)

    def ordinary(self, min_frequency: int = 1) -> DataFrame:
        """Return ``basket, copies, items`` for distinct ordinary baskets with two or more items.

        ``items`` holds ``frequency, item`` structs that meet ``min_frequency``, rarest first.
        """
        members = self.with_frequency(
            self.members.filter(~self._is_bulk & (col("size") > 1))
        )
        distinct_baskets = (
            members.filter(col("frequency") >= min_frequency)
            .groupBy("basket")
            .agg(sort_array(collect_list(struct("frequency", "item"))).alias("items"))
            .filter(F.size("items") > 1)
            .groupBy("items")
            .agg(F.min("basket").alias("basket"), count("*").alias("copies"))
        )
        return repartition_evenly(distinct_baskets, "basket")

    @cached_property
    def bulk_members(self) -> DataFrame:
        """The ``basket, item`` rows of the bulk baskets."""
        return materialize(self.members.filter(self._is_bulk).drop("size"))

    @cached_property
    def kinds(self) -> DataFrame:
        """The ``item, kind`` mapping from each item in a bulk basket to its equivalence class."""
        kind = struct(
            set_fingerprint("basket").alias("baskets"),
            bool_or(col("basket") == self._largest).alias("in_largest"),
        )
        return materialize(self.bulk_members.groupBy("item").agg(kind.alias("kind")))

    @cached_property
    def _held(self) -> DataFrame:
        """The distinct ``basket, kind`` rows of all bulk baskets except the largest."""
        members = self.bulk_members.filter(col("basket") != self._largest)
        return materialize(
            skew_join(members, self.kinds, "item").select("basket", "kind").distinct()
        )

    def overlaps(self, kind_attrs: DataFrame | None = None) -> DataFrame:
        """Count the bulk baskets shared by each pair of kinds, as ``kind, other_kind, in_bulk``.

        Pairs that share only the largest basket are omitted. If given, ``kind_attrs`` has ``kind``
        and one more column, which is added for the other kind. Each pair is counted once and then
        mirrored. The result can still be very large, so callers reduce it before materializing.
        """
        basket_kinds = (
            self._held
            if kind_attrs is None
            else materialize(skew_join(self._held, kind_attrs, "kind"))
        )
        attr_columns = [] if kind_attrs is None else kind_attrs.drop("kind").columns
        left, right = (
            basket_kinds.select("basket", struct("kind", *attr_columns).alias(side))
            for side in ("a", "b")
        )
        a, b = col("a"), col("b")
        directions = when(a["kind"] == b["kind"], array(array(a, b))).otherwise(
            array(array(a, b), array(b, a))
        )
        source, target = col("way")[0], col("way")[1]
        return (
            tiled_join(left, right, "basket")
            .filter(a["kind"] <= b["kind"])
            .groupBy("a", "b")
            .agg(count("*").alias("in_bulk"))
            .select("in_bulk", explode(directions).alias("way"))
            .select(
                source["kind"].alias("kind"),
                target["kind"].alias("other_kind"),
                "in_bulk",
                *(target[name].alias(name) for name in attr_columns),
            )
            .withColumn("in_bulk", col("in_bulk") + _both_in_largest().cast("int"))
        )

    def _with_bulk_counts(self, pairs: DataFrame) -> DataFrame:
        """Add ``in_bulk`` to materialized item pairs, counting only the kind pairs they map to."""
        with_kinds = skew_join(pairs, self.kinds.toDF("first", "kind"), "first", "left")
        other_kinds = self.kinds.toDF("second", "other_kind")
        with_kinds = materialize(
            skew_join(with_kinds, other_kinds, "second", "left", probe=pairs)
        )
        keys = ["kind", "other_kind"]
        kind_pairs = materialize(with_kinds.select(*keys).dropna().distinct())
        counts = (
            tiled_join(kind_pairs, self._held, "kind")
            .join(
                self._held.toDF("basket", "other_kind"),
                ["basket", "other_kind"],
                "left_semi",
            )
            .groupBy(*keys)
            .count()
        )
        in_bulk = zeroifnull("count") + _both_in_largest().cast("int")
        return skew_join(with_kinds, counts, keys, "left").select(
            *pairs.columns, in_bulk.alias("in_bulk")
        )

    def _ordinary_pairs(self, min_frequency: int = 1) -> DataFrame:
        """Return ``first, second, together, in_bulk`` for each pair sharing an ordinary basket."""
        items = self.ordinary(min_frequency).select(
            "copies", col("items.item").alias("items")
        )
        pairs = (
            explode_pairs(items, "items")
            .groupBy("first", "second")
            .agg(F.sum("copies").alias("together"))
        )
        if not self.bulk_count:
            return pairs.withColumn("in_bulk", lit(0))
        pair_counts = self._with_bulk_counts(materialize(pairs))
        return pair_counts.withColumn("together", col("together") + col("in_bulk"))

    def top_partners(self, top_n: int, min_support: int) -> DataFrame:
        """Return each item's ``top_n`` partners as ``item, partner, together, position``.

        Partners are ranked by descending co-occurrence count, with ties broken by lowest id.
        """
        if min_support < 2:
            raise ValueError("Partners must share two baskets or more.")
        order = [desc("together"), "partner"]
        has_min_support = col("together") >= min_support
        candidates = _symmetrize_pairs(
            self._ordinary_pairs(min_support).filter(has_min_support)
        )
        if self.bulk_count:
            # Partners that co-occur only in bulk baskets tie within a kind, so only its lowest ids
            # can rank in the top N. Take one extra, because one of them may be the item itself.
            lowest_ids = top_per_group(self.kinds, ["kind"], ["item"], top_n + 1)
            ids_by_kind = lowest_ids.groupBy("kind").agg(
                sort_array(collect_list("item")).alias("ids")
            )
            kind_partners = (
                self.overlaps(ids_by_kind)
                .withColumnRenamed("in_bulk", "together")
                .filter(has_min_support)
                .select("kind", "together", explode("ids").alias("partner"))
            )
            top_by_kind = materialize(
                top_per_group(kind_partners, ["kind"], order, top_n + 1)
            )
            bulk_pairs = skew_join(self.kinds, top_by_kind, "kind").filter(
                col("item") != col("partner")
            )
            candidates = (
                union_all(candidates, bulk_pairs)
                .groupBy("item", "partner")
                .agg(F.max("together").alias("together"))
            )
        return top_per_group(candidates, ["item"], order, top_n)

    def partner_counts(self) -> DataFrame:
        """Count distinct co-occurring items as ``item, partners``, omitting items with none."""
        non_bulk_pairs = _symmetrize_pairs(
            self._ordinary_pairs().filter(col("in_bulk") == 0)
        )
        counts = non_bulk_pairs.select("item", lit(1).alias("partners"))
        if self.bulk_count:
            other_bulk_counts = materialize(
                self.overlaps(self.kinds.groupBy("kind").count())
                .filter(~_both_in_largest())
                .groupBy("kind")
                .agg(F.sum("count").alias("partners"))
            )
            # Exactly one of these two counts includes the item itself, so subtract one.
            count_in_largest = when(
                col("kind.in_largest"), self._largest_size
            ).otherwise(0)
            counts = union_all(
                counts,
                skew_join(self.kinds, other_bulk_counts, "kind"),
                self.kinds.withColumn("partners", count_in_largest - 1),
            )
        return counts.groupBy("item").agg(F.sum("partners").alias("partners"))
