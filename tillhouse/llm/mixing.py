"""Mix data sources using weights that change over the course of training.

Training time is normalized to [0, 1]. The integral of a source's weight schedule determines its
share of the word budget, and the integral up to a given time determines how many words it should
have contributed by then. Each source cycles through its documents in a fixed shuffled order, and
each document is scheduled at the time of its midpoint. Sorting by time interleaves the sources.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    try_mod,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.llm.corpus import (
    DOCUMENT_KEY_COLUMN,
    document_key,
    fetch_documents,
    skew_join_groups,
    sanitized_text,
    word_count,
)
from tillhouse.operators.ordering import with_position_by_range
from tillhouse.scratch import materialize


@dataclass(frozen=True, eq=False)
class Curriculum:
    """Weight schedule and word budget for a data mix.

    ``schedule`` is an array of a source's weights at evenly spaced times, linearly interpolated.
    A single weight is constant, and null or negative weights are treated as 0. The expression may
    reference ``source`` and ``source_rank`` (1-based, in code point order, nulls last).
    ``budget_share`` is the budget as a fraction of the total word count. Each document is sampled
    at most ``max_repeats`` times.
    """

    schedule: Column
    budget_share: float = 1.0
    max_repeats: int = 3
    seed: int = 0


def plan_mix(docs: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Return ``doc_id, size, source_size, target, taken, positions`` for each input row.

    Sizes are in words. ``target`` is the source's budget allocation. Any budget a source cannot
    fill within the repeat limit is redistributed to the others by weight. Documents are never
    split, so a source's total ``taken`` differs from its target by at most half a document.
    ``positions`` lists the document's 1-based positions in the training order.

    Null is treated as a regular source, and documents with no words are never sampled. Duplicate
    rows count as separate documents. The result depends on the rows and seed, not on row order.
    """
    return (
        _assign_training_positions(docs, curriculum)
        .groupBy(
            "row", f"{DOCUMENT_KEY_COLUMN}.doc_id", "size", "source_size", "target"
        )
        .agg(
            (col("size") * count("position")).alias("taken"),
            sort_array(collect_list("position")).alias("positions"),
        )
        .drop("row")
    )


def mix_documents(docs: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Return the documents sampled by :func:`plan_mix` in training order, including repeats."""
    sampled = (
        _assign_training_positions(docs, curriculum)
        .select(DOCUMENT_KEY_COLUMN, "position")
        .dropna()
    )
    return (
        fetch_documents(sampled, docs, _mix_document_key())
        .orderBy("position")
        .select("document.*")
    )


def _mix_document_key() -> Column:
    return document_key(
        col("source").isNull(), col("source").cast("string"), sanitized_text()
    )


def _assign_training_positions(docs: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Assign a ``position`` to each document occurrence. Unsampled documents get a single null."""
    source_name = col("source").cast("string")
    # Wrap the source in a struct to get a null-safe join key that sorts nulls last.
    source_key = struct(
        col("source").isNull().alias("unnamed"), source_name.alias("source")
    )
    doc_sizes = materialize(
        docs.select(
            _mix_document_key(),
            source_key.alias("origin"),
            word_count(sanitized_text()).alias("size"),
        )
    )
    sources = _compute_source_targets(doc_sizes, curriculum)
    # A single range-partitioned running total across all sources avoids skew from large sources.
    shuffle_order = [
        "origin",
        xxhash64(lit(curriculum.seed), DOCUMENT_KEY_COLUMN),
        DOCUMENT_KEY_COLUMN,
    ]
    shuffled = materialize(
        with_position_by_range(
            doc_sizes, shuffle_order, "row", running={"through": "size"}
        )
    )
    shuffled = skew_join_groups(shuffled, sources, "origin", "documents")
    occurrences = _expand_repeats(shuffled, curriculum.max_repeats)
    scheduled_time = _inverse_schedule_cdf(try_divide("offset", "target")).alias(
        "moment"
    )
    scheduled = materialize(
        occurrences.select(
            "row", DOCUMENT_KEY_COLUMN, "size", "source_size", "target", scheduled_time
        )
    )
    ordered = with_position_by_range(
        scheduled, [asc_nulls_last("moment"), "row"], "position"
    )
    return ordered.withColumn(
        "position", when(col("moment").isNotNull(), col("position"))
    )


def _expand_repeats(shuffled: DataFrame, max_repeats: int) -> DataFrame:
    """Explode to one row per occurrence, with its midpoint ``offset`` in the source's word stream.

    A source's final epoch stops at the first document that would exceed the target. The remainder
    is filled shortest first, so that one long document cannot push the source far from its target.
    """

    def midpoint_offset(cumulative_col: str, epoch: int) -> Column:
        offset_in_epoch = col(cumulative_col) - col("words_before") - col("size") / 2
        return offset_in_epoch + epoch * col("source_size")

    def offset_for_epoch(epoch: int) -> Column:
        is_full_epoch = (epoch + 1) * col("source_size") <= col("target")
        return when(is_full_epoch, midpoint_offset("through", epoch)).otherwise(
            midpoint_offset("last_through", epoch)
        )

    fits_last_epoch = col("through") - col("words_before") <= try_mod(
        "target", "source_size"
    )
    last_epoch_order = [
        "origin",
        when(fits_last_epoch, -1).otherwise(col("size")),
        "row",
    ]
    reordered = with_position_by_range(
        shuffled, last_epoch_order, "last_row", running={"last_through": "size"}
    )
    offsets = array(*map(offset_for_epoch, range(max_repeats)))
    valid_offsets = F.filter(
        offsets, lambda offset: (offset < col("target")) & (col("size") > 0)
    )
    return reordered.withColumn("offset", explode_outer(valid_offsets))


def _compute_source_targets(doc_sizes: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Compute each source's size, integrated schedule and ``target``, for any number of sources."""
    totals = doc_sizes.groupBy("origin").agg(
        F.sum("size").alias("source_size"), count("*").alias("documents")
    )
    running_totals = {"through": "source_size"}
    ranked = with_position_by_range(
        totals, ["origin"], "source_rank", running=running_totals
    )
    weights = transform(
        coalesce(curriculum.schedule.cast("array<double>"), array(lit(0.0))),
        lambda weight: greatest(weight, lit(0.0)),
    )
    knots = when(size(weights) == 1, concat(weights, weights)).otherwise(weights)
    sources = materialize(
        ranked.withColumn("source", col("origin.source"))
        .withColumn("knots", knots)
        .withColumn("areas", _cumulative_areas(col("knots")))
        .select(
            "origin",
            "documents",
            "source_size",
            "knots",
            "areas",
            (col("through") - col("source_size")).alias("words_before"),
            (col("source_size") * curriculum.max_repeats).alias("supply"),
            zeroifnull(array_max("areas") / (size("knots") - 1)).alias("weight"),
        )
    )
    uncapped_target = col("weight") * _solve_allocation_rate(
        sources, curriculum.budget_share
    )
    return sources.withColumn(
        "target", least(col("supply").cast("double"), uncapped_target)
    )


def _solve_allocation_rate(sources: DataFrame, budget_share: float) -> float:
    """Solve for the words per unit weight at which the supply-capped targets sum to the budget.

    This is water-filling: sources saturate in order of supply per weight. Each source gives a
    candidate rate by assuming that all earlier sources are saturated. Every candidate is a lower
    bound and one is exact, so the maximum is the solution.
    """
    total_words, total_supply = sources.agg(
        F.sum("source_size"), F.sum(when(col("weight") > 0, col("supply")))
    ).first()
    if not total_supply:
        return 0.0
    active_sources = sources.filter(col("weight") > 0).select(
        "origin", "supply", "weight"
    )
    supply_ratio_order = [(col("supply") / col("weight")).desc(), "origin"]
    running_totals = {"open_supply": "supply", "open_weight": "weight"}
    remaining_budget = budget_share * total_words - (total_supply - col("open_supply"))
    candidates = with_position_by_range(
        active_sources, supply_ratio_order, "place", running=running_totals
    )
    return candidates.agg(F.max(remaining_budget / col("open_weight"))).first()[0]


def _cumulative_areas(knots: Column) -> Column:
    """Integrate a schedule up to each knot using the trapezoidal rule with unit spacing."""

    def integrate_to(knot: Column, idx: Column) -> Column:
        total = aggregate(F.slice(knots, 1, idx + 1), lit(0.0), lambda acc, x: acc + x)
        return total - (knots[0] + knot) / 2

    return transform(knots, integrate_to)


def _inverse_schedule_cdf(fraction: Column) -> Column:
    """Return the time at which a source's integrated schedule reaches ``fraction`` of its total."""
    num_segments = size("knots") - 1
    target_area = fraction * array_max("areas")
    segment = greatest(
        size(F.filter("areas", lambda area: area < target_area)) - 1, lit(0)
    )
    start = get("knots", segment)
    end = get("knots", segment + 1)
    residual = target_area - get("areas", segment)
    # Solve start * x + (end - start) * x * x / 2 = residual, in a form that allows a zero slope.
    weight_at_root = sqrt(
        greatest(start * start + 2 * (end - start) * residual, lit(0.0))
    )
    return try_divide(
        segment + try_divide(2 * residual, start + weight_at_root), num_segments
    )
