"""Exact similarity join for all pairs of texts within an edit distance of two.

Two edits affect at most two of a text's six segments, so two similar texts match on the other four.
Those four form a blocking key, and the remaining two (the ``rest`` column) are compared during the
join. Very large blocks, such as names generated from one template, are instead joined on variants
of ``rest`` with up to two characters deleted, which is about as selective as the distance itself.
Every candidate pair is then verified by Levenshtein distance.

A text has dozens of blocking keys, and very few are shared with another text. The four segments
always include a whole third of the text, so texts are partitioned by their thirds and keys are
generated within each partition. Only the shared keys are shuffled again.
"""

from collections.abc import Iterable
from itertools import combinations
from math import comb

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    count,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    levenshtein,
    lit,
    sequence,
    substr,
    substring,
    xxhash64,
)

from tillhouse.operators.merging import union_all
from tillhouse.operators.sizes import estimate_task_count, choose_partition_count
from tillhouse.operators.skew import skew_join, repartition_evenly, tiled_join
from tillhouse.scratch import materialize

MAX_EDIT_DISTANCE = 2
_SEGMENTS = 6
_LARGE_GROUP_THRESHOLD = 64
# A third that occurs more often than this is a hot key and isn't shuffled to a single task.
_COMMON_THIRD = 10_000
# Partitioning by third is uneven, so tasks are sized for this multiple of the average load.
_HEADROOM = 4


def find_fuzzy_pairs(texts: DataFrame) -> DataFrame:
    """Return ``text_a, text_b, distance`` once per similar pair of distinct ``id, text`` rows."""
    text_count = texts.count()
    keys = _build_candidate_keys(texts, text_count)
    num_tasks = _choose_task_count(
        texts, text_count * comb(_SEGMENTS, MAX_EDIT_DISTANCE)
    )
    index_keys = keys.filter("is_own").selectExpr(
        "key", "id AS other_id", "rest AS other_rest"
    )
    hot_keys = materialize(
        index_keys.groupBy("key").count().filter(col("count") > _LARGE_GROUP_THRESHOLD)
    )

    def exclude_hot_keys(df: DataFrame) -> DataFrame:
        return df.join(hot_keys, "key", "left_anti").repartition(num_tasks, "key")

    # Two texts with the same index key would otherwise match in both directions.
    dedup_filter = (col("id") < col("other_id")) | (col("id") > col("other_id")) & ~col(
        "is_own"
    )
    # Without the hint, Spark estimates the keys as no larger than the texts and broadcasts them.
    candidates = (
        exclude_hot_keys(keys)
        .join(exclude_hot_keys(index_keys).hint("shuffle_hash"), "key")
        .filter(
            dedup_filter & (levenshtein("rest", "other_rest", MAX_EDIT_DISTANCE) >= 0)
        )
    )
    if not hot_keys.isEmpty():
        hot_key_rows = keys.join(hot_keys, "key", "left_semi")
        remainders = hot_key_rows.selectExpr(
            "id", "key AS crowd", "rest AS text"
        ).distinct()
        candidates = union_all(
            candidates, _find_deletion_candidates(materialize(remainders))
        )

    pairs = candidates.select(
        least("id", "other_id").alias("id_a"), greatest("id", "other_id").alias("id_b")
    ).distinct()
    return (
        pairs.join(texts.toDF("id_a", "text_a"), "id_a")
        .join(texts.toDF("id_b", "text_b"), "id_b")
        .select(
            "text_a",
            "text_b",
            levenshtein("text_a", "text_b", MAX_EDIT_DISTANCE).alias("distance"),
        )
        .filter(col("distance") > 0)
    )


def _choose_task_count(source: DataFrame, rows: int) -> int:
    return max(
        choose_partition_count(source), estimate_task_count(source.sparkSession, rows)
    )


def _build_candidate_keys(texts: DataFrame, text_count: int) -> DataFrame:
    """Return the shared segment keys, plus all keys generated from high-frequency thirds."""
    balanced_thirds = _hash_thirds(repartition_evenly(texts, "id"))
    third_counts = balanced_thirds.groupBy("third").count()
    hot_thirds = materialize(
        third_counts.filter(col("count") > _COMMON_THIRD).select("third")
    )
    # A task writing to very many shuffle partitions buffers all its rows in memory until it ends.
    thirds = _hash_thirds(
        texts.repartition(
            _choose_task_count(texts, text_count * len(_unedited_third_positions())),
            "id",
        )
    )
    num_tasks = _choose_task_count(
        texts, text_count * len(_enumerate_alignments()) * _HEADROOM
    )
    if hot_thirds.isEmpty():
        return materialize(_find_shared_keys(thirds, num_tasks))
    return union_all(
        materialize(
            _find_shared_keys(
                skew_join(thirds, hot_thirds, "third", "left_anti"), num_tasks
            )
        ),
        _build_segment_keys(
            skew_join(balanced_thirds, hot_thirds, "third", "left_semi")
        ).drop("third"),
    )


def _find_shared_keys(thirds: DataFrame, num_tasks: int) -> DataFrame:
    """Return repeated keys with at least one ``is_own`` row. Equal keys imply equal thirds."""
    key_window = Window.partitionBy("key", "third")
    is_shared = (count("*").over(key_window) > 1) & bool_or("is_own").over(key_window)
    return (
        _build_segment_keys(thirds.repartition(num_tasks, "third"))
        .withColumn("is_shared", is_shared)
        .filter("is_shared")
        .drop("third", "is_shared")
    )


def _enumerate_alignments() -> list[tuple[int, int, int, int]]:
    """List the possible alignments of a text with a similar text of equal or shorter length.

    ``first`` and ``second`` are the shorter text's edited segments, ``length_diff`` is the
    difference in length, and ``shift`` is the part of that difference due to the first segment.
    """
    shifts_by_length_diff = {0: (0, -1, 1), 1: (0, 1), 2: (1,)}
    return [
        (first, second, length_diff, shift)
        for first, second in combinations(range(_SEGMENTS), 2)
        for length_diff, shifts in shifts_by_length_diff.items()
        # Adjacent segments have no text between them, so all shifts are equivalent.
        for shift in (shifts if second > first + 1 else shifts[:1])
    ]


def _locate_unedited_third(
    first: int, second: int, length_diff: int, shift: int
) -> tuple[int, int, int]:
    """Return the ``segment, length_diff, offset`` at which an alignment's unedited third starts."""
    if first >= 2:
        return 0, length_diff, 0
    if second < 4:
        return 4, length_diff, length_diff
    return 2, length_diff, shift


def _unedited_third_positions() -> list[tuple[int, int, int]]:
    """Return the distinct positions of the unedited third across all alignments."""
    return sorted(
        {_locate_unedited_third(*alignment) for alignment in _enumerate_alignments()}
    )


def _explode_literals(rows: Iterable[tuple[int, ...]], *names: str) -> Column:
    return inline(expr(f"array({', '.join(f'struct{row}' for row in rows)})")).alias(
        *names
    )


def _shorter_length() -> Column:
    return col("length") - col("growth")


def _segment_start(segment: Column) -> Column:
    return floor(segment * _shorter_length() / _SEGMENTS).cast("int")


def _shifted_substring(start: Column, end: Column, offset: Column | int) -> Column:
    return substring("text", start + offset + 1, end - start)


def _hash_thirds(texts: DataFrame) -> DataFrame:
    """Return ``id, text, place, third``, hashing each of the :func:`_unedited_third_positions`."""
    segment = col("segment")
    third = _shifted_substring(
        _segment_start(segment), _segment_start(segment + 2), col("moved")
    )
    indexed_positions = (
        (i, *position) for i, position in enumerate(_unedited_third_positions())
    )
    return (
        texts.withColumn("length", F.length("text"))
        .select(
            "*",
            _explode_literals(indexed_positions, "place", "segment", "growth", "moved"),
        )
        .filter(_shorter_length() >= 0)
        .select("id", "text", "place", F.hash(segment, third).alias("third"))
    )


def _build_segment_keys(thirds: DataFrame) -> DataFrame:
    """Return ``third, id, key, rest, is_own``, hashing the four unedited segments per alignment.

    ``is_own`` marks index keys, which use the text's own segment boundaries. The others are probe
    keys, which use the boundaries of a potential match.
    """
    first, second, length_diff, shift = map(col, ("first", "second", "growth", "shift"))
    length = _shorter_length()
    positions = _unedited_third_positions()
    alignments = (
        (*alignment, positions.index(_locate_unedited_third(*alignment)))
        for alignment in _enumerate_alignments()
    )
    unedited = (
        _shifted_substring(lit(0), _segment_start(first), 0),
        _shifted_substring(_segment_start(first + 1), _segment_start(second), shift),
        _shifted_substring(_segment_start(second + 1), length, length_diff),
    )
    remainder = concat(
        _shifted_substring(_segment_start(first), _segment_start(first + 1) + shift, 0),
        _shifted_substring(
            _segment_start(second) + shift, _segment_start(second + 1) + length_diff, 0
        ),
    )
    return (
        thirds.withColumn("length", F.length("text"))
        .select(
            "*",
            _explode_literals(
                alignments, "first", "second", "growth", "shift", "unedited_place"
            ),
        )
        .filter(col("place") == col("unedited_place"))
        .select(
            "third",
            "id",
            xxhash64(length, first, second, *unedited).alias("key"),
            remainder.alias("rest"),
            ((length_diff == 0) & (shift == 0)).alias("is_own"),
        )
    )


def _deletion_variants(texts: DataFrame, *within: str) -> DataFrame:
    """Return ``key, id``, hashing ``within`` with each variant missing up to two characters."""

    def delete_char(text_col: str, pos_col: str) -> Column:
        return concat(
            substring(text_col, 1, col(pos_col) - 1), substr(text_col, col(pos_col) + 1)
        )

    # Deleting past the end is a no-op, which yields the variants with fewer than two deletions.
    return (
        repartition_evenly(texts, "id")
        .withColumn("first", explode(sequence(lit(1), F.length("text") + 1)))
        .withColumn("shorter", delete_char("text", "first"))
        .withColumn("second", explode(sequence("first", F.length("shorter") + 1)))
        .select(xxhash64(*within, delete_char("shorter", "second")).alias("key"), "id")
    )


def _find_deletion_candidates(texts: DataFrame) -> DataFrame:
    """Return ``id, other_id`` for texts in one block (``crowd``) that share a deletion variant."""
    length = F.length("text").cast("bigint")
    key_window = Window.partitionBy("key")
    variant_count = texts.agg(F.sum((length + 1) * (length + 2))).first()[0] // 2
    shared_variants = materialize(
        _deletion_variants(texts, "crowd")
        .repartition(_choose_task_count(texts, variant_count), "key")
        .withColumn(
            "is_shared", F.min("id").over(key_window) < F.max("id").over(key_window)
        )
        .filter("is_shared")
        .select("key", "id")
        .distinct()
    )
    pairs = tiled_join(
        shared_variants, shared_variants.withColumnRenamed("id", "other_id"), "key"
    )
    return pairs.filter(col("id") < col("other_id")).select("id", "other_id")


def fuzzy_match_words(queries: DataFrame, known: DataFrame) -> DataFrame:
    """Fuzzy-join two single-column DataFrames of distinct words into ``typed, known, distance``."""

    def build_variants(
        words: DataFrame, other_words: DataFrame, output_col: str
    ) -> DataFrame:
        # The variant count is quadratic in text length, so skip texts that are too long to match.
        length = F.length(other_words.columns[0])
        allowed_lengths = explode(
            sequence(length - MAX_EDIT_DISTANCE, length + MAX_EDIT_DISTANCE)
        ).alias("length")
        texts = words.toDF("text").withColumns(
            {"id": col("text"), "length": F.length("text")}
        )
        eligible = texts.join(
            other_words.select(allowed_lengths).distinct(), "length", "left_semi"
        )
        return materialize(_deletion_variants(eligible).distinct()).toDF(
            "key", output_col
        )

    return (
        tiled_join(
            build_variants(queries, known, "typed"),
            build_variants(known, queries, "known"),
            "key",
        )
        .select(
            "typed",
            "known",
            levenshtein("typed", "known", MAX_EDIT_DISTANCE).alias("distance"),
        )
        .filter(col("distance") >= 0)
        .distinct()
    )
