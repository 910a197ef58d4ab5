"""Rule-based cleaning: text quality metrics and per-host boilerplate removal.

Boilerplate such as menus, footers and notices is detected as lines shared by many distinct
documents from one host. These lines are removed, and mostly boilerplate documents are rejected.
"""

from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    col,
    collect_list,
    count,
    greatest,
    lit,
    lower,
    posexplode,
    regexp_replace,
    sequence,
    size,
    split,
    transform,
    trim,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.llm.corpus import (
    DOCUMENT_KEY_COLUMN,
    document_key,
    make_arrow_udf,
    sanitized_text,
    word_count,
)
from tillhouse.operators.skew import skew_join
from tillhouse.scratch import materialize

QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_SYMBOLS = b"#*$%&|<>"
_WINDOW_WORDS = 5


@dataclass(frozen=True)
class QualityThresholds:
    """A line is removed if it occurs in more than ``line_documents`` distinct texts of its host."""

    min_words: int = 10
    max_repeated_percent: int = 20
    line_documents: int = 4
    min_remaining_share: float = 0.3


def measure(text: bytes) -> tuple[int, int, int, int, int]:
    """Compute the :data:`QUALITY_METRICS` for UTF-8 encoded text.

    The metrics count words, characters in words, the symbols ``#*$%&|<>``, non-blank lines that
    duplicate an earlier line, and words covered by a repeated 5-gram.
    """
    text = bytes(text)
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(b"".join(words).decode()),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        count_repeated_words(words),
    )


def count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by any 5-gram that occurs more than once."""
    ngrams = list(zip(*(words[start:] for start in range(_WINDOW_WORDS))))
    counts = Counter(ngrams)
    if len(counts) == len(ngrams):
        return 0
    starts = np.flatnonzero(np.fromiter(map(counts.get, ngrams), int, len(ngrams)) > 1)
    return int(np.diff(starts).clip(max=_WINDOW_WORDS).sum()) + _WINDOW_WORDS


def apply_quality_rules(
    docs: DataFrame,
    host_column: str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return ``doc_id``, the :data:`QUALITY_METRICS` and the rule results for every row.

    ``base_failed`` flags short or repetitive texts, including null and empty ones. ``clean_text``
    has the host's boilerplate removed, as counted by ``n_removed_lines`` and ``n_removed_words``.
    ``kept`` is true unless the document failed the base rules or too few words remain.

    Exact duplicates and repeated rows count as one document, so duplicating a text doesn't turn it
    into boilerplate. Rows with a null ``host_column`` are treated as a single host.
    """
    text = sanitized_text()
    # xxhash64 skips nulls, so include a null flag to distinguish a null host from an empty one.
    host_hash = xxhash64(col(host_column).isNull(), col(host_column).cast("string"))
    texts = docs.select(
        document_key(host_hash, text), host_hash.alias("site"), text.alias("text")
    )
    metrics_udf = make_arrow_udf(
        measure, ", ".join(f"{name} long" for name in QUALITY_METRICS)
    )
    with_metrics = texts.select(
        DOCUMENT_KEY_COLUMN,
        "text",
        metrics_udf(col("text").cast("binary")).alias("measures"),
    )

    n_words = col("measures.n_words")
    n_removed_words = zeroifnull("removed_words")
    is_repetitive = (
        100 * col("measures.n_repeat_words") > thresholds.max_repeated_percent * n_words
    )
    base_failed = (n_words < thresholds.min_words) | is_repetitive
    min_remaining_words = greatest(
        lit(thresholds.min_words), thresholds.min_remaining_share * n_words
    )
    return with_metrics.join(
        _find_boilerplate_lines(texts, thresholds), DOCUMENT_KEY_COLUMN, "left"
    ).select(
        f"{DOCUMENT_KEY_COLUMN}.doc_id",
        "measures.*",
        base_failed.alias("base_failed"),
        (~base_failed & (n_words - n_removed_words >= min_remaining_words)).alias(
            "kept"
        ),
        zeroifnull(array_size("positions")).cast("long").alias("n_removed_lines"),
        n_removed_words.alias("n_removed_words"),
        _remove_lines(col("text"), col("positions")).alias("clean_text"),
    )


def _normalize_line(line: Column) -> Column:
    """Lowercase a line, normalize its whitespace and replace each run of digits with 0."""
    collapsed = regexp_replace(lower(line), r"\s\s+|[\x09-\x0D]", " ")
    return trim(regexp_replace(collapsed, "[0-9]+", "0"))


def _find_boilerplate_lines(
    texts: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    """Return the line ``positions`` and ``removed_words`` for each document with boilerplate."""
    exploded = texts.select(
        DOCUMENT_KEY_COLUMN,
        "site",
        posexplode(split("text", "\n")).alias("position", "raw"),
    )
    lines = materialize(
        exploded.filter(col("raw").rlike(r"\S")).select(
            DOCUMENT_KEY_COLUMN,
            "site",
            "position",
            xxhash64(_normalize_line(col("raw"))).alias("line"),
            word_count(col("raw")).alias("words"),
        )
    )
    distinct_lines = lines.select(
        "site", "line", f"{DOCUMENT_KEY_COLUMN}.content"
    ).distinct()
    doc_frequencies = distinct_lines.groupBy("site", "line").agg(
        count("*").alias("texts")
    )
    boilerplate = doc_frequencies.filter(col("texts") > thresholds.line_documents)
    return (
        skew_join(
            lines, materialize(boilerplate.select("site", "line")), ["site", "line"]
        )
        .select(DOCUMENT_KEY_COLUMN, "position", "words")
        .distinct()
        .groupBy(DOCUMENT_KEY_COLUMN)
        .agg(
            collect_list("position").alias("positions"),
            F.sum("words").alias("removed_words"),
        )
    )


def _remove_lines(text: Column, positions: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_positions = array_except(sequence(lit(0), size(lines) - 1), positions)
        return array_join(transform(remaining_positions, lambda i: lines[i]), "\n")

    # Bind the split result to a lambda argument so the text is split once, not once per line.
    cleaned = transform(array(split(text, "\n")), join_remaining_lines)[0]
    return when(positions.isNull(), text).otherwise(cleaned)
