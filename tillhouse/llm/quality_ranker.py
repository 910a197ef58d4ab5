"""A Bradley-Terry document quality model trained on pairwise preferences.

A document's strength is a weighted sum of its text features. The probability that it is preferred
over another is the sigmoid of their strength difference. Strengths are only relative, so the
decision threshold is a quantile of the strengths across the corpus.
"""

import math
from collections import Counter
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    exp,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
    zip_with,
)

from tillhouse.llm.corpus import make_arrow_udf, sanitized_text
from tillhouse.scratch import materialize

# Strengths are quantized to this many steps per unit and clamped to the limit. This bounds the
# size of the histogram used to compute exact quantiles.
_STEPS, _LIMIT = 1000, 100.0
_L2_PENALTY = 1e-5
_NEWTON_STEPS = 50
_PUNCTUATION = ".,;:!?'\"()-"


class TextFeatures(NamedTuple):
    """Model inputs: a blank flag, two log-scaled sizes, and character, word and line ratios."""

    blank: float = 1.0
    log_words: float = 0.0
    log_word_length: float = 0.0
    letters: float = 0.0
    capitals: float = 0.0
    digits: float = 0.0
    punctuation: float = 0.0
    plain_words: float = 0.0
    short_words: float = 0.0
    capitalized_words: float = 0.0
    distinct_words: float = 0.0
    commonest_word: float = 0.0
    distinct_word_pairs: float = 0.0
    distinct_lines: float = 0.0
    finished_lines: float = 0.0


def text_features(text: str) -> TextFeatures:
    """Compute vocabulary-free features of the full text, for any whitespace-delimited script."""
    words = text.split()
    if not words:
        return TextFeatures()
    non_whitespace = "".join(words)
    characters = np.frombuffer(non_whitespace.encode("utf-32-le"), "<U1")
    lines = [stripped for line in text.split("\n") if (stripped := line.strip())]
    word_counts = Counter(words)
    alpha_words = list(filter(str.isalpha, words))
    return TextFeatures(
        blank=0.0,
        log_words=math.log(len(words)),
        log_word_length=math.log(len(non_whitespace) / len(words)),
        letters=np.count_nonzero(np.strings.isalpha(characters)) / len(non_whitespace),
        capitals=np.count_nonzero(np.strings.isupper(characters)) / len(non_whitespace),
        digits=np.count_nonzero(np.strings.isdigit(characters)) / len(non_whitespace),
        punctuation=sum(map(non_whitespace.count, _PUNCTUATION)) / len(non_whitespace),
        plain_words=len(alpha_words) / len(words),
        short_words=sum(len(word) <= 3 for word in alpha_words) / len(words),
        capitalized_words=sum(map(str.istitle, words)) / len(words),
        distinct_words=len(word_counts) / len(words),
        commonest_word=(max(word_counts.values()) - 1) / len(words),
        distinct_word_pairs=(len(set(pairwise(words))) + 1) / len(words),
        distinct_lines=len(set(lines)) / len(lines),
        finished_lines=sum(line.endswith((".", "?")) for line in lines) / len(lines),
    )


def extract_features(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, features``, materialized so that each text is read only once."""
    features_udf = make_arrow_udf(text_features, "array<double>")
    return materialize(
        docs.select("doc_id", features_udf(sanitized_text()).alias("features"))
    )


def preferences_from_labels(
    labels: DataFrame, examples_per_label: int = 10_000, pairs_per_example: int = 4
) -> DataFrame:
    """Build ``winner, loser`` pairs from unique ``doc_id`` rows with a boolean ``good`` label.

    Up to ``examples_per_label`` documents per class are sampled by hash, and each is paired with
    ``pairs_per_example`` from the other class. The result is empty if either class is missing.
    """
    sample_order = [xxhash64("doc_id"), "doc_id"]
    positives, negatives = (
        labels.filter(col("good") == label)
        .orderBy(*sample_order)
        .limit(examples_per_label)
        for label in (True, False)
    )
    index_in_class = (
        row_number().over(Window.partitionBy("good").orderBy(*sample_order)) - 1
    )
    indexed = materialize(
        positives.union(negatives).select(
            "doc_id", "good", index_in_class.alias("seat")
        )
    )
    class_counts = dict(indexed.groupBy("good").count().collect())
    other_class_count = when(col("good"), class_counts.get(False, 1)).otherwise(
        class_counts.get(True, 1)
    )
    pairings = indexed.withColumn(
        "turn", explode(sequence(lit(1), lit(pairs_per_example)))
    ).select(
        col("doc_id").alias("challenger"),
        (~col("good")).alias("good"),
        pmod(xxhash64("doc_id", "turn"), other_class_count).alias("seat"),
    )
    return pairings.join(indexed, ["good", "seat"]).select(
        when(col("good"), col("doc_id")).otherwise(col("challenger")).alias("winner"),
        when(col("good"), col("challenger")).otherwise(col("doc_id")).alias("loser"),
    )


def fit_ranking_weights(
    doc_features: DataFrame, preferences: DataFrame, max_pairs: int = 100_000
) -> np.ndarray:
    """Fit weights that minimize logistic loss on ``winner`` minus ``loser`` feature differences.

    At most ``max_pairs`` distinct pairs are sampled by hash. Pairs that reference a missing
    document are ignored. If there are no pairs, all weights are 0.
    """
    pairs = preferences.select("winner", "loser").distinct()
    pairs = pairs.orderBy(xxhash64("winner", "loser"), "winner", "loser").limit(
        max_pairs
    )
    features = doc_features.groupBy("doc_id").agg(F.max("features"))
    for side in ("winner", "loser"):
        pairs = pairs.join(features.toDF(side, f"of_{side}"), side)
    difference = zip_with("of_winner", "of_loser", lambda winner, loser: winner - loser)
    pair_table = pairs.select(
        "winner", "loser", difference.alias("difference")
    ).toArrow()
    differences = pair_table.sort_by([("winner", "ascending"), ("loser", "ascending")])[
        "difference"
    ]
    return _minimize_logistic_loss(
        pc.list_flatten(differences).to_numpy().reshape(-1, len(TextFeatures._fields))
    )


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    reject_fraction: float | None = None,
    examples_per_label: int = 10_000,
) -> DataFrame:
    """Train on ``doc_id, quality`` (0 or 1) and return ``doc_id, score, predicted`` for every row.

    The decision threshold is the ``reject_fraction`` quantile of all document strengths. This
    defaults to the fraction expected to rank below the labelled document at the class boundary.
    The score is the probability of being preferred over a document at the threshold.
    ``predicted`` is 1 for scores of at least 0.5, so ties pass.

    Null and blank texts are also scored. Null labels and labels for missing documents are ignored,
    and duplicate labels resolve to the minimum. If either class is missing, every score is 0.5.
    ``examples_per_label`` caps the number of training documents per class.
    """
    doc_features = extract_features(docs)
    doc_labels = (
        labels.groupBy("doc_id").agg((F.min("quality") > 0).alias("good")).dropna()
    )
    doc_labels = materialize(doc_labels.join(doc_features, "doc_id", "left_semi"))
    weights = fit_ranking_weights(
        doc_features, preferences_from_labels(doc_labels, examples_per_label)
    )

    doc_strengths = predict_strengths(doc_features, weights)
    strengths, counts = _histogram(doc_strengths)
    if reject_fraction is None:
        labelled = doc_strengths.join(doc_labels, "doc_id")
        negative_fraction = (
            labelled.agg(avg((~col("good")).cast("int"))).first()[0] or 0.0
        )
        class_boundary = _quantile(*_histogram(labelled), negative_fraction)
        reject_fraction = (
            counts @ _sigmoid(class_boundary - strengths) / max(1, counts.sum())
        )
    score = 1 / (
        1 + exp(_quantile(strengths, counts, reject_fraction) - col("strength"))
    )
    predicted = (score >= 0.5).cast("int")
    return doc_strengths.select(
        "doc_id", score.alias("score"), predicted.alias("predicted")
    )


def predict_strengths(doc_features: DataFrame, weights: np.ndarray) -> DataFrame:
    """Return ``doc_id, strength``, where strength is the quantized weighted sum of the features."""
    terms = (col("features")[i] * weight for i, weight in enumerate(weights.tolist()))
    return doc_features.select(
        "doc_id", _quantize_strength(sum(terms)).alias("strength")
    )


def _quantize_strength(strength: Column) -> Column:
    return (
        F.round(least(greatest(strength, lit(-_LIMIT)), lit(_LIMIT)) * _STEPS) / _STEPS
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _minimize_logistic_loss(differences: np.ndarray) -> np.ndarray:
    """Run Newton's method on scaled differences, with L2 regularization to keep weights finite."""
    n_pairs, n_features = differences.shape
    weights = np.zeros(n_features)
    if not n_pairs:
        return weights
    scales = np.sqrt((differences**2).mean(axis=0)).clip(min=0.05)
    scaled = differences / scales
    for _ in range(_NEWTON_STEPS):
        error_prob = _sigmoid(-scaled @ weights)
        gradient = scaled.T @ error_prob / n_pairs - _L2_PENALTY * weights
        hessian = (
            scaled.T * (error_prob * (1 - error_prob))
        ) @ scaled / n_pairs + _L2_PENALTY * np.eye(n_features)
        weights += np.linalg.solve(hessian, gradient)
        if np.abs(gradient).max() < 1e-10:
            break
    return weights / scales


def _histogram(doc_strengths: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    bins = doc_strengths.groupBy("strength").count().toArrow().sort_by("strength")
    return bins["strength"].to_numpy(), bins["count"].to_numpy()


def _quantile(strengths: np.ndarray, counts: np.ndarray, fraction: float) -> float:
    """Return a histogram's ``fraction`` quantile using midpoint interpolation, or 0 if empty."""
    if not len(counts):
        return 0.0
    cumulative_counts = np.cumsum(counts)
    rank = round(fraction * cumulative_counts[-1])
    bin_indices = np.searchsorted(
        cumulative_counts, np.clip([rank, rank + 1], 1, cumulative_counts[-1])
    )
    return float(strengths[bin_indices].mean())
