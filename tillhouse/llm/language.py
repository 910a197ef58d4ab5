"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of hashed character n-grams and assigned
the language of the centroid with the highest cosine similarity. It is rejected if that similarity
is much lower than for labelled texts of the same language and similar length.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, create_map, lit

from tillhouse.llm.corpus import hash_uniform, make_arrow_udf, sanitized_text
from tillhouse.operators.ordering import top_per_group

UNDETERMINED = "und"
# Each centroid takes 256 KiB, so this bounds the size of the model sent to every task.
MAX_LANGUAGES = 256

_MAX_NGRAM_LENGTH = 4
_NUM_BUCKETS = 1 << 16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# A text's length class is the bit length of its n-gram count.
_NUM_LENGTH_CLASSES = 40
_TEXTS_PER_CENTROID = 25
_MAX_KMEANS_ITERATIONS = 25
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, rejected boolean, length_class int"
)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier with IDF weights, centroids and rejection thresholds.

    ``owners`` lists the language of each column of ``centroids``. ``least_cosines`` maps each
    language to its minimum cosine similarity per length class.
    """

    idf: np.ndarray
    centroids: np.ndarray
    owners: list[str]
    least_cosines: dict[str, np.ndarray]

    def predict(self, text: Column) -> Column:
        """Return a struct with ``lang_pred``, its cosine ``score`` and a ``rejected`` flag.

        Text that is null or has no letters is labelled ``und``, scores 0 and is rejected. Ties go
        to the language that sorts first. A model with no languages labels every text ``und`` and
        rejects only those without letters.
        """
        return make_arrow_udf(self._classify, _PREDICTION_SCHEMA)(text)

    def _classify(self, text: str | None) -> tuple[str, float, bool, int]:
        buckets, counts = _count_ngrams(text or "")
        length_class = int(counts.sum()).bit_length()
        if not len(buckets) or not self.owners:
            return UNDETERMINED, 0.0, not len(buckets), length_class
        cosines = _normalized_tfidf(self.idf, buckets, counts) @ self.centroids.take(
            buckets, axis=0
        )
        language = self.owners[cosines.argmax()]
        score = min(1.0, round(float(cosines.max()), 5))
        thresholds = self.least_cosines.get(language)
        rejected = thresholds is not None and bool(score < thresholds[length_class])
        return language, score, rejected, length_class


def fit_language_model(
    labelled_docs: DataFrame,
    centroids_per_language: int = 4,
    texts_per_language: int = 1000,
    min_similarity_ratio: float = 0.5,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, ignoring rows with no language or no letters.

    IDF weights and rejection thresholds use all remaining rows. Centroids are fitted by spherical
    k-means on a hash-based sample of up to ``texts_per_language`` rows per language. A text is
    rejected if its cosine similarity is both below ``min_similarity_ratio`` times the mean and
    more than three standard deviations below the mean.
    """
    train_df = labelled_docs.select(
        col("lang").cast("string"),
        sanitized_text().alias("text"),
        hash_uniform("doc_id", sanitized_text()),
    ).filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    lang_counts = dict(train_df.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")
    if not lang_counts:
        return LanguageModel(np.empty(0), np.empty(0), [], {})

    doc_freqs = _document_frequencies(train_df)
    idf = (np.log((1 + sum(lang_counts.values())) / (1 + doc_freqs)) + 1).astype(
        np.float32
    )
    # Pre-sample so that the exact top-N step only sorts about twice the target sample size.
    count_map = create_map(
        *(lit(value) for entry in lang_counts.items() for value in entry)
    )
    candidates = train_df.filter(
        col("draw") * count_map[col("lang")] <= 2 * texts_per_language
    )
    vectorize = make_arrow_udf(
        partial(_packed_vector, idf), "buckets binary, weights binary"
    )
    vectors = candidates.select("lang", "draw", vectorize(col("text")).alias("vector"))
    sample = top_per_group(vectors, ["lang"], ["draw"], texts_per_language)

    def fit_centroids(group: pa.Table) -> pa.Table:
        lang_centroids = _spherical_k_means(
            group.sort_by("draw")["vector"], centroids_per_language
        )
        language = group["lang"][0].as_py()
        return pa.table({"lang": [language], "centroids": [lang_centroids.tobytes()]})

    centroids_df = sample.groupBy("lang").applyInArrow(
        fit_centroids, "lang string, centroids binary"
    )
    centroid_labels, centroids = [], []
    for language, packed in sorted(centroids_df.collect()):
        centroids.append(np.frombuffer(packed, np.float32).reshape(-1, _NUM_BUCKETS))
        centroid_labels += [language] * len(centroids[-1])
    model = LanguageModel(idf, np.vstack(centroids).T.copy(), centroid_labels, {})
    return replace(
        model,
        least_cosines=_fit_rejection_thresholds(model, train_df, min_similarity_ratio),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id, lang_pred, score, rejected`` per row; see :meth:`LanguageModel.predict`."""
    predictions = docs.select("doc_id", model.predict(sanitized_text()).alias("found"))
    return predictions.select(
        "doc_id", "found.lang_pred", "found.score", "found.rejected"
    )


def drop_unidentified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Filter out the rows that the model rejects, preserving all columns."""
    return docs.filter(~model.predict(sanitized_text())["rejected"])


def _count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return hash buckets and counts of 2- to 4-grams, collapsing non-letter runs to one space."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    is_letter = np.strings.isalpha(codes.view("<U1"))
    codes = np.where(is_letter, codes, ord(" "))[
        is_letter | np.append(True, is_letter[:-1])
    ]
    hashes = codes * _HASH_MULTIPLIER
    ngram_buckets = []
    for offset in range(1, _MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] + codes[offset:]) * _HASH_MULTIPLIER
        ngram_buckets.append(hashes >> 16)
    return np.unique(np.concatenate(ngram_buckets), return_counts=True)


def _normalized_tfidf(
    idf: np.ndarray, buckets: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    weights = (1 + np.log(counts, dtype=np.float32)) * idf.take(buckets)
    return weights / np.linalg.norm(weights)


def _packed_vector(idf: np.ndarray, text: str) -> tuple[bytes, bytes]:
    buckets, counts = _count_ngrams(text)
    return (
        buckets.astype(np.uint16).tobytes(),
        _normalized_tfidf(idf, buckets, counts).tobytes(),
    )


def _document_frequencies(docs: DataFrame) -> np.ndarray:
    """Compute each bucket's document frequency, pre-aggregating within each partition."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(_NUM_BUCKETS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                doc_counts[_count_ngrams(text.as_py())[0]] += 1
        buckets = np.flatnonzero(doc_counts)
        yield pa.record_batch({"bucket": buckets, "texts": doc_counts[buckets]})

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "bucket long, texts long"
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("texts").alias("texts")).toArrow()
    )
    return np.bincount(totals["bucket"], totals["texts"], _NUM_BUCKETS)


def _spherical_k_means(
    packed_vectors: pa.ChunkedArray, max_clusters: int
) -> np.ndarray:
    """Fit up to ``max_clusters`` unit-norm centroids, starting from a round-robin assignment."""
    vectors = [
        (
            np.frombuffer(vector["buckets"], np.uint16),
            np.frombuffer(vector["weights"], np.float32),
        )
        for vector in packed_vectors.to_pylist()
    ]
    num_clusters = max(1, min(max_clusters, len(vectors) // _TEXTS_PER_CENTROID))
    assignments = [i % num_clusters for i in range(len(vectors))]
    for _ in range(_MAX_KMEANS_ITERATIONS):
        sums = np.zeros((num_clusters, _NUM_BUCKETS), np.float32)
        for cluster, (buckets, weights) in zip(assignments, vectors):
            sums[cluster][buckets] += weights
        squared_norms = (sums**2).sum(axis=1)
        dot_products = np.array(
            [sums.take(buckets, axis=1) @ weights for buckets, weights in vectors]
        )
        # Use leave-one-out similarity for a vector's own cluster, or it would never be reassigned.
        membership = np.eye(num_clusters)[assignments]
        norms = np.sqrt(
            (squared_norms - membership * (2 * dot_products - 1)).clip(min=1)
        )
        new_assignments = ((dot_products - membership) / norms).argmax(axis=1).tolist()
        if new_assignments == assignments:
            break
        assignments = new_assignments
    return sums[squared_norms > 0] / np.sqrt(squared_norms[squared_norms > 0, None])


def _fit_rejection_thresholds(
    model: LanguageModel, train_df: DataFrame, min_similarity_ratio: float
) -> dict[str, np.ndarray]:
    """Fit rejection thresholds from the cosine similarities of all correctly classified rows."""
    # Use decimals so that the sums don't depend on row order.
    score = col("found.score").cast("decimal(6,5)")
    score_stats = (
        train_df.select("lang", model.predict(col("text")).alias("found"))
        .groupBy("lang", "found.lang_pred", "found.length_class")
        .agg(avg(score).alias("mean"), avg(score * score).alias("square"))
        .collect()
    )
    thresholds = {}
    for language in set(model.owners):
        lang_stats = sorted(
            row[2:] for row in score_stats if row.lang == row.lang_pred == language
        )
        if lang_stats:
            classes, means, mean_squares = np.array(lang_stats, float).T
            stddevs = np.sqrt((mean_squares - means**2).clip(min=0))
            cutoffs = np.minimum(min_similarity_ratio * means, means - 3 * stddevs)
            all_classes = np.arange(_NUM_LENGTH_CLASSES)
            # Below the shortest observed length class, similarity scales with sqrt(length).
            scale = 2 ** (np.minimum(all_classes - classes[0], 0) / 2)
            thresholds[language] = (
                np.interp(all_classes, classes, cutoffs.clip(min=means / 4)) * scale
            )
    return thresholds
