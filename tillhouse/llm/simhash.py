"""SimHash near-duplicate detection using a meet-in-the-middle search over Hamming balls.

Two fingerprints within Hamming distance d share a bit-flipped variant within ceil(d / 2) of both.
Partitioning by variant therefore finds every connection, and each fingerprint is compared only
with the few that share one of its variants.
"""

from functools import partial
from itertools import batched, combinations, repeat

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, explode, first, greatest, least, lit
from xxhash import xxh64_intdigest

from tillhouse.llm.corpus import (
    DOCUMENT_KEY_COLUMN,
    document_key,
    fetch_documents,
    skew_join_groups,
    make_arrow_udf,
    sanitized_text,
)
from tillhouse.operators.components import connected_components
from tillhouse.scratch import materialize

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 16


def fingerprint_of(text: bytes, shingle_words: int) -> int:
    """Compute a signed 64-bit SimHash from the bits set in over half of the shingles' XXH64 hashes.

    Only ASCII letters are lowercased. A text shorter than ``shingle_words`` is a single shingle,
    and a text with no words returns 0.
    """
    words = bytes(text).lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[start:] for start in range(shingle_size))))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for hashes in batched(
        map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), _SHINGLE_BATCH_SIZE
    ):
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.int32)
        n_shingles += len(hashes)
    return int(np.packbits(2 * bit_counts > n_shingles).view("<i8")[0])


def find_fingerprint_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges ``a, b`` that connect all distinct fingerprints within ``max_distance`` bits.

    Fingerprints that share a variant are paired only with the one nearest to it. This preserves
    connectivity: if the distances of two fingerprints to the variant sum to at most
    ``max_distance``, both are also within ``max_distance`` of the nearest one. The number of
    fingerprints per variant is bounded by the size of a Hamming ball, 65 for ``max_distance=2``.
    """
    radius = (max_distance + 1) // 2
    flips = [
        bits for count in range(radius + 1) for bits in combinations(range(64), count)
    ]
    masks = np.array([sum(1 << bit for bit in bits) for bits in flips], np.uint64).view(
        np.int64
    )
    variants = fingerprints.select(
        "fingerprint", explode(lit(masks)).alias("mask")
    ).select(col("fingerprint").bitwiseXOR(col("mask")).alias("variant"), "mask")
    fingerprint = col("variant").bitwiseXOR(col("mask"))
    distance_window = Window.partitionBy("variant").orderBy(
        bit_count("mask"), fingerprint
    )
    nearest = first(fingerprint).over(
        distance_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        variants.select(fingerprint.alias("own"), nearest.alias("nearest"))
        .filter(col("own") != col("nearest"))
        .select(
            least("own", "nearest").alias("a"), greatest("own", "nearest").alias("b")
        )
        .distinct()
        .filter(bit_count(col("a").bitwiseXOR(col("b"))) <= max_distance)
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id``, identifying each group by its minimum id.

    Null, empty and blank texts have fingerprint 0 and so form one group. Duplicate input rows are
    preserved. ``component_id`` is null only if every id in the group is null.
    """
    grouped = _with_canonical_keys(docs, shingle_words, max_distance)
    return grouped.select(
        f"{DOCUMENT_KEY_COLUMN}.doc_id",
        "fingerprint",
        col("leader.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Deduplicate each group to a single row with the minimum id, preserving all columns."""
    grouped = _with_canonical_keys(docs, shingle_words, max_distance)
    canonical_keys = (
        grouped.filter(col(DOCUMENT_KEY_COLUMN) == col("leader"))
        .select(DOCUMENT_KEY_COLUMN)
        .distinct()
    )
    return fetch_documents(canonical_keys, docs, document_key(sanitized_text())).select(
        "document.*"
    )


def _with_canonical_keys(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key and ``fingerprint``, with its group's minimum key as ``leader``."""
    fingerprint_udf = make_arrow_udf(
        partial(fingerprint_of, shingle_words=shingle_words), "long"
    )
    text = sanitized_text()
    doc_fingerprints = materialize(
        docs.select(
            document_key(text),
            fingerprint_udf(text.cast("binary")).alias("fingerprint"),
        )
    )
    # Collapse all rows with the same fingerprint into a single graph node.
    nodes = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min(DOCUMENT_KEY_COLUMN).alias("first"), F.count("*").alias("rows")
        )
    )
    components = connected_components(find_fingerprint_edges(nodes, max_distance))
    node_components = materialize(
        nodes.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
    )
    connected_nodes = node_components.filter(col("component").isNotNull())
    component_keys = materialize(
        connected_nodes.groupBy("component").agg(
            F.min("first").alias("leader"), F.count("*").alias("nodes")
        )
    )
    isolated_nodes = node_components.filter(col("component").isNull()).withColumn(
        "leader", col("first")
    )
    canonical_keys = skew_join_groups(
        connected_nodes, component_keys, "component", "nodes"
    ).unionByName(isolated_nodes)
    canonical_keys = materialize(canonical_keys.select("fingerprint", "leader", "rows"))
    return skew_join_groups(doc_fingerprints, canonical_keys, "fingerprint", "rows")
