"""Exact top-k inner product search using no-random-access (NRA) aggregation of sorted lists.

See Fagin, Lotem and Naor, "Optimal aggregation algorithms for middleware". Queries and candidates
are hash-partitioned into blocks. Each pair of blocks is searched by one task, and Spark merges the
partial results, so neither task size nor broadcast size grows with the table.
"""

import math
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from tillhouse.operators.ordering import top_per_group
from tillhouse.scratch import materialize

# The stopping condition is checked after scanning each of these fractions of the sorted lists.
_STOP_CHECK_FRACTIONS = (1 / 64, 1 / 8, 1 / 2, 7 / 8, 63 / 64, 1)
_QUERY_BATCH_SIZE = 128
_INT64_INFO = np.iinfo(np.int64)


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id, vector``, quantizing each ``embedding`` component to ``floor(scale * x)``.

    Null vectors and vectors with a null or non-finite component are dropped.
    """
    components = col("embedding").cast("array<double>")
    is_finite = forall(components, lambda x: F.abs(x) < math.inf)
    vector = transform(components, lambda x: floor(x * scale))
    return embeddings.filter(is_finite).select("vec_id", vector.alias("vector"))


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int, block_rows: int = 4096
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id, rank, vec_id, score``, excluding self-matches.

    Both inputs need ``vec_id`` and an integer ``vector``. Ties go to the smaller id. Rows with a
    null id or vector are dropped, and each input is deduplicated by id, keeping the maximum vector.
    Shorter vectors are zero-padded, and scores are clamped to the int64 range.
    ``block_rows`` controls task size and doesn't affect the result.
    """
    queries, candidates = _deduplicate_vectors(queries), _deduplicate_vectors(
        candidates
    )
    n_query_blocks, n_candidate_blocks = (
        max(1, math.ceil(df.count() / block_rows)) for df in (queries, candidates)
    )

    def hash_to_block(n_blocks: int) -> Column:
        return pmod(xxhash64("vec_id"), lit(n_blocks)).cast("int")

    def explode_blocks(n_blocks: int) -> Column:
        return explode(sequence(lit(0), lit(n_blocks - 1)))

    def group_by_block_pair(
        df: DataFrame, query_block_id: Column, candidate_block_id: Column
    ):
        with_blocks = df.select(
            "vec_id",
            "vector",
            query_block_id.alias("across"),
            candidate_block_id.alias("down"),
        )
        n_partitions = min(
            4 * n_query_blocks * n_candidate_blocks,
            64 * df.sparkSession.sparkContext.defaultParallelism,
        )
        return with_blocks.repartition(n_partitions, "across", "down").groupBy(
            "across", "down"
        )

    def search(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        # Fetch one extra candidate, since the results may include the query itself.
        return _search_block(query_block, candidate_block, k + 1)

    block_results = (
        group_by_block_pair(
            queries, hash_to_block(n_query_blocks), explode_blocks(n_candidate_blocks)
        )
        .cogroup(
            group_by_block_pair(
                candidates,
                explode_blocks(n_query_blocks),
                hash_to_block(n_candidate_blocks),
            )
        )
        .applyInArrow(search, "query_id long, vec_id long, score long")
        .filter(col("query_id") != col("vec_id"))
    )
    ranked = top_per_group(block_results, ["query_id"], [desc("score"), "vec_id"], k)
    return ranked.select("query_id", col("position").alias("rank"), "vec_id", "score")


def threshold_top_k(
    queries: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of each query's top ``k`` candidates and the scan depth it needed.

    Each dimension has a descending list, for positive query components, and an ascending list, for
    negative ones. An unseen entry lies between the last value scanned and the list's final value,
    which bounds every score. A query stops when no upper bound outside its top ``k`` reaches the
    k-th largest lower bound. Ties go to the earlier row.
    """
    n_candidates = len(candidates)
    # Scale the scores to leave room for a per-row tie-breaker that makes every score unique.
    weights = np.maximum(np.hstack([queries, -queries]), 0) * n_candidates
    tie_breaker = np.arange(n_candidates)[::-1].astype(candidates.dtype)
    entries = np.hstack([candidates, -candidates])
    sorted_indices = np.argsort(-entries, axis=0)
    sorted_values = np.take_along_axis(entries, sorted_indices, axis=0)

    min_values = np.tile(sorted_values[-1], (n_candidates, 1))
    seen = np.zeros(entries.shape, bool)
    top_indices = np.zeros((len(queries), k), int)
    depths = np.zeros(len(queries), int)
    for start, depth in pairwise(
        sorted(
            {
                0,
                *(
                    math.ceil(fraction * n_candidates)
                    for fraction in _STOP_CHECK_FRACTIONS
                ),
            }
        )
    ):
        active_queries = np.flatnonzero(depths == 0)
        if not len(active_queries):
            break
        np.put_along_axis(
            min_values, sorted_indices[start:depth], sorted_values[start:depth], axis=0
        )
        np.put_along_axis(seen, sorted_indices[start:depth], True, axis=0)
        max_values = np.where(seen, min_values, sorted_values[depth - 1])
        for batch in np.array_split(
            active_queries, math.ceil(len(active_queries) / _QUERY_BATCH_SIZE)
        ):
            lower = weights[batch] @ min_values.T + tie_breaker
            upper = weights[batch] @ max_values.T + tie_breaker
            threshold = np.partition(lower, -k, axis=1)[:, [-k]]
            converged = (upper >= threshold).sum(axis=1) == k
            top_indices[batch[converged]] = np.nonzero(
                lower[converged] >= threshold[converged]
            )[1].reshape(-1, k)
            depths[batch[converged]] = depth
    return top_indices, depths


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    return materialize(
        typed.dropna().groupBy("vec_id").agg(F.max("vector").alias("vector"))
    )


def _pad_vectors(vectors: pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(1, lengths.max())), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).fill_null(0)
    return matrix


def _search_block(query_block: pa.Table, candidate_block: pa.Table, k: int) -> pa.Table:
    to_int64_array = partial(pa.array, type=pa.int64())
    if not len(query_block) or not len(candidate_block):
        return pa.table(
            {
                "query_id": to_int64_array([]),
                "vec_id": to_int64_array([]),
                "score": to_int64_array([]),
            }
        )
    candidate_block, k = candidate_block.sort_by("vec_id"), min(k, len(candidate_block))
    vectors = _pad_vectors(
        pa.chunked_array(
            query_block["vector"].chunks + candidate_block["vector"].chunks
        )
    )
    # Doubles multiply fastest but are exact only below 2 ** 53. Beyond that, use Python integers.
    score_bound = (
        np.abs(vectors.astype(float)).max() ** 2 * vectors.shape[1] + 1
    ) * len(candidate_block)
    exact_vectors = vectors.astype(float if score_bound < 2**53 else object)
    queries, candidates = np.split(exact_vectors, [len(query_block)])

    top_indices, _ = threshold_top_k(queries, candidates, k)
    scores = np.stack(
        [(queries * candidates[indices]).sum(axis=1) for indices in top_indices.T],
        axis=1,
    )
    return pa.table(
        {
            "query_id": to_int64_array(query_block["vec_id"].to_numpy().repeat(k)),
            "vec_id": to_int64_array(
                candidate_block["vec_id"].to_numpy()[top_indices.ravel()]
            ),
            "score": to_int64_array(
                scores.ravel().clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
            ),
        }
    )
