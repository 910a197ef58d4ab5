"""Vectorized byte-pair encoding (BPE) merges over contiguous arrays of tokens and ranks."""

import heapq
from typing import NamedTuple

import numpy as np

# Rescanning a word for its lowest-ranked pair takes quadratic time, so longer words use a heap.
MAX_SHORT_WORD_LENGTH = 96
_NO_MERGE_RANK = np.iinfo(np.int32).max


class MergeTable(NamedTuple):
    """BPE lookup table: sorted pair keys, their merge ranks, and the output token for each rank."""

    pairs: np.ndarray
    ranks: np.ndarray
    tokens: np.ndarray

    @classmethod
    def of(cls, merges: list[tuple[int, int, int]]) -> "MergeTable":
        """Build a table from ``(left, right, merged)`` token triples, highest priority first."""
        ranks = {
            left << 32 | right: rank for rank, (left, right, _) in enumerate(merges)
        }
        # Append a maximal sentinel key so that binary search always returns a valid index.
        entries = np.array(
            [*sorted(ranks.items()), (np.iinfo(np.int64).max, _NO_MERGE_RANK)]
        )
        tokens = np.array([token for *_, token in merges], np.int32)
        return cls(entries[:, 0].copy(), entries[:, 1].astype(np.int32), tokens)

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        idx = np.searchsorted(self.pairs, keys)
        return np.where(self.pairs[idx] == keys, self.ranks[idx], _NO_MERGE_RANK)


def merge_words(
    table: MergeTable, symbols: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Apply BPE merges to concatenated words and return the tokens and per-word token counts.

    The lowest-ranked pair is merged first, with ties broken by leftmost position.
    """
    tokens, counts = symbols.copy(), lengths.copy()
    starts = np.cumsum(lengths) - lengths
    for word_ids, parts in _merge_short_words(table, symbols, starts, lengths):
        counts[word_ids] = parts.shape[1]
        tokens[starts[word_ids, None] + np.arange(parts.shape[1])] = parts
    if len(long_word_ids := np.flatnonzero(lengths > MAX_SHORT_WORD_LENGTH)):
        ranks = dict(zip(table.pairs.tolist(), table.ranks.tolist()))
        token_by_rank = table.tokens.tolist()
        for word_id, start in zip(long_word_ids, starts[long_word_ids]):
            parts = _merge_long_word(
                ranks, token_by_rank, symbols[start : start + lengths[word_id]].tolist()
            )
            counts[word_id] = len(parts)
            tokens[start : start + len(parts)] = parts
    return tokens[np.arange(len(tokens)) < np.repeat(starts + counts, lengths)], counts


def _merge_short_words(
    table: MergeTable, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
):
    """Yield ``(word indices, token matrix)`` for each group of words with equal final token count.

    A parallel matrix holds the merge rank of each token with its successor. Each merge shortens a
    word by one token, so iterating by descending width keeps all active words in a single matrix.
    """
    max_width = lengths[lengths <= MAX_SHORT_WORD_LENGTH].max(initial=0)
    word_ids, parts, ranks = np.empty(0, int), *np.empty((2, 0, max_width), np.int32)
    for width in range(max_width, 0, -1):
        new_ids = np.flatnonzero(lengths == width)
        new_parts = symbols[starts[new_ids, None] + np.arange(width)]
        word_ids, parts = np.concatenate([word_ids, new_ids]), np.vstack(
            [parts, new_parts]
        )
        ranks = np.vstack(
            [ranks, table.rank_of(new_parts, np.roll(new_parts, -1, axis=1))]
        )
        ranks[:, -1] = _NO_MERGE_RANK

        merge_idx = ranks.argmin(axis=1)
        min_ranks = ranks[np.arange(len(word_ids)), merge_idx]
        can_merge = min_ranks != _NO_MERGE_RANK
        yield word_ids[~can_merge], parts[~can_merge]

        keep_mask = can_merge[:, None] & (np.arange(width) != merge_idx[:, None] + 1)
        word_ids, merge_idx = word_ids[can_merge], merge_idx[can_merge]
        parts, ranks = (
            matrix[keep_mask].reshape(len(word_ids), width - 1)
            for matrix in (parts, ranks)
        )
        parts[np.arange(len(word_ids)), merge_idx] = table.tokens[min_ranks[can_merge]]
        for boundary in (merge_idx - 1, merge_idx):
            rows = np.flatnonzero((boundary >= 0) & (boundary < width - 2))
            left = boundary[rows]
            ranks[rows, left] = table.rank_of(parts[rows, left], parts[rows, left + 1])


def _merge_long_word(
    ranks: dict[int, int], token_by_rank: list[int], parts: list[int]
) -> list[int]:
    """Merge one word in O(n log n) using a heap. -1 marks removed or out-of-bounds tokens."""
    size = len(parts)
    parts.append(-1)
    prev_idx = list(range(-1, size))
    next_idx = [*range(1, size + 1), size]

    def get_pair_rank(idx: int) -> int | None:
        return ranks.get(parts[idx] << 32 | parts[next_idx[idx]])

    heap = sorted(
        (rank, idx) for idx in range(size) if (rank := get_pair_rank(idx)) is not None
    )
    while heap:
        rank, idx = heapq.heappop(heap)
        if get_pair_rank(idx) != rank:
            continue
        removed_idx = next_idx[idx]
        parts[idx], parts[removed_idx] = token_by_rank[rank], -1
        next_idx[idx], prev_idx[next_idx[removed_idx]] = next_idx[removed_idx], idx
        for neighbour in (prev_idx[idx], idx):
            if (rank := get_pair_rank(neighbour)) is not None:
                heapq.heappush(heap, (rank, neighbour))
    return [part for part in parts if part >= 0]
