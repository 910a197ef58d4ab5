"""Exact SentencePiece token counts, computed without materializing a document's token ids.

Text is split into pre-tokens at boundaries that no vocabulary piece crosses. Each distinct
pre-token is encoded once, and a document's token count is the sum of frequency times piece count
over its pre-tokens.
"""

import re
from collections import Counter
from functools import cached_property, partial
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    explode,
    length,
    monotonically_increasing_id,
    octet_length,
    zeroifnull,
)
from sentencepiece import SentencePieceProcessor

from tillhouse.llm.corpus import make_arrow_udf, sanitized_text
from tillhouse.operators.skew import skew_join
from tillhouse.scratch import materialize

# Optional leading spaces followed by a run of either letters or non-letters.
_PRE_TOKEN_PATTERN = re.compile(r" *+(?:[^\W\d_¹²³]++|(?:[^\w ]|[\d_¹²³])++)| ++")
# The symbol SentencePiece uses to represent a space.
_SPACE_MARKER = "▁"
_MAX_COMMON_PRE_TOKEN_LENGTH = 32
_DOCUMENT_SAMPLE_SIZE = 30_000


class SentencePieceModel:
    """A SentencePiece model, which must use identity normalization and byte fallback."""

    def __init__(self, path: str):
        self._content = Path(path).read_bytes()
        model = SentencePieceProcessor(model_proto=self._content)
        ids = range(model.get_piece_size())
        special_checks = (model.is_byte, model.is_control, model.is_unknown)
        pieces = [
            model.id_to_piece(i)
            for i in ids
            if not any(check(i) for check in special_checks)
        ]
        test_text = "  ﬁ A\té\n "
        if (
            model.normalize(test_text) != f" {test_text}".replace(" ", _SPACE_MARKER)
            or not any(map(model.is_byte, ids))
            or any("\n" in piece for piece in pieces)
            or not all(
                _PRE_TOKEN_PATTERN.fullmatch(piece.replace(_SPACE_MARKER, " "))
                for piece in pieces
            )
        ):
            raise ValueError(
                f"The pieces of {path} can't be counted pre-token by pre-token."
            )

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._content)

    def count_pieces(self, pre_token: Column) -> Column:
        """Count the pieces that a pre-token encodes to in the middle of a text."""

        def count_batch(pre_tokens: pa.Array) -> pa.Array:
            # Prepend a newline, which never merges, to absorb the model's dummy prefix space.
            prefixed = [f"\n{pre_token}" for pre_token in ["", *pre_tokens.to_pylist()]]
            prefix_size, *sizes = map(
                len, self._processor.encode(prefixed, num_threads=1)
            )
            return pa.array([size - prefix_size for size in sizes], pa.int64())

        return arrow_udf(count_batch, "long")(pre_token)


def pre_token_frequencies(text: str) -> Counter[str]:
    """Count the occurrences of each pre-token after prepending the model's dummy prefix space."""
    return Counter(
        _PRE_TOKEN_PATTERN.findall(f" {text}".replace(_SPACE_MARKER, " "))
        if text
        else ()
    )


def count_tokens(
    docs: DataFrame, model_path: str, max_lookup_size: int = 300_000
) -> DataFrame:
    """Return ``doc_id, n_bytes, n_tokens`` for every row, with zero counts for null or empty text.

    BOS and EOS tokens are not counted, and their literal strings are treated as ordinary text.

    Piece counts for up to ``max_lookup_size`` short, common pre-tokens are sent to every task for a
    map-side lookup, which keeps most rows out of the shuffle. The rest go through a join that salts
    hot keys, such as long separator lines. The contents of the lookup don't affect the result.
    """
    model = SentencePieceModel(model_path)
    texts = docs.select("doc_id", sanitized_text().alias("text"))
    common = _build_piece_count_lookup(texts, model, max_lookup_size)
    count_udf = make_arrow_udf(
        partial(_count_with_lookup, common), "counted long, rare map<string, int>"
    )
    # Materialize to make the generated row ids stable, so duplicate rows are counted separately.
    partial_counts = materialize(
        texts.select(
            monotonically_increasing_id().alias("row"),
            "doc_id",
            octet_length("text").cast("long").alias("n_bytes"),
            count_udf(col("text")).alias("tally"),
        )
    )
    rare = partial_counts.select(
        "row", explode("tally.rare").alias("pre_token", "frequency")
    )
    piece_counts = rare.groupBy("pre_token").agg(
        model.count_pieces(col("pre_token")).alias("pieces")
    )
    rare_totals = (
        skew_join(rare, piece_counts, "pre_token")
        .groupBy("row")
        .agg(F.sum(col("frequency") * col("pieces")).alias("remaining"))
    )
    n_tokens = col("tally.counted") + zeroifnull("remaining")
    return partial_counts.join(rare_totals, "row", "left").select(
        "doc_id", "n_bytes", n_tokens.alias("n_tokens")
    )


def _build_piece_count_lookup(
    texts: DataFrame, model: SentencePieceModel, max_size: int
) -> dict[str, int]:
    """Return piece counts for the pre-tokens with the highest document frequency in a sample."""
    sample = texts.sample(
        min(1.0, _DOCUMENT_SAMPLE_SIZE / max(1, texts.count())), seed=1
    )
    distinct_pre_tokens_udf = make_arrow_udf(
        lambda text: list(pre_token_frequencies(text)), "array<string>"
    )
    common = (
        sample.select(explode(distinct_pre_tokens_udf(col("text"))).alias("pre_token"))
        .filter(length("pre_token") <= _MAX_COMMON_PRE_TOKEN_LENGTH)
        .groupBy("pre_token")
        .count()
        .filter(col("count") > 1)
        .orderBy(desc("count"), "pre_token")
        .limit(max_size)
        .select("pre_token", model.count_pieces(col("pre_token")).alias("pieces"))
        .toArrow()
    )
    return dict(zip(common["pre_token"].to_pylist(), common["pieces"].to_pylist()))


def _count_with_lookup(
    common: dict[str, int], text: str
) -> tuple[int, list[tuple[str, int]]]:
    """Return the total piece count of a text's common pre-tokens and frequencies for the rest."""
    n_tokens, rare = 0, []
    for pre_token, frequency in pre_token_frequencies(text).items():
        if n_pieces := common.get(pre_token):
            n_tokens += frequency * n_pieces
        else:
            rare.append((pre_token, frequency))
    return n_tokens, rare
