"""Encoding and decoding with a byte-level BPE vocabulary in the ``tokenizers`` JSON format.

Both are column functions and require no shuffle. Text is split into words by the file's own
normalizer and pre-tokenizer, so Unicode handling matches its configuration exactly. BPE merges are
applied by :mod:`tillhouse.llm.merges`, and the results are cached per task.
"""

import json
import re
from collections.abc import Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, size
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillhouse.llm.corpus import sanitized_text
from tillhouse.llm.merges import MergeTable, merge_words

# Common Latin, Greek and Cyrillic letters, which can be normalized character by character.
_SIMPLE_WORD_PATTERN = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿΑ-ΡΣ-Ωά-ώЀ-џ]++")
# Words never cross a segment boundary: a space or newline after non-whitespace, or punctuation
# after a simple word.
_SEGMENT_PATTERN = re.compile(
    rf"{_SIMPLE_WORD_PATTERN.pattern}(?=[ !-&(-/:-?])|\s*+\S*+(?:[^\S \n]\s*+\S*+)*+"
)
_BATCH_CHARS = 2_000_000
_MAX_CACHED_CHARS = 5_000_000
_TOKEN_ID_DTYPE = np.dtype("<i4")


class BytePairCodec:
    """A BPE codec whose vocabulary is loaded once on the driver and serialized with each task."""

    def __init__(self, path: str):
        content = Path(path).read_text(encoding="utf-8")
        config = json.loads(content)
        tokenizer = Tokenizer.from_str(content)
        model = config["model"]
        added_tokens = config["added_tokens"]
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._decoder = tokenizer.decoder
        self._plain_spelling = None
        if not self._supports(model, added_tokens):
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary.")
        self._plain_spelling = self._learn_plain_spelling()

        vocab = model["vocab"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = MergeTable.of(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        )
        # Token ids for each byte-level symbol, in word-internal and word-final position.
        self._symbols = np.zeros((max(map(ord, ByteLevel.alphabet())) + 1, 2), np.int32)
        suffix = model.get("end_of_word_suffix") or ""
        for symbol in ByteLevel.alphabet():
            self._symbols[ord(symbol)] = vocab[symbol], vocab[symbol + suffix]

        special_ids = {token["content"]: token["id"] for token in added_tokens}
        self._special = {
            token: np.array(idx, _TOKEN_ID_DTYPE).tobytes()
            for token, idx in special_ids.items()
        }
        longest_first = map(re.escape, sorted(special_ids, key=len, reverse=True))
        self._special_pattern = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        id_to_token = {idx: token for token, idx in (vocab | special_ids).items()}
        self._names = pa.array(
            [id_to_token.get(idx) for idx in range(max(id_to_token) + 1)], pa.string()
        )

    def encode(self, text: Column) -> Column:
        """Encode text as token ids, recognizing literal special tokens. Null yields no tokens."""
        cache: dict[str, bytes] = {}

        def encode(texts: pa.Array) -> pa.Array:
            return self._encode_batch(texts, cache)

        return arrow_udf(encode, "array<int>")(text)

    def decode(self, token_ids: Column) -> Column:
        """Decode token ids to text, including special tokens. Null and unknown ids are skipped.

        If the file defines no decoder, the tokens are joined with spaces.
        """

        def decode(id_lists: pa.Array) -> pa.Array:
            return self._decode_batch(id_lists)

        return arrow_udf(decode, "string")(token_ids)

    def round_trip(self, text: Column) -> Column:
        """Return a struct of ``token_ids`` and ``decoded`` text, computed in one Python worker."""
        cache: dict[str, bytes] = {}

        def round_trip(texts: pa.Array) -> pa.Array:
            token_ids = self._encode_batch(texts, cache)
            decoded = self._decode_batch(token_ids)
            return pa.StructArray.from_arrays(
                [token_ids, decoded], ["token_ids", "decoded"]
            )

        return arrow_udf(round_trip, "token_ids array<int>, decoded string")(text)

    def _encode_batch(self, texts: pa.Array, cache: dict[str, bytes]) -> pa.Array:
        packed = [
            ids for batch in _batch_texts(texts) for ids in self._encode(batch, cache)
        ]
        offsets = np.cumsum([0, *map(len, packed)]) // _TOKEN_ID_DTYPE.itemsize
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(packed), _TOKEN_ID_DTYPE)
        )

    def _decode_batch(self, id_lists: pa.Array) -> pa.Array:
        ids = pc.list_flatten(id_lists).fill_null(-1).to_numpy()
        tokens = self._names.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._names)))
        )
        offsets = np.cumsum(np.append(0, pc.list_value_length(id_lists).fill_null(0)))
        skipped_counts = np.searchsorted(pc.indices_nonzero(tokens.is_null()), offsets)
        token_lists = pa.ListArray.from_arrays(
            offsets - skipped_counts, tokens.drop_null()
        )
        if self._decoder is None:
            return pc.binary_join(token_lists, " ")
        return pa.array(
            [self._decoder.decode(row.as_py()) for row in token_lists], pa.string()
        )

    def _supports(self, model: dict, added_tokens: list[dict]) -> bool:
        options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        flags = [
            "single_word",
            "lstrip",
            "rstrip",
            *(["normalized"] if self._normalizer else []),
        ]
        if (
            model.get("type") != "BPE"
            or any(map(model.get, options))
            or not self._pre_tokenizer
        ):
            return False
        probe = "One,  two\nthree.\nfour-five \n 6 "
        segment_words = list(
            chain.from_iterable(map(self._words, _SEGMENT_PATTERN.findall(probe)))
        )
        return (
            segment_words == self._words(probe)
            and model["vocab"].keys() >= set(ByteLevel.alphabet())
            and not any(token[flag] for token in added_tokens for flag in flags)
        )

    def _learn_plain_spelling(self) -> dict[int, str] | None:
        """Build a character translation table that normalizes and pre-tokenizes simple words.

        A table lookup is much faster than running both steps on every new word. Return None if
        the tokenizer splits the probe words or its output differs from the table's.
        """
        letters = "".join(
            filter(_SIMPLE_WORD_PATTERN.fullmatch, map(chr, range(0x500)))
        )
        char_map = {ord(letter): "".join(self._words(letter)) for letter in letters}
        char_map[ord(" ")] = "".join(self._words(" a")).removesuffix("a")
        probes = letters, f" {letters[::-1]}", "ΟΔΟΣ"
        is_equivalent = all(
            self._words(probe) == [probe.translate(char_map)] for probe in probes
        )
        return char_map if is_equivalent else None

    def _words(self, segment: str) -> list[str]:
        if self._plain_spelling and _SIMPLE_WORD_PATTERN.fullmatch(segment):
            return [segment.translate(self._plain_spelling)]
        if self._normalizer is not None:
            segment = self._normalizer.normalize_str(segment)
        return [word for word, _ in self._pre_tokenizer.pre_tokenize_str(segment)]

    def _stretches(self, text: str) -> list[str]:
        segments = []
        for part in self._special_pattern.split(text):
            segments += (
                [part] if part in self._special else _SEGMENT_PATTERN.findall(part)
            )
        return segments

    def _encode(self, texts: list[str], cache: dict[str, bytes]) -> list[bytes]:
        """Encode each text as packed token ids. ``cache`` holds recently encoded segments."""
        if sum(map(len, cache)) > _MAX_CACHED_CHARS:
            cache.clear()
        cache.update(self._special)
        segmented_texts = [self._stretches(text) for text in texts]
        cache_misses = list(set(chain.from_iterable(segmented_texts)).difference(cache))
        cache.update(zip(cache_misses, self._encode_stretches(cache_misses)))
        return [
            b"".join(map(cache.__getitem__, segments)) for segments in segmented_texts
        ]

    def _encode_stretches(self, segments: list[str]) -> list[bytes]:
        words_by_segment = [self._words(segment) for segment in segments]
        words = list(chain.from_iterable(words_by_segment))
        lengths = np.fromiter(map(len, words), int, len(words))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        is_word_end = np.zeros(len(code_points), np.int8)
        is_word_end[np.cumsum(lengths) - 1] = 1
        tokens, counts = merge_words(
            self._merges, self._symbols[code_points, is_word_end], lengths
        )
        offsets = np.cumsum(np.append(0, counts))[
            np.cumsum([0, *map(len, words_by_segment)])
        ]
        packed = tokens.astype(_TOKEN_ID_DTYPE).tobytes()
        return [
            packed[start:end]
            for start, end in pairwise((offsets * _TOKEN_ID_DTYPE.itemsize).tolist())
        ]


def _batch_texts(texts: pa.Array) -> Iterator[list[str]]:
    batch, num_chars = [], 0
    for text in texts:
        batch.append(text.as_py() or "")
        num_chars += len(batch[-1])
        if num_chars >= _BATCH_CHARS:
            yield batch
            batch, num_chars = [], 0
    yield batch


def encode_and_decode(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Encode and decode each document, returning ``doc_id, n_tokens, token_ids, decoded``.

    Null or empty text produces no tokens and decodes to an empty string. There is no truncation,
    padding or limit on word length.
    """
    round_trip = BytePairCodec(vocabulary_path).round_trip(sanitized_text())
    n_tokens = size("both.token_ids").cast("long").alias("n_tokens")
    return docs.select("doc_id", round_trip.alias("both")).select(
        "doc_id", n_tokens, "both.*"
    )
