"""Tests that encoding, decoding and token counts match the reference tokenizer libraries."""

import json
import struct
from hashlib import sha256
from pathlib import Path
from random import Random

import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.support import (
    create_corpus_df,
    edge_case_rows,
    random_text,
    read_fixture_rows,
)
from tests.support import assert_rows_equal, create_df, fixture_data_dir
from tillhouse.llm import queries
from tillhouse.llm.bpe import BytePairCodec, encode_and_decode
from tillhouse.llm.merges import MAX_SHORT_WORD_LENGTH
from tillhouse.llm.queries import PIECE_MODEL, WORD_VOCABULARY, tokenizer_path
from tillhouse.llm.token_counts import count_tokens


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = Random(1)
    base_chars = [
        *"aaeeth  \n\r\t.,-<'sÉΣя1_²▁",
        *map(chr, [0x85, 0xA0, 0x301, 0x3A3, 0x1100, 0x1161]),
    ]
    unicode_chars = [
        chr(code) for code in range(1, 0x20000, 7) if not 0xD800 <= code < 0xE000
    ]
    word_lengths = (
        MAX_SHORT_WORD_LENGTH - 1,
        MAX_SHORT_WORD_LENGTH,
        MAX_SHORT_WORD_LENGTH + 1,
        50_000,
    )
    return edge_case_rows(
        *("".join(rng.choices(base_chars, k=40)) for _ in range(300)),
        *(
            "".join(rng.choices(unicode_chars + base_chars * 400, k=60))
            for _ in range(300)
        ),
        *(
            "".join(rng.choices(alphabet, k=length))
            for length in word_lengths
            for alphabet in ("a", "theon")
        ),
        random_text(rng, 100_000, "etaoin"),
        "the end",
    )


@pytest.mark.parametrize("name", [WORD_VOCABULARY, "byte_bpe_50k.json"])
def test_encode_and_decode_match_reference_tokenizer(spark, rows, name):
    reference_tokenizer = Tokenizer.from_file(tokenizer_path(name))
    expected = []
    for doc_id, text in rows:
        ids = reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        expected.append(
            (
                doc_id,
                len(ids),
                ids,
                reference_tokenizer.decode(ids, skip_special_tokens=False),
            )
        )
    assert_rows_equal(
        encode_and_decode(create_corpus_df(spark, rows), tokenizer_path(name)), expected
    )


def test_decode_skips_invalid_token_ids(spark):
    ids_df = create_df(spark, [([0, None, 10**6, -1, 1],), (None,)], "ids array<int>")
    decoded = BytePairCodec(tokenizer_path(WORD_VOCABULARY)).decode(col("ids"))
    assert_rows_equal(ids_df.select(decoded), [('! "',), ("",)])


def test_rejects_unsupported_tokenizer_config(tmp_path):
    config = json.loads(Path(tokenizer_path(WORD_VOCABULARY)).read_bytes())
    config["model"]["dropout"] = 0.1
    (tmp_path / "random.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="not a plain byte-level"):
        BytePairCodec(str(tmp_path / "random.json"))


@pytest.mark.parametrize("common_pre_tokens", [0, 20, 300_000])
def test_counts_match_sentencepiece_for_any_common_pre_token_limit(
    skewed, rows, common_pre_tokens
):
    path = tokenizer_path(PIECE_MODEL)
    reference_tokenizer = SentencePieceProcessor(model_file=path)
    texts = [(doc_id, text or "") for doc_id, text in rows]
    expected = [
        (doc_id, len(text.encode()), len(reference_tokenizer.encode(text)))
        for doc_id, text in texts
    ]
    assert_rows_equal(
        count_tokens(create_corpus_df(skewed, rows), path, common_pre_tokens), expected
    )


def test_salts_long_pre_token_shared_by_all_documents(skewed, capsys):
    path, rng = tokenizer_path(PIECE_MODEL), Random(1)
    reference_tokenizer = SentencePieceProcessor(model_file=path)
    texts = [(doc_id, f"{random_text(rng, 1)} {'=' * 80}") for doc_id in range(200)]
    counts_df = count_tokens(create_corpus_df(skewed, texts), path)
    assert_rows_equal(
        counts_df,
        [
            (doc_id, len(text), len(reference_tokenizer.encode(text)))
            for doc_id, text in texts
        ],
    )
    counts_df.explain()
    assert "_salt" in capsys.readouterr().out


def test_token_reports_match_reference_on_fixture_data(spark):
    bpe_tokenizer = Tokenizer.from_file(tokenizer_path(WORD_VOCABULARY))
    sp_tokenizer = SentencePieceProcessor(model_file=tokenizer_path(PIECE_MODEL))
    expected_digests, expected_counts = [], []
    for doc_id, text in read_fixture_rows("documents", "doc_id", "text"):
        ids = bpe_tokenizer.encode(text, add_special_tokens=False).ids
        count = len(sp_tokenizer.encode(text))
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            bpe_tokenizer.decode(ids, False).encode(),
        )
        expected_digests.append(
            (doc_id, len(ids), *(sha256(payload).hexdigest() for payload in payloads))
        )
        expected_counts.append((doc_id, len(text.encode()), count, count > 4096))
    assert_rows_equal(
        queries.encoded_documents(spark, fixture_data_dir("sf0.001")), expected_digests
    )
    assert_rows_equal(
        queries.document_token_counts(spark, fixture_data_dir("sf0.001")),
        expected_counts,
    )


def test_handles_empty_input(spark):
    assert encode_and_decode(
        create_corpus_df(spark, []), tokenizer_path(WORD_VOCABULARY)
    ).isEmpty()
    assert count_tokens(
        create_corpus_df(spark, []), tokenizer_path(PIECE_MODEL)
    ).isEmpty()
