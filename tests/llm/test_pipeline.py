"""End-to-end tests that each stage is applied and clean documents pass the filters unchanged."""

from collections import Counter

from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import read_fixture_rows, with_conflicting_columns
from tests.support import assert_rows_equal, create_df, collect_sorted_rows
from tillhouse.llm.queries import WORD_VOCABULARY, tokenizer_path
from tillhouse.scratch import materialize

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_handles_injected_documents(spark):
    rows = read_fixture_rows("documents", "doc_id", "text", "lang", "source", "n_chars")
    high_quality_ids = {
        doc_id
        for doc_id, quality in read_fixture_rows("labels", "doc_id", "quality")
        if quality
    }
    clean_texts = {
        doc_id: text
        for doc_id, text, *_ in rows
        if doc_id in high_quality_ids and not any(map(str.isdigit, text))
    }
    longest_text = max(clean_texts.values(), key=len)
    # The email address is synthetic.
    pii_text = f"{longest_text[:400]} ann@shop.example"
    uppercase_text = longest_text.encode().upper().decode()
    injected_texts = [
        None,
        "12345",
        "Это совсем другой язык. " * 40,
        longest_text,
        uppercase_text,
        pii_text,
    ]
    rows += [
        (9000 + i, text, None, None, None) for i, text in enumerate(injected_texts)
    ] * 2
    docs = with_conflicting_columns(create_df(spark, rows, SCHEMA))
    stage_outputs = {}
    input_columns = docs.columns
    *filters, (_, tokenize) = corpus_pipeline.STAGES
    for stage_name, stage in filters:
        docs = materialize(stage(spark, docs, ""))
        assert docs.columns == input_columns
        stage_outputs[stage_name] = collect_sorted_rows(
            docs, "doc_id", "text", "n_chars"
        )

    def get_injected_indices(stage_name: str) -> list[int]:
        return sorted(
            doc_id - 9000 for doc_id, *_ in stage_outputs[stage_name] if doc_id >= 9000
        )

    assert get_injected_indices("language_id") == [3, 3, 4, 4, 5, 5]
    assert get_injected_indices("near_dedup") == [5]
    assert (9005, f"{longest_text[:400]} [EMAIL]", 408) in stage_outputs["pii"]
    assert set(clean_texts.values()) <= {text for _, text, _ in stage_outputs["pii"]}
    sample_counts = Counter(stage_outputs["mixing"])
    assert sample_counts.keys() < set(stage_outputs["pii"]) and set(
        sample_counts.values()
    ) == {1, 2, 3}

    reference_tokenizer = Tokenizer.from_file(tokenizer_path(WORD_VOCABULARY))
    expected = [
        (doc_id, reference_tokenizer.encode(text).ids)
        for doc_id, text, _ in stage_outputs["mixing"]
    ]
    assert_rows_equal(tokenize(spark, docs, "").select("doc_id", "token_ids"), expected)


def test_handles_empty_corpus(spark, tmp_path):
    create_df(spark, [], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert (result.columns, result.count()) == (
        ["doc_id", "n_tokens", "token_ids", "decoded"],
        0,
    )
