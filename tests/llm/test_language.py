"""Tests for language identification: held-out accuracy and rejection of unknown languages."""

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.llm.support import (
    create_corpus_df,
    edge_case_rows,
    random_text,
    read_fixture_rows,
)
from tests.support import assert_rows_equal, collect_sorted_rows, fixture_data_dir
from tillhouse.llm.corpus import in_fold, read_table
from tillhouse.llm.language import (
    drop_unidentified,
    fit_language_model,
    identify_languages,
)
from tillhouse.llm.queries import document_languages


def test_classifies_held_out_documents_without_label_leakage(spark, tmp_path):
    sf_dir = fixture_data_dir("sf0.001")
    true_langs = dict(read_fixture_rows("documents", "doc_id", "lang"))
    actual = collect_sorted_rows(document_languages(spark, sf_dir))
    correct = [
        language == true_langs[doc_id]
        for doc_id, held_out, language, *_ in actual
        if held_out
    ]
    assert (
        len(actual) == len(true_langs) and len(correct) > 30 and np.mean(correct) > 0.95
    )
    assert all(0 <= score <= 1 for *_, score, _ in actual)
    high_quality_ids = {
        doc_id
        for doc_id, quality in read_fixture_rows("labels", "doc_id", "quality")
        if quality
    }
    assert not high_quality_ids & {
        doc_id for doc_id, *_, rejected in actual if rejected
    }

    corrupted_lang = when(in_fold(4, 2), "xx").otherwise(col("lang"))
    docs = read_table(spark, sf_dir, "documents").withColumn("lang", corrupted_lang)
    docs.repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows_equal(document_languages(spark, str(tmp_path)), actual)


def test_rejects_language_unseen_in_training(spark):
    docs = read_table(spark, fixture_data_dir("sf0.001"), "documents")
    filtered_df = drop_unidentified(
        docs, fit_language_model(docs.filter("lang <> 'fr'"))
    )
    assert (
        filtered_df.filter("lang = 'fr'").count()
        < 0.2 * docs.filter("lang = 'fr'").count()
    )
    assert (
        filtered_df.filter("lang <> 'fr'").count()
        > 0.95 * docs.filter("lang <> 'fr'").count()
    )


@pytest.fixture(scope="module")
def two_scripts(spark):
    rng = Random(1)
    lang_alphabets = [("sr", "abcdef"), ("sr", "абвгде"), ("el", "αβγδεζ")]
    rows = [
        (i, random_text(rng, 40, lang_alphabets[i % 3][1]), lang_alphabets[i % 3][0])
        for i in range(240)
    ]
    invalid_rows = [
        (900, None, "xx"),
        (901, "123", "yy"),
        (902, "uvw xyz", None),
        (None, "αβ", "el"),
    ]
    return fit_language_model(
        create_corpus_df(spark, rows + invalid_rows), texts_per_language=100
    )


def test_fits_separate_centroids_per_script(spark, two_scripts):
    rng = Random(2)
    texts = [
        random_text(rng, 400, alphabet)
        for alphabet in ("abcdef", "абвгде", "αβγδεζ", "uvwxyz")
    ]
    actual = sorted(
        collect_sorted_rows(
            identify_languages(
                create_corpus_df(spark, list(enumerate(texts))), two_scripts
            )
        )
    )
    assert set(two_scripts.owners) == {"sr", "el"}
    assert [row[1] for row in actual[:3]] == ["sr", "sr", "el"]
    # With a shared centroid, each script would get only 0.7 of the single-script language's score.
    assert [row[2] for row in actual[:2]] == pytest.approx([actual[2][2]] * 2, rel=0.07)
    assert [row[3] for row in actual] == [False, False, False, True]


def test_handles_edge_case_rows(spark, two_scripts):
    rows = edge_case_rows("abc fed " * 300_000)
    actual = collect_sorted_rows(
        identify_languages(create_corpus_df(spark, rows), two_scripts)
    )
    expected = [
        (doc_id, not any(map(str.isalpha, text or ""))) for doc_id, text in rows
    ]
    assert_rows_equal(
        [(doc_id, language == "und") for doc_id, language, *_ in actual], expected
    )
    assert all(row[2:] == (0, True) for row in actual if row[1] == "und")


def test_model_without_labels_rejects_only_texts_without_letters(spark):
    docs = create_corpus_df(spark, [(1, "some text"), (2, "42")])
    for train_df in (docs, docs.limit(0)):
        actual = identify_languages(docs, fit_language_model(train_df))
        assert_rows_equal(actual, [(1, "und", 0.0, False), (2, "und", 0.0, True)])
