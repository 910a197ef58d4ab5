"""Tests for quality rule metrics, boilerplate removal and the ranker's held-out accuracy."""

import re
from collections import Counter
from random import Random

import numpy as np
from pyspark.sql.functions import col, when

from tests.llm.support import (
    create_corpus_df,
    edge_case_rows,
    random_text,
    read_fixture_rows,
)
from tests.support import (
    assert_rows_equal,
    create_df,
    collect_sorted_rows,
    fixture_data_dir,
)
from tillhouse.llm.corpus import in_fold, read_table
from tillhouse.llm.quality_ranker import (
    extract_features,
    fit_ranking_weights,
    predict_strengths,
    score_quality,
)
from tillhouse.llm.quality_rules import apply_quality_rules
from tillhouse.llm.queries import quality_scores, rule_verdicts

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
LABEL_SCHEMA = "doc_id long, quality int"


def reference_metrics(text: str) -> tuple:
    words = WORD_PATTERN.findall(text)
    lines = text.split("\n")
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        sum(
            bool(WORD_PATTERN.search(line)) and line in lines[:i]
            for i, line in enumerate(lines)
        ),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_metrics_match_reference_on_edge_case_rows(skewed):
    rng = Random(1)
    texts = [
        "".join(rng.choices(["a ", "b ", "A ", "\n", "|\r"], k=60)) for _ in range(100)
    ]
    rows = edge_case_rows(*texts, "x " * 6, random_text(rng, 100_000, "ab"))
    actual = apply_quality_rules(create_corpus_df(skewed, rows))
    expected = [(doc_id, *reference_metrics(text or "")) for doc_id, text in rows]
    assert_rows_equal(actual.select(actual.columns[:7]), expected)
    assert actual.filter("base_failed AND kept").isEmpty()


def test_fixture_documents_match_reference_metrics_and_mostly_pass(spark):
    actual = collect_sorted_rows(rule_verdicts(spark, fixture_data_dir("sf0.001")))
    rows = read_fixture_rows("documents", "doc_id", "text")
    assert_rows_equal(
        [row[:7] for row in actual],
        [(doc_id, *reference_metrics(text)) for doc_id, text in rows],
    )
    assert np.mean([row[7] for row in actual if not row[6]]) > 0.97


def test_removes_host_boilerplate_and_rejects_documents_left_too_short(skewed):
    rng = Random(1)
    menu = random_text(rng, 30)
    duplicate_text = random_text(rng, 20)
    bodies = [random_text(rng, 20) + "\n\n" + random_text(rng, 5) for _ in range(6)]
    pages = [
        f"{menu}\n{body}\nPage  {7**i} of the SITE " for i, body in enumerate(bodies)
    ]
    cases = [
        *((page, None, True, body) for page, body in zip(pages, bodies)),
        (
            f"{menu.upper()}\nlittle else\npage 0 of the site",
            None,
            False,
            "little else",
        ),
        (pages[0], "", True, pages[0]),
        *[(duplicate_text, None, True, duplicate_text)] * 20,
    ]
    rows = [*enumerate(cases), (0, cases[0])]
    docs = create_corpus_df(
        skewed, [(doc_id, text, "en", host) for doc_id, (text, host, *_) in rows]
    )
    actual = apply_quality_rules(docs).select("doc_id", "kept", "clean_text")
    assert_rows_equal(actual, [(doc_id, *case[2:]) for doc_id, case in rows])


def test_boilerplate_threshold_is_independent_of_host_size(skewed):
    rng = Random(1)
    footer, notice, quote = (random_text(rng, 30) for _ in range(3))
    bodies = ["little else", *(random_text(rng, 20) for _ in range(9_999))]
    shared_lines = [footer] * 50 + [notice] * 5 + [quote] * 4
    texts = [f"{body}\n{line}" for body, line in zip(bodies, shared_lines)] + bodies[
        len(shared_lines) :
    ]
    docs = create_corpus_df(
        skewed, [(doc_id, text, "en", "large") for doc_id, text in enumerate(texts)]
    )
    actual = apply_quality_rules(docs).select("doc_id", "kept", "clean_text")
    assert_rows_equal(
        actual,
        [
            (doc_id, doc_id > 0, text)
            for doc_id, text in enumerate(bodies[:55] + texts[55:])
        ],
    )


def test_predicts_held_out_labels_without_label_leakage(spark, tmp_path):
    sf_dir = fixture_data_dir("sf0.01")
    true_labels = dict(read_fixture_rows("labels", "doc_id", "quality", scale="sf0.01"))
    actual = collect_sorted_rows(quality_scores(spark, sf_dir))
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for *_, score, predicted in actual
    )
    for label in (0, 1):
        predictions = [
            predicted
            for doc_id, held_out, _, predicted in actual
            if held_out and true_labels.get(doc_id) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0

    corrupted_quality = when(in_fold(3, 1), 1 - col("quality")).otherwise(
        col("quality")
    )
    labels = read_table(spark, sf_dir, "labels").withColumn(
        "quality", corrupted_quality
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    docs = read_table(spark, sf_dir, "documents").drop("lang", "source")
    docs.repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows_equal(quality_scores(spark, str(tmp_path)), actual)


def test_recovers_full_ranking_from_adjacent_pairwise_preferences(spark):
    words = random_text(Random(1), 60).split()
    rows = [(i, " ".join(["$$$"] * 5 * i + words[5 * i :])) for i in range(10)]
    pairs = [*((i, i + 1) for i in range(0, 10, 2)), (0, 99), (None, 1)]
    features_df = extract_features(create_corpus_df(spark, rows))
    weights = fit_ranking_weights(
        features_df, create_df(spark, pairs, "winner long, loser long")
    )
    ranking = sorted(
        collect_sorted_rows(predict_strengths(features_df, weights)),
        key=lambda row: -row[1],
    )
    assert [doc_id for doc_id, _ in ranking] == list(range(10))


def test_rejects_requested_fraction_of_edge_case_rows(skewed):
    rng = Random(1)
    rows = edge_case_rows(*(random_text(rng, 50) + " ###" * i for i in range(74)))
    labels = [(doc_id, int(doc_id < 60)) for doc_id in range(30, 90)]
    labels += [(30, 1), (3, None), (None, 0), (999, 1)]
    actual = collect_sorted_rows(
        score_quality(
            create_corpus_df(skewed, rows), create_df(skewed, labels, LABEL_SCHEMA), 0.4
        )
    )
    assert_rows_equal([row[:1] for row in actual], [row[:1] for row in rows])
    assert all(0 <= score <= 1 for _, score, _ in actual)
    assert sum(predicted for *_, predicted in actual) == 60


def test_handles_empty_input_and_single_class_labels(spark):
    docs = create_corpus_df(spark, [(1, "a text"), (2, None)])
    labels = create_df(spark, [(1, 1)], LABEL_SCHEMA)
    assert_rows_equal(score_quality(docs, labels), [(1, 0.5, 1), (2, 0.5, 1)])
    assert score_quality(docs.limit(0), labels.limit(0)).isEmpty()
    assert apply_quality_rules(docs.limit(0)).isEmpty()
