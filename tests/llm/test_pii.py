"""Tests for PII detection with exact patterns and a skip-chain CRF. All PII here is synthetic."""

import re
from dataclasses import replace
from hashlib import sha256
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, size

from tests.llm.support import create_corpus_df, edge_case_rows, read_fixture_rows
from tests.support import (
    assert_rows_equal,
    create_df,
    collect_sorted_rows,
    fixture_data_dir,
)
from tillhouse.llm.corpus import read_table
from tillhouse.llm.pii import field, find_personal_data, fit_personal_data_model, redact
from tillhouse.llm.pii.mentions import NEIGHBOUR
from tillhouse.llm.pii.patterns import find_pattern_spans
from tillhouse.llm.queries import personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FILLER_TEXT = " and so it went on for a while" * 200


def reference_pattern_spans(text: str) -> list[tuple]:
    spans = []
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(char) for char in match[0] if char.isdigit()][::-1]
            luhn_sum = sum(
                sum(map(int, str(digit << i % 2))) for i, digit in enumerate(digits)
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 14 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 10 <= len(digits) <= 15)
            ):
                spans.append((kind, *match.span()))
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    return fit_personal_data_model(
        read_table(spark, fixture_data_dir("sf0.01"), "documents")
    )


def masked(spark, model, *texts: str) -> list[str]:
    rows = collect_sorted_rows(
        redact(create_corpus_df(spark, list(enumerate(texts))), model), "doc_id", "text"
    )
    return [text and text.replace(FILLER_TEXT, "") for _, text in sorted(rows)]


def test_linear_time_scan_matches_reference_regexes():
    rng = Random(1)
    fragments = [
        *"a_@@..-+ (é",
        "b.c",
        "1",
        "0255",
        "256",
        ".1",
        "4111",
        " 1111",
        "+49 30",
        "00000",
    ]
    seen_kinds = set()
    for _ in range(30_000):
        text = "".join(rng.choices(fragments, k=rng.randint(1, 25)))
        assert (spans := find_pattern_spans(text)) == reference_pattern_spans(text)
        seen_kinds.update(span.kind for span in spans)
    assert seen_kinds == PATTERNS.keys()


def test_pii_report_matches_reference_on_fixture_data(spark):
    report = {
        row[0]: row[1:]
        for row in collect_sorted_rows(
            personal_data(spark, fixture_data_dir("sf0.001"))
        )
    }
    for doc_id, text in read_fixture_rows("documents", "doc_id", "text"):
        *counts, digest, spans = report.pop(doc_id)
        expected_spans = [
            ":".join(map(str, span)) for span in reference_pattern_spans(text)
        ]
        assert counts == [
            sum(span.startswith(kind) for span in expected_spans) for kind in PATTERNS
        ]
        assert digest == sha256(",".join(expected_spans).encode()).hexdigest()
        assert set(expected_spans) <= set(spans.split(","))
        assert bool(spans) == bool(
            expected_spans or re.search(r"[0-9a-fA-F]{16}|555-", text)
        )
    assert not report


def test_crf_detects_pii_missed_by_patterns(spark, model):
    cases = {
        "ask Dr. Amara Okafor about it": "ask Dr. [NAME] about it",
        'set api_key = "9f8e7d6c5b4a39281706" here': 'set api_key = "[SECRET]" here',
        "paid with 4111 1111 1111 1112 today": "paid with [CARD] today",
        "we are at (202) 555-0143 all day": "we are at [PHONE] all day",
        "🌿 ann@shop.example, 10.0.0.7 or +1 (202) 555-0143": "🌿 [EMAIL], [IP] or [PHONE]",
    }
    assert masked(spark, model, *cases) == list(cases.values())


def test_masks_all_mentions_of_words_with_context_cues(spark, model):
    # The names and passwords are synthetic.
    cases = {
        "the password is swordfish": "the password is [SECRET]",
        'db_password = "swordfish"; type swordfish': 'db_password = "[SECRET]"; type [SECRET]',
        "my name is amara": "my name is [NAME]",
        "my name is amara and i sell lamps": "my name is [NAME] and i sell lamps",
        "my name is amara okafor, or okafor": "my name is [NAME], or [NAME]",
        "name: 田中": "name: [NAME]",
        "then mrs okafor left": "then mrs [NAME] left",
        f"we met Mrs Okafor{FILLER_TEXT} until okafor left": "we met Mrs [NAME] until [NAME] left",
        f"okafor came{FILLER_TEXT} as Dr. Amara Okafor": "[NAME] came as Dr. [NAME]",
        f"amara.okafor@shop.example{FILLER_TEXT} until okafor left": "[EMAIL] until [NAME] left",
        "ask Mrs Okafor" + " and okafor" * 500: "ask Mrs [NAME]" + " and [NAME]" * 500,
    }
    assert masked(spark, model, *cases) == list(cases.values())


def test_preserves_common_words_near_cues_and_emails(spark, model):
    texts = [
        "the password is wrong, and the name is not known",
        "the key point is the name of the secret garden, a garden with a point",
        "they miss trains, call friends and order lamps 20 ms later",
        "lamps@shop.example sells lamps" + " and more lamps" * 50,
        "customer.service@shop.example gives a customer good service",
    ]
    assert masked(spark, model, *texts) == [
        re.sub(r"\S+@\S+", "[EMAIL]", text) for text in texts
    ]


def test_preserves_non_pii_numbers_and_capitalized_words(spark, model):
    texts = [
        "Licensed under the Apache License, Version 2.0.",
        "On 2024-03-09 we sold 1200 lamps in New York for 19.99 each. New York liked them.",
        "See page 12 of order 5550143, and call again in 5 days.",
    ]
    assert masked(spark, model, *texts) == texts


@pytest.mark.parametrize("learned_from", ["false", "doc_id < 60", "doc_id % 2 = 0"])
def test_flags_only_pii_documents_regardless_of_training_sample(spark, learned_from):
    docs = read_table(spark, fixture_data_dir("sf0.01"), "documents")
    model = fit_personal_data_model(docs.filter(learned_from))
    has_pii = col("text").rlike(r"@|555-|[0-9a-fA-F]{16}|[0-9]\.[0-9]+\.[0-9]")
    assert docs.filter(has_pii != (size(model.spans(col("text"))) > 0)).isEmpty()


def test_label_propagation_to_distant_mentions_requires_skip_edges(spark, model):
    cases = {
        f"we met Mrs Okafor there{FILLER_TEXT} until Okafor left": "until [NAME] left",
        f"write to amara.okafor@shop.example{FILLER_TEXT} until Okafor left": "until [NAME] left",
        f"dial +1 (202) 555-0143 now{FILLER_TEXT} until 5550143 rang": "until [PHONE] rang",
        f"the password is hunter42x here{FILLER_TEXT} until hunter42x leaked": "until [SECRET] leaked",
    }
    assert all(map(str.endswith, masked(spark, model, *cases), cases.values()))

    pairwise = np.zeros_like(model.potentials.pairwise)
    pairwise[NEIGHBOUR] = model.potentials.pairwise[NEIGHBOUR]
    linear_chain_model = replace(
        model, potentials=model.potentials._replace(pairwise=pairwise)
    )
    assert not any(
        map(str.endswith, masked(spark, linear_chain_model, *cases), cases.values())
    )


def test_loopy_belief_propagation_approximates_exact_marginals():
    rng = np.random.default_rng(1)
    potentials = field.Potentials(
        rng.normal(size=(3, 4)), rng.normal(0, 0.4, (2, 3, 3))
    )
    edges = [(0, 1, 0), (1, 2, 0), (2, 3, 0), (0, 3, 1)]
    exact = np.zeros((3, 4))
    for labels in np.ndindex(3, 3, 3, 3):
        pairwise_score = sum(
            potentials.pairwise[kind, labels[a], labels[b]] for a, b, kind in edges
        )
        exact[labels, range(4)] += np.exp(
            potentials.unary[labels, range(4)].sum() + pairwise_score
        )
    actual = field.compute_marginals(
        potentials, field.Graph(np.arange(4)[:, None], np.array(edges))
    )
    assert actual == pytest.approx(exact / exact.sum(axis=0), abs=0.01)


def test_crf_learns_from_annotated_spans(spark):
    rows = [
        (doc_id, f"badge AB{doc_id:03d} in Room 7", [("secret", 6, 11)])
        for doc_id in range(30)
    ]
    schema = "doc_id long, text string, truth array<struct<kind: string, start: int, end: int>>"
    supervised_model = fit_personal_data_model(
        create_df(spark, rows, schema), annotations="truth"
    )
    assert masked(spark, supervised_model, "Room 9 has ZX917") == [
        "Room 9 has [SECRET]"
    ]


def test_handles_edge_case_and_very_long_texts(spark, model):
    long_texts = [
        "a" * 500_000 + "@",
        "7" * 500_000,
        "1 " * 100_000,
        "Word " * 100_000 + "10.0.0.7",
    ]
    rows = edge_case_rows(*long_texts)
    docs = create_corpus_df(spark, rows)
    expected = [
        (doc_id, text and text.replace("10.0.0.7", "[IP]")) for doc_id, text in rows
    ]
    assert redact(docs, model).columns == docs.columns
    assert_rows_equal(redact(docs, model).select("doc_id", "text"), expected)
    span_counts_df = find_personal_data(docs, model).select("doc_id", size("spans"))
    assert_rows_equal(
        span_counts_df,
        [(doc_id, int("[IP]" in (text or ""))) for doc_id, text in expected],
    )


def test_fits_usable_model_on_empty_input(spark):
    empty_df = create_corpus_df(spark, [])
    model = fit_personal_data_model(empty_df)
    assert find_personal_data(empty_df, model).isEmpty()
    assert masked(spark, model, "thank Mr Okafor for it") == ["thank Mr [NAME] for it"]
