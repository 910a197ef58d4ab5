"""Tests for source mixing: per-source targets and curriculum ordering."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import array, col, lit, when

from tests.llm.support import create_corpus_df, edge_case_rows
from tests.support import assert_rows_equal, collect_sorted_rows
from tillhouse.llm.mixing import Curriculum, mix_documents, plan_mix
from tillhouse.llm.queries import default_curriculum


def reference_targets(source_sizes: Counter) -> dict:
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sources)}
    targets = {}
    while True:
        rate = (source_sizes.total() - sum(targets.values())) / sum(weights.values())
        capped_sources = [
            source
            for source in weights
            if weights[source] * rate > 3 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * rate for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * source_sizes[source]
            del weights[source]


def test_targets_are_capped_redistributed_and_met(skewed):
    rng = Random(1)
    doc_counts = {"hot": 300, "": 2, "B": 20, "a": 60, "\uff5e": 30, "🌿": 100, None: 8}
    sources = [source for source, count in doc_counts.items() for _ in range(count)] + [
        "silent"
    ]
    word_counts = [2000, *(rng.randint(0, 30) for _ in sources[2:]), 0]
    source_sizes = Counter()
    for source, size in zip(sources, word_counts):
        source_sizes[source] += size
    rows = [
        (doc_id, "w " * word_counts[doc_id] or None, None, source)
        for doc_id, source in enumerate(sources)
    ]
    plan = collect_sorted_rows(
        plan_mix(create_corpus_df(skewed, rows), default_curriculum())
    )

    targets = reference_targets(source_sizes)
    sampled_by_source = Counter()
    for doc_id, size, source_size, target, sampled_words, positions in plan:
        assert (size, source_size) == (
            word_counts[doc_id],
            source_sizes[sources[doc_id]],
        )
        assert target == pytest.approx(targets[sources[doc_id]])
        assert sampled_words == size * len(positions) <= 3 * size
        sampled_by_source[sources[doc_id]] += sampled_words
    assert len(plan) == len(rows)
    assert all(
        abs(sampled_by_source[source] - target) <= 15
        for source, target in targets.items()
    )
    training_order = sorted((position, row[0]) for row in plan for position in row[-1])
    assert [position for position, _ in training_order] == list(
        range(1, len(training_order) + 1)
    )

    docs = create_corpus_df(skewed, rows[::-1]).repartition(7)
    mixed_df = mix_documents(docs, default_curriculum())
    assert mixed_df.columns == docs.columns
    assert [row.doc_id for row in mixed_df.collect()] == [
        doc_id for _, doc_id in training_order
    ]


def test_training_order_follows_cumulative_schedule(spark):
    peak = array(lit(0), lit(2), lit(0))
    flat = array(lit(1))
    schedule = when(col("source") == "peak", peak).otherwise(flat)
    rows = [
        (doc_id, "one two", None, "peak" if doc_id % 2 else "flat")
        for doc_id in range(800)
    ]
    mixed_rows = mix_documents(
        create_corpus_df(spark, rows), Curriculum(schedule)
    ).collect()
    for progress, peak_cdf in (
        (0.1, 0.02),
        (0.25, 0.125),
        (0.5, 0.5),
        (0.75, 0.875),
        (1, 1),
    ):
        prefix_sources = [
            row.source for row in mixed_rows[: round(400 * (progress + peak_cdf))]
        ]
        assert prefix_sources.count("peak") == pytest.approx(400 * peak_cdf, abs=1)


def test_single_source_edge_case_rows_are_sampled_once(spark, capsys):
    rows = edge_case_rows("word " * 300_000)
    sizes = [(doc_id, len((text or "").encode().split())) for doc_id, text in rows]
    plan = plan_mix(create_corpus_df(spark, rows), default_curriculum())
    assert_rows_equal(
        plan.select("doc_id", "size", "taken"),
        [(doc_id, size, size) for doc_id, size in sizes],
    )
    plan.explain()
    assert "Python" not in capsys.readouterr().out


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_corpus_without_words(spark, rows):
    assert_rows_equal(
        plan_mix(create_corpus_df(spark, rows), default_curriculum()),
        [(1, 0, 0, 0.0, 0, [])] * len(rows),
    )
