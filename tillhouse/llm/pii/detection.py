"""Train a skip-chain conditional random field (CRF) and apply it to a corpus without a shuffle.

The CRF labels a document's tokens jointly. It detects PII that patterns alone cannot: names,
secrets, mistyped or local numbers, and uncued repeats of values introduced elsewhere in the text.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, length, lit, make_valid_utf8

from tillhouse.llm.corpus import hash_uniform, sanitized_text
from tillhouse.llm.pii import field
from tillhouse.llm.pii.examples import generate_synthetic_examples
from tillhouse.llm.pii.mentions import (
    EDGE_KINDS,
    PII_CANDIDATE_PATTERN,
    Mention,
    are_adjacent,
    find_edges,
    find_mentions,
)
from tillhouse.llm.pii.patterns import KINDS, Span, sort_spans, find_pattern_spans

_LABELS = (None, *KINDS)
_MENTION_BATCH_SIZE = 5_000
# Oversampling factor for prefiltering documents, so each task need not return its own full top-k.
_SAMPLES_PER_EXAMPLE = 10
_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"
_SPAN_ARROW_TYPE = pa.struct(
    {"kind": "string", "start": "int32", "end": "int32", "by_pattern": "bool"}
)


class _ParsedDocument(NamedTuple):
    text: str
    matches: list[Span]
    mentions: list[Mention]
    edges: list[tuple[int, int, int]]


@dataclass(frozen=True)
class PersonalDataModel:
    """A trained PII model: 1-based feature IDs and the CRF potentials."""

    features: dict[str, int]
    potentials: field.Potentials

    def spans(self, text: Column) -> Column:
        """Return the PII spans in document order, as ``kind, start, end, by_pattern`` structs."""

        def find(texts: pa.Array) -> pa.Array:
            results = [[] for _ in range(len(texts))]
            for idx, doc, model_spans in self._search(texts):
                matches = set(doc.matches)
                spans = sort_spans(doc.matches + model_spans)
                results[idx] = [(*span, span in matches) for span in spans]
            return pa.array(results, pa.list_(_SPAN_ARROW_TYPE))

        return arrow_udf(find, _SPANS_SCHEMA)(text)

    def masked(self, text: Column) -> Column:
        """Replace each PII span with a tag such as ``[EMAIL]``. Overlapping spans share one tag."""

        def mask(texts: pa.Array) -> pa.Array:
            results = texts.to_pylist()
            for idx, doc, model_spans in self._search(texts):
                results[idx] = _mask_spans(
                    doc.text, sort_spans(doc.matches + model_spans)
                )
            return pa.array(results, pa.string())

        return arrow_udf(mask, "string")(text)

    def _search(
        self, texts: pa.Array
    ) -> Iterator[tuple[int, _ParsedDocument, list[Span]]]:
        """Yield ``(index, parsed document, model-only spans)`` for texts passing the prefilter."""
        is_candidate = pc.match_substring_regex(
            texts, PII_CANDIDATE_PATTERN, ignore_case=True
        )
        batch, num_mentions = {}, 0
        indices = pc.indices_nonzero(is_candidate).to_pylist()
        for idx in indices:
            batch[idx] = _read(texts[idx].as_py())
            num_mentions += len(batch[idx].mentions)
            if num_mentions >= _MENTION_BATCH_SIZE or idx == indices[-1]:
                labels = iter(self._labels(batch.values()) if num_mentions else ())
                for doc_idx, doc in batch.items():
                    yield doc_idx, doc, _model_only_spans(
                        doc, islice(labels, len(doc.mentions))
                    )
                batch, num_mentions = {}, 0

    def _labels(self, parsed_docs: Iterable[_ParsedDocument]) -> list[str | None]:
        graph = _build_batch_graph(
            parsed_docs, lambda feature: self.features.get(feature, 0)
        )
        return [
            _LABELS[idx]
            for idx in field.compute_marginals(self.potentials, graph).argmax(axis=0)
        ]


def fit_personal_data_model(
    docs: DataFrame,
    annotations: str | None = None,
    max_examples: int = 400,
    max_text_length: int = 1500,
) -> PersonalDataModel:
    """Train on up to ``max_examples`` whole texts of at most ``max_text_length`` characters.

    ``annotations`` names a column of ground-truth spans, an array of ``kind, start, end``. If it is
    omitted, synthetic PII is injected into copies of the texts, which also works on an empty table.
    Pattern matches always count as ground truth. Texts are sampled deterministically by hash.
    """
    annotations_col = col(annotations) if annotations else lit(None)
    sample = (
        docs.select(
            hash_uniform("doc_id"), sanitized_text().alias("text"), annotations_col
        )
        .filter(col("draw") * docs.count() <= _SAMPLES_PER_EXAMPLE * max_examples)
        .filter(length("text") <= max_text_length)
        .orderBy("draw", "text")
        .take(max_examples)
    )
    if annotations:
        examples = [
            (text, [Span(*span[:3]) for span in spans or ()])
            for _, text, spans in sample
        ]
    else:
        examples = generate_synthetic_examples(
            [row.text for row in sample], max_examples
        )
    return _fit(examples)


def find_personal_data(docs: DataFrame, model: PersonalDataModel) -> DataFrame:
    """Return ``doc_id, spans`` for each row; see :meth:`PersonalDataModel.spans`.

    Pattern matches are always included, regardless of the CRF's predictions. Null or empty texts
    have no spans. Each text is processed as a single graph, regardless of its length.
    """
    return docs.select("doc_id", model.spans(sanitized_text()).alias("spans"))


def redact(docs: DataFrame, model: PersonalDataModel) -> DataFrame:
    """Mask PII in ``text``, keeping all rows and columns. Null and PII-free texts pass through."""
    return docs.withColumn(
        "text", model.masked(make_valid_utf8(col("text").cast("string")))
    )


def _fit(examples: list[tuple[str, list[Span]]]) -> PersonalDataModel:
    parsed_docs, labels, features = [], [], {}
    for text, spans in examples:
        parsed_docs.append(doc := _read(text))
        spans = doc.matches + spans
        for token in doc.mentions:
            kinds = (
                kind
                for kind, start, end in spans
                if start < token.end and token.start < end
            )
            labels.append(_LABELS.index(next(kinds, None)))
    graph = _build_batch_graph(
        parsed_docs, lambda feature: features.setdefault(feature, len(features) + 1)
    )
    num_labels = len(_LABELS)
    initial = field.Potentials(
        np.zeros((num_labels, len(features) + 1)),
        np.zeros((len(EDGE_KINDS), num_labels, num_labels)),
    )
    return PersonalDataModel(
        features, field.train(graph, np.array(labels), initial) if labels else initial
    )


def _read(text: str) -> _ParsedDocument:
    matches = find_pattern_spans(text)
    mentions = find_mentions(text, matches)
    return _ParsedDocument(text, matches, mentions, find_edges(text, mentions))


def _build_batch_graph(
    parsed_docs: Iterable[_ParsedDocument], get_feature_id: Callable[[str], int]
) -> field.Graph:
    """Combine several documents into one graph with no cross-document edges."""
    features, edges = [], []
    for doc in parsed_docs:
        offset = len(features)
        edges += [(offset + a, offset + b, kind) for a, b, kind in doc.edges]
        features += [
            tuple(map(get_feature_id, mention.features)) for mention in doc.mentions
        ]
    return field.Graph(np.array(features, int), np.array(edges, int).reshape(-1, 3))


def _model_only_spans(doc: _ParsedDocument, labels: Iterable[str | None]) -> list[Span]:
    """Build spans for labelled tokens with no pattern match, merging same-label neighbours."""
    text, spans, previous = doc.text, [], None
    for kind, mention in zip(labels, doc.mentions):
        if kind is None or mention.matched:
            continue
        if spans and spans[-1].kind == kind and are_adjacent(text, previous, mention):
            spans[-1] = spans[-1]._replace(end=mention.end)
        else:
            has_prefix = kind == "phone" and text.endswith(("(", "+"), 0, mention.start)
            spans.append(Span(kind, mention.start - has_prefix, mention.end))
        previous = mention
    return spans


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
