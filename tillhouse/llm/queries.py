"""Queries that run each corpus operator with production settings on a source directory.

Results are reports, with counts and digests in place of the operators' texts, spans and ids.
"""

import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    col,
    concat_ws,
    lit,
    lower,
    lpad,
    regexp_extract,
    sha2,
    size,
    transform,
)

from tillhouse.llm.bpe import encode_and_decode
from tillhouse.llm.corpus import in_fold, read_table, limit_arrow_batch_size
from tillhouse.llm.language import LanguageModel, fit_language_model, identify_languages
from tillhouse.llm.mixing import Curriculum, plan_mix
from tillhouse.llm.pii import find_personal_data, fit_personal_data_model
from tillhouse.llm.pii.patterns import PATTERN_KINDS
from tillhouse.llm.quality_ranker import score_quality
from tillhouse.llm.quality_rules import apply_quality_rules
from tillhouse.llm.simhash import find_near_duplicate_groups
from tillhouse.llm.token_counts import count_tokens
from tillhouse.llm.top_k import quantize, top_k
from tillhouse.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    filter_urls,
    parse_host_and_path,
)
from tillhouse.scratch import materialize

WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
# Each pair is (number of folds, fold held out from training).
LANGUAGE_HOLDOUT, QUALITY_HOLDOUT = (4, 2), (3, 1)
URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)

# Brute-force DuckDB equivalent of nearest_vectors.
NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON c.vec_id <> q.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
    vec_id, score
FROM scored
QUALIFY rank <= 5
"""


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Resolve a vocabulary file in ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(directory, name)


def _read_documents(spark: SparkSession, source: str) -> DataFrame:
    limit_arrow_batch_size(spark)
    return read_table(spark, source, "documents")


def fit_corpus_language_model(docs: DataFrame) -> LanguageModel:
    """Fit the language identification model on the documents outside the held-out fold."""
    return fit_language_model(docs.filter(~in_fold(*LANGUAGE_HOLDOUT)))


def default_curriculum() -> Curriculum:
    """Return a curriculum whose source weights start equal and average 1, 2, 3, 1, ... by name."""
    mean_weight = (col("source_rank") - 1) % 3 + 1
    return Curriculum(
        array(lit(1), 2 * mean_weight - 1), budget_share=1.0, max_repeats=3
    )


def nearest_vectors(spark: SparkSession, source: str) -> DataFrame:
    """Find the five nearest neighbors by inner product for every fiftieth embedding."""
    vectors = quantize(read_table(spark, source, "embeddings"))
    return top_k(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def personal_data(spark: SparkSession, source: str) -> DataFrame:
    """List each document's PII spans, with counts and a digest of the pattern matches."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    def count_matches(kind: str) -> Column:
        return size(F.filter(matches, lambda span: span["kind"] == kind)).cast("long")

    docs = _read_documents(spark, source)
    matches = F.filter("spans", lambda span: span["by_pattern"])
    return find_personal_data(docs, fit_personal_data_model(docs)).select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS),
        sha2(format_spans(matches), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate group."""
    docs = _read_documents(spark, source)
    groups = find_near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def encoded_documents(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and hash its token ids and decoded text."""

    def pack_token_ids(id_lists: pa.Array) -> pa.Array:
        return pa.array(
            [ids.values.to_numpy().astype("<u4").tobytes() for ids in id_lists],
            "binary",
        )

    docs = _read_documents(spark, source)
    return encode_and_decode(
        docs, tokenizer_path(WORD_VOCABULARY, tokenizer_dir)
    ).select(
        "doc_id",
        "n_tokens",
        sha2(arrow_udf(pack_token_ids, "binary")("token_ids"), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language and flag documents that match no known language."""
    docs = _read_documents(spark, source)
    held_out = in_fold(*LANGUAGE_HOLDOUT).alias("held_out")
    predictions = identify_languages(docs, fit_corpus_language_model(docs))
    return predictions.select("doc_id", held_out, "lang_pred", "score", "rejected")


def document_token_counts(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context window."""
    docs = _read_documents(spark, source)
    token_counts = count_tokens(docs, tokenizer_path(PIECE_MODEL, tokenizer_dir))
    return token_counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to host reputation.

    Pages are joined to labels on the document id at the end of the path, as in ``/en/17.html``.
    A page is bad if that document is labelled toxic or low quality.
    """
    pages, labels = (read_table(spark, source, name) for name in ("pages", "labels"))
    _, path = parse_host_and_path(col("url"))
    doc_id = regexp_extract(path, r"/([0-9]+)(?:/|\.html?)?\z", 1).try_cast("long")
    is_bad = (F.min("quality") == 0).eqNullSafe(True) | (
        F.max("toxic") == 1
    ).eqNullSafe(True)
    valid_labels = labels.dropna(how="all", subset=["quality", "toxic"])
    doc_labels = materialize(valid_labels.groupBy("doc_id").agg(is_bad.alias("bad")))
    url_labels = pages.select("url", doc_id.alias("doc_id")).join(doc_labels, "doc_id")
    return filter_urls(pages, url_labels, URL_RULES)


def rule_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Compute quality metrics and flag short, repetitive or mostly boilerplate documents."""
    return apply_quality_rules(_read_documents(spark, source)).drop("clean_text")


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's quality with a model trained on labels outside the held-out fold."""
    docs = _read_documents(spark, source)
    labels = read_table(spark, source, "labels")
    held_out = in_fold(*QUALITY_HOLDOUT)
    scored = score_quality(docs, labels.filter(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Report how many words each document adds to the training mix, and at which positions."""
    return plan_mix(read_table(spark, source, "documents"), default_curriculum())
