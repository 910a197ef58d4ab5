"""Corpus preprocessing pipeline: language filtering, deduplication, PII masking, mixing and BPE.

Each stage takes a SparkSession, the previous stage's output and the corpus directory.
Every stage except the last preserves the input columns, including any extra ones. All stages
accept an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillhouse.llm import queries
from tillhouse.llm.bpe import encode_and_decode
from tillhouse.llm.corpus import read_table, limit_arrow_batch_size
from tillhouse.llm.language import drop_unidentified
from tillhouse.llm.mixing import mix_documents
from tillhouse.llm.pii import fit_personal_data_model, redact
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in the corpus."""
    limit_arrow_batch_size(spark)
    return drop_unidentified(docs, queries.fit_corpus_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest ``doc_id`` in each group."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars``. No rows are dropped."""
    limit_arrow_batch_size(spark)
    redacted_df = redact(docs, fit_personal_data_model(docs))
    return redacted_df.withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target size and sort into training order."""
    return mix_documents(docs, queries.default_curriculum())


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id, n_tokens, token_ids, decoded`` for each row. Null text yields no tokens."""
    limit_arrow_batch_size(spark)
    return encode_and_decode(docs, queries.tokenizer_path(queries.WORD_VOCABULARY))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("pii", mask_personal_data),
    ("mixing", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
