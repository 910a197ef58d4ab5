"""Matching search terms against names, using an n-gram index to avoid a cross join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_max,
    col,
    explode,
    instr,
    lit,
    lower,
    regexp_like,
    sequence,
    struct,
    substring,
    transform,
    when,
)

from tillhouse.functions.search_terms import (
    is_literal_term,
    literal_segments,
    term_regex,
)
from tillhouse.operators.skew import skew_join, repartition_evenly
from tillhouse.scratch import materialize

# Terms and names are joined on n-grams of these lengths. Length 0 covers terms with no literal text.
_NGRAM_LENGTHS = (0, 1, 3, 6)


def _explode_ngrams(df: DataFrame, text_column: str) -> DataFrame:
    """Explode each row into one row per distinct n-gram, ``gram``, of the row's ``length``."""
    length, start = col("length"), col("start")
    last_start = when(length == 0, 1).otherwise(F.length(text_column) - length + 1)
    return (
        df.filter(F.length(text_column) >= length)
        .withColumn("start", explode(sequence(lit(1), last_start)))
        .withColumn("gram", substring(text_column, start, length))
        .filter(instr(text_column, col("gram")) == start)
        .drop("length", "start")
    )


def _extract_term_ngrams(terms: DataFrame) -> DataFrame:
    """Return ``term, gram`` for the longest indexed n-grams that every match must contain."""
    segments = array_append(literal_segments(col("term")), "")
    max_length = array_max(transform("pieces", lambda segment: F.length(segment)))
    ngram_length = array_max(
        F.filter(lit(list(_NGRAM_LENGTHS)), lambda size: size <= max_length)
    )
    term_segments = terms.select("term", segments.alias("pieces")).select(
        "term", ngram_length.alias("length"), explode("pieces").alias("piece")
    )
    return _explode_ngrams(term_segments, "piece").select("term", "gram")


def match_terms(terms: DataFrame, records: DataFrame) -> DataFrame:
    """Return ``term, id`` for each distinct, lower-cased ``term`` and each ``name`` it matches.

    Each term uses its rarest n-gram as a blocking key and is tested only on names that contain it.
    A term with no literal text joins to every name, so on large tables prefer a name length lookup.
    """
    term_ngrams = materialize(_extract_term_ngrams(terms))
    name = col("name")
    names = repartition_evenly(records.select("id", lower(name).alias("name")), "id")
    lengths = explode(lit(list(_NGRAM_LENGTHS)))
    postings = _explode_ngrams(names.withColumn("length", lengths), "name")
    relevant_postings = skew_join(
        postings, term_ngrams.select("gram").distinct(), "gram", "left_semi"
    )

    blocking_keys = (
        skew_join(term_ngrams, relevant_postings.groupBy("gram").count(), "gram")
        .groupBy("term")
        .agg(F.min(struct("count", "gram"))["gram"].alias("gram"))
        .withColumn(
            "regex", when(~is_literal_term(col("term")), term_regex(col("term")))
        )
    )
    is_match = when(col("regex").isNull(), name.contains(col("term"))).otherwise(
        regexp_like(name, col("regex"))
    )
    return (
        skew_join(postings, materialize(blocking_keys), "gram")
        .filter(is_match)
        .select("term", "id")
    )
