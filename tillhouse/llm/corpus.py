"""Shared helpers for corpus operators: table loading, word splitting and skew-safe joins."""

from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    regexp_count,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillhouse.session import get_shuffle_partitions

# Words are delimited by ASCII whitespace, consistent with ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
DOCUMENT_KEY_COLUMN = "document_key"

# A group is hot if it would fill more than 1/N of an average shuffle partition; this sets N.
_HOT_GROUPS_PER_PARTITION = 4
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a Parquet table, such as ``documents``, from a corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 2 MiB, unless the session already sets a limit.

    Each batch is copied several times in transit, and all copies use off-heap executor memory.
    """
    spark.conf.set(_ARROW_BATCH_BYTES_KEY, spark.conf.get(_ARROW_BATCH_BYTES_KEY, "2m"))


def sanitized_text() -> Column:
    """Return ``text`` with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def word_count(text: Column) -> Column:
    """Count the words in a text."""
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether ``doc_id``, as a string, hashes to ``fold`` by CRC-32; false for null ids."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def hash_uniform(*columns: Column | str) -> Column:
    """Hash the given columns to a deterministic pseudorandom number between 0 and 1."""
    return (xxhash64(*columns) / 2.0**64 + 0.5).alias("draw")


def document_key(*content: Column) -> Column:
    """Build a non-null key shared only by duplicate rows. It sorts by id, with null ids last."""
    return struct(
        col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        xxhash64(*content).alias("content"),
    ).alias(DOCUMENT_KEY_COLUMN)


def make_arrow_udf(
    func: Callable[[Any], Any], return_type: str
) -> Callable[[Column], Column]:
    """Wrap a scalar function as a UDF that runs on Arrow batches."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(values: pa.Array) -> pa.Array:
        return pa.array([func(value.as_py()) for value in values], arrow_type)

    return arrow_udf(apply, spark_type)


def fetch_documents(keys_df: DataFrame, docs: DataFrame, key: Column) -> DataFrame:
    """Join on :data:`DOCUMENT_KEY_COLUMN` to add a ``document`` struct of all ``docs`` columns.

    Documents are deduplicated by key, and each task drops its local duplicates before the shuffle.
    """
    keyed_docs = docs.select(key, struct("*").alias("document"))
    tiebreaker = col("document").dropFields("text").cast("string")
    row_number = F.row_number().over(
        Window.partitionBy(DOCUMENT_KEY_COLUMN).orderBy(tiebreaker)
    )
    return keys_df.join(
        keyed_docs.withColumn("place", row_number).where("place = 1").drop("place"),
        DOCUMENT_KEY_COLUMN,
    )


def skew_join_groups(
    df: DataFrame, groups: DataFrame, join_key: str, count_column: str
) -> DataFrame:
    """Join each row to its group, using the row counts in ``count_column`` to detect skew.

    Hot groups are broadcast, so only rows in the remaining groups are shuffled. The broadcast is
    small because, by definition, there are fewer than four hot groups per shuffle partition. Both
    DataFrames are read more than once and should be persisted.
    """
    total_rows = groups.agg(F.sum(count_column)).first()[0] or 0
    max_hot_groups = _HOT_GROUPS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    is_hot = col(count_column) > total_rows / max_hot_groups
    hot_groups = groups.where(is_hot).drop(count_column)
    cold_groups = groups.where(~is_hot).drop(count_column)
    cold_rows = df.join(broadcast(hot_groups.select(join_key)), join_key, "left_anti")
    return df.join(broadcast(hot_groups), join_key).unionByName(
        cold_rows.join(cold_groups, join_key)
    )
