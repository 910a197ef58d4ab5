"""Read catalog uploads as numbered lines, from the upload log or from a folder of files.

Text is split on LF only. A trailing newline therefore produces a final empty line unless
``allow_final_newline`` is set. Empty input produces a single empty line.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    posexplode_outer,
    regexp_count,
    regexp_replace,
    split,
    url_decode,
    when,
)

from tillhouse.files import Location, is_hidden
from tillhouse.operators.merging import union_all
from tillhouse.operators.ordering import with_position
from tillhouse.operators.skew import skew_join
from tillhouse.scratch import materialize

_BYTE_ORDER_MARK = "\ufeff"


class Uploads(NamedTuple):
    """Uploaded feeds (one row each) and their lines (``feed_id, line_no, line``, zero-indexed).

    A feed without a file has a single row in ``lines``, with null ``line_no`` and ``line``.
    """

    feeds: DataFrame
    lines: DataFrame


def parse_logged_uploads(
    feeds: DataFrame, allow_final_newline: bool = False
) -> Uploads:
    """Split ``catalog_feeds`` rows into lines, repartitioned to avoid skew from large feeds."""
    content = col("content")
    if allow_final_newline:
        content = regexp_replace(content, r"\n\z", "")
    exploded = posexplode_outer(split(content, "\n")).alias("line_no", "line")
    lines = feeds.select("feed_id", exploded).repartition("feed_id", "line_no")
    return Uploads(feeds, lines.withColumn("line_no", col("line_no").cast("bigint")))


def read_folder_uploads(
    spark: SparkSession, folder: str, allow_final_newline: bool = False
) -> Uploads:
    """Read a folder's UTF-8 files as feeds ``feed_id, file_name``, numbered from 1 in name order.

    Large files are split across tasks. Invalid UTF-8 bytes become replacement characters, and
    subfolders are ignored. Files that Spark treats as hidden, like ``_a.csv``, raise an error.
    """
    location = Location(spark, folder)
    sizes = location.file_sizes()
    if hidden := sorted(filter(is_hidden, sizes)):
        raise ValueError(
            f"Rename or remove these files in {folder}, which Spark hides: {hidden}"
        )
    listing = [
        (feed_id, name, sizes[name]) for feed_id, name in enumerate(sorted(sizes), 1)
    ]
    files = spark.createDataFrame(
        listing, "feed_id bigint, file_name string, size bigint"
    )
    # Without recursive lookup, partition discovery reads key=value subfolders instead of the files.
    raw_lines = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
    path = regexp_replace("_metadata.file_path", "^[^/]*(//[^/]*)?", "")
    feed_lines = raw_lines.filter(
        regexp_count(path, lit("/")) == location.depth() + 1
    ).select(
        url_decode(regexp_replace("_metadata.file_name", r"\+", "%2B")).alias(
            "file_name"
        ),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("row"),
        "value",
    )
    numbered = with_position(feed_lines, ["file_name", "block", "row"], "place")
    file_stats = numbered.groupBy("file_name").agg(
        F.min("place").alias("first_place"),
        count("*").alias("lines_read"),
        F.sum(octet_length("value") + 1).alias("bytes_read"),
    )
    files = materialize(files.join(file_stats, "file_name", "left").fillna(0))

    # Spark's reader drops the BOM and a trailing empty line. Infer both from the file size.
    unread_bytes = col("size") - col("bytes_read")
    needs_empty_line = unread_bytes.isin(0, len(_BYTE_ORDER_MARK.encode()))
    if allow_final_newline:
        needs_empty_line = col("lines_read") == 0
    line_no = coalesce(col("place") - col("first_place"), "lines_read")
    bom = when((line_no == 0) & (unread_bytes > 0), _BYTE_ORDER_MARK)
    lines = union_all(
        skew_join(numbered, files, "file_name"), files.filter(needs_empty_line)
    ).select(
        "feed_id",
        line_no.alias("line_no"),
        concat_ws("", bom, make_valid_utf8("value")).alias("line"),
    )
    return Uploads(files.select("feed_id", "file_name"), lines)
