"""Parse and validate catalog feeds.

A feed is a text of LF-separated ``category|category,name,price`` lines, with no header, quoting
or trimming. It is accepted only if every line is valid and has a new product name. Names are
compared in lowercase.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    format_string,
    get,
    lower,
    size,
    split,
    struct,
    when,
)

from tillhouse.functions.checks import first_matching_rule
from tillhouse.functions.money import parse_price
from tillhouse.operators.claims import resolve_claims
from tillhouse.operators.merging import union_all
from tillhouse.operators.pruning import prune_by_semi_join
from tillhouse.operators.skew import skew_join
from tillhouse.scratch import materialize
from tillhouse.sources.snapshots import open_draft, read_snapshot
from tillhouse.sources.uploads import Uploads, read_folder_uploads, parse_logged_uploads

# Error messages returned verbatim to the uploader.
NO_FILE = "Field file is missing."
BAD_FIELD_COUNT = "Incorrect number of values on line %d."
BAD_PRICE = "Incorrect price on line %d."
NAME_TAKEN = "Product %s already exists."

_FIELD_COUNT = 3
_LINE_KEY = ["feed_id", "line_no"]


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse typed columns and add ``problem``: ``no_file``, ``field_count``, ``price`` or null."""
    is_complete = col("field_count") == _FIELD_COUNT
    categories, name, price = (
        when(is_complete, get("fields", i)) for i in range(_FIELD_COUNT)
    )
    problem = first_matching_rule(
        (col("line").isNull(), "no_file"),
        (~is_complete, "field_count"),
        (col("price").isNull(), "price"),
    )
    return (
        lines.withColumn("fields", split("line", ","))
        .withColumn("field_count", size("fields"))
        .withColumns(
            {
                "categories": split(categories, r"\|"),
                "name": name,
                "price": parse_price(price),
            }
        )
        .withColumn("problem", problem)
        .drop("fields")
    )


def read_lines(uploads: Uploads) -> DataFrame:
    """Parse the uploaded lines and materialize them for reuse by downstream checks."""
    lines = parse_lines(uploads.lines).drop("line", "field_count")
    return materialize(lines.withColumn("name_key", lower("name")))


def _find_name_conflicts(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return lines whose name is already in the catalog (``stored``) or appears on another line.

    Only these lines can fail the name uniqueness check.
    """
    feed_names = lines.select(*_LINE_KEY, "name", "name_key").dropna()
    existing_names = prune_by_semi_join(
        products.select(lower("name").alias("name_key")), feed_names, "name_key"
    )
    duplicate_names = (
        union_all(feed_names, existing_names)
        .groupBy("name_key")
        .agg(count("*").alias("uses"), count("feed_id").alias("lines"))
        .filter((col("uses") > 1) & (col("lines") > 0))
        .select("name_key", (col("uses") > col("lines")).alias("stored"))
    )
    return materialize(skew_join(feed_names, duplicate_names, "name_key"))


def _find_standalone_errors(lines: DataFrame, conflicts: DataFrame) -> DataFrame:
    """Return lines that fail regardless of other feeds.

    These are malformed, or duplicate a name in the catalog or earlier in the same feed.
    """
    new_name_lines = conflicts.filter(~col("stored"))
    first_occurrences = new_name_lines.groupBy("feed_id", "name_key").agg(
        F.min("line_no").alias("line_no")
    )
    duplicates = conflicts.join(first_occurrences, _LINE_KEY, "left_anti")
    malformed = lines.filter(col("problem").isNotNull())
    return union_all(
        malformed.select(*_LINE_KEY, "problem"), duplicates.select(*_LINE_KEY, "name")
    )


def _build_validation_results(feeds: DataFrame, errors: DataFrame) -> DataFrame:
    """Return one row per feed with its first error, if any.

    On the same line, a parse error (``problem``) takes precedence over a name conflict.
    """
    problem = col("problem")
    message = first_matching_rule(
        (problem == "no_file", NO_FILE),
        (problem == "field_count", format_string(BAD_FIELD_COUNT, "line_no")),
        (problem == "price", format_string(BAD_PRICE, "line_no")),
    ).otherwise(format_string(NAME_TAKEN, "name"))
    first_error = F.min(
        struct("line_no", problem.isNull(), message.alias("message"))
    ).alias("fault")
    return feeds.join(
        errors.groupBy("feed_id").agg(first_error), "feed_id", "left"
    ).select(
        "feed_id",
        col("fault").isNull().alias("accepted"),
        "fault.line_no",
        "fault.message",
    )


def validate_feeds_independently(
    feeds: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Validate each feed against the catalog, ignoring conflicts with other feeds."""
    return _build_validation_results(
        feeds, _find_standalone_errors(lines, _find_name_conflicts(lines, products))
    )


def validate_feeds_sequentially(
    feeds: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Validate feeds as if they were applied in ``feed_id`` order.

    An accepted feed reserves its product names against all later feeds. A rejected feed does not.
    """
    conflicts = _find_name_conflicts(lines, products)
    standalone_errors = materialize(_find_standalone_errors(lines, conflicts))
    candidates = skew_join(
        conflicts,
        standalone_errors.select("feed_id").distinct(),
        "feed_id",
        "left_anti",
    )
    name_owners = resolve_claims(
        candidates.select("feed_id", "name_key").toDF("claimant", "item")
    )
    cross_feed_errors = skew_join(
        conflicts, name_owners.withColumnRenamed("item", "name_key"), "name_key"
    ).filter(col("claimant") < col("feed_id"))
    return _build_validation_results(
        feeds, union_all(standalone_errors, cross_feed_errors)
    )


def rejected_feeds(feeds: DataFrame, validation_results: DataFrame) -> DataFrame:
    """Return the full record of each rejected feed with its first error."""
    errors = validation_results.filter(~col("accepted")).select(
        "feed_id", "line_no", "message"
    )
    return feeds.join(errors, "feed_id")


def _read_uploads(
    spark: SparkSession,
    source: str | None,
    folder: str | None,
    allow_final_newline: bool = False,
) -> Uploads:
    if folder:
        return read_folder_uploads(spark, folder, allow_final_newline)
    if source:
        return parse_logged_uploads(
            read_snapshot(spark, source)["catalog_feeds"], allow_final_newline
        )
    raise ValueError("Name a source or a folder of feeds to read.")


def catalog_feed_lines(
    spark: SparkSession,
    source: str | None = None,
    target: str | None = None,
    feed_folder: str | None = None,
) -> DataFrame:
    """Publish uploads as numbered, typed lines, writing invalid lines separately for repair.

    If ``feed_folder`` is set, read its files instead of the source's upload log.
    """
    uploads = _read_uploads(spark, source, feed_folder)
    lines = materialize(parse_lines(uploads.lines.dropna()))
    is_valid = col("problem").isNull()
    draft = open_draft(spark, target)
    draft.write(
        sound_feed_lines=lines.filter(is_valid),
        faulty_feed_lines=lines.filter(~is_valid),
    )
    published = draft.commit()
    return union_all(published["sound_feed_lines"], published["faulty_feed_lines"])


def catalog_validation(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    feed_folder: str | None = None,
    allow_final_newline: bool = False,
) -> DataFrame:
    """Validate each upload independently against the existing catalog and quarantine failures.

    If ``feed_folder`` is set, read its files instead of the source's upload log.
    """
    uploads = _read_uploads(spark, source, feed_folder, allow_final_newline)
    products = read_snapshot(spark, source)["products"]
    draft = open_draft(spark, target)
    draft.write(
        catalog_validation=validate_feeds_independently(
            uploads.feeds, read_lines(uploads), products
        )
    )
    draft.write(
        invalid_feeds=rejected_feeds(uploads.feeds, draft["catalog_validation"])
    )
    return draft.commit()["catalog_validation"]


def catalog_feed_replay(
    spark: SparkSession, source: str, allow_final_newline: bool = False
) -> DataFrame:
    """Dry-run the uploads in order and report which would load, without modifying the catalog."""
    shop = read_snapshot(spark, source)
    feeds = shop["catalog_feeds"]
    lines = read_lines(parse_logged_uploads(feeds, allow_final_newline))
    products_added = (
        when(col("accepted"), col("count")).otherwise(0).alias("products_added")
    )
    return (
        validate_feeds_sequentially(feeds, lines, shop["products"])
        .join(lines.groupBy("feed_id").count(), "feed_id", "left")
        .select("feed_id", "accepted", "line_no", "message", products_added)
    )
