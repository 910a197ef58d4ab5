"""Read and write JSON documents of the form ``{"key": [...]}`` with arbitrarily long lists.

Each list element is on its own line, so the document is valid JSON that executors can still
serialize and parse in parallel.
"""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    substr,
    to_json,
    when,
)

from tillhouse.files import Location
from tillhouse.operators.ordering import with_position
from tillhouse.scratch import materialize

_FIRST, _NEXT = "  ", ", "


def _encode(element: Column) -> Column:
    """Serialize a value of any type to JSON; ``to_json`` alone does not accept plain strings."""
    json_array = to_json(array(element))
    return regexp_replace(json_array, r"\A\[|\]\z", "")


def write_list_document(
    df: DataFrame, element: Column, sort_key: Column, key: str, path: str
) -> None:
    """Write a new JSON file with one ``element`` per row, ordered by a unique ``sort_key``."""
    spark = df.sparkSession
    encoded = materialize(
        df.select(sort_key.alias("place"), _encode(element).alias("text"))
    )
    is_first = col("place") == encoded.agg(F.min("place")).scalar()
    line = concat(when(is_first, _FIRST).otherwise(_NEXT), "text")
    staging = Location(spark, f"{path}.pieces").make_temporary_folder()
    try:
        header = staging / "head"
        body = staging / "body"
        footer = staging / "tail"
        header.write_text(f"{{{json.dumps(key)}: [\n")
        encoded.orderBy("place").select(line).write.text(str(body), compression="none")
        footer.write_text("]}\n")
        part_files = sorted(
            body.names(), key=lambda name: (int(name.split("-")[1]), name)
        )
        Location(spark, path).join_from(
            [header, *(body / name for name in part_files), footer]
        )
    finally:
        staging.remove()


def read_list_document(
    spark: SparkSession, path: str, element_type: str, numbered: bool = False
) -> DataFrame:
    """Read a :func:`write_list_document` file into one row per ``element``.

    If ``numbered`` is set, add a ``position`` column.
    """
    text = col("value")
    json_array = concat(lit("["), substr(text, lit(len(_FIRST) + 1)), lit("]"))
    element = from_json(json_array, f"array<{element_type}>", {"mode": "FAILFAST"})[0]
    lines = spark.read.text(path).filter(
        text.startswith(_FIRST) | text.startswith(_NEXT)
    )
    if not numbered:
        return lines.select(element.alias("element"))
    with_sort_keys = lines.select(
        element.alias("element"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("row"),
    )
    return with_position(with_sort_keys, ["block", "row"], "position").select(
        "element", "position"
    )
