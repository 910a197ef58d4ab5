"""State for incremental jobs: processed log entries and allocated ids.

Logs have at-least-once delivery. This state is published together with the changes the entries
produce, which makes processing idempotent.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit, pmod, when, xxhash64

from tillhouse.operators.merging import union_all
from tillhouse.operators.pruning import prune_by_keys, prune_by_key_ranges
from tillhouse.operators.sizes import is_small
from tillhouse.scratch import materialize
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.snapshots import Draft, Snapshot, list_periods

_MAX_IDS_TABLE = "greatest_ids"
_SMALL_TABLE_BUCKETS = 4


def filter_unprocessed(
    entries: DataFrame, key: str, snapshot: Snapshot, outcomes_table: str
) -> DataFrame:
    """Return the log entries that have no row yet in the snapshot's ``outcomes_table``."""
    if outcomes_table not in snapshot:
        return entries
    processed_keys = prune_by_keys(snapshot[outcomes_table].select(key), entries, key)
    return entries.join(processed_keys, key, "left_anti")


def insert_missing_rows(
    draft: Draft, table: str, rows: DataFrame, *keys: str, batch: DataFrame
) -> DataFrame:
    """Append the rows whose keys are not yet in the table, and return the inserted rows.

    ``rows`` must be unique by ``keys`` and derived from the materialized ``batch``, which must also
    contain the first key column.
    """
    if table in draft:
        existing_keys = prune_by_keys(draft[table].select(*keys), batch, keys[0])
        rows = rows.join(existing_keys, list(keys), "left_anti").select(*rows.columns)
    return draft.append(**{table: rows})[table]


def deduplicate_and_record(
    draft: Draft, table: str, batch: DataFrame, key: str
) -> DataFrame:
    """Deduplicate a materialized batch, append its unseen entries to a table and return them.

    Unlike streaming ``dropDuplicates``, this combines duplicates before the shuffle, so a heavily
    duplicated entry doesn't overload a single task.
    """
    return insert_missing_rows(draft, table, batch.distinct(), key, batch=batch)


def read_new_entries(
    source: Snapshot, log_table: str, target: Snapshot, checkpoint_table: str
) -> tuple[DataFrame, DataFrame]:
    """Return the entries in a log's new or changed files, and a listing of those files.

    After merging the entries, the caller must append the listing to the target's
    ``checkpoint_table``.
    """
    files = source.list_files(log_table)
    if checkpoint_table not in target:
        return source[log_table], files
    files = materialize(files.subtract(target[checkpoint_table]))
    # Escape the paths, as Spark treats them as globs. Collecting them is fine, since the driver
    # holds them all to plan the scan anyway.
    paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", row.path) for row in files.collect()]
    entries = source.spark.read.schema(source[log_table].schema).parquet(*paths)
    return entries, files


def replace_rows(
    draft: Draft, table: str, stale_keys: DataFrame, rows: DataFrame, period: Column
) -> None:
    """Delete rows matching ``stale_keys`` and insert ``rows``, rewriting only affected periods."""
    keys = stale_keys.columns
    affected = rows
    if table in draft:
        pruned = prune_by_key_ranges(draft[table], stale_keys, keys[0])
        affected = union_all(rows, pruned.join(stale_keys, keys, "left_semi"))

    def merge(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        return existing.join(stale_keys, keys, "left_anti").unionByName(incoming)

    draft.merge_periods(
        table, rows, merge, period, touched=list_periods(affected, period)
    )


def ensure_bucketed(draft: Draft, table: str, key: Column) -> Column:
    """Ensure a table is partitioned by hash bucket of ``key``, and return the bucket expression.

    An update then reads and rewrites only the buckets containing its keys. Rows in other partitions
    are rebucketed, which happens when another job wrote them or the table has outgrown its buckets.
    """
    is_small_table = table not in draft or is_small(draft[table])
    num_buckets = (
        _SMALL_TABLE_BUCKETS if is_small_table else get_shuffle_partitions(draft.spark)
    )
    bucket = format_string(
        f"%d-of-{num_buckets}", pmod(xxhash64(key), lit(num_buckets))
    )
    if stale_partitions := [
        name for name in draft.periods(table) if not name.endswith(f"-of-{num_buckets}")
    ]:
        rows = draft.read_periods(table, stale_partitions)
        affected = [*stale_partitions, *list_periods(rows, bucket)]
        draft.write_periods(
            table, draft.read_periods(table, affected), bucket, only=affected
        )
    return bucket


def get_max_ids(draft: Draft, *tables: str) -> list[int]:
    """Return the maximum of each table's first column, after which new ids are allocated.

    A name like ``order_product.order_id`` selects another column. An empty table returns 0. The
    values are saved in the draft as high-water marks, so the next call skips all older rows.
    """

    def query_max_ids(lower_bounds: dict[str, int | None]) -> dict[str, int]:
        id_dfs = []
        for name, lower_bound in lower_bounds.items():
            table, _, column = name.partition(".")
            key = col(column or draft[table].columns[0])
            rows = draft[table].select(lit(name).alias("name"), key.alias("id"))
            id_dfs.append(
                rows if lower_bound is None else rows.filter(col("id") >= lower_bound)
            )
        max_exprs = (
            F.max(when(col("name") == name, col("id"))) for name in lower_bounds
        )
        results = zip(lower_bounds, union_all(*id_dfs).agg(*max_exprs).first())
        return {name: value for name, value in results if value is not None}

    high_water_marks = draft.notes.get(_MAX_IDS_TABLE, {})
    max_ids = query_max_ids({name: high_water_marks.get(name) for name in tables})
    if to_rescan := [
        name for name in tables if name in high_water_marks and name not in max_ids
    ]:
        max_ids |= query_max_ids(dict.fromkeys(to_rescan))
    draft.notes[_MAX_IDS_TABLE] = high_water_marks | max_ids
    return [max_ids.get(name, 0) for name in tables]
