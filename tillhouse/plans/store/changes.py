"""Row-level diffs between two snapshots of the store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, lit, max_by, struct, when

from tillhouse.functions.checks import first_matching_rule
from tillhouse.model import STORED_TABLES
from tillhouse.operators.merging import union_all
from tillhouse.plans.store.refresh import apply_logs
from tillhouse.scratch import new_scratch_path
from tillhouse.sources.snapshots import Snapshot, read_snapshot


def compare_tables(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two versions of a table, using its first column as the join key.

    Returns ``row_id, change, columns``. ``change`` is ``added``, ``removed`` or ``changed``.
    ``columns`` lists the differing columns for changed rows and is empty otherwise.
    """
    key, *value_cols = before.columns
    old, new = col("old"), col("new")

    def pack_values(df: DataFrame, alias: str) -> DataFrame:
        return df.select(col(key).alias("row_id"), struct(*value_cols).alias(alias))

    change_type = first_matching_rule(
        (old.isNull(), "added"), (new.isNull(), "removed")
    )
    changed_cols = (
        when(change_type.isNull() & ~old[name].eqNullSafe(new[name]), name)
        for name in value_cols
    )
    return (
        pack_values(before, "old")
        .join(pack_values(after, "new"), "row_id", "full")
        .filter(~old.eqNullSafe(new))
        .select(
            "row_id",
            change_type.otherwise("changed").alias("change"),
            array_compact(array(*changed_cols)).alias("columns"),
        )
    )


def compare_stores(before: Snapshot, after: Snapshot) -> DataFrame:
    """Diff every stored table, without reading folders that both snapshots share."""

    def diff_table(name: str) -> DataFrame:
        old = before.read_unshared(name, after)
        new = after.read_unshared(name, before)
        return compare_tables(old, new).select(lit(name).alias("table_name"), "*")

    return union_all(*map(diff_table, STORED_TABLES))


def extract_exported_table(
    entries: DataFrame, name: str, columns: list[str]
) -> DataFrame:
    """Extract one table from a multi-table export, keeping the latest entry for each row."""
    key, *value_cols = columns
    latest_values = max_by(struct(*value_cols), "entry_id").alias("last")
    grouped = entries.filter(col("table_name") == name).groupBy(
        col("row_id").alias(key)
    )
    return grouped.agg(latest_values).select(key, "last.*")


def export_changes(spark: SparkSession, source: str) -> DataFrame:
    """List the rows and columns in which the later export differs from the stored tables."""
    shop = read_snapshot(spark, source)

    def diff_table(name: str) -> DataFrame:
        later = extract_exported_table(shop["later_export"], name, shop[name].columns)
        return compare_tables(shop[name], later).select(
            lit(name).alias("table_name"), "*"
        )

    return union_all(*map(diff_table, STORED_TABLES))


def store_changes(
    spark: SparkSession, source: str, later: str | None = None
) -> DataFrame:
    """List the rows that a refresh would add or change, without publishing it.

    If ``later`` is given, diff the source against the snapshot at that path instead.
    """
    before = read_snapshot(spark, source)
    if later:
        return compare_stores(before, read_snapshot(spark, later))
    return compare_stores(before, apply_logs(before, before, new_scratch_path(spark)))
