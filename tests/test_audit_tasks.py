"""Tests that the integrity audit scales its task count with the input size."""

from decimal import Decimal

from pyspark.sql.functions import col, count_if, spark_partition_id

from tests.support import assert_matches_sql, write_export, collect_sorted_rows
from tillhouse.definitions import load_sql_definitions
from tillhouse.plans.store import audits


def test_join_limits_order_lines_per_task(skewed, tmp_path, monkeypatch):
    row_counts = []
    original_find_violations = audits.find_violations

    def spy_find_violations(rules):
        by_partition = rules["order_product"].rows.groupBy(
            spark_partition_id(), "has_order"
        )
        row_counts.extend(
            collect_sorted_rows(
                by_partition.agg(count_if(~col("has_product")).alias("rows")), "rows"
            )
        )
        return original_find_violations(rules)

    monkeypatch.setattr(audits, "find_violations", spy_find_violations)
    skewed.conf.set("spark.tillhouse.taskRows", "100")
    original_conf = skewed.conf.getAll
    lines = [(i, i, i, i % 7) for i in range(1200)]
    source = write_export(
        tmp_path, order_product=lines, products=[(1, "Rake", Decimal(0))]
    )
    result = audits.store_integrity_audit(skewed, source)
    assert assert_matches_sql(
        result, load_sql_definitions()["store_integrity_audit"], source
    )
    assert max(row_counts)[0] < 200
    assert result.sparkSession is skewed and skewed.conf.getAll == original_conf
