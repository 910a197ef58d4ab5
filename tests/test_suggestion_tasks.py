"""Test that category suggestion scales its partition count with the number of candidate scores."""

from decimal import Decimal

from pyspark.sql.functions import spark_partition_id

from tests.support import assert_rows_equal, write_export, collect_sorted_rows
from tillhouse.plans.models import categories


def test_score_partition_sizes_are_bounded(spark, tmp_path, monkeypatch):
    partition_sizes = []
    original_top_per_group = categories.top_per_group

    def spy_top_per_group(scores_df, *args):
        partition_sizes.extend(
            collect_sorted_rows(
                scores_df.groupBy(spark_partition_id()).count(), "count"
            )
        )
        return original_top_per_group(scores_df, *args)

    monkeypatch.setattr(categories, "top_per_group", spy_top_per_group)
    session = spark.newSession()
    session.conf.set("spark.tillhouse.taskRows", "1000")
    source = write_export(
        tmp_path,
        products=[(i, "Plain", Decimal(1)) for i in range(620)],
        categories=[(i, str(i)) for i in range(20)],
        category_product=[(i, 5 * i + 1, i) for i in range(20)],
    )
    grouped_suggestions = categories.category_suggestion(session, source).groupBy(
        "position", "category_id"
    )
    assert_rows_equal(
        grouped_suggestions.count(), [(1, 0, 600), (2, 1, 600), (3, 2, 600)]
    )
    assert max(partition_sizes)[0] < 2000
