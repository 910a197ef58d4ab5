"""Sales over time. Orders are attributed to the day and month in which they were created."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_distinct, explode, lag, lit

from tillhouse.functions.aggregates import sum_money, safe_divide, total
from tillhouse.functions.dates import (
    ALL_TIME,
    to_day,
    format_month,
    month_start,
    format_year,
)
from tillhouse.functions.money import line_amount
from tillhouse.functions.statuses import is_complete
from tillhouse.model import Tables
from tillhouse.operators.calendar import explode_months, fill_missing_days
from tillhouse.operators.merging import union_all
from tillhouse.operators.ordering import with_preceding_aggregates, preceding_sum
from tillhouse.operators.skew import skew_join
from tillhouse.plans.relations import (
    select_categories,
    customer_key,
    get_order_lines,
    get_category_memberships,
    select_products,
)
from tillhouse.plans.sales.coverage import count_orders
from tillhouse.plans.sales.statistics import units_by_category
from tillhouse.scratch import materialize
from tillhouse.sources.snapshots import read_snapshot


def sales_by_day(orders: DataFrame) -> DataFrame:
    """Aggregate daily orders, customers and completed revenue, with 7-day and running revenue."""
    daily_totals = orders.groupBy(to_day("created_at").alias("day")).agg(
        count("*").alias("order_count"),
        count_distinct(customer_key()).alias("customers"),
        sum_money("price", is_complete()).alias("revenue"),
    )
    # An unpartitioned window is safe here because there is only one row per day.
    day_window = Window.orderBy("day")
    return fill_missing_days(daily_totals).withColumns(
        {
            "revenue_7d": F.sum("revenue").over(day_window.rowsBetween(-6, 0)),
            "revenue_to_date": F.sum("revenue").over(day_window),
        }
    )


def _monthly_category_sales(tables: Tables) -> DataFrame:
    """Return partial aggregates that sum to the sales per category and month.

    Rows with a null ``category_id`` sum to the total for the whole catalog.
    """
    links = tables["category_product"]
    memberships = skew_join(
        get_category_memberships(tables),
        select_products(tables),
        "product_id",
        "left_semi",
        probe=links,
    )
    memberships = memberships.drop("category_name")
    completed_orders = tables["shop_orders"].filter(is_complete())
    lines = get_order_lines(
        tables, completed_orders, month_start("created_at").alias("month")
    )
    sales = (
        lines.groupBy("product_id", "month")
        .agg(F.sum("quantity").alias("units"))
        .join(select_products(tables, "price"), "product_id")
        .withColumn("revenue", line_amount(col("units"), col("price")))
    )
    rollup_memberships = union_all(memberships, select_products(tables))
    return union_all(
        skew_join(rollup_memberships, sales, "product_id", probe=links),
        count_orders(lines, "month", memberships, tables),
    )


def roll_up_categories(tables: Tables) -> DataFrame:
    """Roll up each category's completed sales and revenue share by month, by year and overall."""
    # Each order belongs to one month, so even distinct order counts are additive across months.
    periods = array(format_month("month"), format_year("month"), lit(ALL_TIME))
    sales = materialize(
        _monthly_category_sales(tables)
        .withColumn("period", explode(periods))
        .groupBy("category_id", "period")
        .agg(
            *(
                F.sum(metric).alias(metric)
                for metric in ("units", "order_count", "revenue")
            )
        )
    )
    total_revenue = sales.filter(col("category_id").isNull()).select(
        "period", col("revenue").alias("overall")
    )
    return skew_join(
        sales.join(select_categories(tables), "category_id"), total_revenue, "period"
    ).select(
        "category_id",
        "period",
        "name",
        "units",
        "order_count",
        "revenue",
        safe_divide(col("revenue"), col("overall")).alias("share"),
    )


def rank_categories_by_month(tables: Tables) -> DataFrame:
    """Rank categories by units sold in each month, with the month-over-month rank change."""
    orders = tables["shop_orders"].withColumn("month", month_start("created_at"))
    lines = get_order_lines(tables, orders.filter(is_complete()), "month")
    units_sold = lines.groupBy("product_id", "month").agg(
        total("quantity").alias("sold")
    )
    month_bounds = (
        lit(bound).cast("date")
        for bound in orders.agg(F.min("month"), F.max("month")).first()
    )
    monthly_sales = (
        select_categories(tables)
        .withColumn("month", explode_months(*month_bounds))
        .join(
            units_by_category(units_sold, tables, "month"),
            ["month", "category_id"],
            "left",
        )
        .groupBy("month", "name")
        .agg(total("sold").alias("sold"))
        .withColumn("most_first", -col("sold"))
    )
    ranked = with_preceding_aggregates(
        monthly_sales,
        ["month"],
        ["most_first", "name"],
        {"ahead": preceding_sum(lit(1))},
    )
    rank = col("ahead") + 1
    previous_rank = lag(rank).over(Window.partitionBy("name").orderBy("month"))
    return ranked.select(
        "month",
        "name",
        "sold",
        rank.alias("position"),
        (previous_rank - rank).alias("climb"),
    )


def daily_sales(spark: SparkSession, source: str) -> DataFrame:
    """Report orders, customers and completed revenue per day, including days with no orders."""
    return sales_by_day(read_snapshot(spark, source)["shop_orders"])


def category_revenue_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Report each category's completed units, orders and revenue by month, year and overall."""
    return roll_up_categories(read_snapshot(spark, source))


def category_rank_movement(spark: SparkSession, source: str) -> DataFrame:
    """Report each category's monthly rank and its change from the previous month."""
    return rank_categories_by_month(read_snapshot(spark, source))
