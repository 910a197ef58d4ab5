"""Non-payment prediction at order intake.

Uses logistic regression on the order's value, size and time of day, and the customer's historical
unpaid rate.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, exp, log, zeroifnull

from tillhouse.functions.dates import start_of_day
from tillhouse.model import Tables
from tillhouse.operators.regression import fit_weights, linear_predictor, log_scale
from tillhouse.operators.skew import skew_join
from tillhouse.plans.models.saved import saved_model
from tillhouse.plans.relations import select_orders, customer_key, with_order_sizes
from tillhouse.scratch import materialize
from tillhouse.sources.snapshots import Draft, Snapshot, read_snapshot

MODEL_TABLE = "unpaid_order_model"
# Smoothing strength: a customer's own unpaid rate outweighs the global rate above this many orders.
_PRIOR_ORDERS = 6


def build_payment_dataset(tables: Tables) -> DataFrame:
    """Return orders with a positive escrow amount, with intake features and an ``unpaid`` label."""
    payable_escrows = tables["escrows"].filter(col("amount") > 0)
    orders = select_orders(
        tables["shop_orders"], customer_key(), "price", "created_at"
    ).join(
        payable_escrows.select("order_id", (~col("paid")).alias("unpaid")), "order_id"
    )
    return with_order_sizes(orders, tables)


def _features(base_rate: float) -> dict[str, Column]:
    smoothed_rate = (zeroifnull("unpaid_orders") + _PRIOR_ORDERS * base_rate) / (
        zeroifnull("orders") + _PRIOR_ORDERS
    )
    hour = F.hour("created_at")
    return {
        "customer_record": log(smoothed_rate / (1 - smoothed_rate)),
        "price": log_scale("price"),
        "lines": log_scale("lines"),
        **{
            f"from_hour_{start}": hour.between(start, start + 5) for start in (0, 6, 12)
        },
    }


def train_payment_model(draft: Draft, orders: DataFrame) -> None:
    """Train on payable orders and save per-customer statistics and model weights to the draft."""
    count_exprs = (
        count("*").alias("orders"),
        count_if("unpaid").alias("unpaid_orders"),
    )
    totals = orders.agg(*count_exprs).first()
    base_rate = (totals.unpaid_orders + 1) / (totals.orders + 2)
    draft.write(payment_records=orders.groupBy("email").agg(*count_exprs))

    # Leave-one-out: exclude each order from its customer's statistics, as at scoring time.
    examples = skew_join(orders, draft["payment_records"], "email").withColumns(
        {
            "orders": col("orders") - 1,
            "unpaid_orders": col("unpaid_orders") - col("unpaid").cast("int"),
        }
    )
    weights = fit_weights(examples, _features(base_rate), col("unpaid"), logistic=True)
    draft.notes[MODEL_TABLE] = {"unpaid_share": base_rate, "weights": weights}


def predict_unpaid(model: Snapshot, orders: DataFrame) -> DataFrame:
    """Add the predicted ``probability`` of non-payment to each order."""
    params = model.notes[MODEL_TABLE]
    log_odds = linear_predictor(params["weights"], _features(params["unpaid_share"]))
    with_stats = skew_join(orders, model["payment_records"], "email", "left")
    return with_stats.select(
        *orders.columns, (1 / (1 + exp(-log_odds))).alias("probability")
    )


def unpaid_order_model(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: date = date(2025, 9, 1),
    model: str | None = None,
) -> DataFrame:
    """Train on orders created before ``cutoff``; predict non-payment probability for the rest.

    Set ``model`` to the target of an earlier run to reuse its model and skip training.
    """
    orders = materialize(build_payment_dataset(read_snapshot(spark, source)))
    before_cutoff = col("created_at") < start_of_day(cutoff)
    fitted_model = saved_model(
        spark,
        model,
        target,
        lambda draft: train_payment_model(draft, orders.filter(before_cutoff)),
    )
    return predict_unpaid(fitted_model, orders.filter(~before_cutoff)).select(
        "order_id", "unpaid", "probability"
    )
