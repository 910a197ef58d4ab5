"""The item co-occurrence graph, in which items are connected by the baskets they share."""

import sys
from functools import partial

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, xxhash64

from tillhouse.functions.aggregates import total
from tillhouse.operators.baskets import Baskets
from tillhouse.operators.blocks import (
    BLOCK_ROWS,
    Block,
    Blocks,
    OutgoingMessages,
    messages_to_rows,
)
from tillhouse.operators.merging import explode_rows
from tillhouse.scratch import drop_materialized, materialize

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Scores are materialized after this many iterations, which keeps Spark's query plans short.
_CHECKPOINT_INTERVAL = 4


def page_rank(
    baskets: Baskets, iterations: int, damping: float, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return PageRank ``item, score`` for items with a neighbour, weighting edges by shared baskets.

    The edge list is never built. An item receives the sum of all contributions to a basket minus
    its own, so an iteration is linear in the total basket size.

    Baskets stay in blocks of about ``block_rows`` members, and an iteration shuffles one value in
    each direction per distinct item of a block. Members of bulk baskets are partitioned by item.
    """
    members = materialize(baskets.members.filter(col("size") > 1).dropna(subset="item"))
    items = materialize(
        members.groupBy("item").agg(
            count("*").alias("baskets"), F.sum(col("size") - 1).alias("weight")
        )
    )
    item_count, member_count = items.agg(count("*"), total("baskets")).first()
    even_share = 1 / max(item_count, 1)
    blocks = Blocks(items.sparkSession, member_count, block_rows)
    partition_key = when(col("size") > baskets.largest_ordinary, col("item"))
    blocks.keep(
        blocks.pack(
            partial(_index_block, baskets.largest_ordinary, even_share),
            members=members.select(
                "*", blocks.home(partition_key.otherwise(col("basket")))
            ),
            items=items.select("*", blocks.home("item")),
        )
    )
    drop_materialized(members)
    drop_materialized(items)

    rescore = partial(_compute_scores, (1 - damping) * even_share, damping)
    scores = blocks.kept("scores")
    for completed in range(0, iterations, _CHECKPOINT_INTERVAL):
        previous_scores = scores
        for _ in range(min(_CHECKPOINT_INTERVAL, iterations - completed)):
            contributions = blocks.step(
                partial(_send_contributions, rescore), scores, "items", "routes", "bulk"
            )
            scores = blocks.step(_aggregate_contributions, contributions, "members")
        scores = materialize(
            blocks.step(
                partial(_store_scores, rescore), scores, "items", "routes", "bulk"
            )
        )
        if completed:
            drop_materialized(previous_scores)
    messages = blocks.step(_emit_ranks, scores, "items")
    ranks = materialize(messages_to_rows(messages, "item bigint, score double"))
    blocks.release()
    return ranks


def _index_block(
    largest_ordinary: int, even_share: float, block: Block
) -> OutgoingMessages:
    """Index local items by ``slot``, and values requested from other blocks by ``place``."""
    items = block["items"].astype(np.int64).sort_values("item")
    members = block["members"].sort_values(["basket", "item"])
    is_bulk = members["size"] > largest_ordinary
    ordinary = members[~is_bulk]
    bulk = members[is_bulk]
    requested_items, positions = block.listed(ordinary["item"])
    yield "items", block.number, items
    yield "scores", block.number, {"score": np.full(len(items), even_share)}
    yield "routes", block.home(requested_items), {"item": requested_items}
    yield "members", block.number, {
        "basket": ordinary.basket.factorize()[0],
        "place": positions,
    }
    slots, (_, positions) = items["item"].searchsorted(bulk["item"]), block.listed(
        bulk.basket
    )
    yield "bulk", block.number, {
        "basket": bulk.basket,
        "slot": slots,
        "place": positions,
    }


def _sum_by_group(
    groups: np.ndarray, values: np.ndarray, min_length: int = 0
) -> np.ndarray:
    return np.bincount(groups, values, min_length).astype(float)


def _compute_scores(base: float, damping: float, block: Block) -> np.ndarray:
    """Return the block's stored item scores, or compute them from the incoming contributions."""
    if "scores" in block:
        return block["scores"].score.to_numpy()
    items = block["items"]["item"]
    bulk = block["bulk"]
    received = _sum_by_group(
        items.searchsorted(block["routes"]["item"]), block["flows"].flow, len(items)
    )
    received += _sum_by_group(
        bulk.slot, block["bulk_flows"].flow.to_numpy()[bulk.place], len(items)
    )
    return base + damping * (received - block["own_parts"].flow.to_numpy())


def _send_contributions(rescore: partial, block: Block) -> OutgoingMessages:
    """Send each item's per-edge contribution to the blocks of the item's baskets."""
    items = block["items"]
    routes = block["routes"]
    bulk = block["bulk"]
    per_edge = rescore(block) / items.weight.to_numpy()
    bulk_contributions = bulk.assign(flow=per_edge[bulk.slot]).groupby("place")
    bulk_contributions = bulk_contributions.agg({"basket": "first", "flow": "sum"})
    yield "flows", routes.sender, {
        "flow": per_edge[items["item"].searchsorted(routes["item"])]
    }
    yield "bulk_flows", block.home(bulk_contributions.basket), bulk_contributions
    yield "own_parts", block.number, {"flow": items.baskets * per_edge}


def _aggregate_contributions(block: Block) -> OutgoingMessages:
    """Sum the contributions to each basket, and send the total back to all its items."""
    members = block["members"]
    contributions = block["flows"]
    bulk_contributions = block["bulk_flows"]
    basket_totals = _sum_by_group(
        members.basket, contributions.flow.to_numpy()[members.place]
    )
    yield "flows", contributions.sender, {
        "flow": _sum_by_group(members.place, basket_totals[members.basket])
    }
    yield "bulk_flows", bulk_contributions.sender, {
        "flow": bulk_contributions.groupby("basket").flow.transform("sum")
    }
    yield "own_parts", block.number, block["own_parts"]


def _store_scores(rescore: partial, block: Block) -> OutgoingMessages:
    yield "scores", block.number, {"score": rescore(block)}


def _emit_ranks(block: Block) -> OutgoingMessages:
    yield "ranks", block.number, {
        "item": block["items"]["item"],
        "score": block["scores"].score,
    }


def build_basket_edges(baskets: Baskets) -> DataFrame:
    """Return symmetric ``node, side, neighbour, weight`` edges, linear in the total basket size.

    The graph is bipartite: every basket with two or more items is a node connected to its items.
    All edges have weight 1, so a huge order says no more about an item than a small one does.
    """
    item = col("item")
    basket_node = xxhash64("basket")
    edges = explode_rows(
        {"node": basket_node, "side": lit(0), "neighbour": item},
        {"node": item, "side": lit(1), "neighbour": basket_node},
    )
    return baskets.members.filter(col("size") > 1).select(edges, lit(1).alias("weight"))
