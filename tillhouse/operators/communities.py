"""Splitting a weighted network into communities of high modularity.

Nodes move to the neighbouring community that gains most, then communities collapse into nodes and
move in their turn, as in Blondel et al., "Fast unfolding of communities in large networks" (2008).
Here many nodes decide at once, so neighbours might just swap places. The two sides of the network
therefore take turns, and a move that gains nothing is repeated with half as many nodes.

A node's ties stay in its block, and a turn shuffles only communities and their volumes. A *hot*
node has too many ties for one block. They lie with its neighbours, and are added up by community.
"""

import sys
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, when

from tillhouse.functions.aggregates import total
from tillhouse.operators.blocks import (
    BLOCK_ROWS,
    Block,
    Blocks,
    Sendings,
    rows_in,
    unpacked,
)
from tillhouse.operators.skew import lookup
from tillhouse.scratch import discard, materialize

# Executors don't need this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The search has converged when all moves left promise less modularity than this together.
TOLERANCE = 0.002
# Collapsed communities have no sides, so a changing share of them waits instead.
_MOVING_WITHOUT_SIDES = 0.8
_NO_SIDE = -1
# Sums are whole numbers of this part of 1, so that they don't depend on the order of the nodes.
_UNIT = 10**6


class _Split(NamedTuple):
    wishes: DataFrame
    modularity: float
    promise: float


def find_communities(ties: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``node, community`` for ties ``node, side, neighbour, weight``, which are given both ways.

    Every tie joins a node of ``side`` 0 to one of side 1. Moving single nodes and merging whole
    communities take turns until neither gains any more. A task holds about ``block_rows`` ties at a
    time, which doesn't change the result.
    """
    network, weight = _in_blocks(ties, block_rows)
    if not weight:
        network.release()
        return ties.select("node", col("node").alias("community")).limit(0)
    split = _settle(network, network.kept("wishes"), weight)
    while True:
        members, modularity = _merge_communities(network, split, weight, block_rows)
        discard(split.wishes)
        if modularity < split.modularity + TOLERANCE:
            network.release()
            return members
        wishes = network.pack(_stay, members=members.select("*", network.home("node")))
        split = _settle(network, wishes, weight)
        discard(members)


def _in_blocks(ties: DataFrame, block_rows: int) -> tuple[Blocks, int]:
    """The network with every node in a community of its own, and the weight of all its ties."""
    ties = materialize(ties)
    is_loop = col("node") == col("neighbour")
    nodes = materialize(
        ties.groupBy(col("node").cast("bigint").alias("node"), "side").agg(
            F.sum("weight").alias("degree"),
            total("weight", is_loop).alias("loop"),
            F.count("*").alias("ties"),
        )
    )
    size, weight = nodes.agg(total("ties"), total("degree")).first()
    network = Blocks(ties.sparkSession, size, block_rows)
    marked = nodes.withColumn("hot", (col("ties") > block_rows / 2).cast("int")).drop(
        "ties"
    )
    # There are at most twice as many hot nodes as blocks.
    hot = broadcast(marked.where("hot = 1").select("node", "hot"))
    holder = when(col("hot") == 1, col("neighbour")).otherwise(col("node"))
    placed = (
        ties.where(~is_loop).drop("side").join(hot, "node", "left").fillna(0, ["hot"])
    )
    network.keep(
        network.pack(
            _arrange,
            ties=placed.select("*", network.home(holder)),
            nodes=marked.select("*", network.home("node")),
        )
    )
    discard(ties)
    discard(nodes)
    return network, weight


def _merge_communities(
    network: Blocks, split: _Split, weight: int, block_rows: int
) -> tuple[DataFrame, float]:
    """``node, community`` and their modularity, after moving whole communities as single nodes."""
    news = _after_moves(network, split.wishes, weight)
    between = network.step(_collapse, news, "nodes", "ties", "hot_ties")
    collapsed, _ = _in_blocks(
        rows_in(between, "node bigint, neighbour bigint, weight bigint")
        .groupBy("node", "neighbour")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("side", lit(_NO_SIDE)),
        block_rows,
    )
    merged = _settle(collapsed, collapsed.kept("wishes"), weight)
    members = _members(network, split)
    names = _members(collapsed, merged)
    renamed = lookup(members, names.toDF("community", "new_name"), "community")
    regrouped = materialize(renamed.select("node", col("new_name").alias("community")))
    collapsed.release()
    for table in (members, names, merged.wishes):
        discard(table)
    return regrouped, merged.modularity


def _members(network: Blocks, split: _Split) -> DataFrame:
    listed = network.step(_list_members, split.wishes, "nodes")
    return materialize(rows_in(listed, "node bigint, community bigint"))


def _settle(network: Blocks, wishes: DataFrame, weight: int) -> _Split:
    """Move nodes until too little is left to gain. The modularity only ever rises."""
    best = _weigh_moves(network, _after_moves(network, wishes, weight), weight)
    share = 1.0
    for turn in count():
        if best.promise * share < TOLERANCE:
            return best
        news = _after_moves(network, best.wishes, weight, turn, share)
        tried = _weigh_moves(network, news, weight)
        if tried.modularity > best.modularity:
            best, tried, share = tried, best, 1.0
        else:
            share /= 2
        discard(tried.wishes)


def _after_moves(
    network: Blocks, wishes: DataFrame, weight: int, turn: int = 0, share: float = 0.0
) -> DataFrame:
    """Grant a share of the wishes, and tell each block the communities and volumes around it."""
    moved = network.step(partial(_move, turn, share), wishes, "nodes", "hot_ties")
    added = network.step(partial(_add_up, weight), moved, "hot_ties")
    return network.step(_announce, added, "nodes", "routes")


def _weigh_moves(network: Blocks, news: DataFrame, weight: int) -> _Split:
    """A split's modularity, each node's wish, and what the wishes promise, taken one by one."""
    weighed = materialize(network.step(partial(_wish, weight), news, "nodes", "ties"))
    sums = unpacked(weighed.where("kind = 'sums'").toArrow())["sums"]
    fit, promise = (
        sum(sums[name].tolist()) / _UNIT / weight for name in ("fit", "promise")
    )
    return _Split(weighed, fit, promise)


def _arrange(block: Block) -> Sendings:
    """Name each tie's ends by their ``slot`` among the nodes and their ``place`` in the news."""
    nodes = block["nodes"].sort_values("node")
    ties = block["ties"].astype(np.int64)
    own = ties[ties.hot == 0].sort_values("node")
    hot = ties[ties.hot == 1].sort_values("neighbour")
    neighbours, places = block.listed(own.neighbour)
    slot = nodes.node.searchsorted
    yield "nodes", block.number, nodes
    yield "routes", block.home(neighbours), {"node": neighbours}
    yield "ties", block.number, {
        "slot": slot(own.node),
        "place": places,
        "pull": own.weight,
    }
    yield "hot_ties", block.number, hot[["node"]].assign(
        slot=slot(hot.neighbour), pull=hot.weight
    )
    yield "wishes", block.number, _wishes(nodes.node, nodes.node)


def _wishes(community: np.ndarray, wish: np.ndarray) -> dict[str, np.ndarray]:
    """A wish is kept as the bits that it would change, which for most nodes are none."""
    return {"community": community, "change": community ^ wish}


def _stay(block: Block) -> Sendings:
    community = block["members"].sort_values("node").community
    yield "wishes", block.number, _wishes(community, community)


def _list_members(block: Block) -> Sendings:
    members = {"node": block["nodes"].node, "community": block["wishes"].community}
    yield "members", block.number, members


def _draw(nodes: np.ndarray, turn: int) -> np.ndarray:
    """A number from 0 to 1 for each node: its XXH64 with the turn, as SQL's ``xxhash64`` has it."""
    first = 0x9E3779B185EBCA87
    second = 0xC2B2AE3D27D4EB4F
    third = 0x165667B19E3779F9
    fourth = 0x85EBCA77C2B2AE63
    fifth = 0x27D4EB2F165667C5
    seed = 42

    def rotated(value: np.ndarray, bits: int) -> np.ndarray:
        return value << bits | value >> (64 - bits)

    def mixed(value: np.ndarray) -> np.ndarray:
        value = (value ^ value >> 33) * second
        value = (value ^ value >> 29) * third
        return value ^ value >> 32

    state = rotated(nodes.view(np.uint64) * second, 31) * first ^ (seed + fifth + 8)
    state = (mixed(rotated(state, 27) * first + fourth) + fifth + 4) ^ (
        turn * first % 2**64
    )
    return mixed(rotated(state, 23) * second + third).view(np.int64) / 2.0**64 + 0.5


def _move(turn: int, share: float, block: Block) -> Sendings:
    """Move nodes, and send what they add to a community to that community's block."""
    nodes = block["nodes"]
    wishes = block["wishes"]
    hot_ties = block["hot_ties"]
    chance = np.where(
        nodes.side == _NO_SIDE, _MOVING_WITHOUT_SIDES, nodes.side == turn % 2
    )
    moves = _draw(nodes.node.to_numpy(), turn) < share * chance
    community = (wishes.community ^ wishes.change * moves).to_numpy()
    communities, places = block.listed(community)
    degrees = nodes.degree.groupby(places).sum()
    yield "split", block.number, {"community": community}
    yield "degrees", block.home(communities), {
        "community": communities,
        "degree": degrees,
    }

    hot = nodes[["node", "degree"]].assign(community=community)[nodes.hot == 1]
    pulls = hot_ties.assign(choice=community[hot_ties.slot])
    pulls = pulls.groupby(["node", "choice"], as_index=False).pull.sum()
    yield "hot", np.tile(np.arange(block.count), len(hot)), hot.loc[
        hot.index.repeat(block.count)
    ]
    yield "pulls", block.home(pulls.choice), pulls


def _with_gains(options: pd.DataFrame, weight: int) -> pd.DataFrame:
    """Rate each ``choice, pull, volume`` for a node with that ``degree, community``."""
    stays = options.choice == options.community
    degree = options.degree
    volume = options.volume
    return options.assign(
        stays=stays,
        gain=options.pull - degree / weight * (volume - degree * stays),
        no_lighter=(volume > degree)
        | (volume == degree) & (options.choice >= options.community),
    )


def _add_up(weight: int, block: Block) -> Sendings:
    """Answer with the volumes of this block's communities, and offer the best to each hot node."""
    degrees = block["degrees"]
    volumes = degrees.groupby("community").degree.sum()
    yield "split", block.number, block["split"]
    yield "volumes", degrees.sender, {"volume": volumes.loc[degrees.community]}

    pulls = block["pulls"].groupby(["node", "choice"], as_index=False).pull.sum()
    pulls = pulls.assign(volume=volumes.loc[pulls.choice].to_numpy()).merge(
        block["hot"], on="node"
    )
    ranked = _with_gains(pulls, weight).sort_values(["gain", "choice"])
    offers = ranked.drop_duplicates(["node", "stays", "no_lighter"], keep="last")
    yield "hot", block.number, block["hot"]
    yield "offers", block.home(offers.node), offers[
        ["node", "choice", "pull", "volume"]
    ]


def _announce(block: Block) -> Sendings:
    """Send each node's community and its volume to the blocks of the node's neighbours."""
    split, routes = block["split"], block["routes"]
    _, places = block.listed(split.community)
    split = split.assign(volume=block["volumes"].volume.to_numpy()[places])
    yield "split", block.number, split
    yield "news", routes.sender, split.iloc[
        block["nodes"].node.searchsorted(routes.node)
    ]
    yield "hot", block.number, block["hot"]
    yield "offers", block.number, block["offers"]


def _wish(weight: int, block: Block) -> Sendings:
    """Find each node's best community. Of equally good ones it keeps its own, or takes the last."""
    nodes = block["nodes"]
    ties = block["ties"]
    offers = block["offers"]
    community, volume = (
        block["split"][name].to_numpy() for name in ("community", "volume")
    )
    degree = nodes.degree.to_numpy()
    heard = block["news"].iloc[ties.place].reset_index(drop=True)
    pulls = (
        ties.assign(choice=heard.community, volume=heard.volume)
        .groupby(["slot", "choice"], as_index=False, sort=False)
        .agg({"pull": "sum", "volume": "first"})
    )
    offers = offers.assign(slot=nodes.node.searchsorted(offers.node))[pulls.columns]
    options = pd.concat([pulls, offers], ignore_index=True)
    slot = options.slot.to_numpy()
    options = _with_gains(
        options.assign(degree=degree[slot], community=community[slot]), weight
    )

    now = -(degree / weight * (volume - degree))
    now[slot[options.stays]] = options.gain[options.stays]
    # Without sides, a lone node only joins a heavier community, so two of them never swap.
    is_lone = (volume == degree) & (nodes.side.to_numpy() == _NO_SIDE)
    better = options[(options.gain > now[slot]) & (options.no_lighter | ~is_lone[slot])]
    best, wish = now.copy(), community.copy()
    np.maximum.at(best, better.slot.to_numpy(), better.gain.to_numpy())
    chosen = better[better.gain == best[better.slot]].groupby("slot").choice.max()
    wish[chosen.index] = chosen
    yield "wishes", block.number, _wishes(community, wish)

    parts = {
        "fit": now + nodes.loop - degree / weight * degree,
        "promise": 2 * (best - now),
    }
    sums = {
        name: [np.rint(part * _UNIT).astype(np.int64).sum()]
        for name, part in parts.items()
    }
    yield "sums", block.number, sums


def _collapse(block: Block) -> Sendings:
    """The block's ties, with communities in place of nodes."""
    ties, hot_ties = block["ties"], block["hot_ties"]
    own, heard = (block[kind].community.to_numpy() for kind in ("split", "news"))
    of_hot = block["hot"].set_index("node").community.loc[hot_ties.node]
    between = pd.DataFrame(
        {
            "node": np.concatenate([own[ties.slot], of_hot, own]),
            "neighbour": np.concatenate([heard[ties.place], own[hot_ties.slot], own]),
            "weight": np.concatenate([ties.pull, hot_ties.pull, block["nodes"].loop]),
        }
    )
    pairs = between[between.weight > 0].groupby(["node", "neighbour"], as_index=False)
    yield "collapsed", block.number, pairs.weight.sum()
