"""Iterative message passing over a large graph without reshuffling the graph at every step.

The graph is partitioned into blocks once and persisted. Each step cogroups the blocks with the
messages sent to them in the previous step. Sender and receiver list the nodes in the same order,
so values are sent as compressed columns without their ids: one *message* per pair of blocks
instead of one row per edge.
"""

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from numpy.typing import ArrayLike
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod

from tillhouse.operators.merging import union_all
from tillhouse.scratch import drop_materialized, materialize

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_ROWS = 2_000_000
# Smaller blocks aren't worth the overhead of a separate task.
_MIN_BLOCK_ROWS = 50_000
_MESSAGE_SCHEMA = "block bigint, sender bigint, kind string, data binary"
_PRIME, _FACTOR = 2**31 - 1, 1_103_515_245

# Tuples of table name, destination block (a scalar or one per row) and columns.
OutgoingMessages = Iterator[
    tuple[str, ArrayLike, Mapping[str, ArrayLike] | pd.DataFrame]
]


class Block(dict[str, pd.DataFrame]):
    """One block's tables, keyed by name. Received rows are ordered by ``sender``."""

    def __init__(
        self, block_id: int, num_blocks: int, tables: Mapping[str, pd.DataFrame]
    ):
        super().__init__(tables)
        self.number, self.count = block_id, num_blocks

    def home(self, ids: ArrayLike) -> np.ndarray:
        """Return the block that each id hashes to."""
        return np.asarray(ids, np.int64) % _PRIME * _FACTOR % _PRIME % self.count

    def listed(self, ids: ArrayLike) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct ids in reply order (by block, then id) and the inverse indices."""
        unique_ids, inverse = np.unique(ids, return_inverse=True)
        order = np.argsort(self.home(unique_ids), kind="stable")
        return unique_ids[order], np.argsort(order)[inverse]


class Blocks:
    """A hash partitioning of ``rows`` rows into blocks of up to roughly ``block_rows`` each."""

    def __init__(self, spark: SparkSession, rows: int, block_rows: int):
        parallelism = min(
            spark.sparkContext.defaultParallelism, rows // _MIN_BLOCK_ROWS
        )
        self.spark = spark
        self.count = max(rows // block_rows + 1, parallelism)

    def home(self, ids: str | Column) -> Column:
        """Return the column expression equivalent to :meth:`Block.home`."""
        hashed = pmod(ids, lit(_PRIME).cast("bigint")) * _FACTOR % _PRIME
        return (hashed % self.count).alias("block")

    def pack(
        self, block_fn: Callable[[Block], OutgoingMessages], **dfs: DataFrame
    ) -> DataFrame:
        """Apply ``block_fn`` to each ``block`` of one or two DataFrames and return its messages."""
        num_blocks, names, (left, *right) = self.count, list(dfs), dfs.values()

        def process_block(key: tuple, first: pa.Table, second: pa.Table) -> pa.Table:
            second = second.filter(second["filler"].is_null()).drop_columns("filler")
            tables = (
                table.drop_columns("block").to_pandas() for table in (first, second)
            )
            block = Block(key[0].as_py(), num_blocks, dict(zip(names, tables)))
            return _pack_messages(block, block_fn(block))

        # Add a placeholder row per block, since an empty block may still need to reply to others.
        placeholders = self.spark.range(num_blocks, numPartitions=1).selectExpr(
            "id AS block", "1 AS filler"
        )
        groups = left.groupBy("block").cogroup(
            union_all(*right, placeholders).groupBy("block")
        )
        return groups.applyInArrow(process_block, _MESSAGE_SCHEMA)

    def keep(self, messages: DataFrame) -> None:
        """Persist static messages, partitioned by block, until :meth:`release` is called."""
        self._stored = materialize(messages)
        self._kept = self._stored.repartition(self.count, "block").persist(
            StorageLevel.DISK_ONLY
        )
        self._kept.count()

    def kept(self, *table_names: str) -> DataFrame:
        """Return the persisted messages for the given tables."""
        return self._kept.where(col("kind").isin(*table_names))

    def release(self) -> None:
        """Unpersist the static messages and drop their materialized copy."""
        self._kept.unpersist()
        drop_materialized(self._stored)

    def step(
        self,
        block_fn: Callable[[Block], OutgoingMessages],
        messages: DataFrame,
        *static_tables: str,
    ) -> DataFrame:
        """Apply ``block_fn`` to ``messages`` and ``static_tables`` and return the new messages."""
        num_blocks = self.count

        def process_block(key: tuple, static: pa.Table, received: pa.Table) -> pa.Table:
            block = Block(
                key[0].as_py(),
                num_blocks,
                unpack_messages(static) | unpack_messages(received),
            )
            return _pack_messages(block, block_fn(block))

        incoming = (
            messages.toDF(*messages.columns)
            .repartition(num_blocks, "block")
            .groupBy("block")
        )
        return (
            self.kept(*static_tables)
            .groupBy("block")
            .cogroup(incoming)
            .applyInArrow(process_block, _MESSAGE_SCHEMA)
        )


def messages_to_rows(messages: DataFrame, schema: str) -> DataFrame:
    """Deserialize messages of a single ``kind`` into rows."""

    def deserialize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for payload in batch["data"]:
                yield from _deserialize_table(payload).to_batches()

    return messages.select("data").mapInArrow(deserialize_batches, schema)


def unpack_messages(messages: pa.Table) -> dict[str, pd.DataFrame]:
    """Deserialize messages into pandas DataFrames keyed by table name."""
    tables = {}
    for kind in messages["kind"].unique().to_pylist():
        kind_messages = messages.filter(pc.equal(messages["kind"], kind)).sort_by(
            "sender"
        )
        parts = [_deserialize_table(payload) for payload in kind_messages["data"]]
        senders = np.repeat(
            kind_messages["sender"].to_numpy(), [len(part) for part in parts]
        )
        table = pa.concat_tables(parts).append_column("sender", pa.array(senders))
        tables[kind] = table.to_pandas(use_threads=False)
    return tables


def _pack_messages(block: Block, outgoing: OutgoingMessages) -> pa.Table:
    """Serialize each outgoing table into one message per destination block.

    The sender always gets a message too, even an empty one, so that every block has every table.
    """
    messages = []
    for kind, receivers, columns in outgoing:
        table = pa.table(
            {name: np.asarray(columns[name]) for name in columns if name != "sender"}
        )
        receivers = np.broadcast_to(receivers, len(table))
        table = table.take(np.argsort(receivers, kind="stable"))
        sizes = np.bincount(receivers, minlength=block.count)
        for receiver, (size, end) in enumerate(zip(sizes, sizes.cumsum())):
            if size or receiver == block.number:
                payload = _serialize_table(table.slice(end - size, size))
                messages.append(
                    {
                        "block": receiver,
                        "sender": block.number,
                        "kind": kind,
                        "data": payload,
                    }
                )
    return pa.Table.from_pylist(messages)


def _serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    pq.write_table(
        table,
        sink,
        compression="zstd",
        use_dictionary=False,
        use_byte_stream_split=True,
        write_statistics=False,
        store_schema=False,
    )
    return sink.getvalue().to_pybytes()


def _deserialize_table(payload: pa.BinaryScalar) -> pa.Table:
    return pq.ParquetFile(pa.BufferReader(payload.as_buffer())).read(use_threads=False)
