"""Parallel JDBC reads from the shop's operational database."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import pairwise
from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

# Mappings for tables and columns that are named differently in the operational schema.
OPERATIONAL_TABLES = {"shop_orders": "orders", "shop_users": "user"}
OPERATIONAL_COLUMNS = {
    "category_product": {"product": "product_id", "category": "category_id"},
    "shop_orders": {"time": "created_at"},
    "order_product": {"productid": "product_id", "orderid": "order_id"},
    "shop_users": {"user_type": "role"},
}

_CELLS_PER_QUERY = 64


class _IdRange(NamedTuple):
    low: int
    high: int
    rows: int


@dataclass(frozen=True)
class Database:
    """JDBC connection settings and reader for the operational database.

    ``properties`` are passed to the JDBC connection, ``connections`` limits concurrent connections
    per table, and ``tables`` maps our table names to the database's. ``rows_per_slice`` is the
    approximate maximum number of rows per partition query.
    """

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    tables: Mapping[str, str] = field(default_factory=OPERATIONAL_TABLES.copy)
    rows_per_slice: int = 1_000_000

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """Read a table in id ranges with similar row counts and map its columns to our names."""
        table = self.tables.get(name, name)
        df = spark.read.jdbc(
            self.url,
            table,
            predicates=self.slices(spark, table),
            properties=self.options(),
        ).coalesce(self.connections)
        column_map = OPERATIONAL_COLUMNS.get(name, {})
        return df.toDF(
            *(column_map.get(column.lower(), column.lower()) for column in df.columns)
        )

    def options(self) -> dict[str, str]:
        """Return the JDBC properties. MySQL only honors the fetch size with cursor fetching on."""
        cursor_options = (
            {"useCursorFetch": "true"} if self.url.startswith("jdbc:mysql:") else {}
        )
        return {
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
            **cursor_options,
            **self.properties,
        }

    def slices(self, spark: SparkSession, table: str) -> list[str]:
        """Return partition predicates on ``id`` that cover every possible row exactly once.

        Equal-width ranges would produce skewed partitions when ids are sparse. Boundaries instead
        come from an id histogram computed in the database, with dense buckets subdivided further.
        """
        pending = self._count(spark, table)
        total_rows = sum(bucket.rows for bucket in pending)
        rows_per_partition = min(
            ceil(total_rows / self.connections), self.rows_per_slice
        )
        boundaries, cumulative_rows = [], 0
        while pending:
            bucket = pending.pop(0)
            if (
                bucket.rows > max(rows_per_partition // 4, 1)
                and bucket.low < bucket.high
            ):
                pending[:0] = self._count_cells(spark, table, bucket)
                continue
            if cumulative_rows >= rows_per_partition * (len(boundaries) + 1):
                boundaries.append(bucket.low)
            cumulative_rows += bucket.rows
        if not boundaries:
            return ["1 = 1"]
        inner_predicates = [
            f"id >= {low} AND id < {high}" for low, high in pairwise(boundaries)
        ]
        return [f"id < {boundaries[0]}", *inner_predicates, f"id >= {boundaries[-1]}"]

    def _count_cells(
        self, spark: SparkSession, table: str, id_range: _IdRange
    ) -> list[_IdRange]:
        width = (id_range.high - id_range.low) // _CELLS_PER_QUERY + 1
        from_clause = (
            f"(SELECT id, FLOOR(id / {width}) AS cell FROM {table}"
            f" WHERE id BETWEEN {id_range.low} AND {id_range.high}) cells GROUP BY cell"
        )
        return self._count(spark, from_clause)

    def _count(self, spark: SparkSession, from_clause: str) -> list[_IdRange]:
        query = f"(SELECT MIN(id) AS low_id, MAX(id) AS high_id, COUNT(*) AS n FROM {from_clause}) ids"
        rows = spark.read.jdbc(self.url, query, properties=self.options()).collect()
        return sorted(_IdRange(*map(int, row)) for row in rows if row[2])
