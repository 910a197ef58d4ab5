"""Order status expressions. Matching is exact, and any other spelling is treated as unknown."""

from pyspark.sql import Column
from pyspark.sql.functions import array_position, col, lit

from tillhouse.model import COMPLETE, OPEN_STATUSES, STATUSES


def is_complete(column: str = "status") -> Column:
    """Check whether the order was delivered."""
    return col(column) == COMPLETE


def is_open(column: str = "status") -> Column:
    """Check whether the order is awaiting a courier or in transit."""
    return col(column).isin(*OPEN_STATUSES)


def status_rank(column: str) -> Column:
    """Return the status's position in the order lifecycle (1, 2 or 3), or 0 if unknown."""
    return array_position(lit(list(STATUSES)), col(column))
