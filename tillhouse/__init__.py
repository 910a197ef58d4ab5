"""Order, catalog and fulfilment data processing for an online shop, on Apache Spark."""

from tillhouse.session import build_session
from tillhouse.sources.snapshots import read_snapshot

__all__ = ["build_session", "read_snapshot"]
