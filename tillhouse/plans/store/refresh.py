"""Store refresh pipeline: apply catalog uploads, then orders, then fulfilment events."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from tillhouse.functions.aggregates import set_fingerprint
from tillhouse.model import STORED_TABLES
from tillhouse.plans.catalog.importing import apply_feeds
from tillhouse.plans.fulfilment.events import apply_events
from tillhouse.plans.orders.intake import apply_requests
from tillhouse.plans.sales.statistics import (
    rank_categories,
    union_reports,
    units_by_category_name,
    units_by_name,
    units_ordered,
)
from tillhouse.scratch import materialize, new_scratch_path, scratch_scope
from tillhouse.sources.snapshots import (
    Snapshot,
    open_draft,
    read_published,
    read_snapshot,
)

_log = logging.getLogger(__name__)

# Maps each input log to the function that applies it to a draft, in execution order.
STAGES = {
    "catalog_feeds": apply_feeds,
    "customer_requests": apply_requests,
    "order_events": apply_events,
}


def _snapshot_fingerprint(snapshot: Snapshot, tables: Iterable[str]) -> list:
    """Fingerprint the given tables. Includes the file listing because exports are unversioned."""
    files = snapshot.list_files(*tables).select(struct("*").alias("file"))
    return [
        snapshot.folder,
        snapshot.version,
        files.agg(set_fingerprint("file")).first()[0],
    ]


def apply_logs(store: Snapshot, inputs: Snapshot, checkpoint_folder: str) -> Snapshot:
    """Return the store after all stages, skipping those checkpointed for the same inputs."""
    spark = store.spark
    fingerprints = [
        _snapshot_fingerprint(store, STORED_TABLES),
        _snapshot_fingerprint(inputs, STAGES),
    ]
    checkpoint = read_published(spark, checkpoint_folder)
    completed_stages = []
    if checkpoint.notes.get("refresh_inputs") == fingerprints:
        store = checkpoint
        completed_stages = checkpoint.notes["refresh_stages"]
        _log.info("Resuming after %s.", ", ".join(completed_stages))
    for log_name, apply_stage in STAGES.items():
        if log_name in completed_stages:
            continue
        draft = open_draft(spark, checkpoint_folder, base=store)
        with scratch_scope(spark):
            apply_stage(draft, inputs[log_name])
        completed_stages = [*completed_stages, log_name]
        draft.notes.update(refresh_inputs=fingerprints, refresh_stages=completed_stages)
        store = draft.commit()
    return store


def store_refresh(
    spark: SparkSession, source: str, target: str | None = None, logs: str | None = None
) -> DataFrame:
    """Apply catalog uploads, orders and events, then publish the store with both sales reports.

    Input logs are read from the ``logs`` folder, which defaults to the source. If the source and
    target are the same, each run updates the store incrementally, skipping entries already applied.

    Readers see the previous snapshot until the final commit. Each completed stage is checkpointed
    under ``refresh/`` in the target, so an interrupted run can resume if its inputs are unchanged.
    """
    store = read_snapshot(spark, source)
    inputs = read_snapshot(spark, logs or source)
    latest = read_published(spark, target or new_scratch_path(spark))
    store = apply_logs(
        store, inputs, f"{latest.folder}/refresh/{latest.version + 1:08d}"
    )
    draft = open_draft(spark, latest.folder, base=store)
    units = materialize(units_ordered(store))
    draft.write(
        product_statistics=units_by_name(units, store),
        category_statistics=rank_categories(units_by_category_name(units, store)),
    )
    published = draft.commit()
    return union_reports(
        products=published["product_statistics"],
        categories=published["category_statistics"],
    )
