"""Run Structured Streaming jobs on live input or by replaying a stored log."""

from collections.abc import Callable
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_percentile, col, lit
from pyspark.sql.streaming import StreamingQuery

from tillhouse.files import Location
from tillhouse.model import LOG_KEYS, SCHEMAS
from tillhouse.operators.sizes import (
    create_bulk_session,
    is_small,
    choose_partition_count,
)
from tillhouse.scratch import (
    materialize,
    read_materialized,
    new_scratch_path,
    scratch_scope,
)
from tillhouse.session import using_settings
from tillhouse.sources.snapshots import Draft, open_draft, read_published, read_snapshot

REPLAY_BATCHES = 3

# State is never evicted, so default to RocksDB to keep it off-heap. Session settings override this.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _identity(entries: DataFrame) -> DataFrame:
    return entries


def _write_log_chunks(
    log: DataFrame, key: Column, num_chunks: int, output_dir: Location
) -> list[Location]:
    """Write a log in one pass as up to ``num_chunks`` consecutive key ranges of similar size."""
    quantiles = [i / num_chunks for i in range(1, num_chunks + 1)]
    upper_bounds = log.agg(approx_percentile(key, quantiles, 100)).first()[0]
    if upper_bounds is None:
        log.write.parquet(str(output_dir))
        return [output_dir]
    chunk_index = sum(
        ((key > bound).cast("int") for bound in upper_bounds[:-1]), lit(0)
    )
    log.withColumn("part", chunk_index).write.partitionBy("part").parquet(
        str(output_dir)
    )
    chunk_dirs = (output_dir / f"part={i}" for i in range(num_chunks))
    return [chunk_dir for chunk_dir in chunk_dirs if chunk_dir.exists()]


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that reads one ``log`` and maintains the output table ``result``.

    ``select`` filters and projects the input, and must retain the log's key. ``track`` is an
    optional stateful transformation. ``apply`` writes each resulting micro-batch to a draft of the
    target. Set ``shuffles_large_batches`` for jobs that join on the batch's keys repeatedly, so
    that Spark doesn't collect and broadcast them for every join.
    """

    log: str
    result: str
    apply: Callable[[Draft, DataFrame], object]
    select: Callable[[DataFrame], DataFrame] = _identity
    track: Callable[[DataFrame], DataFrame] = _identity
    shuffles_large_batches: bool = False

    def start(
        self, entries: DataFrame, source: str, target: str, every: str | None = None
    ) -> StreamingQuery:
        """Start a query on any stream of log entries, or resume from the target's checkpoint.

        Tables that the job doesn't write are reloaded from ``source`` in every batch. ``every`` is
        the trigger interval, e.g. ``"1 minute"``. If set, the query runs until stopped; otherwise
        it processes the available data and terminates.
        """
        return self._start_selected(self.select(entries), source, target, every)

    def follow(
        self,
        spark: SparkSession,
        arrivals: str,
        source: str,
        target: str,
        every: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start a query on incoming Parquet files in the ``arrivals`` directory, oldest first."""
        reader = spark.readStream.schema(SCHEMAS[self.log])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return self.start(
            reader.parquet(arrivals, recursiveFileLookup=True), source, target, every
        )

    def replay(
        self,
        spark: SparkSession,
        source: str,
        target: str | None,
        batches: int = REPLAY_BATCHES,
    ) -> DataFrame:
        """Replay the source's stored log through the job in order, and return the result table.

        The selected entries are split into chunks of similar size and stored under the target. A
        later replay finishes any pending chunks, then continues with the entries after them.
        """
        log, key = self.select(read_snapshot(spark, source)[self.log]), col(
            LOG_KEYS[self.log]
        )
        # A checkpoint pins the state partition count, so only tune it for a scratch target.
        shuffle_settings = (
            {}
            if target
            else {"spark.sql.shuffle.partitions": str(choose_partition_count(log))}
        )
        target = target or new_scratch_path(spark)
        arrivals = Location(spark, f"{target}/replay/{self.result}")
        chunk_glob = f"{arrivals}/[0-9]*"

        def process_available_chunks() -> None:
            entries = spark.readStream.schema(log.schema).parquet(chunk_glob)
            with using_settings(spark, shuffle_settings):
                query = self._start_selected(entries, source, target, None)
            query.awaitTermination()

        if arrivals.names():
            process_available_chunks()
            processed_entries = spark.read.schema(log.schema).parquet(chunk_glob)
            max_key = processed_entries.agg(F.max(key)).first()[0]
            log = log if max_key is None else log.filter(key > max_key)

        for chunk_dir in _write_log_chunks(
            log, key, batches, arrivals / f"_staged-{uuid4().hex}"
        ):
            chunk_dir.rename_to(arrivals / f"{len(arrivals.names()):08d}")
            process_available_chunks()
        return read_published(spark, target)[self.result]

    def _start_selected(
        self, selected_entries: DataFrame, source: str, target: str, every: str | None
    ) -> StreamingQuery:
        spark = selected_entries.sparkSession
        published = read_published(spark, target)
        checkpoint = f"{published.folder}/checkpoint/{self.result}"
        if checkpoint in published.notes and not Location(spark, checkpoint).exists():
            raise RuntimeError(
                f"{checkpoint} is gone, so it is unknown what {target} has seen."
            )

        def commit_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope(spark):
                # Evaluate the batch even if it is already committed, so that Spark saves its state.
                materialized_batch = materialize(batch, spark)
                if self.shuffles_large_batches and not is_small(materialized_batch):
                    materialized_batch = read_materialized(
                        materialized_batch, create_bulk_session(spark)
                    )
                draft = open_draft(materialized_batch.sparkSession, target)
                if batch_id <= draft.notes.get(checkpoint, -1):
                    return
                draft.inherit(read_snapshot(draft.spark, source))
                self.apply(draft, materialized_batch)
                draft.notes[checkpoint] = batch_id
                draft.commit()

        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.track(selected_entries)
            .writeStream.outputMode("update")
            .foreachBatch(commit_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger)
        )
        state_settings = {
            key: spark.conf.get(key, default)
            for key, default in _STATE_SETTINGS.items()
        }
        with using_settings(spark, state_settings):
            return writer.start()
