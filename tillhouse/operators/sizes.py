"""DataFrame size estimates from query plan statistics. Unknown sizes are treated as large."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import get_shuffle_partitions

# Inputs below this on-disk size can't overload a task, so skew detection and pruning are skipped.
MIN_INPUT_BYTES = "spark.tillhouse.skew.minInputBytes"
_DEFAULT_MIN_INPUT_BYTES = 8 << 20
# Target number of rows per task for stages that hold their rows in memory.
TASK_ROWS = "spark.tillhouse.taskRows"
_DEFAULT_TASK_ROWS = 500_000
# Spark estimates from on-disk size, but a key takes about 30x as much space in a hash table.
_MAX_BROADCAST_BYTES = 1 << 20
_MAX_SPLIT_BYTES = 16 << 20


def is_small(frame: DataFrame) -> bool:
    """Return whether the DataFrame's total input size is below :data:`MIN_INPUT_BYTES`."""
    leaves = frame._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        leaves.apply(index).computeStats().sizeInBytes()
        for index in range(leaves.size())
    )
    limit = frame.sparkSession.conf.get(MIN_INPUT_BYTES, str(_DEFAULT_MIN_INPUT_BYTES))
    return sum(int(str(size)) for size in sizes) < int(limit)


def will_be_broadcast(frame: DataFrame) -> bool:
    """Return whether the DataFrame fits within the session's auto-broadcast join threshold."""
    limit = (
        frame.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= limit
    )


def choose_partition_count(*frames: DataFrame) -> int:
    """Return the shuffle partition count, capped at default parallelism if all inputs are small."""
    spark = frames[0].sparkSession
    if all(map(is_small, frames)):
        return min(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    return get_shuffle_partitions(spark)


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks needed for each to hold at most about :data:`TASK_ROWS` rows."""
    return row_count // int(spark.conf.get(TASK_ROWS, str(_DEFAULT_TASK_ROWS))) + 1


def create_bulk_session(spark: SparkSession, min_partitions: int = 1) -> SparkSession:
    """Create a copy of the session tuned for large joins, leaving the original unchanged.

    It caps the broadcast threshold and input split size, and uses at least ``min_partitions``
    shuffle partitions.
    """
    session = spark.newSession()
    conf = spark._jsparkSession.sessionState().conf()
    broadcast_bytes = min(conf.autoBroadcastJoinThreshold(), _MAX_BROADCAST_BYTES)
    settings = spark.conf.getAll | {
        "spark.sql.autoBroadcastJoinThreshold": broadcast_bytes,
        "spark.sql.adaptive.autoBroadcastJoinThreshold": broadcast_bytes,
        "spark.sql.files.maxPartitionBytes": min(
            conf.filesMaxPartitionBytes(), _MAX_SPLIT_BYTES
        ),
        "spark.sql.shuffle.partitions": max(
            min_partitions, get_shuffle_partitions(spark)
        ),
    }
    if min_partitions > 1:
        settings["spark.sql.adaptive.coalescePartitions.enabled"] = "false"
    for key, value in settings.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session
