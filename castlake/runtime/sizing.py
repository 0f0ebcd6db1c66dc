"""Size estimates for choosing join strategies and partition counts without scanning data."""

from pyspark.sql import DataFrame, SparkSession

_MIN_BYTES_PER_TASK = 4 * 1024 * 1024
_MAX_BYTES_PER_TASK = 64 * 1024 * 1024
_MAX_PARTITIONS = 50_000
_UNKNOWN_SIZE = 2**63 - 1

_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate for ``df`` is within the broadcast threshold."""
    limit = _broadcast_threshold(df.sparkSession)
    return limit >= 0 and _plan_bytes(df._jdf.queryExecution().optimizedPlan()) <= limit


def is_small_input(df: DataFrame, max_bytes: int) -> bool:
    """Return whether the input of ``df`` is within ``max_bytes`` and the broadcast threshold."""
    limit = min(max_bytes, _broadcast_threshold(df.sparkSession))
    return limit >= 0 and _input_bytes(df) <= limit


def shuffle_partitions(spark: SparkSession) -> int:
    initial_partitions = spark.conf.get(_INITIAL_PARTITIONS, None)
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partition_count(df: DataFrame) -> int:
    """Return a fixed partition count that uses the available cores and scales with input size."""
    spark = df.sparkSession
    input_bytes = _input_bytes(df)
    parallelism = max(
        spark.sparkContext.defaultParallelism, input_bytes // _MIN_BYTES_PER_TASK
    )
    return max(
        min(shuffle_partitions(spark), parallelism),
        _known_input_bytes(df) // _MAX_BYTES_PER_TASK,
    )


def task_settings(*tables: DataFrame) -> dict[str, str]:
    """Return settings that scale task count, rather than task size, with the size of ``tables``.

    Rows of ids take many times their on-disk size in a sort or hash table, so Spark's default
    partition sizes would cause spills. AQE coalesces any partitions that turn out small.
    """
    target_partitions = sum(map(_known_input_bytes, tables)) // _MIN_BYTES_PER_TASK
    num_partitions = max(
        shuffle_partitions(tables[0].sparkSession),
        min(target_partitions, _MAX_PARTITIONS),
    )
    return {
        _INITIAL_PARTITIONS: str(num_partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
        "spark.sql.files.maxPartitionBytes": "16m",
    }


def _input_bytes(df: DataFrame) -> int:
    return sum(_leaf_sizes(df))


def _known_input_bytes(df: DataFrame) -> int:
    """Sum input sizes, skipping sources of unknown size (e.g. JDBC), which Spark treats as huge."""
    return sum(size for size in _leaf_sizes(df) if size < _UNKNOWN_SIZE)


def _leaf_sizes(df: DataFrame) -> list[int]:
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return [_plan_bytes(leaves.apply(index)) for index in range(leaves.size())]


def _plan_bytes(plan) -> int:
    return int(plan.stats().sizeInBytes())


def _broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
