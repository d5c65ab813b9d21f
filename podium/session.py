"""Default SparkSession setup and query planning helpers. Jobs also work with any other session."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, struct

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Most joins feed an aggregation; without this, AQE does not split their skewed partitions.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_TINY_BYTES = 32 << 10
_SAFE_BROADCAST_BYTES = 1 << 20
_SAFE_IN_MEMORY_BYTES = 16 << 20
_ROW_OVERHEAD, _FIELD_OVERHEAD = 64, 8


def build_session(
    app_name: str = "podium", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Master, memory and parallelism come from spark-submit."""
    builder = SparkSession.builder.appName(app_name)
    spark = builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()
    if is_local(spark) and spark.conf.get("spark.sql.shuffle.partitions", None) is None:
        spark.conf.set(
            "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalesces them."""
    return spark._jsparkSession.sessionState().conf().numShufflePartitions()


def estimated_bytes(table: DataFrame) -> int:
    """Return the optimizer's size estimate: reliable for file scans, far too high after a join."""
    return int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def count_input_files(table: DataFrame) -> int:
    """Count a table's input files, at any depth, without fetching their names from the JVM."""
    return len(table._jdf.inputFiles())


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table's estimated size is within the session's broadcast threshold."""
    sql_conf = table.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(table) <= sql_conf.autoBroadcastJoinThreshold()


def _estimate_in_memory_bytes(table: DataFrame) -> int:
    """Estimate the size of the rows in a hash table, in a single pass on the executors."""
    overhead = _ROW_OVERHEAD + _FIELD_OVERHEAD * len(table.columns)
    row_bytes = octet_length(struct("*").cast("string")) + overhead
    [[total_bytes]] = table.agg(F.sum(row_bytes)).collect()
    return total_bytes or 0


def safe_to_broadcast(table: DataFrame) -> bool:
    """Return whether the table is within the broadcast threshold and easily fits in driver memory.

    Size estimates are in compressed bytes, and sorted or repetitive data can expand 1000x on the
    driver. Small estimates are therefore verified by scanning the rows, unless they are at most
    `_TINY_BYTES`.
    """
    estimate = estimated_bytes(table)
    if estimate > _SAFE_BROADCAST_BYTES or not fits_broadcast(table):
        return False
    return (
        estimate <= _TINY_BYTES
        or _estimate_in_memory_bytes(table) <= _SAFE_IN_MEMORY_BYTES
    )
