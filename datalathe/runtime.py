"""Spark session setup and helpers for caching, checkpointing and partitioning intermediate results.

Every operation that truncates lineage writes to the shared directory set by ``spark.checkpoint.dir``, so losing an
executor only requires retrying the tasks it was running.
"""

import pickle
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterative jobs run the same few plans many times, so cache their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Every sort and aggregate in every task starts by zeroing a memory page, which can be 64 MiB by default.
    "spark.buffer.pageSize": "4m",
    # Recording a Python call site for every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "datalathe", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. The master and resources come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_SETTINGS | (settings or {}))
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="datalathe-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return f"{checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory, truncating its lineage."""
    checkpoint_root(frame.sparkSession)
    return frame.checkpoint()


def checkpoint_with_metrics(
    frame: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``frame`` and compute global scalar aggregates in the same pass."""
    observed_df = frame.observe(
        "measures", *(expr.alias(name) for name, expr in aggregates.items())
    )
    checkpointed_df = checkpoint(observed_df)
    # In Spark 4.1 an Observation leaves the session unserializable, which breaks every ML model that has a training
    # summary. Reading the metrics from the completed query execution avoids this.
    metrics = observed_df._jdf.queryExecution().observedMetrics().apply("measures")
    return checkpointed_df, {
        name: metrics.get(index) for index, name in enumerate(aggregates)
    }


def scratch_table(frame: DataFrame) -> DataFrame:
    """Truncate lineage by writing ``frame`` to Parquet in the shared directory and reading it back.

    A checkpoint inherits the size estimate of its plan, whereas a Parquet table gives the optimizer its actual size.
    This matters for iterative self-joins, where each join squares the estimate.
    """
    path = scratch_path(frame.sparkSession, "table")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` within a ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Override SQL settings within a ``with`` block. This also affects other threads that share the session."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def default_partition_count(spark: SparkSession) -> int:
    """Return a partition count for CPU-bound stages, which adaptive execution would otherwise coalesce by data size."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def partition_count_for_size(
    spark: SparkSession, total_size: int, size_per_task: int
) -> int:
    """Return the partition count that splits ``total_size`` into about ``size_per_task`` each, at least one per core."""
    return max(spark.sparkContext.defaultParallelism, -(-total_size // size_per_task))


def repartition_small_scan(frame: DataFrame) -> DataFrame:
    """Repartition a small file scan across all cores before expensive per-row work. Large scans are returned as is.

    Rows are hash-partitioned by the first column, which should be an ID. The split count alone is not a reliable
    measure of size, because a file with a single row group leaves all but one of its splits empty.
    """
    num_cores = frame.sparkSession.sparkContext.defaultParallelism
    is_small = (
        len(frame.inputFiles()) < num_cores
        and frame.rdd.getNumPartitions() < 2 * num_cores
    )
    return frame.repartition(num_cores, frame[0]) if is_small else frame


def collect_bounded(frame: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame, such as a model's categories. Raise rather than truncate above ``limit`` rows."""
    rows = frame.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"more than {limit:,} {description}")
    return rows


def create_literal_table(
    spark: SparkSession, rows: Iterable[tuple], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame of parameters or model values, embedded in the plan so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def broadcast_model(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a bounded-size object along with its code. A plain broadcast needs the code installed on executors."""
    return spark.sparkContext.broadcast(_PickleByValueWrapper(model))


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Map ``func`` over ``items`` in a thread pool to run independent Spark jobs, such as grid search fits."""
    with ThreadPoolExecutor(max_workers=4) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


class _PickleByValueWrapper:
    """Wrapper that serializes a value with cloudpickle and unpickles as the value itself."""

    def __init__(self, value: Any):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)
