"""Exactly-once writes for streams with duplicate and arbitrarily late rows.

``dropDuplicates`` needs either a watermark, which drops late rows, or unbounded state to track every key. This module
deduplicates against the output table instead.
"""

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit, timestamp_seconds, unix_seconds
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructField, StructType

from datalathe.runtime import create_literal_table

logger = logging.getLogger(__name__)

SECONDS_PER_DAY = 86_400
# Duplicate rows have the same event time, so the table is partitioned by UTC days since the Unix epoch.
DAY_PARTITION_COLUMN = "epoch_day"
# A batch is deduplicated against existing rows in its time buckets, or in whole days if that needs too many filters.
SLOT_SECONDS = 300
MAX_TIME_FILTERS = 64


@dataclass(frozen=True)
class DeduplicatedTable:
    """An append-only Parquet table with one row per ``key``. Input rows with the same key must be exact duplicates."""

    path: str
    key: str
    time: str

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read all rows in the table."""
        return read_day_partitions(spark, self.path, schema).drop(DAY_PARTITION_COLUMN)

    def record(self, batch_df: DataFrame) -> list[range]:
        """Idempotently append rows whose keys are not yet in the table. Keys must be unique within the batch.

        Returns the time ranges, in epoch seconds, that contain the batch's rows.
        """
        buckets_df = batch_df.select(
            floor(unix_seconds(self.time) / SLOT_SECONDS)
        ).distinct()
        buckets = {bucket for (bucket,) in buckets_df.collect()}
        starts, ends = (
            sorted(bucket for bucket in buckets if bucket + offset not in buckets)
            for offset in (-1, 1)
        )
        time_ranges = [
            range(first * SLOT_SECONDS, (last + 1) * SLOT_SECONDS)
            for first, last in zip(starts, ends)
        ]
        existing_keys_df = self.during(
            batch_df.sparkSession, batch_df.schema, time_ranges
        ).select(self.key)
        new_rows_df = batch_df.join(existing_keys_df, self.key, "left_anti").withColumn(
            DAY_PARTITION_COLUMN, to_epoch_day(self.time)
        )
        new_rows_df.hint("rebalance", DAY_PARTITION_COLUMN).write.mode(
            "append"
        ).partitionBy(DAY_PARTITION_COLUMN).parquet(self.path)
        return time_ranges

    def during(
        self, spark: SparkSession, schema: StructType, time_ranges: list[range]
    ) -> DataFrame:
        """Read the rows in ``time_ranges``, possibly along with other rows from the same days.

        Only the matching day partitions are listed. Time filters skip files outside the ranges, unless there are more
        than ``MAX_TIME_FILTERS`` ranges.
        """
        stored_df = read_day_partitions(
            spark, self.path, schema, epoch_days_in_ranges(time_ranges)
        ).drop(DAY_PARTITION_COLUMN)
        if len(time_ranges) > MAX_TIME_FILTERS:
            return stored_df
        is_in_range = lit(False)
        for time_range in time_ranges:
            start_ts, end_ts = (
                timestamp_seconds(lit(seconds))
                for seconds in (time_range.start, time_range.stop)
            )
            is_in_range |= (col(self.time) >= start_ts) & (col(self.time) < end_ts)
        return stored_df.filter(is_in_range)


def to_epoch_day(timestamp_col: str) -> Column:
    """Convert a timestamp column to UTC days since the Unix epoch."""
    return floor(unix_seconds(timestamp_col) / SECONDS_PER_DAY).cast("int")


def epoch_days_in_ranges(time_ranges: list[range]) -> set[int]:
    """Return the epoch days that overlap the given ranges of epoch seconds."""
    return {
        day
        for r in time_ranges
        for day in range(r[0] // SECONDS_PER_DAY, r[-1] // SECONDS_PER_DAY + 1)
    }


def read_day_partitions(
    spark: SparkSession,
    path: str,
    schema: StructType,
    days: Collection[int] | None = None,
) -> DataFrame:
    """Read the given day partitions (all by default), including ``epoch_day``. Missing partitions count as empty."""
    full_schema = StructType(
        [*schema, StructField(DAY_PARTITION_COLUMN, IntegerType())]
    )
    path_glob = (
        path
        if days is None
        else f"{path}/{DAY_PARTITION_COLUMN}={{{','.join(map(str, days))}}}"
    )
    try:
        return (
            spark.read.schema(full_schema).option("basePath", path).parquet(path_glob)
        )
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return create_literal_table(spark, [], full_schema)


def read_stream(
    spark: SparkSession, path: str, schema: str, max_batch_bytes: int = 64 << 30
) -> DataFrame:
    """Read a Parquet directory or single file as a stream. Any backlog is processed in size-limited micro-batches."""
    parent_dir, _, basename = path.rstrip("/").rpartition("/")
    # The file source requires a directory unless the path is a glob, so wrap the basename in braces to make it one.
    path_glob = f"{parent_dir}/{{{basename}}}" if parent_dir else f"{{{basename}}}"
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", max_batch_bytes)
        .parquet(path_glob)
    )


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_path: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch.

    The query triggers every ``interval``. Without an interval, it processes all available input and then stops.
    """

    def process_and_log(batch_df: DataFrame, batch_id: int) -> None:
        process_batch(batch_df, batch_id)
        logger.info("finished batch %d of %s", batch_id, checkpoint_path)

    writer = stream_df.writeStream.foreachBatch(process_and_log).option(
        "checkpointLocation", checkpoint_path
    )
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    ).start()
