"""Sliding time-window features that give the same results in batch and streaming mode."""

import math
import re
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    sqrt,
    stddev_samp,
    try_divide,
)
from pyspark.sql.streaming import StreamingQuery

from datalathe.runtime import cached
from datalathe.streaming.ledger import (
    DAY_PARTITION_COLUMN,
    DeduplicatedTable,
    to_epoch_day,
    epoch_days_in_ranges,
    read_day_partitions,
    start,
)


@dataclass(frozen=True)
class SlidingWindows:
    """Computes count, mean, sample standard deviation, min and max of ``value`` per ``group`` in UTC-aligned windows."""

    group: str
    time: str
    value: str
    length_seconds: int
    slide_seconds: int

    def features(self, frame: DataFrame) -> DataFrame:
        """Aggregate to one row per group and non-empty window. ``frame`` may be a batch or a watermarked stream."""
        window = F.window(
            self.time, f"{self.length_seconds} seconds", f"{self.slide_seconds} seconds"
        )
        agg_funcs = {"mean": avg, "std": stddev_samp, "min": F.min, "max": F.max}
        stats_df = frame.groupBy(self.group, window).agg(
            count("*").alias("row_count"),
            *(
                agg_func(self.value).alias(f"{name}_{self.value}")
                for name, agg_func in agg_funcs.items()
            ),
        )
        return stats_df.withColumn("window", col("window.start")).withColumnRenamed(
            "window", "window_start"
        )

    def merge(self, left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        """Merge the window aggregates of two disjoint sets of rows (Chan, Golub and LeVeque 1979).

        ``value`` must be non-null in all of the underlying rows.
        """
        mean_col, std_col, min_col, max_col = (
            f"{name}_{self.value}" for name in ("mean", "std", "min", "max")
        )
        n = col("row_count").cast("double")
        total_count = F.sum("row_count")
        within_sum_sq = coalesce(F.sum(col(std_col) ** 2 * (n - 1)), lit(0.0))
        between_sum_sq = (
            (F.max(mean_col) - F.min(mean_col)) ** 2 * F.min(n) * F.max(n) / total_count
        )
        return (
            left_df.unionByName(right_df)
            .groupBy(self.group, "window_start")
            .agg(
                total_count.alias("row_count"),
                (F.sum(col(mean_col) * n) / total_count).alias(mean_col),
                sqrt(try_divide(within_sum_sq + between_sum_sq, total_count - 1)).alias(
                    std_col
                ),
                F.min(min_col).alias(min_col),
                F.max(max_col).alias(max_col),
            )
        )

    def closed_features(
        self, stream_df: DataFrame, key_col: str, lateness: str
    ) -> DataFrame:
        """Return a stream that emits each window once in append mode. Rows later than ``lateness`` may be dropped."""
        return self.features(
            stream_df.withWatermark(self.time, lateness).dropDuplicates(
                [key_col, self.time]
            )
        )


@dataclass(frozen=True)
class WindowFeatureTable:
    """Incrementally maintains a table of window features in ``folder``, accepting arbitrarily late rows.

    Each micro-batch is appended to a deduplicated table. Its new rows are aggregated and merged with the latest version
    of each affected day partition to produce a new version, so the cost per batch doesn't grow with the table's
    history. Replaying a batch writes the same version again, and a restart neither drops nor double-counts rows.
    """

    stream: DataFrame
    key: str
    windows: SlidingWindows
    folder: str

    def maintain(self, interval: str | None = None) -> StreamingQuery:
        """Start or resume the streaming query that updates the table."""
        dedup_table = DeduplicatedTable(
            f"{self.folder}/rows", self.key, self.windows.time
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            version = lit(batch_id).cast("bigint")
            with cached(
                batch_df.distinct().withColumn("batch_id", version)
            ) as distinct_df:
                time_ranges = dedup_table.record(distinct_df)
            new_rows_df = dedup_table.during(
                batch_df.sparkSession, distinct_df.schema, time_ranges
            ).filter(col("batch_id") == version)
            affected_days = epoch_days_in_ranges(
                [
                    range(r.start - self.windows.length_seconds, r.stop)
                    for r in time_ranges
                ]
            )
            merged_df = self.windows.merge(
                self.windows.features(new_rows_df),
                self._latest(affected_days, before=batch_id),
            )
            output_df = merged_df.withColumns(
                {
                    DAY_PARTITION_COLUMN: to_epoch_day("window_start"),
                    "batch_id": version,
                }
            )
            output_df.write.mode("append").partitionBy(
                DAY_PARTITION_COLUMN, "batch_id"
            ).parquet(f"{self.folder}/windows")

        return start(self.stream, process_batch, f"{self.folder}/progress", interval)

    def current(self) -> DataFrame:
        """Return the features of every window, reading only the latest version of each day partition."""
        return self._latest(None, before=math.inf)

    def _latest(self, days: Collection[int] | None, before: float) -> DataFrame:
        schema = (
            self.windows.features(self.stream)
            .withColumn("batch_id", lit(0).cast("bigint"))
            .schema
        )
        stored_df = read_day_partitions(
            self.stream.sparkSession, f"{self.folder}/windows", schema, days
        )
        matches = (
            re.search(rf"/{DAY_PARTITION_COLUMN}=(-?\d+)/batch_id=(\d+)/[^/]*$", path)
            for path in stored_df.inputFiles()
        )
        latest_versions = dict(
            sorted(
                (int(match[1]), int(match[2]))
                for match in matches
                if int(match[2]) < before
            )
        )
        is_latest = concat_ws("/", DAY_PARTITION_COLUMN, "batch_id").isin(
            [f"{day}/{version}" for day, version in latest_versions.items()]
        )
        return (
            stored_df.filter(is_latest)
            .drop(DAY_PARTITION_COLUMN, "batch_id")
            .dropDuplicates([self.windows.group, "window_start"])
        )
