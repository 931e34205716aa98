"""Shared DataFrame helpers for the corpus operators: input columns, join keys and size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager
from itertools import groupby, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from datalathe.functions.columns import as_column
from datalathe.llm.arrays import lengths_to_offsets, run_start_mask
from datalathe.operators.joins import Lookup
from datalathe.runtime import session_settings

BATCH_BYTES = 1 << 20
# Spark sends 64 MB Arrow batches to Python by default, and a task holds several copies outside the JVM heap.
TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
TRANSFER_BYTES = 4 << 20
PASSTHROUGH_COLUMN = "_kept"
Columns = Mapping[str, Any]


def raw_text() -> Column:
    """Return the ``text`` column as binary, treating null as empty."""
    return coalesce(col("text").cast("string"), lit("")).cast("binary").alias("text")


def valid_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 replaced by U+FFFD, treating null as empty."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def optional_text(docs: DataFrame, name: str) -> Column:
    """Return the column ``name`` cast to string, or nulls if ``docs`` has no such column."""
    return (
        (as_column(name) if name in docs.columns else lit(None))
        .cast("string")
        .alias(name)
    )


def pack_passthrough(columns: Sequence[str]) -> Column:
    """Pack the passthrough columns into one struct so their names can't collide with intermediate columns."""
    if not columns:
        raise ValueError("keep at least one column, such as doc_id")
    return struct(*(as_column(name).alias(name) for name in columns)).alias(
        PASSTHROUGH_COLUMN
    )


def unpack_passthrough(df: DataFrame) -> DataFrame:
    """Restore the columns packed by :func:`pack_passthrough`. Result columns take precedence on a name collision."""
    result_columns = [name for name in df.columns if name != PASSTHROUGH_COLUMN]
    passthrough_columns = [
        name
        for name in df.schema[PASSTHROUGH_COLUMN].dataType.names
        if name.lower() not in result_columns
    ]
    return df.select(
        *(
            col(PASSTHROUGH_COLUMN).getField(name).alias(name)
            for name in passthrough_columns
        ),
        *result_columns
    )


def with_join_key(df: DataFrame, *content_columns: str) -> DataFrame:
    """Add a ``key`` column for joining results back to their input rows. Only duplicate rows share a key.

    The key is ``doc_id`` where it is non-null and unique, otherwise a 64-bit hash of it and ``content_columns``.
    """
    id_counts = (
        df.where("doc_id IS NOT NULL").groupBy("doc_id").agg(count("*").alias("_rows"))
    )
    duplicate_ids = Lookup(id_counts.where("_rows > 1"), ["doc_id"])
    natural_key = col("doc_id").cast("long")
    if duplicate_ids.row_count:
        df = duplicate_ids.attach_to(df)
        natural_key = when(col("_rows").isNull(), natural_key)
    return df.withColumn(
        "key", coalesce(natural_key, xxhash64("doc_id", *content_columns))
    ).drop("_rows")


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes a query's shuffle files as soon as its result is materialized."""
    return session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str | StructType,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to row batches of about ``batch_bytes``. It returns equal-length columns with any row count."""
    return map_partition_batches(
        df, lambda batches: map(func, batches), schema, batch_bytes
    )


def map_partition_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Like :func:`map_batches`, but ``func`` receives an iterator over a partition's batches and may combine them."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            byte_offsets = lengths_to_offsets(_row_bytes(batch))[:-1]
            for start, end in pairwise(
                [
                    *np.flatnonzero(run_start_mask(byte_offsets // batch_bytes)),
                    len(batch),
                ]
            ):
                yield batch[start:end]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(split_batches(batches)):
            yield from pa.Table.from_pydict(columns, arrow_schema).to_batches()

    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_partition, spark_schema)


def with_batch_columns(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    passing: Sequence[str] = (PASSTHROUGH_COLUMN,),
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Return the ``passing`` columns plus those in ``schema``, for which ``func`` computes one value per input row."""
    output_schema = StructType(
        [df.schema[name] for name in passing] + StructType.fromDDL(schema).fields
    )
    return map_batches(
        df,
        lambda batch: {name: batch[name] for name in passing} | func(batch),
        output_schema,
        batch_bytes,
    )


def stream_groups(
    df: DataFrame,
    group_by: Sequence[str],
    func: Callable[[tuple, Iterator[dict]], Iterable[Columns]],
    schema: str,
    order_by: Sequence[str] = (),
    partitions: int | None = None,
) -> DataFrame:
    """Call ``func`` with each group's key and an iterator over its rows, so that no group has to fit in memory."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for key, group in groupby(
            rows, lambda row: tuple(row[name] for name in group_by)
        ):
            for columns in func(key, group):
                yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    _limit_arrow_batch_size(df.sparkSession)
    partitioned_df = (
        df.repartition(partitions, *group_by)
        if partitions
        else df.repartition(*group_by)
    )
    return partitioned_df.sortWithinPartitions(*group_by, *order_by).mapInArrow(
        process_partition, schema
    )


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured. The setting must persist, as it is read at execution time."""
    if spark.conf.get(TRANSFER_SETTING, None) is None:
        spark.conf.set(TRANSFER_SETTING, str(TRANSFER_BYTES))


def _row_bytes(batch: pa.RecordBatch) -> np.ndarray:
    """Return the byte length of each row's ``text``, or the average row size if there is no such column."""
    if "text" in batch.column_names:
        return pc.binary_length(batch["text"]).to_numpy()
    return np.full(len(batch), batch.nbytes // max(len(batch), 1))
