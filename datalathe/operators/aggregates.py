"""User-defined aggregates that, like the built-in ones, use partial aggregation before the shuffle.

Spark's Python aggregates send all rows of a group to one task. Here each task reduces its rows to one state per group,
and the states are merged by tree reduction, so no task ever holds more than a batch of rows and one group's state.
"""

import math
import pickle
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import BinaryType, DataType, StructField, StructType

from datalathe.functions.columns import ColumnOrName, as_column
from datalathe.runtime import default_partition_count


@dataclass(frozen=True)
class Aggregate[State]:
    """A user-defined aggregate with mergeable state.

    ``partial`` builds a state from an Arrow array of values, ``merge`` combines two states, and ``finish`` computes the
    result. Values and states arrive in arbitrary order and grouping, so ``merge`` must be associative and commutative.
    States must be picklable and should be small. ``result_type`` is a DDL string.
    """

    partial: Callable[[pa.Array], State]
    merge: Callable[[State, State], State]
    finish: Callable[[State], Any]
    result_type: str

    def per_group(
        self, df: DataFrame, by: Sequence[str], value: ColumnOrName, output_col: str
    ) -> DataFrame:
        """Aggregate ``value``, including nulls, into ``output_col``, returning one row per non-empty group."""

        def merge_states(states: pa.Array) -> State:
            return reduce(
                self.merge, (pickle.loads(state.as_buffer()) for state in states)
            )

        num_partitions = default_partition_count(df.sparkSession)
        as_bytes = (pickle.dumps, BinaryType())
        states_df = self._reduce_runs(
            df.select(*by, as_column(value).alias("_value")),
            by,
            self.partial,
            *as_bytes,
        )
        salt = spark_partition_id() % math.isqrt(num_partitions)
        salted_df = (
            states_df.withColumn("_branch", salt)
            .repartition(num_partitions, *by, "_branch")
            .drop("_branch")
        )
        states_df = self._reduce_runs(salted_df, by, merge_states, *as_bytes)
        shuffled_df = states_df.repartition(*by) if by else states_df.repartition(1)
        result_df = self._reduce_runs(
            shuffled_df,
            by,
            merge_states,
            self.finish,
            DataType.fromDDL(self.result_type),
        )
        return result_df.withColumnRenamed("_value", output_col)

    def _reduce_runs(
        self,
        df: DataFrame,
        by: Sequence[str],
        to_state: Callable,
        to_output: Callable,
        output_type: DataType,
    ) -> DataFrame:
        """Reduce each group within a partition with ``to_state``, then convert its state with ``to_output``."""
        keys = list(by)
        arrow_type = to_arrow_type(output_type)

        def reduce_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            def build_output_batch(
                groups: pa.RecordBatch, states: list[State]
            ) -> pa.RecordBatch:
                return groups.set_column(
                    len(keys),
                    "_value",
                    pa.array(list(map(to_output, states)), arrow_type),
                )

            # Carry over the last group of each batch, since it may continue in the next one.
            carry_rows, carry_states = [], []
            for batch in filter(len, batches):
                combined = pa.concat_batches([*carry_rows, batch])
                starts = _run_starts(combined, keys)
                offsets = np.unique([len(carry_rows), *starts[1:], len(combined)])
                states = carry_states + [
                    to_state(combined["_value"][start:end])
                    for start, end in pairwise(offsets)
                ]
                if len(states) > len(starts):
                    states[:2] = [self.merge(*states[:2])]
                carry_rows = [combined.take(starts[-1:])]
                carry_states = [states.pop()]
                yield build_output_batch(combined.take(starts[:-1]), states)
            if carry_rows:
                yield build_output_batch(carry_rows[0], carry_states)

        schema = StructType(
            [*df.select(*keys).schema, StructField("_value", output_type)]
        )
        return (df.sortWithinPartitions(*keys) if keys else df).mapInArrow(
            reduce_partition, schema
        )


def amount_summary(
    trim_fraction: float = 0.1, relative_error: float = 0.001
) -> Aggregate[Counter]:
    """Build an aggregate for the count ``n``, ``trimmed_mean`` and ``gini`` coefficient of finite positive amounts.

    The mean excludes ``trim_fraction`` of the amounts from each tail. Both statistics need sorted amounts, so the state
    is a histogram with logarithmic bins (Masson, Rim and Lee 2019) that approximates each amount to within
    ``relative_error``. Counts merge exactly, so the result is bitwise identical regardless of partitioning.
    """
    if not (0 <= trim_fraction < 0.5 and relative_error > 0):
        raise ValueError(
            "trimmed_share must lie in [0, 0.5), and relative_error must be positive"
        )
    bin_width = 2 * math.log1p(relative_error)

    def build_histogram(values: pa.Array) -> Counter:
        amounts = values.to_numpy(zero_copy_only=False).astype(float)
        bins, counts = np.unique_counts(
            np.rint(np.log(amounts[np.isfinite(amounts) & (amounts > 0)]) / bin_width)
        )
        return Counter(dict(zip(bins.tolist(), counts.tolist())))

    def summarise(state: Counter) -> dict:
        if not state:
            return {"n": 0}
        bins, counts = np.array(sorted(state.items())).T
        amounts = np.exp(bins * bin_width)
        cdf = np.append(0, counts.cumsum()) / counts.sum()
        weights = np.diff(cdf.clip(trim_fraction, 1 - trim_fraction))
        gini = (amounts * counts * (cdf[1:] + cdf[:-1] - 1)).sum() / (
            amounts * counts
        ).sum()
        return {
            "n": state.total(),
            "trimmed_mean": (amounts * weights).sum() / weights.sum(),
            "gini": gini,
        }

    return Aggregate(
        build_histogram,
        Counter.__iadd__,
        summarise,
        "STRUCT<n BIGINT, trimmed_mean DOUBLE, gini DOUBLE>",
    )


def _run_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the start index of each run of equal keys, using null-safe equality."""
    is_run_start = np.arange(len(batch)) == 0
    for key in keys:
        is_run_start[1:] |= (
            np.diff(batch[key].dictionary_encode("encode").indices.to_numpy()) != 0
        )
    return np.flatnonzero(is_run_start)
