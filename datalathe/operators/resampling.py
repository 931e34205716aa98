"""Permutation tests and bootstrap confidence intervals that avoid copying the rows for each replicate.

Both operate on value counts and sample directly from the exact distribution that resampling the rows would produce.
Seeds are derived from the group key, so results are deterministic across reruns and task retries.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    percentile,
    posexplode,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    to_json,
    when,
)

from datalathe.functions.columns import ColumnOrName
from datalathe.functions.hashing import random_bucket, random_sort_key
from datalathe.functions.vectors import from_matrix
from datalathe.operators.quantiles import quantile, value_distribution
from datalathe.operators.significance import two_sample_counts
from datalathe.runtime import (
    checkpoint,
    checkpoint_with_metrics,
    default_partition_count,
)

REPLICATES_PER_TASK = 1250
VALUES_PER_BLOCK = 1000
NUMPY_POPULATION_LIMIT = 10**9
# A resampled median's rank has standard deviation sqrt(n) / 2; only ranks within ten sigma of the middle are looked up.
_RANK_REACH = 5


def permutation_test(
    df: DataFrame,
    value: ColumnOrName,
    is_b: Column,
    by: Sequence[str] = (),
    replicates: int = 10_000,
    seed: int = 0,
) -> DataFrame:
    """Return each group's sample sizes and means, the ``difference`` of means (B - A) and its two-sided ``p_value``.

    Permuting the labels makes sample B a multivariate hypergeometric draw from the value counts. The values are
    hashed into blocks; B's rows are first allocated across blocks and then, in parallel, within each block. The
    cost is O(replicates * distinct values), independent of the row count.
    """
    counts, metrics = checkpoint_with_metrics(
        two_sample_counts(df, value, is_b, *by).withColumn(
            "stream", _group_seed(by, seed)
        ),
        values=count("*"),
    )
    observed = counts.groupBy(*by, "stream").agg(
        F.sum("a").alias("n_a"),
        F.sum("b").alias("n_b"),
        expr("try_divide(sum(a * value), sum(a)) AS mean_a"),
        expr("try_divide(sum(b * value), sum(b)) AS mean_b"),
        expr("sum(b * value) AS sum_b"),
        expr("sum((a + b) * value) * sum(b) / sum(a + b) AS expected_sum"),
        expr("1e-13 * sum((a + b) * abs(value)) AS float_error"),
    )
    block_count = (
        min(metrics["values"] // VALUES_PER_BLOCK, math.isqrt(metrics["values"])) + 1
    )
    # B's sum determines the difference of means. Ties must count as extreme, so allow for floating-point error.
    is_extreme = expr(
        "abs(permuted_sum - expected_sum) >= abs(sum_b - expected_sum) - float_error"
    )
    extreme_counts = (
        _permuted_sums(counts, block_count, replicates)
        .join(observed, "stream")
        .groupBy(*by, "n_a", "n_b", "mean_a", "mean_b")
        .agg(count_if(is_extreme).alias("extremes"))
    )
    difference = col("mean_b") - col("mean_a")
    p_value = when(difference.isNotNull(), (1 + col("extremes")) / (1 + replicates))
    return extreme_counts.withColumns(
        {"difference": difference, "p_value": p_value}
    ).drop("extremes")


def bonferroni(p_value: Column, tests: int) -> Column:
    """Apply the Bonferroni correction for ``tests`` comparisons, capping the p-value at 1."""
    return when(p_value * tests > 1, 1.0).otherwise(p_value * tests)


def median_intervals(
    df: DataFrame,
    value: ColumnOrName,
    by: Sequence[str] = (),
    replicates: int = 10_000,
    confidence: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Return each group's ``n``, exact ``median``, and percentile and empirical bootstrap confidence intervals.

    The median of a resample is the original value at the resample's middle rank, and that rank is an order statistic
    of uniform draws, which has a beta distribution. Each replicate thus costs two draws and two lookups for any n.
    """

    @arrow_udf("array<bigint>")
    def sample_median_ranks(sizes: pa.Array, group_seeds: pa.Array) -> pa.Array:
        groups = zip(sizes.to_pylist(), group_seeds.to_pylist())
        return from_matrix(
            np.stack(
                [
                    _bootstrap_median_ranks(np.random.default_rng(s), n, replicates)
                    for n, s in groups
                ]
            )
        )

    n = col("n_total")
    rank_margin = ceil(_RANK_REACH * sqrt(n))
    bucket_width = ceil(sqrt(n) / 100)
    first_rank = greatest(col("n_before") + 1, floor(n / 2) - rank_margin)
    last_rank = least(col("n_before") + col("n"), ceil(n / 2) + rank_margin)
    central_values = checkpoint(
        value_distribution(df, value, by)
        .filter(first_rank <= last_rank)
        .withColumn("stream", _group_seed(by, seed))
    )
    medians = central_values.groupBy(*by, "stream", "n_total").agg(
        quantile(0.5).alias("median")
    )
    draws = medians.select(
        "*", posexplode(sample_median_ranks("n_total", "stream")).alias("draw", "rank")
    )
    buckets = sequence(
        floor(first_rank / bucket_width), floor(last_rank / bucket_width)
    )
    bucketed_values = central_values.select(
        "stream", "value", "n_before", "n", explode(buckets).alias("bucket")
    )
    resampled = (
        draws.withColumn("bucket", floor(col("rank") / bucket_width))
        .join(bucketed_values, ["stream", "bucket"])
        .filter("rank > n_before AND rank <= n_before + n")
        .groupBy(*by, "n_total", "median", col("draw") % replicates)
        .agg(avg("value").alias("resampled"))
    )
    tail = (1 - confidence) / 2
    bounds = resampled.groupBy(*by, "n_total", "median").agg(
        percentile("resampled", [tail, 1 - tail]).alias("ends")
    )
    return bounds.selectExpr(
        *by,
        "n_total AS n",
        "median",
        "ends[0] AS percentile_low",
        "ends[1] AS percentile_high",
        "2 * median - ends[1] AS empirical_low",
        "2 * median - ends[0] AS empirical_high",
    )


def hypergeometric(
    rng: np.random.Generator, good: int, bad: int, draws: np.ndarray
) -> np.ndarray:
    """Draw the number of good items in each sample without replacement. Unlike NumPy, supports any population size.

    For large populations, each item is selected independently at the target rate, and the surplus or shortfall is
    corrected in the same way until the sample size matches. Items are exchangeable, so the sample is exactly uniform.
    """
    if max(good, bad) < NUMPY_POPULATION_LIMIT:
        return rng.hypergeometric(good, bad, draws)
    population = np.array([[good], [bad]])
    sampled = np.zeros((2, len(draws)), dtype=np.int64)
    while (shortfall := draws - sampled.sum(axis=0)).any():
        pool = np.where(shortfall > 0, population - sampled, sampled)
        sampled += np.sign(shortfall) * rng.binomial(
            pool, np.abs(shortfall) / np.maximum(pool.sum(axis=0), 1)
        )
    return sampled[0]


def _group_seed(by: Sequence[str], seed: int) -> Column:
    """Return a non-negative hash of the group key, used as both the group ID and its random seed."""
    return shiftrightunsigned(
        random_sort_key(to_json(struct(*by)) if by else lit(0), seed=seed), 1
    )


def _allocate_draws(
    rng: np.random.Generator, sizes: Sequence[int], draws: np.ndarray
) -> Iterator[np.ndarray]:
    """Randomly split each replicate's ``draws`` across strata of the given ``sizes``, yielding counts per stratum."""
    remaining = sum(sizes)
    for size in sizes:
        remaining -= size
        allocated = hypergeometric(rng, size, remaining, draws)
        draws = draws - allocated
        yield allocated


def _permuted_sums(counts: DataFrame, block_count: int, replicates: int) -> DataFrame:
    """Compute sample B's ``permuted_sum`` for each group and replicate."""

    def allocate_to_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for task in (row for batch in batches for row in batch.to_pylist()):
            rng = np.random.default_rng([task["stream"], task["first"]])
            draws = np.full(
                min(REPLICATES_PER_TASK, replicates - task["first"]), task["n_b"]
            )
            for block, allocated in zip(
                task["blocks"],
                _allocate_draws(rng, [block["n"] for block in task["blocks"]], draws),
            ):
                key = {
                    "stream": [task["stream"]],
                    "first": [task["first"]],
                    "block": [block["block"]],
                }
                yield pa.record_batch(key | {"draws": from_matrix(allocated[None, :])})

    def sample_block_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for task in (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        ):
            rng = np.random.default_rng(
                [task["stream"], task["first"], task["block"] + 1]
            )
            allocations = _allocate_draws(
                rng, [entry["n"] for entry in task["entries"]], np.array(task["draws"])
            )
            sums = sum(
                entry["value"] * allocated
                for entry, allocated in zip(task["entries"], allocations)
            )
            replicate_ids = task["first"] + np.arange(len(sums))
            yield pa.record_batch(
                {
                    "stream": np.full(len(sums), task["stream"]),
                    "replicate": replicate_ids,
                    "part": sums,
                }
            )

    blocks = counts.groupBy(
        "stream", random_bucket("value", buckets=block_count).alias("block")
    ).agg(
        expr("sort_array(collect_list(struct(value, a + b AS n))) AS entries"),
        expr("sum(a + b) AS n"),
        F.sum("b").alias("b"),
    )
    partition_count = default_partition_count(counts.sparkSession)
    return (
        blocks.groupBy("stream")
        .agg(
            expr("sort_array(collect_list(struct(block, n))) AS blocks"),
            F.sum("b").alias("n_b"),
        )
        .withColumn(
            "first",
            explode(sequence(lit(0), lit(replicates - 1), lit(REPLICATES_PER_TASK))),
        )
        .repartition(partition_count, "stream", "first")
        .mapInArrow(
            allocate_to_blocks,
            "stream BIGINT, first BIGINT, block BIGINT, draws ARRAY<BIGINT>",
        )
        .join(blocks.select("stream", "block", "entries"), ["stream", "block"])
        .repartition(partition_count, "stream", "first", "block")
        .mapInArrow(sample_block_sums, "stream BIGINT, replicate BIGINT, part DOUBLE")
        .groupBy("stream", "replicate")
        .agg(F.sum("part").alias("permuted_sum"))
    )


def _bootstrap_median_ranks(
    rng: np.random.Generator, n: int, replicates: int
) -> np.ndarray:
    """Draw the original ranks of each resample's lower median, followed by those of each upper median."""
    median_rank = (n + 1) // 2
    lower = rng.beta(median_rank, n - median_rank + 1, replicates)
    upper = (
        lower
        if n % 2
        else lower + (1 - lower) * rng.beta(1, n - median_rank, replicates)
    )
    return np.clip(np.ceil(np.concatenate([lower, upper]) * n), 1, n).astype(np.int64)
