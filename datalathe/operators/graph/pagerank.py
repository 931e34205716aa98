"""PageRank on undirected graphs."""

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from datalathe.operators.graph.structure import Graph
from datalathe.operators.graph.tiles import VertexProgram, tiles_of
from datalathe.operators.joins import lookup_join

# Fraction of the tolerance allowed as accumulated rounding error. Dropping low-order bits reduces shuffle size.
ROUNDING_SHARE = 1e-3


def pagerank(graph: Graph, damping: float = 0.85, tolerance: float = 1e-7) -> DataFrame:
    """Return each ``vertex`` with its ``degree`` and ``pagerank``.

    Iterates until no rank changes by more than the relative ``tolerance``.

    An undirected graph's transition matrix has real eigenvalues, so power iteration can be accelerated with Chebyshev
    weights (Golub and Varga 1961). At the usual damping that takes about 30 passes over the edges instead of 100.
    """
    if not 0 <= damping < 1 or tolerance < 1e-12:
        raise ValueError(
            "the damping must lie in [0, 1) and the tolerance must be at least 1e-12"
        )
    precision_bits = math.ceil(-math.log2(ROUNDING_SHARE * tolerance * (1 - damping)))

    def quantize(values: np.ndarray) -> np.ndarray:
        mantissas, exponents = np.frexp(values)
        return np.ldexp(
            np.round(mantissas * 2.0**precision_bits), exponents - precision_bits
        )

    def send(state: np.ndarray) -> np.ndarray:
        _, degree, rank, _ = state
        return quantize(rank / degree)

    def update(
        state: np.ndarray, message_sum: np.ndarray, superstep: int
    ) -> list[np.ndarray]:
        # The next rank is ``weight`` times a power iteration step, minus ``weight - 1`` times the previous rank.
        (_, degree, rank, prev_rank), weight = state, next(
            islice(_chebyshev_weights(damping), superstep - 1, None)
        )
        next_rank = quantize(
            weight * (1 - damping + damping * message_sum) - (weight - 1) * prev_rank
        )
        return [abs(next_rank - rank) > tolerance * next_rank, degree, next_rank, rank]

    with tiles_of(graph) as partitioned:
        # Ranks are scaled to a mean of 1, which makes the update independent of the vertex count.
        initial_state = partitioned.vertices.selectExpr(
            *graph.vertex_key, "1 AS active", "degree", "1 AS rank", "1 AS earlier"
        )
        ranks = partitioned.until_quiet(
            initial_state, VertexProgram(np.add, np.float64(0), send, update)
        )
    if graph.by:
        ranks_with_count = lookup_join(
            ranks, partitioned.vertices.groupBy(*graph.by).count(), graph.by
        )
    else:
        ranks_with_count = ranks.withColumn("count", lit(partitioned.vertex_count))
    return ranks_with_count.selectExpr(
        *graph.vertex_key, "bigint(degree) AS degree", "rank / count AS pagerank"
    )


def _chebyshev_weights(damping: float) -> Iterator[float]:
    """Yield the Chebyshev weight for each iteration.

    Weights are rounded up to two decimals so that they soon become constant and iterations can reuse compiled code.
    """
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - damping**2 / 4 * weight)
        yield min(math.ceil(100 * weight), 199) / 100
