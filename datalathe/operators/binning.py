"""Binning operators for histograms, heatmaps and hexbin plots.

Each operator computes the value range in one pass and aggregates by bin in a second, so only per-bin aggregates are
shuffled.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    collect_list,
    expr,
    greatest,
    isnan,
    lit,
    log10,
    map_from_entries,
    sequence,
    struct,
    transform,
    try_element_at,
    when,
)

from datalathe.functions.columns import ColumnOrName, as_column
from datalathe.functions.numeric import (
    all_finite,
    equal_width_bin,
    is_finite,
    ratio_or_zero,
)
from datalathe.operators.aggregates import Aggregate
from datalathe.operators.quantiles import (
    quantiles,
    unpivot_numeric_columns,
    value_distribution,
)

# Squared distances to two hexagon centres are treated as tied if they differ by less than this.
_TIE_TOLERANCE = 1e-12


class ValueRange(NamedTuple):
    """The minimum and maximum of a column's finite values. Both are None if there are no finite values."""

    low: float | None
    high: float | None

    def bin(self, value: ColumnOrName, bins: int) -> Column:
        """Return the value's 1-based bin index among ``bins`` equal-width, right-closed bins."""
        return equal_width_bin(value, self.low, self.high, bins)

    def to_steps(self, value: ColumnOrName, num_steps: int) -> Column:
        """Min-max scale the value to ``[0, num_steps]``, returning 0 if the range has zero width."""
        return ratio_or_zero(
            num_steps * (as_column(value) - (self.low or 0.0)), lit(self._width())
        )

    def from_steps(self, step: Column, num_steps: int) -> Column:
        """Convert a scaled value back to the original units. Inverse of :meth:`to_steps`."""
        return (self.low or 0.0) + self._width() * step / num_steps

    def _width(self) -> float:
        return 0.0 if self.low is None else self.high - self.low


def spans(df: DataFrame, *cols: ColumnOrName) -> list[ValueRange]:
    """Compute the range of each column's finite values in a single pass."""
    finite_cols = [when(is_finite(col), as_column(col).cast("double")) for col in cols]
    return [
        ValueRange(*bounds)
        for bounds in df.agg(
            *(array(F.min(col), F.max(col)) for col in finite_cols)
        ).first()
    ]


def histogram(df: DataFrame, value: ColumnOrName, bins: int) -> DataFrame:
    """Return one row per non-empty ``bin`` of finite values, with its edges, ``frequency`` and ``log_frequency``."""
    (value_range,) = spans(df, value)
    counts_df = (
        df.filter(is_finite(value))
        .groupBy(value_range.bin(value, bins).alias("bin"))
        .count()
    )
    return counts_df.select(
        "bin",
        value_range.from_steps(F.col("bin") - 1, bins).alias("bin_low"),
        value_range.from_steps(F.col("bin"), bins).alias("bin_high"),
        F.col("count").alias("frequency"),
        log10("count").alias("log_frequency"),
    )


@dataclass(frozen=True)
class Grid:
    """A 2D grid of equal-width bins over the ranges of two columns."""

    x: str
    y: str
    x_span: ValueRange
    y_span: ValueRange
    bins: int

    @classmethod
    def over(cls, df: DataFrame, x: str, y: str, bins: int) -> "Grid":
        """Build a grid over the bounding box of the rows where both coordinates are finite."""
        if bins < 1:
            raise ValueError(f"bins must be positive, got {bins}")
        return cls(x, y, *spans(df.filter(all_finite([x, y])), x, y), bins)

    def cells(self, df: DataFrame, *aggregates: Column) -> DataFrame:
        """Return one row per non-empty cell, with ``<x>_bin``, ``<y>_bin`` and the given aggregates."""
        return self._with_bins(df).groupBy(*self._bin_names).agg(*aggregates)

    def medians(self, df: DataFrame, value_col: str, output_col: str) -> DataFrame:
        """Like :meth:`cells`, with the exact median of ``value_col`` as ``output_col``, regardless of cell size."""
        return quantiles(
            self._with_bins(df), value_col, {output_col: 0.5}, self._bin_names
        ).drop("n")

    def aggregate(
        self, df: DataFrame, value_col: str, aggregate: Aggregate, output_col: str
    ) -> DataFrame:
        """Like :meth:`cells`, with a user-defined aggregate of ``value_col`` as ``output_col``."""
        return aggregate.per_group(
            self._with_bins(df), self._bin_names, value_col, output_col
        )

    def matrix(self, df: DataFrame, value_col: str) -> DataFrame:
        """Reshape per-cell values into a dense matrix for plotting.

        ``row_no`` 1 is the highest y bin, and ``value_col`` becomes an array in ascending x bin order. Empty rows and
        cells are filled with nulls. A grid built from no points returns no rows.
        """
        x_bin, y_bin = self._bin_names
        row_count = 0 if self.y_span.low is None else self.bins
        rows_df = df.sparkSession.range(1, row_count + 1, numPartitions=1).select(
            F.col("id").cast("int").alias(y_bin)
        )
        values_df = df.groupBy(y_bin).agg(
            map_from_entries(collect_list(struct(x_bin, value_col))).alias("by_x")
        )
        values = transform(
            sequence(lit(1), lit(self.bins)),
            lambda index: try_element_at("by_x", index),
        )
        row_no = self.bins + 1 - F.col(y_bin)
        return rows_df.join(values_df, y_bin, "left").select(
            row_no.alias("row_no"), y_bin, values.alias(value_col)
        )

    @property
    def _bin_names(self) -> list[str]:
        return [f"{self.x}_bin", f"{self.y}_bin"]

    def _with_bins(self, df: DataFrame) -> DataFrame:
        bins = self.x_span.bin(self.x, self.bins), self.y_span.bin(self.y, self.bins)
        return df.filter(all_finite([self.x, self.y])).withColumns(
            dict(zip(self._bin_names, bins))
        )


def hexbin(
    df: DataFrame, x: ColumnOrName, y: ColumnOrName, grid_size: int
) -> DataFrame:
    """Count rows in a hexagonal grid ``grid_size`` cells wide, scaled so the hexagons look regular on a square plot.

    The centres form two rectangular lattices, one offset by half a step. ``hex_x`` and ``hex_y`` are in half steps,
    and ``centre_x`` and ``centre_y`` are in the original units. Ties go to the leftmost centre, then the lowest.
    """
    points_df = df.filter(all_finite([x, y]))
    x_range, y_range = spans(points_df, x, y)
    nx = grid_size
    ny = max(1, int(grid_size / math.sqrt(3)))
    u, v = F.col("u"), F.col("v")
    scaled_df = points_df.select(
        x_range.to_steps(x, nx).alias("u"), y_range.to_steps(y, ny).alias("v")
    ).withColumns(
        {
            "whole_x": 2 * ceil(u - 0.5),
            "whole_y": 2 * ceil(v - 0.5),
            "half_x": greatest(2 * ceil(u) - 1, lit(1)),
            "half_y": greatest(2 * ceil(v) - 1, lit(1)),
        }
    )

    def squared_distance(lattice: str) -> Column:
        return (u - F.col(f"{lattice}_x") / 2) ** 2 + 3 * (
            v - F.col(f"{lattice}_y") / 2
        ) ** 2

    margin = squared_distance("half") - squared_distance("whole")
    is_whole = (margin > _TIE_TOLERANCE) | (
        (margin >= -_TIE_TOLERANCE) & (F.col("whole_x") < F.col("half_x"))
    )
    centre_cols = [
        when(is_whole, F.col(f"whole_{axis}"))
        .otherwise(F.col(f"half_{axis}"))
        .cast("int")
        .alias(f"hex_{axis}")
        for axis in "xy"
    ]
    counts_df = scaled_df.groupBy(*centre_cols).count()
    return counts_df.select(
        "hex_x",
        "hex_y",
        x_range.from_steps(F.col("hex_x") / 2, nx).alias("centre_x"),
        y_range.from_steps(F.col("hex_y") / 2, ny).alias("centre_y"),
        F.col("count").alias("frequency"),
    )


def with_quantile_bins(
    df: DataFrame, output_cols: Mapping[str, str], bins: int
) -> DataFrame:
    """Add 1-based quantile bins of roughly equal row count. ``output_cols`` maps input to output column names.

    A value's bin is based on the exact fraction of smaller values, so equal values share a bin. Only each bin's lower
    bound is collected to the driver; rows are then binned by comparison, which avoids a join.
    """
    distribution_df = value_distribution(
        unpivot_numeric_columns(df, list(output_cols)), "value", ["column_name"]
    )
    quantile_bin = expr(f"int(1 + {int(bins)} * n_before DIV n_total)")
    bounds = sorted(
        distribution_df.groupBy("column_name", quantile_bin)
        .agg(F.min("value"))
        .collect(),
        reverse=True,
    )
    bin_exprs = {
        col: when(isnan(as_column(col)), lit(None).cast("int")) for col in output_cols
    }
    for col, bin_index, lower_bound in bounds:
        bin_exprs[col] = bin_exprs[col].when(as_column(col) >= lower_bound, bin_index)
    return df.withColumns(
        {output_col: bin_exprs[col] for col, output_col in output_cols.items()}
    )
