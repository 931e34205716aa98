"""Feature encoding and scaling. Encoders are fitted once, then applied as column expressions in batch or streaming."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    concat,
    desc,
    lit,
    posexplode,
    replace,
    split,
    stddev_samp,
    trim,
    when,
)

from datalathe.functions.columns import (
    ColumnOrName,
    array_literal,
    as_column,
    select_without_pushdown,
)
from datalathe.functions.vectors import one_hot_vector, is_valid_vector, shift_and_scale
from datalathe.operators.ordering import with_position
from datalathe.runtime import collect_bounded, map_concurrently

MAX_INDICATORS = 100_000


@dataclass(frozen=True)
class VectorLayout:
    """Feature vectors written as text, such as '[tcp, SF, 0, 244]': their length and their categorical positions."""

    width: int
    categorical: Sequence[int]

    def __post_init__(self):
        if not set(self.categorical) <= set(range(self.width)):
            raise ValueError(
                f"categorical positions must lie from 0 to {self.width - 1}, got {self.categorical}"
            )

    @property
    def number_count(self) -> int:
        """The number of numeric features."""
        return self.width - len(set(self.categorical))

    def runs(self) -> list[tuple[bool, list[int]]]:
        """Group consecutive positions of the same feature type into ``(is_categorical, positions)`` runs."""
        return [
            (is_categorical, list(run))
            for is_categorical, run in groupby(
                range(self.width), lambda pos: pos in self.categorical
            )
        ]

    def parse(self, df: DataFrame, column: str) -> DataFrame:
        """Replace ``column`` with the arrays ``categories`` and ``numbers``, and drop invalid rows.

        A valid vector has the expected length and a finite decimal number at every non-categorical position.
        """
        other_cols = [name for name in df.columns if name != column]
        text = replace(replace(as_column(column), lit("["), lit("")), lit("]"), lit(""))
        # The cast validates the number format. The regex rejects values like '1d' and 'NaN' that a cast would accept.
        field_patterns = (
            "[^,]*+" if pos in self.categorical else "[-+.0-9eE ]*+"
            for pos in range(self.width)
        )
        parts = when(text.rlike(rf"^{','.join(field_patterns)}\z"), split(text, ","))
        categories = array(
            *(trim(col("parts")[pos]) for pos in sorted(set(self.categorical)))
        )
        numeric_slices = (
            F.slice("parts", run[0] + 1, 0 if is_categorical else len(run))
            for is_categorical, run in self.runs()
        )
        parsed_df = select_without_pushdown(
            df.select(*other_cols, parts.alias("parts")),
            *other_cols,
            categories.cast("array<string>").alias("categories"),
            concat(*numeric_slices).try_cast("array<double>").alias("numbers"),
        )
        return parsed_df.filter(is_valid_vector("numbers", self.number_count))


@dataclass(frozen=True)
class OneHot:
    """One-hot encodes each categorical feature at its position, with categories in order of first appearance."""

    layout: VectorLayout
    categories: Sequence[Sequence[str]]

    @classmethod
    def fit(cls, parsed_df: DataFrame, layout: VectorLayout, order_by: str) -> "OneHot":
        """Learn the categories from the output of :meth:`VectorLayout.parse`."""
        exploded_df = parsed_df.select(
            order_by, posexplode("categories").alias("slot", "category")
        )
        first_seen_df = exploded_df.groupBy("slot", "category").agg(
            F.min(order_by).alias("first")
        )
        rows = collect_bounded(
            first_seen_df.select("first", "category", "slot"),
            MAX_INDICATORS,
            "categories",
        )
        categories = [[] for _ in set(layout.categorical)]
        for _, category, slot in sorted(rows):
            categories[slot].append(category)
        return cls(layout, categories)

    @property
    def width(self) -> int:
        """The length of an encoded vector."""
        return self.layout.number_count + sum(map(len, self.categories))

    def encode(self) -> Column:
        """Encode a parsed row as a numeric vector. An unseen category is encoded as all zeros."""
        segments = []
        slots = iter(enumerate(self.categories))
        numeric_offset = 0
        for is_categorical, run in self.layout.runs():
            if is_categorical:
                for _, (slot, categories) in zip(run, slots):
                    position = array_position(
                        array_literal(categories, "string"), col("categories")[slot]
                    )
                    segments.append(one_hot_vector(position, len(categories)))
            else:
                segments.append(F.slice("numbers", numeric_offset + 1, len(run)))
                numeric_offset += len(run)
        return concat(*segments)


@dataclass(frozen=True)
class Standardizer:
    """Scales selected features to zero mean and unit sample standard deviation. A constant feature becomes 0."""

    shifts: Sequence[float]
    scales: Sequence[float]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        vector: ColumnOrName,
        width: int,
        positions: Sequence[int] | None = None,
    ) -> "Standardizer":
        """Compute statistics for the 0-based ``positions`` (all by default). Other features are left unscaled."""
        positions = range(width) if positions is None else positions
        if not set(positions) <= set(range(width)):
            raise ValueError(
                f"positions must lie from 0 to {width - 1}, got {positions}"
            )
        vector_prefix = F.slice(as_column(vector), 1, max(positions, default=-1) + 1)
        exploded_df = df.select(posexplode(vector_prefix)).filter(
            col("pos").isin(list(positions))
        )
        stats_df = exploded_df.groupBy("pos").agg(
            avg("col"), stddev_samp("col"), F.min("col"), F.max("col")
        )
        shifts, scales = [0.0] * width, [1.0] * width
        for position, mean, stddev, low, high in stats_df.collect():
            shifts[position], scales[position] = (
                (mean, stddev) if low < high else (low, 1.0)
            )
        return cls(shifts, scales)

    def apply(self, vector: ColumnOrName) -> Column:
        """Return the standardized vector."""
        return shift_and_scale(vector, self.shifts, self.scales)


@dataclass(frozen=True)
class RangeScaler:
    """Min-max scales each feature to [0, 1]. Unseen data may fall outside it; a zero range is treated as 1."""

    minimums: Sequence[float]
    maximums: Sequence[float]

    @classmethod
    def fit(cls, df: DataFrame, vector: ColumnOrName, width: int) -> "RangeScaler":
        """Compute the min and max of each of the ``width`` features. Empty input gives an identity scaler."""
        exploded_df = df.select(posexplode(as_column(vector).cast("array<double>")))
        ranges = sorted(
            exploded_df.groupBy("pos").agg(F.min("col"), F.max("col")).collect()
        )
        if not ranges:
            return cls([0.0] * width, [1.0] * width)
        return cls([low for _, low, _ in ranges], [high for _, _, high in ranges])

    @property
    def ranges(self) -> list[float]:
        """The divisor for each feature: max - min, or 1 for a constant feature."""
        return [high - low or 1.0 for low, high in zip(self.minimums, self.maximums)]

    def apply(self, vector: ColumnOrName) -> Column:
        """Return the scaled vector."""
        return shift_and_scale(vector, self.minimums, self.ranges)


@dataclass(frozen=True)
class TopValueIndicators:
    """One-hot encodes the top ``slots`` values of a categorical column, with a final indicator for unknown values."""

    column: str
    values: Sequence
    slots: int

    @classmethod
    def fit(cls, df: DataFrame, column: str, slots: int = 10) -> "TopValueIndicators":
        """Select the most frequent values, breaking ties by ascending value."""
        counts_df = (
            df.select(as_column(column).alias("value"))
            .dropna()
            .groupBy("value")
            .count()
        )
        return cls(
            column,
            [
                row.value
                for row in counts_df.orderBy(desc("count"), "value").take(slots)
            ],
            slots,
        )

    @classmethod
    def fit_all(
        cls, df: DataFrame, columns: Sequence[str]
    ) -> list["TopValueIndicators"]:
        """Fit one encoder per column concurrently."""
        return map_concurrently(
            df.sparkSession, lambda column: cls.fit(df, column), columns
        )

    @property
    def names(self) -> list[str | None]:
        """The feature name of each indicator, or None for unused slots."""
        unused = [None] * (self.slots - len(self.values))
        return [
            *(f"{self.column} = {value}" for value in self.values),
            *unused,
            f"{self.column} is unknown",
        ]

    def slot(self) -> Column:
        """Return the 1-based index of the row's value in ``values``, or 0 if it is unknown."""
        position = (
            array_position(lit(list(self.values)), as_column(self.column))
            if self.values
            else lit(0)
        )
        return coalesce(position, lit(0)).cast("int")

    def encode(self) -> Column:
        """Return the 0/1 indicators as an array with exactly one element set."""
        return one_hot_vector(
            when(self.slot() > 0, self.slot()).otherwise(self.slots + 1),
            self.slots + 1,
            "int",
        )

    def columns(self) -> list[Column]:
        """Return a named indicator column for each of the ``values``, plus one for unknown values."""
        conditions = [
            *map(as_column(self.column).eqNullSafe, self.values),
            self.slot() == 0,
        ]
        return [
            condition.cast("int").alias(name)
            for condition, name in zip(conditions, filter(None, self.names))
        ]


def label_index(df: DataFrame, column: str) -> DataFrame:
    """Assign a dense, 0-based ``index`` to the distinct non-null values of ``column`` in sorted order."""
    distinct_df = df.select(column).dropna().distinct()
    return with_position(distinct_df, [column]).select(
        column, col("position").alias("index")
    )
