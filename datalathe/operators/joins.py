"""Equi-joins that keep tasks balanced when join keys are skewed."""

import copy
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    octet_length,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    UserDefinedType,
    VariantType,
)

from datalathe.functions.columns import as_column
from datalathe.functions.hashing import random_bucket
from datalathe.functions.parcels import from_parcel
from datalathe.runtime import (
    checkpoint,
    checkpoint_with_metrics,
    default_partition_count,
)

BROADCAST_SETTING = "spark.datalathe.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20
HOT_KEYS = 5000
HOT_BYTES = 64 << 20
HOT_ROWS = 100_000
# Expected number of sampled rows for a key right at the hot key threshold.
_SAMPLED_PER_KEY = 200


def broadcast_limit(spark: SparkSession) -> int:
    """Return the library's broadcast threshold in bytes."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def find_hot_keys(rows: DataFrame, on: Sequence[str], more_than: int) -> DataFrame:
    """Return the keys estimated to have over ``more_than`` rows, with their sampled ``count``.

    Sampling affects only how a key's rows are routed, never the result. It avoids shuffling all keys, and misses a key
    at twice the threshold with a probability below 1e-20.
    """
    rate = min(1.0, _SAMPLED_PER_KEY / more_than)
    return (
        rows.select(*on)
        .sample(fraction=rate, seed=0)
        .groupBy(*on)
        .count()
        .filter(col("count") > rate * more_than)
    )


class Lookup:
    """A lookup table with at most one row per key, whose size is measured once to choose a safe join strategy.

    The table is broadcast if it fits within ``spark.datalathe.broadcastBytes``. Otherwise, only rows matching the other
    side's hot keys (over ``HOT_ROWS`` occurrences) are broadcast, capped by ``HOT_KEYS`` and ``HOT_BYTES``. The
    remaining keys use a sort-merge join.
    """

    def __init__(self, table: DataFrame, on: Sequence[str]):
        self.on = list(on)
        row_bytes = sum(
            (
                _estimate_value_bytes(as_column(field.name), field.dataType)
                for field in table.schema
            ),
            lit(16),
        )
        self.table, metrics = checkpoint_with_metrics(
            table, rows=count("*"), bytes=F.sum(row_bytes), widest=F.max(row_bytes)
        )
        self.row_count = metrics["rows"]
        self.fits_broadcast = (metrics["bytes"] or 0) <= broadcast_limit(
            table.sparkSession
        )
        self._hot_rows_that_fit = HOT_BYTES // (metrics["widest"] or 1)

    def renamed(self, column_mapping: Mapping[str, str]) -> "Lookup":
        """Return a copy with renamed columns, for example to join it to both endpoints of an edge."""
        lookup = copy.copy(self)
        lookup.table = self.table.toDF(
            *(column_mapping.get(name, name) for name in self.table.columns)
        )
        lookup.on = [column_mapping.get(name, name) for name in self.on]
        return lookup

    def keyed_by(self, on: Sequence[str]) -> "Lookup":
        """Return a copy with a different join key, which must also be unique."""
        lookup = copy.copy(self)
        lookup.on = list(on)
        return lookup

    def attach_to(self, rows: DataFrame, how: str = "left") -> DataFrame:
        """Join ``rows`` to the lookup table; ``how`` is 'left', 'inner', 'left_semi' or 'left_anti'."""
        return self._join(rows, how, keys=rows)

    def attach_to_pairs(self, pairs: DataFrame) -> DataFrame:
        """Inner join the table to both sides of ``pairs``, suffixing its columns, including keys, with 1 and 2."""
        joined = pairs = pairs if self.fits_broadcast else checkpoint(pairs)
        for suffix in "12":
            joined = self.renamed(
                {name: name + suffix for name in self.table.columns}
            )._join(joined, "inner", keys=pairs)
        return joined

    def _join(self, rows: DataFrame, how: str, keys: DataFrame) -> DataFrame:
        """Join ``rows``, detecting hot keys in ``keys``, which has the same join keys and may be cheaper to scan."""
        if self.fits_broadcast:
            return rows.join(broadcast(self.table), self.on, how)
        # Wrap the key in a struct so that null keys are counted and routed like any other.
        join_key = struct(*self.on)
        ranked_keys = find_hot_keys(keys, self.on, HOT_ROWS).orderBy(
            desc("count"), *self.on
        )
        top_keys = ranked_keys.limit(min(HOT_KEYS, self._hot_rows_that_fit)).select(
            join_key.alias("_hot")
        )
        hot_keys, metrics = checkpoint_with_metrics(top_keys, keys=count("*"))
        sort_merge_table = self.table.hint("merge")
        if not metrics["keys"]:
            return rows.join(sort_merge_table, self.on, how)
        hot_keys = broadcast(hot_keys)
        is_hot = join_key == col("_hot")
        hot_table = broadcast(self.table.join(hot_keys, is_hot, "left_semi"))
        hot_joined = rows.join(hot_keys, is_hot, "left_semi").join(
            hot_table, self.on, how
        )
        return hot_joined.unionByName(
            rows.join(hot_keys, is_hot, "left_anti").join(
                sort_merge_table, self.on, how
            )
        )


def lookup_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a ``table`` that has at most one row per key. See :class:`Lookup`."""
    return Lookup(table, on).attach_to(rows, how)


def make_join_key_encoder(keys: DataFrame, name: str) -> Callable[[str], Column]:
    """Return a function that encodes a column of ``keys[name]`` values as a join key that is cheap to shuffle.

    The rows of ``keys`` must be distinct. Arrays are replaced by their 64-bit hash unless that makes two rows collide.
    Other types are left unchanged. A join matches the same rows in either case.
    """
    data_type = keys.schema[name].dataType
    if not isinstance(data_type, ArrayType):
        return as_column

    def hash_key(column: str) -> Column:
        value = as_column(column).cast(data_type.simpleString())
        return when(value.isNotNull(), xxhash64(value))

    collisions = (
        keys.withColumn(name, hash_key(name))
        .groupBy(*keys.columns)
        .count()
        .filter("count > 1")
    )
    return hash_key if collisions.isEmpty() else as_column


class CoPartitionedTiles(NamedTuple):
    """Two co-partitioned DataFrames in which each left/right pair of rows with equal keys shares exactly one tile."""

    left: DataFrame
    right: DataFrame
    keys: list[str]


def tile(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    ids: tuple[str, str],
    tile_rows: int,
    partitions: int,
) -> CoPartitionedTiles:
    """Salt both sides to split each key's cross product into tiles of about ``tile_rows`` rows per side.

    ``ids`` names the column on each side that uniquely identifies a row within a key. Both sides are read twice.
    """
    tagged_keys = left.select(*on, lit(True).alias("_is_left")).union(
        right.select(*on, lit(False))
    )
    bucket_counts = tagged_keys.groupBy(*on).agg(
        ceil(count_if("_is_left") / tile_rows).cast("int").alias("_left_strips"),
        ceil(count_if(~col("_is_left")) / tile_rows).cast("int").alias("_right_strips"),
    )
    skewed_keys = Lookup(
        bucket_counts.filter("_left_strips > 1 OR _right_strips > 1"), on
    )
    keys = list(on)
    if skewed_keys.row_count:
        left = _replicate_to_tiles(
            skewed_keys.attach_to(left), ids[0], own="_left", other="_right"
        )
        right = _replicate_to_tiles(
            skewed_keys.attach_to(right), ids[1], own="_right", other="_left"
        )
        keys += ["_left_strip", "_right_strip"]
    return CoPartitionedTiles(
        left.repartition(partitions, *keys), right.repartition(partitions, *keys), keys
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    ids: tuple[str, str],
    tile_rows: int = 1000,
) -> DataFrame:
    """Run a salted many-to-many inner join that spreads the output of skewed keys across tasks."""
    tiles = tile(
        left, right, on, ids, tile_rows, default_partition_count(left.sparkSession)
    )
    return tiles.left.join(tiles.right.hint("merge"), tiles.keys).drop(
        "_left_strip", "_right_strip"
    )


def apply_to_tiles(
    tiles: CoPartitionedTiles,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Run ``compare`` on the left and right rows of each tile, either of which may be empty."""
    return (
        tiles.left.groupBy(*tiles.keys)
        .cogroup(tiles.right.groupBy(*tiles.keys))
        .applyInArrow(compare, schema)
    )


def apply_to_batch_pairs(
    left: DataFrame,
    right: DataFrame,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Run ``compare`` on every pair of left and right serialized batches (the ``parcel`` column).

    A partition should hold only a few batches. Each task reads one partition from each side, so no copies are shuffled
    or written, regardless of the number of pairs.
    """

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left_payload, right_payload in zip(*batch.columns):
                yield from compare(
                    from_parcel(left_payload), from_parcel(right_payload)
                ).to_batches()

    right_batches = right.selectExpr("parcel AS other").hint("shuffle_replicate_nl")
    return (
        left.select("parcel")
        .crossJoin(right_batches)
        .mapInArrow(compare_batches, schema)
    )


def _replicate_to_tiles(
    rows: DataFrame, row_id: str, own: str, other: str
) -> DataFrame:
    """Assign each row to one salt bucket on its own side, and replicate it to every bucket of the other side."""
    own_bucket_count, other_bucket_count = (
        coalesce(f"{side}_strips", lit(1)) for side in (own, other)
    )
    return (
        rows.filter(other_bucket_count > 0)
        .withColumn(
            f"{own}_strip", random_bucket(row_id, buckets=own_bucket_count).cast("int")
        )
        .withColumn(f"{other}_strip", explode(sequence(lit(0), other_bucket_count - 1)))
        .drop("_left_strips", "_right_strips")
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column | int:
    """Estimate the size in bytes of a value in a broadcast row."""
    if isinstance(data_type, StringType | BinaryType):
        return 16 + coalesce(octet_length(value), lit(0)).cast("long")
    if isinstance(data_type, StructType):
        return 16 + sum(
            _estimate_value_bytes(value[field.name], field.dataType)
            for field in data_type
        )
    if isinstance(data_type, ArrayType):
        element_type = data_type.elementType
        element_bytes = aggregate(
            value,
            lit(0).cast("long"),
            lambda acc, item: acc + _estimate_value_bytes(item, element_type),
        )
        return 24 + coalesce(element_bytes, lit(0))
    if isinstance(data_type, MapType | VariantType | UserDefinedType):
        return _estimate_value_bytes(value.cast("string"), StringType())
    return 8
