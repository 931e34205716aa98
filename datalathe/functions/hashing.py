"""Pseudorandom values hashed from row keys, deterministic across runs, partitionings and task retries."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, md5, pmod, shiftrightunsigned, xxhash64

from datalathe.functions.columns import ColumnOrName, as_column


def random_sort_key(*keys: ColumnOrName, seed: int = 0) -> Column:
    """Return a 64-bit hash for sorting rows in a reproducible pseudorandom order."""
    return xxhash64(lit(seed), *map(as_column, keys))


def random_bucket(*keys: ColumnOrName, buckets: Column | int, seed: int = 0) -> Column:
    """Hash the keys to a bucket from 0 to ``buckets - 1``."""
    return pmod(random_sort_key(*keys, seed=seed), lit(buckets))


def random_uniform(*keys: ColumnOrName, seed: int = 0) -> Column:
    """Hash the keys to a uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(random_sort_key(*keys, seed=seed), 11) / float(1 << 53)


def in_hash_sample(key: ColumnOrName, share: float) -> Column:
    """Return true for a fraction of about ``share`` of all keys, giving a split that is stable as rows are added.

    Uses the MD5 of the key cast to a string, so that other systems can reproduce the split.
    """
    if not 0 <= share < 1:
        raise ValueError(f"share must lie in [0, 1), got {share}")
    return md5(as_column(key).cast("string")) < format(int(share * 0x10000), "04x")
