"""Numeric column expressions."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    exp,
    greatest,
    least,
    lit,
    log,
    nanvl,
    regexp_extract,
    try_divide,
    when,
)

from datalathe.functions.columns import ColumnOrName, as_column

DECIMAL_NUMBER = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
PROBABILITY_CLIP = 1e-15

# Hart's (1968) rational approximation of the normal tail, highest power first. The absolute error is below 1e-14.
_TAIL_NUMERATOR = (
    0.0352624965998911,
    0.700383064443688,
    6.37396220353165,
    33.912866078383,
    112.079291497871,
    221.213596169931,
    220.206867912376,
)
_TAIL_DENOMINATOR = (
    0.0883883476483184,
    1.75566716318264,
    16.064177579207,
    86.7807322029461,
    296.564248779674,
    637.333633378831,
    793.826512519948,
    440.413735824752,
)


def is_finite(value: ColumnOrName) -> Column:
    """Return true if the value is neither NaN nor infinite; null for null input."""
    return F.abs(as_column(value).cast("double")) < math.inf


def all_finite(columns: Iterable[ColumnOrName]) -> Column:
    """Return true if every column holds a finite number."""
    return reduce(lambda left, right: left & right, map(is_finite, columns))


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse ``text`` as a finite decimal; null if invalid. Stricter than a cast, which accepts '1d' and 'NaN'."""
    number = regexp_extract(as_column(text), rf"^{DECIMAL_NUMBER}\z", 0).try_cast(
        "double"
    )
    return when(is_finite(number), number)


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either input is null."""
    return coalesce(try_divide(as_column(numerator), as_column(denominator)), lit(0.0))


def min_max_ratio(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return min / max of two values as a similarity in [0, 1]; 0 unless both are finite and positive."""
    low = least(left, right)
    high = greatest(left, right)
    return when(all_finite([left, right]) & (low > 0), low / high).otherwise(0.0)


def equal_width_bin(
    value: ColumnOrName, low: Column | float, high: Column | float, bins: int
) -> Column:
    """Return the 1-based equal-width bin over ``low`` to ``high``. Bins are right-closed; bin 1 includes ``low``."""
    value = as_column(value).cast("double")
    low = lit(low).cast("double")
    high = lit(high).cast("double")
    position = nanvl(ratio_or_zero(bins * (value - low), high - low), lit(float(bins)))
    return when(
        value.isNotNull(), least(greatest(ceil(position), lit(1)), lit(bins))
    ).cast("int")


def sigmoid(margin: ColumnOrName) -> Column:
    """Convert the log odds ``margin`` to a probability."""
    return 1 / (1 + exp(-as_column(margin)))


def log_loss(label: ColumnOrName, probability: ColumnOrName) -> Column:
    """Compute the per-row log loss for a 0/1 label, clipping the probability away from 0 and 1."""
    clipped = least(
        greatest(as_column(probability), lit(PROBABILITY_CLIP)),
        lit(1 - PROBABILITY_CLIP),
    )
    return -log(when(as_column(label) == 1, clipped).otherwise(1 - clipped))


def normal_cdf(z: ColumnOrName) -> Column:
    """Evaluate the standard normal cumulative distribution function."""
    z = as_column(z)
    abs_z = F.abs(z)
    tail = (
        exp(-abs_z * abs_z / 2)
        * _evaluate_polynomial(_TAIL_NUMERATOR, abs_z)
        / _evaluate_polynomial(_TAIL_DENOMINATOR, abs_z)
    )
    return when(z > 0, 1 - tail).otherwise(tail)


def _evaluate_polynomial(coefficients: Sequence[float], x: Column) -> Column:
    return reduce(
        lambda acc, coefficient: acc * x + coefficient,
        coefficients[1:],
        lit(coefficients[0]),
    )
