"""Parse fixed-width text files using a table that describes the record layout."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, decode, lit, nullif, struct, substring, trim

from datalathe.functions.numeric import parse_decimal
from datalathe.runtime import collect_bounded
from datalathe.sources.delimited import read_header_names, read_csv

MAX_FIELDS = 10_000


@dataclass(frozen=True)
class Field:
    """A fixed-width field definition: name, 1-based start position, width, and whether it is numeric."""

    name: str
    position: int
    size: int
    is_number: bool = False

    def __post_init__(self):
        if self.position < 1 or self.size < 1:
            raise ValueError(f"field {self.name!r} needs a positive position and size")


def build_contiguous_layout(
    widths: Mapping[str, int], numbers: Collection[str] = ()
) -> list[Field]:
    """Build a layout of contiguous fields from their widths. ``numbers`` lists the numeric fields."""
    starts = accumulate(widths.values(), initial=1)
    return [
        Field(name, start, size, name in numbers)
        for (name, size), start in zip(widths.items(), starts)
    ]


def read_layout(spark: SparkSession, path: str) -> list[Field]:
    """Read a layout from a CSV file whose first columns are position, size, type (N for numeric) and field name."""
    schema = ", ".join(
        f"column_{index} STRING" for index in range(len(read_header_names(spark, path)))
    )
    rows = collect_bounded(read_csv(spark, path, schema), MAX_FIELDS, "layout fields")
    fields = [
        Field(name, int(position), int(size), dtype.strip() == "N")
        for position, size, dtype, name, *_ in rows
    ]
    return sorted(fields, key=lambda field: field.position)


def parse_fixed_width(lines_df: DataFrame, layout: Sequence[Field]) -> DataFrame:
    """Parse non-empty Latin-1 lines into typed columns, keeping ``line_no``.

    Values are trimmed, and are null if empty or past the end of a short line. Every field in ``layout`` is extracted,
    so omit any that aren't needed.
    """

    def extract_field(field: Field) -> Column:
        # Latin-1 has one byte per character. Slicing bytes avoids the linear scan needed to slice a decoded string.
        field_bytes = substring("record_bytes", field.position, field.size)
        return trim(decode(field_bytes, "ISO-8859-1")).alias(field.name)

    def convert_field(field: Field) -> Column:
        text = col("texts")[field.name]
        return (
            parse_decimal(text) if field.is_number else nullif(text, lit(""))
        ).alias(field.name)

    # The struct keeps extraction and conversion in separate generated methods. A single combined method would be too
    # large for the JVM to compile.
    raw_df = lines_df.filter("length(record_bytes) > 0").select(
        struct("line_no", *map(extract_field, layout)).alias("texts")
    )
    return raw_df.select("texts.line_no", *map(convert_field, layout))
