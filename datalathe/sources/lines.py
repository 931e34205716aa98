"""Number rows in source file order, which Spark does not preserve."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, monotonically_increasing_id, struct

from datalathe.operators.joins import lookup_join
from datalathe.operators.ordering import with_running_totals
from datalathe.runtime import checkpoint


def with_file_order(scan_df: DataFrame, output_col: str) -> DataFrame:
    """Prepend a 1-based row number column to a file scan, ordering files by path.

    This only needs the row count of each file split; the rows themselves are neither sorted nor shuffled.
    """
    split_key = struct("_metadata.file_path", "_metadata.file_block_start")
    rows_df = checkpoint(
        scan_df.select(
            "*", split_key.alias("_split"), monotonically_increasing_id().alias("_mark")
        )
    )
    splits_df = rows_df.groupBy("_split").agg(
        count("*").alias("_rows"), F.min("_mark").alias("_first")
    )
    offsets_df = with_running_totals(splits_df, ["_split"], ["_rows"]).selectExpr(
        "_split", "_rows_before - _first AS _shift"
    )
    numbered_df = lookup_join(rows_df, offsets_df, ["_split"]).select(
        expr("_mark + _shift + 1").alias(output_col), "*"
    )
    return numbered_df.drop("_split", "_mark", "_shift")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as one row per line, with ``line_no`` and the undecoded ``record_bytes``.

    Spark's text source passes bytes through without validation, so this works for any ASCII-compatible encoding, and
    large files remain splittable.
    """
    lines_df = with_file_order(spark.read.text(path, lineSep="\n"), "line_no")
    return lines_df.select("line_no", col("value").cast("binary").alias("record_bytes"))
