"""Read labelled image datasets with a ``split/class/file`` directory layout.

Every reader returns one row per file with ``image_name``, ``split_name``, ``class_name`` and ``class_index``. The image
name is the file name without its extension. Classes are indexed alphabetically from 0 across all splits.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    regexp_replace,
    replace,
    split_part,
    url_decode,
)

from datalathe.functions.images import bytes_to_intensities, normalize_channels
from datalathe.operators.encoding import label_index
from datalathe.operators.joins import lookup_join
from datalathe.runtime import default_partition_count


def read_image_folder(spark: SparkSession, root: str) -> DataFrame:
    """Read image files with their raw bytes in the ``content`` column."""
    files_df = _read_files(spark, root, "binaryFile")
    return _with_labels(files_df, listing=files_df)


def read_normalized_images(spark: SparkSession, root: str) -> DataFrame:
    """Read files of raw RGB bytes into a normalized ``pixels`` column."""
    pixels = normalize_channels(bytes_to_intensities("content"))
    return read_image_folder(spark, root).withColumn("pixels", pixels).drop("content")


def read_photos(spark: SparkSession, root: str) -> DataFrame:
    """Read JPEG, PNG, GIF or BMP files of any size, decoding them into ``content`` with Spark's image source."""
    # The image source returns percent-encoded paths. Escape "+" so that it isn't decoded as a space.
    path = url_decode(replace("image.origin", lit("+"), lit("%2B")))
    photos_df = _read_files(spark, root, "image").select(
        path.alias("path"), col("image").alias("content")
    )
    return _with_labels(photos_df, listing=_read_files(spark, root, "binaryFile"))


def _read_files(spark: SparkSession, root: str, file_format: str) -> DataFrame:
    # Coalesce because Spark plans a task per few dozen files, however small, and task startup costs more than the read.
    return (
        spark.read.format(file_format)
        .option("recursiveFileLookup", True)
        .load(root)
        .coalesce(default_partition_count(spark))
    )


def _with_labels(files_df: DataFrame, listing: DataFrame) -> DataFrame:
    """Return path-derived labels and ``content``. Classes are indexed from ``listing``, which only needs file paths."""
    images_df = files_df.select(
        regexp_replace(_path_part(-1), r"\.[^.]*$", "").alias("image_name"),
        _path_part(-3).alias("split_name"),
        _path_part(-2).alias("class_name"),
        "content",
    )
    classes_df = label_index(
        listing.select(_path_part(-2).alias("class_name")), "class_name"
    )
    labelled_df = lookup_join(
        images_df,
        classes_df.selectExpr("class_name", "int(index) AS class_index"),
        ["class_name"],
    )
    return labelled_df.select(
        "image_name", "split_name", "class_name", "class_index", "content"
    )


def _path_part(index: int) -> Column:
    return split_part(col("path"), lit("/"), lit(index))
