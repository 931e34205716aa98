"""Object detection in small images: preprocessing, bounding box regression and evaluation."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    count,
    desc,
    explode_outer,
    expr,
    lit,
    row_number,
    stddev_pop,
    struct,
    transform,
)

from datalathe.functions.images import intersection_over_union
from datalathe.functions.vectors import from_matrix, row_blocks, to_matrix
from datalathe.operators.joins import tiled_join
from datalathe.operators.ordering import (
    in_leading_fraction,
    with_position,
    with_running_totals,
)

IOU_THRESHOLD = 0.5
OUTPUT_RIDGE = 1e-7
MAX_ACTIVATIONS = 8192


def split_by_position(images_df: DataFrame) -> DataFrame:
    """Flag the first 80% of images by ``image_id`` as ``is_train``. Only the IDs are sorted, not the pixel data."""
    positions_df = with_position(images_df.select("image_id"), ["image_id"])
    (max_train_id,) = (
        positions_df.filter(in_leading_fraction(4, 5)).agg(F.max("image_id")).first()
    )
    return images_df.withColumn(
        "is_train",
        lit(False) if max_train_id is None else col("image_id") <= max_train_id,
    )


def prepare_images(images_df: DataFrame, side: int) -> DataFrame:
    """Standardize ``pixels`` using global statistics, divide ``box`` by the side length, and add ``is_train``."""
    mean, stddev = (
        images_df.select(explode_outer("pixels"))
        .agg(avg("col"), stddev_pop("col"))
        .first()
    )
    return split_by_position(images_df).select(
        "image_id",
        transform(
            "pixels", lambda value: (value - (mean or 0.0)) / (stddev or 1.0)
        ).alias("pixels"),
        transform("box", lambda coord: coord / side).alias("box"),
        "is_train",
    )


@dataclass(frozen=True)
class BoxRegressor:
    """A neural network that predicts the bounding ``box`` from the ``pixels`` of a square image.

    The hidden layer is a convolution with fixed random 2x2 filters, which is enough to detect edges and corners
    (Saxe et al. 2011). Only the output layer is learned, by least squares, so training takes a single pass.
    """

    filters: np.ndarray
    output: np.ndarray

    @classmethod
    def fit(
        cls, images_df: DataFrame, side: int, num_filters: int = 12, seed: int = 0
    ) -> "BoxRegressor":
        """Accumulate the normal equations per partition, merge them by matrix row, and solve them on the driver."""
        num_activations = 1 + side * side * (1 + num_filters)
        if num_activations > MAX_ACTIVATIONS:
            raise ValueError(
                f"images of side {side} need {num_activations:,} activations; the most is {MAX_ACTIVATIONS:,}"
            )
        # Each filter has a bias followed by a weight for each of its four pixels.
        filters = np.random.default_rng(seed).normal(
            scale=[[0.5], [1], [1], [1], [1]], size=(5, num_filters)
        )

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((num_activations, num_activations + 4))
            for block in (
                batch[rows]
                for batch in batches
                for rows in row_blocks(len(batch), num_activations)
            ):
                activations = _activations(to_matrix(block["pixels"]), filters)
                sums += np.hstack(
                    [
                        activations.T @ activations,
                        activations.T @ to_matrix(block["box"]),
                    ]
                )
            yield pa.record_batch(
                {"row": np.arange(num_activations), "sums": from_matrix(sums)}
            )

        def merge_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((num_activations, num_activations + 4))
            for batch in filter(len, batches):
                np.add.at(sums, batch["row"].to_numpy(), to_matrix(batch["sums"]))
            nonzero_rows = np.flatnonzero(sums.any(axis=1))
            yield pa.record_batch(
                {"row": nonzero_rows, "sums": from_matrix(sums[nonzero_rows])}
            )

        schema = "row BIGINT, sums ARRAY<DOUBLE>"
        partial_sums_df = images_df.select("pixels", "box").mapInArrow(
            compute_partial_sums, schema
        )
        equations = np.zeros((num_activations, num_activations + 4))
        if (
            totals := partial_sums_df.repartition("row")
            .mapInArrow(merge_partial_sums, schema)
            .toArrow()
        ):
            equations[totals["row"].to_numpy()] = to_matrix(totals["sums"])
        # The first activation is the constant 1, so its sum of squares is the number of images.
        ridge = OUTPUT_RIDGE * max(equations[0, 0], 1) * np.eye(num_activations)
        return cls(
            filters,
            np.linalg.solve(
                equations[:, :num_activations] + ridge, equations[:, num_activations:]
            ),
        )

    def predict(self, images_df: DataFrame) -> DataFrame:
        """Add a ``predicted_box`` column."""

        @arrow_udf("array<double>")
        def predict_boxes(pixels: pa.Array) -> pa.Array:
            blocks = (
                to_matrix(pixels[rows])
                for rows in row_blocks(len(pixels), len(self.output))
            )
            return from_matrix(
                np.concatenate(
                    [
                        _activations(block, self.filters) @ self.output
                        for block in blocks
                    ]
                )
            )

        return images_df.withColumn("predicted_box", predict_boxes("pixels"))


def fit_and_predict_boxes(images_df: DataFrame, side: int) -> DataFrame:
    """Train on the first 80% of the images and return ``true_box``, ``predicted_box`` and ``iou`` for the rest."""
    split_df = split_by_position(images_df)
    predictions_df = BoxRegressor.fit(split_df.filter("is_train"), side).predict(
        split_df.filter("NOT is_train")
    )
    iou = intersection_over_union("box", "predicted_box")
    return predictions_df.select(
        "image_id", col("box").alias("true_box"), "predicted_box", iou.alias("iou")
    )


def detection_metrics(
    ground_truth_df: DataFrame,
    detections_df: DataFrame,
    iou_threshold: float = IOU_THRESHOLD,
) -> DataFrame:
    """Compute counts, mean IoU, precision, recall and average precision per ``class_id`` (Everingham et al. 2010).

    Both inputs have ``image_id``, ``class_id`` and ``box``. ``ground_truth_df`` also has ``box_id``, and
    ``detections_df`` has ``detection_id`` and ``confidence``. Each detection is matched to the ground truth box with
    the highest IoU in the same image and class. It is a true positive (a hit) if the IoU is at least ``iou_threshold``
    and no higher-confidence detection is already a true positive for that box.
    """
    join_keys = ["image_id", "class_id"]
    confidence_order = [desc("confidence"), "detection_id"]
    candidates_df = tiled_join(
        detections_df,
        ground_truth_df.withColumnRenamed("box", "true_box"),
        join_keys,
        ("detection_id", "box_id"),
    )
    # Also pair each detection with a null box, so detections without any ground truth box are kept.
    candidates_df = candidates_df.unionByName(detections_df, allowMissingColumns=True)
    best_match = F.max(
        struct(intersection_over_union("box", "true_box").alias("iou"), "box_id")
    )
    matched_df = candidates_df.groupBy(*join_keys, "detection_id", "confidence").agg(
        best_match.alias("best")
    )
    meets_threshold = col("best.iou") >= iou_threshold
    box_window = Window.partitionBy(*join_keys, "best.box_id").orderBy(
        meets_threshold.desc(), *confidence_order
    )
    true_positive = (meets_threshold & (row_number().over(box_window) == 1)).cast("int")
    flagged_df = matched_df.withColumns(
        {"hit": true_positive, "one": lit(1), "iou": col("best.iou")}
    ).drop("image_id", "best")

    ranked_df = with_running_totals(
        flagged_df, confidence_order, ["hit", "one"], ["class_id"]
    )
    detection_stats_df = ranked_df.groupBy("class_id").agg(
        count("*").alias("detections"),
        F.sum("hit").alias("hits"),
        avg("iou").alias("mean_iou"),
        expr("sum(hit * (hit_before + 1) / (one_before + 1)) AS precisions"),
    )
    totals_df = (
        ground_truth_df.groupBy("class_id")
        .agg(count("*").alias("boxes"))
        .join(detection_stats_df, "class_id", "full")
    )
    return totals_df.fillna(
        0, ["boxes", "detections", "hits", "precisions"]
    ).selectExpr(
        "class_id",
        "boxes",
        "detections",
        "hits",
        "mean_iou",
        "try_divide(hits, detections) AS hit_precision",
        "try_divide(hits, boxes) AS hit_recall",
        "try_divide(precisions, boxes) AS average_precision",
    )


def _activations(pixels: np.ndarray, filters: np.ndarray) -> np.ndarray:
    """Return each image's features: a bias term, the input pixels, and every filter's ReLU output at every pixel."""
    num_images = len(pixels)
    side = math.isqrt(pixels.shape[1])
    padded = np.pad(pixels.reshape(num_images, side, side), [(0, 0), (1, 0), (1, 0)])
    patches = np.lib.stride_tricks.sliding_window_view(
        padded, (2, 2), axis=(1, 2)
    ).reshape(-1, 4)
    feature_maps = np.maximum(patches @ filters[1:] + filters[0], 0)
    return np.hstack(
        [np.ones((num_images, 1)), pixels, feature_maps.reshape(num_images, -1)]
    )
