"""Expressions and helpers for flattened images and ``[x, y, width, height]`` bounding boxes."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, greatest, least, lit, transform, when

from datalathe.functions.columns import ColumnOrName, array_literal, as_column
from datalathe.functions.png import decode_png

# ImageNet RGB statistics. Pretrained vision models expect inputs normalised with these values.
CHANNEL_MEANS = (0.485, 0.456, 0.406)
CHANNEL_STDS = (0.229, 0.224, 0.225)
# These models take a 224-pixel centre crop of an image whose shorter side was resized to 256.
RESIZED_SIDE, CROPPED_SIDE = 256, 224


def intersection_over_union(box_a: ColumnOrName, box_b: ColumnOrName) -> Column:
    """Compute the intersection over union (IoU) of two bounding boxes; 0 if they don't overlap."""
    box_a, box_b = as_column(box_a), as_column(box_b)
    width, height = (
        least(box_a[axis] + box_a[axis + 2], box_b[axis] + box_b[axis + 2])
        - greatest(box_a[axis], box_b[axis])
        for axis in (0, 1)
    )
    union_area = box_a[2] * box_a[3] + box_b[2] * box_b[3] - width * height
    return when(
        (width > 0) & (height > 0) & (union_area > 0), width * height / union_area
    ).otherwise(0.0)


def bytes_to_intensities(content: ColumnOrName) -> Column:
    """Convert raw image bytes to an array of intensities in [0, 1]."""

    @arrow_udf("array<double>")
    def decode(images: pa.Array) -> pa.Array:
        values = [
            np.frombuffer(image.as_buffer(), np.uint8) / 255 if image.is_valid else None
            for image in images
        ]
        return pa.array(values, pa.list_(pa.float64()))

    return decode(as_column(content))


def decode_image(content: bytes | dict | None) -> np.ndarray | None:
    """Decode PNG bytes or a Spark image source row to a (height, width, 3) uint8 RGB array; None if corrupt."""
    if not isinstance(content, dict):
        return decode_png(content or b"")
    if content["height"] < 1:
        return None
    pixels = np.frombuffer(content["data"], np.uint8).reshape(
        content["height"], content["width"], -1
    )
    return pixels[:, :, [2, 1, 0] if pixels.shape[2] > 1 else [0, 0, 0]]


def preprocess_image(pixels: np.ndarray, pool_size: int) -> np.ndarray:
    """Apply bilinear resizing, centre cropping, normalisation and average pooling to an image.

    Resizing, cropping and pooling are fused into one matrix per axis, so the resized image is never materialised.
    """
    short_side = min(pixels.shape[:2])
    row_weights, col_weights = (
        _axis_weights(size, size * RESIZED_SIDE // short_side, pool_size)
        for size in pixels.shape[:2]
    )
    pooled = (row_weights @ pixels.transpose(2, 0, 1) @ col_weights.T).transpose(
        1, 2, 0
    )
    return (pooled / 255 - CHANNEL_MEANS) / CHANNEL_STDS


def normalize_channels(
    pixels: ColumnOrName,
    means: Sequence[float] = CHANNEL_MEANS,
    stds: Sequence[float] = CHANNEL_STDS,
) -> Column:
    """Normalise interleaved channel values using each channel's mean and standard deviation."""
    mean = array_literal(means, "double")
    std = array_literal(stds, "double")
    channels = len(means)
    return transform(
        as_column(pixels),
        lambda value, i: (value - mean[i % channels]) / std[i % channels],
    )


def denormalize_channels(
    pixels: ColumnOrName,
    means: Sequence[float] = CHANNEL_MEANS,
    stds: Sequence[float] = CHANNEL_STDS,
) -> Column:
    """Invert :func:`normalize_channels` and clip to [0, 1] for display."""
    mean = array_literal(means, "double")
    std = array_literal(stds, "double")
    channels = len(means)

    def denormalize(value: Column, i: Column) -> Column:
        return least(
            greatest(value * std[i % channels] + mean[i % channels], lit(0.0)), lit(1.0)
        )

    return transform(as_column(pixels), denormalize)


def _axis_weights(length: int, resized_length: int, pool_size: int) -> np.ndarray:
    """Compute each source pixel's weight in each pooling window, using half-pixel centres and edge replication."""
    crop_indices = (resized_length - CROPPED_SIDE) // 2 + np.arange(CROPPED_SIDE)
    centres = np.clip(
        (crop_indices + 0.5) * length / resized_length - 0.5, 0, length - 1
    )
    weights = np.maximum(1 - np.abs(np.arange(length) - centres[:, None]), 0)
    return weights.reshape(-1, pool_size, length).mean(axis=1)
