"""Image inference and transfer learning with a pretrained convolutional network."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, expr, get, lit, size, when

from datalathe.functions.images import preprocess_image, decode_image
from datalathe.functions.numeric import log_loss
from datalathe.functions.vectors import from_matrix
from datalathe.operators.linear import prepare_training_data
from datalathe.runtime import broadcast_model, checkpoint

MAX_WEIGHTS = 20_000_000
IMAGE_BATCH_SIZE = 128
_PREDICTION_SCHEMA = (
    "width INT, height INT, features ARRAY<DOUBLE>, label STRING, probability DOUBLE"
)


@dataclass(frozen=True)
class Network:
    """A CNN with average pooling, unpadded ReLU convolutions, global average pooling and a dense output layer.

    Each layer is a (weights, biases, stride) tuple, with weights of shape (outputs, inputs, height, width).
    """

    layers: list[tuple[np.ndarray, np.ndarray, int]]
    class_names: list[str]
    block_side: int

    @classmethod
    def from_table(cls, layers: DataFrame, block_side: int = 8) -> "Network":
        """Load from rows of layer_no, shape (outputs, inputs, kernel size, stride), weights, biases and class_names."""
        if not 0 < (layers.agg(F.sum(size("weights"))).first()[0] or 0) <= MAX_WEIGHTS:
            raise ValueError(f"a network needs from 1 to {MAX_WEIGHTS:,} weights")
        rows = sorted(layers.collect(), key=lambda row: row.layer_no)
        layer_params = [
            (
                np.reshape(row.weights, [*row.shape[:3], -1]),
                np.array(row.biases),
                row.shape[3],
            )
            for row in rows
        ]
        return cls(layer_params, rows[-1].class_names, block_side)

    def run(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run a forward pass on an NHWC image batch and return the pooled features and class probabilities."""
        *convolutions, (output_weights, output_biases, _) = self.layers
        for weights, biases, stride in convolutions:
            patches = sliding_window_view(inputs, weights.shape[2:], axis=(1, 2))[
                :, ::stride, ::stride
            ]
            inputs = np.maximum(
                np.tensordot(patches, weights, axes=([3, 4, 5], [1, 2, 3])) + biases, 0
            )
        features = inputs.mean(axis=(1, 2))
        logits = (
            features @ output_weights.reshape(len(output_weights), -1).T + output_biases
        )
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def recognise(images: DataFrame, network: Network) -> DataFrame:
    """Replace ``content`` with the image's size, its ``features``, and the predicted ``label`` and ``probability``.

    ``content`` is PNG bytes or a row from Spark's image source. If it cannot be decoded, all added columns are null.
    """
    broadcast_network = broadcast_model(images.sparkSession, network)

    def predict_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        indices, sizes, inputs = [], [], []
        for content in batch["content"]:
            pixels = decode_image(content.as_py())
            indices.append(None if pixels is None else len(indices))
            pixels = np.zeros((1, 1, 3)) if pixels is None else pixels
            sizes.append(pixels.shape[:2])
            inputs.append(preprocess_image(pixels, broadcast_network.value.block_side))
        (features, probabilities), (heights, widths) = (
            broadcast_network.value.run(np.array(inputs)),
            np.array(sizes, np.int32).T,
        )
        labels = pa.array(broadcast_network.value.class_names).take(
            probabilities.argmax(axis=1)
        )
        results = [
            widths,
            heights,
            from_matrix(features),
            labels,
            probabilities.max(axis=1),
        ]
        output_batch = batch.drop_columns("content")
        for name, values in zip(
            ["width", "height", "features", "label", "probability"], results
        ):
            output_batch = output_batch.append_column(
                name, pa.array(values).take(pa.array(indices, pa.int64()))
            )
        return output_batch

    def predict_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), IMAGE_BATCH_SIZE):
                yield predict_batch(batch[start : start + IMAGE_BATCH_SIZE])

    return images.mapInArrow(
        predict_partition,
        f"{images.drop('content').schema.toNullable().toDDL()}, {_PREDICTION_SCHEMA}",
    )


def classify_by_features(
    images: DataFrame,
    training_split: str = "train",
    reg_param: float = 1e-3,
    layer_path: str | None = None,
) -> DataFrame:
    """Fit a softmax layer from ``features`` to ``class_index`` on one split, and classify the images in all splits.

    ``features`` is replaced by ``predicted_index``, its ``confidence`` and, for labelled images, the log ``loss``.
    These are null if an image has no features or the training split has fewer than two classes. The fitted layer is
    saved to ``layer_path`` if provided.
    """
    embedded = checkpoint(images.hint("rebalance"))
    passthrough_cols = images.drop("features").columns
    null_predictions = (
        "int(NULL) AS predicted_index",
        "double(NULL) AS confidence",
        "double(NULL) AS loss",
    )
    unclassified_cols = [*passthrough_cols, *map(expr, null_predictions)]
    with_features = embedded.filter("features IS NOT NULL")
    training = with_features.filter(
        (col("split_name") == training_split) & col("class_index").isNotNull()
    )
    if training.select("class_index").distinct().count() < 2:
        return embedded.select(*unclassified_cols)
    layer = LogisticRegression(regParam=reg_param, tol=1e-4).fit(
        prepare_training_data(training, "class_index")
    )
    if layer_path:
        layer.save(layer_path)
    scored = layer.transform(
        with_features.withColumn("features", array_to_vector("features"))
    )
    probabilities = vector_to_array("probability")
    label = col("class_index")
    loss = when(label.isNotNull(), log_loss(lit(1), get(probabilities, label)))
    classified = scored.select(
        *passthrough_cols, col("prediction").cast("int"), array_max(probabilities), loss
    )
    return (
        embedded.filter("features IS NULL").select(*unclassified_cols).union(classified)
    )
