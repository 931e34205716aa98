import struct
import zlib

import numpy as np
import pytest

from datalathe.functions.images import CHANNEL_STDS, CHANNEL_MEANS, decode_image
from datalathe.functions.png import decode_png
from datalathe.operators.detection import (
    detection_metrics,
    fit_and_predict_boxes,
    prepare_images,
)
from datalathe.operators.transfer import classify_by_features
from datalathe.plans import photos
from datalathe.sources.images import read_photos
from tests.helpers import assert_rows, read_pandas

IMAGE_SCHEMA = "image_id INT, pixels ARRAY<DOUBLE>, box ARRAY<DOUBLE>"
BOX_SCHEMA = "image_id INT, class_id INT, box_id INT, box ARRAY<DOUBLE>"
DETECTION_SCHEMA = (
    "image_id INT, class_id INT, detection_id INT, confidence DOUBLE, box ARRAY<DOUBLE>"
)


def make_box_images(count: int, side: int, noise: float = 0.0) -> list[tuple]:
    rng, rows = np.random.default_rng(0), []
    for image_id in range(count):
        width, height = rng.integers(1, 4, 2)
        x, y = rng.integers(0, side - width), rng.integers(0, side - height)
        image = rng.normal(0, noise, (side, side))
        image[x : x + width, y : y + height] += 1
        rows.append(
            (
                image_id,
                image.ravel().tolist(),
                [float(value) for value in (x, y, width, height)],
            )
        )
    return rows


def test_images_are_standardised_globally_and_split_by_id(table):
    rows = make_box_images(9, side=4)
    all_pixels = np.array([pixels for _, pixels, _ in rows])
    scaled = ((all_pixels - all_pixels.mean()) / all_pixels.std()).tolist()
    expected = [
        (image_id, scaled[image_id], [value / 4 for value in box], image_id < 7)
        for image_id, _, box in rows
    ]
    assert_rows(prepare_images(table(reversed(rows), IMAGE_SCHEMA), side=4), expected)


def test_predicts_bounding_boxes_for_held_out_noisy_images(table):
    rows = fit_and_predict_boxes(
        table(make_box_images(3000, side=8, noise=0.01), IMAGE_SCHEMA), side=8
    ).collect()
    assert sorted(row.image_id for row in rows) == list(range(2400, 3000))
    assert np.mean([row.iou for row in rows]) > 0.9


def test_each_box_matches_only_most_confident_detection_meeting_iou_threshold(
    table, as_if_large
):
    left_box = [0.0, 0.0, 2.0, 2.0]
    right_box = [5.0, 5.0, 2.0, 2.0]
    half_box = [5.0, 5.0, 2.0, 1.0]
    ground_truth_df = table(
        [
            (1, 0, 1, left_box),
            (1, 0, 2, right_box),
            (2, 0, 3, left_box),
            (2, 1, 4, left_box),
        ],
        BOX_SCHEMA,
    )
    detections = [
        (1, 0, 1, 0.9, left_box),
        (1, 0, 2, 0.8, left_box),
        (1, 0, 3, 0.7, half_box),
    ]
    detections += [(3, 0, 4, 0.6, left_box), (1, 2, 5, 0.5, left_box)]
    expected = [
        (0, 3, 4, 2, 2.5 / 4, 0.5, 2 / 3, (1 + 2 / 3) / 3),
        (1, 1, 0, 0, None, None, 0.0, 0.0),
        (2, 0, 1, 0, 0.0, 0.0, None, None),
    ]
    assert_rows(
        detection_metrics(ground_truth_df, table(detections, DETECTION_SCHEMA)),
        expected,
    )


def test_classifier_head_is_fitted_on_training_split_only(table):
    rows = [
        ("train", class_index, np.eye(3)[class_index].tolist())
        for class_index in range(3)
    ] + [("val", 0, [0.0, 0.0, 1.0])] * 9
    images_df = table(
        rows, "split_name STRING, class_index INT, features ARRAY<DOUBLE>"
    )
    predictions = classify_by_features(images_df).collect()
    assert [row.predicted_index for row in sorted(predictions)] == [0, 1, 2] + [2] * 9
    assert all(row.confidence == pytest.approx(1, abs=0.05) for row in predictions)
    assert all(
        row.loss < 0.05 if row.split_name == "train" else row.loss > 3
        for row in predictions
    )
    assert {
        row[2:]
        for row in classify_by_features(images_df.where("class_index = 0")).collect()
    } == {(None, None, None)}


def test_image_with_many_boxes_is_matched_in_tiles(table):
    boxes = [(1, 0, box_id, [3.0 * box_id, 0.0, 2.0, 2.0]) for box_id in range(1100)]
    detections = [(*box[:3], 0.5, box[3]) for box in boxes]
    assert_rows(
        detection_metrics(
            table(boxes, BOX_SCHEMA), table(detections, DETECTION_SCHEMA)
        ),
        [(0, *[1100] * 3, *[1.0] * 4)],
    )


def make_png_bytes(
    width: int,
    height: int,
    depth: int,
    colour_type: int,
    data: bytes,
    interlaced: bool = False,
) -> bytes:
    header = b"IHDR" + struct.pack(
        ">IIBBBBB", width, height, depth, colour_type, 0, 0, interlaced
    )
    chunks = header, b"IDAT" + zlib.compress(data, 1), b"IEND"
    framed_chunks = (
        (len(chunk) - 4).to_bytes(4) + chunk + zlib.crc32(chunk).to_bytes(4)
        for chunk in chunks
    )
    return b"\x89PNG\r\n\x1a\n" + b"".join(framed_chunks)


def test_decode_png_matches_spark_image_source(spark, tmp_path):
    files = {}
    for colour_type, channels in {0: 1, 2: 3, 6: 4}.items():
        scanlines = np.random.default_rng(colour_type).integers(
            0, 256, (20, 1 + 7 * channels), np.uint8
        )
        scanlines[:, 0] = np.arange(20) % 5
        files[str(colour_type)] = make_png_bytes(
            7, 20, 8, colour_type, scanlines.tobytes()
        )
        (tmp_path / f"{colour_type}.png").write_bytes(files[str(colour_type)])
    for row in read_photos(spark, str(tmp_path)).collect():
        png_bytes = files.pop(row.image_name)
        assert (
            decode_png(png_bytes) == decode_image(row.content.asDict())
        ).all() and decode_png(png_bytes[:-1]) is None
    assert not files


@pytest.mark.parametrize("interlaced", [False, True])
@pytest.mark.parametrize("depth", [1, 2, 4, 8, 16])
def test_decode_png_supports_all_bit_depths_with_and_without_interlacing(
    depth, interlaced
):
    grey_pixels = np.random.default_rng(depth).integers(1 << depth, size=(11, 3))
    data = b""
    # Adam7 interlacing pass number for each pixel in an 8x8 tile.
    adam7_pattern = [
        "16462646",
        "77777777",
        "56565656",
        "77777777",
        "36463646",
        "77777777",
        "56565656",
        "77777777",
    ]
    for passes in "1234567" if interlaced else ["1234567"]:
        for y, row in enumerate(grey_pixels):
            if bits := "".join(
                f"{value:0{depth}b}"
                for x, value in enumerate(row)
                if adam7_pattern[y % 8][x % 8] in passes
            ):
                data += b"\0" + np.packbits(list(map(int, bits))).tobytes()
    expected = (
        grey_pixels >> 8 if depth == 16 else grey_pixels * 255 // ((1 << depth) - 1)
    )
    assert (
        decode_png(make_png_bytes(3, 11, depth, 0, data, interlaced))
        == expected[:, :, None]
    ).all()
    assert decode_png(make_png_bytes(3, 11, depth, 0, data[:-1], interlaced)) is None


def test_decode_png_accepts_large_image_and_rejects_dimensions_exceeding_data():
    assert decode_png(make_png_bytes(8200, 8200, 8, 0, bytes(8200 * 8201))).shape == (
        8200,
        8200,
        3,
    )
    assert decode_png(make_png_bytes(10**9, 10**9, 8, 6, bytes(100))) is None


def reference_class_scores(pixels: np.ndarray, layers) -> np.ndarray:
    """Compute the network's class logits with a naive NumPy version of the preprocessing and forward pass."""
    shorter_side = min(pixels.shape[:2])
    for axis, size in enumerate(pixels.shape[:2]):
        target_size = size * 256 // shorter_side
        centres = ((np.arange(target_size) + 0.5) * size / target_size - 0.5)[
            (target_size - 224) // 2 :
        ][:224]
        pixels = np.apply_along_axis(
            lambda line: np.interp(centres, np.arange(size), line), axis, pixels
        )
    activations = (
        ((pixels / 255 - CHANNEL_MEANS) / CHANNEL_STDS)
        .reshape(28, 8, 28, 8, 3)
        .mean(axis=(1, 3))
    )
    for layer in layers[:-1]:
        out_channels, _, kernel_size, stride = layer["shape"]
        offsets = range(0, len(activations) - kernel_size + 1, stride)
        patches = [
            [
                activations[y : y + kernel_size, x : x + kernel_size]
                .transpose(2, 0, 1)
                .ravel()
                for x in offsets
            ]
            for y in offsets
        ]
        activations = np.maximum(
            patches @ layer["weights"].reshape(out_channels, -1).T + layer["biases"], 0
        )
    return (
        layers[-1]["weights"].reshape(-1, activations.shape[2])
        @ activations.mean(axis=(0, 1))
        + layers[-1]["biases"]
    )


def test_pretrained_photo_labels_match_reference_forward_pass(spark, small_tables):
    layers = (
        read_pandas(small_tables, "photo_network")
        .sort_values("layer_no")
        .to_dict("records")
    )
    expected = []
    for photo in read_pandas(small_tables, "photos").itertuples():
        if (pixels := decode_image(photo.content)) is None:
            expected.append((photo.photo_id, None, None, None, None))
        else:
            exp_logits = np.exp(reference_class_scores(pixels, layers))
            label = layers[-1]["class_names"][exp_logits.argmax()]
            expected.append(
                (
                    photo.photo_id,
                    pixels.shape[1],
                    len(pixels),
                    label,
                    exp_logits.max() / exp_logits.sum(),
                )
            )
    assert_rows(photos.pretrained_photo_labels(spark, small_tables), expected)


def test_held_out_photos_are_classified(spark, medium_tables):
    predictions_pdf = photos.pretrained_image_classification(
        spark, medium_tables
    ).toPandas()
    validation_pdf = predictions_pdf[predictions_pdf.split_name == "val"].dropna()
    assert (
        len(predictions_pdf) == len(read_pandas(medium_tables, "photos"))
        and 0 < predictions_pdf.predicted.isna().mean() < 0.1
    )
    assert (validation_pdf.predicted == validation_pdf.class_name).mean() > 0.8
