"""Image jobs. Input directories use the layout ``split/class/image``."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import avg, count, desc

from datalathe.jobs.output import Output, Report, collect_first_row, collect_rows
from datalathe.operators.detection import (
    IOU_THRESHOLD,
    detection_metrics,
    fit_and_predict_boxes,
    prepare_images,
)
from datalathe.operators.evaluation import accuracy
from datalathe.operators.transfer import Network, classify_by_features, recognise
from datalathe.sources.images import read_normalized_images, read_photos
from datalathe.sources.tables import read_table


def normalize_images(spark: SparkSession, out: Output, *, folder: str) -> Report:
    """Read raw RGB images from a directory, derive labels from their paths, and normalise their colour channels."""
    images_df = out.table("images", read_normalized_images(spark, folder))
    classes = collect_rows(
        images_df.select("class_index", "class_name").distinct().orderBy("class_index")
    )
    split_counts = collect_rows(images_df.groupBy("split_name").count())
    return {
        "images_per_split": {row["split_name"]: row["count"] for row in split_counts},
        "class_names": [row["class_name"] for row in classes],
    }


def label_photos(
    spark: SparkSession, out: Output, *, folder: str, network: str
) -> Report:
    """Predict the top-1 class of every photo under a directory using ``network``, a Parquet table of model layers."""
    predictions_df = recognise(
        read_photos(spark, folder),
        Network.from_table(read_table(spark, network, "photo_network")),
    )
    counts_df = (
        out.table("labels", predictions_df.drop("features", "class_index"))
        .groupBy("label")
        .count()
    )
    return {"labels": collect_rows(counts_df.orderBy(desc("count"), "label"))}


def classify_images(
    spark: SparkSession, out: Output, *, folder: str, network: str
) -> Report:
    """Classify photos with a new output layer on pretrained ``network`` features; save the layer and its classes."""
    pretrained = Network.from_table(read_table(spark, network, "photo_network"))
    features_df = recognise(read_photos(spark, folder), pretrained).drop(
        "label", "probability"
    )
    predictions_df = out.table(
        "classes", classify_by_features(features_df, layer_path=out.path("last_layer"))
    )
    out.table(
        "class_names", predictions_df.select("class_index", "class_name").distinct()
    )
    metric_exprs = accuracy("class_index", "predicted_index").alias("accuracy"), avg(
        "loss"
    ).alias("loss")
    metrics_df = predictions_df.groupBy("split_name").agg(*metric_exprs)
    return {"splits": collect_rows(metrics_df.orderBy("split_name"))}


def regress_boxes(
    spark: SparkSession, out: Output, *, images: str, side: int = 8
) -> Report:
    """Preprocess a Parquet table of square images (image_id, pixels, box), and train a bounding box regressor."""
    images_df = spark.read.parquet(images)
    out.table("prepared", prepare_images(images_df, side))
    predictions_df = out.table("predictions", fit_and_predict_boxes(images_df, side))
    return collect_first_row(
        predictions_df.agg(
            count("*").alias("test_images"), avg("iou").alias("mean_iou")
        )
    )


def evaluate_detections(
    spark: SparkSession,
    out: Output,
    *,
    boxes: str,
    detections: str,
    hit_overlap: float = IOU_THRESHOLD
) -> Report:
    """Evaluate detections against ground truth boxes, both in Parquet, per class and as mean average precision."""
    metrics_df = detection_metrics(
        spark.read.parquet(boxes), spark.read.parquet(detections), hit_overlap
    )
    return collect_first_row(
        out.table("classes", metrics_df).agg(
            avg("average_precision").alias("mean_average_precision")
        )
    )
