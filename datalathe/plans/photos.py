"""Photo classification using a pretrained network, with and without transfer learning."""

from pyspark.sql import DataFrame, SparkSession

from datalathe.operators.encoding import label_index
from datalathe.operators.joins import Lookup
from datalathe.operators.transfer import Network, classify_by_features, recognise
from datalathe.runtime import repartition_small_scan
from datalathe.sources.tables import load_table


def pretrained_photo_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each photo's dimensions and the pretrained network's top-1 class, or nulls for corrupt files."""
    return _recognised(spark, data_dir).select(
        "photo_id", "width", "height", "label", "probability"
    )


def pretrained_image_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each photo using pretrained features and a classification head fitted on the 'train' split."""
    indexed_labels = label_index(load_table(spark, data_dir, "photos"), "class_name")
    index_lookup = Lookup(
        indexed_labels.selectExpr("class_name", "int(index) AS class_index"),
        ["class_name"],
    )
    predictions = classify_by_features(
        index_lookup.attach_to(
            _recognised(spark, data_dir).drop("label", "probability")
        )
    )
    name_lookup = index_lookup.keyed_by(["class_index"]).renamed(
        {"class_index": "predicted_index", "class_name": "predicted"}
    )
    return name_lookup.attach_to(predictions).select(
        "photo_id", "split_name", "class_name", "predicted", "confidence"
    )


def _recognised(spark: SparkSession, data_dir: str) -> DataFrame:
    network = Network.from_table(load_table(spark, data_dir, "photo_network"))
    return recognise(
        repartition_small_scan(load_table(spark, data_dir, "photos")), network
    )
