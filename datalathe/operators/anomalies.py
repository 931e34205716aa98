"""Unsupervised anomaly detection that clusters feature vectors and flags the rows in the smallest clusters."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, get_json_object, posexplode

from datalathe.functions.columns import array_literal
from datalathe.functions.vectors import to_matrix
from datalathe.operators.encoding import OneHot, Standardizer, VectorLayout
from datalathe.runtime import cached, create_literal_table, map_concurrently

KMEANS_ITERATIONS = 100
SWEEP_SCHEMA = "k INT, threshold DOUBLE, cluster_sizes ARRAY<BIGINT>, flagged BIGINT, cost DOUBLE, silhouette DOUBLE"


@dataclass(frozen=True)
class Vectorizer:
    """One-hot encoding followed by standardisation of selected indices of the encoded vector."""

    one_hot: OneHot
    scaling: Standardizer

    @classmethod
    def fit(
        cls,
        parsed_df: DataFrame,
        layout: VectorLayout,
        order_by: str,
        scaled: Sequence[int],
    ) -> "Vectorizer":
        """Fit the encoder and the scaler on the output of :meth:`VectorLayout.parse`."""
        one_hot = OneHot.fit(parsed_df, layout, order_by)
        return cls(
            one_hot,
            Standardizer.fit(parsed_df, one_hot.encode(), one_hot.width, scaled),
        )

    def vector(self) -> Column:
        """Return the encoded and scaled feature vector of a parsed row."""
        return self.scaling.apply(self.one_hot.encode())


@dataclass(frozen=True)
class AnomalyModel:
    """A fitted anomaly model: the vectorizer, cluster centres and cluster sizes needed for scoring."""

    vectorizer: Vectorizer
    centres: Sequence[Sequence[float]]
    sizes: Sequence[int]
    version: int = 0

    @classmethod
    def fit(
        cls, parsed_df: DataFrame, vectorizer: Vectorizer, k: int, seed: int = 0
    ) -> "AnomalyModel":
        """Fit k-means on the parsed rows. Fewer than ``k`` distinct rows produce fewer than ``k`` clusters."""
        if parsed_df.isEmpty():
            return cls(vectorizer, [[0.0] * vectorizer.one_hot.width], [0])
        vectors_df = parsed_df.select(vectorizer.vector().alias("vector"))
        centres = [
            centre.tolist()
            for centre in _fit_kmeans(vectors_df, k, seed).clusterCenters()
        ]
        counts = dict(
            vectors_df.groupBy(nearest_centre("vector", centres)).count().collect()
        )
        return cls(
            vectorizer,
            centres,
            [counts.get(cluster_id, 0) for cluster_id in range(len(centres))],
        )

    @property
    def layout(self) -> VectorLayout:
        """The layout of the raw vectors that the model was fitted on."""
        return self.vectorizer.one_hot.layout

    def score(self, parsed_df: DataFrame, threshold: float) -> DataFrame:
        """Add ``vector``, ``cluster_id``, ``cluster_size``, ``score`` and ``is_anomaly``. Supports streaming input."""
        score = array_literal(cluster_size_scores(self.sizes), "double")[
            col("cluster_id")
        ]
        return (
            parsed_df.withColumn("vector", self.vectorizer.vector())
            .withColumn("cluster_id", nearest_centre("vector", self.centres))
            .withColumn(
                "cluster_size", array_literal(self.sizes, "bigint")[col("cluster_id")]
            )
            .withColumns({"score": score, "is_anomaly": score >= threshold})
        )

    def absorb(self, scored_df: DataFrame) -> "AnomalyModel":
        """Return the next model version, updating each centre's running mean with its rows in ``scored_df``.

        This is sequential k-means (MacQueen 1967). It reads only the new rows and does not refit the vectorizer.
        """
        exploded_df = scored_df.select("cluster_id", posexplode("vector"))
        sums_df = exploded_df.groupBy("cluster_id", "pos").agg(
            F.sum("col"), F.count("*")
        )
        centres = np.array(self.centres)
        sizes = list(self.sizes)
        for cluster_id, position, total, count in sums_df.collect():
            sizes[cluster_id] = self.sizes[cluster_id] + count
            centres[cluster_id, position] += (
                total - count * centres[cluster_id, position]
            ) / sizes[cluster_id]
        return replace(
            self, centres=centres.tolist(), sizes=sizes, version=self.version + 1
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Append this version to the model directory ``path`` as one line of JSON."""
        model_json = json.dumps(asdict(self))
        create_literal_table(spark, [(model_json,)], "value STRING").coalesce(
            1
        ).write.mode("append").text(path)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, version: int | None = None
    ) -> "AnomalyModel":
        """Load the given version from a model directory, defaulting to the latest."""
        models_df = spark.read.text(path).withColumn(
            "version", get_json_object("value", "$.version").cast("int")
        )
        if version is not None:
            models_df = models_df.filter(col("version") == version)
        row = models_df.orderBy(desc("version")).first()
        if row is None:
            raise ValueError(f"{path} holds no such model")
        fields = json.loads(row.value)
        stages = fields.pop("vectorizer")
        one_hot = OneHot(
            VectorLayout(**stages["one_hot"]["layout"]), stages["one_hot"]["categories"]
        )
        return cls(Vectorizer(one_hot, Standardizer(**stages["scaling"])), **fields)


def cluster_size_scores(sizes: Sequence[int]) -> list[float]:
    """Score clusters from 0 (largest) to 1 (smallest non-empty). All scores are 0 if those two sizes are equal."""
    max_size = max(sizes)
    min_size = min(filter(None, sizes), default=0)
    return [
        (
            min(1.0, (max_size - size) / (max_size - min_size))
            if max_size > min_size
            else 0.0
        )
        for size in sizes
    ]


def nearest_centre(vector_col: str, centres: Sequence[Sequence[float]]) -> Column:
    """Return the index of the nearest centre by Euclidean distance, breaking ties by lowest index."""

    @arrow_udf("int")
    def nearest(vectors: pa.Array) -> pa.Array:
        matrix = to_matrix(vectors)
        diffs = (matrix - centre for centre in np.array(centres))
        squared_distances = [np.einsum("ij,ij->i", diff, diff) for diff in diffs]
        return pa.array(np.argmin(squared_distances, axis=0), pa.int32())

    return nearest(vector_col)


def parameter_sweep(
    parsed_df: DataFrame,
    vectorizer: Vectorizer,
    k_values: Sequence[int],
    thresholds: Sequence[float],
    seed: int = 0,
) -> DataFrame:
    """Return the cluster sizes, flagged row count, k-means cost and mean silhouette for each k and threshold.

    The vectors are cached and the models are fitted concurrently. The silhouette is null for a single cluster.
    """
    spark = parsed_df.sparkSession

    def evaluate(k: int) -> list[tuple]:
        summary = _fit_kmeans(vectors_df, k, seed).summary
        sizes = sorted(filter(None, summary.clusterSizes), reverse=True)
        silhouette = (
            ClusteringEvaluator().evaluate(summary.predictions)
            if len(sizes) > 1
            else None
        )
        scored = list(zip(sizes, cluster_size_scores(sizes)))
        flagged = {
            threshold: sum(size for size, score in scored if score >= threshold)
            for threshold in thresholds
        }
        return [
            (k, threshold, sizes, count, summary.trainingCost, silhouette)
            for threshold, count in flagged.items()
        ]

    with cached(parsed_df.select(vectorizer.vector().alias("vector"))) as vectors_df:
        results = (
            map_concurrently(spark, evaluate, k_values) if vectors_df.count() else []
        )
    return create_literal_table(
        spark, [row for rows in results for row in rows], SWEEP_SCHEMA
    )


def _fit_kmeans(vectors_df: DataFrame, k: int, seed: int) -> KMeansModel:
    features_df = vectors_df.select(array_to_vector("vector").alias("features"))
    # The block solver, which Spark picks for dense rows, fails if there are fewer distinct rows than clusters.
    return KMeans(k=k, seed=seed, maxIter=KMEANS_ITERATIONS, solver="row").fit(
        features_df
    )
