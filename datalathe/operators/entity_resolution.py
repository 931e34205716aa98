"""Entity resolution on candidate pairs (``id1``, ``id2``): ground truth, evaluation and active learning."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, expr, lit, struct

from datalathe.functions.numeric import sigmoid
from datalathe.operators.encoding import Standardizer
from datalathe.operators.evaluation import with_match_scores
from datalathe.operators.joins import Lookup, make_join_key_encoder, tiled_join
from datalathe.operators.linear import LinearModel
from datalathe.runtime import checkpoint, create_literal_table

Pair = tuple[Any, Any]
NEWTON_STEPS = 25


def with_records(pairs: DataFrame, records: DataFrame, id_column: str) -> DataFrame:
    """Add the two records of each pair as the structs ``record1`` and ``record2``."""
    lookup = Lookup(
        records.select(col(id_column).alias("id"), struct("*").alias("record")), ["id"]
    )
    return lookup.attach_to_pairs(pairs).select(*pairs.columns, "record1", "record2")


@dataclass(frozen=True)
class PairGroundTruth:
    """Ground truth as a table of matching pairs. If ``unordered`` is set, the order of ids in a pair is ignored."""

    pairs: DataFrame
    unordered: bool = False

    def are_matches(self, query_pairs: Sequence[Pair]) -> list[bool]:
        """Return whether each pair in a small batch is a true match."""
        ids = [record_id for pair in query_pairs for record_id in pair]
        relevant_pairs = self._distinct(
            self.pairs.filter(col("id1").isin(ids) & col("id2").isin(ids))
        )
        matches = set(map(tuple, relevant_pairs.collect()))
        return [
            (tuple(sorted(pair)) if self.unordered else pair) in matches
            for pair in query_pairs
        ]

    def quality(self, predicted: DataFrame) -> DataFrame:
        """Return one row with the pair counts, precision, recall and F-measure of ``predicted``."""
        predicted_pairs = self._distinct(predicted).withColumn("found", lit(True))
        true_pairs = self._distinct(self.pairs).withColumn("listed", lit(True))
        counts = predicted_pairs.join(true_pairs, ["id1", "id2"], "full").agg(
            count("found").alias("found_pairs"),
            count("listed").alias("true_pairs"),
            expr("count_if(found AND listed) AS correct_pairs"),
        )
        return with_match_scores(counts)

    def _distinct(self, pairs: DataFrame) -> DataFrame:
        id_exprs = (
            ["least(id1, id2) AS id1", "greatest(id1, id2) AS id2"]
            if self.unordered
            else ["id1", "id2"]
        )
        return pairs.selectExpr(*id_exprs).distinct()


@dataclass(frozen=True)
class LabelGroundTruth:
    """Ground truth as a label per record: records (``id``) match if they have the same non-null ``entity``.

    If ``right`` is given, pairs link the two tables; otherwise both records come from ``left``. True pairs are counted
    from entity sizes and never materialised.
    """

    left: DataFrame
    right: DataFrame | None = None

    def are_matches(self, query_pairs: Sequence[Pair]) -> list[bool]:
        """Return whether each pair in a small batch is a true match."""
        left_ids, right_ids = zip(*query_pairs)
        left, right = self._sides()
        labels = left.filter(col("id1").isin(*left_ids)).select(
            lit(1), "id1", "entity1"
        )
        labels = labels.union(
            right.filter(col("id2").isin(*right_ids)).select(lit(2), "id2", "entity2")
        )
        entities = {
            (side, record_id): label
            for side, record_id, label in labels.collect()
            if label is not None
        }
        return [
            (1, id1) in entities and entities[1, id1] == entities.get((2, id2))
            for id1, id2 in query_pairs
        ]

    def quality(self, predicted: DataFrame) -> DataFrame:
        """Return one row with the pair counts, precision, recall and F-measure of the distinct ``predicted`` pairs.

        Records that are indistinguishable to the matcher may share an id. A predicted pair then represents all pairs
        of those records, which are counted without being materialised. Every predicted id must have a record.
        """
        side_counts = []
        for side, side_df in enumerate(self._sides(), 1):
            id_column = f"id{side}"
            join_key = make_join_key_encoder(
                side_df.select(id_column).distinct(), id_column
            )(id_column)
            predicted = predicted.withColumn(id_column, join_key)
            grouped = side_df.groupBy(
                join_key.alias(id_column), col(f"entity{side}").alias("entity")
            )
            side_counts.append(checkpoint(grouped.agg(count("*").alias(f"n{side}"))))
        left, right = side_counts
        sizes = right.groupBy("id2").agg(F.sum("n2").alias("size2"))
        with_sizes = checkpoint(predicted.select("id1", "id2").join(sizes, "id2"))
        labelled = tiled_join(with_sizes, left, ["id1"], ids=("id2", "entity")).join(
            right, ["id2", "entity"], "left"
        )
        counts = labelled.selectExpr(
            "nvl(sum(n1 * size2), 0) AS found_pairs",
            "nvl(sum(n1 * n2), 0) AS correct_pairs",
        )
        return with_match_scores(
            counts.withColumn("true_pairs", self._true_pairs().scalar())
        )

    def _sides(self) -> tuple[DataFrame, DataFrame]:
        right = self.left if self.right is None else self.right
        left = self.left.selectExpr("id AS id1", "entity AS entity1")
        return left, right.selectExpr("id AS id2", "entity AS entity2")

    def _true_pairs(self) -> DataFrame:
        left_counts = (
            self.left.filter("entity IS NOT NULL")
            .groupBy("entity")
            .agg(count("*").alias("n"))
        )
        if self.right is None:
            return left_counts.selectExpr("coalesce(sum(n * (n - 1) DIV 2), 0)")
        right_counts = self.right.groupBy("entity").agg(count("*").alias("partners"))
        return left_counts.join(right_counts, "entity").selectExpr(
            "coalesce(sum(n * partners), 0)"
        )


class LearnedMatcher(NamedTuple):
    """The final model and the scored pairs, with ``asked_round``, ``label``, ``probability`` and ``is_match``."""

    model: LinearModel | None
    pairs: DataFrame


def fit_active_learning_matcher(
    pairs: DataFrame,
    labeller: Callable[[Sequence[Pair]], list[bool]],
    seed_pairs: int = 5,
    questions: int = 5,
) -> LearnedMatcher:
    """Classify pairs from very few labels using uncertainty sampling (Lewis and Gale 1994).

    ``pairs`` has ``id1``, ``id2``, ``similarity`` and a ``features`` array. ``labeller`` first labels the
    ``seed_pairs`` most and least similar pairs. For ``questions`` rounds, it then labels the unlabelled pair closest to
    the decision boundary of a logistic model, which is refitted after each round. Each round scans the pairs once and
    collects only about as many as have been labelled.
    """
    pool = checkpoint(pairs.select("id1", "id2", "similarity", "features"))
    labelled: dict[Pair, tuple[int, bool, list[float]]] = {}

    def query_labels(rows: list[Row], round_no: int) -> None:
        features = {(row.id1, row.id2): row.features for row in rows}
        for pair, label in zip(features, labeller(list(features)) if features else []):
            labelled[pair] = (round_no, label, features[pair])

    most_similar = pool.orderBy(desc("similarity"), "id1", "id2").take(seed_pairs)
    least_similar = pool.orderBy("similarity", desc("id1"), desc("id2")).take(
        seed_pairs
    )
    query_labels(most_similar + least_similar, 0)
    model = None
    if labelled:
        scaler = Standardizer.fit(pool, "features", width=len(most_similar[0].features))
        model = _fit_labelled_pairs(labelled, scaler)
        for round_no in range(1, questions + 1):
            most_uncertain = pool.orderBy(F.abs(model.predict()), "id1", "id2").take(
                len(labelled) + 1
            )
            query_labels(
                [row for row in most_uncertain if (row.id1, row.id2) not in labelled][
                    :1
                ],
                round_no,
            )
            model = _fit_labelled_pairs(labelled, scaler)

    schema = pool.selectExpr("id1", "id2", "0 AS asked_round", "true AS label").schema
    labels = create_literal_table(
        pool.sparkSession,
        [(*pair, *entry[:2]) for pair, entry in labelled.items()],
        schema,
    )
    probability = sigmoid(model.predict() if model else lit(0.0))
    scored = pool.join(broadcast(labels), ["id1", "id2"], "left").select(
        *schema.names,
        probability.alias("probability"),
        (probability > 0.5).alias("is_match"),
    )
    return LearnedMatcher(model, scored)


def _fit_labelled_pairs(
    labelled: dict[Pair, tuple[int, bool, list[float]]], scaler: Standardizer
) -> LinearModel:
    """Fit ridge logistic regression on the driver. The intercept is also penalised, so single-class input works."""
    _, labels, features = map(np.array, zip(*labelled.values()))
    shifts = np.array(scaler.shifts)
    scales = np.array(scaler.scales)
    design = np.column_stack([np.ones(len(labels)), (features - shifts) / scales])
    weights = np.zeros(design.shape[1])
    for _ in range(NEWTON_STEPS):
        probabilities = 1 / (1 + np.exp(-design @ weights))
        hessian = (design.T * probabilities * (1 - probabilities)) @ design + np.eye(
            len(weights)
        )
        weights -= np.linalg.solve(
            hessian, design.T @ (probabilities - labels) + weights
        )
    coefficients = weights[1:] / scales
    return LinearModel(coefficients.tolist(), float(weights[0] - coefficients @ shifts))
