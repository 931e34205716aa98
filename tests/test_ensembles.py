"""Bagged base learners are tuned and stacked without label leakage."""

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier

from datalathe.operators.ensembles import (
    DEFAULT_BASE_LEARNERS,
    BaggedEnsemble,
    BaseLearner,
    bootstrap_count,
    fit_ensemble,
)
from datalathe.plans import forest_cover

ROW_SCHEMA = "id LONG, features ARRAY<DOUBLE>, y INT"


def test_bootstrap_samples_are_independent_and_full_size(spark):
    counts = np.array(
        spark.range(20_000)
        .select(*(bootstrap_count("id", "tree", bag) for bag in range(3)))
        .collect()
    )
    assert (
        abs(counts.mean(axis=0) - 1).max() < 0.02
        and abs(np.cov(counts.T) - np.eye(3)).max() < 0.04
    )
    assert (counts == 0).mean() == pytest.approx(1 / np.e, abs=0.01)


def test_out_of_bag_predictions_do_not_leak_labels(spark, table, tmp_path):
    """A tree can memorise random labels for its training rows, so only out-of-bag accuracy stays near chance."""
    labels = np.random.default_rng(0).integers(2, size=256)
    df = table(
        [
            (n, [float(n >> bit & 1) for bit in range(8)], int(label))
            for n, label in enumerate(labels)
        ],
        ROW_SCHEMA,
    )
    overfitting_learner = BaseLearner(
        "memory", lambda: DecisionTreeClassifier(maxDepth=8), [{}]
    )
    model, _, out_of_bag_df = fit_ensemble(
        df, "id", "y", [overfitting_learner], folds=2, bags=3
    )
    out_of_bag_probs = np.array(
        [row.probabilities[0] for row in sorted(out_of_bag_df.collect())]
    )
    in_sample_probs = np.array(
        [
            row.probability
            for row in sorted(model.score(df).where("model = 'memory'").collect())
        ]
    )
    assert ((in_sample_probs > 0.5) == labels).mean() > 0.8 and (
        (out_of_bag_probs > 0.5) == labels
    ).mean() < 0.58

    model.save(spark, str(tmp_path / "model"))
    loaded_model = BaggedEnsemble.load(spark, str(tmp_path / "model"))
    assert sorted(loaded_model.score(df).collect()) == sorted(model.score(df).collect())


def test_cross_validation_selects_best_tree_depth(table):
    df = table(
        [(n, [float(n % 2), float(n % 3)], int(n % 6 == 5)) for n in range(120)],
        ROW_SCHEMA,
    )
    tree = BaseLearner(
        "tree",
        lambda depth: DecisionTreeClassifier(maxDepth=depth),
        [{"depth": 1}, {"depth": 2}],
    )
    shallow, deep = fit_ensemble(df, "id", "y", [tree], folds=2, bags=1).trials
    assert (
        deep.chosen and not shallow.chosen and deep.log_loss < 1e-9 < shallow.log_loss
    )


@pytest.mark.parametrize(
    ("labels", "probability"), [([], 0.5), ([1] * 30, 1.0), ([0] * 30, 0.0)]
)
def test_empty_or_single_class_training_set_predicts_constant(
    table, labels, probability
):
    training_df = table([(n, [0.5], y) for n, y in enumerate(labels)], ROW_SCHEMA)
    model = fit_ensemble(training_df, "id", "y", DEFAULT_BASE_LEARNERS[:1]).model
    assert [
        row.probability
        for row in model.score(table([(0, [-3.0], 1)], ROW_SCHEMA)).collect()
    ] == [probability] * 2


def test_ensemble_accuracy_is_comparable_to_best_base_learner(spark, medium_tables):
    predictions_pdf = forest_cover.cover_bagged_ensemble(
        spark, medium_tables
    ).toPandas()
    accuracies = {}
    assert list(predictions_pdf) == [
        "model",
        "cell_id",
        "cover_type",
        "probability",
        "predicted",
        "test_recall",
        "test_f1",
    ]
    for name, group in predictions_pdf.groupby("model"):
        true_positives, accuracies[name] = (
            group.predicted @ group.cover_type,
            (group.predicted == group.cover_type).mean(),
        )
        assert group.cell_id.is_unique and np.allclose(
            group.test_recall, true_positives / group.cover_type.sum()
        )
        assert np.allclose(
            group.test_f1,
            2 * true_positives / (group.predicted.sum() + group.cover_type.sum()),
        )
    assert len(accuracies) == 4 and accuracies["ensemble"] >= max(
        0.7, max(accuracies.values()) - 0.03
    )


def test_every_fit_reads_cached_training_data(table, monkeypatch, capsys):
    plans = []

    def capture_plan(_, df):
        df.explain()
        plans.append(capsys.readouterr().out)
        return 0.5

    monkeypatch.setattr("datalathe.operators.ensembles._fit", capture_plan)
    fit_ensemble(
        table([(n, [0.5], n % 2) for n in range(30)], ROW_SCHEMA),
        "id",
        "y",
        DEFAULT_BASE_LEARNERS[:1],
        folds=2,
        bags=1,
    )
    assert len(plans) == 7 and all("InMemoryTableScan" in plan for plan in plans)
