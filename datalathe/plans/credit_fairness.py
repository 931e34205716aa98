"""Bias in credit decisions by age and sex, and the effect of reweighing the training data."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, expr, lit

from datalathe.functions.hashing import in_hash_sample
from datalathe.functions.numeric import all_finite
from datalathe.operators.evaluation import accuracy, predicted_class
from datalathe.operators.fairness import Reweighing, bias_audit, mean_difference
from datalathe.operators.linear import fit_logistic
from datalathe.runtime import map_concurrently
from datalathe.sources.tables import load_table

LABEL = "credit_good"
TRAIN_FRACTION = 0.7
# SQL predicate that defines the privileged group for each protected attribute.
PRIVILEGED_CONDITIONS = {"age": "age >= 25", "sex": "sex = 'female'"}
MODEL_FEATURES = ["age", "educ", "married", "re75", "privileged"]


def prepare_train_test(
    subjects: DataFrame, attribute: str
) -> tuple[DataFrame, DataFrame]:
    """Keep rows with a valid label and protected attribute, add ``privileged``, and split into training and test."""
    if attribute not in PRIVILEGED_CONDITIONS:
        raise ValueError(
            f"unknown protected attribute {attribute!r}; choose from {sorted(PRIVILEGED_CONDITIONS)}"
        )
    valid_subjects = subjects.filter(col(LABEL).isin(0, 1) & col(attribute).isNotNull())
    with_privileged = valid_subjects.withColumn(
        "privileged", expr(PRIVILEGED_CONDITIONS[attribute]).cast("int")
    )
    is_training = in_hash_sample("person_id", TRAIN_FRACTION)
    return with_privileged.filter(is_training), with_privileged.filter(~is_training)


def reweighed(training: DataFrame) -> DataFrame:
    """Add an ``instance_weight`` column that makes the label independent of group membership."""
    return training.withColumn(
        "instance_weight", Reweighing.fit(training, LABEL).weight()
    )


def audit(subjects: DataFrame) -> DataFrame:
    """Measure training set bias for each protected attribute, before and after reweighing."""
    audits = (
        bias_audit(prepare_train_test(subjects, attribute)[0], LABEL).select(
            lit(attribute).alias("protected_attribute"), "*"
        )
        for attribute in PRIVILEGED_CONDITIONS
    )
    return reduce(DataFrame.union, audits)


def compare_models(subjects: DataFrame, attribute: str = "sex") -> DataFrame:
    """Compare the accuracy and statistical parity of logistic models trained with and without reweighing.

    Both metrics are computed on the unweighted test set, and are null if the training set is empty.
    """
    training, test = (
        df.filter(all_finite(MODEL_FEATURES)).withColumn(
            "features", array(*MODEL_FEATURES).cast("array<double>")
        )
        for df in prepare_train_test(subjects, attribute)
    )
    training, can_fit = reweighed(training), not training.isEmpty()

    def evaluate(model_name: str) -> DataFrame:
        weight_col = "instance_weight" if model_name == "reweighed" else None
        probability = (
            fit_logistic(training, LABEL, weight=weight_col).probability()
            if can_fit
            else lit(None)
        )
        return test.withColumn("predicted", predicted_class(probability)).agg(
            lit(model_name).alias("model"),
            count("*").alias("test_rows"),
            accuracy(LABEL, "predicted").alias("accuracy"),
            mean_difference("predicted").alias("mean_difference"),
        )

    return reduce(
        DataFrame.union,
        map_concurrently(subjects.sparkSession, evaluate, ["original", "reweighed"]),
    )


def fairness_bias_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the difference in favourable outcome rates by age and by sex, before and after reweighing."""
    return audit(load_table(spark, data_dir, "study_subjects"))


def fairness_reweighing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training instance weights that make the credit decision independent of age group."""
    training, _ = prepare_train_test(
        load_table(spark, data_dir, "study_subjects"), "age"
    )
    return reweighed(training).select(
        "person_id", "privileged", LABEL, "instance_weight"
    )


def fair_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the credit model's trade-off between accuracy and statistical parity when reweighing by sex."""
    return compare_models(load_table(spark, data_dir, "study_subjects"))
