"""Five estimates of the average treatment effect (ATE) of job training on later earnings, from observational data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, lit

from datalathe.operators.causal import (
    Study,
    effect_summary,
    matching_summary,
    propensity_effect,
    propensity_matches,
)
from datalathe.runtime import checkpoint_with_metrics, create_literal_table
from datalathe.sources.tables import load_table

COVARIATES = ("age", "educ", "black", "hispan", "married", "nodegree", "re74", "re75")
COMMON_CAUSES = ("nodegree", "black", "hispan", "age", "educ", "married")
MAX_DISTANCE = 1000.0
PROPENSITY_CALIPER = 0.01


def estimate_adjusted_effects(study: Study) -> DataFrame:
    """Return one row with the ATE over all ``n`` subjects, estimated by regression and propensity score matching."""
    estimates = (
        study.rows.count(),
        study.regression_effect(),
        propensity_effect(study.with_propensity()),
    )
    return create_literal_table(
        study.rows.sparkSession,
        [estimates],
        "n BIGINT, ate_linear DOUBLE, ate_psm DOUBLE",
    )


def ate_perfect_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the treatment effect on controls whose covariates exactly match those of a treated subject."""
    return matching_summary(_load_study(spark, data_dir).exact_matches())


def ate_nearest_neighbor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the treatment effect on controls whose nearest treated subject is within a distance of 1,000."""
    return matching_summary(_load_study(spark, data_dir).nearest_matches(MAX_DISTANCE))


def ate_propensity_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all propensity scores, each control's match (caliper 0.01) and treatment effect, and the mean effect."""
    scored_df = _load_study(spark, data_dir).with_propensity()
    matches_df, metrics = checkpoint_with_metrics(
        propensity_matches(scored_df, PROPENSITY_CALIPER), ate=avg("effect")
    )
    ate = lit(metrics["ate"]).cast("double")
    subjects_df = scored_df.join(matches_df, "id", "left").withColumnRenamed(
        "id", "person_id"
    )
    return subjects_df.select(
        "person_id", "treat", "psm", "match_id", "effect", ate.alias("ate")
    )


def ate_two_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ATE over all subjects, predicting counterfactual earnings with one linear model per group."""
    return effect_summary(_load_study(spark, data_dir).modelled_effects())


def ate_common_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ATE by regression and propensity score matching, adjusting only for ``COMMON_CAUSES``."""
    return estimate_adjusted_effects(_load_study(spark, data_dir, COMMON_CAUSES))


def _load_study(
    spark: SparkSession, data_dir: str, covariates: Sequence[str] = COVARIATES
) -> Study:
    return Study.declare(
        load_table(spark, data_dir, "study_subjects"),
        "person_id",
        "treat",
        "re78",
        covariates,
    )
