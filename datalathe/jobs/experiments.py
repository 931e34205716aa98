"""Jobs that test hypotheses, estimate treatment effects and check fairness."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from datalathe.jobs.output import Output, Report, collect_first_row, collect_rows
from datalathe.operators.causal import (
    Study,
    effect_summary,
    matching_summary,
    propensity_matches,
)
from datalathe.operators.significance import chi_squared_p_value
from datalathe.plans import credit_fairness, search_experiment
from datalathe.plans.training_effects import (
    COVARIATES,
    MAX_DISTANCE,
    PROPENSITY_CALIPER,
    estimate_adjusted_effects,
)
from datalathe.runtime import checkpoint
from datalathe.sources.json_files import read_json_lines
from datalathe.sources.lines import with_file_order
from datalathe.sources.tables import is_parquet, read_numeric_records, read_table


def analyse_search_log(
    spark: SparkSession, out: Output, *, log: str, replicates: int = 10_000
) -> Report:
    """Run the permutation, independence and two-sample tests on a JSON Lines log of the search experiment."""
    if is_parquet(log):
        log_df = search_experiment.parse_search_log(
            read_table(spark, log, "search_log")
        )
    else:
        log_df = read_json_lines(spark, log, search_experiment.LOG_FIELDS)
    log_df = checkpoint(log_df)
    permutation_df = out.table(
        "permutation_tests", search_experiment.run_permutation_tests(log_df, replicates)
    )
    contingency_df = out.table(
        "independence_test", search_experiment.run_independence_tests(log_df)
    )
    if independence := collect_first_row(contingency_df.select("chi_squared", "dof")):
        independence["p_value"] = chi_squared_p_value(
            independence["chi_squared"], independence["dof"]
        )
    two_sample = collect_first_row(
        out.table("two_sample_tests", search_experiment.run_two_sample_tests(log_df))
    )
    return {
        "lines_left_out": log_df.count() - two_sample["n_a"] - two_sample["n_b"],
        "tests": collect_rows(permutation_df),
        "independence": independence,
    }


def match_subjects(
    spark: SparkSession,
    out: Output,
    *,
    subjects: str,
    id_type: str = "bigint",
    treatment: str = "treat",
    outcome: str = "re78",
    covariates: Sequence[str] = COVARIATES,
    max_distance: float = MAX_DISTANCE,
    max_score_gap: float = PROPENSITY_CALIPER,
    by_file_order: bool = False,
) -> Report:
    """Find each control's exact, nearest-neighbor and propensity score match in a CSV file with the id column first.

    Ties are broken by lowest id. With ``by_file_order``, row numbers replace the ids, so ties are broken by file order
    instead; the row_numbers table maps them back to the original ids.
    """
    subjects_df = read_numeric_records(
        spark, subjects, id_type, [treatment, outcome, *covariates]
    )
    if by_file_order:
        subjects_df = with_file_order(subjects_df, "row_no")
        out.table("row_numbers", subjects_df.select(subjects_df[0], subjects_df[1]))
    study = Study.declare(
        subjects_df, subjects_df.columns[0], treatment, outcome, covariates
    )
    matches = {
        "exact_matches": study.exact_matches(),
        "nearest_matches": study.nearest_matches(max_distance),
        "propensity_matches": propensity_matches(
            out.table("propensities", study.with_propensity()), max_score_gap
        ),
    }
    return {
        name: collect_first_row(matching_summary(out.table(name, df)))
        for name, df in matches.items()
    }


def model_treatment_effect(
    spark: SparkSession,
    out: Output,
    *,
    subjects: str,
    id_type: str = "bigint",
    treatment: str = "treat",
    outcome: str = "re78",
    common_causes: Sequence[str] = COVARIATES,
) -> Report:
    """Estimate the confounder-adjusted average treatment effect, and write each subject's counterfactual outcome."""
    subjects_df = read_numeric_records(
        spark, subjects, id_type, [treatment, outcome, *common_causes]
    )
    study = Study.declare(
        subjects_df, subjects_df.columns[0], treatment, outcome, common_causes
    )
    counterfactuals_df = out.table("counterfactuals", study.modelled_effects())
    return {
        "two_regressions": collect_first_row(effect_summary(counterfactuals_df)),
        **collect_first_row(estimate_adjusted_effects(study)),
    }


def reweigh_decisions(
    spark: SparkSession, out: Output, *, subjects: str, attribute: str = "age"
) -> Report:
    """Write a training set reweighed by 'age' or 'sex' and an unweighted test set, both without the sex column."""
    subjects_df = read_table(spark, subjects, "study_subjects")
    train_df, test_df = credit_fairness.prepare_train_test(subjects_df, attribute)
    out.table("training", credit_fairness.reweighed(train_df).drop("sex"))
    out.table("test", test_df.drop("sex"))
    return {
        "audit": collect_rows(credit_fairness.audit(subjects_df)),
        "models": collect_rows(credit_fairness.compare_models(subjects_df, attribute)),
    }
