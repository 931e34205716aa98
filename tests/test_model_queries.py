"""Test that queries wrapping separately tested models return their documented columns, with one row per key."""

import pytest

from datalathe.jobs.queries import available_queries
from datalathe.sources.tables import COVER_FEATURES

# Query name -> (row count for empty input, row count for a single test cell, SQL predicate those rows must satisfy).
UNTRAINED_EXPECTATIONS = {
    "cover_black_box_models": (0, 2, "probability = 0.5 AND predicted = 0"),
    "cover_global_surrogate": (110, 110, "coefficient = 0 AND fidelity = 1"),
    "cover_local_surrogates": (
        0,
        1,
        "probability = 0.5 AND forall(weights, weight -> weight = 0)",
    ),
    "cover_logistic_coefficients": (55, 55, "coefficient = 0"),
    "cover_partial_dependence": (
        400,
        400,
        "grid_value IS NULL AND mean_probability IS NULL",
    ),
    "cover_permutation_importance": (108, 108, "importance = 0"),
    "cover_prediction_contributions": (0, 54, "contribution = 0 AND probability = 0.5"),
    "cover_shapley_values": (
        0,
        1,
        "base_value = 0.5 AND forall(shapley, credit -> credit = 0)",
    ),
}


@pytest.mark.parametrize("name", UNTRAINED_EXPECTATIONS)
def test_features_have_no_effect_without_training_rows(spark, tables_folder, name):
    query, (empty_input_count, single_cell_count, predicate) = (
        available_queries()[name],
        UNTRAINED_EXPECTATIONS[name],
    )
    assert (
        len(query(spark, tables_folder(forest_cover=[])).collect()) == empty_input_count
    )
    test_cell = dict.fromkeys(COVER_FEATURES, 1) | {"cell_id": 6, "cover_type": 1}
    result_df = query(spark, tables_folder(forest_cover=[test_cell]))
    assert [
        is_satisfied for (is_satisfied,) in result_df.selectExpr(predicate).collect()
    ] == [True] * single_cell_count
