"""Check that every query with reference SQL matches DuckDB on both sample and edge-case tables."""

import importlib
import pkgutil

import pytest

from datalathe import plans
from tests.awkward_tables import EDGE_CASE_TABLES
from tests.helpers import assert_matches_sql


def get_queries_with_sql() -> list:
    """Pair each statement ``NAME`` in ``<module>_sql`` with the query ``name`` in ``<module>`` as pytest params."""
    cases = []
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        if module_info.name.endswith("_sql"):
            query_module = importlib.import_module(
                module_info.name.removesuffix("_sql")
            )
            for name, sql in vars(importlib.import_module(module_info.name)).items():
                if isinstance(sql, str) and not name.startswith("_"):
                    cases.append(
                        pytest.param(
                            getattr(query_module, name.lower()), sql, id=name.lower()
                        )
                    )
    return cases


@pytest.mark.parametrize(("query", "sql"), get_queries_with_sql())
def test_query_matches_sql_on_sample_tables(spark, small_tables, query, sql):
    assert_matches_sql(query(spark, small_tables), sql, small_tables)


@pytest.mark.parametrize(("query", "sql"), get_queries_with_sql())
def test_large_data_code_paths_match_sql_on_edge_case_tables(
    spark, tables_folder, as_if_large, query, sql
):
    folder = tables_folder(**EDGE_CASE_TABLES)
    assert_matches_sql(query(spark, folder), sql, folder)
