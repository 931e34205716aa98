"""Fixtures for the corpus operators: small synthetic corpora and the starter models."""

import os

import pytest

from datalathe.llm.byte_pairs import Tokenizer
from datalathe.llm.personal_data import fit_tagger
from datalathe.llm.secret_scan import fit_secret_forest
from datalathe.llm.starter_annotations import starter_annotations
from datalathe.llm.starter_findings import starter_findings


@pytest.fixture
def documents(table):
    """Return a factory that builds a DataFrame from texts, using each text's index as its doc_id."""
    return lambda texts: table(list(enumerate(texts)), "doc_id LONG, text STRING")


@pytest.fixture(scope="session")
def tagger(spark):
    return fit_tagger(starter_annotations(spark))


@pytest.fixture(scope="session")
def forest(spark):
    return fit_secret_forest(starter_findings(spark))


@pytest.fixture(scope="session")
def tokenizer(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR must name the folder of the rank files")
    return Tokenizer.load(spark)
