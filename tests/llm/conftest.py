"""Edge-case and empty corpus fixtures that supplement the sample data."""

from __future__ import annotations

import pytest

from tests.llm.corpus import make_edge_case_rows, write_tables


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd-corpus"), make_edge_case_rows())


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty-corpus"), [])


@pytest.fixture(params=["sample_tables", "odd_corpus", "empty_corpus"])
def any_corpus(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)
