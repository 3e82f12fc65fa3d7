"""Shared corpus fixtures for the LLM tests."""

from __future__ import annotations

import pytest

from tests.comparison import data_dir
from tests.llm.samples import make_edge_case_corpus, write_corpus


@pytest.fixture(scope="session")
def corpora(tmp_path_factory):
    """Return corpus directories for the ``sample`` data, generated edge cases (``odd``), and ``empty`` tables."""
    return {
        "sample": data_dir("sf0.01"),
        "odd": write_corpus(
            tmp_path_factory.mktemp("odd-corpus"), make_edge_case_corpus()
        ),
        "empty": write_corpus(tmp_path_factory.mktemp("empty-corpus"), {}),
    }
