import os

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, write_corpus


@pytest.fixture(scope="session")
def sample(exports, tmp_path_factory) -> tuple[str, list[dict]]:
    """Write the smallest sample corpus plus edge cases, and return its directory and documents."""
    tables = {
        name: pq.read_table(f"{exports['small']}/{name}.parquet").to_pylist()
        for name in ("documents", "benchmark", "labels", "pages")
    }
    tables["documents"] += EDGE_CASE_DOCUMENTS
    return (
        write_corpus(tmp_path_factory.mktemp("corpus"), **tables),
        tables["documents"],
    )


@pytest.fixture(scope="session")
def tokenizer_folder() -> str:
    return os.environ["TOKENIZER_DIR"]
