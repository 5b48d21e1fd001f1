from __future__ import annotations

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_texts(tiny_dir) -> dict[int, str]:
    columns = pq.read_table(f"{tiny_dir}/documents.parquet").to_pydict()
    return dict(zip(columns["doc_id"], columns["text"]))
