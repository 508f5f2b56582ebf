from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import make_document_table, make_mixed_rows


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory) -> str:
    """Create a data directory from `make_mixed_rows`, with labels that mark texts containing `#` as low quality."""
    data_dir = tmp_path_factory.mktemp("corpus")
    rows = make_mixed_rows()
    labels = [
        dict(doc_id=row[0], quality=int("#" not in (row[1] or "")), toxic=row[0] % 2)
        for row in rows[:-1:2]
    ]
    pq.write_table(make_document_table(rows), data_dir / "documents.parquet")
    pq.write_table(
        pa.Table.from_pylist([*labels, dict(doc_id=1)]), data_dir / "labels.parquet"
    )
    return str(data_dir)
