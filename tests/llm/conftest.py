"""Data fixtures for the text operator tests."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

_SCHEMAS = {
    "documents": dict(
        doc_id="int64", text="string", lang="string", source="string", n_chars="int64"
    ),
    "labels": dict(doc_id="int64", quality="int32", toxic="int32"),
    "benchmark": dict(item_id="int64", text="string"),
    "pages": dict(page_id="int64", url="string", html="string"),
}


@pytest.fixture
def folder_of(tmp_path):
    """Return a function that writes each table's row tuples to a Parquet data directory.

    Missing fields are null and omitted tables are empty.
    """

    def write_tables(**rows_by_table):
        for name, columns in _SCHEMAS.items():
            rows = [
                dict(zip(columns, row, strict=False))
                for row in rows_by_table.get(name, [])
            ]
            table = pa.Table.from_pylist(rows, pa.schema(columns))
            pq.write_table(table, tmp_path / f"{name}.parquet")
        return str(tmp_path)

    return write_tables


@pytest.fixture(scope="session")
def sample_rows(sample_dir):
    """Return a function that reads selected columns of a sample table as row tuples."""

    def read_rows(table_name, *columns):
        table = pq.read_table(
            os.path.join(sample_dir, f"{table_name}.parquet"), columns=list(columns)
        )
        return [tuple(row.values()) for row in table.to_pylist()]

    return read_rows
