"""File layout of large monthly partitions after loads and compactions."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from cardflow.schema import TRANSACTION_COLUMNS
from cardflow.sources.store import TransactionStore, prepare_clean_rows
from tests.support import rows, measure_shuffle_bytes, generate_transactions


@pytest.fixture
def store(tmp_path):
    return TransactionStore(str(tmp_path / "store"))


def test_loading_large_monthly_partitions_avoids_shuffle(spark, store):
    payments_df = generate_transactions(spark, 100_000)
    assert measure_shuffle_bytes(spark, lambda: store.load(payments_df)) < 50_000
    assert rows(store.clean(spark).select(TRANSACTION_COLUMNS)) == rows(
        prepare_clean_rows(payments_df)
    )
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_loading_interleaved_months_writes_one_file_per_month(spark, store):
    store.load(generate_transactions(spark, 1200, month="1 + id % 12"))
    assert len(store.current_files(spark)) == 12
