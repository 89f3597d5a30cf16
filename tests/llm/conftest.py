import pytest

from tests.support.fixtures import LARGE_DATA_SETTINGS


@pytest.fixture
def as_if_large(settings):
    """Simulate large data: disable broadcasts and partition coalescing, and shrink Arrow batches."""
    settings(
        LARGE_DATA_SETTINGS | {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    )
