import pytest

from truthlag.llm import documents
from truthlag.session import settings


@pytest.fixture(autouse=True, scope="module")
def few_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        yield


@pytest.fixture
def without_broadcasts(spark, monkeypatch):
    """Disable broadcast joins to exercise the query plans used for large corpora."""
    monkeypatch.setattr(documents, "MAX_BROADCAST_VALUES", -1)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield
