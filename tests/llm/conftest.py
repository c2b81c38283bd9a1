import pytest

from doorstep.llm import corpus
from doorstep.session import configured


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with configured(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture
def small_blocks(spark, monkeypatch):
    """Lower the block and Arrow batch sizes so that a small corpus is split like a large one."""
    monkeypatch.setattr(corpus, "BLOCK_BYTES", 3000)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "23"}):
        yield
