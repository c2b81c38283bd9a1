"""Collect Spark shuffle and scan metrics for a block of code."""

from collections.abc import Iterator
from contextlib import contextmanager
from types import SimpleNamespace

from pyspark.sql import SparkSession


@contextmanager
def measured(spark: SparkSession) -> Iterator[SimpleNamespace]:
    """Yield metrics that are populated on exit: ``shuffled`` (shuffle write bytes) and ``rows_read`` (input rows)."""
    scala_sc = spark.sparkContext._jsc.sc()
    status_store = scala_sc.statusStore()

    def get_shuffle_write_bytes() -> int:
        scala_sc.listenerBus().waitUntilEmpty()
        return status_store.executorList(True).head().totalShuffleWrite()

    metrics = SimpleNamespace()
    bytes_before = get_shuffle_write_bytes()
    first_stage_id = scala_sc.dagScheduler().nextStageId()
    yield metrics
    metrics.shuffled = get_shuffle_write_bytes() - bytes_before
    stage_ids = range(first_stage_id, scala_sc.dagScheduler().nextStageId())
    submitted_ids = filter(spark.sparkContext.statusTracker().getStageInfo, stage_ids)
    metrics.rows_read = sum(
        status_store.lastStageAttempt(stage_id).inputRecords()
        for stage_id in submitted_ids
    )
