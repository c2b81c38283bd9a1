"""Fault injection helpers that simulate a crash before commit and the loss of shuffle output."""

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Event, Thread

import pytest
from pyspark.sql import SparkSession

from doorstep import folders


@contextmanager
def stopping_before(table: str) -> Iterator[None]:
    """Inject a failure between writing and committing a batch of ``table``, and assert that the block raises it."""
    original_touch = folders.touch

    def failing_touch(spark, path):
        if f"/{table}/" in path:
            raise OSError("simulated stop")
        original_touch(spark, path)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated stop"
    ):
        patch.setattr(folders, "touch", failing_touch)
        yield


@contextmanager
def losing_shuffle_output(
    spark: SparkSession, first_pause: float = 0.05
) -> Iterator[None]:
    """Simulate executor loss by repeatedly unregistering all shuffle output.

    Uses exponential backoff so that the block finishes even on a slow machine.
    """
    scala_sc = spark.sparkContext._jsc.sc()
    tracker = scala_sc.env().mapOutputTracker()
    executor_id = scala_sc.env().executorId()
    stop_event = Event()

    def drop_shuffle_output():
        pause = first_pause
        while not stop_event.wait(pause):
            tracker.removeOutputsOnExecutor(executor_id)
            pause *= 1.05

    thread = Thread(target=drop_shuffle_output)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()
