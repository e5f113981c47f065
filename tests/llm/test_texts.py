"""Test that the Arrow batch size, the only Spark config that operators override, is restored afterwards."""

from contextlib import ExitStack

from lendgauge.llm.texts import small_batches

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_overlapping_contexts_restore_batch_size_on_last_exit(spark):
    session = spark.newSession()
    session.conf.set(ARROW_BATCH_BYTES_KEY, "77m")
    with ExitStack() as stack:
        with small_batches(session):
            stack.enter_context(small_batches(session))
        assert session.conf.get(ARROW_BATCH_BYTES_KEY) != "77m"
    assert session.conf.get(ARROW_BATCH_BYTES_KEY) == "77m"
