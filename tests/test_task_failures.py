"""Tests for writes whose tasks fail midway and are retried, as after executor loss."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from rollcall.sinks.folder import FolderTable
from rollcall.sources.logs import FolderLog
from rollcall.workspace import materialize
from tests.comparing import assert_rows

NUMBERS = [(number,) for number in range(300)]


@pytest.fixture
def flaky(spark, settings):
    """Return a DataFrame whose tasks each fail on the first attempt after emitting some rows."""
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 10})

    def fail_once(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 5 and TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("planned failure")
            yield batch

    return spark.range(len(NUMBERS), numPartitions=3).mapInArrow(fail_once, "id LONG")


def test_table_append_writes_each_row_exactly_once(spark, tmp_path, flaky):
    table = FolderTable(spark, tmp_path)
    table.append(flaky)
    assert_rows(table.read(), NUMBERS)


def test_log_append_writes_each_message_exactly_once_with_unique_offset(
    spark, tmp_path, flaky
):
    log = FolderLog(spark, tmp_path)
    log.append(
        flaky.select(
            F.lit(b"key").alias("msg_key"),
            F.expr("binary(string(id))").alias("msg_value"),
        )
    )
    assert_rows(log.read().selectExpr("int(string(msg_value))"), NUMBERS)
    assert log.read().select("msg_offset").distinct().count() == len(NUMBERS)


def test_materialize_writes_each_row_exactly_once(flaky):
    assert_rows(materialize(flaky, "numbers"), NUMBERS)
