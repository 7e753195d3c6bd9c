import time

import pytest

from playcast.llm.tasks import in_small_batches


def test_hung_worker_fails_task_after_session_idle_timeout(spark):
    def hanging_udf(batches):
        time.sleep(60)
        yield from batches

    @in_small_batches
    def build_query(session):
        return session.range(1, numPartitions=1).mapInArrow(hanging_udf, "id long")

    short_timeout_session = spark.newSession()
    short_timeout_session.conf.set(
        "spark.sql.execution.pyspark.udf.idleTimeoutSeconds", "2"
    )
    with pytest.raises(
        Exception, match="Python worker (exited unexpectedly|process terminated)"
    ):
        build_query(short_timeout_session).collect()
