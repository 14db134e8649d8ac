"""Tests that results are unchanged when tasks fail midway and are retried."""

from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from unittest.mock import patch

from pyspark import TaskContext

import corpus_pipeline
from prizeledger.llm import queries
from prizeledger.session import create_local_session
from tests.llm.samples import write_documents, generate_text

QUERIES = (corpus_pipeline.run, queries.repeated_passages, queries.token_file_index)


def collect_query_results(spark, data_dir: str) -> list[list[tuple]]:
    return [sorted(map(tuple, query(spark, data_dir).collect())) for query in QUERIES]


def results_after_failures(data_dir: str) -> tuple[list[list[tuple]], int]:
    """Return the query results and failed task count when each Python task fails once after one batch."""
    spark = create_local_session(
        4, {"spark.master": "local[4,2]", "spark.driver.memory": "2g"}
    )
    spark.sparkContext.setLogLevel("OFF")
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def fail_first_attempt(batches):
            for batch in func(batches):
                yield batch
                if TaskContext.get().attemptNumber() == 0:
                    raise ConnectionError("This failure is made up for the test.")

        return original_map_in_arrow(df, fail_first_attempt, schema)

    with spark, patch.object(dataframe_cls, "mapInArrow", flaky_map_in_arrow):
        results = collect_query_results(spark, data_dir)
        tracker = spark.sparkContext.statusTracker()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup())
        stages = map(
            tracker.getStageInfo, {stage for job in jobs for stage in job.stageIds}
        )
        return results, sum(stage.numFailedTasks for stage in stages if stage)


def test_task_retries_produce_identical_results(spark, tmp_path):
    rows = [
        {
            "text": generate_text(i % 40, 150) + " end" * (i // 80),
            "lang": "en",
            "source": "abc"[i % 3],
        }
        for i in range(120)
    ]
    data_dir = write_documents(tmp_path, rows)
    # Retries are configured in the master URL, so they require a separate Spark process.
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        future = pool.submit(results_after_failures, data_dir)
        expected = collect_query_results(spark, data_dir)
        actual, num_failures = future.result()
    assert num_failures >= 10
    assert all(expected) and actual == expected
