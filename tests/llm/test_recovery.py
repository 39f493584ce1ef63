"""Tests that results remain correct when shuffle output is lost mid-stage, as happens on executor failure."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm import brute_force
from tests.llm.samples import (
    edge_case_rows,
    collect_by_id,
    expected_documents,
    create_dataframe,
)
from yieldloom.llm import anchors, suffix_array
from yieldloom.llm.sharding import assign_shards
from yieldloom.llm.staging import stage
from yieldloom.llm.suffix_tree import remove_repeated_words

DOCUMENTS = expected_documents(edge_case_rows())


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[None]:
    """Drop all shuffle output once per job, while a stage has both completed and pending tasks.

    The pending tasks then read recomputed output, which must be consistent with what the completed tasks read.
    """
    status_tracker = spark.sparkContext.statusTracker()
    map_output_tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    stop_event, interrupted_jobs = Event(), set()

    def is_partially_complete(stage_id: int) -> bool:
        info = status_tracker.getStageInfo(stage_id)
        return (
            bool(info)
            and 0 < info.numCompletedTasks < info.numTasks - info.numActiveTasks
        )

    def inject_shuffle_loss() -> None:
        while not stop_event.wait(0.02):
            jobs = set(status_tracker.getActiveJobsIds()) - interrupted_jobs
            if jobs and any(
                map(is_partially_complete, status_tracker.getActiveStageIds())
            ):
                map_output_tracker.removeOutputsOnExecutor(
                    spark.conf.get("spark.executor.id")
                )
                interrupted_jobs.update(jobs)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_shuffle_loss)
        try:
            yield
        finally:
            stop_event.set()
    future.result()
    if not interrupted_jobs:
        pytest.skip("no stage ran long enough to be interrupted")


@pytest.fixture
def docs(spark, configure) -> DataFrame:
    """Return a staged corpus, with the session configured to use more shuffle partitions than cores."""
    configure(
        {
            "spark.sql.shuffle.partitions": 9,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    return stage(create_dataframe(spark, list(DOCUMENTS.items())), "corpus")


def test_byte_deduplication_recovers_from_shuffle_loss(spark, docs, monkeypatch):
    monkeypatch.setattr(anchors, "_FRAGMENTS_PER_BUCKET", 2000)
    monkeypatch.setattr(suffix_array, "_BUCKET_BYTES", 20_000)
    with losing_shuffle_output(spark):
        result = collect_by_id(suffix_array.remove_repeated_bytes(docs))
    expected = {
        doc_id: brute_force.runs(mask)
        for doc_id, mask in brute_force.duplicate_byte_masks(DOCUMENTS, 100).items()
    }
    assert {
        doc_id: list(map(tuple, row.spans)) for doc_id, row in result.items()
    } == expected


def test_word_deduplication_recovers_from_shuffle_loss(spark, docs):
    with losing_shuffle_output(spark):
        result = collect_by_id(
            remove_repeated_words(docs, suffixes_per_task=400, waves=1)
        )
    assert {
        doc_id: brute_force.split(row.text) for doc_id, row in result.items()
    } == brute_force.deduplicate_words(DOCUMENTS, 13)


def test_shard_assignment_recovers_from_shuffle_loss(spark, docs):
    with losing_shuffle_output(spark):
        result = collect_by_id(assign_shards(docs, capacity=4000))
    assert result == collect_by_id(assign_shards(docs, capacity=4000))
