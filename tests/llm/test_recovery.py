"""Operators that shuffle return the same rows after an executor's shuffle output is lost."""

import threading
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import numpy as np
import pytest

from ebbline.llm import queries
from tests.llm.corpora import write_corpus, replace_random_words, generate_text
from tests.support import assert_tables_equal

SHUFFLING_QUERIES = [
    queries.shard_assignment,
    queries.quality_verdicts,
    queries.token_file_round_trip,
    queries.near_duplicate_groups,
    queries.secret_spans,
    queries.embedding_groups,
    queries.repeated_passages,
    queries.source_mix,
    queries.whitened_embeddings,
    queries.archive_round_trip,
]


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    texts = [generate_text(n % 40, 120) for n in range(80)]
    texts += [replace_random_words(generate_text(n % 10, 120), 1, n) for n in range(30)]
    # The passwords are synthetic test data.
    texts += [
        f"{generate_text(n, 60).replace(' ', '### ')} password: k7!Qz{n}"
        for n in range(100, 130)
    ]
    documents = [
        (n, text, "en", "abbc"[n % 4], len(text)) for n, text in enumerate(texts)
    ]
    labels = [(n, int(n < 110)) for n in range(len(texts))]

    rng = np.random.default_rng(0)
    noisy_vectors = (
        np.tile(rng.normal(size=(30, 32)), (4, 1)) + rng.normal(size=(120, 32)) / 8
    )
    vectors = [(n, vector.tolist(), n % 2) for n, vector in enumerate(noisy_vectors)]
    data_dir = tmp_path_factory.mktemp("corpus")
    return write_corpus(data_dir, documents + documents[:5], labels, vectors)


def lose_shuffle_output(spark):
    """Simulate executor loss by unregistering the map outputs of the only local executor."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@contextmanager
def losing_shuffle_output(spark, pause=0.2):
    """Periodically drop all shuffle output, at most once per job so no stage exhausts its retries.

    Yields the IDs of the affected jobs.
    """
    tracker = spark.sparkContext.statusTracker()
    stop_event = threading.Event()
    affected_jobs = set()

    def inject_failures():
        while not stop_event.wait(pause):
            if (
                active_jobs := set(tracker.getActiveJobsIds())
            ) and not active_jobs & affected_jobs:
                lose_shuffle_output(spark)
                affected_jobs.update(active_jobs)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield affected_jobs
        finally:
            stop_event.set()
            future.result()


def test_shuffle_output_loss_reruns_completed_tasks(spark):
    task_runs = spark.sparkContext.accumulator(0)

    def count_task_runs(batches):
        task_runs.add(1)
        yield from batches

    df = (
        spark.range(4, numPartitions=2)
        .mapInArrow(count_task_runs, "id long")
        .repartition(2, "id")
    )
    assert df.collect() and df.collect() and task_runs.value == 2
    lose_shuffle_output(spark)
    assert df.collect() and task_runs.value == 4


@pytest.mark.parametrize("query", SHUFFLING_QUERIES, ids=lambda query: query.__name__)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, scattered, settings, corpus, query
):
    settings({"spark.sql.shuffle.partitions": 3})
    baseline = query(spark, corpus).toArrow()
    with losing_shuffle_output(spark) as affected_jobs:
        recovered = query(spark, corpus).toArrow()
    assert affected_jobs
    assert_tables_equal(recovered, baseline)
