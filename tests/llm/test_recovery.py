"""Test that corpus operators return the same rows after an executor and its shuffle files are lost."""

from collections import Counter

import pytest

from blotter.llm.chat import WindowBudget, format_conversations
from blotter.llm.corpus import read_corpus_table
from tests.llm.test_queries import JOBS


def chat_windows(spark, data_dir: str):
    return format_conversations(
        read_corpus_table(spark, data_dir, "conversations"),
        WindowBudget(chapter_turns=4),
    )


def lose_executor_state(spark) -> None:
    """Simulate executor loss by unregistering all shuffle output and dropping cached blocks."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in java_context.getPersistentRDDs().values():
        rdd.unpersist(True)


def test_executor_loss_forces_shuffle_recomputation(spark):
    random_df = (
        spark.range(8)
        .selectExpr("id", "reflect('java.util.UUID', 'randomUUID')")
        .repartition("id")
    )
    baseline = Counter(random_df.collect())
    assert Counter(random_df.collect()) == baseline
    lose_executor_state(spark)
    assert Counter(random_df.collect()) != baseline


@pytest.mark.parametrize("job", [*JOBS, chat_windows], ids=lambda job: job.__name__)
def test_result_is_recovered_from_shared_storage_after_executor_loss(
    spark, small_data, job
):
    result = job(spark, small_data)
    baseline = Counter(map(repr, result.collect()))
    lose_executor_state(spark)
    assert baseline and Counter(map(repr, result.collect())) == baseline
