"""Tests that skewed keys are split across multiple tasks without losing rows."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from blotter.operators.cleaning import clean_records
from blotter.operators.outcomes import match_outcomes
from blotter.sources import keyed_table
from blotter.sources.exports import land_exports
from blotter.sources.keyed_table import KeyedTable
from blotter.sources.topics import FolderTopic
from blotter.streaming.archive import archive_table, start_archiving
from blotter.streaming.runner import AVAILABLE_NOW_TRIGGER
from tests.samples import timestamp_at, incident, prediction, table

N_ROWS = 40_000


@pytest.fixture
def many_rows(spark, settings):
    """Return a multi-partition DataFrame, with AQE thresholds lowered so Spark treats it as large."""
    settings(
        {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    return spark.range(0, N_ROWS, 1, 4)


def count_files(directory: Path) -> int:
    return len(list(directory.rglob("part-*")))


def test_large_delivery_is_written_as_multiple_files(spark, many_rows, tmp_path):
    lines_df = many_rows.selectExpr(
        "'huge.csv' file_name", "id line_no", "md5(string(id)) line_text"
    )
    assert (
        land_exports(lines_df, f"{tmp_path}/csv").read(spark).distinct().count()
        == N_ROWS
    )
    assert count_files(tmp_path) > 1


def test_skewed_date_is_archived_by_multiple_tasks(spark, many_rows, tmp_path):
    topic = FolderTopic(f"{tmp_path}/topic")
    topic.publish(
        many_rows.select(
            F.col("id").alias("message_id"), F.lit(prediction()).alias("payload")
        )
    )
    start_archiving(
        topic.read_stream(spark), str(tmp_path), AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    assert archive_table(spark, str(tmp_path)).read().count() == N_ROWS
    assert count_files(tmp_path / "archive") > 1


def test_skewed_partition_is_upserted_by_multiple_tasks(spark, many_rows, tmp_path):
    target = KeyedTable(spark, str(tmp_path), "id bigint, bucket int", ["id"], "bucket")
    for _ in range(2):
        target.upsert(many_rows.withColumn("bucket", F.lit(0)))
    assert target.read().count() == N_ROWS
    assert len(target.read().inputFiles()) > 1


@pytest.mark.parametrize(
    ("broadcast_limit", "join"), [(1000, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_upsert_shuffles_large_table_only_when_updates_exceed_broadcast_limit(
    spark, many_rows, settings, tmp_path, monkeypatch, broadcast_limit, join
):
    target = KeyedTable(
        spark, str(tmp_path), "value string, id bigint, bucket int", ["id"], "bucket"
    )
    target.upsert(many_rows.selectExpr("id", "'old' value", "0 bucket"))
    plans = []
    original_write = KeyedTable._write

    def record_plan(self, df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write(self, df)

    settings({"spark.sql.files.maxPartitionBytes": "1k"})
    monkeypatch.setattr(KeyedTable, "_write", record_plan)
    monkeypatch.setattr(keyed_table, "MAX_BROADCAST_BYTES", broadcast_limit)
    target.upsert(spark.range(-1, 2).selectExpr("id", "'new' value", "0 bucket"))
    assert dict(target.read().groupBy("value").count().collect()) == {
        "old": N_ROWS - 2,
        "new": 3,
    }
    assert join in plans[0]
    assert (
        plans[0].count("InMemoryTableScan") == 2
    ), "the changes should be computed only once"
    assert (plans[0].index("REBALANCE") < plans[0].index("FileScan")) == (
        join == "SortMergeJoin"
    )


def test_duplicate_predictions_are_matched_with_skew_join(spark, many_rows):
    fields = {
        "lat": 34.0,
        "lon": -118.25,
        "crime_type": "THEFT",
        "event_time": timestamp_at(hours=9),
        "severity": 0.1,
    }
    predictions_df = many_rows.toDF("message_id").withColumns(
        {name: F.lit(value) for name, value in fields.items()}
    )
    matched_df = match_outcomes(
        predictions_df,
        clean_records(table(spark, "incidents", [incident(7, date_occ="2025-01-01")])),
    )
    assert [row.incident_id for row in matched_df.collect()] == [7] * N_ROWS
    assert "skew=true" in matched_df._jdf.queryExecution().executedPlan().toString()
