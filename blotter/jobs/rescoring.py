"""An archive of scored reports that can be rescored with a newer model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.times import utc_date
from blotter.model.versions import ModelVersion
from blotter.operators.reports import REPORT_COLUMNS, report_fields
from blotter.operators.scoring import severity
from blotter.sources.keyed_table import KeyedTable


def scored_report_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the archive table. It stores each report's fields, so rescoring does not have to reread the topic."""
    schema = """
        message_id bigint, enqueued_at timestamp, crime_type string, lat double, lon double, event_time timestamp,
        area_name string, victim_age int, event_date date, version_no int, severity double"""
    return KeyedTable(
        spark, f"{folder}/scored_reports", schema, ["message_id"], "event_date"
    )


def score_and_upsert(
    archive: KeyedTable, reports: DataFrame, model: ModelVersion
) -> None:
    """Score reports and upsert them. Only the affected `event_date` partitions are rewritten."""
    archive.upsert(
        reports.select(
            "message_id",
            "enqueued_at",
            *REPORT_COLUMNS,
            utc_date(F.col("event_time")).alias("event_date"),
            F.lit(model.version_no).alias("version_no"),
            severity(model.classifier, report_fields()).alias("severity"),
        )
    )
