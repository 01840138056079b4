"""Report ingestion from the intake service, the report topic and partner agencies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.frames import spread
from blotter.jobs.publishing import (
    publish_partner_batch,
    publish_requests,
    read_rejected_requests,
)
from blotter.operators import intake, reports
from blotter.plans.inputs import load_decoded_reports
from blotter.sources.tables import read_table
from blotter.sources.topics import FolderTopic
from blotter.workspace import new_folder


def intake_and_publish_reports(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish valid intake requests, store rejected ones, and return each request's status and message."""
    output = output or new_folder(spark, "intake")
    topic = FolderTopic(f"{output}/reports")
    publish_requests(read_table(spark, data_dir, "intake_requests"), topic, output)
    published_df = reports.parse_raw_reports(topic.read(spark)).withColumnRenamed(
        "message_id", "request_id"
    )
    rejected_df = read_rejected_requests(spark, output).select(
        "request_id", F.lit("rejected").alias("status")
    )
    return rejected_df.unionByName(
        published_df.withColumn("status", F.lit("queued")), allowMissingColumns=True
    )


def intake_rejection_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all intake schema validation errors for each request body."""
    return intake.explode_rejection_reasons(_read_intake_requests(spark, data_dir))


def intake_usage_by_sender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily intake volume per sender, including rejections and accepted reports the stream cannot score."""
    return intake.summarize_usage_by_sender(_read_intake_requests(spark, data_dir))


def parse_report_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the well-formed messages from the report topic, flattened to the six serving columns."""
    return reports.well_formed(load_decoded_reports(spark, data_dir)).select(
        "message_id",
        "crime_type",
        "lat",
        "lon",
        "event_seconds",
        "area_name",
        "victim_age",
    )


def publish_partner_reports(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish partner reports with timestamps the scoring stream parses correctly, and return the messages."""
    output = output or new_folder(spark, "partners")
    topic = FolderTopic(f"{output}/reports")
    publish_partner_batch(read_table(spark, data_dir, "partner_reports"), topic, output)
    published_df = reports.parse_raw_reports(topic.read(spark)).drop("message_id")
    return published_df.withColumn("victim_age", F.col("victim_age").cast("int"))


def conform_report_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union intake requests, topic messages and partner reports under a common report schema."""
    intake_df = intake.parse_extended_reports(_read_intake_requests(spark, data_dir))
    topic_df = reports.well_formed(load_decoded_reports(spark, data_dir))
    partner_df = reports.decode_partner_reports(
        read_table(spark, data_dir, "partner_reports")
    )
    return reports.union_report_sources(
        {
            "intake": intake_df.withColumnRenamed("request_id", "source_id"),
            "topic": topic_df.withColumnRenamed("message_id", "source_id"),
            "partner": partner_df.withColumnRenamed("report_id", "source_id"),
        }
    )


def _read_intake_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "intake_requests"))
