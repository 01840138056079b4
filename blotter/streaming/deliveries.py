"""Ingest CSV deliveries from a watched folder, processing each file once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.functions.times import utc_date
from blotter.operators.cleaning import clean_records
from blotter.operators.deliveries import parse_records
from blotter.sources.batch_table import BatchTable
from blotter.streaming.runner import PROCESSING_TIME_TRIGGER, Trigger, start_stream


def record_table(spark: SparkSession, folder: str) -> BatchTable:
    """Return the table of cleaned records from all deliveries, partitioned by year of occurrence."""
    schema = """
        file_name string, record_no string, date_rptd timestamp, date_occ timestamp, time_occ int, hour_occ int,
        area_name string, part_1_2 int, crm_cd_desc string, vict_age int, vict_sex string, premis_desc string,
        weapon_desc string, lat double, lon double, occ_year int"""
    return BatchTable(
        spark, f"{folder}/records", schema, partition_column="occ_year", rebalance=False
    )


def start_ingestion(
    lines: DataFrame, folder: str, trigger: Trigger = PROCESSING_TIME_TRIGGER
) -> StreamingQuery:
    """Parse and clean a stream of CSV lines, and append the valid records to the record table in `folder`."""
    records = clean_records(parse_records(lines)).withColumn(
        "occ_year", F.year(utc_date(F.col("date_occ")))
    )
    table = record_table(lines.sparkSession, folder)
    return start_stream(records, [table.append], f"{folder}/checkpoint", trigger)
