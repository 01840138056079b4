"""Load full CSV extracts, and load, audit and merge the weekly CSV deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.frames import spread
from blotter.jobs.cases import CaseTable
from blotter.operators.cleaning import MODEL_COLUMNS, get_rejected_records
from blotter.operators.deliveries import (
    audit_line_counts,
    infer_column_types,
    parse_records,
)
from blotter.operators.trends import count_part1
from blotter.sources.exports import land_exports
from blotter.sources.extracts import land_extracts, read_extract
from blotter.sources.tables import read_table, overwrite_table
from blotter.streaming.deliveries import record_table, start_ingestion
from blotter.streaming.runner import AVAILABLE_NOW_TRIGGER
from blotter.workspace import new_folder


def load_csv_exports(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Land the deliveries as CSV files and parse the case number and model columns into typed records.

    If `output` is set, also overwrite the records table in that directory.
    """
    export_files = land_exports(read_table(spark, data_dir, "export_lines"))
    records_df = parse_records(export_files.read(spark)).select(
        "file_name", "record_no", *MODEL_COLUMNS
    )
    return overwrite_table(records_df, f"{output}/records") if output else records_df


def load_csv_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the wide extracts as CSV files and read the case number and model columns using each file's header."""
    return read_extract(
        spark, land_extracts(read_table(spark, data_dir, "extract_lines")), landed=True
    )


def infer_export_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each delivery's column types to detect numeric or date columns that have drifted to strings."""
    return infer_column_types(spread(read_table(spark, data_dir, "export_lines")))


def audit_export_files(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Quarantine invalid records and reconcile the line counts of each delivery."""
    quarantine_path = f"{output or new_folder(spark, 'audit')}/quarantine"
    lines_df = spread(read_table(spark, data_dir, "export_lines"))
    rejected_df = get_rejected_records(parse_records(lines_df)).select(
        "file_name", "line_no", "line_text", "reason"
    )
    return audit_line_counts(lines_df, overwrite_table(rejected_df, quarantine_path))


def merge_exports_into_history(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert new cases and corrections into a table initialized from the history, keeping the latest row per case."""
    case_table = CaseTable(spark, output or new_folder(spark, "cases"))
    case_table.start_from(spread(read_table(spark, data_dir, "incidents")))
    case_table.merge(spread(read_table(spark, data_dir, "export_lines")))
    return case_table.read()


def ingest_export_stream(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Stream the deliveries from a landing directory into a table, then aggregate it by file and year."""
    output = output or new_folder(spark, "ingest")
    export_files = land_exports(
        read_table(spark, data_dir, "export_lines"), f"{output}/csv"
    )
    start_ingestion(
        export_files.read_stream(spark), output, AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    return (
        record_table(spark, output)
        .read()
        .groupBy("file_name", "occ_year")
        .agg(
            F.count("*").alias("n_records"),
            count_part1(),
            F.min("date_occ").alias("first_occ"),
            F.max("date_occ").alias("last_occ"),
        )
    )
