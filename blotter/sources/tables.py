"""Input table schemas and I/O. Each table is a `<name>.parquet` file or directory under the data directory."""

from pyspark.sql import DataFrame, SparkSession

MESSAGE_SCHEMA = """
    message_id bigint, topic_partition int, topic_offset bigint, enqueued_at timestamp, payload binary"""

MODEL_VERSION_SCHEMA = """
    version_id bigint, model_name string, version_no int, stage string, registered_at timestamp,
    inputs array<struct<field string, category string, low double, high double>>,
    layers array<struct<weights array<array<double>>, bias array<double>, gamma array<double>,
                        beta array<double>, moving_mean array<double>, moving_var array<double>>>"""

SCHEMAS = {
    "incidents": """
        incident_id bigint, record_no string, date_rptd string, date_occ string, time_occ int,
        area_name string, part_1_2 int, crm_cd_desc string, vict_age int, vict_sex string,
        premis_desc string, weapon_desc string, lat double, lon double, narrative string""",
    "export_lines": """
        line_id bigint, file_name string, delivered_at timestamp, line_no bigint, line_text string""",
    "extract_lines": "line_id bigint, file_name string, line_no bigint, line_text string",
    "intake_requests": "request_id bigint, received_at timestamp, sender string, body string",
    "report_messages": MESSAGE_SCHEMA,
    "partner_reports": """
        report_id bigint, received_at timestamp, crime_type string,
        coordinates struct<lat double, lon double>, timestamp_ms bigint, area_name string, victim_age int""",
    "prediction_messages": MESSAGE_SCHEMA,
    "form_entries": """
        entry_id bigint, submitted_at timestamp, date_rptd date, date_occ date, vict_age int,
        crm_cd_desc string, area_name string, vict_sex string, time_occ int, hour_occ int,
        lat double, lon double""",
    "scoring_requests": "request_id bigint, received_at timestamp, body string",
    "holdout_scores": "run_id string, incident_id bigint, true_label int, score double",
    "epoch_scores": """
        run_id string, epoch_no int, split_name string, incident_id bigint, true_label int, score double""",
    "model_versions": MODEL_VERSION_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table under `data_dir`."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at `path` with `df`, and return a DataFrame that reads the written files."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
