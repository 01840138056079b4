"""Parse the raw lines of CSV deliveries into typed records and run per-file data quality checks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.frames import evaluate_once
from blotter.functions.csv_values import (
    count_fields,
    parse_as,
    parse_double,
    parse_int,
    split_fields,
)
from blotter.functions.times import parse_date_text

# Schema of a delivered record: field names and types, in CSV column order.
EXPORT_FIELDS = {
    "record_no": "string",
    "date_rptd": "string",
    "date_occ": "string",
    "time_occ": "int",
    "area_name": "string",
    "part_1_2": "int",
    "crm_cd_desc": "string",
    "vict_age": "int",
    "vict_sex": "string",
    "premis_desc": "string",
    "weapon_desc": "string",
    "lat": "double",
    "lon": "double",
}
HEADER_START = "Record No,"

# One bit flag per value type, so the types seen in a column can be aggregated with a bitwise OR.
_INT, _DOUBLE, _TIMESTAMP, _TEXT = 1, 2, 4, 8


def parse_records(lines: DataFrame) -> DataFrame:
    """Add the typed `EXPORT_FIELDS` columns, skipping headers and blank lines. Malformed numbers become null."""
    typed_cols = {
        name: parse_as(F.col("fields")[name], type_name)
        for name, type_name in EXPORT_FIELDS.items()
    }
    return evaluate_once(_split_records(lines), **typed_cols).drop("fields")


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest of int, double, timestamp and string that fits all non-null values per file and field."""
    fields = F.array(*[F.col("fields")[name] for name in EXPORT_FIELDS])
    values = _split_records(lines).select(
        "file_name", F.posexplode(fields).alias("position", "text")
    )
    text, type_mask = F.col("text"), F.col("kinds")
    type_flag = (
        F.when(text.isNull(), 0)
        .when(parse_int(text).isNotNull(), _INT)
        .when(parse_double(text).isNotNull(), _DOUBLE)
        .when(parse_date_text(text).isNotNull(), _TIMESTAMP)
        .otherwise(_TEXT)
    )
    inferred_type = (
        F.when(type_mask == _INT, "int")
        .when(type_mask.isin(_DOUBLE, _INT | _DOUBLE), "double")
        .when(type_mask == _TIMESTAMP, "timestamp")
        .otherwise("string")
    )
    return (
        values.groupBy("file_name", "position")
        .agg(F.count(text).alias("n_filled"), F.bit_or(type_flag).alias("kinds"))
        .select(
            "file_name",
            (F.col("position") + 1).alias("field_no"),
            F.get(F.lit(list(EXPORT_FIELDS)), "position").alias("column_name"),
            "n_filled",
            inferred_type.alias("inferred_type"),
        )
    )


def audit_line_counts(lines: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Count skipped, usable, quarantined and duplicate lines per file, and those with too few or too many fields."""
    is_record = F.col("is_record")
    n_fields = F.col("n_fields")
    line_count = F.col("count")
    # Detect duplicates by hash to avoid shuffling the full line text.
    distinct_lines = lines.groupBy(
        "file_name",
        F.unhex(F.sha2("line_text", 256)).alias("digest"),
        _is_record().alias("is_record"),
        count_fields(F.col("line_text")).alias("n_fields"),
    ).count()

    def count_lines_if(condition: Column) -> Column:
        return F.sum(F.when(condition, line_count).otherwise(0))

    file_counts = distinct_lines.groupBy("file_name").agg(
        F.sum(line_count).alias("n_lines"),
        count_lines_if(~is_record).alias("n_skipped"),
        count_lines_if(is_record).alias("n_records"),
        count_lines_if(is_record & (n_fields < len(EXPORT_FIELDS))).alias("n_short"),
        count_lines_if(is_record & (n_fields > len(EXPORT_FIELDS))).alias("n_long"),
        (count_lines_if(is_record) - F.count_if(is_record)).alias("n_repeated"),
    )
    n_quarantined = F.coalesce("count", F.lit(0))
    return file_counts.join(
        quarantine.groupBy("file_name").count(), "file_name", "left"
    ).select(
        *file_counts.columns,
        (F.col("n_records") - n_quarantined).alias("n_usable"),
        n_quarantined.alias("n_quarantined"),
    )


def _is_record() -> Column:
    line = F.col("line_text")
    return (F.trim(line) != "") & ~line.startswith(HEADER_START)


def _split_records(lines: DataFrame) -> DataFrame:
    return evaluate_once(
        lines.filter(_is_record()),
        fields=split_fields(F.col("line_text"), EXPORT_FIELDS),
    )
