"""Validation and cleaning of incident records, with rejection reasons for invalid rows."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.frames import evaluate_once, stack_rows
from blotter.functions.severity import encode_label
from blotter.functions.times import clock_hour, parse_clock, parse_date_text

MODEL_COLUMNS = (
    "date_rptd",
    "date_occ",
    "time_occ",
    "area_name",
    "part_1_2",
    "crm_cd_desc",
    "vict_age",
    "vict_sex",
    "lat",
    "lon",
)
MISSING, UNREADABLE = "missing", "unreadable"

_COLUMN_PARSERS = {
    "date_rptd": parse_date_text,
    "date_occ": parse_date_text,
    "time_occ": parse_clock,
}


def clean_records(records: DataFrame) -> DataFrame:
    """Drop records with a null or NaN model column, or an unparseable date or time.

    Converts the dates to timestamps and `time_occ` to an HHmm string, and adds `hour_occ` and `label`.
    Implausible values such as age 0 or coordinates (0, 0) are kept. Other columns pass through unchanged.
    """
    valid_df = records.filter(reduce(operator.and_, map(_is_present, MODEL_COLUMNS)))
    for name, parser in _COLUMN_PARSERS.items():
        valid_df = evaluate_once(valid_df, **{name: parser(F.col(name))}).filter(
            F.col(name).isNotNull()
        )
    return valid_df.withColumns(
        {
            "hour_occ": clock_hour(F.col("time_occ")),
            "label": encode_label(F.col("part_1_2")),
        }
    )


def get_rejected_records(
    records: DataFrame, also_required: tuple[str, ...] = ()
) -> DataFrame:
    """Return records dropped by `clean_records` or missing an `also_required` value, with all failures in `reason`."""
    reasons = [
        F.concat(F.lit(f"{name} "), _failure_reason(name))
        for name in (*also_required, *MODEL_COLUMNS)
    ]
    return evaluate_once(records, reason=F.concat_ws(", ", *reasons)).filter(
        F.col("reason") != ""
    )


def summarize_drop_reasons(records: DataFrame) -> DataFrame:
    """Return one row per model column, counting how often it is missing, unparseable or the sole rejection reason."""
    reason_counts = records.groupBy(
        *[_failure_reason(name).alias(name) for name in MODEL_COLUMNS]
    ).count()
    reason_counts = reason_counts.withColumn(
        "n_faults", F.size(F.array_compact(F.array(*MODEL_COLUMNS)))
    )
    n_faults = F.col("n_faults")

    def count_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))

    n_rows = count_where(F.lit(True))
    n_dropped = count_where(n_faults > 0)
    column_stats = [
        {
            "column_name": F.lit(name),
            "n_rows": n_rows,
            "n_missing": count_where(F.col(name) == MISSING),
            "n_unreadable": count_where(F.col(name) == UNREADABLE),
            "n_sole_cause": count_where(F.col(name).isNotNull() & (n_faults == 1)),
            "n_dropped": n_dropped,
        }
        for name in MODEL_COLUMNS
    ]
    return reason_counts.select(stack_rows(column_stats))


def _is_present(name: str) -> Column:
    is_not_null = F.col(name).isNotNull()
    return is_not_null & ~F.isnan(name) if name in ("lat", "lon") else is_not_null


def _failure_reason(name: str) -> Column:
    reason = F.when(~_is_present(name), MISSING)
    return (
        reason.when(_COLUMN_PARSERS[name](F.col(name)).isNull(), UNREADABLE)
        if name in _COLUMN_PARSERS
        else reason
    )
