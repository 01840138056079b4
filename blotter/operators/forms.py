"""Default values, validation, request building and scoring for prediction form entries."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.fields import DATE_FIELDS
from blotter.functions.geo import has_finite_point, is_finite
from blotter.functions.severity import (
    MEDIUM,
    level_name,
    predicted_label,
    severity_level,
)
from blotter.functions.times import day_ordinal, utc_date, utc_midnight
from blotter.model.classifier import Classifier
from blotter.operators.scoring import severity

# Default form values. Both dates default to the submission date.
DEFAULTS = {
    "vict_age": 30,
    "crm_cd_desc": "VEHICLE - STOLEN",
    "area_name": "Los Angeles",
    "vict_sex": "Male",
    "time_occ": 1200,
    "hour_occ": 14,
    "lat": 34.05,
    "lon": -118.25,
}
# Inclusive (min, max) bounds accepted by the form.
LIMITS = {"vict_age": (0, 120), "time_occ": (0, 2359), "hour_occ": (0, 23)}
# Maps the form's victim sex options to their codes in incident records.
SEX_CODES = {"Male": "M", "Female": "F", "Other": "X"}
NO_CLASS = "N/A"


def complete(entries: DataFrame) -> DataFrame:
    """Fill null fields with their defaults and count them in `n_defaulted`."""
    defaults = dict.fromkeys(DATE_FIELDS, utc_date(F.col("submitted_at")))
    defaults |= {name: F.lit(value) for name, value in DEFAULTS.items()}
    return entries.select(
        "entry_id",
        *[F.coalesce(name, default).alias(name) for name, default in defaults.items()],
        _count_true([F.col(name).isNull() for name in defaults]).alias("n_defaulted"),
    )


def validate_limits(entries: DataFrame) -> DataFrame:
    """Flag whether each constrained field is valid (null if missing) and count the failed checks."""
    checks = _limit_checks()
    return entries.select(
        "entry_id",
        *[check.alias(name) for name, check in checks.items()],
        _count_true([check.eqNullSafe(False) for check in checks.values()]).alias(
            "n_failed"
        ),
    )


def build_scoring_requests(filled_entries: DataFrame) -> DataFrame:
    """Build each entry's JSON request, with its dates, victim, time, location and description as one `data` row."""

    def to_variant_array(*values: Column) -> Column:
        return F.array(*[value.cast("variant") for value in values])

    reported, occurred = (day_ordinal(F.col(name)) for name in DATE_FIELDS)
    lat, lon = (F.when(is_finite(F.col(axis)), F.col(axis)) for axis in ("lat", "lon"))
    row = to_variant_array(
        to_variant_array(reported, occurred),
        to_variant_array(F.col("vict_age"), F.col("vict_sex")),
        to_variant_array(F.col("time_occ"), F.col("hour_occ")),
        to_variant_array(lat, lon, F.col("area_name")),
        F.col("crm_cd_desc"),
    )
    return filled_entries.select(
        "entry_id",
        reported.alias("rptd_ordinal"),
        occurred.alias("occ_ordinal"),
        F.to_json(F.struct(F.array(row).alias("data"))).alias("request_json"),
    )


def score_entries(filled_entries: DataFrame, classifier: Classifier) -> DataFrame:
    """Score the entries that pass validation. Invalid entries get `NO_CLASS` and a medium risk level."""
    codes = F.map_from_arrays(F.lit(list(SEX_CODES)), F.lit(list(SEX_CODES.values())))
    fields = {name: utc_midnight(F.col(name)) for name in DATE_FIELDS} | {
        "vict_sex": codes[F.col("vict_sex")]
    }
    is_valid = reduce(operator.and_, _limit_checks().values(), has_finite_point())
    score = F.col("severity")
    scored = filled_entries.select(
        "entry_id",
        is_valid.alias("accepted"),
        F.when(is_valid, severity(classifier, fields)).alias("severity"),
    )
    return scored.withColumns(
        {
            "shown_class": F.coalesce(
                predicted_label(score).cast("string"), F.lit(NO_CLASS)
            ),
            "risk_level": level_name(F.coalesce(severity_level(score), F.lit(MEDIUM))),
        }
    )


def _limit_checks() -> dict[str, Column]:
    return {
        "age_ok": F.col("vict_age").between(*LIMITS["vict_age"]),
        "time_ok": F.col("time_occ").between(*LIMITS["time_occ"]),
        "hour_ok": F.col("hour_occ").between(*LIMITS["hour_occ"]),
        "sex_ok": F.col("vict_sex").isin(*SEX_CODES),
    }


def _count_true(flags: list[Column]) -> Column:
    return reduce(operator.add, [flag.cast("int") for flag in flags])
