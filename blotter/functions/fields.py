"""The ten model input fields, in feature vector order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_FIELDS = ("date_rptd", "date_occ")
NUMBER_FIELDS = (*DATE_FIELDS, "vict_age", "time_occ", "hour_occ", "lat", "lon")
CATEGORY_FIELDS = ("crm_cd_desc", "area_name", "vict_sex")
FIELDS = (*NUMBER_FIELDS, *CATEGORY_FIELDS)


def field_value(name: str, source: Column | None = None) -> Column:
    """Convert a field to a model input: dates to epoch seconds, numbers to doubles and categories to strings.

    Uses `source` if provided, otherwise the column called `name`.
    """
    value = F.col(name) if source is None else source
    if name in DATE_FIELDS:
        value = F.unix_seconds(value)
    return value.cast("double" if name in NUMBER_FIELDS else "string")
