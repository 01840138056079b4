"""Coordinate validation and grid binning for rows with `lat` and `lon` columns."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(number: Column) -> Column:
    """Return false for null, NaN and infinite values. Spark orders NaN above infinity."""
    return number.isNotNull() & (F.abs(number) < math.inf)


def has_finite_point() -> Column:
    """Return whether both coordinates are finite, without checking their range."""
    return is_finite(F.col("lat")) & is_finite(F.col("lon"))


def impute_coordinates() -> dict[str, Column]:
    """Impute null or non-finite `lat` and `lon` with 0 (unknown), as one infinity would corrupt all model weights."""
    return {
        axis: F.when(is_finite(F.col(axis)), F.col(axis)).otherwise(0.0)
        for axis in ("lat", "lon")
    }


def has_valid_point() -> Column:
    """Return whether the coordinates are in range and not (0, 0), the placeholder for an unknown location."""
    lat, lon = F.col("lat"), F.col("lon")
    in_range = (
        lat.isNotNull()
        & lon.isNotNull()
        & lat.between(-90, 90)
        & lon.between(-180, 180)
    )
    return in_range & ((lat != 0) | (lon != 0))


def grid_cell(cells_per_degree: int) -> dict[str, Column]:
    """Return the `grid_y` and `grid_x` indices of the grid cell containing a valid point."""
    return {
        "grid_y": F.floor(F.col("lat") * cells_per_degree).cast("int"),
        "grid_x": F.floor(F.col("lon") * cells_per_degree).cast("int"),
    }
