"""Heatmaps and hotspots on a spatial grid. Rows without valid coordinates are excluded."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.frames import join_skewed, stack_rows
from blotter.functions.geo import grid_cell, has_valid_point
from blotter.functions.severity import HIGH
from blotter.operators.regions import with_regions
from blotter.operators.trends import count_level, count_part1, mean_p_part1
from blotter.workspace import materialize

ZOOM_LEVELS = (16, 64, 256)
HOTSPOT_CELLS_PER_DEGREE = 256


def heatmap(
    predictions: DataFrame, zoom_levels: Sequence[int] = ZOOM_LEVELS
) -> DataFrame:
    """Compute counts and mean severity per cell for all zoom levels (cells per degree) in one aggregation."""
    cells = stack_rows(
        [
            {"cells_per_degree": F.lit(level), **grid_cell(level)}
            for level in zoom_levels
        ]
    )
    return (
        predictions.filter(has_valid_point())
        .select("severity", cells)
        .groupBy("cells_per_degree", "grid_y", "grid_x")
        .agg(
            F.count("*").alias("n_predictions"),
            mean_p_part1(),
            count_level(HIGH).alias("n_high"),
        )
    )


def find_top_hotspots(
    incidents: DataFrame,
    cells_per_degree: int = HOTSPOT_CELLS_PER_DEGREE,
    top_n: int = 10,
) -> DataFrame:
    """Return each area's `top_n` cells by Part 1 incident count. Spark applies the limit within each task first."""
    cells = (
        incidents.filter(has_valid_point())
        .withColumns(grid_cell(cells_per_degree))
        .groupBy("area_name", "grid_y", "grid_x")
        .agg(count_part1(), F.count("*").alias("n_incidents"))
    )
    rank_window = Window.partitionBy("area_name").orderBy(
        F.desc("n_part1"), "grid_y", "grid_x"
    )
    ranked = cells.filter(F.col("n_part1") > 0).withColumn(
        "hotspot_rank", F.row_number().over(rank_window)
    )
    top_cells = ranked.filter(F.col("hotspot_rank") <= top_n)
    return top_cells.select(
        "area_name", "hotspot_rank", "grid_y", "grid_x", "n_part1", "n_incidents"
    )


def find_hotspot_regions(
    incidents: DataFrame, cells_per_degree: int = HOTSPOT_CELLS_PER_DEGREE
) -> DataFrame:
    """Return cells whose Part 1 incident count exceeds the mean over non-empty cells, along with their regions."""
    part1_incidents = incidents.filter((F.col("part_1_2") == 1) & has_valid_point())
    cells = (
        part1_incidents.withColumns(grid_cell(cells_per_degree))
        .groupBy("grid_y", "grid_x")
        .agg(count_part1())
    )
    cells = materialize(cells)
    # Floor division is safe: an integer exceeds the mean if and only if it exceeds the floor of the mean.
    n_incidents, n_cells = cells.agg(F.sum("n_part1"), F.count("*")).first()
    hotspots = with_regions(
        cells.filter(F.col("n_part1") > (n_incidents // n_cells if n_cells else 0))
    )
    keyed = hotspots.withColumn("region", F.struct("region_y", "region_x"))
    totals = keyed.groupBy("region").agg(
        F.count("*").alias("region_cells"), F.sum("n_part1").alias("region_part1")
    )
    return join_skewed(keyed, totals, "region").select(
        *hotspots.columns, "region_cells", "region_part1"
    )
