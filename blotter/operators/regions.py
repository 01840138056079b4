"""Connected-component labelling of grid cells using hierarchical tiles.

Adjacent cells are first merged within small tiles. Each subsequent level merges the resulting components within
tiles 16 times as wide, using only the edges that cross the boundaries of the smaller tiles. A task therefore
holds at most the boundary edges of one tile, and the number of levels is independent of a region's diameter.
"""

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.workspace import materialize

# A cell id packs the row (high bits) and column (low bits), both offset to be positive, so ids sort by (row, column).
_AXIS_BITS = 31
_ROW = 1 << _AXIS_BITS
_ORIGIN = _ROW // 2
# Offsets to the four neighbours with higher ids; the other four are covered by symmetry.
_NEIGHBOUR_OFFSETS = (1, _ROW - 1, _ROW, _ROW + 1)
# The tiles of each level are 2 ** bits cells wide. The last level covers the whole grid.
_TILE_BITS = tuple(range(7, _AXIS_BITS + 1, 4))


def with_regions(cells: DataFrame) -> DataFrame:
    """Add `region_y` and `region_x`: the coordinates of the lowest-id cell in each cell's 8-connected component."""
    cell_id = (
        (F.col("grid_y").cast("long") + _ORIGIN) * _ROW + F.col("grid_x") + _ORIGIN
    )
    labelled = cells.withColumns({"cell": cell_id, "region": cell_id})
    edges = materialize(_build_edges(labelled.select("cell")))
    for (bits,) in sorted(edges.select("tile_bits").distinct().collect()):
        merges = _compute_region_merges(
            edges.where(F.col("tile_bits") == bits), labelled, bits
        )
        merged = labelled.join(merges, "region", "left").withColumn(
            "region", F.coalesce("root", "region")
        )
        labelled = materialize(merged.drop("root"))
    region_y, region_x = (
        (axis - _ORIGIN).cast("int") for axis in _unpack_cell_id(F.col("region"))
    )
    return labelled.select(
        *cells.columns, region_y.alias("region_y"), region_x.alias("region_x")
    )


def _build_edges(cells: DataFrame) -> DataFrame:
    """Return one edge per pair of adjacent cells, with the level of the smallest tile that contains both."""
    neighbours = F.explode(
        F.array(*[F.col("cell") + offset for offset in _NEIGHBOUR_OFFSETS])
    )
    edges = cells.select("cell", neighbours.alias("neighbour")).join(
        cells.toDF("neighbour"), "neighbour", "semi"
    )
    differing_bits = F.greatest(
        *_unpack_cell_id(F.col("cell").bitwiseXOR(F.col("neighbour")))
    )
    tile_bits = F.coalesce(
        *[F.when(differing_bits < (1 << bits), bits) for bits in _TILE_BITS]
    )
    return edges.withColumn("tile_bits", tile_bits)


def _compute_region_merges(
    links: DataFrame, labelled: DataFrame, tile_bits: int
) -> DataFrame:
    regions = labelled.select("cell", "region")
    tile_y, tile_x = (
        F.shiftright(axis, tile_bits) for axis in _unpack_cell_id(F.col("cell"))
    )
    return (
        links.join(regions, "cell")
        .join(regions.toDF("neighbour", "other_region"), "neighbour")
        .select(
            tile_y.alias("tile_y"), tile_x.alias("tile_x"), "region", "other_region"
        )
        .groupBy("tile_y", "tile_x")
        .applyInPandas(_union_find, "region long, root long")
    )


def _union_find(links: pd.DataFrame) -> pd.DataFrame:
    """Map each region in one tile's edge list to the lowest region id in its connected component."""
    parents: dict[int, int] = {}

    def find_root(region: int) -> int:
        while parents.setdefault(region, region) != region:
            parents[region] = parents[parents[region]]
            region = parents[region]
        return region

    for edge in zip(links["region"].tolist(), links["other_region"].tolist()):
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return pd.DataFrame(
        {"region": list(parents), "root": [find_root(region) for region in parents]}
    )


def _unpack_cell_id(cell_id: Column) -> tuple[Column, Column]:
    return F.shiftright(cell_id, _AXIS_BITS), cell_id.bitwiseAND(_ROW - 1)
