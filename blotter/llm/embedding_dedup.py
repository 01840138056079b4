"""Detect near-duplicate vectors using E8 lattice hashing, verified by exact cosine similarity.

Identical vectors are deduplicated first. In every hash table, each distinct vector is assigned to its primary cell and
its probe cells, and is compared with those cells' primary members. Oversized cells are split into tiles. A pair is
counted only at its first collision, so tasks return counts and a spanning forest, and no pair list is shuffled.

Dense clusters of near-duplicates skip pairwise comparison. Vectors within half the threshold angle of a centre vector
form a core. By the triangle inequality all members of a core are linked, so only their count is needed.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.frames import join_skewed, stack_rows
from blotter.llm.batches import map_tiles, tile_sides
from blotter.llm.components import connected_components, with_component
from blotter.llm.lattice import LatticeHash, probes_primary_cell
from blotter.llm.spreading import into_tiles
from blotter.workspace import materialize

_VISIT_SCHEMA = (
    "node long, core long, scope long, table int, cell long, at_home boolean"
)
_LINK_SCHEMA = "node long, n_found long, root long"
_VECTORS_AT_ONCE = 2048
_PAIRS_AT_ONCE = 1 << 18
_ROUNDING_MARGIN = 1e-12


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.93,
    recall: float = 0.999,
    tile_rows: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Link rows (`vec_id`, `embedding`, `label`) with the same label and cosine similarity of at least `threshold`.

    Returns `vec_id`, `n_links` (the number of other rows linked directly), `component_id` (the smallest reachable id)
    and `kept` for each row. Similarity is computed in double precision, and no pair below the threshold is linked. A
    pair exactly at the threshold is found with probability `recall`, and closer pairs are missed far less often.

    A row is never linked if its label is null, or its vector is null, empty, zero, or has a null or non-finite
    element. Vectors of different dimensions are not compared. Duplicate rows link to each other, and each row is
    matched on its own vector even if its id is duplicated or null. Other columns are ignored; empty input produces
    no rows.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie between 0 and 1")
    vector, label = F.col("embedding"), F.col("label")
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    is_valid = (
        label.isNotNull() & is_finite & F.exists(vector, lambda value: value != 0)
    )
    fingerprint = F.when(
        is_valid, F.struct(F.xxhash64(label, vector), F.xxhash64(vector, label))
    ).alias("fingerprint")
    fingerprinted = embeddings.select(
        F.col("vec_id").cast("long"), fingerprint, vector, label
    )

    scope = F.xxhash64(label, F.size(vector)).alias("scope")
    grouped = fingerprinted.dropna(subset="fingerprint").groupBy(
        "fingerprint", scope, vector
    )
    deduplicated = grouped.agg(
        F.count("*").alias("n_copies"), F.min("vec_id").alias("first_id")
    )
    nodes = materialize(
        deduplicated.withColumn("node", F.monotonically_increasing_id())
    )

    max_scope_size = nodes.groupBy("scope").count().agg(F.max("count")).first()[0] or 0
    hashing = LatticeHash.design(threshold, max_scope_size, recall, seed=seed)
    # Each vector that belongs to no core gets a unique negative core id.
    singletons = nodes.withColumn("core", -1 - F.col("node"))
    cores = materialize(
        _find_cores(
            _assign_cells(singletons, hashing).drop("core"), nodes, threshold, tile_rows
        )
    )
    nodes_with_core = nodes.join(cores.drop("n_copies"), "node").unionByName(
        singletons.join(cores, "node", "anti")
    )

    groups = materialize(
        _build_comparison_groups(_assign_cells(nodes_with_core, hashing))
    )
    tiles = into_tiles(groups, F.lit(1), tile_rows).join(
        nodes_with_core.select("node", "n_copies", "core", vector), "node"
    )
    tile_links = materialize(
        map_tiles(
            tiles,
            partial(_link_tiles, hashing=hashing, threshold=threshold),
            _LINK_SCHEMA,
        )
    )
    cores_with_size = join_skewed(
        cores, cores.groupBy("core").agg(F.sum("n_copies").alias("n_rows")), "core"
    )
    links = tile_links.union(
        cores_with_size.select("node", F.col("n_rows") - F.col("n_copies"), "core")
    )

    degrees = links.groupBy("node").agg(F.sum("n_found").alias("n_found"))
    components = with_component(
        nodes, connected_components(links.select("node", "root"))
    )
    min_ids = components.groupBy("component").agg(
        F.min("first_id").alias("smallest_id")
    )
    results = join_skewed(
        components.join(degrees, "node", "left"), min_ids, "component"
    ).select(
        "fingerprint",
        "smallest_id",
        (F.col("n_copies") - 1 + F.zeroifnull("n_found")).alias("n_links"),
    )
    component_id = F.coalesce("smallest_id", "vec_id")
    return join_skewed(fingerprinted, results, "fingerprint", "left").select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        F.col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


def _assign_cells(vectors: DataFrame, hashing: LatticeHash) -> DataFrame:
    """Return one row per vector and primary or probe `cell`. `at_home` marks the primary cells."""
    probe_fn = partial(_probe_cells, hashing=hashing)
    assignments = vectors.select("node", "core", "scope", "embedding").mapInArrow(
        probe_fn, _VISIT_SCHEMA
    )
    return assignments.withColumn("cell", F.xxhash64("scope", "table", "cell")).drop(
        "scope"
    )


def _find_cores(
    members: DataFrame, vectors: DataFrame, threshold: float, crowd_size: int
) -> DataFrame:
    """Return `node`, `n_copies` and `core` (the centre's node id) for each vector that belongs to a core.

    Each cell with more than `crowd_size` primary members selects one as a candidate centre. Candidates are ranked by
    hash so that all cells of a dense cluster select the same centre.
    """
    primary_by_cell = members.filter("at_home").groupBy("cell")
    cell_centres = primary_by_cell.agg(
        F.min_by("node", F.xxhash64("node")).alias("core"), F.count("*").alias("n")
    )
    candidates = join_skewed(
        members, cell_centres.filter(F.col("n") > crowd_size), "cell"
    )
    assignments = candidates.groupBy("node").agg(
        F.min_by("core", F.xxhash64("core")).alias("core")
    )
    centres = vectors.select(
        F.col("node").alias("core"), F.col("embedding").alias("centre")
    )
    pairs = join_skewed(
        assignments.join(vectors.select("node", "n_copies", "embedding"), "node"),
        centres,
        "core",
    )
    min_cosine = math.cos(math.acos(threshold) / 2) + _ROUNDING_MARGIN

    def filter_core_members(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, unit_vectors in _group_by_dimension(batch):
                cosines = (unit_vectors * _normalize_rows(rows["centre"])).sum(axis=1)
                yield rows.select(["node", "n_copies", "core"]).filter(
                    cosines >= min_cosine
                )

    return pairs.mapInArrow(filter_core_members, "node long, n_copies long, core long")


def _build_comparison_groups(members: DataFrame) -> DataFrame:
    """Build groups comparing each cell's primary members with all its members, except within its largest core."""
    is_primary = F.col("at_home")
    core_sizes = members.filter(F.col("core") >= 0).groupBy("cell", "core").count()
    largest_cores = core_sizes.groupBy("cell").agg(
        F.max(F.struct("count", "core"))["core"].alias("largest")
    )
    in_largest = F.coalesce(F.col("core") == F.col("largest"), F.lit(False))
    groups = [
        _comparison_group_columns(0, is_primary & ~in_largest, F.lit(True)),
        _comparison_group_columns(
            1, is_primary & in_largest, ~in_largest & ~F.isnull("largest")
        ),
    ]
    stacked = join_skewed(members, largest_cores, "cell", "left").select(
        "node", "table", stack_rows(groups)
    )
    return stacked.filter(F.col("left") | F.col("right"))


def _comparison_group_columns(
    group_idx: int, left: Column, right: Column
) -> dict[str, Column]:
    return {"group": F.xxhash64("cell", F.lit(group_idx)), "left": left, "right": right}


def _group_by_dimension(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield the rows and their L2-normalized vectors for each embedding dimension in the batch."""
    lengths = batch["embedding"].value_lengths().to_numpy()
    for dimension in np.unique(lengths):
        rows = batch.filter(lengths == dimension)
        yield rows, _normalize_rows(rows["embedding"])


def _normalize_rows(list_array: pa.ListArray) -> np.ndarray:
    vectors = (
        list_array.flatten().to_numpy().astype(np.float64).reshape(len(list_array), -1)
    )
    # Scale by the largest absolute value first to avoid overflow or underflow when squaring.
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _probe_cells(
    batches: Iterator[pa.RecordBatch], hashing: LatticeHash
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch.slice(i, _VECTORS_AT_ONCE)
        for batch in batches
        for i in range(0, len(batch), _VECTORS_AT_ONCE)
    )
    for chunk in chunks:
        for rows, vectors in _group_by_dimension(chunk):
            cells = hashing.cells(vectors)
            row, table, probe = np.indices(cells.shape, np.int32).reshape(3, -1)
            id_columns = {
                name: rows[name].take(row) for name in ("node", "core", "scope")
            }
            yield pa.record_batch(
                {
                    **id_columns,
                    "table": table,
                    "cell": cells.ravel(),
                    "at_home": probe == 0,
                }
            )


def _link_tiles(
    batch: pa.RecordBatch, hashing: LatticeHash, threshold: float
) -> pa.RecordBatch:
    """Return each linked node's matched row count and smallest connected node, counting only first collisions."""
    results = []
    for rows, vectors in _group_by_dimension(batch):
        nodes, first_row, node_idx = np.unique(
            rows["node"].to_numpy(), return_index=True, return_inverse=True
        )
        n_copies = rows["n_copies"].to_numpy()[first_row]
        tables = rows["table"].to_numpy()
        cores = rows["core"].to_numpy()
        n_found = np.zeros(len(nodes), np.int64)
        roots = np.arange(len(nodes))
        for left_rows, right_rows in _find_similar_pairs(rows, vectors, threshold):
            cross_core = cores[left_rows] != cores[right_rows]
            left_idx = node_idx[left_rows[cross_core]]
            right_idx = node_idx[right_rows[cross_core]]
            table = tables[left_rows[cross_core]]
            is_first = _is_first_collision(
                left_idx, right_idx, table, vectors[first_row], hashing
            )
            left_idx = left_idx[is_first]
            right_idx = right_idx[is_first]
            np.add.at(n_found, left_idx, n_copies[right_idx])
            np.add.at(n_found, right_idx, n_copies[left_idx])
            roots = _union_components(roots, left_idx, right_idx)
        results.append(
            pa.record_batch(
                {"node": nodes, "n_found": n_found, "root": nodes[roots]}
            ).filter(n_found > 0)
        )
    return pa.concat_batches(results)


def _find_similar_pairs(
    rows: pa.RecordBatch, vectors: np.ndarray, threshold: float
) -> Iterator[np.ndarray]:
    """Yield bounded batches of same-tile (primary member, member) row indices with cosine of at least `threshold`."""
    pending, n_pending = [], 0
    for left, right in tile_sides(rows):
        left_idx, right_idx = np.nonzero(vectors[left] @ vectors[right].T >= threshold)
        pending.append((left[left_idx], right[right_idx]))
        n_pending += len(left_idx)
        if n_pending >= _PAIRS_AT_ONCE:
            yield np.concatenate(pending, axis=1)
            pending, n_pending = [], 0
    if n_pending:
        yield np.concatenate(pending, axis=1)


def _is_first_collision(
    left_idx: np.ndarray,
    right_idx: np.ndarray,
    table: np.ndarray,
    vectors: np.ndarray,
    hashing: LatticeHash,
) -> np.ndarray:
    """Return a mask of the pairs that did not collide in an earlier hash table.

    If both vectors probe each other's primary cell, only the collision in the smaller node's primary cell counts.
    """
    in_pair = np.zeros(len(vectors), bool)
    in_pair[left_idx] = in_pair[right_idx] = True
    cells = hashing.cells(vectors[in_pair])
    compact_idx = np.cumsum(in_pair) - 1
    left_idx = compact_idx[left_idx]
    right_idx = compact_idx[right_idx]
    is_first = (left_idx < right_idx) | ~probes_primary_cell(
        cells[left_idx, table], cells[right_idx, table]
    )
    for earlier_table in range(table.max(initial=0)):
        pending = np.flatnonzero(is_first & (table > earlier_table))
        left_cells = cells[left_idx[pending], earlier_table]
        right_cells = cells[right_idx[pending], earlier_table]
        is_first[pending] = ~(
            probes_primary_cell(right_cells, left_cells)
            | probes_primary_cell(left_cells, right_cells)
        )
    return is_first


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Union the components of each edge's endpoints, and point every node to its component's smallest node."""
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
