"""MinHash near-duplicate detection: LSH banding, signature verification, exact Jaccard check, connected components.

Documents with identical shingle sets are deduplicated first. The rest are bucketed by signature band, and each bucket
is resolved without materializing all of its pairs:

1. Every member is compared with the bucket's anchor. This links a cluster of near-duplicates in linear time.
2. If a bucket still contains several components, the members outside the largest one are compared with all members,
   in bounded-size tiles that return only a spanning forest.

Hot buckets, which have many members outside their largest component, would make step 2 quadratic, so two linear passes
shrink them first. The first compares those members with a single block of the bucket, linking near-duplicates that were
too far from the anchor. The second applies prefix filtering: documents with enough unique content, such as pages built
from one template, move to small buckets keyed by their rarest shingles, which still contain all of their matches.

As a result, no matching pair that shares a band is missed, however skewed its bucket is.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.frames import join_skewed
from blotter.llm.batches import (
    binary_array,
    flat_bytes,
    map_tiles,
    mix64,
    split_by_text_bytes,
    tile_sides,
)
from blotter.llm.components import connected_components, with_component
from blotter.llm.corpus import (
    document_key,
    semi_join_documents,
    sanitize_text,
    anti_join_documents,
)
from blotter.llm.shingles import prefix_filter_shingles, shingle_sets
from blotter.llm.spreading import into_tiles
from blotter.workspace import materialize

_SKETCH_SCHEMA = """
    key struct<doc_id long, text_hash long>, n_shingles long, n_bytes long, fingerprint binary, signature binary"""
_MEMBER_COLUMNS = ["tile", "left", "right", "node", "component", "band"]
_MEMBER_SCHEMA = (
    "tile long, left boolean, right boolean, node long, component long, band int"
)
_ANY_BAND = -1
_SHINGLES_AT_ONCE = 256


@dataclass(frozen=True)
class MinHashSettings:
    """Documents match if their `shingle_words`-word shingle sets reach a Jaccard similarity of `threshold_percent`.

    The band count is chosen so that a pair at the threshold is missed with at most `miss_probability`; more similar
    pairs are missed far less often. Each side of a tile holds about `tile_bytes` of text and signatures, and a bucket
    is hot if more than `crowd_size` members are outside its largest component. These two only affect performance.
    """

    shingle_words: int = 5
    threshold_percent: int = 80
    miss_probability: float = 1e-6
    band_rows: int = 6
    tile_bytes: int = 1 << 20
    crowd_size: int = 1000
    seed: int = 0

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold_percent < 100:
            raise ValueError(
                "shingle_words must be positive and threshold_percent from 1 to 99"
            )

    @property
    def n_bands(self) -> int:
        """The number of LSH bands."""
        band_match_probability = (self.threshold_percent / 100) ** self.band_rows
        return math.ceil(
            math.log(0.9 * self.miss_probability) / math.log1p(-band_match_probability)
        )

    @property
    def n_hashes(self) -> int:
        """The length of a signature."""
        return self.n_bands * self.band_rows

    @property
    def least_agreement(self) -> int:
        """The number of MinHash values a pair must share. Uses the 10% of `miss_probability` left after banding."""
        n, p = self.n_hashes, self.threshold_percent / 100
        binomial_pmf = (
            math.exp(
                math.log(math.comb(n, k)) + k * math.log(p) + (n - k) * math.log1p(-p)
            )
            for k in range(n + 1)
        )
        return sum(
            cdf <= 0.1 * self.miss_probability for cdf in accumulate(binomial_pmf)
        )


def find_near_duplicates(
    documents: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the component's smallest id), `kept` and `text_hash` per row.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle counts as one shingle. Null
    or blank text has no shingles and matches nothing. Long texts are never truncated.

    Each row is evaluated on its own text, even if its id is duplicated or null. Each component keeps the document with
    the smallest id (nulls last, ties broken by `text_hash`). Rows with the same id and text get identical results.
    Other columns are ignored, and empty input returns no rows.
    """
    texts = documents.select(document_key(documents), sanitize_text())
    raw_sketches = texts.mapInArrow(
        partial(_compute_signatures, settings=settings), _SKETCH_SCHEMA
    )
    sketches = materialize(
        raw_sketches.withColumn("node", F.monotonically_increasing_id())
    )

    nonempty = sketches.filter(F.col("n_shingles") > 0)
    fingerprints = nonempty.groupBy("fingerprint").agg(
        F.min("node").alias("original"), F.count("*").alias("n")
    )
    exact_matches = join_skewed(
        nonempty, fingerprints.filter(F.col("n") > 1), "fingerprint"
    ).select("node", "original")
    duplicates = materialize(exact_matches.filter(F.col("node") != F.col("original")))
    components = _link_distinct_sets(
        documents, nonempty.join(duplicates, "node", "anti"), settings
    )

    canonicalized = sketches.join(duplicates, "node", "left").withColumn(
        "node", F.coalesce("original", "node")
    )
    labelled = with_component(
        canonicalized.select("key", "n_shingles", "node"), components
    )
    min_key = F.min(F.struct(F.col("key.doc_id").isNull(), "key"))["key"]
    return join_skewed(
        labelled, labelled.groupBy("component").agg(min_key.alias("first")), "component"
    ).select(
        "key.doc_id",
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        (F.col("key") == F.col("first")).alias("kept"),
        "key.text_hash",
    )


def drop_near_duplicates(
    documents: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return the documents kept by `find_near_duplicates`, with all columns, deduplicated by id and text."""
    counts = (
        find_near_duplicates(documents, settings)
        .groupBy("doc_id", "text_hash", "kept")
        .count()
    )
    duplicate_keys = materialize(counts.filter(~F.col("kept") | (F.col("count") > 1)))
    unique_documents = anti_join_documents(documents, duplicate_keys)
    repeated_keys = duplicate_keys.filter("kept")
    if repeated_keys.isEmpty():
        return unique_documents
    canonical_row = F.min_by(F.struct("*"), F.struct("*").cast("string")).alias("row")
    deduplicated = (
        semi_join_documents(documents, repeated_keys)
        .groupBy(document_key(documents))
        .agg(canonical_row)
    )
    return unique_documents.union(deduplicated.select("row.*"))


def _link_distinct_sets(
    documents: DataFrame, sketches: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return the connected components of the near-duplicate graph for the documents in `sketches`."""
    non_anchors = materialize(_non_anchor_members(sketches, settings))
    pairs = non_anchors.select("node", "anchor").distinct()
    candidates = sketches.join(
        pairs.select(F.explode(F.array("node", "anchor")).alias("node")).distinct(),
        "node",
    )
    texts = semi_join_documents(documents, candidates.select("key.*")).select(
        document_key(documents), sanitize_text()
    )
    contents = materialize(
        candidates.join(texts.distinct(), "key").select(
            "node", "n_bytes", "signature", "text"
        )
    )

    anchor_tiles = pairs.select(
        F.xxhash64("node", "anchor").alias("tile"),
        F.posexplode(F.array("anchor", "node")).alias("side", "node"),
    ).withColumns(
        {
            "left": F.col("side") == 0,
            "right": F.col("side") == 1,
            "component": F.col("node"),
            "band": F.lit(_ANY_BAND),
        }
    )
    components = connected_components(
        _find_verified_edges(anchor_tiles, contents, settings)
    )

    node_sizes = contents.select(
        "node", (F.col("n_bytes") + 2 * settings.n_hashes).alias("load")
    )

    def find_unresolved(labels: DataFrame) -> DataFrame:
        return materialize(
            _unresolved_members(
                with_component(non_anchors.drop("anchor"), labels)
            ).join(node_sizes, "node")
        )

    def merge_components(
        members: DataFrame, labels: DataFrame, one_right_block: bool = False
    ) -> DataFrame:
        groups = members.withColumnRenamed("bucket", "group").withColumn(
            "right", F.lit(True)
        )
        tiles = into_tiles(
            groups, F.col("load"), settings.tile_bytes, one_right_block=one_right_block
        )
        edges = materialize(_find_verified_edges(tiles, contents, settings))
        return labels if edges.isEmpty() else connected_components(labels.union(edges))

    members = find_unresolved(components)
    if _find_hot_buckets(members, settings).count():
        components = merge_components(members, components, one_right_block=True)
        members = _split_hot_buckets(find_unresolved(components), contents, settings)
    return merge_components(members, components)


def _non_anchor_members(sketches: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Return each `bucket`'s members except its `anchor`. A document's anchor priority is the same in all bands."""
    band_bytes = 2 * settings.band_rows
    signature_band = F.substring(
        "signature", F.col("band") * band_bytes + 1, band_bytes
    )
    members = sketches.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(settings.n_bands - 1)))
    ).select(F.xxhash64("band", signature_band).alias("bucket"), "band", "node")
    buckets = members.groupBy("bucket").agg(
        F.min_by("node", F.xxhash64("node")).alias("anchor"), F.count("*").alias("n")
    )
    anchors = buckets.filter(F.col("n") > 1).drop("n")
    return join_skewed(members, anchors, "bucket").filter(
        F.col("node") != F.col("anchor")
    )


def _unresolved_members(members: DataFrame) -> DataFrame:
    """Return the members of buckets with multiple components; `left` flags those outside the largest component."""
    sizes = members.groupBy("bucket", "component").count()
    largest = F.max(F.struct("count", "component"))["component"]
    unresolved = (
        sizes.groupBy("bucket")
        .agg(largest.alias("largest"), F.count("*").alias("n"))
        .filter(F.col("n") > 1)
    )
    is_outside_largest = F.col("component") != F.col("largest")
    return join_skewed(members, unresolved, "bucket").select(
        *members.columns, is_outside_largest.alias("left")
    )


def _find_hot_buckets(members: DataFrame, settings: MinHashSettings) -> DataFrame:
    is_hot = (F.count("*") > settings.crowd_size).alias("is_crowded")
    return (
        members.filter(F.col("left")).groupBy("bucket").agg(is_hot).filter("is_crowded")
    )


def _split_hot_buckets(
    members: DataFrame, contents: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Rebucket the members of hot buckets by their rarest shingles (prefix filtering).

    Similar documents share a prefix shingle. If even that one is common, all their shared shingles are. So a member
    also stays in its original bucket if its common shingles alone could match a set as small as the bucket's smallest.
    """
    threshold_percent = settings.threshold_percent
    is_common = F.col("n_holders") > settings.crowd_size
    columns = members.drop("left").columns
    flagged = join_skewed(
        members, _find_hot_buckets(members, settings), "bucket", "left"
    )
    hot_members = materialize(flagged.filter("is_crowded").select(columns))
    prefixes = materialize(
        prefix_filter_shingles(
            contents.join(hot_members, "node", "semi"),
            settings.shingle_words,
            threshold_percent,
        )
    )

    common_counts = hot_members.join(
        prefixes.filter(is_common)
        .groupBy("node", "size")
        .agg(F.max("rank").alias("n_common")),
        "node",
    )
    retained = join_skewed(
        common_counts,
        common_counts.groupBy("bucket").agg(F.min("size").alias("smallest")),
        "bucket",
    ).filter(
        100 * F.col("n_common")
        >= threshold_percent * (F.col("size") + F.col("smallest") - F.col("n_common"))
    )
    rebucketed = prefixes.filter(~is_common).join(
        hot_members.drop("bucket", "band").distinct(), "node"
    )
    rebucketed = rebucketed.withColumns(
        {"bucket": F.col("shingle"), "band": F.lit(_ANY_BAND)}
    )
    non_hot_members = flagged.filter(F.isnull("is_crowded")).select(columns)
    return materialize(
        _unresolved_members(
            non_hot_members.union(retained.select(columns)).union(
                rebucketed.select(columns)
            )
        )
    )


def _find_verified_edges(
    members: DataFrame, contents: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return edges between the components of tile members. Text is joined only for members with a signature match."""
    with_signature = join_skewed(
        members.select(_MEMBER_COLUMNS), contents.select("node", "signature"), "node"
    )
    candidates = map_tiles(
        with_signature,
        partial(_verify_signatures, settings=settings),
        f"{_MEMBER_SCHEMA}, signature binary",
    )
    with_text = join_skewed(candidates, contents.select("node", "text"), "node")
    return map_tiles(
        with_text, partial(_verify_jaccard, settings=settings), "one long, other long"
    )


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], settings: MinHashSettings
) -> Iterator[pa.RecordBatch]:
    """Compute MinHash signatures with universal hashes (a * x + b) mod 2 ** 64, storing minima as 16-bit digests."""
    a, b = (
        np.random.default_rng(settings.seed).integers(
            0, 1 << 64, (2, settings.n_hashes), np.uint64
        )
        | 1
    )
    for batch in split_by_text_bytes(batches):
        doc_shingles = list(shingle_sets(batch, settings.shingle_words))
        minhashes = np.full(
            (len(doc_shingles), settings.n_hashes), np.iinfo(np.uint64).max, np.uint64
        )
        for signature, shingles in zip(minhashes, doc_shingles):
            for start in range(0, len(shingles), _SHINGLES_AT_ONCE):
                hashes = shingles[start : start + _SHINGLES_AT_ONCE, None] * a
                hashes += b
                np.minimum(signature, hashes.min(axis=0), out=signature)
        digests = mix64(minhashes).astype("<u2").ravel()
        yield pa.record_batch(
            {
                "key": batch["key"],
                "n_shingles": [len(shingles) for shingles in doc_shingles],
                "n_bytes": np.diff(flat_bytes(batch["text"])[1]),
                "fingerprint": [
                    xxhash.xxh3_128_digest(shingles) for shingles in doc_shingles
                ],
                "signature": binary_array(
                    digests, np.arange(len(doc_shingles) + 1) * settings.n_hashes
                ),
            }
        )


def _iter_candidate_matches(
    batch: pa.RecordBatch, settings: MinHashSettings
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each left row with the right rows of its tile that are in other components and pass the signature check.

    A pair that shares several bands is handled only by the tile for the first shared band.
    """
    signatures = flat_bytes(batch["signature"])[0].view("<u2").reshape(len(batch), -1)
    component = batch["component"].to_numpy()
    band = batch["band"].to_numpy()
    min_matches = settings.least_agreement
    band_shape = (-1, settings.n_bands, settings.band_rows)
    for left, right in tile_sides(batch):
        right_signatures = signatures[right]
        for row in left.tolist():
            matches = right_signatures == signatures[row]
            candidates = np.flatnonzero(
                (matches.sum(axis=1) >= min_matches)
                & (component[right] != component[row])
            )
            if len(candidates) and band[row] != _ANY_BAND:
                candidates = candidates[
                    matches[candidates].reshape(band_shape).all(axis=2).argmax(axis=1)
                    == band[row]
                ]
            if len(candidates):
                yield row, right[candidates]


def _verify_signatures(
    batch: pa.RecordBatch, settings: MinHashSettings
) -> pa.RecordBatch:
    has_candidate = np.zeros(len(batch), bool)
    for row, candidates in _iter_candidate_matches(batch, settings):
        has_candidate[row] = has_candidate[candidates] = True
    return batch.select([*_MEMBER_COLUMNS, "signature"]).filter(has_candidate)


def _verify_jaccard(batch: pa.RecordBatch, settings: MinHashSettings) -> pa.RecordBatch:
    """Verify candidate pairs by exact Jaccard similarity, using union-find to skip pairs already connected."""
    doc_shingles = list(shingle_sets(batch, settings.shingle_words))
    components = batch["component"].to_numpy().tolist()
    parents: dict[int, int] = {}

    def find_root(row: int) -> int:
        node = components[row]
        while node in parents:
            parents[node] = parents.get(parents[node], parents[node])
            node = parents[node]
        return node

    def is_similar(left: np.ndarray, right: np.ndarray) -> bool:
        n_shared = len(np.intersect1d(left, right, assume_unique=True))
        return 100 * n_shared >= settings.threshold_percent * (
            len(left) + len(right) - n_shared
        )

    for row, candidates in _iter_candidate_matches(batch, settings):
        for candidate in candidates.tolist():
            min_root, max_root = sorted((find_root(row), find_root(candidate)))
            if min_root != max_root and is_similar(
                doc_shingles[row], doc_shingles[candidate]
            ):
                parents[max_root] = min_root
    return pa.record_batch(
        {
            "one": np.fromiter(parents, np.int64),
            "other": np.fromiter(parents.values(), np.int64),
        }
    )
