"""A tokenized corpus stored as raw token id files, with a minimal perfect hash index for constant-time lookups.

    store.json        manifest with the id type, end id and index part count; written last as the commit marker
    tokens/N.bin      raw little-endian token ids; documents are sorted by doc_id across shards in order of N
    index/N.idx       for the keys that hash to part N: the key count, the pilots, then one `ENTRY` per key
    documents/        the same entries as a Parquet table, for scans

Tasks open these files through `pyarrow.fs`, so the store must be on a shared file system, HDFS, S3, GCS or Azure.
"""

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.batches import (
    GOLDEN_GAMMA,
    binary_array,
    lengths_to_offsets,
    mix64,
    run_offsets,
    split_by_text_bytes,
)
from blotter.llm.corpus import document_key, sanitize_text
from blotter.llm.perfect_hash import (
    PILOT_TYPE,
    hash_to_bucket,
    count_buckets,
    find_pilots,
    hash_to_slot,
)
from blotter.llm.spreading import MAX_BUCKETS, measure_size
from blotter.llm.tokenizing import SLICE_BYTES, Encoder, Vocabulary
from blotter.sources.files import Folder

# `start` is the document's global token offset, and `offset` is its token offset within the shard.
ENTRY = np.dtype(
    [
        ("fingerprint", "<u8"),
        ("start", "<i8"),
        ("offset", "<i8"),
        ("n_tokens", "<u4"),
        ("shard", "<u4"),
    ]
)

_LOCATION_FIELDS = ENTRY.names[1:]
_MANIFEST = "store.json"
_HEADER_TYPE = np.dtype("<i8")
_CATALOG_SCHEMA = "doc_id long, shard long, offset long, n_tokens long"
_RESULT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
# Byte ranges that start in the same block of this size are coalesced into one read.
_READ_BYTES = 1 << 20
_TOKENS_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class TokenStore:
    """A handle to a token store. It holds no SparkSession, so a data loader can call `get` without Spark."""

    uri: str
    id_type: str
    end_id: int
    n_index_parts: int

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "TokenStore":
        """Open the store that `write_token_store` wrote to `path`."""
        folder = Folder(spark, path)
        return cls(folder.uri(), **folder.read_json(_MANIFEST))

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None if not found. Takes four small reads regardless of store size."""
        _, entries = self._locate(np.array([doc_id], np.int64))
        return self._payloads(entries) if len(entries) else None

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return `start`, `n_tokens` and `ids` (little-endian 32-bit integers) for each stored `doc_id` in `keys`.

        Tasks read the index and the shards directly, so no shuffle is needed.
        """

        def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from self._documents(*self._locate(batch["doc_id"].to_numpy()))

        return (
            keys.select(F.col("doc_id").cast("long"))
            .dropna()
            .mapInArrow(fetch, _RESULT_SCHEMA)
        )

    def scan(self, spark: SparkSession) -> DataFrame:
        """Return all stored documents, including unindexed ones, with the same schema as `lookup`."""
        return self._fetch_places(self._catalog(spark))

    def read_back(self, spark: SparkSession) -> DataFrame:
        """Return the same rows as `scan`, fetching the first row per id through the index and the rest by location."""
        catalog = self._catalog(spark)
        indexed = _deduplicate_catalog(catalog)
        n_shards = (catalog.agg(F.max("shard")).first()[0] or 0) + 1
        # Partition the keys by shard; otherwise every task would read every shard.
        keys = indexed.repartitionById(
            n_shards, F.col("shard").cast("int")
        ).sortWithinPartitions("doc_id")
        return self.lookup(keys).union(
            self._fetch_places(catalog.join(indexed.select("start"), "start", "anti"))
        )

    def _fetch_places(self, locations: DataFrame) -> DataFrame:
        def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from self._documents(batch["doc_id"], _as_entries(batch))

        return locations.mapInArrow(fetch, _RESULT_SCHEMA)

    def _catalog(self, spark: SparkSession) -> DataFrame:
        locations = spark.read.schema(_CATALOG_SCHEMA).parquet(f"{self.uri}/documents")
        # The unpartitioned window and broadcast are safe: one row per shard, and at most MAX_BUCKETS shards.
        shard_totals = locations.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
        shard_start = F.sum("total").over(Window.orderBy("shard")) - F.col("total")
        joined = locations.join(
            F.broadcast(shard_totals.select("shard", shard_start.alias("before"))),
            "shard",
        )
        return joined.withColumn("start", F.col("before") + F.col("offset")).select(
            "doc_id", *_LOCATION_FIELDS
        )

    def _part_of(self, doc_ids: np.ndarray) -> np.ndarray:
        return (_fingerprints(doc_ids) % np.uint64(self.n_index_parts)).astype(np.int32)

    def _locate(self, doc_ids: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """Look up `doc_ids` in the index, and return the ids that were found along with their entries."""
        fingerprints = _fingerprints(doc_ids)
        parts = self._part_of(doc_ids)
        entries = np.zeros(len(doc_ids), ENTRY)
        for part in np.unique(parts):
            hashes = fingerprints[parts == part]
            with _open_input(self._index_file(part)) as file:
                n_keys = int(_read_records(file, 0, np.array([0]), _HEADER_TYPE)[0])
                if n_keys:
                    pilots = _read_records(
                        file,
                        _HEADER_TYPE.itemsize,
                        hash_to_bucket(hashes, n_keys),
                        PILOT_TYPE,
                    )
                    table_start = (
                        _HEADER_TYPE.itemsize
                        + count_buckets(n_keys) * PILOT_TYPE.itemsize
                    )
                    entries[parts == part] = _read_records(
                        file, table_start, hash_to_slot(hashes, pilots, n_keys), ENTRY
                    )
        found = (entries["fingerprint"] == fingerprints) & (entries["n_tokens"] > 0)
        return pa.array(doc_ids[found]), entries[found]

    def _payloads(self, entries: np.ndarray) -> np.ndarray:
        """Read and concatenate the token ids of `entries`, which must be in storage order."""
        itemsize = np.dtype(self.id_type).itemsize
        buffers = []
        for group in np.split(entries, run_offsets(entries["shard"])[1:-1]):
            with _open_input(self._shard_file(group["shard"][0])) as file:
                buffers += _read_ranges(
                    file,
                    group["offset"] * itemsize,
                    group["n_tokens"].astype(np.int64) * itemsize,
                )
        return np.frombuffer(b"".join(buffers), self.id_type)

    def _documents(
        self, doc_ids: pa.Array, entries: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        order = np.argsort(entries["start"])
        batch_ids = (
            lengths_to_offsets(entries["n_tokens"][order])[:-1] // _TOKENS_PER_BATCH
        )
        for start, stop in pairwise(run_offsets(batch_ids)):
            chunk = entries[order[start:stop]]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(order[start:stop]),
                    "start": chunk["start"].astype(np.int64),
                    "n_tokens": chunk["n_tokens"].astype(np.int64),
                    "ids": binary_array(
                        self._payloads(chunk).astype("<u4"),
                        lengths_to_offsets(chunk["n_tokens"]),
                    ),
                }
            )

    def _write_shard(
        self, batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
    ) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        shard = TaskContext.get().partitionId()
        encoder = Encoder(vocabulary, self.end_id)
        tokens_written = 0
        with _open_atomic_output(self._shard_file(shard)) as file:
            for batch in split_by_text_bytes(
                chain([first_batch], batches), SLICE_BYTES
            ):
                token_ids, offsets = encoder.encode(batch["text"])
                file.write(token_ids)
                locations = {
                    "shard": np.full(len(batch), shard),
                    "offset": tokens_written + offsets[:-1],
                }
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        **locations,
                        "n_tokens": np.diff(offsets),
                    }
                )
                tokens_written += len(token_ids)

    def _write_index_part(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        entries = np.concatenate([np.empty(0, ENTRY), *map(_as_entries, batches)])
        hashes = entries["fingerprint"]
        n_keys = len(entries)
        pilots = find_pilots(hashes)
        hash_table = entries[
            np.argsort(
                hash_to_slot(hashes, pilots[hash_to_bucket(hashes, n_keys)], n_keys)
            )
        ]
        with _open_atomic_output(
            self._index_file(TaskContext.get().partitionId())
        ) as file:
            for section in (np.array([n_keys], _HEADER_TYPE), pilots, hash_table):
                file.write(section.tobytes())
        yield pa.record_batch({"n_keys": [n_keys]})

    def _shard_file(self, shard: int) -> str:
        return f"{self.uri}/tokens/{shard:07d}.bin"

    def _index_file(self, part: int) -> str:
        return f"{self.uri}/index/{part:07d}.idx"


def write_token_store(
    documents: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    end_id: int = 0,
    shard_bytes: int = 48 << 20,
    keys_per_part: int = 1 << 16,
) -> TokenStore:
    """Tokenize each `text`, append `end_id`, and write the token ids to a new directory, sorted by `doc_id`.

    Each shard covers about `shard_bytes` of text. A null or empty text encodes to just the end id, and long texts are
    never truncated or split across shards. Every row is stored: null ids sort last, and duplicate ids sort by text
    hash. The index points to the first row of each non-null id. Other columns are ignored, and empty input produces
    an empty store.
    """
    spark = documents.sparkSession
    texts = documents.select(document_key(documents), sanitize_text()).select(
        "key.*", "text"
    )
    n_rows, n_bytes = measure_size(documents.select("text"))
    n_shards = min(
        max(math.ceil(n_bytes / shard_bytes), spark.sparkContext.defaultParallelism),
        MAX_BUCKETS,
    )
    folder = Folder(spark, path)
    manifest = {
        "id_type": vocabulary.id_type(end_id).str,
        "end_id": end_id,
        "n_index_parts": n_rows // keys_per_part + 1,
    }
    store = TokenStore(folder.uri(), **manifest)

    sort_keys = [F.col("doc_id").asc_nulls_last(), F.col("text_hash")]
    sorted_texts = texts.repartitionByRange(n_shards, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    locations = sorted_texts.mapInArrow(
        partial(store._write_shard, vocabulary=vocabulary), _CATALOG_SCHEMA
    )
    locations.write.parquet(f"{store.uri}/documents")

    indexed = _deduplicate_catalog(store._catalog(spark))
    part_id_udf = F.arrow_udf(
        lambda doc_ids: pa.array(store._part_of(doc_ids.to_numpy())), "int"
    )
    partitioned = indexed.withColumn("part", part_id_udf("doc_id")).repartitionById(
        store.n_index_parts, "part"
    )
    partitioned.mapInArrow(store._write_index_part, "n_keys long").write.format(
        "noop"
    ).mode("append").save()
    folder.create_json(_MANIFEST, manifest)
    return store


def _deduplicate_catalog(catalog: DataFrame) -> DataFrame:
    """Return the first location of each non-null `doc_id`, which is the one the index points to."""
    return (
        catalog.dropna()
        .groupBy("doc_id")
        .agg(*[F.min_by(name, "start").alias(name) for name in _LOCATION_FIELDS])
    )


def _fingerprints(doc_ids: np.ndarray) -> np.ndarray:
    """Hash `doc_ids` bijectively, so that equal fingerprints guarantee equal keys."""
    return mix64(doc_ids.view(np.uint64) + GOLDEN_GAMMA)


def _as_entries(catalog: pa.RecordBatch) -> np.ndarray:
    entries = np.empty(len(catalog), ENTRY)
    entries["fingerprint"] = _fingerprints(catalog["doc_id"].fill_null(0).to_numpy())
    for name in _LOCATION_FIELDS:
        entries[name] = catalog[name].to_numpy()
    return entries


def _file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI, whose special characters are unescaped, to an Arrow file system and path."""
    return FileSystem.from_uri(quote(uri, safe="/:@").replace("s3a://", "s3://", 1))


def _open_input(uri: str) -> pa.NativeFile:
    fs, path = _file_system(uri)
    return fs.open_input_file(path)


@contextmanager
def _open_atomic_output(uri: str) -> Iterator[pa.NativeFile]:
    """Open a temp file and rename it to `uri` on success. Task attempts write identical bytes, so retries are safe."""
    fs, path = _file_system(uri)
    parent, _, name = path.rpartition("/")
    fs.create_dir(parent)
    temp_path = f"{parent}/.{name}.{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path, compression=None) as file:
        yield file
    fs.move(temp_path, path)


def _read_ranges(
    file: pa.NativeFile, starts: np.ndarray, sizes: np.ndarray
) -> list[memoryview]:
    """Read the given byte ranges, coalescing nearby reads. `starts` must be in ascending order."""
    ends, buffers = starts + sizes, []
    for first, stop in pairwise(run_offsets(starts // _READ_BYTES)):
        base = int(starts[first])
        block = memoryview(file.read_at(int(ends[first:stop].max()) - base, base))
        buffers += map(
            block.__getitem__,
            map(slice, starts[first:stop] - base, ends[first:stop] - base),
        )
    if sum(map(len, buffers)) != sizes.sum():
        raise OSError("a file of the token store is shorter than its index says")
    return buffers


def _read_records(
    file: pa.NativeFile, base: int, indices: np.ndarray, dtype: np.dtype
) -> np.ndarray:
    """Read the records at `indices` from an array that starts at byte offset `base`."""
    unique_indices, inverse = np.unique(indices, return_inverse=True)
    buffers = _read_ranges(
        file,
        base + unique_indices * dtype.itemsize,
        np.full(len(unique_indices), dtype.itemsize),
    )
    return np.frombuffer(b"".join(buffers), dtype)[inverse]
