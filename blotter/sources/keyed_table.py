"""A partitioned Parquet table with one row per key that supports upserts with concurrent readers."""

import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.frames import BROADCAST_ROW_OVERHEAD, MAX_BROADCAST_BYTES, create_local_df
from blotter.session import PARALLEL_WRITE_SETTINGS, temporary_defaults
from blotter.sources.files import CommitLog, Folder

_PARTITION = "partition"


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer table with copy-on-write upserts over plain Parquet.

    Overwriting a partition in place loses its unchanged rows if the job fails midway. An upsert therefore writes
    the affected partitions to a new directory, then commits a versioned manifest of the current directories.
    Readers see the previous snapshot until the commit, so an interrupted upsert is safe to retry.
    Once none of the last `keep_versions` versions references a directory, the run that wrote it deletes it.

    `partition_column` must be a date or integer that never changes for a key. It and the keys must be non-null.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    partition_column: str
    keep_versions: int = 12

    def read(self) -> DataFrame:
        """Read the current snapshot. The returned DataFrame stays valid as long as its version is retained."""
        return self._scan(self.current_folders().values())

    def current_folders(self) -> dict[str, str]:
        """Return the current directory for each partition value, relative to the table root."""
        return self._commits().latest({})[1]

    def superseded_folders(self) -> set[str]:
        """Return directories from earlier runs that no retained version references. A retention job may delete them."""
        commit_log = self._commits()
        root = Folder(self.spark, self.path)
        manifests = map(commit_log.read, commit_log.numbers()[-self.keep_versions :])
        referenced = {path for manifest in manifests for path in manifest.values()}
        return {
            path
            for name in root.names("data")
            for path in self._partitions(f"data/{name}").values()
        } - referenced

    def upsert(self, updates_df: DataFrame) -> None:
        """Insert new rows and replace existing rows with matching keys. `updates_df` must have one row per key."""
        version, manifest = self._commits().latest({})
        # The union also rebinds a streaming micro-batch to this table's session, where AQE is enabled.
        empty_df = self._scan([])
        updates_df = empty_df.union(updates_df.select(*empty_df.columns))
        if not manifest:
            self._commit(version + 1, self._write(self._clustered(updates_df)))
            return
        updates_df.persist()
        try:
            key_bytes = self._key_bytes_by_partition(updates_df)
            if key_bytes:
                affected_dirs = [
                    manifest[value] for value in key_bytes if value in manifest
                ]
                merged_df = self._merged(
                    affected_dirs, updates_df, sum(key_bytes.values())
                )
                self._commit(version + 1, manifest | self._write(merged_df))
        finally:
            updates_df.unpersist()

    def _key_bytes_by_partition(self, updates_df: DataFrame) -> dict[str, int]:
        """Estimate the broadcast size of the updated keys, collecting only one row per partition to the driver."""
        key_size = F.octet_length(F.concat_ws("", *self.keys)) + BROADCAST_ROW_OVERHEAD
        return dict(
            updates_df.groupBy(F.col(self.partition_column).cast("string"))
            .agg(F.sum(key_size))
            .collect()
        )

    def _merged(
        self, affected_dirs: Sequence[str], updates_df: DataFrame, key_bytes: int
    ) -> DataFrame:
        """Return the rows of the affected partitions with the updates applied.

        Large partitions with few updates use a broadcast anti join to avoid shuffling existing rows. Otherwise all
        rows are rebalanced, which also compacts small files.
        """
        base_df = self._scan(affected_dirs)
        keys = updates_df.select(*self.keys)
        is_large = base_df.rdd.getNumPartitions() > max(
            len(affected_dirs), self.spark.sparkContext.defaultParallelism
        )
        if is_large and key_bytes <= MAX_BROADCAST_BYTES:
            return base_df.join(
                F.broadcast(keys), keys.columns, "left_anti"
            ).unionByName(self._clustered(updates_df))
        return self._clustered(
            base_df.join(keys, keys.columns, "left_anti").unionByName(updates_df)
        )

    def _clustered(self, df: DataFrame) -> DataFrame:
        return df.hint("rebalance", self.partition_column)

    def _write(self, df: DataFrame) -> dict[str, str]:
        # Partitioning by a copy keeps the original column in the files, so any set of directories can be read together.
        df = df.withColumn(_PARTITION, F.col(self.partition_column))
        write_dir = f"data/{uuid.uuid4().hex}"
        with temporary_defaults(self.spark, PARALLEL_WRITE_SETTINGS):
            df.write.partitionBy(_PARTITION).parquet(f"{self.path}/{write_dir}")
        partition_dirs = self._partitions(write_dir)
        root = Folder(self.spark, self.path)
        for name in (write_dir, *partition_dirs.values()):
            root.claim(name)
        return partition_dirs

    def _partitions(self, write_dir: str) -> dict[str, str]:
        prefix = f"{_PARTITION}="
        names = Folder(self.spark, self.path).names(write_dir)
        return {
            name.removeprefix(prefix): f"{write_dir}/{name}"
            for name in names
            if name.startswith(prefix)
        }

    def _scan(self, partition_dirs: Iterable[str]) -> DataFrame:
        paths = [f"{self.path}/{partition_dir}" for partition_dir in partition_dirs]
        if not paths:
            return create_local_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _commits(self) -> CommitLog:
        return CommitLog(self.spark, f"{self.path}/commits")

    def _commit(self, version: int, manifest: dict[str, str]) -> None:
        commit_log = self._commits()
        expired_version = version - self.keep_versions
        commit_log.add(version, manifest)
        if not {expired_version, expired_version + 1} <= set(commit_log.numbers()):
            return
        root = Folder(self.spark, self.path)
        referenced = set(commit_log.read(expired_version + 1).values())
        for partition_dir in (
            set(commit_log.read(expired_version).values()) - referenced
        ):
            root.reclaim(partition_dir)
            write_dir = partition_dir.rpartition("/")[0]
            if not self._partitions(write_dir):
                root.reclaim(write_dir)
        commit_log.reclaim(expired_version)
