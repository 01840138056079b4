"""An append-only Parquet table with idempotent batch writes."""

import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter.frames import create_local_df
from blotter.session import PARALLEL_WRITE_SETTINGS, temporary_defaults
from blotter.sources.files import CommitLog, Folder

TARGET_FILE_BYTES = 128 << 20

_BATCH = "batch_id"


@dataclass(frozen=True)
class BatchTable:
    """A table partitioned by batch ID, so a batch retried after a crash overwrites its own output.

    Compaction n merges a partition's batches into batch -n, then commits the highest merged ID as a high-water mark.

    Disable `rebalance` if `partition_column` has low enough cardinality for every task to write to every partition.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_column: str | None = None
    rebalance: bool = True

    @property
    def columns(self) -> list[str]:
        """The table's column names."""
        return StructType.fromDDL(self.schema).names

    def append(self, df: DataFrame, batch_id: int = 0) -> None:
        """Write the table's columns from `df` as a batch, skipping partitions where that batch is already compacted."""
        df = df.select(*self.columns)
        if compaction_state := self._compacted():
            df = df.filter(
                self._per_partition(compaction_state, "through", -1) < batch_id
            )
        if self.partition_column and self.rebalance:
            # Rebalancing writes one file per small partition and splits skewed partitions across tasks.
            df = df.hint("rebalance", self.partition_column)
        self._write(df, batch_id)

    def read(self) -> DataFrame:
        """Read all rows."""
        return self.read_with_files().select(*self.columns)

    def read_with_files(self) -> DataFrame:
        """Read all rows with their source file metadata: `file_path`, `file_size` and `is_compacted`."""
        return self._scan([self.path] if self._folder().exists() else [])

    def read_partitions(self, values: Iterable[object]) -> DataFrame:
        """Read the rows for the given partition values without listing other partition directories."""
        return self._scan_partitions(values).select(*self.columns)

    def partition_values(self) -> list[str]:
        """List the existing partition values as strings."""
        prefix = f"{self.partition_column}="
        return [
            name.removeprefix(prefix)
            for name in self._folder().names()
            if name.startswith(prefix)
        ]

    def compact(
        self, values: Iterable[str], target_file_bytes: int = TARGET_FILE_BYTES
    ) -> list[str]:
        """Compact the given partitions into files of roughly the target size. Concurrent appends are safe.

        Readers see the old files until the commit, so an interrupted compaction is safe to retry. Superseded
        directories written by this run are deleted. The rest are no longer read, and their paths are returned.
        """
        version, compaction_state = self._compactions().latest({})
        batch_ids_by_partition = {value: self._batch_ids(value) for value in values}
        latest_batch_ids = {
            value: max(ids, default=-1) for value, ids in batch_ids_by_partition.items()
        }
        pending = {
            value: {"through": batch_id, "into": -version - 1}
            for value, batch_id in latest_batch_ids.items()
            if batch_id > compaction_state.get(value, {"through": -1})["through"]
        }
        if pending:
            df = self._scan_partitions(pending).filter(
                F.col(_BATCH) <= self._per_partition(pending, "through", -1)
            )
            self._write(self._in_files_of(df, target_file_bytes), -version - 1)
            compaction_state |= pending
            self._compactions().add(version + 1, compaction_state)

        folder = self._folder()
        superseded_dirs = [
            f"{self.partition_column}={value}/{_BATCH}={batch_id}"
            for value in batch_ids_by_partition.keys() & compaction_state.keys()
            for batch_id in batch_ids_by_partition[value]
            if compaction_state[value]["into"]
            < batch_id
            <= compaction_state[value]["through"]
        ]
        return sorted(
            f"{self.path}/{name}"
            for name in superseded_dirs
            if not folder.reclaim(name)
        )

    def _in_files_of(self, df: DataFrame, target_bytes: int) -> DataFrame:
        """Repartition into one task per output file, estimating each partition's file count from its current size."""
        files_df = df.select(
            self._value().alias("value"), "file_path", "file_size"
        ).distinct()
        partition_sizes = files_df.groupBy("value").agg(F.sum("file_size")).collect()
        file_counts = {
            value: {"n_files": math.ceil(size / target_bytes)}
            for value, size in partition_sizes
        }
        bucket = F.pmod(
            F.xxhash64(*self.columns), self._per_partition(file_counts, "n_files", 1)
        )
        n_tasks = sum(entry["n_files"] for entry in file_counts.values())
        return df.select(*self.columns).repartition(
            max(n_tasks, 1), self.partition_column, bucket
        )

    def _write(self, df: DataFrame, batch_id: int) -> None:
        partition_columns = [_BATCH]
        observation = Observation()
        if self.partition_column:
            partition_columns = [self.partition_column, _BATCH]
            df = df.observe(observation, F.collect_set(self._value()).alias("values"))
        writer = df.withColumn(_BATCH, F.lit(batch_id)).write.partitionBy(
            *partition_columns
        )
        with temporary_defaults(df.sparkSession, PARALLEL_WRITE_SETTINGS):
            writer.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            ).parquet(self.path)
        if self.partition_column:
            folder = self._folder()
            for value in observation.get.get("values", []):
                folder.claim(f"{self.partition_column}={value}/{_BATCH}={batch_id}")

    def _scan_partitions(self, values: Iterable[object]) -> DataFrame:
        folder = self._folder()
        partition_dirs = [f"{self.partition_column}={value}" for value in values]
        return self._scan(
            [f"{self.path}/{name}" for name in partition_dirs if folder.exists(name)]
        )

    def _scan(self, paths: list[str]) -> DataFrame:
        batch_id = F.col(_BATCH)
        compaction_state = self._compacted()
        schema = f"{self.schema}, {_BATCH} bigint"
        if paths:
            raw_df = (
                self.spark.read.schema(schema)
                .option("basePath", self.path)
                .parquet(*paths)
            )
            df = raw_df.select(
                *self.columns, batch_id, "_metadata.file_path", "_metadata.file_size"
            )
        else:
            df = create_local_df(
                self.spark, [], f"{schema}, file_path string, file_size bigint"
            )
        is_latest_compaction = batch_id == self._per_partition(
            compaction_state, "into", 0
        )
        is_uncompacted = batch_id > self._per_partition(compaction_state, "through", -1)
        return df.filter(is_latest_compaction | is_uncompacted).withColumn(
            "is_compacted", batch_id < 0
        )

    def _per_partition(
        self, entries: Mapping[str, Mapping[str, int]], field: str, default: int
    ) -> Column:
        """Look up `field` in `entries` by each row's partition value, falling back to `default`."""
        if not entries:
            return F.lit(default)
        pairs = ",".join(f"{value}:{entry[field]}" for value, entry in entries.items())
        return F.coalesce(
            F.str_to_map(F.lit(pairs))[self._value()].cast("long"), F.lit(default)
        )

    def _value(self) -> Column:
        return F.col(self.partition_column).cast("string")

    def _batch_ids(self, partition_value: str) -> list[int]:
        names = self._folder().names(f"{self.partition_column}={partition_value}")
        return [
            int(name.removeprefix(f"{_BATCH}="))
            for name in names
            if name.startswith(_BATCH)
        ]

    def _compacted(self) -> dict[str, dict[str, int]]:
        return self._compactions().latest({})[1] if self.partition_column else {}

    def _compactions(self) -> CommitLog:
        return CommitLog(self.spark, f"{self.path}/_compactions")

    def _folder(self) -> Folder:
        return Folder(self.spark, self.path)
