"""Pack labelled vectors into binary blocks for efficient repeated reads.

Spark serializes an array column to Python element by element, which costs more than running a small network on it.
A block holds the rows of at most one Arrow batch and is transferred as raw bytes.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.model.vectors import SparseRows, to_padded
from blotter.workspace import new_folder

# Blocks are large and unique, so check the page size after every row and disable dictionary encoding.
WRITE_OPTIONS = {
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}
# The default batch size is thousands of rows, which for blocks would buffer a task's entire input.
READ_SETTINGS = {
    "spark.sql.parquet.columnarReaderBatchSize": "1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1",
}

_BLOCK_SCHEMA = "position long, n_rows long, index_type string, indices binary, values binary, labels binary"
_ROW_GROUP_BYTES = 8 << 20


@dataclass(frozen=True)
class MonitoredRows:
    """Materialized double-precision blocks with a `split_name`, and their total row count."""

    blocks: DataFrame
    n_rows: int

    @classmethod
    def store(cls, df: DataFrame) -> "MonitoredRows":
        """Pack the `features`, `label` and `split_name` columns into blocks and write them to Parquet."""
        blocks = pack_blocks(df, ["split_name"], np.float64)
        path = new_folder(df.sparkSession, "monitored")
        blocks.write.options(**WRITE_OPTIONS).option(
            "parquet.block.size", _ROW_GROUP_BYTES
        ).parquet(path)
        stored_df = df.sparkSession.read.schema(blocks.schema).parquet(path)
        return cls(stored_df, stored_df.agg(F.sum("n_rows")).first()[0] or 0)


def pack_blocks(df: DataFrame, group_cols: Sequence[str], dtype: type) -> DataFrame:
    """Pack `features` and `label` into blocks grouped by `group_cols`. `position` orders the blocks within a task."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for position, batch in enumerate(batches):
            indices, values = to_padded(batch["indices"], batch["values"], dtype)
            labels = batch["label"].to_numpy().astype(np.int8)
            keys = pa.table(batch.select(group_cols)).append_column(
                "row", pa.array(np.arange(len(batch)))
            )
            groups = keys.group_by(group_cols, use_threads=False).aggregate(
                [("row", "list")]
            )
            for key, group_rows in zip(
                groups.select(group_cols).to_pylist(), groups["row_list"]
            ):
                row_indices = group_rows.values.to_numpy()
                arrays = {"indices": indices, "values": values, "labels": labels}
                yield pa.record_batch(
                    {
                        name: pa.array([key[name]], batch[name].type)
                        for name in group_cols
                    }
                    | {
                        "position": [position],
                        "n_rows": [len(row_indices)],
                        "index_type": [indices.dtype.str],
                    }
                    | {
                        name: [array.take(row_indices, axis=0).tobytes()]
                        for name, array in arrays.items()
                    }
                )

    schema = f"{df.select(*group_cols).schema.toDDL()}, {_BLOCK_SCHEMA}"
    return df.select(
        *group_cols, "features.indices", "features.values", "label"
    ).mapInArrow(pack_batches, schema)


def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield a task's input blocks one at a time."""
    for batch in batches:
        for row_index in range(len(batch)):
            yield from batch.slice(row_index, 1).to_pylist()


def unpack_blocks(
    blocks: Sequence[dict], n_features: int, dtype: type
) -> tuple[SparseRows, np.ndarray]:
    """Return the concatenated vectors and labels of blocks that were packed as `dtype`."""

    def read_matrix(block: dict, name: str, element_type: type | str) -> np.ndarray:
        return np.frombuffer(block[name], element_type).reshape(block["n_rows"], -1)

    parts = [
        (
            read_matrix(block, "indices", block["index_type"]),
            read_matrix(block, "values", dtype),
        )
        for block in blocks
    ]
    return SparseRows.stack(parts, n_features), np.frombuffer(
        b"".join(block["labels"] for block in blocks), np.int8
    )
