"""Feature vectors: min-max scaled numeric fields followed by one block of one-hot slots per categorical field.

Vocabularies are kept as DataFrames, so fitting and encoding scale to any cardinality.
"""

import itertools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from blotter.frames import BROADCAST_ROW_OVERHEAD, MAX_BROADCAST_BYTES, create_local_df
from blotter.functions.fields import (
    CATEGORY_FIELDS,
    DATE_FIELDS,
    NUMBER_FIELDS,
    field_value,
)
from blotter.workspace import materialize

VOCABULARY_SCHEMA = (
    "field_name string, category string, n_rows bigint, category_index int"
)
SLOT_SCHEMA = (
    "slot int, field_name string, category string, min_value double, max_value double"
)
# Scaled value of a numeric field that was constant during fitting.
CONSTANT_SCALED = 0.5


@dataclass(frozen=True)
class FeatureState:
    """Fitted state: each numeric field's range, and each categorical field's vocabulary and slot count."""

    ranges: Mapping[str, Sequence[float]]
    block_sizes: Mapping[str, int]
    vocabulary: DataFrame
    vocabulary_bytes: Mapping[str, int]
    n_rows: int

    @property
    def width(self) -> int:
        """The length of the feature vector."""
        return len(self.ranges) + sum(self.block_sizes.values())

    def block(self, field: str) -> range:
        """Return the slot range of a categorical field."""
        sizes = list(self.block_sizes.values())
        start = len(self.ranges) + sum(sizes[: list(self.block_sizes).index(field)])
        return range(start, start + self.block_sizes[field])

    def slots(self) -> DataFrame:
        """Return one `SLOT_SCHEMA` row per slot, with its field, category and scaling range."""
        numeric_slots = [
            {"slot": slot, "field_name": name, "min_value": low, "max_value": high}
            for slot, (name, (low, high)) in enumerate(self.ranges.items())
        ]
        category_slots = self._category_slots().withColumns(
            {"min_value": F.lit(0.0), "max_value": F.lit(1.0)}
        )
        return create_local_df(
            self.vocabulary.sparkSession, numeric_slots, SLOT_SCHEMA
        ).unionByName(category_slots)

    def scaled(self, field: str) -> Column:
        """Min-max scale a numeric field. Values outside the fitted range are not clipped."""
        low, high = self.ranges[field]
        return (
            F.lit(CONSTANT_SCALED)
            if low == high
            else (field_value(field) - low) / (high - low)
        )

    def with_slots(self, df: DataFrame) -> DataFrame:
        """Add `<field>_slot` per categorical field: its one-hot slot, or null if the value has none."""
        slots = self._category_slots()
        for field in self.block_sizes:
            lookup = slots.filter(F.col("field_name") == field)
            lookup = lookup.select(
                F.col("category").alias(field), F.col("slot").alias(f"{field}_slot")
            )
            df = df.join(self._as_join_side(lookup, field), field, "left")
        return df

    def encode(self, df: DataFrame, *, scale: bool = True) -> DataFrame:
        """Add `features`: the row's sparse vector, as a struct with the fields of an MLlib vector."""
        numeric_cols = [
            self.scaled(field) if scale else field_value(field) for field in self.ranges
        ]
        one_hot_slots = [F.col(f"{field}_slot") for field in self.block_sizes]
        indices = [
            F.when(value != 0, slot).otherwise(-1)
            for slot, value in enumerate(numeric_cols)
        ]
        indices += [F.coalesce(slot, F.lit(-1)) for slot in one_hot_slots]
        values = [
            *numeric_cols,
            *[slot.isNotNull().cast("double") for slot in one_hot_slots],
        ]
        vector = F.struct(
            F.lit(0).cast("tinyint").alias("type"),
            F.lit(self.width).alias("size"),
            F.array_remove(F.array(*indices), -1).alias("indices"),
            F.array_remove(F.array(*values), 0.0).alias("values"),
        )
        return self.with_slots(df).select(*df.columns, vector.alias("features"))

    def decode(self, df: DataFrame) -> DataFrame:
        """Add the original fields decoded from scaled `features`. An all-zero block maps to the dropped category."""
        vector, numeric_cols = F.col("features"), {}
        for slot, (field, (low, high)) in enumerate(self.ranges.items()):
            value = low + vector_entry(vector, slot) * (high - low)
            numeric_cols[field] = (
                F.timestamp_seconds(F.rint(value).cast("long"))
                if field in DATE_FIELDS
                else value
            )
        for field in self.block_sizes:
            block = self.block(field)
            index = (
                F.coalesce(one_hot_index(vector, block), F.lit(block.stop))
                - block.start
            )
            lookup = self.vocabulary.filter(F.col("field_name") == field)
            lookup = self._as_join_side(
                lookup.select("category_index", F.col("category").alias(field)), field
            )
            df = df.withColumn("category_index", index).join(
                lookup, "category_index", "left"
            )
        return df.drop("category_index").withColumns(numeric_cols)

    def _as_join_side(self, lookup: DataFrame, field: str) -> DataFrame:
        """Broadcast small vocabularies. Larger ones use a shuffle join, where AQE splits skewed partitions."""
        return (
            F.broadcast(lookup)
            if self.vocabulary_bytes[field] <= MAX_BROADCAST_BYTES
            else lookup
        )

    def _category_slots(self) -> DataFrame:
        index = F.col("category_index")
        slot = F.lit(None).cast("int")
        for field, size in self.block_sizes.items():
            in_block = (F.col("field_name") == field) & (index < size)
            slot = F.when(in_block, index + self.block(field).start).otherwise(slot)
        return self.vocabulary.select(
            slot.alias("slot"), "field_name", "category"
        ).dropna(subset="slot")


def fit_feature_state(
    df: DataFrame,
    *,
    numbers: Sequence[str] = NUMBER_FIELDS,
    categories: Sequence[str] = CATEGORY_FIELDS,
    drop_last: bool = True,
) -> FeatureState:
    """Fit all ranges and vocabularies in one pass over cleaned rows.

    Categories are indexed by descending frequency, with ties broken by code point order. With `drop_last`, the
    last category gets no slot. Serving needs a slot for every category, so that all zeros can mean "unseen".
    """
    ranked = _rank_values(df, numbers, categories)
    chunks = _summarize_chunks(ranked, numbers)
    chunks_by_field = {
        field: [chunk for chunk in chunks if chunk.field_name == field]
        for field in categories
    }
    sizes = {
        field: sum(chunk.n_values for chunk in group)
        for field, group in chunks_by_field.items()
    }

    def get_min_max(name: str) -> tuple[float, float]:
        lows, highs = (
            [chunk[f"{bound}_{name}"] for chunk in chunks] for bound in ("low", "high")
        )
        return min(lows, default=0.0), max(highs, default=0.0)

    return FeatureState(
        ranges={name: get_min_max(name) for name in numbers},
        block_sizes={
            field: max(size - 1, 0) if drop_last else size
            for field, size in sizes.items()
        },
        vocabulary=_index_values(ranked, chunks_by_field),
        vocabulary_bytes={
            field: sum(chunk.n_bytes for chunk in group)
            for field, group in chunks_by_field.items()
        },
        n_rows=sum(chunk.n_rows for chunk in chunks) // max(len(categories), 1),
    )


def vector_entry(vector: Column, slot: int) -> Column:
    """Return the value of a sparse vector at `slot`."""
    position = F.array_position(vector["indices"], slot).cast("int")
    return F.coalesce(F.get(vector["values"], position - 1), F.lit(0.0))


def one_hot_index(vector: Column, block: range) -> Column:
    """Return the active slot of a one-hot block, or null if the block is all zeros."""
    return F.get(
        F.filter(
            vector["indices"], lambda slot: (slot >= block.start) & (slot < block.stop)
        ),
        0,
    )


def summarize_slots(features: DataFrame, state: FeatureState) -> DataFrame:
    """Return each slot's metadata, fitted range and per-label mean, given `features` and `label` columns."""
    label = F.col("label")
    labels = (0, 1)
    n_rows = features.agg(*[F.count_if(label == value) for value in labels]).first()
    entries = features.select(
        label, F.inline(F.arrays_zip("features.indices", "features.values"))
    )
    sums = entries.groupBy(F.col("indices").alias("slot")).agg(
        *[
            F.sum(F.when(label == value, F.col("values"))).alias(f"sum{value}")
            for value in labels
        ]
    )
    means = [
        F.try_divide(F.coalesce(f"sum{value}", F.lit(0.0)), F.lit(n_rows[value])).alias(
            f"mean_label{value}"
        )
        for value in labels
    ]
    slots = state.slots().filter(F.lit(state.n_rows > 0))
    return slots.join(sums, "slot", "left").select(*slots.columns, *means)


def _rank_values(
    df: DataFrame, numbers: Sequence[str], categories: Sequence[str]
) -> DataFrame:
    """Count each category and materialize them in index order, with consecutive ids per partition (`chunk`).

    Uses a distributed sort because a window would put an entire vocabulary into one task.
    """
    pairs = F.array(
        *[
            F.struct(F.lit(field), F.col(field).alias("category"))
            for field in categories
        ]
    )
    # With no categorical fields, `inline_outer` still yields one group, which holds the numeric ranges.
    values = F.inline_outer(
        pairs.cast("array<struct<field_name string, category string>>")
    )
    counts = (
        df.select(values, *[field_value(name).alias(name) for name in numbers])
        .groupBy("field_name", "category")
        .agg(
            F.count("*").alias("n_rows"),
            *[F.min(name).alias(f"low_{name}") for name in numbers],
            *[F.max(name).alias(f"high_{name}") for name in numbers],
        )
    )
    ordered = counts.orderBy("field_name", F.desc("n_rows"), "category")
    position_cols = {
        "chunk": F.spark_partition_id(),
        "row_id": F.monotonically_increasing_id(),
    }
    return materialize(ordered.withColumns(position_cols))


def _summarize_chunks(ranked: DataFrame, numbers: Sequence[str]) -> list[Row]:
    """Collect statistics per field and chunk, sorted by chunk. This is about one row per shuffle partition."""
    chunks = ranked.groupBy("field_name", "chunk").agg(
        F.count("*").alias("n_values"),
        F.min("row_id").alias("first_row_id"),
        F.sum("n_rows").alias("n_rows"),
        F.sum(F.octet_length("category") + BROADCAST_ROW_OVERHEAD).alias("n_bytes"),
        *[F.min(f"low_{name}").alias(f"low_{name}") for name in numbers],
        *[F.max(f"high_{name}").alias(f"high_{name}") for name in numbers],
    )
    return sorted(chunks.collect(), key=lambda summary: summary.chunk)


def _index_values(
    ranked: DataFrame, chunks_by_field: Mapping[str, Sequence[Row]]
) -> DataFrame:
    """Offset each chunk's row ids to form a contiguous, zero-based index per field."""
    offsets = []
    for field, chunks in chunks_by_field.items():
        first_indices = itertools.accumulate(
            (chunk.n_values for chunk in chunks), initial=0
        )
        for chunk, first_index in zip(chunks, first_indices):
            offsets += [
                F.lit(f"{field}/{chunk.chunk}"),
                F.lit(first_index - chunk.first_row_id),
            ]
    offset = F.create_map(*offsets).cast("map<string, bigint>")[
        F.concat_ws("/", "field_name", "chunk")
    ]
    index = (F.col("row_id") + offset).cast("int").alias("category_index")
    return ranked.dropna(subset="field_name").select(
        "field_name", "category", "n_rows", index
    )
