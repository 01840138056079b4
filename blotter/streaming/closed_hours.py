"""Hourly aggregates per crime type that are published once and never updated.

A prediction is timely if its event time is within a tolerance of its arrival time. Once a message has arrived at
time T, no later timely prediction can fall into an hour that ended before T minus the tolerance, so that hour is
closed. Topic partitions can lag behind one another, so hours stay open for an additional `lag_seconds`.

Open hours are kept in Spark's state store and closed by a watermark on arrival time. Spark silently drops rows behind
the watermark, so only heartbeat rows carry that timestamp: every prediction is either counted or recorded as excluded.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from blotter.functions.severity import p_part1
from blotter.functions.times import HOUR, floor_time, seconds_between
from blotter.operators.predictions import read_predictions
from blotter.sources.batch_table import BatchTable
from blotter.sources.files import Folder
from blotter.sources.tables import MESSAGE_SCHEMA
from blotter.streaming.runner import PROCESSING_TIME_TRIGGER, Trigger, start_stream

LAG_SECONDS = 600
UNTIMELY, HOUR_CLOSED = "untimely", "hour_closed"

_TOTALS_SCHEMA = "hour bigint, crime_type string, n_predictions bigint, total double"
_STATE_SCHEMA = (
    "crime_type array<string>, n_predictions array<bigint>, total array<double>"
)
# Row kinds in a micro-batch: final totals of an hour, a marker for an hour that rejected late rows, and input rows.
_CLOSED = "closed"
_REFUSED = "refused"
_PREDICTION = "prediction"
# Hours published while the stream is stopped use batch ids that the stream never reaches.
_FIRST_FINAL_BATCH = 1 << 40


def closed_hour_table(spark: SparkSession, folder: str) -> BatchTable:
    """Return the table of published hourly aggregates."""
    schema = "crime_type string, hour_start timestamp, n_predictions bigint, mean_p_part1 double"
    return BatchTable(spark, f"{folder}/closed_hours", schema)


def excluded_prediction_table(spark: SparkSession, folder: str) -> BatchTable:
    """Return the table of excluded predictions. `reason` is `untimely`, or `hour_closed` for rows read too late."""
    return BatchTable(
        spark,
        f"{folder}/uncounted",
        f"{MESSAGE_SCHEMA}, event_time timestamp, reason string",
    )


def start_closing_hours(
    messages: DataFrame,
    folder: str,
    trigger: Trigger = PROCESSING_TIME_TRIGGER,
    tolerance_seconds: int = HOUR,
    lag_seconds: int = LAG_SECONDS,
) -> StreamingQuery:
    """Aggregate prediction messages by hour, append each hour as it closes, and record excluded predictions."""
    spark = messages.sparkSession
    hour = F.unix_seconds(floor_time(F.col("event_time"), HOUR))
    is_timely = (
        F.abs(seconds_between(F.col("event_time"), F.col("enqueued_at")))
        <= tolerance_seconds
    )
    predictions = read_predictions(messages).withColumns(
        {"hour": hour, "is_timely": is_timely.eqNullSafe(True)}
    )
    update_state = partial(
        _update_hour_state, published_until=_published_until(spark, folder)
    )
    hourly_totals = (
        predictions.select(
            "hour",
            "crime_type",
            "is_timely",
            "enqueued_at",
            p_part1(F.col("severity")).alias("p"),
        )
        .mapInArrow(_preaggregate_batches, f"{_TOTALS_SCHEMA}, clock timestamp")
        .withWatermark("clock", f"{tolerance_seconds + lag_seconds} seconds")
        .where(F.col("clock").isNull())
        .groupBy("hour")
        .applyInPandasWithState(
            update_state,
            f"kind string, {_TOTALS_SCHEMA}",
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )

    def write_excluded(batch_df: DataFrame, batch_id: int) -> None:
        rejected_hours = batch_df.where(F.col("kind") == _REFUSED).select(
            "hour", F.lit(HOUR_CLOSED).alias("reason")
        )
        joined_df = batch_df.where(F.col("kind") == _PREDICTION).join(
            F.broadcast(rejected_hours), "hour", "left"
        )
        reason = F.when(F.col("is_timely"), F.col("reason")).otherwise(UNTIMELY)
        excluded_prediction_table(spark, folder).append(
            joined_df.withColumn("reason", reason).dropna(subset="reason"), batch_id
        )

    def write_closed_hours(batch_df: DataFrame, batch_id: int) -> None:
        closed_hour_table(spark, folder).append(
            batch_df.where(F.col("kind") == _CLOSED).withColumns(
                _hourly_output_columns()
            ),
            batch_id,
        )

    stream = hourly_totals.unionByName(
        predictions.withColumn("kind", F.lit(_PREDICTION)), allowMissingColumns=True
    )
    return start_stream(
        stream, [write_closed_hours, write_excluded], _checkpoint_path(folder), trigger
    )


def close_open_hours(spark: SparkSession, folder: str) -> None:
    """Publish the hours still open in the state store. Call at the end of the input, with the stream stopped."""
    if not any(
        map(str.isdigit, Folder(spark, _checkpoint_path(folder)).names("commits"))
    ):
        return
    published_until = _published_until(spark, folder)
    state = (
        spark.read.format("statestore")
        .load(_checkpoint_path(folder))
        .select("key.hour", "value.groupState.*")
    )
    totals = state.select(
        "hour", F.inline(F.arrays_zip("crime_type", "n_predictions", "total"))
    )
    open_hours = totals.where(F.col("hour") >= published_until).withColumns(
        _hourly_output_columns()
    )
    closed_hour_table(spark, folder).append(
        open_hours, _FIRST_FINAL_BATCH + published_until // HOUR
    )


def _checkpoint_path(folder: str) -> str:
    return f"{folder}/checkpoint/stream"


def _hourly_output_columns() -> dict[str, Column]:
    return {
        "hour_start": F.timestamp_seconds("hour"),
        "mean_p_part1": F.col("total") / F.col("n_predictions"),
    }


def _published_until(spark: SparkSession, folder: str) -> int:
    """Return the end of the last published hour. After `close_open_hours`, this is ahead of the watermark."""
    return (
        closed_hour_table(spark, folder)
        .read()
        .agg(F.max(F.unix_seconds("hour_start")) + HOUR)
        .first()[0]
        or 0
    )


def _preaggregate_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate timely rows to avoid skew from busy hours, and add a heartbeat row with the latest arrival time."""
    for batch in batches:
        groups = pa.table(batch.filter(batch["is_timely"])).group_by(
            ["hour", "crime_type"], use_threads=False
        )
        aggregates = groups.aggregate([("p", "count"), ("p", "sum")])
        totals = aggregates.rename_columns(
            {"p_count": "n_predictions", "p_sum": "total"}
        )
        heartbeat = pa.table(
            {"clock": pa.repeat(pc.max(batch["enqueued_at"]), 1).drop_null()}
        )
        yield from pa.concat_tables(
            [totals, heartbeat], promote_options="default"
        ).combine_chunks().to_batches()


def _update_hour_state(
    key: tuple[int],
    parts: Iterator[pd.DataFrame],
    state: GroupState,
    published_until: int,
) -> Iterator[pd.DataFrame]:
    """Merge partial totals into an open hour's state. For a closed hour, flush the state and flag any late input."""
    hour = int(key[0])
    columns = ["kind", "hour", "crime_type", "n_predictions", "total"]
    end_ms = (hour + HOUR) * 1000
    crime_types, *aggregates = state.getOption or ([], [], [])
    if hour < published_until or end_ms <= state.getCurrentWatermarkMs():
        state.remove()
        if crime_types and hour >= published_until:
            yield pd.DataFrame(
                [(_CLOSED, hour, *row) for row in zip(crime_types, *aggregates)],
                columns=columns,
            )
        if not state.hasTimedOut:
            yield pd.DataFrame([(_REFUSED, hour, None, 0, 0.0)], columns=columns)
        return

    counts, totals = (Counter(dict(zip(crime_types, values))) for values in aggregates)
    for part in parts:
        for crime_type, n_predictions, total in zip(
            part["crime_type"], part["n_predictions"], part["total"]
        ):
            counts[crime_type] += n_predictions
            totals[crime_type] += total
    state.update((list(counts), list(counts.values()), list(totals.values())))
    # A timeout fires only once the watermark exceeds its timestamp.
    state.setTimeoutTimestamp(end_ms - 1)
