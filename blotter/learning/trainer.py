"""Data-parallel training by periodic weight averaging.

The training rows are shuffled once and stored by round (the `wave` column) and shard (the `share` column). Each round
trains one replica of the network per shard, then averages the replicas. An epoch runs all rounds, so more data means
more averaging steps rather than larger shards. A replica depends only on its shard, the broadcast state and a seed,
not on the number of cores, task assignment or task retries.

The average of n replicas moves the weights only as far as a single replica does. Block momentum (Chen and Huo,
ICASSP 2016) compensates for this, so an epoch makes about as much progress as it would on a single machine.
"""

import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from blotter.learning.aggregation import sum_by_index
from blotter.learning.blocks import (
    READ_SETTINGS,
    WRITE_OPTIONS,
    MonitoredRows,
    iter_blocks,
    pack_blocks,
    unpack_blocks,
)
from blotter.learning.monitoring import epoch_metrics
from blotter.model.descent import descend
from blotter.model.network import MAX_PARAMETERS, Network
from blotter.model.settings import TrainingSettings
from blotter.operators.epochs import to_training_history
from blotter.operators.splitting import TRAIN, VALIDATION
from blotter.session import temporary_defaults, with_settings
from blotter.workspace import new_folder

# Spark never splits a Parquet row group across tasks, so each shard is written as one file with a single row group.
_SINGLE_FILE_WRITE_OPTIONS = {"parquet.block.size": 1 << 30, "maxRecordsPerFile": 0}
# Shuffle files for scores are read only once, and would otherwise accumulate across epochs until the next JVM GC.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class TrainingRounds:
    """Materialized training data: one table per round, with one file for each of `n_shares` shards.

    `packed` holds each table as binary blocks, the format read during training.
    """

    tables: Sequence[DataFrame]
    n_rows: int
    n_shares: int
    packed: Sequence[DataFrame] = ()


@dataclass
class TrainingState:
    """Training progress: the best network, its epoch, and one history row per epoch and monitored split."""

    network: Network
    best_epoch: int = 0
    history: list[Row] = field(default_factory=list)
    lowest_loss: float = math.inf
    highest_area: float = -math.inf
    epochs_without_gain: int = 0

    def record(self, epoch: int, network: Network, metrics: Sequence[Row]) -> None:
        """Record an epoch. Keep its network if it has the lowest validation loss or there are no validation metrics."""
        self.history += metrics
        validation = next(
            (row for row in metrics if row.split_name == VALIDATION), None
        )
        if validation is None:
            self.network, self.best_epoch = network, epoch
            return
        if validation.loss < self.lowest_loss:
            self.network, self.best_epoch, self.lowest_loss = (
                network,
                epoch,
                validation.loss,
            )
        if validation.auc is not None and validation.auc > self.highest_area:
            self.highest_area, self.epochs_without_gain = validation.auc, 0
        else:
            self.epochs_without_gain += 1


def shard_training_data(
    df: DataFrame, key: str, n_rows: int, settings: TrainingSettings, path: str
) -> tuple[DataFrame, TrainingRounds]:
    """Write `df` (a unique `key`, `features`, `label`, `split_name`) to `path`, partitioned by split, round and shard.

    Returns the data as read back, and the rounds for its `n_rows` training rows. Each row belongs to one shard.
    """
    n_rounds = math.ceil(
        n_rows / (settings.batch_size * settings.sync_steps * settings.n_shares)
    )
    n_files = max(n_rounds, 1) * settings.n_shares
    # Hashing the key first makes shard assignment independent of split assignment.
    file_id = F.pmod(F.xxhash64(key, F.lit(settings.seed)), F.lit(n_files)).cast("int")
    shard_cols = {
        "wave": F.floor(file_id / settings.n_shares).cast("int"),
        "share": file_id % settings.n_shares,
    }
    partition_cols = ["split_name", *shard_cols]
    sharded_df = (
        df.withColumns(shard_cols)
        .repartitionById(n_files, file_id)
        .sortWithinPartitions(*partition_cols, key)
    )
    writer = sharded_df.write.mode("overwrite").options(**_SINGLE_FILE_WRITE_OPTIONS)
    writer.option("partitionOverwriteMode", "static").partitionBy(
        *partition_cols
    ).parquet(path)

    stored_df = df.sparkSession.read.schema(sharded_df.schema).parquet(path)
    train_df = stored_df.filter(F.col("split_name") == TRAIN)
    columns = ["features.indices", "features.values", "label", "share"]
    tables = [
        train_df.filter(F.col("wave") == round_id).select(columns)
        for round_id in range(n_rounds)
    ]
    return stored_df.select(*df.columns), TrainingRounds(
        tables, n_rows, settings.n_shares, _pack_rounds(train_df, n_rounds)
    )


def run_epochs(
    initial_network: Network, rounds: TrainingRounds, settings: TrainingSettings
) -> Iterator[Network]:
    """Train starting from `initial_network`, yielding the network after each epoch."""
    state = np.zeros((3, initial_network.values.size), np.float32)
    state[0] = initial_network.values
    avg_weights = state[0].copy()
    steps = 0
    rng = np.random.default_rng(settings.seed)
    momentum = (
        min(settings.sync_momentum, 1 - 1 / rounds.n_shares)
        * initial_network.is_trainable()
    )
    for _ in range(settings.max_epochs):
        for round_id in rng.permutation(len(rounds.tables)):
            state = _train_round(
                state,
                initial_network.sizes,
                rounds.packed[round_id],
                rounds.n_shares,
                settings,
                steps,
            )
            prev_weights = avg_weights
            avg_weights = state[0].copy()
            state[0] += momentum * (avg_weights - prev_weights)
            steps += math.ceil(
                rounds.n_rows
                / (len(rounds.tables) * rounds.n_shares * settings.batch_size)
            )
        if not np.isfinite(state).all():
            raise ArithmeticError(
                "training diverged; lower the learning rate or check the features"
            )
        yield Network(initial_network.sizes, avg_weights.astype(np.float64))


def train(
    initial_network: Network,
    rounds: TrainingRounds,
    settings: TrainingSettings,
    eval_data: DataFrame | MonitoredRows | None = None,
) -> TrainingState:
    """Train with early stopping on validation ROC AUC, and keep the epoch with the lowest validation loss.

    `eval_data` holds the rows to evaluate after each epoch, with `features`, `label` and `split_name`. Without
    validation rows, all epochs are run and the last one is kept.
    """
    epochs = enumerate(run_epochs(initial_network, rounds, settings), 1)
    state = TrainingState(initial_network)
    max_snapshots = MAX_PARAMETERS // initial_network.values.size
    # Early stopping cannot trigger until patience is exhausted, so evaluate all epochs up to then in one pass.
    while snapshots := dict(
        itertools.islice(
            epochs, min(settings.patience - state.epochs_without_gain, max_snapshots)
        )
    ):
        metrics = [] if eval_data is None else evaluate_snapshots(snapshots, eval_data)
        for epoch, network in snapshots.items():
            state.record(
                epoch, network, [row for row in metrics if row.epoch_no == epoch]
            )
    return state


def evaluate_snapshots(
    snapshots: dict[int, Network], eval_data: DataFrame | MonitoredRows
) -> list[Row]:
    """Return history rows with exact metrics for each snapshot and split of `eval_data`, ordered by epoch.

    Data that is evaluated more than once should be stored as `MonitoredRows` first.
    """
    stored = (
        eval_data
        if isinstance(eval_data, MonitoredRows)
        else MonitoredRows.store(eval_data)
    )
    with temporary_defaults(stored.blocks.sparkSession, _SHUFFLE_CLEANUP_CONF):
        history = to_training_history(epoch_metrics(snapshots, stored)).collect()
    return sorted(history, key=lambda row: (row.epoch_no, row.split_name))


def _pack_rounds(train_df: DataFrame, n_rounds: int) -> list[DataFrame]:
    """Write the sharded training rows as blocks, keeping one file per round and shard."""
    spark = train_df.sparkSession
    partition_cols = ["wave", "share"]
    blocks = pack_blocks(train_df, partition_cols, np.float32)
    path = new_folder(spark, "blocks")
    blocks.write.options(**_SINGLE_FILE_WRITE_OPTIONS, **WRITE_OPTIONS).partitionBy(
        *partition_cols
    ).parquet(path)
    stored_df = (
        with_settings(spark, READ_SETTINGS).read.schema(blocks.schema).parquet(path)
    )
    return [stored_df.filter(F.col("wave") == round_id) for round_id in range(n_rounds)]


def _train_round(
    state: np.ndarray,
    layer_sizes: tuple[int, ...],
    round_df: DataFrame,
    n_shards: int,
    settings: TrainingSettings,
    start_step: int,
) -> np.ndarray:
    """Run gradient descent from `state` on every shard and average the results, weighted by shard row count."""
    broadcast_state = round_df.sparkSession.sparkContext.broadcast(state)

    def train_shards(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray]]:
        # A task may read several shard files in sequence, but holds only one shard in memory at a time.
        for shard_id, blocks in itertools.groupby(
            iter_blocks(batches), itemgetter("share")
        ):
            local_state = broadcast_state.value.copy()
            rows, labels = unpack_blocks(
                sorted(blocks, key=itemgetter("position")), layer_sizes[0], np.float32
            )
            rng = np.random.default_rng([settings.seed, start_step, shard_id])
            descend(local_state, layer_sizes, rows, labels, settings, start_step, rng)
            # After weighting and summing, the appended 1 becomes the round's row count.
            yield shard_id, len(rows) * np.append(local_state, np.float32(1))

    try:
        total = sum_by_index(round_df, train_shards, n_shards, np.float32)
    finally:
        broadcast_state.destroy()
    return (total[:-1] / total[-1]).reshape(state.shape) if np.any(total) else state
