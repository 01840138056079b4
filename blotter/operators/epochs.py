"""Training history, early stopping and checkpoint selection from per-epoch metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.model.settings import PATIENCE
from blotter.operators.splitting import TRAIN

# Round metrics before comparing them, so floating-point error from distributed summation order cannot break a tie.
COMPARED_DECIMALS = 9


def to_training_history(metrics: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Format metrics per epoch and split as a training history. Only the training loss is class-weighted."""
    loss = F.when(F.col("split_name") == TRAIN, F.col("weighted_log_loss")).otherwise(
        F.col("log_loss")
    )
    return metrics.select(
        *by,
        "epoch_no",
        "split_name",
        "n_rows",
        loss.alias("loss"),
        "accuracy",
        "precision",
        "recall",
        F.col("roc_auc").alias("auc"),
    )


def find_early_stopping_epochs(
    epochs: DataFrame, patience: int = PATIENCE
) -> DataFrame:
    """Find each run's first epoch where `roc_auc` has not improved for `patience` epochs, or else its last epoch."""
    run_window = Window.partitionBy("run_id").orderBy("epoch_no")
    preceding_window = run_window.rowsBetween(Window.unboundedPreceding, -1)
    auc = F.round("roc_auc", COMPARED_DECIMALS)
    is_improvement = F.col("gains")
    position = F.col("position")
    best_position = F.coalesce(
        F.max(F.when(is_improvement, position)).over(run_window), F.lit(0)
    )
    flagged_epochs = (
        epochs.withColumn("position", F.row_number().over(run_window))
        .withColumn(
            "gains",
            F.coalesce(auc > F.max(auc).over(preceding_window), auc.isNotNull()),
        )
        .withColumn("stops", position - best_position >= patience)
        .withColumn(
            "reached", ~F.coalesce(F.max("stops").over(preceding_window), F.lit(False))
        )
    )
    improved_epoch = F.when(is_improvement, F.col("epoch_no"))
    return (
        flagged_epochs.filter("reached")
        .groupBy("run_id")
        .agg(
            F.max("epoch_no").alias("stop_epoch"),
            F.max("stops").alias("stopped_early"),
            F.max(improved_epoch).alias("best_epoch"),
            F.max_by("roc_auc", improved_epoch).alias("best_auc"),
        )
    )


def find_best_checkpoints(epochs: DataFrame) -> DataFrame:
    """Return each run's earliest epoch with the lowest `log_loss`, along with its last epoch."""
    sort_key = F.struct(F.round("log_loss", COMPARED_DECIMALS), "epoch_no")
    return epochs.groupBy("run_id").agg(
        F.count("*").cast("int").alias("n_epochs"),
        F.min_by("epoch_no", sort_key).alias("best_epoch"),
        F.min_by("log_loss", sort_key).alias("best_loss"),
        F.max("epoch_no").alias("last_epoch"),
        F.max_by("log_loss", "epoch_no").alias("last_loss"),
    )
