"""Compute metrics and curves, and select thresholds and epochs, from previously logged labels and scores."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.model.settings import PATIENCE
from blotter.operators import calibration, comparison, curves, epochs, metrics
from blotter.operators.splitting import VALIDATION
from blotter.plans.inputs import epoch_scores, holdout_scores
from blotter.sources.run_log import RunLog
from blotter.sources.tables import read_table
from blotter.workspace import materialize, new_folder

RANKED_METRICS = ("accuracy", "precision", "recall", "roc_auc")

_RUN = ("run_id",)
_EPOCH = ("run_id", "epoch_no")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by true and predicted class for each run."""
    return metrics.confusion_matrix(_holdout_decision_metrics(spark, data_dir), _RUN)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's per-class precision, recall, F1 and support, plus accuracy and macro and weighted averages."""
    return metrics.class_report(_holdout_decision_metrics(spark, data_dir), _RUN)


def headline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's accuracy, precision and recall at the default threshold."""
    return _holdout_decision_metrics(spark, data_dir).select(
        "run_id", "n_rows", "accuracy", "precision", "recall"
    )


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's cross-entropy loss, with and without the training class weights."""
    return _holdout_decision_metrics(spark, data_dir).select(
        "run_id", "n_rows", "log_loss", "weighted_log_loss"
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact ROC AUC."""
    metrics_df = metrics.exact_metrics(holdout_scores(spark, data_dir), _RUN)
    return metrics_df.select("run_id", "n_positive", "n_negative", "roc_auc")


def binned_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each run's ROC AUC using 200 fixed thresholds, and report an error bound."""
    metrics_df = metrics.binned_metrics(holdout_scores(spark, data_dir), _RUN)
    return metrics_df.select(
        "run_id", "n_rows", F.col("roc_auc").alias("binned_auc"), "max_error"
    )


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact average precision."""
    return curves.compute_curve_areas(
        _holdout_operating_points(spark, data_dir), _RUN
    ).drop("roc_auc")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's ROC curve, dropping redundant intermediate points."""
    return curves.roc_curve(_holdout_operating_points(spark, data_dir), _RUN)


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's precision-recall curve."""
    return curves.precision_recall_curve(
        _holdout_operating_points(spark, data_dir), _RUN
    )


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximizes each run's F1, and include F1 at the default threshold for comparison."""
    return curves.find_best_f1_threshold(
        _holdout_operating_points(spark, data_dir), _RUN
    )


def log_evaluation_runs(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Log each run's metrics, classification report and confusion matrix, then rank the logged runs per metric."""
    metrics_df = materialize(
        metrics.exact_metrics(holdout_scores(spark, data_dir), _RUN)
    )
    run_log = RunLog(spark, f"{output or new_folder(spark, 'evaluation')}/runs")
    run_log.log(
        metrics=metrics.unpivot_metrics(metrics_df, _RUN, RANKED_METRICS),
        class_report=metrics.class_report(metrics_df, _RUN),
        confusion_matrix=metrics.confusion_matrix(metrics_df, _RUN),
    )
    value = F.col("metric_value")
    rank_window = Window.partitionBy("metric_name").orderBy(
        F.round(value, epochs.COMPARED_DECIMALS).desc()
    )
    return run_log.read("metrics").withColumn(
        "run_rank", F.when(value.isNotNull(), F.rank().over(rank_window))
    )


def metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's error rates and ROC AUC by area, offence type and victim sex."""
    return comparison.segment_metrics(
        holdout_scores(spark, data_dir), read_table(spark, data_dir, "incidents")
    )


def score_calibration(
    spark: SparkSession, data_dir: str, *, n_bins: int = 10
) -> DataFrame:
    """Compare the mean score with the observed rate of label 1 for each run and score bin."""
    return calibration.reliability_bins(holdout_scores(spark, data_dir), n_bins)


def recalibrate_run_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a calibration slope and intercept to correct each run's bias and overconfidence."""
    return calibration.fit_recalibration(holdout_scores(spark, data_dir))


def training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute loss, accuracy, precision, recall and ROC AUC per training run, epoch and split."""
    split_metrics_df = metrics.binned_metrics(
        epoch_scores(spark, data_dir), [*_EPOCH, "split_name"]
    )
    return epochs.to_training_history(split_metrics_df, _RUN)


def early_stopping_epoch(
    spark: SparkSession, data_dir: str, *, patience: int = PATIENCE
) -> DataFrame:
    """Find the epoch at which each training run would have ended with early stopping on validation ROC AUC."""
    return epochs.find_early_stopping_epochs(
        metrics.binned_metrics(_validation_scores(spark, data_dir), _EPOCH), patience
    )


def best_checkpoint_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each training run's epoch with the lowest validation loss, and include its last epoch for comparison."""
    return epochs.find_best_checkpoints(
        metrics.decision_metrics(_validation_scores(spark, data_dir), _EPOCH)
    )


def _holdout_decision_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.decision_metrics(holdout_scores(spark, data_dir), _RUN)


def _holdout_operating_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.compute_operating_points(holdout_scores(spark, data_dir), _RUN)


def _validation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return epoch_scores(spark, data_dir).filter(F.col("split_name") == VALIDATION)
