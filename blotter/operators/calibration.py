"""Per-run probability calibration: reliability bins and Platt scaling."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.frames import BROADCAST_ROW_OVERHEAD, MAX_BROADCAST_BYTES, join_skewed
from blotter.functions.severity import clip_score
from blotter.model.newton import TaylorExpansion, logistic_expansion, minimize
from blotter.workspace import materialize

_FIT_SCHEMA = """
    run_id string, n_rows bigint, slope double, intercept double, loss_before double, loss_after double,
    step double"""
# Histogram resolution near logit 0. Bins widen in the tails, where the loss is nearly linear.
_BINS_PER_UNIT = 512
_TOLERANCE = 1e-5
_MAX_PASSES = 30


def reliability_bins(scores: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compute the mean score and observed rate of label 1 per run and score bin. They match for calibrated scores."""
    bin_no = F.least(F.floor(n_bins * F.col("score")), F.lit(n_bins - 1)).cast("int")
    bins = scores.groupBy("run_id", bin_no.alias("bin_no")).agg(
        F.count("*").alias("n_rows"),
        F.avg("score").alias("mean_score"),
        F.avg("label").alias("label1_share"),
    )
    return bins.withColumn(
        "run_share",
        F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy("run_id")),
    )


def fit_recalibration(scores: DataFrame) -> DataFrame:
    """Fit a slope and intercept on each run's score logits by minimizing total log loss.

    An L2 penalty of half the squared distance from slope 1 and intercept 0 ensures a unique minimum. Each pass
    aggregates every run into a bounded-size histogram and fits it in a single task. The histogram includes the
    exact gradient over all rows, so the fit converges to the exact minimum, usually in two passes.
    """
    probability = clip_score(F.col("score"))
    logits = scores.select(
        "run_id", "label", F.log(probability / (1 - probability)).alias("logit")
    )
    logits_with_params = logits.withColumns(
        {"slope": F.lit(1.0), "intercept": F.lit(0.0)}
    )
    for _ in range(_MAX_PASSES):
        fits = materialize(
            _build_logit_histogram(logits_with_params)
            .groupBy("run_id")
            .applyInPandas(_refit, _FIT_SCHEMA)
        )
        size_expr = F.sum(F.octet_length("run_id") + BROADCAST_ROW_OVERHEAD)
        n_unconverged, n_bytes = fits.agg(
            F.count_if(F.col("step") > _TOLERANCE), size_expr
        ).first()
        if not n_unconverged:
            return fits.drop("step")
        params = fits.select("run_id", "slope", "intercept")
        logits_with_params = join_skewed(
            logits,
            F.broadcast(params) if n_bytes <= MAX_BROADCAST_BYTES else params,
            "run_id",
        )
    raise ArithmeticError(f"recalibration did not settle in {_MAX_PASSES} passes")


def _build_logit_histogram(df: DataFrame) -> DataFrame:
    logit, label = F.col("logit"), F.col("label")
    calibrated_logit = F.col("slope") * logit + F.col("intercept")
    residual = 1 / (1 + F.exp(-calibrated_logit)) - label

    def log_loss(z: Column) -> Column:
        return F.greatest(z, F.lit(0.0)) - label * z + F.log1p(F.exp(-F.abs(z)))

    bin_no = F.floor(F.asinh(calibrated_logit) * _BINS_PER_UNIT).alias("bin_no")
    return df.groupBy("run_id", "slope", "intercept", "label", bin_no).agg(
        F.count("*").alias("n_rows"),
        F.avg(logit).alias("logit"),
        F.sum(residual * logit).alias("slope_gradient"),
        F.sum(residual).alias("intercept_gradient"),
        F.sum(log_loss(logit)).alias("loss_before"),
        F.sum(log_loss(calibrated_logit)).alias("loss"),
    )


def _refit(bins: pd.DataFrame) -> pd.DataFrame:
    initial_params = bins[["slope", "intercept"]].to_numpy()[0]
    gradient = bins[["slope_gradient", "intercept_gradient"]].to_numpy().sum(axis=0)
    design = np.column_stack([bins["logit"], np.ones(len(bins))])
    labels = bins["label"].to_numpy()
    counts = bins["n_rows"].to_numpy()
    binning_error = (
        gradient - logistic_expansion(initial_params, design, labels, counts).gradient
    )

    def objective(params: np.ndarray) -> TaylorExpansion:
        binned = logistic_expansion(params, design, labels, counts)
        offset = params - (1.0, 0.0)
        return TaylorExpansion(
            binned.value
            + binning_error @ (params - initial_params)
            + offset @ offset / 2,
            binned.gradient + binning_error + offset,
            binned.hessian + np.eye(2),
        )

    fitted_params = minimize(objective, initial_params)
    n_rows = counts.sum()
    loss_before = bins["loss_before"].sum()
    loss_after = min(
        bins["loss"].sum() + gradient @ (fitted_params - initial_params), loss_before
    )
    step = np.max(np.abs(fitted_params - initial_params) / (1 + np.abs(fitted_params)))
    return pd.DataFrame(
        [
            (
                bins["run_id"][0],
                n_rows,
                *fitted_params,
                loss_before / n_rows,
                loss_after / n_rows,
                step,
            )
        ]
    )
