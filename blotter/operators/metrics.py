"""Classification metrics for groups of rows with a `label` and a `score`. Label 1 is the positive class."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.frames import stack_rows
from blotter.functions.severity import LABEL1_WEIGHT, clip_score, predicted_label
from blotter.operators.curves import SEGMENT, count_labels_by_score

# Number of evenly spaced thresholds that training dashboards use to approximate ROC AUC.
MONITOR_THRESHOLDS = 200

_ADDITIVE_METRICS = ("tn", "fp", "fn", "tp", "label0_loss", "label1_loss")


def filter_valid_scores(score_log: DataFrame) -> DataFrame:
    """Keep rows with a binary `true_label` and a score in [0, 1], and rename `true_label` to `label`."""
    is_valid = F.col("true_label").isin(0, 1) & F.col("score").between(0.0, 1.0)
    return score_log.filter(is_valid).withColumnRenamed("true_label", "label")


def decision_metrics(
    scores: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute confusion counts, accuracy, precision, recall, log loss and any `extra_aggs` per group."""
    label = F.col("label")
    return _with_rates(
        scores.groupBy(*by).agg(*_additive_metric_aggs(label, 1 - label), *extra_aggs)
    )


def exact_metrics(
    scores: DataFrame, by: Sequence[str], fields: Sequence[str] = ()
) -> DataFrame:
    """Compute the decision metrics and the exact `roc_auc`, which is null unless a group has both labels.

    If `fields` is given, each group has one row per field (`segment_name`) and value (`segment_value`).

    AUC is the fraction of positive-negative pairs that are concordant (the positive scores higher). These are counted
    within each score band and then across bands, which avoids a pairwise join and sorting a group in a single task.
    """
    group_keys = [*by, *SEGMENT] if fields else by
    pos, neg = F.col("pos"), F.col("neg")
    band_window = Window.partitionBy(*group_keys, "band").orderBy(F.desc("score"))
    # Summed over a band, the margin is concordant minus discordant pairs. Ties cancel, pre-aggregated or not.
    margin = neg.cast("double") * F.sum(pos).over(band_window) - pos.cast(
        "double"
    ) * F.sum(neg).over(band_window)
    counts = count_labels_by_score(scores, by, fields).withColumn("margin", margin)
    bands = counts.groupBy(*group_keys, "band").agg(
        *_additive_metric_aggs(pos, neg), *_sums("pos", "neg", "margin")
    )
    return metrics_from_bands(
        bands.withColumn("inner_wins", (_tied_pairs() + F.col("margin")) / 2),
        group_keys,
    )


def metrics_from_bands(bands: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute `exact_metrics` from the additive metrics, `pos`, `neg` and `inner_wins` per group and score `band`."""
    totals = (
        _with_concordant_pairs(bands, by, "band", F.col("inner_wins"))
        .groupBy(*by)
        .agg(*_sums(*_ADDITIVE_METRICS, "wins"))
    )
    return (
        _with_rates(totals).withColumn("roc_auc", _pair_fraction("wins")).drop("wins")
    )


def binned_metrics(
    scores: DataFrame, by: Sequence[str], n_thresholds: int = MONITOR_THRESHOLDS
) -> DataFrame:
    """Compute the decision metrics and a single-pass `roc_auc` on fixed thresholds, accurate to within `max_error`."""
    label = F.col("label")
    bin_no = F.greatest(F.ceil((n_thresholds - 1) * F.col("score")), F.lit(1)).alias(
        "bin_no"
    )
    bins = scores.groupBy(*by, bin_no).agg(
        *_additive_metric_aggs(label, 1 - label),
        F.sum(label).alias("pos"),
        F.sum(1 - label).alias("neg")
    )
    totals = (
        _with_concordant_pairs(bins, by, "bin_no", _tied_pairs() / 2)
        .groupBy(*by)
        .agg(
            *_sums(*_ADDITIVE_METRICS, "wins"), F.sum(_tied_pairs() / 2).alias("doubt")
        )
    )
    auc_columns = {
        "roc_auc": _pair_fraction("wins"),
        "max_error": _pair_fraction("doubt"),
    }
    return _with_rates(totals).withColumns(auc_columns).drop("wins", "doubt")


def confusion_matrix(metrics: DataFrame, by: Sequence[str]) -> DataFrame:
    """Unpivot each group's confusion counts into four rows, including zero counts."""
    cells = [
        {
            "true_label": F.lit(true_label),
            "predicted": F.lit(predicted),
            "n_rows": F.col(count_col),
        }
        for count_col, true_label, predicted in (
            ("tn", 0, 0),
            ("fp", 0, 1),
            ("fn", 1, 0),
            ("tp", 1, 1),
        )
    ]
    return metrics.select(*by, stack_rows(cells))


def class_report(metrics: DataFrame, by: Sequence[str]) -> DataFrame:
    """Report each group's per-class precision, recall and F1, its accuracy, and the macro and weighted averages."""
    tn, fp, fn, tp, n_rows = (
        F.col(name) for name in ("tn", "fp", "fn", "tp", "n_rows")
    )

    def compute_class_metrics(
        true_pos: Column, false_pos: Column, false_neg: Column
    ) -> dict[str, Column]:
        return {
            "precision": _safe_divide(true_pos, true_pos + false_pos),
            "recall": _safe_divide(true_pos, true_pos + false_neg),
            "f1": _safe_divide(2 * true_pos, 2 * true_pos + false_pos + false_neg),
        }

    class0 = compute_class_metrics(tn, fn, fp)
    class1 = compute_class_metrics(tp, fp, fn)
    support0 = tn + fp
    support1 = tp + fn
    macro = {name: (class0[name] + class1[name]) / 2 for name in class0}
    weighted = {
        name: _safe_divide(class0[name] * support0 + class1[name] * support1, n_rows)
        for name in class0
    }
    rows = [
        {"row_name": F.lit("0"), **class0, "support": support0},
        {"row_name": F.lit("1"), **class1, "support": support1},
        {
            "row_name": F.lit("accuracy"),
            **dict.fromkeys(class0, F.col("accuracy")),
            "support": n_rows,
        },
        {"row_name": F.lit("macro avg"), **macro, "support": n_rows},
        {"row_name": F.lit("weighted avg"), **weighted, "support": n_rows},
    ]
    return metrics.select(*by, stack_rows(rows))


def unpivot_metrics(
    metrics: DataFrame, by: Sequence[str], names: Sequence[str]
) -> DataFrame:
    """Unpivot the named metrics of each group into rows of `metric_name` and `metric_value`."""
    rows = [
        {"metric_name": F.lit(name), "metric_value": F.col(name).cast("double")}
        for name in names
    ]
    return metrics.select(*by, stack_rows(rows))


def _additive_metric_aggs(pos: Column, neg: Column) -> list[Column]:
    """Build the `_ADDITIVE_METRICS` aggregates for rows that each represent `pos` positives and `neg` negatives."""
    predicted = predicted_label(F.col("score"))
    probability = clip_score(F.col("score"))
    counts = (
        neg * (1 - predicted),
        neg * predicted,
        pos * (1 - predicted),
        pos * predicted,
    )
    losses = (-neg * F.log(1 - probability), -pos * F.log(probability))
    return [
        F.coalesce(F.sum(term), F.lit(0)).alias(name)
        for name, term in zip(_ADDITIVE_METRICS, counts + losses)
    ]


def _with_rates(totals: DataFrame) -> DataFrame:
    tn, fp, fn, tp, label0_loss, label1_loss = map(F.col, _ADDITIVE_METRICS)
    n_rows = tn + fp + fn + tp
    rates = {
        "n_rows": n_rows,
        "n_positive": tp + fn,
        "n_negative": tn + fp,
        "accuracy": _safe_divide(tp + tn, n_rows),
        "precision": _safe_divide(tp, tp + fp),
        "recall": _safe_divide(tp, tp + fn),
        "log_loss": F.try_divide(label0_loss + label1_loss, n_rows),
        "weighted_log_loss": F.try_divide(
            label0_loss + LABEL1_WEIGHT * label1_loss, n_rows
        ),
    }
    return totals.withColumns(rates).drop("label0_loss", "label1_loss")


def _with_concordant_pairs(
    bins: DataFrame, by: Sequence[str], order_col: str, within_bin_pairs: Column
) -> DataFrame:
    """Add `wins`: the number of pairs of a bin's negatives with positives in higher bins, plus `within_bin_pairs`."""
    cumulative_window = (
        Window.partitionBy(*by)
        .orderBy(F.desc(order_col))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    positives_above = F.sum("pos").over(cumulative_window) - F.col("pos")
    return bins.withColumn(
        "wins", F.col("neg").cast("double") * positives_above + within_bin_pairs
    )


def _tied_pairs() -> Column:
    # Count pairs as doubles: with a few billion rows, the pair count overflows a long.
    return F.col("pos").cast("double") * F.col("neg")


def _pair_fraction(count_col: str) -> Column:
    return F.try_divide(
        count_col, F.col("n_positive").cast("double") * F.col("n_negative")
    )


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def _sums(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]
