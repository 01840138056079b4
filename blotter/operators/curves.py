"""Exact ROC and precision-recall curves for groups of rows with a `label` and a `score`.

Curves need cumulative sums in descending score order, and group sizes may be heavily skewed. Tied scores are
therefore aggregated first, and the distinct scores are bucketed into quantile bands. Bands are summed in
parallel, so a window over an entire group only sorts one row per band.
"""

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.frames import stack_rows
from blotter.functions.severity import predicted_label

SEGMENT = ("segment_name", "segment_value")

_BANDS_PER_PARTITION = 4
# Bands with fewer rows than this share a task, as long as no core is left idle.
_MIN_ROWS_PER_TASK = 10_000


def count_labels_by_score(
    scores: DataFrame, by: Sequence[str], fields: Sequence[str] = ()
) -> DataFrame:
    """Return the `band` and the `pos` (label 1) and `neg` (label 0) counts per group and distinct score.

    `fields` splits each group by `SEGMENT`: a row is counted once per field, under its value for that field.
    A segment may have several rows with the same score, all in one band.

    Computing the bands takes an extra pass over `scores`. They only balance the load and never affect results.
    """
    n_bands = _BANDS_PER_PARTITION * int(
        scores.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    quantiles = F.percentile_approx(
        "score", [band / n_bands for band in range(1, n_bands)], 10 * n_bands
    )
    min_segment_rows = (
        len(fields) * F.approx_count_distinct(F.xxhash64(*by, "score"))
        if fields
        else F.lit(0)
    )
    splits, n_rows, n_segment_rows = scores.agg(
        quantiles, F.count("*"), min_segment_rows
    ).first()
    binner = Bucketizer(
        splits=[-math.inf, *sorted(set(splits or [0.5])), math.inf],
        inputCol="score",
        outputCol="band",
    )
    # Adding 0.0 normalizes -0.0 to 0.0; otherwise the two could land in different bands.
    label = F.col("label")
    score = F.col("score") + 0.0
    df = scores.select(
        *by, *fields, score.alias("score"), label.alias("pos"), (1 - label).alias("neg")
    )
    if n_segment_rows <= n_rows:
        return binner.transform(_aggregate_tied_scores(_explode_segments(df, fields)))

    # Even aggregated, the segments would have more rows than `scores`, so explode them after the single shuffle by
    # band. Only hot scores that span several quantiles can skew a band, so pre-aggregate those.
    is_hot = (
        F.col("score")
        .isin({low for low, high in pairwise(splits) if low == high})
        .eqNullSafe(True)
    )
    df = df.filter(~is_hot).unionByName(_aggregate_tied_scores(df.filter(is_hot)))
    banded = binner.transform(df).withColumn("band", F.col("band").cast("int"))
    n_tasks = min(
        n_bands,
        max(
            n_rows // _MIN_ROWS_PER_TASK,
            scores.sparkSession.sparkContext.defaultParallelism,
        ),
    )
    return _explode_segments(banded.repartitionById(n_tasks, "band"), fields)


def compute_operating_points(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one operating point per group and distinct score, using the score as the decision `threshold`.

    `tp` and `fp` are the cumulative true and false positives. `pos` and `neg` are their increments at this
    threshold, and `next_pos` and `next_neg` at the next lower one. `n_positive` and `n_negative` are group totals.
    """
    counts = count_labels_by_score(scores, by)
    bands = counts.groupBy(*by, "band").agg(
        F.sum("pos").alias("pos"),
        F.sum("neg").alias("neg"),
        F.max_by("pos", "score").alias("top_pos"),
        F.max_by("neg", "score").alias("top_neg"),
    )
    group_window = Window.partitionBy(*by).orderBy(F.desc("band"))
    total_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    context = F.struct(
        (F.sum("pos").over(group_window) - F.col("pos")).alias("pos_above"),
        (F.sum("neg").over(group_window) - F.col("neg")).alias("neg_above"),
        F.lead("top_pos").over(group_window).alias("next_pos"),
        F.lead("top_neg").over(group_window).alias("next_neg"),
        F.sum("pos").over(total_window).alias("n_positive"),
        F.sum("neg").over(total_window).alias("n_negative"),
    )
    # Union the cross-band context into each band as a null-score header row that sorts first. Unlike a
    # join, this reuses the window's shuffle and treats a null group key like any other.
    with_headers = counts.unionByName(
        bands.select(*by, "band", context.alias("context")), allowMissingColumns=True
    )
    band_window = Window.partitionBy(*by, "band").orderBy(F.desc_nulls_first("score"))
    cumulative_window = band_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    header = F.first("context").over(cumulative_window)
    return with_headers.select(
        *by,
        F.col("score").alias("threshold"),
        "pos",
        "neg",
        (header["pos_above"] + F.sum("pos").over(cumulative_window)).alias("tp"),
        (header["neg_above"] + F.sum("neg").over(cumulative_window)).alias("fp"),
        F.coalesce(F.lead("pos").over(band_window), header["next_pos"]).alias(
            "next_pos"
        ),
        F.coalesce(F.lead("neg").over(band_window), header["next_neg"]).alias(
            "next_neg"
        ),
        header["n_positive"].alias("n_positive"),
        header["n_negative"].alias("n_negative"),
    ).filter(F.col("threshold").isNotNull())


def compute_curve_areas(points: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ROC AUC and non-interpolated average precision for each group of operating points."""
    pos, neg, tp, fp = (
        F.col(name).cast("double") for name in ("pos", "neg", "tp", "fp")
    )
    return points.groupBy(*by).agg(
        F.sum(F.col("pos") + F.col("neg")).alias("n_rows"),
        F.sum("pos").alias("n_positive"),
        F.try_divide(F.sum(neg * (tp - pos / 2)), F.sum(pos) * F.sum(neg)).alias(
            "roc_auc"
        ),
        F.try_divide(F.sum(pos * tp / (tp + fp)), F.sum(pos)).alias(
            "average_precision"
        ),
    )


def find_best_f1_threshold(points: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the highest threshold that maximizes F1, and the default threshold's F1, per group with positives."""
    tp = F.col("tp")
    fp = F.col("fp")
    n_positive = F.col("n_positive")
    candidate = F.struct(
        (2 * tp / (tp + fp + n_positive)).alias("f1"),
        "threshold",
        (tp / (tp + fp)).alias("precision"),
        (tp / n_positive).alias("recall"),
    )
    default_tp, default_fp = (
        F.sum(F.col(name) * predicted_label(F.col("threshold")))
        for name in ("pos", "neg")
    )
    f1_at_default = 2 * default_tp / (default_tp + default_fp + F.sum("pos"))
    return (
        points.filter(n_positive > 0)
        .groupBy(*by)
        .agg(F.max(candidate).alias("best"), f1_at_default.alias("f1_at_default"))
        .select(
            *by,
            "best.threshold",
            "best.f1",
            "best.precision",
            "best.recall",
            "f1_at_default",
        )
    )


def roc_curve(points: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the ROC curve, including the origin and dropping interior points midway between their neighbours."""
    points = _with_origin(points)
    is_midpoint = F.col("pos").eqNullSafe(F.col("next_pos")) & F.col("neg").eqNullSafe(
        F.col("next_neg")
    )
    return points.filter(F.col("is_first") | ~is_midpoint).select(
        *by,
        "tp",
        "fp",
        "threshold",
        F.try_divide("tp", "n_positive").alias("tpr"),
        F.try_divide("fp", "n_negative").alias("fpr"),
    )


def precision_recall_curve(points: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return precision and recall at every threshold. With no predicted positives, precision is 1 and recall 0."""
    n_flagged = F.col("tp") + F.col("fp")
    return _with_origin(points).select(
        *by,
        n_flagged.alias("n_flagged"),
        "threshold",
        F.when(n_flagged == 0, 1.0)
        .otherwise(F.col("tp") / n_flagged)
        .alias("precision"),
        F.when(n_flagged == 0, 0.0)
        .otherwise(F.try_divide("tp", "n_positive"))
        .alias("recall"),
    )


def _aggregate_tied_scores(df: DataFrame) -> DataFrame:
    keys = df.drop("pos", "neg").columns
    return df.groupBy(*keys).agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))


def _explode_segments(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    if not fields:
        return df
    segments = stack_rows(
        [dict(zip(SEGMENT, (F.lit(name), F.col(name)))) for name in fields]
    )
    return df.select(*df.drop(*fields).columns, segments)


def _with_origin(points: DataFrame) -> DataFrame:
    """Add the origin (no predicted positives), derived from each group's first point to avoid a second pass."""
    is_first = (F.col("tp") == F.col("pos")) & (F.col("fp") == F.col("neg"))
    origin_flags = F.when(is_first, F.lit([True, False])).otherwise(F.lit([False]))
    is_origin = F.col("is_origin")
    return points.select(
        "*", is_first.alias("is_first"), F.explode(origin_flags).alias("is_origin")
    ).withColumns(
        {
            "threshold": F.when(~is_origin, F.col("threshold")),
            "tp": F.when(is_origin, 0).otherwise(F.col("tp")),
            "fp": F.when(is_origin, 0).otherwise(F.col("fp")),
        }
    )
