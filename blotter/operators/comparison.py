"""Evaluate models against ground-truth labels, by model version and by segment."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.frames import create_local_df
from blotter.functions.fields import FIELDS
from blotter.functions.severity import predicted_label
from blotter.model.versions import PRODUCTION, ModelVersion
from blotter.operators.curves import SEGMENT
from blotter.operators.metrics import exact_metrics
from blotter.operators.scoring import severity
from blotter.workspace import materialize

SEGMENT_FIELDS = ("area_name", "crm_cd_desc", "vict_sex")


def compare_versions(
    incidents: DataFrame, version_groups: Iterable[Sequence[ModelVersion]]
) -> DataFrame:
    """Compute each version's metrics and count predictions that differ from its model's Production version.

    Each group of versions is scored in one pass, appending to the scores from previous groups.
    """
    scored, versions = (
        incidents.select(
            "label", *FIELDS, F.array().cast("array<double>").alias("scores")
        ),
        [],
    )
    for group in version_groups:
        scores = F.array(*[severity(version.classifier) for version in group])
        scored = materialize(scored.withColumn("scores", F.concat("scores", scores)))
        versions += [
            {"model_name": v.name, "version_no": v.version_no, "stage": v.stage}
            for v in group
        ]

    ordered = sorted(enumerate(versions), key=lambda item: item[1]["version_no"])
    production = {
        version["model_name"]: position
        for position, version in ordered
        if version["stage"] == PRODUCTION
    }
    production_positions = F.lit(
        [production.get(version["model_name"]) for version in versions]
    ).cast("array<int>")
    exploded = scored.select(
        "label", "scores", F.posexplode("scores").alias("position", "score")
    )
    production_score = F.get("scores", F.get(production_positions, "position"))
    is_changed = predicted_label(F.col("score")) != predicted_label(production_score)
    changes = exploded.groupBy("position").agg(
        F.sum(is_changed.cast("long")).alias("n_changed")
    )
    metadata = create_local_df(
        incidents.sparkSession,
        [
            {"position": position, **version}
            for position, version in enumerate(versions)
        ],
        "position int, model_name string, version_no int, stage string",
    )
    compared = (
        exact_metrics(exploded.drop("scores"), ["position"])
        .join(changes, "position")
        .join(metadata, "position")
    )
    metric_cols = ("n_rows", "accuracy", "log_loss", "roc_auc", "n_changed")
    return compared.select("model_name", "version_no", "stage", *metric_cols)


def segment_metrics(
    scores: DataFrame, incidents: DataFrame, fields: Sequence[str] = SEGMENT_FIELDS
) -> DataFrame:
    """Compute error rates and ROC AUC per run and value of each incident field. Nulls form their own segment."""
    joined = scores.join(incidents, "incident_id").select(
        "run_id", "label", "score", *fields
    )
    # Exact AUC scans its input twice, so materialize the expensive join.
    return exact_metrics(materialize(joined), ["run_id"], fields).select(
        "run_id",
        *SEGMENT,
        "n_rows",
        F.try_divide("fp", "n_negative").alias("false_positive_rate"),
        F.try_divide("fn", "n_positive").alias("false_negative_rate"),
        "roc_auc",
    )
