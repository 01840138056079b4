"""Experiment tracking tables for training and evaluation runs, each partitioned by `run_id`."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter.frames import create_local_df, run_concurrently

RESULT_SCHEMAS = {
    "parameters": "parameter_name string, parameter_value string",
    "metrics": "metric_name string, metric_value double",
    "class_report": "row_name string, precision double, recall double, f1 double, support bigint",
    "confusion_matrix": "true_label int, predicted int, n_rows bigint",
    "roc_curve": "tp bigint, fp bigint, threshold double, tpr double, fpr double",
    "precision_recall_curve": "n_flagged bigint, threshold double, precision double, recall double",
    "history": """
        epoch_no int, split_name string, n_rows bigint, loss double, accuracy double, precision double,
        recall double, auc double""",
}


def new_run_id(run_type: str) -> str:
    """Generate a unique run ID that sorts chronologically within its run type."""
    return (
        f"{run_type}-{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    )


@dataclass(frozen=True)
class RunLog:
    """A directory with one result table for each entry in `RESULT_SCHEMAS`."""

    spark: SparkSession
    path: str

    def log(self, **results: DataFrame) -> None:
        """Write each DataFrame to the named table by `run_id`. Logging a run again overwrites only that run's rows."""
        run_concurrently(
            self.spark, [partial(self._write, name, df) for name, df in results.items()]
        )

    def log_run(
        self,
        run_id: str,
        parameters: Mapping[str, Any],
        metrics: Mapping[str, float | None],
        **results: DataFrame,
    ) -> None:
        """Log the parameters, metrics and any other results of a single run."""
        parameter_rows = [
            {"parameter_name": name, "parameter_value": str(value)}
            for name, value in parameters.items()
        ]
        metric_rows = [
            {"metric_name": name, "metric_value": value}
            for name, value in metrics.items()
        ]
        results["parameters"] = create_local_df(
            self.spark, parameter_rows, RESULT_SCHEMAS["parameters"]
        )
        results["metrics"] = create_local_df(
            self.spark, metric_rows, RESULT_SCHEMAS["metrics"]
        )
        self.log(
            **{
                name: df.withColumn("run_id", F.lit(run_id))
                for name, df in results.items()
            }
        )

    def read(self, name: str) -> DataFrame:
        """Read a result table across all runs."""
        df = self.spark.read.schema(f"{RESULT_SCHEMAS[name]}, run_id string").parquet(
            f"{self.path}/{name}"
        )
        # Spark reads an empty partition value back as null.
        return df.select(
            F.coalesce("run_id", F.lit("")).alias("run_id"), *_result_columns(name)
        )

    def _write(self, name: str, df: DataFrame) -> None:
        writer = df.select("run_id", *_result_columns(name)).write.partitionBy("run_id")
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            f"{self.path}/{name}"
        )


def _result_columns(name: str) -> list[str]:
    return StructType.fromDDL(RESULT_SCHEMAS[name]).names
