"""A registry of models by name, version and stage. Each version is one row holding its feature state and weights."""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.frames import create_local_df
from blotter.model.classifier import Classifier, Slot
from blotter.model.network import MAX_PARAMETERS, Layer, Network
from blotter.model.versions import (
    FULL_MODEL,
    PRODUCTION,
    STAGES,
    UNSTAGED,
    ModelVersion,
)
from blotter.sources.files import Folder
from blotter.sources.tables import MODEL_VERSION_SCHEMA

_STAGE_CHANGE_SCHEMA = "change_no bigint, model_name string, version_no int, stage string, changed_at timestamp"


def load_serving_version(
    versions_df: DataFrame, name: str = FULL_MODEL, stage: str = PRODUCTION
) -> ModelVersion:
    """Load the serving version of a model: the highest-numbered version in the given stage."""
    candidates_df = versions_df.filter(
        (F.col("model_name") == name) & (F.col("stage") == stage)
    )
    versions = _load_versions(candidates_df.orderBy(F.desc("version_no")).limit(1))
    if not versions:
        raise LookupError(f"model {name!r} has no version in stage {stage!r}")
    return versions[0]


def load_in_groups(versions_df: DataFrame) -> Iterator[list[ModelVersion]]:
    """Lazily load all model versions in groups small enough to send to every task."""
    weight_count = F.aggregate(
        "layers", F.lit(0), lambda acc, layer: acc + F.size(F.flatten(layer["weights"]))
    )
    groups, remaining_capacity = [], -1
    for version_id, n_weights in sorted(
        versions_df.select("version_id", weight_count).collect()
    ):
        if n_weights > remaining_capacity:
            groups.append([])
            remaining_capacity = MAX_PARAMETERS
        groups[-1].append(version_id)
        remaining_capacity -= n_weights
    return (
        _load_versions(versions_df.filter(F.col("version_id").isin(group)))
        for group in groups
    )


@dataclass(frozen=True)
class Registry:
    """A persistent, single-writer model registry. Versions are immutable, and stage changes are appended to a log."""

    spark: SparkSession
    path: str

    def versions(self) -> DataFrame:
        """Return all model versions with their current stage."""
        versions_df = self._read("versions", MODEL_VERSION_SCHEMA)
        join_keys = ["model_name", "version_no"]
        stages_df = (
            self.stage_changes()
            .groupBy(*join_keys)
            .agg(F.max_by("stage", "change_no").alias("moved_to"))
        )
        current_df = versions_df.join(stages_df, join_keys, "left").withColumn(
            "stage", F.coalesce("moved_to", "stage")
        )
        return current_df.select(*versions_df.columns)

    def stage_changes(self) -> DataFrame:
        """Return the log of promotions and demotions."""
        return self._read("stage_changes", _STAGE_CHANGE_SCHEMA)

    def start_from(self, versions_df: DataFrame) -> "Registry":
        """Seed an empty registry with existing model versions. Do nothing if it already has versions."""
        if self._read("versions", MODEL_VERSION_SCHEMA).isEmpty():
            self._append("versions", versions_df)
        return self

    def register(self, name: str, classifier: Classifier, stage: str = UNSTAGED) -> int:
        """Register a classifier as the next version of the named model, and return its version number."""
        _validate_stage(stage)
        model_version_no = F.when(F.col("model_name") == name, F.col("version_no"))
        versions_df = self._read("versions", MODEL_VERSION_SCHEMA)
        max_version_id, max_version_no = versions_df.agg(
            F.max("version_id"), F.max(model_version_no)
        ).first()
        row = {
            "version_id": (max_version_id or 0) + 1,
            "model_name": name,
            "version_no": (max_version_no or 0) + 1,
            "stage": stage,
            "registered_at": datetime.now(timezone.utc),
            "inputs": [slot._asdict() for slot in classifier.inputs],
            "layers": [
                _serialize_layer(layer) for layer in classifier.network.layers()
            ],
        }
        self._append(
            "versions", create_local_df(self.spark, [row], MODEL_VERSION_SCHEMA)
        )
        return row["version_no"]

    def set_stage(self, name: str, version_no: int, stage: str) -> None:
        """Transition a model version to the given stage."""
        _validate_stage(stage)
        if _filter_version(
            self._read("versions", MODEL_VERSION_SCHEMA), name, version_no
        ).isEmpty():
            raise LookupError(f"model {name!r} has no version {version_no}")
        stage_change = {
            "change_no": self.stage_changes().count() + 1,
            "model_name": name,
            "version_no": version_no,
            "stage": stage,
            "changed_at": datetime.now(timezone.utc),
        }
        self._append(
            "stage_changes",
            create_local_df(self.spark, [stage_change], _STAGE_CHANGE_SCHEMA),
        )

    def load(self, name: str = FULL_MODEL, stage: str = PRODUCTION) -> ModelVersion:
        """Load the serving version of a model for the given stage."""
        return load_serving_version(self.versions(), name, stage)

    def load_version(self, name: str, version_no: int) -> ModelVersion:
        """Load a model version by number, regardless of its stage."""
        versions = _load_versions(_filter_version(self.versions(), name, version_no))
        if not versions:
            raise LookupError(f"model {name!r} has no version {version_no}")
        return versions[0]

    def _read(self, table: str, schema: str) -> DataFrame:
        if not Folder(self.spark, self.path).exists(table):
            return create_local_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(f"{self.path}/{table}")

    def _append(self, table: str, df: DataFrame) -> None:
        df.write.mode("append").parquet(f"{self.path}/{table}")


def _validate_stage(stage: str) -> None:
    if stage not in STAGES:
        raise ValueError(f"stage must be one of {STAGES}, not {stage!r}")


def _filter_version(versions_df: DataFrame, name: str, version_no: int) -> DataFrame:
    return versions_df.filter(
        (F.col("model_name") == name) & (F.col("version_no") == version_no)
    )


def _load_versions(versions_df: DataFrame) -> list[ModelVersion]:
    table = versions_df.select(
        F.struct("model_name", "version_no", "stage", "inputs", "layers")
    ).toArrow()
    return [_deserialize_version(row) for row in table.column(0)]


def _deserialize_version(row: pa.StructScalar) -> ModelVersion:
    inputs = [Slot(**slot) for slot in row["inputs"].as_py()]
    network = Network.from_layers(
        [_deserialize_layer(layer) for layer in row["layers"]]
    )
    name, version_no, stage = (
        row[column].as_py() for column in ("model_name", "version_no", "stage")
    )
    return ModelVersion(name, version_no, stage, Classifier(inputs, network))


def _deserialize_layer(layer_struct: pa.StructScalar) -> Layer:
    """Build a `Layer` from an Arrow struct, transposing the weights from one list per unit to one column per unit."""
    unit_weights = layer_struct["weights"].values
    vectors = {
        name: layer_struct[name].values.to_numpy()
        for name in Layer._fields[1:]
        if layer_struct[name].is_valid
    }
    return Layer(
        unit_weights.flatten().to_numpy().reshape(len(unit_weights), -1).T, **vectors
    )


def _serialize_layer(layer: Layer) -> dict[str, list | None]:
    arrays = layer._replace(weights=layer.weights.T)._asdict()
    return {
        name: None if array is None else array.tolist()
        for name, array in arrays.items()
    }
