"""Model names and lifecycle stages used by the model registry."""

from dataclasses import dataclass

from blotter.model.classifier import Classifier

FULL_MODEL = "severity_full"
NUMERIC_MODEL = "severity_numeric"

UNSTAGED = "None"
STAGING = "Staging"
PRODUCTION = "Production"
ARCHIVED = "Archived"
STAGES = (UNSTAGED, STAGING, PRODUCTION, ARCHIVED)


@dataclass(frozen=True)
class ModelVersion:
    """A loaded model and its registry metadata."""

    name: str
    version_no: int
    stage: str
    classifier: Classifier
