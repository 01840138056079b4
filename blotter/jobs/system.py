"""End-to-end pipelines that run several stages of the system in sequence."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.functions.fields import FIELDS
from blotter.jobs import training
from blotter.jobs.evaluation import evaluate, log_evaluation
from blotter.jobs.publishing import publish_requests
from blotter.jobs.training import ModelHome
from blotter.model.classifier import Classifier
from blotter.model.settings import FULL_SIZE, TrainingSettings
from blotter.model.versions import FULL_MODEL, PRODUCTION, ModelVersion
from blotter.operators.cleaning import clean_records
from blotter.operators.predictions import alerts
from blotter.operators.scoring import vector_scores
from blotter.operators.splitting import (
    HOLDOUT_SHARE,
    TEST,
    VALIDATION,
    stratified_split,
    with_content_key,
)
from blotter.sources.batch_table import BatchTable
from blotter.sources.feature_store import FeatureStore
from blotter.sources.topics import FolderTopic, Topic
from blotter.streaming.archive import make_archive_writer, archive_table
from blotter.streaming.runner import PROCESSING_TIME_TRIGGER, Trigger
from blotter.streaming.scoring import make_prediction_writer, start_scoring
from blotter.workspace import materialize


@dataclass(frozen=True)
class SystemSettings:
    """Settings shared by every pipeline stage, from CSV ingestion to archiving."""

    training: TrainingSettings = FULL_SIZE
    test_share: float = HOLDOUT_SHARE
    model_name: str = FULL_MODEL
    stage: str = PRODUCTION

    def split(self, df: DataFrame, key: str) -> DataFrame:
        """Hold out the test set, then split the validation set from the remaining rows."""
        fractions = {TEST: self.test_share, VALIDATION: training.STOPPING_SHARE}
        return stratified_split(df, key, fractions, self.training.seed)


def train_and_evaluate(
    records: DataFrame, model_home: ModelHome, settings: SystemSettings
) -> ModelVersion:
    """Train on raw incident records, register the model without a stage, and log its held-out metrics."""
    key = "row_id"
    labelled_df = training.learning_rows(
        with_content_key(clean_records(records).select(*FIELDS, "label"), key), key
    )
    split_df = settings.split(labelled_df, key)
    data = training.prepare(split_df, key, model_home.features, settings.training)
    model = training.save(
        training.fit(data, settings.training), model_home, settings.model_name
    )
    evaluate(model, split_df.filter(F.col("split_name") == TEST), model_home.runs)
    return model


def train_from_features(
    store: FeatureStore,
    model_home: ModelHome,
    settings: SystemSettings,
    key: str = "row_id",
) -> tuple[ModelVersion, DataFrame]:
    """Like `train_and_evaluate`, but using only a stored feature table and its state.

    Returns the model as loaded from the registry, and `label`, `split_name`, `score` and `test_roc_auc` for each `key`.
    """
    split_df = settings.split(store.read_labelled(), key)
    data = training.prepare_stored(split_df, key, store.load_state(), settings.training)
    saved_model = training.save(
        training.fit(data, settings.training), model_home, settings.model_name
    )
    model = model_home.registry.load_version(saved_model.name, saved_model.version_no)
    score = vector_scores([model.classifier.network], F.col("features"))[0]
    scores = data.features.select(key, "label", "split_name", score.alias("score"))
    summary = log_evaluation(
        model, materialize(scores.filter(F.col("split_name") == TEST)), model_home.runs
    ).first()
    return model, scores.withColumn(
        "test_roc_auc", F.lit(summary.roc_auc).cast("double")
    )


def train_and_promote(
    records: DataFrame, model_home: ModelHome, settings: SystemSettings
) -> ModelVersion:
    """Train and evaluate a model, promote it to the configured stage, and load that stage's current version."""
    candidate = train_and_evaluate(records, model_home, settings)
    model_home.registry.set_stage(candidate.name, candidate.version_no, settings.stage)
    return model_home.registry.load(settings.model_name, settings.stage)


def serve_and_archive(
    model: ModelVersion,
    messages: DataFrame,
    output_topic: Topic,
    folder: str,
    trigger: Trigger = PROCESSING_TIME_TRIGGER,
) -> StreamingQuery:
    """Score a stream of report messages and publish the predictions. `folder` holds the checkpoint and archive."""
    archive = archive_table(messages.sparkSession, folder, with_area=True)
    sinks = [make_prediction_writer(output_topic), make_archive_writer(archive)]
    return start_scoring(messages, model.classifier, sinks, folder, trigger)


def request_alert_table(spark: SparkSession, folder: str) -> BatchTable:
    """Return the output table of `alert_on_requests`."""
    schema = """
        request_id bigint, event_time timestamp, crime_type string, area_name string, lat double, lon double,
        p_part1 double"""
    return BatchTable(spark, f"{folder}/alerts", schema)


def alert_on_requests(
    requests: DataFrame,
    classifier: Classifier,
    folder: str,
    trigger: Trigger = PROCESSING_TIME_TRIGGER,
) -> StreamingQuery:
    """Publish new intake requests, then score the topic, archive all predictions and write alerts."""
    spark = requests.sparkSession
    topic = FolderTopic(f"{folder}/reports")
    publish_requests(requests, topic, folder, carry_id=True)

    def write_alerts(scored_df: DataFrame, batch_id: int) -> None:
        request_alert_table(spark, folder).append(alerts(scored_df), batch_id)

    sinks = [
        write_alerts,
        make_archive_writer(archive_table(spark, folder, with_area=True)),
    ]
    messages = topic.read_stream(spark)
    return start_scoring(
        messages,
        classifier,
        sinks,
        folder,
        trigger,
        extra_fields={"request_id": "bigint"},
    )
