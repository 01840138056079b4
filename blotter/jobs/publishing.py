"""Publish reports to the report topic exactly once, and store rejected records.

Each run first writes its new rows to an outbox as one batch, then publishes every batch not yet marked as sent.
Jobs are therefore idempotent: rerunning on the same or appended input, even after a crash, loses or duplicates nothing.
"""

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter.frames import create_local_df
from blotter.operators.intake import intake_payload, validate_requests
from blotter.operators.reports import decode_partner_reports, report_payload
from blotter.sources.files import Folder
from blotter.sources.tables import SCHEMAS
from blotter.sources.topics import Topic

_SENT_MARKER = "_sent.json"


@dataclass(frozen=True)
class _Outbox:
    """Stores each `message_id` with its row `digest` and either a `payload` or the row and its errors (`refused`)."""

    spark: SparkSession
    path: str
    refused_schema: str

    def unseen(self, df: DataFrame, key: str) -> DataFrame:
        """Return distinct rows with a new `key`, adding `message_id` and `digest`. Raise if a stored row changed."""
        digest = F.xxhash64(*df.columns)
        hashed_df = df.distinct().withColumns(
            {"message_id": F.col(key), "digest": digest}
        )
        if not (batches := self._batches()):
            return hashed_df
        known_df = self._read(batches).select(
            "message_id", F.col("digest").alias("known_digest")
        )
        conflict = (
            hashed_df.join(known_df, "message_id")
            .filter(F.col("digest") != F.col("known_digest"))
            .select(key)
            .first()
        )
        if conflict:
            raise ValueError(
                f"{key} {conflict[0]} was handled before with other content; see {self.path}"
            )
        return hashed_df.join(known_df, "message_id", "anti")

    def send(self, df: DataFrame, payload: Column, topic: Topic) -> None:
        """Write rows from `unseen` to the outbox and publish all unsent batches. A null payload marks a rejection."""
        rejected = F.when(
            F.col("payload").isNull(),
            F.struct(*StructType.fromDDL(self.refused_schema).names),
        )
        outbox_df = df.withColumn("payload", payload).select(
            "message_id", "digest", "payload", rejected.alias("refused")
        )
        outbox_df.write.parquet(f"{self.path}/{uuid.uuid4().hex}")
        for batch in self._batches():
            folder = Folder(self.spark, f"{self.path}/{batch}")
            if not folder.exists(_SENT_MARKER):
                topic.publish(
                    self._read([batch])
                    .select("message_id", "payload")
                    .dropna(subset="payload"),
                    batch,
                )
                folder.create_json(_SENT_MARKER, {})

    def refused(self) -> DataFrame:
        """Return all rejected rows."""
        return self._read(self._batches()).dropna(subset="refused").select("refused.*")

    def _batches(self) -> list[str]:
        folder = Folder(self.spark, self.path)
        return [name for name in folder.names() if folder.exists(f"{name}/_SUCCESS")]

    def _read(self, batches: list[str]) -> DataFrame:
        schema = f"message_id bigint, digest bigint, payload string, refused struct<{self.refused_schema}>"
        if not batches:
            return create_local_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *[f"{self.path}/{batch}" for batch in batches]
        )


def publish_requests(
    requests: DataFrame, topic: Topic, folder: str, *, carry_id: bool = False
) -> None:
    """Publish valid requests not yet recorded in `folder`, and store the invalid ones there.

    If `carry_id` is set, each message includes its `request_id` so downstream stages can identify the request.
    """
    outbox = _request_outbox(requests.sparkSession, folder)
    payload = intake_payload("request_id") if carry_id else intake_payload()
    outbox.send(
        validate_requests(outbox.unseen(requests, "request_id")), payload, topic
    )


def read_rejected_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Read the requests that failed intake validation, with their bodies and validation errors."""
    return _request_outbox(spark, folder).refused()


def publish_partner_batch(reports: DataFrame, topic: Topic, folder: str) -> None:
    """Publish scorable partner reports not yet recorded in `folder`, and store the unscorable ones there."""
    outbox = _partner_outbox(reports.sparkSession, folder)
    payload = F.when(F.col("reason").isNull(), report_payload())
    outbox.send(
        decode_partner_reports(outbox.unseen(reports, "report_id")), payload, topic
    )


def read_rejected_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Read the partner reports that lack a valid location or time, with the rejection reason."""
    return _partner_outbox(spark, folder).refused()


def _request_outbox(spark: SparkSession, folder: str) -> _Outbox:
    schema = f"{SCHEMAS['intake_requests']}, faults array<struct<field_name string, reason string>>"
    return _Outbox(spark, f"{folder}/request_outbox", schema)


def _partner_outbox(spark: SparkSession, folder: str) -> _Outbox:
    return _Outbox(
        spark,
        f"{folder}/partner_outbox",
        f"{SCHEMAS['partner_reports']}, reason string",
    )
