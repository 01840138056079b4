"""The case table: one current row per case number, bootstrapped from historical data and upserted from deliveries."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.frames import create_local_df, run_concurrently
from blotter.functions.times import utc_date
from blotter.operators.cleaning import (
    MODEL_COLUMNS,
    clean_records,
    get_rejected_records,
)
from blotter.operators.deliveries import parse_records
from blotter.sources.files import CommitLog, Folder
from blotter.sources.keyed_table import KeyedTable
from blotter.sources.tables import overwrite_table
from blotter.workspace import materialize

_CASE_SCHEMA = """
    record_no string, date_rptd timestamp, date_occ timestamp, time_occ int, area_name string, part_1_2 int,
    crm_cd_desc string, vict_age int, vict_sex string, lat double, lon double,
    in_history boolean, delivered_at timestamp, source_id bigint, commit_no int"""
_REJECTED_LINE_SCHEMA = """
    line_id bigint, file_name string, line_no bigint, line_text string, reason string, delivery_date date"""


@dataclass(frozen=True)
class CaseTable:
    """A merge-on-read table that tracks each case's source row, so merges are idempotent and order-independent.

    The table consists of a base and a list of deltas, and supports one writer at a time. A merge only appends a delta,
    so its cost scales with the delivery size. Reads apply the deltas over the base, and `compact` merges them into it.
    Changes become visible only on commit, so an interrupted write leaves the table unchanged and can be retried.
    """

    spark: SparkSession
    path: str

    def start_from(self, incidents_df: DataFrame) -> None:
        """Load the latest historical row for each case. On reruns, append only new or changed rows."""
        overwrite_table(
            _get_rejected_records(incidents_df).select("incident_id", "reason"),
            f"{self.path}/refused_incidents",
        )
        provenance = {
            "source_id": F.col("incident_id"),
            "in_history": F.lit(True),
            "delivered_at": F.lit(None).cast("timestamp"),
        }
        cases_df = _get_latest_cases(_candidates(incidents_df.withColumns(provenance)))
        existing_df = self._current().filter("in_history")
        incoming_row, existing_row = (
            F.struct(*[df[name] for name in ("source_id", *MODEL_COLUMNS)])
            for df in (cases_df, existing_df)
        )
        is_noop = existing_df["delivered_at"].isNotNull() | (
            incoming_row == existing_row
        )
        self._append(
            cases_df.join(
                existing_df,
                (cases_df["record_no"] == existing_df["record_no"]) & is_noop,
                "anti",
            )
        )

    def merge(self, lines_df: DataFrame) -> None:
        """Upsert delivered lines. Deliveries override historical rows; the latest delivery and line take precedence."""
        records_df = materialize(parse_records(lines_df))
        updates_df = _candidates(
            records_df.withColumns(
                {"source_id": F.col("line_id"), "in_history": F.lit(False)}
            )
        )
        rejected_df = _get_rejected_records(records_df).withColumn(
            "delivery_date", utc_date(F.col("delivered_at"))
        )
        writes = [
            partial(self._append, _get_latest_cases(updates_df)),
            partial(self._refused_lines().upsert, rejected_df),
        ]
        run_concurrently(self.spark, writes)

    def compact(self) -> list[str]:
        """Rewrite the current cases as the new base and return the superseded folders written by earlier runs."""
        commit_no, parts = self._commits().latest([])
        if len(parts) < 2:
            return []
        self._commits().add(
            commit_no + 1, [self._write(self._current(), commit_no + 1)]
        )
        folder = Folder(self.spark, self.path)
        return [f"{self.path}/{part}" for part in parts if not folder.reclaim(part)]

    def read(self) -> DataFrame:
        """Return the current cases with their `origin`: `history`, `inserted` or `updated`."""
        origin = (
            F.when(F.col("delivered_at").isNull(), "history")
            .when(F.col("in_history"), "updated")
            .otherwise("inserted")
        )
        return self._current().select(
            "record_no", origin.alias("origin"), *MODEL_COLUMNS
        )

    def read_refused_incidents(self) -> DataFrame:
        """Return the IDs and rejection reasons of historical rows that were invalid or had no case number."""
        return self.spark.read.parquet(f"{self.path}/refused_incidents")

    def read_refused_lines(self) -> DataFrame:
        """Return the delivered records that were invalid or had no case number, with their rejection reasons."""
        return self._refused_lines().read()

    def _current(self) -> DataFrame:
        """Return the current snapshot. Only keys in a delta are aggregated, so small deltas don't shuffle the base."""
        parts = self._commits().latest([])[1]
        base_df = self._scan(parts[:1])
        deltas_df = self._scan(parts[1:])
        affected_df = base_df.join(deltas_df, "record_no", "semi").unionByName(
            deltas_df
        )
        return base_df.join(deltas_df, "record_no", "anti").unionByName(
            _get_latest_cases(affected_df)
        )

    def _append(self, cases_df: DataFrame) -> None:
        commit_no, parts = self._commits().latest([])
        self._commits().add(
            commit_no + 1, [*parts, self._write(cases_df, commit_no + 1)]
        )

    def _write(self, cases_df: DataFrame, commit_no: int) -> str:
        part = f"cases/{uuid.uuid4().hex}"
        cases_df.withColumn("commit_no", F.lit(commit_no)).write.parquet(
            f"{self.path}/{part}"
        )
        Folder(self.spark, self.path).claim(part)
        return part

    def _scan(self, parts: Sequence[str]) -> DataFrame:
        if not parts:
            return create_local_df(self.spark, [], _CASE_SCHEMA)
        return self.spark.read.schema(_CASE_SCHEMA).parquet(
            *[f"{self.path}/{part}" for part in parts]
        )

    def _commits(self) -> CommitLog:
        return CommitLog(self.spark, f"{self.path}/commits")

    def _refused_lines(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.path}/refused_lines",
            _REJECTED_LINE_SCHEMA,
            ["line_id"],
            "delivery_date",
        )


def _get_rejected_records(records_df: DataFrame) -> DataFrame:
    return get_rejected_records(records_df, also_required=("record_no",))


def _candidates(records_df: DataFrame) -> DataFrame:
    valid_df = clean_records(records_df.filter(F.col("record_no").isNotNull()))
    provenance = [
        "in_history",
        "delivered_at",
        "source_id",
        F.lit(0).alias("commit_no"),
    ]
    return valid_df.select("record_no", *MODEL_COLUMNS, *provenance)


def _get_latest_cases(candidates_df: DataFrame) -> DataFrame:
    # A null delivered_at sorts first, so deliveries override historical rows. Ties go to the latest commit.
    latest = F.max(
        F.struct("delivered_at", "source_id", "commit_no", *MODEL_COLUMNS)
    ).alias("latest")
    cases_df = candidates_df.groupBy("record_no").agg(
        latest, F.max("in_history").alias("in_history")
    )
    return cases_df.select("record_no", "in_history", "latest.*")
