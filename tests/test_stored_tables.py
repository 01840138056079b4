"""Tests for CSV ingestion, table storage and the shared workspace."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from blotter.frames import create_local_df
from blotter.jobs.cases import CaseTable
from blotter.jobs.publishing import read_rejected_requests, read_rejected_reports
from blotter.jobs.rescoring import scored_report_table
from blotter.operators.deliveries import parse_records
from blotter.operators.reports import decode_reports, scorable
from blotter.plans import deliveries, deliveries_sql, reports, serving
from blotter.sources import files
from blotter.sources.batch_table import BatchTable
from blotter.sources.exports import ExportFolder, land_exports
from blotter.sources.files import CommitLog
from blotter.sources.keyed_table import KeyedTable
from blotter.sources.tables import read_table
from blotter.sources.topics import FolderTopic
from blotter.workspace import materialize, shared_folder
from tests.comparing import assert_tables_equal, rows, run_sql
from tests.samples import (
    HEADER,
    make_delivery_rows,
    incident,
    make_csv_line,
    table,
    write_table,
)

SCHEMA = "key int, value string, day date"
MONDAY = date(2025, 1, 6)
TUESDAY = date(2025, 1, 7)


def make_df(spark, *values):
    return create_local_df(
        spark, [dict(zip(("key", "value", "day"), row)) for row in values], SCHEMA
    )


def test_each_delivery_is_written_once_as_single_file_in_line_order(spark, tmp_path):
    lines = [make_csv_line(f"C{n}") for n in range(50)] + ["", '"quoted, text"']
    shuffled_df = table(
        spark,
        "export_lines",
        (make_delivery_rows("a.csv", lines) + make_delivery_rows("b.csv", [], 99))[
            ::-1
        ],
    ).repartition(4)
    land_exports(shuffled_df, str(tmp_path))
    land_exports(shuffled_df, str(tmp_path))
    (part_file,) = (tmp_path / "file_name=a.csv").glob("part-*")
    assert part_file.read_text().splitlines() == [HEADER, *lines]


def test_reads_plain_csv_with_bom_and_crlf_line_endings(spark, tmp_path):
    (tmp_path / "week 1+2.csv").write_bytes(
        f"\ufeff{HEADER}\r\n{make_csv_line('C1')}\r\n".encode()
    )
    records_df = parse_records(ExportFolder(str(tmp_path)).read(spark))
    assert rows(records_df.select("file_name", "record_no", "lon")) == [
        ("week 1+2.csv", "C1", -118.25)
    ]


def test_quarantine_records_file_line_and_reason(spark, tmp_path):
    invalid_line = make_csv_line("C2", date_occ="soon", vict_age="")
    data_dir = write_table(
        tmp_path,
        "export_lines",
        make_delivery_rows("a.csv", [make_csv_line("C1"), invalid_line]),
    )
    deliveries.audit_export_files(spark, data_dir, output=str(tmp_path))
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert rows(quarantine_df) == [
        ("a.csv", 3, invalid_line, "date_occ unreadable, vict_age missing")
    ]


def test_batch_append_is_idempotent(spark, tmp_path):
    target = BatchTable(spark, f"{tmp_path}/table", SCHEMA, partition_column="day")
    assert rows(target.read()) == []
    target.append(make_df(spark, (1, "a", MONDAY)), 0)
    for _ in range(2):
        target.append(make_df(spark, (2, "b", MONDAY), (3, "c", TUESDAY)), 1)
    assert rows(target.read()) == [
        (1, "a", MONDAY),
        (2, "b", MONDAY),
        (3, "c", TUESDAY),
    ]
    tuesday_df = target.read_partitions([TUESDAY, date(2025, 1, 8)])
    assert rows(tuesday_df) == [(3, "c", TUESDAY)]
    assert len(tuesday_df.inputFiles()) == 1


def test_upsert_rewrites_only_affected_partitions_and_preserves_reader_snapshot(
    spark, tmp_path
):
    target = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], "day")
    target.upsert(
        make_df(spark, (1, "a", MONDAY), (2, "b", TUESDAY), (3, "c", TUESDAY))
    )
    snapshot_df = target.read()
    snapshot_dirs = target.current_folders()
    for value in "wxyz":
        target.upsert(make_df(spark, (2, value, TUESDAY), (4, value, TUESDAY)))
    target.upsert(make_df(spark))
    assert rows(target.read()) == [
        (1, "a", MONDAY),
        (2, "z", TUESDAY),
        (3, "c", TUESDAY),
        (4, "z", TUESDAY),
    ]
    assert target.current_folders()[str(MONDAY)] == snapshot_dirs[str(MONDAY)]
    assert rows(snapshot_df.select("value")) == [("a",), ("b",), ("c",)]


def test_old_versions_are_deleted_only_by_the_run_that_wrote_them(
    spark, tmp_path, monkeypatch
):
    target = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], "day", keep_versions=2)
    target.upsert(make_df(spark, (1, "a", MONDAY), (2, "b", TUESDAY)))
    previous_run_dir = target.current_folders()[str(TUESDAY)]
    monkeypatch.setattr(files, "_made_in_this_run", set())
    for value in "stuvwxyz":
        target.upsert(make_df(spark, (2, value, TUESDAY)))
    assert rows(target.read()) == [(1, "a", MONDAY), (2, "z", TUESDAY)]
    assert target.superseded_folders() == {previous_run_dir}
    assert (
        len(list(tmp_path.glob("data/*")))
        == len(list(tmp_path.glob("commits/*.json")))
        == 3
    )


def test_compaction_is_retryable_and_tolerates_replayed_batches(
    spark, tmp_path, monkeypatch
):
    target = BatchTable(spark, str(tmp_path), SCHEMA, partition_column="day")
    batches = [make_df(spark, (n, "a", MONDAY), (n, "b", TUESDAY)) for n in range(4)]
    target.append(batches[0], 0)
    monkeypatch.setattr(files, "_made_in_this_run", set())
    target.append(batches[1], 1)
    target.append(batches[2], 2)
    rows_before = rows(target.read())
    tuesday_files = target.read_partitions([TUESDAY]).inputFiles()
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(CommitLog, "add", lambda *_: 1 / 0)
        target.compact([str(MONDAY)])
    assert rows(target.read()) == rows_before

    assert target.compact([str(MONDAY)]) == [f"{tmp_path}/day={MONDAY}/batch_id=0"]
    assert sorted(target.read_partitions([TUESDAY]).inputFiles()) == sorted(
        tuesday_files
    )
    target.append(batches[2], 2)
    assert rows(target.read()) == rows_before
    target.append(batches[3], 3)
    target.compact([str(MONDAY)])
    assert rows(target.read()) == sorted(rows_before + rows(batches[3]))
    assert sorted(
        file.parent.name for file in tmp_path.glob(f"day={MONDAY}/*/part-*")
    ) == ["batch_id=-2", "batch_id=0"]


def test_failed_upsert_leaves_table_unchanged_and_is_retryable(
    spark, tmp_path, monkeypatch
):
    target = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], "day")
    updates_df = make_df(spark, (1, "new", MONDAY))
    target.upsert(make_df(spark, (1, "old", MONDAY), (2, "other", MONDAY)))
    with pytest.raises(PySparkException):
        target.upsert(
            updates_df.repartition(2).withColumn(
                "value", F.raise_error("stopped").cast("string")
            )
        )
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(KeyedTable, "_commit", lambda *_: 1 / 0)
        target.upsert(updates_df)
    assert rows(target.read()) == [(1, "old", MONDAY), (2, "other", MONDAY)]
    target.upsert(updates_df)
    assert rows(target.read()) == [(1, "new", MONDAY), (2, "other", MONDAY)]


def test_delivery_merge_is_idempotent_and_order_independent(spark, odd_data, tmp_path):
    cases = CaseTable(spark, str(tmp_path))
    lines_df = read_table(spark, odd_data, "export_lines")
    cases.start_from(read_table(spark, odd_data, "incidents"))
    for batch_df in (
        lines_df.filter("file_name = '007'"),
        lines_df.filter("file_name <> '007'"),
        lines_df,
    ):
        cases.merge(batch_df)
    assert_tables_equal(
        cases.read(), run_sql(deliveries_sql.MERGE_EXPORTS_INTO_HISTORY, odd_data)
    )
    is_missing_key = F.col("reason") == "record_no missing"
    assert (
        rows(cases.read_refused_lines().filter(is_missing_key).select("line_text"))
        == [(make_csv_line(""),)] * 2
    )
    assert cases.read_refused_incidents().filter(is_missing_key).count() == 1


def test_merges_and_history_changes_apply_without_rewriting_existing_files(
    spark, tmp_path
):
    cases = CaseTable(spark, str(tmp_path))
    cases.start_from(table(spark, "incidents", [incident(n) for n in (1, 2, 3)]))
    history_files = set(tmp_path.glob("cases/*/part-*"))
    cases.merge(
        table(
            spark,
            "export_lines",
            make_delivery_rows(
                "a.csv", [make_csv_line(n, vict_age="40") for n in ("C2", "C4")]
            ),
        )
    )
    cases.start_from(
        table(
            spark,
            "incidents",
            [incident(n, vict_age=20) for n in (1, 2, 4, 5)] + [incident(3)],
        )
    )
    added_files = set(tmp_path.glob("cases/*/part-*")) ^ history_files
    assert rows(spark.read.parquet(*map(str, added_files)).select("record_no")) == [
        (f"C{n}",) for n in (1, 2, 4, 4, 5)
    ]

    expected = [
        ("history", 20),
        ("updated", 40),
        ("history", 30),
        ("updated", 40),
        ("history", 20),
    ]
    for _ in range(2):
        assert [
            row[1:]
            for row in rows(cases.read().select("record_no", "origin", "vict_age"))
        ] == expected
        assert cases.compact() == []
    assert len(list(tmp_path.glob("cases/*"))) == 1


def test_rescoring_is_idempotent_and_rewrites_only_affected_partitions(
    spark, small_data, tmp_path
):
    first_run_df = serving.rescore_archive_upsert(
        spark, small_data, output=str(tmp_path)
    )
    dirs_before = scored_report_table(spark, str(tmp_path)).current_folders()
    assert_tables_equal(
        serving.rescore_archive_upsert(spark, small_data, output=str(tmp_path)),
        first_run_df,
    )
    dirs_after = scored_report_table(spark, str(tmp_path)).current_folders()
    staging_version = first_run_df.agg(F.max("version_no")).first()[0]
    rescored_dates = {
        str(row.event_date)
        for row in first_run_df.collect()
        if row.version_no == staging_version
    }
    assert (
        {day for day in dirs_before if dirs_after[day] != dirs_before[day]}
        == rescored_dates
        != set(dirs_before)
    )


def test_rejected_requests_retain_body_and_validation_errors(spark, odd_data, tmp_path):
    reports.intake_and_publish_reports(spark, odd_data, output=str(tmp_path))
    rejected_df = read_rejected_requests(spark, str(tmp_path))
    assert (
        rejected_df.drop("faults")
        .exceptAll(read_table(spark, odd_data, "intake_requests"))
        .isEmpty()
    )
    errors_df = rejected_df.select("request_id", F.inline("faults"), "sender")
    assert_tables_equal(errors_df, reports.intake_rejection_reasons(spark, odd_data))


def test_partner_report_is_either_published_as_scorable_or_rejected(
    spark, odd_data, tmp_path
):
    reports.publish_partner_reports(spark, odd_data, output=str(tmp_path))
    published_df = scorable(
        decode_reports(FolderTopic(f"{tmp_path}/reports").read(spark))
    )
    rejected_df = read_rejected_reports(spark, str(tmp_path)).select(
        "report_id", "timestamp_ms"
    )
    source_df = (
        read_table(spark, odd_data, "partner_reports")
        .select("report_id", "timestamp_ms")
        .distinct()
    )
    assert_tables_equal(
        rejected_df.union(
            published_df.select("message_id", F.unix_millis("event_time"))
        ),
        source_df,
    )


def test_materialize_writes_to_shared_folder(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert all(
        file.startswith(shared_dir.as_uri())
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_shared_folder_requires_checkpoint_dir_outside_local_mode():
    def make_fake_session(master: str):
        return SimpleNamespace(
            conf={},
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        )

    assert Path(shared_folder(make_fake_session("local[4]"))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_fake_session("yarn"))
