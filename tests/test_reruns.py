"""Tests that nightly jobs reusing an output directory are idempotent and match a fresh run when the input grows."""

from dataclasses import replace
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from blotter.jobs.publishing import publish_requests
from blotter.jobs.system import SystemSettings
from blotter.sources.topics import FolderTopic
from tests.comparing import rows
from tests.samples import timestamp_at, report, table

GROWING_TABLES = (
    "export_lines",
    "intake_requests",
    "partner_reports",
    "report_messages",
)


@pytest.fixture(scope="module")
def half_data(small_data, tmp_path_factory) -> str:
    """Write the sample tables with only even IDs to simulate an earlier snapshot."""
    data_dir = tmp_path_factory.mktemp("half")
    Path(data_dir, "model_versions.parquet").symlink_to(
        Path(small_data, "model_versions.parquet")
    )
    for name in GROWING_TABLES:
        full_table = pq.read_table(f"{small_data}/{name}.parquet")
        pq.write_table(
            full_table.filter(pc.equal(pc.bit_wise_and(full_table[0], 1), 0)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def requests(spark, *ages: int):
    records = [
        {"request_id": n, "received_at": timestamp_at(), "body": report(victim_age=age)}
        for n, age in enumerate(ages)
    ]
    return table(spark, "intake_requests", records)


def test_publish_recovers_after_crash_and_rejects_reused_request_id(
    spark, tmp_path, monkeypatch
):
    topic = FolderTopic(f"{tmp_path}/topic")
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(FolderTopic, "publish", lambda *_: 1 / 0)
        publish_requests(requests(spark, 30), topic, str(tmp_path))
    publish_requests(requests(spark, 30, 31), topic, str(tmp_path))
    with pytest.raises(ValueError, match="request_id 1 was handled before"):
        publish_requests(requests(spark, 30, 99, 32), topic, str(tmp_path))
    assert rows(topic.read(spark).select("message_id")) == [(0,), (1,)]
