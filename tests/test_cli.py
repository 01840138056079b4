"""End-to-end CLI tests, from CSV ingestion to published predictions."""

import pytest

from blotter.cli import STREAM_STARTERS, main
from blotter.plans.catalog import JOBS
from blotter.sources.topics import FolderTopic
from blotter.streaming.archive import archive_table
from blotter.streaming.deliveries import record_table
from blotter.streaming.live_tables import area_trend_table
from tests.comparing import rows
from tests.samples import (
    HEADER,
    timestamp_at,
    make_message,
    make_csv_line,
    report,
    table,
    write_table,
)

TRAINING_ARGS = "--hidden 8 --dropout --learning-rate 0.05 --batch-size 16 --max-epochs 4 --n-shares 2"


@pytest.fixture
def run(spark):
    return lambda command: main(command.split(), spark)


@pytest.fixture
def inputs(spark, tmp_path):
    """Create a CSV delivery of high-severity thefts and low-severity frauds, and a topic with one report of each."""
    lines = [
        make_csv_line(
            f"C{n}", crm_cd_desc=["THEFT", "FRAUD"][n % 2], part_1_2=str(1 + n % 2)
        )
        for n in range(200)
    ]
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "week.csv").write_text("\n".join([HEADER, *lines]))
    messages = [make_message(1, report()), make_message(2, report(crime_type="FRAUD"))]
    FolderTopic(f"{tmp_path}/reports").publish(
        table(spark, "report_messages", messages)
    )
    return tmp_path


def test_subcommands_chain_through_output_directories(spark, run, inputs, capsys):
    deliveries_arg = f"--deliveries {inputs}/csv"
    home_arg = f"--home {inputs}/home"
    run(f"features {deliveries_arg} --output {inputs}/features")
    run(f"ingest {deliveries_arg} --folder {inputs}/ingest --drain")
    run(f"train {deliveries_arg} {home_arg} {TRAINING_ARGS}")
    run(f"promote {home_arg} --version 1")
    run(f"evaluate {deliveries_arg} {home_arg}")
    run(
        f"serve {home_arg} --source {inputs}/reports --sink {inputs}/scores --folder {inputs}/serve --drain"
    )
    run(f"trend {home_arg} --source {inputs}/reports --folder {inputs}/trend --drain")
    run(f"follow archive --source {inputs}/scores --folder {inputs}/kept --drain")
    run(f"compact-archive --folder {inputs}/kept --before 2025-02-01")

    assert (
        "200 vectors of width 8\nregistered severity_full version 1"
        in capsys.readouterr().out
    )
    assert record_table(spark, f"{inputs}/ingest").read().count() == 200
    assert rows(
        area_trend_table(spark, f"{inputs}/trend").read().select("n_reports")
    ) == [(2,)]
    severities = dict(
        rows(
            archive_table(spark, f"{inputs}/kept")
            .read()
            .select("crime_type", "severity")
        )
    )
    assert severities["THEFT"] < 0.5 < severities["FRAUD"]


def test_system_command_runs_full_pipeline(spark, run, inputs):
    topic_args = f"--source {inputs}/reports --sink {inputs}/scores"
    run(
        f"system --deliveries {inputs}/csv {topic_args} --folder {inputs}/home {TRAINING_ARGS} --drain"
    )
    assert FolderTopic(f"{inputs}/scores").read(spark).count() == 2
    assert archive_table(spark, f"{inputs}/home").read().count() == 2


def test_publish_is_idempotent(spark, run, tmp_path):
    requests = [
        {"request_id": n, "received_at": timestamp_at(), "body": body}
        for n, body in enumerate([report(), "{}"])
    ]
    requests_arg = f"--requests {write_table(tmp_path, 'intake_requests', requests)}/intake_requests.parquet"
    for _ in range(2):
        run(f"publish {requests_arg} --sink {tmp_path}/reports --folder {tmp_path}")
    assert rows(
        FolderTopic(f"{tmp_path}/reports").read(spark).select("message_id")
    ) == [(0,)]


@pytest.mark.parametrize("stream", STREAM_STARTERS)
def test_follow_handles_empty_topic(run, tmp_path, stream):
    run(f"follow {stream} --source {tmp_path}/silent --folder {tmp_path}/out --drain")
    assert (tmp_path / "out" / "checkpoint").exists()


def test_unknown_option_error_lists_valid_options(run, odd_data):
    with pytest.raises(SystemExit, match="n_bins"):
        run(f"run score_calibration --data {odd_data} --set bins=3")


def test_list_shows_every_job_with_description(run, capsys):
    run("list")
    assert [
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if line.endswith(".")
    ] == list(JOBS)
