"""Tests for parsing wide CSV extracts, using Python's csv module as the reference. All records are synthetic."""

import csv
import gzip
import io
import random
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from blotter.operators.deliveries import EXPORT_FIELDS
from blotter.plans.deliveries import load_csv_extract
from blotter.sources.extracts import COLUMN_TITLES, land_extracts, read_extract
from tests.samples import table


def cast_value(text: str | None, type_name: str) -> str | int | float | None:
    if type_name == "int":
        return (
            int(text)
            if re.fullmatch(r"[+-]?[0-9]+", text or "")
            and -(2**31) <= int(text) < 2**31
            else None
        )
    if type_name == "double":
        return (
            float(text) if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text or "") else None
        )
    return text or None


def parse_records(files: dict[str, str]) -> Counter:
    return Counter(
        (
            file_name,
            *[
                cast_value(record.get(header), EXPORT_FIELDS[name])
                for name, header in COLUMN_TITLES.items()
            ],
        )
        for file_name, text in files.items()
        for record in csv.DictReader(io.StringIO(text, newline="\n"))
    )


def random_extract(seed: int, n_records: int) -> str:
    rng, buffer = random.Random(seed), io.StringIO()
    headers = [
        *list(COLUMN_TITLES.values())[seed % 2 :],
        "Narrative",
        "lat ",
        "Vict Age, stated",
    ]
    writer = csv.writer(
        buffer,
        lineterminator="\n",
        quoting=csv.QUOTE_ALL if seed % 3 == 0 else csv.QUOTE_MINIMAL,
    )
    writer.writerow(rng.sample(headers, len(headers)))
    for _ in range(n_records):
        n_fields = rng.choice([0, 1, 5, *[len(headers)] * 5, 20])
        writer.writerow(
            "".join(rng.choices('"""\n\n,,\\ é#179.-', k=rng.randrange(5)))
            for _ in range(n_fields)
        )
    return buffer.getvalue()


def test_sample_extract_columns_are_resolved_by_header(spark, small_data):
    files = defaultdict(str)
    for line in (
        pq.read_table(f"{small_data}/extract_lines.parquet")
        .sort_by("line_no")
        .to_pylist()
    ):
        files[line["file_name"]] += line["line_text"] + "\n"
    assert Counter(
        map(tuple, load_csv_extract(spark, small_data).collect())
    ) == parse_records(files)


def test_large_extract_is_split_on_record_boundaries(spark):
    files = {"a [1] 100%.csv": random_extract(0, 60), "b/2*.csv": random_extract(1, 60)}
    files["bare.csv"] = random_extract(2, 0)
    files["long.csv"] = (
        random_extract(4, 0) + '"' + "line\n" * 100 + '",' + "7," * 12 + "\n"
    )
    lines = [
        {"file_name": file_name, "line_no": line_no, "line_text": line}
        for file_name, text in files.items()
        for line_no, line in enumerate(text.split("\n")[:-1], 1)
    ]
    records_df = read_extract(
        spark,
        land_extracts(table(spark, "extract_lines", lines), lines_per_part=25),
        landed=True,
    )
    assert Counter(map(tuple, records_df.collect())) == parse_records(files)
    assert len(records_df.inputFiles()) > 12


def test_reads_directory_of_plain_and_gzipped_extracts(spark, tmp_path):
    files = {
        "one +1.csv": random_extract(5, 1500),
        "two.csv.gz": random_extract(6, 1500),
    }
    (tmp_path / "one +1.csv").write_text("\ufeff" + files["one +1.csv"])
    (tmp_path / "two.csv.gz").write_bytes(gzip.compress(files["two.csv.gz"].encode()))
    assert Counter(
        map(tuple, read_extract(spark, str(tmp_path)).collect())
    ) == parse_records(files)


def test_rejects_extract_missing_required_column(spark, tmp_path):
    (tmp_path / "short.csv").write_text(random_extract(1, 3).replace("LON", "Lon", 1))
    with pytest.raises(ValueError, match="short.csv has no column titled 'LON'"):
        read_extract(spark, str(tmp_path / "short.csv"))
