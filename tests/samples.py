"""Builders for test rows. All incidents, locations, reports and models are synthetic."""

import json
import math
from datetime import datetime, timedelta, timezone
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from blotter.frames import create_local_df
from blotter.sources.tables import SCHEMAS

START = datetime(2025, 1, 1, tzinfo=timezone.utc)
HEADER = (
    "Record No,Date Rptd,DATE OCC,TIME OCC,AREA NAME,Part 1-2,Crm Cd Desc,Vict Age,Vict Sex,Premis Desc,Weapon Desc,"
    "LAT,LON"
)
# Sentinel value that omits a field from the JSON payload.
ABSENT = object()


def timestamp_at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from 2025-01-01 00:00 UTC."""
    return START + timedelta(**offset)


def incident(incident_id: int, **overrides) -> dict:
    return {
        "incident_id": incident_id,
        "record_no": f"C{incident_id}",
        "date_rptd": "01/03/2024 12:00:00 AM",
        "date_occ": "01/02/2024 12:00:00 AM",
        "time_occ": 930,
        "area_name": "North",
        "part_1_2": 1,
        "crm_cd_desc": "THEFT",
        "vict_age": 30,
        "vict_sex": "F",
        "lat": 34.0,
        "lon": -118.25,
    } | overrides


def make_csv_line(record_no: str, **overrides: str) -> str:
    """Build a CSV line. Overrides are inserted verbatim, without quoting."""
    fields = {
        "record_no": record_no,
        "date_rptd": "2025-01-03",
        "date_occ": "01/02/2025 12:00:00 AM",
        "time_occ": "0930",
        "area_name": "North",
        "part_1_2": "1",
        "crm_cd_desc": "THEFT",
        "vict_age": "30",
        "vict_sex": "F",
        "premis_desc": "HOUSE",
        "weapon_desc": "",
        "lat": "34.0",
        "lon": "-118.25",
    }
    return ",".join((fields | overrides).values())


def make_delivery_rows(
    file_name: str, lines: list[str], first_id: int = 1, day: int = 0
) -> list[dict]:
    return [
        {
            "line_id": first_id + n,
            "file_name": file_name,
            "delivered_at": timestamp_at(days=day),
            "line_no": n + 1,
        }
        | {"line_text": line}
        for n, line in enumerate([HEADER, *lines])
    ]


def report(**overrides) -> str:
    fields = {
        "crime_type": "THEFT",
        "coordinates": {"lat": 34.0, "lon": -118.25},
        "timestamp": "2025-01-01T00:00:00Z",
        "area_name": "North",
        "victim_age": 30,
    }
    return _to_json(fields | overrides)


def prediction(event_time: datetime = START, **overrides) -> str:
    fields = {
        "coordinates": {"lat": 34.0, "lon": -118.25},
        "severity": 0.25,
        "crime_type": "THEFT",
        "timestamp": str(event_time.timestamp()),
    }
    return _to_json(fields | overrides)


def make_message(
    message_id: int, payload: str | bytes | None, enqueued_at: datetime = START
) -> dict:
    return {
        "message_id": message_id,
        "topic_partition": message_id % 3,
        "topic_offset": 100 + message_id,
        "enqueued_at": enqueued_at,
        "payload": payload.encode() if isinstance(payload, str) else payload,
    }


def make_model_version(
    version_id: int,
    name: str,
    version_no: int,
    stage: str,
    inputs: list[tuple],
    hidden_sizes: tuple,
) -> dict:
    """Build a model registry row with random weights."""
    rng = np.random.default_rng(version_id)
    layers = []
    sizes = [len(inputs), *hidden_sizes, 1]
    for layer_index, (n_inputs, n_units) in enumerate(zip(sizes, sizes[1:])):
        layer = {"weights": rng.normal(0, 2 / n_inputs**0.5, (n_units, n_inputs))}
        layer["bias"] = rng.normal(0, 0.3, n_units)
        if layer_index < len(hidden_sizes):
            layer |= {
                param: rng.uniform(0.2, 1, n_units)
                for param in ("gamma", "beta", "moving_mean", "moving_var")
            }
        layers.append({param: array.tolist() for param, array in layer.items()})
    return {
        "version_id": version_id,
        "model_name": name,
        "version_no": version_no,
        "stage": stage,
        "registered_at": START,
        "inputs": [
            dict(zip(("field", "category", "low", "high"), slot)) for slot in inputs
        ],
        "layers": layers,
    }


def compute_reference_score(layers: list[dict], values: list[float]) -> float:
    """Score a feature vector with a pure-Python forward pass through a registered model's layers."""
    for layer in layers:
        sums = [
            math.sumprod(weights, values) + bias
            for weights, bias in zip(layer["weights"], layer["bias"])
        ]
        if layer.get("gamma") is None:
            return (1 + math.tanh(sums[0] / 2)) / 2
        bn_inputs = zip(
            sums,
            layer["gamma"],
            layer["beta"],
            layer["moving_mean"],
            layer["moving_var"],
        )
        values = [
            gamma * (max(z, 0) - mean) / math.sqrt(var + 0.001) + beta
            for z, gamma, beta, mean, var in bn_inputs
        ]
    raise ValueError("the network has no output layer")


def table(spark, name: str, rows: list[dict]):
    """Create a DataFrame from rows using the named input table's schema."""
    return create_local_df(spark, rows, SCHEMAS[name])


def write_table(data_dir: Path, name: str, rows: list[dict]) -> str:
    """Write rows as a Parquet input table and return the data directory."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def _to_json(fields: dict) -> str:
    return json.dumps(
        {name: value for name, value in fields.items() if value is not ABSENT}
    )
