"""Builders for small test inputs. All names and values are synthetic."""

import hashlib
import json
import math
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from servewatch.schemas import INPUT_TABLES

URI = "shop/score:v1"
START = datetime(2025, 3, 9, 5, tzinfo=UTC)


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after the start of the sample traffic."""
    return START + timedelta(seconds=seconds)


def make_endpoint_id(model: str = "m", uri: str = URI) -> str:
    return hashlib.sha256(f"{uri}|{model}".encode()).hexdigest()


def event(
    seq: int, second: float = 0, inputs=((1.0, 2.0),), outputs=None, **fields
) -> dict:
    """Build an inference event with valid defaults. Overrides in ``fields`` may make it invalid."""
    return {
        "seq": seq,
        "function_uri": URI,
        "model": "m",
        "when_text": at(second).strftime("%Y-%m-%d %H:%M:%S.%f"),
        "microsec": 10,
        "request": {
            "id": f"r{seq}",
            "inputs": [None if vector is None else list(vector) for vector in inputs],
        },
        "resp": {"outputs": [0.5] * len(inputs) if outputs is None else list(outputs)},
    } | fields


def to_wire_format(record: dict) -> dict:
    """Convert an event to wire format: drop the offset and null fields, and rename ``when_text`` to ``when``."""
    return {
        key.removesuffix("_text"): value
        for key, value in record.items()
        if key != "seq" and value is not None
    }


def make_message(seq: int, body: object, second: float = 0) -> dict:
    payload = body if body is None or isinstance(body, str) else json.dumps(body)
    return {"seq": seq, "received_at": at(second), "payload": payload}


def make_archive_row(seq: int, features: dict, second: float = 0, **fields) -> dict:
    timestamp = at(second)
    return {
        "seq": seq,
        "pos": 0,
        "endpoint_id": "e",
        "batch_timestamp": timestamp,
        "function_uri": URI,
        "model": "m",
        "event_time": timestamp,
        "request_id": f"r{seq}",
        "latency": 10,
        "prediction": 0.5,
        "named_features": features,
        "first_request": START,
        "last_request": timestamp,
        "error_count": 0,
    } | fields


def baseline(
    feature: str,
    counts: list[int],
    edges=None,
    endpoint_id: str = "e",
    kind: str = "feature",
    **fields,
):
    edges = [
        float(edge) for edge in (range(len(counts) + 1) if edges is None else edges)
    ]
    return {
        "endpoint_id": endpoint_id,
        "kind": kind,
        "feature": feature,
        "counts": counts,
        "edges": edges,
    } | fields


def make_document(
    doc_id: int, side: str, body: dict | str | None, syntax: str = "json", **fields
) -> dict:
    """Build a profile document from raw text or per-feature bin counts."""
    if isinstance(body, dict):
        body = json.dumps(
            {
                name: {"hist": [counts, list(range(len(counts) + 1))]}
                for name, counts in body.items()
            }
        )
    row = {
        "doc_id": doc_id,
        "endpoint_id": "e",
        "side": side,
        "created_at": START,
        "syntax": syntax,
        "body": body,
    }
    return row | fields


def make_df(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from rows. ``table`` is an input table name or a DDL schema; missing keys become null."""
    return spark.createDataFrame(_to_arrow(table, rows), INPUT_TABLES.get(table, table))


def write_folder(folder: Path, **tables: list[dict]) -> str:
    """Write the given input tables to ``folder`` as Parquet files and return its path."""
    for name, rows in tables.items():
        write_file(folder / f"{name}.parquet", name, rows)
    return str(folder)


def write_file(path: Path, table: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow(table, rows), path)


def load(data_dir: str, table: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist(
        maps_as_pydicts="strict"
    )


def is_finite(value: float | None) -> bool:
    return value is not None and math.isfinite(value)


def finite_values(archive: list[dict]) -> dict[tuple[str, str], list[float]]:
    """Group the finite values in archive rows by endpoint and feature."""
    values_by_key = {}
    for row in archive:
        for name, value in row["named_features"].items():
            if is_finite(value):
                values_by_key.setdefault((row["endpoint_id"], name), []).append(value)
    return values_by_key


def _to_arrow(table: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(INPUT_TABLES.get(table, table)))
    )
