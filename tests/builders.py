"""Test data builders. All people, addresses and hosts are fictional."""

import json
from datetime import date, datetime, time
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.schemas import (
    DOUBLE,
    LONG,
    STAGING_USERS_SCHEMA,
    TEXT,
    TIME,
    USER_JSON_PATHS,
    schema,
)
from starloom.sources.catalog import DECLARED_SCHEMAS

DAY_1, DAY_2, DAY_3, DAY_4, DAY_5 = (date(2026, 6, day) for day in range(8, 13))

_SCHEMAS = {
    **DECLARED_SCHEMAS,
    "customer": schema(c_custkey=LONG, c_name=TEXT, c_mktsegment=TEXT),
    "orders": schema(
        o_orderkey=LONG, o_custkey=LONG, o_totalprice=DOUBLE, o_orderdate=TIME
    ),
}


def user(uuid: str | None, **overrides) -> dict:
    """Build a flat user record that passes every check and produces a fact row, unless ``overrides`` invalidate it."""
    return {
        "uuid": uuid,
        "username": "robin7",
        "title": "Mx",
        "first_name": "Robin",
        "last_name": "Tester",
        "gender": "other",
        "email": "robin@mail.example",
        "phone": "020-555-0101",
        "cell": "060-555-0102",
        "nationality": "XA",
        "street_number": 12,
        "street_name": "Mill Lane",
        "city": "Northby",
        "state": "Upland",
        "country": "Examplia",
        "postcode": "40100",
        "latitude": "48.25",
        "longitude": "-11.5",
        "timezone_offset": "-1:00",
        "timezone_desc": "Upland Time",
        "dob_date": "2008-02-29",
        "dob_age": 18,
        "registered_date": "2021-02-28",
        "registered_age": 5,
        **overrides,
    }


def nested(flat_record: dict) -> dict:
    """Convert a flat user record to the nested format returned by the API."""
    record = {}
    for name, path in USER_JSON_PATHS.items():
        *parent_keys, leaf_key = path.split(".")
        node = record
        for key in parent_keys:
            node = node.setdefault(key, {})
        node[leaf_key] = flat_record[name]
    return record


def make_response_body(*users: dict) -> str:
    """Build a JSON response body from flat user records."""
    return json.dumps(
        {
            "results": [nested(record) for record in users],
            "info": {"results": len(users)},
        }
    )


def make_response(
    response_id: int, body: str | None, run_date: date = DAY_1, **overrides
) -> dict:
    """Build a response log row for a successful first attempt, then apply ``overrides``."""
    return {
        "response_id": response_id,
        "request_id": response_id,
        "attempt": 1,
        "run_date": run_date,
        "requested_at": datetime.combine(run_date, time(0, 5)),
        "url": "https://users.example/api",
        "http_status": 200,
        "elapsed_ms": 100,
        "body": body,
        **overrides,
    }


def landed(runs: dict[date, list[dict]]) -> list[dict]:
    """Convert each run's flat user records to landed records with sequential IDs."""
    dated_records = [
        (run_date, record) for run_date, users in runs.items() for record in users
    ]
    return [
        {
            "record_id": record_id,
            "run_date": run_date,
            "extracted_at": datetime.combine(run_date, time(0, 5)),
            **record,
        }
        for record_id, (run_date, record) in enumerate(dated_records, 1)
    ]


def make_df(
    spark: SparkSession,
    rows: list[dict],
    table_schema: StructType = STAGING_USERS_SCHEMA,
) -> DataFrame:
    """Create a DataFrame from the rows, filling missing columns with null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(table_schema)), table_schema
    )


def write_parquet(path: Path, rows: list[dict], table_schema: StructType) -> None:
    """Write the rows to a single Parquet file without using Spark."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(table_schema)), path)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write each table to ``folder`` as Parquet and return the path for use as a ``data_dir``."""
    for name, rows in tables.items():
        write_parquet(folder / f"{name}.parquet", rows, _SCHEMAS[name])
    return str(folder)
