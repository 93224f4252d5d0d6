"""Helpers for building small test tables and comparing results. All rows built here are synthetic."""

import json
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerline import Namespace, runtime
from ledgerline.sources.files import EXPORTED_TABLES, get_export_path

DAY = 86400
AS_OF = 1745107200
MONTH_START = 1743465600

# Treat even a few rows as a skewed group and disable broadcasts to exercise the large-data plans.
LARGE_DATA_CONFIG = {
    runtime.SLICE_ROWS_SETTING: 4,
    runtime.BROADCAST_BYTES_SETTING: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

# Statement record fields that are not in the schema, including some named like partition columns.
WIDE_RECORD_FIELDS = {f"key{n}": n for n in range(1500)} | {
    "ledger_load_id": "x",
    "Ledger_Load_No": 7,
    "ledger_load_id_": True,
}


def clock(epoch_seconds):
    """Convert epoch seconds to a naive UTC datetime."""
    return datetime(1970, 1, 1) + timedelta(seconds=epoch_seconds)


def make_raw_row(id, time, **overrides):
    defaults = {
        "account_id": "a",
        "description": "Shop",
        "originalmcc": 5411,
        "amount": -100,
        "balance": 0,
    }
    return (
        defaults | {"id": id, "time": time, "loaded_at": clock(time + 60)} | overrides
    )


def make_staged_row(trn_id, trn_unix=0, **overrides):
    defaults = {
        "account_id": "a",
        "category": "Other",
        "comment": "Other",
        "handle_marker": True,
    }
    key_fields = {"trn_id": trn_id, "trn_unix": trn_unix, "ts": clock(trn_unix + 7200)}
    return defaults | key_fields | {"amount": Decimal("-1.00")} | overrides


def make_response(response_id, body, **overrides):
    """Build an API response row. A list body is serialized as JSON."""
    defaults = {
        "run_id": 1,
        "account_id": "a",
        "from_unix": 0,
        "to_unix": AS_OF,
        "status": 200,
    }
    key_fields = {"response_id": response_id, "request_id": response_id}
    body_text = json.dumps(body) if isinstance(body, list) else body
    return (
        defaults
        | key_fields
        | {"requested_at": clock(AS_OF + response_id), "body": body_text}
        | overrides
    )


def reply(seq, trn_id, data, at=None):
    replied_at = clock(seq if at is None else at)
    return {
        "seq": seq,
        "trn_id": trn_id,
        "owner_id": 1,
        "replied_at": replied_at,
        "data": data,
    }


def make_patch(seq, trn_id, at=None, **assignments):
    received_at = clock(seq if at is None else at)
    return {
        "seq": seq,
        "trn_id": trn_id,
        "received_at": received_at,
        "body": json.dumps({"set_dict": assignments}),
    }


def make_bulk_edit(seq, assignments, conditions, account_id="a"):
    json_fields = {
        "set_dict": json.dumps(assignments),
        "condition_dict": json.dumps(conditions),
    }
    return {"seq": seq, "account_id": account_id} | json_fields


def make_mcc_dictionary_body(*codes, name="Grocery"):
    group = {"type": "RT", "description": "Retail"}
    return json.dumps(
        [
            {
                "mcc": code,
                "group": group,
                "shortDescription": name,
                "fullDescription": name,
            }
            for code in codes
        ]
    )


def _to_arrow_table(schema, records):
    return pa.Table.from_pylist(list(records), to_arrow_schema(schema))


def make_df(spark, schema, records):
    """Create a DataFrame from dicts. Missing keys become nulls."""
    return spark.createDataFrame(_to_arrow_table(schema, records), schema)


def populate_tables(namespace, **tables):
    """Append dict records to each table, identified by its default name."""
    for name, records in tables.items():
        namespace.append(name, make_df(namespace.spark, EXPORTED_TABLES[name], records))


def write_export(folder, **tables):
    """Write the given rows as a Parquet export and return its path. Omitted tables are written empty."""
    for name, schema in EXPORTED_TABLES.items():
        pq.write_table(
            _to_arrow_table(schema, tables.get(name, ())),
            get_export_path(str(folder), name),
        )
    return str(folder)


def read_exported_records(folder, name):
    """Read an exported table as a list of dicts."""
    return pq.read_table(get_export_path(folder, name)).to_pylist()


def collect_dicts(df):
    return df.toArrow().to_pylist()


def values(df, *columns):
    """Collect columns as a sorted list of tuples, or of scalars if one column is given. Nulls sort first."""
    rows = [
        tuple(row.values()) for row in collect_dicts(df.select(*columns or df.columns))
    ]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def to_multiset(rows):
    """Count the occurrences of each row, rounding floats to 12 significant digits."""
    return Counter(
        tuple(float(f"{v:.12g}") if isinstance(v, float) else v for v in row)
        for row in rows
    )


def run_sql(folder, statement):
    """Run a DuckDB statement against an export and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in EXPORTED_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{get_export_path(folder, name)}'"
            )
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def corrupt_table_files(namespace, *tables):
    """Deliberately corrupt the current data files of the given test tables so that reading any of them fails."""
    for table in tables:
        for file in namespace.read(table).inputFiles():
            Path(urlparse(file).path).write_bytes(b"not parquet")


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, changed):
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stopped_after_writing(table):
    """Simulate a crash in the enclosed job immediately after its first write to the given table."""

    def inject_failure(write):
        def write_then_fail(namespace, name, *args, **kwargs):
            load = write(namespace, name, *args, **kwargs)
            if name == table:
                raise RuntimeError("stopped by the test")
            return load

        return write_then_fail

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        for method in ("append", "replace", "replace_partitions"):
            monkeypatch.setattr(
                Namespace, method, inject_failure(getattr(Namespace, method))
            )
        yield
