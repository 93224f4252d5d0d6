"""Edge-case tests for column expressions. The malformed inputs are synthetic."""

import csv
import io
import random
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, transform

from ledgerline.functions import assignments, csv_text, json_text, money, text, times
from ledgerline.schemas import (
    TIMESTAMP_NTZ,
    BOOLEAN,
    LONG,
    MONEY,
    STAGING_SCHEMA,
    STRING,
    schema,
)
from tests.awkward import MALFORMED_BODIES
from tests.support import collect_dicts, make_df, make_staged_row, values


def evaluate(spark, column_fn, data_type, inputs):
    df = make_df(spark, schema(given=data_type), [{"given": value} for value in inputs])
    return [
        row["result"]
        for row in collect_dicts(df.select(column_fn(F.col("given")).alias("result")))
    ]


def test_local_datetime_defaults_to_fixed_two_hour_offset(spark):
    unix_times = [1704060000, 1719835200, 1711848600, -7201]
    assert evaluate(
        spark,
        lambda col: times.minute_label(times.to_local_datetime(col)),
        LONG,
        unix_times,
    ) == [
        "2024-01-01 00:00",
        "2024-07-01 14:00",
        "2024-03-31 03:30",
        "1969-12-31 23:59",
    ]


def test_named_timezone_follows_daylight_saving(spark):
    actual = evaluate(
        spark,
        lambda col: times.to_local_datetime(col, "Europe/Kyiv"),
        LONG,
        [1711846799, 1711846800],
    )
    assert actual == [datetime(2024, 3, 31, 2, 59, 59), datetime(2024, 3, 31, 4)]


def test_epoch_seconds_floors_fractional_seconds(spark):
    timestamps = [
        datetime(1970, 1, 1, 0, 0, 1, 999999),
        datetime(1969, 12, 31, 23, 59, 59, 1),
    ]
    assert evaluate(spark, times.epoch_seconds, TIMESTAMP_NTZ, timestamps) == [1, -1]


def test_month_start_in_utc_and_named_timezone():
    assert times.month_start_epoch(1705320000) == 1704067200
    assert times.month_start_epoch(1705320000, "Europe/Kyiv") == 1704060000


def test_major_units_are_exact_over_int64_range(spark):
    assert evaluate(
        spark, money.major_units, LONG, [2**63 - 1, -(2**63), -1, None]
    ) == [
        Decimal("92233720368547758.07"),
        Decimal("-92233720368547758.08"),
        Decimal("-0.01"),
        None,
    ]


def test_merchant_name_keeps_only_letters_and_combining_marks(spark):
    descriptions = [" CAFE\u0301\u00a0Зоря #12\n", "12 34", None]
    assert evaluate(spark, text.merchant_name, STRING, descriptions) == [
        "cafe\u0301 зоря",
        None,
        None,
    ]


def test_code_number_accepts_only_digits(spark):
    codes = ["0742", "742\n", "+742", " 742", str(2**63)]
    assert evaluate(spark, text.code_number, STRING, codes) == [
        742,
        None,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize(
    "parse",
    [
        json_text.json_objects,
        lambda body: json_text.parse_json_records(body, schema(id=STRING)),
    ],
)
def test_parses_only_well_formed_json_arrays_of_objects(spark, parse):
    invalid_bodies = [
        *MALFORMED_BODIES,
        '[{"id": NaN}]',
        "[{},]",
        '[],[{"_end": 0}]]',
        '[{"x": "\n"}]',
        "{}",
    ]
    actual = evaluate(
        spark,
        lambda body: array_size(parse(body)),
        STRING,
        [" [ ]\n", '[{}, {"x": []}]', *invalid_bodies],
    )
    assert actual == [0, 2] + [None] * len(invalid_bodies)


def test_csv_parsing_matches_standard_library(spark):
    rng = random.Random(0)

    def make_random_cell():
        return "".join(
            rng.choices(["a", "я", ";", '"', "\n", "\r\n", " "], k=rng.randrange(5))
        )

    tables = [
        [[make_random_cell() for _ in range(3)] for _ in range(5)] for _ in range(40)
    ]
    tables.append([['"\n;' * 50_000, "long"]])
    bodies = []
    for table in tables:
        buffer = io.StringIO()
        csv.writer(
            buffer, delimiter=";", lineterminator=rng.choice(["\n", "\r\n\r\n"])
        ).writerows(table)
        bodies.append("\ufeff" + buffer.getvalue())

    def parse(body):
        return transform(csv_text.split_csv_records(body), csv_text.csv_cells)

    assert evaluate(spark, parse, STRING, bodies) == tables


@pytest.mark.parametrize(
    ("datatype", "expected"),
    [
        (STRING, {" it's ": " it's ", "NULL": "NULL"}),
        (
            BOOLEAN,
            {" On ": True, "False": False, "0": False, "\ttrue": None, "tru": None},
        ),
        (LONG, {"+007": 7, "7.0": None, str(2**63): None}),
        (
            MONEY,
            {
                "-0.005": Decimal("-0.01"),
                "2.344": Decimal("2.34"),
                "1e2": None,
                "1" * 18: None,
            },
        ),
        (
            TIMESTAMP_NTZ,
            {
                "2024-03-31 03:30:00": datetime(2024, 3, 31, 3, 30),
                "2023-02-29 00:00:00": None,
            },
        ),
    ],
)
def test_casts_strings_to_column_type(spark, datatype, expected):
    actual = evaluate(
        spark,
        lambda col: assignments.parse_typed_value(col, datatype),
        STRING,
        expected,
    )
    assert actual == list(expected.values())


def test_conditions_are_cast_and_validated(spark):
    df = make_df(
        spark,
        STAGING_SCHEMA,
        [make_staged_row("t1", mcc=7), make_staged_row("t2", mcc=None)],
    )
    assert values(
        df.filter(
            assignments.matches_all_conditions(
                {"mcc": "07", "amount": "-1"}, STAGING_SCHEMA
            )
        ),
        "trn_id",
    ) == ["t1"]
    for invalid_conditions in ({}, {"nope": "1"}):
        with pytest.raises(ValueError):
            assignments.matches_all_conditions(invalid_conditions, STAGING_SCHEMA)
    with pytest.raises(Exception, match="does not fit mcc"):
        df.filter(
            assignments.matches_all_conditions({"mcc": "x"}, STAGING_SCHEMA)
        ).collect()
