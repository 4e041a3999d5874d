import csv
import io
from datetime import date, datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from groundtime.functions import clock, csv_text
from groundtime.functions.values import blank_conditions
from tests.support import make_df


def evaluate(spark, schema, inputs, expression):
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    return [row[0] for row in make_df(spark, rows, schema).select(expression).collect()]


def assert_maps(spark, schema, expression, cases):
    assert dict(zip(cases, evaluate(spark, schema, cases, expression))) == cases


def test_minute_of_day_converts_hhmm_without_validation(spark):
    cases = {
        5: 5,
        1435: 875,
        2359: 1439,
        2400: 0,
        1275: 795,
        2500: 60,
        -130: -90,
        None: None,
    }
    assert_maps(spark, "hhmm int", clock.minute_of_day("hhmm"), cases)


def test_flight_date_is_null_for_invalid_dates(spark):
    invalid_dates = [
        (2023, 2, 29),
        (2024, 2, 30),
        (2024, 4, 31),
        (2024, 13, 1),
        (2024, 0, 1),
        (2024, 1, 0),
        (2**31 - 1, 1, 1),
    ]
    cases = dict.fromkeys([*invalid_dates, (None, 1, 1), (2024, 1, None)])
    cases |= {(2024, 2, 29): date(2024, 2, 29), (2023, 12, 31): date(2023, 12, 31)}
    assert_maps(spark, "year int, month int, day int", clock.flight_date(), cases)


def test_epoch_minute_to_timestamp_ignores_session_timezone_dst(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    minute = int((dst_gap_time - datetime(1970, 1, 1)).total_seconds()) // 60
    cases = {minute: dst_gap_time, -1: datetime(1969, 12, 31, 23, 59)}
    assert_maps(
        spark, "minute bigint", clock.epoch_minute_to_timestamp(F.col("minute")), cases
    )


def test_only_null_empty_and_spaces_are_blank(spark):
    is_blank = blank_conditions(make_df(spark, [], "text string"), ["text"])["text"]
    cases = {
        None: True,
        "": True,
        "   ": True,
        "\t": False,
        " ": False,
        "0": False,
        " N1 ": False,
    }
    assert_maps(spark, "text string", is_blank, cases)


def test_parse_fields_returns_null_for_malformed_quoting(spark):
    # Synthetic malformed CSV lines.
    cases = dict.fromkeys(['a,"open', 'a,mid"dle', '"closed"after', ' "space"', '"""'])
    assert_maps(
        spark,
        "line string",
        csv_text.parse_fields(F.col("line")),
        cases | {'"",': ["", ""], '""""': ['"']},
    )


RECORDS = st.lists(st.text(alphabet='a,"\\ \té🛠', max_size=6), min_size=1, max_size=4)


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(RECORDS, min_size=30, max_size=30))
def test_parse_fields_round_trips_csv_writer_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(records)
    assert (
        evaluate(
            spark,
            "line string",
            buffer.getvalue().splitlines(),
            csv_text.parse_fields(F.col("line")),
        )
        == records
    )


def test_infers_narrowest_type_for_each_field(spark):
    inferred_type = F.get(
        F.lit(csv_text.TYPES_BY_WIDTH), csv_text.type_width(F.col("field"))
    )
    cases = {
        "0005": "int",
        "+7": "int",
        "-2147483648": "int",
        "2147483648": "bigint",
        "9" * 20: "double",
    }
    cases |= {"1.": "double", "-.5": "double"} | dict.fromkeys(
        [".", "1.2.3", "1e3", " 5", "5\n", "٣"], "string"
    )
    assert_maps(spark, "field string", inferred_type, cases)
