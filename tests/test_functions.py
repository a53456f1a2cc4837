"""Test column expressions against Python's decimal and csv modules. All malformed input is synthetic."""

import csv
import io
import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, transform

from tillstock.functions.csv_fields import field_value, header_names, split_fields
from tillstock.functions.measures import (
    round_measure,
    exact_sum,
    latest_value,
    divide_if_positive,
    safe_divide,
    total,
)
from tillstock.functions.parsing import parse_as
from tillstock.schemas import MEASURE_TYPE

PARSING_CASES = {
    MEASURE_TYPE: {
        "1.005": Decimal("1.01"),
        "-2.675": Decimal("-2.68"),
        " +3. ": Decimal(3),
        ".5": Decimal("0.5"),
        "12E-1": Decimal("1.2"),
        "1e-999999999": Decimal(0),
        "0e999999999": Decimal(0),
        "9999999999999999.99": Decimal("9999999999999999.99"),
        **dict.fromkeys(
            ["9999999999999999.995", "1e16", "1e999999999", "5,50", "$6", "1 2"]
        ),
        **dict.fromkeys(
            ["", ".", "-", "1e", "NaN", "Infinity", "1d", "0x10", "\t1", "1\n", "١"]
        ),
    },
    "int": {
        "845": 845,
        " 0845 ": 845,
        "845.0": 845,
        "8.45e2": 845,
        "-0.0": 0,
        "-2147483648": -2147483648,
        **dict.fromkeys(["845.001", "0.999", "1e-9999", "2147483648", "3e9", "Y", ""]),
    },
    "date": {
        "2020-11-03": date(2020, 11, 3),
        " 2020-2-9 ": date(2020, 2, 9),
        "2020-02-29": date(2020, 2, 29),
        **dict.fromkeys(
            ["2021-02-29", "2020", "2020-11", "2020/11/03", "2020-11-03 10:00"]
        ),
        **dict.fromkeys(["0000-01-01", "20-11-03", "2020-13-01", ""]),
    },
    "string": {" 01": " 01"},
}


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def any_ansi_mode(request, configure):
    configure({"spark.sql.ansi.enabled": request.param})


@pytest.fixture
def apply_to(frame):
    def evaluate(texts, expr_fn):
        df = frame([{"text": text} for text in texts], {"text": "string"})
        return dict(df.repartition(1).select("text", expr_fn(col("text"))).collect())

    return evaluate


@pytest.mark.usefixtures("any_ansi_mode")
@pytest.mark.parametrize("kind", PARSING_CASES)
def test_parse_as_returns_typed_value_or_null(apply_to, kind):
    assert (
        apply_to(PARSING_CASES[kind], lambda text: parse_as(text, kind))
        == PARSING_CASES[kind]
    )


def test_csv_fields_round_trip(apply_to):
    rng, fields_by_line = random.Random(1), {}
    for _ in range(300):
        fields = [
            "".join(rng.choices('a,," \\ü', k=rng.randint(0, 4))) for _ in range(4)
        ]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
        fields_by_line[buffer.getvalue()] = [field or None for field in fields]
    fields_by_line['\\N,"\\N","' + "x," * 50_000 + '"'] = [None, None, "x," * 50_000]
    fields_by_line['1,"never closed,2'] = ["1", '"never closed,2']
    assert (
        apply_to(
            fields_by_line, lambda line: transform(split_fields(line), field_value)
        )
        == fields_by_line
    )


def test_header_names_are_unquoted_and_lowercased(apply_to):
    header = 'PROD_KEY,"Cal_Dt",,x'
    assert apply_to([header], header_names) == {header: ["prod_key", "cal_dt", "", "x"]}


@pytest.mark.parametrize("partitions", [1, 7])
def test_exact_sum_matches_decimal_sum_regardless_of_partitioning(frame, partitions):
    rng = random.Random(2)
    cents = [
        rng.randint(-(10**digits), 10**digits)
        for digits in range(1, 14)
        for _ in range(99)
    ]
    df = frame(
        [{"value": Decimal(value) / 100} for value in cents], {"value": MEASURE_TYPE}
    )
    actual = df.repartition(partitions).agg(exact_sum("value")).first()[0]
    assert actual == float(Decimal(sum(cents)) / 100)


@pytest.mark.usefixtures("any_ansi_mode")
def test_exact_sum_does_not_overflow_on_max_values(frame):
    df = frame([{"value": "9999999999999999.99"}] * 1000, {"value": MEASURE_TYPE})
    assert df.agg(exact_sum("value")).first()[0] == pytest.approx(1e19)


@pytest.mark.usefixtures("any_ansi_mode")
def test_measures_handle_sales_and_returns_that_net_to_zero(frame):
    df = frame(
        [{"value": value} for value in (0.1, 0.2, -0.3, None)], {"value": MEASURE_TYPE}
    )
    no_match_condition = col("value") > 1
    result_df = df.agg(
        safe_divide(lit(1), exact_sum("value")),
        divide_if_positive(lit(1), F.min("value")),
        exact_sum("value", where=no_match_condition),
        total("value", where=no_match_condition),
        round_measure(lit(0.3) - 0.1 - 0.2).cast("string"),
    )
    assert tuple(result_df.first()) == (None, None, None, 0, "0.0")


@pytest.mark.parametrize(("newest", "expected"), [([1, None, 3], 3), ([None], None)])
def test_latest_value_does_not_fall_back_to_older_rows(frame, newest, expected):
    rows = [
        {"moment": 1, "value": 9},
        *({"moment": 2, "value": value} for value in newest),
    ]
    history_df = frame(rows, {"moment": "int", "value": "int"})
    assert history_df.agg(latest_value("value", "moment")).first()[0] == expected
