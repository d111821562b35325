"""Test that malformed text parses to null without raising. All corrupted values are synthetic."""

import csv
import datetime as dt
import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paydown.functions import lines, parsing
from paydown.functions.months import utc_day
from tests.building import evaluate_column_function, month

PARSER_CASES = {
    parsing.parse_number: {
        " 6.25 ": 6.25,
        "+.5e1": 5.0,
        "-70.": -70.0,
        "007": 7.0,
        "1e-999": 0.0,
        **dict.fromkeys(
            [None, "", ".", "1d", "1f", "0x1p3", "12,5", "1 2", "1e", "\t5", "5\n"]
        ),
        **dict.fromkeys(
            ["NaN", "NAN", "Infinity", "-inf", "1e999", "-" + "9" * 400, "８０"]
        ),
    },
    parsing.parse_mmyyyy: {
        "032022": month(2022, 3),
        "12023": month(2023, 1),
        "03202401": month(2024, 3),
        "011678": month(1678, 1),
        "122261": month(2261, 12),
        **dict.fromkeys(
            [None, "", "2023", "02023", "132023", "MAR-23", "121677", "012262"]
        ),
        **dict.fromkeys([" 12023", "12023 ", "12023\n", "-12023", "０12023"]),
    },
    parsing.parse_yyyymm: {
        "202203": month(2022, 3),
        **dict.fromkeys(
            [None, "032022", "202213", "2022-03", "20223", "2022031", "167712"]
        ),
    },
    parsing.parse_year_month: {
        "2022-03": month(2022, 3),
        **dict.fromkeys([None, "2022-3", "2022-13", "2022-03-01", " 2022-03"]),
    },
    parsing.parse_quote_date: {
        " 2023-03-06 ": dt.date(2023, 3, 6),
        "2023-03-31 23:59:59": dt.date(2023, 3, 31),
        "3/6/2023": dt.date(2023, 3, 6),
        "02/29/24": dt.date(2024, 2, 29),
        "1/1/99": dt.date(2099, 1, 1),
        **dict.fromkeys(
            [None, "", "2023-02-30", "31/12/2022", "44927", "2/29/23", "2023-3-6"]
        ),
        **dict.fromkeys(["2023-03-06T10:00:00", "2023-03-06 24:00:00", "3/6/202"]),
    },
}

few_large_examples = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


@pytest.mark.parametrize("rule", PARSER_CASES, ids=lambda rule: rule.__name__)
def test_parser_edge_cases(spark, rule):
    expected = PARSER_CASES[rule]
    assert (
        dict(
            zip(
                expected,
                evaluate_column_function(spark, rule, list(expected)),
                strict=True,
            )
        )
        == expected
    )


@few_large_examples
@given(st.lists(st.text(" 019.eE+-dx", max_size=6), min_size=200))
def test_parse_number_follows_decimal_grammar(spark, texts):
    decimal_pattern = re.compile(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *")
    numbers = [
        float(text) if decimal_pattern.fullmatch(text) else math.inf for text in texts
    ]
    expected = [number if math.isfinite(number) else None for number in numbers]
    assert evaluate_column_function(spark, parsing.parse_number, texts) == expected


@few_large_examples
@given(st.lists(st.text('"|| NAé', max_size=9), min_size=200))
def test_split_fields_matches_strict_csv_reader(spark, texts):
    def parse_strict_csv(text):
        try:
            (fields,) = csv.reader([text], delimiter="|", strict=True)
        except csv.Error:
            return None
        values = [None if field in ("", "NA") else field for field in fields]
        return values if text.strip() else None

    def split_line(line):
        fields = F.transform(lines.split_fields(line, needed=20), lines.field_value)
        return F.when(lines.is_record(line), fields)

    assert evaluate_column_function(spark, split_line, texts) == [
        parse_strict_csv(text) for text in texts
    ]


def test_large_quoted_field_is_not_truncated(spark):
    line = 'a|"' + '|""x' * 250_000 + '"|b'
    actual = evaluate_column_function(
        spark, lambda text: lines.field_value(lines.split_fields(text, 3)[1]), [line]
    )
    assert actual == ['|"x' * 250_000]


def test_utc_day_ignores_session_time_zone(finely_sliced):
    before_midnight = dt.datetime(2026, 4, 1, 23, 30, tzinfo=dt.UTC)
    before_epoch = dt.datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=dt.UTC)
    days = evaluate_column_function(
        finely_sliced, utc_day, [before_midnight, before_epoch], "timestamp"
    )
    assert days == [before_midnight.date(), before_epoch.date()]
