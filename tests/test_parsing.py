"""Test the parsers against Python's standard library. The malformed inputs are synthetic."""

import csv
import math
import re
from datetime import date
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, transform

from shelfledger.functions import csv_text, parsing
from shelfledger.functions.names import snake_case, snake_case_text
from shelfledger.functions.periods import Period
from shelfledger.functions.volume import litres_per_unit
from tests.support import frame, settings


def generate_single_edit_variants(*texts: str) -> list[str]:
    """Return the input strings and their variants with one character inserted, substituted or deleted."""
    variants = {
        text[:position] + character + text[position + num_deleted :]
        for text in texts
        for position in range(len(text) + 1)
        for num_deleted in (0, 1)
        for character in ["", *"0139 +-/.,:eETdf\t\n٣"]
    }
    return sorted(variants)


def evaluate(spark, column_fn, inputs) -> dict:
    df = frame(spark, "text string", [(text,) for text in inputs])
    return dict(df.select("text", column_fn(col("text"))).collect())


def reference_parse_int(text: str, bits: int) -> int | None:
    is_valid = re.fullmatch(r" *[+-]?[0-9]+ *", text) and -(2 ** (bits - 1)) <= int(
        text
    ) < 2 ** (bits - 1)
    return int(text) if is_valid else None


def amount(text: str) -> float | None:
    try:
        return (
            float(text)
            if set(text) <= set("0123456789+-.eE ") and math.isfinite(float(text))
            else None
        )
    except ValueError:
        return None


def day(text: str, *patterns: str) -> date | None:
    for pattern in patterns:
        if match := re.fullmatch(pattern, text, re.ASCII):
            try:
                return date(int(match["y"]), int(match["m"]), int(match["d"]))
            except ValueError:
                return None
    return None


ISO_DATE_PATTERN = r"(?P<y>\d{4})-(?P<m>\d\d)-(?P<d>\d\d)"
US_DATE_PATTERN = r"(?P<m>\d\d)/(?P<d>\d\d)/(?P<y>\d{4})"
US_UNPADDED_DATE_PATTERN = r"(?P<m>\d\d?)/(?P<d>\d\d?)/(?P<y>\d{4})"

NUMBER_INPUTS = generate_single_edit_variants(
    "12",
    "2147483647",
    "-2147483648",
    "9223372036854775807",
    "1.240E+01",
    ".5",
    "1e308",
    "NaN",
    "inf",
)
DATE_INPUTS = generate_single_edit_variants(
    "2024-02-29",
    "0001-12-31",
    "2024-1-05",
    "02/29/2024",
    "12/31/0001",
    "1/5/2024",
    "1/15/2024",
)

PARSER_CASES = {
    "count": (
        parsing.parse_count,
        NUMBER_INPUTS,
        lambda text: reference_parse_int(text, 32),
    ),
    "id": (parsing.parse_id, NUMBER_INPUTS, lambda text: reference_parse_int(text, 64)),
    "amount": (parsing.parse_amount, NUMBER_INPUTS, amount),
    "iso_date": (
        parsing.parse_iso_date,
        DATE_INPUTS,
        lambda text: day(text, ISO_DATE_PATTERN),
    ),
    "us_date": (
        parsing.parse_us_date,
        DATE_INPUTS,
        lambda text: day(text, US_DATE_PATTERN),
    ),
    "till_date": (
        parsing.parse_till_date,
        DATE_INPUTS,
        lambda text: day(text, ISO_DATE_PATTERN, US_UNPADDED_DATE_PATTERN),
    ),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("kind", PARSER_CASES)
def test_parser_matches_reference_implementation(spark, kind, ansi):
    parse, inputs, reference = PARSER_CASES[kind]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(spark, parse, [None, *inputs]) == {None: None} | {
            text: reference(text) for text in inputs
        }


def test_snake_case_is_consistent_for_column_names_and_values(spark):
    expected = {
        "PONumber": "po_number",
        "onHand": "on_hand",
        "SalesDate": "sales_date",
        "SALESDATE": "salesdate",
        "Vendor Name": "vendor _name",
        " Size": "_size",
        "size\t": "size",
        "Line2Total": "line2_total",
        "_RescuedData": "_RescuedData",
        "": "",
    }
    assert {name: snake_case(name) for name in expected} == expected
    assert evaluate(spark, snake_case_text, expected) == expected


@given(st.lists(st.from_regex("[a-z]{2,6}", fullmatch=True), min_size=1, max_size=5))
def test_snake_case_splits_camel_case_at_word_boundaries(words):
    assert (
        snake_case("".join(map(str.title, words)))
        == snake_case("_".join(words))
        == "_".join(words)
    )


def test_split_fields_matches_csv_module_and_returns_null_if_malformed(spark):
    lines = [
        "".join(characters)
        for length in range(1, 7)
        for characters in product('a",', repeat=length)
    ]
    field = r'("([^"]|"")*"|[^",]*)'
    expected = {
        line: (
            next(csv.reader([line]))
            if re.fullmatch(f"{field}(,{field})*", line)
            else None
        )
        for line in lines
    }
    assert (
        evaluate(
            spark,
            lambda line: transform(csv_text.split_fields(line), csv_text.unquote),
            lines,
        )
        == expected
    )


def test_long_quoted_field_is_not_truncated(spark):
    text = 'a,"b' * 100_000
    line = '1,"' + text.replace('"', '""') + '"'
    assert evaluate(
        spark, lambda line: csv_text.unquote(csv_text.split_fields(line)[1]), [line]
    ) == {line: text}


def test_first_line_strips_bom_and_line_ending(spark):
    expected = {
        "\ufeffA,B\r\n1,2": "A,B",
        "A\rB\n1": "A\rB",
        "A": "A",
        "\nA": None,
        "\ufeff": None,
        None: None,
    }
    assert evaluate(spark, csv_text.first_line, expected) == expected


def test_litres_per_unit_uses_first_matching_size_rule(spark):
    expected = {
        "1.75l": 1.75,
        "1750mL": 1.75,
        "11Ltr": 1.0,
        "1000mL": 1.0,
        "1500mL": 0.5,
        "375mL 2 Pk": 0.375,
    }
    expected |= {"200mL": 0.2, "100mL": 0.1, "50mL": 0.75, "Liter": 0.75, None: 0.75}
    assert evaluate(spark, litres_per_unit, expected) == expected


def test_period_parses_year_or_date_range():
    assert Period.parse("2024").days == 366
    assert Period.parse("2025-01-01..2025-03-31") == Period(
        date(2025, 1, 1), date(2025, 3, 31)
    )
    with pytest.raises(ValueError, match="before it starts"):
        Period.parse("2025-02-01..2025-01-31")
