"""Test column expressions against plain Python references, using hand-picked and generated strings."""

import csv
import json
import re
import string
import unicodedata
from datetime import date, datetime, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from larder.functions import csv_text, days
from larder.functions.cleaning import ACCENT_FOLD_MAP, LEGACY_FOLD_MAP, TEXT_RULES
from larder.functions.keys import fingerprint
from larder.functions.lists import ingredients, items
from larder.functions.numbers import decimal_value
from tests import building
from tests.building import make_df

EDGE_CASE_CHARS = "aZ09 -,;()._%\"'\\\t\n\r\x0b\x0c\xa0éÉđĐệßñ́日😀"

# Each example is a whole column of strings, so a few examples cover hundreds of values.
with_few_examples = settings(
    max_examples=4, deadline=None, derandomize=True, database=None
)
texts = st.lists(st.text(EDGE_CASE_CHARS, max_size=14), min_size=60, max_size=60)


def evaluate(spark, expression, values, value_type="string"):
    df = make_df(spark, f"value {value_type}", [(value,) for value in values])
    return [row[0] for row in df.select(expression(F.col("value"))).collect()]


def reference_clean(column_name: str, text: str) -> str:
    text = {"id": text, "product_name": text, "countries": text.upper()}.get(
        column_name, text.lower()
    )
    if column_name in ("product_name", "brands", "categories", "ingredients_text"):
        text = text.translate(str.maketrans(ACCENT_FOLD_MAP))
    if column_name in ("product_name", "brands", "categories", "countries"):
        text = re.sub(
            (
                r"[^a-zA-Z0-9\s-]"
                if column_name == "product_name"
                else r"[^a-zA-Z0-9,\s-]"
            ),
            "",
            text,
            flags=re.ASCII,
        )
    if column_name in ("product_name", "ingredients_text"):
        text = re.sub(r"\s+", " ", text, flags=re.ASCII)
    return text.strip(" ")


@pytest.mark.parametrize(
    ("name", "raw", "expected"),
    [
        ("id", " 007\t ", "007\t"),
        ("code", " Lot-É ", "lot-é"),
        ("product_name", " Éclair  à la\tcrème! ", "clair a la creme"),
        ("product_name", "a & b", "a b"),
        ("brands", " ĐẠI Việt®,  Müller ", "dai viet,  mller"),
        ("countries", "en:Großland, Côte", "ENGROSSLAND, CTE"),
        ("ingredients_text", "SỮA (3,5%),\r\n_Œuf_.", "sua (3,5%), _œuf_."),
        ("categories", None, ""),
    ],
)
def test_cleaning_examples(spark, name, raw, expected):
    assert evaluate(spark, TEXT_RULES[name].clean, [raw]) == [expected]


@pytest.mark.parametrize("name", TEXT_RULES)
@with_few_examples
@given(values=texts)
def test_cleaning_and_non_empty_check_match_python_reference(spark, name, values):
    rule = TEXT_RULES[name]
    expected = [reference_clean(name, value) for value in values]
    actual = evaluate(
        spark, lambda raw: F.struct(rule.clean(raw), rule.survives(raw)), values
    )
    assert actual == [(text, text != "") for text in expected]


def test_accent_fold_maps_each_letter_to_base_letter():
    assert len(ACCENT_FOLD_MAP) == 67
    assert all(
        unicodedata.normalize("NFD", letter)[0] == base
        for letter, base in ACCENT_FOLD_MAP.items()
        if letter != "đ"
    )


def test_whitespace_is_collapsed_after_legacy_accent_fold(spark):
    rule = TEXT_RULES["ingredients_text"]
    assert evaluate(
        spark, lambda raw: rule.clean(raw, LEGACY_FOLD_MAP), ["Việt Đ vị"]
    ) == ["viit vo"]


@with_few_examples
@given(values=texts)
def test_list_and_ingredient_splitting_match_python_reference(spark, values):
    def reference_ingredients(text: str) -> list[str]:
        trimmed = (token.strip(" ._") for token in re.split("[,;()]", text))
        return list(
            dict.fromkeys(
                token for token in trimmed if set(token) & set(string.ascii_lowercase)
            )
        )

    expected_items = [
        [item.strip(" ") for item in value.split(",") if item.strip(" ")]
        for value in values
    ]
    assert evaluate(spark, items, values) == expected_items
    assert evaluate(spark, ingredients, values) == list(
        map(reference_ingredients, values)
    )


def parse_csv(text):
    def parse_record(record):
        fields = csv_text.split_fields(record)
        return F.transform(fields, lambda _, index: csv_text.field_value(fields, index))

    return F.transform(csv_text.split_records(text), parse_record)


@pytest.mark.parametrize(
    ("line_end", "quoting"), [("\r\n", csv.QUOTE_MINIMAL), ("\n", csv.QUOTE_ALL)]
)
@with_few_examples
@given(
    records=st.lists(
        st.lists(st.text(EDGE_CASE_CHARS, max_size=5), min_size=1, max_size=4),
        min_size=50,
        max_size=50,
    )
)
def test_csv_parser_round_trips_python_csv_output(spark, line_end, quoting, records):
    assert evaluate(
        spark, parse_csv, [building.make_csv_text(records, line_end, quoting)]
    ) == [records]


def test_csv_parser_handles_large_field(spark):
    field = 'say "a",\n' * 100_000
    assert evaluate(
        spark, parse_csv, [building.make_csv_text([["1", field], ["2"]])]
    ) == [[["1", field], ["2"]]]


def test_unescaped_quote_does_not_corrupt_other_records(spark):
    assert evaluate(spark, parse_csv, ['head\n1,9" pie\n2,"b"\n']) == [
        [["1", '9" pie'], ["2", "b"]]
    ]


def test_decimal_value_parses_only_decimal_numbers(spark):
    assert evaluate(spark, decimal_value, [" +1e2 ", "-.5", "7.", "0"]) == [
        100,
        -0.5,
        7,
        0,
    ]
    invalid_values = [
        None,
        "",
        ".",
        "1e",
        "NaN",
        "Infinity",
        "1d",
        "0x1p1",
        "12,5",
        "1\n",
        "٣",
    ]
    assert set(evaluate(spark, decimal_value, invalid_values)) == {None}


def test_fingerprints_distinguish_nulls_and_field_boundaries(spark):
    rows = [
        ("ab", "c"),
        ("a", "bc"),
        (None, "a"),
        ("a", None),
        ("", "a"),
        ("null", "a"),
        ("1:a", ""),
        (None, None),
    ]
    digests = make_df(spark, "one string, other string", rows).select(
        fingerprint(["one", "other"])
    )
    assert digests.distinct().count() == len(rows)


@pytest.mark.usefixtures("as_if_huge")
def test_days_and_months_use_utc_regardless_of_session_time_zone(spark):
    timestamps = [
        datetime(year, 12, 31, 23, 59, 59, 999_999, timezone.utc)
        for year in (1969, 2025)
    ]
    assert evaluate(spark, days.utc_day, timestamps, "timestamp") == [
        date(1969, 12, 31),
        date(2025, 12, 31),
    ]
    next_months = evaluate(
        spark,
        lambda ts: days.month_start(days.utc_month(ts) + 1),
        timestamps,
        "timestamp",
    )
    assert next_months == [date(1970, 1, 1), date(2026, 1, 1)]
