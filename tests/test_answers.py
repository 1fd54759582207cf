"""Tests for queries against hand-computed results, to catch logic errors shared with the reference SQL.

The products, responses and deliberately corrupted values are synthetic.
"""

import json

import pytest

from larder.queries import QUERIES
from tests.building import make_timestamp, make_csv_text, make_raw_rows, write_tables
from tests.comparing import to_sorted_rows


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(query_name: str, *columns: str, **tables: list[dict]) -> list[tuple]:
        return to_sorted_rows(
            QUERIES[query_name](
                spark, write_tables(tmp_path / query_name, **tables)
            ).select(*columns or "*")
        )

    return run_query


def test_validates_barcodes(answer):
    # The valid codes are the usual published examples of EAN-13, UPC-A and EAN-8.
    expected = {
        "4006381333931": ("valid", "04006381333931"),
        "036000291452": ("valid", "00036000291452"),
        "96385074": ("valid", "00000096385074"),
        "4006381333932": ("wrong_check_digit", None),
        "12345": ("wrong_length", None),
        "00000000": ("placeholder", None),
        "lot-7": ("not_numeric", None),
        "": ("missing", None),
    }
    raw_rows = make_raw_rows(*({"code": code} for code in expected))
    assert {
        row[1]: row[2:] for row in answer("barcode_validation", products_raw=raw_rows)
    } == expected


def test_flags_impossible_nutrition_values(answer):
    amounts = [
        (900.0, 100.0),
        (2092.0, 5.0),
        (5000.0, 101.0),
        (100.0, 50.0),
        (None, None),
        (180.0, 50.0),
    ]
    raw_rows = make_raw_rows(
        *({"energy_100g": energy, "sugars_100g": sugars} for energy, sugars in amounts)
    )
    assert answer(
        "impossible_nutrition",
        "product_id",
        "fault",
        "suggested_energy",
        products_raw=raw_rows,
    ) == [
        ("p2", "energy_in_kilojoules", pytest.approx(500.0)),
        ("p3", "energy_impossible", None),
        ("p3", "sugars_impossible", None),
        ("p4", "sugars_exceed_energy", None),
    ]


def test_merges_brand_typos_transitively(answer):
    brands = (
        ["harvest"] * 9
        + ["harvist"] * 3
        + ["harvis"]
        + ["meadows"] * 2
        + ["meadow"]
        + ["oak"] * 9
        + ["oat"]
    )
    raw_rows = make_raw_rows(*({"brands": brand} for brand in brands))
    merge_map = dict(
        answer("brand_merge_map", "brand_name", "merged_name", products_raw=raw_rows)
    )
    assert merge_map == {brand: brand for brand in brands} | {
        "harvist": "harvest",
        "harvis": "harvest",
    }


def test_healthier_alternatives_break_rounding_ties_by_grade(answer):
    products = [
        ("e", 1e20),
        ("a", 100.0),
        ("c", 200.0),
        ("b", 150.0),
        ("e", 210.0),
        ("a", 50.0),
    ]
    common_fields = {"countries": "x", "categories": "y"}
    raw_rows = make_raw_rows(
        *(
            common_fields | {"nutriscore_grade": grade, "energy_100g": energy}
            for grade, energy in products
        )
    )
    actual = answer(
        "healthier_alternatives", "product_id", "alternative_id", products_raw=raw_rows
    )
    assert actual == [("p1", "p2"), ("p5", "p3")]


@pytest.mark.parametrize(("pages", "retired"), [([1, 2], True), ([1, 1, 3], False)])
def test_retires_missing_products_only_after_complete_crawl(answer, pages, retired):
    actual = answer(
        "snapshot_retire_missing",
        "id",
        "retired",
        product_history=[
            {"version_id": version_id, "id": product_id}
            for version_id, product_id in enumerate(["gone", "listed", "sighted"])
        ],
        products_raw=make_raw_rows(
            {"id": "sighted", "product_name": None, "crawled_at": make_timestamp(1)}
        ),
        sweep_crawls=[
            {
                "crawl_id": 1,
                "sweep_at": make_timestamp(1),
                "page_count": 2,
                "finished_at": make_timestamp(2),
            }
        ],
        sweep_pages=[
            {"crawl_id": 1, "page_no": page, "product_ids": [" listed"]}
            for page in pages
        ],
    )
    assert actual == [("gone", retired), ("listed", False), ("sighted", False)]
