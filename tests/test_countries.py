"""Tests for country name harmonization."""

import pytest

from larder.cli import main
from larder.ingest.raw_table import attach_raw_table
from larder.matching.countries import (
    build_country_aliases,
    dim_country_harmonized,
    harmonize_countries,
    summarize_merged_countries,
)
from larder.silver.products import read_raw
from tests.building import make_raw_df, make_raw_rows, write_tables
from tests.comparing import to_sorted_rows

COUNTRY_LISTS = [
    *["France, Großland, Côte d'Ivoire, United States"] * 3,
    "FRANCE,en:france, fr:France,\nFrance, FR, France",
    "GROSSLAND, en:cote-d-ivoire, Côte d’Ivoire, U.S.",
    "Mali, Malta, MA, DE, 日本, ?, ,",
    None,
]


@pytest.fixture
def raw(spark):
    return make_raw_df(
        spark, *({"countries": countries} for countries in COUNTRY_LISTS)
    )


@pytest.mark.usefixtures("as_if_huge")
def test_maps_variants_tags_and_abbreviations_to_canonical_names(raw):
    aliases = build_country_aliases(raw, {"DE": "Germany"}).collect()
    assert {row.spelling: (row.country_name, row.match_type) for row in aliases} == {
        "France": ("France", "name"),
        "FRANCE": ("France", "variant"),
        "\nFrance": ("France", "variant"),
        "en:france": ("France", "language_tag"),
        "fr:France": ("France", "language_tag"),
        "FR": ("France", "abbreviation"),
        "Großland": ("Großland", "name"),
        "GROSSLAND": ("Großland", "variant"),
        "Côte d'Ivoire": ("Côte d'Ivoire", "name"),
        "Côte d’Ivoire": ("Côte d'Ivoire", "variant"),
        "en:cote-d-ivoire": ("Côte d'Ivoire", "language_tag"),
        "United States": ("United States", "name"),
        "U.S.": ("United States", "abbreviation"),
        "Mali": ("Mali", "name"),
        "Malta": ("Malta", "name"),
        "MA": ("MA", "ambiguous"),
        "DE": ("Germany", "override"),
        "日本": ("日本", "unresolved"),
        "?": (None, "unreadable"),
    }


def test_prefers_iso_codes_over_prefix_matches_and_merges_typos(spark):
    frequent_rows = [
        {"countries": "Germany, Spain, Switzerland, United States, Gambia"}
    ] * 10
    rare_row = {
        "countries": "Denmark, Estonia, China, Zambia, Austria, DE, ES, CH, USA, AU, Germny, Nowhere"
    }
    aliases_df = build_country_aliases(
        make_raw_df(spark, *frequent_rows, rare_row)
    ).filter("match_type != 'name'")
    assert to_sorted_rows(
        aliases_df.select("spelling", "country_name", "match_type")
    ) == [
        ("AU", "AU", "ambiguous"),
        ("CH", "Switzerland", "abbreviation"),
        ("DE", "Germany", "abbreviation"),
        ("ES", "Spain", "abbreviation"),
        ("Germny", "Germany", "typo"),
        ("Nowhere", "Nowhere", "unresolved"),
        ("USA", "United States", "abbreviation"),
    ]


def test_cli_accepts_country_reference_table(spark, warehouse, tmp_path):
    # Apart from Germany, the countries and their codes are fictional.
    aliases_by_country = {
        "Germany": ["Deutschland", None],
        "Nordmârk": ["n.m.", "XX"],
        "Sudmarke": [" DE", "XX"],
        "Ostia": None,
    }
    data_dir = write_tables(
        tmp_path / "data",
        products_raw=make_raw_rows(
            {"countries": "Germany, Nordmark, Sudmark, de:Deutschland, NM, DE, XX"}
        ),
        country_register=[
            {"country_name": name, "abbreviations": aliases}
            for name, aliases in aliases_by_country.items()
        ],
    )
    attach_raw_table(warehouse, data_dir)
    cli_args = [
        "--register",
        f"{data_dir}/country_register.parquet",
        "--out",
        str(tmp_path / "out"),
    ]
    assert main(["countries", "--warehouse", warehouse.root, *cli_args]) == 0
    merged_df = spark.read.parquet(cli_args[-1]).filter("match_type != 'name'")
    assert to_sorted_rows(
        merged_df.select("spelling", "country_name", "match_type")
    ) == [
        ("DE", "Sudmark", "abbreviation"),
        ("NM", "Nordmark", "abbreviation"),
        ("XX", "XX", "ambiguous"),
        ("de:Deutschland", "Germany", "alias"),
    ]


def test_abbreviation_matching_is_accent_sensitive(spark):
    aliases_df = build_country_aliases(
        make_raw_df(spark, {"countries": "Rémark, Redland, RÉ, RE"})
    )
    merged_df = aliases_df.filter("match_type = 'abbreviation'").select(
        "spelling", "country_name"
    )
    assert to_sorted_rows(merged_df) == [("RE", "Redland"), ("RÉ", "Rémark")]


def test_counts_product_once_per_merged_country(raw):
    summary_df = summarize_merged_countries(raw, build_country_aliases(raw)).filter(
        "country_code = 'FRANCE'"
    )
    assert to_sorted_rows(summary_df.drop("country_sk")) == [
        ("FRANCE", "France", 6, 5, 4, True)
    ]


def test_each_sample_spelling_maps_to_one_country_code(spark, sample_dir):
    aliases = harmonize_countries(spark, sample_dir).collect()
    code_by_spelling = {row.spelling: row.country_code for row in aliases}
    country_lists = [
        row.countries or ""
        for row in read_raw(spark, sample_dir).select("countries").collect()
    ]
    assert len(aliases) == len(code_by_spelling)
    assert set(code_by_spelling) == {
        spelling.strip(" ")
        for country_list in country_lists
        for spelling in country_list.split(",")
    } - {""}
    for name in {row.country_name for row in aliases if row.match_type == "name"}:
        variants = {name.upper(), f"en:{name.lower()}"} & set(code_by_spelling)
        assert all(
            code_by_spelling[variant] == code_by_spelling[name] for variant in variants
        )
    assert dim_country_harmonized(spark, sample_dir).count() < 0.8 * len(
        {row.staged_code for row in aliases}
    )
