"""A small test dataset with many ties, skewed keys and edge-case values.

All of the data, including the deliberately corrupted text, is synthetic.
"""

import csv
import json
from math import inf, nan
from random import Random

from larder.operators.skew import HOT_KEY_CONF_KEY
from larder.sources.schemas import LIST_ATTRIBUTES, PRODUCT_COLUMNS, TEXT_COLUMNS
from tests.building import (
    CSV_HEADER,
    make_timestamp,
    make_csv_text,
    make_fetch,
    make_landed_file,
)

# Force small inputs through the large-data code paths and expose any dependence on the session time zone.
LARGE_DATA_SETTINGS = {
    HOT_KEY_CONF_KEY: "6",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}

IDS = [
    *["000"] * 30,
    None,
    "",
    " ",
    " p1 ",
    "p1\t",
    "é",
    "😀",
    "ｚ",
    *(f"p{i}" for i in range(50)),
]
CODES = [None, "", " ", "000", " LOT-1", "lot-1 ", *(f"c{i}" for i in range(4))]
NAMES = [
    None,
    "",
    "  ",
    "\t\n",
    "日本",
    "đ",
    "Crème  Brûlée!",
    "Phở\x0bbò đ ệ",
    "ÉCLAIR 🍫",
    "a\xa0b",
    *["Jam"] * 14,
]
GRADES = [None, "", "a", " b ", "C", "d", "e", "E", "D", "f", "unknown", "a\t"]
ENERGIES = [
    None,
    0.0,
    -5.0,
    0.5,
    100.0,
    100.0,
    101.0,
    102.0,
    103.0,
    104.0,
    105.0,
    106.0,
    900.0,
    44000.0,
    1e20,
]
SUGARS = [None, 0.0, -0.0, -1.0, 2.0, 2.0, 2.0, 2.5, 3.0, 100.0, 850.0]
MEMBERS = {
    "brands": [
        "Acme Foods",
        "acme foods",
        "Acme Food",
        "Acme  Foods",
        "Àcme Fooods",
        "Việt Đỏ",
        "\nZed",
        "®",
        "",
        " ",
    ],
    "categories": ["Snacks", "Sweets", "Bars", "Nut bars", "en:bars", "Phở", "?", ""],
    "countries": [
        "Großland",
        "GROSSLAND",
        "en:großland",
        "Mark",
        "\tMark",
        "Isles",
        "ÜB",
        " ",
    ],
}
INGREDIENTS = [
    "Sugar",
    "salt.",
    "_milk_",
    "nut (2,5%)",
    "oil (palm; soy)",
    "ĐƯỜNG",
    "a đ b",
    "\r\nwater",
    "e330",
    "9",
]
AMOUNT_TEXTS = [
    *["1", "2.5"] * 6,
    "",
    "NULL",
    " +1e2 ",
    "-.5",
    "7.",
    "null",
    "NaN",
    "12,5",
    "1d",
    "0x1",
    " ",
    "1\t",
]
MALFORMED_BODIES = [
    None,
    "",
    "<html>",
    '{"products":[{"id":"1"',
    "{} {}",
    "[{}]",
    "null",
    "{'products':[]}",
]
BODIES_WITHOUT_PRODUCT_ARRAY = [
    "{}",
    ' {"products":null}\n',
    '{"products":{"id":"p1"}}',
    '{"products":7}',
]
EDGE_CASE_ENTRIES = [
    None,
    7,
    "text",
    [{"id": "p1"}],
    {},
    {"id": "NULL", "code": 2**60, "product_name": "X"},
]
EDGE_CASE_ENTRIES += [
    "{oops",
    json.dumps({"id": "ghost", "product_name": "Ghost", "brands": "Ghost"}),
]
PAYLOADS = [
    None,
    "",
    "{}",
    '{"last_crawled_page": 5',
    '{"last_crawled_page": "5"}',
    '{"last_crawled_page": 5.5}',
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    return {
        "products_raw": _generate_raw_rows(rng),
        "product_history": _generate_versions(rng),
        "landed_files": _files(rng),
        "api_pages": _generate_pages(rng),
        "crawl_checkpoints": _generate_checkpoint_saves(rng),
        **{
            attribute.history_name: _generate_member_rows(rng, attribute.member_column)
            for attribute in LIST_ATTRIBUTES
        },
        **_generate_crawls(rng),
    }


def _generate_product(rng: Random) -> dict:
    product_id = rng.choice(IDS)
    list_attributes = {
        name: ",".join(rng.choices(pool, k=rng.randrange(5))) or None
        for name, pool in MEMBERS.items()
    }
    ingredients_text = rng.choice(
        [
            None,
            "\t",
            "salt",
            "salt",
            *(", ".join(rng.sample(INGREDIENTS, k)) for k in [7, 8, 9]),
        ]
    )
    return list_attributes | {
        "id": product_id,
        "code": rng.choice(CODES) if rng.random() < 0.15 else product_id,
        "product_name": rng.choice(NAMES),
        "ingredients_text": ingredients_text,
        "nutriscore_grade": rng.choice(GRADES),
        "energy_100g": rng.choice([nan, inf] if rng.random() < 0.02 else ENERGIES),
        "sugars_100g": nan if rng.random() < 0.01 else rng.choice(SUGARS),
    }


def _generate_raw_rows(rng: Random) -> list[dict]:
    products = [_generate_product(rng) for _ in range(240)]
    products += rng.choices(products, k=80)
    rows = []
    for load_seq, product in zip(rng.sample(range(-500, 500), len(products)), products):
        day = rng.choice([0, 0.5, 1 - 1e-11, 1, 2, 2.9, 9, 16, 17, 17.9])
        crawled_at = rng.choice(
            [None, *(make_timestamp(day - delay) for delay in [-0.5, 0, 1, 1.5, 8])]
        )
        rows.append(
            product
            | {
                "load_seq": load_seq,
                "loaded_at": make_timestamp(day),
                "crawled_at": crawled_at,
            }
        )
    return rows


def _generate_versions(rng: Random) -> list[dict]:
    days = [0, 10, 31, 31, 45, 61 - 1e-11, 122, 122 + 1 / 12, 200]
    rows = []
    for version_id in rng.sample(range(1000), 160):
        product_id = (rng.choice(IDS) or "gone").strip(" ")
        rows.append(
            {
                "version_id": version_id,
                "id": product_id,
                "code": product_id,
                "product_name": "Jam",
                **dict.fromkeys(MEMBERS, ""),
                "ingredients_text": rng.choice(
                    ["", "9%", "salt", "salt", "salt", "_milk_, salt. (oil)"]
                ),
                "nutriscore_grade": rng.choice([None, None, "D", "E"]),
                "energy_100g": rng.choice([None, 100.0]),
                "loaded_at": make_timestamp(-1),
                "valid_from": make_timestamp(rng.choice(days)),
                "valid_to": rng.choice([None, make_timestamp(rng.choice(days))]),
            }
        )
    return rows


def _generate_member_rows(rng: Random, member_column: str) -> list[dict]:
    members = [
        "acme foods",
        "acme food",
        "viet do",
        "snacks",
        "bars",
        "sweets",
        "GROSSLAND",
        "MARK",
        "ISLES",
    ]
    return [
        {
            member_column: member,
            "loaded_at": make_timestamp(0),
            "valid_from": make_timestamp(0),
            "valid_to": rng.choice([None, None, make_timestamp(5)]),
        }
        for member in rng.choices(members, k=14)
    ]


def _files(rng: Random) -> list[dict]:
    def generate_record() -> list:
        product = _generate_product(rng)
        text_fields = [
            product[name] if rng.random() < 0.95 else 'say "NULL", \\'
            for name in TEXT_COLUMNS
        ]
        return [*text_fields, *rng.choices(AMOUNT_TEXTS, k=2), "extra"][
            : rng.choice([1, 4, 9, 11, *[10] * 12])
        ]

    csv_texts = [
        "",
        CSV_HEADER,
        f"{CSV_HEADER}\n\n",
        f"\n{CSV_HEADER}\n",
        f'{CSV_HEADER}\n \n,\n""\n"NULL",NULL,Jam',
    ]
    for _ in range(10):
        records = [
            (
                rng.choice([[], PRODUCT_COLUMNS])
                if rng.random() < 0.1
                else generate_record()
            )
            for _ in range(9)
        ]
        text = rng.choice(
            [make_csv_text(records), make_csv_text(records, "\n", csv.QUOTE_ALL)]
        )
        csv_texts.append(
            rng.choice(["", "\ufeff"]) + rng.choice([text, text.rstrip("\r\n")])
        )
    csv_texts += csv_texts[-1:] * 7
    files = [
        make_landed_file(part_number, text, landed_at=make_timestamp(rng.randrange(2)))
        for part_number, text in enumerate(csv_texts)
    ]
    non_matching_paths = [
        "product_part_1.csv.tmp",
        "PRODUCT_PART_1.CSV",
        "product_part_/other.csv",
        "productXpartX1.csv",
    ]
    return files + [
        make_landed_file(0, rng.choice(csv_texts[5:]), file_path=path)
        for path in non_matching_paths
    ]


def _generate_pages(rng: Random) -> list[dict]:
    def generate_entry() -> object:
        if rng.random() < 0.1:
            return rng.choice(EDGE_CASE_ENTRIES)
        product = {
            name: value
            for name, value in _generate_product(rng).items()
            if name in TEXT_COLUMNS
        }
        nutriments = {
            "energy_100g": rng.choice([*AMOUNT_TEXTS, 3, 1e22, None, True]),
            "sugars_100g": 4.25,
            "salt": [1],
        }
        return product | {
            "nutriments": rng.choice([None, {}, "", [1], *[nutriments] * 8]),
            "Code": "12",
            "ok": False,
        }

    rows = []
    for fetch_id in range(1, 90):
        row = make_fetch(
            fetch_id,
            *(generate_entry() for _ in range(rng.randrange(4))),
            crawl_id=rng.choice([1, 1, 1, 2, 3]),
            page_no=rng.choice([0, *range(1, 12), 15]),
            attempt=rng.randint(1, 3),
            fetched_at=make_timestamp(
                minutes=30 * rng.randrange(30),
                microseconds=rng.choice([-1, 0, 0, 0, 1]),
            ),
            http_status=rng.choice([None, 429, 503, *[200] * 7]),
        )
        row["body"] = rng.choice(
            [
                rng.choice(MALFORMED_BODIES),
                rng.choice(BODIES_WITHOUT_PRODUCT_ARRAY),
                *[row["body"]] * 4,
            ]
        )
        rows += [row] * rng.choice([1, 1, 1, 3])
    return rng.sample(
        [*rows, make_fetch(90, *EDGE_CASE_ENTRIES, page_no=2)], len(rows) + 1
    )


def _generate_checkpoint_saves(rng: Random) -> list[dict]:
    payloads = [
        *(json.dumps({"last_crawled_page": page}) for page in [9, 40, 0, -3]),
        *PAYLOADS,
    ]
    latest_saves = [
        {"crawl_id": crawl_id, "payload": payload}
        for crawl_id, payload in zip([1, 2, *range(4, 12)], payloads)
    ]
    earlier_saves = [
        {"crawl_id": save["crawl_id"], "payload": payloads[1]}
        for save in rng.sample(latest_saves, 6)
    ]
    return [
        save | {"save_id": save_id, "saved_at": make_timestamp(1)}
        for save_id, save in enumerate(earlier_saves + latest_saves)
    ]


def _generate_crawls(rng: Random) -> dict[str, list[dict]]:
    """Generate two complete sweeps, one with duplicate, out-of-range and missing pages, and one unfinished sweep."""
    crawls, pages = [], []
    crawl_specs = [
        (1, [1, 2]),
        (16, [2, 1, 1]),
        (16, [1, 2]),
        (17, [1, 1, 3]),
        (18, [1, 2]),
    ]
    for crawl_id, (day, page_numbers) in enumerate(crawl_specs):
        finished_at = make_timestamp(day) if day < 18 else None
        crawls.append(
            {
                "crawl_id": crawl_id,
                "sweep_at": make_timestamp(day),
                "page_count": 2,
                "finished_at": finished_at,
            }
        )
        pages += [
            {
                "crawl_id": crawl_id,
                "page_no": page_no,
                "product_ids": rng.sample(IDS, 2),
            }
            for page_no in page_numbers
        ]
    return {
        "sweep_crawls": crawls,
        "sweep_pages": [
            page | {"listing_id": listing_id} for listing_id, page in enumerate(pages)
        ],
    }
