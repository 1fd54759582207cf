"""Test parsing of ingredient labels into trees."""

from random import Random

from larder.functions.lists import ingredients
from larder.silver.labels import ingredient_tree, parse_ingredient_tree
from larder.silver.products import read_staged, stage_products
from tests.building import make_raw_df


def parse_labels(spark, *labels):
    products = stage_products(
        make_raw_df(spark, *({"ingredients_text": label} for label in labels))
    )
    return sorted(
        ingredient_tree(products).collect(),
        key=lambda row: (int(row.product_id[1:]), row.position),
    )


def test_parses_nesting_percentages_additives_and_allergens(spark):
    label = 'Filling 30% (sugar, _Milk_ powder (4,5%), cream [_milk_; E 407]) ,\n"Sea salt"*, additive Z492 (0.5 %).'
    assert [row[1:-1] for row in parse_labels(spark, label) if not row.is_trace] == [
        (1, None, 0, 1, "filling", None, 30.0, None, False),
        (2, 1, 1, 1, "sugar", "filling", None, None, False),
        (3, 1, 1, 2, "milk powder", "filling", 4.5, None, True),
        (4, 1, 1, 3, "cream", "filling", None, None, False),
        (5, 4, 2, 1, "milk", "cream", None, None, True),
        (6, 4, 2, 2, "e 407", "cream", None, "E407", False),
        (7, None, 0, 2, "sea salt", None, None, None, False),
        (8, None, 0, 3, "additive z492", None, 0.5, "Z492", False),
    ]


def test_parses_sentences_traces_classes_quantities_and_additive_lists(spark):
    labels = [
        "Ingredients: salt, vit. C. May contain: _nuts_, _soy_.",
        "emulsifiers: soy lecithin (E322), E471, water",
        "cocoa 1,5 g, sugar: 3%",
        "colour (E100 and E160a), acid E330/E331",
    ]
    nodes = parse_labels(spark, *labels)
    assert [
        (row.ingredient, row.parent_ingredient, row.additive_code) for row in nodes
    ] == [
        *[
            ("salt", None, None),
            ("vit. c", None, None),
            ("nuts", None, None),
            ("soy", None, None),
        ],
        *[
            ("emulsifiers", None, None),
            ("soy lecithin", "emulsifiers", None),
            ("e322", "soy lecithin", "E322"),
        ],
        *[
            ("e471", "emulsifiers", "E471"),
            ("water", None, None),
            ("cocoa", None, None),
            ("sugar", None, None),
        ],
        *[
            ("colour", None, None),
            ("e100", "colour", "E100"),
            ("e160a", "colour", "E160A"),
        ],
        *[("acid e330", None, "E330"), ("e331", None, "E331")],
    ]
    assert [row.ingredient for row in nodes if row.is_trace] == ["nuts", "soy"]
    assert [row.ingredient for row in nodes if row.is_allergen] == ["nuts", "soy"]


def test_handles_malformed_brackets_and_empty_labels(spark):
    # Synthetic labels that are intentionally malformed.
    labels = [
        None,
        " , 5%.",
        "a), b (c",
        "a (9%) (b), c (d) 7%",
        "(a, b), c",
        "a) (b)",
        "a (b (c)) (d)",
        "a, (b)",
    ]
    nodes = parse_labels(spark, *labels)
    assert [
        (row.product_id, row.ingredient, row.parent_ingredient, row.depth, row.percent)
        for row in nodes
    ] == [
        *[
            ("p3", "a", None, 0, None),
            ("p3", "b", None, 0, None),
            ("p3", "c", "b", 1, None),
        ],
        *[
            ("p4", "a", None, 0, 9.0),
            ("p4", "b", "a", 1, None),
            ("p4", "c", None, 0, 7.0),
            ("p4", "d", "c", 1, None),
        ],
        *[
            ("p5", "a", None, 0, None),
            ("p5", "b", None, 0, None),
            ("p5", "c", None, 0, None),
        ],
        *[("p6", "a", None, 0, None), ("p6", "b", "a", 1, None)],
        *[
            ("p7", "a", None, 0, None),
            ("p7", "b", "a", 1, None),
            ("p7", "c", "b", 2, None),
            ("p7", "d", "a", 1, None),
        ],
        *[("p8", "a", None, 0, None), ("p8", "b", "a", 1, None)],
    ]


def test_generated_trees_round_trip(spark):
    rng = Random(6)

    def generate_label(
        nodes: list[tuple], parent: int | None, depth: int, width: int
    ) -> str:
        parts = []
        for rank in range(1, width + 1):
            name = rng.choice(["salt", "palm oil", "b12", "糖"])
            is_allergen = rng.random() < 0.2
            percent = rng.choice([None, None, 2.5, 40.0])
            position = len(nodes) + 1
            nodes.append((position, parent, depth, rank, name, percent, is_allergen))
            percent_text = (
                ""
                if percent is None
                else rng.choice([f" {percent}%", f" ({percent} %)".replace(".", ",")])
            )
            children_text = (
                f" ({generate_label(nodes, position, depth + 1, rng.randint(1, 3))})"
                if rng.random() < 0.3
                else ""
            )
            parts.append(
                (f"_{name}_" if is_allergen else name)
                + rng.choice(
                    [percent_text + children_text, children_text + percent_text]
                )
            )
        return rng.choice([", ", ";"]).join(parts)

    trees = [[] for _ in range(30)]
    labels = [
        generate_label(nodes, None, 0, 900 if nodes is trees[0] else 5)
        for nodes in trees
    ]
    assert len(labels[0]) > 10_000
    actual = [
        (*row[1:6], row.percent, row.is_allergen)
        for row in parse_labels(spark, *labels)
    ]
    assert actual == [node for nodes in trees for node in nodes]


def test_every_sample_label_parses_to_valid_tree(spark, sample_dir):
    nodes = {row[:2]: row for row in parse_ingredient_tree(spark, sample_dir).collect()}
    labels = (
        read_staged(spark, sample_dir)
        .select("id", ingredients("ingredients_text"))
        .collect()
    )
    assert all(
        (product_id, len(names)) in nodes for product_id, names in labels if names
    )
    for row in nodes.values():
        parent = nodes.get((row.product_id, row.parent_position))
        assert (row.depth, row.parent_ingredient) == (
            (parent.depth + 1, parent.ingredient) if parent else (0, None)
        )
