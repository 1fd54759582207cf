"""Main text extraction for web pages: a decision tree classifies each text block as content or boilerplate."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.decision_tree import Tree, decision_sql, fit_tree
from larder.llm.page_blocks import Block, flatten
from larder.llm.tasks import (
    Columns,
    repartition_small_input,
    sanitize_text,
    with_kernel_columns,
)

FEATURES = Block._fields[1:]
MAX_TRAINING_BLOCKS = 100_000
MAX_DEPTH = 8
LEAF_COST = 10

_BLOCKS_SCHEMA = pa.schema(
    {
        "blocks": pa.list_(
            pa.struct({"text": pa.string(), **dict.fromkeys(FEATURES, pa.float64())})
        )
    }
)


def with_blocks(pages: DataFrame) -> DataFrame:
    """Add ``blocks``: the text and features of every block in the full ``html``, or an empty array if it is null."""

    def parse_blocks(htmls: pa.Array) -> Columns:
        page_blocks = [flatten(html) for html in htmls.to_pylist()]
        texts = pa.array(
            [block.text for page in page_blocks for block in page], pa.string()
        )
        features = np.array(
            [block[1:] for page in page_blocks for block in page], np.float64
        ).reshape(-1, len(FEATURES))
        structs = pa.StructArray.from_arrays(
            [texts, *map(pa.array, features.T)], Block._fields
        )
        return [
            pa.ListArray.from_arrays(np.cumsum([0, *map(len, page_blocks)]), structs)
        ]

    return with_kernel_columns(
        repartition_small_input(pages),
        sanitize_text("html"),
        parse_blocks,
        _BLOCKS_SCHEMA,
    )


def train_block_tree(
    labelled_pages: DataFrame, max_blocks: int = MAX_TRAINING_BLOCKS
) -> Tree:
    """Fit the block classifier on pages with ``html`` and ``main_text``, which holds one content block per line.

    At most ``max_blocks`` blocks are sampled by hash and collected to the driver. Pages with a null ``main_text``
    are unlabelled and ignored. With no labelled blocks, the tree keeps every block.
    """
    pages = with_blocks(
        labelled_pages.select(
            "html", F.split("main_text", "\n").alias("lines")
        ).dropna()
    )
    blocks = pages.select("lines", F.inline("blocks")).withColumn(
        "label", F.array_contains("lines", F.col("text"))
    )
    hashed_blocks = blocks.select(
        *FEATURES, "label", F.xxhash64("text", *FEATURES).alias("draw")
    )
    sample = hashed_blocks.orderBy("draw", "label").limit(max_blocks).toArrow()
    features = np.column_stack([sample[name].to_numpy() for name in FEATURES])
    return fit_tree(
        features, sample["label"].to_numpy(), FEATURES, MAX_DEPTH, LEAF_COST
    )


def extract_main_text(pages: DataFrame, tree: Tree) -> DataFrame:
    """Add ``text``: the blocks of ``html`` classified as content, one per line in page order.

    Pages that are null, empty or have no content blocks get an empty string. Malformed HTML is parsed best-effort.
    Rows are processed independently with no shuffle, and an existing ``text`` column is overwritten.
    """
    content_blocks = F.expr(f"filter(blocks, block -> {decision_sql(tree, 'block')})")
    parsed = with_blocks(pages.select(F.struct("*").alias("page"), "html"))
    return parsed.select(
        F.col("page")
        .withField("text", F.array_join(content_blocks["text"], "\n"))
        .alias("page")
    ).select("page.*")
