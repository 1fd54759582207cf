"""CLI for the corpus operators. Each command reads one Parquet table and writes to a new output directory."""

import argparse
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from larder.llm.bpe import decode_ids, encode_texts
from larder.llm.labelled_pages import generate_labelled_pages
from larder.llm.language import identify_languages, train_profiles
from larder.llm.main_text import extract_main_text, train_block_tree
from larder.llm.mixing import apply_mix, plan_mix
from larder.llm.near_duplicates import SHINGLE_WORDS, THRESHOLD, drop_near_duplicates
from larder.llm.neighbours import nearest_neighbours
from larder.llm.personal_data import MIN_SCORE, mask_personal_data
from larder.llm.secret_scan import open_ledger, scan_secrets
from larder.llm.simhash import (
    NUM_BLOCKS,
    MAX_HAMMING_DISTANCE,
    cluster_fingerprints,
    with_fingerprints,
)
from larder.llm.token_store import TokenStore
from larder.scratch import materialize
from larder.session import create_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Fails rather than overwriting a non-empty output directory."""
    args = _build_parser().parse_args(argv)
    result = args.run(create_session().read.parquet(args.table), args)
    if result is not None:
        result.write.parquet(args.out)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="larder.llm", description="Prepare training data for language models."
    )
    subparsers = parser.add_subparsers(required=True)
    tokenizer, labelled = (argparse.ArgumentParser(add_help=False) for _ in range(2))
    tokenizer.add_argument(
        "--tokenizer", help="JSON file of a byte-level BPE tokenizer"
    )
    labelled.add_argument("--labelled", help="Parquet table to learn from")

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, parents=parents, help=handler.__doc__)
        subparser.add_argument("table", help="Parquet table to read")
        subparser.add_argument("out", help="new folder for the result")
        subparser.set_defaults(run=handler)
        return subparser

    add_command("extract", _extract, labelled)
    add_command("languages", _languages, labelled)
    dedup = add_command("dedup", _dedup)
    dedup.add_argument("--shingle-words", type=int, default=SHINGLE_WORDS)
    dedup.add_argument(
        "--threshold",
        type=Fraction,
        default=THRESHOLD,
        help="Jaccard similarity that links two texts",
    )
    fingerprints = add_command("fingerprints", _fingerprints)
    fingerprints.add_argument(
        "--radius",
        type=int,
        default=MAX_HAMMING_DISTANCE,
        help="bits in which linked fingerprints may differ",
    )
    fingerprints.add_argument(
        "--blocks",
        type=int,
        default=NUM_BLOCKS,
        help="more make more tables and smaller buckets",
    )
    neighbours = add_command("neighbours", _neighbours)
    neighbours.add_argument(
        "--queries", required=True, help="Parquet table of the vectors to search for"
    )
    neighbours.add_argument(
        "--count", type=int, required=True, help="neighbours per query"
    )
    add_command("mask", _mask).add_argument(
        "--min-score", type=float, default=MIN_SCORE
    )
    secrets = add_command("secrets", _secrets)
    secrets.add_argument(
        "--ledger",
        required=True,
        help="folder that remembers what earlier runs scanned",
    )
    secrets.add_argument(
        "--keys",
        nargs="+",
        default=["doc_id"],
        help="columns that say where a text stands",
    )
    mix = add_command("mix", _mix)
    mix.add_argument(
        "--weights",
        nargs="+",
        type=_parse_weight,
        required=True,
        metavar="SOURCE=WEIGHT",
    )
    mix.add_argument(
        "--by",
        default="source",
        help="column with a document's source, or an array of them",
    )
    mix.add_argument(
        "--passes",
        type=float,
        default=1.0,
        help="size of the mix, in passes over all words",
    )
    mix.add_argument("--max-repeats", type=int, default=2)
    mix.add_argument("--seed", type=int, default=0)
    add_command("encode", _encode, tokenizer)
    add_command("decode", _decode, tokenizer)
    add_command("store", _store, tokenizer).add_argument(
        "--end-id", type=int, required=True, help="id after each document"
    )
    return parser


def _parse_weight(text: str) -> tuple[str, float]:
    source, weight = text.rsplit("=", 1)
    return source, float(weight)


def _extract(pages: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Replace each page's html by its main text."""
    spark = pages.sparkSession
    labelled = (
        spark.read.parquet(args.labelled)
        if args.labelled
        else generate_labelled_pages(spark)
    )
    return extract_main_text(pages, train_block_tree(labelled)).drop("html")


def _languages(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Add each text's language and score, learned by default from the rows that have a lang."""
    labelled = docs.sparkSession.read.parquet(args.labelled) if args.labelled else docs
    return identify_languages(docs, train_profiles(labelled))


def _dedup(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs, args.shingle_words, args.threshold)


def _fingerprints(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """List each document's SimHash and its class of near fingerprints."""
    fingerprints = materialize(with_fingerprints(docs).select("doc_id", "fingerprint"))
    return cluster_fingerprints(fingerprints, args.radius, args.blocks)


def _neighbours(vectors: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Find each query's nearest vectors by inner product."""
    return nearest_neighbours(
        vectors.sparkSession.read.parquet(args.queries), vectors, args.count
    )


def _mask(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Replace personal data by placeholders."""
    return mask_personal_data(docs, min_score=args.min_score)


def _secrets(versions: DataFrame, args: argparse.Namespace) -> DataFrame:
    """List the secrets in every row, scanning only the texts that the ledger has not seen."""
    return scan_secrets(
        versions, open_ledger(versions.sparkSession, args.ledger), args.keys
    )


def _mix(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Drop and repeat documents so that the sources reach their weights."""
    is_array = isinstance(docs.schema[args.by].dataType, ArrayType)
    sources = F.col(args.by) if is_array else F.array(args.by)
    plan = plan_mix(
        docs, sources, dict(args.weights), args.passes, args.max_repeats, args.seed
    )
    return apply_mix(docs, sources, plan)


def _encode(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Replace each text by its token ids."""
    return encode_texts(docs, args.tokenizer).drop("text")


def _decode(rows: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Replace token ids by their text."""
    return (
        decode_ids(rows, args.tokenizer)
        .withColumn("text", F.col("decoded"))
        .drop("ids", "decoded")
    )


def _store(docs: DataFrame, args: argparse.Namespace) -> None:
    """Write the token ids as a compressed store with access by document."""
    TokenStore(docs.sparkSession, args.out).write(docs, args.end_id, args.tokenizer)
