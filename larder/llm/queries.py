"""Queries that run each corpus operator with its standard settings on a full table in a data directory."""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.bpe import round_trip
from larder.llm.labelled_pages import generate_labelled_pages
from larder.llm.language import identify_languages, train_profiles
from larder.llm.main_text import extract_main_text, train_block_tree
from larder.llm.mixing import plan_mix
from larder.llm.near_duplicates import near_duplicate_groups
from larder.llm.neighbours import nearest_neighbours
from larder.llm.personal_data import BASE_RECOGNIZERS, find_personal_data
from larder.llm.secret_scan import BASE_RULES, open_ledger, scan_secrets
from larder.llm.segments import TOKEN_ID_DTYPE
from larder.llm.spans import build_span_report
from larder.llm.token_store import TokenStore
from larder.scratch import create_scratch_dir

QUERY_ID_STEP = 20
NUM_NEIGHBOURS = 20
LANGUAGE_FOLDS, HELD_OUT_FOLD = 3, 1
REPORT_SHINGLE_WORDS = 4
EOS_TOKEN_ID = 2

# Standard mix: weights are assigned to sources round-robin, with a total budget of 1.5 passes over the corpus.
MIX_WEIGHTS = (5, 2, 1)
MIX_PASSES = 1.5
MIX_MAX_REPEATS = 2


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``embeddings`` Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, with boilerplate removed."""
    pages_df = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    extracted_df = extract_main_text(
        pages_df, train_block_tree(generate_labelled_pages(spark))
    )
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each one whose id is divisible by 20."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings_df.filter(F.col("vec_id") % QUERY_ID_STEP == 0),
        embeddings_df,
        NUM_NEIGHBOURS,
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a third of the documents out of training for evaluation."""
    fold = F.crc32(F.col("doc_id").cast("string")) % LANGUAGE_FOLDS
    docs_df = read_table(spark, data_dir, "documents").withColumn(
        "held_out", fold == HELD_OUT_FOLD
    )
    profiles = train_profiles(docs_df.filter(~F.col("held_out")))
    return identify_languages(docs_df, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with checksums of its token ids and decoded text."""
    return round_trip(read_table(spark, data_dir, "documents")).select(
        "doc_id", *token_checksum_columns()
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document, with its source's size and target."""
    source_share = F.col("shares")[0]
    return plan_standard_mix(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "size",
        source_share["source_size"].alias("source_size"),
        source_share["target"].alias("target"),
        (F.col("copies") * F.col("size")).alias("taken"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and flag the one to keep in each group."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), REPORT_SHINGLE_WORDS
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, such as email and IP addresses and card and phone numbers."""
    spans_df = find_personal_data(read_table(spark, data_dir, "documents"))
    return build_span_report(
        spans_df, [recognizer.kind for recognizer in BASE_RECOGNIZERS]
    )


def round_trip_token_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a temporary token store and return each one's offset, length and checksum as read back."""
    store = TokenStore(spark, create_scratch_dir(spark, "tokens"))
    store.write(read_table(spark, data_dir, "documents"), EOS_TOKEN_ID)
    return store.read().select(
        "doc_id", "start", _token_count(), F.crc32("packed_ids").alias("ids_crc32")
    )


def scan_secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's password, key and token spans from an initial scan with a temporary ledger."""
    ledger = open_ledger(spark, create_scratch_dir(spark, "ledger"))
    spans_df = scan_secrets(read_table(spark, data_dir, "documents"), ledger)
    return build_span_report(spans_df, [rule.kind for rule in BASE_RULES])


def plan_standard_mix(docs_df: DataFrame) -> DataFrame:
    """Run ``plan_mix`` with the standard weights on documents that each have a single ``source``."""
    return plan_mix(
        docs_df,
        F.array("source"),
        lambda sources: dict(zip(sources, cycle(MIX_WEIGHTS))),
        MIX_PASSES,
        MIX_MAX_REPEATS,
    )


def token_checksum_columns() -> list[Column]:
    """Build the ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` columns for ``round_trip`` output."""
    ids_hash = F.sha2("packed_ids", 256)
    decoded_hash = F.sha2("decoded", 256)
    return [
        _token_count(),
        ids_hash.alias("ids_sha256"),
        decoded_hash.alias("decoded_sha256"),
    ]


def _token_count() -> Column:
    return (
        (F.octet_length("packed_ids") / TOKEN_ID_DTYPE.itemsize)
        .cast("long")
        .alias("n_tokens")
    )
