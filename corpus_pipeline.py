"""Build a tokenised training mix from raw documents in five stages, persisting each before the next starts.

Every stage takes a session, the previous stage's output, and the data directory. All but the last return
exactly the columns of the ``documents`` table. An empty input produces an empty output.
"""

import argparse
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from larder.llm.bpe import round_trip
from larder.llm.language import identify_languages, train_profiles
from larder.llm.mixing import apply_mix
from larder.llm.near_duplicates import drop_near_duplicates
from larder.llm.personal_data import mask_personal_data
from larder.llm.queries import read_table, plan_standard_mix, token_checksum_columns
from larder.scratch import create_scratch_dir, short_lived
from larder.session import create_session
from larder.sources.folders import Folder

_ORIGIN_FIELDS = {"lang": pa.string(), "source": pa.string()}
_CHECKSUM_FIELDS = {
    "n_tokens": pa.int64(),
    "ids_sha256": pa.string(),
    "decoded_sha256": pa.string(),
}
DOCUMENTS_SCHEMA = from_arrow_schema(
    pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            **_ORIGIN_FIELDS,
            "n_chars": pa.int64(),
        }
    )
)
TOKENS_SCHEMA = from_arrow_schema(
    pa.schema(
        {
            "doc_id": pa.int64(),
            **_ORIGIN_FIELDS,
            "packed_ids": pa.binary(),
            **_CHECKSUM_FIELDS,
        }
    )
)
DOCUMENT_COLUMNS = DOCUMENTS_SCHEMA.names


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no labelled language better than chance.

    If no document has a ``lang``, no profiles can be trained, so only texts without letters are dropped.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    profiles = train_profiles(docs)
    if not profiles.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return (
        identify_languages(docs, profiles)
        .where(F.col("score") >= profiles.chance_score)
        .select(DOCUMENT_COLUMNS)
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping one row with the smallest id per cluster.

    Clusters use five-word shingles and a similarity threshold of 0.8. Texts without words are all kept.
    """
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def mask_people(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII with placeholders and recompute ``n_chars``. All rows are kept, and null text stays null."""
    return mask_personal_data(docs.select(DOCUMENT_COLUMNS)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the standard mix: zero to two rows per document, with ids unchanged. Drop texts without words."""
    docs = docs.select(DOCUMENT_COLUMNS)
    return apply_mix(docs, F.array("source"), plan_standard_mix(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's packed token ids, with checksums of the ids and the decoded text. Null text has no ids."""
    return round_trip(docs).select(
        "doc_id", "lang", "source", "packed_ids", *token_checksum_columns()
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_near_copies),
    ("personal_data", mask_people),
    ("mix_sources", mix_sources),
    ("bpe", tokenize),
]


def run_into(spark: SparkSession, sf_dir: str, out_dir: str) -> DataFrame:
    """Run the stages on the ``documents`` table in ``sf_dir``, writing each result as Parquet under ``out_dir``.

    Completed stages are skipped, so an interrupted job resumes where it stopped and a different input needs a new
    ``out_dir``. Each attempt writes to a new ``<stage>/attempt=<n>`` directory, so nothing is overwritten, and
    the one with a ``_SUCCESS`` marker is the result. A stage's scratch data is deleted once its output is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir, schema = Folder(spark, f"{out_dir}/{name}"), (
            TOKENS_SCHEMA if stage is tokenize else DOCUMENTS_SCHEMA
        )
        attempts = stage_dir.children()
        attempt_dir = next(
            (
                attempt
                for attempt in attempts
                if stage_dir.contains(f"{attempt}/_SUCCESS")
            ),
            None,
        )
        if attempt_dir is None:
            attempt_dir = next(
                candidate
                for number in count(1)
                if (candidate := f"attempt={number}") not in attempts
            )
            with short_lived():
                stage_df = stage(spark, docs, sf_dir).select(
                    [F.col(field.name).cast(field.dataType) for field in schema]
                )
                writer = stage_df.write.option(
                    "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
                )
                writer.parquet(f"{out_dir}/{name}/{attempt_dir}")
        docs = spark.read.schema(schema).parquet(f"{out_dir}/{name}/{attempt_dir}")
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Call ``run_into`` with a new directory under the shared scratch root, kept until the application ends."""
    return run_into(spark, sf_dir, create_scratch_dir(spark, "corpus"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a tokenised training mix."
    )
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument(
        "out",
        help="folder for the stages' results; name it again to go on after a stop",
    )
    options = parser.parse_args()
    run_into(create_session(), options.data, options.out)
