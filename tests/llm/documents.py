"""Test documents and DataFrame helpers for the corpus tests."""

from collections.abc import Iterable
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "12 + 34",
    "İstanbul ß ǅ",
    "日本語のテキスト 🙂",
    "a\x00b\x0bc\x85d\xa0e",
    "e\u0301" * 3,
]

# Names that the operators use for their intermediate or output columns.
CONFLICTING_COLUMN_NAMES = (
    "row key keys cell rank score spans blocks block blob place digest node component first kept copies size pattern "
    "draw offset ids packed_ids decoded fingerprint class_id lang_pred page is_query pos col _range _salt"
).split()


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from tuples of id, text and, optionally, language and source."""
    records = [
        dict(zip(DOCUMENT_SCHEMA.names, row), n_chars=row[1] and len(row[1]) or 0)
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENT_SCHEMA))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name in ``CONFLICTING_COLUMN_NAMES`` that is not already present."""
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def random_words(
    rng: Random, count: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(count)]


def read_sample_rows(data_dir: str, table_name: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_column_by_id(df: DataFrame, column_name: str) -> dict:
    return dict(df.select("doc_id", column_name).collect())
