"""Tests that CLI commands pass their options to the operators and can be chained. All secrets here are fake."""

from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from larder.llm.cli import main
from larder.llm.token_store import TokenStore

TEXTS = [
    "rye bread keeps well",
    "Rye bread keeps well",
    "write to ann@example.org",
    "token = madeup123",
]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command on a table and reads back the sorted output."""
    paths = (str(tmp_path / str(i)) for i in count())

    def run_command(command: str, table: pa.Table, *options: str) -> pa.Table:
        input_path, output_path = next(paths), next(paths)
        pq.write_table(table, input_path)
        main([command, input_path, output_path, *options])
        result = pq.read_table(output_path)
        return result.sort_by(result.column_names[0])

    return run_command


@pytest.fixture
def docs() -> pa.Table:
    return pa.table(
        {
            "doc_id": [1, 2, 3, 4],
            "text": TEXTS,
            "lang": ["x", None, "y", "z"],
            "source": list("aabb"),
        }
    )


def test_commands_chain_from_extract_to_decode(run, docs, tokenizer_file):
    pages = docs.drop("text").append_column(
        "html", [[f"<nav>Home</nav><article>{text}</article>" for text in TEXTS]]
    )
    masked = run("mask", run("dedup", run("extract", pages), "--threshold", "0.9"))
    mixed = run("mix", masked, "--weights", "a=8", "b=6", "--passes", "1.4")
    tokenizer_args = ["--tokenizer", str(tokenizer_file)]
    decoded = run("decode", run("encode", mixed, *tokenizer_args), *tokenizer_args)
    assert decoded["text"].to_pylist() == [
        TEXTS[0],
        TEXTS[0],
        "write to [EMAIL]",
        TEXTS[3],
    ]


def test_languages_fingerprints_and_secrets_commands(run, docs, tmp_path):
    assert run("languages", docs)["lang_pred"].to_pylist() == list("xxyz")
    assert run("fingerprints", docs)["class_id"].to_pylist() == [1, 1, 3, 4]
    result = run(
        "secrets",
        docs,
        "--ledger",
        str(tmp_path / "ledger"),
        "--keys",
        "doc_id",
        "source",
    )
    assert [
        (row["doc_id"], row["source"]) for row in result.to_pylist() if row["spans"]
    ] == [(4, "b")]


def test_neighbours_command(run, tmp_path):
    vectors = pa.table(
        {"vec_id": [1, 2, 3], "embedding": [[1.0, 0.0], [0.0, 1.0], [2.0, 1.0]]}
    )
    pq.write_table(vectors.slice(0, 1), tmp_path / "queries")
    result = run(
        "neighbours", vectors, "--queries", str(tmp_path / "queries"), "--count", "1"
    )
    assert result.to_pylist() == [{"query_id": 1, "rank": 1, "vec_id": 3, "score": 2.0}]


def test_commands_do_not_overwrite_existing_output(
    spark, docs, tmp_path, tokenizer_file
):
    input_path = str(tmp_path / "docs")
    output_path = str(tmp_path / "out")
    pq.write_table(docs, input_path)
    main(["store", input_path, output_path, "--end-id", "50256"])
    with pytest.raises(FileExistsError):
        main(["store", input_path, output_path, "--end-id", "0"])
    with pytest.raises(AnalysisException, match="already exists"):
        main(["mask", input_path, output_path])
    assert TokenStore(spark, output_path).read().count() == len(TEXTS)
