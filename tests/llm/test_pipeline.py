"""Tests that each pipeline stage's output propagates to the next. All addresses are synthetic."""

import struct
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.documents import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_words,
    with_conflicting_columns,
)

STAGES = dict(corpus_pipeline.STAGES)


def test_handles_injected_bad_records_and_keeps_clean_documents(
    spark, tmp_path, library
):
    rng = Random(0)
    texts = {
        doc_id: " ".join(random_words(rng, 100, ["aeht", "ouxz"][doc_id % 2]))
        for doc_id in range(20)
    }
    clean_rows = [
        (doc_id, text, "xy"[doc_id % 2], "web") for doc_id, text in texts.items()
    ]
    bad_rows = [
        (20, texts[0], "x", "web"),
        (21, texts[1] + " more", "y", "web"),
        (22, "12345 !!! 678", "x", "web"),
        (23, " ".join(random_words(rng, 100, "αβγδεζηθικ")), None, "web"),
        (24, None, None, None),
        (25, "the heat ann@example.org hath tea", "x", "web"),
    ]
    make_documents_df(spark, clean_rows + bad_rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    decoded = {
        row.doc_id: library.decode(struct.unpack(f"<{row.n_tokens}I", row.packed_ids))
        for row in rows
    }
    assert decoded == texts | {25: "the heat [EMAIL] hath tea"}
    assert set(Counter(row.doc_id for row in rows).values()) == {1, 2}
    assert sum(len(decoded[row.doc_id].split()) for row in rows) == pytest.approx(
        1.5 * 2005, abs=51
    )


@pytest.mark.parametrize(
    "name, kept",
    [
        ("language_id", [3, 3, 5, 6, 7, 8, 9]),
        ("near_dedup", list(range(10))),
        ("personal_data", sorted([*range(10), 3])),
        ("mix_sources", [3, 4, 5, 6, 7, 8, 9]),
        ("bpe", sorted([*range(10), 3])),
    ],
)
def test_stages_handle_edge_cases_and_empty_input(spark, name, kept):
    rows = [
        (doc_id, text, "x")
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, "ab " * 100_000])
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, [*rows, rows[3]]))
    if name == "language_id":
        docs_df = docs_df.withColumn("lang", docs_df.doc_id.cast("string"))
    result_df = STAGES[name](spark, docs_df, "")
    doc_ids = [row.doc_id for row in result_df.collect()]
    assert sorted(set(doc_ids) if name == "mix_sources" else doc_ids) == kept
    assert result_df.columns == DOCUMENT_SCHEMA.names or name == "bpe"
    assert STAGES[name](spark, make_documents_df(spark, []), "").collect() == []


def test_rerun_resumes_from_failed_stage(spark, tmp_path, monkeypatch):
    stage_calls = []

    def uppercase_text(spark, docs_df, sf_dir):
        stage_calls.append("shout")
        return docs_df.withColumn("text", F.upper("text"))

    def fail_once(spark, docs_df, sf_dir):
        stage_calls.append("fail_once")
        return (
            docs_df
            if stage_calls.count("fail_once") > 1
            else docs_df.withColumn("text", F.raise_error("task died"))
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("shout", uppercase_text), ("fail_once", fail_once)]
    )
    make_documents_df(spark, [(1, "rye")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    with pytest.raises(Exception, match="task died"):
        corpus_pipeline.run_into(spark, str(tmp_path), str(tmp_path / "out"))
    rows = corpus_pipeline.run_into(
        spark, str(tmp_path), str(tmp_path / "out")
    ).collect()
    assert [row.text for row in rows] == ["RYE"] and stage_calls == [
        "shout",
        "fail_once",
        "fail_once",
    ]


def test_stage_output_is_readable_as_plain_parquet(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("personal_data", STAGES["personal_data"])]
    )
    make_documents_df(spark, [(1, "ask ann@example.org")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_df = corpus_pipeline.run_into(spark, str(tmp_path), str(tmp_path / "out"))
    stored_df = spark.read.parquet(str(tmp_path / "out" / "personal_data")).select(
        DOCUMENT_SCHEMA.names
    )
    assert (
        stored_df.collect()
        == result_df.collect()
        == [(1, "ask [EMAIL]", None, None, 11)]
    )


def test_language_id_on_unlabelled_input_drops_only_texts_without_letters(spark):
    result_df = STAGES["language_id"](
        spark, make_documents_df(spark, enumerate(EDGE_CASE_TEXTS)), ""
    )
    assert sorted(row.doc_id for row in result_df.collect()) == [3, 5, 6, 7, 8]
