"""Test that each pipeline stage handles its synthetic cases and leaves other documents unchanged."""

import hashlib
from random import Random

import pytest

import corpus_pipeline
from paydown.execution import materialize, create_local_dataframe
from paydown.llm.secret_scan import MASK
from tests.llm.corpora import read_table_rows, with_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = (
    "score",
    "n_words",
    "findings",
    "kept",
    "document",
    "row",
    "length",
)


@pytest.fixture(scope="module")
def texts():
    rng = Random(0)

    def generate_text(n_words, alphabet="kalo"):
        return " ".join("".join(rng.choices(alphabet, k=6)) for _ in range(n_words))

    clean_texts = {
        doc_id: generate_text(200, "kalo" if doc_id % 2 else "müzi")
        for doc_id in range(40)
    }
    fake_token = hashlib.sha1(b"made up for the test").hexdigest()
    return clean_texts | {
        40: None,
        41: "",
        42: "12345 !!!",
        43: clean_texts[1],
        44: f"{clean_texts[3]} {generate_text(5)}",
        45: f"{generate_text(150)} {clean_texts[5][: 7 * 60 - 1]}",
        47: clean_texts[7][: 7 * 60 - 1],
        49: f'{generate_text(50)} token = "{fake_token}"',
        51: generate_text(30_000),
    }


def test_each_stage_filters_or_modifies_expected_documents(spark, texts):
    def get_language(doc_id):
        return "zk"[doc_id % 2] if doc_id < 40 else None

    rows = [
        (doc_id, text, get_language(doc_id), None, text and len(text) or None)
        for doc_id, text in texts.items()
    ]
    docs = with_conflicting_columns(
        create_local_dataframe(spark, [*rows, rows[0]], DOCUMENTS_SCHEMA),
        *CONFLICTING_COLUMNS,
    )
    columns, stage_outputs = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, "unused"))
        assert docs.columns == columns
        stage_outputs.append({row.doc_id: row for row in docs.collect()})

    dropped_ids = [sorted(texts.keys() - output.keys()) for output in stage_outputs]
    assert dropped_ids == [
        [40, 41, 42],
        [40, 41, 42, 43, 44],
        *[[40, 41, 42, 43, 44, 47]] * 2,
    ]
    modified_texts = {
        doc_id: row.text
        for doc_id, row in stage_outputs[-1].items()
        if row.text != texts[doc_id]
    }
    assert modified_texts == {45: texts[45][: 7 * 150], 49: f'{texts[49][:-41]}{MASK}"'}
    assert all(row.n_chars == len(row.text) for row in stage_outputs[-1].values())
    assert {
        row[name] for row in stage_outputs[-1].values() for name in CONFLICTING_COLUMNS
    } == {"mine"}

    first_chunks = (
        corpus_pipeline.pack_sequences(spark, docs, "unused")
        .filter("start = 0")
        .collect()
    )
    assert sorted(chunk.doc_id for chunk in first_chunks) == [
        0,
        *sorted(stage_outputs[-1]),
    ]


def test_empty_input_produces_no_sequences(spark, tmp_path):
    create_local_dataframe(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_pipeline_retains_most_documents_and_removes_exact_duplicates(
    spark, small_folder
):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(small_folder, "documents")
    }
    first_chunks = (
        corpus_pipeline.run(spark, small_folder)
        .filter("start = 0")
        .select("doc_id")
        .collect()
    )
    retained_texts = [texts[doc_id] for (doc_id,) in first_chunks]
    assert 0.8 * len(texts) < len(retained_texts) == len(set(retained_texts))
