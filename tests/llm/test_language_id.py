"""Tests for FTRL convergence and language identification on held-out documents."""

import zlib
from random import Random

import numpy as np
import pytest

from paydown.execution import create_local_dataframe
from paydown.llm import queries
from paydown.llm.ftrl import Ftrl, fit_temperature, softmax
from paydown.llm.language_id import (
    fit_language_model,
    filter_known_languages,
    ngram_counts,
)
from tests.llm.corpora import make_documents, read_table_rows, with_conflicting_columns


def test_ngram_counts_use_letters_and_collapsed_whitespace():
    # " ab ab " contains the space three times, "b a" once, and seven other n-grams twice.
    _, counts = ngram_counts("Ab, 12 ab!")
    assert sorted(counts) == [1, *[2] * 7, 3]


def test_ftrl_learns_class_priors_and_zeroes_weak_feature():
    learner = Ftrl(rate=0.5, l1=1.0)
    state = np.zeros((2, 2, 3), np.float32)
    for label in [0, 1, 0, 2] * 500:
        learner.learn(
            state, np.array([0, 1]), np.array([1.0, 0.001], np.float32), label
        )
    weights = learner.weights(*state)
    assert softmax(weights[0]) == pytest.approx([0.5, 0.25, 0.25], abs=0.01)
    assert not weights[1].any()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(20_000, 3)) * 2
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert fit_temperature(logits * 3, labels) == pytest.approx(3, rel=0.05)


def test_fit_and_predict_handle_edge_case_rows(spark):
    # Two synthetic languages, plus rows with no training signal.
    rows = [(f"kala kolo {'ka' * n}", "k") for n in range(30)]
    rows += [(f"müzi zümi {'zü' * n}", "z") for n in range(30)] * 2
    rows += [(None, "k"), ("123", "digits"), ("kala", None)]
    train_df = with_conflicting_columns(
        create_local_dataframe(spark, rows, "text string, lang string"), "lot", "label"
    )
    model = fit_language_model(train_df)
    assert model.languages == ("k", "z")

    texts = [
        None,
        "",
        "12 !? 😀",
        "KOLO KALA",
        "KOLO KALA",
        "kolo " + "müzi zümi " * 50_000,
    ]
    docs = with_conflicting_columns(
        make_documents(spark, texts), "language", "score", "lang", "row"
    )
    predictions = sorted(model.predict(docs).collect())
    assert [row.lang_pred for row in predictions] == [
        "und",
        "und",
        "und",
        "k",
        "k",
        "z",
    ]
    assert [0.5 < row.score <= 1 for row in predictions] == [False] * 3 + [True] * 3
    assert (
        sorted(filter_known_languages(docs, model).collect())
        == sorted(docs.collect())[3:]
    )
    assert model.predict(docs.limit(0)).isEmpty()

    empty_model = fit_language_model(train_df.limit(0))
    assert {row.lang_pred for row in empty_model.predict(docs).collect()} == {"und"}
    assert filter_known_languages(docs, empty_model).count() == 3


@pytest.mark.parametrize("learned", ["k", "kz", "kzp"])
def test_drops_unknown_languages_for_any_number_of_trained_languages(spark, learned):
    # Synthetic languages: three for training, one unseen with the same letters, and one unseen
    # in a different script.
    syllables = {"k": "ka lo la ko", "z": "mü zi zü mi", "p": "pe tu te pu"}
    syllables |= {"same": "akk oll okt alz", "other": "δα ρο νι με"}
    rng = Random(0)

    def make_text(lang, n_words=40):
        words = (
            "".join(rng.choices(syllables[lang].split(), k=3)) for _ in range(n_words)
        )
        return " ".join(words)

    rows = [(make_text(lang), lang) for lang in learned for _ in range(30)]
    model = fit_language_model(
        create_local_dataframe(spark, rows, "text string, lang string")
    )
    known = [make_text(lang, n_words) for lang in learned for n_words in (2, 40, 5_000)]
    known.append(f"{make_text('k')} {make_text('other', 10)}")
    unknown = [
        make_text(lang, n_words)
        for lang in ("same", "other")
        for n_words in (10, 5_000)
    ]
    actual = sorted(
        filter_known_languages(make_documents(spark, known + unknown), model).collect()
    )
    assert [row.doc_id for row in actual] == list(range(len(known)))


def test_learns_languages_from_heavily_duplicated_text(spark):
    # Two synthetic languages.
    rows = [("kala kolo kaka", "k"), ("müzi zümi zü", "z")] * 5_000
    train_df = create_local_dataframe(spark, rows, "text string, lang string")
    model = fit_language_model(train_df, sample_per_language=5)
    assert [model.identify(text)[0] for text in ("kolo kala", "zümi müzi")] == [
        "k",
        "z",
    ]


def test_identifies_held_out_documents_without_label_leakage(
    spark, medium_folder, tmp_path
):
    docs = queries.read_table(spark, medium_folder, "documents")
    mislabel_expr = "if(crc32(string(doc_id)) % 4 = 2, 'xx', lang) AS lang"
    docs.selectExpr("doc_id", "text", mislabel_expr).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = {
        row["doc_id"]: row["lang"]
        for row in read_table_rows(medium_folder, "documents")
    }

    actual = queries.document_languages(spark, str(tmp_path)).collect()
    assert len(actual) == len(expected) and "xx" not in {
        row.lang_pred for row in actual
    }
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in actual
    )
    held_out = [
        (row.lang_pred == expected[row.doc_id], row.score)
        for row in actual
        if row.held_out
    ]
    accuracy, confidence = np.mean(held_out, axis=0)
    assert accuracy > 0.98 and confidence == pytest.approx(accuracy, abs=0.05)
