"""Tests for site priors on sites of known quality and for the classifier on held-out labels."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from paydown.execution import create_local_dataframe
from paydown.llm.quality import score_quality, url_host, url_section, with_site_priors
from paydown.llm.quality_signals import SIGNALS, text_signals
from paydown.llm.queries import document_quality, read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_with_ids,
    read_table_rows,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def test_computes_signals_for_short_text():
    (signals,) = text_signals(
        pa.array(["Go on now.\nGo on now.\n\n#1 then"])
    ).to_pylist()
    assert dict(zip(SIGNALS, signals, strict=True)) == pytest.approx(
        {
            "log_words": np.log(9),
            "log_word_length": np.log(22 / 8),
            "short_words": 5 / 8,
            "words_ending_sentences": 2 / 8,
            "distinct_words": 5 / 8,
            "distinct_triples": 5 / 6,
            "distinct_lines": 2 / 3,
            "log_words_per_line": np.log(8 / 3),
            "capitals": 2 / 22,
            "digits": 1 / 22,
            "symbols": 1 / 22,
        }
    )


def test_shrinkage_priors_outperform_global_and_per_path_means(spark):
    rng, rows = np.random.default_rng(0), []
    for host, host_rate in enumerate(rng.beta(3, 2, 150)):
        for path, path_rate in enumerate(
            rng.beta(20 * host_rate, 20 * (1 - host_rate), 5)
        ):
            draws = rng.random(rng.choice([2, 3, 40])) < path_rate
            rows += [
                (str(host), str(path), float(is_good), path_rate) for is_good in draws
            ]
    rows.append(("lonely", "", 0.0, 0.6))
    df = create_local_dataframe(
        spark, rows, "host string, path string, good double, share double"
    )
    priors = with_site_priors(df).toPandas()

    path_mean = priors.groupby(["host", "path"]).good.transform("mean")
    estimates = priors.path_prior, priors.host_prior, path_mean, priors.good.mean()
    shrinkage_mse, *baseline_mses = (
        np.mean((estimate - priors.share) ** 2) for estimate in estimates
    )
    assert shrinkage_mse < 0.75 * min(baseline_mses)
    singleton_prior = priors[priors.host == "lonely"].path_prior.item()
    assert singleton_prior == pytest.approx(priors.good.mean(), abs=0.001)


def test_identical_texts_are_scored_by_host_and_path(spark):
    # Synthetic sites mapped to their (good, bad) page counts.
    sites = {
        "good.example/a": (40, 2),
        "bad.example/a": (2, 40),
        "good.example/spam": (1, 20),
    }
    pages = [
        (site, label)
        for site, (n_good, n_bad) in sites.items()
        for label in [1] * n_good + [0] * n_bad
    ]
    rows = [
        (n, "the same words", f"https://WWW.{site}/{n}?q=1")
        for n, (site, _) in enumerate(pages)
    ]
    docs = create_local_dataframe(spark, rows, "doc_id long, text string, url string")
    labels = create_local_dataframe(
        spark, [(n, label) for n, (_, label) in enumerate(pages)], LABELS_SCHEMA
    )
    scored_df = score_quality(
        docs, labels, url_host(F.col("url")), url_section(F.col("url"))
    )
    assert sorted(scored_df.select("host", "path", "kept").distinct().collect()) == [
        ("bad.example", "a", False),
        ("good.example", "a", True),
        ("good.example", "spam", False),
    ]


@pytest.mark.parametrize(
    "labels", [[], [(3, 1), (3, 1), (4, 1), (4, 0), (5, None), (None, 1)]]
)
def test_scoring_handles_edge_case_rows_and_labels(spark, labels):
    docs = make_documents_with_ids(
        spark, [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "no id")]
    )
    docs = with_conflicting_columns(docs, "label", "signals", "score", "quality", "n")
    labels = create_local_dataframe(spark, labels, LABELS_SCHEMA)
    null_col = F.lit(None)
    actual = score_quality(docs, labels, null_col, null_col).collect()
    assert len(actual) == len(EDGE_CASE_TEXTS) + 2 and all(
        0 < row.score < 1 for row in actual
    )
    assert not any(row.kept for row in actual if row.doc_id in (0, 1, 2))
    assert score_quality(docs.limit(0), labels, null_col, null_col).isEmpty()


def test_predicts_held_out_labels(spark, medium_folder, tmp_path):
    read_table(spark, medium_folder, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    labels = read_table(spark, medium_folder, "labels")
    labels.where("doc_id % 3 > 0").write.parquet(str(tmp_path / "labels.parquet"))
    kept_by_id = {
        row.doc_id: row.kept for row in document_quality(spark, str(tmp_path)).collect()
    }

    held_out = [
        row
        for row in read_table_rows(medium_folder, "labels")
        if row["doc_id"] % 3 == 0
    ]
    for quality, min_recall in ((1, 0.98), (0, 0.85)):
        predictions = [
            kept_by_id[row["doc_id"]] for row in held_out if row["quality"] == quality
        ]
        assert np.mean(np.equal(predictions, quality)) >= min_recall
