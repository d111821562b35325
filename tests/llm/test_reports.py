"""Tests for the exact corpus reports against reference SQL, on stored and edge-case data."""

import math
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from paydown.llm import queries, sql
from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_words

REPORTS = {
    queries.embedding_duplicates: sql.EMBEDDING_DUPLICATES,
    queries.near_duplicate_documents: sql.NEAR_DUPLICATE_DOCUMENTS,
    queries.repeated_passages: sql.REPEATED_PASSAGES,
}


@pytest.fixture(scope="module")
def odd_folder(tmp_path_factory):
    words = generate_words(Random(0), 102)
    # The first 87 words contain exactly 85% of the shingles; the first 50 fill exactly one window.
    texts = [" ".join(words[:n_words]) for n_words in (102, 87, 50, 49)]
    texts += [separator.join(words) for separator in ("\v", " \r\n", "\xa0")]
    texts += [
        " ".join(words[16:]),
        texts[0].upper(),
        "É b",
        "é B",
        "é b",
        *EDGE_CASE_TEXTS * 2,
    ]
    vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [1.0, math.inf]] * 2
    vectors += [
        [math.cos(angle), math.sin(angle)] for angle in (0, 0, 0.45, 0.9, 1.36)
    ] + [[1.0]]
    tables = {
        "documents": {"doc_id": range(len(texts)), "text": texts},
        "embeddings": {"vec_id": range(len(vectors)), "embedding": vectors},
    }
    folder = tmp_path_factory.mktemp("odd")
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), folder / f"{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("data", ["medium_folder", "odd_folder"])
@pytest.mark.parametrize("report", REPORTS)
def test_report_matches_reference_sql(request, spark, report, data):
    folder = request.getfixturevalue(data)
    assert_same_rows(report(spark, folder), run_sql(folder, REPORTS[report]))
