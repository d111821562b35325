"""Tests for secret scanning on held-out findings and documents. All credentials here are fake."""

import hashlib
import re
import zlib
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from paydown.execution import create_local_dataframe
from paydown.llm import queries
from paydown.llm.secret_examples import generate_synthetic_findings
from paydown.llm.secret_features import CONTEXT_CHARS
from paydown.llm.secret_scan import MASK, fit_secret_forest, mask_secrets
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    get_physical_plan,
    read_table_rows,
    with_conflicting_columns,
)

FINDINGS_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)
DIGEST = hashlib.sha1(b"made up for the test").hexdigest()

# Fake secrets, each mapped to a template for the line that contains it.
SECRETS = {
    DIGEST: 'so then token = "{}" and on',
    "q7Zr0LmX2vB9kTe4WuN8sYc1": "export DB_PASSWORD={}",
    "AKIA" + "Q3ZX7LM2WN5RT4VB": "we used {} yesterday",
    "x9!Rk2#pLq7": "postgres://app:{}@db.example/main",
}
NON_SECRET_TEXTS = [
    f"fixed in commit {DIGEST} last week",
    'api_key = "YOUR_API_KEY_HERE"',
    "call getDefaultConnectionFactory first",
    "order 4000123412341234 has shipped",
    "Remember: tomorrow is another day",
]


@pytest.fixture(scope="module")
def forest(spark):
    return fit_secret_forest(generate_synthetic_findings(spark))


def test_classifies_held_out_findings(spark, forest):
    held_out = generate_synthetic_findings(spark, 1_000, seed=1)
    score = forest.score(*map(F.col, ("value", "before", "after", "path")))
    rates = dict(
        held_out.groupBy("is_secret").agg(F.avg((score >= 0.5).cast("int"))).collect()
    )
    assert rates[True] > 0.97 and rates[False] < 0.03


def test_masks_secrets_and_preserves_non_secrets(spark, forest):
    text = "\n".join(
        [line.format(value) for value, line in SECRETS.items()] + NON_SECRET_TEXTS
    )
    (actual,) = mask_secrets(
        make_documents(spark, [text]), forest, F.lit("notes")
    ).collect()
    assert (
        actual.text.split("\n")
        == [line.format(MASK) for line in SECRETS.values()] + NON_SECRET_TEXTS
    )
    assert [finding.is_secret for finding in actual.findings] == [True] * 4 + [
        False
    ] * 5
    assert actual.findings[0][:2] == (40, hashlib.sha256(DIGEST.encode()).hexdigest())


def test_key_name_is_used_as_context_even_when_it_is_a_candidate(spark, forest):
    secret_templates = [
        'githubAccessToken = "{}"',
        "OAUTH2_CLIENT_SECRET={}",
        '{{"s3BackupBucketPassword": "{}"}}',
        "route53_deploy_api_key: {}",
    ]
    non_secrets = [
        f'previousReleaseCommit = "{DIGEST}"',
        f"BUILD_OUTPUT_SHA256={DIGEST}",
    ]
    docs = make_documents(
        spark, [line.format(DIGEST) for line in secret_templates] + non_secrets
    )
    actual = sorted(mask_secrets(docs, forest, F.lit("notes")).collect())
    assert [row.text for row in actual] == [
        line.format(MASK) for line in secret_templates
    ] + non_secrets


def test_candidates_are_scored_with_exact_surrounding_context(spark):
    def compute_checksum(value, before, after, path):
        return F.crc32(F.concat_ws("|", before, value, after))

    values = [DIGEST, *(f"é😀{n:04}" for n in range(120)), DIGEST * 3, DIGEST]
    text, spans = values[0], [(0, len(values[0]))]
    for value in values[1:]:
        text += f' a="{value}"'
        spans.append((len(text) - 1 - len(value), len(text) - 1))
    contexts = [
        f"{text[:a][-CONTEXT_CHARS:]}|{text[a:b]}|{text[b:][:CONTEXT_CHARS]}"
        for a, b in spans
    ]
    masked_df = mask_secrets(
        make_documents(spark, [text]),
        SimpleNamespace(score=compute_checksum),
        F.lit(None),
    )
    assert [f.score for f in masked_df.first().findings] == [
        zlib.crc32(s.encode()) for s in contexts
    ]


def test_fully_scans_edge_case_and_duplicate_rows_without_python_udfs(spark, forest):
    long_text = "words " * 100_000 + f'token = "{DIGEST}" ' * 300
    docs = with_conflicting_columns(
        make_documents(spark, [*EDGE_CASE_TEXTS, long_text, long_text]),
        "scan",
        "findings",
        "n_secrets",
    )
    masked_df = mask_secrets(docs, forest, F.lit(None))
    actual = sorted(masked_df.collect())
    assert [row.text for row in actual] == [
        *EDGE_CASE_TEXTS,
        *[long_text.replace(DIGEST, MASK)] * 2,
    ]
    assert [(row.n_secrets, row.scan) for row in actual] == [(0, "mine")] * 7 + [
        (300, "mine")
    ] * 2
    assert mask_secrets(docs.limit(0), forest, F.lit(None)).isEmpty()
    assert not re.search("Python|Arrow|Pandas|UDF", get_physical_plan(masked_df))


def test_forest_learns_path_signal_from_reviewed_findings(spark):
    rows = [
        (DIGEST, "token=", None, path, path == ".env")
        for path in (".env", "tests/a.py")
    ] * 30
    reviewed_df = create_local_dataframe(spark, [*rows, (None,) * 5], FINDINGS_SCHEMA)
    docs = make_documents(spark, [f"token={DIGEST}"] * 2)
    path = F.when(F.col("doc_id") == 0, "deploy/.env").otherwise("tests/b.py")
    for findings, expected in ((reviewed_df, [1, 0]), (reviewed_df.limit(0), [1, 1])):
        actual = sorted(mask_secrets(docs, fit_secret_forest(findings), path).collect())
        assert [row.n_secrets for row in actual] == expected


def test_report_detects_only_token_assignments(spark, medium_folder):
    rows = read_table_rows(medium_folder, "documents")
    token_pattern = re.compile(r'(?i)token = "\w{40}"')
    expected = {row["doc_id"]: len(token_pattern.findall(row["text"])) for row in rows}
    report_df = queries.secret_findings(spark, medium_folder).select(
        "doc_id", "n_secrets"
    )
    assert dict(report_df.collect()) == expected and any(expected.values())
