"""Test secret candidate extraction and the random forest. All credentials here are synthetic, from a seeded generator."""

import hashlib
import random
import re
import string

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from tallyloom.llm.queries import scanned_secrets
from tallyloom.llm.secret_scan import (
    DICTIONARY,
    SecretForest,
    find_candidates,
    label_candidates,
    scan_for_secrets,
    secret_features,
    train_secret_forest,
)
from tests.llm.corpus import DOCUMENT_SCHEMA, LONG_TEXT, row_multiset
from tests.llm.secret_cases import accuracy_by_kind, cases

FINDING_SCHEMA = (
    "path string, before string, candidate string, after string, is_secret boolean"
)


def generate_findings(seed: int) -> list[tuple]:
    """Generate two credentials, plus hard negatives that differ in path, context, dictionary words or length."""
    rng = random.Random(seed)
    digest = rng.randbytes(20).hex()
    key = "".join(rng.choices(string.ascii_letters + string.digits, k=40))
    return [
        ("src/app.py", 'token = "', digest, '"', True),
        ("src/app.py", "use ", key, " now", True),
        ("tests/fixtures.py", 'token = "', digest, '"', False),
        ("src/app.py", 'commit = "', digest, '"', False),
        (
            "src/app.py",
            "use ",
            "".join(map(str.title, rng.choices(DICTIONARY, k=9))),
            " now",
            False,
        ),
        ("src/app.py", 'token = "', digest[:8], '"', False),
    ]


@pytest.fixture(scope="module")
def forest(table):
    edge_cases = [
        (None, None, None, None, False),
        ("src/app.py", "", "unlabelled", "", None),
    ]
    return train_secret_forest(
        table(
            [row for seed in range(100) for row in generate_findings(seed)]
            + edge_cases,
            FINDING_SCHEMA,
        )
    )


def test_held_out_accuracy(table, forest):
    scored_df = forest.judge(
        table(
            [row for seed in range(100, 150) for row in generate_findings(seed)],
            FINDING_SCHEMA,
        )
    )
    assert (
        np.mean(
            [(row.probability >= 0.5) == row.is_secret for row in scored_df.collect()]
        )
        > 0.98
    )


def test_detects_passwords_and_ignores_links_and_images(spark, table, tmp_path):
    train_df = cases(table, range(1, 61))
    held_out_df = cases(table, range(100, 120))
    held_out_df.withColumn("source", F.lit("web")).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    secrets_df = scanned_secrets(
        spark, tmp_path, label_candidates(train_df, train_df, F.lit("web"))
    )
    assert min(accuracy_by_kind(held_out_df, secrets_df).values()) >= 0.95


def test_sql_forest_matches_mllib_predictions(table):
    findings_df = table(
        [row for seed in range(30) for row in generate_findings(seed)], FINDING_SCHEMA
    )
    # Flip a seventh of the labels to produce deep trees with impure leaves.
    label = (F.col("is_secret") != (F.hash("candidate") % 7 == 0)).cast("double")
    train_df = findings_df.withColumns(
        {"features": array_to_vector(secret_features(DICTIONARY)), "label": label}
    )
    model = RandomForestRegressor(numTrees=5, maxDepth=6, seed=0).fit(train_df)
    predictions_df = (
        SecretForest.of(model, DICTIONARY)
        .judge(model.transform(train_df))
        .select("prediction", "probability")
    )
    np.testing.assert_allclose(*np.transpose(predictions_df.collect()), atol=1e-12)


def test_extracts_candidates_with_offsets_and_context(table):
    text = "AAAAABBBBBCCCCCDDDDD== é😀 pwd = 'made-up!1' x=short https://example.org/a?key=madeupvalue&n=1"
    duplicates_df = table([(1, text, None, "a.txt")] * 2, DOCUMENT_SCHEMA)
    candidates = (
        find_candidates(duplicates_df, F.col("source")).orderBy("start").collect()
    )
    assert [row.candidate for row in candidates] == [
        "AAAAABBBBBCCCCCDDDDD==",
        "made-up!1",
        "//example.org/a",
        "madeupvalue",
    ]
    assert all(text[row.start : row.end] == row.candidate for row in candidates)
    assert (candidates[1].before, candidates[1].after) == (
        " é😀 pwd = '",
        "' x=short https",
    )


def test_candidates_match_reference_regex(table):
    assignment_prefix = r"""[=:][ \t]{0,2}["']?"""
    value = r"""(?<=")[^\s"]{6,}+(?=")|(?<=')[^\s']{6,}+(?=')|[^\s"',;=:&?]{8,}+"""
    token = r"(?<![\w+/-])[\w+/-]{20,}+"
    padding = r"""(?:={1,2}+(?!["']?\w))?"""
    pattern = re.compile(
        f"(?:{assignment_prefix}(?:{value})|{token}){padding}", re.ASCII
    )
    rng = random.Random(0)
    fragments = ["a" * 19, "Z" * 10, "short", *"0+/_-", *"=:\"' \n.é😀" * 2]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 8))) for _ in range(2000)]
    texts += ["a" * 19, "a" * 20, "word " * 200_000, "word " * 200_000 + "a" * 20]
    candidates_df = find_candidates(
        table(
            [(doc_id, text, None, None) for doc_id, text in enumerate(texts)],
            DOCUMENT_SCHEMA,
        ),
        F.lit(""),
    )
    expected_ends = {
        (doc_id, match.end()): 1
        for doc_id, text in enumerate(texts)
        for match in pattern.finditer(text)
    }
    assert (
        len(expected_ends) > 100
        and row_multiset(candidates_df, "doc_id", "end") == expected_ends
    )


def test_scan_reports_only_credentials_and_uses_no_python_udfs(table, odd_docs, forest):
    findings = generate_findings(999)
    rows = [
        (100 + i, f"{LONG_TEXT} {''.join(finding[1:4])}", None, finding[0])
        for i, finding in enumerate(findings)
    ]
    docs = odd_docs.unionByName(table(rows, DOCUMENT_SCHEMA), allowMissingColumns=True)
    secrets_df = scan_for_secrets(docs, forest, F.col("source"))
    digests = [hashlib.sha256(finding[2].encode()).hexdigest() for finding in findings]
    assert row_multiset(secrets_df, "doc_id", "secret_sha256") == {
        (100, digests[0]): 1,
        (101, digests[1]): 1,
    }
    assert "Python" not in secrets_df._jdf.queryExecution().executedPlan().toString()


def test_untrained_forest_keeps_all_candidates(table, no_docs):
    untrained = train_secret_forest(table([], FINDING_SCHEMA))
    docs = table([(None, "x" * 30, None, None)], DOCUMENT_SCHEMA)
    assert row_multiset(
        scan_for_secrets(docs, untrained, F.col("source")),
        "start",
        "end",
        "probability",
    ) == {(0, 30, 1): 1}
    assert scan_for_secrets(no_docs, untrained, F.col("source")).count() == 0
