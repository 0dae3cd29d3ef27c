"""Test nearest-neighbour quality scores against a brute-force reference and held-out labels."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyloom.llm.quality import score_quality, train_quality_model
from tallyloom.llm.queries import quality_scores, read_table
from tallyloom.llm.training import bounded_sample
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, row_multiset
from tests.support import to_pandas, collect_as_map, query, get_sample_dir

LABEL_SCHEMA = "doc_id long, quality int"


def test_held_out_accuracy(spark):
    sample_dir = get_sample_dir("sf0.01")
    scores = quality_scores(spark, sample_dir).toArrow()
    results = to_pandas(
        query(
            sample_dir,
            "SELECT * FROM scores LEFT JOIN labels USING (doc_id)",
            scores=scores,
        ),
        "doc_id",
    )
    assert list(results["held_out"]) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in range(1000)
    ]
    assert (
        results["score"].between(0, 1).all()
        and (results["predicted"] == (results["score"] >= 0.3)).all()
    )
    pass_rates = results[results["held_out"]].groupby("quality")["predicted"].mean()
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.15


def test_knn_scores_match_brute_force_on_a_bounded_sample(spark, sample_documents):
    docs, labels = (
        read_table(spark, get_sample_dir("sf0.01"), name)
        for name in ("documents", "labels")
    )
    model = train_quality_model(docs, labels, max_examples=150, dimensions=12)
    assert model.examples.shape == (150, 12)
    scores = collect_as_map(
        score_quality(docs, model, n_neighbours=9, sharpness=2), "doc_id", "score"
    )
    for row in sample_documents[::5]:
        embedding = model.embed([row["text"].encode()])[0]
        votes = sorted(
            (
                (np.float32(embedding @ example), label)
                for example, label in zip(model.examples, model.labels)
            )
        )
        similarities, neighbour_labels = np.array(
            [vote for vote in votes if vote[0] >= votes[-9][0]]
        ).T
        assert scores[row["doc_id"]] == pytest.approx(
            np.average(neighbour_labels, weights=similarities**2)
        )


def test_edge_case_rows(table, odd_docs):
    labels = table(
        [
            (1, 1),
            (5, 0),
            (7, None),
            (8, 1),
            (8, 1),
            (9, 2),
            (404, 0),
            (None, 0),
            (-(2**63), 1),
        ],
        LABEL_SCHEMA,
    )
    model = train_quality_model(odd_docs, labels)
    assert model.labels.tolist() == [1, 1, 0, 1]
    scores_df = score_quality(odd_docs, model, n_neighbours=1)
    assert scores_df.count() == len(EDGE_CASE_DOCUMENTS)
    assert {
        1: 0,
        2: 0,
        3: 0,
        5: 0,
        6: 0,
        8: 1,
        -(2**63): 1,
    }.items() <= collect_as_map(scores_df, "doc_id", "score").items()


def test_empty_training_set_yields_zero_scores(table, odd_docs, no_docs):
    model = train_quality_model(no_docs, table([], LABEL_SCHEMA))
    assert score_quality(no_docs, model).count() == 0
    assert set(row_multiset(score_quality(odd_docs, model), "score")) == {(0,)}


def test_samples_are_balanced_and_deterministic(spark):
    df = spark.range(20_000).withColumn(
        "kind", F.when(F.col("id") < 10, 0).when(F.col("id") < 2_000, 1).otherwise(2)
    )
    sample = row_multiset(bounded_sample(df, 410, ["id"], balance=["kind"]))
    assert sample == row_multiset(
        bounded_sample(df.repartition(3), 410, ["id"], balance=["kind"])
    )
    class_counts = np.bincount([kind for _, kind in sample])
    assert (
        class_counts.sum() == 410
        and class_counts[0] == 10
        and abs(class_counts[1] - class_counts[2]) < 70
    )
