from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import avg

from shelfledger.llm import queries
from shelfledger.llm.factorization_machine import (
    FactorizationMachine,
    SparseRows,
    TrainingConfig,
)
from shelfledger.llm.quality_classifier import Featurizer, QualityClassifier
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    make_edge_case_documents,
    generate_text,
    table,
)
from tests.support import get_physical_plan, rows

LABEL_SCHEMA = "doc_id long, label int"
SHORT_TRAINING = TrainingConfig(steps=30)

SPARSE_ROWS = SparseRows(
    np.array([3, 0, 2]), np.array([0, 2, 3, 1, 2]), np.array([1.0, 0.5, -2.0, 0.3, 1.0])
)
FM_MODEL = FactorizationMachine(
    np.random.default_rng(1).normal(size=4),
    np.random.default_rng(2).normal(size=(3, 4)),
)


def test_probabilities_match_explicit_pairwise_interactions():
    def compute_logit(entries: list[tuple[int, float]]) -> float:
        interactions = (
            FM_MODEL.factors[:, i] @ FM_MODEL.factors[:, j] * x * y
            for (i, x), (j, y) in combinations(entries, 2)
        )
        return sum(FM_MODEL.weights[i] * x for i, x in entries) + sum(interactions)

    entries = list(zip(SPARSE_ROWS.features, SPARSE_ROWS.values))
    logits = np.array([compute_logit(entries[:3]), 0, compute_logit(entries[3:])])
    assert FM_MODEL.probabilities(SPARSE_ROWS) == pytest.approx(
        1 / (1 + np.exp(-logits))
    )


def test_gradients_match_finite_differences():
    labels = np.array([1, 0, 0])
    parameters = np.vstack([FM_MODEL.weights, FM_MODEL.factors])

    def compute_loss(perturbed: np.ndarray) -> float:
        probabilities = replace(
            FM_MODEL, weights=perturbed[0], factors=perturbed[1:]
        ).probabilities(SPARSE_ROWS)
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    numerical_gradients = [
        (compute_loss(parameters + step) - compute_loss(parameters - step)) / 2e-6
        for step in 1e-6 * np.eye(16).reshape(16, 4, 4)
    ]
    assert FM_MODEL.gradients(SPARSE_ROWS, labels).ravel() == pytest.approx(
        numerical_gradients, abs=1e-6
    )


def test_learns_interaction_between_word_and_source(spark):
    # The label is the XOR of word and source, which no linear model can learn.
    cases = [(doc_id, doc_id % 2, doc_id // 2 % 2) for doc_id in range(600)]
    records = [
        (
            n,
            f"{('recipe', 'invoice')[word]} " * 3 + generate_text(n, 5),
            "en",
            f"site{site}",
            0,
        )
        for n, word, site in cases
    ]
    docs = table(spark, DOCUMENT_SCHEMA, records)
    labels_df = table(
        spark, LABEL_SCHEMA, [(n, word ^ site) for n, word, site in cases[:400]]
    )
    scores = dict(
        QualityClassifier.fit(docs, labels_df, Featurizer(metadata=("source",)))
        .score(docs)
        .collect()
    )
    assert (
        np.mean([(scores[n] > 0.5) == word ^ site for n, word, site in cases[400:]])
        > 0.95
    )


def test_edge_case_scores_are_independent_of_partitioning(spark):
    docs = make_edge_case_documents(spark)
    featurizer = Featurizer(metadata=("n_chars", "lang"))
    labels_df = table(
        spark,
        LABEL_SCHEMA,
        [
            (0, 0),
            (1, 0),
            (9, 1),
            (21, 1),
            (21, 0),
            (22, 1),
            (None, 1),
            (3, None),
            (4, 7),
            (404, 1),
        ],
    )
    scores, repartitioned_scores = (
        rows(QualityClassifier.fit(df, labels_df, featurizer, SHORT_TRAINING).score(df))
        for df in (docs, docs.repartition(1))
    )
    assert (
        scores == repartitioned_scores
        and len(scores) == docs.count()
        and all(0 <= score <= 1 for _, score in scores)
    )


def test_scores_default_to_half_without_labels_or_with_too_small_max_entries(spark):
    docs = make_edge_case_documents(spark)
    labels_df = table(spark, LABEL_SCHEMA, [(9, 1)])
    for model in (
        QualityClassifier.fit(docs, labels_df.limit(0)),
        QualityClassifier.fit(docs, labels_df, max_entries=10),
    ):
        assert {score for _, score in model.score(docs).collect()} == {0.5}
    assert (
        QualityClassifier.fit(docs.limit(0), labels_df).score(docs.limit(0)).count()
        == 0
    )


def test_query_is_accurate_on_held_out_documents_and_avoids_shuffle(spark, sample_dir):
    scores_df = queries.quality_scores(spark, sample_dir)
    assert "Exchange" not in get_physical_plan(scores_df)
    held_out_df = scores_df.filter("held_out").join(
        queries.read_table(spark, sample_dir, "labels"), "doc_id"
    )
    acceptance_rates = dict(
        held_out_df.groupBy("quality").agg(avg("predicted")).collect()
    )
    assert acceptance_rates[1] > 0.97 and acceptance_rates[0] < 0.1
