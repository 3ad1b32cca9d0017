import math
from itertools import product

import numpy as np
import pytest

from shelfledger.llm import queries
from shelfledger.llm.embedding_dedup import near_duplicate_vectors
from shelfledger.llm.product_code import CapFilters, normalize_rows
from tests.llm.support import find_connected_components, table, with_conflicting_columns
from tests.support import rows

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>"


def make_vectors_with_similarity(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal = normalize_rows(
        orthogonal
        - unit_vectors * (unit_vectors * orthogonal).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_list_decoding_returns_exactly_the_directions_above_threshold():
    filters = CapFilters(dimension=33, blocks=3, words=7, height=0.35, codes=1, seed=5)
    unit_vectors = normalize_rows(np.random.default_rng(1).normal(size=(200, 33)))
    directions = np.array(
        [sum(codewords) for codewords in product(*filters.directions(0))]
    )
    assert np.linalg.norm(directions, axis=1) == pytest.approx(1, abs=1e-5)
    assert sorted(zip(*filters.passed(unit_vectors))) == list(
        zip(*np.nonzero(unit_vectors @ directions.T >= filters.height))
    )


@pytest.mark.parametrize(
    ("dimension", "n_vectors"), [(3, 100), (64, 10**4), (64, 10**9), (300, 10**6)]
)
def test_pairs_at_similarity_threshold_share_a_filter_at_every_scale(
    dimension, n_vectors
):
    filters = CapFilters.design(dimension, n_vectors, 0.9, 0.999, load=48, seed=0)
    rng = np.random.default_rng(2)
    anchors = normalize_rows(
        np.vstack([rng.normal(size=(1000, dimension)), np.eye(dimension)])
    )
    collisions = set.intersection(
        *(
            set(zip(*filters.passed(side)))
            for side in (anchors, make_vectors_with_similarity(anchors, 0.9, rng))
        )
    )
    assert len({row for row, _ in collisions}) >= 0.99 * len(anchors)


@pytest.mark.parametrize(
    ("session", "block_rows"), [("spark", 256), ("large_spark", 16)]
)
def test_link_counts_and_components_match_brute_force(request, session, block_rows):
    rng = np.random.default_rng(3)
    anchors = normalize_rows(rng.normal(size=(400, 64)))
    chain = [anchors[:1]]
    for _ in range(8):
        chain.append(make_vectors_with_similarity(chain[-1], 0.93, rng))
    centroids = np.repeat(anchors[1:3], 100, axis=0)
    duplicates = [
        make_vectors_with_similarity(centroids[:100], 0.999, rng),
        make_vectors_with_similarity(centroids[100:], 0.95, rng),
        centroids[:30],
        7 * anchors[3:9],
    ]
    borderline = [
        make_vectors_with_similarity(anchors[10:40], 0.9001, rng),
        make_vectors_with_similarity(anchors[40:70], 0.8999, rng),
    ]
    vectors = rng.permutation(
        np.vstack([anchors, *chain[1:], *duplicates, *borderline])
    ).astype(np.float32)

    unit_vectors = normalize_rows(vectors.astype(np.float64))
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    component_ids = find_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    df = table(
        request.getfixturevalue(session), EMBEDDING_SCHEMA, enumerate(vectors.tolist())
    )
    result = near_duplicate_vectors(df, recall=0.999999, block_rows=block_rows)
    assert rows(result) == [
        (row, adjacency[row].sum() - 1, component_ids[row], component_ids[row] == row)
        for row in range(len(unit_vectors))
    ]


def test_large_near_duplicate_cluster_counts_internal_and_external_links(spark):
    rng = np.random.default_rng(4)
    centroid = np.repeat(normalize_rows(rng.normal(size=(1, 32))), 12_000, axis=0)
    vectors = np.vstack(
        [
            make_vectors_with_similarity(centroid, 0.99, rng),
            make_vectors_with_similarity(centroid[:3], 0.91, rng),
        ]
    ).astype(np.float32)
    unit_vectors = normalize_rows(vectors.astype(np.float64))
    outlier_adjacency = unit_vectors[-3:] @ unit_vectors.T >= 0.9
    expected = [
        *(11_999 + outlier_adjacency[:, :-3].sum(axis=0)),
        *(outlier_adjacency.sum(axis=1) - 1),
    ]
    result = near_duplicate_vectors(
        table(spark, EMBEDDING_SCHEMA, enumerate(vectors.tolist())), recall=1 - 1e-8
    )
    assert rows(result, "vec_id", "n_links", "component_id") == [
        (row, n_links, 0) for row, n_links in enumerate(expected)
    ]


def test_invalid_vectors_have_no_links_and_duplicate_rows_are_linked(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ] * 2
    valid_rows = [
        (20, [1e300, 0, 0, 0]),
        (21, [9, 3, 3, 1]),
        (22, [1, 0]),
        (23, [-1, -2]),
        (23, [-1, -2]),
        (None, [1e-300, 0]),
    ]
    df = with_conflicting_columns(
        table(
            spark,
            "vec_id long, embedding array<double>",
            [*enumerate(invalid_vectors), *valid_rows],
        )
    )
    assert rows(near_duplicate_vectors(df)) == [
        (None, 1, 22, False),
        *((row, 0, row, True) for row in range(len(invalid_vectors))),
        *[
            (20, 1, 20, True),
            (21, 1, 20, False),
            (22, 1, 22, True),
            (23, 1, 23, True),
            (23, 1, 23, True),
        ],
    ]
    assert near_duplicate_vectors(df.limit(0)).count() == 0


def test_query_link_counts_match_brute_force(spark, sample_dir):
    ids, vectors = zip(
        *rows(
            queries.read_table(spark, sample_dir, "embeddings"), "vec_id", "embedding"
        )
    )
    unit_vectors = normalize_rows(np.array(vectors))
    expected = list(zip(ids, (unit_vectors @ unit_vectors.T >= 0.9).sum(axis=1) - 1))
    assert (
        rows(queries.embedding_duplicates(spark, sample_dir), "vec_id", "n_links")
        == expected
    )
