"""Detection of dense near-duplicate clusters that need no pairwise comparison.

A cluster's core is the set of vectors within half the threshold angle of its centroid. Any two of them are within
the threshold angle of each other, so their link counts follow from the size of the core. Centroids are estimated
from a sample. The choice of centroids affects only performance and never causes a link to be missed.
"""

import math

import numpy as np

from shelfledger.llm.product_code import normalize_rows

SAMPLE_ROWS = 1024

_MIN_SAMPLED_MEMBERS = 8

# Safety margin so that floating-point error cannot wrongly assign a vector to a core.
_EPSILON = 1e-9


def find_centroids(sample: np.ndarray, min_cosine: float) -> np.ndarray:
    """Return the normalized centroid of each dense cluster in a sample of unit vectors, largest cluster first."""
    adjacency = sample @ sample.T >= min_cosine
    centroids = []
    while (degrees := adjacency.sum(axis=1)).max() >= _MIN_SAMPLED_MEMBERS:
        member_mask = adjacency[degrees.argmax()].copy()
        centroids.append(sample[member_mask].sum(axis=0))
        adjacency[member_mask] = adjacency[:, member_mask] = False
    return normalize_rows(np.reshape(centroids, (-1, sample.shape[1])))


def find_core_members(
    vectors: np.ndarray, centroids: np.ndarray, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of the unit ``vectors`` that lie in a core, and the first matching core for each."""
    row_indices, core_indices = np.nonzero(
        vectors @ centroids.T >= math.sqrt((1 + min_cosine) / 2) + _EPSILON
    )
    row_indices, first_matches = np.unique(row_indices, return_index=True)
    return row_indices, core_indices[first_matches]
