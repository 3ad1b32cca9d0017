"""Steps on numpy arrays that several operators take inside their tasks."""

import numpy as np


def ragged_range(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges with these starts and lengths, one after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(
        ends[-1] if len(ends) else 0
    )


def segment_sums(
    values: np.ndarray, lengths: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """The sums over consecutive runs of rows with the given lengths; 0 for an empty run."""
    sums = np.zeros((len(lengths), *values.shape[1:]), dtype or values.dtype)
    filled = lengths > 0
    sums[filled] = np.add.reduceat(
        values, (np.cumsum(lengths) - lengths)[filled], axis=0, dtype=sums.dtype
    )
    return sums


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(
        np.concatenate([np.ones(min(len(values), 1), bool), values[1:] != values[:-1]])
    )


def unique_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in ascending order, and how often each occurs."""
    ordered = np.sort(values)
    starts = run_starts(ordered)
    return ordered[starts], np.diff(starts, append=len(ordered))


def component_roots(size: int, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """For each of ``size`` nodes, the least node that the given links connect it with."""
    least = np.arange(size)
    while (apart := least[one] != least[other]).any():
        one = least[one[apart]]
        other = least[other[apart]]
        np.minimum.at(least, np.maximum(one, other), np.minimum(one, other))
        while ((above := least[least]) != least).any():
            least = above
    return least
