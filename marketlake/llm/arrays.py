"""NumPy utilities for ragged arrays, hashing and sparse matrices."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def batch_by_cost(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices that each cost at most `budget`. An element over budget gets its own slice."""
    cumulative_costs = lengths_to_offsets(costs)
    start = 0
    while start < len(costs):
        end = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_costs, cumulative_costs[start] + budget, "right"
                )
            )
            - 1,
        )
        yield slice(start, end)
        start = end


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def count_unique(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values and their counts."""
    return np.unique(values, return_counts=True)


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to uint64 values, using the SplitMix64 multipliers."""
    mixed = values * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(29)
    return mixed


def hash_to_slot(hashes: np.ndarray, num_bits: int) -> np.ndarray:
    """Map hashes to indices in a table of `2 ** num_bits` slots, using their high bits."""
    return (hashes >> np.uint64(64 - num_bits)).view(np.int64)


class Vocabulary:
    """Maps unique hashes to ids in ascending order. A Bloom-style prefilter quickly rejects most unknown hashes."""

    def __init__(self, hashes: np.ndarray) -> None:
        self.hashes, _ = count_unique(hashes)
        self._bits = min(len(self.hashes).bit_length() + 5, 24)
        self._taken = np.zeros(1 << self._bits, bool)
        self._taken[hash_to_slot(self.hashes, self._bits)] = True

    def __len__(self) -> int:
        return len(self.hashes)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the in-vocabulary entries of `hashes`, and their vocabulary ids."""
        candidates = np.flatnonzero(self._taken[hash_to_slot(hashes, self._bits)])
        vocab_ids = np.minimum(
            np.searchsorted(self.hashes, hashes[candidates]), len(self) - 1
        )
        is_match = self.hashes[vocab_ids] == hashes[candidates]
        return candidates[is_match], vocab_ids[is_match]


class SparseRows(NamedTuple):
    """A matrix in compressed sparse row (CSR) format."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Compute the dot product of each row with a dense vector."""
        products = self.values * weights[self.columns]
        return np.bincount(
            offsets_to_segment_ids(self.bounds), products, len(self.bounds) - 1
        ).astype(np.float64)

    def pick(self, row_indices: np.ndarray) -> "SparseRows":
        """Return the submatrix of the given rows."""
        lengths = np.diff(self.bounds)[row_indices]
        entry_indices = concat_ranges(self.bounds[row_indices], lengths)
        return SparseRows(
            lengths_to_offsets(lengths),
            self.columns[entry_indices],
            self.values[entry_indices],
        )

    def column_sums(self, row_weights: np.ndarray, num_cols: int) -> np.ndarray:
        """Sum each column, weighting the rows by `row_weights`."""
        return np.bincount(
            self.columns,
            self.values * np.repeat(row_weights, np.diff(self.bounds)),
            num_cols,
        )


def _sparse_from_packed_indices(
    packed_indices: np.ndarray, values: np.ndarray, num_rows: int
) -> SparseRows:
    """Build a CSR matrix from sorted, unique indices packed as `row << 32 | column`."""
    offsets = np.searchsorted(packed_indices, np.arange(num_rows + 1) << 32)
    return SparseRows(
        offsets, packed_indices.astype(np.int32), values.astype(np.float32)
    )


def build_count_matrix(
    row_indices: np.ndarray, col_indices: np.ndarray, num_rows: int
) -> SparseRows:
    """Build a sparse matrix counting the occurrences of each (row, column) pair."""
    return _sparse_from_packed_indices(
        *count_unique(row_indices << 32 | col_indices), num_rows
    )


def add(left: SparseRows, right: SparseRows) -> SparseRows:
    """Add two sparse matrices with the same number of rows."""
    packed_indices = np.concatenate(
        [
            offsets_to_segment_ids(matrix.bounds) << 32 | matrix.columns
            for matrix in (left, right)
        ]
    )
    unique_indices, inverse = np.unique(packed_indices, return_inverse=True)
    return _sparse_from_packed_indices(
        unique_indices,
        np.bincount(inverse, np.concatenate([left.values, right.values])),
        len(left.bounds) - 1,
    )


def vstack_sparse(matrices: Sequence[SparseRows]) -> SparseRows:
    """Stack sparse matrices vertically."""
    lengths = np.concatenate([np.diff(matrix.bounds) for matrix in matrices])
    columns, values = (
        np.concatenate(arrays)
        for arrays in zip(*(matrix[1:] for matrix in matrices), strict=True)
    )
    return SparseRows(lengths_to_offsets(lengths), columns, values)
