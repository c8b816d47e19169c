"""NumPy building blocks for the work inside tasks."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class Ragged:
    """Rows of unequal length in one array. Row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, rows: Sequence[np.ndarray]) -> "Ragged":
        return cls(np.concatenate(rows), sizes_to_offsets([len(row) for row in rows]))

    @classmethod
    def from_arrow(cls, lists: pa.Array) -> "Ragged":
        """Null lists become empty rows."""
        sizes = lists.value_lengths().fill_null(0).to_numpy()
        return cls(
            lists.flatten().to_numpy(zero_copy_only=False), sizes_to_offsets(sizes)
        )

    def to_arrow(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.offsets, self.values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def sizes(self) -> np.ndarray:
        return self.offsets[1:] - self.offsets[:-1]

    @property
    def owners(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Add up, row by row, one term per value. A row's sum does not depend on the other rows."""
        totals = np.zeros(len(self))
        filled = self.sizes > 0
        totals[filled] = np.add.reduceat(
            terms, self.offsets[:-1][filled], dtype=np.float64
        )
        return totals


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where rows of these sizes start when laid end to end, and where the last one ends."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """The integers from each start on, as many as its size, in one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """The offsets of the runs of equal values."""
    edges = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=edges[1:-1])
    return np.flatnonzero(edges)


def unique_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in rising order, and how often each occurs."""
    ordered = np.sort(values)
    offsets = run_offsets(ordered)
    return ordered[offsets[:-1]], offsets[1:] - offsets[:-1]


def true_spans(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and ends of the stretches in which `mask` holds."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def group_indices(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each of the non-negative integer labels with the rising positions at which it stands."""
    order = np.argsort(downcast(labels), kind="stable")
    return (
        (int(labels[positions[0]]), positions)
        for positions in Ragged(order, run_offsets(labels[order]))
    )


def downcast(values: np.ndarray) -> np.ndarray:
    """Non-negative integers in the smallest type that holds them all."""
    return values.astype(np.min_scalar_type(values.max(initial=0)), copy=False)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one, so that every bit depends on all others."""
    mixed = values ^ (values >> 30)
    mixed *= MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """An Arrow struct array with the named fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
