"""Similarity join between two blocks of ordered sets, using the PPJoin+ filters (Xiao, Wang, Lin and Yu, 2008)."""

from fractions import Fraction

import numpy as np
import pyarrow as pa

from footfall.llm.arrays import Ragged, group_indices, concat_ranges

SUFFIX_PARTS = 4
TOKENS_PER_BATCH = 4096


class OrderedSets:
    """Sets with tokens encoded as zero-based dense ranks. A set's `size` also counts its unshared elements."""

    def __init__(self, members: pa.StructArray):
        tokens = Ragged.from_arrow(members.field("tokens"))
        alphabet, self.ranks = np.unique(tokens.values, return_inverse=True)
        self.sizes = members.field("size").to_numpy()
        self.prefixes = members.field("prefix").to_numpy()
        self.starts = tokens.offsets[:-1]
        self.ends = tokens.offsets[1:]
        self.alphabet_size = len(alphabet)
        self._keys = tokens.owners * self.alphabet_size + self.ranks

    def after(self, set_ids: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Return the offset just past the given rank in each set's tokens."""
        return np.searchsorted(
            self._keys, set_ids * self.alphabet_size + ranks, side="right"
        )

    def overlaps(
        self, left: np.ndarray, right: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the left-by-right matrix of intersection sizes, using the first `lengths` tokens of each set."""
        set_ids = np.concatenate([left, right])
        rows = np.repeat(np.arange(len(set_ids)), lengths[set_ids])
        ranks = self.ranks[concat_ranges(self.starts[set_ids], lengths[set_ids])]
        present = np.zeros((2, self.alphabet_size), bool)
        present[(rows >= len(left)).view(np.uint8), ranks] = True
        is_common = present[0] & present[1]
        mask = is_common[ranks]
        rows = rows[mask]
        columns = np.cumsum(is_common)[ranks[mask]] - 1

        counts = np.zeros((len(left), len(right)), np.int64)
        for batch_id, indices in group_indices(columns // TOKENS_PER_BATCH):
            batch_columns = columns[indices] - batch_id * TOKENS_PER_BATCH
            incidence = np.zeros((len(set_ids), batch_columns.max() + 1), np.float32)
            incidence[rows[indices], batch_columns] = 1
            counts += (incidence[: len(left)] @ incidence[len(left) :].T).astype(
                np.int64
            )
        return counts


def find_similar_set_pairs(
    sets: OrderedSets, split: int, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the pairs of sets with Jaccard similarity of at least `threshold`, and their overlaps.

    Sets before index `split` are paired with the remaining sets, or self-joined if none remain.
    """
    set_ids = np.arange(len(sets.sizes))
    left = set_ids[:split]
    right = set_ids[split:] if split < len(set_ids) else set_ids
    numerator = threshold.numerator
    denominator = threshold.denominator

    # Prefix filter: the two prefixes must share a token.
    prefix_overlaps = sets.overlaps(left, right, sets.prefixes)
    candidates = np.nonzero((prefix_overlaps > 0) & (left[:, None] < right))
    x, y, num_shared = (
        left[candidates[0]],
        right[candidates[1]],
        prefix_overlaps[candidates],
    )
    min_overlap = -(
        -numerator * (sets.sizes[x] + sets.sizes[y]) // (numerator + denominator)
    )

    # Length filter: the smaller set must be at least as large as the required overlap.
    x, y, num_shared, min_overlap = _filter_arrays(
        np.minimum(sets.sizes[x], sets.sizes[y]) >= min_overlap,
        x,
        y,
        num_shared,
        min_overlap,
    )

    # Positional filter: the overlap is known up to the end of the earlier prefix, and the suffixes must supply the rest.
    last_prefix_rank = sets.ranks[sets.starts + sets.prefixes - 1]
    start_x, start_y = (
        sets.after(side, np.minimum(last_prefix_rank[x], last_prefix_rank[y]))
        for side in (x, y)
    )
    feasible = (
        num_shared + np.minimum(sets.ends[x] - start_x, sets.ends[y] - start_y)
        >= min_overlap
    )
    x, y, num_shared, min_overlap, start_x, start_y = _filter_arrays(
        feasible, x, y, num_shared, min_overlap, start_x, start_y
    )

    x, y, min_overlap = _filter_arrays(
        num_shared + compute_suffix_bound(sets, x, y, start_x, start_y) >= min_overlap,
        x,
        y,
        min_overlap,
    )

    left = np.flatnonzero(np.bincount(x))
    right = np.flatnonzero(np.bincount(y))
    overlaps = sets.overlaps(left, right, sets.ends - sets.starts)[
        np.searchsorted(left, x), np.searchsorted(right, y)
    ]
    return _filter_arrays(overlaps >= min_overlap, x, y, overlaps)


def compute_suffix_bound(
    sets: OrderedSets,
    x: np.ndarray,
    y: np.ndarray,
    start_x: np.ndarray,
    start_y: np.ndarray,
) -> np.ndarray:
    """Upper-bound the suffix overlap: split both suffixes at the same pivots and sum the shorter segment lengths."""
    bound = np.zeros(len(x), np.int64)
    for remaining_parts in range(SUFFIX_PARTS, 0, -1):
        end_x = start_x + (sets.ends[x] - start_x) // remaining_parts
        end_y = np.where(end_x > start_x, sets.after(y, sets.ranks[end_x - 1]), start_y)
        bound += np.minimum(end_x - start_x, end_y - start_y)
        start_x, start_y = end_x, end_y
    return bound


def _filter_arrays(mask: np.ndarray, *arrays: np.ndarray) -> tuple[np.ndarray, ...]:
    return tuple(array[mask] for array in arrays)
