"""Viterbi decoding over a chain of matrices in the max-plus semiring."""

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

import numpy as np


def product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the associative max-plus product: the best score from each row of `left` to each column of `right`."""
    return (left[:, :, None] + right).max(axis=1)


def viterbi_path(matrices: Sequence[np.ndarray]) -> list[int]:
    """Return the best path's states before, between and after the matrices. Ties go to the lower state index.

    The up-sweep multiplies adjacent pairs until one matrix remains, whose maximum entry determines the first and last
    states. The down-sweep uses each product's endpoints to recover the state between its factors (Blelloch, 1990).
    """
    levels = [list(matrices)]
    while len(levels[-1]) > 1:
        levels.append(
            [
                reduce(product, levels[-1][start : start + 2])
                for start in range(0, len(levels[-1]), 2)
            ]
        )
    (root,) = levels.pop()
    if root.max() == -np.inf:
        raise ValueError("No path leads through the matrices.")

    states = list(np.unravel_index(root.argmax(), root.shape))
    for level in reversed(levels):
        level_states = states[:1]
        for left, (start_state, end_state) in zip(
            range(0, len(level), 2), pairwise(states)
        ):
            if left + 1 < len(level):
                level_states.append(
                    (level[left][start_state] + level[left + 1][:, end_state]).argmax()
                )
            level_states.append(end_state)
        states = level_states
    return [int(state) for state in states]
