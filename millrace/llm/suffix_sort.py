"""Suffix sorting for a single bucket using a difference-cover sample (Kärkkäinen, TCS 2007).

Suffixes are first sorted by a short prefix. For any two that still tie, some shift within that
prefix moves both to sampled positions, so the sample ranks break the tie in constant time,
regardless of the length of their common prefix.
"""

import numpy as np

from millrace.llm.batches import changes, sliding_uint64

# A perfect difference set: every residue modulo the period is the difference of two members.
PERIOD = 31
DIFFERENCE_COVER = (0, 1, 3, 8, 12, 18)

_PREFIX_BYTES = 32
_IS_SAMPLED_AT_SHIFT = np.isin(
    np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD, DIFFERENCE_COVER
)
# For each pair of residues, the smallest shift that moves both into the cover.
_SHIFT_TABLE = (_IS_SAMPLED_AT_SHIFT[:, None] & _IS_SAMPLED_AT_SHIFT).argmax(axis=2)


def sort_suffixes(
    text: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``depth`` bytes. Each must be at least that long.

    Returns the sorted start offsets and a mask of suffixes whose prefix matches the previous one.
    """
    words = sliding_uint64(text, ">", _PREFIX_BYTES).astype(np.uint64)
    ranks = _rank_sampled_suffixes(words, len(text), depth)
    order, is_group_start = _sort_by_prefix(words, starts)
    candidates = (
        np.flatnonzero(~is_group_start)
        if depth >= _PREFIX_BYTES
        else np.arange(1, len(order))
    )
    _resolve_ties(order, is_group_start, ranks)

    windows = np.ndarray(len(text) - depth + 1, f"S{depth}", text, strides=(1,))
    matches_prev = np.zeros(len(order), bool)
    for chunk in np.array_split(candidates, len(candidates) * depth // 2**22 + 1):
        matches_prev[chunk] = windows[order[chunk]] == windows[order[chunk - 1]]
    return order, matches_prev


def _sort_by_prefix(
    words: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets sorted by prefix, and a group-start mask with an end sentinel."""
    keys = words[starts]
    key_order = np.argsort(keys)
    order = starts[key_order]
    is_group_start = np.append(changes(keys[key_order]), True)
    for offset in range(8, _PREFIX_BYTES, 4):
        tied = _find_ties(is_group_start)
        _sort_tied_groups(
            order,
            is_group_start,
            tied,
            (words[order[tied] + offset] >> 32).view(np.int64),
        )
    return order, is_group_start


def _rank_sampled_suffixes(words: np.ndarray, n_bytes: int, depth: int) -> np.ndarray:
    """Rank the sampled suffixes by at least their first ``depth`` bytes using prefix doubling."""
    sample = np.add.outer(np.arange(0, n_bytes, PERIOD), DIFFERENCE_COVER).ravel()
    order, is_group_start = _sort_by_prefix(words, sample[sample < n_bytes])
    ranks = np.zeros(n_bytes + depth + PERIOD, np.int32)
    ranks[order] = np.cumsum(is_group_start[:-1])
    sorted_depth = PERIOD
    while sorted_depth < depth:
        # A sampled position plus a multiple of the period is always sampled too.
        tied = _find_ties(is_group_start)
        _sort_tied_groups(
            order, is_group_start, tied, ranks[order[tied] + sorted_depth]
        )
        ranks[order] = np.cumsum(is_group_start[:-1])
        sorted_depth *= 2
    return ranks


def _resolve_ties(
    order: np.ndarray, is_group_start: np.ndarray, ranks: np.ndarray
) -> None:
    """Run a vectorized quicksort over all tied groups, comparing suffixes by sample rank."""
    rng = np.random.default_rng(0)
    tied = _find_ties(is_group_start)
    while len(tied):
        suffixes = order[tied]
        group_starts = np.flatnonzero(is_group_start[tied])
        sizes = np.diff(group_starts, append=len(tied))
        pivots = np.repeat(suffixes[group_starts + rng.integers(sizes)], sizes)
        shift = _SHIFT_TABLE[suffixes % PERIOD, pivots % PERIOD]
        comparison = np.sign(ranks[suffixes + shift] - ranks[pivots + shift])
        permutation = _sort_tied_groups(order, is_group_start, tied, comparison + 1)
        tied = tied[
            (comparison[permutation] != 0)
            & ~(is_group_start[tied] & is_group_start[tied + 1])
        ]


def _find_ties(is_group_start: np.ndarray) -> np.ndarray:
    return np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))


def _sort_tied_groups(
    order: np.ndarray, is_group_start: np.ndarray, tied: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Sort each tied group in place by a 32-bit key, and return the permutation."""
    keys = np.cumsum(is_group_start[tied]) << 32 | keys
    permutation = np.argsort(keys)
    order[tied] = order[tied[permutation]]
    is_group_start[tied] = changes(keys[permutation])
    return permutation
