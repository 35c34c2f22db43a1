"""A minimal acyclic transducer from words to id sequences (Mihov and Maurel, CIAA 2000).

Each arc consumes one byte and emits the ids common to all words reachable through it. Pushing
outputs toward the root lets words with a common suffix share states. The automaton is stored as a
flat integer array so that all workers on a machine can read the same memory-mapped file.
"""

from collections.abc import Mapping, Sequence
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from millrace.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    flatten_to_bytes,
    ranges,
)

# End-of-word label, appended after a word's last byte.
_END_LABEL = 256
_N_LABELS = 257

type _Entry = tuple[bytes, tuple[int, ...]]


def compile_transducer(entries: Mapping[bytes, Sequence[int]]) -> bytes:
    """Build and serialize the minimal transducer that maps each short word to its ids."""
    # States are keyed by their arcs, so equivalent states get the same id.
    states: dict[tuple, int] = {(): 0}

    def build_state(state_entries: list[_Entry], depth: int, n_emitted: int) -> int:
        arcs = []
        for byte, group in groupby(
            state_entries, lambda entry: entry[0][depth : depth + 1]
        ):
            subtree = list(group)
            prefix = (
                commonprefix([ids for _, ids in subtree])
                if len(subtree) > 1
                else subtree[0][1]
            )
            target = build_state(subtree, depth + 1, len(prefix)) if byte else 0
            arcs.append((byte[0] if byte else _END_LABEL, prefix[n_emitted:], target))
        return states.setdefault(tuple(sorted(arcs)), len(states))

    root = build_state(
        sorted((word, tuple(ids)) for word, ids in entries.items()), 0, 0
    )
    keys = [
        state * _N_LABELS + label
        for arcs, state in states.items()
        for label, _, _ in arcs
    ]
    targets = [target for arcs in states for _, _, target in arcs]
    outputs = [ids for arcs in states for _, ids, _ in arcs]
    offsets = sizes_to_offsets([len(ids) for ids in outputs]).tolist()
    flat_outputs = [token_id for ids in outputs for token_id in ids]
    return np.array(
        [root, len(keys), *keys, *targets, *offsets, *flat_outputs], "<i4"
    ).tobytes()


class Transducer:
    """A compiled transducer, memory-mapped from a local file."""

    def __init__(self, path: str):
        content = np.asarray(np.memmap(path, "<i4", mode="r"))
        self.root, self.n_arcs = content[:2].tolist()
        sections = np.split(
            content[2:], [self.n_arcs, 2 * self.n_arcs, 3 * self.n_arcs + 1]
        )
        self._keys, self._targets, self._output_borders, self._outputs = sections

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of the known words and their ids, using one vectorized traversal."""
        if not self.n_arcs or not len(words):
            return np.zeros(len(words), bool), pa.array([], pa.list_(pa.int32()))
        data, offsets = flatten_to_bytes(words)
        labels = np.insert(data.astype(np.int32), offsets[1:], _END_LABEL)
        offsets = offsets + np.arange(len(offsets))

        arc_taken = np.full(len(labels), -1, np.int32)
        positions = offsets[:-1]
        states = np.full(len(words), self.root, np.int32)
        while len(positions):
            keys = states * _N_LABELS + labels[positions]
            arcs = np.minimum(np.searchsorted(self._keys, keys), self.n_arcs - 1)
            has_arc = self._keys[arcs] == keys
            arc_taken[positions[has_arc]] = arcs[has_arc]
            is_active = has_arc & (labels[positions] != _END_LABEL)
            positions = positions[is_active] + 1
            states = self._targets[arcs[is_active]]

        is_known = arc_taken[offsets[1:] - 1] >= 0
        n_steps = np.diff(offsets)
        arcs = arc_taken[np.repeat(is_known, n_steps)]
        starts = self._output_borders[arcs]
        sizes = self._output_borders[arcs + 1] - starts
        n_ids = np.diff(sizes_to_offsets(sizes)[sizes_to_offsets(n_steps[is_known])])
        return is_known, to_list_array(self._outputs[ranges(starts, sizes)], n_ids)
