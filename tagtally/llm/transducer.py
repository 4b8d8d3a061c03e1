"""A minimal acyclic transducer: it maps each of a sorted set of keys to its place in the order."""

from __future__ import annotations

from dataclasses import dataclass
from os.path import commonprefix

import numpy as np
import pyarrow as pa


@dataclass
class Transducer:
    """States are numbers, the last one is the start.

    An edge is found by ``256 * state + byte``; it leads to a target and skips the
    keys that come before all keys behind it.
    """

    edges: np.ndarray
    targets: np.ndarray
    skips: np.ndarray
    final: np.ndarray

    @classmethod
    def of(cls, keys: list[bytes]) -> Transducer:
        """Built from sorted, distinct keys; a state is shared as soon as no later key can change it."""
        known: dict[tuple, int] = {}
        behind: list[int] = []  # how many keys end at or behind each state
        open_: list[tuple[list, list]] = [([], [])]  # along the last key: whether a key ends here, and edges (byte, state)
        last = b""

        def close(depth: int) -> None:
            while len(open_) > depth:
                ends, edges = open_.pop()
                state = known.setdefault((bool(ends), *edges), len(known))
                if state == len(behind):
                    behind.append(len(ends) + sum(behind[s] for _, s in edges))
                if open_:
                    open_[-1][1].append((last[len(open_) - 1], state))

        for key in keys:
            close(len(commonprefix((last, key))) + 1)
            open_ += [([], []) for _ in range(len(open_) - 1, len(key))]
            open_[-1][0].append(True)
            last = key
        close(0)
        found = [(256 * state + byte, target, skip) for (ends, *edges), state in known.items() for byte, target, skip in _skipping(ends, edges, behind)]
        edges, targets, skips = np.array(found, np.int64).reshape(-1, 3).T
        return cls(edges, targets.astype(np.int32), skips.astype(np.int32), np.array([ends for ends, *_ in known]))

    def ordinals(self, words: pa.LargeBinaryArray) -> np.ndarray:
        """Each word's place among the keys, or -1 for a word that is none; all words advance together."""
        offsets = np.frombuffer(words.buffers()[1], np.int64, len(words) + 1, 8 * words.offset)
        data = np.frombuffer(words.buffers()[2] or b"", np.uint8)
        size = np.diff(offsets)
        found = np.full(len(words), -1)
        at, state, place = np.arange(len(words)), np.full(len(words), len(self.final) - 1), np.zeros(len(words), np.int64)
        for i in range(size.max(initial=0) + 1):
            done = size[at] == i
            hit = done & self.final[state]
            found[at[hit]] = place[hit]
            at, state, place = at[~done], state[~done], place[~done]
            if not len(at) or not len(self.edges):
                break
            want = 256 * state + data[offsets[at] + i]
            edge = np.minimum(np.searchsorted(self.edges, want), len(self.edges) - 1)
            on = self.edges[edge] == want
            at, state, place = at[on], self.targets[edge[on]], place[on] + self.skips[edge[on]]
        return found


def _skipping(ends: bool, edges: list[tuple[int, int]], behind: list[int]):
    before = int(ends)
    for byte, target in edges:
        yield byte, target, before
        before += behind[target]
