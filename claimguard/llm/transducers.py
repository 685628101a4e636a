"""Minimal acyclic transducers: sorted terms as a graph that gives each its place in the order.

Terms that end alike share their last states, so the graph is much smaller than the list.
Every arc carries the number of terms that come before those it leads to; along the path
of a term these add up to its ordinal.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class Transducer:
    """Arcs in the order of state and byte; a state comes after all it leads to.

    `arcs` has 256 * state + byte for each arc, `targets` the state it leads to and `skipped`
    the terms before it; `ends` tells for each state whether a term ends there.
    """

    arcs: np.ndarray
    targets: np.ndarray
    skipped: np.ndarray
    ends: np.ndarray

    @classmethod
    def build(cls, terms: Iterable[bytes]) -> Transducer:
        """From different terms in ascending order."""
        states: dict[tuple, int] = {}
        path, last = [[False]], b""

        def close(depth: int) -> None:
            """States beyond `depth` get no more arcs, so equal ones become one."""
            while len(path) > depth + 1:
                state = states.setdefault(tuple(path.pop()), len(states))
                path[-1] += last[len(path) - 1], state

        for term in terms:
            same = next((i for i, (a, b) in enumerate(zip(last, term)) if a != b),
                        min(len(last), len(term)))
            close(same)
            path += [[False] for _ in term[same:]]
            path[-1][0], last = True, term
        close(0)
        states[tuple(path[0]) + ("root",)] = len(states)

        size, arcs = [], []
        for state, (end, *out) in enumerate(states):
            total = int(end)
            for byte, target in zip(out[::2], out[1::2]):
                arcs.append((256 * state + byte, target, total))
                total += size[target]
            size.append(total)
        columns = np.array(arcs, dtype=np.int64).reshape(-1, 3).T
        return cls(*map(np.ascontiguousarray, columns), np.array([s[0] for s in states]))

    def ordinals(self, terms: pa.Array) -> np.ndarray:
        """For each term its place from 0, or -1 if it is not in the graph. All move on together."""
        terms = terms.cast(pa.large_binary())
        _, offsets, data = terms.buffers()
        offsets = np.frombuffer(offsets, np.int64)[terms.offset:][:len(terms) + 1]
        signs = np.frombuffer(data or b"", np.uint8)
        out = np.full(len(terms), -1)
        row, at, end = np.arange(len(terms)), offsets[:-1], offsets[1:]
        state, before = np.full(len(terms), len(self.ends) - 1), np.zeros(len(terms), np.int64)
        while len(row):
            done = at == end
            found = done & self.ends[state]
            out[row[found]] = before[found]
            row, at, end, state, before = (x[~done] for x in (row, at, end, state, before))
            arc = 256 * state + signs[at]
            place = np.minimum(np.searchsorted(self.arcs, arc), len(self.arcs) - 1)
            on = self.arcs[place] == arc if len(self.arcs) else np.zeros(len(row), bool)
            row, at, end, place = row[on], at[on] + 1, end[on], place[on]
            state, before = self.targets[place], before[on] + self.skipped[place]
        return out

    def term(self, ordinal: int) -> bytes:
        """The term at a place, the way back from `ordinals`."""
        state, out = len(self.ends) - 1, bytearray()
        while ordinal or not self.ends[state]:
            first, last = np.searchsorted(self.arcs, (256 * state, 256 * state + 256))
            arc = first + np.searchsorted(self.skipped[first:last], ordinal, "right") - 1
            out.append(self.arcs[arc] % 256)
            state, ordinal = self.targets[arc], ordinal - self.skipped[arc]
        return bytes(out)

    def to_bytes(self) -> list[bytes]:
        return [part.tobytes() for part in astuple(self)]

    @classmethod
    def from_bytes(cls, parts: list[bytes]) -> Transducer:
        return cls(*(np.frombuffer(part, dtype) for part, dtype in zip(
            parts, (np.int64, np.int64, np.int64, bool))))
