"""A word list with id outputs as a minimal acyclic transducer in one flat file.

Words that end alike share their last states.  Each edge carries the number of
words that sort before those behind it; their sum along a word's path is the
word's rank, which points at its ids.  The file is read through a memory map, so
all workers of a machine share its pages.
"""

from __future__ import annotations

import numpy as np


class Lexicon:
    """Finds many words at once in a compiled lexicon (``build`` makes one)."""

    def __init__(self, blob: np.ndarray):
        head = blob[:32].view(np.int64)
        edges, words, ids = (int(x) for x in head[:3])
        self.root = int(head[3])
        at = 32
        parts = []
        for count, kind in ((edges, np.int64), (edges, np.int32), (edges, np.int32), (words + 1, np.int32), (ids, np.uint32)):
            size = count * np.dtype(kind).itemsize
            parts.append(blob[at : at + size].view(kind))
            at += size + -size % 8
        self.keys, self.targets, self.skips, self.bounds, self.ids = parts

    @classmethod
    def open(cls, path: str) -> Lexicon:
        return cls(np.memmap(path, np.uint8, "r"))

    def find(self, words: list[bytes]) -> list[np.ndarray | None]:
        """The ids of each word, or None for a word that the lexicon lacks."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        text = np.frombuffer(b"".join(words), np.uint8)
        starts = np.cumsum(lengths) - lengths
        state = np.full(len(words), self.root, np.int64)
        rank = np.zeros(len(words), np.int64)
        live = np.flatnonzero(lengths >= 0)
        for k in range(int(lengths.max(initial=0)) + 1):
            # A word ends with the edge 256, which no byte has.
            label = np.full(len(live), 256, np.int64)
            inside = lengths[live] > k
            label[inside] = text[starts[live[inside]] + k]
            key = state[live] * 512 + label
            edge = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            hit = self.keys[edge] == key if len(self.keys) else np.zeros(len(live), bool)
            state[live[~hit]] = -1
            live, edge = live[hit], edge[hit]
            state[live] = self.targets[edge]
            rank[live] += self.skips[edge]
            live = live[lengths[live] > k]
            if not len(live):
                break
        return [
            self.ids[self.bounds[r] : self.bounds[r + 1]] if s >= 0 else None
            for s, r in zip(state.tolist(), rank.tolist())
        ]


def build(entries: dict[bytes, list[int]]) -> bytes:
    """Compile words and their ids; words are added in order and finished suffixes are merged."""
    known: dict[tuple, int] = {}
    sizes: list[int] = []

    def finish(edges: list[tuple[int, int]]) -> int:
        """The number of the state with these edges, an equal one if there is any."""
        key = tuple(edges)
        if key not in known:
            known[key] = len(sizes)
            sizes.append(sum(sizes[t] for _, t in edges) if edges else 1)
        return known[key]

    end = finish([])
    path: list[list[tuple[int, int]]] = [[]]
    before = b""
    words = sorted(entries)

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            edges = path.pop()
            path[-1].append((before[len(path) - 1], finish(edges)))

    for word in words:
        shared = 0
        while shared < min(len(before), len(word)) and before[shared] == word[shared]:
            shared += 1
        close(shared)
        path.extend([] for _ in range(len(word) - shared))
        path[-1].append((256, end))
        before = word
    close(0)
    root = finish(path[0])

    keys, targets, skips = [], [], []
    for edges, state in known.items():
        # 256 is the end of a word, which sorts before its continuations.
        passed = 0
        for label, target in sorted(edges, key=lambda e: -1 if e[0] == 256 else e[0]):
            keys.append(state * 512 + label)
            targets.append(target)
            skips.append(passed)
            passed += sizes[target]
    order = np.argsort(np.array(keys, np.int64), kind="stable")
    ids = [entries[w] for w in words]
    arrays = [
        np.array([len(keys), len(words), sum(map(len, ids)), root], np.int64),
        np.array(keys, np.int64)[order],
        np.array(targets, np.int32)[order],
        np.array(skips, np.int32)[order],
        np.cumsum([0, *map(len, ids)]).astype(np.int32),
        np.array([i for x in ids for i in x], np.uint32),
    ]
    return b"".join(a.tobytes() + b"\0" * (-a.nbytes % 8) for a in arrays)
