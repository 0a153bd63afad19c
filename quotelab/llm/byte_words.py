"""The byte pair transducer for many words at once, as NumPy arrays.

All words are read in step, one byte of each at a time. The state of a word is
held in arrays: the tokens that are still being read, as nodes of a tree of token
bytes, and the last token of every beginning of the word. A step extends the open
tokens and picks the one that stays next to the last token before it. So a new word
costs a few array elements instead of new states.
"""

from __future__ import annotations

import numpy as np

#: Stands before and after each word; no token holds it.
EDGE = 256
NEVER = np.iinfo(np.int32).max


class Table:
    """Numbers by key. A key whose slot is taken has the next free one."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, missing: int):
        self.bits = int(2 * len(keys) + 2).bit_length()
        self.keys = np.full(1 << self.bits, -1)
        self.values = np.full(1 << self.bits, missing, np.int32)
        slots, left = self._slots(keys), np.arange(len(keys))
        while len(left):
            free = left[self.keys[slots[left]] == -1]
            self.keys[slots[free]] = keys[free]
            left = left[self.keys[slots[left]] != keys[left]]
            slots[left] = self._after(slots[left])
        self.values[slots] = values

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return keys * 0x1E3779B97F4A7C15 >> 63 - self.bits & (1 << self.bits) - 1

    def _after(self, slots: np.ndarray) -> np.ndarray:
        return slots + 1 & (1 << self.bits) - 1

    def get(self, keys: np.ndarray) -> np.ndarray:
        slots = self._slots(keys)
        found = self.keys[slots]
        going = np.flatnonzero((found != keys) & (found != -1))
        while len(going):
            slots[going] = self._after(slots[going])
            found = self.keys[slots[going]]
            going = going[(found != keys[going]) & (found != -1)]
        return self.values[slots]


class WordTransducer:
    """Token ids of many words, from the rank of each token's bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        self.size = max(ranks.values()) + 1
        self.lengths = np.zeros(self.size, np.int64)
        self.lengths[list(ranks.values())] = list(map(len, ranks))
        pairs = [
            (ranks[token[:i]], ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        left, right, made = np.array(pairs, np.int64).reshape(-1, 3).T
        self.made = Table(left * self.size + right, made, NEVER)
        self._find_parts(left, right, made)
        self._grow_tree(ranks)

    def _find_parts(self, left: np.ndarray, right: np.ndarray, made: np.ndarray) -> None:
        """The two tokens that each token is merged from, and the rank of that
        merge: -1 for single bytes, NEVER if merging doesn't yield the token."""
        self.left, self.right = np.zeros((2, self.size), np.int64)
        self.merged = np.where(self.lengths == 1, -1, NEVER)
        for length in np.unique(self.lengths[made]):
            own = np.flatnonzero((self.lengths[made] == length) & (self.merged[left] < made) & (self.merged[right] < made))
            own = own[self._apart(left[own], right[own], made[own])]
            self.left[made[own]], self.right[made[own]], self.merged[made[own]] = left[own], right[own], made[own]

    def _grow_tree(self, ranks: dict[bytes, int]) -> None:
        """The node after each node and byte, and the token that ends at a node."""
        nodes = {b"": 0}
        for token in ranks:
            for i in range(len(token), 0, -1):
                if token[:i] in nodes:
                    break
                nodes[token[:i]] = len(nodes)
        edges = np.array([(nodes[way[:-1]], way[-1], node) for way, node in nodes.items() if way])
        self.next = Table(edges[:, 0] * (EDGE + 1) + edges[:, 1], edges[:, 2], -1)
        self.first = self.next.get(np.arange(EDGE)).astype(np.int64)
        self.goes_on = np.zeros(len(nodes), bool)
        self.goes_on[edges[:, 0]] = True
        self.token = np.full(len(nodes), -1)
        self.token[[nodes[token] for token in ranks]] = list(ranks.values())
        self.token[(self.token >= 0) & (self.merged[self.token] == NEVER)] = -1

    def _apart(self, left: np.ndarray, right: np.ndarray, until: np.ndarray) -> np.ndarray:
        """Whether no merge ranked below `until` joins neighbours.

        Their merges are undone one by one, the latest first. A merge across the
        border comes before the one undone if its rank is lower, and of equal
        ones the leftmost comes first.
        """
        apart = np.zeros(len(left), bool)
        at = np.arange(len(left))
        while len(at):
            stay = np.flatnonzero(self.made.get(left * self.size + right) >= until)
            at, left, right = at[stay], left[stay], right[stay]
            of_left, of_right = self.merged[left], self.merged[right]
            single = np.maximum(of_left, of_right) < 0
            apart[at[single]] = True
            merged = np.flatnonzero(~single)
            at, left, right, of_left, of_right = (x[merged] for x in (at, left, right, of_left, of_right))
            first = of_left > of_right
            until = np.where(first, of_left, of_right + 1)
            left, right = np.where(first, self.right[left], left), np.where(first, right, self.left[right])
        return apart

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, none of them empty, and how many each has."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        begins = np.cumsum(sizes + 1) - sizes
        data = np.full(int(sizes.sum()) + len(words) + 1, EDGE)
        inside = np.ones(len(data), bool)
        inside[np.append(begins - 1, len(data) - 1)] = False
        data[inside] = np.frombuffer(b"".join(words), np.uint8)
        last = np.full(len(data), -1)  # the last token of the word up to each byte
        start, place, node = np.zeros((3, 0), np.int64)
        new = begins
        while len(new):
            place += 1
            node = self.next.get(node * (EDGE + 1) + data[place])
            open = np.flatnonzero(node >= 0)
            start, place = np.append(start[open], new), np.append(place[open], new)
            node = np.append(node[open], self.first[data[new]])
            ends = np.flatnonzero(self.token[node] >= 0)
            token = self.token[node[ends]]
            before = last[start[ends] - 1]
            fits = before < 0
            inner = np.flatnonzero(~fits)
            fits[inner] = self._apart(before[inner], token[inner], np.full(len(inner), NEVER))
            last[place[ends[fits]]] = token[fits]
            open = np.flatnonzero(self.goes_on[node])
            start, place, node = start[open], place[open], node[open]
            new = new[data[new + 1] != EDGE] + 1
        if (last[inside] < 0).any():
            raise ValueError("the rank file lacks a single byte or isn't in merge order")
        found, at = np.full(len(data), -1), begins + sizes - 1
        while len(at):
            token = last[at]
            at = at - self.lengths[token]
            found[at + 1] = token
            at = at[data[at] != EDGE]
        kept = found >= 0
        return found[kept], np.diff(np.cumsum(kept)[np.append(begins - 1, len(data) - 1)])
