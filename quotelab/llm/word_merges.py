"""Byte pair merging of many words at once, as NumPy arrays.

Every word applies, again and again, the earliest merge that fits it, the leftmost
of equal ones. A round does that for all words together, so a new word costs a few
array elements instead of a call of the tokenizer.
"""

from __future__ import annotations

import unicodedata

import numpy as np

#: What a tokenizer file must say about its splitting for `WordMerges` to serve it.
NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
OPTIONS = ("dropout", "unk_token", "continuing_subword_prefix", "byte_fallback", "ignore_merges")

#: Longest word, in characters, and the bits that hold a place in it.
LONGEST = 48
PLACE_BITS = 7
SLOTS = 2**18
NONE = np.iinfo(np.int32).max
#: Words of similar length are merged together, up to these numbers of bytes.
WIDTHS = (4, 6, 8, 10, 12, 16, 24, 40, 2 * LONGEST)

#: How characters are split, for those that stand for themselves in NFC. Other
#: ones are `_ODD`, and so are apostrophes, as some of them begin a suffix.
_ODD, _SPACE, _LETTER, _NUMBER, _SYMBOL = range(5)
_KINDS = np.full(0x251, _ODD, np.int8)
_KINDS[10] = _SPACE
for _c in map(chr, [*range(33, 127), *range(161, 0x250)]):
    if _c != "'" and len(_c.lower()) == 1 and ord(_c.lower()) < 0x250:
        _KINDS[ord(_c)] = {"L": _LETTER, "N": _NUMBER}.get(unicodedata.category(_c)[0], _SYMBOL)


def _kinds(text: str) -> np.ndarray:
    return _KINDS[np.minimum(np.frombuffer(text.encode("utf-32-le"), "<u4"), 0x250)]


def stretches(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places in stretches with the given starts and sizes, one after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def _byte_names() -> list[str]:
    """The character that stands for each byte in the vocabulary of a byte-level tokenizer."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    return [chr(byte) if byte in shown else chr(next(hidden)) for byte in range(256)]


class WordMerges:
    """Token ids of plain words, from the parsed file of a tokenizer."""

    def __init__(self, spec: dict):
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        end = spec["model"]["end_of_word_suffix"]
        self.inner = np.array([vocab[name] for name in _byte_names()])
        self.final = np.array([vocab[name + end] for name in _byte_names()])
        self.size = max(vocab.values()) + 1
        self.made = np.array([vocab[a + b] for a, b in merges])
        # A hash table of the pairs; a pair whose slot is taken has the next free one.
        self.keys, self.ranks = np.full(SLOTS, -1), np.full(SLOTS, NONE, np.int32)
        pairs = np.array([vocab[a] * self.size + vocab[b] for a, b in merges])
        slots = self._slots(pairs)
        left = np.arange(len(pairs))
        while len(left):
            free = left[self.keys[slots[left]] == -1]
            self.keys[slots[free]] = pairs[free]
            left = left[self.keys[slots[left]] != pairs[left]]
            slots[left] = (slots[left] + 1) % SLOTS
        self.ranks[slots] = np.arange(len(pairs)) << PLACE_BITS

    @staticmethod
    def _slots(pairs: np.ndarray) -> np.ndarray:
        return (pairs * 0x1E3779B97F4A7C15 >> 40) & SLOTS - 1

    @staticmethod
    def serves(spec: dict) -> bool:
        """Whether a tokenizer splits and merges as this class does."""
        model, splits = spec["model"], (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
        return (
            (spec["normalizer"] or {}).get("normalizers") == NORMALIZERS
            and [s["type"] for s in splits] == ["Split", "ByteLevel"]
            and splits[0]["pattern"] == {"Regex": SPLIT_PATTERN}
            and (splits[0]["behavior"], splits[0]["invert"]) == ("Removed", True)
            and not (splits[1]["add_prefix_space"] or splits[1]["use_regex"])
            and model["type"] == "BPE"
            and bool(model["end_of_word_suffix"])
            and not any(model.get(option) for option in OPTIONS)
            and len(model["merges"]) <= SLOTS // 2
        )

    @staticmethod
    def takes(text: str) -> np.ndarray:
        """Which of the words in `text`, each followed by a line feed, `encode` can take."""
        kinds = _kinds(text)
        ends = np.flatnonzero(kinds == _SPACE)
        begins = np.append(0, ends[:-1] + 1)
        odd = np.append(0, np.cumsum(kinds == _ODD))
        return (odd[ends] == odd[begins]) & (ends - begins <= LONGEST)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in `text`, each followed by a line feed, and how many each has."""
        text = text.lower()
        kinds, data = _kinds(text), np.frombuffer(text.encode(), np.uint8)
        leads = np.flatnonzero(data & 0xC0 != 0x80)
        # Stretches of one kind are merged on their own, and every digit is.
        begins = leads[(kinds != np.append(_SPACE, kinds[:-1])) | (kinds == _NUMBER)]
        sizes = np.diff(np.append(begins, len(data)))
        is_word = data[begins] != 10
        begins, sizes = begins[is_word], sizes[is_word]
        tokens, lasts = self.inner[data], begins + sizes - 1
        tokens[lasts] = self.final[data[lasts]]
        tokens[data == 10] = -1
        least = 1
        for width in WIDTHS:
            own = (sizes > least) & (sizes <= width)
            if own.any():
                self._merge(tokens, begins[own], sizes[own], width)
            least = width
        kept = tokens >= 0
        return tokens[kept], np.diff(np.cumsum(kept)[data == 10], prepend=0)

    def _ranked(self, left: np.ndarray, right: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Rank and place of the merges of neighbours; -1 is no token."""
        pairs = left * self.size + right
        pairs[(left | right) < 0] = -1
        slots = self._slots(pairs)
        found = self.keys[slots]
        going = np.flatnonzero((found != pairs) & (found != -1))
        while len(going):
            slots[going] = (slots[going] + 1) % SLOTS
            found = self.keys[slots[going]]
            going = going[(found != pairs[going]) & (found != -1)]
        # Free slots have the rank NONE, all bits of which are set.
        ranks = self.ranks[slots] | places.astype(np.int32)
        ranks[pairs == -1] = NONE
        return ranks

    def _merge(self, tokens: np.ndarray, begins: np.ndarray, sizes: np.ndarray, width: int) -> None:
        """Merge the tokens of some stretches in place. A merged token stands where
        its first part stood, and -1 where its second part did."""
        places = np.arange(width + 1)[:, None]
        there = places < sizes
        index = np.where(there, begins + places, 0)
        # Row `width` lies beyond both ends of every stretch.
        own = np.where(there, tokens[index], -1)
        after = np.repeat(np.minimum(places + 1, width), len(sizes), 1)
        before = np.repeat(np.where(places > 0, places - 1, width), len(sizes), 1)
        ranked = np.full(own.shape, NONE, np.int32)
        ranked[:-1] = self._ranked(own[:-1].ravel(), own[1:].ravel(), np.repeat(places[:-1], len(sizes))).reshape(width, -1)
        while True:
            best = ranked.min(0)
            going = np.flatnonzero(best < NONE)
            if not len(going):
                break
            best = best[going]
            at = best & (1 << PLACE_BITS) - 1
            absorbed = after[at, going]
            following, previous = after[absorbed, going], before[at, going]
            made = self.made[best >> PLACE_BITS]
            own[at, going], own[absorbed, going] = made, -1
            after[at, going], before[following, going] = following, at
            ranked[absorbed, going] = NONE
            ranked[at, going] = self._ranked(made, own[following, going], at)
            ranked[previous, going] = self._ranked(own[previous, going], made, previous)
        tokens[index[there]] = own[there]
