"""Byte-level BPE encoding and decoding with finite-state machines.

Encoding. A text is cut by the split pattern, and each match is read byte by
byte by a transducer compiled from the merge ranks. A sequence of tokens is
the BPE result exactly when no merge would have crossed any boundary between
neighbours, so the last token of every prefix follows from the last tokens of
shorter prefixes. A state therefore holds the last emitted token and the bytes
read since; a token leaves the state as soon as all continuations agree on it,
which needs a lookahead no longer than the longest tokens. States and their
transitions are built when first reached and shared by all later texts. Short
matches not met before take the same steps together, see `byte_words`.

Decoding. Token bytes stream through an incremental UTF-8 decoder, which keeps
the bytes of an unfinished character between blocks of tokens.

Token ids are stored as packed little-endian unsigned 32-bit integers, the
layout of training shards: `numpy.frombuffer(ids, "<u4")` reads them.
Null and empty texts encode to zero tokens, and null or empty ids decode to "".
"""

from __future__ import annotations

import base64
import codecs
import gc
import os
import re
import struct
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from quotelab.llm.byte_words import WordTransducer

#: The split pattern that belongs to the published rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
#: States kept per worker before the machine starts afresh, and split matches in
#: each of two generations of remembered ones. They bound memory only.
MAX_STATES = 250_000
MAX_PIECES = 150_000
LONGEST_KEPT_PIECE = 48
DECODE_BLOCK = 65_536
#: Texts are split together up to this many characters.
TOGETHER = 4_000_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their rank from a `.tiktoken` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class _State:
    """Bytes read since the last emitted token, and what each byte leads to."""

    __slots__ = ("before", "pending", "ends", "open", "next")

    def __init__(self, before: bytes | None, pending: bytes, ends: tuple[bytes, ...], open: list[int]):
        self.before = before  # the last emitted token
        self.pending = pending
        self.ends = ends  # ends[i]: last token of the text up to pending[: i + 1]
        self.open = open  # where a token that is still being read may have begun
        self.next: dict[int, tuple[_State, list[bytes]]] = {}


class Transducer:
    """Maps the bytes of one split match to its BPE tokens."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        # Whether longer tokens begin with these bytes, for all tokens and their beginnings.
        self.goes_on = dict.fromkeys(ranks, False)
        self.goes_on.update((token[:i], True) for token in ranks for i in range(1, len(token)))
        self.sides: dict[bytes, tuple[list, list] | None] = {}
        self._restart()

    def _restart(self) -> None:
        self.start = _State(None, b"", (), [0])
        self.states = {(None, b"", ()): self.start}
        self.apart: dict[tuple[bytes, bytes], bool] = {}

    def tokens(self, data: bytes) -> list[bytes]:
        state, out = self.start, []
        for byte in data:
            step = state.next.get(byte)
            if step is None:
                step = state.next[byte] = self._step(state, byte)
            state, emitted = step
            if emitted:
                out += emitted
        out += self._path(state.ends, len(state.ends))
        if len(self.states) > MAX_STATES:
            self._restart()
        return out

    def _step(self, state: _State, byte: int) -> tuple[_State, list[bytes]]:
        text = state.pending + bytes((byte,))
        last, still_open = None, []
        for i in state.open:
            token = text[i:]
            goes_on = self.goes_on.get(token)
            if goes_on is None:
                continue
            if goes_on:
                still_open.append(i)
            if last is None and token in self.ranks and self._may_end(state, i, token):
                last = token
        if last is None:
            raise ValueError("the rank file lacks a single byte or isn't in merge order")
        ends = (*state.ends, last)
        settled = size = len(text)
        # The last boundary that every way to go on has in common.
        for i in still_open:
            while i != settled:
                if i > settled:
                    i -= len(ends[i - 1])
                else:
                    settled -= len(ends[settled - 1])
        begins = [*still_open, size]
        # Keep the boundaries that can still be reached, and the last emitted
        # token only while a neighbour of it is open: equal futures, one state.
        kept = [b""] * (size - settled)
        for i in begins:
            while i > settled and not kept[i - settled - 1]:
                kept[i - settled - 1] = ends[i - 1]
                i -= len(ends[i - 1])
        before = None
        if settled == begins[0]:
            before = ends[settled - 1] if settled else state.before
        key = (before, text[settled:], tuple(kept))
        after = self.states.get(key)
        if after is None:
            after = self.states[key] = _State(*key, [i - settled for i in begins])
        return after, self._path(ends, settled)

    def _may_end(self, state: _State, begin: int, token: bytes) -> bool:
        """Whether `token` stays next to the last token before it. Of all tokens
        that end at one place, exactly one does."""
        if not self._sides(token):
            return False
        left = state.ends[begin - 1] if begin else state.before
        if left is None:
            return True
        apart = self.apart.get((left, token))
        if apart is None:
            apart = self.apart[left, token] = self._stay_apart(left, token)
        return apart

    def _path(self, ends: tuple[bytes, ...], at: int) -> list[bytes]:
        found = []
        while at > 0:
            found.append(ends[at - 1])
            at -= len(ends[at - 1])
        return found[::-1]

    def _merge(self, token: bytes) -> list[bytes]:
        """The parts of `token` just before its own merge."""
        parts, own = [token[i : i + 1] for i in range(len(token))], self.ranks[token]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(a + b, own), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank >= own:
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _sides(self, token: bytes) -> tuple[list, list] | None:
        """The tokens that stood at the left and at the right edge of `token`
        while it was merged, each with the rank of the merge that absorbed it.
        None if merging never yields `token`."""
        if token not in self.sides:
            parts, never = self._merge(token), len(self.ranks)
            if len(parts) == 1:
                found = [(token, never)], [(token, never)]
            elif len(parts) == 2:
                own, (left, right) = self.ranks[token], map(self._sides, parts)
                absorbed = lambda side: [(t, min(r, own)) for t, r in side]
                found = [(token, never), *absorbed(left[0])], [(token, never), *absorbed(right[1])]
            else:
                found = None
            self.sides[token] = found
        return self.sides[token]

    def _stay_apart(self, left: bytes, right: bytes) -> bool:
        """Whether no merge joins an edge of `left` with an edge of `right`.
        Of equal merges the leftmost comes first."""
        for a, a_until in self._sides(left)[1]:
            for b, b_until in self._sides(right)[0]:
                rank = self.ranks.get(a + b)
                if rank is not None and rank < a_until and rank <= b_until:
                    return False
        return True


def splitter(pattern: str) -> Callable[[str], list[str]]:
    """A function that returns all matches of a split pattern in a text.

    Matching is faster where the pattern lists the characters of each class. That
    is done for `SPLIT_PATTERN` and the characters up to U+FFFF.
    """
    by_class = regex.compile(pattern).findall
    if pattern != SPLIT_PATTERN:
        return by_class
    characters = "".join(map(chr, range(0x10000)))

    def ranges(kind: str) -> str:
        return "".join(f"\\u{m.start():04x}-\\u{m.end() - 1:04x}" for m in regex.finditer(f"{kind}+", characters))

    letter, number, space = map(ranges, (r"\p{L}", r"\p{N}", r"\s"))
    listed = re.compile(
        f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+"
        f"|[{space}]+(?![^{space}])|[{space}]+"
    ).findall
    beyond = re.compile("[\U00010000-\U0010ffff]").search
    return lambda text: by_class(text) if beyond(text) else listed(text)


class Encoder(dict):
    """Packed ids of texts. The mapping itself remembers short split matches; when
    it is full, those met again are taken over from the older generation."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        super().__init__()
        self.ranks = ranks
        self.older: dict[str, bytes] = {}
        self.machine = Transducer(ranks)
        self.words = WordTransducer(ranks)
        self.split = splitter(pattern)

    def __missing__(self, piece: str) -> bytes:
        packed = self.older.get(piece)
        if packed is None:
            tokens = self.machine.tokens(piece.encode())
            packed = struct.pack(f"<{len(tokens)}I", *map(self.ranks.__getitem__, tokens))
        if len(piece) <= LONGEST_KEPT_PIECE:
            if len(self) >= MAX_PIECES:
                self.older = dict(self)
                self.clear()
            self[piece] = packed
        return packed

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, self.split(text))) if text else b""

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Packed ids of each text. New matches of neighbouring texts are read together."""
        held, size = [], 0
        for text in texts:
            held.append(self.split(text) if text else [])
            size += len(text or "")
            if size >= TOGETHER:
                yield from self._joined(held)
                held, size = [], 0
        yield from self._joined(held)

    def _joined(self, texts: list[list[str]]) -> list[bytes]:
        pieces = set().union(*texts)
        missing = [piece for piece in pieces if piece not in self and len(piece) <= LONGEST_KEPT_PIECE]
        met = {piece: self.older[piece] for piece in missing if piece in self.older}
        new = [piece for piece in missing if piece not in met]
        if new:
            ids, counts = self.words.encode([piece.encode() for piece in new])
            packed, ends = ids.astype("<u4").tobytes(), (4 * np.cumsum(counts)).tolist()
            met.update(zip(new, map(packed.__getitem__, map(slice, [0, *ends], ends))))
        if len(self) + len(met) > MAX_PIECES:
            met.update((piece, self[piece]) for piece in pieces & self.keys())
            self.older = dict(self)
            self.clear()
        self.update(met)
        return [b"".join(map(self.__getitem__, text)) for text in texts]


class Decoder:
    """Texts of packed ids; bytes that are no UTF-8 become U+FFFD."""

    def __init__(self, ranks: dict[bytes, int]):
        self.bytes_of = {rank: token for token, rank in ranks.items()}

    def stream(self, blocks: Iterable[bytes]) -> Iterable[str]:
        """Text as it completes, for ids that arrive in blocks."""
        characters = codecs.getincrementaldecoder("utf-8")("replace")
        for block in blocks:
            ids = np.frombuffer(block, "<u4").tolist()
            yield characters.decode(b"".join(map(self.bytes_of.__getitem__, ids)))
        yield characters.decode(b"", final=True)

    def decode(self, ids: bytes | None) -> str:
        size = 4 * DECODE_BLOCK
        return "".join(self.stream(ids[i : i + size] for i in range(0, len(ids or b""), size)))


@cache
def _encoder(path: str, pattern: str) -> Encoder:
    return Encoder(read_ranks(path), pattern)


@cache
def _decoder(path: str) -> Decoder:
    return Decoder(read_ranks(path))


@contextmanager
def _uncollected() -> Iterator[None]:
    """Put off garbage collection: new states are many and stay, and each
    collection would visit all of them."""
    was_on = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if was_on:
            gc.enable()


def default_ranks_path() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encode(text: Column | str, ranks_path: str | None = None, pattern: str = SPLIT_PATTERN) -> Column:
    """Packed token ids of a string column. The rank file is read where the
    tasks run; by default each worker's own TOKENIZER_DIR names its folder."""

    @F.arrow_udf("binary")
    def encoded(texts: pa.Array) -> pa.Array:
        encoder = _encoder(ranks_path or default_ranks_path(), pattern)
        with _uncollected():
            return pa.array(encoder.encode_all(x.as_py() for x in texts), pa.binary())

    return encoded(text)


def decode(ids: Column | str, ranks_path: str | None = None) -> Column:
    """The text of packed token ids."""

    @F.arrow_udf("string")
    def decoded(packed: pa.Array) -> pa.Array:
        one: Callable[[bytes | None], str] = _decoder(ranks_path or default_ranks_path()).decode
        return pa.array([one(x.as_py()) for x in packed], pa.string())

    return decoded(ids)
